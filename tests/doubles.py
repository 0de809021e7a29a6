"""Test doubles for translation models."""

import json
import os
import uuid
from pathlib import Path

from pyspark import TaskContext

from polycaption.translators import BatchTranslator


class RecordingTranslator(BatchTranslator):
    """Uppercases texts and logs each call to a directory. Raises if a text equals ``poison``."""

    languages = frozenset({"de", "en", "fr"})

    def __init__(self, log_dir: Path):
        self.folder = log_dir
        self.poison = None
        self._taken = set()

    def translate(self, texts, source, target, max_tokens):
        if self.poison in texts:
            raise KeyError("the model broke")
        call = {
            "texts": texts,
            "source": source,
            "target": target,
            "max_tokens": max_tokens,
        }
        (self.folder / uuid.uuid4().hex).write_text(json.dumps(call))
        return [text.upper() for text in texts]

    def take_calls(self) -> list[dict]:
        """Return the calls recorded since the log was last read."""
        new_paths = set(self.folder.iterdir()) - self._taken
        self._taken |= new_paths
        return [json.loads(path.read_text()) for path in new_paths]

    def take_texts(self) -> list[str]:
        """Return the sorted input texts recorded since the log was last read."""
        return sorted(text for call in self.take_calls() for text in call["texts"])


class FailOnceTranslator(RecordingTranslator):
    """Simulates executor loss by killing the Python worker on each task's first attempt."""

    def translate(self, texts, source, target, max_tokens):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return super().translate(texts, source, target, max_tokens)


class FixedResponseStub(BatchTranslator):
    """Returns a fixed response regardless of the input."""

    languages = frozenset({"de"})

    def __init__(self, response):
        self.answer = response

    def translate(self, texts, source, target, max_tokens):
        return self.answer
