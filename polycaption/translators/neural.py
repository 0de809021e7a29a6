"""Translation with a pretrained many-to-many model, using ``transformers`` and ``torch``.

The default is M2M-100 (Fan et al., "Beyond English-Centric Multilingual Machine Translation",
JMLR 2021). Both libraries are optional and imported on first use.
"""

import functools

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    make_valid_utf8,
    posexplode_outer,
    sort_array,
    struct,
)

from polycaption.functions.columns import column
from polycaption.operators.batches import apply_in_batches, python_strings
from polycaption.session import ship_package, get_shuffle_partitions
from polycaption.sources.scratch import materialize
from polycaption.translators.base import BatchTranslator, TranslationSettings
from polycaption.translators.distinct import OncePerText
from polycaption.translators.segments import split_to_fit

DEFAULT_MODEL = "facebook/m2m100_1.2B"

# The model requires a source language token, so unlabelled text is tagged as English.
UNLABELLED_SOURCE = "en"

_SEGMENT_TYPE = pa.struct([("segment", pa.string()), ("spacing", pa.string())])


class NeuralTranslator(BatchTranslator):
    """Translates with a sequence-to-sequence model that each Python worker loads once.

    ``model`` is a model name or a directory that the executors can read. A task uses the GPU that
    Spark assigned to it (``spark.task.resource.gpu.amount``), falling back to the CPU.

    The model has a maximum input length. Without ``max_tokens``, longer texts are translated in
    segments split at sentence boundaries, preserving the whitespace between them. With
    ``max_tokens``, they are truncated to that length. In both cases they are batched separately to
    avoid padding shorter texts.
    """

    def __init__(self, model: str = DEFAULT_MODEL):
        self.model = model
        self.languages = frozenset(_tokenizer(model).lang_code_to_id)

    @property
    def identity(self) -> str:
        """The model name or directory."""
        return f"model {self.model}"

    def translate(
        self, texts: list[str], source: str | None, target: str, max_tokens: int | None
    ) -> list[str]:
        """Run the model in batches of at most ``len(texts)`` inputs."""

        def run_inference(inputs: list[str]) -> dict[str, str]:
            def generate(batch: list[str]) -> list[str]:
                return self._generate(batch, source, target, max_tokens)

            return apply_in_batches(generate, inputs, len(texts))

        translations = run_inference(list(filter(self._fits, texts)))
        oversized_texts = [text for text in texts if text not in translations]
        if max_tokens is not None:
            translations |= run_inference(oversized_texts)
        else:
            for text in oversized_texts:
                parts = split_to_fit(text, self._fits)
                segment_translations = run_inference(
                    list(filter(str.strip, parts[::2]))
                )
                parts[::2] = [
                    segment_translations.get(segment, segment) for segment in parts[::2]
                ]
                translations[text] = "".join(parts)
        return [translations[text] for text in texts]

    def _fits(self, text: str) -> bool:
        tokenizer = _tokenizer(self.model)
        n_tokens = len(tokenizer.tokenize(text)) + tokenizer.num_special_tokens_to_add()
        return n_tokens <= tokenizer.model_max_length

    def _generate(
        self, texts: list[str], source: str | None, target: str, max_tokens: int | None
    ) -> list[str]:
        tokenizer = _tokenizer(self.model)
        model = _load_model(self.model, _get_task_device())
        tokenizer.src_lang = source or UNLABELLED_SOURCE
        inputs = tokenizer(texts, padding=True, truncation=True, return_tensors="pt")
        token_ids = model.generate(
            **inputs.to(model.device),
            forced_bos_token_id=tokenizer.lang_code_to_id[target],
            max_length=max_tokens or model.config.max_position_embeddings,
        )
        return tokenizer.batch_decode(token_ids, skip_special_tokens=True)


class DistinctSegmentTranslator(OncePerText):
    """Runs a ``NeuralTranslator`` on one row per segment to distribute long texts across tasks.

    Each distinct (language, segment) pair is translated once, and results are reassembled in order.
    """

    def translate_distinct(
        self, texts_df: DataFrame, settings: TranslationSettings
    ) -> DataFrame:
        """Explode texts into segments, translate them, and reassemble with the original spacing."""
        ship_package(texts_df.sparkSession)

        @arrow_udf("array<struct<segment: string, spacing: string>>")
        def split_texts(texts: pa.Array, sources: pa.Array) -> pa.Array:
            parts = list(
                map(self._split, python_strings(texts), python_strings(sources))
            )
            return pa.array(parts, pa.list_(_SEGMENT_TYPE))

        parts = posexplode_outer(split_texts(make_valid_utf8("_text"), "_source"))
        segments = materialize(
            texts_df.filter("_text IS NOT NULL").select(
                col("_text_key").alias("_whole"),
                "_source",
                parts.alias("_place", "_part"),
            )
        )
        translated_df = _RepartitioningTranslator(self._translator).add_translation(
            segments.rows, col("_part.segment"), col("_source"), settings
        )
        spaced_segment = concat(column(settings.output_col), "_part.spacing").alias(
            "piece"
        )
        sorted_segments = sort_array(collect_list(struct("_place", spaced_segment)))[
            "piece"
        ]
        return translated_df.groupBy(col("_whole").alias("_text_key")).agg(
            array_join(sorted_segments, "").alias("_translation")
        )

    def _split(self, text: str, source: str | None) -> list[tuple[str, str]]:
        """Return (segment, trailing whitespace) pairs. Unlabelled text is capped, so not split."""
        parts = [text] if source is None else split_to_fit(text, self._translator._fits)
        if len(parts) == 1:
            return [(text, "")]
        pairs = zip(parts[::2], [*parts[1::2], ""])
        return [
            (part, sep) if part.strip() else ("", part + sep) for part, sep in pairs
        ]


class _RepartitioningTranslator(OncePerText):
    """Repartitions distinct texts, which Spark would otherwise coalesce by size into few tasks."""

    def translate_distinct(
        self, texts_df: DataFrame, settings: TranslationSettings
    ) -> DataFrame:
        df = texts_df.repartition(
            get_shuffle_partitions(texts_df.sparkSession), "_text_key"
        )
        return super().translate_distinct(df, settings)


def _get_task_device() -> str:
    context = TaskContext.get()
    gpus = context.resources().get("gpu") if context else None
    return f"cuda:{gpus.addresses[0]}" if gpus else "cpu"


def _import_transformers():
    try:
        import transformers
    except ImportError as error:
        raise ImportError(
            "neural translation needs: pip install 'polycaption[neural]'"
        ) from error
    return transformers


@functools.cache
def _tokenizer(model: str):
    return _import_transformers().AutoTokenizer.from_pretrained(model)


@functools.lru_cache(maxsize=1)
def _load_model(model: str, device: str):
    """Load the model and cache it for the worker's lifetime, using half precision on a GPU."""
    loaded_model = _import_transformers().AutoModelForSeq2SeqLM.from_pretrained(model)
    return loaded_model if device == "cpu" else loaded_model.half().to(device)
