"""A fake ``transformers`` module whose model uppercases its input."""

from types import SimpleNamespace

# All model instances loaded by this process.
NETWORKS = []


class Inputs(dict):
    def to(self, device):
        return self


class AutoTokenizer:
    lang_code_to_id = {"de": 1, "en": 2, "fr": 3}
    model_max_length = 128

    @classmethod
    def from_pretrained(cls, name):
        return cls()

    def tokenize(self, text):
        return [text[start : start + 4] for start in range(0, len(text), 4)]

    def num_special_tokens_to_add(self):
        return 2

    def __call__(self, texts, truncation=False, **options):
        max_tokens = self.model_max_length - self.num_special_tokens_to_add()
        assert truncation or all(
            len(self.tokenize(text)) <= max_tokens for text in texts
        )
        texts = ["".join(self.tokenize(text)[:max_tokens]) for text in texts]
        return Inputs(texts=texts, source=self.src_lang)

    def batch_decode(self, token_ids, skip_special_tokens):
        return token_ids


class AutoModelForSeq2SeqLM:
    config = SimpleNamespace(max_position_embeddings=1024)

    def __init__(self):
        self.device = "cpu"
        self.precision = 32
        self.calls = []

    @classmethod
    def from_pretrained(cls, name):
        NETWORKS.append(cls())
        return NETWORKS[-1]

    def half(self):
        self.precision = 16
        return self

    def to(self, device):
        self.device = device
        return self

    def generate(self, texts, source, forced_bos_token_id, max_length):
        self.calls.append((len(texts), source, forced_bos_token_id, max_length))
        return [text.upper() for text in texts]
