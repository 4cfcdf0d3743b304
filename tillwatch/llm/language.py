"""Language identification with a byte-level bidirectional GRU.

Each text's UTF-8 bytes are split into consecutive windows that are batched through the network, so the number of
recurrent steps is independent of text length. Per-byte language probabilities are averaged to score the document.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import add_computed_columns, text_or_empty, to_utf8_bytes
from tillwatch.llm.gru import PAD, ByteGru
from tillwatch.llm.sampling import sample_per_class

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BYTES = 64
# Small enough for the hidden states of one time step to fit in the CPU cache.
WINDOWS_PER_BATCH = 256


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Texts are split into passages, and the sample is capped at ``passages_per_language``."""

    passages_per_language: int = 2_000
    passage_chars: int = 500
    window_bytes: int = WINDOW_BYTES
    hidden_units: int = 16
    steps: int = 200
    batch_windows: int = 48
    learning_rate: float = 0.03
    seed: int = 42


@dataclass(frozen=True)
class LanguageIdentifier:
    languages: tuple[str, ...]
    network: ByteGru | None
    window_bytes: int = WINDOW_BYTES

    @classmethod
    def fit(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageIdentifier":
        """Train on rows with a ``lang`` and a ``text`` containing a letter. Without any, the model has no languages."""
        passages_col = F.regexp_extract_all(
            text_or_empty(), F.lit(f"(?s).{{1,{config.passage_chars}}}"), 0
        )
        passages = docs.select(
            F.col("lang").cast("string"), F.explode(passages_col).alias("passage")
        )
        valid_passages = passages.where(F.col("passage").rlike(LETTER_PATTERN))
        sample = sample_per_class(valid_passages, "lang", config.passages_per_language)
        return cls.fit_examples(sorted(sample.collect()), config)

    @classmethod
    def fit_examples(
        cls,
        examples: Sequence[tuple[str, str]],
        config: TrainingConfig = TrainingConfig(),
    ) -> "LanguageIdentifier":
        """Train on in-memory (language, text) pairs."""
        languages = tuple(sorted({language for language, _ in examples}))
        if not languages:
            return cls(languages, None)
        texts_by_language = [
            [text.encode() for label, text in examples if label == language]
            for language in languages
        ]
        rng = np.random.default_rng(config.seed)
        network = ByteGru.untrained(len(languages), config.hidden_units, rng)
        learning_rates = np.linspace(
            config.learning_rate, 0, config.steps, endpoint=False
        ).tolist()
        batches = _random_batches(
            texts_by_language, config.batch_windows, config.window_bytes, rng
        )
        return cls(
            languages, network.trained(batches, learning_rates), config.window_bytes
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of the full ``text``, and its probability as ``score``.

        Only ``text`` is read. The result is ``und`` with score 0 if the text is null or has no letters, or if the model
        has no languages. Ties are broken alphabetically. Rows are processed independently with no shuffle, so extra
        columns, duplicate rows and empty input need no special handling.
        """
        valid_text = F.when(
            text_or_empty().rlike(LETTER_PATTERN), text_or_empty()
        ).otherwise("")
        return add_computed_columns(
            docs, valid_text, self._likeliest, "lang_pred string, score double"
        )

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a (texts, languages) matrix of probabilities averaged over each text's bytes, or zeros if it is empty."""
        lengths = np.array([len(text) for text in texts])
        padded = b"".join(
            text + bytes([PAD]) * (-len(text) % self.window_bytes) for text in texts
        )
        windows = np.frombuffer(padded, np.uint8).reshape(-1, self.window_bytes)
        text_indices = np.repeat(
            np.arange(len(texts)), -(-lengths // self.window_bytes)
        )
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch_slice = slice(start, start + WINDOWS_PER_BATCH)
            np.add.at(
                totals,
                text_indices[batch_slice],
                self.network.probabilities(windows[batch_slice]).sum(axis=0).T,
            )
        return np.minimum(1, totals / np.maximum(1, lengths)[:, None])

    def _likeliest(self, texts: pa.Array) -> dict:
        probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.languages:
            probs[:, 1:] = self.probabilities(to_utf8_bytes(texts))
        labels = (UNDETERMINED, *self.languages)
        return {
            "lang_pred": [labels[i] for i in probs.argmax(axis=1)],
            "score": probs.max(axis=1),
        }


def _random_batches(
    texts_by_language: Sequence[Sequence[bytes]],
    batch_size: int,
    window_bytes: int,
    rng: np.random.Generator,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (windows, labels) batches taken at random text offsets, sampling languages uniformly.

    Some windows are truncated, like the last window of a text, so the network also learns to classify short inputs.
    """
    while True:
        labels = rng.integers(len(texts_by_language), size=batch_size)
        windows = np.full((batch_size, window_bytes), PAD, np.uint8)
        for window, label in zip(windows, labels):
            text = texts_by_language[label][rng.integers(len(texts_by_language[label]))]
            length = min(len(text), window_bytes, rng.integers(4, 4 * window_bytes))
            window[:length] = np.frombuffer(
                text, np.uint8, length, rng.integers(len(text) - length + 1)
            )
        yield windows, labels
