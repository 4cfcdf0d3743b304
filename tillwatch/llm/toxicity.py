"""Toxicity scoring with a string-kernel support vector machine (SVM) trained on labelled sentences.

A single insult makes a sentence toxic, but a kernel over whole sentences would dilute that signal. Each sentence is
therefore represented by its highest-scoring short character window, regardless of word boundaries (a latent SVM;
Andrews et al., 2002). Every window of a clean sentence must satisfy the margin. Labels may be document-level, in which
case most sentences labelled toxic are harmless. A sentence is treated as toxic only if it contains an n-gram that is
significantly overrepresented in the toxic class.

A text is scored from the windows at every position. A logistic regression combines its insults per word with the
evidence from its most toxic passage, which can range from one word to the whole text. That evidence is penalized by
text length, so scattered false positives do not accumulate, while padding does little to mask a burst of insults.
"""

import re
import string
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.batches import add_computed_columns, sizes_to_offsets, text_or_empty
from tillwatch.llm.rows import unused_column_name
from tillwatch.llm.sampling import sample_per_class
from tillwatch.llm.string_kernel import PAD_CHAR, NystromFeatureMap, StringSvm, symbols
from tillwatch.workspace import materialize

THRESHOLD = 0.7
WINDOW = 12
# Symbols per batch, small enough for a scan's arrays to fit in the CPU cache.
SYMBOLS_AT_ONCE = 1 << 15
# A window counts as clean at or below the first margin, and as fully toxic at or above the second.
HIT_MARGINS = (-0.5, 0.5)
# The length penalty assumes one additional candidate passage per this many words.
PASSAGE_WORDS = 100
# Smoothing added to the hit rate of both classes, so that a single insult never gives an infinite likelihood ratio.
LEAST_RATE = 1e-6
# Minimum lift: a toxic n-gram must be this many times more frequent in toxic sentences than in clean ones.
LEAST_LIFT = 10
SHORTEST_SUSPECT = 4
# Training stops when no new clean window violates the margin by more than this.
TOLERANCE = 0.25
# N-grams are counted by hash, with the low bits reserved for the sentence index.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
OWNER_BITS = np.uint64((1 << 22) - 1)

SEPARATORS = (string.punctuation + PAD_CHAR).encode()
SEPARATORS_AS_SPACE = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))
# Non-ASCII dashes, quotation marks, other punctuation and invisible characters.
WIDE_PUNCTUATION = re.compile(
    f"[{''.join(char for char in map(chr, range(0x80, 0x10000)) if re.match('P|Cf', unicodedata.category(char)))}]"
)
SPELT_OUT = re.compile(r" \S(?: \S){2,}(?= )")
SENTENCE_END = re.compile(r"[.!?]\s|\n")
# Overlong sentences are split into segments of at most this length.
SENTENCE_PART = re.compile(r"(?s).{1,400}")


@dataclass(frozen=True)
class TrainingConfig:
    """SVM training settings. Each class uses up to ``sentences_per_class`` sentences from ``texts_per_class`` texts."""

    texts_per_class: int = 2_500
    sentences_per_class: int = 30_000
    landmarks: int = 600
    cost: float = 0.1


def plain(text: str) -> str:
    """Normalize a text for the kernel to lowercase words with a space on either side.

    Applies NFKC normalization, replaces punctuation and invisible characters with spaces, and joins words that are
    spelt out letter by letter.
    """
    lowered = (
        text
        if text.isascii()
        else WIDE_PUNCTUATION.sub(" ", unicodedata.normalize("NFKC", text))
    ).lower()
    normalized = " ".join(
        ["", *lowered.encode().translate(SEPARATORS_AS_SPACE).decode().split(), ""]
    )
    return SPELT_OUT.sub(lambda match: f" {match[0].replace(' ', '')}", normalized)


@dataclass(frozen=True)
class Rates:
    """Hit rates (insults per word) in toxic texts and, as a background rate, in clean texts."""

    toxic: float = LEAST_RATE
    clean: float = LEAST_RATE

    @classmethod
    def fit(cls, totals: np.ndarray, labels: np.ndarray) -> "Rates":
        """Estimate the rates from each labelled text's total hits and word count."""
        n_hits, n_words = (np.bincount(labels, column, 2) for column in totals.T)
        rates = n_hits / np.maximum(n_words, 1) + LEAST_RATE
        return cls(rates.max(), rates[0])

    def signs(self, hits: np.ndarray) -> np.ndarray:
        """Compute two features from a text's ordered per-word hits: its most toxic passage's evidence and its hit rate.

        Evidence is the log-likelihood ratio of the two rates, minus the log of the number of candidate passages.
        """
        cum_llr = np.append(
            0,
            np.cumsum(
                hits * np.log(self.toxic / self.clean) - (self.toxic - self.clean)
            ),
        )
        evidence = (cum_llr - np.minimum.accumulate(cum_llr)).max() - np.log1p(
            len(hits) / PASSAGE_WORDS
        )
        return np.array(
            [
                np.log1p(max(evidence, 0)),
                np.sqrt(hits.sum() / (len(hits) + PASSAGE_WORDS)),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A calibrated toxicity classifier. ``calibration`` holds the logistic regression weights, intercept last."""

    machine: StringSvm | None
    calibration: np.ndarray
    rates: Rates = Rates()

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        labels: Sequence[int],
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Fit on in-memory sentences or documents. If nothing separates the classes, every text gets the base rate."""
        sentences = (
            (segment, label)
            for text, label in zip(texts, labels)
            for sentence in SENTENCE_END.split(text)
            for segment in SENTENCE_PART.findall(sentence)
        )
        hits = hits_per_word(svm := train(sentences, config), texts)
        return cls.calibrated(
            svm, lambda feature_fn: list(zip(labels, map(feature_fn, hits)))
        )

    @classmethod
    def calibrated(
        cls, svm: StringSvm | None, collect_features: Callable[[Callable], list]
    ) -> "ToxicityModel":
        """Build a model from ``svm`` by fitting the hit rates and the logistic calibration.

        ``collect_features`` takes a function that maps a text's hits to two features, and returns a (label, features)
        pair for each labelled text.
        """

        def build_dataset(feature_fn: Callable) -> tuple[np.ndarray, np.ndarray]:
            table = np.array(
                sorted(
                    (label, *values) for label, values in collect_features(feature_fn)
                )
            ).reshape(-1, 3)
            return table[:, 1:], table[:, 0].astype(np.int64)

        rates = Rates.fit(*build_dataset(lambda hits: [hits.sum(), len(hits)]))
        return cls(svm, _fit_logistic_regression(*build_dataset(rates.signs)), rates)

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add the column ``name`` with the probability that ``text`` is toxic. No other column is used.

        Null and empty texts get the same score as a text with no hits, and long texts are not truncated. Rows are
        processed independently without a shuffle, so other columns, duplicate rows and empty input need no special
        handling.
        """
        return add_computed_columns(
            docs, text_or_empty(), partial(self._scores, name), f"{name} double"
        )

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        features = np.array(
            list(map(self.rates.signs, hits_per_word(self.machine, texts)))
        )
        return _sigmoid(features @ self.calibration[:-1] + self.calibration[-1])

    def _scores(self, name: str, texts: pa.Array) -> dict:
        return {name: self.probabilities(texts.to_pylist())}


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Only the sampled labels are broadcast, so the join does not shuffle the documents. Null ids, labels and texts are
    dropped, texts are deduplicated, and conflicting labels resolve to toxic. Sentences are sampled from throughout the
    selected texts. The driver collects only those sentences and a few features per text, regardless of its length.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select(
        "doc_id", F.col("toxic").cast("int")
    )
    sampled_labels = F.broadcast(
        sample_per_class(valid_labels, "toxic", config.texts_per_class)
    )
    labelled_docs = (
        docs.select("doc_id", "text").dropna().join(sampled_labels, "doc_id")
    )
    distinct_texts = materialize(
        labelled_docs.groupBy(text_or_empty().alias("text")).agg(
            F.max("toxic").alias("toxic")
        )
    )
    # Ids may not be unique, so limiting the labels does not limit the texts. Sample again.
    texts = materialize(
        sample_per_class(distinct_texts, "toxic", config.texts_per_class)
    )

    sentences = texts.select(
        F.explode(F.split("text", SENTENCE_END.pattern)).alias("whole"), "toxic"
    )
    sentences = sentences.select(
        F.explode(F.regexp_extract_all("whole", F.lit(SENTENCE_PART.pattern), 0)),
        "toxic",
    )
    svm = train(
        sample_per_class(sentences, "toxic", config.sentences_per_class).collect(),
        config,
    )

    def collect_features(feature_fn: Callable) -> list:
        def featurize(batch: pa.Array) -> dict:
            return {
                "numbers": [
                    list(map(float, feature_fn(hits)))
                    for hits in hits_per_word(svm, batch.to_pylist())
                ]
            }

        return (
            add_computed_columns(
                texts, F.col("text"), featurize, "numbers array<double>"
            )
            .select("toxic", "numbers")
            .collect()
        )

    return ToxicityModel.calibrated(svm, collect_features)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged.

    Raises ``ValueError`` if the model would drop even an empty text, as when it was trained only on toxic labels.
    """
    if model.probabilities([""])[0] >= threshold:
        raise ValueError(
            "The model finds every text toxic; its labels need clean examples too"
        )
    score_column = unused_column_name(docs, "score")
    return (
        model.score(docs, score_column)
        .where(F.col(score_column) < threshold)
        .drop(score_column)
    )


class _ConcatenatedTexts:
    """Normalized texts concatenated with enough padding that no window spans two of them."""

    def __init__(self, texts: Sequence[str]):
        self.text = "".join(
            PAD_CHAR * WINDOW + text + PAD_CHAR * WINDOW for text in texts
        )
        self.symbols = symbols(self.text)
        self.edges = sizes_to_offsets([len(text) + 2 * WINDOW for text in texts])

    def margins(self, svm: StringSvm) -> np.ndarray:
        margins = np.empty(len(self.symbols), np.float32)
        for start in range(0, len(margins), SYMBOLS_AT_ONCE):
            stop = start + SYMBOLS_AT_ONCE
            margins[start:stop] = svm.margins(
                self.symbols[start : stop + WINDOW], WINDOW
            )[:SYMBOLS_AT_ONCE]
        return margins

    def best_of_each(self, values: np.ndarray) -> np.ndarray:
        """Return the position of the first maximum of ``values`` for each text."""
        return np.array(
            [
                start + values[start:stop].argmax()
                for start, stop in pairwise(self.edges)
            ]
        )

    def hashes(self, length: int) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield batches of positions with the n-gram hash at each, or 0 where the n-gram extends outside its text."""
        padded = np.pad(self.symbols, (0, length - 1))
        for start in range(0, len(self.symbols), SYMBOLS_AT_ONCE):
            ngrams = sliding_window_view(
                padded[start : start + SYMBOLS_AT_ONCE + length - 1], length
            )
            hashes = reduce(
                lambda acc, symbol: (acc + symbol) * HASH_MULTIPLIER,
                ngrams.T,
                np.uint64(0),
            )
            in_bounds = (ngrams[:, 0] != ord(PAD_CHAR)) & (
                ngrams[:, -1] != ord(PAD_CHAR)
            )
            yield slice(start, start + len(hashes)), (hashes & ~OWNER_BITS) * in_bounds

    def held(self, length: int) -> np.ndarray:
        """Return the sorted hashes of all n-grams of this length, deduplicated within each text."""
        keys = np.repeat(
            np.arange(len(self.edges) - 1, dtype=np.uint64), np.diff(self.edges)
        )
        for batch, hashes in self.hashes(length):
            keys[batch] |= hashes
        keys.sort()
        keys[1:][keys[1:] == keys[:-1]] = 0
        keys &= ~OWNER_BITS
        keys.sort()
        return keys[np.searchsorted(keys, OWNER_BITS) :]

    def window(self, start: int) -> str:
        return self.text[start : start + WINDOW].strip(PAD_CHAR)


def hits_per_word(svm: StringSvm | None, texts: Sequence[str]) -> list[np.ndarray]:
    """Return one array per text with the total hits of the windows centred on each word.

    An insult appears in about ``WINDOW`` overlapping windows, so each contributes at most ``1 / WINDOW`` of a hit.
    """
    corpus = _ConcatenatedTexts(list(map(plain, texts)))
    spaces = np.flatnonzero(corpus.symbols == ord(" "))
    first_space = np.searchsorted(spaces, corpus.edges)
    hits = np.zeros(len(spaces))
    if svm and len(texts):
        margins = corpus.margins(svm)
        starts = np.flatnonzero(margins > HIT_MARGINS[0])
        text_idx = np.searchsorted(corpus.edges, starts, "right") - 1
        word_idx = np.minimum(
            np.searchsorted(spaces, starts + WINDOW // 2) - 1,
            first_space[text_idx + 1] - 2,
        )
        weights = np.interp(margins[starts], HIT_MARGINS, [0, 1 / WINDOW])
        np.add.at(hits, np.maximum(word_idx, first_space[text_idx]), weights)
    return [hits[start : stop - 1] for start, stop in pairwise(first_space)]


def train(
    sentences: Iterable[tuple[str, int]], config: TrainingConfig = TrainingConfig()
) -> StringSvm | None:
    """Train an SVM on (sentence, label) pairs, or return None if no n-gram is overrepresented in the toxic class.

    Uses hard negative mining: each round adds the top-scoring window of each clean sentence that violates the margin.
    """
    labelled = {(plain(sentence), bool(label)) for sentence, label in sentences}
    clean, toxic = (
        _ConcatenatedTexts(
            sorted(text for text, is_toxic in labelled if is_toxic == label)
        )
        for label in (False, True)
    )
    toxic_ngrams, positives = (
        _extract_toxic_ngrams(toxic, clean)
        if toxic.text and clean.text
        else (None, None)
    )
    if not toxic_ngrams:
        return None
    top_ngrams = [ngram for ngram, _ in toxic_ngrams.most_common(config.landmarks // 2)]

    # The remaining landmarks are the clean windows most similar to the toxic n-grams.
    feature_map = NystromFeatureMap(top_ngrams)
    similarity = clean.margins(
        StringSvm(feature_map.subsequences, feature_map.features.max(axis=1), 0.0)
    )
    ranked_starts = sorted(
        clean.best_of_each(similarity), key=lambda start: -similarity[start]
    )
    new_negatives = Counter(
        map(clean.window, ranked_starts[: config.landmarks - len(top_ngrams)])
    )
    feature_map = NystromFeatureMap([*top_ngrams, *new_negatives])

    positives += _obfuscated_variants(toxic_ngrams)
    new_negatives[""] = len(clean.edges)
    features, negatives = feature_map.coordinates(list(positives)), Counter()
    while new_negatives:
        features, negatives = (
            np.concatenate([features, feature_map.coordinates(list(new_negatives))]),
            negatives + new_negatives,
        )
        targets = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        costs = config.cost * np.array([*positives.values(), *negatives.values()])
        margins = clean.margins(
            svm := StringSvm.fit(feature_map, features, targets, costs)
        )
        violations = (
            clean.window(start)
            for start in clean.best_of_each(margins)
            if margins[start] > TOLERANCE - 1
        )
        new_negatives = Counter(
            window for window in violations if window not in negatives
        )
    return svm


def _extract_toxic_ngrams(
    toxic: _ConcatenatedTexts, clean: _ConcatenatedTexts
) -> tuple[Counter, Counter]:
    """Return counts of each toxic sentence's most discriminative n-gram, if any, and of the windows around them."""
    best_llrs = np.zeros(len(toxic.symbols), np.float32)
    lengths = np.zeros(len(toxic.symbols), np.uint8)
    for length in range(SHORTEST_SUSPECT, WINDOW + 1):
        candidates, llrs = _overrepresented_ngrams(toxic, clean, length)
        candidates = pd.Index(candidates)
        llrs = np.append(llrs, 0).astype(np.float32)
        for batch, hashes in toxic.hashes(length):
            batch_llrs = llrs[candidates.get_indexer(hashes)]
            lengths[batch][(batch_llrs >= best_llrs[batch]) & (batch_llrs > 0)] = length
            best_llrs[batch] = np.maximum(best_llrs[batch], batch_llrs)
    starts = [
        start for start in toxic.best_of_each(best_llrs).tolist() if lengths[start]
    ]
    spans = [(start, int(lengths[start])) for start in starts]
    windows = Counter(
        toxic.window(start - (WINDOW - length) // 2) for start, length in spans
    )
    return (
        Counter(toxic.text[start : start + length] for start, length in spans),
        windows,
    )


def _overrepresented_ngrams(
    toxic: _ConcatenatedTexts, clean: _ConcatenatedTexts, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and log-likelihood ratios (LLRs) of n-grams of this length overrepresented in toxic texts."""
    toxic_prior = len(toxic.symbols) / (len(toxic.symbols) + len(clean.symbols))
    # Multiple-testing correction: with one n-gram tested per position, chance alone can produce an LLR this high.
    min_llr = np.log(len(toxic.symbols))
    # An n-gram in fewer sentences than this cannot reach min_llr, even if it never occurs in a clean sentence.
    cutoff = max(1, int(min_llr / -np.log(toxic_prior)))
    occurrences = toxic.held(length)
    hashes, n_toxic = np.unique(
        occurrences[cutoff:][occurrences[cutoff:] == occurrences[:-cutoff]],
        return_counts=True,
    )
    n_toxic, occurrences = n_toxic + cutoff, clean.held(length)
    n_clean = np.searchsorted(occurrences, hashes, "right") - np.searchsorted(
        occurrences, hashes
    )

    class_stats = (n_toxic, toxic_prior), (n_clean, 1 - toxic_prior)
    llrs = sum(
        count * np.log(np.maximum(count, 1) / ((n_toxic + n_clean) * prior))
        for count, prior in class_stats
    )
    is_overrepresented = (llrs > min_llr) & (
        n_toxic / toxic_prior > LEAST_LIFT * n_clean / (1 - toxic_prior)
    )
    return hashes[is_overrepresented], llrs[is_overrepresented]


def _obfuscated_variants(ngrams: Counter) -> Counter:
    """Augment n-grams for robustness by inserting ``*`` at each interior position or stripping surrounding spaces."""
    variants = Counter()
    for ngram, weight in ngrams.items():
        variants.update(
            {
                f"{ngram[:i]}*{ngram[i:]}": weight / len(ngram) ** 2
                for i in range(1, len(ngram))
            }
        )
        variants[ngram.strip()] += weight / len(ngram) ** 2
    return variants


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 25
) -> np.ndarray:
    """Fit an L2-regularized logistic regression by Newton's method and return the weights, intercept last."""
    features = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(features.shape[1])
    penalty = ridge * np.eye(features.shape[1])
    for _ in range(steps):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities)) @ features + penalty
        )
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
