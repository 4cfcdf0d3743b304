"""A support vector machine on the subsequence string kernel (Lodhi et al., 2002), with Nyström landmarks.

The kernel counts the three- and four-character subsequences that two strings share, with a decay for each skipped
character, so an insertion or a gap reduces similarity without eliminating it. Spaces are treated as ordinary
characters. Strings are projected onto the span of a few landmarks (Williams and Seeger, 2001), where the SVM is
linear. Its coefficients are then mapped back to one weight per subsequence, and prefix sums of those give the margin of
every sliding window of a text, at a cost independent of both the number of landmarks and the window width.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

SHORTEST, LONGEST = 3, 4
MOST_SKIPPED, DECAY = 2, 0.7
# Pads short strings and separates texts. Subsequences that contain it are ignored.
PAD_CHAR = "\0"
STRING_BATCH_SIZE = 256
# Directions with near-zero eigenvalues are dropped, since whitening would only amplify rounding errors.
MIN_EIGENVALUE = 1e-3
MAX_NEWTON_STEPS = 30


def symbols(text: str) -> np.ndarray:
    """Encode each character as one byte: Latin-1 is unchanged, and all other characters are mapped into 128-255."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.where(code_points < 256, code_points, code_points | 128).astype(np.uint8)


def _side_by_side(strings: Sequence[str]) -> np.ndarray:
    width = max(LONGEST + MOST_SKIPPED, *map(len, strings))
    return symbols(
        "".join(string.ljust(width, PAD_CHAR) for string in strings)
    ).reshape(len(strings), width)


class SubsequenceIndex:
    """A trie that assigns ids from 1 to the subsequences of the given strings. Unknown subsequences map to 0."""

    def __init__(self, strings: Sequence[str]):
        encoded = _side_by_side(strings)
        alphabet = np.setdiff1d(encoded, [ord(PAD_CHAR)])
        self.letters = np.zeros(256, np.int32)
        self.letters[alphabet] = np.arange(1, len(alphabet) + 1)
        # Transition table from (subsequence id, letter id) to the extended subsequence. Single letters get the first ids.
        self.longer = np.zeros((len(alphabet) + 1, len(alphabet) + 1), np.int32)
        for _ in self._walk(self.letters[encoded], self.letters[encoded], learn=True):
            pass

    def __len__(self) -> int:
        return len(self.longer)

    def within(self, text: np.ndarray) -> Iterator[tuple[int, float, np.ndarray]]:
        """Yield each gap pattern's span, its weight, and the subsequence id at each start index along the last axis."""
        letter_ids = self.letters[text]
        return self._walk(letter_ids, letter_ids)

    def _walk(
        self,
        letter_ids: np.ndarray,
        subsequence_ids: np.ndarray,
        length: int = 1,
        skipped: int = 0,
        learn: bool = False,
    ) -> Iterator[tuple[int, float, np.ndarray]]:
        if length >= SHORTEST:
            yield length + skipped, DECAY**skipped, subsequence_ids
        if length == LONGEST:
            return
        row_offsets = subsequence_ids * np.intp(self.longer.shape[1])
        for total_skipped in range(skipped, MOST_SKIPPED + 1):
            next_letter_ids = letter_ids[..., length + total_skipped :]
            flat_indices = (
                row_offsets[..., : next_letter_ids.shape[-1]] + next_letter_ids
            )
            if learn:
                self._add(
                    flat_indices[
                        (next_letter_ids > 0) & (flat_indices > next_letter_ids)
                    ]
                )
            yield from self._walk(
                letter_ids,
                self.longer.take(flat_indices, mode="wrap"),
                length + 1,
                total_skipped,
                learn,
            )

    def _add(self, flat_indices: np.ndarray) -> None:
        new_indices = np.unique(flat_indices[self.longer.take(flat_indices) == 0])
        self.longer.put(new_indices, len(self) + np.arange(len(new_indices)))
        self.longer = np.pad(self.longer, ((0, len(new_indices)), (0, 0)))


class NystromFeatureMap:
    """Maps strings to Nyström features using a small set of landmark strings."""

    def __init__(self, strings: Sequence[str]):
        self.subsequences = SubsequenceIndex(strings)
        self.features = np.zeros((len(self.subsequences), len(strings)), np.float32)
        for _, weight, subsequence_ids in self.subsequences.within(
            _side_by_side(strings)
        ):
            np.add.at(
                self.features,
                (subsequence_ids, np.arange(len(strings))[:, None]),
                weight,
            )
        self.features[0] = 0
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(strings).astype(np.float64)
        )
        self.whitening = (
            eigenvectors / np.sqrt(np.maximum(eigenvalues, MIN_EIGENVALUE))
        )[:, eigenvalues > MIN_EIGENVALUE]

    def kernel(self, strings: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``strings`` and the landmarks."""
        patterns = self.subsequences.within(_side_by_side(strings))
        return sum(
            weight * self.features[subsequence_ids].sum(axis=1)
            for _, weight, subsequence_ids in patterns
        )

    def coordinates(self, strings: Sequence[str]) -> np.ndarray:
        """Return one feature row per string, whose dot products approximate the kernel, plus a last bias column of ones."""
        features = np.ones((len(strings), self.whitening.shape[1] + 1), np.float32)
        for start in range(0, len(strings), STRING_BATCH_SIZE):
            batch_slice = slice(start, start + STRING_BATCH_SIZE)
            features[batch_slice, :-1] = self.kernel(
                strings[batch_slice]
            ) @ self.whitening.astype(np.float32)
        return features


@dataclass(frozen=True)
class StringSvm:
    subsequences: SubsequenceIndex
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        feature_map: NystromFeatureMap,
        features: np.ndarray,
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> "StringSvm":
        """Fit the SVM to +1/-1 ``labels``, weighting each sample's squared hinge loss by ``costs``."""
        *coefficients, bias = _fit_squared_hinge_svm(features, labels, costs)
        weights = feature_map.features @ (feature_map.whitening @ coefficients).astype(
            np.float32
        )
        return cls(feature_map.subsequences, weights, float(bias))

    def margins(self, text: np.ndarray, width: int) -> np.ndarray:
        """Return the margin of the window of size ``width`` starting at each position of a text encoded by ``symbols``."""
        scores_by_span = {}
        for span, weight, subsequence_ids in self.subsequences.within(
            np.pad(text, (0, width - 1))
        ):
            scores_by_span[span] = scores_by_span.get(span, 0) + (
                weight * self.weights
            ).take(subsequence_ids, mode="wrap")
        margins = np.full(len(text), self.bias)
        for span, scores in scores_by_span.items():
            prefix_sums = np.append(0, np.cumsum(scores, dtype=np.float64))
            margins += prefix_sums[width - span + 1 :] - prefix_sums[: len(text)]
        return margins


def _fit_squared_hinge_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Solve the primal with Newton's method (Chapelle, 2007): iterated ridge regression on the margin-violating rows."""
    hessian = np.eye(features.shape[1])
    rhs = np.zeros(features.shape[1])
    was_active = np.zeros(len(labels), bool)
    is_active = np.ones(len(labels), bool)
    for _ in range(MAX_NEWTON_STEPS):
        for indices in map(
            list,
            batched(np.flatnonzero(is_active != was_active), 8 * STRING_BATCH_SIZE),
        ):
            weighted = features[indices].T * np.where(
                is_active[indices], costs[indices], -costs[indices]
            ).astype(np.float64)
            hessian = hessian + weighted @ features[indices]
            rhs = rhs + weighted @ labels[indices]
        weights = np.linalg.solve(hessian, rhs)
        was_active = is_active
        is_active = labels * (features @ weights.astype(np.float32)) < 1
        if np.array_equal(is_active, was_active):
            break
    return weights
