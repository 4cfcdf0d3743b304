"""A finite automaton that accepts exactly the BPE tokenizations (Berglund, Martens and van der Merwe, 2024).

Transitions are labelled with tokens. Construction starts from one state with a self-loop for each base symbol. Each
merge (u, v) adds a transition uv alongside every path u, v, then redirects all u transitions to a copy of their target
state that has no v transition. Transitions with the same label share a target state, so the transition table only
stores the target of each token and the disallowed tokens of each state.
"""

from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillwatch.llm.batches import sizes_to_offsets

START, ROOT, NONE = 0, -1, -1
CODE_POINTS = 0x110000
Merge = tuple[int, int, int]


@dataclass(frozen=True)
class Spellings:
    """A trie of token strings. A node is an index into ``branches``, which holds ``parent * CODE_POINTS + char``."""

    branches: pd.Index
    token_of_node: np.ndarray
    lengths: np.ndarray
    longest_prefix: np.ndarray

    @classmethod
    def of(cls, token_strings: Mapping[int, str]) -> "Spellings":
        nodes, tokens = {}, {}
        lengths, longest_prefix = np.full((2, max(token_strings) + 1), NONE, np.int32)
        for token in sorted(token_strings, key=token_strings.get):
            node, prefix = ROOT, NONE
            for char in token_strings[token]:
                prefix = tokens.get(node, prefix)
                node = nodes.setdefault(node * CODE_POINTS + ord(char), len(nodes))
            tokens[node], lengths[token], longest_prefix[token] = (
                token,
                len(token_strings[token]),
                prefix,
            )
        return cls(pd.Index(list(nodes)), _build_table(tokens), lengths, longest_prefix)

    def longest(self, code_points: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each position and does not cross a word boundary."""
        matches = np.full(len(code_points), NONE, np.int32)
        starts = np.arange(len(code_points))
        nodes = ROOT
        pos = starts
        while len(pos):
            nodes = self.branches.get_indexer(nodes * CODE_POINTS + code_points[pos])
            tokens = np.where(nodes == NONE, NONE, self.token_of_node[nodes])
            matches[starts[tokens != NONE]] = tokens[tokens != NONE]
            active = np.flatnonzero((nodes != NONE) & (pos + 1 < word_ends[pos]))
            starts = starts[active]
            pos = pos[active] + 1
            nodes = nodes[active]
        return matches


@dataclass(frozen=True)
class TokenAutomaton:
    """A BPE automaton whose transition table is indexed by a state's row offset plus a token's column.

    ``target_rows`` holds the row offset of each token's target state, and ``gaps`` the sorted boundaries of the cell
    ranges that have no transition.
    """

    spellings: Spellings
    columns: np.ndarray
    target_rows: np.ndarray
    gaps: np.ndarray

    @classmethod
    def compile(
        cls, symbols: Mapping[int, str], merges: Sequence[Merge]
    ) -> "TokenAutomaton":
        """Build the automaton from single-character base tokens and (left, right, merged) rules in priority order."""
        token_strings = dict(symbols)
        for left, right, merged in merges:
            if (
                merged in token_strings
                or left not in token_strings
                or right not in token_strings
            ):
                raise ValueError(
                    "Each merge must make a new token out of two earlier ones"
                )
            token_strings[merged] = token_strings[left] + token_strings[right]
        columns, ends = _assign_token_columns(symbols, merges)
        targets = dict.fromkeys(symbols, START)
        gaps = {START: array("I")}
        ref_counts = {START: len(symbols) + 1}
        for new_state, (left, right, merged) in enumerate(merges, START + 1):
            gap = columns[right], ends[right]
            ends[left] = columns[merged]
            if (
                left not in targets
                or right not in targets
                or bisect_right(gaps[targets[left]], columns[right]) % 2
            ):
                continue
            old_state, targets[merged] = targets[left], targets[right]
            targets[left], gaps[new_state], ref_counts[new_state] = (
                new_state,
                _add_range(gaps[old_state], *gap),
                1,
            )
            ref_counts[targets[merged]] += 1
            ref_counts[old_state] -= 1
            if not ref_counts[old_state]:
                del gaps[old_state]
        width = len(columns) + 1
        gap_bounds = np.concatenate(
            [state * width + np.array(gaps[state], np.int64) for state in sorted(gaps)]
        )
        trie = Spellings.of({token: token_strings[token] for token in targets})
        return cls(
            trie, _build_table(columns), _build_table(targets) * width, gap_bounds
        )

    def encode(
        self, words: Sequence[str], word_end_shift: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-empty words, returning the flattened token ids and each word's offset into them.

        The last code point of each word is first increased by ``word_end_shift``. The search is vectorized across
        words: it tries the longest token first and backtracks at dead ends. Each prefix of a word has exactly one path,
        so no position is reached twice and the running time is linear in the word length.
        """
        offsets = sizes_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        pos, ends = offsets[:-1], offsets[1:]
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        code_points[ends - 1] += word_end_shift
        labels = self.spellings.longest(code_points, np.repeat(ends, ends - pos))
        rows, prev_pos = np.full((2, len(labels)), NONE)
        rows[pos] = START
        while len(pos):
            tokens = labels[pos]
            exhausted = tokens == NONE
            next_pos = pos + self.spellings.lengths[tokens]
            rejected = exhausted | (
                self.gaps.searchsorted(rows[pos] + self.columns[tokens], "right") & 1
                == 1
            )
            advance = np.flatnonzero(~rejected & (next_pos < ends))
            rows[next_pos[advance]], prev_pos[next_pos[advance]] = (
                self.target_rows[tokens[advance]],
                pos[advance],
            )
            retry_pos = np.where(exhausted, prev_pos[pos], pos)[rejected]
            labels[retry_pos] = self.spellings.longest_prefix[labels[retry_pos]]
            pos = np.concatenate([next_pos[advance], retry_pos])
            ends = np.concatenate([ends[advance], ends[rejected]])
        token_starts = np.flatnonzero((rows != NONE) & (labels != NONE))
        return labels[token_starts], token_starts.searchsorted(offsets)


def _build_table(values: Mapping[int, int]) -> np.ndarray:
    table = np.full(max(values) + 1, NONE)
    table[list(values)] = list(values.values())
    return table


def _assign_token_columns(
    symbols: Mapping[int, str], merges: Sequence[Merge]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each token's transition table column, and the exclusive end column of the tokens that extend it.

    A state with no u transition never gains a uv transition from a later merge. Placing those tokens directly after u,
    latest merge first, makes the transitions that a merge permanently removes a single contiguous range of columns.
    """
    widths = defaultdict(lambda: 1)
    for left, _, merged in reversed(merges):
        widths[left] += widths[merged]
    columns, next_column = {}, 0
    for token in symbols:
        columns[token], next_column = next_column, next_column + widths[token]
    free_ends = {token: columns[token] + widths[token] for token in symbols}
    for left, _, merged in merges:
        free_ends[merged] = free_ends[left]
        free_ends[left] = columns[merged] = free_ends[left] - widths[merged]
    return columns, {token: column + widths[token] for token, column in columns.items()}


def _add_range(bounds: array, low: int, high: int) -> array:
    """Return a copy of the sorted range boundaries with the column range [``low``, ``high``) merged in."""
    first = bisect_right(bounds, low - 1)
    last = bisect_right(bounds, high)
    return (
        bounds[:first]
        + array(bounds.typecode, [low][first % 2 :] + [high][last % 2 :])
        + bounds[last:]
    )
