"""A SentencePiece vocabulary represented as lattice weights, so that the best path gives the encoding.

In a unigram model, a piece's weight is its score. A BPE model has no such scores, but its encoding is the unique
segmentation in which every pair of adjacent pieces re-encodes to the same pair in isolation (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). A BPE piece therefore has weight 0 after a compatible piece, and negative
infinity after any other.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

from orderbarn.llm.batches import BASE, Characters

# SentencePiece represents a space with this character. In this module, both pieces and texts use plain spaces.
SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "

_NUM_CODE_POINTS = 0x110000
_MEMO_BITS = 21


class Edges(NamedTuple):
    """Occurrences of ``pieces`` in a batch of texts, with the positions of their first and last characters."""

    firsts: np.ndarray
    lasts: np.ndarray
    pieces: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Edges":
        return Edges(*(column[rows] for column in self))


class Vocabulary:
    """A subword vocabulary with byte fallback.

    ``pieces`` maps each piece's text to its id and score, and ``byte_ids`` holds the ids of the 256 byte tokens. If
    ``is_bpe`` is set, scores are merge priorities. ``control_ids``, such as BOS and EOS, decode to an empty string.
    In the lattice, an out-of-vocabulary character has the id ``fallback``; it is later expanded into byte tokens.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        byte_ids: Sequence[int],
        is_bpe: bool,
        control_ids: Sequence[int] = (),
    ):
        if any(
            " " in text.lstrip(" ") or not set(text) <= pieces.keys() for text in pieces
        ):
            raise ValueError(
                "Pieces may not reach into the next word, and each of their characters must be a piece."
            )
        self.byte_ids = np.array(byte_ids, np.int32)
        self.fallback = (
            max(*byte_ids, *control_ids, *(piece_id for piece_id, _ in pieces.values()))
            + 1
        )
        self.longest = max(map(len, pieces))
        self.scores = np.full(
            self.fallback + 1, min(score for _, score in pieces.values()) - 10.0
        )
        self.lengths = np.ones(self.fallback + 1, np.int32)
        self.spellings = [UNKNOWN_SURFACE.encode()] * (self.fallback + 1)
        for text, (piece_id, score) in pieces.items():
            self.scores[piece_id], self.lengths[piece_id], self.spellings[piece_id] = (
                score,
                len(text),
                text.encode(),
            )
        for byte, piece_id in enumerate(byte_ids):
            self.spellings[piece_id] = bytes([byte])
        for piece_id in control_ids:
            self.spellings[piece_id] = b""

        self._merges = (
            _MergeHistory(pieces, self.fallback + 1, self.longest) if is_bpe else None
        )
        self.ids = {
            text: pieces[text][0]
            for text in (self._merges.reachable if is_bpe else pieces)
        }
        self.bigrams = {
            text[start : start + 2] for text in pieces for start in range(len(text) - 1)
        }
        prefixes = sorted(
            {text[:end] for text in self.ids for end in range(1, len(text) + 1)}
        )
        nodes = {"": -1} | {prefix: node for node, prefix in enumerate(prefixes)}
        self._trie = pd.Index(
            [
                nodes[prefix[:-1]] * _NUM_CODE_POINTS + ord(prefix[-1])
                for prefix in prefixes
            ]
        )
        self._trie_pieces = np.array(
            [*(self.ids.get(prefix, -1) for prefix in prefixes), -1], np.int32
        )
        self._trie_roots = np.array(
            [
                nodes.get(chr(code_point), -1)
                for code_point in range(ord(prefixes[-1][0]) + 1)
            ]
            + [-1]
        )

    def edges(self, texts: Characters) -> Edges:
        """Find all piece occurrences by traversing the trie from every position in lockstep until no prefix matches."""
        starts = np.arange(len(texts.points))
        nodes = self._trie_roots[np.minimum(texts.points, len(self._trie_roots) - 1)]
        matches = [
            (
                starts,
                starts,
                np.where(nodes < 0, self.fallback, self._trie_pieces[nodes]),
            )
        ]
        is_last_char = np.diff(texts.owners, append=-1) != 0
        for offset in range(1, self.longest):
            active = np.flatnonzero((nodes >= 0) & ~is_last_char[starts + offset - 1])
            starts = starts[active]
            nodes = self._trie.get_indexer(
                nodes[active] * _NUM_CODE_POINTS + texts.points[starts + offset]
            )
            match_indices = np.flatnonzero((pieces := self._trie_pieces[nodes]) >= 0)
            matches.append(
                (
                    starts[match_indices],
                    starts[match_indices] + offset,
                    pieces[match_indices],
                )
            )
        return Edges(*map(np.concatenate, zip(*matches)))

    def weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return the weight of each piece, given its predecessor in ``prev_pieces``."""
        return (
            np.where(self._merges.allows(prev_pieces, pieces), 0, -np.inf)
            if self._merges
            else self.scores[pieces]
        )


class _MergeHistory:
    """The BPE merge sequence of each piece: every merge's priority, and the leftmost and rightmost symbols before it."""

    def __init__(
        self, pieces: Mapping[str, tuple[int, float]], size: int, max_piece_length: int
    ):
        self.size, self.reachable = size, []
        self.priorities = np.full((size, max_piece_length), -np.inf, np.float32)
        self.leftmost, self.rightmost = np.full(
            (2, size, max_piece_length), size - 1, np.int32
        )
        priority_by_pair = {size * size: -np.inf}
        for text, (piece_id, score) in pieces.items():
            for split in range(1, len(text)):
                if text[:split] in pieces and text[split:] in pieces:
                    priority_by_pair[
                        pieces[text[:split]][0] * size + pieces[text[split:]][0]
                    ] = score
            symbols = list(text)
            for step in range(len(text)):
                self.leftmost[piece_id, step], self.rightmost[piece_id, step] = (
                    pieces[symbols[0]][0],
                    pieces[symbols[-1]][0],
                )
                adjacent_pairs = map("".join, pairwise(symbols))
                if not (
                    candidates := [
                        (pieces[pair][1], -pos)
                        for pos, pair in enumerate(adjacent_pairs)
                        if pair in pieces
                    ]
                ):
                    break
                self.priorities[piece_id, step], neg_pos = max(candidates)
                symbols[-neg_pos : 2 - neg_pos] = [
                    "".join(symbols[-neg_pos : 2 - neg_pos])
                ]
            if len(symbols) == 1:
                self.reachable.append(text)
        self.pairs = np.array(sorted(priority_by_pair))
        self.pair_priorities = np.array(
            [priority_by_pair[pair] for pair in sorted(priority_by_pair)], np.float32
        )

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache of compatibility results, indexed by pair hash and stored as ``2 * pair_key + result``."""
        return np.full(1 << _MEMO_BITS, -1, np.int64)

    def allows(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = left_ids.astype(np.int64) * self.size + right_ids
        slots = (pair_keys.view(np.uint64) * BASE >> (64 - _MEMO_BITS)).view(np.int64)
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            self._memo[slots[misses]] = entries[misses] = (
                2 * new_keys + self._stay_apart(*divmod(new_keys, self.size))
            )[inverse]
        return entries & 1

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is compatible, meaning that no merge crosses the boundary between them.

        Replays the merges of both pieces in priority order, breaking ties leftmost first.
        """
        is_compatible = np.ones(len(left_ids), bool)
        pending = np.arange(len(left_ids))
        left_cursor, right_cursor = (
            pieces * self.priorities.shape[1] for pieces in (left_ids, right_ids)
        )
        while len(pending):
            left_priority = self.priorities.take(left_cursor)
            right_priority = self.priorities.take(right_cursor)
            boundary_keys = self.rightmost.take(left_cursor).astype(
                np.int64
            ) * self.size + self.leftmost.take(right_cursor)
            pair_indices = np.searchsorted(self.pairs, boundary_keys)
            boundary_priority = self.pair_priorities[pair_indices]
            is_compatible[pending] = is_unmerged = (
                (self.pairs[pair_indices] != boundary_keys)
                | (boundary_priority <= left_priority)
                | (boundary_priority < right_priority)
            )
            active = np.flatnonzero(
                is_unmerged & (np.maximum(left_priority, right_priority) > -np.inf)
            )
            left_cursor = left_cursor + (left_priority >= right_priority)
            right_cursor = right_cursor + (left_priority < right_priority)
            pending = pending[active]
            left_cursor = left_cursor[active]
            right_cursor = right_cursor[active]
        return is_compatible
