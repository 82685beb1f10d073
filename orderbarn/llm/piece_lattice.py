"""Batched Viterbi decoding over a lattice of subword pieces, in the max-plus semiring.

The state at a chunk boundary consists of the last piece that starts before the boundary and its overhang: the number of
characters it extends past the boundary. States are encoded as ``piece * longest + overhang``. A chunk's transfer matrix
holds the best score from each entry state to each exit state, as ``matrix[entry][exit]``; unreachable pairs are omitted.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, count, pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderbarn.llm.batches import Characters, lengths_to_offsets, slice_by_budget
from orderbarn.llm.piece_vocabulary import Edges, Vocabulary

Matrix = dict[int, dict[int, float]]

_LATTICE_CHARACTERS = 1 << 17
_CACHE_BYTES = 12 << 20
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


class ViterbiSegmenter:
    """Finds each text's best segmentation. Pieces never cross word boundaries, so results are cached per word."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._words = pa.array([], pa.string())
        self._paths = pa.array([], pa.list_(pa.int32()))

    def trace(self, texts: pa.StringArray) -> pa.ListArray:
        words, text_offsets = _split_words(texts)
        encoded_words = words.dictionary_encode()
        path_indices = (
            pc.index_in(encoded_words.dictionary, self._words)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        uncached_words = encoded_words.dictionary.filter(path_indices < 0)
        path_indices[path_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        batches = slice_by_budget(
            pc.utf8_length(uncached_words).to_numpy(), _LATTICE_CHARACTERS
        )
        paths = pa.concat_arrays(
            [
                self._paths,
                *(
                    _segment_words(self._vocabulary, uncached_words[batch])
                    for batch in batches
                ),
            ]
        )
        # Frequent words tend to appear first, so a full cache stops accepting entries instead of evicting them.
        if self._paths.nbytes < _CACHE_BYTES:
            self._words, self._paths = (
                pa.concat_arrays([self._words, uncached_words]),
                paths,
            )
        word_paths = paths.take(path_indices[encoded_words.indices])
        return pa.ListArray.from_arrays(
            word_paths.offsets.take(text_offsets), word_paths.values
        )


def compute_transfer_matrices(
    vocabulary: Vocabulary, chunks: list[tuple[str, str, str]]
) -> list[Matrix]:
    """Compute each chunk's transfer matrix, up to an additive constant.

    Each chunk is a ``(before, body, after)`` tuple, with ``longest`` characters of context on either side of the body.
    """
    trimmed_chunks = [
        (before, _drop_interior_segments(vocabulary, body), after)
        for before, body, after in chunks
    ]
    matrices: dict[tuple[str, str, str], Matrix] = {
        chunk: {} for chunk in trimmed_chunks
    }
    sequences = [
        (chunk, *state)
        for chunk in matrices
        for state in _entry_states(vocabulary, chunk[0], "".join(chunk[1:]))
    ]
    body_lengths = np.array(
        [len(body) - overhang for (_, body, _), _, overhang in sequences]
    )
    for batch in slice_by_budget(
        body_lengths + vocabulary.longest, _LATTICE_CHARACTERS
    ):
        texts = Characters(
            pa.array(
                [
                    (body + after)[overhang:]
                    for (_, body, after), _, overhang in sequences[batch]
                ]
            )
        )
        entry_pieces = np.array([piece for _, piece, _ in sequences[batch]], np.int32)
        starts = texts.offsets[:-1]
        edges = vocabulary.edges(texts)
        char_offsets = np.arange(len(texts.points)) - starts[texts.owners]
        is_in_body = char_offsets < body_lengths[batch][texts.owners]
        best_scores, last_pieces = _viterbi_forward(
            vocabulary,
            edges.take(is_in_body[edges.firsts]),
            char_offsets,
            entry_pieces[texts.owners],
        )
        for (chunk, piece, overhang), start, length, end in zip(
            sequences[batch], starts, body_lengths[batch], texts.offsets[1:]
        ):
            # An entry piece that ends the text leaves nothing to decode, so it is also the exit piece.
            exits = (
                zip(
                    last_pieces[start + length - 1 : end],
                    best_scores[start + length - 1 : end],
                )
                if length
                else [(piece, 0)]
            )
            matrices[chunk][piece * vocabulary.longest + overhang] = {
                int(exit_piece) * vocabulary.longest + exit_overhang: float(score)
                for exit_overhang, (exit_piece, score) in enumerate(exits)
                if score > -inf
            }
    return [matrices[chunk] for chunk in trimmed_chunks]


def max_plus(first: Matrix, second: Matrix) -> Matrix:
    """Return the max-plus product of the transfer matrices of two adjacent spans. The operation is associative."""
    product: Matrix = {entry_state: {} for entry_state in first}
    for entry_state, row in first.items():
        for mid_state, first_score in row.items():
            for exit_state, second_score in second.get(mid_state, {}).items():
                product[entry_state][exit_state] = max(
                    first_score + second_score,
                    product[entry_state].get(exit_state, -inf),
                )
    return product


def best_states(matrices: list[Matrix]) -> list[int]:
    """Return the best path's state before each chunk and after the last, using a tree reduction and backtracking."""
    levels = [matrices]
    while len(levels[-1]) > 1:
        levels.append([reduce(max_plus, pair) for pair in batched(levels[-1], 2)])
    ((start_state, exit_scores),) = levels.pop()[0].items()
    states = [start_state, max(exit_scores, key=exit_scores.get)]
    for level in reversed(levels):
        refined_states = []
        for (first, *rest), entry_state, exit_state in zip(
            batched(level, 2), states, states[1:]
        ):
            refined_states.append(entry_state)
            for second in rest:
                path_scores = {
                    mid_state: score + second[mid_state].get(exit_state, -inf)
                    for mid_state, score in first[entry_state].items()
                }
                refined_states.append(max(path_scores, key=path_scores.get))
        states = [*refined_states, states[-1]]
    return states


def _split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words, keeping leading spaces. Return the words and each text's offset into that array."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.string())), ""
    )[0].as_buffer()
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries.astype(np.int32)), data
    )
    return words, np.searchsorted(boundaries, offsets)


def _entry_states(
    vocabulary: Vocabulary, left_context: str, remaining_text: str
) -> Iterator[tuple[int, int]]:
    if left_context[-1:] not in vocabulary.ids:
        yield vocabulary.fallback, 0
    for lookback in range(1, len(left_context) + 1):
        for overhang in range(
            min(vocabulary.longest - lookback, len(remaining_text)) + 1
        ):
            if (
                piece := vocabulary.ids.get(
                    left_context[-lookback:] + remaining_text[:overhang]
                )
            ) is not None:
                yield piece, overhang


def _drop_interior_segments(vocabulary: Vocabulary, body: str) -> str:
    """Replace the text between the first and last split points with a single out-of-vocabulary character.

    No piece spans a split point, so every path passes through it and the dropped text adds the same score to all paths.
    """

    def find_split_points(positions: range) -> Iterator[int]:
        return (
            pos
            for pos in positions
            if body[pos - 1 : pos + 1] not in vocabulary.bigrams
        )

    if (first_split := next(find_split_points(range(1, len(body))), None)) is None:
        return body
    oov_char = next(
        character for character in map(chr, count()) if character not in vocabulary.ids
    )
    return (
        body[:first_split]
        + oov_char
        + body[next(find_split_points(range(len(body) - 1, 0, -1))) :]
    )


def _viterbi_forward(
    vocabulary: Vocabulary,
    edges: Edges,
    char_offsets: np.ndarray,
    entry_pieces: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and last piece of the best path ending at each character.

    All sequences are processed in lockstep. For each character, ``char_offsets`` holds its offset within its sequence
    and ``entry_pieces`` holds that sequence's entry piece.
    """
    best_scores = np.full(len(char_offsets), -inf)
    last_pieces = np.full(len(char_offsets), vocabulary.fallback, np.int32)
    edge_steps = char_offsets.astype(np.min_scalar_type(char_offsets.max(initial=0)))[
        edges.firsts
    ]
    edges = edges.take(np.argsort(edge_steps, kind="stable"))
    for start, end in pairwise(lengths_to_offsets(np.bincount(edge_steps))):
        edge_starts, edge_ends, pieces = edges.take(slice(start, end))
        prev_scores, prev_pieces = (
            (best_scores[edge_starts - 1], last_pieces[edge_starts - 1])
            if start
            else (0, entry_pieces[edge_starts])
        )
        candidate_scores = prev_scores + vocabulary.weights(prev_pieces, pieces)
        improved = np.flatnonzero(candidate_scores > best_scores[edge_ends])
        best_scores[edge_ends[improved]], last_pieces[edge_ends[improved]] = (
            candidate_scores[improved],
            pieces[improved],
        )
    return best_scores, last_pieces


def _segment_words(vocabulary: Vocabulary, words: pa.StringArray) -> pa.ListArray:
    """Split words at positions that no piece spans, then run the Viterbi forward pass and backtrack on each segment."""
    texts = Characters(words)
    edges = vocabulary.edges(texts)
    positions = np.arange(len(texts.points))
    np.maximum.at(max_edge_ends := positions.copy(), edges.firsts, edges.lasts)
    ends = np.flatnonzero(np.maximum.accumulate(max_edge_ends) == positions)
    starts = np.concatenate([[0], ends[:-1] + 1])
    char_offsets = positions - np.repeat(starts, ends + 1 - starts)
    _, last_pieces = _viterbi_forward(
        vocabulary,
        edges,
        char_offsets,
        np.broadcast_to(vocabulary.fallback, len(positions)),
    )

    token_counts = np.zeros(len(positions), np.int64)
    while len(ends):
        token_counts[ends] = 1
        ends = ends - vocabulary.lengths[last_pieces[ends]]
        starts, ends = starts[ends >= starts], ends[ends >= starts]
    oov_positions = np.flatnonzero(token_counts & (last_pieces == vocabulary.fallback))
    token_counts[oov_positions] += np.searchsorted(
        _UTF8_LENGTH_BOUNDARIES, texts.points[oov_positions], side="right"
    )
    oov_bytes = np.frombuffer(
        texts.points[oov_positions].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ids = np.repeat(last_pieces, token_counts)
    ids[ids == vocabulary.fallback] = vocabulary.byte_ids[oov_bytes]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(token_counts)[texts.offsets].astype(np.int32), ids
    )
