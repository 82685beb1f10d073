"""Byte-level BPE merges, implemented with Spark higher-order functions over the bytes of one word.

A word starts as single bytes. While any two adjacent parts form a token, the lowest-ranked pair is merged, with ties
going to the leftmost. A token's rank is also its id.

The fold's accumulator is the word's token *boundaries*: one before each part, and one at the end. Each boundary is a
bit-packed integer that holds, from high bits to low, the rank of the merge that would remove it, its byte offset, and
the id of the part after it. The smallest boundary is therefore the next to be removed, and a merge reads no bytes.
"""

import json
from collections.abc import Callable, Mapping
from copy import copy
from itertools import pairwise, product
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

Ranks = Mapping[bytes, int]


def encode_word(word: Column, merges: "Merges") -> Column:
    """Encode a binary word as token ids. A word already in the vocabulary skips merging; an empty word has no ids."""
    min_width = 4 * merges.longest_token
    widths = sorted(
        {min(min_width * 16**step, merges.widest_window) for step in range(9)}
    )

    def encode(word: Column, merges: Merges) -> Column:
        def try_width(ids: Column, width: Column) -> Column:
            return F.coalesce(ids, _encode_in_windows(word, width, merges))

        windowed_ids = F.aggregate(
            F.lit(widths), F.lit(None).cast("array<int>"), try_width
        )
        direct_ids = _let(merges.fold(word), merges.ids)
        length = F.length(word)
        merged_ids = (
            F.when(length > min_width, windowed_ids)
            .when(length > 0, direct_ids)
            .otherwise(F.array())
        )
        if not merges.unreachable:
            return merged_ids
        unreachable_ids = _literal(
            {piece.hex().upper(): [rank] for piece, rank in merges.unreachable},
            "map<string, array<int>>",
        )
        return F.coalesce(unreachable_ids[F.hex(word)], merged_ids)

    return merges.bind(lambda bound: _let(word, lambda word: encode(word, bound)))


class Merges:
    """A BPE merge table, stored as a literal lookup from id pairs to merge ranks, and the fold that applies it.

    No merge crosses a token's boundaries before the token is formed, so it is always built from the same two parts.
    The table only needs that pair for each token. Tokens that merging their own bytes does not produce are
    ``unreachable``.
    """

    def __init__(self, ranks: Ranks):
        self._id_bits = (max(ranks.values()) + 1).bit_length()
        if 3 * self._id_bits > 63:
            raise ValueError(
                "Ranks must lie below 2**21 - 1, so that three of them fit into one number."
            )
        self._rank_shift = 63 - self._id_bits
        # Bit mask for an id. No token has this id, so it is also the sentinel for "no part" and "no merge".
        self._none = (1 << self._id_bits) - 1
        self.longest_token = max(map(len, ranks))
        self.widest_window = (1 << min(self._rank_shift - self._id_bits, 31)) - 1

        splits = {piece: _find_merge_pair(piece, ranks) for piece in ranks}
        self.unreachable = [
            (piece, ranks[piece]) for piece, parts in splits.items() if len(parts) > 2
        ]
        pair_ranks = {
            self._key(*map(ranks.get, parts)): ranks[piece]
            for piece, parts in splits.items()
            if len(parts) == 2
        }
        self._moduli, slots = _build_cuckoo_table(list(pair_ranks))
        self._rank_map = _literal(
            [None if key is None else key + pair_ranks[key] for key in slots],
            "array<bigint>",
        )

        def pack_boundary(piece: bytes) -> int:
            rank = ranks.get(piece, self._none) if len(piece) == 2 else self._none
            return (
                (rank << self._rank_shift)
                + (len(piece) - 1 << self._id_bits)
                + ranks[piece[-1:]]
            )

        # Spark has no bytes-to-integer function, but the high bits of a CRC are a minimal perfect hash for each length.
        by_length = (
            sorted(map(bytes, product(range(256), repeat=length)), key=crc32)
            for length in (1, 2)
        )
        self._first_cuts, self._inner_cuts = (
            _literal([*map(pack_boundary, pieces)], "array<bigint>")
            for pieces in by_length
        )

    def bind(self, body: Callable[["Merges"], Column]) -> Column:
        """Call ``body`` with a copy whose large literals are bound to variables, so each appears once in the plan."""

        def with_variables(rank_map: Column, inner_boundaries: Column) -> Column:
            bound = copy(self)
            bound._rank_map, bound._inner_cuts = rank_map, inner_boundaries
            return body(bound)

        return _let(
            self._rank_map,
            lambda ranks: _let(
                self._inner_cuts, lambda boundaries: with_variables(ranks, boundaries)
            ),
        )

    def fold(self, word: Column) -> Column:
        """Apply all possible merges to a non-empty word and return the remaining boundaries."""
        no_merge = self._none << self._rank_shift
        offset_unit = F.lit(1 << self._id_bits).cast("bigint")

        def look_up_boundary(table: Column, start: Column | int, length: int) -> Column:
            return table[
                F.shiftright(
                    F.crc32(F.substring(word, start + 1, length)), 32 - 8 * length
                )
            ]

        def merge_next(boundaries: Column, _: Column) -> Column:
            return _let(
                F.array_min(boundaries),
                lambda best: F.when(
                    best < no_merge, self._remove(boundaries, best)
                ).otherwise(boundaries),
            )

        def merge_all(gaps: Column) -> Column:
            inner = F.transform(
                gaps,
                lambda _, i: look_up_boundary(self._inner_cuts, i, 2) + i * offset_unit,
            )
            first = look_up_boundary(self._first_cuts, 0, 1)
            last = F.length(word) * offset_unit + (no_merge + self._none)
            return F.aggregate(
                gaps, _concat_arrays(F.array(first), inner, F.array(last)), merge_next
            )

        return _let(F.array_repeat(F.lit(0), F.length(word) - 1), merge_all)

    def ids(self, boundaries: Column) -> Column:
        """Return the token ids of the parts between the boundaries."""
        return F.transform(
            F.slice(boundaries, 1, F.size(boundaries) - 1),
            lambda boundary: self._id(boundary).cast("int"),
        )

    def offset(self, boundary: Column) -> Column:
        return F.shiftright(self._unranked(boundary), self._id_bits).cast("int")

    def _remove(self, boundaries: Column, boundary: Column) -> Column:
        """Apply a merge by removing ``boundary``. Only the two adjacent boundaries need updating."""
        token_id = F.shiftright(boundary, self._rank_shift)
        offset_mask = (1 << self._rank_shift) - 1 - self._none

        def splice(index: Column) -> Column:
            previous, start, end = (
                F.get(boundaries, index + step) for step in (-2, -1, 1)
            )
            neighbours = F.array(
                self._rank(self._id(previous), token_id)
                + start.bitwiseAND(offset_mask)
                + token_id,
                self._rank(token_id, self._id(end)) + self._unranked(end),
            )
            return _concat_arrays(
                F.slice(boundaries, 1, index - 1),
                neighbours,
                F.slice(boundaries, index + 3, F.size(boundaries)),
            )

        return _let(F.array_position(boundaries, boundary).cast("int") - 1, splice)

    def _rank(self, left: Column, right: Column) -> Column:
        """Look up the merge rank of two ids, shifted into a boundary's high bits.

        XORing a slot with its own key yields the rank; any other key yields a value above the "no merge" sentinel.
        """

        def look_up(key: Column) -> Column:
            slots = (self._rank_map[key % modulus] for modulus in self._moduli)
            return F.least(*(slot.bitwiseXOR(key) for slot in slots), F.lit(self._none))

        return F.shiftleft(_let(self._key(left, right), look_up), self._rank_shift)

    def _key[Id: (int, Column)](self, left: Id, right: Id) -> Id:
        return left * (1 << 2 * self._id_bits) + right * (1 << self._id_bits)

    def _id(self, boundary: Column) -> Column:
        return boundary.bitwiseAND(self._none)

    def _unranked(self, boundary: Column) -> Column:
        return boundary.bitwiseAND((1 << self._rank_shift) - 1)


def _find_merge_pair(piece: bytes, ranks: Ranks) -> list[bytes]:
    """Merge a token's bytes until only two parts remain or no further merge applies."""
    parts = [bytes([byte]) for byte in piece]
    while len(parts) > 2:
        candidates = [
            (ranks[left + right], i)
            for i, (left, right) in enumerate(pairwise(parts))
            if left + right in ranks
        ]
        if not candidates:
            break
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


def _build_cuckoo_table(keys: list[int]) -> tuple[tuple[int, int], list[int | None]]:
    """Build a cuckoo hash table, because lookups in Spark's built-in maps take linear time.

    Returns two moduli and the slots. Each key is stored at ``key % modulus`` for one of the moduli.
    """
    size = 5 * len(keys) // 2 + 3
    while True:
        first_modulus = size | 1
        second_modulus = (size - size // 16 - 2) | 1
        slots: list[int | None] = [None] * first_modulus
        for key in keys:
            index = key % first_modulus
            for _ in range(100):
                key, slots[index] = slots[index], key
                if key is None:
                    break
                index = (
                    key % second_modulus
                    if index == key % first_modulus
                    else key % first_modulus
                )
            else:
                break
        else:
            return (first_modulus, second_modulus), slots
        size += size // 32 + 2


def _encode_in_windows(word: Column, width: Column, merges: Merges) -> Column:
    """Encode a long word in linear time, or return null if the windows are too narrow to guarantee an exact result.

    Each window is merged independently and emits the tokens in its first half; the next window starts after them. A
    token sequence is the encoding of its text if and only if every adjacent pair is the encoding of that pair's text.
    The result is therefore exact if each window starts with the token that the previous window had at that position.
    """

    def accept_window(state: Column, boundaries: Column) -> Column:
        is_last = F.length(word) - state.start <= width
        matches_previous = F.coalesce(
            state.expected == merges.offset(F.get(boundaries, 1)), F.lit(True)
        )

        def build_next_state(accepted: Column) -> Column:
            end = merges.offset(F.get(accepted, F.size(accepted) - 1))
            return _record(
                start=state.start + end,
                expected=merges.offset(F.get(boundaries, F.size(accepted))) - end,
                parts=F.concat(state.parts, F.array(merges.ids(accepted))),
            )

        return F.when(
            matches_previous,
            _let(
                F.filter(
                    boundaries,
                    lambda boundary: is_last | (merges.offset(boundary) <= width / 2),
                ),
                build_next_state,
            ),
        )

    def advance_window(state: Column, _: Column) -> Column:
        merged = _let(F.substring(word, state.start + 1, width), merges.fold)
        return F.when(
            state.start < F.length(word),
            _let(merged, lambda boundaries: accept_window(state, boundaries)),
        ).otherwise(state)

    initial_state = _record(
        start=F.lit(0),
        expected=F.lit(None).cast("int"),
        parts=F.array().cast("array<array<int>>"),
    )
    # No token is longer than a quarter of a window, so each window advances by at least that much.
    steps = F.sequence(F.lit(0), (F.length(word) / width * 4).cast("int"))
    return F.flatten(F.aggregate(steps, initial_state, advance_window).parts)


def _literal(value: object, schema: str) -> Column:
    """Build a large literal from a single JSON string, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), schema)


def _concat_arrays(*arrays: Column) -> Column:
    """Concatenate arrays with ``flatten``, because ``concat`` is several times slower inside a lambda."""
    return F.flatten(F.array(*arrays))


def _record(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``. Unlike ``transform``, an empty ``aggregate`` avoids a copy."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)
