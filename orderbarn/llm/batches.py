"""NumPy views of the Arrow batches that Spark passes to a task, and hashing of words and character n-grams."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The base of the polynomial hashes, which wrap around at 64 bits.
BASE = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to the run index of each element."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def slice_by_budget(lengths: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each with a total length of about ``budget``."""
    bounds = [
        *np.flatnonzero(
            np.diff(lengths_to_offsets(lengths)[:-1] // budget, prepend=-1)
        ).tolist(),
        len(lengths),
    ]
    return map(slice, bounds, bounds[1:])


def split_on_key_change(
    batch: pa.RecordBatch, *keys: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Split a batch wherever any key changes. Keys must not contain nulls."""
    key_changed = np.any(
        [np.diff(key.to_numpy(zero_copy_only=False)) for key in keys], axis=0
    )
    bounds = sorted({0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)})
    return (batch[start:end] for start, end in pairwise(bounds))


def records(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


class TokenBatch:
    """A dictionary-encoded batch of token lists: the ``distinct`` tokens, and each token's dictionary and row index."""

    def __init__(self, lists: pa.ListArray):
        encoded = lists.flatten().dictionary_encode()
        self.distinct: pa.StringArray = encoded.dictionary
        self.numbers: np.ndarray = encoded.indices.to_numpy()
        self.counts: np.ndarray = lists.value_lengths().to_numpy()
        self.rows = lengths_to_parent_indices(self.counts)

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the token values in each row, given one value per distinct token."""
        return np.bincount(self.rows, values[self.numbers], len(self.counts))


class Characters:
    """A batch of strings as one array of code ``points``, with the ``lengths`` and ``offsets`` of the strings."""

    def __init__(self, strings: pa.StringArray):
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.string())), ""
        )
        self.points = np.frombuffer(joined[0].as_py().encode("utf-32-le"), np.uint32)
        self.lengths: np.ndarray = pc.utf8_length(strings).to_numpy()
        self.offsets = lengths_to_offsets(self.lengths)
        self.owners = lengths_to_parent_indices(self.lengths)

    @classmethod
    def of_words(cls, words: pa.StringArray) -> "Characters":
        """Build a batch of words padded with a space on each side, so that n-grams capture word boundaries."""
        return cls(pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", ""))

    def hashes(self) -> np.ndarray:
        """Compute the polynomial hash of each string. Strings must not be empty."""
        powers = BASE ** np.arange(self.lengths.max(initial=0), dtype=np.uint64)
        exponents = self.offsets[1:][self.owners] - 1 - np.arange(len(self.points))
        return np.add.reduceat(self.points * powers[exponents], self.offsets[:-1])

    def ngram_hashes(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index and hash of each n-gram, using the same hash function as ``hashes``."""
        count = max(len(self.points) - ngram_size + 1, 0)
        hashes = np.zeros(count, np.uint64)
        for shift in range(ngram_size):
            hashes *= BASE
            hashes += self.points[shift : shift + count]
        is_within_string = self.owners[:count] == self.owners[ngram_size - 1 :]
        return self.owners[:count][is_within_string], hashes[is_within_string]
