"""Pre-tokenisation for byte-level BPE: split texts into the words within which merges are applied.

Spark can match any pattern. With the default pattern, however, word boundaries depend only on neighbouring characters,
so a whole Arrow batch is split with a few vectorised comparisons, and the words share the byte buffer of the texts.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from orderbarn.functions.text import literal
from orderbarn.llm.batches import lengths_to_offsets

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Matches the words within which tokens are merged: contractions, letters, digits, other symbols, and whitespace.
SPLIT_PATTERN = (
    f"'(?:{'|'.join(_CONTRACTIONS)})"
    + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Character classes and their ICU UnicodeSet patterns. All other characters are class 0.
_LETTER, _DIGIT, _WHITE = 1, 2, 3
_CHAR_CLASSES = {_LETTER: "[:L:]", _DIGIT: "[:N:]", _WHITE: "[:White_Space:]"}

CodePointRanges = list[tuple[int, int]]


class Splitter(NamedTuple):
    """Two-step splitter: Spark evaluates ``sql``, then ``words_of`` maps each value in a task's batch to a word list."""

    sql: str
    words_of: Callable[[pa.Array], pa.ListArray]


def build_splitter(
    spark: SparkSession, text_expr: str, pattern: str = SPLIT_PATTERN
) -> Splitter:
    """Build a splitter that extracts all matches of ``pattern`` from ``text_expr``, which must be non-null, valid UTF-8."""
    if pattern != SPLIT_PATTERN:
        return Splitter(
            f"regexp_extract_all({text_expr}, {literal(_to_java_regex(spark, pattern))}, 0)",
            lambda words: words,
        )
    return Splitter(
        text_expr,
        partial(
            _split_words,
            {
                char_class: _get_code_point_ranges(spark, set_pattern)
                for char_class, set_pattern in _CHAR_CLASSES.items()
            },
        ),
    )


def _split_words(kinds: Mapping[int, CodePointRanges], texts: pa.Array) -> pa.ListArray:
    class_lookup = np.zeros(0x110000, np.uint8)
    for char_class, ranges in kinds.items():
        for first, last in ranges:
            class_lookup[first : last + 1] = char_class

    # Append a sentinel character to mark the end of the last text.
    with_sentinel = pa.concat_arrays([texts.cast(pa.string()), pa.array(["."])])
    (joined,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(with_sentinel)], with_sentinel), ""
    )
    code_points = np.frombuffer(joined.as_py().encode("utf-32-le"), np.uint32)
    is_word_start = _word_start_mask(
        code_points,
        class_lookup[code_points],
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )

    data = joined.as_buffer()
    is_first_byte = np.zeros(len(data), bool)
    is_first_byte[np.frombuffer(data, np.uint8) & 0xC0 != 0x80] = is_word_start
    word_offsets = np.flatnonzero(is_first_byte).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(), len(word_offsets) - 1, [None, pa.py_buffer(word_offsets), data]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(
            word_offsets, lengths_to_offsets(pc.binary_length(texts).to_numpy())
        ),
        words,
    )


def _word_start_mask(
    code_points: np.ndarray, char_classes: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return a mask of the code points at which a match of ``SPLIT_PATTERN`` starts.

    A match starts where the character class changes, except after a space, and at the last whitespace character before
    non-whitespace. A contraction whose apostrophe starts a word ends right after its suffix.
    """
    is_text_start = np.zeros(len(code_points), bool)
    is_whitespace = char_classes == _WHITE
    is_text_start[text_starts] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-1] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:]
    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start


def _get_code_point_ranges(spark: SparkSession, set_pattern: str) -> CodePointRanges:
    """Return the inclusive code point ranges of a UnicodeSet, using the ICU library bundled with Spark."""
    unicode_set = spark._jvm.com.ibm.icu.text.UnicodeSet(set_pattern)
    return [
        (unicode_set.getRangeStart(i), unicode_set.getRangeEnd(i))
        for i in range(unicode_set.getRangeCount())
    ]


def _to_java_regex(spark: SparkSession, pattern: str) -> str:
    """Extend the pattern to match Unicode whitespace, and letters and digits newer than Java 17.

    The added ranges are only checked for code points that Java treats as unassigned.
    """
    for category in "LN":
        added_ranges = _get_code_point_ranges(spark, f"[[:{category}:]-[:age=13.0:]]")
        ranges_regex = "".join(
            rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in added_ranges
        )
        pattern = pattern.replace(
            rf"\p{{{category}}}", rf"[\p{{{category}}}[\p{{Cn}}&&[{ranges_regex}]]]"
        )
    return f"(?U){pattern}"
