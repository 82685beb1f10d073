"""Byte-level BPE encoding and decoding, producing the same token ids as the tiktoken library.

Texts are split into words (see ``word_split``) and word frequencies are counted. The most frequent words are encoded
once each with Spark's higher-order functions (see ``byte_pair_merges``) and broadcast as a dictionary. The remaining
words are rare, so the same expression encodes them inline. Only word counts are shuffled, never documents or ids.
"""

import json
import os
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderbarn.llm.batches import lengths_to_offsets
from orderbarn.llm.byte_pair_merges import Merges, Ranks, encode_word
from orderbarn.llm.corpus import PACKED_TEXT, with_struct_fields, pack, unpack
from orderbarn.llm.word_split import SPLIT_PATTERN, Splitter, build_splitter
from orderbarn.operators.frames import aggregate
from orderbarn.sources.files import ScratchDir

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
MAX_DICTIONARY_WORDS = 500_000
# Longer words are excluded from the dictionary, which also bounds its size in bytes.
_MAX_ENTRY_LENGTH = 48


def load_ranks(path: str | None = None) -> Ranks:
    """Read a rank file, by default ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``. The file is only needed on the driver."""
    lines = (
        Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary needs a rank for every single byte.")
    return {token: rank for token, rank in ranks.items() if token}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    dictionary_words: int = MAX_DICTIONARY_WORDS,
) -> DataFrame:
    """Tokenise the full ``text``, adding the token ids as an array (``ids``) and as binary (``packed_ids``).

    ``packed_ids`` uses the token file format: little-endian unsigned 32-bit integers. ``dictionary_words`` limits the
    size of the broadcast dictionary and does not affect the ids.

    Null and empty texts produce no ids, and special tokens are encoded as ordinary text. Texts and words may have any
    length; runtime is roughly linear in it. Each input row, including duplicates, produces one output row, and empty
    input produces empty output. Existing ``ids`` and ``packed_ids`` columns are overwritten.
    """
    packed = pack(docs)
    splitter = build_splitter(docs.sparkSession, PACKED_TEXT, pattern)
    merges = Merges(ranks)
    id_bytes = [rank.to_bytes(4, "little") for rank in range(max(ranks.values()) + 1)]

    def encode_packed(word: Column) -> Column:
        """Encode a word as packed ids. Binary is cheaper than an array to broadcast, copy and concatenate."""
        return _concatenate(encode_word(word.cast("binary"), merges), id_bytes)

    with ScratchDir(docs.sparkSession) as scratch:
        frequent_words = _select_frequent_words(
            _count_words(packed, splitter), dictionary_words, scratch
        )
        dictionary = frequent_words.withColumn(
            "ids", encode_packed(F.col("word"))
        ).toArrow()
    lookup_udf = _make_dictionary_lookup(
        docs.sparkSession.sparkContext.broadcast(dictionary), splitter
    )
    encoded_runs = F.transform(
        "runs", lambda run: F.concat(run.known_ids, encode_packed(run.rare_word))
    )
    packed_ids = F.array_join(encoded_runs.cast("array<string>"), "").cast("binary")
    encoded = with_struct_fields(
        packed.withColumn("runs", lookup_udf(F.expr(splitter.sql))),
        F.struct(packed_ids.alias("packed_ids")),
    )
    unpack_ids_udf = F.arrow_udf(_unpack_ids, "array<int>")
    return unpack(
        encoded.withColumn("ids", unpack_ids_udf("packed_ids")),
        ids="ids",
        packed_ids="packed_ids",
    )


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. For ids from ``encode``, the result is the text in UTF-8.

    A null array decodes to empty bytes, and a null or unknown id decodes to U+FFFD.
    """
    token_by_rank = {rank: token for token, rank in ranks.items()}
    return _concatenate(
        ids, [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)]
    )


def _make_dictionary_lookup(
    dictionary: Broadcast, splitter: Splitter
) -> Callable[[Column], Column]:
    """Build a UDF that looks up a text's words in the dictionary and groups them into runs.

    Each run holds the ``known_ids`` of consecutive dictionary words and the next ``rare_word`` (null in the last run).
    """

    @F.arrow_udf("array<struct<known_ids: binary, rare_word: string>>")
    def lookup_words(batch: pa.Array) -> pa.Array:
        word_lists = splitter.words_of(batch)
        words = word_lists.flatten()
        ids = _lookup_packed_ids(words, dictionary.value)
        misses = np.flatnonzero(ids.is_null())
        text_ends = lengths_to_offsets(word_lists.value_lengths().to_numpy())[1:]
        insert_at = np.searchsorted(misses, text_ends)
        run_ends = np.insert(misses, insert_at, text_ends)
        is_last = np.insert(np.zeros(len(misses), bool), insert_at, True)
        offsets = pa.py_buffer(_value_offsets(ids)[np.append(0, run_ends)])
        known_ids = pa.Array.from_buffers(
            pa.binary(), len(run_ends), [None, offsets, ids.buffers()[2]]
        )
        rare_words = words.take(pa.array(run_ends, mask=is_last))
        runs = pa.StructArray.from_arrays(
            [known_ids, rare_words], ["known_ids", "rare_word"]
        )
        return pa.ListArray.from_arrays(np.append(0, np.flatnonzero(is_last) + 1), runs)

    return lookup_words


def _lookup_packed_ids(words: pa.Array, dictionary: pa.Table) -> pa.BinaryArray:
    """Return each word's packed ids, or null if it is not in the dictionary.

    The hash set is built from the batch, which has far fewer distinct words than the dictionary.
    """
    encoded = words.dictionary_encode()
    matched_entries = dictionary.filter(
        pc.is_in(dictionary["word"], encoded.dictionary)
    )
    ids = matched_entries["ids"].cast(pa.binary()).combine_chunks()
    return ids.take(
        pc.index_in(encoded.dictionary, matched_entries["word"].combine_chunks())
    ).take(encoded.indices)


def _unpack_ids(packed: pa.Array) -> pa.Array:
    packed = packed.cast(pa.binary())
    offsets = _value_offsets(packed)
    ids = np.frombuffer(packed.buffers()[2][offsets[0] : offsets[-1]], "<i4")
    return pa.ListArray.from_arrays((offsets - offsets[0]) // 4, ids)


def _value_offsets(values: pa.BinaryArray) -> np.ndarray:
    """Return each value's start offset in the array's data buffer, followed by the end offset of the last value."""
    return np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )


def _concatenate(ids: Column, bytes_by_id: Sequence[bytes | None]) -> Column:
    """Look up the bytes for each id and concatenate them.

    ``array_join`` only accepts strings, but neither it nor the casts inspect the bytes, so binary data is preserved.
    """
    lookup_json = json.dumps(
        [value and b64encode(value).decode() for value in bytes_by_id],
        separators=(",", ":"),
    )
    lookup_table = F.from_json(F.lit(lookup_json), "array<binary>")
    values = F.transform(ids, lambda token_id: F.get(lookup_table, token_id)).cast(
        "array<string>"
    )
    return F.coalesce(
        F.array_join(values, "", "\N{REPLACEMENT CHARACTER}"), F.lit("")
    ).cast("binary")


def _count_words(docs: DataFrame, splitter: Splitter) -> DataFrame:
    """Return partial counts (``uses``) per Arrow batch for each ``word`` short enough for the dictionary."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = (
                splitter.words_of(batch[0]).flatten().value_counts().flatten()
            )
            word_counts = pa.record_batch([words, counts], ["word", "uses"])
            yield word_counts.filter(
                pc.less_equal(pc.binary_length(words), _MAX_ENTRY_LENGTH)
            )

    return docs.selectExpr(f"{splitter.sql} AS text").mapInArrow(
        count_per_batch, "word string, uses bigint"
    )


def _select_frequent_words(
    counts: DataFrame, max_words: int, scratch: ScratchDir
) -> DataFrame:
    """Select at most ``max_words`` distinct words using a frequency cutoff. All words are kept if they fit."""
    bucketed = scratch.stage(
        aggregate(counts, ["word"], "int(8 * log2(sum(uses))) AS grade")
    )
    histogram = sorted(bucketed.groupBy("grade").count().collect(), reverse=True)
    running_totals = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            bucket
            for (bucket, _), total in zip(histogram, running_totals)
            if total > max_words
        ),
        -1,
    )
    num_cores = counts.sparkSession.sparkContext.defaultParallelism
    return bucketed.filter(f"grade > {cutoff}").select("word").repartition(num_cores)
