"""SentencePiece encoding and decoding, using a parallel scan to encode large documents.

A document is split into fixed-length chunks, regardless of token boundaries, and the chunks are distributed across the
cluster. Each yields a max-plus transfer matrix between the states at its two boundaries. The product of a document's
matrices determines the state at every boundary, so each chunk can trace its part of the best path independently. A
single-chunk document has no boundaries to resolve, so it is encoded without a shuffle.
"""

import os
from collections.abc import Callable
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderbarn.functions.arrays import bind
from orderbarn.llm.batches import lengths_to_offsets, records
from orderbarn.llm.corpus import with_struct_fields, pack, unpack
from orderbarn.llm.piece_lattice import (
    ViterbiSegmenter,
    best_states,
    compute_transfer_matrices,
)
from orderbarn.llm.piece_vocabulary import SPACE_MARK, Vocabulary
from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.sources.files import stage

DEFAULT_MODEL = "piece_bpe_32k.model"
CHUNK_CHARACTERS = 1 << 15

_NORMALISED_TEXT = f"IF(nvl(doc.text, '') = '', '', ' ' || replace(make_valid_utf8(doc.text), '{SPACE_MARK}', ' '))"
_MATRIX_ARROW_TYPE = pa.map_(pa.int32(), pa.map_(pa.int32(), pa.float64()))


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Load a model file, by default ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``. Only the driver needs the file.

    The model must use byte fallback, prepend a space to the text, and apply no other normalisation.
    """
    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if (
        not all(map(model.is_byte, byte_ids))
        or model.normalize("Ａ  b\t").replace(SPACE_MARK, " ") != " Ａ  b\t"
    ):
        raise ValueError(
            "Only lossless models are supported: with byte fallback and without normalisation."
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = (
        piece_id
        for piece_id in ids
        if not any(is_special(piece_id) for is_special in special_checks)
    )
    pieces = {
        model.id_to_piece(i).replace(SPACE_MARK, " "): (i, model.get_score(i))
        for i in normal_ids
    }
    # BPE stores ranks as scores, which are integers; a unigram model's log probabilities are not.
    is_bpe = all(score.is_integer() for _, score in pieces.values())
    return Vocabulary(pieces, byte_ids, is_bpe, list(filter(model.is_control, ids)))


def encode(
    docs: DataFrame, vocabulary: Vocabulary, chunk_characters: int = CHUNK_CHARACTERS
) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``. For a BPE model they match SentencePiece at any chunk length.

    A null or empty text has no ids. As in SentencePiece, ``▁`` is treated as a space and ``<s>`` as plain text.
    Returns one row per input row, so empty input gives empty output. Duplicate large texts are encoded only once.
    An existing ``ids`` column is overwritten.
    """
    return unpack(
        _encode_documents(
            docs, vocabulary, chunk_characters, lambda ids: F.struct(ids.alias("ids"))
        ),
        ids="ids",
    )


def encode_verified(
    docs: DataFrame, vocabulary: Vocabulary, chunk_characters: int = CHUNK_CHARACTERS
) -> DataFrame:
    """Like ``encode``, but also add ``round_trip``: whether the ids decode to the input text, treating null as empty.

    Decoding runs in the same Python worker as encoding, whereas ``decode`` would need a second worker per task.
    An existing ``round_trip`` column is overwritten.
    """
    decode_ids = partial(_decode_ids, pa.array(vocabulary.spellings))
    decode_udf = F.arrow_udf(
        lambda ids: records(ids=ids, spelling=decode_ids(ids)),
        "ids array<int>, spelling binary",
    )
    encoded = _encode_documents(docs, vocabulary, chunk_characters, decode_udf)
    return unpack(encoded, ids="ids", round_trip="spelling = binary(nvl(doc.text, ''))")


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text. This inverts ``encode``, except that ``▁`` becomes a space.

    A null array decodes to an empty string, a null or unknown id to `` ⁇ ``, and invalid UTF-8 to U+FFFD.
    """
    decode_ids = partial(_decode_ids, pa.array(vocabulary.spellings))
    return F.make_valid_utf8(
        F.arrow_udf(lambda lists: decode_ids(lists), "binary")(ids).cast("string")
    )


def _encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_characters: int,
    to_struct: Callable[[Column], Column],
) -> DataFrame:
    """Pack and encode the documents, adding the fields of the struct that ``to_struct`` builds from their ids."""
    if chunk_characters < vocabulary.longest:
        raise ValueError(
            f"A chunk must hold the longest piece, of {vocabulary.longest} characters."
        )
    segmenter = ViterbiSegmenter(vocabulary)
    encode_udf = F.arrow_udf(lambda texts: segmenter.trace(texts), "array<int>")
    packed = pack(docs)
    is_large = F.expr(f"nvl(length(doc.text), 0) >= {chunk_characters}")
    small_encoded = with_struct_fields(
        packed.filter(~is_large), to_struct(encode_udf(F.expr(_NORMALISED_TEXT)))
    )

    large_docs = stage(
        packed.filter(is_large).selectExpr(
            "doc", "unhex(sha2(doc.text, 256)) AS digest"
        )
    )
    chunks = stage(_split_into_chunks(large_docs, chunk_characters, vocabulary.longest))
    resolved_chunks = chunks.join(
        _resolve_chunk_boundaries(chunks, vocabulary), ["digest", "number"]
    )
    aligned_text = F.expr(
        "substring(body || after, entry + 1, length(body) + exit - entry)"
    )
    encoded_chunks = resolved_chunks.select(
        "digest",
        F.struct("number", encode_udf(aligned_text).alias("ids")).alias("part"),
    )
    token_ids = aggregate(
        encoded_chunks, ["digest"], "flatten(sort_array(collect_list(part)).ids) AS ids"
    )
    return small_encoded.union(
        with_struct_fields(
            join_aggregate(large_docs, token_ids, ["digest"]).drop("digest"),
            to_struct(F.col("ids")),
        )
    )


def _split_into_chunks(
    large_docs: DataFrame, chunk_size: int, overlap: int
) -> DataFrame:
    """Split texts into deduplicated chunks keyed by ``digest`` and ``number``, with context around each ``body``."""
    before, after = (f"nvl(get(bodies, number {sign} 1), '')" for sign in "-+")
    chunk = f"struct(number, right({before}, {overlap}) AS before, body, left({after}, {overlap}) AS after)"
    bodies = f"regexp_extract_all({_NORMALISED_TEXT}, '(?s).{{1,{chunk_size}}}+', 0)"
    chunks = bind("bodies", bodies, f"transform(bodies, (body, number) -> {chunk})")
    return large_docs.selectExpr("digest", f"inline({chunks})").distinct()


def _resolve_chunk_boundaries(chunks: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute ``entry`` and ``exit``: how many characters the best path's pieces extend past each chunk's boundaries."""

    def compute_matrices(*columns: pa.Array) -> pa.Array:
        return pa.array(
            compute_transfer_matrices(
                vocabulary, list(zip(*(texts.to_pylist() for texts in columns)))
            ),
            _MATRIX_ARROW_TYPE,
        )

    def find_best_states(doc_matrices: pa.Array) -> pa.Array:
        return pa.array(
            map(best_states, doc_matrices.to_pylist(maps_as_pydicts="strict")),
            pa.list_(pa.int32()),
        )

    matrix = F.arrow_udf(compute_matrices, "map<int, map<int, double>>")(
        "before", "body", "after"
    )
    parts = chunks.select(
        "digest", F.struct("number", matrix.alias("matrix")).alias("part")
    )
    matrices_expr = "array_sort(collect_list(part), (one, other) -> one.number - other.number).matrix AS matrices"
    states = aggregate(parts, ["digest"], matrices_expr).withColumn(
        "states", F.arrow_udf(find_best_states, "array<int>")("matrices")
    )
    offsets_expr = f"struct(number, states[number] % {vocabulary.longest} AS entry, state % {vocabulary.longest} AS exit)"
    return states.selectExpr(
        "digest",
        f"inline(transform(slice(states, 2, size(states)), (state, number) -> {offsets_expr}))",
    )


def _decode_ids(spellings: pa.BinaryArray, lists: pa.ListArray) -> pa.BinaryArray:
    ids, unk_id = lists.flatten(), len(spellings) - 1
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, unk_id)), ids, unk_id
    ).fill_null(unk_id)
    offsets = pa.array(
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()), pa.int32()
    )
    texts = pc.binary_join(
        pa.ListArray.from_arrays(offsets, spellings.take(valid_ids)), b""
    )
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
    )
