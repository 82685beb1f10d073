"""Language identification by words first, and by character n-grams for unknown words.

After Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016). A word that some
language knows scores its log frequency in each. Any other word scores the mean log frequency of its known n-grams, at
the greatest length for which it has some. What a language lacks scores a floor there.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.functions.text import literal, literals
from orderbarn.llm.batches import (
    Characters,
    TokenBatch,
    lengths_to_offsets,
    ranges,
    records,
    slice_by_budget,
)
from orderbarn.llm.corpus import TEXT, pack, unpack
from orderbarn.operators.frames import aggregate, broadcast_if_small, join_aggregate
from orderbarn.sources.feeds import union_feeds
from orderbarn.sources.files import ScratchDir, stage

UNDETERMINED = "und"

_WORD = r"\p{L}[\p{L}\p{M}]*"
_WORDS = f"regexp_extract_all(lower({TEXT}), {literal(_WORD)}, 0)"
# Whole words are stored as features of this size.
_WHOLE = 0
_TEXT_HASH = "xxhash64(text) AS text_hash"
# Multiples of a power of two add up exactly, so a score does not depend on the order in which a shuffle delivers them.
_ON_GRID = f"rint({{}} * {2**26}) / {2**26}"
# Longer words are never held in memory, which bounds those in bytes as well.
_LONGEST_COMMON_WORD = 32
_BLOCK_GAINS = 1 << 18


class CommonWords:
    """The words held in memory, by hash: each language that has one, and how far above the floor it scores there."""

    def __init__(self, words: pa.Table, language_count: int):
        hashes = Characters(words["word"].combine_chunks()).hashes()
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.languages = words["lang_no"].to_numpy()[order]
        self.gains = words["gain"].to_numpy()[order]
        self.language_count = language_count

    def score(self, words: pa.ListArray) -> pa.StructArray:
        """For each text, the ``totals`` of its common words by language, and all its ``other_words``."""
        tokens = TokenBatch(words)
        hashes = Characters(tokens.distinct).hashes()
        starts = np.searchsorted(self.hashes, hashes)
        counts = np.searchsorted(self.hashes, hashes, side="right") - starts
        is_common = counts > 0
        totals = np.zeros((len(words), self.language_count))
        for block in slice_by_budget(counts[tokens.numbers], _BLOCK_GAINS):
            numbers = tokens.numbers[block]
            entries = ranges(starts[numbers], counts[numbers])
            rows = np.repeat(tokens.rows[block], counts[numbers])
            cells = rows * self.language_count + self.languages[entries]
            totals += np.bincount(cells, self.gains[entries], totals.size).reshape(
                totals.shape
            )
        others = tokens.distinct.take(tokens.numbers[~is_common[tokens.numbers]])
        other_words = pa.ListArray.from_arrays(
            lengths_to_offsets(tokens.row_sums(~is_common).astype(int)), others
        )
        return records(
            has_words=tokens.counts > 0, totals=totals.tolist(), other_words=other_words
        )


@dataclass(frozen=True)
class LanguageModel:
    """The languages, from the most words to the fewest, and how far above the floor every feature scores in them.

    ``words`` has a ``gain`` by ``word`` and ``lang_no``, and ``ngrams``, by size in order of backoff, the same by
    ``ngram``; one row of each n-gram ``is_first``. A language that lacks a feature has no row for it, so rows are
    narrow however many languages there are. The tables last as long as the application.
    """

    languages: list[str]
    common: CommonWords | None
    words: DataFrame | None
    ngrams: dict[int, DataFrame]


def train_language_model(
    docs: DataFrame, longest_ngram: int = 4, max_features: int = 5_000_000
) -> LanguageModel:
    """Count the words and n-grams of all documents that have a ``lang`` and a ``text``. The model keeps them all.

    At most ``max_features`` counts of common words are also held in memory, which spares those words a join and
    changes no score. The floor is a tenth of the least frequency that a feature can have. Without any labelled word, as
    in an empty table, the model knows no language.
    """
    sizes = [_WHOLE, *range(longest_ngram, 0, -1)]
    labelled = docs.filter("lang IS NOT NULL").selectExpr(
        "lang", f"explode({_WORDS}) AS word"
    )
    words = stage(aggregate(labelled, ["lang", "word"], "count(*) AS uses")).withColumn(
        "size", F.lit(_WHOLE)
    )
    ngrams = stage(_count_ngrams(words, sizes[1:]))
    totals = stage(
        aggregate(union_feeds(words, ngrams), ["lang", "size"], "sum(uses) AS total")
    )
    largest_first = totals.orderBy(F.desc("total"), "lang").collect()
    if not (languages := [row.lang for row in largest_first if row.size == _WHOLE]):
        return LanguageModel([], None, None, {})

    least = len(languages) * max(len(sizes), len(languages)) / max_features
    gain = (
        _ON_GRID.format(f"ln(uses / total / {0.1 / largest_first[0].total}D)")
        + " AS gain"
    )
    numbered = F.broadcast(
        totals.selectExpr(
            "*", f"array_position(array({literals(languages)}), lang) - 1 AS lang_no"
        )
    )
    words, ngrams = (
        counts.join(numbered, ["lang", "size"]).selectExpr("*", gain)
        for counts in (words, ngrams)
    )
    frequent = words.filter(
        f"uses / total >= {least}D AND length(word) <= {_LONGEST_COMMON_WORD}"
    ).select("word")
    common = (
        words.join(F.broadcast(frequent), "word", "left_semi")
        .select("word", "lang_no", "gain")
        .toArrow()
    )
    is_first = "lang_no = min(lang_no) OVER (PARTITION BY ngram) AS is_first"
    by_ngram = stage(ngrams.selectExpr("size", "ngram", "lang_no", "gain", is_first))
    by_size = {
        size: by_ngram.filter(f"size = {size}").drop("size") for size in sizes[1:]
    }
    all_words = words.select("word", "lang_no", "gain")
    return LanguageModel(
        languages, CommonWords(common, len(languages)), all_words, by_size
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language among the learned ones, from ``text`` alone.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model knows no language. Ties
    go to the language with more training words. Every word of a text counts, however long that is. No row is added or
    dropped, an empty table gives an empty one, and input columns with the two names are replaced. Common words are
    scored where they are read; the others are joined to the model's tables.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    common = model.common
    fields = "has_words boolean, totals array<double>, other_words array<string>"
    score = F.arrow_udf(lambda words: common.score(words), fields)
    scored = docs.select(F.expr(_TEXT_HASH), score(F.expr(_WORDS)).alias("found"))
    with ScratchDir(docs.sparkSession) as scratch:
        texts = scratch.stage(
            scored.selectExpr(
                "monotonically_increasing_id() AS text_no", "text_hash", "found.*"
            )
        )
        in_memory = texts.selectExpr(
            "text_no",
            "text_hash",
            "has_words",
            "posexplode(totals) AS (lang_no, total)",
        )
        in_memory = in_memory.filter("has_words AND (total > 0 OR lang_no = 0)")
        parts = union_feeds(in_memory, _score_other_words(texts, model, scratch))
        verdicts = stage(_predict_from_totals(parts, model.languages))
    judged = pack(docs, _TEXT_HASH).join(
        broadcast_if_small(verdicts), "text_hash", "left"
    )
    return unpack(
        judged,
        lang_pred=f"nvl(verdict.lang, '{UNDETERMINED}')",
        score="nvl(verdict.score, 0D)",
    )


def _predict_from_totals(parts: DataFrame, languages: list[str]) -> DataFrame:
    """The ``verdict`` for each ``text_hash``, from the parts of its totals. A language without any has the total 0."""
    summed = aggregate(
        parts,
        ["text_no", "lang_no"],
        "max(text_hash) AS text_hash",
        "sum(total) AS total",
    )
    ranked = "sort_array(collect_list(struct(-total AS lack, int(lang_no) AS lang_no))) AS ranked"
    by_text = aggregate(summed, ["text_no"], "max(text_hash) AS text_hash", ranked)
    unlisted = f"({len(languages)} - size(ranked)) * exp(ranked[0].lack)"
    odds = f"aggregate(ranked, {unlisted}, (odds, other) -> odds + exp(ranked[0].lack - other.lack))"
    verdict = f"struct(array({literals(languages)})[ranked[0].lang_no] AS lang, 1 / {odds} AS score)"
    return aggregate(by_text, ["text_hash"], f"min({verdict}) AS verdict")


def _score_other_words(
    texts: DataFrame, model: LanguageModel, scratch: ScratchDir
) -> DataFrame:
    """What ``other_words`` add to the ``total`` of each ``text_no`` and ``lang_no``."""
    words = texts.selectExpr("text_no", "explode(other_words) AS word").join(
        model.words, "word", "left"
    )
    keys = ["text_no", "lang_no", "IF(gain IS NULL, word, NULL) AS word"]
    looked_up = scratch.stage(
        aggregate(words, keys, "count(*) AS uses", "sum(gain) AS total")
    )
    parts = [looked_up.filter("word IS NULL").select("text_no", "lang_no", "total")]
    unseen = looked_up.filter("word IS NOT NULL").select("text_no", "word", "uses")
    if backed_off := list(
        _back_off(scratch.stage(unseen.select("word").distinct()), model, scratch)
    ):
        scored = join_aggregate(unseen, union_feeds(*backed_off), ["word"], "inner")
        parts.append(scored.selectExpr("text_no", "lang_no", "uses * gain AS total"))
    return union_feeds(*parts)


def _back_off(
    unseen: DataFrame, model: LanguageModel, scratch: ScratchDir
) -> Iterator[DataFrame]:
    """The ``gain`` by ``lang_no`` of each distinct unseen ``word``, from its longest known n-grams."""
    for size, gains in model.ngrams.items():
        if unseen.isEmpty():
            return
        ngrams = unseen.selectExpr(
            "word", f"explode_outer({_ngrams('word', size)}) AS ngram"
        )
        found = ngrams.join(broadcast_if_small(gains), "ngram", "left")
        sums = aggregate(
            found,
            ["word", "lang_no"],
            "sum(gain) AS summed",
            "count_if(is_first) AS known",
        )
        sums = scratch.stage(
            sums.withColumn("known", F.expr("sum(known) OVER (PARTITION BY word)"))
        )
        yield sums.filter("summed > 0").selectExpr(
            "word", "lang_no", f"{_ON_GRID.format('summed / known')} AS gain"
        )
        unseen = sums.filter("known = 0")


def _ngrams(word: str, size: int) -> str:
    return f"regexp_extract_all(' ' || {word} || ' ', '(?=(.{{{size}}})).', 1)"


def _count_ngrams(words: DataFrame, sizes: list[int]) -> DataFrame:
    """N-grams are cut from each distinct word once, and weighted by its uses."""
    by_size = ", ".join(_ngrams("word", size) for size in sizes)
    ngrams = words.selectExpr("lang", "uses", f"explode(concat({by_size})) AS ngram")
    return aggregate(ngrams, ["lang", "ngram"], "sum(uses) AS uses").selectExpr(
        "*", "length(ngram) AS size"
    )
