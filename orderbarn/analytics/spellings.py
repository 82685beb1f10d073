"""Find product name variants (width, case, spacing or prefix) that split one product in an owner's product chart.

This is an exact similarity join using prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008). With each name's bigrams sorted from rare to common, two similar names must share one of their first
few. Only those are used as join keys, so a bigram found in most of an owner's names generates no candidate pairs.
Names that share a rare bigram by chance, such as serial numbers, are pruned inside the join using a 64-bit bitmap of
their bigrams (Sandes et al., "Bitmap Filter", 2017).
"""

from decimal import Decimal

from pyspark.sql import DataFrame

from orderbarn.functions.text import WHITE_SPACE, literal, nfkc
from orderbarn.operators.frames import aggregate, compute_once, join_aggregate
from orderbarn.sources.files import stage

# Salt bigrams that occur in more than this many names, spreading their pairs over several tasks to reduce skew.
_NAMES_PER_SALT = 1000


def find_similar_product_names(
    orders: DataFrame, items: DataFrame, threshold: Decimal = Decimal("0.7")
) -> DataFrame:
    """Return each owner's product name pairs with a character-bigram Jaccard similarity of at least ``threshold``."""
    names = stage(_prepare_product_names(orders, items))
    pairs = _find_candidate_pairs(_extract_prefix_bigrams(names, threshold), threshold)
    for side in "ab":
        name_lookup = names.selectExpr(
            f"name_id AS id_{side}", f"struct(user_id, product_name, grams) AS {side}"
        )
        pairs = pairs.join(name_lookup, f"id_{side}")
    pair_overlaps = compute_once(
        pairs, shared="size(array_intersect(a.grams, b.grams))"
    )
    union_size_expr = "(size(a.grams) + size(b.grams) - shared)"
    return pair_overlaps.filter(
        f"shared >= {threshold} * {union_size_expr}"
    ).selectExpr(
        "a.user_id",
        "least(a.product_name, b.product_name) AS name_a",
        "greatest(a.product_name, b.product_name) AS name_b",
        f"shared / {union_size_expr} AS similarity",
    )


def _prepare_product_names(orders: DataFrame, items: DataFrame) -> DataFrame:
    order_owners = orders.filter("user_id IS NOT NULL").selectExpr(
        "id AS order_id", "user_id"
    )
    names = (
        items.join(order_owners, "order_id")
        .select("user_id", "product_name")
        .distinct()
    )
    normalised_name_expr = (
        f"translate(lower({nfkc('product_name')}), {literal(WHITE_SPACE)}, '')"
    )
    bigrams_expr = "array_distinct(array_compact(transform(letters, (letter, i) -> letter || get(letters, i + 1))))"
    return compute_once(names, letters=f"split({normalised_name_expr}, '')").selectExpr(
        "unhex(md5(to_json(array(user_id, product_name)))) AS name_id",
        "user_id",
        "product_name",
        f"{bigrams_expr} AS grams",
    )


def _extract_prefix_bigrams(names: DataFrame, threshold: Decimal) -> DataFrame:
    """Return each name's prefix (its rarest bigrams). ``left`` counts the remaining bigrams, including the current one."""
    bitmap_expr = "aggregate(grams, 0L, (bits, gram) -> bits ^ shiftleft(1L, pmod(hash(gram), 64)))"
    with_bitmaps = compute_once(names, size="size(grams)", bits=bitmap_expr)
    bigrams = with_bitmaps.selectExpr(
        "name_id", "user_id", "size", "bits", "explode(grams) AS gram"
    )
    with_frequencies = join_aggregate(
        bigrams,
        aggregate(bigrams, ["user_id", "gram"], "count(*) AS names"),
        ["user_id", "gram"],
        "inner",
    )
    ranked = with_frequencies.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY name_id ORDER BY names DESC, gram) AS left",
    )
    return ranked.filter(f"left >= {threshold} * size AND names > 1").selectExpr(
        "user_id",
        "gram",
        f"int(ceil(names / {_NAMES_PER_SALT})) AS salts",
        "struct(size, name_id, left, bits) AS name",
    )


def _find_candidate_pairs(prefixes: DataFrame, threshold: Decimal) -> DataFrame:
    """Return pairs that share a prefix bigram and whose overlap upper bound can reach the threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    # Each differing bit implies at least one bigram that occurs in only one of the two names.
    max_overlap_expr = (
        "least(a.left, b.left, (a.size + b.size - bit_count(a.bits ^ b.bits)) div 2)"
    )
    # The smaller name in a pair must share a larger fraction of its bigrams, so a shorter prefix is sufficient.
    smaller_names = prefixes.filter(
        f"name.left * {1 + threshold} >= {2 * threshold} * name.size"
    ).selectExpr(
        "user_id", "gram", "explode(sequence(0, salts - 1)) AS salt", "name AS a"
    )
    larger_names = prefixes.selectExpr(
        "user_id", "gram", "pmod(hash(name.name_id), salts) AS salt", "name AS b"
    )
    return (
        smaller_names.join(larger_names, ["user_id", "gram", "salt"])
        .filter(
            f"{max_overlap_expr} * {numerator + denominator} >= {numerator} * (a.size + b.size) AND a < b"
        )
        .selectExpr("a.name_id AS id_a", "b.name_id AS id_b")
        .distinct()
    )
