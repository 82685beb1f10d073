"""Allow or block pages by URL, using a rule table of any size.

As in a Safe Browsing lookup, each URL is expanded into the lookup expressions that a rule could match: a host suffix
combined with a path prefix. The first four bytes of each expression's SHA-256 are joined against the rules' hash
prefixes, which can still be broadcast when the rule table is far too large. Only prefix matches are shuffled to verify
the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from orderbarn.functions.arrays import bind
from orderbarn.functions.text import literal, literals
from orderbarn.llm.corpus import ascii_lower, pack, unpack
from orderbarn.operators.frames import aggregate, broadcast_if_small, join_aggregate
from orderbarn.sources.files import stage

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_HOST_LABEL_COUNT = "length(host) - length(replace(host, '.')) + 1"
_PREFIX = "bigint(conv(hex(substring(digest, 1, 4)), 16, 10)) AS prefix"
_MAX_BROADCAST_PREFIXES = 5_000_000


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for ``judge_urls`` from one or more (verdict, host, path) tuples."""
    return spark.sql(
        f"VALUES {', '.join(f'({literals(rule)})' for rule in rules)} AS rules(verdict, host, path)"
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the best-matching ``rule`` and its ``verdict`` to rows with a ``url``.

    ``rules`` has ``verdict`` (``allow`` or ``block``), ``host`` and ``path``. A rule matches its host and all
    subdomains if the URL path starts with the rule's path. The longest rule takes precedence, then the longer host,
    then ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``. Rules with no host or an
    unknown verdict are ignored, and a null path is treated as empty.

    The host follows the first ``://`` and has A-Z lowercased. A null URL, or one without ``://``, has an empty host and
    path. Each input row produces one output row, and empty input returns an empty result. URLs may be any length.
    Existing columns with these four names are overwritten.
    """
    hashed_rules = stage(_hash_rules(rules))
    host, path = (
        f"regexp_extract(coalesce(url, ''), '{_URL_PATTERN}', {group})"
        for group in (1, 2)
    )
    parsed = pack(pages, f"{ascii_lower(host)} AS host", f"{path} AS path")

    lookups = parsed.selectExpr(
        "host", "path", f"explode({_lookup_digests_expr(hashed_rules)}) AS digest"
    ).selectExpr("*", _PREFIX)
    prefixes = broadcast_if_small(
        hashed_rules.selectExpr(_PREFIX), _MAX_BROADCAST_PREFIXES
    )
    matches = lookups.join(prefixes, "prefix", "left_semi").join(hashed_rules, "digest")
    best_matches = aggregate(
        matches,
        ["host", "path"],
        "max(struct(length(rule), labels, rule, verdict)) AS best",
    )
    joined = join_aggregate(parsed, best_matches, ["host", "path"])
    return unpack(
        joined,
        host="host",
        path="path",
        rule="best.rule",
        verdict=f"nvl(best.verdict, {literal(default)})",
    )


def _digest_expr(host: str, path: str) -> str:
    return f"unhex(sha2({host} || '?' || {path}, 256))"


def _hash_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter("host != '' AND verdict IN ('allow', 'block')")
    normalized = valid_rules.selectExpr(
        f"{ascii_lower('host')} AS host", "coalesce(path, '') AS path", "verdict"
    )
    return aggregate(
        normalized, ["host", "path"], "max(verdict) AS verdict"
    ).selectExpr(
        f"{_digest_expr('host', 'path')} AS digest",
        "host || path AS rule",
        "verdict",
        f"{_HOST_LABEL_COUNT} AS labels",
        "length(path) AS path_length",
    )


def _lookup_digests_expr(rules: DataFrame) -> str:
    """Build SQL for a URL's lookup digests, trying only the host label counts and path lengths found in ``rules``."""
    shapes = rules.select("labels", "path_length").distinct().collect() or [(1, 0)]
    shapes_sql = ", ".join(
        f"array({label_count}, {path_length})"
        for label_count, path_length in sorted(shapes)
    )
    applicable_shapes = f"filter(array({shapes_sql}), shape -> shape[0] <= labels AND shape[1] <= length(path))"
    digest = _digest_expr(
        "substring_index(host, '.', -shape[0])", "left(path, shape[1])"
    )
    return bind(
        "labels",
        _HOST_LABEL_COUNT,
        f"transform({applicable_shapes}, shape -> {digest})",
    )
