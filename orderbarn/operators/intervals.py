"""Point-in-interval range join, implemented as an equi-join on buckets of several widths.

With only a range condition, Spark would compare every point of a key with every interval of that key in one task.
Instead, each interval gets a bucket width close to its length, so it covers at most five buckets whether it lasts a
second or is open-ended. Each point probes one bucket per width in use. If a key's intervals do not overlap, each probe
matches at most six of them, and a skewed key is spread over as many tasks as it has buckets.
"""

from pyspark.sql import DataFrame

from orderbarn.operators.frames import aggregate, join_aggregate

# Bucket widths grow by a factor of 2 ** 4.
_WIDTH_BITS = 4
_OPEN_END_BITS = 62


def join_intervals(
    points: DataFrame,
    intervals: DataFrame,
    keys: list[str],
    point: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each point to every interval with the same keys where ``start <= point < end``. Null keys match each other.

    ``point``, ``start`` and ``end`` are integer SQL expressions. A null ``end`` is unbounded; a null ``start`` or
    ``point`` matches nothing. The two tables must share no column names other than the keys. ``intervals`` is read
    twice, so stage it if it is expensive to compute.
    """
    bounded = intervals.selectExpr(
        "*", f"{start} AS _start", f"nvl({end}, {1 << _OPEN_END_BITS}) AS _end"
    )
    width_bits = f"{_WIDTH_BITS} * round(log2(_end - _start) / {_WIDTH_BITS})"
    with_width = bounded.filter("_start < _end").selectExpr(
        "*", f"int(least({width_bits}, {_OPEN_END_BITS})) AS _bits"
    )
    interval_buckets = with_width.selectExpr(
        "*",
        "explode(sequence(shiftright(_start, _bits), shiftright(_end - 1, _bits))) AS _bucket",
    )

    # There are at most 17 widths to collect. Probes outside a width's overall range are dropped before the shuffle.
    ranges = aggregate(with_width, ["_bits"], "min(_start)", "max(_end)").collect()
    widths = "".join(
        f", IF(_at >= {lower} AND _at < {upper}, {bits}, NULL)"
        for bits, lower, upper in ranges
    )
    with_position = points.selectExpr("*", f"bigint({point}) AS _at")
    probes = with_position.selectExpr(
        "*", f"explode(array(int(NULL){widths})) AS _bits"
    )
    probes = probes.filter("_bits IS NOT NULL").selectExpr(
        "*", "shiftright(_at, _bits) AS _bucket"
    )
    candidates = join_aggregate(
        probes, interval_buckets, [*keys, "_bits", "_bucket"], "inner"
    )
    return candidates.filter("_at >= _start AND _at < _end").drop(
        "_at", "_start", "_end", "_bits", "_bucket"
    )
