"""Throttle events per key with a cooldown period, without processing a whole key in a single task.

Events that pass the throttle (*leaders*) form a chain: each is the first event after the previous leader's cooldown.
Each event's successor is computed in slices (see ``sequences``). An event after a long enough gap is always a leader,
so chains only need traversing within bursts, which pointer jumping does in a logarithmic number of rounds.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from orderbarn.functions.dates import micros, bucket_index
from orderbarn.operators.frames import aggregate
from orderbarn.operators.sequences import with_running_aggregates
from orderbarn.sources.files import ScratchDir


def throttle(events: DataFrame, cooldown: timedelta, scratch: ScratchDir) -> DataFrame:
    """Add each event's ``leader``: the latest event to pass the throttle, which may be the event itself.

    Events need a non-null ``key`` and an ``event`` struct, unique per key, of the time in ``micros`` and any
    tie-breakers. An event passes unless the previous leader is at most ``cooldown`` before it. ``events`` is read
    several times, and the result is valid for the lifetime of ``scratch``.
    """
    cooldown_micros = micros(cooldown)
    flagged = with_running_aggregates(
        events.select("key", "event"),
        "key",
        ["event"],
        scratch,
        before=("max", "event.micros"),
    )
    flagged = scratch.stage(
        flagged.selectExpr(
            "key",
            "event",
            f"nvl(event.micros - before > {cooldown_micros}, true) AS opens",
        )
    )
    leaders = flagged.filter("opens").drop("opens")
    # The first event's cooldown usually covers its whole burst, so chain traversal can be skipped.
    if _with_leader(flagged, leaders, cooldown_micros).count() < flagged.count():
        leaders = _follow_chains(
            leaders, _find_successors(flagged, cooldown_micros, scratch), scratch
        )
    return _with_leader(events, leaders, cooldown_micros)


def _with_leader(
    events: DataFrame, leaders: DataFrame, cooldown_micros: int
) -> DataFrame:
    """Match events to their leaders with a bucketed range join.

    Leaders are at least one bucket apart, so an event joins at most two: from its own bucket and the previous one.
    """
    bucket = bucket_index("event.micros", cooldown_micros + 1)
    bucketed_leaders = leaders.selectExpr(
        "key", "event AS leader", f"explode(array({bucket}, {bucket} + 1)) AS slot"
    )
    candidates = events.selectExpr("*", f"{bucket} AS slot").join(
        bucketed_leaders, ["key", "slot"]
    )
    return candidates.filter(
        f"event.micros - leader.micros BETWEEN 0 AND {cooldown_micros}"
    ).drop("slot")


def _find_successors(
    events: DataFrame, cooldown_micros: int, scratch: ScratchDir
) -> DataFrame:
    """Return each event whose burst outlasts its cooldown, with the ``next`` event after that cooldown.

    Events are sorted in reverse time order so that successors come first. A probe row sits just past each cooldown.
    """
    with_probes = events.selectExpr("*", "explode(array(false, true)) AS is_probe")
    with_sort_key = with_probes.selectExpr(
        "*", f"-2 * event.micros - IF(is_probe, {2 * cooldown_micros + 1}, 0) AS back"
    )
    next_event_agg = "min", "IF(is_probe, NULL, struct(event, opens))"
    with_next = with_running_aggregates(
        with_sort_key, "key", ["back", "event"], scratch, next=next_event_agg
    )
    return scratch.stage(
        with_next.filter("is_probe AND NOT next.opens").selectExpr(
            "key", "event", "next.event AS next"
        )
    )


def _follow_chains(
    leaders: DataFrame, links: DataFrame, scratch: ScratchDir
) -> DataFrame:
    while not links.isEmpty():
        successors = links.join(leaders, ["key", "event"], "left_semi").select(
            "key", "next"
        )
        leaders = scratch.stage(leaders.union(successors).distinct())
        next_hops = links.selectExpr("key", "event AS next", "next AS further")
        links = scratch.stage(
            links.join(next_hops, ["key", "next"]).selectExpr(
                "key", "event", "further AS next"
            )
        )
    return leaders
