"""Order-dependent operations on each key's events that avoid sending a whole key to a single task.

Events are range-partitioned into evenly sized *slices*, so a hot key spans many of them. Each slice is processed
independently and summarised in one row per key. Only those summaries are then combined per key to derive each
slice's starting state.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.sources.files import ScratchDir, stage

_BATCH_ROWS = 10_000


def cut_into_slices(
    events: DataFrame,
    key: str,
    order: list[str],
    slices: int | None = None,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Range-partition events and add a ``slice`` id, non-decreasing within each key. Spark sizes slices by default."""
    partitioned = (
        events.repartitionByRange(slices, key, *order)
        if slices
        else events.repartitionByRange(key, *order)
    )
    # Range bounds are sampled, so materialise the slice ids to keep them consistent across downstream steps.
    return (scratch.stage if scratch else stage)(
        partitioned.withColumn("slice", F.spark_partition_id())
    )


def get_cross_slice_events(sliced: DataFrame) -> DataFrame:
    """Return the events of each ``id`` that spans multiple slices. Such ids are few, as they lie on slice boundaries."""
    spanning_ids = (
        aggregate(sliced, ["id"], "min(slice) < max(slice) AS spans")
        .filter("spans")
        .select("id")
    )
    return join_aggregate(sliced, spanning_ids, ["id"], "left_semi")


def with_running_aggregates(
    events: DataFrame,
    key: str,
    order: list[str],
    scratch: ScratchDir | None = None,
    **aggregations: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over all preceding events of the same key.

    Each aggregation is a (function, expression) pair, where the function is "min", "max" or "sum". The result is
    valid for the lifetime of ``scratch``, or of the application if none is given.
    """
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    slice_window = f"OVER (PARTITION BY {key}, slice ORDER BY {', '.join(order)} {preceding_frame})"
    merge_templates = {
        "min": "least({}, {})",
        "max": "greatest({}, {})",
        "sum": "nvl({}, 0) + nvl({}, 0)",
    }
    slice_aggs, prefix_aggs, running_aggs = [], {}, {}
    for name, (func, expr) in aggregations.items():
        slice_aggs.append(f"{func}({expr}) AS {name}")
        prefix_aggs[name] = F.expr(
            f"{func}({name}) OVER (PARTITION BY {key} ORDER BY slice {preceding_frame})"
        )
        running_aggs[name] = F.expr(
            merge_templates[func].format(name, f"{func}({expr}) {slice_window}")
        )
    sliced = cut_into_slices(events, key, order, scratch=scratch)
    slice_prefixes = aggregate(sliced, [key, "slice"], *slice_aggs).withColumns(
        prefix_aggs
    )
    return (
        join_aggregate(sliced, slice_prefixes, [key, "slice"])
        .withColumns(running_aggs)
        .drop("slice")
    )


def find_value_runs(
    events: DataFrame, key: str, value: str, order: list[str], slices: int | None = None
) -> DataFrame:
    """Return one row per run of a key's consecutive events with the same ``value`` (gaps and islands).

    The first ``order`` column must be the event time. Each run has a 1-based ``run_no``, ``starts_at``, ``ends_at``
    (the next run's start, or null) and an ``events`` count.
    """
    slice_window = f"PARTITION BY {key}, slice ORDER BY {', '.join(order)}"
    full_slice_window = (
        f"{slice_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    numbered = cut_into_slices(events, key, order, slices).selectExpr(
        "*",
        f"row_number() OVER ({slice_window}) AS position",
        f"lag({value}) OVER ({slice_window}) AS previous",
        f"count(*) OVER ({full_slice_window}) AS slice_events",
    )
    partial_runs = numbered.filter(
        f"position = 1 OR NOT previous <=> {value}"
    ).selectExpr(
        key,
        "slice",
        value,
        f"{order[0]} AS starts_at",
        f"row_number() OVER ({slice_window}) AS piece_no",
        f"lead({order[0]}) OVER ({slice_window}) AS ends_at",
        f"coalesce(lead(position) OVER ({slice_window}), slice_events + 1) - position AS events",
    )
    joined = join_aggregate(
        partial_runs,
        _resolve_run_boundaries(partial_runs, key, value),
        [key, "slice"],
        "inner",
    )
    return joined.filter("piece_no > 1 OR NOT continues").selectExpr(
        key,
        "CAST(runs_before + piece_no - int(continues) AS int) AS run_no",
        value,
        "starts_at",
        "coalesce(ends_at, last_run_ends_at) AS ends_at",
        "events + IF(ends_at IS NULL, last_run_overhang, 0) AS events",
    )


def _resolve_run_boundaries(partial_runs: DataFrame, key: str, value: str) -> DataFrame:
    """Return, per key and slice, whether it continues a run, the count of earlier runs, and where its last run ends."""
    summaries = aggregate(
        partial_runs,
        [key, "slice"],
        f"min_by(struct({value} AS value, starts_at, ends_at, events), piece_no) AS head",
        f"max_by(struct({value} AS value), piece_no) AS tail",
        "count(*) AS pieces",
        "sum(events) AS slice_events",
    )
    key_window = f"PARTITION BY {key} ORDER BY slice"
    with_offsets = summaries.selectExpr(
        "*",
        f"lag(tail) OVER ({key_window}) <=> named_struct('value', head.value) AS continues",
        f"sum(slice_events) OVER ({key_window}) AS events_so_far",
        f"sum(slice_events) OVER (PARTITION BY {key}) AS key_events",
    )
    # Start time of the first run that begins in a slice, if any, and the number of the key's events preceding it.
    first_run_start = """CASE
        WHEN NOT continues THEN named_struct('events', events_so_far - slice_events, 'time', head.starts_at)
        WHEN pieces > 1 THEN named_struct('events', events_so_far - slice_events + head.events, 'time', head.ends_at)
    END"""
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    boundaries = with_offsets.selectExpr(
        "*",
        f"coalesce(sum(pieces - int(continues)) OVER ({key_window} {preceding_frame}), 0) AS runs_before",
        f"min({first_run_start}) OVER ({key_window} DESC {preceding_frame}) AS next_start",
    )
    return boundaries.selectExpr(
        key,
        "slice",
        "continues",
        "runs_before",
        "next_start.time AS last_run_ends_at",
        "coalesce(next_start.events, key_events) - events_so_far AS last_run_overhang",
    )


def run_state_machine(
    events: DataFrame, order: list[str], slices: int | None = None
) -> DataFrame:
    """Add a ``state`` column holding the state of each event's ``id`` just before that event.

    Each event has ``initial``, its id's state before any event, and ``moves``, a transition map from current state to
    next state. Transition maps compose, which allows the slices of one id to be processed in parallel.
    """
    sliced = cut_into_slices(events, "id", order, slices)
    cross_slice_events = get_cross_slice_events(sliced).repartition("id", "slice")
    reversed_events = cross_slice_events.sortWithinPartitions(
        "id", "slice", *map(F.desc, order)
    )
    transitions = reversed_events.select("id", "slice", "initial", "moves")
    entry_states = _propagate_state(
        transitions.mapInArrow(_compose_transitions, transitions.schema),
        ["id"],
        ["slice"],
    )
    initialised = join_aggregate(
        sliced, entry_states.select("id", "slice", "state"), ["id", "slice"]
    ).selectExpr("* EXCEPT (initial, state)", "coalesce(state, initial) AS initial")
    return _propagate_state(initialised, ["id", "slice"], order).drop(
        "slice", "initial", "moves"
    )


def _iter_rows(batch: pa.RecordBatch, columns: list[str]) -> Iterator[tuple]:
    return zip(*(batch[column].to_pylist() for column in columns))


def _compose_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compose the transitions of each id and slice into one equivalent event. Expects events in reverse order."""

    def iter_composed_rows() -> Iterator[dict]:
        events = (
            event
            for batch in batches
            for event in _iter_rows(batch, ["id", "slice", "initial", "moves"])
        )
        for (key, slice_no, initial), group in groupby(events, itemgetter(0, 1, 2)):
            composed: dict[str, str] = {}
            for *_, transitions in group:
                composed.update(
                    {
                        state: composed.get(next_state, next_state)
                        for state, next_state in transitions
                    }
                )
            yield {
                "id": key,
                "slice": slice_no,
                "initial": initial,
                "moves": list(composed.items()),
            }

    string_type = pa.string()
    schema = pa.schema(
        {
            "id": string_type,
            "slice": pa.int32(),
            "initial": string_type,
            "moves": pa.map_(string_type, string_type),
        }
    )
    rows = iter_composed_rows()
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _propagate_state(
    events: DataFrame, group_keys: list[str], order: list[str]
) -> DataFrame:
    """Add the ``state`` before each event by streaming through each group in order, holding one state at a time."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = state = None
        for batch in batches:
            states = []
            for *key, initial, transitions in _iter_rows(
                batch, [*group_keys, "initial", "moves"]
            ):
                if key != current_key:
                    current_key, state = key, initial
                states.append(state)
                state = dict(transitions).get(state, state)
            yield batch.append_column("state", pa.array(states, pa.string()))

    schema = events.selectExpr("*", "string(NULL) AS state").schema
    return (
        events.repartition(*group_keys)
        .sortWithinPartitions(*group_keys, *order)
        .mapInArrow(scan, schema)
    )
