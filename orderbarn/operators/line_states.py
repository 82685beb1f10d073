"""Compute the outcome of each write to an order line, whose permissions and lifetime depend on its current order.

A line's events are its stored row, its writes, and state changes of the orders it may belong to. They are split into
slices (see ``sequences``), so a hot key spans many tasks. Each of its slices is first scanned in reverse to build a
``_StateTransition``, which maps any initial state to a final state. Chaining those gives every slice its initial state.
"""

import pickle
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.operators.replay import ABSENT, OWNERLESS
from orderbarn.operators.sequences import cut_into_slices, get_cross_slice_events
from orderbarn.sources.feeds import union_feeds

# None for an absent line; otherwise its order id, that order's state, and the write that last deleted that order.
LineState = tuple[str | None, str, int | None] | None

_PLACE = ["order_id", "parent", "deleted_by"]
_EVENT = [
    "id",
    "slice",
    *_PLACE,
    "op",
    "is_stored",
    "caller_state",
    "fault",
    "is_complete",
]
_START = "id string, slice int, order_id string, parent string, deleted_by bigint"
_named_place = itemgetter(*_PLACE)
_slice_of = itemgetter("id", "slice")


def judge_line_events(events: DataFrame, slices: int | None = None) -> DataFrame:
    """Return the write events with their ``outcome``. Events apply in ``turn`` order, order changes before writes."""
    sliced = cut_into_slices(events, "id", ["turn", "op"], slices)
    cross_slice = get_cross_slice_events(sliced).repartition("id", "slice")
    reversed_events = cross_slice.sortWithinPartitions(
        "id", "slice", F.desc("turn"), F.desc("op")
    ).select(_EVENT)
    transitions = reversed_events.mapInArrow(
        _compose_slice_transitions, "id string, slice int, effect binary"
    )
    initial_states = (
        transitions.repartition("id")
        .sortWithinPartitions("id", "slice")
        .mapInArrow(_propagate_slice_states, _START)
    )
    seeded = union_feeds(sliced, initial_states.withColumn("is_stored", F.lit(True)))
    ordered = seeded.repartition("id", "slice").sortWithinPartitions(
        "id", "slice", "turn", "op"
    )
    outcomes = ordered.mapInArrow(
        _compute_outcomes, seeded.selectExpr("*", "'' AS outcome").schema.toNullable()
    )
    return outcomes.filter("op IS NOT NULL")


def _apply_event(state: LineState, event: dict) -> tuple[str | None, LineState]:
    """Return the event's outcome (None unless it is a write) and the line's next state."""
    op = event["op"]
    visible_states = (OWNERLESS, event["caller_state"])
    if event["is_stored"]:
        return None, _named_place(event)
    if op is None:
        if state is None or state[0] != event["order_id"]:
            return None, state
        return None, (
            _named_place(event) if event["deleted_by"] in (None, state[2]) else None
        )
    if op in ("update", "delete") and not state:
        return "missing", state
    if op == "insert" and state:
        return "duplicate", state
    if state and state[1] not in visible_states:
        return "denied", state
    if op == "delete":
        return "deleted", None
    if event["parent"] not in (None, *visible_states):
        return "unknown_parent" if event["parent"] == ABSENT else "denied", state
    if event["fault"] or not (state or event["is_complete"]):
        return event["fault"] or "incomplete", state
    return "updated" if state else "inserted", (
        state if event["order_id"] is None else _named_place(event)
    )


class _StateTransition:
    """Maps any initial line state to the state after a sequence of events.

    An order change affects only a line in that order. A write affects any line whose order is in a given state, or an
    absent line. Either way the line is then absent or in the event's target state. It is therefore enough to store the
    first event per order and per order state, along with the final states reached from those two results.
    """

    def __init__(self, firsts: dict | None = None):
        self.firsts = firsts or {}

    def __call__(self, state: LineState) -> LineState:
        triggers = (
            [("order", state[0]), ("state", state[1])] if state else [("state", None)]
        )
        if not (
            matches := [
                self.firsts[trigger] for trigger in triggers if trigger in self.firsts
            ]
        ):
            return state
        _, event, final_states = min(matches, key=itemgetter(0))
        return final_states[_apply_event(state, event)[1]]

    def prepend(self, position: int, event: dict) -> None:
        if event["op"] or event["is_stored"]:
            probes = {None: None} | {
                parent: (None, parent, None)
                for parent in (OWNERLESS, event["caller_state"])
                if parent
            }
            triggers = [
                ("state", parent)
                for parent, state in probes.items()
                if _apply_event(state, event)[1] != state
            ]
        else:
            triggers = [("order", event["order_id"])]
        target_state = None if event["order_id"] is None else _named_place(event)
        final_states = {state: self(state) for state in (None, target_state)}
        self.firsts.update(dict.fromkeys(triggers, (position, event, final_states)))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _compose_slice_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one serialised transition per line and slice. Each slice's events must arrive in reverse order."""
    for (line_id, slice_id), events in groupby(_iter_rows(batches), _slice_of):
        transition = _StateTransition()
        for reverse_index, event in enumerate(events):
            transition.prepend(-reverse_index, event)
        serialised = pickle.dumps(transition.firsts)
        yield pa.record_batch(
            {
                "id": [line_id],
                "slice": pa.array([slice_id], pa.int32()),
                "effect": [serialised],
            }
        )


def _propagate_slice_states(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the line's initial state for each slice, skipping slices where the line starts out absent."""
    string = pa.string()
    schema = pa.schema(
        {
            "id": string,
            "slice": pa.int32(),
            "order_id": string,
            "parent": string,
            "deleted_by": pa.int64(),
        }
    )
    for line_id, slices in groupby(_iter_rows(batches), itemgetter("id")):
        state = None
        for row in slices:
            if state:
                yield pa.record_batch(
                    [[value] for value in (line_id, row["slice"], *state)],
                    schema=schema,
                )
            state = _StateTransition(pickle.loads(row["effect"]))(state)


def _compute_outcomes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_slice = state = None
    for batch in batches:
        outcomes = []
        for event in batch.select(_EVENT).to_pylist():
            if _slice_of(event) != current_slice:
                current_slice, state = _slice_of(event), None
            outcome, state = _apply_event(state, event)
            outcomes.append(outcome)
        yield batch.append_column("outcome", pa.array(outcomes, pa.string()))
