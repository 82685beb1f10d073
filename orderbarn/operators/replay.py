"""Replay mixed inserts, updates and deletes in sequence, enforcing row-level ownership rules."""

from pyspark.sql import DataFrame

from orderbarn.operators.sequences import run_state_machine
from orderbarn.operators.visibility import is_allowed

# A row's state is 'absent', 'ownerless', or 'owned by <user id>'.
ABSENT = "absent"
OWNERLESS = "ownerless"
_OWNED = "owned by "
IS_VALID = (
    "coalesce(id != '' AND op IN ('insert', 'upsert', 'update', 'delete'), false)"
)


def present_state_expr(owner: str) -> str:
    """Return SQL for the state of an existing row with the given owner, which may be null."""
    return f"coalesce(concat('{_OWNED}', {owner}), '{OWNERLESS}')"


def _owner_expr(state: str) -> str:
    return f"IF(startswith({state}, '{_OWNED}'), substring({state}, {len(_OWNED) + 1}), NULL)"


def _outcome_expr(state: str) -> str:
    return f"""CASE
        WHEN {state} = '{ABSENT}' AND op IN ('update', 'delete') THEN 'missing'
        WHEN {state} != '{ABSENT}' AND op = 'insert' THEN 'duplicate'
        WHEN NOT {is_allowed(_owner_expr(state))} OR (op != 'delete' AND NOT {is_allowed('user_id')}) THEN 'denied'
        WHEN op = 'delete' THEN 'deleted'
        WHEN fault IS NOT NULL THEN fault
        WHEN {state} = '{ABSENT}' THEN IF(is_complete, 'inserted', 'incomplete')
        ELSE 'updated'
    END"""


def _next_state_expr(state: str, outcome: str) -> str:
    return f"""CASE {outcome}
        WHEN 'deleted' THEN '{ABSENT}'
        WHEN 'inserted' THEN {present_state_expr('user_id')}
        WHEN 'updated' THEN IF(user_id IS NULL, {state}, {present_state_expr('user_id')})
        ELSE {state}
    END"""


def replay_writes(
    writes: DataFrame, stored: DataFrame, slices: int | None = None
) -> DataFrame:
    """Replay deduplicated writes, adding each one's ``outcome`` and its row's prior ``state`` and ``state_after``.

    Each write needs ``is_complete`` (whether it has the fields for an insert) and ``fault`` (any validation error).
    """
    # A write can only change a row that is absent, ownerless or owned by its caller.
    writable_states = f"array_distinct(array('{ABSENT}', '{OWNERLESS}', {present_state_expr('caller_id')}))"
    next_state = _next_state_expr("before", _outcome_expr("before"))
    transitions = f"map_from_entries(transform({writable_states}, before -> struct(before, {next_state})))"
    events = (
        writes.filter(IS_VALID)
        .join(
            stored.selectExpr("id", f"{present_state_expr('user_id')} AS stored"),
            "id",
            "left",
        )
        .selectExpr(
            "* EXCEPT (stored)",
            f"coalesce(stored, '{ABSENT}') AS initial",
            f"{transitions} AS moves",
        )
    )
    sequenced = run_state_machine(events, ["sent_at", "write_id"], slices)
    invalid = writes.filter(f"NOT {IS_VALID}").selectExpr(
        "*", f"'{ABSENT}' AS state", "'invalid' AS outcome"
    )
    outcomes = sequenced.selectExpr(
        "*", f"{_outcome_expr('state')} AS outcome"
    ).unionByName(invalid)
    return outcomes.selectExpr(
        "*", f"{_next_state_expr('state', 'outcome')} AS state_after"
    )


def replay_order_writes(
    writes: DataFrame, orders: DataFrame, slices: int | None = None
) -> DataFrame:
    """Deduplicate and replay writes in sequence, returning each one's outcome and the resulting state of its order."""
    checks = (
        "platform IS NOT NULL AND order_date IS NOT NULL AS is_complete",
        "string(NULL) AS fault",
    )
    deduplicated = writes.selectExpr(
        "write_id", "sent_at", "caller_id", "op", "id", "user_id", *checks
    ).distinct()
    return replay_writes(deduplicated, orders, slices).selectExpr(
        "write_id",
        "id",
        "outcome",
        f"state_after != '{ABSENT}' AS exists_after",
        f"{_owner_expr('state_after')} AS owner_after",
    )
