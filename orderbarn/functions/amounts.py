"""Expressions for monetary amounts and quantities."""

from orderbarn.functions.text import first_group
from orderbarn.schemas import AMOUNT, TOTAL

_DISPLAYED_NUMBER = r"(-?[0-9][0-9,]*(?:\.[0-9]+)?)"


def to_amount(number: str) -> str:
    """Cast to a two-place decimal, rounding half away from zero; null if the magnitude is 100 million or more."""
    return f"try_cast({number} AS {AMOUNT})"


def out_of_range(*numbers: str) -> str:
    """Check whether any of the numbers overflows the amount type. Null counts as in range."""
    overflow_condition = " OR ".join(
        f"({number} IS NOT NULL AND {to_amount(number)} IS NULL)" for number in numbers
    )
    return f"({overflow_condition or 'false'})"


def parse_displayed_amount(text: str) -> str:
    """Parse the first number in display text such as ``JPY -1,200.00`` as an amount."""
    return to_amount(f"replace({first_group(text, _DISPLAYED_NUMBER)}, ',', '')")


def total(amount: str) -> str:
    """Sum an amount column, returning 0 if there are no non-null values."""
    return f"CAST(coalesce(sum({amount}), 0) AS {TOTAL})"
