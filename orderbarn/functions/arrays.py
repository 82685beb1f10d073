"""Array search and scan expressions. ``element_var`` names the lambda variable that the other arguments refer to."""


def first_where(array: str, element_var: str, predicate: str, value: str) -> str:
    """Return ``value`` for the first element matching the predicate, or null if none matches."""
    return f"get(transform(slice(filter({array}, {element_var} -> {predicate}), 1, 1), {element_var} -> {value}), 0)"


def first_where_short_circuit(
    array: str, element_var: str, predicate: str, element_type: str
) -> str:
    """Return the first element matching an expensive predicate, without evaluating it on later elements."""
    return f"aggregate({array}, CAST(NULL AS {element_type}), (passed, {element_var}) -> coalesce(passed, IF({predicate}, {element_var}, NULL)))"


def first_above(sorted_array: str, bound: str) -> str:
    """Binary search an ascending array for the first element greater than ``bound``; null if there is none."""
    next_offset = "passed + shiftleft(1, power)"
    exponents = f"sequence(int(log2(size({sorted_array}) + 1)), 0)"
    step = (
        f"IF(get({sorted_array}, {next_offset} - 1) <= {bound}, {next_offset}, passed)"
    )
    return f"get({sorted_array}, aggregate({exponents}, 0, (passed, power) -> {step}))"


def bind(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name``, which ``body`` may reference any number of times."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(array: str, combine: str) -> str:
    """Compute an inclusive prefix scan in log(n) passes. ``combine`` must be associative, such as ``"{} + {}"``."""
    left_operand = "folded[place - shiftleft(1, pass)]"
    step = f"IF(place < shiftleft(1, pass), own, {combine.format(left_operand, 'own')})"
    passes = "sequence(0, int(log2(size(unfolded) + 1)))"
    scan = f"aggregate({passes}, unfolded, (folded, pass) -> transform(folded, (own, place) -> {step}))"
    return bind("unfolded", array, scan)
