"""SQL expressions that find and replace text spans in time roughly linear in the text length.

A span is a struct of ``start``, ``end``, ``kind`` and ``value``. Offsets count code points from 0; ends are exclusive.
"""

from orderbarn.functions.arrays import bind, prefix_scan
from orderbarn.functions.text import literal


def find_spans(text: str, pattern: str, kind: str, predicate: str = "true") -> str:
    """Find the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    ``predicate`` is a SQL condition on ``span``. Matches that fail it are dropped and their text is not searched again.
    """
    gaps = f"slice(split({text}, {literal(pattern)}), 1, size(matches))"
    end_offsets = prefix_scan(
        f"zip_with({gaps}, matches, (gap, found) -> length(gap) + length(found))",
        "{} + {}",
    )
    span = f"named_struct('start', stop - length(found), 'end', stop, 'kind', {literal(kind)}, 'value', found)"
    valid_spans = f"filter(zip_with(matches, {end_offsets}, (found, stop) -> {span}), span -> {predicate})"
    matches = f"regexp_extract_all({text}, {literal(pattern)}, 0)"
    return bind("matches", matches, f"IF(size(matches) = 0, array(), {valid_spans})")


def to_fixed_width(text: str) -> str:
    """Encode text as UTF-32 (four bytes per code point) for ``slice_fixed_width``.

    Calling ``substring`` on the original string would scan from the start every time.
    """
    return f"encode({text}, 'UTF-32')"


def slice_fixed_width(encoded: str, start: str, end: str) -> str:
    """Decode a slice of text encoded by ``to_fixed_width``.

    A byte order mark is prepended so that the decoder does not strip one that belongs to the text.
    """
    return f"decode(concat(X'0000FEFF', substring({encoded}, 4 * ({start}) + 1, 4 * ({end} - ({start})))), 'UTF-32')"


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Replace each span with ``replacement``, a SQL expression over ``span``. Overlapping spans are merged."""
    edit = f"named_struct('start', span.start, 'longest_first', -span.end, 'end', span.end, 'by', {replacement})"
    running_max_end = prefix_scan("array_prepend(edits.end, 0)", "greatest({}, {})")
    segment = f"IF(edit.start < reached[number], '', {slice_fixed_width('wide', 'reached[number]', 'edit.start')} || edit.by)"
    suffix = slice_fixed_width("wide", "element_at(reached, -1)", f"length({text})")
    joined = (
        f"array_join(transform(edits, (edit, number) -> {segment}), '') || {suffix}"
    )
    edited = bind(
        "reached", running_max_end, bind("wide", to_fixed_width(text), joined)
    )
    return f"IF(size({spans}) = 0, {text}, {bind('edits', f'sort_array(transform({spans}, span -> {edit}))', edited)})"


def format_spans(spans: str) -> str:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
