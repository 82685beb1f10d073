"""Script element extraction for detail pages, and shared helpers for searching the scripts."""

from pyspark.sql import DataFrame

from orderbarn.functions import json_values, markup
from orderbarn.functions.arrays import bind, first_where_short_circuit, first_where
from orderbarn.operators.frames import compute_once
from orderbarn.session import allow_duplicate_json_keys

NEXT_DATA_ID = "__NEXT_DATA__"

_SCRIPT_EXPR = bind(
    "given",
    markup.attributes("tag", "id", "type", "data-json"),
    f"named_struct('id', given[0], 'type', given[1], 'data_json', given[2], 'body', {markup.body('tag')})",
)
_SCRIPTS_EXPR = f"transform({markup.elements('html', 'script')}, tag -> {_SCRIPT_EXPR})"
# The body of the first Next.js data script in the ``scripts`` array.
NEXT_DATA_EXPR = first_where(
    "scripts", "script", f"script.id = '{NEXT_DATA_ID}'", "script.body"
)


def with_scripts(pages: DataFrame) -> DataFrame:
    """Add a ``scripts`` array holding each script's ``id``, ``type``, ``data_json`` attribute and ``body``."""
    allow_duplicate_json_keys(pages.sparkSession)
    return compute_once(pages, scripts=_SCRIPTS_EXPR)


def explode_scripts(pages: DataFrame) -> DataFrame:
    """Return one row per non-empty script, numbered among all scripts on its page. Duplicate pages are kept."""
    scripts = pages.selectExpr(
        "page_id", f"posexplode({_SCRIPTS_EXPR}) AS (position, script)"
    )
    return scripts.filter("script.body != ''").selectExpr(
        "page_id",
        "position + 1 AS script_no",
        "script.id AS script_id",
        "script.type AS script_type",
        "script.data_json IS NOT NULL AS has_data_json",
        "script.body",
    )


def to_script_regex(pattern: str) -> str:
    """Adapt a regex for script code: dots match newlines and whitespace classes are Unicode-aware.

    A pattern that starts with a brace and a lazy wildcard can only match from the first brace. Anchoring it there
    avoids retrying the search from every other brace.
    """
    return "(?sdU)" + (r"\A[^{]*+" if pattern.startswith(r"(\{.*?") else "") + pattern


def first_valid_json(candidates: str, element_type: str) -> str:
    """Return SQL for the first candidate whose ``json_text`` is strict JSON. Later candidates are not parsed."""
    return first_where_short_circuit(
        candidates,
        "candidate",
        json_values.is_json("candidate.json_text"),
        element_type,
    )
