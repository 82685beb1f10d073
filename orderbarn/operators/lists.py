"""Extract the order id, customer and total from the rows of captured order list pages.

Every platform has several layouts, so a profile lists selectors to try in order. Pages are parsed and searched
map-side; only the extracted rows are shuffled, to deduplicate pages that were delivered twice.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.functions.arrays import bind, first_above, first_where_short_circuit
from orderbarn.functions.outline import outline
from orderbarn.functions.text import literal, literals
from orderbarn.functions.urls import is_login_redirect
from orderbarn.operators.frames import aggregate, compute_once
from orderbarn.vocabulary import NOT_FOUND

# Maximum number of rows per page that a regular list run reads.
REGULAR_ROW_LIMIT = 10
SELECTOR_FIELDS = ("rows", "order_id", "customer", "total")


@dataclass(frozen=True)
class ListSelectorProfile:
    """The CSS selectors (see ``functions.css``) for a platform's order rows and, within a row, for each field."""

    rows: tuple[str, ...]
    order_id: tuple[str, ...]
    customer: tuple[str, ...]
    total: tuple[str, ...]
    # Whether to fall back to the data-order-id attribute when the id element has no text.
    id_from_attribute: bool = True


# Selectors for each platform's known layouts, in priority order.
PROFILES = {
    "base": ListSelectorProfile(
        rows=(".order-list-row", ".order-row", "[data-order-id]", ".order-item"),
        order_id=(".order-id", "[data-order-id]", ".order-number", "td:first-child"),
        customer=(
            ".order-customer",
            ".customer-name",
            ".buyer-name",
            "td:nth-child(2)",
        ),
        total=(".order-total", ".total-price", ".amount", "td:last-child"),
        id_from_attribute=False,
    ),
    "shopify": ListSelectorProfile(
        rows=(".order-row", "[data-order-id]", ".Polaris-DataTable__Row"),
        order_id=("[data-order-id]", ".order-id", ".order-number"),
        customer=(".customer-name", ".buyer-name", "[data-customer-name]"),
        total=(".order-total", ".total-price", "[data-total]"),
    ),
    "rakuten": ListSelectorProfile(
        rows=(".order-row", "[data-order-id]", ".order-list-item", ".order-item"),
        order_id=(".order-id", "[data-order-id]", ".order-number", ".order-no"),
        customer=(".customer-name", ".buyer-name", ".orderer-name"),
        total=(".order-total", ".total-price", ".amount", ".order-amount"),
    ),
    "furusato": ListSelectorProfile(
        rows=(
            ".order-row",
            "[data-order-id]",
            ".order-item",
            ".purchase-item",
            ".order-list-item",
        ),
        order_id=(".order-id", "[data-order-id]", ".order-number", ".purchase-id"),
        customer=(".customer-name", ".buyer-name", ".orderer-name"),
        total=(".order-total", ".total-price", ".amount", ".purchase-amount"),
    ),
    "tabechoku": ListSelectorProfile(
        rows=(
            ".order-row",
            "[data-order-id]",
            ".order-item",
            ".order-list-item",
            ".order-list-row",
        ),
        order_id=(".order-id", "[data-order-id]", ".order-number", ".order-no"),
        customer=(".customer-name", ".buyer-name", ".orderer-name", ".user-name"),
        total=(".order-total", ".total-price", ".amount", ".order-amount", ".price"),
    ),
}


def get_profiles(*platforms: str) -> dict[str, ListSelectorProfile]:
    """Return the profiles for the given platforms (case-insensitive). Raise ValueError if any is unsupported."""
    if unsupported := [
        platform for platform in platforms if platform.lower() not in PROFILES
    ]:
        raise ValueError(
            f"Unsupported platforms {unsupported}; choose from {list(PROFILES)}."
        )
    return {platform.lower(): PROFILES[platform.lower()] for platform in platforms}


def strip_field_selectors(
    profiles: Mapping[str, ListSelectorProfile],
) -> dict[str, ListSelectorProfile]:
    """Return profiles with only their row selectors, for jobs that need just each page's outcome."""
    return {
        name: replace(profile, order_id=(), customer=(), total=())
        for name, profile in profiles.items()
    }


def scrape_pages(
    pages: DataFrame,
    profiles: Mapping[str, ListSelectorProfile] = PROFILES,
    row_limit: int | None = None,
) -> DataFrame:
    """Return one row per distinct page, with its ``outcome``, first matching ``row_selector`` and ``rows`` array.

    ``rows`` holds the first ``row_limit`` rows, or all if that is None or 0. A field of a row is null if no selector
    matches an element for it, and '' if only empty elements match.
    """
    skip_reason = f"""CASE
        WHEN NOT coalesce(lower(platform) IN ({literals(profiles)}), false) THEN 'unsupported_platform'
        WHEN {is_login_redirect('url')} THEN 'login_redirect'
    END"""
    flagged = pages.selectExpr(
        "page_id",
        "lower(platform) AS platform",
        "user_id",
        "job_id",
        "captured_at",
        f"{skip_reason} AS skipped",
        "html",
    )
    field_selectors = frozenset().union(
        *(
            profile.order_id + profile.customer + profile.total
            for profile in profiles.values()
        )
    )
    all_selectors = field_selectors.union(
        *(profile.rows for profile in profiles.values())
    )
    elements = outline(
        F.expr("IF(skipped IS NULL, html, NULL)"),
        all_selectors,
        with_text=field_selectors,
    )
    parsed_pages = flagged.withColumns(
        {"elements": elements, "profile": F.expr(profile_expr(profiles))}
    )
    return scrape_outlines(parsed_pages, row_limit)


def scrape_outlines(parsed_pages: DataFrame, row_limit: int | None = None) -> DataFrame:
    """Like ``scrape_pages``, for pages that already have ``elements``, ``profile`` and a ``skipped`` reason."""
    has_match = f"exists(elements, element -> {_matches_selector('selector')})"
    row_selector = first_where_short_circuit(
        "profile.rows", "selector", has_match, "string"
    )
    field_positions = {
        field: f"transform(profile.{field}, selector -> {_match_positions('selector')})"
        for field in SELECTOR_FIELDS[1:]
    }
    with_selector = compute_once(parsed_pages, row_selector=row_selector)
    with_positions = compute_once(
        with_selector, positions=_match_positions("row_selector"), **field_positions
    )
    row_positions = (
        f"slice(positions, 1, {int(row_limit)})" if row_limit else "positions"
    )
    return with_positions.selectExpr(
        "page_id",
        "platform",
        "user_id",
        "job_id",
        "captured_at",
        "coalesce(skipped, IF(row_selector IS NULL, 'no_rows', 'saved')) AS outcome",
        "row_selector",
        "CAST(size(positions) AS bigint) AS rows_found",
        f"transform({row_positions}, position -> {_ROW_FIELDS}) AS rows",
    ).distinct()


def _matches_selector(selector: str) -> str:
    return f"array_contains(element.selectors, {selector})"


def _match_positions(selector: str) -> str:
    """Return SQL for the positions in the ``elements`` array that match a selector."""
    return f"array_compact(transform(elements, (element, i) -> IF({_matches_selector(selector)}, i, NULL)))"


def descendants(position: str) -> str:
    """Return SQL for the descendants of the element at ``position`` in the ``elements`` array."""
    # Indexing touches only these elements, whereas ``slice`` would scan the whole page for each row.
    return f"transform(array_repeat(0, elements[{position}].descendants), (unused, i) -> elements[{position} + i + 1])"


def _field_value_expr(matches: str, value: str = "element.text") -> str:
    """Return SQL for the first non-empty value among each selector's first match inside the row at ``position``.

    ``matches`` holds each selector's ``_match_positions``. They are binary-searched, so rows may nest to any depth.
    """
    element_value = bind("element", "elements[found_at]", value)
    value_in_row = f"IF(found_at <= position + elements[position].descendants, {element_value}, NULL)"
    first_match = bind("found_at", first_above("places", "position"), value_in_row)
    merge_expr = (
        f"IF(found != '' OR size(places) = 0, found, coalesce({first_match}, found))"
    )
    return (
        f"aggregate({matches}, CAST(NULL AS string), (found, places) -> {merge_expr})"
    )


_ID_VALUE = "IF(element.text = '' AND profile.id_from_attribute, element.order_id, element.text)"
_ROW_FIELDS = f"""named_struct(
    'order_id', {_field_value_expr('order_id', _ID_VALUE)},
    'customer', {_field_value_expr('customer')},
    'total', {_field_value_expr('total')})"""


def profile_expr(profiles: Mapping[str, ListSelectorProfile]) -> str:
    """Return SQL for the profile of a row's ``platform``, as a struct."""

    def to_struct(profile: ListSelectorProfile) -> str:
        selector_arrays = ", ".join(
            f"'{field}', CAST(array({literals(getattr(profile, field))}) AS array<string>)"
            for field in SELECTOR_FIELDS
        )
        return f"named_struct({selector_arrays}, 'id_from_attribute', {profile.id_from_attribute})"

    cases = " ".join(
        f"WHEN {literal(platform)} THEN {to_struct(profile)}"
        for platform, profile in profiles.items()
    )
    return f"CASE platform {cases} END"


def explode_rows(scraped: DataFrame) -> DataFrame:
    """Explode scraped pages into rows, with a null ``order_id`` where no selector yields one."""
    return scraped.selectExpr(
        "* EXCEPT (rows)", "posexplode(rows) AS (position, row)"
    ).selectExpr(
        "page_id",
        "position + 1 AS row_no",
        "platform",
        "nullif(row.order_id, '') AS order_id",
        f"coalesce(row.customer, '{NOT_FOUND}') AS customer_name",
        f"coalesce(row.total, '{NOT_FOUND}') AS total",
        "user_id",
        "job_id",
        "captured_at",
    )


def explode_rows_with_fallback_ids(scraped: DataFrame) -> DataFrame:
    """Explode scraped pages into rows, deriving missing ids from the capture time so that reruns are deterministic."""
    fallback_id = "concat_ws('-', upper(platform), row_no, unix_seconds(captured_at))"
    return (
        explode_rows(scraped)
        .withColumn("order_id", F.expr(f"coalesce(order_id, {fallback_id})"))
        .drop("captured_at")
    )


def page_report(scraped: DataFrame) -> DataFrame:
    """Report each scraped page's outcome and the number of rows found and saved."""
    return scraped.selectExpr(
        "page_id",
        "job_id",
        "platform",
        "outcome",
        "row_selector",
        "rows_found",
        "CAST(size(rows) AS bigint) AS rows_saved",
    )


def get_latest_listed_orders(
    pages: DataFrame, regular_limit: int = REGULAR_ROW_LIMIT
) -> DataFrame:
    """Return the latest record of each listed order, and whether runs capped at ``regular_limit`` rows missed it."""
    per_order = aggregate(
        explode_rows(scrape_pages(pages)).filter("order_id IS NOT NULL"),
        ["platform", "user_id", "order_id"],
        "max(struct(captured_at, page_id, row_no, customer_name, total)) AS last",
        "count(*) AS sightings",
        "min(captured_at) AS first_seen",
        "min(row_no) AS best_row",
    )
    return per_order.selectExpr(
        "platform",
        "user_id",
        "order_id",
        "last.customer_name",
        "last.total",
        "sightings",
        "first_seen",
        "last.captured_at AS last_seen",
        f"best_row > {int(regular_limit)} AS missed_by_limit",
    )


def evaluate_selectors(
    pages: DataFrame,
    selectors: Iterable[str],
    platforms: Iterable[str] = tuple(PROFILES),
) -> DataFrame:
    """Count each selector's matches per ``source`` and platform, over the distinct pages that a list run would read.

    ``blank_elements`` counts the matches without visible text. Raises ValueError if a selector cannot be parsed.
    """
    unique_selectors = frozenset(selectors)
    eligible_pages = pages.filter(
        f"lower(platform) IN ({literals(platforms)}) AND NOT {is_login_redirect('url')}"
    )
    metrics = "struct(selector, size(texts) AS elements, size(array_compact(texts)) AS blank_elements)"
    selector_stats = bind(
        "texts",
        f"filter(elements, element -> {_matches_selector('selector')}).text",
        metrics,
    )
    per_page = eligible_pages.withColumn(
        "elements", outline(F.col("html"), unique_selectors, with_text=frozenset())
    ).selectExpr(
        "source",
        "page_id",
        "lower(platform) AS platform",
        f"transform(CAST(array({literals(sorted(unique_selectors))}) AS array<string>), selector -> {selector_stats}) AS tried",
    )
    return aggregate(
        per_page.distinct().selectExpr("*", "inline(tried)"),
        ["source", "platform", "selector"],
        "count(*) AS pages",
        "count_if(elements > 0) AS pages_matched",
        "sum(elements) AS elements",
        "sum(blank_elements) AS blank_elements",
        "min(IF(elements > 0, page_id, NULL)) AS first_page_id",
    )
