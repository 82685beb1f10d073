"""Learn selectors for redesigned order list pages, using stored orders as labels.

When a page contains a stored order's id, the stored record gives the buyer and total expected next to it. This labels
some rows automatically, and each selector is scored by how often it extracts the expected values.

A platform may use any number of layouts at once. Each layout is identified by its row selector, and field selectors
are learned per layout. A selector is kept only if it ranks first on at least one labelled page, so a spurious selector
that always co-occurs with a better one is discarded, however often it happens to be correct.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.functions.amounts import parse_displayed_amount
from orderbarn.functions.outline import outline
from orderbarn.functions.text import WHITE_SPACE, literal, literals, nfkc
from orderbarn.functions.urls import is_login_redirect
from orderbarn.operators.dashboard import with_customer_name
from orderbarn.operators.frames import aggregate, compute_once, join_aggregate
from orderbarn.operators.lists import (
    PROFILES,
    SELECTOR_FIELDS,
    ListSelectorProfile,
    descendants,
    profile_expr,
    scrape_outlines,
)
from orderbarn.sources.files import stage

# Prefer class and attribute selectors, which unlike positions and bare tags still work after a column is inserted.
# Break ties by precision, smoothed with two extra misses so a rarely tested selector does not outrank a reliable one.
_SELECTOR_SORT_KEY = "struct(left(selector, 1) IN ('.', '[') AS is_mark, matches / (tries + 2) AS trust, selector)"
_RULE_KEY_COLUMNS = ["platform", "layout", "field", "selector"]


def outlined_lists(
    pages: DataFrame, profiles: Mapping[str, ListSelectorProfile] = PROFILES
) -> DataFrame:
    """Return distinct list pages of supported platforms with HTML parsed into ``elements``, excluding login pages."""
    return _outline_list_pages(pages, profiles).distinct()


def unreadable_pages(
    pages: DataFrame, profiles: Mapping[str, ListSelectorProfile] = PROFILES
) -> DataFrame:
    """Return the pages from ``outlined_lists`` that match no known row selector."""
    is_readable = (
        f"arrays_overlap(flatten(elements.selectors), ({profile_expr(profiles)}).rows)"
    )
    flagged_pages = compute_once(
        _outline_list_pages(pages, profiles), is_readable=is_readable
    )
    return flagged_pages.filter("NOT is_readable").drop("is_readable").distinct()


def learn_selectors(
    page_outlines: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    min_matches: int = 2,
    min_precision: float = 0.6,
) -> DataFrame:
    """Learn and rank selectors per platform, ``layout`` and field from the staged output of ``outlined_lists``.

    ``matches`` counts the labelled rows a selector extracts correctly; ``precision`` is matches divided by attempts.
    """

    def select_best_per_page(page_scores: DataFrame) -> DataFrame:
        page_scores = stage(page_scores)
        total_scores = aggregate(
            page_scores,
            _RULE_KEY_COLUMNS,
            "sum(matches) AS matches",
            "sum(tries) AS tries",
        )
        eligible_selectors = total_scores.filter(
            f"matches >= {int(min_matches)} AND matches / tries >= {float(min_precision)}"
        )
        candidates = join_aggregate(
            page_scores.select("page_id", *_RULE_KEY_COLUMNS),
            eligible_selectors,
            _RULE_KEY_COLUMNS,
            "inner",
        )
        best_selector_expr = f"max_by(struct(layout, selector, matches, tries), {_SELECTOR_SORT_KEY}) AS best"
        return aggregate(
            candidates, ["page_id", "platform", "field"], best_selector_expr
        ).selectExpr("* EXCEPT (best)", "best.*")

    labelled_rows = stage(
        _find_labelled_rows(page_outlines, with_customer_name(orders, customers))
    )
    row_selectors = stage(select_best_per_page(_evaluate_row_selectors(labelled_rows)))
    field_selectors = select_best_per_page(
        _evaluate_field_selectors(
            labelled_rows.join(row_selectors.select("page_id", "layout"), "page_id")
        )
    )
    rank_expr = f"row_number() OVER (PARTITION BY platform, layout, field ORDER BY {_SELECTOR_SORT_KEY} DESC) AS rank"
    selectors = row_selectors.union(field_selectors).drop("page_id").distinct()
    return selectors.selectExpr(
        "platform",
        "layout",
        "field",
        rank_expr,
        "selector",
        "matches",
        "matches / tries AS precision",
    )


def scrape_with_learned_selectors(
    page_outlines: DataFrame, learned_selectors: DataFrame
) -> DataFrame:
    """Scrape each page like ``lists.scrape_pages``, using the learned layout matching the id and the most fields.

    Every page is returned. Pages that no learned layout can parse have the outcome 'no_rows'.
    """
    selector_expr = "explode(array_distinct(flatten(elements.selectors))) AS selector"
    page_selectors = page_outlines.selectExpr("page_id", "platform", selector_expr)
    matched_selectors = join_aggregate(
        page_selectors, stage(learned_selectors), ["platform", "selector"], "inner"
    )
    ranked_selectors_template = "sort_array(collect_list(IF(field = '{0}', struct(rank, selector), NULL))).selector AS {0}"
    layouts = aggregate(
        matched_selectors,
        ["page_id", "layout"],
        *map(ranked_selectors_template.format, SELECTOR_FIELDS),
        "max(matches) AS matches",
    )
    layout_sort_key = "struct(sign(size(customer)) + sign(size(total)), left(layout, 1) IN ('.', '['), matches, layout)"
    best_profile_expr = f"max_by(struct({', '.join(SELECTOR_FIELDS)}, true AS id_from_attribute), {layout_sort_key}) AS profile"
    profiles = aggregate(
        layouts.filter("size(rows) > 0 AND size(order_id) > 0"),
        ["page_id"],
        best_profile_expr,
    )
    scraped = scrape_outlines(
        page_outlines.join(profiles, "page_id", "left").selectExpr(
            "*", "string(NULL) AS skipped"
        )
    )
    # Bare tag selectors also match headings and menus, so drop rows in which every field is null.
    order_rows_expr = "filter(rows, row -> coalesce(row.order_id, row.customer, row.total) IS NOT NULL)"
    return compute_once(scraped, orders=order_rows_expr).selectExpr(
        "* EXCEPT (outcome, rows_found, rows, orders)",
        "IF(size(orders) > 0, 'saved', 'no_rows') AS outcome",
        "bigint(size(orders)) AS rows_found",
        "orders AS rows",
    )


def _outline_list_pages(
    pages: DataFrame, profiles: Mapping[str, ListSelectorProfile]
) -> DataFrame:
    is_list_page = (
        f"platform IN ({literals(profiles)}) AND NOT {is_login_redirect('url')}"
    )
    list_pages = pages.withColumn("platform", F.lower("platform")).filter(is_list_page)
    return list_pages.withColumn("elements", outline(F.col("html"))).drop("html")


def _normalise_name(text_expr: str) -> str:
    return f"translate({nfkc(text_expr)}, {literal(WHITE_SPACE)}, '')"


def _field_match_conditions(text_expr: str, prefix: str = "") -> dict[str, str]:
    """Return a SQL condition per field comparing the text with its label; null if there is no stored value to compare."""
    return {
        "order_id": f"{text_expr} = {prefix}id",
        "customer": f"{_normalise_name(text_expr)} = nullif({prefix}name, '')",
        "total": f"{parse_displayed_amount(nfkc(text_expr))} <=> {prefix}total",
    }


def _find_labelled_rows(
    page_outlines: DataFrame, orders_with_names: DataFrame
) -> DataFrame:
    """Find each stored order's row on a page: the smallest ancestor of its id element that matches the most fields.

    A row cannot contain another order's id, so the search is bounded by the neighbouring ids.
    """
    # Only the innermost element with text can be an id, so the text of rows and wrappers is never shuffled.
    is_innermost = f"element.text != '' AND NOT exists({descendants('position')}, inner -> inner.text != '')"
    innermost_texts_expr = f"transform(elements, (element, position) -> IF({is_innermost}, element.text, NULL))"
    candidate_ids = page_outlines.selectExpr(
        "page_id", "platform", f"posexplode({innermost_texts_expr}) AS (position, id)"
    )
    stored_orders = orders_with_names.selectExpr(
        "id", "lower(platform) AS platform", "customer_name", "total_amount"
    )
    matched_orders = candidate_ids.join(stored_orders, ["platform", "id"])
    id_positions = aggregate(
        matched_orders,
        ["page_id", "id", "customer_name", "total_amount"],
        "max(position) AS position",
    )
    label_expr = f"struct(position, id, {_normalise_name('customer_name')} AS name, total_amount AS total) AS label"
    labels = aggregate(
        id_positions.selectExpr("page_id", label_expr),
        ["page_id"],
        "sort_array(collect_list(label)) AS labels",
    )

    start = "coalesce(get(labels, n - 1).position, -1) + 1"
    end = "coalesce(get(labels, n + 1).position, size(elements))"
    ancestors_expr = f"""filter(sequence({start}, label.position), outer ->
        outer < label.position AND outer + elements[outer].descendants BETWEEN label.position AND {end} - 1)"""
    match_count_expr = " + ".join(
        f"int(exists(row.inside, element -> coalesce({condition}, false)))"
        for condition in _field_match_conditions("element.text", "label.").values()
    )
    candidate_rows_expr = f"""transform({ancestors_expr}, outer ->
        struct(outer AS position, elements[outer].selectors AS selectors, {descendants('outer')} AS inside))"""
    best_row_expr = f"array_max(transform({candidate_rows_expr}, row -> struct({match_count_expr} AS fields_shown, row AS row, label AS label)))"
    labelled_rows_expr = f"filter(transform(labels, (label, n) -> {best_row_expr}), found -> found.fields_shown > 1)"
    pages = compute_once(
        page_outlines.join(labels, "page_id"), labelled=labelled_rows_expr
    )
    return pages.selectExpr(
        "page_id", "platform", "size(labelled) AS page_rows", "inline(labelled)"
    ).selectExpr(
        "page_id",
        "platform",
        "page_rows",
        "label.*",
        "row.selectors",
        "row.inside",
        "array_distinct(flatten(row.inside.selectors)) AS selectors_inside",
    )


def _evaluate_row_selectors(labelled_rows: DataFrame) -> DataFrame:
    """Score row selectors on all of a page's labelled rows. A correct one matches the row but none of its descendants."""
    candidates = labelled_rows.selectExpr(
        "*", "explode(array_union(selectors, selectors_inside)) AS selector"
    )
    match_count_expr = (
        "count_if(NOT array_contains(selectors_inside, selector)) AS matches"
    )
    page_scores = aggregate(
        candidates,
        ["page_id", "platform", "selector"],
        match_count_expr,
        "max(page_rows) AS tries",
    )
    return page_scores.selectExpr("*", "selector AS layout", "'rows' AS field")


def _evaluate_field_selectors(labelled_rows: DataFrame) -> DataFrame:
    """Score field selectors by whether their first match in a row equals the stored value, ignoring empty matches."""
    candidates = labelled_rows.selectExpr("*", "explode(selectors_inside) AS selector")
    extracted = compute_once(
        candidates,
        texts="filter(inside, element -> array_contains(element.selectors, selector)).text",
    )
    stack_args = ", ".join(
        f"'{field}', IF(texts[0] = '', NULL, {condition})"
        for field, condition in _field_match_conditions("texts[0]").items()
    )
    match_results = extracted.selectExpr(
        "*", f"stack(3, {stack_args}) AS (field, is_right)"
    )
    return aggregate(
        match_results,
        ["page_id", *_RULE_KEY_COLUMNS],
        "count_if(is_right) AS matches",
        "count(is_right) AS tries",
    )
