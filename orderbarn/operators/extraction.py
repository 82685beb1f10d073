"""Extract the order document that a detail page embeds or links to.

Shops embed order JSON in scripts in several ways. A page's candidates are tried in a fixed priority order, and
the first that is strict JSON is used. Extraction runs map-side; only its results are shuffled, to deduplicate
pages that were delivered twice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.functions import json_values, markup, urls
from orderbarn.functions.arrays import first_where
from orderbarn.functions.dates import utc_week
from orderbarn.functions.text import literal
from orderbarn.operators.documents import SAVED_COUNTS, filter_usable_documents
from orderbarn.operators.frames import (
    aggregate,
    broadcast_if_small,
    compute_once,
    join_aggregate,
)
from orderbarn.operators.scripts import (
    NEXT_DATA_EXPR,
    first_valid_json,
    to_script_regex,
    with_scripts,
)
from orderbarn.schemas import ENVELOPE
from orderbarn.sources.files import stage

JSON_LD_TYPE = "application/ld+json"

# Assignments in script code that hold an order document.
INITIAL_STATE = r"window\.__INITIAL_STATE__\s*=\s*(\{.+?\});"
ORDER_DATA = r"var\s+orderData\s*=\s*(\{.+?\});"
# For the 'base' platform: detect an order header in script code, then capture its enclosing object.
HEADER_SIGN = r"""order_header["']?\s*:\s*\{.+?\}(?=,|\s*$|\s*\})"""
HEADER_OBJECT = r'(\{.*?"order_header".*?\})'

_IS_BASE = "platform <=> 'base'"
_IS_REQUESTED = "coalesce(target_url, '') != ''"
_CANDIDATE = "struct<method: string, json_text: string>"
_DATA_JSON = first_where(
    "scripts",
    "script",
    "script.data_json || script.body != ''",
    "IF(script.body = '', script.data_json, script.body)",
)
_HREFS = f"transform({markup.elements('html', 'a')}, tag -> {markup.attributes('tag', 'href')}[0])"
_FIRST_LINKED_ORDER = first_where(
    _HREFS, "href", f"contains(href, '{urls.ORDER_PATH}')", urls.order_key("href")
)
_LINK_KEY = f"IF({urls.is_order_index('url')}, {_FIRST_LINKED_ORDER}, NULL)"
_URL_KEY = f"coalesce({urls.order_key('target_url')}, {urls.order_key('url')})"
_ORDER_KEYS = f"array({_URL_KEY}, {_LINK_KEY})"
_LOOKUP = ["job_id", "order_key"]
_HAS_LOOKUP = "job_id IS NOT NULL AND order_key IS NOT NULL"


def _candidate_struct(method: str, json_text: str) -> str:
    return f"named_struct('method', '{method}', 'json_text', {json_text})"


def _regex_candidate(method: str, pattern: str) -> str:
    """Build SQL for a candidate from a script's first regex match, or null if there is no match."""
    matches = f"regexp_extract_all(script.body, {literal(to_script_regex(pattern))}, 1)"
    return (
        f"get(transform({matches}, found -> {_candidate_struct(method, 'found')}), 0)"
    )


_DECLARED = f"array({_candidate_struct('next_data', NEXT_DATA_EXPR)}, {_candidate_struct('data_json', _DATA_JSON)})"
_GENERIC_CANDIDATES = f"""concat(
    {_DECLARED},
    transform(scripts, script -> coalesce(
        {_regex_candidate('initial_state', INITIAL_STATE)},
        {_regex_candidate('order_data', ORDER_DATA)})),
    transform(scripts, script -> IF(script.type = '{JSON_LD_TYPE}', {_candidate_struct('json_ld', 'script.body')}, NULL)))"""
_BASE_CANDIDATES = f"""concat(
    {_DECLARED},
    transform(scripts, script -> coalesce(
        IF(script.body RLIKE {literal(to_script_regex(HEADER_SIGN))}, {_regex_candidate('order_header', HEADER_OBJECT)}, NULL),
        {_regex_candidate('initial_state', INITIAL_STATE)})))"""


def _extract_first_json(pages: DataFrame, candidates: str) -> DataFrame:
    """Add ``scripts`` and the first valid candidate's ``method`` and ``json_text``. Empty JSON counts as no match."""
    extracted = compute_once(
        with_scripts(pages), winner=first_valid_json(candidates, _CANDIDATE)
    )
    is_found = f"NOT {json_values.is_empty_body('winner.json_text')}"
    return extracted.selectExpr(
        "* EXCEPT (winner)",
        f"IF({is_found}, winner.method, 'none') AS method",
        f"IF({is_found}, winner.json_text, NULL) AS json_text",
    )


def classify_urls(pages: DataFrame) -> DataFrame:
    """Classify each page's final URL by whether the capture reached the admin area or stopped at login."""
    return pages.selectExpr(
        "page_id",
        f"{urls.page_class('url')} AS page_class",
        f"{urls.is_login_redirect('url')} AS login_redirect",
    ).distinct()


def order_keys(pages: DataFrame, api_prefix: str) -> DataFrame:
    """Extract the order key from each page's URL, or an index page's first order link, and build the API URL."""
    keys = pages.selectExpr(
        "page_id",
        f"{_URL_KEY} AS url_key",
        f"{urls.numeric_order_key('url')} AS numeric_key",
        f"{_LINK_KEY} AS link_key",
    )
    return keys.distinct().withColumn(
        "api_url", F.concat(F.lit(api_prefix), F.coalesce("url_key", "link_key"))
    )


def extract_order_keys(pages: DataFrame) -> DataFrame:
    """Extract each 'base' page's ``order_key`` from its URL, or else its first order link. Keeps duplicates."""
    order_key = f"coalesce({_URL_KEY}, {_LINK_KEY}) AS order_key"
    return pages.filter(_IS_BASE).selectExpr(
        "page_id", "job_id", order_key, "captured_at"
    )


def find_embedded_json(pages: DataFrame) -> DataFrame:
    """Extract each page's embedded document from framework data, a data attribute, an assignment or JSON-LD."""
    return (
        _extract_first_json(pages, _GENERIC_CANDIDATES)
        .select("page_id", "method", "json_text")
        .distinct()
    )


def find_base_json(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each 'base' page's document, preferring its job's API response for the order over embedded JSON."""
    extracted = _extract_first_json(pages.filter(_IS_BASE), _BASE_CANDIDATES)
    with_keys = extracted.selectExpr(
        "page_id", "job_id", "method", "json_text", f"{_ORDER_KEYS} AS order_keys"
    )
    return _override_with_responses(with_keys, responses).select(
        "page_id", "method", "doc_id", "json_text"
    )


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest usable response per job and order key. Page lookups need no others."""
    latest = (
        "max_by(struct(doc_id, captured_at, raw), struct(captured_at, doc_id)) AS last"
    )
    return aggregate(
        filter_usable_documents(responses.filter(_HAS_LOOKUP)), _LOOKUP, latest
    ).select(*_LOOKUP, "last.*")


def _override_with_responses(extracted: DataFrame, responses: DataFrame) -> DataFrame:
    """Replace a page's extracted JSON with its job's latest usable response for one of its ``order_keys``.

    The extraction results are staged, so each page is read once. Only responses referenced by a page are parsed, and
    if the keys are small enough to broadcast, the other responses are filtered out before any shuffle.
    """
    extracted = stage(extracted.distinct())
    keys = extracted.selectExpr(
        "page_id", "job_id", "posexplode(order_keys) AS (rank, order_key)"
    ).filter(_HAS_LOOKUP)
    referenced = responses.join(
        broadcast_if_small(keys.select(*_LOOKUP)), _LOOKUP, "left_semi"
    )
    matched = join_aggregate(keys, get_latest_responses(referenced), _LOOKUP, "inner")
    best_matches = aggregate(
        matched, ["page_id"], "min(struct(rank, doc_id, raw)) AS answer"
    )
    return extracted.join(best_matches, "page_id", "left").selectExpr(
        "* EXCEPT (method, json_text, order_keys, answer)",
        "CASE answer.rank WHEN 0 THEN 'api_url' WHEN 1 THEN 'api_link' ELSE method END AS method",
        "answer.doc_id",
        "coalesce(answer.raw, json_text) AS json_text",
    )


def page_documents(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Convert each distinct page to a document feed row, using its platform's extraction rules.

    ``doc_id`` is the page's id and ``raw`` its document. If there is none, ``failure`` says why: 'bad_request' if no
    target URL was given, else 'no_html', 'login', 'no_script' or 'no_json'. Only failed pages keep their ``html``.
    """
    return to_page_documents(_override_with_responses(search_pages(pages), responses))


def search_pages(pages: DataFrame) -> DataFrame:
    """Extract embedded JSON and, for 'base' pages, the ``order_keys`` of preferred API responses. Keeps duplicates."""
    candidates = f"IF({_IS_REQUESTED}, IF({_IS_BASE}, {_BASE_CANDIDATES}, {_GENERIC_CANDIDATES}), NULL)"
    failure = f"""CASE
        WHEN NOT {_IS_REQUESTED} THEN 'bad_request'
        WHEN coalesce(html, '') = '' THEN 'no_html'
        WHEN {urls.contains_any('url', 'login', 'two_factor')} THEN 'login'
        WHEN NOT exists(scripts, script -> script.body != '') THEN 'no_script'
        ELSE 'no_json'
    END"""
    return _extract_first_json(pages, candidates).selectExpr(
        "page_id",
        "url",
        *ENVELOPE,
        "method",
        "json_text",
        f"{failure} AS failure",
        "IF(method = 'none', html, NULL) AS html",
        f"IF({_IS_BASE} AND {_IS_REQUESTED}, {_ORDER_KEYS}, NULL) AS order_keys",
    )


def to_page_documents(extracted: DataFrame) -> DataFrame:
    """Project the output of ``search_pages`` to the ``page_documents`` schema."""
    return extracted.selectExpr(
        "page_id AS doc_id",
        "url",
        *ENVELOPE,
        "method",
        "json_text AS raw",
        "IF(method = 'none', failure, NULL) AS failure",
        "IF(method = 'none', html, NULL) AS html",
    )


def find_pages_without_json(documents: DataFrame) -> DataFrame:
    """Return the ``page_documents`` rows where extraction ran but failed, with the columns needed to replay them."""
    return documents.filter("failure != 'bad_request'").selectExpr(
        "doc_id AS page_id", "url", *ENVELOPE, "failure AS reason", "html"
    )


def get_page_outcomes(parsed: DataFrame) -> DataFrame:
    """Return the ``outcome``, envelope and saved record counts of each parsed ``page_documents`` row."""
    with_counts = parsed.selectExpr(
        "doc_id AS page_id", *ENVELOPE, "failure", *SAVED_COUNTS
    )
    outcome = """CASE
        WHEN failure = 'bad_request' THEN failure
        WHEN failure IS NOT NULL THEN 'no_json'
        WHEN customers_saved + orders_saved + items_saved > 0 THEN 'saved'
        ELSE 'nothing_saved'
    END"""
    return with_counts.selectExpr(
        "*", f"{outcome} AS outcome", f"{outcome} = 'saved' AS success"
    )


def compute_extraction_coverage(parsed: DataFrame) -> DataFrame:
    """Count parsed ``page_documents`` rows and saved orders per platform, week and extraction method."""
    by_method = aggregate(
        parsed.filter("NOT failure <=> 'bad_request'"),
        ["platform", f"{utc_week('captured_at')} AS week_start", "method"],
        "count(*) AS pages",
        "count_if(verdict = 'accepted') AS orders_saved",
    )
    return by_method.selectExpr(
        "*", "pages / sum(pages) OVER (PARTITION BY platform, week_start) AS share"
    )
