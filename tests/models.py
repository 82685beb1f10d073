"""Slow, row-by-row reference implementations of jobs that SQL cannot express, using only the standard library."""

import json
import re
import unicodedata
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from itertools import combinations, pairwise
from xml.etree.ElementTree import Element, SubElement

# Row, id, buyer and total selectors for each platform. They are duplicated rather than imported so that tests
# can catch mistakes in the library's own list.
SELECTORS = {
    "base": (
        ".order-list-row .order-row [data-order-id] .order-item",
        ".order-id [data-order-id] .order-number td:first-child",
        ".order-customer .customer-name .buyer-name td:nth-child(2)",
        ".order-total .total-price .amount td:last-child",
    ),
    "shopify": (
        ".order-row [data-order-id] .Polaris-DataTable__Row",
        "[data-order-id] .order-id .order-number",
        ".customer-name .buyer-name [data-customer-name]",
        ".order-total .total-price [data-total]",
    ),
    "rakuten": (
        ".order-row [data-order-id] .order-list-item .order-item",
        ".order-id [data-order-id] .order-number .order-no",
        ".customer-name .buyer-name .orderer-name",
        ".order-total .total-price .amount .order-amount",
    ),
    "furusato": (
        ".order-row [data-order-id] .order-item .purchase-item .order-list-item",
        ".order-id [data-order-id] .order-number .purchase-id",
        ".customer-name .buyer-name .orderer-name",
        ".order-total .total-price .amount .purchase-amount",
    ),
    "tabechoku": (
        ".order-row [data-order-id] .order-item .order-list-item .order-list-row",
        ".order-id [data-order-id] .order-number .order-no",
        ".customer-name .buyer-name .orderer-name .user-name",
        ".order-total .total-price .amount .order-amount .price",
    ),
}
# The three patterns for the optional header search, duplicated for the same reason.
HEADER_PATTERNS = (
    r'(\{[^{}]*"order_header"[^{}]*\{[^{}]*\})',
    r'(\{.*?"order_header"\s*:\s*\{.*?\})',
    r"""order_header["']?\s*:\s*(\{.+?\})(?=\s*[,}])""",
)
INVALID = object()
_DECODER = json.JSONDecoder(parse_constant=int)


def read_json(text: str | None) -> object:
    try:
        return _DECODER.decode(text)
    except (ValueError, TypeError):
        return INVALID


def is_non_empty_json(text: str | None) -> bool:
    value = read_json(text)
    return value is not INVALID and bool(value)


class _Page(HTMLParser):
    """HTML parser that builds an element tree, storing text as child elements named '#text'."""

    IMPLIED_ENDS = {
        "li": {"li"},
        "td": {"td", "th"},
        "th": {"td", "th"},
        "tr": {"td", "th", "tr"},
    }

    def __init__(self, html: str):
        super().__init__()
        self.path = [Element("page")]
        self.root = self.path[0]
        self.feed(html)
        if self.cdata_elem:
            self.feed(f"</{self.cdata_elem}>")
        elif not self.rawdata.startswith("<"):
            self.close()

    def handle_starttag(self, tag, attrs):
        while self.path[-1].tag in self.IMPLIED_ENDS.get(tag, ()):
            self.path.pop()
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in reversed(attrs)}
        )
        if tag not in ("br", "img", "input", "link", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.path):
            while self.path.pop().tag != tag:
                pass

    def handle_data(self, data):
        SubElement(self.path[-1], "#text").text = data


def parse_html(html: str | None) -> Element:
    return _Page(html or "").root


def scripts(html: str | None) -> list[tuple[dict, str]]:
    return [
        (script.attrib, "".join(script.itertext()))
        for script in parse_html(html).iter("script")
    ]


def group(pattern: str, text: str | None) -> str | None:
    return (re.findall(pattern, text or "", re.DOTALL) + [None])[0]


def embedded_json(html: str | None, is_base: bool = False) -> tuple[str, str | None]:
    script_tags = scripts(html)
    candidates = [
        ("next_data", text)
        for attrs, text in script_tags
        if attrs.get("id") == "__NEXT_DATA__"
    ][:1]
    candidates += [
        ("data_json", value)
        for attrs, text in script_tags
        if "data-json" in attrs and (value := text or attrs["data-json"])
    ][:1]
    for _, text in script_tags:
        patterns = {"initial_state": r"window\.__INITIAL_STATE__\s*=\s*(\{.+?\});"}
        if not is_base:
            patterns["order_data"] = r"var\s+orderData\s*=\s*(\{.+?\});"
        elif group(r"""order_header["']?\s*:\s*\{.+?\}(?=,|\s*$|\s*\})""", text):
            patterns = {"order_header": r'\{.*?"order_header".*?\}', **patterns}
        candidates += [
            (method, value)
            for method, pattern in patterns.items()
            if (value := group(pattern, text))
        ][:1]
    candidates += [
        ("json_ld", text)
        for attrs, text in script_tags
        if attrs.get("type") == "application/ld+json" and not is_base
    ]
    valid_candidates = [
        candidate for candidate in candidates if read_json(candidate[1]) is not INVALID
    ]
    return (
        valid_candidates[0]
        if valid_candidates and is_non_empty_json(valid_candidates[0][1])
        else ("none", None)
    )


def extract_page_keys(page: dict) -> tuple[str | None, str | None]:
    """Return the order keys from the page's URL and, for index pages, its first order link."""
    key_pattern = "(?ai)/orders/order/([a-z0-9]+)"
    url = page["url"] or ""
    links = [
        a.get("href")
        for a in parse_html(page["html"]).iter("a")
        if "/orders/order/" in a.get("href", "")
    ]
    is_index = "/orders/" in url and "/order/" not in url
    return group(key_pattern, page["target_url"]) or group(key_pattern, url), (
        group(key_pattern, links[0]) if links and is_index else None
    )


def page_documents(
    pages: list[dict], responses: list[dict]
) -> dict[int, tuple[str, int | None, str | None]]:
    """Map each page id to its extraction method, matched response id and JSON."""
    sorted_responses = sorted(
        responses, key=lambda row: (row["captured_at"], row["doc_id"])
    )
    latest = {
        (row["job_id"], row["order_key"]): row
        for row in sorted_responses
        if is_non_empty_json(row["raw"])
    }
    documents = {}
    for page in pages:
        is_base = page["platform"] == "base"
        method, text = embedded_json(page["html"], is_base)
        lookups = (
            zip(
                ("api_url", "api_link"),
                ((page["job_id"], key) for key in extract_page_keys(page)),
            )
            if is_base
            else ()
        )
        api_matches = [
            (api_method, latest[key]["doc_id"], latest[key]["raw"])
            for api_method, key in lookups
            if None not in key and key in latest
        ]
        documents[page["page_id"]] = (*api_matches, (method, None, text))[0]
    return documents


def select(scope: Element, selector: str) -> list[Element]:
    """Return the descendants that match a class, attribute or cell-position selector."""
    matches = set()
    for parent in scope.iter():
        children = [child for child in parent if child.tag != "#text"]
        cells = {
            "td:first-child": children[:1],
            "td:nth-child(2)": children[1:2],
            "td:last-child": children[-1:],
        }
        matches.update(child for child in cells.get(selector, ()) if child.tag == "td")
        matches.update(
            child
            for child in children
            if selector in (f".{name}" for name in child.get("class", "").split())
        )
        matches.update(
            child
            for child in children
            if selector in (f"[{name}]" for name in child.attrib)
        )
    return [element for element in scope.iter() if element in matches]


def list_rows(page: dict) -> tuple[str, str | None, list[tuple]]:
    """Return a list page's outcome, its matched row selector, and each row's id (or None), buyer and total."""
    profile = SELECTORS.get(platform := (page["platform"] or "").lower())
    if profile is None or "login" in (page["url"] or "").lower():
        return "login_redirect" if profile else "unsupported_platform", None, []

    def extract_field(
        row: Element, selectors: list[str], attribute: str | None = None
    ) -> str:
        first_matches = [
            element for selector in selectors for element in select(row, selector)[:1]
        ]
        texts = [
            re.sub(r"(?a)\s+", " ", "".join(match.itertext())).strip()
            or match.get(attribute)
            for match in first_matches
        ]
        return next(filter(None, texts), "") if texts else None

    root = parse_html(page["html"])
    attribute = None if platform == "base" else "data-order-id"
    row_selectors, id_selectors, buyer_selectors, total_selectors = map(
        str.split, profile
    )
    for selector in row_selectors:
        parsed_rows = [
            (
                extract_field(row, id_selectors, attribute) or None,
                *(
                    "取得不可" if text is None else text
                    for text in (
                        extract_field(row, buyer_selectors),
                        extract_field(row, total_selectors),
                    )
                ),
            )
            for row in select(root, selector)
        ]
        if parsed_rows:
            return "saved", selector, parsed_rows
    return "no_rows", None, []


def flat_list_rows(pages: list[dict]) -> list[tuple]:
    flat_rows = []
    for page in pages:
        for row_number, (order_id, name, total) in enumerate(
            list_rows(page)[2][:10], start=1
        ):
            fallback_id = f"{page['platform'].upper()}-{row_number}-{int(page['captured_at'].timestamp())}"
            platform = page["platform"].lower()
            flat_rows.append(
                (
                    page["page_id"],
                    row_number,
                    platform,
                    order_id or fallback_id,
                    name,
                    total,
                    page["user_id"],
                    page["job_id"],
                )
            )
    return flat_rows


def normalise_row(row: dict) -> dict:
    def clean(column: str) -> str | None:
        text = unicodedata.normalize("NFKC", row[column] or "").strip(" ")
        return None if text in ("", "取得不可") else text

    amount_text = group(r"-?[0-9][0-9,]*(?:\.[0-9]+)?", clean("total"))
    amount = amount_text and Decimal(amount_text.replace(",", "")).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    date_pattern = (
        r"(?a)\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?\Z"
    )
    try:
        parsed_date = datetime.fromisoformat(group(date_pattern, row["order_date"]))
    except (TypeError, ValueError):
        parsed_date = None
    return {
        "row_id": row["row_id"],
        "order_id": clean("order_id"),
        "platform": clean("platform") and clean("platform").lower(),
        "user_id": row["user_id"] or None,
        "customer_name": clean("customer"),
        "total_amount": amount if amount_text and abs(amount) < 10**8 else None,
        "order_date": (
            parsed_date.replace(tzinfo=parsed_date.tzinfo or UTC)
            if parsed_date
            else row["captured_at"]
        ),
        "date_assumed": parsed_date is None,
        "status": clean("status") or "未処理",
    }


def replay_writes(writes: list[dict], orders: list[dict]) -> list[tuple]:
    owners = {order["id"]: order["user_id"] for order in orders}
    results = []
    for write in sorted(writes, key=lambda row: (row["sent_at"], row["write_id"])):
        key = write["id"]
        new_owner = write["user_id"]
        allowed_owners = (None, write["caller_id"])
        op = (
            ("update" if key in owners else "insert")
            if write["op"] == "upsert"
            else write["op"]
        )
        if not key or op not in ("insert", "update", "delete"):
            results.append((write["write_id"], key, "invalid", False, None))
            continue
        if (key in owners) == (op == "insert"):
            outcome = "duplicate" if op == "insert" else "missing"
        elif owners.get(key) not in allowed_owners or (
            op != "delete" and new_owner not in allowed_owners
        ):
            outcome = "denied"
        elif op == "insert" and None in (write["platform"], write["order_date"]):
            outcome = "incomplete"
        elif op == "delete":
            outcome = "deleted"
            del owners[key]
        else:
            outcome = {"insert": "inserted", "update": "updated"}[op]
            owners[key] = owners.get(key) if new_owner is None else new_owner
        results.append(
            (write["write_id"], key, outcome, key in owners, owners.get(key))
        )
    return results


def apply_permitted_writes(
    initial_tables: list[list[dict]], writes: list[list[dict]], now: datetime
) -> tuple[list[dict], list[set]]:
    """Apply the writes and return the customers, orders and lines by id, plus the rejected write ids per table."""
    customers, orders, lines = tables = [
        {row["id"]: row for row in table} for table in initial_tables
    ]
    required_columns = [
        ("name",),
        ("platform", "order_date"),
        ("order_id", "product_name", "price", "subtotal"),
    ]
    defaults = [
        {},
        {"status": "未処理", "total_amount": 0, "shipping_fee": 0, "tax": 0},
        {"unit": "kg", "quantity": 1},
    ]

    def apply_write(
        table_index: int, key: str | None, op: str, caller_id: str | None, payload: dict
    ) -> bool:
        def is_visible(row: dict) -> bool:
            ownership_row = (
                orders.get(row.get("order_id")) if tables[table_index] is lines else row
            )
            return ownership_row is not None and ownership_row.get("user_id") in (
                None,
                caller_id,
            )

        old_row = tables[table_index].get(key)
        if not key or op not in (
            ("upsert", "update", "delete") if old_row else ("upsert", "insert")
        ):
            return False
        if old_row and not is_visible(old_row):
            return False
        if op == "delete":
            del tables[table_index][key]
            for row in [
                row
                for row in orders.values()
                if table_index == 0 and row.get("customer_id") == key
            ]:
                orders[row["id"]] = row | {"customer_id": None, "updated_at": now}
            for row in [
                row
                for row in lines.values()
                if table_index == 1 and row["order_id"] == key
            ]:
                del lines[row["id"]]
            return True
        new_row = (
            (old_row or {"id": key, "created_at": now, **defaults[table_index]})
            | payload
            | {"updated_at": now}
        )
        overflows = any(
            isinstance(value, Decimal) and abs(value) >= 10**8
            for value in payload.values()
        )
        violates_foreign_key = (
            "customer_id" in payload and payload["customer_id"] not in customers
        )
        if (
            overflows
            or violates_foreign_key
            or not is_visible(new_row)
            or any(column not in new_row for column in required_columns[table_index])
        ):
            return False
        tables[table_index][key] = new_row
        return True

    rejected_ids = [set(), set(), set()]
    write_log = {
        (row["sent_at"], table_index, row["write_id"]): row
        for table_index, feed in enumerate(writes)
        for row in feed
    }
    for (_, table_index, write_id), row in sorted(write_log.items()):
        fields = {
            column: value
            for column, value in list(row.items())[5:]
            if value is not None
        }
        if not apply_write(table_index, row["id"], row["op"], row["caller_id"], fields):
            rejected_ids[table_index].add(write_id)
    return tables, rejected_ids


def resolve_identities(customers: list[dict]) -> list[tuple]:
    neighbours = defaultdict(set)
    for row in customers:
        email = (row["email"] or "").strip(" ").lower()
        digits = re.sub("[^0-9]", "", unicodedata.normalize("NFKC", row["phone"] or ""))
        for contact in [("email", email)] * bool(email) + [("phone", digits)] * bool(
            digits.strip("0")
        ):
            neighbours[contact].add(row["id"])
            neighbours[row["id"]].add(contact)
    identities = {}
    for root_id in sorted(row["id"] for row in customers):
        visited, frontier = set(), {root_id} - identities.keys()
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[node] for node in frontier)) - visited
        members = [node for node in visited if isinstance(node, str)]
        identities.update(
            {member: (member, root_id, len(members)) for member in members}
        )
    return list(identities.values())


def find_similar_names(orders: list[dict], items: list[dict]) -> list[tuple]:
    owners = {order["id"]: order["user_id"] for order in orders}
    bigrams = defaultdict(dict)
    for item in items:
        normalised_name = "".join(
            unicodedata.normalize("NFKC", item["product_name"]).lower().split()
        )
        if owners.get(item["order_id"]) is not None and len(normalised_name) > 1:
            bigrams[owners[item["order_id"]]][item["product_name"]] = set(
                pairwise(normalised_name)
            )
    return [
        (owner, name_a, name_b, len(a & b) / len(a | b))
        for owner, names in bigrams.items()
        for (name_a, a), (name_b, b) in combinations(sorted(names.items()), 2)
        if 10 * len(a & b) >= 7 * len(a | b)
    ]
