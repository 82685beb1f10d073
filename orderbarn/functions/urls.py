"""Classify captured pages and extract order keys by URL. URLs are not decoded, and a null URL matches nothing."""

from orderbarn.functions.text import first_group, literal

ORDER_PATH = "/orders/order/"


def contains_any(url: str, *keywords: str) -> str:
    """Check whether the URL contains any of the keywords, ignoring case. Keywords must be lowercase."""
    condition = " OR ".join(
        f"contains(lower({url}), {literal(keyword)})" for keyword in keywords
    )
    return f"coalesce({condition}, false)"


def is_login_redirect(url: str) -> str:
    """Check whether a list run was redirected to a login page instead of its order list."""
    return contains_any(url, "login")


def page_class(url: str) -> str:
    """Classify the page that a capture reached as 'admin', 'two_factor', 'login' or 'other'."""
    return f"""CASE
        WHEN {contains_any(url, 'shop_admin', '/dashboard')} THEN 'admin'
        WHEN {contains_any(url, 'two_factor')} THEN 'two_factor'
        WHEN {contains_any(url, '/login')} THEN 'login'
        ELSE 'other'
    END"""


def order_key(url: str) -> str:
    """Extract the alphanumeric order key that follows the order path."""
    return first_group(url, f"(?i){ORDER_PATH}([A-Z0-9]+)")


def numeric_order_key(url: str) -> str:
    """Extract the legacy, digits-only order key."""
    return first_group(url, f"{ORDER_PATH}([0-9]+)")


def is_order_index(url: str) -> str:
    """Check whether the URL points to an order list rather than a single order."""
    return f"(contains({url}, '/orders/') AND NOT contains({url}, '/order/'))"
