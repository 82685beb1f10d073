"""Identity resolution for customer records linked transitively by shared email addresses and phone numbers."""

from pyspark.sql import DataFrame

from orderbarn.functions.text import nfkc
from orderbarn.operators.components import connected_components
from orderbarn.operators.frames import aggregate, join_aggregate


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Return each record's ``person_id`` (the smallest id in its component) and that person's ``record_count``."""
    components = connected_components(_build_contact_edges(customers))
    component_sizes = aggregate(
        components, ["parent AS person_id"], "count(*) + 1 AS record_count"
    )
    identities = (
        customers.select("id")
        .join(components, "id", "left")
        .selectExpr("id", "coalesce(parent, id) AS person_id")
    )
    return join_aggregate(identities, component_sizes, ["person_id"]).fillna(
        {"record_count": 1}
    )


def _build_contact_edges(customers: DataFrame) -> DataFrame:
    """Link each record to the smallest id with the same contact, keeping the edge count linear in the record count."""
    normalised = customers.selectExpr(
        "id",
        "lower(trim(email)) AS email",
        f"regexp_replace({nfkc('phone')}, '[^0-9]', '') AS digits",
    )
    email_key = "IF(email != '', 'mail:' || email, NULL)"
    phone_key = "IF(digits RLIKE '[1-9]', 'tel:' || digits, NULL)"
    contacts = normalised.selectExpr(
        "id", f"explode(array({email_key}, {phone_key})) AS contact"
    ).filter("contact IS NOT NULL")
    shared_contacts = aggregate(
        contacts, ["contact"], "min(id) AS parent", "count(*) AS records"
    ).filter("records > 1")
    return (
        join_aggregate(contacts, shared_contacts, ["contact"], "inner")
        .filter("id != parent")
        .select("id", "parent")
    )
