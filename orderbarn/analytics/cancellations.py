"""Cancellation risk scoring for new orders, for use before perishable goods are packed.

The model is naive Bayes: payment method, platform and order size each multiply the prior odds by their historical
odds ratio. It is trained from counts in a single pass, so it is deterministic.
"""

from datetime import date

from pyspark.sql import DataFrame

from orderbarn.functions.dates import timestamp_literal
from orderbarn.operators.frames import aggregate, join_aggregate
from orderbarn.sources.files import stage
from orderbarn.vocabulary import CANCELLED

# Feature name -> (SQL expression, pseudocount for smoothing towards the base rate). A feature value needs about
# that many orders to reach half of its effect; unseen values have no effect.
FEATURES = {
    "payment": ("payment_method", 30),
    "platform": ("lower(platform)", 200),
    "size": ("string(floor(log2(greatest(total_amount, 1))))", 200),
}


def predict_cancellations(orders: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on orders before ``cutoff_date`` and score orders on or after it with a ``risk`` between 0 and 1."""
    order_features = orders.selectExpr(
        "id AS order_id",
        "order_date",
        f"status <=> '{CANCELLED}' AS cancelled",
        *(f"{expr} AS {feature}" for feature, (expr, _) in FEATURES.items()),
    )
    training_values = order_features.filter(
        f"order_date < {timestamp_literal(cutoff_date)}"
    ).unpivot("cancelled", list(FEATURES), "feature", "value")
    counts = stage(
        aggregate(
            training_values,
            ["feature", "value"],
            "count(*) AS orders",
            "count_if(cancelled) AS cancellations",
        )
    )
    # A pseudocount of 0.5 per class keeps the rate strictly between 0 and 1 for any training data.
    smoothed_rate_expr = (
        "(coalesce(sum(cancellations), 0) + 0.5D) / (coalesce(sum(orders), 0) + 1)"
    )
    (base_rate,) = (
        counts.filter("feature = 'payment'").selectExpr(smoothed_rate_expr).first()
    )
    prior_odds = base_rate / (1 - base_rate)

    scored = order_features.filter(f"order_date >= {timestamp_literal(cutoff_date)}")
    for feature, (_, pseudocount) in FEATURES.items():
        value_odds = f"(cancellations + {pseudocount * base_rate}D) / (orders - cancellations + {pseudocount * (1 - base_rate)}D)"
        odds_ratios = counts.filter(f"feature = '{feature}'").selectExpr(
            f"value AS {feature}", f"{value_odds} / {prior_odds}D AS {feature}_effect"
        )
        scored = join_aggregate(scored, odds_ratios, [feature])
    posterior_odds = " * ".join(
        [f"{prior_odds}D", *(f"coalesce({feature}_effect, 1)" for feature in FEATURES)]
    )
    return scored.selectExpr(
        "order_id", "cancelled", f"1 / (1 + 1 / ({posterior_odds})) AS risk"
    )
