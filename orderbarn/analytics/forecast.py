"""Daily order forecasts per shop, for harvest and packing planning.

Most shops have too few orders to estimate their own trend or weekly seasonality, so both are pooled across all shops.
The pooled forecast is then allocated to each shop by its recency-weighted share of orders.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderbarn.functions.dates import timestamp_literal, utc_day
from orderbarn.operators.dashboard import SHOP_KEYS
from orderbarn.operators.frames import aggregate

# Half-lives in days: a shop's share of all orders drifts slowly, while the overall level changes with the season.
SHARE_HALF_LIFE = 180
LEVEL_HALF_LIFE = 21
# Total order count at which the pooled forecast and each shop's daily mean are weighted equally.
SHRINKAGE_PRIOR_ORDERS = 1000


def forecast_daily_orders(
    orders: DataFrame, train_start: date, train_end: date, horizon: int = 14
) -> DataFrame:
    """Train on ``train_start`` through ``train_end`` and forecast each shop's orders for the next ``horizon`` days.

    The result includes ``predicted_orders``, ``actual_orders`` where known, and the shop's daily mean as ``baseline``.
    """
    num_days = (train_end - train_start).days + 1
    in_range = f"order_date >= {timestamp_literal(train_start)} AND order_date < {timestamp_literal(train_end + timedelta(days=horizon + 1))}"
    # The last training day has age 0, and forecast days have negative ages.
    order_ages = orders.filter(in_range).selectExpr(
        *SHOP_KEYS, f"datediff(DATE '{train_end}', {utc_day('order_date')}) AS age"
    )
    shop_stats = aggregate(
        order_ages,
        SHOP_KEYS,
        "count_if(age >= 0) AS training_orders",
        f"sum(IF(age >= 0, {_decay_weight(SHARE_HALF_LIFE)}, 0)) AS weight",
        f"array({', '.join(f'count_if(age = {-days_ahead})' for days_ahead in range(1, horizon + 1))}) AS actuals",
    )
    shop_days = shop_stats.filter("training_orders > 0").selectExpr(
        "*", "posexplode(actuals) AS (position, actual_orders)"
    )
    # Small enough to broadcast: seven rows, one per day of the week.
    weekday_rates = F.broadcast(
        _orders_per_weight(order_ages.filter("age >= 0"), num_days)
    )
    return shop_days.join(
        weekday_rates, F.expr("weekday = pmod(-position - 1, 7)")
    ).selectExpr(
        *SHOP_KEYS,
        f"date_add(DATE '{train_end}', position + 1) AS forecast_day",
        "actual_orders",
        f"training_orders / {num_days} AS baseline",
        f"trust * weight * orders_per_weight + (1 - trust) * training_orders / {num_days} AS predicted_orders",
    )


def _decay_weight(half_life: int) -> str:
    """Return SQL for an exponential decay weight, scaled to an integer so sums do not depend on summation order."""
    return f"ceil(1e6 * pow(0.5, age / {half_life}))"


def _orders_per_weight(training_orders: DataFrame, num_days: int) -> DataFrame:
    """Return the pooled forecast divided by total shop weight per ``weekday``, counted back from the last training day."""
    level_normaliser = 1e6 * sum(
        0.5 ** (age / LEVEL_HALF_LIFE) for age in range(num_days)
    )
    level_expr = f"sum({_decay_weight(LEVEL_HALF_LIFE)}) / {level_normaliser}D"
    rate_exprs = []
    for weekday in range(7):
        weekday_fraction = max(len(range(weekday, num_days, 7)), 1) / num_days
        seasonality_expr = (
            f"count_if(pmod(age, 7) = {weekday}) / count(*) / {weekday_fraction}D"
        )
        rate_exprs.append(
            f"{level_expr} * {seasonality_expr} / sum({_decay_weight(SHARE_HALF_LIFE)})"
        )
    pooled = aggregate(
        training_orders,
        [],
        f"count(*) / (count(*) + {SHRINKAGE_PRIOR_ORDERS}) AS trust",
        f"IF(count(*) = 0, NULL, array({', '.join(rate_exprs)})) AS rates",
    )
    return pooled.selectExpr(
        "trust", "posexplode(rates) AS (weekday, orders_per_weight)"
    )
