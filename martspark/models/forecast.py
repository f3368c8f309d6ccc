"""Daily revenue forecast per region."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.functions.money import round_to_cents
from martspark.plans.model import SalesModel
from martspark.runtime import materialize

_HALF_LIFE_DAYS = 28
_PROFILE_DAYS = 364
_BASELINE_WEEKS = 8


def revenue_forecast(model: SalesModel, month: date | None = None) -> DataFrame:
    """Forecast daily revenue for ``month`` (default: the last complete one) from earlier data.

    The forecast is a region's level times a weekday seasonality factor. The factors are estimated
    from a year of data pooled across regions, because a single region is too noisy for seven
    estimates. The level is an exponentially weighted mean of the region's deseasonalized revenue.
    ``baseline_usd`` is the naive benchmark: the mean of the same weekday over the last eight weeks.
    """
    month_start = (month or model.settings.running_month - timedelta(days=1)).replace(
        day=1
    )
    cutoff = f"DATE '{month_start - timedelta(days=1)}'"
    daily_revenue = materialize(
        model.sales.groupBy(
            "region_key", F.col("transaction_date").alias("calendar_date")
        ).agg(F.sum("net_sales").alias("revenue"))
    )
    # From here on there is at most one row per region and calendar date.
    gap_filled_df = (
        daily_revenue.filter(f"calendar_date <= {cutoff}")
        .groupBy("region_key")
        .agg(F.min("calendar_date").alias("opened"))
        .selectExpr(
            "region_key",
            f"explode(sequence(opened, last_day(DATE '{month_start}'))) AS calendar_date",
        )
        .join(daily_revenue, ["region_key", "calendar_date"], "left")
        .selectExpr(
            "region_key",
            "calendar_date",
            "coalesce(revenue, 0) AS revenue",
            "weekday(calendar_date) AS weekday",
            f"datediff({cutoff}, calendar_date) AS age",
        )
    )

    def trailing_revenue(days: int) -> str:
        return f"if(age BETWEEN 0 AND {days - 1}, revenue, NULL)"

    def weighted_sum(column: str) -> str:
        """Build an exponentially weighted sum, in decimals so row order cannot affect rounding."""
        term = f"if(age >= 0, {column} * pow(0.5, age / {_HALF_LIFE_DAYS}), 0)"
        return f"double(sum(cast({term} AS decimal(28, 8))) OVER (PARTITION BY region_key))"

    weekday_total = f"sum({trailing_revenue(7 * _BASELINE_WEEKS)}) OVER (PARTITION BY region_key, weekday)"
    forecast_df = gap_filled_df.selectExpr(
        "*",
        f"coalesce(avg({trailing_revenue(_PROFILE_DAYS)}) OVER (PARTITION BY weekday), 0) AS factor",
    ).selectExpr(
        "*",
        f"double(coalesce({weekday_total}, 0)) / {_BASELINE_WEEKS} AS baseline_usd",
        f"try_divide({weighted_sum('revenue')}, {weighted_sum('factor')}) AS level",
    )
    return (
        forecast_df.filter("age < 0")
        .join(model.dim_region, "region_key")
        .select(
            "region_id",
            "calendar_date",
            round_to_cents("revenue").alias("actual_usd"),
            "baseline_usd",
            F.expr("greatest(level * factor, 0D) AS forecast_usd"),
        )
    )
