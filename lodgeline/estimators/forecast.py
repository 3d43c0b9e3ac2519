"""A year-ahead forecast of each council's monthly lodgements.

Most councils have too few lodgements to separate seasonality or trend from noise. Both are therefore
estimated from pooled data, and the total forecast is allocated to councils by their share.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeline.functions.dates import month_starts
from lodgeline.storage.scratch import materialize

# Half-life of the exponential decay applied to monthly counts when computing a council's share.
_SHARE_HALF_LIFE_MONTHS = 24

# Year-over-year growth is clamped to this range; anything beyond it is assumed to be a change in coverage.
_GROWTH_RANGE = (0.5, 2.0)


def forecast_year(monthly: DataFrame, first_month: date, year: int) -> DataFrame:
    """Return `actual_count` and `forecast_count` per council and month of `year`, from `monthly_lodgements`.

    The training period runs from `first_month` to the end of the previous year and must span at least twelve months.
    """
    if first_month > date(year - 1, 1, 1):
        raise ValueError("A forecast needs at least twelve months to learn from.")
    monthly = materialize(monthly, "monthly-lodgements")
    month = F.col("month_start")
    count = F.col("application_count")
    history = monthly.where((month >= first_month) & (F.year(month) < year))

    # Compare year over year so that seasonality cancels out.
    current_total = F.sum(F.when(F.add_months(month, -12) >= first_month, count))
    prior_total = F.sum(F.when(F.year(month) < year - 1, count))
    ratio = F.coalesce(F.try_divide(current_total, prior_total), F.lit(1.0))
    growth = history.agg(
        F.least(F.greatest(ratio, F.lit(_GROWTH_RANGE[0])), F.lit(_GROWTH_RANGE[1]))
    ).scalar()

    forecast_month = F.make_date(F.lit(year), F.month(month), F.lit(1)).alias(
        "month_start"
    )
    years_observed = (
        year - first_month.year - (F.month(month) < first_month.month).cast("int")
    )
    total_forecast = (
        history.select(
            forecast_month,
            (count * F.pow(growth, year - F.year(month))).alias("projected"),
        )
        .groupBy(month)
        .agg((F.sum("projected") / years_observed).alias("overall"))
    )

    weighted_count = count * F.pow(
        0.5, F.months_between(F.lit(date(year, 1, 1)), month) / _SHARE_HALF_LIFE_MONTHS
    )
    councils = history.groupBy("council_name").agg(
        F.sum(weighted_count).alias("recent_count")
    )
    share = F.col("recent_count") / history.agg(F.sum(weighted_count)).scalar()
    return (
        councils.withColumn(
            "month_start", F.explode(month_starts(date(year, 1, 1), date(year, 12, 1)))
        )
        .join(total_forecast, "month_start", "left")
        .join(monthly, ["council_name", "month_start"], "left")
        .select(
            "council_name",
            "month_start",
            F.coalesce(count, F.lit(0)).alias("actual_count"),
            F.coalesce(share * F.col("overall"), F.lit(0.0)).alias("forecast_count"),
        )
    )
