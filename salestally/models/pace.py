"""Cumulative intra-month sales curves and month-end forecasts.

Each day is weighted by its weekday and position in the month, with holidays treated as Sundays.
The weights are positive, so the expected cumulative share is monotonic and ends at one.
If ``holidays_dir`` is given, the holidays common to all sectors are read from its holiday table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    greatest,
    last_day,
    lit,
    month,
    try_divide,
    when,
)

from salestally import defaults
from salestally.functions.dates import Holidays, date_spine, is_holiday, month_start
from salestally.functions.money import round_to_cents, coalesce_zero
from salestally.models.linear import Features, fit_linear
from salestally.operators.calendars import get_unit_holidays
from salestally.operators.reports import with_working_days
from salestally.operators.sales import issued_sector_sales
from salestally.periods import DateLike, Period
from salestally.plans.holidays import resolve_holidays_for_year
from salestally.session import checkpoint
from salestally.sources.tables import SourceTables

# A sector's share of company sales is computed over the month to date plus this many prior months.
SHARE_MONTHS = 6
_SUNDAY = 6


def learned_pace_curve(
    spark: SparkSession,
    source_dir: str,
    year: int = defaults.REPORT_YEAR,
    holidays: Holidays = defaults.HOLIDAYS,
    holidays_dir: str | None = None,
) -> DataFrame:
    """Return the actual, even-pace and learned cumulative share of monthly sales for each day of a year.

    The learned share uses only the calendar and orders from prior years.
    """
    holidays = get_unit_holidays(
        resolve_holidays_for_year(year, spark, holidays, holidays_dir), "sector"
    )
    daily = checkpoint(
        issued_sector_sales(SourceTables(spark, source_dir), ["month", "day"])
    )
    company_sales = daily.groupBy("day").agg(F.sum("sales").alias("sales"))
    curve = fit_pace_curve(daily, Period.year(year), holidays).join(
        company_sales, "day", "left"
    )
    by_month = Window.partitionBy("month")
    to_date, total = (
        coalesce_zero(F.sum("sales").over(w)).cast("double")
        for w in (by_month.orderBy("day"), by_month)
    )
    return with_working_days(curve, "day", holidays).select(
        "day",
        try_divide(to_date, total).alias("actual_share"),
        try_divide("elapsed_days", "working_days").alias("even_share"),
        "learned_share",
    )


def month_end_sales_forecast(
    spark: SparkSession,
    source_dir: str,
    first_month: DateLike = defaults.TRAINING_CUTOFF,
    last_month: DateLike = date(defaults.REPORT_YEAR, 12, 1),
    through_day: int = 15,
    holidays: Holidays = defaults.HOLIDAYS,
    holidays_dir: str | None = None,
) -> DataFrame:
    """Forecast each sector's monthly sales from the first ``through_day`` days, alongside the actuals.

    Remaining sales are projected at company level with the learned pace curve, which is far more stable
    than projecting each sector, and then allocated by recent sector share. Orders issued after
    ``through_day`` do not affect that month's forecast.
    """
    if not 1 <= through_day <= 28:
        raise ValueError("through_day must be a day that every month has, 1 to 28.")
    period = Period.between(first_month, last_month).whole_months()
    holidays = get_unit_holidays(
        resolve_holidays_for_year(period.last.year, spark, holidays, holidays_dir),
        "sector",
    )
    daily = checkpoint(
        issued_sector_sales(SourceTables(spark, source_dir), ["month", "day"])
    )
    pace_at_cutoff = fit_pace_curve(daily, period, holidays).filter(
        dayofmonth("day") == through_day
    )
    monthly = daily.groupBy("month", "sector").agg(
        round_to_cents(
            coalesce_zero(F.sum(when(dayofmonth("day") <= through_day, col("sales"))))
        ).alias("to_date"),
        round_to_cents(F.sum("sales")).alias("actual"),
    )
    month_index = F.year("month") * 12 + month("month")
    sector_trailing, company_trailing = (
        coalesce_zero(
            F.sum("actual").over(w.orderBy(month_index).rangeBetween(-SHARE_MONTHS, -1))
        )
        for w in (Window.partitionBy("sector"), Window.partitionBy())
    )
    company_to_date = F.sum("to_date").over(Window.partitionBy("month"))
    share = try_divide(
        (sector_trailing + col("to_date")).cast("double"),
        company_trailing + company_to_date,
    )
    remaining_sales = col("company_to_date") * (1 / col("learned_share") - 1)
    return (
        monthly.withColumns(
            {"share": coalesce_zero(share), "company_to_date": company_to_date}
        )
        .join(pace_at_cutoff, "month")
        .withColumn("forecast", col("to_date") + col("share") * remaining_sales)
        .select("month", "sector", "to_date", "actual", "forecast")
    )


def fit_pace_curve(daily: DataFrame, period: Period, holidays: Holidays) -> DataFrame:
    """Fit on daily sales before a period of whole months and return the ``learned_share`` for each day in it."""
    history = (
        daily.filter(col("day") < period.first)
        .groupBy("month", "day")
        .agg(F.sum("sales").alias("sales"))
    )
    month_days = (
        history.groupBy("month")
        .agg(
            (F.sum("sales").cast("double") / dayofmonth(last_day("month"))).alias(
                "mean_sales"
            )
        )
        .filter(col("mean_sales") > 0)
        .withColumn("day", date_spine(col("month"), last_day("month")))
    )
    features = _day_features(holidays)
    relative_sales = greatest(col("sales") / col("mean_sales"), lit(0.0))
    model = fit_linear(
        month_days.join(history, ["month", "day"], "left"),
        features,
        relative_sales,
        "poisson",
    )

    by_month = Window.partitionBy("month")
    return (
        daily.sparkSession.range(1, numPartitions=1)
        .select(date_spine(period.first, period.last).alias("day"))
        .withColumn("month", month_start("day"))
        .withColumn(
            "weight", F.sum(model.predict(features)).over(by_month.orderBy("day"))
        )
        .select(
            "month",
            "day",
            (col("weight") / F.max("weight").over(by_month)).alias("learned_share"),
        )
    )


def _day_features(holidays: Holidays) -> Features:
    weekday = when(is_holiday("day", holidays), _SUNDAY).otherwise(F.weekday("day"))
    position = dayofmonth("day") / dayofmonth(last_day("day"))
    return {
        **{f"weekday_{day}": weekday == day for day in range(1, 7)},
        "position": position,
        "position_squared": position * position,
    }
