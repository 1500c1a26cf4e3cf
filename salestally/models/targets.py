"""Draft monthly targets for next year, based on each unit's level, trend, seasonality and working days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    first,
    isnotnull,
    isnull,
    lit,
    month,
    size,
    when,
)

from salestally import defaults
from salestally.functions.dates import (
    Holidays,
    has_holidays_for,
    month_spine,
    shift_years,
)
from salestally.functions.labels import GRAND_TOTAL
from salestally.functions.money import round_to_cents
from salestally.functions.rules import first_matching_reason
from salestally.operators.calendars import (
    collect_holiday_dates,
    with_month_working_days,
)
from salestally.operators.invoices import net_revenue
from salestally.operators.joins import join_null_safe
from salestally.operators.sales import issued_sector_sales
from salestally.operators.targets import monthly_targets
from salestally.plans.holidays import resolve_holidays
from salestally.session import checkpoint, resolve_output_dir
from salestally.sources.tables import SourceTables, Tables
from salestally.sources.target_files import UNIT_COLUMNS, write_target_files

# Weight of a unit's own year-over-year growth when blended with the more stable pooled growth of its kind.
OWN_TREND_WEIGHT = 0.25

_UNIT_KEY = ["kind", "unit"]


def next_year_target_proposal(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    year: int = defaults.REPORT_YEAR + 1,
    stretch: float = 0.0,
    holidays: Holidays = defaults.HOLIDAYS,
    holidays_dir: str | None = None,
) -> DataFrame:
    """Propose monthly targets for ``year`` from all prior years, alongside the previous year's targets.

    Each target is the forecast multiplied by ``1 + stretch``. Units without reported actuals,
    such as the head office, are projected from their past targets; ``learned_from`` records the source.
    The total row sums the sectors projected from actuals. The proposals are also saved as target files under
    ``proposed_targets_YEAR``; an existing draft may have been edited and is never overwritten.

    Each skipped unit has one row with the reason in ``skipped_because``. Holidays are applied only if
    they are listed for every year involved, since a year without them would have understated daily sales.
    The holiday table in ``holidays_dir`` determines the working days of each unit.
    """
    tables = SourceTables(spark, source_dir)
    targets = _historical_targets(tables)
    history = checkpoint(
        _build_unit_history(_historical_actuals(tables), targets, tables["zones"], year)
    )
    is_skipped = col("skipped_because").isNotNull()
    calendar = resolve_holidays(holidays, spark, holidays_dir)
    forecast = checkpoint(project_year(history.filter(~is_skipped), year, calendar))
    units = forecast.select(
        *_UNIT_KEY,
        "month",
        "learned_from",
        round_to_cents(col("amount") * (1 + stretch)).alias("target"),
    )
    total = (
        units.filter((col("kind") == "sector") & (col("learned_from") == "results"))
        .groupBy("kind", lit(GRAND_TOTAL).alias("unit"), "month", "learned_from")
        .agg(round_to_cents(F.sum("target")).alias("target"))
    )
    prior_year = targets.select(
        *_UNIT_KEY,
        shift_years("month", 1).alias("month"),
        col("amount").alias("last_target"),
    )
    proposal = join_null_safe(
        units.unionByName(total), prior_year, [*_UNIT_KEY, "month"], "left"
    ).select(
        "kind",
        col("month").alias("target_date"),
        "unit",
        "target",
        "last_target",
        "learned_from",
    )
    folder = f"{resolve_output_dir(spark, output_dir)}/proposed_targets_{year}"
    for kind, unit_col in UNIT_COLUMNS.items():
        write_target_files(
            proposal.filter(col("kind") == kind).withColumnRenamed("unit", unit_col),
            folder,
            kind,
        )
    skipped = (
        history.filter(is_skipped).select(*_UNIT_KEY, "skipped_because").distinct()
    )
    return proposal.unionByName(skipped, allowMissingColumns=True)


def project_year(
    history: DataFrame, year: int, holidays: Holidays | DataFrame
) -> DataFrame:
    """Forecast each unit's monthly ``amount`` for ``year`` from its history of positive monthly amounts.

    Amounts per working day are extrapolated using year-over-year growth, which is damped unless all
    twelve months can be compared. Seasonality is pooled across all units of a kind, since a few years
    are too little data to estimate it per unit. Historical months with no working days are ignored.
    """
    past_years = [
        past_year
        for (past_year,) in history.select(F.year("month")).distinct().collect()
    ]
    holidays = (
        holidays
        if has_holidays_for([*past_years, year], collect_holiday_dates(holidays))
        else ()
    )
    by_unit = Window.partitionBy(*_UNIT_KEY)
    by_kind = Window.partitionBy("kind")
    prior_year_window = (
        Window.partitionBy(*_UNIT_KEY, "month_no")
        .orderBy(F.year("month"))
        .rangeBetween(-1, -1)
    )
    rates = (
        with_month_working_days(history, holidays)
        .filter(col("working_days") > 0)
        .withColumns(
            {"month_no": month("month"), "rate": col("amount") / col("working_days")}
        )
        .withColumn("rate_before", first("rate").over(prior_year_window))
        .withColumn("rate_matched", when(isnotnull("rate_before"), col("rate")))
    )
    unit_yoy, pooled_yoy = (
        F.sum("rate_matched").over(w) / F.sum("rate_before").over(w)
        for w in (by_unit, by_kind)
    )
    growth = coalesce(
        unit_yoy**OWN_TREND_WEIGHT * pooled_yoy ** (1 - OWN_TREND_WEIGHT),
        pooled_yoy,
        lit(1.0),
    )
    month_coverage = (
        size(collect_set(when(isnotnull("rate_before"), col("month_no"))).over(by_kind))
        / 12
    )
    by_kind_month = Window.partitionBy("kind", "month_no")
    seasonal_rates = (
        rates.withColumn(
            "rate", col("rate") * growth ** (month_coverage * (year - F.year("month")))
        )
        .withColumn("mean_rate", avg("rate").over(by_unit))
        .withColumn(
            "season",
            F.sum("rate").over(by_kind_month) / F.sum("mean_rate").over(by_kind_month),
        )
    )
    levels = seasonal_rates.groupBy(*_UNIT_KEY, "learned_from").agg(
        (F.sum("rate") / F.sum("season")).alias("level")
    )
    seasonal_factors = seasonal_rates.groupBy("kind", "month_no").agg(
        first("season").alias("season")
    )
    amount = col("level") * coalesce("season", lit(1.0)) * col("working_days")
    return (
        with_month_working_days(levels.withColumn("month", month_spine(year)), holidays)
        .withColumn("month_no", month("month"))
        .join(seasonal_factors, ["kind", "month_no"], "left")
        .select(*_UNIT_KEY, "month", "learned_from", amount.alias("amount"))
    )


def _build_unit_history(
    actuals: DataFrame, targets: DataFrame, zones: DataFrame, year: int
) -> DataFrame:
    """Return each unit's positive actuals if it had any last year, otherwise its targets or a skip reason."""
    history = actuals.withColumn("learned_from", lit("results")).unionByName(
        targets.withColumn("learned_from", lit("targets"))
    )
    sectors = zones.select(
        lit("sector").alias("kind"),
        col("sector").alias("unit"),
        lit(True).alias("has_zone"),
    )

    def has_prior_year(source: str) -> Column:
        is_eligible = (
            (col("learned_from") == source)
            & (F.year("month") == year - 1)
            & (col("amount") > 0)
        )
        return bool_or(is_eligible).over(Window.partitionBy(*_UNIT_KEY))

    skip_reason = first_matching_reason(
        {
            "no_such_sector": (col("kind") == "sector") & isnull("has_zone"),
            "no_such_branch": (col("kind") == "branch") & isnull("unit"),
            "inactive_last_year": isnull("chosen"),
        }
    )
    is_training_row = (col("learned_from") == col("chosen")) & (col("amount") > 0)
    return (
        join_null_safe(history, sectors.distinct(), _UNIT_KEY, "left")
        .filter((F.year("month") < year) & ~col("unit").eqNullSafe(GRAND_TOTAL))
        .withColumn(
            "chosen",
            first_matching_reason(
                {source: has_prior_year(source) for source in ("results", "targets")}
            ),
        )
        .withColumn("skipped_because", skip_reason)
        .filter(is_training_row | isnotnull("skipped_because"))
        .select(
            *_UNIT_KEY,
            "month",
            "learned_from",
            col("amount").cast("double"),
            "skipped_because",
        )
    )


def _historical_actuals(tables: Tables) -> DataFrame:
    """Return monthly sector sales and branch revenue, skipping incomplete line groups rather than nulling a month."""
    sales = issued_sector_sales(tables, ["month"])
    revenue = net_revenue(tables, "month", F.sum)
    return _to_unit_amounts(sales, "sector", "sales").unionByName(
        _to_unit_amounts(revenue, "branch", "net_revenue")
    )


def _historical_targets(tables: Tables) -> DataFrame:
    target_dfs = (
        _to_unit_amounts(
            monthly_targets(tables[f"{kind}_targets"], unit_col), kind, "target"
        )
        for kind, unit_col in UNIT_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, target_dfs)


def _to_unit_amounts(rows: DataFrame, kind: str, amount_col: str) -> DataFrame:
    unit = col(UNIT_COLUMNS[kind]).cast("string")
    return rows.select(
        lit(kind).alias("kind"),
        unit.alias("unit"),
        "month",
        round_to_cents(amount_col).alias("amount"),
    )
