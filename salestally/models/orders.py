"""Cancellation risk and settlement delay models for newly issued orders.

Both models use only features known at issue time. Each combines a linear model of the order's flag, size
and weekday with a per-customer effect (``habit``), shrunk towards zero for customers with little history.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expm1,
    greatest,
    isnull,
    lit,
    log1p,
    weekday,
    when,
)

from salestally import defaults
from salestally.files import Folder
from salestally.functions import rules
from salestally.functions.money import coalesce_zero
from salestally.models.linear import WEIGHT_PLACES, Features, LinearModel, fit_linear
from salestally.models.store import load_model, get_model_folder, save_model
from salestally.operators.joins import salted_join
from salestally.operators.sieves import prefilter_by_keys
from salestally.periods import DateLike, as_date
from salestally.session import checkpoint
from salestally.sources.snapshots import read_snapshot
from salestally.sources.tables import SourceTables

CANCELLATION_MODEL = "order_cancellation"
DELAY_MODEL = "settlement_delay"

# Prior strength: the total observation weight at which a customer effect is shrunk by half.
HABIT_PRIOR = 2.0


def order_cancellation_risk(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: DateLike = defaults.TRAINING_CUTOFF,
) -> DataFrame:
    """Train on orders issued before the cut-off, save the model, and score later orders for cancellation risk."""
    tables = SourceTables(spark, source_dir)
    folder = get_model_folder(spark, output_dir, CANCELLATION_MODEL)
    orders = tables["sales_orders"].withColumn(
        "cancelled", col("status").eqNullSafe(rules.CANCELLED_ORDER)
    )
    is_new = col("issue_date") >= as_date(cutoff)
    _fit(
        orders.filter(~is_new),
        tables["order_lines"],
        col("cancelled"),
        "binomial",
        folder,
    )
    scored = score_cancellation(orders.filter(is_new), tables["order_lines"], folder)
    return scored.select("order_id", "cancelled", "risk")


def score_cancellation(orders: DataFrame, lines: DataFrame, model: Folder) -> DataFrame:
    """Add each order's cancellation ``risk`` using a saved model."""
    return _score(orders, lines, model, "risk")


def settlement_delay_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: DateLike = defaults.TRAINING_CUTOFF,
) -> DataFrame:
    """Train on orders settled before the cut-off, save the model, and predict the delay of orders issued since.

    Delays are long-tailed, so the label is log-transformed and the prediction is a typical
    delay rather than a mean.
    """
    tables = SourceTables(spark, source_dir)
    folder = get_model_folder(spark, output_dir, DELAY_MODEL)
    delay = datediff("settle_date", "issue_date")
    orders = tables["sales_orders"].withColumn("actual_days", when(delay >= 0, delay))
    settled = orders.filter(
        col("actual_days").isNotNull() & (col("settle_date") < as_date(cutoff))
    )
    _fit(settled, tables["order_lines"], log1p("actual_days"), "gaussian", folder)
    scored = score_settlement_delay(
        orders.filter(col("issue_date") >= as_date(cutoff)),
        tables["order_lines"],
        folder,
    )
    return scored.select("order_id", "actual_days", "predicted_days")


def score_settlement_delay(
    orders: DataFrame, lines: DataFrame, model: Folder
) -> DataFrame:
    """Add each order's ``predicted_days`` until settlement using a saved model."""
    scored = _score(orders, lines, model, "predicted_days")
    return scored.withColumn(
        "predicted_days", greatest(expm1("predicted_days"), lit(0.0))
    )


def score_new_orders(
    spark: SparkSession, source_dir: str, output_dir: str, since: DateLike
) -> DataFrame:
    """Score orders issued on or after ``since`` with the saved cancellation and settlement delay models."""
    tables = SourceTables(spark, source_dir)
    orders = tables["sales_orders"].filter(col("issue_date") >= as_date(since))
    risks = score_cancellation(
        orders,
        tables["order_lines"],
        get_model_folder(spark, output_dir, CANCELLATION_MODEL),
    )
    delays = score_settlement_delay(
        orders, tables["order_lines"], get_model_folder(spark, output_dir, DELAY_MODEL)
    )
    return risks.select("order_id", "risk").join(
        delays.select("order_id", "predicted_days"), "order_id"
    )


def _features() -> Features:
    return {
        **{
            f"flag_{flag}": col("fin_flag").eqNullSafe(flag)
            for flag in rules.DEFAULT_CODES.reported_fin_flags
        },
        "no_flag": isnull("fin_flag"),
        "no_lines": isnull("line_count"),
        "log_lines": log1p(coalesce_zero("line_count")),
        **{
            f"weekday_{day}": weekday("issue_date").eqNullSafe(day)
            for day in range(1, 7)
        },
    }


def _with_line_count(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return orders.join(
        lines.groupBy("order_id").agg(count("*").alias("line_count")),
        "order_id",
        "left",
    )


def _fit(
    orders: DataFrame, lines: DataFrame, label: Column, family: str, folder: Folder
) -> None:
    input_cols = ["customer_id", "fin_flag", "issue_date", "line_count"]
    train_df = checkpoint(
        _with_line_count(orders, lines).select(
            *input_cols, label.cast("double").alias("outcome")
        )
    )
    features = _features()
    model = fit_linear(train_df, features, col("outcome"), family)

    expected = col("expected")
    weight = expected * (1 - expected) if family == "binomial" else lit(1.0)
    effect = F.round(
        F.sum(col("outcome") - expected) / (F.sum(weight) + HABIT_PRIOR), WEIGHT_PLACES
    )
    scored = train_df.filter(col("customer_id").isNotNull()).withColumn(
        "expected", model.predict(features)
    )
    effects_dir = f"habits-{uuid.uuid4().hex}"
    scored.groupBy("customer_id").agg(effect.alias("habit")).write.parquet(
        f"{folder.path}/{effects_dir}"
    )
    save_model(folder, {"linear": asdict(model), "habits": effects_dir})


def _score(
    orders: DataFrame, lines: DataFrame, folder: Folder, output_col: str
) -> DataFrame:
    params = load_model(folder)
    effects = read_snapshot(
        folder.spark,
        f"{folder.path}/{params['habits']}",
        "customer_id bigint, habit double",
    )
    df = _with_line_count(
        salted_join(orders, effects, ["customer_id"], "left"),
        prefilter_by_keys(lines, orders, "order_id"),
    )
    prediction = LinearModel(**params["linear"]).predict(
        _features(), coalesce_zero("habit")
    )
    return df.select(*orders.columns, prediction.alias(output_col))
