"""Customer lapse (churn) prediction and segmentation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_min,
    array_position,
    avg,
    bool_and,
    ceil,
    count,
    datediff,
    explode,
    lit,
    log,
    log1p,
    months_between,
    stddev_pop,
    when,
)

from salestally import defaults
from salestally.files import Folder
from salestally.models.linear import Features, LinearModel, fit_linear
from salestally.models.store import load_model, get_model_folder, save_model
from salestally.operators.sales import customer_sales
from salestally.periods import DateLike, Period, as_date, shift_months
from salestally.session import checkpoint
from salestally.sources.tables import SourceTables

# A customer is active if they ordered within this many months before a cut-off, and lapses
# if they place no order within this many months from it.
HORIZON_MONTHS = 6
LAPSE_RIDGE = 0.01

SEGMENTS = 5
SEGMENT_MEASURES = ("sales", "order_count", "idle_days")
# (mean, stddev) of each log-transformed measure; stddev is None for a constant measure.
Scaling = Sequence[Sequence[float | None]]


def customer_lapse_risk(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: DateLike = defaults.TRAINING_CUTOFF,
) -> DataFrame:
    """Score customers active in the six months before the cut-off by their risk of not ordering in the next six.

    The saved model is trained on all earlier six-monthly cut-offs with enough order history.
    Their labels are known by ``cutoff``, so no future data leaks into training.
    """
    folder = get_model_folder(spark, output_dir, "customer_lapse")
    orders = SourceTables(spark, source_dir)["sales_orders"]
    cutoffs = _get_cutoff_dates(orders, as_date(cutoff))
    activity = checkpoint(customer_activity(orders, cutoffs))
    is_current = F.col("cutoff") == cutoffs[0]
    model = fit_linear(
        activity.filter(~is_current),
        _lapse_features(),
        F.col("lapsed"),
        "binomial",
        LAPSE_RIDGE,
    )
    save_model(folder, asdict(model))
    scored = score_lapse(activity.filter(is_current), folder)
    return scored.select("customer_id", "recent_orders", "idle_days", "lapsed", "risk")


def customer_activity(orders: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute order activity features and the ``lapsed`` label per ``cutoff`` and active customer."""
    issued = F.col("issue_date")
    cutoff = F.col("cutoff")
    period = Period(
        shift_months(min(cutoffs), -HORIZON_MONTHS),
        shift_months(max(cutoffs), HORIZON_MONTHS),
    )
    order_age_days = when(issued < cutoff, datediff(cutoff, issued))
    return (
        orders.filter(F.col("customer_id").isNotNull() & period.contains("issue_date"))
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .filter(
            (issued >= add_months(cutoff, -HORIZON_MONTHS))
            & (issued < add_months(cutoff, HORIZON_MONTHS))
        )
        .groupBy("cutoff", "customer_id")
        .agg(
            count(order_age_days).alias("recent_orders"),
            F.min(order_age_days).alias("idle_days"),
            F.max(order_age_days).alias("active_days"),
            bool_and(issued < cutoff).alias("lapsed"),
        )
        .filter(F.col("recent_orders") > 0)
    )


def score_lapse(activity: DataFrame, model: Folder) -> DataFrame:
    """Add the lapse ``risk`` to the output of ``customer_activity`` using a saved model."""
    return activity.withColumn(
        "risk", LinearModel(**load_model(model)).predict(_lapse_features())
    )


def customer_segments(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    year: int = defaults.REPORT_YEAR,
) -> DataFrame:
    """Cluster a year's customers into five segments by recency, frequency and monetary value (RFM).

    Segments are numbered in ascending order of centroid sales. The centroids and scaling parameters are saved.
    """
    folder = get_model_folder(spark, output_dir, "customer_segments")
    period = Period.year(year)
    customers = checkpoint(
        customer_sales(SourceTables(spark, source_dir), period)
        .withColumn("idle_days", datediff(lit(period.last), "last_day"))
        .drop("last_day")
    )
    log_measures = [log1p(measure) for measure in SEGMENT_MEASURES]
    moments = (
        array(avg(col), when(F.min(col) < F.max(col), stddev_pop(col)))
        for col in log_measures
    )
    scaling = list(customers.agg(*moments).first())
    save_model(
        folder, {"scaling": scaling, "centres": _fit_centroids(customers, scaling)}
    )
    return assign_segments(customers, folder)


def assign_segments(customers: DataFrame, model: Folder) -> DataFrame:
    """Assign each customer the ``segment`` of the nearest saved centroid by sales, order count and idle days."""
    params = load_model(model)
    features = _standardise_features(params["scaling"])
    distances = [
        sum((x - coord) ** 2 for x, coord in zip(features, centroid))
        for centroid in params["centres"]
    ]
    nearest_index = array_position("_distances", array_min("_distances")) - 1
    with_distances = customers.withColumn("_distances", array(*distances))
    return with_distances.withColumn("segment", nearest_index.cast("int")).drop(
        "_distances"
    )


def _get_cutoff_dates(orders: DataFrame, latest: date) -> list[date]:
    """Return the two latest cut-offs and all earlier ones with a complete, non-empty lookback window."""
    window_index = ceil(months_between(lit(latest), "issue_date") / HORIZON_MONTHS) - 1
    prior_orders = orders.filter(F.col("issue_date") < latest)
    first_order_dates = dict(
        prior_orders.groupBy(window_index).agg(F.min("issue_date")).collect()
    )
    start = min(first_order_dates.values(), default=latest)
    complete_windows = {
        i
        for i in first_order_dates
        if shift_months(latest, -HORIZON_MONTHS * (i + 1)) >= start
    }
    return [
        shift_months(latest, -HORIZON_MONTHS * i)
        for i in sorted(complete_windows | {0, 1})
    ]


def _lapse_features() -> Features:
    missed_orders = F.col("recent_orders") * F.col("idle_days") / F.col("active_days")
    return {
        "log_orders": log("recent_orders"),
        "idle_months": F.col("idle_days") / 30,
        "log_idle": log("idle_days"),
        "log_active": log("active_days"),
        "log_missed": log1p(missed_orders),
    }


def _standardise_features(scaling: Scaling) -> list[Column]:
    """Return the z-score of each log-transformed measure, or 0 for a constant measure."""
    return [
        (log1p(measure) - mean) / stddev if stddev else lit(0.0)
        for measure, (mean, stddev) in zip(SEGMENT_MEASURES, scaling)
    ]


def _fit_centroids(customers: DataFrame, scaling: Scaling) -> list[list[float]]:
    """Fit k-means and return the sorted centroids, or only the origin if all features are constant."""
    if not any(stddev for _, stddev in scaling):
        return [[0.0] * len(SEGMENT_MEASURES)]
    features_df = customers.select(
        array_to_vector(array(*_standardise_features(scaling))).alias("features")
    )
    model = KMeans(k=SEGMENTS, seed=1, maxIter=50, tol=0.02).fit(features_df)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())
