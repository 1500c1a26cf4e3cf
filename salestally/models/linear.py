"""Generalised linear models over named feature expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, exp, lit

from salestally.session import checkpoint

Features = Mapping[str, Column]

# L2 penalty that keeps the weights finite under perfect separation and is negligible otherwise.
RIDGE = 1e-4
# Round weights for reproducibility, since floating-point summation order varies across tasks.
WEIGHT_PLACES = 7
_EPSILON = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """A fitted GLM of the ``gaussian``, ``binomial`` or ``poisson`` family, with its canonical link."""

    family: str
    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def predict(self, features: Features, offset: Column | float = 0.0) -> Column:
        """Return the predicted mean. ``offset`` is added on the link scale."""
        terms = (
            features[name].cast("double") * weight
            for name, weight in self.weights.items()
        )
        linear_predictor = sum(terms, lit(self.intercept) + offset)
        if self.family == "binomial":
            return 1 / (1 + exp(-linear_predictor))
        return exp(linear_predictor) if self.family == "poisson" else linear_predictor


def fit_linear(
    df: DataFrame, features: Features, label: Column, family: str, ridge: float = RIDGE
) -> LinearModel:
    """Fit a GLM on all rows. Return a constant model if the input is empty or the label is constant.

    Rows with identical features are first aggregated into weighted rows. This gives the same fit
    and reduces the data scanned by each solver iteration.
    """
    weighted_df = checkpoint(
        df.groupBy(
            *(value.cast("double").alias(name) for name, value in features.items())
        ).agg(avg(label.cast("double")).alias("label"), count("*").alias("weight"))
    )
    min_label, max_label = weighted_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return (
            LinearModel(family)
            if min_label is None
            else LinearModel(family, _link(family, min_label))
        )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=ridge, tol=1e-4
    )
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector(array(*features)))
    )
    intercept, *weights = (
        round(float(value), WEIGHT_PLACES)
        for value in (model.intercept, *model.coefficients)
    )
    return LinearModel(family, intercept, dict(zip(features, weights)))


def _link(family: str, mean: float) -> float:
    if family == "binomial":
        return math.log((mean + _EPSILON) / (1 - mean + _EPSILON))
    return math.log(mean + _EPSILON) if family == "poisson" else mean
