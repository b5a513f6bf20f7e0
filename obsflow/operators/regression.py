"""Linear models that are trained by Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small ridge penalty keeps the fit solvable when features are constant or collinear.
_RIDGE = 1e-4
# Round coefficients for reproducibility: further digits depend on task completion order.
_COEFFICIENT_PLACES = 7


def fit_linear(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a least-squares regression and return an expression that predicts ``label``.

    The prediction is 0 if there are no labelled rows. Features must not be null.
    """
    return _linear_predictor("gaussian", training_df, features, label)


def fit_logistic(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return an expression for the probability that ``label`` is true.

    The probability is 0.5 if there are no labelled rows. Features must not be null.
    """
    return 1 / (1 + F.exp(-_linear_predictor("binomial", training_df, features, label)))


def _linear_predictor(
    family: str, training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    features = [feature.cast("double") for feature in features]
    labelled_df = training_df.filter(label.isNotNull()).select(
        array_to_vector(F.array(*features)).alias("features"),
        label.cast("double").alias("label"),
    )
    if labelled_df.isEmpty():
        return F.lit(0.0)
    model = GeneralizedLinearRegression(family=family, regParam=_RIDGE).fit(labelled_df)
    weights = [
        round(float(w), _COEFFICIENT_PLACES)
        for w in (*model.coefficients, model.intercept)
    ]
    return sum((x * weight for x, weight in zip(features, weights)), F.lit(weights[-1]))
