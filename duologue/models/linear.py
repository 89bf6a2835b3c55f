"""Linear models fitted with MLlib and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, least, lit


def fit_logistic_regression(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    weight: str = "1",
    prior: float = 5.0,
) -> Column:
    """Fit a logistic regression on a boolean ``label`` and return the probability column.

    ``prior`` is the L2 penalty strength as a number of examples, so its effect shrinks as the data
    grows. With fewer than two classes, return the smoothed base rate (0.5 for empty input).
    """
    examples = _assemble_examples(train_df, features, label, weight)
    total_weight, positive_weight = examples.selectExpr(
        "zeroifnull(sum(weight))", "zeroifnull(sum(weight * label))"
    ).first()
    if positive_weight in (0, total_weight):
        return lit((positive_weight + 1) / (total_weight + 2))
    model = LogisticRegression(
        weightCol="weight", regParam=prior / total_weight, tol=1e-5
    ).fit(examples)
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def fit_ridge_regression(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    default: float,
    prior: float = 10.0,
) -> Column:
    """Fit a ridge regression on a numeric ``label`` and return the prediction column.

    Predict ``default`` if the training set is empty.
    """
    examples = _assemble_examples(train_df, features, label, "1")
    num_examples, min_label, max_label = examples.selectExpr(
        "count(*)", "min(label)", "max(label)"
    ).first()
    if min_label == max_label:
        return lit(min_label if num_examples else default)
    model = LinearRegression(solver="normal", regParam=prior / num_examples).fit(
        examples
    )
    return least(
        greatest(_linear_predictor(model, features), lit(min_label)), lit(max_label)
    )


def _assemble_examples(
    df: DataFrame, features: Sequence[str], label: str, weight: str
) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(df)
    return assembled.selectExpr(
        "features", f"double({label}) AS label", f"double({weight}) AS weight"
    )


def _linear_predictor(
    model: LogisticRegressionModel | LinearRegressionModel, features: Sequence[str]
) -> Column:
    terms = (
        col(name) * float(coef)
        for name, coef in zip(features, model.coefficients.toArray())
    )
    return sum(terms, lit(model.intercept))
