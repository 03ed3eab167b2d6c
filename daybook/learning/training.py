"""Training, persistence and evaluation of supervised models."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import double, named_exprs
from daybook.functions.numbers import at_least_zero, clamp, safe_divide
from daybook.storage.scratch import staged
from daybook.storage.tables import Warehouse

# Hold out all rows of every fifth account, so no account appears in both the training and test sets.
IS_TEST = "account_id % 5 = 0"

# Features are designed to be of order 1. Scaling is roughly linear up to this magnitude and logarithmic beyond it.
LINEAR_RANGE = 4

# A fit converges when no coefficient changes by more than the tolerance. Failure to converge raises an error.
TOLERANCE = 1e-6
MAX_ITERATIONS = 200

# All coefficients share one L2 penalty. Numeric features are scaled up so that it mainly shrinks rare categories.
FEATURE_SCALE = 10

# Scores are rounded to this many decimal places when computing ROC AUC.
SCORE_DECIMALS = 5


@dataclass(frozen=True)
class ModelSpec:
    """Configuration for a linear model of `label`: logistic regression if binary, least squares otherwise."""

    name: str
    is_classifier: bool
    numbers: Mapping[str, str]
    categories: Sequence[str]
    fallback: float
    is_at_most_one: bool = True
    penalty: float = 0.05


def fit_and_predict(
    examples: DataFrame, spec: ModelSpec, warehouse: Warehouse
) -> DataFrame:
    """Train on the labelled rows outside the test set, then add `prediction` and `is_test` to every row.

    The model is saved in the warehouse. Its path and holdout metrics are written to the table `models/<name>`.
    """
    numeric_exprs = {
        f"input_{name}": _scale_feature(expr) for name, expr in spec.numbers.items()
    }
    categorical_exprs = {
        f"kind_{name}": f"coalesce('is ' || {name}, 'unknown')"
        for name in spec.categories
    }
    features_df = staged(
        examples.select(
            "*", *named_exprs(is_test=IS_TEST, **numeric_exprs, **categorical_exprs)
        ),
        spec.name,
    )
    model, iterations = _fit(
        features_df.where("NOT is_test AND label IS NOT NULL"),
        spec,
        list(numeric_exprs),
        list(categorical_exprs),
    )
    model_path = f"{warehouse.path}/models/{spec.name}/fitted/{uuid4().hex}"
    model.save(model_path)
    clamped_expr = (
        clamp("prediction", 0, 1)
        if spec.is_at_most_one
        else at_least_zero("prediction")
    )
    predictions = model.transform(features_df).select(
        *examples.columns, "is_test", *named_exprs(prediction=clamped_expr)
    )
    fit_metadata = {"iterations": F.lit(iterations), "model_path": F.lit(model_path)}
    metrics = evaluate_holdout(predictions, spec.is_classifier).withColumns(
        fit_metadata
    )
    report = warehouse.publish(f"models/{spec.name}", metrics).first()
    logging.getLogger(__name__).info("%s: %s", spec.name, report.asDict())
    return predictions


def evaluate_holdout(predictions: DataFrame, is_classifier: bool) -> DataFrame:
    """Return one row of metrics on the labelled test rows, including a baseline that predicts the training mean."""
    test_filter = "FILTER (WHERE is_test AND label IS NOT NULL)"
    baseline_bias = f"avg(label) {test_filter} - avg(label) FILTER (WHERE NOT is_test)"
    metrics = predictions.agg(
        *named_exprs(
            training_rows="count(label) FILTER (WHERE NOT is_test)",
            test_rows=f"count(*) {test_filter}",
            mean_label=f"avg(label) {test_filter}",
            mean_prediction=f"avg(prediction) {test_filter}",
            rmse=f"sqrt(avg(pow(prediction - label, 2)) {test_filter})",
            baseline_rmse=f"sqrt(var_pop(label) {test_filter} + pow({baseline_bias}, 2))",
        )
    )
    return (
        metrics.withColumn("area_under_roc", _area_under_roc(predictions).scalar())
        if is_classifier
        else metrics
    )


def _area_under_roc(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC on the test rows from a histogram of scores.

    This is the fraction of (positive, negative) pairs ranked correctly, with ties counting as half.
    """
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(score, positives, negatives))),
        named_struct('below', 0D, 'pairs', 0D),
        (seen, bin) -> named_struct(
            'below', seen.below + bin.negatives,
            'pairs', seen.pairs + bin.positives * (seen.below + bin.negatives / 2)
        )
    ).pairs"""
    return (
        predictions.where("is_test")
        .groupBy(*named_exprs(score=f"round(prediction, {SCORE_DECIMALS})"))
        .agg(
            *named_exprs(
                positives="count_if(label = 1)", negatives="count_if(label = 0)"
            )
        )
        .agg(
            *named_exprs(
                area=safe_divide(
                    concordant_pairs, "double(sum(positives)) * sum(negatives)"
                )
            )
        )
    )


def _fit(
    train_df: DataFrame,
    spec: ModelSpec,
    numeric_cols: list[str],
    categorical_cols: list[str],
) -> tuple[PipelineModel, int]:
    """Return the fitted model and its iteration count. The model is constant if labels are absent or all equal.

    Each category seen in training gets its own coefficient, and unseen categories get none. Spark's solver
    fails with more than 4,096 coefficients.
    """
    min_label, max_label = train_df.selectExpr("min(label)", "max(label)").collect()[0]
    if min_label == max_label:
        constant = double(spec.fallback if min_label is None else min_label)
        return (
            PipelineModel(
                [
                    SQLTransformer(
                        statement=f"SELECT *, {constant} AS prediction FROM __THIS__"
                    )
                ]
            ),
            0,
        )
    index_cols = [f"{name}_number" for name in categorical_cols]
    one_hot_cols = [f"{name}_flags" for name in categorical_cols]
    family = "binomial" if spec.is_classifier else "gaussian"
    stages = [
        StringIndexer(
            inputCols=categorical_cols,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=[*numeric_cols, *one_hot_cols], outputCol="features"),
        GeneralizedLinearRegression(
            family=family, regParam=spec.penalty, maxIter=MAX_ITERATIONS, tol=TOLERANCE
        ),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    iterations = model.stages[-1].summary.numIterations
    if iterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"{spec.name} has not converged in {iterations} iterations"
        )
    return model, iterations


def _scale_feature(expr: str) -> str:
    value = f"coalesce(double({expr}), 0)"
    return f"{FEATURE_SCALE * LINEAR_RANGE} * signum({value}) * asinh(abs({value}) / {LINEAR_RANGE})"
