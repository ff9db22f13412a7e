"""Classification metrics for predicted groups. Predictions are first aggregated into a small confusion matrix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OUTLIER_LABEL = -1

# A row is still an inlier if its reconstruction error is below this multiple of the group's threshold.
THRESHOLD_MARGIN = 1.2


def with_overall_aggregates(per_group: DataFrame, **aggregates: Column) -> DataFrame:
    """Add report-wide aggregates to every row. Only use this on small reports with one row per group or fold."""
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    report = per_group.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("_rows"), *agg_exprs
    )
    return report.select(F.inline("_rows"), *aggregates)


def group_scores(
    predictions: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``f1`` for every ``group_id`` that appears as a label or a prediction."""
    confusion = predictions.groupBy(
        *by, F.col(label_col).alias("_truth"), F.col(prediction_col).alias("_predicted")
    ).count()
    return (
        confusion.withColumn(
            "group_id", F.expr("explode(array_distinct(array(_truth, _predicted)))")
        )
        .groupBy(*by, "group_id")
        .agg(
            F.expr("sum(IF(_truth = _predicted, count, 0))").alias("tp"),
            F.expr("sum(IF(_truth != group_id, count, 0))").alias("fp"),
            F.expr("sum(IF(_predicted != group_id, count, 0))").alias("fn"),
        )
        .withColumn("f1", F.expr("2 * tp / (2 * tp + fp + fn)"))
    )


def overall_scores() -> dict[str, Column]:
    """Return aggregate expressions for accuracy and macro F1 over ``group_scores``. Spark ML only offers weighted F1.

    The F1 values are summed in sorted order, so the same scores always give the same floating-point result.
    """
    f1_sum_sql = (
        "aggregate(sort_array(collect_list(f1)), 0D, (so_far, score) -> so_far + score)"
    )
    return {
        "accuracy": F.expr("try_divide(sum(tp), sum(tp + fn))"),
        "macro_f1": F.expr(f"try_divide({f1_sum_sql}, count(f1))"),
    }


def scores(
    predictions: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``accuracy`` and ``macro_f1``, either overall or grouped by the ``by`` columns."""
    agg_exprs = [expr.alias(name) for name, expr in overall_scores().items()]
    return (
        group_scores(predictions, label_col, prediction_col, by)
        .groupBy(*by)
        .agg(*agg_exprs)
    )


def fraction_where(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows that satisfy ``condition``."""
    return F.avg(condition.cast("double"))


def f1(is_positive: Column, predicted_positive: Column) -> Column:
    """Return an aggregate expression for the F1 score of one class, or 0 if it is undefined."""
    tp = F.count_if(is_positive & predicted_positive)
    return F.coalesce(
        F.try_divide(2 * tp, F.count_if(is_positive) + F.count_if(predicted_positive)),
        F.lit(0.0),
    )


def within_threshold() -> Column:
    """Check whether ``mse`` is below ``THRESHOLD_MARGIN`` times ``threshold_mse``."""
    return F.col("mse") < THRESHOLD_MARGIN * F.col("threshold_mse")


def group_id_or_outlier() -> Column:
    return F.when(within_threshold(), F.col("group_id")).otherwise(OUTLIER_LABEL)
