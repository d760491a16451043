"""Evaluation metrics for classifiers and count predictions, computed per group in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.functions import ColumnOrName, as_column
from foldwise.functions.numeric import clip_negative

CONFUSION_COLUMNS = (
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
)
METRICS = ("accuracy", "f1", "mean_f1", "weighted_f1")


def confusion_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``CONFUSION_COLUMNS`` from ``label`` and ``prediction``. Supports streaming input."""
    cells = ((1, 1), (0, 1), (1, 0), (0, 0))
    return df.groupBy(*by).agg(
        *(
            F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {name}")
            for name, (label, prediction) in zip(CONFUSION_COLUMNS, cells, strict=True)
        )
    )


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def _metric_formulas(tp: str, fp: str, fn: str, tn: str) -> dict[str, str]:
    """Build a SQL expression for each of ``METRICS`` from the four confusion count expressions."""
    n_rows = f"{tp} + {fp} + {fn} + {tn}"
    f1 = _safe_divide_sql(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")
    negative_f1 = _safe_divide_sql(f"2 * {tn}", f"2 * {tn} + {fp} + {fn}")
    return {
        "accuracy": _safe_divide_sql(f"{tp} + {tn}", n_rows),
        "f1": f1,
        "mean_f1": f"({f1} + {negative_f1}) / 2",
        "weighted_f1": _safe_divide_sql(
            f"{f1} * ({tp} + {fn}) + {negative_f1} * ({tn} + {fp})", n_rows
        ),
    }


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, positive-class F1, macro-averaged F1 and support-weighted F1."""
    formulas = _metric_formulas(*CONFUSION_COLUMNS)
    return counts.withColumns(
        {name: F.expr(formula) for name, formula in formulas.items()}
    )


def percent_metrics(counts: DataFrame) -> DataFrame:
    """Replace the counts with ``METRICS`` as percentages, rounded half up to three decimals."""
    # Round to 10 decimals first so floating-point error cannot make an exact half round down.
    percentages = {
        name: F.expr(f"round(round(100 * {name}, 10), 3)") for name in METRICS
    }
    return with_metrics(counts).withColumns(percentages).drop(*CONFUSION_COLUMNS)


def gain_over_majority(counts: DataFrame) -> DataFrame:
    """Return one row per ``metric`` with its ``score``, ``baseline`` and relative ``gain_percent``.

    The baseline always predicts the majority class of the same rows, or 1 on a tie.
    """
    scores = _metric_formulas(*CONFUSION_COLUMNS)
    baselines = _metric_formulas(
        "IF(_ones >= _zeros, _ones, 0)",
        "IF(_ones >= _zeros, _zeros, 0)",
        "IF(_ones >= _zeros, 0, _ones)",
        "IF(_ones >= _zeros, 0, _zeros)",
    )
    stack_args = ", ".join(
        f"'{name}', {scores[name]}, {baselines[name]}" for name in METRICS
    )
    return (
        counts.selectExpr(
            "*",
            "true_positives + false_negatives AS _ones",
            "false_positives + true_negatives AS _zeros",
        )
        .selectExpr(
            "*", f"stack({len(METRICS)}, {stack_args}) AS (metric, score, baseline)"
        )
        .withColumn(
            "gain_percent", F.expr("try_divide(100 * (score - baseline), baseline)")
        )
        .drop(*CONFUSION_COLUMNS, "_ones", "_zeros")
    )


def class_report(counts: DataFrame) -> DataFrame:
    """Return support, precision, recall and F1 for both classes, even if one never occurs."""
    class_counts = counts.selectExpr(
        "*",
        """stack(2,
            0, true_negatives + false_positives, true_negatives + false_negatives, true_negatives,
            1, true_positives + false_negatives, true_positives + false_positives, true_positives)
           AS (class_label, support, n_predicted, n_correct)""",
    )
    return class_counts.drop(*CONFUSION_COLUMNS).selectExpr(
        "*",
        f"{_safe_divide_sql('n_correct', 'n_predicted')} AS precision_score",
        f"{_safe_divide_sql('n_correct', 'support')} AS recall_score",
        f"{_safe_divide_sql('2 * n_correct', 'support + n_predicted')} AS f1",
    )


def rmsle(predicted: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the root mean squared log error aggregate, clipping negative predictions to 0.

    For multiple targets in long format, this is the combined error across targets.
    """
    return F.sqrt(F.avg(F.pow(F.log1p(clip_negative(predicted)) - F.log1p(actual), 2)))


def mean_absolute_error(predicted: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the mean absolute error aggregate."""
    return F.avg(F.abs(as_column(predicted) - as_column(actual)))


def fold_summary(
    fold_errors: DataFrame, error_column: str, by: Sequence[str]
) -> DataFrame:
    """Compute error statistics from one row per fold, weighting all folds equally."""
    return fold_errors.groupBy(*by).agg(
        F.count("*").cast("int").alias("n_folds"),
        F.avg(error_column).alias("mean_error"),
        F.stddev_pop(error_column).alias("error_deviation"),
        F.min(error_column).alias("min_error"),
        F.max(error_column).alias("max_error"),
    )
