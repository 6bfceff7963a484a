"""Classification metrics computed as aggregates over predictions (no driver loops)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(pred: DataFrame, label: str = "label", prediction: str = "prediction",
              by: list[str] | None = None, classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """``*by, actual, predicted, rows`` with every cell present, zeros included."""
    by = by or []
    counts = (pred.groupBy(*by, F.col(label).cast("int").alias("actual"),
                           F.col(prediction).cast("int").alias("predicted"))
              .agg(F.count(F.lit(1)).alias("rows")))
    cells = F.explode(F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"))
                                for a in classes for p in classes])).alias("c")
    groups = counts.select(*by).distinct() if by else pred.sparkSession.range(1).select()
    spine = groups.select(*by, cells).select(*by, "c.actual", "c.predicted")
    return (spine.join(counts, [*by, "actual", "predicted"], "left")
            .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long")))


def accuracy_by(pred: DataFrame, by: list[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    return pred.groupBy(*by).agg(
        F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double")).alias("accuracy"))


def class_report(cm: DataFrame, by: list[str], classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Per-class precision, recall, F1 and support, plus accuracy, from a confusion table.

    A zero denominator gives 0, as is usual for these reports.
    """
    parts = []
    for c in classes:
        parts.append(cm.groupBy(*by).agg(
            F.lit(c).alias("class"),
            F.sum(F.when((F.col("actual") == c) & (F.col("predicted") == c), F.col("rows")).otherwise(0)).alias("tp"),
            F.sum(F.when(F.col("predicted") == c, F.col("rows")).otherwise(0)).alias("pp"),
            F.sum(F.when(F.col("actual") == c, F.col("rows")).otherwise(0)).alias("support"),
            F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0)).alias("hits"),
            F.sum("rows").alias("n")))
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("pp")), F.lit(0.0)).cast("double")
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0)).cast("double")
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(F.lit(0.0))
    return out.select(*by, F.col("class").cast("int"), precision.alias("precision"), recall.alias("recall"),
                      f1.alias("f1"), F.col("support").cast("long"),
                      F.try_divide(F.col("hits"), F.col("n")).cast("double").alias("accuracy"))


def micro_scores(cm: DataFrame, by: list[str]) -> DataFrame:
    """Accuracy with micro-averaged precision and recall (equal to accuracy for single labels)."""
    agg = cm.groupBy(*by).agg(
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("rows")).otherwise(0)).alias("hits"),
        F.sum("rows").alias("n"))
    acc = F.try_divide(F.col("hits"), F.col("n")).cast("double")
    return agg.select(*by, acc.alias("accuracy"), acc.alias("micro_precision"), acc.alias("micro_recall"))


def report_averages(report: DataFrame, by: list[str]) -> DataFrame:
    """Macro and weighted means of the per-class figures of ``class_report``."""
    figures, weight = ["precision", "recall", "f1"], F.col("support")
    macro = [F.avg(c).alias(c) for c in figures]
    weighted = [F.try_divide(F.sum(F.col(c) * weight), F.sum(weight)).alias(c) for c in figures]
    parts = [report.groupBy(*by).agg(F.lit(name).alias("average"), *means, F.sum(weight).alias("support"))
             for name, means in (("macro", macro), ("weighted", weighted))]
    return parts[0].unionByName(parts[1])
