"""How well classifiers tell two classes apart, for many models in one pass.

Predictions are first counted per model and probability.  Areas under both
curves then follow from running sums over these counts, exactly and with ties
in the probability taken as one step of the curve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.ranks import running_totals

COUNTS = ["true_positives", "false_positives", "true_negatives", "false_negatives"]


def _ratio(part, whole):
    """A share that is 0 where it is not defined."""
    return F.when(whole > 0, part / whole).otherwise(0.0)


def curve_areas(counts: DataFrame) -> DataFrame:
    """Areas under the ROC and precision-recall curves: model, roc_auc, pr_auc.

    ``counts`` has model, probability, ones and zeros (rows of either class).
    Both areas are null when a class is missing.
    """
    sums = running_totals(counts, ["model"], F.col("probability").desc(),
                          {"ones_upto": "ones", "zeros_upto": "zeros"})
    ones, upto, zeros = F.col("ones"), F.col("ones_upto"), F.col("zeros_upto")
    before = upto - ones
    outranked = F.col("zeros") * (before + ones / 2)
    here, last = upto / (upto + zeros), _ratio(before, before + zeros - F.col("zeros"))
    last = F.when(before + zeros - F.col("zeros") > 0, last).otherwise(here)
    totals = sums.groupBy("model").agg(
        F.sum("ones").alias("p"), F.sum("zeros").alias("n"), F.sum(outranked).alias("won"),
        F.sum(ones * (here + last) / 2).alias("precision"))
    both = (F.col("p") > 0) & (F.col("n") > 0)
    return totals.select("model",
                         F.when(both, F.col("won") / (F.col("p") * F.col("n"))).alias("roc_auc"),
                         F.when(both, F.col("precision") / F.col("p")).alias("pr_auc"))


def evaluate_models(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row of measures for each model of ``scored``: model, label (0 or 1), probability.

    Gives holdout_rows, the four confusion counts, both areas, accuracy and
    the precision, recall and F1 of the two classes weighted by their shares.
    """
    one = F.col("label") == 1
    counts = scored.groupBy("model", "probability").agg(
        F.count_if(one).alias("ones"), F.count_if(~one).alias("zeros")).checkpoint()
    hit = F.col("probability") > threshold
    cells = counts.groupBy("model").agg(
        *[F.coalesce(F.sum(F.when(cell, F.col(column))), F.lit(0)).cast("long").alias(name)
          for name, cell, column in zip(COUNTS, (hit, hit, ~hit, ~hit),
                                        ("ones", "zeros", "zeros", "ones"))])
    tp, fp, tn, fn = (F.col(c) for c in COUNTS)
    rows = tp + fp + tn + fn

    def weighted(of_ones, of_zeros):
        return ((tp + fn) * of_ones + (tn + fp) * of_zeros) / rows

    measures = cells.select(
        "model", rows.alias("holdout_rows"), *COUNTS, ((tp + tn) / rows).alias("accuracy"),
        weighted(_ratio(tp, tp + fp), _ratio(tn, tn + fn)).alias("weighted_precision"),
        weighted(_ratio(tp, tp + fn), _ratio(tn, tn + fp)).alias("weighted_recall"),
        weighted(_ratio(2 * tp, 2 * tp + fp + fn), _ratio(2 * tn, 2 * tn + fp + fn))
        .alias("weighted_f1"))
    return measures.join(curve_areas(counts), "model")
