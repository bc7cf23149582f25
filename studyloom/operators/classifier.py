"""Naive Bayes over sets of features, with leave-one-out predictions.

The model consists only of counts. Subtracting an example's own counts gives exactly the model
trained without it, so a single fit yields a held-out prediction for every example.
Counts and scores are stored as rows, so any number of labels is supported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyloom.runtime.joins import lookup, measure, union_by_name
from studyloom.runtime.lineage import pin

# Scores are summed as fixed-point integers, so the order of summation cannot change a prediction.
_SCORE_SCALE = 1e6

_SELF_SENTINEL = ""


def _to_fixed_point(log_value: Column) -> Column:
    return F.floor(log_value * _SCORE_SCALE)


def predict_leave_one_out(
    labels: DataFrame, features: DataFrame, smoothing: float = 1.0
) -> DataFrame:
    """Add a `predicted` column to `labels` with each example's leave-one-out prediction.

    `labels` has one row per `example`, with its `label` or null. `features` has distinct rows of
    `example` and `feature`. A prediction is null only if no other example has a label.
    """
    measured_labels = measure(labels)
    labelled_features = pin(
        lookup(features, measured_labels, ["example"], spread_by=["feature"])
    )
    examples = union_by_name(labelled_features, measured_labels.frame).groupBy(
        "example", "label"
    )
    examples = examples.agg(F.count("feature").alias("size"))
    # Add one sentinel row per example. Every label has such rows, which provide its prior.
    terms = pin(
        union_by_name(
            labelled_features.select(
                "example", "label", F.concat(F.lit("="), "feature").alias("term")
            ),
            examples.withColumn("term", F.lit(_SELF_SENTINEL)),
        )
    )
    grouped_terms = terms.groupBy("term", F.col("label").alias("candidate"))
    model = measure(
        grouped_terms.agg(F.count("*").alias("count"), F.sum("size").alias("mass"))
    )
    n_features = max(1, model.frame.select("term").distinct().count() - 1)

    self_count = F.col("label").eqNullSafe(F.col("candidate")).cast("int")
    is_prior = F.col("term") == _SELF_SENTINEL
    n_others = F.col("count") - self_count
    size = F.col("size")
    smoothed_total = F.col("mass") - self_count * size + smoothing * n_features
    # Weights are relative to a feature unseen for the label, so unseen features need no rows.
    weight = F.when(is_prior, F.log(n_others) - size * F.log(smoothed_total)).otherwise(
        F.log1p(n_others / smoothing)
    )
    candidates = model.where("candidate IS NOT NULL")
    scored = (
        lookup(terms, candidates, ["term"], spread_by=["example"], how="left")
        .groupBy("example", "label", "candidate")
        .agg(
            (-F.sum(_to_fixed_point(weight))).alias("cost"),
            F.max(is_prior & (n_others > 0)).alias("seen"),
        )
    )
    best = F.min(F.when(F.col("seen"), F.struct("cost", "candidate")))
    return scored.groupBy("example", "label").agg(best["candidate"].alias("predicted"))


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return `n_examples`, `n_correct` and `accuracy` per known `label` and overall (null label)."""
    n_correct = F.count_if(F.col("predicted") == F.col("known"))
    labelled = predictions.dropna(subset="label").withColumn("known", F.col("label"))
    return labelled.rollup("label").agg(
        F.count("*").alias("n_examples"),
        n_correct.alias("n_correct"),
        (n_correct / F.count("*")).alias("accuracy"),
    )
