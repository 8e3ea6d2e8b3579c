"""Multinomial naive Bayes built from joins and aggregations, so vocabulary size is unbounded.

Each label's feature distribution is interpolated with the global one (Jelinek-Mercer smoothing).
A feature then contributes only to labels it co-occurs with, so the model is one sparse table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import first_row_per_group
from tillhouse.session import materialize

# Sum log-likelihoods as fixed-point integers so predictions don't depend on summation order.
_FIXED_POINT_SCALE = 1_000_000


def predict_labels(
    samples: DataFrame, features: DataFrame, key: str, label_col: str, smoothing: float
) -> DataFrame:
    """Train on samples with a non-null ``label_col`` and add a ``prediction`` to every sample.

    ``features`` has one row per ``key`` and ``feature``, with an integer ``weight``. ``smoothing``
    is the interpolation weight of the global distribution. Samples with no known features get the
    most frequent label. Both inputs are read multiple times.
    """
    labelled = samples.filter(f"{label_col} IS NOT NULL").selectExpr(
        key, f"{label_col} AS label"
    )
    priors = labelled.groupBy("label").agg(F.expr("count(*) AS examples"))
    majority_class = priors.orderBy(F.desc("examples"), "label").first()
    if majority_class is None:
        return samples.withColumn("prediction", F.lit(None).cast("string"))

    gains = _log_likelihood_gains(features.join(labelled, key), smoothing)
    # Out-of-vocabulary features are kept with a null label, which ranks last.
    scores = (
        lookup_join(features, gains, "feature")
        .groupBy(key, "label")
        .agg(F.expr("sum(weight * evidence) AS likelihood"))
    )
    log_posterior = F.expr(f"likelihood + bigint(ln(examples) * {_FIXED_POINT_SCALE})")
    order_by = [F.desc_nulls_last(log_posterior), F.asc("label")]
    top_labels = first_row_per_group(
        lookup_join(scores, priors, "label"), [key], order_by
    )
    predictions = top_labels.selectExpr(key, "label AS prediction")
    return samples.join(predictions, key, "left").fillna(
        {"prediction": majority_class.label}
    )


def _log_likelihood_gains(labelled: DataFrame, smoothing: float) -> DataFrame:
    """Compute each feature-label pair's log-likelihood gain over a label without that feature."""
    counts = labelled.groupBy("feature", "label").agg(F.expr("sum(weight) AS together"))
    counts = materialize(counts, "feature-counts")
    total_weight = counts.agg(F.sum("together")).first()[0] or 0
    label_totals = counts.groupBy("label").agg(F.expr("sum(together) AS of_label"))
    feature_totals = counts.groupBy("feature").agg(
        F.expr("sum(together) AS of_feature")
    )
    lift = f"(together / of_label) / (of_feature / {total_weight})"
    return lookup_join(
        lookup_join(counts, label_totals, "label"), feature_totals, "feature"
    ).selectExpr(
        "feature",
        "label",
        f"bigint(log1p(double({(1 - smoothing) / smoothing}) * {lift}) * {_FIXED_POINT_SCALE}) AS evidence",
    )
