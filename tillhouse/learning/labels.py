"""Predict missing offer categories and customer segments.

About one in five samples is held out of training, so accuracy can be measured from each result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import cleaned, name_tokens
from tillhouse.models.staging import DEFAULT_SEGMENT
from tillhouse.operators.naive_bayes import predict_labels
from tillhouse.operators.ranking import first_row_per_group
from tillhouse.session import materialize

HOLD_OUT_EVERY = 5

# Most name tokens are rare and uninformative, whereas every quantity occurs in every segment.
NAME_SMOOTHING = 0.3
QUANTITY_SMOOTHING = 0.02

# Quantities up to this value are separate features; larger ones are bucketed by powers of two.
MAX_EXACT_QUANTITY = 16


def predict_offer_categories(raw_offers: DataFrame) -> DataFrame:
    """Return each scraped name's most frequent category and the one predicted from its tokens."""
    category_counts = (
        raw_offers.filter("product_name != ''")
        .groupBy("product_name", cleaned("category").alias("known_category"))
        .agg(F.expr("count(*) AS votes"))
    )
    order_by = [F.isnull("known_category"), F.desc("votes"), F.asc("known_category")]
    names = first_row_per_group(category_counts, ["product_name"], order_by).select(
        "product_name",
        "known_category",
        F.expr(f"length(product_name) % {HOLD_OUT_EVERY} = 0 AS held_out"),
        F.monotonically_increasing_id().alias("name_id"),
        name_tokens("product_name").alias("tokens"),
    )
    names = materialize(names, "offer-names")
    features = names.selectExpr("name_id", "explode(tokens) AS feature", "1 AS weight")
    samples = names.selectExpr(
        "* EXCEPT (tokens)", "if(held_out, NULL, known_category) AS taught"
    )
    predictions = predict_labels(samples, features, "name_id", "taught", NAME_SMOOTHING)
    return predictions.selectExpr(
        "product_name", "known_category", "held_out", "prediction AS predicted_category"
    )


def predict_customer_segments(customers: DataFrame, items: DataFrame) -> DataFrame:
    """Return each buying customer's known segment and the one predicted from quantities bought."""
    bucket_expr = f"""
        CASE WHEN quantity IS NULL OR quantity <= 0 THEN 0
             WHEN quantity <= {MAX_EXACT_QUANTITY} THEN quantity
             ELSE {MAX_EXACT_QUANTITY} + ceil(log2(quantity)) END AS feature
    """
    purchases = (
        items.filter("customer_id IS NOT NULL")
        .groupBy("customer_id", F.expr(bucket_expr))
        .count()
    )
    purchases = materialize(purchases, "purchases")
    item_counts = purchases.groupBy("customer_id").agg(
        F.expr("sum(count) AS item_count")
    )
    samples = item_counts.join(customers, "customer_id").selectExpr(
        "customer_id",
        "item_count",
        f"nullif(segment, '{DEFAULT_SEGMENT}') AS known_segment",
        f"customer_id % {HOLD_OUT_EVERY} = 0 AS held_out",
    )
    samples = materialize(samples, "buyers").selectExpr(
        "*", "if(held_out, NULL, known_segment) AS taught"
    )
    # Scale counts sublinearly so that one high-volume customer cannot dominate a segment.
    features = purchases.selectExpr(
        "customer_id", "feature", "ceil(pow(count, 0.75)) AS weight"
    )
    predictions = predict_labels(
        samples, features, "customer_id", "taught", QUANTITY_SMOOTHING
    )
    return predictions.drop("taught").withColumnRenamed(
        "prediction", "predicted_segment"
    )
