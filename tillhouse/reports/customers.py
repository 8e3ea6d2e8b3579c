"""Reports on customer changes and identity resolution."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.models.histories import CUSTOMER_HISTORY
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize


def segment_migration(history: DataFrame) -> DataFrame:
    """Count customers per date and segment transition, and those returning to an earlier segment."""
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    transitions = history.select(
        F.to_date("valid_from").alias("change_date"),
        F.lag("segment").over(window).alias("from_segment"),
        F.col("segment").alias("to_segment"),
        F.collect_set("segment").over(preceding_window).alias("earlier_segments"),
    )
    return (
        transitions.filter("from_segment != to_segment")
        .groupBy("change_date", "from_segment", "to_segment")
        .agg(
            F.expr("count(*) AS customers"),
            F.expr(
                "count_if(array_contains(earlier_segments, to_segment)) AS returning_customers"
            ),
        )
    )


def snapshot_outcomes(
    history: DataFrame, snapshot: DataFrame, run_at: dt.datetime
) -> DataFrame:
    """Classify each customer's outcome in the snapshot run at ``run_at``, using the resulting history."""
    window = Window.partitionBy("customer_id").orderBy("valid_from")
    tracked_columns = sorted(CUSTOMER_HISTORY.tracked)
    current_versions = history.withColumns(
        {
            "version_count": F.row_number().over(window).cast("bigint"),
            "before": F.lag(F.struct(*tracked_columns)).over(window),
        }
    ).filter("valid_to IS NULL")
    outcome_expr = f"""
        CASE WHEN extracted IS NULL THEN 'absent'
             WHEN valid_from < TIMESTAMP '{run_at}' THEN 'unchanged'
             WHEN version_count = 1 THEN 'new'
             ELSE 'changed' END AS outcome
    """
    changed_columns_sql = ", ".join(
        f"if(before.{name} <=> {name}, NULL, '{name}')" for name in tracked_columns
    )
    return (
        current_versions.join(
            snapshot.selectExpr("customer_id", "true AS extracted"),
            "customer_id",
            "left",
        )
        .selectExpr("*", outcome_expr)
        .selectExpr(
            "customer_id",
            "outcome",
            f"if(outcome = 'changed', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
            "version_count",
            "segment",
            "tax_id",
        )
    )


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster customers linked directly or transitively by a shared tax id or email.

    Each shared value is represented by its minimum customer id, so a placeholder shared by
    thousands of customers creates one edge per customer instead of one per pair. Only customers
    whose tax id and email are both shared can connect two such groups, and only those edges
    enter the connected components iteration.
    """
    identifiers = materialize(
        customers.select("customer_id", "tax_id", "email"), "customers"
    )
    edges = identifiers
    for column in ("tax_id", "email"):
        representatives = (
            identifiers.filter(f"{column} IS NOT NULL")
            .groupBy(column)
            .agg(F.expr(f"if(count(*) > 1, min(customer_id), NULL) AS by_{column}"))
            .filter(f"by_{column} IS NOT NULL")
        )
        edges = lookup_join(edges, representatives, column)
    edges = materialize(edges.drop("tax_id", "email"), "anchors")

    components = connected_components(edges, "by_tax_id", "by_email")
    nodes = edges.selectExpr(
        "customer_id", "coalesce(by_tax_id, by_email, customer_id) AS node"
    )
    members = lookup_join(nodes, components, "node").selectExpr(
        "customer_id", "nvl(component, node) AS cluster_id"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.expr("count(*) AS cluster_size")
    )
    return lookup_join(members, cluster_sizes, "cluster_id").select(
        "customer_id", "cluster_id", "cluster_size"
    )
