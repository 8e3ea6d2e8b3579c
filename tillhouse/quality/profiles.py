"""Data profiling for the raw layer: load contents and the effects of staging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import cleaned, trim_whitespace
from tillhouse.models.staging import Entity
from tillhouse.operators.joins import union_all
from tillhouse.operators.ranking import latest_row_per_key
from tillhouse.schemas import RAW_SCHEMAS
from tillhouse.session import materialize

# Columns that staging parses from strings, where a failed conversion loses the value.
CONVERTED_COLUMNS = {
    "stg_customers": ("signup_date",),
    "stg_products": ("list_price", "active"),
    "stg_orders": ("unit_price", "order_ts"),
    "stg_order_items": ("item_ts", "unit_price"),
}

# At most 200 values can each account for 0.5% of the rows. At this sketch size, the error is below
# 0.1% of the row count, well within the margin on either side of the reporting threshold.
HOT_KEY_SHARE = 0.0075
HOT_KEY_CANDIDATES = 200
HOT_KEY_SKETCH_ITEMS = 3000
SKETCH_MERGE_GROUPS = 256


def profile_nulls(table: str, raw: DataFrame) -> DataFrame:
    """Count rows, nulls and blank strings per load and column in a single scan."""
    profiles = [
        F.struct(
            F.expr(f"'{name}' AS column_name"),
            F.expr("count(*) AS row_count"),
            F.expr(f"count_if({name} IS NULL) AS null_count"),
            F.count_if(
                trim_whitespace(name) == "" if dtype == "string" else F.lit(False)
            ).alias("blank_count"),
        )
        for name, dtype in RAW_SCHEMAS[table].items()
    ]
    load_profiles = raw.groupBy("ingestion_date").agg(
        F.array(*profiles).alias("columns")
    )
    return load_profiles.selectExpr(
        f"'{table}' AS table_name", "ingestion_date", "inline(columns)"
    )


def item_load_totals(raw_items: DataFrame) -> DataFrame:
    """Compute item control totals per load and run, for comparison before and after a reload."""
    return raw_items.groupBy("ingestion_date", "run_id").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT item_id) AS distinct_items"),
        F.expr("sum(quantity) AS units"),
    )


def duplicate_keys(entity: Entity, raw: DataFrame) -> DataFrame:
    """Return keys duplicated within a load, with the number of distinct rows as ``variants``.

    Keys are counted first so that full rows are shuffled only for duplicated keys.
    """
    join_keys = [entity.key, "ingestion_date"]
    counts = raw.filter(f"{entity.key} IS NOT NULL").groupBy(*join_keys).count()
    duplicates = materialize(counts.filter("count > 1").drop("count"), "repeated-keys")
    variants = raw.join(duplicates, join_keys, "left_semi").groupBy(
        "ingestion_date", *entity.columns
    )
    return (
        variants.count()
        .groupBy("ingestion_date", F.col(entity.key).alias("key_value"))
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(*) AS variants"))
        .selectExpr(f"'{entity.raw_table}' AS table_name", "*")
    )


def dedup_audit(entity: Entity, raw: DataFrame) -> DataFrame:
    """Count null-key, retained and superseded rows per load, plus keys resolved by the tie-breaker.

    All counts except the last need only keys and dates. Full rows are compared only for keys
    that are duplicated within their latest load.
    """
    key = entity.key
    join_keys = [entity.key, "ingestion_date"]
    latest_date = F.max("ingestion_date").over(Window.partitionBy(key))
    counts = (
        raw.groupBy(*join_keys)
        .count()
        .withColumn("kept", F.isnotnull(key) & (F.col("ingestion_date") == latest_date))
        .groupBy(
            "ingestion_date",
            F.expr(f"if(kept AND count > 1, {key}, NULL) AS repeated_key"),
        )
        .agg(
            F.expr("sum(count) AS received"),
            F.expr(f"sum(if({key} IS NULL, count, 0)) AS keyless"),
            F.expr("count_if(kept) AS kept"),
        )
    )
    counts = materialize(counts, "key-tallies")

    duplicates = counts.selectExpr("ingestion_date", f"repeated_key AS {key}")
    recency_columns = ["ingestion_date", *entity.recency]
    tie_breaker = F.struct(*entity.tie_break)
    ties = (
        raw.join(duplicates, join_keys, "left_semi")
        .groupBy(key, *recency_columns)
        .agg((F.min(tie_breaker) != F.max(tie_breaker)).alias("contested"))
    )
    latest_ties = latest_row_per_key(ties, [key], recency_columns).select(
        "ingestion_date", "contested"
    )
    return (
        union_all([counts, latest_ties])
        .groupBy("ingestion_date")
        .agg(
            F.expr("sum(received) AS row_count"),
            F.expr("sum(keyless) AS null_key_rows"),
            F.expr("sum(kept) AS kept_rows"),
            F.expr("sum(received - keyless - kept) AS superseded_rows"),
            F.expr("count_if(contested) AS contested_keys"),
        )
        .selectExpr(f"'{entity.raw_table}' AS table_name", "*")
    )


def typing_loss(entity: Entity, raw: DataFrame) -> DataFrame:
    """Count missing, unparseable and parsed values per converted column, after deduplication."""
    columns = CONVERTED_COLUMNS[entity.model]
    flagged_df = entity.winners(raw).select(
        *columns,
        *(F.isnull(cleaned(name)).alias(f"{name}_missing") for name in columns),
        *(
            F.isnotnull(entity.typing[name](name)).alias(f"{name}_typed")
            for name in columns
        ),
    )
    stats_sql = ", ".join(f"""
        struct('{entity.model}.{name}' AS target,
               count(*) AS row_count,
               count_if({name}_missing) AS missing,
               count_if(NOT {name}_missing AND NOT {name}_typed) AS unreadable,
               count_if({name}_typed) AS typed,
               min({name}) FILTER (WHERE NOT {name}_missing AND NOT {name}_typed) AS example)
        """ for name in columns)
    return flagged_df.agg(F.expr(f"array({stats_sql}) AS targets")).select(
        F.inline("targets")
    )


def compare_with_source(table: str, source: DataFrame, raw: DataFrame) -> DataFrame:
    """Reconcile the latest load with its source, comparing them as multisets of full rows."""
    columns = list(RAW_SCHEMAS[table])
    latest_date = F.lit(raw.agg(F.max("ingestion_date")).first()[0]).cast("date")
    latest_load = raw.filter(F.col("ingestion_date") == latest_date)
    row_counts = (
        source.selectExpr(*columns, "true AS in_source")
        .unionByName(latest_load.selectExpr(*columns, "false AS in_source"))
        .groupBy(*columns)
        .agg(
            F.expr("count_if(in_source) AS sent"),
            F.expr("count_if(NOT in_source) AS loaded"),
        )
    )
    return row_counts.select(
        F.lit(table).alias("table_name"),
        latest_date.alias("ingestion_date"),
        F.expr("nvl(sum(sent), 0) AS source_rows"),
        F.expr("nvl(sum(loaded), 0) AS loaded_rows"),
        F.expr("nvl(sum(greatest(sent - loaded, 0)), 0) AS missing_rows"),
        F.expr("nvl(sum(greatest(loaded - sent, 0)), 0) AS extra_rows"),
        F.expr("count_if(sent != loaded) = 0 AS passed"),
    )


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find values that occur in about 1% of rows or more, in one scan that shuffles only sketches.

    Sketches are merged in two levels, so no task receives one from every input partition.
    """
    sketch_size = HOT_KEY_SKETCH_ITEMS
    partial_sketches = df.groupBy(
        F.expr(f"spark_partition_id() % {SKETCH_MERGE_GROUPS}")
    ).agg(
        F.expr("count(*) AS row_count"),
        *(
            F.expr(f"approx_top_k_accumulate({name}, {sketch_size}) AS {name}")
            for name in columns
        ),
    )
    # Spark cannot merge zero sketches; grouping by a constant yields no rows for an empty table.
    merged_sketches = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr("sum(row_count) AS total_rows"),
        *(
            F.expr(f"approx_top_k_combine({name}, {sketch_size}) AS {name}")
            for name in columns
        ),
    )
    estimates_sql = ", ".join(
        f"'{name}', approx_top_k_estimate({name}, {HOT_KEY_CANDIDATES})"
        for name in columns
    )
    return (
        merged_sketches.selectExpr(
            "total_rows", f"explode(map({estimates_sql})) AS (column_name, top)"
        )
        .selectExpr(
            "column_name", "inline(top) AS (key_value, approx_rows)", "total_rows"
        )
        .filter(
            f"key_value IS NOT NULL AND approx_rows >= {HOT_KEY_SHARE} * total_rows"
        )
    )
