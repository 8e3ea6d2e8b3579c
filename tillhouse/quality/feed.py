"""Sales feed diagnostics: schema drift in field types, incomplete pulls and retries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import ORDER_SCHEMA
from tillhouse.session import materialize
from tillhouse.sources import feed


def profile_json_types(accepted_responses: DataFrame) -> DataFrame:
    """Return the JSON types observed for each expected field, with a count and example of each."""
    stack_args = ", ".join(f"'{name}', {name}" for name in ORDER_SCHEMA)
    field_values = feed.parse_tagged_records(accepted_responses).selectExpr(
        f"stack({len(ORDER_SCHEMA)}, {stack_args}) AS (field_name, value)"
    )
    type_counts = field_values.groupBy(
        "field_name", feed.json_type("value").alias("value_type")
    ).agg(F.expr("count(*) AS record_count"), F.expr("min(value) AS value"))
    return type_counts.select(
        "field_name",
        "value_type",
        "record_count",
        (F.count("*").over(Window.partitionBy("field_name")) > 1).alias("mixed"),
        feed.json_text("value").alias("example"),
    )


def summarize_pulls(classified_df: DataFrame) -> DataFrame:
    """Return each pull's response counts, pages read and missing, and last reported total."""
    accepted_filter = "FILTER (WHERE reason IS NULL)"
    return classified_df.groupBy("pull_id").agg(
        F.expr("count(*) AS responses"),
        F.expr("count_if(reason IN ('http_error', 'bad_body')) AS bad_responses"),
        F.expr(f"count(*) {accepted_filter} AS pages_read"),
        F.expr(
            "max_by(total_records, if(reason IS NULL AND total_records IS NOT NULL, page_no, NULL))"
            " AS reported_total"
        ),
        F.expr(
            f"greatest(max(page_no) {accepted_filter}, 0) - count_if(page_no >= 1) {accepted_filter} AS missing_pages"
        ),
        F.expr(f"count_if(NOT has_next) {accepted_filter} > 0 AS finished"),
    )


def check_pull_completeness(
    responses: DataFrame, classified_df: DataFrame
) -> DataFrame:
    """Report whether each pull finished with no missing pages and matched its reported total."""
    records = feed.parse_tagged_records(
        feed.get_accepted_responses(responses, classified_df), "pull_id"
    )
    record_counts = records.groupBy("pull_id").agg(F.expr("count(*) AS record_count"))
    pull_stats = (
        summarize_pulls(classified_df)
        .join(record_counts, "pull_id", "left")
        .fillna({"record_count": 0})
    )
    return pull_stats.selectExpr(
        "pull_id",
        "responses",
        "bad_responses",
        "pages_read",
        "record_count",
        "reported_total",
        "missing_pages",
        "finished",
        "finished AND missing_pages = 0 AND nvl(reported_total = record_count, true) AS complete",
    )


def summarize_retries(responses: DataFrame) -> DataFrame:
    """Return each pull's retries, wait time and lost pages due to rate limits and failures.

    Wait time runs from a page's first request to its first successful response. A page that never
    succeeds is lost. Responses after the first success are not retries and are excluded.
    """
    success_condition = "http_status = 200 AND is_object"
    page_keys = ["pull_id", "page_no"]
    envelopes = materialize(feed.parse_envelopes(responses, "fetched_at"), "envelopes")
    first_successes = (
        envelopes.filter(success_condition)
        .groupBy(*page_keys)
        .agg(F.expr("min(response_id) AS served_by"))
    )
    page_stats = (
        lookup_join(envelopes, first_successes, page_keys)
        .filter("response_id <= nvl(served_by, response_id)")
        .groupBy(*page_keys, "served_by")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(http_status = 429) AS rate_limited"),
            F.expr("count_if(http_status BETWEEN 500 AND 599) AS server_errors"),
            F.expr("min(unix_micros(fetched_at)) AS asked_at"),
            F.expr(
                f"min(unix_micros(fetched_at)) FILTER (WHERE {success_condition}) AS served_at"
            ),
        )
    )
    return page_stats.groupBy("pull_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("requests", "rate_limited", "server_errors")
        ),
        F.expr("count_if(requests > 1) AS retried_pages"),
        F.expr("count_if(served_by IS NULL) AS lost_pages"),
        F.expr("max(requests) AS most_attempts"),
        F.expr("nvl(sum((served_at - asked_at) / 1e6), 0) AS waited_seconds"),
    )
