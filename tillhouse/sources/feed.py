"""Parse saved HTTP responses from the paginated JSON sales feed into order rows.

Bodies are parsed in two passes, both in the JVM. The first skips the records and extracts a narrow
envelope per response, which is enough to accept or reject it. The second extracts the records from
the accepted responses only.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.schemas import ORDER_SCHEMA, to_ddl
from tillhouse.session import materialize, ensure_parallelism

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": "misfit"}
_ENVELOPE_SCHEMA = (
    "array<struct<has_next: variant, total_records: variant, end_of_body: string>>"
)

# Spark's parser normalizes numbers (151.30 becomes 151.3) and cannot distinguish 7 from "7" in a
# string field. Scalars are therefore type-tagged before parsing: each number N becomes the string
# "N|" and each string value S becomes "|S". Keys and string contents are left unchanged.
_JSON_STRING_CHARS = r'(?:[^"\\]++|\\.)*+'
_JSON_NUMBER = r"-?\d[\d.eE+-]*+"
_NEXT_SCALAR = rf'\G((?:[^"\d-]++|"{_JSON_STRING_CHARS}"(?=\s*+:))*+)(?:({_JSON_NUMBER})|"({_JSON_STRING_CHARS})")'
_TAGGED_SCALAR = '$1"$2|$3"'


def parse_envelopes(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract ``has_next`` and ``total_records``, and flag whether each body is a JSON object."""
    # The parser ignores trailing content after a value. Append a random sentinel: if the parser
    # reaches it, the body had no trailing content.
    sentinel = uuid.uuid4().hex
    wrapped_body = F.concat(
        F.lit("["), "body", F.lit(f',{{"end_of_body":"{sentinel}"}}]')
    )
    return responses.withColumn(
        "_parts", F.from_json(wrapped_body, _ENVELOPE_SCHEMA, _STRICT_JSON)
    ).selectExpr(
        "response_id",
        "pull_id",
        "page_no",
        "http_status",
        f"(size(_parts) = 2 AND _parts[0] IS NOT NULL AND _parts[1].end_of_body = '{sentinel}')"
        " <=> true AS is_object",
        "to_json(get(_parts, 0).has_next) <=> 'true' AS has_next",
        "if(schema_of_variant(get(_parts, 0).total_records) = 'BIGINT',"
        " bigint(get(_parts, 0).total_records), NULL) AS total_records",
        *passthrough_cols,
    )


def with_rejection_reason(envelopes: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` (null if accepted) and a ``recovered`` flag to each response.

    Each page uses its first valid response, and a pull ends at the lowest such page with
    ``has_next`` false. A rejected response is recovered if another is accepted for the same page.
    """
    first_valid = (
        envelopes.filter("http_status = 200 AND is_object")
        .groupBy("pull_id", "page_no")
        .agg(
            F.expr("min(response_id) AS _counted_id"),
            F.expr("min_by(has_next, response_id) AS _goes_on"),
        )
    )
    last_pages = (
        first_valid.filter("NOT _goes_on")
        .groupBy("pull_id")
        .agg(F.expr("min(page_no) AS _last"))
    )
    reason = F.expr("""
        CASE WHEN http_status != 200 THEN 'http_error'
             WHEN NOT is_object THEN 'bad_body'
             WHEN response_id > _counted_id THEN 'repeat'
             WHEN page_no > _last THEN 'past_end'
        END AS reason
        """)
    recovered = F.expr(
        "(response_id != _counted_id AND page_no <= nvl(_last, page_no)) <=> true AS recovered"
    )
    joined = lookup_join(envelopes, first_valid, ["pull_id", "page_no"])
    return lookup_join(joined, last_pages, "pull_id").select(
        *envelopes.columns, reason, recovered
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Classify responses via ``with_rejection_reason`` and materialize a narrow table for reuse."""
    envelopes = materialize(parse_envelopes(responses), "envelopes")
    return materialize(with_rejection_reason(envelopes), "verdicts")


def get_accepted_responses(
    responses: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Return the responses that have no rejection reason."""
    rejected_ids = classifications.filter("reason IS NOT NULL").select("response_id")
    return ensure_parallelism(responses).join(rejected_ids, "response_id", "left_anti")


def get_rejected_responses(
    responses: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Return the original rejected responses with ``reason`` and ``recovered`` added."""
    reasons = classifications.filter("reason IS NOT NULL").select(
        "response_id", "reason", "recovered"
    )
    return responses.join(reasons, "response_id")


def parse_tagged_records(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each ``data`` array into one row per object, with order fields as tagged strings.

    Decode the fields with ``json_type`` or ``json_text``, or use ``parse_typed_records``.
    """
    record_schema = f"struct<{to_ddl(dict.fromkeys(ORDER_SCHEMA, 'string'))}>"
    page = F.from_json(
        "_tagged",
        f"data array<{record_schema}>, misfit string",
        _CORRUPT_RECORD_OPTIONS,
    )
    # One non-object element fails the whole array, so fall back to parsing elements individually.
    elements = F.from_json("_tagged", "data array<string>")["data"]
    objects = F.filter(elements, lambda element: element.startswith("{"))
    fallback_records = F.transform(
        objects, lambda element: F.from_json(element, record_schema)
    )
    records = F.when(F.isnull("_page.misfit"), F.col("_page.data")).otherwise(
        fallback_records
    )
    return (
        responses.withColumn(
            "_tagged", F.regexp_replace("body", _NEXT_SCALAR, _TAGGED_SCALAR)
        )
        .withColumn("_page", page)
        .select(*passthrough_cols, F.explode(records).alias("_record"))
        .filter("_record IS NOT NULL")
        .select(*passthrough_cols, "_record.*")
    )


def parse_typed_records(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse records into the raw orders schema. Values of the wrong JSON type become null."""
    fields = [
        (_parse_integer(name) if dtype == "bigint" else _parse_scalar_text(name)).alias(
            name
        )
        for name, dtype in ORDER_SCHEMA.items()
    ]
    return parse_tagged_records(responses, *passthrough_cols).select(
        *fields, *passthrough_cols
    )


def json_type(field: str) -> Column:
    """Return the JSON type of a ``parse_tagged_records`` field; a missing key counts as null."""
    return F.expr(f"""
        CASE WHEN {field} IS NULL THEN 'null'
             WHEN startswith({field}, '|') THEN 'str'
             WHEN startswith({field}, '{{') THEN 'dict'
             WHEN startswith({field}, '[') THEN 'list'
             WHEN {field} IN ('true', 'false') THEN 'bool'
             WHEN {field} RLIKE '[.eE]' THEN 'float'
             ELSE 'int'
        END
        """)


def json_text(field: str) -> Column:
    """Return a ``parse_tagged_records`` field as untagged text, with arrays and objects as JSON."""
    numbers_untagged = F.regexp_replace(
        field, rf'(?<=[\[,:])"({_JSON_NUMBER})\|"', "$1"
    )
    untagged = F.regexp_replace(numbers_untagged, r'(?<=[\[,:])"\|', '"')
    return F.coalesce(_parse_scalar_text(field), untagged)


def _parse_integer(field: str) -> Column:
    return F.regexp_substr(field, F.lit(r"^-?\d++(?=\|)")).try_cast("bigint")


def _parse_scalar_text(field: str) -> Column:
    return F.expr(f"""
        CASE WHEN startswith({field}, '|') THEN substr({field}, 2)
             WHEN endswith({field}, '|') THEN trim(TRAILING '|' FROM {field})
        END
        """)
