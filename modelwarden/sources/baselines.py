"""Baseline documents: JSON objects containing a model's reference performance metrics."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    sha1,
    size,
    when,
)

from modelwarden.sources import files

METRICS = ("pr_auc", "roc_auc", "log_loss", "f1")
# The cells of `confusion_matrix` in row-major order.
CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")

# Read fields as variants so that a type mismatch in one field does not invalidate the others.
_DOCUMENT_SCHEMA = ", ".join(
    f"{name} variant" for name in (*METRICS, "confusion_matrix")
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def confusion_matrix() -> Column:
    return expr("array(array(tn, fp), array(fn, tp)) as confusion_matrix")


def parse_documents(documents_df: DataFrame) -> DataFrame:
    """Replace `json_text` with a `readable` flag, metrics and confusion matrix counts. Invalid values become null.

    A document is readable if it is a single complete JSON object with a `pr_auc` in [0, 1].
    """
    # Spark stops parsing after the first JSON value. Requiring a sentinel immediately after
    # the document detects both truncated input and trailing text.
    sentinel = sha1("json_text")
    text = regexp_replace("json_text", r"(?<!\\)NaN", "null")
    wrapped_json = concat(lit("["), text, lit(',{"seal":"'), sentinel, lit('"}]'))
    parts = from_json(
        wrapped_json,
        f"array<struct<{_DOCUMENT_SCHEMA}, seal string>>",
        _STRICT_JSON_OPTIONS,
    )
    document = when(get("_parts", 1)["seal"] == sentinel, get("_parts", 0))

    def extract_field(name: str, type_pattern: str, data_type: str) -> Column:
        value = col("_document")[name]
        return when(
            schema_of_variant(value).rlike(type_pattern), value.try_cast(data_type)
        )

    fields = {
        name: extract_field(name, "^(BIGINT|DECIMAL|DOUBLE)", "double")
        for name in METRICS
    }
    fields["_matrix"] = extract_field(
        "confusion_matrix", "^ARRAY<ARRAY<BIGINT>>", "array<array<bigint>>"
    )
    typed_df = (
        documents_df.withColumn("_parts", parts)
        .withColumn("_document", document)
        .withColumns(fields)
    )

    readable = coalesce(col("pr_auc").between(0.0, 1.0), lit(False))
    cells = array_compact(flatten("_matrix"))
    is_square = expr("transform(_matrix, row -> size(row)) = array(2, 2)") & (
        size(cells) == 4
    )
    return typed_df.select(
        *(name for name in documents_df.columns if name != "json_text"),
        readable.alias("readable"),
        *(when(readable, col(name)).alias(name) for name in METRICS),
        *(
            when(readable & is_square, cells[i]).alias(name)
            for i, name in enumerate(CONFUSION_COLUMNS)
        ),
    )


def get_current_baselines(parsed_df: DataFrame) -> DataFrame:
    """Return the `baseline_id` and `baseline_pr_auc` of the latest readable document for each stream."""
    latest_df = parsed_df.groupBy("stream_id").agg(
        expr("max(if(readable, baseline_id, null)) as baseline_id"),
        expr("max_by(pr_auc, if(readable, baseline_id, null)) as baseline_pr_auc"),
    )
    return latest_df.filter(col("baseline_id").isNotNull())


def write_document(
    spark: SparkSession, location: str, metrics: Mapping[str, float | None]
) -> None:
    tn, fp, fn, tp = (metrics[name] for name in CONFUSION_COLUMNS)
    document = {name: metrics[name] for name in METRICS} | {
        "confusion_matrix": [[tn, fp], [fn, tp]]
    }
    files.write_text(spark, location, json.dumps(document, indent=4))


def read_document(spark: SparkSession, location: str) -> dict[str, float | None]:
    """Return a document's metrics and confusion matrix counts. Raise `ValueError` if it is not readable."""
    document = parse_documents(
        spark.read.text(location, wholetext=True).toDF("json_text")
    ).first()
    if not (document and document["readable"]):
        raise ValueError(f"{location} is not a readable baseline document")
    return {name: document[name] for name in (*METRICS, *CONFUSION_COLUMNS)}
