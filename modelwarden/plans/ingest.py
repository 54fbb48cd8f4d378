"""Ingest CSV exports and baseline documents into typed tables, and run data quality checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count_if, desc_nulls_last, expr, lit, row_number

from modelwarden.functions.values import to_numeric
from modelwarden.operators import exports
from modelwarden.operators.enrichment import collapse_copies, with_identity
from modelwarden.plans.inputs import read_export_lines
from modelwarden.operators.skew import (
    is_broadcastable,
    split_duplicate_keys,
    repartition_by_size,
)
from modelwarden.session import run_concurrently
from modelwarden.sources.baselines import (
    CONFUSION_COLUMNS,
    METRICS,
    get_current_baselines,
    parse_documents,
)
from modelwarden.sources.keyed_table import KeyedTable
from modelwarden.sources.schemas import IDENTITY_SCHEMA, TRANSACTION_SCHEMA, to_ddl
from modelwarden.sources.tables import Inputs, read_table
from modelwarden.sources.workspace import (
    resolve_output_folder,
    stage,
    write_table,
    write_tables,
)


def ingest_transaction_csv(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Parse the transaction exports against the schema and assign each line a validation status.

    Writes valid records to `transactions`, rejected lines to `quarantine`, and headers that do not
    match the schema to `unexpected_headers`.
    """
    lines_df = read_export_lines(spark, data, "transaction_lines")
    parsed_df = stage(exports.parse_lines(lines_df, TRANSACTION_SCHEMA))
    write_tables(
        spark,
        resolve_output_folder(spark, output_dir, "ingest_transaction_csv"),
        transactions=exports.get_valid_records(parsed_df),
        quarantine=exports.get_rejected_lines(parsed_df),
        unexpected_headers=exports.unexpected_headers(lines_df, TRANSACTION_SCHEMA),
    )
    output_columns = [
        "transaction_id",
        "stream_id",
        "is_fraud",
        "transaction_dt",
        "transaction_amt",
        "product_code",
        "memo",
    ]
    return parsed_df.select(
        *exports.LOCATION_COLUMNS, "status", *output_columns, "null_fields"
    )


def ingest_identity_csv(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest valid identity record for each transaction. Writes `identities` and `quarantine`."""
    parsed_df = stage(
        exports.parse_lines(
            read_export_lines(spark, data, "identity_lines"), IDENTITY_SCHEMA
        )
    )
    output_tables = write_tables(
        spark,
        resolve_output_folder(spark, output_dir, "ingest_identity_csv"),
        identities=exports.latest_records(exports.get_valid_records(parsed_df)).select(
            *IDENTITY_SCHEMA, "record_count"
        ),
        quarantine=exports.get_rejected_lines(parsed_df),
    )
    return output_tables["identities"]


def infer_export_schema(spark: SparkSession, data: Inputs) -> DataFrame:
    """Infer each export column's type from all its values, counting the non-numeric ones that force it to string."""

    def infer_schema(export_kind: str) -> DataFrame:
        columns_df = exports.infer_columns(
            read_export_lines(spark, data, f"{export_kind}_lines")
        )
        return columns_df.select(lit(export_kind).alias("export_kind"), "*")

    transaction_types_df, identity_types_df = run_concurrently(
        spark, lambda: infer_schema("transaction"), lambda: infer_schema("identity")
    )
    return transaction_types_df.union(identity_types_df)


def get_merged_transactions_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that `upsert_transactions` maintains in its output folder."""
    return KeyedTable(
        spark,
        f"{output_dir}/transactions",
        to_ddl(TRANSACTION_SCHEMA),
        ["transaction_id"],
    )


def upsert_transactions(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Upsert the exports into the transactions, reporting each row's outcome and whether its label changed.

    The latest valid record for an ID replaces the entire row. Writes `quarantine`, and writes `transactions`
    as a new snapshot so that the previous one stays readable until the write completes.
    """
    folder = resolve_output_folder(spark, output_dir, "upsert_transactions")
    parsed_df = stage(
        exports.parse_lines(
            read_export_lines(spark, data, "transaction_lines"), TRANSACTION_SCHEMA
        )
    )
    target_df = read_table(spark, data, "card_transactions")
    updates_df = exports.get_valid_records(parsed_df)

    # Only updated or duplicate keys need deduplication. All other rows are copied without a sort.
    unique_df, duplicates_df = split_duplicate_keys(target_df, "transaction_id")
    matched_keys_df = stage(
        updates_df.select("transaction_id")
        .distinct()
        .join(unique_df, "transaction_id", "semi")
    )
    if not is_broadcastable(matched_keys_df):
        matched_keys_df = repartition_by_size(matched_keys_df, "transaction_id").hint(
            "shuffle_hash"
        )
    unchanged_df = unique_df.join(matched_keys_df, "transaction_id", "anti")

    # Spark also applies the window group limit before the shuffle, so a heavily duplicated key cannot skew one task.
    latest_first_window = Window.partitionBy("transaction_id").orderBy(
        *map(desc_nulls_last, exports.LOCATION_COLUMNS)
    )
    candidates_df = duplicates_df.unionByName(updates_df, allowMissingColumns=True)
    latest_df = (
        candidates_df.withColumn("age", row_number().over(latest_first_window))
        .filter("age = 1")
        .select(*TRANSACTION_SCHEMA)
    )
    table = get_merged_transactions_table(spark, folder)
    run_concurrently(
        spark,
        lambda: table.replace(latest_df.unionByName(unchanged_df)),
        lambda: write_table(
            exports.get_rejected_lines(parsed_df), f"{folder}/quarantine"
        ),
    )

    old_labels_df = collapse_copies(target_df, ["is_fraud"]).withColumnRenamed(
        "is_fraud", "old_label"
    )
    changes_df = (
        updates_df.select("transaction_id")
        .distinct()
        .join(old_labels_df, "transaction_id", "left")
    )
    changes_df = changes_df.selectExpr(
        "transaction_id",
        "old_label",
        "if(copies is null, 'inserted', 'updated') as outcome",
    )
    merged_df = (
        table.read()
        .join(changes_df, "transaction_id", "left")
        .fillna({"outcome": "kept"})
    )
    output_columns = [
        "stream_id",
        "is_fraud",
        "transaction_dt",
        to_numeric("transaction_amt"),
        "card_token",
    ]
    label_changed = expr(
        "outcome = 'updated' and not is_fraud <=> old_label as label_changed"
    )
    return merged_df.select("transaction_id", "outcome", *output_columns, label_changed)


def enrich_with_identity(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Left join transactions to their device identities. Writes `enriched_transactions`."""
    identities_df = read_table(spark, data, "device_identities").withColumn(
        "has_identity", lit(True)
    )
    joined_df = with_identity(
        read_table(spark, data, "card_transactions"), identities_df
    ).fillna({"has_identity": False})
    enriched_df = write_table(
        joined_df,
        f"{resolve_output_folder(spark, output_dir, 'enrich_with_identity')}/enriched_transactions",
    )
    transaction_columns = [
        "transaction_id",
        "stream_id",
        "transaction_dt",
        "is_fraud",
        to_numeric("transaction_amt"),
    ]
    return enriched_df.select(
        *transaction_columns,
        "has_identity",
        "device_type",
        "device_info",
        to_numeric("id_01"),
        to_numeric("id_02"),
    )


def validate_inputs(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count duplicates, invalid labels, invalid scores and unmatched keys that could distort downstream jobs."""
    flags_by_table = {
        "card_transactions": {
            "transactions": "true",
            "pending": "is_fraud is null",
            "mislabelled": "is_fraud not in (0, 1)",
        },
        "device_identities": {"identities": "true"},
        "served_scores": {
            "scores": "true",
            "failed": "score is null or score not between 0 and 1",
        },
    }
    checks = {
        "transaction_rows": "transactions",
        "repeated_transactions": "greatest(transactions - 1, 0)",
        "pending_labels": "pending",
        "invalid_labels": "mislabelled",
        "without_identity": "if(identities = 0, transactions, 0)",
        "never_scored": "if(scores = 0, transactions, 0)",
        "join_extra_rows": "transactions * greatest(identities - 1, 0)",
        "repeated_identities": "greatest(identities - 1, 0)",
        "orphan_identities": "if(transactions = 0, identities, 0)",
        "repeated_scores": "greatest(scores - 1, 0)",
        "invalid_scores": "failed",
        "orphan_scores": "if(transactions = 0, scores, 0)",
    }
    # Every check derives from a few counts per ID, so one pre-aggregated shuffle replaces five joins.
    flagged_dfs = (
        read_table(spark, data, name).selectExpr(
            "transaction_id",
            *(f"{condition} as {flag}" for flag, condition in flags.items()),
        )
        for name, flags in flags_by_table.items()
    )
    counts_by_id_df = (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flagged_dfs
        )
        .groupBy("transaction_id")
        .agg(
            *(
                count_if(flag).alias(flag)
                for flags in flags_by_table.values()
                for flag in flags
            )
        )
    )
    totals_df = counts_by_id_df.selectExpr(
        *(
            f"coalesce(sum({count_expr}), 0) as {name}"
            for name, count_expr in checks.items()
        )
    )
    return totals_df.unpivot([], list(checks), "check_name", "row_count")


def load_baseline_files(spark: SparkSession, data: Inputs) -> DataFrame:
    """Parse the saved baseline documents, flagging unreadable ones and each stream's current baseline."""
    parsed_df = stage(parse_documents(read_table(spark, data, "baseline_files")))
    current_df = get_current_baselines(parsed_df).select(
        "baseline_id", lit(True).alias("is_current")
    )
    flagged_df = parsed_df.join(current_df, "baseline_id", "left").fillna(
        {"is_current": False}
    )
    return flagged_df.select(
        "baseline_id",
        "stream_id",
        "readable",
        "is_current",
        *METRICS,
        *CONFUSION_COLUMNS,
    )
