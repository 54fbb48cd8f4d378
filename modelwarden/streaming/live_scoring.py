"""Ingest and score transactions as they arrive.

Each job stores its checkpoint and tables in the output folder. When rerun with the same folder, it
resumes from the checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from modelwarden.functions.signals import predicted_label
from modelwarden.operators import exports
from modelwarden.operators.enrichment import collapse_copies, lookup_identities
from modelwarden.operators.preparation import Preparation
from modelwarden.operators.scoring import with_score
from modelwarden.operators.versions import load_or_fit_preprocessor
from modelwarden.plans.inputs import read_enriched_transactions
from modelwarden.settings import DEFAULTS, Settings
from modelwarden.sources import files
from modelwarden.sources.keyed_table import KeyedTable
from modelwarden.sources.model_store import ModelStore
from modelwarden.sources.schemas import TRANSACTION_SCHEMA, to_ddl
from modelwarden.sources.tables import Inputs, read_table
from modelwarden.sources.workspace import (
    resolve_output_folder,
    scratch_scope,
    stage,
    write_table,
)
from modelwarden.streaming import feeds


def live_transaction_ingest(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Ingest exports as they arrive, in any order, upserting each transaction's latest record into `transactions`.

    Invalid lines are appended to `quarantine`.
    """
    folder = resolve_output_folder(spark, output_dir, "live_transaction_ingest")
    lineage_schema = {
        "file_name": "string",
        "line_no": "bigint",
        "record_count": "bigint",
    }
    schema = to_ddl(TRANSACTION_SCHEMA | lineage_schema)
    table = KeyedTable(
        spark,
        f"{folder}/transactions",
        schema,
        ["transaction_id"],
        merge=exports.latest_records,
    )

    def ingest_micro_batch(lines: DataFrame, micro_batch_id: int) -> None:
        with scratch_scope(spark):
            parsed = stage(exports.parse_lines(lines, TRANSACTION_SCHEMA))
            write_table(
                exports.get_rejected_lines(parsed),
                f"{folder}/quarantine/micro_batch={micro_batch_id}",
            )
            table.upsert(
                exports.latest_records(exports.get_valid_records(parsed)),
                micro_batch_id,
            )

    lines = feeds.stream_in_bulk(spark, data, "transaction_lines")
    feeds.run_available_now(
        feeds.build_checkpointed_writer(lines, folder).foreachBatch(ingest_micro_batch)
    )
    output_columns = [
        "transaction_id",
        "stream_id",
        "is_fraud",
        "transaction_dt",
        "transaction_amt",
        "card_token",
    ]
    return table.read().select(*output_columns, *lineage_schema)


def live_enrich_and_score(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_version: int | None = None,
) -> DataFrame:
    """Join incoming transactions to their device details and append one score per transaction to `scores`.

    The model's imputation values are saved on first use and reused across restarts. Transactions are
    deduplicated without a watermark, so their IDs stay in state indefinitely; use the RocksDB state store.
    """
    folder = resolve_output_folder(spark, output_dir, "live_enrich_and_score")
    store = ModelStore.among(spark, data)
    model = store.load(model_version)
    preprocessor_path = f"{folder}/preparations/{model.version}"
    if not files.is_complete(spark, preprocessor_path):
        load_or_fit_preprocessor(
            model, store, read_enriched_transactions(spark, data)
        ).save(preprocessor_path)
    preprocessor = Preparation.load(spark, preprocessor_path)
    identities = read_table(spark, data, "device_identities")

    def get_feature_columns(df: DataFrame) -> list[str]:
        return [name for name in df.columns if name in model.features]

    def score_micro_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        with scratch_scope(spark):
            batch_df = stage(batch_df)
            device_details = collapse_copies(
                lookup_identities(batch_df, identities), get_feature_columns(identities)
            )
            scores = with_score(
                batch_df.join(device_details, "transaction_id", "left"),
                model,
                preprocessor,
            ).select(
                "transaction_id",
                "stream_id",
                col("copies").isNotNull().alias("has_identity"),
                lit(model.version).cast("bigint").alias("model_version"),
                "score",
                predicted_label(settings.classification_threshold).alias("predicted"),
            )
            write_table(scores, f"{folder}/scores/micro_batch={micro_batch_id}")

    transactions = feeds.stream_in_bulk(spark, data, "card_transactions")
    deduplicated = transactions.select(
        "transaction_id", "stream_id", *get_feature_columns(transactions)
    ).dropDuplicates(["transaction_id"])
    feeds.run_available_now(
        feeds.build_checkpointed_writer(deduplicated, folder).foreachBatch(
            score_micro_batch
        )
    )
    return spark.read.parquet(f"{folder}/scores").drop("micro_batch")
