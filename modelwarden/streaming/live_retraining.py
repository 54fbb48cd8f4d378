"""Score streaming transactions and hot-swap the model when a challenger qualifies for promotion."""

import math
from bisect import bisect_right
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.streaming import DataStreamWriter

from modelwarden.functions.signals import has_valid_label
from modelwarden.functions.values import to_numeric_array
from modelwarden.operators.enrichment import lookup_identities, with_identity
from modelwarden.operators.metrics import compute_group_metrics
from modelwarden.operators.ordering import with_running_totals
from modelwarden.operators.policy_steps import Policy
from modelwarden.operators.preparation import Preparation
from modelwarden.operators.reports import single_stream
from modelwarden.operators.scoring import predict_probability_from_array, with_score
from modelwarden.operators.slim_rows import SlimRows, in_runs
from modelwarden.operators.splitting import split_parquet_by_time
from modelwarden.operators.succession import follow_policy, starting_cursors
from modelwarden.operators.versions import get_retraining_preprocessor
from modelwarden.plans.lifecycle import BATCH_LOG
from modelwarden.session import CODEGEN_OPTIONS, run_concurrently, configured
from modelwarden.settings import DEFAULTS, Settings
from modelwarden.sources import files
from modelwarden.sources.keyed_table import KeyedTable
from modelwarden.sources.model_store import ModelStore
from modelwarden.sources.schemas import TABLE_SCHEMAS, TIME_ORDER, to_ddl
from modelwarden.sources.tables import Inputs, read_table
from modelwarden.sources.workspace import (
    resolve_output_folder,
    scratch_scope,
    stage,
    write_table,
)
from modelwarden.streaming import feeds

_BATCH_LOG_SCHEMA = {"model_version": "bigint", **BATCH_LOG}


def deploy(
    folder: str,
    source_store: ModelStore,
    training_df: DataFrame,
    identities: DataFrame,
    settings: Settings,
) -> None:
    """Initialize a deployment with the latest model, using `training_df` for its preprocessor and baseline."""
    spark = source_store.spark
    store = ModelStore.under(source_store.spark, folder)
    model = source_store.load()
    rows = with_identity(training_df.filter(has_valid_label()), identities)
    preprocessor = get_retraining_preprocessor(model, source_store, rows, settings)
    scored = with_score(rows, model, preprocessor).selectExpr(
        "0L as stream_id", "score", "is_fraud"
    )
    baseline_metrics, *_ = run_concurrently(
        spark,
        lambda: compute_group_metrics(scored, ["stream_id"]).first(),
        lambda: preprocessor.save(store.preparation_folder()),
        lambda: store.save(model, model.version),
    )
    stream = single_stream(
        spark, 0, baseline_metrics["pr_auc"] if baseline_metrics else 0.0
    )
    write_table(
        starting_cursors(stream, model.version, settings.batch_size),
        f"{folder}/cursors/micro_batch=-1",
    )


@dataclass(frozen=True)
class LiveRetraining:
    """A streaming deployment whose folder holds all the state needed to resume after a restart.

    A promoted model starts serving at the first batch after its evaluation window. That is a fixed row offset, so the
    scores and the batch log are consistent and independent of micro-batch boundaries.

    Retries are idempotent: each micro-batch starts from the previous one's cursor and writes only to
    folders named after its ID, its first row number or a model version.
    """

    spark: SparkSession
    folder: str
    identities: DataFrame
    preparation: Preparation
    policy: Policy

    @classmethod
    def open(
        cls, folder: str, identities: DataFrame, settings: Settings
    ) -> "LiveRetraining":
        spark = identities.sparkSession
        store = ModelStore.under(identities.sparkSession, folder)
        model = store.load(default="first")
        preprocessor = Preparation.load(spark, store.preparation_folder())
        delay_batches = math.ceil(settings.eval_rows / settings.batch_size)
        policy = Policy(
            model, preprocessor.features_with(model.features), settings, delay_batches
        )
        return cls(spark, folder, identities, preprocessor, policy)

    @property
    def store(self) -> ModelStore:
        return ModelStore.under(self.spark, self.folder)

    def writer(self, transactions: DataFrame) -> DataStreamWriter:
        return feeds.build_checkpointed_writer(transactions, self.folder).foreachBatch(
            self._process
        )

    def _process(self, transactions: DataFrame, micro_batch_id: int) -> None:
        cursor = self.spark.read.parquet(
            f"{self.folder}/cursors/micro_batch={micro_batch_id - 1}"
        )
        current_version, rows_seen, next_batch = cursor.select(
            "model_version", "stream_rows", "next_batch"
        ).first()
        batch_size = self.policy.settings.batch_size
        delay_batches = self.policy.delay
        with scratch_scope(self.spark):
            rows = write_table(
                self._prepare(transactions, rows_seen),
                f"{self.folder}/traffic/{rows_seen:018d}",
            )
            rows_seen += rows.filter(has_valid_label()).count()
            traffic = self._traffic_from(
                next_batch * batch_size - self.policy.settings.retrain_rows
            )
            limits = {
                "stream_rows": rows_seen,
                "batch_limit": max(rows_seen // batch_size - delay_batches, 0),
            }
            cursor = cursor.withColumns(
                {name: expr(f"{limit}L") for name, limit in limits.items()}
            )
            history = follow_policy(self.policy, traffic, cursor)
            promoted, cursor = run_concurrently(
                self.spark,
                lambda: stage(history.promoted_models),
                lambda: write_table(
                    history.cursors,
                    f"{self.folder}/cursors/micro_batch={micro_batch_id}",
                ),
            )
            self.store.save_all(promoted.drop("stream_id", "batch_idx"))

            cutovers = sorted(
                (batch_idx + delay_batches) * batch_size
                for (batch_idx,) in promoted.select("batch_idx").collect()
            )
            serving_ranges = enumerate(
                pairwise([0, *cutovers, rows_seen + 1]), start=current_version
            )
            batch_log = history.batches.select(*_BATCH_LOG_SCHEMA).union(
                self._undecided(traffic, cursor).select(*_BATCH_LOG_SCHEMA)
            )
            run_concurrently(
                self.spark,
                lambda: _get_batch_log_table(self.spark, self.folder).upsert(
                    batch_log, micro_batch_id
                ),
                *(
                    partial(self._serve, rows, micro_batch_id, version, *row_range)
                    for version, row_range in serving_ranges
                ),
            )

    def _prepare(self, transactions: DataFrame, rows_seen: int) -> DataFrame:
        """Return the preprocessed rows in time order. `row_no` is the number of preceding labelled rows."""
        transactions = stage(transactions)
        joined = with_identity(
            transactions, stage(lookup_identities(transactions, self.identities))
        )
        slim_rows = SlimRows.of(joined, self._with_features)
        labelled_flag = when(has_valid_label(), 1).otherwise(0)
        keys = slim_rows.keys.selectExpr("0L as stream_id", "*")
        running_counts = with_running_totals(
            keys, ["stream_id"], TIME_ORDER, {"labelled": labelled_flag, "all": lit(1)}
        )
        row_no = col("labelled_so_far") - labelled_flag + rows_seen
        keys = stage(
            running_counts.select(
                *keys.columns, row_no.alias("row_no"), expr("all_so_far - 1 as place")
            )
        )
        return in_runs(slim_rows.fetch(keys), "place", keys.count()).drop("place")

    def _with_features(self, rows: DataFrame) -> DataFrame:
        return self.preparation.apply(rows, self.policy.features).withColumn(
            "features", to_numeric_array(self.policy.features)
        )

    def _serve(
        self, rows: DataFrame, micro_batch_id: int, version: int, start: int, stop: int
    ) -> None:
        """Score the rows with `row_no` in [start, stop) using the given model version and write them to `scores`."""
        scores = rows.filter(col("row_no").between(start, stop - 1)).select(
            *TIME_ORDER,
            "is_fraud",
            when(
                has_valid_label(),
                expr(f"row_no div {self.policy.settings.batch_size} + 1"),
            ).alias("batch_idx"),
            predict_probability_from_array(
                self.store.load(version), self.policy.features
            ).alias("score"),
        )
        write_table(
            scores,
            f"{self.folder}/scores/micro_batch={micro_batch_id}/model_version={version}",
        )

    def _undecided(self, traffic: DataFrame, cursor: DataFrame) -> DataFrame:
        """Return the full batches whose evaluation windows are still open. No promotion takes effect before they end."""
        lookahead = cursor.selectExpr(
            "*",
            "0L as leg",
            f"stream_rows div {self.policy.settings.batch_size} as stretch_end",
        )
        lookahead = lookahead.filter("next_batch < stretch_end")
        batches = replace(self.policy, delay=0).look_ahead(
            traffic, lookahead, triggers=self.policy.delay
        )
        return batches.withColumn("promotion", when(col("retrain_trigger"), "pending"))

    def _traffic_from(self, row_no: int) -> DataFrame:
        """Read the labelled traffic. Folders are named by first row number, so those ending before `row_no` are skipped."""
        folder_names = files.list_folder(self.spark, f"{self.folder}/traffic")
        folders_to_read = folder_names[
            max(bisect_right(folder_names, row_no, key=int) - 1, 0) :
        ]
        rows = self.spark.read.parquet(
            *(f"{self.folder}/traffic/{name}" for name in folders_to_read)
        )
        return rows.filter(has_valid_label()).select(
            "stream_id", "row_no", "is_fraud", "features"
        )


def _get_batch_log_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark, f"{folder}/batches", to_ddl(_BATCH_LOG_SCHEMA), ["batch_idx"]
    )


def live_retrain_and_promote(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the traffic after the training period as a stream, retrain on each trigger, and serve each promoted version.

    The preprocessor and baseline come from the training period of the files present on the first run. All other rows
    are scored into `scores`, and promoted models are saved to `stored_models`. Each batch is upserted into `batches`,
    the returned table, as soon as it is full. A trigger is 'pending' there until its evaluation window is complete,
    and 'superseded' if it falls within the evaluation window of a promoted model.
    """
    folder = resolve_output_folder(spark, output_dir, "live_retrain_and_promote")
    source_store = ModelStore.among(spark, data)
    identities = read_table(spark, data, "device_identities")

    def load_delivery(file_names: DataFrame, delivery_id: int) -> DataFrame:
        rows = feeds.read_named_files(file_names, data, "card_transactions")
        if delivery_id:
            return rows
        split = split_parquet_by_time(rows, settings)
        deploy(folder, source_store, split.training, identities, settings)
        return split.holdout

    def build_writer(transactions: DataFrame) -> DataStreamWriter:
        return LiveRetraining.open(folder, identities, settings).writer(transactions)

    with configured(spark, CODEGEN_OPTIONS):
        incoming_files = feeds.stream_file_names(spark, data, "card_transactions")
        feeds.run_in_order(
            incoming_files,
            TIME_ORDER,
            folder,
            build_writer,
            load_delivery,
            to_ddl(TABLE_SCHEMAS["card_transactions"]),
        )
    return _get_batch_log_table(spark, folder).read()
