"""Toxicity filter: a recurrent network trained on a bounded sample and applied to every window of every text."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64, zeroifnull

from modelwarden.llm.gru import sigmoid
from modelwarden.llm.text import as_bytes, map_text_blocks, sanitize_text
from modelwarden.llm.toxicity_network import Network, TrainingConfig, train
from modelwarden.operators.skew import repartition_if_small
from modelwarden.sources.workspace import create_small_df, stage

# Per-class limits on the training sample. Sampling stops once either the text count or the byte limit is reached.
SAMPLE_TEXTS, SAMPLE_BYTES = 3_600, 16 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A network trained on balanced classes, and the prior log-odds of toxicity across all labelled texts."""

    network: Network
    prior: float

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null texts and texts without words score at most the prior."""
        broadcast_params = spark.sparkContext.broadcast(vars(self.network))
        prior = self.prior

        def predict_probabilities(texts: pa.Array) -> np.ndarray:
            logits = (
                Network(**broadcast_params.value)
                .logits(_to_lowercase_bytes(texts))
                .astype(float)
            )
            has_words = np.asarray(
                pc.match_substring_regex(texts, r"[^[:space:][:punct:]]")
            )
            return sigmoid(np.where(has_words, logits, np.minimum(logits, 0)) + prior)

        return map_text_blocks(
            text, predict_probabilities, "double", block_bytes=2 * 2**20
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    sample_texts: int = SAMPLE_TEXTS,
    sample_bytes: int = SAMPLE_BYTES,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the documents whose `toxic` value in `labels` is 0 or 1, using `text` as the only feature.

    Null ids and other label values are ignored, rows are deduplicated, and conflicting labels resolve to toxic.
    If a class is empty, every text scores the prior, which is below 0.5 unless toxic texts are the majority.
    """
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    texts = documents.select(
        col("doc_id").cast("long"), "text", xxhash64("doc_id", "text").alias("draw")
    )
    text_sizes = texts.select(
        "doc_id", "draw", zeroifnull(octet_length("text")).alias("size")
    )
    labelled = stage(text_sizes.distinct().join(doc_labels, "doc_id"))
    class_counts = dict(labelled.groupBy("toxic").count().collect())

    sampled_rows = []
    for label in (0, 1):
        rows = (
            labelled.filter(col("toxic") == label)
            .orderBy("draw")
            .limit(sample_texts)
            .collect()
        )
        cutoff = (
            np.searchsorted(np.cumsum([row.size for row in rows]), sample_bytes) + 1
        )
        sampled_rows += [row.asDict() for row in rows[:cutoff]]
    sample_keys = broadcast(
        create_small_df(
            documents.sparkSession, sampled_rows, "doc_id long, draw long, toxic int"
        )
    )
    sample = (
        texts.join(sample_keys, ["doc_id", "draw"])
        .select("draw", "toxic", sanitize_text().cast("binary"))
        .distinct()
    )
    clean, toxic = [], []
    for _, label, text in sorted(sample.toLocalIterator()):
        (toxic if label else clean).extend(
            _to_lowercase_bytes(pa.array([text], pa.string()))
        )
    return ToxicityModel(
        train(clean, toxic, config),
        math.log((class_counts.get(1, 0) + 0.5) / (class_counts.get(0, 0) + 1)),
    )


def scores(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` for every row, including null and duplicate ids. Other columns are ignored."""
    texts = repartition_if_small(documents.select("doc_id", "text"))
    return texts.select("doc_id", model.score(documents.sparkSession).alias("score"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return repartition_if_small(documents).filter(
        model.score(documents.sparkSession) < threshold
    )


def _to_lowercase_bytes(texts: pa.Array) -> list[bytes]:
    return as_bytes(pc.utf8_lower(texts))
