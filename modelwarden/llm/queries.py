"""Corpus queries that run the operators on the input tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, sha2, size, to_json

from modelwarden.llm import (
    decontamination,
    katz,
    licences,
    line_dedup,
    near_dedup,
    packing,
    toxicity,
    url_filter,
)
from modelwarden.llm.url_filter import ALLOW, BLOCK, Rule
from modelwarden.sources.tables import Inputs, locate_table

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
NEAR_DEDUP_CONFIG = near_dedup.SimilarityConfig(threshold=0.85)


def read(spark: SparkSession, data: Inputs, table: str) -> DataFrame:
    return spark.read.parquet(locate_table(spark, data, table))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row belongs to `fold`, based only on its `doc_id`. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def katz_scores(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on six of seven folds."""
    documents = read(spark, data, "documents")
    held_out = in_fold(2, 7)
    model = katz.fit(documents.filter(~held_out), order=3)
    return katz.score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(lit(10), -col("score") / col("n_tokens")).alias("perplexity"),
    )


def url_verdicts(spark: SparkSession, data: Inputs) -> DataFrame:
    """Classify each page as allowed or blocked. Trees trained on rule-matched URLs classify the unmatched ones."""
    pages = read(spark, data, "pages").select("page_id", "url")
    model = url_filter.fit(url_filter.match_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, model, URL_RULES).drop("url")


def deduplicated_lines(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each document's line count, number of dropped boilerplate lines, and SHA-256 of the remaining text."""
    documents = read(spark, data, "documents").select("doc_id", "text")
    deduplicated = line_dedup.apply_bitmaps(
        documents, line_dedup.build_keep_bitmaps(documents)
    )
    return deduplicated.select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each document chunk's position in the packed 1024-token sequences and a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(read(spark, data, "documents"))
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_leaks(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count, and matches with their locations."""
    contamination = decontamination.find_contamination(
        read(spark, data, "documents"), read(spark, data, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "contaminated",
        size("matches").alias("n_items"),
        to_json("matches").alias("matches"),
    )


def near_duplicate_groups(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept as the group's representative."""
    return near_dedup.find_duplicate_groups(
        read(spark, data, "documents"), NEAR_DEDUP_CONFIG
    )


def licence_families(spark: SparkSession, data: Inputs) -> DataFrame:
    """Return each document's licence family, number of template-confirmed notices, and all detected notices."""
    documents = read(spark, data, "documents")
    return licences.detect_licences(documents, licences.fit(documents)).select(
        "doc_id",
        "family",
        size(F.filter("notices", lambda notice: notice.confirmed)).alias("n_confirmed"),
        to_json("notices").alias("notices"),
    )


def toxicity_scores(spark: SparkSession, data: Inputs) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels from four of five folds."""
    documents = read(spark, data, "documents")
    held_out = in_fold(0, 5)
    model = toxicity.fit(documents, read(spark, data, "labels").filter(~held_out))
    return toxicity.scores(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )
