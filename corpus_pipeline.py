"""Pipeline that turns raw documents into packed training sequences.

Removes toxic documents, boilerplate lines, near-duplicates and benchmark-contaminated documents, in that order, then
tokenizes and packs the rest. Each stage is checkpointed as Parquet to shared storage and read back by the next, so
losing an executor never requires recomputing more than one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from modelwarden.llm import decontamination, line_dedup, near_dedup, packing, toxicity
from modelwarden.llm.memory import set_default_arrow_batch_size
from modelwarden.llm.queries import read
from modelwarden.llm.scratch import RollingCheckpoint
from modelwarden.session import build_session
from modelwarden.sources.workspace import scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the `labels` table and drop documents that are more likely toxic than not."""
    set_default_arrow_batch_size(spark)
    return toxicity.drop_toxic(docs, toxicity.fit(docs, read(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by three or more documents and recompute `n_chars`. No documents are dropped."""
    return line_dedup.drop_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, 0.8 similarity). All empty texts are kept."""
    set_default_arrow_batch_size(spark)
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table."""
    set_default_arrow_batch_size(spark)
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token IDs and packed positions, for `packing.build_sequences` to assemble."""
    set_default_arrow_batch_size(spark)
    return packing.pack_chunks(packing.tokenize_and_chunk(docs)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint(spark)
    for _, transform in STAGES:
        docs = checkpoint.stage(transform(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder that holds documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        packing.build_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
