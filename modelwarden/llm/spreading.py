"""Utilities for joins and aggregations on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from modelwarden.sources.workspace import stage

# Sampling fraction for hot key detection, and the minimum number of sampled rows for a key to qualify.
SAMPLED_SHARE, LEAST_SAMPLED_ROWS = 1 / 16, 8


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return up to four hot keys per shuffle partition, so any other key has under about a quarter of a task's rows.

    Hot keys affect only partitioning, never results, so a sample is enough to detect them.
    """
    key_counts = (
        df.select(*keys)
        .sample(SAMPLED_SHARE, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("sampled_rows"))
    )
    frequent_keys = key_counts.filter(col("sampled_rows") >= LEAST_SAMPLED_ROWS)
    return frequent_keys.orderBy(desc("sampled_rows"), *keys).limit(
        4 * get_shuffle_partitions(df)
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join `df` to a lookup table with one row per join key, salting the hot keys of `df`."""
    num_salts = least(col("sampled_rows"), lit(get_shuffle_partitions(df))).cast("int")
    hot_keys = broadcast(
        stage(find_hot_keys(df, join_key).select(join_key, num_salts.alias("_ways")))
    )
    num_salts = coalesce("_ways", lit(1))
    # Lookup rows are replicated for every salt, so any salt matches. Hash the partition id to spread duplicates too.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), num_salts)
    salted_df = df.join(hot_keys, join_key, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(hot_keys, join_key, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_ways")
        .join(replicated_df.drop("_ways"), [join_key, "_salt"], how)
        .drop("_salt")
    )
