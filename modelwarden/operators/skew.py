"""Partitioning and join helpers for mitigating data skew.

Adaptive query execution balances tasks by compressed size. Duplicate rows compress to almost nothing,
and parsing or fitting costs far more than the input size suggests, so both need explicit balancing.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from modelwarden.session import run_concurrently
from modelwarden.sources.workspace import stage

# A group of at most this many rows is never worth splitting.
SMALL_GROUP_ROWS = 50_000
# Expected number of rows sampled from a group of SMALL_GROUP_ROWS during hot key detection.
SAMPLED_GROUP_ROWS = 500
# Compressed input sizes: the target per post-shuffle task, and the size guaranteed to get its own scan task.
TASK_BYTES = 2 * 2**20
SCAN_TASK_BYTES = 16 * 2**20
# With several tasks per core, expensive groups rarely hash to the same partition.
TASKS_PER_CORE = 3


def is_small(row_count: float) -> bool:
    return row_count <= SMALL_GROUP_ROWS


def choose_partition_count(df: DataFrame) -> int:
    """Choose a partition count based on input size, from one per core up to the configured limit."""
    max_partitions = max(
        _get_shuffle_partitions(df), TASKS_PER_CORE * _get_default_parallelism(df)
    )
    return min(
        max(_get_default_parallelism(df), _estimate_input_bytes(df) // TASK_BYTES),
        max_partitions,
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition the input if it is too small for its scan to use all cores."""
    return (
        df.repartition(_get_default_parallelism(df), *keys)
        if _estimate_input_bytes(df) < _get_default_parallelism(df) * SCAN_TASK_BYTES
        else df
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` for expensive per-group work, with an explicit count so Spark will not coalesce."""
    return df.repartition(
        max(TASKS_PER_CORE * _get_default_parallelism(df), choose_partition_count(df)),
        *keys,
    )


def repartition_by_size(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key so that partition size stays bounded regardless of input size."""
    return df.repartition(
        max(choose_partition_count(df), _estimate_input_bytes(df) // SCAN_TASK_BYTES),
        key,
    )


def is_broadcastable(df: DataFrame) -> bool:
    return (
        _estimate_input_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def split_duplicate_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split the input into rows with a unique key and rows with a duplicate or null key.

    Only the keys are shuffled, unless there are too many duplicate keys to broadcast.
    """
    non_null_df = df.filter(col(key).isNotNull())
    duplicate_keys = stage(
        non_null_df.groupBy(key).count().filter("count > 1").select(key)
    )
    unique_df, duplicate_df = (
        non_null_df.join(duplicate_keys, key, how) for how in ("anti", "semi")
    )
    return unique_df, duplicate_df.unionByName(df.filter(col(key).isNull()))


def get_largest_group_sizes(df: DataFrame, key: str) -> dict:
    """Return the row counts of the largest groups. Any omitted group has at most a quarter of an average task's rows."""
    return dict(
        df.groupBy(key)
        .count()
        .orderBy(desc("count"))
        .limit(4 * _get_shuffle_partitions(df))
        .collect()
    )


def get_max_group_size(df: DataFrame, *keys: str) -> int:
    return df.groupBy(*keys).count().agg(zeroifnull(F.max("count"))).first()[0]


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys frequent enough to salt. They only affect partitioning, so a sample is sufficient."""
    fraction = min(SAMPLED_GROUP_ROWS / SMALL_GROUP_ROWS, 1.0)
    sampled_sizes = get_largest_group_sizes(
        df.select(key).sample(fraction, seed=0), key
    )
    return [
        value for value, size in sampled_sizes.items() if not is_small(size / fraction)
    ]


def skew_aware_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of both sides unless the right side can be broadcast."""
    if is_broadcastable(right):
        return left.join(right, key, how)
    left_hot_keys, right_hot_keys = run_concurrently(
        left.sparkSession,
        lambda: find_hot_keys(left, key),
        lambda: find_hot_keys(right, key),
    )
    return salted_join(left, right, key, how, left_hot_keys, right_hot_keys)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    left_hot_keys: Collection,
    right_hot_keys: Collection = (),
) -> DataFrame:
    """Join with each side's hot keys salted, replicating the other side's matching rows for every salt value.

    Supports inner and left joins only. Every key in `right_hot_keys` must exist in `right`.
    """
    salt_cols = []
    if left_hot_keys:
        left, right = _add_salt(left, right, key, left_hot_keys, "_left_salt")
        salt_cols.append("_left_salt")
    if not right_hot_keys:
        return left.join(right, [key, *salt_cols], how).drop(*salt_cols)
    right, left = _add_salt(
        right.withColumn("_found", lit(True)), left, key, right_hot_keys, "_right_salt"
    )
    joined = left.join(right, [key, *salt_cols, "_right_salt"], how)
    return joined.filter(col("_found") | ~col(key).isin(*right_hot_keys)).drop(
        *salt_cols, "_right_salt", "_found"
    )


def _add_salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    hot_keys: Collection,
    salt_col: str,
) -> tuple[DataFrame, ...]:
    # Salt by input partition ID: unlike a random number, it is stable across task retries.
    num_salts = when(
        col(key).isin(*hot_keys), 4 * _get_shuffle_partitions(skewed_df)
    ).otherwise(1)
    return (
        skewed_df.withColumn(salt_col, spark_partition_id() % num_salts),
        other_df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
    )


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the source tables from plan statistics, without triggering a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
