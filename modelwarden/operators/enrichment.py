"""Enrichment joins for transactions and scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct, width_bucket, zeroifnull

from modelwarden.functions.signals import is_probability, has_valid_label_and_score
from modelwarden.operators.skew import (
    skew_aware_join,
    find_hot_keys,
    is_broadcastable,
    split_duplicate_keys,
    repartition_by_size,
)
from modelwarden.sources.schemas import CANDIDATE_MODELS, IDENTITY_SCHEMA
from modelwarden.sources.workspace import stage

# Maximum number of id ranges scanned in an identity lookup.
NUM_ID_RANGES = 32


def with_identity(transactions: DataFrame, identities: DataFrame) -> DataFrame:
    """Left-join identities, one row per matching pair. Overlapping column names get `_x` and `_y` suffixes."""
    overlapping_columns = set(transactions.columns) & set(identities.columns) - {
        "transaction_id"
    }
    transactions = transactions.withColumnsRenamed(
        {name: f"{name}_x" for name in overlapping_columns}
    )
    identities = identities.withColumnsRenamed(
        {name: f"{name}_y" for name in overlapping_columns}
    )
    if is_broadcastable(identities) or find_hot_keys(transactions, "transaction_id"):
        return skew_aware_join(transactions, identities, "transaction_id", "left")
    return _join_in_two_steps(transactions, identities)


def _join_in_two_steps(transactions: DataFrame, identities: DataFrame) -> DataFrame:
    """Join the few identities with duplicate keys, which fan out rows, then the unique ones, which only add columns.

    Grouping by the join key tells Spark that the second join preserves the row count, so it prunes that join and its
    shuffle from queries that read no identity column. Otherwise it runs as a shuffle hash join with bounded hash
    tables, which avoids sorting the transactions.
    """
    join_key = "transaction_id"
    identity_columns = identities.drop("transaction_id").columns
    unique_df, duplicates_df = split_duplicate_keys(identities, join_key)
    duplicates_df = stage(
        duplicates_df.select(join_key, struct("*").alias("_repeated"))
    )
    agg_exprs = (
        expr(f"first(`{name}`) as `_once_{name}`") for name in identities.columns
    )
    unique_df = (
        repartition_by_size(unique_df, join_key).groupBy(join_key).agg(*agg_exprs)
    )
    joined = skew_aware_join(transactions, duplicates_df, join_key, "left").join(
        unique_df.hint("shuffle_hash"), join_key, "left"
    )
    coalesce_exprs = (
        f"coalesce(`_once_{name}`, _repeated.`{name}`) as `{name}`"
        for name in identity_columns
    )
    return joined.selectExpr("*", *coalesce_exprs).drop(
        "_repeated", *unique_df.columns[1:]
    )


def group_columns_by_table(columns: Sequence[str]) -> list[list[str]]:
    """Split joined columns into one or two groups by table, so non-identity columns can be read without a shuffle."""
    groups = (
        [name for name in columns if (name in IDENTITY_SCHEMA) == is_identity]
        for is_identity in (False, True)
    )
    return list(filter(None, groups)) or [[]]


def lookup_identities(transactions: DataFrame, identities: DataFrame) -> DataFrame:
    """Look up the identities of a small set of staged transactions, without a full scan or shuffle of `identities`.

    Range predicates skip the gaps between ids, so one late-arriving transaction doesn't force a scan of weeks of data.
    """
    id_bounds = F.min("transaction_id"), F.max("transaction_id")
    min_id, max_id = transactions.agg(*map(zeroifnull, id_bounds)).first()
    id_buckets = transactions.groupBy(
        width_bucket("transaction_id", lit(min_id), lit(max_id), NUM_ID_RANGES - 1)
    )
    range_predicates = (
        f"transaction_id between {low}L and {high}L"
        for _, low, high in id_buckets.agg(*id_bounds).collect()
    )
    return identities.filter(" or ".join(range_predicates) or "false").join(
        transactions, "transaction_id", "left_semi"
    )


def with_shadow_scores(served: DataFrame, shadow: DataFrame) -> DataFrame:
    """Join shadow scores to valid served rows, keeping only those scored by every challenger.

    Shadow rows are deduplicated first to avoid join fan-out.
    """
    for name in CANDIDATE_MODELS:
        shadow = shadow.filter(is_probability(name))
    deduplicated = collapse_copies(shadow, CANDIDATE_MODELS).drop("copies")
    return skew_aware_join(
        served.filter(has_valid_label_and_score()), deduplicated, "transaction_id"
    )


def collapse_copies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by `transaction_id`, recording the original row count per id in `copies`."""
    agg_exprs = (expr(f"first(`{name}`) as `{name}`") for name in columns)
    return rows.groupBy("transaction_id").agg(count("*").alias("copies"), *agg_exprs)
