"""Preprocess raw features: drop sparse ones, encode categories and impute missing numbers with the median."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    count,
    expr,
    lit,
    posexplode,
    when,
)

from modelwarden.functions.values import (
    fill_null_category,
    double_sql,
    name_at,
    number_sql,
)
from modelwarden.operators.ordering import sort_rows
from modelwarden.operators.quantiles import column_medians, unpivot_by_table
from modelwarden.session import run_concurrently
from modelwarden.sources import files
from modelwarden.sources.schemas import EVENT_TIME_COLUMN, NON_FEATURE_COLUMNS
from modelwarden.sources.tables import require_columns
from modelwarden.sources.workspace import create_small_df, write_tables

# Code assigned to categories that were not seen during fitting.
UNSEEN_CATEGORY_CODE = -1
# Depending on its size, a column's dictionary is inlined as literals, broadcast, or shuffle-joined.
MAX_INLINE_BYTES = 2 * 2**10
MAX_BROADCAST_BYTES = 16 * 2**20
# For larger dictionaries, broadcast only the categories that cover at least one in this many rows.
NUM_TOP_CATEGORIES = 1_000

_COLUMN_STATS_SCHEMA = (
    "feature string, is_category boolean, row_count bigint, missing_count bigint, "
    "median_value double, dictionary_bytes bigint, dropped boolean"
)
_DICTIONARY_SCHEMA = (
    "column_name string, category string, code bigint, row_count bigint"
)


class ColumnStats(NamedTuple):
    feature: str
    is_category: bool
    row_count: int = 0
    missing_count: int = 0
    median_value: float | None = None
    dictionary_bytes: int = 0
    dropped: bool = False

    @property
    def missing_share(self) -> float:
        return self.missing_count / self.row_count if self.row_count else 1.0


def feature_columns(rows: DataFrame) -> list[str]:
    return sorted(
        name for name in rows.columns if name not in (*NON_FEATURE_COLUMNS, "row_no")
    )


def category_features(rows: DataFrame) -> list[str]:
    dtypes = dict(rows.dtypes)
    return [name for name in feature_columns(rows) if dtypes[name] == "string"]


def numeric_features(rows: DataFrame) -> list[str]:
    return sorted(set(feature_columns(rows)) - set(category_features(rows)))


@dataclass(frozen=True)
class Preparation:
    """A fitted preprocessor: per-feature statistics and the lookup table of category codes."""

    columns: Mapping[str, ColumnStats]
    dictionary: DataFrame

    @classmethod
    def learn(
        cls, rows: DataFrame, features: Sequence[str], max_missing_ratio: float = 1.0
    ) -> "Preparation":
        """Fit on all `rows`, with one scan for numeric features and one for categorical features.

        The event time column is never null, so it needs no statistics.
        """
        require_columns(rows.columns, features, "the joined table")
        categorical_cols = sorted(set(features) & set(category_features(rows)))
        numeric_stats, (categorical_stats, dictionary_df) = run_concurrently(
            rows.sparkSession,
            lambda: _fit_medians(
                rows, sorted(set(features) - {*categorical_cols, EVENT_TIME_COLUMN})
            ),
            lambda: _fit_category_codes(rows, categorical_cols),
        )
        fitted_stats = {
            stats.feature: stats for stats in numeric_stats + categorical_stats
        }
        columns = {
            name: fitted_stats.get(name, ColumnStats(name, name in categorical_cols))
            for name in sorted(features)
        }
        for name in set(columns) - {EVENT_TIME_COLUMN}:
            columns[name] = columns[name]._replace(
                dropped=columns[name].missing_share > max_missing_ratio
            )
        retained_cols = [name for name in categorical_cols if not columns[name].dropped]
        return cls(
            columns, dictionary_df.filter(col("column_name").isin(retained_cols))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Preparation":
        stats = sorted(
            ColumnStats(*row)
            for row in spark.read.schema(_COLUMN_STATS_SCHEMA)
            .parquet(f"{folder}/columns")
            .collect()
        )
        dictionary_df = spark.read.schema(_DICTIONARY_SCHEMA).parquet(
            f"{folder}/dictionary"
        )
        return cls({column.feature: column for column in stats}, dictionary_df)

    def save(self, folder: str) -> None:
        """Write the `columns` table (including medians and dropped features) and the `dictionary` table."""
        spark = self.dictionary.sparkSession
        stats_df = create_small_df(
            spark,
            [stats._asdict() for stats in self.columns.values()],
            _COLUMN_STATS_SCHEMA,
        )
        write_tables(spark, folder, columns=stats_df, dictionary=self.dictionary)
        files.mark_complete(spark, folder)

    @property
    def features(self) -> list[str]:
        """The retained features, sorted by name."""
        return [name for name, stats in self.columns.items() if not stats.dropped]

    def features_with(self, required: Sequence[str]) -> list[str]:
        """Return the retained features plus those a model requires, even if they were dropped as sparse."""
        return sorted({*self.features, *required})

    @property
    def dropped(self) -> list[str]:
        return [name for name, stats in self.columns.items() if stats.dropped]

    def apply(
        self, rows: DataFrame, features: Sequence[str] | None = None
    ) -> DataFrame:
        """Encode and impute `features` (by default, the retained features). Other columns are unchanged."""
        feature_exprs = {}
        for name in self.features if features is None else features:
            stats = self.columns[name]
            if name in self._short_dictionaries:
                position = array_position(
                    lit(self._short_dictionaries[name]), fill_null_category(name)
                )
                feature_exprs[name] = when(position > 0, position - 1.0).otherwise(
                    UNSEEN_CATEGORY_CODE
                )
            elif stats.is_category:
                rows = self._encode(rows, stats)
            elif name != EVENT_TIME_COLUMN:
                feature_exprs[name] = expr(
                    f"coalesce({number_sql(name)}, {double_sql(stats.median_value or 0)})"
                )
        return rows.withColumns(feature_exprs)

    @cached_property
    def _short_dictionaries(self) -> dict[str, list[str]]:
        """The categories, ordered by code, of each column whose dictionary is small enough to inline."""
        inline_cols = [
            name
            for name, stats in self.columns.items()
            if 0 < stats.dictionary_bytes <= MAX_INLINE_BYTES
        ]
        entries = (
            self.dictionary.filter(col("column_name").isin(inline_cols)).collect()
            if inline_cols
            else []
        )
        categories = {}
        for entry in sorted(entries, key=lambda entry: entry["code"]):
            categories.setdefault(entry["column_name"], []).append(entry["category"])
        return categories

    def _encode(self, rows: DataFrame, stats: ColumnStats) -> DataFrame:
        category = fill_null_category(stats.feature)
        lookup_df = self.dictionary.filter(col("column_name") == stats.feature)
        can_broadcast = stats.dictionary_bytes <= MAX_BROADCAST_BYTES
        broadcast_df = (
            lookup_df
            if can_broadcast
            else lookup_df.filter(
                col("row_count") * NUM_TOP_CATEGORIES >= stats.row_count
            )
        )
        broadcast_df = broadcast(
            broadcast_df.selectExpr("category as _shared", "code as _shared_code")
        )
        encoded_df = rows.join(broadcast_df, category == col("_shared"), "left")
        code_cols = "_shared_code"
        if not can_broadcast:
            # Frequent categories are already encoded, so key those rows by transaction ID to avoid skew.
            join_key = when(col("_shared_code").isNull(), category).otherwise(
                col("transaction_id").cast("string")
            )
            rare_df = lookup_df.selectExpr(
                "category as _rare", "code as _rare_code"
            ).hint("merge")
            encoded_df = encoded_df.join(rare_df, join_key == col("_rare"), "left")
            code_cols = "_shared_code, _rare_code"
        code_sql = f"double(coalesce({code_cols}, {UNSEEN_CATEGORY_CODE})) as `{stats.feature}`"
        return encoded_df.selectExpr(
            *(
                code_sql if name == stats.feature else f"`{name}`"
                for name in rows.columns
            )
        )


def _fit_medians(rows: DataFrame, features: Sequence[str]) -> list[ColumnStats]:
    medians = column_medians(rows, features).collect() if features else []
    return [
        ColumnStats(name, False, present + missing, missing, median)
        for name, present, missing, median in medians
    ]


def _fit_category_codes(
    rows: DataFrame, features: Sequence[str]
) -> tuple[list[ColumnStats], DataFrame]:
    """Assign ordinal codes for all columns in a single sort. A code is the offset from its column's first entry."""
    if not features:
        return [], create_small_df(rows.sparkSession, [], _DICTIONARY_SCHEMA)
    counts_df = (
        unpivot_by_table(
            features,
            lambda table_cols: rows.select(
                posexplode(array(*table_cols)).alias("feature_no", "value")
            ),
        )
        .groupBy(
            col("feature_no").alias("column_no"),
            fill_null_category("value").alias("category"),
        )
        .agg(
            count("*").alias("row_count"),
            expr("count_if(value is null) as missing_count"),
        )
    )
    sorted_df = sort_rows(counts_df, ["column_no", "category"]).rows
    agg_exprs = [
        "min(row_no)",
        "sum(row_count)",
        "sum(missing_count)",
        "sum(octet_length(category) + 32)",
    ]
    stats, offsets = [], [0] * len(features)
    for column_no, offset, row_count, missing, size in (
        sorted_df.groupBy("column_no").agg(*map(expr, agg_exprs)).collect()
    ):
        stats.append(
            ColumnStats(
                features[column_no], True, row_count, missing, dictionary_bytes=size
            )
        )
        offsets[column_no] = offset
    code = expr(f"row_no - array({', '.join(map(str, offsets))})[column_no] as code")
    return stats, sorted_df.select(
        name_at(features, "column_no").alias("column_name"),
        "category",
        code,
        "row_count",
    )
