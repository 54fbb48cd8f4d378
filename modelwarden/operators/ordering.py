"""Row numbers and running totals within groups of any size.

A window over a whole stream sorts that stream in a single task. Here, large groups are range-partitioned
by their sort keys, so each spans as many tasks as it needs and only subtotals cross range boundaries.
The boundaries come from a sample, so the partitioned rows are staged once to give every later step the
same ranges. Group keys must not be null.
"""

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from modelwarden.operators.skew import (
    is_small,
    get_largest_group_sizes,
    choose_partition_count,
)
from modelwarden.sources.workspace import create_small_df, stage

# Rows per range for running totals of large groups. This yields enough ranges to hash-partition evenly.
RANGE_ROWS = 16_384
# Inline up to this many ranges or large groups as literals. Beyond that, broadcast them (at most four per partition).
MAX_LITERALS = 256
# `monotonically_increasing_id` stores the position within a partition in this many low bits.
_POSITION_BITS = 33


@dataclass(frozen=True)
class SortedTable:
    """A staged, globally sorted table. `starts` holds each range's first row number, then the total row count."""

    placed: DataFrame
    starts: Sequence[int]

    @property
    def total(self) -> int:
        return self.starts[-1]

    @property
    def rows(self) -> DataFrame:
        return self.between(0, self.total)

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the rows in [`start`, `stop`), with `row_no` relative to `start`. Other rows are not read."""
        range_no = f"int(shiftright(_place, {_POSITION_BITS}))"
        position = f"(_place & {2**_POSITION_BITS - 1})"
        slice_df = self.placed.filter(
            f"_place >= {self._place(start)} and _place < {self._place(stop)}"
        )
        if len(self.starts) <= MAX_LITERALS:
            range_start = f"array({', '.join(f'{offset - start}L' for offset in self.starts)})[{range_no}]"
        else:
            offsets = [
                {"_range": i, "_start": offset - start}
                for i, offset in enumerate(self.starts)
            ]
            offsets = broadcast(
                create_small_df(
                    slice_df.sparkSession, offsets, "_range int, _start bigint"
                )
            )
            slice_df = slice_df.join(offsets, expr(f"_range = {range_no}"))
            range_start = "_start"
        return slice_df.selectExpr("*", f"{range_start} + {position} as row_no").drop(
            "_place", "_range", "_start"
        )

    def _place(self, row_no: int) -> int:
        range_no = bisect_right(self.starts, row_no) - 1
        return (range_no << _POSITION_BITS) + row_no - self.starts[range_no]


@dataclass(frozen=True)
class Numbered:
    """Rows with `row_no`, a zero-based index within their group, and `group_rows`, the group's size."""

    rows: DataFrame
    longest: int

    def staged(self) -> "Numbered":
        """Materialize the rows so that multiple consumers do not each repeat the scan, shuffle and numbering."""
        return Numbered(stage(self.rows), self.longest)


def _stage_sorted_rows(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort and stage the rows, adding `_place`, which encodes the partition ID and the position within it."""
    # Use the input partition ID as the last range key, so that heavily duplicated keys can span ranges too.
    tagged_df = rows.withColumn("_origin", spark_partition_id())
    ranged_df = tagged_df.repartitionByRange(
        choose_partition_count(rows), *order, "_origin"
    ).drop("_origin")
    return stage(
        ranged_df.sortWithinPartitions(*order).withColumn(
            "_place", monotonically_increasing_id()
        )
    )


def sort_rows(rows: DataFrame, order: Sequence[str]) -> SortedTable:
    """Sort all rows globally. Tied rows get consecutive row numbers."""
    sorted_df = _stage_sorted_rows(rows, order)
    sizes = dict(
        sorted_df.groupBy(shiftright("_place", _POSITION_BITS)).count().collect()
    )
    return SortedTable(
        sorted_df,
        [
            0,
            *accumulate(
                sizes.get(range_no, 0) for range_no in range(max(sizes, default=0) + 1)
            ),
        ],
    )


def number_rows_by_key(rows: DataFrame, key: str, order: Sequence[str]) -> Numbered:
    """Number rows by `order` within each value of `key`, shuffling every row once.

    Hot keys are sorted across multiple tasks; all other keys use a regular window.
    """
    top_sizes = get_largest_group_sizes(rows, key)
    hot_sizes = {
        value: size for value, size in sorted(top_sizes.items()) if not is_small(size)
    }
    max_group_size = max(top_sizes.values(), default=0)

    window = Window.partitionBy(key).orderBy(*order)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "row_no": row_number().over(window).cast("bigint") - 1,
        "group_rows": count("*").over(group_window),
    }
    if not hot_sizes:
        return Numbered(rows.withColumns(window_cols), max_group_size)

    starts = accumulate(hot_sizes.values(), initial=0)
    offsets = [
        {key: value, "_first": start, "group_rows": hot_sizes[value]}
        for value, start in zip(hot_sizes, starts)
    ]
    offsets = create_small_df(
        rows.sparkSession,
        offsets,
        f"{key} {dict(rows.dtypes)[key]}, _first bigint, group_rows bigint",
    )
    if len(hot_sizes) <= MAX_LITERALS:
        hot_df = rows.filter(col(key).isin(*hot_sizes))
        regular_df = rows.filter(~col(key).isin(*hot_sizes))
    else:
        hot_df, regular_df = (
            rows.join(broadcast(offsets), key, how).select(*rows.columns)
            for how in ("semi", "anti")
        )
    numbered_hot_df = sort_rows(hot_df, [key, *order]).rows.join(
        broadcast(offsets), key
    )
    numbered_hot_df = numbered_hot_df.withColumn(
        "row_no", col("row_no") - col("_first")
    ).drop("_first")
    return Numbered(
        regular_df.withColumns(window_cols).unionByName(numbered_hot_df), max_group_size
    )


def rank_small_table(
    rows: DataFrame, order: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a one-based rank to a table small enough to sort in a single array, such as a list of columns."""
    entry = struct(*order, struct(*rows.columns).alias("row"))
    ranked_df = rows.agg(sort_array(collect_list(entry)).alias("entries")).select(
        posexplode("entries.row")
    )
    return ranked_df.selectExpr("col.*", f"pos + 1 as {rank_col}")


def preceding_ranges_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over the group's preceding ranges, for a table with one row per group and range."""
    return (
        Window.partitionBy(*keys)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def cumulative_range_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over the same group and range, up to and including the current row."""
    window = Window.partitionBy(*keys, "range_no").orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def split_into_ranges(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `range_no`, which splits each group, sorted by `order`, into contiguous ranges of bounded size."""
    return _with_range_no(_stage_sorted_rows(rows, [*keys, *order]))


def _with_range_no(sorted_df: DataFrame) -> DataFrame:
    return sorted_df.selectExpr("*", f"_place div {RANGE_ROWS} as range_no").drop(
        "_place"
    )


def with_range_running_totals(
    ranged_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
    per_group_df: DataFrame | None = None,
) -> DataFrame:
    """Add `<name>_so_far` (including the current row) and `<name>_total` per measure to rows with a `range_no`.

    The columns of `per_group_df`, which has one row per key, are joined through the range subtotals
    to avoid a skewed join on a hot key.
    """
    preceding_window = preceding_ranges_window(keys)
    group_window = Window.partitionBy(*keys)
    running_window = cumulative_range_window(keys, order)
    subtotals_df = ranged_df.groupBy(*keys, "range_no").agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    offsets_df = subtotals_df.select(
        *keys,
        "range_no",
        *(
            F.sum(name).over(preceding_window).alias(f"{name}_before")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    if per_group_df is not None:
        offsets_df = offsets_df.join(per_group_df, list(keys))
    running_totals = {
        f"{name}_so_far": zeroifnull(f"{name}_before")
        + zeroifnull(F.sum(value).over(running_window))
        for name, value in measures.items()
    }
    return (
        join_ranges(ranged_df, offsets_df, keys)
        .withColumns(running_totals)
        .drop(*(f"{name}_before" for name in measures))
    )


def join_ranges(
    ranged_df: DataFrame, per_range_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join per-range values to the rows using a shuffle hash join.

    Without the hint, Spark may broadcast the rows instead, which puts a whole group in a single task.
    """
    return ranged_df.join(per_range_df.hint("shuffle_hash"), [*keys, "range_no"])


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
    longest: int | None = None,
) -> DataFrame:
    """Add the same totals as `with_range_running_totals` to rows that have no `range_no` yet.

    `longest` is a known upper bound on group size.
    """
    if longest is None or not is_small(longest):
        sorted_df = _stage_sorted_rows(rows, [*keys, *order])
        if longest or not is_small(sorted_df.count()):
            return with_range_running_totals(
                _with_range_no(sorted_df), keys, order, measures
            ).drop("range_no")
        rows = sorted_df.drop("_place")
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.select(
        "*",
        *(
            F.sum(value).over(group_window).alias(f"{name}_total")
            for name, value in measures.items()
        ),
        *(
            zeroifnull(F.sum(value).over(running_window)).alias(f"{name}_so_far")
            for name, value in measures.items()
        ),
    )
