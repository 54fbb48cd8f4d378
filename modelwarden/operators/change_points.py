"""Change-point tests without resets. They use running totals, so even a single large stream runs in parallel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    least,
    lit,
    max_by,
    min_by,
    zeroifnull,
)

from modelwarden.functions.signals import loss_signal
from modelwarden.functions.values import double_sql, name_at
from modelwarden.kernels.detectors import Adwin, PageHinkley
from modelwarden.operators.ordering import (
    with_range_running_totals,
    preceding_ranges_window,
    join_ranges,
    cumulative_range_window,
    split_into_ranges,
)
from modelwarden.operators.quantiles import unpivot_numeric_columns
from modelwarden.sources.schemas import TIME_ORDER
from modelwarden.sources.workspace import stage

_STREAM_KEYS = ["stream_id"]


def scan_adwin_splits(
    valid_df: DataFrame, features: Sequence[str], detector: Adwin
) -> DataFrame:
    """Evaluate the ADWIN bound at every split point of the full series for each stream and feature."""
    ranged = split_into_ranges(
        valid_df.select(*_STREAM_KEYS, *TIME_ORDER, *features), _STREAM_KEYS, TIME_ORDER
    )
    values = unpivot_numeric_columns(
        ranged, features, [*_STREAM_KEYS, "range_no", *TIME_ORDER]
    ).filter("value is not null")
    series_keys = [*_STREAM_KEYS, "feature_no"]
    # Use a null variance for constant series, so rounding errors in their sums aren't detected as change points.
    variances = values.groupBy(*series_keys).agg(
        expr("if(min(value) < max(value), var_pop(value), null) as variance")
    )
    margins = (
        with_range_running_totals(
            values,
            series_keys,
            TIME_ORDER,
            {"count": lit(1), "sum": col("value")},
            variances,
        )
        .selectExpr("*", "count_so_far as early", "count_total - count_so_far as late")
        .filter(least("early", "late") >= detector.min_side)
        .selectExpr(
            "*",
            "abs(sum_so_far / early - (sum_total - sum_so_far) / late) as gap",
            f"(1 / early + 1 / late) * ln(2 * count_total / {double_sql(detector.delta)}) as slack",
        )
        .selectExpr("*", "gap - (sqrt(2 * variance * slack) + 2 * slack / 3) as margin")
    )
    # A small penalty breaks ties in favour of the earlier split when margins differ only by rounding error.
    split_score = "if(margin > 0, margin * (1 - 1e-10 * early / count_total), null)"
    split_summary = margins.groupBy(*series_keys).agg(
        name_at(features, "feature_no").alias("feature"),
        F.max("count_total").alias("value_count"),
        expr("count_if(margin > 0) as cut_count"),
        expr(f"max_by(early, {split_score}) as best_split"),
        expr("max(if(margin > 0, margin, null)) as best_margin"),
    )
    return split_summary.drop("feature_no")


def find_first_loss_alarm(valid_df: DataFrame, detector: PageHinkley) -> DataFrame:
    """Return each stream's first alarm, if any, from the standard one-sided Page-Hinkley test on its log-loss."""
    ranged = split_into_ranges(
        valid_df.select(*_STREAM_KEYS, *TIME_ORDER, loss_signal().alias("loss")),
        _STREAM_KEYS,
        TIME_ORDER,
    )
    totals = with_range_running_totals(
        ranged, _STREAM_KEYS, TIME_ORDER, {"rows": lit(1), "loss": col("loss")}
    )
    excess_loss = expr(
        f"loss - loss_so_far / rows_so_far - {double_sql(detector.delta)}"
    )

    # `level` is the cumulative excess loss. It starts at 0 in each range; the range's offset (`lift`) is added later.
    cumulative_window = cumulative_range_window(_STREAM_KEYS, ["rows_so_far"])
    preceding_window = preceding_ranges_window(_STREAM_KEYS)
    levels = totals.withColumn(
        "level", F.sum(excess_loss).over(cumulative_window)
    ).withColumn("lowest", F.min("level").over(cumulative_window))
    levels = stage(
        levels.select(
            *_STREAM_KEYS,
            "range_no",
            "transaction_id",
            "rows_so_far",
            "level",
            "lowest",
        )
    )
    range_offsets = (
        levels.groupBy(*_STREAM_KEYS, "range_no")
        .agg(
            max_by("level", "rows_so_far").alias("last"), F.min("level").alias("bottom")
        )
        .withColumn("lift", zeroifnull(F.sum("last").over(preceding_window)))
        .select(
            *_STREAM_KEYS,
            "range_no",
            "lift",
            F.min(col("lift") + col("bottom"))
            .over(preceding_window)
            .alias("earlier_low"),
        )
    )
    alarm_condition = f"rows_so_far >= {detector.min_values} and rise > {double_sql(detector.threshold)}"
    return (
        join_ranges(levels, range_offsets, _STREAM_KEYS)
        .selectExpr("*", "lift + level - least(lift + lowest, earlier_low) as rise")
        .selectExpr("*", f"if({alarm_condition}, rows_so_far - 1, null) as alarm")
        .groupBy(*_STREAM_KEYS)
        .agg(
            count("*").alias("row_count"),
            F.min("alarm").alias("alarm_row_no"),
            min_by("transaction_id", "alarm").alias("alarm_transaction_id"),
            min_by("rise", "alarm").alias("test_value"),
        )
    )
