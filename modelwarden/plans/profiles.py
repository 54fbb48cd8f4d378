"""Profile the raw data before modelling, using exact aggregates or approximate sketches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    stddev_samp,
    when,
    xxhash64,
)

from modelwarden.functions.signals import has_valid_label
from modelwarden.functions.values import (
    SECONDS_PER_DAY,
    SECONDS_PER_WEEK,
    fill_null_category,
    floor_div,
    to_numeric,
    number_sql,
    text_sql,
)
from modelwarden.operators.preparation import category_features, numeric_features
from modelwarden.operators.quantiles import (
    column_medians,
    exact_quantiles,
    value_counts,
)
from modelwarden.plans.inputs import (
    read_enriched_transactions,
    read_labelled_transactions,
)
from modelwarden.settings import DEFAULTS, Settings
from modelwarden.sources.tables import Inputs, read_table, require_columns
from modelwarden.sources.workspace import create_small_df

AMOUNT_QUARTILES = {"amount_q25": 0.25, "amount_median": 0.5, "amount_q75": 0.75}
# The relative rank error of an approximate quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 400
# KLL sketches of this size have a standard error of about 0.01% in rank.
MEDIAN_SKETCH_SIZE = 12_000
SKETCH_MERGE_BUCKETS = 256
# HyperLogLog sketches use 2**15 registers, for a standard error of 0.6%.
REGISTER_BITS = 15


def _collect_sorted_present_counts(rows: DataFrame) -> Column:
    """Build an aggregate listing each `column_name` with its non-missing count (`present`), sorted by ascending count."""
    struct_exprs = []
    for name, dtype in rows.dtypes:
        value_expr = number_sql(name) if dtype in ("float", "double") else f"`{name}`"
        struct_exprs.append(
            f"struct(count({value_expr}) as present, {text_sql(name)} as column_name)"
        )
    return F.expr(f"sort_array(array({', '.join(struct_exprs)}))")


def dataset_overview_job(spark: SparkSession, data: Inputs) -> DataFrame:
    """Summarise the joined data in one row: size, fraud rate, categorical and sparsest columns, amounts and time range."""
    enriched_df = read_enriched_transactions(spark, data)
    require_columns(enriched_df.columns, ["transaction_amt"], "card_transactions")
    quartiles = exact_quantiles(
        value_counts(enriched_df, ["transaction_amt"]), ["feature_no"], AMOUNT_QUARTILES
    ).first()
    amount = to_numeric("transaction_amt")
    return enriched_df.agg(
        F.count("*").alias("row_count"),
        lit(len(enriched_df.columns)).cast("bigint").alias("column_count"),
        avg(when(has_valid_label(), col("is_fraud"))).alias("fraud_rate"),
        lit(", ".join(category_features(enriched_df))).alias("categorical_columns"),
        array_join(
            F.slice(_collect_sorted_present_counts(enriched_df)["column_name"], 1, 10),
            ", ",
        ).alias("top_missing"),
        F.count(amount).alias("amount_count"),
        avg(amount).alias("amount_mean"),
        stddev_samp(amount).alias("amount_std"),
        F.min(amount).alias("amount_min"),
        *(
            lit(quartiles and quartiles[name]).cast("double").alias(name)
            for name in AMOUNT_QUARTILES
        ),
        F.max(amount).alias("amount_max"),
        F.min("transaction_dt").alias("min_dt"),
        F.max("transaction_dt").alias("max_dt"),
    )


def missing_profile(
    spark: SparkSession, data: Inputs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the modelling table's columns by missing value count and flag those too sparse to keep."""
    labelled_df = read_labelled_transactions(spark, data)
    counts_df = labelled_df.agg(
        F.count("*").alias("rows"),
        _collect_sorted_present_counts(labelled_df).alias("columns"),
    ).filter("rows > 0")
    missing_count = col("rows") - col("col.present")
    return counts_df.select("rows", posexplode("columns")).select(
        "col.column_name",
        missing_count.alias("missing_count"),
        (missing_count / col("rows")).alias("missing_fraction"),
        (missing_count / col("rows") > settings.max_missing).alias("dropped"),
        (col("pos") + 1).alias("missing_rank"),
    )


def numeric_medians(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute each numeric feature's exact median, which is used to impute its missing values."""
    labelled_df = read_labelled_transactions(spark, data)
    return column_medians(labelled_df, numeric_features(labelled_df))


def approx_numeric_medians(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate every numeric feature's median to within 0.1% in rank, shuffling only sketches."""
    labelled_df = read_labelled_transactions(spark, data)
    features = numeric_features(labelled_df)
    sketches = (
        kll_sketch_agg_double(to_numeric(name), MEDIAN_SKETCH_SIZE).alias(name)
        for name in features
    )
    # Merge sketches per bucket first, so no single task has to merge the sketches of every input partition.
    bucket_sketches_df = labelled_df.groupBy(
        (spark_partition_id() % SKETCH_MERGE_BUCKETS).alias("lane")
    ).agg(*sketches)
    merged_df = (
        bucket_sketches_df.unpivot("lane", features, "feature", "sketch")
        .unionByName(
            create_small_df(
                spark, [{"feature": name} for name in features], "feature string"
            ),
            True,
        )
        .groupBy("feature")
        .agg(kll_merge_agg_double("sketch", MEDIAN_SKETCH_SIZE).alias("sketch"))
    )
    count = kll_sketch_get_n_double("sketch")
    median = when(count > 0, kll_sketch_get_quantile_double("sketch", lit(0.5)))
    return merged_df.select(
        "feature", count.alias("present_count"), median.alias("median_value")
    )


def daily_fraud_and_amount(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute daily label counts, fraud rate, and the mean, exact quartiles and maximum of the amounts."""
    counts_df = (
        read_table(spark, data, "card_transactions")
        .groupBy(
            floor_div("transaction_dt", SECONDS_PER_DAY).alias("day_no"),
            F.expr(number_sql("transaction_amt")).alias("value"),
        )
        .agg(
            F.count("*").alias("rows"),
            count_if(has_valid_label()).alias("labelled"),
            count_if(col("is_fraud") == 1).alias("frauds"),
        )
    )
    metric_exprs = {
        "row_count": "sum(rows)",
        "labelled_count": "sum(labelled)",
        "fraud_count": "sum(frauds)",
        "fraud_rate": "try_divide(sum(frauds), sum(labelled))",
        "amount_mean": "try_divide(sum(value * rows), sum(if(value is null, 0, rows)))",
    }
    aggregates = [F.expr(f"{expr} as {name}") for name, expr in metric_exprs.items()]
    daily_df = exact_quantiles(
        counts_df,
        ["day_no"],
        AMOUNT_QUARTILES,
        *aggregates,
        F.max("value").alias("amount_max"),
    )
    return daily_df.select("day_no", *metric_exprs, *AMOUNT_QUARTILES, "amount_max")


def approx_amount_quantiles(spark: SparkSession, data: Inputs) -> DataFrame:
    """Compute the count, range and approximate quartiles (within 1% in rank) of the amounts per stream and week."""
    amounts_df = read_table(spark, data, "card_transactions").select(
        "stream_id",
        floor_div("transaction_dt", SECONDS_PER_WEEK).alias("week_no"),
        to_numeric("transaction_amt").alias("amount"),
    )
    weekly_df = (
        amounts_df.filter("amount is not null")
        .groupBy("stream_id", "week_no")
        .agg(
            F.count("*").alias("amount_count"),
            F.min("amount").alias("amount_min"),
            percentile_approx(
                "amount", list(AMOUNT_QUARTILES.values()), QUARTILE_ACCURACY
            ).alias("quartiles"),
            F.max("amount").alias("amount_max"),
        )
    )
    quartiles = (
        col("quartiles")[index].alias(name)
        for index, name in enumerate(AMOUNT_QUARTILES)
    )
    return weekly_df.select(
        "stream_id", "week_no", "amount_count", "amount_min", *quartiles, "amount_max"
    )


def approx_category_cardinality(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate each string column's weekly and cumulative cardinality, to size its encoding dictionary."""
    enriched_df = read_enriched_transactions(spark, data)
    columns = category_features(enriched_df)
    # Hash the values first, because HLL sketches ignore empty strings.
    sketches = (
        hll_sketch_agg(xxhash64(fill_null_category(name)), REGISTER_BITS).alias(name)
        for name in columns
    )
    weekly_df = enriched_df.groupBy(
        floor_div("transaction_dt", SECONDS_PER_WEEK).alias("week_no")
    ).agg(F.count("*").alias("row_count"), *sketches)
    cumulative_window = Window.partitionBy("column_name").orderBy("week_no")
    return weekly_df.unpivot(
        ["week_no", "row_count"], columns, "column_name", "sketch"
    ).select(
        "column_name",
        "week_no",
        "row_count",
        hll_sketch_estimate("sketch").alias("distinct_in_week"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_so_far"
        ),
    )
