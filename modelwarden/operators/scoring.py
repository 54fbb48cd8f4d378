"""Apply saved models to prepared rows, and rank their features."""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    exp,
    explode,
    expr,
    lit,
    row_number,
    try_divide,
    zeroifnull,
)

from modelwarden.functions.values import double_sql, to_numeric_array
from modelwarden.kernels.models import IMPORTANCE_DECIMALS, Model, Trees, as_matrix
from modelwarden.operators.preparation import Preparation
from modelwarden.operators.versions import load_preprocessor
from modelwarden.sources.model_store import ModelStore
from modelwarden.sources.schemas import EVENT_TIME_COLUMN
from modelwarden.sources.workspace import stage


def predict_probability(model: Model) -> Column:
    """The probability of fraud. Linear terms stay in generated code; only trees go through Arrow."""
    return _build_score_column(
        model,
        {name: f"`{name}`" for name in model.features},
        to_numeric_array(model.features),
    )


def predict_probability_from_array(model: Model, names: Sequence[str]) -> Column:
    """`score_of` for rows that hold the named values in the array `features`."""
    return _build_score_column(
        model,
        {name: f"features[{at}]" for at, name in enumerate(names)},
        col("features"),
    )


def _build_score_column(
    model: Model, inputs: Mapping[str, str], all_inputs: Column
) -> Column:
    terms = (
        f"{double_sql(weight)} * ({inputs[feature]} - {double_sql(center)}) / {double_sql(spread)}"
        for feature, center, spread, weight in (
            term.values() for term in model.terms.to_pylist()
        )
    )
    margin = expr(f"{double_sql(model.intercept)} + ({' + '.join(terms) or 0})")
    if len(model.nodes):
        groups = [Trees(nodes, list(inputs)) for nodes in model.tree_groups()]
        leaves = sum(
            _sum_leaf_values(trees, all_inputs, len(inputs)) for trees in groups
        )
        if model.is_forest:
            return leaves / sum(len(trees.roots) for trees in groups)
        margin += leaves
    return 1 / (1 + exp(-margin))


def _sum_leaf_values(trees: Trees, all_inputs: Column, width: int) -> Column:
    @arrow_udf("double")
    def leaf_sum(inputs: pa.Array) -> pa.Array:
        return pa.array(trees.leaf_sums(as_matrix(inputs, width)))

    return leaf_sum(all_inputs)


def with_score(rows: DataFrame, model: Model, preparation: Preparation) -> DataFrame:
    """Prepare the model's inputs in raw rows and add its `score`."""
    return preparation.apply(rows, model.features).withColumn(
        "score", predict_probability(model)
    )


def score_with_models(
    rows: DataFrame,
    store: ModelStore,
    history: DataFrame,
    chosen: Column | str = "true",
) -> DataFrame:
    """One row per raw row and chosen model: `transaction_id`, `is_fraud`, `model_version` and `score`.

    The models are loaded and applied in turns of bounded size, so the store may hold any number of versions.
    """
    turns = (
        stage(_score_model_batch(rows, models, store, history))
        for models in store.load_in_turns(chosen)
    )
    return reduce(DataFrame.union, turns, _score_model_batch(rows, [], store, history))


def _score_model_batch(
    rows: DataFrame, models: Sequence[Model], store: ModelStore, history: DataFrame
) -> DataFrame:
    """The models without a saved preparation share one that is learned from `history`, and one pass over the rows."""
    saved = {model.version: load_preprocessor(store, model.version) for model in models}
    passes = [
        (saved[model.version], [model]) for model in models if saved[model.version]
    ]
    if others := [model for model in models if not saved[model.version]]:
        passes.append((Preparation.learn(history, get_input_features(others)), others))

    kept = ["transaction_id", "is_fraud"]
    scored = rows.selectExpr(*kept, "0L as model_version", "0D as score").limit(0)
    for preparation, group in passes:
        scores = create_map(
            *(
                part
                for model in group
                for part in (lit(model.version), predict_probability(model))
            )
        )
        scored = scored.union(
            preparation.apply(rows, get_input_features(group)).select(
                *kept, explode(scores)
            )
        )
    return scored


def get_input_features(models: Sequence[Model]) -> list[str]:
    return sorted({feature for model in models for feature in model.features})


def rank_features(models: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """The most important features of each model in a table, other than the clock.

    Importance is a term's absolute weight, or a feature's share of the gain of all splits.
    """
    shares = """inline(concat(
        transform(terms, term -> struct(term.feature as feature, abs(term.weight) as weight, 0D as gain)),
        transform(nodes, node -> struct(node.feature as feature, 0D as weight, node.gain as gain))))"""
    totals = (
        models.selectExpr(*keys, shares)
        .filter("feature is not null")
        .groupBy(*keys, "feature")
        .agg(F.sum("weight").alias("weight"), F.sum("gain").alias("gain"))
    )
    model = Window.partitionBy(*keys)
    importance = col("weight") + zeroifnull(
        try_divide("gain", F.sum("gain").over(model))
    )
    rank = row_number().over(
        model.orderBy(F.round("importance", IMPORTANCE_DECIMALS).desc(), "feature")
    )
    return (
        totals.withColumn("importance", importance)
        .filter(col("feature") != EVENT_TIME_COLUMN)
        .select(*keys, rank.alias("importance_rank"), "feature", "importance")
        .filter(col("importance_rank") <= count)
    )
