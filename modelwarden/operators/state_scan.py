"""Run a small state machine per group as a parallel prefix scan, so no single task processes a long group.

Each step has a transition table, `moves`, giving the next state for each state 0, 1, ... A block of steps
composes into a table of the same form, so blocks are summarized in parallel, the summaries are scanned
recursively, and each block is then replayed from its initial state.

The last state may be a counter. A step that increments it also increments any higher count;
any other step treats higher counts as the last state.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    element_at,
    expr,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from modelwarden.functions.values import floor_div
from modelwarden.sources.workspace import stage

BLOCK_STEPS = 256


def scan_states(
    steps: DataFrame, keys: Sequence[str], position_col: str, max_steps: int
) -> DataFrame:
    """Replace `moves` with `state_before` and `state_after`. Every group starts in state 0.

    `position_col` holds the zero-based step index within each group, which must be less than `max_steps`.
    """
    steps = steps.withColumns(
        {"moves": col("moves").cast("array<bigint>"), "_span": lit(1).cast("bigint")}
    )
    return _scan_blocks(steps, list(keys), position_col, max_steps).drop(
        "moves", "_span"
    )


def _apply_transition(state: Column, step: Column) -> Column:
    transitions, span = step["moves"], step["_span"]
    last_state = size(transitions) - 1
    increments_counter = (state > last_state) & (
        transitions[last_state] == last_state + span
    )
    return when(increments_counter, state + span).otherwise(
        transitions[least(state, last_state).cast("int")]
    )


def _scan_blocks(
    steps: DataFrame, keys: list[str], position_col: str, max_steps: int
) -> DataFrame:
    step = struct(
        position_col,
        *(name for name in steps.columns if name not in (*keys, position_col)),
    )
    blocks = steps.groupBy(
        *keys, floor_div(position_col, BLOCK_STEPS).alias("_block")
    ).agg(sort_array(collect_list(step)).alias("_steps"))
    if max_steps <= BLOCK_STEPS:
        blocks = blocks.withColumn("_entered", lit(0).cast("bigint"))
    else:
        blocks = stage(blocks)
        states = expr("sequence(0L, size(_steps[0].moves) - 1)")
        summaries = blocks.select(
            *keys,
            col("_block").alias("_position"),
            transform(
                states, lambda state: aggregate("_steps", state, _apply_transition)
            ).alias("moves"),
            expr("aggregate(_steps._span, 0L, (total, span) -> total + span) as _span"),
        )
        initial_states = _scan_blocks(
            summaries, keys, "_position", math.ceil(max_steps / BLOCK_STEPS)
        )
        initial_states = initial_states.selectExpr(
            *keys, "_position as _block", "state_before as _entered"
        )
        blocks = blocks.join(initial_states, [*keys, "_block"])

    state_history = aggregate(
        "_steps",
        array("_entered"),
        lambda acc, step: array_append(
            acc, _apply_transition(element_at(acc, -1), step)
        ),
    )
    replayed = blocks.withColumn("_trail", state_history).select(
        *keys, "_trail", posexplode("_steps").alias("_at", "_step")
    )
    return replayed.selectExpr(
        *keys,
        "_step.*",
        "_trail[_at] as state_before",
        "_trail[_at + 1] as state_after",
    )
