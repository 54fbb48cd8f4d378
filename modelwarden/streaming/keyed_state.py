"""Stateful per-stream processing of scores in arrival order.

Input tasks pack rows into binary blocks by stream, so the stateful task for a high-volume stream receives
a few blocks instead of having to sort and convert individual rows. The source's trigger limit bounds their
size. Between micro-batches, a stream's state holds its buffered rows and a few hundred values per detector.
A job may split a stream into lanes (subgroups, such as one per signal), each with its own columns, state and task.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from modelwarden.functions.signals import has_valid_label_and_score
from modelwarden.sources.schemas import ARRIVAL_ORDER

# Numeric state that a job carries between batches, such as detector states. Initially empty.
CarryoverState = list[list[float]]

_NUMPY_TYPES = {"bigint": "i8", "int": "i4", "double": "f8"}


class GroupInput(NamedTuple):
    """The new rows for one stream and lane, plus the stream's lookup values in `facts`."""

    lane: int
    rows: np.ndarray
    facts: Mapping


def pack_and_group_scores(
    scores_df: DataFrame,
    lanes: Sequence[Mapping[str, Column]],
    lookup_df: DataFrame | None = None,
) -> tuple[GroupedData, Callable[[int, Iterable[pd.DataFrame]], GroupInput]]:
    """Return the valid rows packed and grouped by `stream_id` and `lane`, and a function that unpacks a group.

    Unpacked rows are a record array of `logged_at`, `transaction_id` and the lane's numeric values, in arrival order.
    `lookup_df` must have at most one row per stream. It is joined after packing, when even large streams have few rows.
    """
    exprs = {
        f"{lane}_{name}": expr
        for lane, lane_cols in enumerate(lanes)
        for name, expr in lane_cols.items()
    }
    valid_df = scores_df.where(has_valid_label_and_score()).withColumns(
        exprs | {"logged_at": unix_micros("logged_at")}
    )
    valid_df = valid_df.select("stream_id", *ARRIVAL_ORDER, *exprs)
    columns = [
        [*ARRIVAL_ORDER, *(f"{lane}_{name}" for name in lane_cols)]
        for lane, lane_cols in enumerate(lanes)
    ]
    dtypes = {name: _NUMPY_TYPES[data_type] for name, data_type in valid_df.dtypes}
    row_types = [
        np.dtype([*zip([*ARRIVAL_ORDER, *lane_cols], map(dtypes.get, names))])
        for lane_cols, names in zip(lanes, columns)
    ]

    def pack(pdfs: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            indices_by_stream = pdf.groupby("stream_id").indices
            for lane, row_type in enumerate(row_types):
                rows = np.asarray(
                    np.rec.fromarrays([pdf[name] for name in columns[lane]], row_type)
                )
                blocks = [
                    rows[indices].tobytes() for indices in indices_by_stream.values()
                ]
                yield pd.DataFrame(
                    {
                        "stream_id": list(indices_by_stream),
                        "lane": lane,
                        "block": blocks,
                    }
                )

    def unpack(lane: int, pdfs: Iterable[pd.DataFrame]) -> GroupInput:
        pdfs = list(pdfs)
        rows = np.frombuffer(
            b"".join(block for pdf in pdfs for block in pdf["block"]), row_types[lane]
        )
        lookup_values = {name: pdfs[0][name].iat[0] for name in lookup_cols}
        return GroupInput(
            lane,
            rows[np.lexsort((rows["transaction_id"], rows["logged_at"]))],
            lookup_values,
        )

    packed_df, lookup_cols = (
        valid_df.mapInPandas(pack, "stream_id bigint, lane int, block binary"),
        [],
    )
    if lookup_df is not None:
        packed_df, lookup_cols = (
            packed_df.join(lookup_df, "stream_id", "left"),
            lookup_df.drop("stream_id").columns,
        )
    return packed_df.groupBy("stream_id", "lane"), unpack


def apply_per_stream(
    scores_df: DataFrame,
    lanes: Sequence[Mapping[str, Column]],
    update_state: Callable[[GroupInput, tuple | None], tuple[list[dict], tuple]],
    result_schema: str,
    state_schema: str,
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Call `update_state(group, state)` with the new valid rows of each stream and lane, and emit its results."""
    schema = StructType.fromDDL(f"stream_id bigint, {result_schema}")
    grouped, unpack = pack_and_group_scores(scores_df, lanes, lookup_df)

    def process_group(
        key: tuple, pdfs: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stream_id, lane = key
        results, new_state = update_state(unpack(lane, pdfs), state.getOption)
        state.update(new_state)
        if results:
            yield pd.DataFrame(results, columns=schema.names).assign(
                stream_id=stream_id
            )

    return grouped.applyInPandasWithState(
        process_group, schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )


def apply_per_batch(
    scores_df: DataFrame,
    lanes: Sequence[Mapping[str, Column]],
    batch_size: int,
    process_batches: Callable[
        [GroupInput, CarryoverState], tuple[list[dict], CarryoverState]
    ],
    result_schema: str,
    lookup_df: DataFrame | None = None,
) -> DataFrame:
    """Buffer each stream's rows, call `process_batches(batches, carryover)` on full batches, and emit the results.

    `batches.rows` has shape (num_batches, batch_size), and each batch's result is tagged with its `batch_id`. All
    lanes of a stream complete a batch in the same micro-batch.
    """

    def update_state(
        group: GroupInput, state: tuple | None
    ) -> tuple[list[dict], tuple]:
        next_batch_id, buffer, carryover = state or (0, b"", [])
        rows = np.concatenate([np.frombuffer(buffer, group.rows.dtype), group.rows])
        num_batches, results = len(rows) // batch_size, []
        if num_batches:
            results, carryover = process_batches(
                group._replace(
                    rows=rows[: num_batches * batch_size].reshape(
                        num_batches, batch_size
                    )
                ),
                carryover,
            )
        output_rows = [
            {"batch_id": batch_id, **result}
            for batch_id, result in enumerate(results, start=next_batch_id)
        ]
        return output_rows, (
            next_batch_id + num_batches,
            rows[num_batches * batch_size :].tobytes(),
            carryover,
        )

    state_schema = (
        "closed_batches bigint, open_batch binary, notes array<array<double>>"
    )
    return apply_per_stream(
        scores_df,
        lanes,
        update_state,
        f"batch_id bigint, {result_schema}",
        state_schema,
        lookup_df,
    )
