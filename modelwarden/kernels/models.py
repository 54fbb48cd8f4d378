"""Serializable representation of a fitted model: an intercept, linear terms and tree nodes.

Logistic regressions, random forests and boosted trees share this schema, so models can be stored as table
rows, joined to the streams that use them, and scored regardless of where they were trained.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from modelwarden.sources.schemas import EVENT_TIME_COLUMN

TERM_SCHEMA = pa.schema(
    {
        "feature": pa.string(),
        "center": pa.float64(),
        "spread": pa.float64(),
        "weight": pa.float64(),
    }
)
NODE_SCHEMA = pa.schema(
    {
        "tree_no": pa.int32(),
        "node_no": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "low_child": pa.int32(),
        "high_child": pa.int32(),
        "gain": pa.float64(),
        "leaf_value": pa.float64(),
    }
)
MODEL_STRUCT = pa.struct(
    {
        "model_name": pa.string(),
        "intercept": pa.float64(),
        "terms": pa.list_(pa.struct(TERM_SCHEMA)),
        "nodes": pa.list_(pa.struct(NODE_SCHEMA)),
    }
)
# Feature importances that are equal to this many decimal places count as ties.
IMPORTANCE_DECIMALS = 12
# Large ensembles are stored and sent to tasks in groups of whole trees with about this many nodes (roughly 50 MB).
GROUP_NODES = 1_000_000


@dataclass(frozen=True)
class Model:
    name: str
    intercept: float = 0.0
    terms: pa.Table = field(default_factory=lambda: TERM_SCHEMA.empty_table())
    nodes: pa.Table = field(default_factory=lambda: NODE_SCHEMA.empty_table())
    version: int | None = None

    @classmethod
    def from_arrow(cls, row: pa.StructScalar, version: int | None = None) -> "Model":
        terms, nodes = (
            pa.Table.from_struct_array(row[name].values) for name in ("terms", "nodes")
        )
        return cls(
            row["model_name"].as_py(), row["intercept"].as_py(), terms, nodes, version
        )

    def to_arrow(self) -> pa.StructArray:
        """Serialize the model to a single-element Arrow struct array."""
        arrays = [pa.array([self.name]), pa.array([float(self.intercept)])]
        for table, schema in ((self.terms, TERM_SCHEMA), (self.nodes, NODE_SCHEMA)):
            columns = [column.combine_chunks() for column in table.cast(schema).columns]
            arrays.append(
                pa.ListArray.from_arrays(
                    [0, len(table)], pa.StructArray.from_arrays(columns, fields=schema)
                )
            )
        return pa.StructArray.from_arrays(arrays, fields=list(MODEL_STRUCT))

    @property
    def features(self) -> list[str]:
        return sorted(
            {
                *self.terms["feature"].to_pylist(),
                *self.nodes["feature"].drop_null().unique().to_pylist(),
            }
        )

    @property
    def is_forest(self) -> bool:
        return self.name == "random_forest"

    def tree_groups(self) -> list[pa.Table]:
        """Split the nodes into groups of whole trees. Each tree starts within `GROUP_NODES` of its group's start."""
        _, tree_idx, sizes = np.unique(
            self.nodes["tree_no"].to_numpy(), return_inverse=True, return_counts=True
        )
        group_ids = (np.cumsum(sizes) - sizes) // GROUP_NODES
        return [
            self.nodes.filter(group_ids[tree_idx] == group_id)
            for group_id in np.unique(group_ids)
        ]

    def top_features(self, k: int) -> dict[str, float]:
        """Return the top `k` features and their importances in descending order, excluding the event time column."""
        importance = Counter(
            {term["feature"]: abs(term["weight"]) for term in self.terms.to_pylist()}
        )
        splits = self.nodes.filter(self.nodes["feature"].is_valid())
        total_gain = pc.sum(splits["gain"]).as_py() or 1.0
        for split in (
            splits.group_by("feature", use_threads=False)
            .aggregate([("gain", "sum")])
            .to_pylist()
        ):
            importance[split["feature"]] += split["gain_sum"] / total_gain
        del importance[EVENT_TIME_COLUMN]
        ranked_names = sorted(
            importance,
            key=lambda name: (-round(importance[name], IMPORTANCE_DECIMALS), name),
        )
        return {name: importance[name] for name in ranked_names[:k]}

    def score(
        self, matrix: np.ndarray, columns: Sequence[str], trees: "Trees | None" = None
    ) -> np.ndarray:
        """Predict the fraud probability per row. `columns` names the matrix columns; `trees` may be precomputed."""
        trees = trees or Trees(self.nodes, columns)
        if self.is_forest:
            return trees.leaf_sums(matrix) / len(trees.roots)
        margin = self.intercept + trees.leaf_sums(matrix)
        for term in self.terms.to_pylist():
            margin += (
                term["weight"]
                * (matrix[:, columns.index(term["feature"])] - term["center"])
                / term["spread"]
            )
        return sigmoid(margin)


class Trees:
    """Tree nodes stored as arrays for vectorized traversal of all trees at once. Leaves point to themselves."""

    # Number of (row, tree) pairs per block, small enough to fit in the CPU cache.
    LANES = 32_768

    def __init__(self, nodes: pa.Table, columns: Sequence[str]):
        nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])

        def get_column(name: str) -> np.ndarray:
            return nodes[name].fill_null(0).to_numpy()

        def find_node_indices(name: str) -> np.ndarray:
            tree_key = get_column("tree_no").astype(np.int64) << 32
            return np.searchsorted(
                tree_key + get_column("node_no"), tree_key + get_column(name)
            )

        is_split = nodes["feature"].is_valid().to_numpy()
        node_idx = np.arange(len(nodes))
        self.roots = np.flatnonzero(get_column("node_no") == 0)
        child_idx = [
            np.where(is_split, find_node_indices(side), node_idx)
            for side in ("low_child", "high_child")
        ]
        self.children = np.column_stack(child_idx)
        self.feature = (
            pc.index_in(nodes["feature"], pa.array(columns, pa.string()))
            .fill_null(0)
            .to_numpy()
            .astype(int)
        )
        self.threshold = get_column("threshold")
        self.value = get_column("leaf_value")
        self.depth, level = 0, self.roots
        while len(level := self.children[level[is_split[level]]].ravel()):
            self.depth += 1

    def leaf_sums(self, matrix: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(matrix))
        block_size = max(self.LANES // max(len(self.roots), 1), 1)
        for start in range(0, len(matrix), block_size):
            block = np.ascontiguousarray(matrix[start : start + block_size])
            row_offsets = np.arange(len(block))[:, None] * block.shape[1]
            node_idx = np.tile(self.roots, (len(block), 1))
            for _ in range(self.depth):
                above_threshold = block.take(
                    row_offsets + self.feature.take(node_idx)
                ) > self.threshold.take(node_idx)
                node_idx = self.children.take(2 * node_idx + above_threshold)
            sums[start : start + block_size] = self.value.take(node_idx).sum(axis=1)
        return sums


def sigmoid(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def as_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix, replacing null with NaN."""
    return (
        pc.list_flatten(arrays)
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), width)
    )
