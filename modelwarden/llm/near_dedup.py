"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification on full shingle sets.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Sets whose sketches match in a band share a bucket. Buckets with the same smallest member mostly contain the same
   documents, so they are merged into one neighbourhood.
3. Each neighbourhood is verified in tiles of bounded size. A tile returns a spanning forest, not all matching pairs.
   Large neighbourhoods are first verified block by block. This connects a group of near-duplicates in linear time,
   and only the outliers (nodes outside the largest component) are then compared with the other blocks.
4. Connected components are computed from the resulting edges.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from modelwarden.llm import sketches
from modelwarden.llm.components import connected_components
from modelwarden.llm.spreading import salted_join
from modelwarden.llm.text import as_bytes, map_text_blocks
from modelwarden.operators.skew import repartition_if_small
from modelwarden.sources.workspace import stage

# Target shingles per block, and the minimum weight of a document in shingles, which also bounds documents per block.
BLOCK_SHINGLES, LEAST_WEIGHT = 2**20, 2**13
_SKETCH_SCHEMA = "struct<n_shingles: long, digest: binary, buckets: array<long>>"
_EDGE_SCHEMA = "node long, root long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `threshold`.

    Each LSH band has `band_rows` rows. The band count is chosen so that a pair exactly at the threshold shares no bucket
    with probability at most `miss_rate`. More similar pairs are missed far less often, and there are no false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    @property
    def bands(self) -> int:
        if self.threshold == 1:
            return 1
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    def is_reached(
        self, intersection: np.ndarray | Column, union: np.ndarray | Column
    ) -> np.ndarray | Column:
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection * ratio.denominator >= union * ratio.numerator


def find_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in its component) and a `kept` flag for each row.

    Texts are split on whitespace, with A-Z lowercased. A text shorter than the shingle size forms a single shingle. A
    null or wordless text has no shingles and matches nothing. Duplicate rows get the same result. Different texts with
    the same id each get a row, and their groups merge if that id represents both. A row with a null id creates no edges:
    it joins the group of an identical shingle set, or else is kept with a null `component_id`. Other columns are ignored.
    """
    texts = repartition_if_small(documents.select(col("doc_id").cast("long"), "text"))
    sketches_df = stage(
        texts.select("doc_id", _compute_sketch(similarity).alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    distinct_sketches = stage(
        sketches_df.filter("n_shingles > 0 and doc_id is not null")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            *(any_value(name).alias(name) for name in ("n_shingles", "buckets"))
        )
    )
    members = stage(_build_neighbourhoods(distinct_sketches))
    candidates = texts.withColumnRenamed("doc_id", "node").join(
        members, "node", "left_semi"
    )
    shingle_sets = stage(
        candidates.distinct().select(
            "node", _compute_shingles(similarity).alias("shingles")
        )
    )

    block_ids = when(col("node") == col("hub"), _all_block_ids("blocks")).otherwise(
        array(_assign_block("blocks"))
    )
    blocks = members.select(
        "hub", "node", lit(0).alias("row"), explode(block_ids).alias("column")
    )
    roots = connected_components(_verify_candidates(blocks, shingle_sets, similarity))
    multi_block_members = members.filter("blocks > 1")
    if not multi_block_members.isEmpty():
        tiles = _build_candidate_tiles(
            multi_block_members, shingle_sets, roots, similarity
        )
        roots = connected_components(
            roots.union(_verify_candidates(tiles, shingle_sets, similarity))
        )

    digest_roots = distinct_sketches.join(roots, "node", "left").select(
        "digest", coalesce("root", "node").alias("root")
    )
    component = coalesce("root", "doc_id")
    return salted_join(
        sketches_df.drop("buckets"), digest_roots, "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per duplicate group, chosen by smallest id, then text. All rows with a null id are kept."""
    kept_ids = (
        find_duplicate_groups(documents, similarity).filter("kept").select("doc_id")
    )
    rows = documents.select("doc_id", struct("*").alias("document")).join(
        kept_ids, "doc_id", "left_semi"
    )
    deduplicated = rows.groupBy("doc_id").agg(
        min_by("document", struct("document.text")).alias("document")
    )
    return deduplicated.select("document.*").union(documents.filter("doc_id is null"))


def _compute_sketch(similarity: SimilarityConfig) -> Column:
    def sketch_batch(texts: pa.Array) -> list[tuple]:
        shingle_sets = sketches.build_shingle_sets(
            as_bytes(texts), similarity.shingle_words
        )
        signatures = sketches.compute_fast_sketches(
            shingle_sets, similarity.bands * similarity.band_rows
        )
        buckets = sketches.compute_band_keys(signatures, similarity.band_rows)
        return [
            (len(shingles), xxhash.xxh3_128_digest(shingles), keys)
            for shingles, keys in zip(shingle_sets, buckets)
        ]

    return map_text_blocks("text", sketch_batch, _SKETCH_SCHEMA, block_bytes=2**19)


def _compute_shingles(similarity: SimilarityConfig) -> Column:
    def shingle_batch(texts: pa.Array) -> list[bytes]:
        return [
            shingles.tobytes()
            for shingles in sketches.build_shingle_sets(
                as_bytes(texts), similarity.shingle_words
            )
        ]

    return map_text_blocks("text", shingle_batch, "binary")


def _block_count(condition: Column | bool = True) -> Column:
    weight = when(
        lit(condition),
        least(greatest("n_shingles", lit(LEAST_WEIGHT)), lit(BLOCK_SHINGLES)),
    )
    return zeroifnull(ceil(F.sum(weight) / BLOCK_SHINGLES))


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("node", "hub"), block_count_col)


def _all_block_ids(block_count_col: str) -> Column:
    return sequence(lit(0), col(block_count_col) - 1)


def _build_neighbourhoods(distinct_sketches: DataFrame) -> DataFrame:
    """Pair each `node` with the `hub` (smallest member) of each bucket it shares, and that hub's number of `blocks`."""
    node_buckets = distinct_sketches.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    hubs = (
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter("hub < last")
    )
    members = stage(
        salted_join(node_buckets, hubs.drop("last"), "bucket")
        .select("hub", "node", "n_shingles")
        .distinct()
    )
    return salted_join(
        members, members.groupBy("hub").agg(_block_count().alias("blocks")), "hub"
    )


def _build_candidate_tiles(
    members: DataFrame,
    shingle_sets: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build tiles that compare each outlier with every member of its neighbourhood.

    Outliers are assigned to the first blocks and the largest component to the rest. Tile (row, column) pairs two blocks,
    the first of which is always an outlier block.
    """
    matchable = members.join(
        _find_unmatchable_nodes(
            shingle_sets.join(members, "node", "left_semi"), similarity
        ),
        "node",
        "left_anti",
    )
    node_roots = stage(
        matchable.join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .drop("blocks")
    )
    component_sizes = node_roots.groupBy("hub", "root").count()
    largest_components = component_sizes.groupBy("hub").agg(
        F.max(struct("count", "root")).alias("largest")
    )
    flagged = stage(
        salted_join(node_roots, largest_components, "hub").withColumn(
            "is_stray", col("root") != col("largest.root")
        )
    )
    is_outlier = col("is_stray")
    block_counts = flagged.groupBy("hub").agg(
        _block_count(is_outlier).alias("strays"),
        _block_count(~is_outlier).alias("others"),
    )

    block_id = when(is_outlier, _assign_block("strays")).otherwise(
        col("strays") + _assign_block("others")
    )
    num_paired_blocks = col("strays") + when(is_outlier, col("others")).otherwise(0)
    return (
        salted_join(flagged, block_counts.filter("strays > 0"), "hub")
        .withColumns({"block": block_id, "partners": num_paired_blocks})
        .withColumn("partner", explode(_all_block_ids("partners")))
        .select(
            "hub",
            "node",
            least("block", "partner").alias("row"),
            greatest("block", "partner").alias("column"),
        )
    )


def _find_unmatchable_nodes(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes with too many unshared shingles to meet the similarity threshold with any other node.

    Documents that share only one long passage produce large buckets. This filter prunes them in linear time.
    """

    @arrow_udf("array<long>")
    def unpack_shingles(shingles: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(buffer, np.int64) for buffer in as_bytes(shingles)],
            pa.list_(pa.int64()),
        )

    node_shingles = shingle_sets.select(
        "node", explode(unpack_shingles("shingles")).alias("shingle")
    )
    node_ranges = node_shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    unshared_counts = (
        node_ranges.filter("node = last").groupBy("node").agg(count("*").alias("own"))
    )
    num_shingles = expr("length(shingles) div 8")
    set_sizes = shingle_sets.groupBy("node").agg(
        F.sum(num_shingles).alias("total"), F.min(num_shingles).alias("smallest")
    )
    return unshared_counts.join(set_sizes, "node").filter(
        ~similarity.is_reached(col("total") - col("own"), col("smallest"))
    )


def _verify_candidates(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        tile_sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in tile["shingles"].to_pylist()
        ]
        sizes = np.array([len(shingles) for shingles in tile_sets])
        intersections = sketches.intersection_sizes(tile_sets)
        adjacency = (intersections > 0) & similarity.is_reached(
            intersections, sizes[:, None] + sizes - intersections
        )
        labels = sketches.label_components(adjacency)
        roots = nodes.copy()
        np.minimum.at(roots, labels, nodes)
        is_non_root = roots[labels] != nodes
        return pa.table(
            {"node": nodes[is_non_root], "root": roots[labels][is_non_root]}
        )

    return (
        tiles.join(shingle_sets, "node")
        .groupBy("hub", "row", "column")
        .applyInArrow(verify_tile, _EDGE_SCHEMA)
    )
