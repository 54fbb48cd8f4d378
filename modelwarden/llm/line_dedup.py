"""Removal of lines that many documents share, with built-in functions only.

Line hashes are range-partitioned and sorted by document and position. Streaming over them, the first document of
each hash keeps its lines. Only hashes and positions are sorted, and the result is a bitmap per document, not text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    dense_rank,
    desc,
    expr,
    first,
    floor,
    getbit,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from modelwarden.llm.spreading import find_hot_keys, get_shuffle_partitions
from modelwarden.llm.text import WHITE_SPACE, ascii_lower
from modelwarden.operators.skew import repartition_if_small
from modelwarden.sources.workspace import stage

WORD_BITS = 64
# Two 64-bit hashes stand for a line's key.
_KEY_COLUMNS = ["key_hash", "key_check"]


def build_keep_bitmaps(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Say which lines stay: `doc_id`, `text_hash` and `keep` for each document that loses any.

    A line's key is the line without white space at its ends and with A-Z lower-cased. A key of at least `min_chars`
    code points that occurs in at least `min_documents` documents stays only in the one with the largest id, however
    often it occurs there. `keep` maps n to the bits of lines 64n to 64n + 63, and leaves out words of only ones.

    A null text is one empty line. Rows with the same `doc_id` count as one document, and so do all rows without an
    id, which rank below any id. `text_hash` tells apart different texts under one id. Other columns are ignored.
    """
    repeats = _find_duplicate_occurrences(
        stage(_extract_line_occurrences(documents, min_chars)), min_documents
    )
    words = repeats.groupBy(
        "doc_id", "text_hash", _bitmap_word_index(col("position")).alias("word")
    ).agg(
        bitwise_not(bit_or(expr(f"shiftleft(1L, position % {WORD_BITS})"))).alias(
            "bits"
        )
    )
    bitmap = map_from_entries(array_sort(collect_list(struct("word", "bits"))))
    return words.groupBy("doc_id", "text_hash").agg(bitmap.alias("keep"))


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """For every row: the row itself as the struct `document`, `n_lines`, `n_dropped` and `kept_text`.

    A null text has one line, and its `kept_text` is empty.
    """
    rows = documents.select(struct("*").alias("document"))
    text = col("document.text")
    same = col("document.doc_id").eqNullSafe(col("doc_id")) & (
        xxhash64(text) == col("text_hash")
    )

    def is_kept(_: Column, position: Column) -> Column:
        bits = coalesce(try_element_at("keep", _bitmap_word_index(position)), lit(-1))
        return getbit(bits, position % WORD_BITS) == 1

    return (
        rows.join(bitmaps, same, "left")
        .select("document", "keep", _split_lines(text).alias("lines"))
        .select(
            "document",
            size("lines").cast("long").alias("n_lines"),
            F.filter("lines", is_kept).alias("kept"),
        )
        .withColumns(
            {
                "n_dropped": col("n_lines") - size("kept"),
                "kept_text": array_join("kept", "\n"),
            }
        )
        .drop("kept")
    )


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """All rows and columns of `documents`, with the lines that `keep_bitmaps` rejects taken out of `text`.

    A null text stays null, and a text that loses all its lines becomes empty.
    """
    applied = apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_chars, min_documents)
    )
    text = when(col("document.text").isNotNull(), col("kept_text"))
    return applied.select(
        col("document").withField("text", text).alias("document")
    ).select("document.*")


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _bitmap_word_index(position: Column) -> Column:
    return floor(position / WORD_BITS).cast("int")


def _extract_line_occurrences(documents: DataFrame, min_chars: int) -> DataFrame:
    texts = repartition_if_small(documents.select("doc_id", "text")).withColumn(
        "text_hash", xxhash64("text")
    )
    lines = texts.select(
        "doc_id",
        "text_hash",
        posexplode(_split_lines(col("text"))).alias("position", "line"),
    )
    stripped = lines.withColumn("line", btrim("line", lit(WHITE_SPACE))).filter(
        length("line") >= min_chars
    )
    return stripped.withColumn("key", ascii_lower(col("line"))).select(
        xxhash64("key").alias("key_hash"),
        xxhash64(lit(1), "key").alias("key_check"),
        "doc_id",
        "text_hash",
        "position",
        monotonically_increasing_id().alias("serial"),
    )


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """The occurrences that go.

    The commonest keys are cut into many runs, which may fall into different ranges. What one run cannot know of its
    key, the first document and the number of documents, comes from a partial aggregation of these keys alone.
    """
    common = broadcast(find_hot_keys(occurrences, *_KEY_COLUMNS))
    totals = (
        occurrences.join(common, _KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.max("doc_id").alias("first_of_key"),
            count_distinct(struct("doc_id")).alias("documents_of_key"),
        )
    )
    is_cut = col("documents_of_key").isNotNull()
    runs = occurrences.join(broadcast(stage(totals)), _KEY_COLUMNS, "left").withColumn(
        "run",
        when(
            is_cut, pmod(xxhash64("serial"), lit(get_shuffle_partitions(occurrences)))
        ).otherwise(0),
    )

    run = Window.partitionBy(*_KEY_COLUMNS, "run")
    streamed = (
        runs.repartitionByRange(*_KEY_COLUMNS, "run")
        .sortWithinPartitions(*_KEY_COLUMNS, "run", desc("doc_id"), "position")
        .withColumn(
            "first_of_run",
            first("doc_id").over(run.orderBy(desc("doc_id"), "position")),
        )
        .withColumn("document_no", dense_rank().over(run.orderBy(desc("doc_id"))))
        .withColumn("documents_of_run", F.max("document_no").over(run))
    )
    is_shared = coalesce("documents_of_key", "documents_of_run") >= min_documents
    is_first = col("doc_id").eqNullSafe(coalesce("first_of_key", "first_of_run"))
    return streamed.filter(is_shared & ~is_first).select(
        "doc_id", "text_hash", "position"
    )
