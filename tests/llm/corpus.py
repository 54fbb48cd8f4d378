"""Small synthetic corpora for the tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame

_SYLLABLES = "ka lo mi ne pu ra so ti vu ze é ñu".split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b",
    "\n\n",
    "One",
    "ÀB àb AB ab İ ǅ",
    "a\u00a0b\u2028c\x00d 😀😀",
    "x" * 5_000,
]


def make_text(word_count: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", ascii_lower(text))


def table(
    spark, rows, id_col: str = "doc_id", text_col: str = "text", clashing: str = ""
) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with an extra string column for each space-separated name in `clashing`."""
    rows = list(rows)
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {
        id_col: pa.array(ids, pa.int64()),
        text_col: pa.array(texts, pa.string()),
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string()) for name in clashing.split()
    }
    return spark.createDataFrame(pa.table(columns | extra_columns))


def sorted_rows(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
