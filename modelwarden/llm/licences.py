"""Licence notice detection: predict each paragraph's licence family, then verify it against that family's templates."""

import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    lit,
    octet_length,
    struct,
    transform,
    xxhash64,
)

from modelwarden.llm.licence_classifier import UNKNOWN, LicenceClassifier, train
from modelwarden.llm.licence_templates import TEMPLATES
from modelwarden.llm.text import (
    as_bytes,
    sizes_to_run_ids,
    map_text_blocks,
    concat_ranges,
    sanitize_text,
)
from modelwarden.operators.skew import repartition_if_small

# A paragraph ends at a blank line or a newline after sentence-ending punctuation. Other newlines count as line wrapping.
_PARAGRAPH_BREAK = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)\s*")
_NOTICES_SCHEMA = "array<struct<paragraph: int, family: string, probability: double, similarity: double, confirmed: boolean>>"


def fit(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    sample_texts: int = 300,
    sample_text_bytes: int = 20_000,
) -> LicenceClassifier:
    """Train a classifier on each family's templates, using a corpus sample as the unknown class.

    Up to `sample_texts` texts are sampled by hash from those no longer than `sample_text_bytes`.
    """
    short_texts = documents.select("text").filter(
        octet_length("text") <= sample_text_bytes
    )
    # Every partition returns its own top-k rows, so select the hashes first and fetch only the matching texts afterwards.
    sampled_hashes = (
        short_texts.select(xxhash64("text").alias("draw"))
        .distinct()
        .orderBy("draw")
        .limit(sample_texts)
        .collect()
    )
    sample_df = (
        short_texts.filter(xxhash64("text").isin([h for (h,) in sampled_hashes]))
        .select(sanitize_text())
        .distinct()
    )
    texts = sorted(text.encode() for (text,) in sample_df.collect())
    return train(
        templates, [paragraph for text in texts for paragraph in split_paragraphs(text)]
    )


def detect_licences(
    documents: DataFrame,
    model: LicenceClassifier,
    min_probability: float = 0.5,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Return `doc_id`, `notices` and the best confirmed notice's `family` (or `UNKNOWN`) for each row.

    A notice is a `paragraph` (zero-based index) whose most likely `family` has a `probability` of at least
    `min_probability`. It is `confirmed` if its `similarity` to a template of that family is at least `min_similarity`.
    The best notice has the highest similarity, with ties broken by earliest paragraph. Null and empty texts have no
    notices, null and duplicate ids are passed through, and other columns are ignored.
    """

    def find_notices(texts: pa.Array) -> list[list[tuple]]:
        split_texts = [split_paragraphs(text) for text in as_bytes(texts)]
        paragraphs = [part for parts in split_texts for part in parts]
        counts = np.array([len(parts) for parts in split_texts])
        family_probs = model.probabilities(paragraphs)[:, 1:]
        notices = [[] for _ in split_texts]
        text_indices = sizes_to_run_ids(counts)
        paragraph_indices = concat_ranges(0, counts)
        for i in np.flatnonzero(family_probs.max(axis=1) >= min_probability):
            family = model.classes[1 + family_probs[i].argmax()]
            similarity = model.similarity(paragraphs[i], family)
            notice = (
                paragraph_indices[i],
                family,
                family_probs[i].max(),
                similarity,
                similarity >= min_similarity,
            )
            notices[text_indices[i]].append(notice)
        return notices

    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    best_notice = array_max(
        transform(confirmed, lambda x: struct(x.similarity, -x.paragraph, x.family))
    )
    texts = repartition_if_small(documents.select("doc_id", "text"))
    notices_df = texts.select(
        "doc_id",
        map_text_blocks("text", find_notices, _NOTICES_SCHEMA).alias("notices"),
    )
    return notices_df.withColumn(
        "family", coalesce(best_notice["family"], lit(UNKNOWN))
    )


def split_paragraphs(text: bytes) -> list[bytes]:
    return _PARAGRAPH_BREAK.split(text)
