"""A distributed n-gram language model with Katz backoff.

The model is unpruned. The vocabulary and each n-gram order are stored as hash-sharded tables. Each block of documents
pre-aggregates its n-gram counts and sends one packet to each shard. During scoring, a block looks up its distinct
n-grams at the highest order. Tokens with an unseen n-gram accumulate the backoff weight and retry one order lower.

N-grams are partitioned by context so that each shard can normalise its contexts locally. To limit skew, a bounded
number of hot contexts are spread across all shards instead, and their sums are aggregated separately.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelwarden.llm import katz_math
from modelwarden.llm.katz_math import (
    MAX_DISCOUNTED_COUNT,
    OrderParams,
    ShardRouter,
    find_context_starts,
    discounted,
)
from modelwarden.llm.packets import (
    Columns,
    group_by_shard,
    pack,
    hash_rows,
    sort_and_group_rows,
    unpack,
    unpack_all,
)
from modelwarden.llm.scratch import RollingCheckpoint, eager_shuffle_cleanup
from modelwarden.llm.text import (
    Words,
    as_bytes,
    iter_block_slices,
    sizes_to_offsets,
    hash_bytes,
    sizes_to_run_ids,
    sanitize_text,
)
from modelwarden.operators.skew import repartition_if_small
from modelwarden.sources import files
from modelwarden.sources.workspace import new_scratch_folder, stage, write_table

# Reserved ids for out-of-vocabulary words and for the boundary token that marks both the start and end of a text.
UNKNOWN, BOUNDARY = 0, 1
# Approximate bytes of text per block, and per shard when choosing the shard count.
BLOCK_BYTES = 10 * 2**20
# With this many hot contexts per shard, any other context has at most a quarter of an average shard's tokens.
HOT_CONTEXTS_PER_SHARD = 4

_PACKET_SCHEMA = "shard int, sender long, packet binary"
_NGRAM_COUNTS_SCHEMA = (
    "shard int, packet binary, counts_of_counts array<long>, frequent array<long>"
)
_CONTEXT_SUMS_SCHEMA = (
    "array<struct<place: long, total: long, freed: double, covered: double>>"
)
_VOCABULARY_SCHEMA = "shard int, packet binary, all long, kinds long"
_TOKENIZED_SCHEMA = "doc_ids array<long>, words binary, packet binary"
_BLOCK_SCHEMA = (
    "sender long, doc_ids array<long>, tokens binary, pending binary, sums binary"
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class KatzModel:
    """Model metadata: the table location, total and distinct training token counts, and per-order parameters."""

    folder: str
    shards: int
    tokens: int
    distinct_tokens: int
    texts: int
    orders: list[OrderParams]

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return _read_shards(spark, f"{self.folder}/{name}")

    def save(self, spark: SparkSession) -> None:
        def to_jsonable(value: object) -> object:
            return value.tolist() if isinstance(value, np.ndarray) else vars(value)

        files.write_text(
            spark, f"{self.folder}/model.json", json.dumps(self, default=to_jsonable)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        metadata = json.loads(spark.read.text(f"{folder}/model.json").first()[0])
        orders = [
            OrderParams(
                ShardRouter(
                    metadata["shards"], np.array(order["routing"]["spread"], np.uint64)
                ),
                *(
                    np.array(order[name])
                    for name in ("discounts", "totals", "backoffs")
                ),
            )
            for order in metadata["orders"]
        ]
        return cls(**metadata | {"folder": folder, "orders": orders})


def fit(documents: DataFrame, order: int = 3, folder: str | None = None) -> KatzModel:
    """Fit a model on all n-grams up to `order` in the `text` column, and write it to `folder` or to scratch space.

    Texts are split on whitespace, with A-Z lowercased and one end token appended. Null and empty texts yield only the
    end token, and rows are not deduplicated. Words are identified by 63-bit hashes.
    """
    spark = documents.sparkSession
    folder = folder or new_scratch_folder(spark)
    texts_df = repartition_if_small(documents.select(sanitize_text().alias("text")))
    num_rows, total_bytes = documents.agg(
        count("*"), zeroifnull(F.sum(octet_length("text")))
    ).first()
    shards = max(-(-total_bytes // BLOCK_BYTES), spark.sparkContext.defaultParallelism)

    with eager_shuffle_cleanup(spark), closing(
        RollingCheckpoint(spark)
    ) as corpus_checkpoint, closing(RollingCheckpoint(spark)) as counts_checkpoint:
        tokenized_df = corpus_checkpoint.stage(
            _read(texts_df.withColumn("doc_id", lit(0).cast("long")), shards)
        )
        partial_counts_df = _flat_map_rows(
            tokenized_df, partial(_build_word_packets, shards), _PACKET_SCHEMA
        )
        word_ids_df = _reduce_by_shard(
            partial_counts_df, partial(_assign_word_ids, shards), _VOCABULARY_SCHEMA
        )
        vocabulary_df = write_table(word_ids_df, f"{folder}/vocabulary")
        num_words, vocabulary_size = vocabulary_df.agg(
            zeroifnull(F.sum("all")), zeroifnull(F.sum("kinds"))
        ).first()
        model = KatzModel(
            folder,
            shards,
            num_words + num_rows,
            vocabulary_size + bool(num_rows),
            num_rows,
            [],
        )
        blocks_df = corpus_checkpoint.stage(_encode(tokenized_df, model))

        hot_contexts = hash_rows([], 1)
        for length in range(1, order + 1):
            routing = ShardRouter(shards, hot_contexts)
            merge = partial(
                _merge_counts, model.tokens / (HOT_CONTEXTS_PER_SHARD * shards)
            )
            partial_counts_df = _flat_map_rows(
                blocks_df, partial(_count_ngrams, length, routing), _PACKET_SCHEMA
            )
            counts_df = counts_checkpoint.stage(
                _reduce_by_shard(partial_counts_df, merge, _NGRAM_COUNTS_SCHEMA)
            )
            if length == order:
                corpus_checkpoint.close()
            frequent_hashes = np.array(
                [row[0] for row in counts_df.select(explode("frequent")).collect()],
                np.int64,
            )
            hot_contexts = np.union1d(
                frequent_hashes.view(np.uint64),
                hash_rows([np.array([BOUNDARY])] * length, 1),
            )
            model.orders.append(
                _write_normalised_order(counts_df, routing, model, counts_checkpoint)
            )
    model.save(spark)
    return model


def score(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Score each row's `text`, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the log10 probability under the model, and `base_score` under an add-one unigram baseline. `n_known`
    counts tokens seen in training. All other words map to one unknown token, which has probability 1 if the training
    corpus was empty. Null texts are treated as empty, null and duplicate ids pass through, and other columns are ignored.
    """
    spark = documents.sparkSession
    texts_df = repartition_if_small(
        documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    with eager_shuffle_cleanup(spark), closing(
        RollingCheckpoint(spark)
    ) as corpus_checkpoint, closing(RollingCheckpoint(spark)) as response_checkpoint:
        blocks_df = corpus_checkpoint.stage(
            _encode(corpus_checkpoint.stage(_read(texts_df, model.shards)), model)
        )
        for length, constants in reversed(list(enumerate(model.orders, 1))):
            responses_df = response_checkpoint.stage(
                _lookup_ngrams(
                    blocks_df, partial(_get_pending_ngrams, length), model, length
                )
            )
            blocks_df = corpus_checkpoint.stage(
                _flat_map_cogroups(
                    blocks_df,
                    responses_df,
                    "sender",
                    partial(_apply_backoff, length, constants),
                    _BLOCK_SCHEMA,
                )
            )
        return stage(
            blocks_df.select("doc_ids", "sums").mapInArrow(
                _unpack_scores, _SCORES_SCHEMA
            )
        )


def _read_shards(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema("shard int, packet binary").parquet(location)


def _flat_map_rows(
    rows: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `func` to each row and flatten the results."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(func(row)), arrow_schema)

    return rows.mapInArrow(map_batches, schema)


def _reduce_by_shard(
    packets_df: DataFrame, func: Callable[[int, Columns], dict], schema: str
) -> DataFrame:
    """Group packets by shard and reduce each group's unpacked records to one row with `func`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def reduce_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [func(group["shard"][0].as_py(), unpack_all(group["packet"]))], arrow_schema
        )

    return packets_df.groupBy("shard").applyInArrow(reduce_group, schema)


def _flat_map_cogroups(
    rows: DataFrame, packets_df: DataFrame, key: str, func: Callable, schema: str
) -> DataFrame:
    """Cogroup by `key` and flat-map `func` over each key's single row (None if absent) and packets sorted by shard."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_cogroup(row: pa.Table, group: pa.Table) -> pa.Table:
        output_rows = func(next(iter(row.to_pylist()), None), group.sort_by("shard"))
        return pa.Table.from_pylist(list(output_rows), arrow_schema)

    return (
        rows.groupBy(key)
        .cogroup(packets_df.groupBy(key))
        .applyInArrow(map_cogroup, schema)
    )


def _build_packets(
    sender: int, shards: np.ndarray, keys: Columns, values: Columns = ()
) -> Iterator[dict]:
    for shard, rows in group_by_shard(shards):
        packet = pack(
            [column[rows] for column in keys], [column[rows] for column in values]
        )
        yield {"shard": shard, "sender": sender, "packet": packet}


def _restore_request_order(
    shards: np.ndarray, answers: pa.Table, width: int
) -> list[np.ndarray]:
    """Return the `width` response columns in request order, given the shard each request was routed to."""
    if not len(shards):
        return [np.zeros(0, np.int64)] * width
    inverse_idx = np.empty(len(shards), np.int64)
    inverse_idx[np.concatenate([rows for _, rows in group_by_shard(shards)])] = (
        np.arange(len(shards))
    )
    return [column[inverse_idx] for column in unpack_all(answers["packet"])]


def _read(texts_df: DataFrame, shards: int) -> DataFrame:
    """Tokenize documents in blocks. `words` holds distinct word hashes and counts; `packet` holds encoding inputs."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_TOKENIZED_SCHEMA))

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_block_slices(batch["text"], BLOCK_BYTES):
                words = Words.of(as_bytes(batch["text"][rows]))
                hashes = (hash_bytes(words.vocabulary) >> 1).astype(np.int64)
                block = {
                    "doc_ids": batch["doc_id"][rows].to_pylist(),
                    "words": pack(values=[hashes, np.bincount(words.codes)]),
                    "packet": pack(values=[words.codes, words.counts, hashes % shards]),
                }
                yield pa.RecordBatch.from_pylist([block], arrow_schema)

    return texts_df.mapInArrow(tokenize, _TOKENIZED_SCHEMA).withColumn(
        "sender", monotonically_increasing_id()
    )


def _build_word_packets(shards: int, block: dict) -> Iterator[dict]:
    hashes, counts = unpack(block["words"])
    return _build_packets(block["sender"], hashes % shards, [], [hashes, counts])


def _sum_counts_by_key(records: Columns) -> tuple[Columns, np.ndarray]:
    """Return the distinct keys and their summed counts. The last column of `records` is the count."""
    keys, sort_idx, group_starts = sort_and_group_rows(records[:-1])
    return keys, np.diff(
        sizes_to_offsets(records[-1].take(sort_idx))[
            np.append(group_starts, len(sort_idx))
        ]
    )


def _assign_word_ids(shards: int, shard: int, records: Columns) -> dict:
    """Assign word ids from this shard's own residue class. Frequent words get the smallest ids, which pack best."""
    (hashes,), counts = _sum_counts_by_key(records)
    sort_idx = np.argsort(-counts, kind="stable")
    ids = BOUNDARY + 1 + shard + shards * np.arange(len(hashes))
    packet = pack([ids], [hashes[sort_idx], counts[sort_idx]])
    return {"shard": shard, "packet": packet, "all": counts.sum(), "kinds": len(counts)}


def _encode(tokenized_df: DataFrame, model: KatzModel) -> DataFrame:
    """Encode blocks as token ids, all pending, with each document's token count, known count, base score and zero score."""

    def lookup_words(shard_row: dict | None, requests: pa.Table) -> Iterator[dict]:
        ids, hashes, counts = (
            unpack(shard_row["packet"]) if shard_row else [np.zeros(0, np.int64)] * 3
        )

        def get_ids_and_counts(words: Columns) -> Columns:
            word_idx = katz_math.find_indices(hashes, words[0])
            return np.append(ids, UNKNOWN)[word_idx], np.append(counts, 0)[word_idx]

        return _answer_requests(requests, get_ids_and_counts)

    def encode_block(block: dict, answers: pa.Table) -> Iterator[dict]:
        codes, words_per_doc, shards = unpack(block["packet"])
        ids, counts = _restore_request_order(shards, answers, 2)
        ids, counts = np.append(ids, BOUNDARY), np.append(counts, model.texts)
        codes, doc_starts = (
            np.insert(codes, np.cumsum(words_per_doc), -1),
            sizes_to_offsets(words_per_doc + 1)[:-1],
        )
        unigram_log_probs = np.log10(
            (counts + 1) / (model.tokens + model.distinct_tokens + 1)
        )
        known_counts, base_scores = (
            np.add.reduceat(column[codes], doc_starts)
            for column in (np.sign(counts), unigram_log_probs)
        )
        yield block | {
            "tokens": pack(values=[ids[codes]]),
            "pending": pack([np.arange(len(codes))]),
            "sums": pack(
                values=[
                    words_per_doc + 1,
                    known_counts,
                    base_scores,
                    np.zeros(len(words_per_doc)),
                ]
            ),
        }

    requests_df = _flat_map_rows(
        tokenized_df.select("sender", "words"),
        partial(_build_word_packets, model.shards),
        _PACKET_SCHEMA,
    )
    responses_df = _flat_map_cogroups(
        model.table(tokenized_df.sparkSession, "vocabulary"),
        requests_df,
        "shard",
        lookup_words,
        _PACKET_SCHEMA,
    )
    return _flat_map_cogroups(
        tokenized_df.drop("words"), responses_df, "sender", encode_block, _BLOCK_SCHEMA
    )


def _answer_requests(
    requests: pa.Table, lookup: Callable[[Columns], Columns]
) -> Iterator[dict]:
    """Run one batched lookup for all of a shard's requests and yield a response packet for each sender."""
    queries = [unpack(packet) for packet in requests["packet"].to_pylist()]
    if queries:
        offsets = sizes_to_offsets([len(columns[0]) for columns in queries])
        queries = [np.concatenate(parts) for parts in zip(*queries)]
        columns = lookup(queries)
        for address, start, end in zip(
            requests.select(["shard", "sender"]).to_pylist(), offsets, offsets[1:]
        ):
            yield address | {
                "packet": pack(values=[column[start:end] for column in columns])
            }


def _get_pending_ngrams(length: int, block: dict) -> Columns:
    """Return the n-gram ending at each pending token, left-padded with `BOUNDARY` at the start of a document."""
    (tokens,), (pending,) = unpack(block["tokens"]), unpack(block["pending"])
    ngrams = [tokens[pending]]
    for lag in range(1, length):
        prev_tokens = np.roll(tokens, lag).take(pending)
        ngrams.insert(
            0,
            (
                prev_tokens
                if lag == 1
                else np.where(ngrams[0] == BOUNDARY, BOUNDARY, prev_tokens)
            ),
        )
    return ngrams


def _count_ngrams(length: int, routing: ShardRouter, block: dict) -> Iterator[dict]:
    ngrams, sort_idx, group_starts = sort_and_group_rows(
        _get_pending_ngrams(length, block)
    )
    return _build_packets(
        block["sender"],
        routing.shard_of(ngrams),
        ngrams,
        [np.diff(group_starts, append=len(sort_idx))],
    )


def _merge_counts(frequent_count: float, shard: int, records: Columns) -> dict:
    ngrams, counts = _sum_counts_by_key(records)
    frequent_idx = np.flatnonzero(counts > frequent_count)
    return {
        "shard": shard,
        "packet": pack(ngrams, [counts]),
        "counts_of_counts": np.bincount(counts[counts <= MAX_DISCOUNTED_COUNT + 1]),
        "frequent": hash_rows(
            [column[frequent_idx] for column in ngrams], len(frequent_idx)
        ).view(np.int64),
    }


def _lookup_ngrams(
    senders_df: DataFrame,
    get_ngrams: Callable[[dict], Columns],
    model: KatzModel,
    length: int,
) -> DataFrame:
    """Look up each sender's distinct n-grams in the table for order `length` and return the response packets."""
    constants = model.orders[length - 1]
    empty_shard = [np.zeros(0, np.int64)] * (length + 3)

    def build_requests(sender: dict) -> Iterator[dict]:
        ngrams, *_ = sort_and_group_rows(get_ngrams(sender))
        return _build_packets(
            sender["sender"], constants.routing.shard_of(ngrams), ngrams
        )

    def lookup_in_shard(shard_row: dict | None, requests: pa.Table) -> Iterator[dict]:
        return _answer_requests(
            requests,
            partial(
                katz_math.answer,
                constants,
                unpack(shard_row["packet"]) if shard_row else empty_shard,
            ),
        )

    ngrams_df = model.table(senders_df.sparkSession, f"order={length}")
    return _flat_map_cogroups(
        ngrams_df,
        _flat_map_rows(senders_df, build_requests, _PACKET_SCHEMA),
        "shard",
        lookup_in_shard,
        _PACKET_SCHEMA,
    )


def _decode_responses(
    constants: OrderParams, requested_ngrams: Columns, answers: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each requested n-gram's probability (zero if unseen) and log10 backoff weight (zero if seen)."""
    ngrams, sort_idx, group_starts = sort_and_group_rows(requested_ngrams)
    inverse_idx = np.empty(len(sort_idx), np.int64)
    inverse_idx[sort_idx] = sizes_to_run_ids(
        np.diff(group_starts, append=len(sort_idx))
    )
    counts, totals, backoffs = _restore_request_order(
        constants.routing.shard_of(ngrams), answers, 3
    )
    return (discounted(counts, constants.discounts) / np.maximum(totals, 1))[
        inverse_idx
    ], backoffs[inverse_idx]


def _write_normalised_order(
    counts_df: DataFrame,
    routing: ShardRouter,
    model: KatzModel,
    checkpoint: RollingCheckpoint,
) -> OrderParams:
    """Write the model's next order: the n-gram counts, and each context's denominator and backoff weight."""
    counts_of_counts = (
        counts_df.select(posexplode("counts_of_counts"))
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    discounts = katz_math.good_turing_discounts(dict(counts_of_counts))
    lower_order = model.orders[-1:]

    def aggregate_contexts(
        shard: dict, answers: pa.Table | None = None
    ) -> Iterator[dict]:
        *ngrams, counts = unpack(shard["packet"])
        lower_order_probs = (
            _decode_responses(lower_order[0], ngrams[1:], answers)[0]
            if lower_order
            else np.zeros(len(counts))
        )
        context_starts = find_context_starts(ngrams)
        sums = [
            np.add.reduceat(values, context_starts)
            for values in (
                counts,
                counts - discounted(counts, discounts),
                lower_order_probs,
            )
        ]
        hot_indices = routing.places(
            hash_rows(
                [column[context_starts] for column in ngrams[:-1]], len(context_starts)
            )
        )
        partial_sums = list(
            zip(*(column[hot_indices >= 0] for column in (hot_indices, *sums)))
        )
        yield shard | {
            "contexts": pack(
                values=[hot_indices + 1, *katz_math.compute_backoff_weights(*sums)]
            ),
            "sums": partial_sums,
        }

    shards_df = counts_df.select(col("shard").cast("long").alias("sender"), "packet")
    schema = f"sender long, packet binary, contexts binary, sums {_CONTEXT_SUMS_SCHEMA}"
    if lower_order:
        responses_df = _lookup_ngrams(
            shards_df,
            lambda shard: unpack(shard["packet"])[1:-1],
            model,
            len(model.orders),
        )
        aggregated_df = checkpoint.stage(
            _flat_map_cogroups(
                shards_df, responses_df, "sender", aggregate_contexts, schema
            )
        )
    else:
        aggregated_df = checkpoint.stage(
            _flat_map_rows(shards_df, aggregate_contexts, schema)
        )

    sums = np.zeros((3, len(routing.spread)))
    for hot_idx, *context_sums in (
        aggregated_df.select(inline("sums"))
        .groupBy("place")
        .sum("total", "freed", "covered")
        .collect()
    ):
        sums[:, hot_idx] = context_sums
    constants = OrderParams(
        routing,
        discounts,
        *katz_math.compute_backoff_weights(sums[0].astype(np.int64), *sums[1:]),
    )

    def finalise_shard(shard: dict) -> Iterator[dict]:
        hot_indices, totals, backoffs = unpack(shard["contexts"])
        hot_rows = np.flatnonzero(hot_indices)
        totals[hot_rows], backoffs[hot_rows] = (
            constants.totals[hot_indices[hot_rows] - 1],
            constants.backoffs[hot_indices[hot_rows] - 1],
        )
        yield {
            "shard": shard["sender"],
            "packet": shard["packet"] + pack(values=[totals, backoffs]),
        }

    normalised_df = _flat_map_rows(
        aggregated_df.drop("sums"), finalise_shard, "shard int, packet binary"
    )
    write_table(normalised_df, f"{model.folder}/order={len(model.orders) + 1}")
    return constants


def _apply_backoff(
    length: int, constants: OrderParams, block: dict, answers: pa.Table
) -> Iterator[dict]:
    """Apply one backoff step: score tokens whose n-gram was seen; the rest add their backoff weight and stay pending."""
    probabilities, backoffs = _decode_responses(
        constants, _get_pending_ngrams(length, block), answers
    )
    (pending,), (token_counts, known_counts, base_scores, scores) = unpack(
        block["pending"]
    ), unpack(block["sums"])
    is_seen = probabilities > 0
    score_deltas = np.log10(probabilities, out=backoffs.astype(float), where=is_seen)
    scores += np.bincount(
        sizes_to_run_ids(token_counts)[pending], score_deltas, len(token_counts)
    )
    yield block | {
        "pending": pack([pending[~is_seen]]),
        "sums": pack(values=[token_counts, known_counts, base_scores, scores]),
    }


def _unpack_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, sums in zip(batch["doc_ids"], batch["sums"].to_pylist()):
            yield pa.record_batch(
                [doc_ids.values, *unpack(sums)],
                [field.split()[0] for field in _SCORES_SCHEMA.split(",")],
            )
