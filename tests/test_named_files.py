"""Test that a micro-batch of file names can be read directly from the source files, selecting only needed columns."""

import random

import pyarrow.parquet as pq
import pytest

from modelwarden.streaming import feeds
from tests import samples
from tests.support import to_arrow_table


@pytest.mark.parametrize("name", ["", "odd [1] {a,b} 100%+.parquet"])
def test_micro_batch_is_read_from_source_files(spark, tmp_path, name):
    rows = samples.make_transactions(20, random.Random(1))
    path = tmp_path / "card_transactions.parquet" / name
    results = []
    path.parent.mkdir(exist_ok=True)
    pq.write_table(to_arrow_table("card_transactions", rows), path)

    def read_batch(file_names_df, _) -> None:
        batch_df = feeds.read_named_files(
            file_names_df, str(tmp_path), "card_transactions"
        )
        results.append(
            (
                len(batch_df.inputFiles()),
                sorted(batch_df.select("transaction_id").collect()),
            )
        )

    file_names_df = feeds.stream_file_names(spark, str(tmp_path), "card_transactions")
    feeds.run_available_now(
        feeds.build_checkpointed_writer(file_names_df, str(tmp_path)).foreachBatch(
            read_batch
        )
    )
    assert results == [(1, sorted((row["transaction_id"],) for row in rows))]
