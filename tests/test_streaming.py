"""Tests for streaming jobs with out-of-order data, crashes and replayed micro-batches."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from barmart.plans.facts import load_fact, ensure_fact_table
from barmart.sources.catalog import Sources
from barmart.streaming import extracts, tables
from tests.support import (
    make_df,
    collect_sorted_rows,
    make_sources,
)

T1 = datetime(2024, 1, 1)
T2 = datetime(2024, 2, 1)


def run_with_crash_and_restart(job, landing_dir):
    """Stream the source as three random splits, crash once before a batch commits, and restart."""
    for split_df in job.sources[job.source].randomSplit([1.0, 1.0, 1.0], seed=4):
        split_df.coalesce(1).write.mode("append").parquet(str(landing_dir))
    original_process, batch_ids = job.process, []

    def crash_after_second_batch(batch_df, batch_id):
        original_process(batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise ConnectionError("lost before the checkpoint was written")

    job.process = crash_after_second_batch
    with pytest.raises(StreamingQueryException, match="lost before the checkpoint"):
        job.run(str(landing_dir), max_files_per_batch=1)
    for _ in range(2):
        job.run(str(landing_dir), max_files_per_batch=1)
    assert batch_ids == [0, 1, 1, 2]
    return job.result()


@pytest.fixture
def sources(spark, awkward_dir):
    return Sources.in_folder(spark, awkward_dir)


@pytest.mark.parametrize(
    ("job_class", "column"),
    [(extracts.CompanyHistoryStream, "ceo"), (extracts.SymbolStream, "name")],
)
def test_late_arriving_conflict_retracts_record(spark, warehouse, job_class, column):
    job = job_class(make_sources(spark), warehouse)
    events = [(T1, "old"), (T2, "new"), (T2, None), (T1, "other")]
    values_by_batch = []
    for batch_id, (extracted_at, value) in enumerate(events):
        row = {"extracted_at": extracted_at, "symbol": "A", column: value}
        job.process(make_df(spark, job.source, [row]), batch_id)
        values_by_batch.append(
            {value for (value,) in collect_sorted_rows(job.result(), column)}
        )
    assert "new" in values_by_batch[1]
    assert [values_by_batch[0], *values_by_batch[2:]] == [{"old"}, {"old"}, set()]
