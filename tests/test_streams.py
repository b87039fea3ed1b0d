"""Streams over hit and delivery files as they arrive; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile

from clickpath.schemas import HIT_TABLE
from clickpath.streaming import hits


def day(n: int) -> dt.date:
    return dt.date(2023, 5, n)


def arrive(spark, source: str, n: int, sessions: int) -> None:
    """One file with a day's hits, all of which convert and come from one source."""
    rows = [{"session_id": f"s{n}-{i}", "row_id": 100 * n + i, "batch_date": day(n), "hit_page_path": "a.ru/?utm_source=mail",
             "event_action": "sub_call_number_click"} for i in range(sessions)]
    spark.createDataFrame(rows, HIT_TABLE).coalesce(1).write.mode("append").parquet(source)


def test_days_are_emitted_once_complete_and_closed_days_are_left_alone(spark):
    base = tempfile.mkdtemp(prefix="clickpath-stream-")
    run = lambda ended=False: sorted((r.batch_date, r.session_id, r.rate) for r in hits.run_daily_source_rates(
        spark, f"{base}/in", f"{base}/stage", f"{base}/out", f"{base}/checkpoint", ended=ended).collect())
    arrive(spark, f"{base}/in", 1, 3)
    assert run() == []
    arrive(spark, f"{base}/in", 2, 1)
    first = [(day(1), f"s1-{i}", 1.0) for i in range(3)]
    assert run() == first
    arrive(spark, f"{base}/in", 3, 2)
    # A single converting session is too little for a source to stay, so the second day is empty.
    assert run() == first and run(ended=True) == first + [(day(3), f"s3-{i}", 1.0) for i in range(2)]
    assert {r.batch_date for r in spark.read.parquet(f"{base}/stage__emitted").collect()} == {day(1), day(2), day(3)}
