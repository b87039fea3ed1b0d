"""The incremental feature table equals a full build for each day, whatever days are merged together."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from clickpath.operators.features import build_features
from clickpath.plans import incremental
from clickpath.schemas import HIT_TABLE, SESSION_TABLE

from sql_rows import sf_dir


def made_up_history(spark):
    """Six days of visits made up for the test: sources rise above the pruning limit, fall below it and share an alias."""
    hits, sessions, row = [], [], 0
    sources = ["mail", "google", "google_poisk", "blog", None]
    for day in range(1, 7):
        for i in range(12):
            # Some sessions get rows on several days; conversions come and thin out again.
            sid, source = f"s{(day * 5 + i) % 30}", sources[(i + day // 3) % 5]
            acts = (i + day) % 3 == 0 or (source == "blog" and day == 4)
            page = f"a.ru/cars/all/kia/m{i % 3}?x=1" + (f"&utm_source={source}" if source else "")
            hits.append({"session_id": sid, "row_id": row, "batch_date": dt.date(2023, 5, day), "hit_page_path": page,
                         "event_action": "sub_call_number_click" if acts else "view"})
            sessions.append({"session_id": sid, "row_id": row, "batch_date": dt.date(2023, 5, day), "client_id": sid})
            row += 1
    sessions.append({"session_id": "no hits", "row_id": row, "batch_date": dt.date(2023, 5, 3)})
    return spark.createDataFrame(sessions, SESSION_TABLE), spark.createDataFrame(hits, HIT_TABLE)


def first_days(spark, n_days: int):
    sessions, hits = (spark.read.parquet(os.path.join(sf_dir("odd"), f"{name}.parquet")) for name in ("ga_sessions", "ga_hits"))
    last = [r[0] for r in hits.select("batch_date").distinct().orderBy("batch_date").limit(n_days).collect()][-1]
    return sessions.where(F.col("batch_date") <= last), hits.where(F.col("batch_date") <= last)


def full_builds(sessions, hits) -> dict:
    """Each session's row of the full build over everything exported up to its last day."""
    table: dict = {}
    days = sorted({r[0] for r in sessions.select("batch_date").union(hits.select("batch_date")).distinct().collect()})
    for day in days:
        up_to = [rows.where(F.col("batch_date") <= day) for rows in (sessions, hits)]
        touched = {r[0] for rows in up_to for r in rows.where(F.col("batch_date") == day).select("session_id").collect()}
        table |= {r.session_id: (day, r.is_action, r.features) for r in build_features(*up_to).collect() if r.session_id in touched}
    return table


def rows_of(table) -> dict:
    rows = table.collect()
    assert len({r.session_id for r in rows}) == len(rows)
    return {r.session_id: (r.last_batch_date, r.is_action, r.features) for r in rows}


def assert_same(got: dict, want: dict) -> None:
    assert set(got) == set(want)
    for sid, (day, label, features) in want.items():
        assert got[sid] == (day, label, pytest.approx(features)), sid


def new_table() -> tuple[str, str]:
    return f"features_{uuid.uuid4().hex[:8]}", os.path.join(tempfile.mkdtemp(prefix="clickpath-incr-"), "table")


@pytest.fixture(scope="module")
def built_daily(spark):
    return full_builds(*made_up_history(spark))


@pytest.mark.parametrize("days_per_merge", [4, 92])
def test_merged_days_equal_full_builds(spark, built_daily, days_per_merge):
    sources = [{key for key in features if key.startswith("src__")} for _, _, features in built_daily.values()]
    assert set.union(*sources) >= {"src__google", "src__mail"}
    merged = incremental.merge_new_days(spark, *new_table(), *made_up_history(spark), days_per_merge=days_per_merge)
    assert_same(rows_of(merged), built_daily)


def test_merged_days_with_odd_rows(spark):
    sessions, hits = first_days(spark, 4)
    assert_same(rows_of(incremental.merge_new_days(spark, *new_table(), sessions, hits, days_per_merge=3)), full_builds(sessions, hits))


def test_a_stopped_merge_is_finished_by_the_next_run(spark, built_daily, monkeypatch):
    sessions, hits = made_up_history(spark)
    table, built, merges = new_table(), [], incremental.features_of_touched
    stop_at = dt.date(2023, 5, 4)

    def stopping(sessions, hits, days, before, settings):
        rows, masses = merges(sessions, hits, days, before, settings)
        built.append(days[0])
        # The feature rows get merged, but their masses can't be written.
        return rows, masses.select(F.raise_error(F.lit("stopped")).alias("mass")) if days[0] == stop_at else masses

    monkeypatch.setattr(incremental, "features_of_touched", stopping)
    with pytest.raises(Exception, match="stopped"):
        incremental.merge_new_days(spark, *table, sessions, hits, days_per_merge=1)
    stop_at = None
    finished = rows_of(incremental.merge_new_days(spark, *table, sessions, hits, days_per_merge=1))
    assert [d.day for d in built] == [1, 2, 3, 4, 4, 5, 6]
    assert_same(finished, built_daily)
    assert rows_of(incremental.merge_new_days(spark, *table, sessions, hits)) == finished and len(built) == 7


def test_no_rows_give_an_empty_table(spark):
    sessions, hits = (rows.limit(0) for rows in made_up_history(spark))
    assert incremental.merge_new_days(spark, *new_table(), sessions, hits).count() == 0


def test_daily_features_equal_single_day_runs(spark):
    sessions, hits = made_up_history(spark)
    daily = build_features(sessions, hits, batch_keys=["batch_date"])
    got = sorted((str(r.batch_date), r.session_id, r.is_action, tuple(sorted(r.features.items()))) for r in daily.collect())
    want = []
    for day in sorted({r[0] for r in sessions.select("batch_date").distinct().collect()}):
        one = build_features(sessions.where(F.col("batch_date") == day), hits.where(F.col("batch_date") == day))
        want += [(str(day), r.session_id, r.is_action, tuple(sorted(r.features.items()))) for r in one.collect()]
    assert got == sorted(want) and any(key.startswith("src__") for *_, features in got for key, _ in features)
