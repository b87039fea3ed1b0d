"""Deliveries loaded into the history; all files are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from clickpath.schemas import HIT_TABLE, SESSION_TABLE
from clickpath.sources import history

DAY = "2023-10-02"


def listing(spark, files: list[tuple[str, int, str]]):
    rows = [(f"incoming/f1/{name}", dt.datetime(2023, 10, 3, hour), content) for name, hour, content in files]
    return spark.createDataFrame(rows, "path string, arrived_at timestamp, content string")


def daily(day: str, records: list[dict]) -> str:
    return json.dumps({day: records})


def hit(session: str | None, action: str = "view") -> dict:
    return {"session_id": session, "hit_date": DAY, "hit_number": 1, "event_action": action}


SESSIONS = (f"ga_sessions_new_{DAY}.json", 1, daily(DAY, [{"session_id": "old", "client_id": 12.5}, {"session_id": "new"}, {"session_id": "new"}]))
HITS = (f"ga_hits_new_{DAY}.json", 1, daily(DAY, [hit("new", "sub_call_number_click"), hit("old"), hit("old"), hit(None)]))
NEXT = ("ga_hits_new_2023-10-03.json", 2, daily("2023-10-03", [hit("late")]))
BROKEN = ("ga_hits_new_2023-10-04.json", 2, '{"2023-10-04": [{"session_id": "x"')
EXPECTED = {"old": (2, 3, 0, dt.date(2023, 10, 2)), "new": (2, 1, 1, dt.date(2023, 10, 2)), "quiet": (1, 0, None, dt.date(2023, 9, 30))}


@pytest.fixture
def store(spark):
    day = dt.date(2023, 9, 30)
    sessions = [{"session_id": s, "row_id": i, "batch_date": day} for i, s in enumerate(("old", "quiet"), 7)]
    hits = [{"session_id": "old", "row_id": 40, "batch_date": day, "event_action": None}] * 2
    return history.History(spark.createDataFrame(sessions, SESSION_TABLE), spark.createDataFrame(hits, HIT_TABLE),
                           tempfile.mkdtemp(prefix="clickpath-history-") + "/h")


def summary(store) -> dict:
    return {r.session_id: tuple(r)[1:] for r in history.history_summary(store).collect()}


def rows(store, kind: str) -> list:
    return sorted(map(str, store.read(kind).collect()))


def test_each_record_is_loaded_once(spark, store):
    files = listing(spark, [SESSIONS, HITS, BROKEN, ("notes.json", 1, "{}")])
    history.load_deliveries(store, files)
    assert summary(store) == EXPECTED
    ids = [r.row_id for r in store.read("hits").collect()]
    assert sorted(set(ids)) == [40, 41, 42, 43] and len(ids) == 5
    assert {r.client_id for r in store.read("sessions").collect()} == {None, "12.5"}
    before = rows(store, "hits"), rows(store, "sessions")
    history.load_deliveries(store, files)
    assert (rows(store, "hits"), rows(store, "sessions")) == before
    assert spark.read.parquet(f"{store.folder}/quarantine/hits").count() == 1
    assert [r.problem for r in spark.read.parquet(f"{store.folder}/quarantine/files").collect()] == ["malformed"]
    history.load_deliveries(store, listing(spark, [SESSIONS, HITS, NEXT]))
    assert summary(store) == {**EXPECTED, "late": (0, 1, 0, dt.date(2023, 10, 3))}
    assert len({r.row_id for r in store.read("hits").collect()}) == 5


def test_a_load_stopped_between_the_tables_is_finished(spark, store, monkeypatch):
    files, write, written = listing(spark, [SESSIONS, HITS]), history._replace_files, []

    def stop_at_hits(part, path):
        if path.endswith("/hits") and "quarantine" not in path:
            raise RuntimeError("stopped")
        written.append(path)
        write(part, path)

    monkeypatch.setattr(history, "_replace_files", stop_at_hits)
    with pytest.raises(RuntimeError, match="stopped"):
        history.load_deliveries(store, files)
    assert written and store.read("sessions").count() == 5 and store.read("hits").count() == 2
    sessions = rows(store, "sessions")
    monkeypatch.setattr(history, "_replace_files", write)
    history.load_deliveries(store, files)
    assert summary(store) == EXPECTED and rows(store, "sessions") == sessions


def test_a_later_delivery_replaces_the_earlier_one(spark, store):
    history.load_deliveries(store, listing(spark, [SESSIONS, HITS]))
    again = (HITS[0], 5, daily(DAY, [hit("new")]))
    history.load_deliveries(store, listing(spark, [SESSIONS, HITS, again]))
    assert summary(store)["new"] == (2, 1, 0, dt.date(2023, 10, 2)) and summary(store)["old"][1] == 1
