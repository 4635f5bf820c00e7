"""Erased users are gone from every table, and stay out."""

from __future__ import annotations

import pytest

from demolens.sources.erasable import ErasableTables

SIGHTINGS = [(1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, None), (None, "c")]
RECORD = {("labels", 3, 1, 1, 2), ("sightings", 6, 2, 1, 4)}


def loaded(spark, folder):
    store = ErasableTables(spark, str(folder))
    sightings = spark.createDataFrame(SIGHTINGS, "uid long, app string")
    labels = spark.createDataFrame([(1, "18"), (2, "25"), (4, "65")], "uid long, label string")
    store.load("sightings", sightings)
    store.load("labels", labels)
    return store, sightings, spark.createDataFrame([(1,), (1,), (99,), (None,)], "uid long")


def rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_erased_users_stay_out(spark, tmp_path):
    store, sightings, asked = loaded(spark, tmp_path)
    assert set(rows(store.erase("first", asked))) == RECORD
    left = sorted([r for r in SIGHTINGS if r[0] != 1], key=str)
    assert rows(store.read("sightings")) == left and store.superseded() == []
    assert {r.rows_erased for r in store.erase("second", asked).collect()} == {0}
    store.load("sightings", sightings)
    assert rows(store.read("sightings")) == left
    assert set(rows(store.record("first"))) == RECORD


def test_a_stopped_erasure_is_finished_by_the_next_run(spark, tmp_path, monkeypatch):
    store, _, asked = loaded(spark, tmp_path)
    enter, calls = store._enter, []

    def stop(*args):
        calls.append(args)
        if len(calls) == 3:
            raise KeyboardInterrupt
        enter(*args)

    monkeypatch.setattr(store, "_enter", stop)
    with pytest.raises(KeyboardInterrupt):
        store.erase("first", asked)
    again = ErasableTables(spark, str(tmp_path))
    assert set(rows(again.erase("first", asked.limit(0)))) == RECORD
    assert all(r.uid != 1 for t in ("sightings", "labels") for r in again.read(t).collect())
    # The versions of the stopped run are its own to delete.
    assert len(again.superseded()) == 2
