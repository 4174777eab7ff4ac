"""New sessions, restarts, early stopping and decision bodies."""

import pytest
from pyspark.sql import functions as F

from lapwise.functions.keys import key_from_path
from lapwise.models.pit_classifier import best_round
from lapwise.operators.states import parsed_decision_fields
from lapwise.plans import storage
from lapwise.sources.store import Store


@pytest.fixture()
def exports(spark, sf01, tmp_path):
    """A data folder to which the sessions of the given table arrive one by one."""
    laps = spark.read.parquet(f"{sf01}/lap_times.parquet")
    keys = sorted(r[0] for r in laps.select(key_from_path("source_file")).distinct().collect() if r[0])
    spark.read.parquet(f"{sf01}/race_sessions.parquet").write.parquet(f"{tmp_path}/race_sessions.parquet")

    def arrive(key, change=None):
        for name in ("lap_times", "weather"):
            rows = spark.read.parquet(f"{sf01}/{name}.parquet").where(key_from_path("source_file") == key)
            (change(rows) if change and name == "lap_times" else rows).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    return str(tmp_path), keys, arrive


def _stamps(store):
    return {r["session_key"]: r["processed_at"] for r in storage.current_catalog(store).collect()}


def test_sessions_that_arrive_later_are_processed(spark, exports, tmp_path):
    data, keys, arrive = exports
    store = Store(spark, f"{tmp_path}/store")
    arrive(keys[0])
    storage.process(spark, data, store=store)
    first = _stamps(store)
    assert set(first) == {keys[0]}
    arrive(keys[1])
    storage.process(spark, data, store=store)
    second = _stamps(store)
    assert set(second) == set(keys[:2]) and second[keys[0]] == first[keys[0]]


def test_a_stop_between_two_writes_is_made_good(spark, exports, tmp_path, monkeypatch):
    data, keys, arrive = exports
    store = Store(spark, f"{tmp_path}/store")
    arrive(keys[0])

    def stop(raw):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(storage, "typed_weather", stop)
        with pytest.raises(RuntimeError):
            storage.process(spark, data, store=store)
    storage.process(spark, data, store=store)
    assert set(_stamps(store)) == {keys[0]}


def test_a_session_without_kept_laps_is_processed_once_and_not_listed(spark, exports, tmp_path):
    data, keys, arrive = exports
    store = Store(spark, f"{tmp_path}/store")
    arrive(keys[0])
    arrive(keys[1], lambda laps: laps.withColumn("lap_time", F.lit(None).cast("string")))
    for _ in range(2):
        storage.process(spark, data, store=store)
    assert set(_stamps(store)) == {keys[0]}
    assert storage.read_catalog_entries(store).count() == 2


def _tables(store):
    names = ("typed/laps", "typed/weather", "quarantine/laps", "typed/stints", "processed/laps", "processed/degradation", "processed/pit_windows")
    return {n: sorted(map(repr, storage.stored_rows(store, n).collect())) for n in names}


def test_only_corrected_sessions_are_processed_again(spark, exports, tmp_path):
    data, keys, arrive = exports
    store = Store(spark, f"{tmp_path}/store")
    for key in keys[:2]:
        arrive(key)
    storage.process(spark, data, store=store)
    before = _stamps(store)
    laps = spark.read.parquet(f"{data}/lap_times.parquet")
    corrected = f"{tmp_path}/corrected"
    late = (key_from_path("source_file") == keys[1]) & (F.col("lap_number") > 5)
    laps.where(~late).union(laps.limit(7)).orderBy(F.desc("time")).write.parquet(f"{corrected}/lap_times.parquet")
    for name in ("weather", "race_sessions"):
        spark.read.parquet(f"{data}/{name}.parquet").write.parquet(f"{corrected}/{name}.parquet")

    told = {r["session_key"]: (r["changed"], r["laps_before"], r["laps_after"]) for r in storage.refresh_sessions(spark, corrected, store).collect()}
    assert [told[k][0] for k in keys[:2]] == [False, True] and told[keys[1]][2] < told[keys[1]][1]
    after = _stamps(store)
    assert {k for k in keys[:2] if before.get(k) != after.get(k)} == {keys[1]}
    alone = Store(spark, f"{tmp_path}/alone")
    storage.process(spark, corrected, store=alone)
    assert _tables(store) == _tables(alone)
    entries = storage.read_catalog_entries(store).count()
    storage.process(spark, corrected, store=store)
    assert storage.read_catalog_entries(store).count() == entries and storage.unused_runs(store) == []
    storage.process(spark, corrected, force=True, store=store)
    assert storage.read_catalog_entries(store).count() == entries + 2 and len(storage.unused_runs(store)) == 2


@pytest.mark.parametrize("table", ["typed/laps", "processed/laps", "processed/pit_windows"])
def test_a_stop_never_mixes_two_exports(spark, exports, tmp_path, monkeypatch, table):
    """A run that stops while it writes ``table`` leaves every table as it was."""
    data, keys, arrive = exports
    store = Store(spark, f"{tmp_path}/store")
    arrive(keys[0])
    storage.process(spark, data, store=store)
    before = _tables(store)
    arrive(keys[0], lambda laps: laps.withColumn("lap_number", F.col("lap_number") + 100))
    write = storage._write_run

    def stopping(store, rows, name, run):
        out = write(store, rows, name, run)
        if name == table:
            raise RuntimeError("stopped")
        return out

    with monkeypatch.context() as m:
        m.setattr(storage, "_write_run", stopping)
        with pytest.raises(RuntimeError):
            storage.process(spark, data, store=store)
    assert _tables(store) == before
    storage.process(spark, data, store=store)
    assert len(_tables(store)["typed/laps"]) == 2 * len(before["typed/laps"])


def test_a_run_keeps_a_session_in_one_file(spark, exports, tmp_path):
    data, keys, arrive = exports
    store = Store(spark, f"{tmp_path}/store")
    for key in keys[:2]:
        arrive(key)
    laps = storage.stored_rows(storage.process(spark, data, store=store), "typed/laps")
    again = storage._write_run(store, laps.repartition(4), "typed/laps", "again")
    files = again.select("session_key", F.input_file_name()).distinct()
    assert sorted(r[0] for r in files.collect()) == sorted(keys[:2])
    assert again.count() == laps.count()


def test_sessions_without_weather_or_kept_laps(spark, exports, tmp_path):
    data, keys, arrive = exports
    arrive(keys[0], lambda laps: laps.withColumn("lap_time", F.lit(None).cast("string")))
    bare = f"{tmp_path}/bare"
    for name in ("lap_times", "race_sessions"):
        spark.read.parquet(f"{data}/{name}.parquet").write.parquet(f"{bare}/{name}.parquet")
    spark.read.parquet(f"{data}/weather.parquet").limit(0).write.parquet(f"{bare}/weather.parquet")
    store = storage.process(spark, bare, store=Store(spark, f"{tmp_path}/store"))
    assert storage.processed_sessions(store).count() == storage.current_catalog(store).count() == storage.reload_pit_windows(store).count() == 0
    assert storage.stored_rows(store, "typed/laps").count() > 0 and storage.reload_stints(store).count() > 0


def test_best_round_waits_for_its_patience():
    assert best_round([5, 4, 3, 4, 4, 2], 3) == (6, False)
    assert best_round([5, 4, 3, 4, 4, 4, 2], 3) == (3, True)
    assert best_round([5], 3) == (1, False)


def test_a_decision_is_one_object_between_white_space(spark):
    bodies = ['\n\t {"decision":"pit"} \r\n', '{"decision":"pit"} {"a":1}', '{"decision":"pit"},{"a":1}', '{"decision":"pit"} so', '["pit"]', "", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    ok, decision, *_ = parsed_decision_fields(F.col("body"))
    assert [tuple(r) for r in rows.select("i", ok, decision).orderBy("i").collect()] == [(0, True, "pit")] + [(i, False, None) for i in range(1, 7)]
