"""Live jobs: what a late lap may change."""

import uuid

import pandas as pd

from lapwise.sources.store import Store
from lapwise.streaming.live import BUCKETS, merge_session_folders, merge_sessions
from lapwise.streaming.state import IDLE_TIMEOUT_MS, update_driver_state


def test_a_late_lap_never_replaces_a_newer_state(spark):
    """After a driver's state expired, a late lap starts a new one; the stored row of the later lap stays."""
    sink = Store(spark).path("late-laps", uuid.uuid4().hex[:8])
    schema = "session_key string, driver string, lap_number int, lap_seconds double"
    key = ["session_key", "driver"]
    merge_sessions(spark.createDataFrame([("A", "AAA", 20, 90.0), ("A", "BBB", 3, 91.0)], schema), sink, key, highest="lap_number")
    merge_sessions(spark.createDataFrame([("A", "AAA", 12, 95.0), ("A", "BBB", 3, 92.0)], schema), sink, key, highest="lap_number")
    rows = spark.read.parquet(sink).orderBy("driver").select("driver", "lap_number", "lap_seconds").collect()
    assert [tuple(r) for r in rows] == [("AAA", 20, 90.0), ("BBB", 3, 92.0)]


def test_folders_of_a_live_table_do_not_grow_with_its_sessions(spark):
    sink = Store(spark).path("many-sessions", uuid.uuid4().hex[:8])
    laps = spark.range(3 * BUCKETS).selectExpr("concat('S', id) session_key", "'AAA' driver", "1 lap_number")
    for _ in range(2):  # the same laps twice count once
        assert len(merge_sessions(laps, sink, ["session_key", "driver", "lap_number"])) <= BUCKETS
    stored = spark.read.parquet(sink)
    assert stored.count() == 3 * BUCKETS and len(stored.inputFiles()) <= BUCKETS


def test_a_session_folder_gets_one_file(spark):
    sink = Store(spark).path("session-folders", uuid.uuid4().hex[:8])
    for first in (1, 4):  # the second batch repeats laps of the first
        laps = spark.range(first, first + 6, numPartitions=3).selectExpr("concat('S', id % 2) session_key", "'AAA' driver", "int(id) lap_number")
        merge_session_folders(laps, sink, ["session_key", "driver", "lap_number"])
    stored = spark.read.parquet(sink)
    assert sorted(r["lap_number"] for r in stored.collect()) == list(range(1, 10)) and len(stored.inputFiles()) == 2


class _State:
    """What ``update_driver_state`` uses of a group state, with a clock set by the test."""

    hasTimedOut, exists, now = False, False, 0

    def getCurrentProcessingTimeMs(self):
        return self.now

    def update(self, value):
        self.get, self.exists = value, True

    def setTimeoutDuration(self, ms):
        self.timeout = ms


def test_drivers_of_a_session_share_its_state_and_expire_alone():
    columns = ["session_key", "driver", "lap_number", "lap_seconds", "compound", "tyre_life", "time_ms"]
    state = _State()

    def send(*laps):
        frame = pd.DataFrame([("S", driver, n, seconds, "SOFT", None, 1000 * n) for driver, n, seconds in laps], columns=columns)
        (out,) = update_driver_state(("S",), iter([frame]), state)
        return {r.driver: (r.lap_number, r.degradation) for r in out.itertuples()}

    assert send(("AAA", 1, 90.0), ("AAA", 2, 92.0), ("BBB", 1, 91.0)) == {"AAA": (2, 1.0), "BBB": (1, 0.0)}
    state.now = IDLE_TIMEOUT_MS - 1
    assert send(("AAA", 3, 93.0)) == {"AAA": (3, 1.0)}
    state.now = IDLE_TIMEOUT_MS  # BBB has been idle for the whole timeout, AAA has not
    assert send(("AAA", 4, 94.0), ("BBB", 2, 95.0)) == {"AAA": (4, 1.0), "BBB": (2, 0.0)}
