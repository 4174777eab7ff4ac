"""Live state of a session's drivers for ``applyInPandasWithState``.

State is kept by session, with an entry for each driver: Spark calls Python once for every group, which costs far more than
the few laps of one driver.

This module is pickled by value, so Python workers run it without the package
being installed on the executors; it imports nothing from the package.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

STATE_SCHEMA = T.StructType([T.StructField("drivers_json", T.StringType())])
STATE_COLUMNS = ["session_key", "driver", "lap_number", "compound", "tyre_life", "lap_seconds", "time_ms", "degradation"]
# laps numbered from (latest - WINDOW_LAPS) to the latest are kept
WINDOW_LAPS = 5
IDLE_TIMEOUT_MS = 60 * 60 * 1000


def update_driver_state(key, batches, state: GroupState):
    """Fold a session's new kept laps into its drivers' recent laps and emit the current row of each driver who set one.

    The session's state has an entry for every driver: when they were last heard of, and their laps of the last
    ``WINDOW_LAPS + 1`` lap numbers; a late lap inside that range still counts.  A driver who stays idle past the timeout
    expires, at the latest with the session's next laps; a session without any active driver is removed.
    """
    if state.hasTimedOut:
        state.remove()
        return
    now = state.getCurrentProcessingTimeMs()
    drivers = {}
    if state.exists:
        for driver, seen, laps in json.loads(state.get[0]):
            if now - seen < IDLE_TIMEOUT_MS:
                drivers[driver] = seen, {int(lap[0]): lap for lap in laps}
    heard = {}
    for pdf in batches:
        for r in pdf.itertuples(index=False):
            if r.driver not in heard:
                heard[r.driver] = drivers.get(r.driver, (now, {}))[1]
            heard[r.driver][int(r.lap_number)] = [int(r.lap_number), float(r.lap_seconds), r.compound,
                                                  None if pd.isna(r.tyre_life) else int(r.tyre_life),
                                                  None if pd.isna(r.time_ms) else int(r.time_ms)]
    rows = []
    for driver, laps in heard.items():
        top = max(laps)
        recent = {n: laps[n] for n in sorted(laps) if n >= top - WINDOW_LAPS}
        drivers[driver] = now, recent
        times = [lap[1] for lap in recent.values()]
        deg = (times[-1] - times[0]) / len(times) if len(times) >= 2 else 0.0
        last = recent[top]
        rows.append((key[0], driver, top, last[2], last[3], last[1], last[4], deg))
    state.update((json.dumps([[driver, seen, list(laps.values())] for driver, (seen, laps) in drivers.items()]),))
    state.setTimeoutDuration(IDLE_TIMEOUT_MS)
    # plain objects, so that whole numbers stay whole beside missing ones
    yield pd.DataFrame(rows, columns=STATE_COLUMNS, dtype=object)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
