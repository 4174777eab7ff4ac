"""Raw CSV exports read with declared schemas; the session comes from the folder name."""

import os
import tempfile

from lapwise.sources.raw import read_lap_csv, read_weather_csv, typed_laps, typed_weather

# made-up export rows for the test, in the exporter's CamelCase CSV layout
LAP_CSV = """Time,Driver,LapTime,LapNumber,Stint,TyreLife,Compound,TrackStatus,IsPersonalBest,IsAccurate,PitInTime,PitOutTime,LapStartDate
0 days 01:02:03.456000,AAA,0 days 00:01:29.504000,1.0,1.0,1.0,SOFT,1,False,True,,,2026-04-05 14:00:00
0 days 01:03:33.000000,AAA,1:30.100,2.0,1.0,2.0,SOFT,1,False,True,,,2026-04-05 14:01:30
0 days 01:03:33.000000,AAA,1:30.100,2.0,1.0,2.0,SOFT,1,False,True,,,2026-04-05 14:01:30
0 days 01:05:00.000000,BBB,,1.0,,,,1,,,0 days 01:05:00.000000,,2026-04-05 14:03:30
"""
WEATHER_CSV = """Time,AirTemp,Humidity,Pressure,Rainfall,TrackTemp,WindDirection,WindSpeed
0 days 00:00:37.868000,31.7,33.6,993.9,False,39.4,141,1.5
0 days 00:00:37.868000,31.7,33.6,993.9,False,39.4,141,1.5
"""


def _write(root, key, name, text):
    d = os.path.join(root, "raw", key)
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, name), "w") as f:
        f.write(text)


def test_csv_exports(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(root, "2026_Test_Grand_Prix_Race", "lap_times.csv", LAP_CSV)
    _write(root, "2026_Test_Grand_Prix_Race", "weather.csv", WEATHER_CSV)
    laps = typed_laps(read_lap_csv(spark, os.path.join(root, "raw", "*", "lap_times.csv")))
    rows = {(r["driver"], r["lap_number"]): r for r in laps.collect()}
    assert len(rows) == 3
    first = rows[("AAA", 1)]
    assert first["session_key"] == "2026_Test_Grand_Prix_Race"
    assert first["lap_ms"] == 89504 and first["time_ms"] == 3723456 and first["valid"]
    assert rows[("AAA", 2)]["lap_ms"] is None and not rows[("AAA", 2)]["valid"]
    untimed = rows[("BBB", 1)]
    assert untimed["lap_ms"] is None and untimed["stint"] is None and untimed["pit_in_ms"] == 3900000
    assert not untimed["valid"]
    w = typed_weather(read_weather_csv(spark, os.path.join(root, "raw", "*", "weather.csv"))).collect()
    assert len(w) == 1 and w[0]["time_ms"] == 37868 and w[0]["session_key"] == "2026_Test_Grand_Prix_Race"
