"""Declared schemas of the raw exports and of the typed tables.

Readers never infer schemas: raw files are read with these declarations, so a
malformed file shows up as NULLs and validation flags, not as a changed type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw lap export, one row per lap per driver (durations as text, counters as doubles).
RAW_LAPS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("lap_time", T.StringType()),
        T.StructField("lap_number", T.DoubleType()),
        T.StructField("stint", T.DoubleType()),
        T.StructField("tyre_life", T.DoubleType()),
        T.StructField("compound", T.StringType()),
        T.StructField("track_status", T.StringType()),
        T.StructField("is_personal_best", T.BooleanType()),
        T.StructField("is_accurate", T.BooleanType()),
        T.StructField("pit_in_time", T.StringType()),
        T.StructField("pit_out_time", T.StringType()),
        T.StructField("lap_start_date", T.TimestampType()),
    ]
)

# Raw weather export, about one reading a minute.
RAW_WEATHER = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("air_temp", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("rainfall", T.BooleanType()),
        T.StructField("track_temp", T.DoubleType()),
        T.StructField("wind_direction", T.IntegerType()),
        T.StructField("wind_speed", T.DoubleType()),
    ]
)

# CSV exports use the exporter's CamelCase header names; values map in this order
# onto RAW_LAPS / RAW_WEATHER (without source_file, which comes from the path).
CSV_LAP_HEADERS = [
    "Time", "Driver", "LapTime", "LapNumber", "Stint", "TyreLife", "Compound",
    "TrackStatus", "IsPersonalBest", "IsAccurate", "PitInTime", "PitOutTime", "LapStartDate",
]
CSV_WEATHER_HEADERS = [
    "Time", "AirTemp", "Humidity", "Pressure", "Rainfall", "TrackTemp", "WindDirection", "WindSpeed",
]

TYPED_LAP_COLUMNS = [
    "session_key", "driver", "lap_number", "time_ms", "lap_ms", "stint", "tyre_life",
    "compound", "track_status", "is_personal_best", "is_accurate", "pit_in_ms", "pit_out_ms", "valid",
]

WEATHER_COLUMNS = [
    "session_key", "time_ms", "air_temp", "track_temp", "humidity", "pressure",
    "rainfall", "wind_direction", "wind_speed",
]

# Tyre compounds the timing feed knows; the first three are the dry ones.
COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")
DRY_COMPOUNDS = ("SOFT", "MEDIUM", "HARD")
WET_COMPOUNDS = ("INTERMEDIATE", "WET")
