"""Car telemetry samples assigned to laps by an interval join.

A lap covers the session clock interval ``[time_ms - lap_ms, time_ms)``.  The
join is an equi-join on (session, driver, minute bucket): every lap is listed
once per minute bucket its interval touches (two or three for a racing lap)
and every sample falls in exactly one bucket, so each sample meets only the
one or two laps near it, never the driver's whole session.  Both sides are
partitioned by all three keys, which spreads a session or driver with a large
share of all samples over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_COLUMNS = ["speed", "rpm", "gear", "throttle", "brake", "drs", "distance"]


def lap_intervals(typed: DataFrame) -> DataFrame:
    """(session_key, driver, lap_number, start_ms, end_ms) of timed laps."""
    return typed.where(F.col("lap_ms").isNotNull() & F.col("time_ms").isNotNull()).select(
        "session_key", "driver", "lap_number",
        (F.col("time_ms") - F.col("lap_ms")).alias("start_ms"),
        F.col("time_ms").alias("end_ms"),
    )


def lap_telemetry(samples: DataFrame, typed: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Each sample with the lap whose interval holds it; the higher lap wins on overlap.

    Repeated samples count once; uncovered samples are dropped.
    """
    b = F.lit(int(bucket_ms))
    laps = lap_intervals(typed).where(F.col("end_ms") > F.col("start_ms"))
    laps = laps.withColumn(
        "bucket", F.explode(F.sequence(F.floor(F.col("start_ms") / b), F.floor((F.col("end_ms") - 1) / b)))
    )
    s = samples.withColumn("bucket", F.floor(F.col("session_time_ms") / b))
    keys = ["session_key", "driver", "bucket"]
    # laps come partitioned by session alone; without this, the samples would follow them
    j = s.repartition(*keys).join(laps.repartition(*keys), keys).where(
        (F.col("session_time_ms") >= F.col("start_ms")) & (F.col("session_time_ms") < F.col("end_ms"))
    )
    picked = j.groupBy("session_key", "driver", "bucket", "session_time_ms").agg(
        F.max_by(F.struct("lap_number", *SAMPLE_COLUMNS), "lap_number").alias("s")
    )
    return picked.select(
        "session_key", "driver", F.col("s.lap_number").alias("lap_number"), "session_time_ms",
        *[F.col(f"s.{c}").alias(c) for c in SAMPLE_COLUMNS],
    )


def lap_car_profile(assigned: DataFrame) -> DataFrame:
    """Speed, throttle, braking, open flap and gear changes of every lap with samples from ``lap_telemetry``.

    Throttle values outside 0 to 100 are sensor glitches and do not count; each sample has the same weight.
    """
    lap = ["session_key", "driver", "lap_number"]
    shifted = F.col("gear") != F.lag("gear").over(Window.partitionBy(*lap).orderBy("session_time_ms"))
    return assigned.withColumn("shifted", shifted).groupBy(*lap).agg(
        F.count("*").alias("samples"), F.max("speed").alias("top_speed"), F.avg("speed").alias("mean_speed"),
        F.avg(F.when(F.col("throttle").between(0, 100), F.col("throttle"))).alias("mean_throttle"),
        (F.count_if("brake") / F.count("*")).alias("brake_share"), (F.count_if(F.col("drs").between(10, 14)) / F.count("*")).alias("drs_share"),
        F.count_if("shifted").alias("gear_changes"))
