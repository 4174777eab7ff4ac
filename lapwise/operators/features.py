"""Training tables: race laps, pit labels and features, label codes and lap sequences.

Per-driver windows are partitioned by (race, driver) and cross-driver ranks by
(race, lap_number); both stay inside one race, whose size is bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.operators.laps import dry
from lapwise.operators.splits import ranked_within

DEFAULT_TRACK_TEMP = 30.0
DEFAULT_AIR_TEMP = 25.0
RACE_SUFFIX = "_Race"

PIT_FEATURES = ["tire_age", "tire_compound", "lap_number", "race_progress", "position", "track_temp", "air_temp",
                "degradation_rate", "lap_time"]
SEQUENCE_FEATURES = ["lap_number", "tyre_life", "track_temp", "air_temp", "compound_code", "driver_code",
                     "race_code", "prev_in_race"]


def median_weather(valid: DataFrame, weather: DataFrame) -> DataFrame:
    """Per session with valid laps: median track and air temperature, defaults when none."""
    sessions = valid.select("session_key").distinct()
    med = weather.groupBy("session_key").agg(
        F.median("track_temp").alias("_tt"), F.median("air_temp").alias("_at")
    )
    return sessions.join(med, "session_key", "left").select(
        "session_key",
        F.coalesce("_tt", F.lit(DEFAULT_TRACK_TEMP)).alias("track_temp"),
        F.coalesce("_at", F.lit(DEFAULT_AIR_TEMP)).alias("air_temp"),
    )


def race_of(session_key) -> F.Column:
    """Race tag of a race session key (``..._Race`` without the suffix); NULL otherwise."""
    k = F.col(session_key) if isinstance(session_key, str) else session_key
    return F.when(k.endswith(RACE_SUFFIX), F.regexp_replace(k, F.lit(RACE_SUFFIX + "$"), F.lit("")))


def training_laps(valid: DataFrame, medians: DataFrame) -> DataFrame:
    """Valid laps of race sessions tagged by race, with the race's median temperatures."""
    races = valid.where(F.col("session_key").endswith(RACE_SUFFIX))
    j = races.join(medians, "session_key", "left")
    return j.select(
        race_of("session_key").alias("race"),
        "driver", "lap_number", "lap_seconds", "compound", "tyre_life", "stint",
        F.coalesce("track_temp", F.lit(DEFAULT_TRACK_TEMP)).alias("track_temp"),
        F.coalesce("air_temp", F.lit(DEFAULT_AIR_TEMP)).alias("air_temp"),
    )


def pit_labels(laps: DataFrame, horizon: int = 5) -> DataFrame:
    """1 when a higher stint than any so far starts within the next ``horizon`` rows."""
    w = Window.partitionBy("race", "driver").orderBy("lap_number")
    ahead = F.max("stint").over(w.rowsBetween(1, horizon))
    so_far = F.max("stint").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    label = F.when(F.coalesce(ahead > so_far, F.lit(False)), 1).otherwise(0)
    return dry(laps).select("race", "driver", "lap_number", label.alias("should_pit"))


def pit_features(laps: DataFrame, horizon: int = 5, min_rows: int = 10, skip_first: int = 5,
                 skip_last: int = 3) -> DataFrame:
    """Nine features per eligible dry lap and the look-ahead pit label.

    Rank, race progress and trailing degradation see all dry laps; the
    eligibility filters (driver row count, first and last rows, non-positive
    times) apply last.
    """
    d = dry(laps)
    wd = Window.partitionBy("race", "driver").orderBy("lap_number")
    wl = Window.partitionBy("race", "lap_number").orderBy("lap_seconds", "driver")
    prior = wd.rowsBetween(-5, -1)
    t = F.col("lap_seconds")
    n_prior = F.count(t).over(prior)
    deg = F.when(n_prior >= 3, (F.last(t, ignorenulls=True).over(prior) - F.first(t, ignorenulls=True).over(prior)) / n_prior).otherwise(0.0)
    ahead = F.max("stint").over(wd.rowsBetween(1, horizon))
    so_far = F.max("stint").over(wd.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    f = d.select(
        "race", "driver", "lap_number", "stint",
        F.col("tyre_life").alias("tire_age"),
        F.col("compound").alias("tire_compound"),
        (F.col("lap_number") / F.max("lap_number").over(Window.partitionBy("race"))).alias("race_progress"),
        F.row_number().over(wl).alias("position"),
        F.coalesce("track_temp", F.lit(DEFAULT_TRACK_TEMP)).alias("track_temp"),
        F.coalesce("air_temp", F.lit(DEFAULT_AIR_TEMP)).alias("air_temp"),
        deg.alias("degradation_rate"),
        t.alias("lap_time"),
        F.when(F.coalesce(ahead > so_far, F.lit(False)), 1).otherwise(0).alias("should_pit"),
        F.row_number().over(wd).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy("race", "driver")).alias("_n"),
    )
    f = f.where(
        (F.col("_n") >= min_rows)
        & (F.col("_rn") > skip_first)
        & (F.col("_rn") <= F.col("_n") - skip_last)
        & (F.col("lap_time") > 0)
    )
    return f.select("race", "driver", "lap_number", *[c for c in PIT_FEATURES if c != "lap_number"], "should_pit")


CODED = ("compound", "driver", "race")


def label_codes(laps: DataFrame) -> DataFrame:
    """(column_name, value, code): distinct non-null compounds, drivers and races, each numbered from 0 in byte order."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in CODED]))
    distinct = laps.select(*CODED).distinct().select(values.alias("v")).select("v.*").where("value is not null").distinct()
    ranked = ranked_within(distinct, ["column_name"], ["value"])
    return ranked.select("column_name", "value", (F.col("_rank") - 1).cast("int").alias("code"))


def encode(df: DataFrame, codes: DataFrame, unseen: int | None = None) -> DataFrame:
    """``df`` with compound_code, driver_code and race_code; values that ``codes`` lacks get ``unseen``.

    Codes are looked up for the distinct combinations, so laps are never partitioned by one of a few compounds.
    """
    combinations = df.select(*[F.col(c).alias(f"_{c}") for c in CODED]).distinct()
    for c in CODED:
        own = codes.where(F.col("column_name") == c).select(F.col("value").alias(f"_{c}"), F.col("code").alias(f"{c}_code"))
        combinations = combinations.join(own, f"_{c}", "left")
    same = [df[c].eqNullSafe(combinations[f"_{c}"]) for c in CODED]
    out = df.join(combinations, same, "left").drop(*[f"_{c}" for c in CODED])
    return out.withColumns({f"{c}_code": F.coalesce(f"{c}_code", F.lit(unseen).cast("int")) for c in CODED})


def previous_lap(clean: DataFrame) -> DataFrame:
    """Previous kept lap time within the stint and within the race, else the lap's own."""
    w_race = Window.partitionBy("session_key", "driver").orderBy("lap_number")
    w_stint = Window.partitionBy("session_key", "driver", "stint").orderBy("lap_number")
    t = F.col("lap_seconds")
    return clean.select(
        "session_key", "driver", "lap_number", "stint", "lap_seconds",
        F.coalesce(F.lag(t).over(w_stint), t).alias("prev_in_stint"),
        F.coalesce(F.lag(t).over(w_race), t).alias("prev_in_race"),
    )


def sequence_rows(clean_prev: DataFrame, training: DataFrame) -> DataFrame:
    """IQR-clean race laps with previous-lap times and race medians, ready for encoding."""
    c = clean_prev.where(F.col("session_key").endswith(RACE_SUFFIX)).withColumn("race", race_of("session_key"))
    t = training.select("race", "driver", "lap_number", "tyre_life", "track_temp", "air_temp", "compound")
    return c.join(t, ["race", "driver", "lap_number"])


def lap_sequences(rows: DataFrame, codes: DataFrame | None = None, length: int = 10) -> DataFrame:
    """Sliding windows of ``length`` laps x 8 features; the target is the next lap's time.

    Codes number the distinct values of the input in byte order unless given.
    Rows with a NULL feature are removed before the windows are formed.
    """
    if codes is None:
        codes = label_codes(rows)
    r = encode(rows, codes)
    for c in SEQUENCE_FEATURES:
        r = r.where(F.col(c).isNotNull())
    vec = F.array(*[F.col(c).cast("double") for c in SEQUENCE_FEATURES])
    w = Window.partitionBy("race", "driver").orderBy("lap_number").rowsBetween(-length, -1)
    r = r.withColumn("window", F.collect_list(vec).over(w))
    r = r.where(F.size("window") == length)
    return r.select("race", "driver", "lap_number", "window", F.col("lap_seconds").alias("target"),
                    F.col("prev_in_race"))


def ordered_split(sequences: DataFrame, shares=(0.7, 0.15)) -> DataFrame:
    """First floor(0.7 n) sequences train, next floor(0.15 n) validation, rest test.

    The order is driver, race, lap number over the whole table; ranks come from
    ``ranked_within``, so no single task sorts everything.
    """
    r = ranked_within(sequences, [], ["driver", "race", "lap_number"])
    n = F.col("_n")
    train_end = F.floor(n * F.lit(shares[0]))
    val_end = train_end + F.floor(n * F.lit(shares[1]))
    split = F.when(F.col("_rank") <= train_end, "train").when(F.col("_rank") <= val_end, "validation").otherwise("test")
    return r.withColumn("split", split).drop("_rank", "_n")
