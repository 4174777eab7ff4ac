"""Long-run pace analysis: consecutive runs, fuel correction, fits and pit-loss curves.

Practice sessions come in runs of consecutive accurate laps.  The longest run
of each driver is fuel-corrected (a lighter car is faster, so burnt fuel is
added back as time) and fitted with a least-squares line whose slope is the
tyre degradation per lap.  The loss curve and break-even lap then say after how
many laps the accumulated wear costs as much as a pit stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN_KEYS = ["session_key", "driver"]


def consecutive_runs(typed: DataFrame) -> DataFrame:
    """Blocks of consecutive lap numbers among accurate timed laps, per stint and compound.

    The island key is ``lap_number - row_number()``: it is constant exactly
    while lap numbers step by one.
    """
    keys = ["session_key", "driver", "stint", "compound"]
    laps = typed.where(
        (F.col("is_accurate") == F.lit(True))
        & F.col("lap_ms").isNotNull()
        & F.col("stint").isNotNull()
        & F.col("compound").isNotNull()
    )
    w = Window.partitionBy(*keys).orderBy("lap_number")
    laps = laps.withColumn("_island", F.col("lap_number") - F.row_number().over(w))
    return (
        laps.groupBy(*keys, "_island")
        .agg(
            F.min("lap_number").alias("start_lap"),
            F.max("lap_number").alias("end_lap"),
            F.count(F.lit(1)).cast("int").alias("n_laps"),
        )
        .drop("_island")
    )


def longest_run(blocks: DataFrame) -> DataFrame:
    """Each driver's block with the most laps; ties to the smallest stint, compound, start lap."""
    order = F.struct((-F.col("n_laps")).alias("a"), F.col("stint").alias("b"), F.col("compound").alias("c"),
                     F.col("start_lap").alias("d"))
    best = blocks.groupBy(*RUN_KEYS).agg(
        F.min_by(F.struct("stint", "compound", "start_lap", "end_lap", "n_laps"), order).alias("r")
    )
    return best.select(*RUN_KEYS, "r.stint", "r.compound", "r.start_lap", "r.end_lap", "r.n_laps")


def select_runs(typed: DataFrame, longest: DataFrame) -> DataFrame:
    """The laps of each driver's longest run."""
    keys = ["session_key", "driver", "stint", "compound"]
    j = typed.join(longest.select(*keys, "start_lap", "end_lap"), keys)
    j = j.where(F.col("lap_number").between(F.col("start_lap"), F.col("end_lap")))
    return j.select(*keys, "lap_number", (F.col("lap_ms") / 1000.0).alias("lap_seconds"))


def fuel_corrected_laps(runs: DataFrame, burn_kg_per_lap: float = 1.6, seconds_per_kg: float = 0.05) -> DataFrame:
    """Lap times corrected to the fuel load at the start of the run."""
    first = F.min("lap_number").over(Window.partitionBy(*RUN_KEYS))
    df = runs.withColumn("stint_lap", (F.col("lap_number") - first).cast("int"))
    df = df.withColumn("fuel_used_kg", F.col("stint_lap") * F.lit(float(burn_kg_per_lap)))
    df = df.withColumn("corrected_seconds", F.col("lap_seconds") + F.col("fuel_used_kg") * F.lit(float(seconds_per_kg)))
    return df.select(*RUN_KEYS, "lap_number", "stint_lap", "lap_seconds", "fuel_used_kg", "corrected_seconds")


def long_run_fit(corrected: DataFrame, min_laps: int = 3) -> DataFrame:
    """Least-squares line of corrected time on stint lap per run, with R squared."""
    y, x = F.col("corrected_seconds"), F.col("stint_lap")
    fit = corrected.groupBy(*RUN_KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("n_laps"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_r2(y, x).alias("_r2"),
        F.var_pop(y).alias("_vy"),
    )
    return fit.where(F.col("n_laps") >= min_laps).select(
        *RUN_KEYS, "n_laps", "intercept", "slope", F.when(F.col("_vy") > 0, F.col("_r2")).alias("r2")
    )


def fit_residuals(corrected: DataFrame, fits: DataFrame) -> DataFrame:
    """Fitted value and residual of every lap of a fitted run."""
    j = corrected.join(fits.select(*RUN_KEYS, "intercept", "slope"), RUN_KEYS)
    fitted = F.col("intercept") + F.col("slope") * F.col("stint_lap")
    return j.select(*RUN_KEYS, "lap_number", "stint_lap", "corrected_seconds", fitted.alias("fitted"),
                    (F.col("corrected_seconds") - fitted).alias("residual"))


def fuel_sensitivity(runs: DataFrame, burn_rates=(1.4, 1.6, 1.8), seconds_per_kg: float = 0.05,
                     min_laps: int = 3) -> DataFrame:
    """Degradation slope of each run under several assumed fuel burn rates."""
    first = F.min("lap_number").over(Window.partitionBy(*RUN_KEYS))
    n = F.count(F.lit(1)).over(Window.partitionBy(*RUN_KEYS))
    df = runs.withColumn("_sl", F.col("lap_number") - first).withColumn("_n", n).where(F.col("_n") >= min_laps)
    df = df.withColumn("burn_rate", F.explode(F.array(*[F.lit(float(r)) for r in burn_rates])))
    corr = F.col("lap_seconds") + F.col("_sl") * F.col("burn_rate") * F.lit(float(seconds_per_kg))
    return df.groupBy(*RUN_KEYS, "burn_rate").agg(F.regr_slope(corr, F.col("_sl")).alias("slope"))


def loss_curve(fits: DataFrame, max_lap: int = 40) -> DataFrame:
    """Tyre-wear loss per extra stint lap, and its running sum, for 0..max_lap laps."""
    df = fits.select(*RUN_KEYS, "slope", F.explode(F.sequence(F.lit(0), F.lit(int(max_lap)))).alias("n"))
    return df.select(
        *RUN_KEYS,
        "n",
        (F.col("slope") * F.col("n")).alias("incremental_loss"),
        (F.col("slope") * F.col("n") * (F.col("n") + 1) / 2).alias("cumulative_loss"),
    )


def break_even_lap(curve: DataFrame, fits: DataFrame, pit_loss: float = 22.0) -> DataFrame:
    """First stint lap whose cumulative loss reaches the pit-stop loss, per fitted run."""
    hit = F.col("cumulative_loss") >= F.lit(float(pit_loss))
    be = curve.groupBy(*RUN_KEYS).agg(
        F.min(F.when(hit, F.col("n"))).alias("break_even_lap"),
        F.min_by(F.col("cumulative_loss"), F.when(hit, F.col("n"))).alias("loss_at_break_even"),
    )
    return fits.select(*RUN_KEYS).join(be, RUN_KEYS, "left").select(
        *RUN_KEYS, F.col("break_even_lap").cast("int"), "loss_at_break_even"
    )
