"""Running order, pit-stop cost and undercuts of races, from the session clock at the end of each lap.

Every step windows or joins by keys that start with ``session_key``, the partitioning that typed laps come with.  One
race is bounded by the sport, so no window grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RACE = ("_Race",)
RACE_OR_SPRINT = ("_Race", "_Sprint")
SAFETY_CAR = "[46]"  # track status digits of the safety car and the virtual safety car


def clocked_laps(typed: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Laps with a session clock, timed or not, of the sessions whose key ends with one of ``kinds``."""
    wanted = F.lit(False)
    for kind in kinds:
        wanted = wanted | F.col("session_key").endswith(kind)
    return typed.where(F.col("time_ms").isNotNull() & wanted)


def race_positions(typed: DataFrame) -> DataFrame:
    """The order on the road at the end of every lap, with gaps in seconds and places gained since the lap before.

    Cars on one lap number are ordered by session clock, then by driver code.  Without the lap before, ``places_gained``
    is null; it also counts places that a rival's retirement gave away.
    """
    lap = Window.partitionBy("session_key", "lap_number")
    order, own = lap.orderBy("time_ms", "driver"), Window.partitionBy("session_key", "driver").orderBy("lap_number")
    t = F.col("time_ms")
    placed = clocked_laps(typed, RACE_OR_SPRINT).select(
        "session_key", "driver", "lap_number", F.row_number().over(order).alias("position"),
        ((t - F.min(t).over(lap)) / 1000).alias("gap_to_leader"), ((t - F.lag(t).over(order)) / 1000).alias("gap_ahead"),
        ((F.lead(t).over(order) - t) / 1000).alias("gap_behind"))
    follows = F.lag("lap_number").over(own) == F.col("lap_number") - 1
    return placed.withColumn("places_gained", F.when(follows, F.lag("position").over(own) - F.col("position")))


def leaderboard(typed: DataFrame) -> DataFrame:
    """Each driver's place after their latest lap: more laps first, then the earlier clock, then the driver code."""
    order = Window.partitionBy("session_key").orderBy(F.desc("laps"), "clock", "driver")
    laps = clocked_laps(typed, RACE_OR_SPRINT).groupBy("session_key", "driver").agg(
        F.max("lap_number").alias("laps"), F.max_by("time_ms", "lap_number").alias("clock"), F.count("pit_in_ms").alias("pit_stops"))
    leader = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = F.first("laps").over(leader) - F.col("laps")
    return laps.select(
        "session_key", "driver", F.row_number().over(order).alias("position"), "laps", down.alias("laps_down"),
        F.when(down == 0, (F.col("clock") - F.first("clock").over(leader)) / 1000).alias("gap_to_leader"),
        F.when(F.lag("laps").over(order) == F.col("laps"), (F.col("clock") - F.lag("clock").over(order)) / 1000).alias("gap_ahead"),
        "pit_stops")


def pit_stop_losses(typed: DataFrame, assumed: float = 22.0, tolerance: float = 3.0) -> DataFrame:
    """What each race pit stop cost: in-lap and out-lap against the lap before and the lap after them.

    Lap durations come from the session clock.  A stop counts if the driver has both laps around it, the start of the
    first one, and no other stop among them.  ``unusual`` stops miss the ``assumed`` loss by more than ``tolerance``
    seconds; ``neutralised`` ones had a safety car on one of the four laps.
    """
    own = Window.partitionBy("session_key", "driver").orderBy("lap_number")
    t, n = F.col("time_ms"), F.col("lap_number")

    def at(k: int) -> Column:
        return F.lead(t, k).over(own) if k > 0 else F.lag(t, -k).over(own)

    loss = 2 * (at(1) - at(-1)) - (at(2) - at(-2))
    complete = (F.lag(n, 2).over(own) == n - 2) & (F.lead(n, 2).over(own) == n + 2)
    stops = clocked_laps(typed, RACE).select(
        "session_key", "driver", n.alias("pit_lap"), "pit_in_ms", loss.alias("ms"), complete.alias("complete"),
        F.count("pit_in_ms").over(own.rowsBetween(-2, 2)).alias("stops"),
        F.coalesce(F.max(F.col("track_status").rlike(SAFETY_CAR)).over(own.rowsBetween(-1, 2)), F.lit(False)).alias("neutralised"))
    off = F.col("ms") - assumed * 1000
    return stops.where("pit_in_ms is not null and complete and stops = 1").select(
        "session_key", "driver", "pit_lap", (F.col("ms") / 1000).alias("pit_loss"), (off / 1000).alias("deviation"),
        (F.abs(off) > tolerance * 1000).alias("unusual"), "neutralised")


def median_losses(losses: DataFrame) -> DataFrame:
    """Per race, the number of stops not neutralised and their median loss."""
    return losses.where("not neutralised").groupBy("session_key").agg(F.count("*").alias("stops"), F.median("pit_loss").alias("median_loss"))


def undercut_outcomes(typed: DataFrame, within: float = 20.0, answer: int = 3) -> DataFrame:
    """Every stop made before a rival who was less than ``within`` seconds ahead, and whether it won the place.

    The rival stops later, by at most ``answer`` laps.  The gap before is that at the end of the lap before the stop, the
    gap after that of the rival's out-lap: negative when the driver is in front.  Null if either has no such lap.
    """
    laps = clocked_laps(typed, RACE).select("session_key", "driver", "lap_number", "time_ms", F.col("pit_in_ms").isNotNull().alias("pits"))
    own = Window.partitionBy("session_key", "driver").orderBy("lap_number")
    pit_lap = F.when(F.col("pits"), F.col("lap_number"))
    # seen from the lap before a stop: does the driver stop next lap, and when after that
    before = laps.select("session_key", "driver", "lap_number", "time_ms", F.min(pit_lap).over(own.rangeBetween(1, 1)).alias("next"),
                         F.min(pit_lap).over(own.rangeBetween(2, 1 + answer)).alias("later"))
    rivals = before.where("next is null and later is not null").select(
        "session_key", "lap_number", F.col("driver").alias("rival"), F.col("time_ms").alias("rival_ms"), F.col("later").alias("rival_pit_lap"))
    gap = F.col("time_ms") - F.col("rival_ms")
    tried = before.where("next is not null").join(rivals, ["session_key", "lap_number"]).where(
        (F.col("driver") != F.col("rival")) & (gap > 0) & (gap < within * 1000))
    tried = tried.select("session_key", "driver", F.col("next").alias("pit_lap"), "rival", "rival_pit_lap", (gap / 1000).alias("gap_before"),
                         (F.col("rival_pit_lap") + 1).alias("after"))
    clock = laps.select("session_key", F.col("lap_number").alias("after"), F.col("driver"), F.col("time_ms").alias("own_after"))
    rival_clock = clock.select("session_key", "after", F.col("driver").alias("rival"), F.col("own_after").alias("rival_after"))
    j = tried.join(clock, ["session_key", "driver", "after"], "left").join(rival_clock, ["session_key", "rival", "after"], "left")
    after = (F.col("own_after") - F.col("rival_after")) / 1000
    return j.select("session_key", "driver", "pit_lap", "rival", "rival_pit_lap", "gap_before", after.alias("gap_after"), (after < 0).alias("succeeded"))


def pit_timing_backtest(stops: DataFrame, runs: DataFrame, break_even: DataFrame) -> DataFrame:
    """Race stops beside the stop lap predicted from the driver's long run in practice.

    The prediction is the run's break-even lap in FP3, else in FP2; without either it is null, as is the error.
    """
    race = F.regexp_extract("session_key", "^(.*)_(FP[23])$", 1)
    practice = runs.join(break_even, ["session_key", "driver"]).where(F.col("break_even_lap").isNotNull() & (race != "")).select(
        F.concat(race, F.lit(RACE[0])).alias("session_key"), "driver", F.struct(
            F.substring("session_key", -3, 3).alias("practice_session"), F.col("compound").alias("practice_compound"),
            F.col("break_even_lap").alias("predicted_laps")).alias("p"))
    latest = practice.groupBy("session_key", "driver").agg(F.max_by("p", "p.practice_session").alias("p"))
    made = stops.where(F.col("pitted") & F.col("session_key").endswith(RACE[0]))
    error = F.col("p.predicted_laps") - F.col("stint_laps")
    return made.join(latest, ["session_key", "driver"], "left").select(
        "session_key", "driver", "stint", "compound", "p.practice_session", "p.practice_compound", "p.predicted_laps",
        F.col("stint_laps").alias("actual_laps"), error.alias("error_laps"), (F.abs(error) <= 1).alias("within_one"))


def weather_and_pace(kept: DataFrame, weather: DataFrame) -> DataFrame:
    """Per session with a kept lap: range of the weather, share of rain, and the pace of both halves of the driving.

    The halves part midway between the clocks of the first and the last kept lap.
    """
    t = F.col("time_ms")
    session = Window.partitionBy("session_key")
    early = t <= (F.min(t).over(session) + F.max(t).over(session)) / 2
    pace = kept.select("session_key", "lap_seconds", early.alias("early")).groupBy("session_key").agg(
        F.avg(F.when(F.col("early"), F.col("lap_seconds"))).alias("early_pace"), F.avg(F.when(~F.col("early"), F.col("lap_seconds"))).alias("late_pace"))
    values = ["air_temp", "track_temp", "humidity", "wind_speed"]
    ranges = [f(v).alias(f"{name}_{v}") for v in values for name, f in (("min", F.min), ("max", F.max))]
    readings = weather.groupBy("session_key").agg(F.count("*").alias("readings"), *ranges, F.avg(F.col("rainfall").cast("int")).alias("rain_share"))
    return pace.join(readings, "session_key", "left").select(
        "session_key", F.coalesce("readings", F.lit(0)).cast("long").alias("readings"), *[f"{m}_{v}" for v in values for m in ("min", "max")],
        "rain_share", "early_pace", "late_pace", (F.col("late_pace") - F.col("early_pace")).alias("pace_change"))


def race_pace_by_phase(kept: DataFrame) -> DataFrame:
    """Each driver's pace at the start, middle and end of their stints in a race, against the field on the same compound.

    The laps of a stint fall into three equal parts in order; of a remainder, the earlier parts get one lap more.  A lap
    counts under its own compound.  ``gap_to_field`` is negative for a driver faster than the field.
    """
    stint = Window.partitionBy("session_key", "driver", "stint")
    laps = kept.where(F.col("stint").isNotNull() & F.col("compound").isNotNull() & F.col("session_key").endswith(RACE[0]))
    third = F.floor(3 * (F.row_number().over(stint.orderBy("lap_number")) - 1) / F.count("*").over(stint))
    phase = F.when(third == 0, "start").when(third == 1, "middle").otherwise("end")
    own = laps.withColumn("phase", phase).groupBy("session_key", "compound", "driver", "phase").agg(F.count("*").alias("laps"), F.sum("lap_seconds").alias("total"))
    field = Window.partitionBy("session_key", "compound", "phase")  # a row for each driver
    pace, field_pace = F.col("total") / F.col("laps"), F.sum("total").over(field) / F.sum("laps").over(field)
    return own.select("session_key", "compound", "driver", "phase", "laps", pace.alias("pace"), field_pace.alias("field_pace"), (pace - field_pace).alias("gap_to_field"))


def decision_outcomes(decisions: DataFrame, typed: DataFrame, settle: int = 5) -> DataFrame:
    """What followed each pit decision (state_id, session_key, driver, current_lap, decision, laps_to_wait).

    ``pit_lap`` is the driver's next stop and ``stopped_in_time`` tells whether it came within the laps to wait; so for
    advice to stay out, true means that it was ignored.  It is null for a driver without laps.  Places are compared between the
    lap before the decision and the last lap up to ``settle`` laps after the wait.
    """
    keys = ["session_key", "driver"]
    wait = F.greatest(F.coalesce("laps_to_wait", F.lit(0)), F.lit(0))
    laps = typed.select(*keys, "lap_number", F.col("pit_in_ms").isNotNull().alias("pits")).join(
        race_positions(typed).select(*keys, "lap_number", "position"), [*keys, "lap_number"], "left")
    n, now = F.col("lap_number"), F.col("current_lap")
    placed = F.col("position").isNotNull() & n.between(now, now + wait + settle)
    found = decisions.select("state_id", *keys, "current_lap", "laps_to_wait").join(laps, keys).groupBy("state_id").agg(
        F.min(F.when(F.col("pits") & (n >= now), n)).alias("pit_lap"), F.max(F.when(n == now - 1, F.col("position"))).alias("position_before"),
        F.max_by("position", F.when(placed, n)).alias("position_after"), F.lit(True).alias("drove"))
    in_time = F.when(F.col("drove"), F.coalesce(F.col("pit_lap") <= now + wait, F.lit(False)))
    return decisions.join(found, "state_id", "left").select(
        "state_id", *keys, "current_lap", "decision", "laps_to_wait", "pit_lap", in_time.alias("stopped_in_time"), "position_before", "position_after",
        (F.col("position_before") - F.col("position_after")).alias("places_gained"))


def retirements(typed: DataFrame, silence: float = 180.0) -> DataFrame:
    """Each driver's last lap in a race or sprint, and whether the car has stopped on track.

    Time is the session clock alone: a car has stopped if it set no lap for more than ``silence`` seconds before the latest
    lap of its session and has not reached the highest lap number.
    """
    session = Window.partitionBy("session_key")
    last = clocked_laps(typed, RACE_OR_SPRINT).groupBy("session_key", "driver").agg(
        F.max("lap_number").alias("last_lap"), F.max_by("time_ms", "lap_number").alias("last_seen_ms"), F.max("time_ms").alias("_latest"))
    silent = (F.max("_latest").over(session) - F.col("last_seen_ms")) / 1000
    return last.select("session_key", "driver", "last_lap", "last_seen_ms", silent.alias("silent_seconds"),
                       ((silent > silence) & (F.col("last_lap") < F.max("last_lap").over(session))).alias("stopped"))
