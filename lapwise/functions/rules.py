"""Strategy rules as Column expressions.

Each rule is a ``when`` chain over compound, tyre age and related columns, so
it applies to every row of a table inside generated code.  The numbers are the
project's rule-of-thumb constants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule-of-thumb tyre life per dry compound: laps until the cliff (L) and the
# age a after which pit probability rises over d laps to at most 0.9.
CLIFF_LAPS = {"SOFT": 18, "MEDIUM": 25, "HARD": 35}
PIT_RAMP = {"SOFT": (15, 10), "MEDIUM": (20, 15), "HARD": (30, 20)}
PIT_PROBABILITY_CAP = 0.9


def heuristic_cliff_lap(compound: Column, age: Column, lap: Column) -> Column:
    """lap + max(0, L - age) for dry compounds; the lap itself otherwise.

    A NULL age on a dry compound gives NULL.
    """
    expr = lap
    for comp, life in CLIFF_LAPS.items():
        expr = F.when(compound == comp, F.when(age.isNotNull(), lap + F.greatest(F.lit(0), F.lit(life) - age))).otherwise(expr)
    return expr


def heuristic_pit_probability(compound: Column, age: Column) -> Column:
    """min(0.9, (age - a) / d) once age > a for dry compounds; 0 otherwise."""
    expr = F.lit(0.0)
    for comp, (a, d) in PIT_RAMP.items():
        ramp = F.when(age.isNull(), F.lit(None)).when(
            age > a, F.least(F.lit(PIT_PROBABILITY_CAP), (age - a) / F.lit(float(d)))
        ).otherwise(F.lit(0.0))
        expr = F.when(compound == comp, ramp).otherwise(expr)
    return expr


def pit_threshold(compound: Column, age: Column, degradation: Column) -> Column:
    """Probability a pit call needs, by compound and tyre age.

    SOFT 0.25 past 15 laps, else 0.35; MEDIUM past 17 laps 0.25 when losing
    more than 0.07 s per lap and 0.30 otherwise, else 0.40; HARD 0.35 past 25
    laps, else 0.40; any other compound 0.35.
    """
    soft = F.when(age > 15, 0.25).otherwise(0.35)
    medium = F.when(age > 17, F.when(degradation > 0.07, 0.25).otherwise(0.30)).otherwise(0.40)
    hard = F.when(age > 25, 0.35).otherwise(0.40)
    return (
        F.when(compound == "SOFT", soft)
        .when(compound == "MEDIUM", medium)
        .when(compound == "HARD", hard)
        .otherwise(0.35)
    )


def tyre_health(age: Column, full_life: float = 25.0) -> Column:
    """Remaining tyre health in percent: max(0, 100 - age / life * 100)."""
    return F.when(age.isNotNull(), F.greatest(F.lit(0.0), F.lit(100.0) - age / F.lit(full_life) * 100))
