"""Numbers pulled out of free text with native regular expressions.

The advice service answers in prose and the pit model in short sentences;
these expressions read the stated probability, lap and race position from
such text without Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'P' directly followed by digits, case-sensitive, anywhere in the text
POSITION_PATTERN = r"P(\d+)"
# 'probability', one or more colons or spaces, then a number (case-insensitive)
ADVICE_PROBABILITY_PATTERN = r"(?i)probability[:\s]+(\d+\.?\d*)"
# 'lap', one or more colons or spaces, then an integer (case-insensitive)
ADVICE_LAP_PATTERN = r"(?i)lap[:\s]+(\d+)"
# 'probability:' then a number, optionally followed by a percent sign
MODEL_PROBABILITY_PATTERN = r"(?i)probability:\s*(\d+(?:\.\d+)?)\s*(%?)"


def _first_group(text: Column, pattern: str, idx: int = 1) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, idx), F.lit(""))


def position_from_text(text: Column, default: int = 10) -> Column:
    """Race position stated as ``P<digits>``; ``default`` when absent."""
    return F.coalesce(_first_group(text, POSITION_PATTERN).try_cast("int"), F.lit(default))


def advice_probability(text: Column) -> Column:
    """Stated pit probability divided by 100 (so 'Probability 0.64' reads 0.0064)."""
    return _first_group(text, ADVICE_PROBABILITY_PATTERN).try_cast("double") / 100.0


def advice_lap(text: Column) -> Column:
    """Recommended pit lap stated as 'lap <n>'."""
    return _first_group(text, ADVICE_LAP_PATTERN).try_cast("int")


def model_probability(text: Column) -> Column:
    """Pit probability of a model sentence such as 'Pit now (probability: 41.0%)'.

    A percent sign means the number is divided by 100.
    """
    num = _first_group(text, MODEL_PROBABILITY_PATTERN).try_cast("double")
    pct = F.regexp_extract(text, MODEL_PROBABILITY_PATTERN, 2) == "%"
    return F.when(pct, num / 100.0).otherwise(num)
