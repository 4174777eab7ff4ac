"""Shared inputs of the jobs: typed laps, weather and processed laps of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapwise.operators import laps as L
from lapwise.sources.raw import typed_laps, typed_weather
from lapwise.sources.tables import read_table


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_laps(read_table(spark, data_dir, "lap_times"))


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_weather(read_table(spark, data_dir, "weather"))


def processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept laps with rolling pace, stint baseline, deltas and nearest weather."""
    return L.processed_laps(typed(spark, data_dir), weather(spark, data_dir))


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.valid_laps(typed(spark, data_dir))
