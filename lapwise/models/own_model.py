"""Pit models that users bring along: a file that holds a Python function of the nine pit features.

The function takes one NumPy array for each feature, in the order of ``PIT_FEATURES``, with the values of many laps, and
returns one pit probability a lap.  It is stored by ``cloudpickle``, so only files from a trusted source may be used.
"""

from __future__ import annotations

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapwise.operators.features import PIT_FEATURES

KEY = ["race", "driver", "lap_number"]


def score_with_model(features: DataFrame, model_file: str, batch_size: int = 4096) -> DataFrame:
    """race, driver, lap_number and ``pit_probability`` for every row of ``features``, by the function in ``model_file``.

    Spark reads the file once, and every Python worker unpacks it once.  Missing features are named before scoring starts.
    """
    missing = [c for c in (*KEY, *PIT_FEATURES) if c not in features.columns]
    if missing:
        raise ValueError(f"the features lack {', '.join(dict.fromkeys(missing))}")
    content = bytes(features.sparkSession.read.format("binaryFile").load(model_file).select("content").first()[0])
    shared = features.sparkSession.sparkContext.broadcast(content)

    def load():
        model = cloudpickle.loads(shared.value)

        # Spark counts the parameters to match them with the columns
        def predict(tire_age, tire_compound, lap_number, race_progress, position, track_temp, air_temp, degradation_rate, lap_time) -> np.ndarray:
            return np.asarray(model(tire_age, tire_compound, lap_number, race_progress, position, track_temp, air_temp, degradation_rate, lap_time), np.float64)

        return predict

    score = predict_batch_udf(load, return_type=T.DoubleType(), batch_size=batch_size)
    return features.select(*KEY, score(*(F.col(c) for c in PIT_FEATURES)).alias("pit_probability"))
