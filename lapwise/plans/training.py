"""Training-data jobs: race laps, splits, profiles, pit features and lap sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.functions.rules import heuristic_pit_probability
from lapwise.operators import features as FE
from lapwise.operators import laps as L
from lapwise.operators import metrics as M
from lapwise.operators.splits import split_by_shares
from lapwise.plans import common
from lapwise.plans.laps import IQR_CTES, KEPT_ONLY
from lapwise.plans.sql_fragments import TYPED, WEATHER, with_ctes
from lapwise.session import checkpoint_dir
from lapwise.sources.store import Store
from lapwise.streaming.live import heuristic_columns

TRAIN_KEY = ["race", "driver", "lap_number"]


def median_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median track and air temperature of every session with valid laps."""
    return FE.median_weather(common.valid(spark, data_dir), common.weather(spark, data_dir))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid race laps with race medians (not stored)."""
    valid = common.valid(spark, data_dir)
    return FE.training_laps(valid, FE.median_weather(valid, common.weather(spark, data_dir)))


def split_training(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    return split_by_shares(training_table(spark, data_dir), ["race"], TRAIN_KEY, ["train", "test"],
                           [1 - test_share, test_share], seed)


def pit_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.pit_features(training_table(spark, data_dir))


def training_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect valid race laps with median temperatures and store the training tables.

    Writes the combined table, the train and test tables of the 80/20 race-
    stratified split, and the pit feature table; returns the combined table as
    stored.
    """
    store = Store.for_data(spark, data_dir)
    combined = training_table(spark, data_dir)
    store.write_table(combined, "training/laps")
    stored = store.read_table("training/laps")
    split = split_by_shares(stored, ["race"], TRAIN_KEY, ["train", "test"], [0.8, 0.2], 42)
    store.write_partitioned(split, "training/laps_split", partition="split")
    store.write_table(FE.pit_features(stored), "training/pit_features")
    return stored


def split_training_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training laps split 80/20 per race, reproducibly from seed 42."""
    return split_training(spark, data_dir)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct drivers and races overall, by compound and by race."""
    level = F.grouping_id()  # which of the two columns a total leaves out
    totals = training_table(spark, data_dir).groupingSets([[], ["compound"], ["race"]], "compound", "race").agg(
        level.alias("level"), F.count(F.lit(1)).alias("n_rows"), F.count_distinct("driver").alias("n_drivers"), F.count_distinct(F.col("race")).alias("n_races"))
    return totals.where("level <> 1 or compound is not null").select(
        F.when(F.col("level") == 3, "all").when(F.col("level") == 1, "compound").otherwise("race").alias("dimension"),
        F.coalesce("compound", "race").alias("value"), "n_rows", "n_drivers", "n_races")


def _share(compound: str):
    return F.avg(F.when(F.col("compound") == compound, 1.0).otherwise(0.0))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train versus test on dry laps: pace, temperature and tyre-life statistics, shares, races."""
    d = L.dry(split_training(spark, data_dir))
    return d.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_laps"),
        F.avg("lap_seconds").alias("lap_mean"), F.stddev_samp("lap_seconds").alias("lap_std"),
        F.min("lap_seconds").alias("lap_min"), F.max("lap_seconds").alias("lap_max"),
        F.avg("track_temp").alias("track_temp_mean"), F.stddev_samp("track_temp").alias("track_temp_std"),
        F.avg("air_temp").alias("air_temp_mean"), F.stddev_samp("air_temp").alias("air_temp_std"),
        F.avg("tyre_life").alias("tyre_life_mean"), F.max("tyre_life").alias("tyre_life_max"),
        _share("SOFT").alias("soft_share"), _share("MEDIUM").alias("medium_share"), _share("HARD").alias("hard_share"),
        F.sort_array(F.collect_set("race")).alias("races"),
    )


HISTOGRAM_BINS = {"lap_seconds": 50, "track_temp": 30, "tyre_life": 40, "lap_number": 58}


def lap_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms per split of lap time, track temperature, tyre life and lap number."""
    d = L.dry(split_training(spark, data_dir))
    long = d.select(
        "split",
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"), F.lit(k).alias("k"))
            for f, k in HISTOGRAM_BINS.items()
        ])).alias("s"),
    ).select("split", "s.feature", "s.value", "s.k")
    return M.equal_width_histogram(long, ["split", "feature"], "value", F.col("k"))


def race_pace_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races ranked by mean lap time within each split."""
    s = split_training(spark, data_dir)
    per = s.groupBy("split", "race").agg(F.avg("lap_seconds").alias("mean_lap"))
    w = Window.partitionBy("split").orderBy("mean_lap", "race")
    return per.withColumn("pace_rank", F.row_number().over(w))


def pit_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each dry training lap's driver pits within the next five laps."""
    return FE.pit_labels(training_table(spark, data_dir))


def pit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pit classifier's nine features and look-ahead label per eligible dry lap."""
    return pit_feature_table(spark, data_dir)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit versus stay counts and shares, overall and per compound, with the positive weight."""
    f = pit_feature_table(spark, data_dir)
    aggs = [F.count_if(F.col("should_pit") == 1).alias("n_pit"), F.count_if(F.col("should_pit") == 0).alias("n_stay")]
    overall = f.agg(*aggs).select(F.lit("all").alias("scope"), "*")
    per = f.groupBy(F.col("tire_compound").alias("scope")).agg(*aggs)
    out = overall.unionByName(per)
    return out.select(
        "scope", "n_pit", "n_stay",
        (F.col("n_pit") / (F.col("n_pit") + F.col("n_stay"))).alias("pit_share"),
        F.when(F.col("n_pit") > 0, F.col("n_stay") / F.col("n_pit")).alias("pos_weight"),
    )


def split_pit_features(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Pit features split 70/15/15 stratified by label, reproducibly from the seed."""
    f = pit_feature_table(spark, data_dir)
    s = split_by_shares(f, ["should_pit"], TRAIN_KEY, ["train", "validation", "test"], [0.70, 0.15, 0.15], seed)
    return s.select(*TRAIN_KEY, "should_pit", "split")


def label_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of compound, driver and race in sorted order."""
    return FE.label_codes(training_table(spark, data_dir))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = common.valid(spark, data_dir)
    return L.iqr_clean_laps(valid)


def previous_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous kept lap time within the stint and the race for every IQR-clean lap."""
    return FE.previous_lap(_clean(spark, data_dir))


def sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-lap windows with targets and the previous-lap baseline (internal column)."""
    valid = common.valid(spark, data_dir)
    clean_prev = FE.previous_lap(L.iqr_clean_laps(valid))
    training = FE.training_laps(valid, FE.median_weather(valid, common.weather(spark, data_dir)))
    checkpoint_dir(spark)
    # pinned once: the label codes and the windows both read these rows
    return FE.lap_sequences(FE.sequence_rows(clean_prev, training).checkpoint())


def lap_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding ten-lap windows of eight features with the next lap's time as target."""
    return sequences(spark, data_dir).drop("prev_in_race")


def split_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.ordered_split(sequences(spark, data_dir))


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap sequences split 70/15/15 in driver, race, lap order."""
    return split_sequences(spark, data_dir).select("race", "driver", "lap_number", "split")


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-score statistics of the eight window features and the target, fitted on train rows."""
    from lapwise.models.scaling import fit_sequence_scaler

    return fit_sequence_scaler(split_sequences(spark, data_dir))


def _previous_lap_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    s = split_sequences(spark, data_dir)
    return s.select("race", "driver", "lap_number", "split", F.col("target").alias("actual"),
                    F.col("prev_in_race").alias("predicted"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the previous-lap predictor per split: MAE, MSE, RMSE, R2, MAPE, quantiles."""
    return M.regression_metrics(_previous_lap_predictions(spark, data_dir), ["split"])


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, predicted and signed, absolute and percentage error per sequence."""
    return M.prediction_errors(_previous_lap_predictions(spark, data_dir))


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of signed prediction error per split."""
    e = M.prediction_errors(_previous_lap_predictions(spark, data_dir))
    return M.equal_width_histogram(e, ["split"], "error", 50)


def _heuristic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    f = pit_feature_table(spark, data_dir)
    return f.withColumn("score", heuristic_pit_probability(F.col("tire_compound"), F.col("tire_age")))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit-label quality of the tyre-age heuristic at cut-off 0.5."""
    s = _heuristic_scores(spark, data_dir)
    s = s.select(F.col("should_pit").alias("actual"), F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
    return M.classification_metrics(s)


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and precision-recall points and areas of the heuristic pit score."""
    s = _heuristic_scores(spark, data_dir)
    return M.roc_pr_curves(s, "score", "should_pit")


def pit_heuristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-of-thumb cliff lap, pit probability and pit lap for every kept lap."""
    p = common.processed(spark, data_dir)
    return heuristic_columns(p)


# SQL restatements for DuckDB ----------------------------------------------------------------------

TRAINING_CTES = """,
valid AS (
  SELECT *, lap_ms / 1000.0 AS lap_seconds FROM typed
  WHERE lap_ms IS NOT NULL AND compound IS NOT NULL AND tyre_life IS NOT NULL AND is_accurate IS NOT NULL),
med AS (
  SELECT s.session_key, coalesce(m.tt, 30.0) AS track_temp, coalesce(m.at, 25.0) AS air_temp
  FROM (SELECT DISTINCT session_key FROM valid) s
  LEFT JOIN (SELECT session_key, median(track_temp) AS tt, median(air_temp) AS at FROM wx GROUP BY session_key) m
  USING (session_key)),
tl AS (
  SELECT regexp_replace(v.session_key, '_Race$', '') AS race, v.driver, v.lap_number, v.lap_seconds, v.compound,
         v.tyre_life, v.stint, m.track_temp, m.air_temp
  FROM valid v JOIN med m USING (session_key) WHERE suffix(v.session_key, '_Race')),
dry AS (SELECT * FROM tl WHERE compound IN ('SOFT', 'MEDIUM', 'HARD')),
labelled AS (
  SELECT *, CASE WHEN max(stint) OVER (PARTITION BY race, driver ORDER BY lap_number ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
                    > max(stint) OVER (PARTITION BY race, driver ORDER BY lap_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 THEN 1 ELSE 0 END AS should_pit
  FROM dry),
pf_all AS (
  SELECT race, driver, lap_number, tyre_life AS tire_age, compound AS tire_compound,
    lap_number / max(lap_number) OVER (PARTITION BY race) AS race_progress,
    CAST(row_number() OVER (PARTITION BY race, lap_number ORDER BY lap_seconds, driver) AS INTEGER) AS position,
    coalesce(track_temp, 30.0) AS track_temp, coalesce(air_temp, 25.0) AS air_temp,
    CASE WHEN count(lap_seconds) OVER p5 >= 3
         THEN (last_value(lap_seconds) OVER p5 - first_value(lap_seconds) OVER p5) / count(lap_seconds) OVER p5
         ELSE 0.0 END AS degradation_rate,
    lap_seconds AS lap_time, should_pit,
    row_number() OVER wd AS rn, count(*) OVER (PARTITION BY race, driver) AS n
  FROM labelled
  WINDOW wd AS (PARTITION BY race, driver ORDER BY lap_number),
         p5 AS (PARTITION BY race, driver ORDER BY lap_number ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)),
pf AS (
  SELECT race, driver, lap_number, tire_age, tire_compound, race_progress, position, track_temp, air_temp,
         degradation_rate, lap_time, should_pit
  FROM pf_all WHERE n >= 10 AND rn > 5 AND rn <= n - 3 AND lap_time > 0)"""

TRAINING_BASE = with_ctes(TYPED, WEATHER) + TRAINING_CTES

MEDIAN_WEATHER_SQL = TRAINING_BASE + " SELECT * FROM med"
TRAINING_LAPS_SQL = TRAINING_BASE + " SELECT * FROM tl"
PIT_LABELS_SQL = TRAINING_BASE + " SELECT race, driver, lap_number, should_pit FROM labelled"
PIT_FEATURES_SQL = TRAINING_BASE + " SELECT * FROM pf"

DATASET_SUMMARY_SQL = TRAINING_BASE + """
SELECT 'all' AS dimension, CAST(NULL AS VARCHAR) AS value, count(*) AS n_rows, count(DISTINCT driver) AS n_drivers,
       count(DISTINCT race) AS n_races FROM tl
UNION ALL SELECT 'compound', compound, count(*), count(DISTINCT driver), count(DISTINCT race) FROM tl
  WHERE compound IS NOT NULL GROUP BY compound
UNION ALL SELECT 'race', race, count(*), count(DISTINCT driver), count(DISTINCT race) FROM tl GROUP BY race"""

CLASS_BALANCE_SQL = TRAINING_BASE + """,
c AS (SELECT 'all' AS scope, count(*) FILTER (WHERE should_pit = 1) AS n_pit, count(*) FILTER (WHERE should_pit = 0) AS n_stay FROM pf
      UNION ALL
      SELECT tire_compound, count(*) FILTER (WHERE should_pit = 1), count(*) FILTER (WHERE should_pit = 0) FROM pf GROUP BY tire_compound)
SELECT scope, n_pit, n_stay, n_pit / (n_pit + n_stay) AS pit_share, CASE WHEN n_pit > 0 THEN n_stay / n_pit END AS pos_weight FROM c"""

LABEL_ENCODINGS_SQL = TRAINING_BASE + """,
v AS (SELECT DISTINCT 'compound' AS column_name, compound AS value FROM tl WHERE compound IS NOT NULL
      UNION SELECT DISTINCT 'driver', driver FROM tl WHERE driver IS NOT NULL
      UNION SELECT DISTINCT 'race', race FROM tl WHERE race IS NOT NULL)
SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code FROM v"""

PREVIOUS_LAP_SQL = with_ctes(TYPED, IQR_CTES) + """
SELECT session_key, driver, lap_number, stint, lap_seconds,
  coalesce(lag(lap_seconds) OVER (PARTITION BY session_key, driver, stint ORDER BY lap_number), lap_seconds) AS prev_in_stint,
  coalesce(lag(lap_seconds) OVER (PARTITION BY session_key, driver ORDER BY lap_number), lap_seconds) AS prev_in_race
FROM iqr_clean"""

HEURISTIC_SQL = """
  CASE WHEN {c} = 'SOFT' THEN CASE WHEN {a} > 15 THEN least(0.9, ({a} - 15) / 10.0) WHEN {a} IS NOT NULL THEN 0.0 END
       WHEN {c} = 'MEDIUM' THEN CASE WHEN {a} > 20 THEN least(0.9, ({a} - 20) / 15.0) WHEN {a} IS NOT NULL THEN 0.0 END
       WHEN {c} = 'HARD' THEN CASE WHEN {a} > 30 THEN least(0.9, ({a} - 30) / 20.0) WHEN {a} IS NOT NULL THEN 0.0 END
       ELSE 0.0 END"""

PIT_HEURISTICS_SQL = with_ctes(TYPED, KEPT_ONLY) + """,
h AS (
  SELECT session_key, driver, lap_number,
    CAST(CASE WHEN compound IN ('SOFT', 'MEDIUM', 'HARD') AND tyre_life IS NULL THEN NULL
              WHEN compound = 'SOFT' THEN lap_number + greatest(0, 18 - tyre_life)
              WHEN compound = 'MEDIUM' THEN lap_number + greatest(0, 25 - tyre_life)
              WHEN compound = 'HARD' THEN lap_number + greatest(0, 35 - tyre_life)
              ELSE lap_number END AS INTEGER) AS predicted_cliff_lap,
    """ + HEURISTIC_SQL.format(c="compound", a="tyre_life") + """ AS pit_probability
  FROM kept)
SELECT session_key, driver, lap_number, predicted_cliff_lap, pit_probability,
       predicted_cliff_lap - 2 AS recommended_pit_lap FROM h"""

CLASSIFICATION_METRICS_SQL = TRAINING_BASE + """,
s AS (SELECT should_pit AS y, CASE WHEN """ + HEURISTIC_SQL.format(c="tire_compound", a="tire_age") + """ >= 0.5 THEN 1 ELSE 0 END AS p FROM pf),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 1 AND p = 0) AS fn FROM s),
r AS (SELECT *,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS r1,
        CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0.0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0.0 END AS r0
      FROM c),
f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0.0 END AS f1,
             CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0.0 END AS f0 FROM r)
SELECT n, tp, fp, tn, fn, CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS accuracy, p1 AS precision, r1 AS recall, f1,
       CASE WHEN n > 0 THEN (p1 * (tp + fn) + p0 * (tn + fp)) / n ELSE 0.0 END AS precision_weighted,
       CASE WHEN n > 0 THEN (r1 * (tp + fn) + r0 * (tn + fp)) / n ELSE 0.0 END AS recall_weighted,
       CASE WHEN n > 0 THEN (f1 * (tp + fn) + f0 * (tn + fp)) / n ELSE 0.0 END AS f1_weighted
FROM f"""

SEQUENCE_CTES = """,
prev AS (
  SELECT *, coalesce(lag(lap_seconds) OVER (PARTITION BY session_key, driver ORDER BY lap_number), lap_seconds) AS prev_in_race
  FROM iqr_clean),
sr AS (
  SELECT t.race, p.driver, p.lap_number, t.tyre_life, t.track_temp, t.air_temp, t.compound, p.lap_seconds, p.prev_in_race
  FROM prev p JOIN tl t ON t.race = regexp_replace(p.session_key, '_Race$', '') AND t.driver = p.driver
   AND t.lap_number = p.lap_number
  WHERE suffix(p.session_key, '_Race')),
cc AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT compound AS v FROM sr WHERE compound IS NOT NULL) x),
dc AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT driver AS v FROM sr WHERE driver IS NOT NULL) x),
rc AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT race AS v FROM sr WHERE race IS NOT NULL) x),
enc AS (
  SELECT sr.*, cc.code AS compound_code, dc.code AS driver_code, rc.code AS race_code
  FROM sr LEFT JOIN cc ON cc.v = sr.compound LEFT JOIN dc ON dc.v = sr.driver LEFT JOIN rc ON rc.v = sr.race),
feat AS (
  SELECT * FROM enc WHERE lap_number IS NOT NULL AND tyre_life IS NOT NULL AND track_temp IS NOT NULL
   AND air_temp IS NOT NULL AND compound_code IS NOT NULL AND driver_code IS NOT NULL AND race_code IS NOT NULL
   AND prev_in_race IS NOT NULL),
win AS (
  SELECT race, driver, lap_number, lap_seconds AS target, prev_in_race,
    list([CAST(lap_number AS DOUBLE), CAST(tyre_life AS DOUBLE), track_temp, air_temp, CAST(compound_code AS DOUBLE),
          CAST(driver_code AS DOUBLE), CAST(race_code AS DOUBLE), prev_in_race])
      OVER (PARTITION BY race, driver ORDER BY lap_number ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS "window"
  FROM feat),
seqs AS (SELECT * FROM win WHERE len("window") = 10),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY driver, race, lap_number) AS rk, count(*) OVER () AS n FROM seqs),
split_seqs AS (
  SELECT *, CASE WHEN rk <= floor(CAST(0.7 AS DOUBLE) * n) THEN 'train'
                 WHEN rk <= floor(CAST(0.7 AS DOUBLE) * n) + floor(CAST(0.15 AS DOUBLE) * n) THEN 'validation'
                 ELSE 'test' END AS split
  FROM ordered),
errs AS (
  SELECT race, driver, lap_number, split, target AS actual, prev_in_race AS predicted,
         prev_in_race - target AS error, abs(prev_in_race - target) AS abs_error,
         abs(prev_in_race - target) / abs(target) * 100 AS pct_error
  FROM split_seqs)"""

SEQUENCE_BASE = with_ctes(TYPED, WEATHER) + TRAINING_CTES + "," + IQR_CTES + SEQUENCE_CTES

LAP_SEQUENCES_SQL = SEQUENCE_BASE + " SELECT race, driver, lap_number, \"window\", target FROM seqs"
ORDERED_SPLIT_SQL = SEQUENCE_BASE + " SELECT race, driver, lap_number, split FROM split_seqs"
PREDICTION_ERRORS_SQL = SEQUENCE_BASE + " SELECT * FROM errs"

REGRESSION_METRICS_SQL = SEQUENCE_BASE + """
SELECT split, count(*) AS n, avg(abs_error) AS mae, avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse,
       CASE WHEN var_pop(actual) * count(*) > 0 THEN 1 - sum(error * error) / (var_pop(actual) * count(*)) END AS r2,
       avg(abs_error / abs(actual) * 100) AS mape,
       quantile_cont(abs_error, 0.5) AS median_ae, quantile_cont(abs_error, 0.9) AS p90_ae
FROM errs GROUP BY split"""

ERROR_HISTOGRAM_SQL = SEQUENCE_BASE + """,
rng AS (
  SELECT split, CASE WHEN min(error) = max(error) THEN min(error) - 0.5 ELSE min(error) END AS lo,
         CASE WHEN min(error) = max(error) THEN max(error) + 0.5 ELSE max(error) END AS hi
  FROM errs GROUP BY split),
binned AS (
  SELECT e.split, least(CAST(floor((e.error - r.lo) / ((r.hi - r.lo) / 50)) AS INTEGER) + 1, 50) AS bin
  FROM errs e JOIN rng r USING (split)),
counts AS (SELECT split, bin, count(*) AS c FROM binned GROUP BY split, bin)
SELECT r.split, CAST(g.bin AS INTEGER) AS bin, r.lo + (g.bin - 1) * ((r.hi - r.lo) / 50) AS bin_start,
       r.lo + g.bin * ((r.hi - r.lo) / 50) AS bin_end, coalesce(c.c, 0) AS count
FROM rng r CROSS JOIN range(1, 51) AS g(bin)
LEFT JOIN counts c ON c.split = r.split AND c.bin = g.bin"""
