"""Long-run jobs: runs, fuel-corrected fits and pit-loss break-even laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapwise.operators import longruns as R
from lapwise.plans import common
from lapwise.plans.sql_fragments import TYPED, with_ctes


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = common.typed(spark, data_dir)
    return R.select_runs(typed, R.longest_run(R.consecutive_runs(typed)))


def _fits(spark: SparkSession, data_dir: str):
    corrected = R.fuel_corrected_laps(_runs(spark, data_dir))
    return corrected, R.long_run_fit(corrected)


def consecutive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks of consecutive accurate laps per driver, stint and compound."""
    return R.consecutive_runs(common.typed(spark, data_dir))


FIT_CTES = """,
acc AS (
  SELECT *, lap_number - row_number() OVER (PARTITION BY session_key, driver, stint, compound ORDER BY lap_number) AS isl
  FROM typed WHERE is_accurate AND lap_ms IS NOT NULL AND stint IS NOT NULL AND compound IS NOT NULL),
blocks AS (
  SELECT session_key, driver, stint, compound, min(lap_number) AS start_lap, max(lap_number) AS end_lap,
         CAST(count(*) AS INTEGER) AS n_laps
  FROM acc GROUP BY session_key, driver, stint, compound, isl),
longest AS (
  SELECT session_key, driver, stint, compound, start_lap, end_lap, n_laps FROM (
    SELECT *, row_number() OVER (PARTITION BY session_key, driver ORDER BY n_laps DESC, stint, compound, start_lap) AS rk
    FROM blocks) b WHERE rk = 1),
runs AS (
  SELECT t.session_key, t.driver, t.stint, t.compound, t.lap_number, t.lap_ms / 1000.0 AS lap_seconds
  FROM typed t JOIN longest l ON t.session_key = l.session_key AND t.driver = l.driver AND t.stint = l.stint
   AND t.compound = l.compound AND t.lap_number BETWEEN l.start_lap AND l.end_lap),
corr AS (
  SELECT session_key, driver, lap_number, stint_lap, lap_seconds, stint_lap * 1.6 AS fuel_used_kg,
         lap_seconds + stint_lap * 1.6 * 0.05 AS corrected_seconds
  FROM (SELECT *, CAST(lap_number - min(lap_number) OVER (PARTITION BY session_key, driver) AS INTEGER) AS stint_lap FROM runs) r),
coef AS (
  SELECT session_key, driver, CAST(count(*) AS INTEGER) AS n_laps,
         regr_intercept(corrected_seconds, stint_lap) AS intercept, regr_slope(corrected_seconds, stint_lap) AS slope,
         avg(corrected_seconds) AS ybar
  FROM corr GROUP BY session_key, driver HAVING count(*) >= 3),
fits AS (
  SELECT c.session_key, c.driver, c.n_laps, c.intercept, c.slope,
         CASE WHEN sum(power(r.corrected_seconds - c.ybar, 2)) > 0 THEN
           1 - sum(power(r.corrected_seconds - (c.intercept + c.slope * r.stint_lap), 2))
               / sum(power(r.corrected_seconds - c.ybar, 2)) END AS r2
  FROM coef c JOIN corr r USING (session_key, driver)
  GROUP BY c.session_key, c.driver, c.n_laps, c.intercept, c.slope)"""

CONSECUTIVE_RUNS_SQL = with_ctes(TYPED) + FIT_CTES + " SELECT * FROM blocks"


def longest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's longest block of consecutive accurate laps per session."""
    return R.longest_run(R.consecutive_runs(common.typed(spark, data_dir)))


LONGEST_RUN_SQL = with_ctes(TYPED) + FIT_CTES + " SELECT * FROM longest"


def select_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The laps of each driver's longest run."""
    return _runs(spark, data_dir)


SELECT_RUNS_SQL = with_ctes(TYPED) + FIT_CTES + " SELECT * FROM runs"


def fuel_corrected_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run lap times corrected for burnt fuel (1.6 kg per lap, 0.05 s per kg)."""
    return R.fuel_corrected_laps(_runs(spark, data_dir))


FUEL_CORRECTED_LAPS_SQL = with_ctes(TYPED) + FIT_CTES + " SELECT * FROM corr"


def long_run_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of corrected time on stint lap for every long run."""
    return _fits(spark, data_dir)[1]


LONG_RUN_FIT_SQL = with_ctes(TYPED) + FIT_CTES + " SELECT * FROM fits"


def fit_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value and residual of every lap of a fitted long run."""
    corrected, fits = _fits(spark, data_dir)
    return R.fit_residuals(corrected, fits)


FIT_RESIDUALS_SQL = with_ctes(TYPED) + FIT_CTES + """
SELECT r.session_key, r.driver, r.lap_number, r.stint_lap, r.corrected_seconds,
       f.intercept + f.slope * r.stint_lap AS fitted, r.corrected_seconds - (f.intercept + f.slope * r.stint_lap) AS residual
FROM corr r JOIN fits f USING (session_key, driver)"""


def fuel_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-run degradation slope at assumed burn rates of 1.4, 1.6 and 1.8 kg per lap."""
    return R.fuel_sensitivity(_runs(spark, data_dir))


FUEL_SENSITIVITY_SQL = with_ctes(TYPED) + FIT_CTES + """,
rates AS (SELECT unnest([1.4, 1.6, 1.8]) AS burn_rate)
SELECT r.session_key, r.driver, CAST(b.burn_rate AS DOUBLE) AS burn_rate,
       regr_slope(r.lap_seconds + r.stint_lap * CAST(b.burn_rate AS DOUBLE) * 0.05, r.stint_lap) AS slope
FROM corr r JOIN fits f USING (session_key, driver) CROSS JOIN rates b
GROUP BY r.session_key, r.driver, b.burn_rate"""


def loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-lap and cumulative tyre-wear loss for 0..40 extra stint laps of every fitted run."""
    return R.loss_curve(_fits(spark, data_dir)[1])


LOSS_CURVE_SQL = with_ctes(TYPED) + FIT_CTES + """,
curve AS (
  SELECT session_key, driver, CAST(n AS INTEGER) AS n, slope * n AS incremental_loss, slope * n * (n + 1) / 2 AS cumulative_loss
  FROM fits CROSS JOIN range(0, 41) AS g(n))
SELECT * FROM curve"""


def break_even_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """First stint lap at which cumulative wear loss reaches the 22 s pit-stop loss."""
    fits = _fits(spark, data_dir)[1]
    return R.break_even_lap(R.loss_curve(fits), fits)


BREAK_EVEN_LAP_SQL = with_ctes(TYPED) + FIT_CTES + """,
curve AS (SELECT session_key, driver, n, slope * n * (n + 1) / 2 AS cum FROM fits CROSS JOIN range(0, 41) AS g(n))
SELECT f.session_key, f.driver, CAST(min(c.n) FILTER (WHERE c.cum >= 22.0) AS INTEGER) AS break_even_lap,
       arg_min(c.cum, c.n) FILTER (WHERE c.cum >= 22.0) AS loss_at_break_even
FROM fits f JOIN curve c USING (session_key, driver) GROUP BY f.session_key, f.driver"""
