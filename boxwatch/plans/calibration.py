"""Calibration jobs over raw ADC sessions and the factor history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxwatch.operators import calibration
from boxwatch.sources.tables import read_table

_ADC = "a AS (SELECT DISTINCT ON (device_id, seq) * FROM adc_counts)"

CALIBRATION_FACTOR_SQL = f"""WITH {_ADC},
  k AS (SELECT * FROM a WHERE counts NOT IN (8388607, -8388608)),
  s AS (SELECT *, CASE WHEN known_mass_g IS NOT NULL AND (lag(known_mass_g) OVER w IS NULL
                        OR lag(known_mass_g) OVER w <> known_mass_g) THEN 1 ELSE 0 END AS st
        FROM k WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq)),
  p AS (SELECT *, sum(st) OVER (PARTITION BY device_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS ph FROM s),
  ph AS (SELECT device_id, ph, any_value(known_mass_g) AS m, arg_min(seq, (ts, seq)) AS first_seq,
                count(*) AS samples, avg(counts) AS mean FROM p WHERE known_mass_g IS NOT NULL
         GROUP BY device_id, ph),
  z AS (SELECT *, last(CASE WHEN m = 0 THEN mean END IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY ph
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS zero FROM ph)
SELECT device_id, first_seq, m AS known_mass_g, samples, (mean - zero) / m AS factor
FROM z WHERE m > 0 AND zero IS NOT NULL"""

CALIBRATE_WEIGHTS_SQL = f"""WITH {_ADC},
  e AS (SELECT *, CASE WHEN known_mass_g = 0 AND (lag(known_mass_g) OVER w IS NULL
                        OR lag(known_mass_g) OVER w IS DISTINCT FROM 0) THEN 1 ELSE 0 END AS st
        FROM a WINDOW w AS (PARTITION BY device_id ORDER BY ts, seq)),
  n AS (SELECT *, sum(st) OVER (PARTITION BY device_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS run FROM e),
  zm AS (SELECT device_id, run, avg(CASE WHEN counts NOT IN (8388607, -8388608) THEN counts END) AS zero
         FROM n WHERE known_mass_g = 0 GROUP BY device_id, run),
  r AS (SELECT n.*, CASE WHEN known_mass_g = 0 THEN n.run END AS erun FROM n),
  z AS (SELECT r.*, last(erun IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY ts, seq
                    ROWS UNBOUNDED PRECEDING) AS zrun FROM r),
  c AS (SELECT DISTINCT device_id, valid_from, factor, reverse FROM load_calibrations),
  cf AS (SELECT z.device_id, z.seq, z.ts, z.counts, zm.zero,
                (SELECT c.factor FROM c WHERE c.device_id = z.device_id AND c.valid_from <= z.ts
                 ORDER BY c.valid_from DESC, c.factor DESC NULLS LAST, c.reverse DESC LIMIT 1) AS factor,
                (SELECT c.reverse FROM c WHERE c.device_id = z.device_id AND c.valid_from <= z.ts
                 ORDER BY c.valid_from DESC, c.factor DESC NULLS LAST, c.reverse DESC LIMIT 1) AS reverse
         FROM z LEFT JOIN zm ON zm.device_id = z.device_id AND zm.run = z.zrun),
  g AS (SELECT *, CASE WHEN factor IS NULL OR isnan(factor) OR factor = 0 THEN 696.0 ELSE factor END AS f FROM cf)
SELECT device_id, seq, ts,
       CASE WHEN counts IN (8388607, -8388608) THEN NULL
            WHEN coalesce(reverse, false) THEN -((counts - zero) / f) ELSE (counts - zero) / f END AS grams
FROM g"""

CALIBRATION_DRIFT_SQL = f"""WITH f AS ({CALIBRATION_FACTOR_SQL}),
  t AS (SELECT f.*, (SELECT min(ts) FROM adc_counts a WHERE a.device_id = f.device_id AND a.seq = f.first_seq) AS ts
        FROM f),
  c AS (SELECT t.*, (SELECT {{'factor': c.factor, 'reverse': c.reverse}} FROM load_calibrations c
                     WHERE c.device_id = t.device_id AND c.valid_from <= t.ts
                     ORDER BY c.valid_from DESC, c.factor DESC NULLS LAST, c.reverse DESC LIMIT 1) AS cal FROM t),
  s AS (SELECT *, CASE WHEN cal.factor IS NULL OR isnan(cal.factor) OR cal.factor = 0 THEN 696.0 ELSE cal.factor END
                  * CASE WHEN cal.reverse THEN -1 ELSE 1 END AS stored FROM c)
SELECT device_id, first_seq, known_mass_g, factor AS measured_factor, stored AS stored_factor,
       factor / stored - 1 AS drift, known_mass_g * (factor / stored - 1) AS error_g
FROM s"""


def calibration_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Calibration factor of each known-mass phase of the ADC sessions."""
    return calibration.calibration_factor(read_table(spark, folder, "adc_counts"))


def calibrate_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Raw ADC counts converted to grams with the zero and factor in force."""
    return calibration.calibrate_weights(read_table(spark, folder, "adc_counts"),
                                         read_table(spark, folder, "load_calibrations"))


def calibration_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measured calibration factors against the stored ones, to find scales that need recalibration."""
    return calibration.calibration_drift(read_table(spark, folder, "adc_counts"),
                                         read_table(spark, folder, "load_calibrations"))
