"""Expected-result SQL (DuckDB dialect) for preparation, replay and the dense monitor."""

from bedside.plans.vitals_sql import exact_mean_sql, round_even_sql

ORIGIN_US = 1781395200000000  # 2026-06-14 00:00:00 UTC

INTAKE_PREPARED = """
WITH c AS (
  SELECT source_file, row_no, heart_rate_bpm FROM intake_records
  WHERE heart_rate_bpm IS NOT NULL AND NOT isnan(heart_rate_bpm)
), n AS (SELECT row_number() OVER (ORDER BY source_file, row_no) - 1 AS seq, heart_rate_bpm FROM c)
SELECT seq, (seq % 30 + 1)::INT AS patient_id, round_even(heart_rate_bpm * 100, 0) / 100 AS heart_rate FROM n
"""

EVENTS_PREPARED = """
WITH c AS (SELECT * FROM events WHERE value IS NOT NULL AND NOT isnan(value)),
n AS (
  SELECT row_number() OVER (ORDER BY event_id NULLS FIRST, ts NULLS FIRST, user_id NULLS FIRST,
                            event_type NULLS FIRST, value NULLS FIRST, props NULLS FIRST) - 1 AS seq, value
  FROM c
)
SELECT seq, (seq % 30 + 1)::INT AS patient_id, round_even(value * 100, 0) / 100 AS heart_rate FROM n
"""

INTAKE_PROFILE = f"""
SELECT count(*) AS n_readings, count(DISTINCT patient_id) AS n_patients, avg(heart_rate) AS mean_hr,
       100 * avg((heart_rate > 100)::INT) AS pct_above
FROM ({INTAKE_PREPARED})
"""


def ticks_sql(prepared: str, max_ticks: int | None, markers: bool = True) -> str:
    """Common ticks of every key, then (with ``markers``) one marker per key."""
    bound = f"least({max_ticks}, min(c))" if max_ticks is not None else "min(c)"
    tail = f"""
    UNION ALL
    SELECT DISTINCT patient_id, k.n, 70.0, make_timestamp({ORIGIN_US} + (k.n - 1) * 30000000 + 600000000)
    FROM s, k
    """ if markers else ""
    return f"""
    WITH p AS ({prepared}),
    t AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY seq) - 1 AS tick FROM p),
    k AS (SELECT {bound} AS n FROM (SELECT count(*) AS c FROM p GROUP BY patient_id)),
    s AS (
      SELECT patient_id, tick, heart_rate, make_timestamp({ORIGIN_US} + tick * 30000000) AS event_time
      FROM t, k WHERE tick < k.n
    )
    SELECT * FROM s {tail}
    """


def dense_windows_sql(prepared: str, max_ticks: int | None) -> str:
    """Windows of the replayed ticks, markers excluded."""
    return f"""
    SELECT patient_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 120000000) AS window_end,
           {exact_mean_sql("heart_rate")} AS avg_hr, count(*) AS n
    FROM (SELECT *, epoch_us(event_time) - epoch_us(event_time) % 120000000 AS ws
          FROM ({ticks_sql(prepared, max_ticks, markers=False)}))
    GROUP BY patient_id, ws
    """


def dense_alerts_sql(prepared: str, max_ticks: int | None, threshold: float) -> str:
    """Alerts over the windows of the replayed ticks."""
    return f"""
    SELECT patient_id, prev AS prev_window_start, window_start AS curr_window_start,
           {round_even_sql("avg_hr", 2)} AS avg_hr
    FROM (SELECT *, lag(window_start) OVER (PARTITION BY patient_id ORDER BY window_start) AS prev
          FROM ({dense_windows_sql(prepared, max_ticks)}) WHERE avg_hr > {threshold} AND NOT isnan(avg_hr))
    WHERE window_start = prev + INTERVAL 2 MINUTE
    """


INTAKE_TICKS_60 = ticks_sql(INTAKE_PREPARED, 60)
INTAKE_TICKS_ALL = ticks_sql(INTAKE_PREPARED, None)
INTAKE_DENSE_WINDOWS = dense_windows_sql(INTAKE_PREPARED, 60)
INTAKE_DENSE_ALERTS = dense_alerts_sql(INTAKE_PREPARED, 60, 100)
INTAKE_FULL_REPLAY_ALERTS = dense_alerts_sql(INTAKE_PREPARED, None, 100)
EVENTS_DENSE_WINDOWS = dense_windows_sql(EVENTS_PREPARED, 60)
EVENTS_DENSE_ALERTS = dense_alerts_sql(EVENTS_PREPARED, 60, 60)

END_MARKERS = f"""
SELECT DISTINCT patient_id, 70.0::DOUBLE AS heart_rate,
       make_timestamp(epoch_us((SELECT max(event_time) FROM vital_readings)) + 600000000) AS event_time
FROM vital_readings
"""
