"""Expected-result SQL (DuckDB dialect) for the monitor's output from the landing log."""

from bedside.plans.vitals_sql import SUSTAINED_ALERTS, exact_mean_sql, round_even_sql

ORIGIN_US = 1781395200000000  # 2026-06-14 00:00:00 UTC in microseconds


def kept_readings_sql(restart_us: int | None = None) -> str:
    """Landed readings the monitor keeps: window end after M(b-2) - 4 min."""
    restart = ""
    if restart_us is not None:
        rs = (restart_us - ORIGIN_US) // 30000000
        restart = f"""
          , CASE WHEN slot >= {rs} AND coalesce(lag(slot) OVER o < {rs}, true)
                 THEN max(m) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS m_restart"""
    pick = "coalesce(m_restart, m2)" if restart_us is not None else "m2"
    return f"""
    WITH r AS (
      SELECT *, ((epoch_us(arrived_at) - {ORIGIN_US}) // 30000000) AS slot FROM vital_readings
    ), s AS (SELECT slot, max(event_time) AS m FROM r GROUP BY slot),
    t AS (
      SELECT slot, max(m) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS m2 {restart}
      FROM s WINDOW o AS (ORDER BY slot)
    )
    SELECT r.*, coalesce(
             epoch_us(event_time) - (epoch_us(event_time) % 120000000) + 120000000
               <= epoch_us({pick}) - 240000000, false) AS is_late
    FROM r JOIN t USING (slot)
    """


def _windows(kept: str) -> str:
    return f"""
    SELECT patient_id, make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + 120000000) AS window_end,
           {exact_mean_sql("heart_rate")} AS avg_hr, count(*) AS n
    FROM (SELECT *, epoch_us(event_time) - (epoch_us(event_time) % 120000000) AS ws_us
          FROM ({kept}) WHERE NOT is_late AND event_time IS NOT NULL)
    GROUP BY patient_id, ws_us
    """


def _alerts(windows: str) -> str:
    return f"""
    SELECT patient_id, prev AS prev_window_start, window_start AS curr_window_start,
           {round_even_sql("avg_hr", 2)} AS avg_hr
    FROM (SELECT *, lag(window_start) OVER (PARTITION BY patient_id ORDER BY window_start) AS prev
          FROM ({windows}) WHERE avg_hr > 100 AND NOT isnan(avg_hr))
    WHERE window_start = prev + INTERVAL 2 MINUTE
    """


STREAM_WINDOWS = _windows(kept_readings_sql())

STREAM_BREACH_WINDOWS = f"SELECT * FROM ({STREAM_WINDOWS}) WHERE avg_hr > 100 AND NOT isnan(avg_hr)"

STREAM_ALERTS = _alerts(STREAM_WINDOWS)

LATE_ROWS = f"""
SELECT patient_id, heart_rate, event_time, source_file, arrived_at
FROM ({kept_readings_sql()}) WHERE is_late
"""

# Restarted at 2026-06-17 00:00 UTC.
RESTARTED_STREAM_ALERTS = _alerts(_windows(kept_readings_sql(ORIGIN_US + 3 * 86400 * 1000000)))

# Each patient's latest window, and the run of breaching windows that ends with it.
STATUS_BOARD = f"""
WITH w AS (SELECT *, coalesce(avg_hr > 100 AND NOT isnan(avg_hr), false) AS hot FROM ({STREAM_WINDOWS})),
r AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, hot ORDER BY window_start) AS nth,
         row_number() OVER (PARTITION BY patient_id ORDER BY window_start DESC) AS from_last
  FROM w
),
i AS (SELECT *, epoch_us(window_start) // 120000000 - nth AS run FROM r),
s AS (SELECT *, min(window_start) OVER (PARTITION BY patient_id, hot, run) AS since FROM i)
SELECT patient_id, window_start, avg_hr, n, CASE WHEN hot THEN since END AS breach_since,
       hot AND since < window_start AS in_alert
FROM s WHERE from_last = 1
"""

# Alerts that differ between the complete readings and those that were in time.
LATE_DATA_ALERTS = f"""
WITH f AS ({SUSTAINED_ALERTS}), l AS ({STREAM_ALERTS}),
b AS (
  SELECT coalesce(f.patient_id, l.patient_id) AS patient_id,
         coalesce(f.curr_window_start, l.curr_window_start) AS curr_window_start,
         CASE WHEN l.curr_window_start IS NULL THEN 'missed' WHEN f.curr_window_start IS NULL THEN 'false' ELSE 'changed' END AS outcome,
         f.avg_hr AS full_avg_hr, l.avg_hr AS live_avg_hr
  FROM f FULL JOIN l ON f.patient_id IS NOT DISTINCT FROM l.patient_id AND f.curr_window_start = l.curr_window_start
  WHERE f.avg_hr IS DISTINCT FROM l.avg_hr
)
SELECT b.*, (SELECT count(*) FROM ({LATE_ROWS}) d
             WHERE d.patient_id IS NOT DISTINCT FROM b.patient_id
               AND epoch_us(d.event_time) >= epoch_us(b.curr_window_start) - 120000000
               AND epoch_us(d.event_time) < epoch_us(b.curr_window_start) + 120000000) AS late_rows
FROM b
"""

# Windows that end less than the watermark's delay before the latest reading, and their alerts.
OPEN_WINDOWS = f"""
SELECT w.patient_id, w.window_start, w.avg_hr, w.n, a.curr_window_start IS NOT NULL AS unseen_alert
FROM ({STREAM_WINDOWS}) w
LEFT JOIN ({STREAM_ALERTS}) a ON a.patient_id IS NOT DISTINCT FROM w.patient_id AND a.curr_window_start = w.window_start
WHERE w.window_end > (SELECT max(event_time) FROM vital_readings) - INTERVAL 4 MINUTE
"""
