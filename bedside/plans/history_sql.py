"""Expected-result SQL (DuckDB dialect) for report-history, alert-log and quality jobs."""

from bedside.plans.vitals_sql import exact_mean_sql, round_even_sql

CURRENT_WINDOW_REPORTS = """
SELECT DISTINCT r.* FROM window_reports r
JOIN (SELECT run_id, batch_id, max(written_at) AS w FROM window_reports GROUP BY ALL) l
  ON r.run_id = l.run_id AND r.batch_id = l.batch_id AND r.written_at = l.w
"""

REPORT_ALERTS = f"""
WITH c AS ({CURRENT_WINDOW_REPORTS}),
b AS (
  SELECT run_id, patient_id, window_start, max(avg_hr) AS avg_hr FROM c
  WHERE avg_hr > 100 AND NOT isnan(avg_hr) GROUP BY ALL
),
l AS (
  SELECT *, lag(window_start) OVER (PARTITION BY run_id, patient_id ORDER BY window_start) AS prev FROM b
)
SELECT run_id, patient_id, prev AS prev_window_start, window_start AS curr_window_start,
       {round_even_sql("avg_hr", 2)} AS avg_hr
FROM l WHERE window_start = prev + INTERVAL 2 MINUTE
"""

RUN_SUMMARY = f"""
WITH c AS ({CURRENT_WINDOW_REPORTS}),
a AS (SELECT run_id, count(*) AS n_alerts FROM ({REPORT_ALERTS}) GROUP BY ALL)
SELECT c.run_id, count(DISTINCT batch_id) AS n_batches, count(*) AS n_windows,
       count_if(avg_hr > 100 AND NOT isnan(avg_hr)) AS n_breaches,
       coalesce(any_value(a.n_alerts), 0) AS n_alerts,
       min(window_start) AS first_window, max(window_start) AS last_window
FROM c LEFT JOIN a ON c.run_id = a.run_id GROUP BY c.run_id
"""

MERGED_ALERT_LOG = """
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY patient_id, curr_window_start
           ORDER BY avg_hr IS NOT NULL DESC, log_file DESC, avg_hr DESC NULLS LAST,
                    prev_window_start IS NOT NULL DESC, prev_window_start DESC) AS pick,
         count(*) OVER (PARTITION BY patient_id, curr_window_start) AS n_logged
  FROM alert_log
)
SELECT patient_id, coalesce(prev_window_start, curr_window_start - INTERVAL 2 MINUTE) AS prev_window_start,
       curr_window_start, avg_hr, n_logged
FROM ranked WHERE pick = 1
"""

FIRST_LOGGED_ALERTS = """
WITH d AS (SELECT DISTINCT patient_id, prev_window_start, curr_window_start, avg_hr FROM alert_log)
SELECT row_number() OVER (ORDER BY curr_window_start NULLS LAST, patient_id NULLS LAST,
                                   prev_window_start NULLS LAST, avg_hr NULLS LAST) AS rank, *
FROM d ORDER BY rank LIMIT 15
"""

REPEATED_READINGS = """
SELECT patient_id, event_time, heart_rate, count(*) AS copies, count(DISTINCT source_file) AS files
FROM vital_readings GROUP BY ALL HAVING count(*) >= 2
"""

FILE_INGEST_SUMMARY = """
SELECT source_file, min(arrived_at) AS arrived_at, count(*) AS n_rows,
       count_if(patient_id IS NULL) AS n_null_patient,
       count_if(heart_rate IS NULL OR isnan(heart_rate)) AS n_missing_hr,
       count_if(event_time IS NULL) AS n_null_time,
       min(event_time) AS min_event_time, max(event_time) AS max_event_time
FROM vital_readings GROUP BY source_file
"""

# Gaps of at least two missing 30-second ticks between ticks with readings.
MONITOR_DROPOUTS = """
WITH t AS (
  SELECT DISTINCT patient_id, epoch_us(event_time) - epoch_us(event_time) % 30000000 AS tick
  FROM vital_readings WHERE patient_id IS NOT NULL AND event_time IS NOT NULL
), g AS (SELECT *, lag(tick) OVER (PARTITION BY patient_id ORDER BY tick) AS prev FROM t)
SELECT patient_id, make_timestamp(prev + 30000000) AS gap_start, make_timestamp(tick) AS gap_end,
       (tick - prev) // 30000000 - 1 AS missing_ticks
FROM g WHERE prev IS NOT NULL AND (tick - prev) // 30000000 - 1 >= 2
"""

INTAKE_WORKBOOK_PROFILE = f"""
SELECT source_file, count(*) AS n_rows,
       count_if(heart_rate_bpm IS NULL OR isnan(heart_rate_bpm)) AS n_missing_rate,
       count(*) - count(DISTINCT patient_number) AS n_repeated,
       {exact_mean_sql("r")} AS mean_rate,
       100.0 * count_if(r > 100) / count(r) AS pct_above
FROM (SELECT *, CASE WHEN isnan(heart_rate_bpm) THEN NULL ELSE heart_rate_bpm END AS r FROM intake_records)
GROUP BY source_file
"""

# Seconds from the end of each alert's window until its report was written.
ALERT_LATENCY = f"""
SELECT a.run_id, a.patient_id, a.curr_window_start, min(c.written_at) AS written_at,
       (epoch_us(min(c.written_at)) - epoch_us(max(c.window_end))) / 1e6 AS latency_seconds
FROM ({REPORT_ALERTS}) a JOIN ({CURRENT_WINDOW_REPORTS}) c
  ON c.run_id = a.run_id AND c.patient_id IS NOT DISTINCT FROM a.patient_id AND c.window_start = a.curr_window_start
GROUP BY ALL
"""
