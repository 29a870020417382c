"""Expected-result SQL (DuckDB dialect) for the batch jobs over ``vital_readings``.

Each constant states a job's result over the tables registered as views
under their own names; the tests run it and compare it with the Spark job.
Timestamps come out as zone-less UTC.
"""


def exact_mean_sql(col: str) -> str:
    """SQL for the exact mean of ``col``: NaN if any is NaN, null if none.

    Values are read through their shortest decimal text, summed as integers
    of 1e-18 and the quotient is written as
    decimal text, which DuckDB converts to the nearest double.
    """
    e18 = f"replace((CASE WHEN isnan({col}) THEN NULL ELSE {col} END)::VARCHAR::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT"
    q = f"(sum({e18}) // count({col}))"
    text = (
        f"CASE WHEN {q} < 0 THEN '-' ELSE '' END || (abs({q}) // 1000000000000000000)::VARCHAR"
        f" || '.' || lpad((abs({q}) % 1000000000000000000)::VARCHAR, 18, '0')"
    )
    return (
        f"CASE WHEN count({col}) = 0 THEN NULL "
        f"WHEN count_if(isnan({col})) > 0 THEN 'NaN'::DOUBLE "
        f"ELSE ({text})::DOUBLE END"
    )


def round_even_sql(x: str, digits: int) -> str:
    """SQL rounding a double's shortest decimal text to ``digits``, halves to even."""
    return f"round_even(({x})::VARCHAR::DECIMAL(38,18), {digits})::DOUBLE"


# Per patient and epoch-aligned 2-minute window: exact mean and row count.
PATIENT_WINDOWS = f"""
WITH r AS (
  SELECT patient_id, heart_rate,
         epoch_us(event_time) - (epoch_us(event_time) % 120000000) AS ws_us
  FROM vital_readings WHERE event_time IS NOT NULL
)
SELECT patient_id,
       make_timestamp(ws_us) AS window_start,
       make_timestamp(ws_us + 120000000) AS window_end,
       {exact_mean_sql("heart_rate")} AS avg_hr,
       count(*) AS n
FROM r GROUP BY patient_id, ws_us
"""

WINDOW_BREACH_FLAGS = f"""
SELECT *, coalesce(avg_hr > 100 AND NOT isnan(avg_hr), false) AS is_breach
FROM ({PATIENT_WINDOWS})
"""

BREACH_WINDOWS_WITH_PREVIOUS = f"""
SELECT patient_id, window_start, window_end, avg_hr, n,
       lag(window_start) OVER (PARTITION BY patient_id ORDER BY window_start) AS prev_breach_start
FROM ({WINDOW_BREACH_FLAGS}) WHERE is_breach
"""

# Two adjacent breaching windows.
SUSTAINED_ALERTS = f"""
WITH b AS ({BREACH_WINDOWS_WITH_PREVIOUS})
SELECT patient_id, prev_breach_start AS prev_window_start, window_start AS curr_window_start,
       {round_even_sql("avg_hr", 2)} AS avg_hr
FROM b WHERE window_start = prev_breach_start + INTERVAL 2 MINUTE
"""

# Three adjacent breaching windows.
SUSTAINED_ALERTS_RUN3 = f"""
WITH b AS (
  SELECT *, lag(window_start, 2) OVER (PARTITION BY patient_id ORDER BY window_start) AS prev2
  FROM ({BREACH_WINDOWS_WITH_PREVIOUS})
)
SELECT patient_id, prev_breach_start AS prev_window_start, window_start AS curr_window_start,
       {round_even_sql("avg_hr", 2)} AS avg_hr
FROM b WHERE window_start = prev_breach_start + INTERVAL 2 MINUTE
         AND window_start = prev2 + INTERVAL 4 MINUTE
"""

BREACH_RUNS = f"""
WITH b AS (
  SELECT *, epoch_us(window_start) // 120000000
            - row_number() OVER (PARTITION BY patient_id ORDER BY window_start) AS island
  FROM ({WINDOW_BREACH_FLAGS}) WHERE is_breach
)
SELECT patient_id, min(window_start) AS run_start, max(window_end) AS run_end,
       count(*) AS n_windows, count(*) - 1 AS n_alerts, max(avg_hr) AS peak_avg_hr
FROM b GROUP BY patient_id, island
"""

ALERT_SUMMARY_BY_PATIENT = f"""
WITH b AS ({BREACH_WINDOWS_WITH_PREVIOUS})
SELECT patient_id, count(*) AS n_alerts, min(window_start) AS first_alert_start,
       max(window_start) AS last_alert_start, max(avg_hr) AS max_avg_hr
FROM b WHERE window_start = prev_breach_start + INTERVAL 2 MINUTE
GROUP BY patient_id
"""

ALERT_THRESHOLD_SWEEP = f"""
WITH w AS ({PATIENT_WINDOWS}),
lv AS (
  SELECT patient_id, window_start,
         CASE WHEN avg_hr IS NULL OR isnan(avg_hr) THEN '-inf'::DOUBLE ELSE avg_hr END AS lvl,
         lag(window_start, 1) OVER k AS p1, lag(window_start, 2) OVER k AS p2,
         lag(CASE WHEN avg_hr IS NULL OR isnan(avg_hr) THEN '-inf'::DOUBLE ELSE avg_hr END, 1) OVER k AS l1,
         lag(CASE WHEN avg_hr IS NULL OR isnan(avg_hr) THEN '-inf'::DOUBLE ELSE avg_hr END, 2) OVER k AS l2
  FROM w WINDOW k AS (PARTITION BY patient_id ORDER BY window_start)
),
grid AS (
  SELECT t::DOUBLE AS threshold, r::INT AS run_length
  FROM (VALUES (90), (100), (110), (120)) a(t), (VALUES (2), (3)) b(r)
),
hits AS (
  SELECT g.threshold, g.run_length, lv.patient_id
  FROM grid g JOIN lv ON lv.lvl > g.threshold
   AND lv.p1 = lv.window_start - INTERVAL 2 MINUTE AND lv.l1 > g.threshold
   AND (g.run_length = 2 OR (lv.p2 = lv.window_start - INTERVAL 4 MINUTE AND lv.l2 > g.threshold))
)
SELECT g.threshold, g.run_length,
       count(h.threshold) AS n_alerts,
       count(DISTINCT CASE WHEN h.threshold IS NULL THEN NULL ELSE coalesce(h.patient_id::VARCHAR, 'null') END) AS n_patients
FROM grid g LEFT JOIN hits h ON g.threshold = h.threshold AND g.run_length = h.run_length
GROUP BY g.threshold, g.run_length
"""

WINDOW_REPORT_LINES = f"""
WITH w AS ({PATIENT_WINDOWS})
SELECT patient_id, window_start,
       row_number() OVER (ORDER BY patient_id NULLS FIRST, window_start) AS line_no,
       '  patient ' || coalesce(printf('%2d', patient_id), 'null')
       || ' | window ' || strftime(window_start, '%H:%M:%S') || '-' || strftime(window_end, '%H:%M:%S')
       || ' | avg HR ' || CASE WHEN avg_hr IS NULL THEN '  null' WHEN isnan(avg_hr) THEN '   nan'
                               ELSE printf('%6.2f', {round_even_sql("avg_hr", 2)}) END
       || ' bpm' || CASE WHEN avg_hr > 100 AND NOT isnan(avg_hr) THEN '  <-- HIGH' ELSE '' END AS line
FROM w
"""

ALERT_MESSAGES = f"""
WITH b AS ({BREACH_WINDOWS_WITH_PREVIOUS})
SELECT patient_id, window_start AS curr_window_start,
       '  *** CLINICAL ALERT *** patient ' || coalesce(patient_id::VARCHAR, 'null')
       || ': avg HR > 100 bpm in two consecutive windows (' || strftime(prev_breach_start, '%H:%M')
       || '-' || strftime(window_start, '%H:%M') || '), latest avg '
       || printf('%.1f', {round_even_sql("avg_hr", 1)}) || ' bpm' AS message
FROM b WHERE window_start = prev_breach_start + INTERVAL 2 MINUTE
"""

# Every window with its breach and alert flags.
FLAGGED_WINDOWS = f"""
SELECT w.*, a.patient_id IS NOT NULL OR a.curr_window_start IS NOT NULL AS is_alert
FROM ({WINDOW_BREACH_FLAGS}) w LEFT JOIN ({SUSTAINED_ALERTS}) a
  ON a.patient_id IS NOT DISTINCT FROM w.patient_id AND a.curr_window_start = w.window_start
"""

PATIENT_DAYS = f"""
WITH r AS (
  SELECT patient_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN NOT isnan(heart_rate) THEN heart_rate END AS rate
  FROM vital_readings WHERE event_time IS NOT NULL
),
c AS (SELECT patient_id, day, count(*) AS n_readings, count(*) - count(rate) AS n_missing,
             {exact_mean_sql("rate")} AS mean_hr, min(rate) AS min_hr, max(rate) AS max_hr FROM r GROUP BY ALL),
w AS (SELECT patient_id, CAST(window_start AS DATE) AS day, count(*) AS n_windows,
             count_if(is_breach) AS n_breaches, count_if(is_alert) AS n_alerts FROM ({FLAGGED_WINDOWS}) GROUP BY ALL)
SELECT c.*, n_windows, n_breaches, n_alerts
FROM c JOIN w ON c.patient_id IS NOT DISTINCT FROM w.patient_id AND c.day = w.day
"""

WARD_DAYS = f"""
WITH w AS (SELECT *, row_number() OVER () AS id FROM ({FLAGGED_WINDOWS})),
p AS (
  SELECT w.*, m.ward, row_number() OVER (PARTITION BY w.id ORDER BY m.moved_at DESC NULLS LAST, m.move_id DESC) AS nth
  FROM w LEFT JOIN ward_moves m
    ON m.patient_id = w.patient_id AND epoch_us(m.moved_at) <= epoch_us(w.window_start)
)
SELECT ward, CAST(window_start AS DATE) AS day,
       count(DISTINCT patient_id) + max((patient_id IS NULL)::INT) AS n_patients,
       count(*) AS n_windows, count_if(is_breach) AS n_breaches, count_if(is_alert) AS n_alerts
FROM p WHERE nth = 1 GROUP BY ALL
"""
