"""Expected-result SQL (DuckDB dialect) for the sparse-profile jobs over ``events``."""

from bedside.plans.vitals_sql import exact_mean_sql, round_even_sql

# Per user and epoch-aligned 6-hour window of ts (read as UTC).
USER_WINDOWS = f"""
WITH r AS (
  SELECT user_id, value, epoch_us(ts) - (epoch_us(ts) % 21600000000) AS ws_us
  FROM events WHERE ts IS NOT NULL
)
SELECT user_id, make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + 21600000000) AS window_end,
       {exact_mean_sql("value")} AS avg_value, count(*) AS n
FROM r GROUP BY user_id, ws_us
"""

USER_BREACH_WINDOWS = f"""
SELECT *, lag(window_start) OVER (PARTITION BY user_id ORDER BY window_start) AS prev_breach_start
FROM ({USER_WINDOWS}) WHERE avg_value > 100 AND NOT isnan(avg_value)
"""

USER_ALERTS_UNROUNDED = f"""
SELECT user_id, prev_breach_start AS prev_window_start, window_start AS curr_window_start, avg_value
FROM ({USER_BREACH_WINDOWS}) WHERE window_start = prev_breach_start + INTERVAL 6 HOUR
"""

USER_SUSTAINED_ALERTS = f"""
SELECT user_id, prev_window_start, curr_window_start, {round_even_sql("avg_value", 2)} AS avg_value
FROM ({USER_ALERTS_UNROUNDED})
"""

USER_FIRST_ALERTS = f"""
SELECT row_number() OVER (ORDER BY curr_window_start, user_id NULLS LAST) AS rank, *
FROM ({USER_SUSTAINED_ALERTS}) ORDER BY curr_window_start, user_id NULLS LAST LIMIT 15
"""

USER_ALERT_MESSAGES = f"""
SELECT user_id, curr_window_start,
       '  *** CLINICAL ALERT *** patient ' || coalesce(user_id::VARCHAR, 'null')
       || ': avg HR > 100 bpm in two consecutive windows (' || strftime(prev_window_start, '%H:%M')
       || '-' || strftime(curr_window_start, '%H:%M') || '), latest avg '
       || printf('%.1f', {round_even_sql("avg_value", 1)}) || ' bpm' AS message
FROM ({USER_ALERTS_UNROUNDED})
"""

USER_WINDOW_REPORT_LINES = f"""
SELECT user_id, window_start,
       row_number() OVER (ORDER BY user_id NULLS FIRST, window_start) AS line_no,
       '  patient ' || coalesce(printf('%2d', user_id), 'null')
       || ' | window ' || strftime(window_start, '%H:%M:%S') || '-' || strftime(window_end, '%H:%M:%S')
       || ' | avg HR ' || CASE WHEN avg_value IS NULL THEN '  null' WHEN isnan(avg_value) THEN '   nan'
                               ELSE printf('%6.2f', {round_even_sql("avg_value", 2)}) END
       || ' bpm' || CASE WHEN avg_value > 100 AND NOT isnan(avg_value) THEN '  <-- HIGH' ELSE '' END AS line
FROM ({USER_WINDOWS})
"""
