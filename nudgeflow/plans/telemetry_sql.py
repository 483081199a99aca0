"""Reference SQL (DuckDB dialect) for the telemetry window queries.

Each constant is a complete query over a view named ``telemetry`` that states
what the Spark job computes, written the straightforward single-machine way
(whole-series windows, exact medians). Tests run both and compare.
"""

# Shared common table expressions: distinct readings, ordered and filled
# series, scaler, standardised rows, gaps, interval, geometry, window members
# and per-window statistics.
_PRELUDE = """
WITH dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY received_at) AS _rn FROM telemetry
  ) WHERE _rn = 1
),
readings AS (
  SELECT reading_id, user_id, timestamp,
    CASE WHEN isnan(scroll_speed) THEN NULL ELSE scroll_speed END AS scroll_speed,
    CASE WHEN isnan(swipe_count) THEN NULL ELSE swipe_count END AS swipe_count,
    CASE WHEN isnan(touches_per_minute) THEN NULL ELSE touches_per_minute END AS touches_per_minute,
    CASE WHEN isnan(session_duration) THEN NULL ELSE session_duration END AS session_duration,
    screen_on_off, active_app, received_at
  FROM dedup
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp ASC NULLS LAST, reading_id) - 1 AS row_idx
  FROM readings
),
forward AS (
  SELECT user_id, row_idx, reading_id,
    last_value(timestamp IGNORE NULLS) OVER w AS timestamp,
    last_value(scroll_speed IGNORE NULLS) OVER w AS scroll_speed,
    last_value(swipe_count IGNORE NULLS) OVER w AS swipe_count,
    last_value(touches_per_minute IGNORE NULLS) OVER w AS touches_per_minute,
    last_value(session_duration IGNORE NULLS) OVER w AS session_duration,
    last_value(screen_on_off IGNORE NULLS) OVER w AS screen_on_off,
    last_value(active_app IGNORE NULLS) OVER w AS active_app
  FROM ordered
  WINDOW w AS (PARTITION BY user_id ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
backward AS (
  SELECT user_id, row_idx, reading_id,
    coalesce(timestamp, first_value(timestamp IGNORE NULLS) OVER w) AS timestamp,
    coalesce(scroll_speed, first_value(scroll_speed IGNORE NULLS) OVER w) AS scroll_speed,
    coalesce(swipe_count, first_value(swipe_count IGNORE NULLS) OVER w) AS swipe_count,
    coalesce(touches_per_minute, first_value(touches_per_minute IGNORE NULLS) OVER w) AS touches_per_minute,
    coalesce(session_duration, first_value(session_duration IGNORE NULLS) OVER w) AS session_duration,
    coalesce(screen_on_off, first_value(screen_on_off IGNORE NULLS) OVER w) AS screen_on_off,
    coalesce(active_app, first_value(active_app IGNORE NULLS) OVER w) AS active_app
  FROM forward
  WINDOW w AS (PARTITION BY user_id ORDER BY row_idx ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
cleaned AS (
  SELECT * FROM backward
  WHERE scroll_speed IS NOT NULL AND swipe_count IS NOT NULL AND touches_per_minute IS NOT NULL
),
stats AS (
  SELECT avg(scroll_speed) AS m1, stddev_pop(scroll_speed) AS s1,
         avg(swipe_count) AS m2, stddev_pop(swipe_count) AS s2,
         avg(touches_per_minute) AS m3, stddev_pop(touches_per_minute) AS s3,
         avg(session_duration) AS m4, stddev_pop(session_duration) AS s4
  FROM cleaned
),
scaler AS (
  SELECT m1, CASE WHEN s1 IS NULL OR s1 = 0 THEN 1.0 ELSE s1 END AS c1,
         m2, CASE WHEN s2 IS NULL OR s2 = 0 THEN 1.0 ELSE s2 END AS c2,
         m3, CASE WHEN s3 IS NULL OR s3 = 0 THEN 1.0 ELSE s3 END AS c3,
         m4, CASE WHEN s4 IS NULL OR s4 = 0 THEN 1.0 ELSE s4 END AS c4
  FROM stats
),
scaled AS (
  SELECT user_id, row_idx, timestamp,
    (scroll_speed - m1) / c1 AS scroll_speed,
    (swipe_count - m2) / c2 AS swipe_count,
    (touches_per_minute - m3) / c3 AS touches_per_minute,
    (session_duration - m4) / c4 AS session_duration
  FROM cleaned, scaler
),
gaps AS (
  SELECT user_id, row_idx,
    epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (PARTITION BY user_id ORDER BY row_idx) AS gap_us
  FROM cleaned
),
interval AS (
  SELECT user_id,
    CASE WHEN count(gap_us) = 0 OR quantile_cont(gap_us, 0.5) <= 0 THEN 1.0
         ELSE quantile_cont(gap_us, 0.5) / 1e6 END AS interval_seconds,
    count(gap_us) AS n_gaps
  FROM gaps GROUP BY user_id
),
sized AS (
  SELECT i.user_id, c.n_rows, i.interval_seconds,
    greatest(1, CAST(round_even(30.0 / i.interval_seconds, 0) AS INTEGER)) AS size_rows,
    greatest(1, CAST(round_even(10.0 / i.interval_seconds, 0) AS INTEGER)) AS step_rows
  FROM interval i JOIN (SELECT user_id, count(*) AS n_rows FROM cleaned GROUP BY user_id) c USING (user_id)
),
geometry AS (
  SELECT *, CASE WHEN n_rows < size_rows THEN 0
                 ELSE CAST(floor((n_rows - size_rows) / step_rows) AS BIGINT) + 1 END AS n_windows
  FROM sized
),
members AS (
  SELECT s.*, k AS window_id, CAST(s.row_idx - k * g.step_rows AS INTEGER) AS pos, g.step_rows
  FROM scaled s JOIN geometry g USING (user_id),
       LATERAL (SELECT unnest(range(
         CAST(greatest(0, ceil((s.row_idx - g.size_rows + 1) / g.step_rows)) AS BIGINT),
         CAST(least(floor(s.row_idx / g.step_rows), g.n_windows - 1) AS BIGINT) + 1)) AS k) ks
),
member_stats AS (
  SELECT *,
    quantile_cont(scroll_speed, 0.75) OVER wk AS p75,
    avg(scroll_speed) OVER wk AS ms,
    stddev_pop(scroll_speed) OVER wk AS sds
  FROM members
  WINDOW wk AS (PARTITION BY user_id, window_id)
),
win AS (
  SELECT user_id, window_id,
    count(*) AS w,
    avg(scroll_speed) AS avg_scroll_speed,
    count(*) FILTER (WHERE scroll_speed > p75) / count(*) AS burst_scrolls,
    (abs(avg(swipe_count)) + abs(avg(touches_per_minute))) / 2 AS swipe_intensity,
    CASE WHEN avg(touches_per_minute) = 0 THEN 0.0
         ELSE stddev_samp(touches_per_minute) / abs(avg(touches_per_minute)) END AS touch_variation,
    CASE WHEN count(*) < 2 OR max(sds) = 0 THEN 0.0
         ELSE count(*) FILTER (WHERE abs(scroll_speed - ms) > 2 * sds) / count(*) END AS engagement_spike,
    (abs(avg(scroll_speed)) + abs(avg(swipe_count)) + abs(avg(touches_per_minute))) / 3 AS label_score
  FROM member_stats
  GROUP BY user_id, window_id
),
win_ts AS (
  SELECT user_id, window_id, arg_min(timestamp, pos) AS start_ts, arg_max(timestamp, pos) AS end_ts
  FROM members GROUP BY user_id, window_id
),
features AS (
  SELECT win.*, win_ts.start_ts, win_ts.end_ts,
    CASE WHEN touch_variation IS NULL THEN NULL ELSE least(greatest(
      0.25 * abs(avg_scroll_speed) + 0.20 * burst_scrolls + 0.20 * swipe_intensity
      + 0.20 * touch_variation + 0.15 * engagement_spike, 0.0), 1.0) END AS compulsive_score,
    CASE WHEN label_score > 0.7 THEN 1 ELSE 0 END AS label
  FROM win JOIN win_ts USING (user_id, window_id)
)
"""

# Flagged windows with their span, size, label score and six features.
COMPULSIVE_STRETCHES_SQL = _PRELUDE + """
SELECT user_id, window_id, start_ts, end_ts, CAST(w AS INTEGER) AS n_rows, label_score,
       avg_scroll_speed, burst_scrolls, swipe_intensity, touch_variation, engagement_spike, compulsive_score
FROM features WHERE label = 1
"""

# The six features of every window.
WINDOW_FEATURES_SQL = _PRELUDE + """
SELECT user_id, window_id, avg_scroll_speed, burst_scrolls, swipe_intensity, touch_variation,
       engagement_spike, compulsive_score
FROM features
"""

# Label score and label of every window.
HEURISTIC_LABEL_SQL = _PRELUDE + """
SELECT user_id, window_id, label_score, CAST(label AS BIGINT) AS label FROM features
"""

# Window count per label, both labels shown.
LABEL_DISTRIBUTION_SQL = _PRELUDE + """
SELECT l.label, CAST(count(f.label) AS BIGINT) AS windows
FROM (VALUES (0), (1)) l(label) LEFT JOIN features f ON f.label = l.label
GROUP BY l.label
"""

# Per-user window counts, flagged share and scores.
USER_COMPULSIVE_SUMMARY_SQL = _PRELUDE + """
SELECT user_id, CAST(count(*) AS BIGINT) AS windows, CAST(sum(label) AS BIGINT) AS flagged,
       sum(label) / count(*) AS flagged_share, avg(compulsive_score) AS mean_compulsive,
       max(label_score) AS max_label_score
FROM features GROUP BY user_id
"""

# Distinct readings ordered by time within each user.
ORDER_SAMPLES_SQL = _PRELUDE + """
SELECT user_id, reading_id, timestamp, CAST(row_idx AS BIGINT) AS row_idx FROM ordered
"""

# Every column forward filled along each user's order.
FORWARD_FILL_SQL = _PRELUDE + """
SELECT user_id, CAST(row_idx AS BIGINT) AS row_idx, reading_id, timestamp, scroll_speed, swipe_count,
       touches_per_minute, session_duration, screen_on_off, active_app FROM forward
"""

# Forward fill followed by backward fill.
BACKWARD_FILL_SQL = _PRELUDE + """
SELECT user_id, CAST(row_idx AS BIGINT) AS row_idx, reading_id, timestamp, scroll_speed, swipe_count,
       touches_per_minute, session_duration, screen_on_off, active_app FROM backward
"""

# Cleaned series: filled and without users lacking a critical channel.
CLEAN_TELEMETRY_SQL = _PRELUDE + """
SELECT user_id, CAST(row_idx AS BIGINT) AS row_idx, reading_id, timestamp, scroll_speed, swipe_count,
       touches_per_minute, session_duration, screen_on_off, active_app FROM cleaned
"""

# Users dropped for a wholly empty critical channel.
DROP_INCOMPLETE_SQL = _PRELUDE + """
SELECT user_id, CAST(count(*) AS BIGINT) AS rows_dropped,
       list_sort(list_filter([
         CASE WHEN count(scroll_speed) = 0 THEN 'scroll_speed' END,
         CASE WHEN count(swipe_count) = 0 THEN 'swipe_count' END,
         CASE WHEN count(touches_per_minute) = 0 THEN 'touches_per_minute' END], lambda x: x IS NOT NULL)) AS missing
FROM backward GROUP BY user_id
HAVING count(scroll_speed) = 0 OR count(swipe_count) = 0 OR count(touches_per_minute) = 0
"""

# Channel statistics of the scaler.
SCALER_FIT_SQL = _PRELUDE + """
SELECT 'scroll_speed' AS channel, m1 AS mean, c1 AS scale FROM scaler
UNION ALL SELECT 'swipe_count', m2, c2 FROM scaler
UNION ALL SELECT 'touches_per_minute', m3, c3 FROM scaler
UNION ALL SELECT 'session_duration', m4, c4 FROM scaler
"""

# Standardised cleaned rows.
SCALER_APPLY_SQL = _PRELUDE + """
SELECT s.user_id, CAST(s.row_idx AS BIGINT) AS row_idx, s.timestamp, s.scroll_speed, s.swipe_count,
       s.touches_per_minute, s.session_duration, c.screen_on_off, c.active_app
FROM scaled s JOIN cleaned c USING (user_id, row_idx)
"""

# Seconds since the previous cleaned row.
SAMPLE_GAPS_SQL = _PRELUDE + """
SELECT user_id, CAST(row_idx AS BIGINT) AS row_idx, gap_us / 1e6 AS gap_seconds FROM gaps
"""

# Median sampling interval per user.
SAMPLING_INTERVAL_SQL = _PRELUDE + """
SELECT user_id, interval_seconds, CAST(n_gaps AS BIGINT) AS n_gaps FROM interval
"""

# Window size, step and count per user.
WINDOW_GEOMETRY_SQL = _PRELUDE + """
SELECT user_id, CAST(n_rows AS BIGINT) AS n_rows, interval_seconds, size_rows, step_rows,
       CAST(n_windows AS BIGINT) AS n_windows FROM geometry
"""

# Window membership of cleaned rows.
SLIDING_WINDOWS_SQL = _PRELUDE + """
SELECT user_id, CAST(window_id AS BIGINT) AS window_id, pos, CAST(row_idx AS BIGINT) AS row_idx FROM members
"""

# Null counts per column before and after cleaning.
NULL_PROFILE_SQL = _PRELUDE + """
SELECT 'raw' AS stage, col AS column_name, CAST(nulls AS BIGINT) AS nulls, CAST(n AS BIGINT) AS rows FROM (
  SELECT count(*) AS n,
    count(*) - count(reading_id) AS reading_id, count(*) - count(user_id) AS user_id,
    count(*) - count(timestamp) AS timestamp, count(*) - count(scroll_speed) AS scroll_speed,
    count(*) - count(swipe_count) AS swipe_count, count(*) - count(touches_per_minute) AS touches_per_minute,
    count(*) - count(session_duration) AS session_duration, count(*) - count(screen_on_off) AS screen_on_off,
    count(*) - count(active_app) AS active_app, count(*) - count(received_at) AS received_at
  FROM readings
) UNPIVOT (nulls FOR col IN (reading_id, user_id, timestamp, scroll_speed, swipe_count, touches_per_minute,
                             session_duration, screen_on_off, active_app, received_at))
UNION ALL
SELECT 'cleaned', col, CAST(nulls AS BIGINT), CAST(n AS BIGINT) FROM (
  SELECT count(*) AS n,
    count(*) - count(user_id) AS user_id, count(*) - count(row_idx) AS row_idx,
    count(*) - count(reading_id) AS reading_id, count(*) - count(timestamp) AS timestamp,
    count(*) - count(scroll_speed) AS scroll_speed, count(*) - count(swipe_count) AS swipe_count,
    count(*) - count(touches_per_minute) AS touches_per_minute,
    count(*) - count(session_duration) AS session_duration, count(*) - count(screen_on_off) AS screen_on_off,
    count(*) - count(active_app) AS active_app
  FROM cleaned
) UNPIVOT (nulls FOR col IN (user_id, row_idx, reading_id, timestamp, scroll_speed, swipe_count,
                             touches_per_minute, session_duration, screen_on_off, active_app))
"""

# Features and label of every window (the stream's emitted set).
WINDOW_SCORES_SQL = _PRELUDE + """
SELECT user_id, window_id, label_score, CAST(label AS BIGINT) AS label, avg_scroll_speed, burst_scrolls,
       swipe_intensity, touch_variation, engagement_spike, compulsive_score
FROM features
"""

# Accepted readings: earliest delivery per reading id, NaN as NULL, sample time present.
ACCEPTED_TELEMETRY_SQL = _PRELUDE + """
SELECT reading_id, user_id, timestamp, scroll_speed, swipe_count, touches_per_minute, session_duration,
       screen_on_off, active_app, received_at
FROM readings WHERE timestamp IS NOT NULL
"""

# Largest gap between the cumulative shares of a week's values and all earlier ones.
CHANNEL_DRIFT_SQL = _PRELUDE + """,
observed AS (
  SELECT channel, CAST(date_trunc('week', timestamp) AS DATE) AS week_start, value
  FROM (SELECT * FROM readings WHERE timestamp IS NOT NULL)
  UNPIVOT (value FOR channel IN (scroll_speed, swipe_count, touches_per_minute, session_duration))
),
at_value AS (
  SELECT w.channel, w.week_start, o.value, count(*) FILTER (o.week_start = w.week_start) AS own,
    count(*) FILTER (o.week_start < w.week_start) AS before
  FROM (SELECT DISTINCT channel, week_start FROM observed) w
  JOIN observed o ON o.channel = w.channel AND o.week_start <= w.week_start GROUP BY ALL
),
runs AS (
  SELECT channel, week_start, sum(own) OVER v AS own_to, sum(before) OVER v AS before_to,
    sum(own) OVER w AS n, sum(before) OVER w AS n_before
  FROM at_value WINDOW w AS (PARTITION BY channel, week_start), v AS (PARTITION BY channel, week_start ORDER BY value)
)
SELECT channel, week_start, CAST(n AS BIGINT) AS n, CAST(n_before AS BIGINT) AS n_before,
  max(abs(own_to / n - before_to / n_before)) AS distance
FROM runs WHERE n_before > 0 GROUP BY ALL
"""

# Per app key: users, readings, readings inside a flagged window, and the share.
APP_COMPULSIVE_SHARE_SQL = _PRELUDE + r""",
flag AS (
  SELECT m.user_id, m.row_idx, max(f.label) AS flagged
  FROM members m JOIN features f USING (user_id, window_id)
  GROUP BY m.user_id, m.row_idx
),
per_user AS (
  SELECT lower(regexp_replace(
           regexp_replace(c.active_app, '^[\t\n\x0B\f\r\p{Z}]+|[\t\n\x0B\f\r\p{Z}]+$', '', 'g'),
           '[\t\n\x0B\f\r\p{Z}]+', ' ', 'g')) AS app,
         c.user_id, count(*) AS readings, sum(coalesce(flag.flagged, 0)) AS flagged
  FROM cleaned c LEFT JOIN flag USING (user_id, row_idx)
  GROUP BY ALL
)
SELECT app, CAST(count(*) AS BIGINT) AS users, CAST(sum(readings) AS BIGINT) AS readings,
       CAST(sum(flagged) AS BIGINT) AS flagged_readings, sum(flagged) / sum(readings) AS flagged_share
FROM per_user GROUP BY app
"""

# Sessions: a gap over 300 s (or none) starts one; named by the first row's position.
USAGE_SESSIONS_SQL = _PRELUDE + """,
tagged AS (
  SELECT c.*, max(CASE WHEN c.row_idx = 0 OR g.gap_us IS NULL OR g.gap_us > 300000000 THEN c.row_idx END)
           OVER (PARTITION BY c.user_id ORDER BY c.row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS session_start
  FROM cleaned c JOIN gaps g USING (user_id, row_idx)
)
SELECT user_id, CAST(session_start AS BIGINT) AS session_start, min(timestamp) AS start_ts, max(timestamp) AS end_ts,
       CAST(count(*) AS BIGINT) AS readings,
       (epoch_us(max(timestamp)) - epoch_us(min(timestamp))) / 1e6 AS duration_seconds,
       avg(scroll_speed) AS mean_scroll_speed, sum(swipe_count) AS swipes,
       avg(touches_per_minute) AS mean_touches_per_minute
FROM tagged GROUP BY user_id, session_start
"""

# Balanced class weights of the stratified split's training rows. Training counts
# per label follow from the quotas alone: test takes ceil(0.2 n) windows and
# validation ceil(0.25 (n - n_test)), each shared among labels by floors plus
# largest remainders (ties to the lower label). Valid when every label present
# has at least two windows (the stratified case).
CLASS_WEIGHTS_SQL = _PRELUDE + """,
lab AS (SELECT label, count(*) AS cnt FROM features GROUP BY label),
tot AS (SELECT sum(cnt) AS n, ceil(0.2 * sum(cnt)) AS n_test FROM lab),
tq AS (
  SELECT label, cnt, n, n_test, floor(n_test * cnt / n) AS q,
         n_test * cnt - floor(n_test * cnt / n) * n AS rem
  FROM lab, tot
),
t AS (
  SELECT label, cnt, n, n_test,
    q + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) - 1 < n_test - sum(q) OVER () THEN 1 ELSE 0 END AS test
  FROM tq
),
vq AS (
  SELECT label, cnt, test, cnt - test AS rest, n - n_test AS r, ceil(0.25 * (n - n_test)) AS n_val FROM t
),
vq1 AS (
  SELECT *, floor(n_val * rest / r) AS q, n_val * rest - floor(n_val * rest / r) * r AS rem FROM vq
),
tr AS (
  SELECT label, cnt - test
    - (q + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) - 1 < n_val - sum(q) OVER () THEN 1 ELSE 0 END)
    AS windows
  FROM vq1
)
SELECT CAST(label AS BIGINT) AS label, CAST(windows AS BIGINT) AS windows,
       sum(windows) OVER () / (count(*) OVER () * windows) AS weight
FROM tr WHERE windows > 0
"""

# Each window's standardised channels as a steps-by-channels float array.
WINDOW_TENSOR_SQL = _PRELUDE + """
SELECT user_id, window_id,
  list([CAST(scroll_speed AS FLOAT), CAST(swipe_count AS FLOAT), CAST(touches_per_minute AS FLOAT),
        CAST(session_duration AS FLOAT)] ORDER BY pos) AS tensor,
  ['scroll_speed', 'swipe_count', 'touches_per_minute', 'session_duration'] AS channels
FROM members GROUP BY user_id, window_id
"""

# Stored tensors unpacked: one row per window step, floats widened to doubles.
TENSOR_ROWS_SQL = _PRELUDE + """
SELECT user_id, window_id, CAST(pos AS INTEGER) AS pos,
  CAST(CAST(scroll_speed AS FLOAT) AS DOUBLE) AS scroll_speed,
  CAST(CAST(swipe_count AS FLOAT) AS DOUBLE) AS swipe_count,
  CAST(CAST(touches_per_minute AS FLOAT) AS DOUBLE) AS touches_per_minute,
  CAST(CAST(session_duration AS FLOAT) AS DOUBLE) AS session_duration
FROM members
"""

# Stored windows: start row, float tensor, channel list and label per window.
PREPARE_WINDOWS_SQL = _PRELUDE + """,
packed AS (
  SELECT user_id, window_id, any_value(step_rows) AS step_rows,
    list([CAST(scroll_speed AS FLOAT), CAST(swipe_count AS FLOAT), CAST(touches_per_minute AS FLOAT),
          CAST(session_duration AS FLOAT)] ORDER BY pos) AS tensor
  FROM members GROUP BY user_id, window_id
)
SELECT p.user_id, p.window_id, CAST(p.window_id * p.step_rows AS BIGINT) AS start_row, p.tensor,
  ['scroll_speed', 'swipe_count', 'touches_per_minute', 'session_duration'] AS channels,
  CAST(f.label AS BIGINT) AS label
FROM packed p JOIN features f USING (user_id, window_id)
"""

# Stored windows loaded back with their shape.
READ_WINDOWS_SQL = """
SELECT user_id, window_id, tensor, channels, label,
  CAST(len(tensor) AS INTEGER) AS n_steps, CAST(len(channels) AS INTEGER) AS n_channels
FROM (""" + PREPARE_WINDOWS_SQL + """)
"""

# Model channels of the telemetry schema: numeric columns in column order, except
# time, screen state, app, the series key and the tie-breaker.
SELECT_CHANNELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ordinal_position) - 1 AS INTEGER) AS position, column_name AS channel
FROM information_schema.columns
WHERE table_name = 'telemetry'
  AND data_type IN ('BOOLEAN', 'TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE')
  AND column_name NOT IN ('timestamp', 'screen_on_off', 'active_app', 'user_id', 'reading_id')
"""

# The six features recomputed from stored tensors: member values narrowed to float.
FEATURIZE_STORE_SQL = _PRELUDE + """,
fm AS (
  SELECT user_id, window_id, pos,
    CAST(CAST(scroll_speed AS FLOAT) AS DOUBLE) AS s,
    CAST(CAST(swipe_count AS FLOAT) AS DOUBLE) AS v,
    CAST(CAST(touches_per_minute AS FLOAT) AS DOUBLE) AS t
  FROM members
),
fm_stats AS (
  SELECT *, quantile_cont(s, 0.75) OVER wk AS p75, avg(s) OVER wk AS ms, stddev_pop(s) OVER wk AS sds
  FROM fm WINDOW wk AS (PARTITION BY user_id, window_id)
),
fw AS (
  SELECT user_id, window_id,
    avg(s) AS avg_scroll_speed,
    count(*) FILTER (WHERE s > p75) / count(*) AS burst_scrolls,
    (abs(avg(v)) + abs(avg(t))) / 2 AS swipe_intensity,
    CASE WHEN avg(t) = 0 THEN 0.0 ELSE stddev_samp(t) / abs(avg(t)) END AS touch_variation,
    CASE WHEN count(*) < 2 OR max(sds) = 0 THEN 0.0
         ELSE count(*) FILTER (WHERE abs(s - ms) > 2 * sds) / count(*) END AS engagement_spike
  FROM fm_stats GROUP BY user_id, window_id
)
SELECT user_id, window_id, avg_scroll_speed, burst_scrolls, swipe_intensity, touch_variation, engagement_spike,
  CASE WHEN touch_variation IS NULL THEN NULL ELSE least(greatest(
    0.25 * abs(avg_scroll_speed) + 0.20 * burst_scrolls + 0.20 * swipe_intensity
    + 0.20 * touch_variation + 0.15 * engagement_spike, 0.0), 1.0) END AS compulsive_score
FROM fw
"""
