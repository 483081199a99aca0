"""Reference SQL (DuckDB dialect) for the personalisation queries.

Complete queries over views named like the tables. The Q-table replay is a
recursive query that applies one logged step per level, the literal
definition of sequential tabular Q-learning.
"""

from .telemetry_sql import _PRELUDE as _TELEMETRY_PRELUDE

# All-zero tables for every policy.
Q_INIT_SQL = """
SELECT p.policy_id, CAST(s AS INTEGER) AS state, CAST(a AS INTEGER) AS action, 0.0 AS q
FROM policy_settings p, range(p.n_states) r1(s), range(p.n_actions) r2(a)
"""

# Steps that a replay applies: those in range, one copy each, numbered from 1.
_STEPS = """
steps AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.policy_id ORDER BY t.seq) AS k
  FROM (SELECT DISTINCT ON (policy_id, seq) policy_id, seq, state, action, reward, next_state
        FROM policy_transitions JOIN policy_settings USING (policy_id)
        WHERE state BETWEEN 0 AND n_states - 1 AND next_state BETWEEN 0 AND n_states - 1
          AND action BETWEEN 0 AND n_actions - 1
        ORDER BY policy_id, seq, logged_at, state, action, reward, next_state) t
)"""

_TABLES = """
replay AS (
  SELECT policy_id, 0 AS k, n_actions, alpha, gamma,
         list_transform(range(n_states * n_actions), lambda x: 0.0::DOUBLE) AS q
  FROM policy_settings
  UNION ALL
  SELECT r.policy_id, r.k + 1, r.n_actions, r.alpha, r.gamma,
    list_transform(range(len(r.q)), lambda i: CASE
      WHEN i = s.state * r.n_actions + s.action THEN
        r.q[i + 1] + r.alpha * (s.reward + r.gamma *
          list_max(r.q[s.next_state * r.n_actions + 1 : (s.next_state + 1) * r.n_actions]) - r.q[i + 1])
      ELSE r.q[i + 1] END)
  FROM replay r JOIN steps s ON s.policy_id = r.policy_id AND s.k = r.k + 1
),
final AS (
  SELECT policy_id, n_actions, arg_max(q, k) AS q FROM replay GROUP BY policy_id, n_actions
),
cells AS (
  SELECT policy_id, CAST(i // n_actions AS INTEGER) AS state, CAST(i % n_actions AS INTEGER) AS action, q[i + 1] AS q
  FROM final, range(len(q)) r(i)
)
"""

_REPLAY = "WITH RECURSIVE " + _STEPS + "," + _TABLES

# Every policy's table after replaying its log in seq order.
Q_UPDATE_SQL = _REPLAY + "SELECT policy_id, state, action, q FROM cells"

# Best action per policy and state, lowest action among ties.
GREEDY_ACTION_SQL = _REPLAY + """
SELECT policy_id, state, action, q FROM (
  SELECT policy_id, state, action, q,
    row_number() OVER (PARTITION BY policy_id, state ORDER BY q DESC, action ASC) AS rn
  FROM cells
) WHERE rn = 1
"""

# Learning from the steps up to each policy's median one, judged by the later ones.
POLICY_EVALUATION_SQL = (
    "WITH RECURSIVE all_" + _STEPS.strip() + """,
cuts AS (SELECT policy_id, (count(*) + 1) // 2 AS cut FROM all_steps GROUP BY policy_id),
steps AS (SELECT s.* FROM all_steps s JOIN cuts USING (policy_id) WHERE k <= cut),""" + _TABLES + """,
greedy AS (
  SELECT DISTINCT ON (policy_id, state) policy_id, state, action AS greedy FROM cells
  ORDER BY policy_id, state, q DESC, action
)
SELECT policy_id, count(*) AS steps, avg(reward) AS mean_reward,
  count(*) FILTER (action = greedy) AS matched, avg(reward) FILTER (action = greedy) AS matched_reward
FROM all_steps JOIN cuts USING (policy_id) JOIN greedy USING (policy_id, state)
WHERE k > cut GROUP BY policy_id
"""
)

# Latest version per user with the count of distinct versions.
MERGE_USER_PROFILES_SQL = """
SELECT user_id,
  arg_max_null(CASE WHEN isnan(age) THEN NULL ELSE age END, updated_at) AS age,
  arg_max_null(preferences, updated_at) AS preferences,
  max(updated_at) AS updated_at,
  CAST(count(DISTINCT updated_at) AS BIGINT) AS versions
FROM user_profiles GROUP BY user_id
"""

_PROFILES = """
WITH cur AS (
  SELECT user_id, arg_max_null(CASE WHEN isnan(age) THEN NULL ELSE age END, updated_at) AS age
  FROM user_profiles GROUP BY user_id
),
prof AS (
  SELECT user_id, age,
    CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN 'Teenager' WHEN age < 35 THEN 'Young Adult'
         WHEN age < 60 THEN 'Adult' ELSE 'Senior' END AS profile,
    CASE WHEN age IS NULL THEN NULL WHEN age < 18 THEN 'Engagement through gamification'
         WHEN age < 35 THEN 'Social sharing and competition'
         WHEN age < 60 THEN 'Goal setting and reminders' ELSE 'Health-focused nudges' END AS nudge_strategy
  FROM cur
),
inter AS (
  SELECT DISTINCT user_id, timestamp,
    lower(regexp_replace(nudge_type, '^\\s+|\\s+$', '', 'g')) AS nudge_type,
    lower(regexp_replace(action_taken, '^\\s+|\\s+$', '', 'g')) AS action_taken,
    feedback
  FROM nudge_interactions
),
per_user AS (
  SELECT i.user_id, i.nudge_type, p.profile, p.nudge_strategy,
    count(*) AS shown, count(*) FILTER (WHERE action_taken = 'accepted') AS accepted
  FROM inter i LEFT JOIN prof p USING (user_id)
  GROUP BY ALL
),
rates AS (
  SELECT profile, nudge_type, sum(shown) AS shown, sum(accepted) AS accepted,
    sum(accepted) / sum(shown) AS rate
  FROM per_user GROUP BY profile, nudge_type
)
"""

# Age band and strategy of each user's current profile.
AGE_PROFILE_SQL = _PROFILES + "SELECT user_id, age, profile, nudge_strategy FROM prof"

# Normalised interaction log without repeats.
INGEST_INTERACTIONS_SQL = _PROFILES + "SELECT user_id, timestamp, nudge_type, action_taken, feedback FROM inter"

# Acceptance rate of each nudge type within each cohort.
COHORT_NUDGE_RATES_SQL = _PROFILES + """
SELECT profile, nudge_type, CAST(shown AS BIGINT) AS shown, CAST(accepted AS BIGINT) AS accepted, rate FROM rates
"""

# Top three smoothed nudge types per user.
SELECT_NUDGES_SQL = _PROFILES + """,
users AS (SELECT DISTINCT user_id, profile, nudge_strategy FROM per_user),
cand AS (
  SELECT u.user_id, r.nudge_type, u.profile, u.nudge_strategy,
    (coalesce(o.accepted, 0) + 5 * r.rate) / (coalesce(o.shown, 0) + 5) AS score
  FROM users u JOIN rates r ON r.profile IS NOT DISTINCT FROM u.profile
  LEFT JOIN per_user o ON o.user_id = u.user_id AND o.nudge_type = r.nudge_type
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, nudge_type ASC) AS rank FROM cand
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, nudge_type, score, profile, nudge_strategy FROM ranked WHERE rank <= 3
"""

# Reward log without repeats.
INGEST_REWARDS_SQL = "SELECT DISTINCT user_id, reward_amount, timestamp FROM nudge_rewards"

# Rewards per user.
REWARD_SUMMARY_SQL = """
SELECT user_id, CAST(count(*) AS BIGINT) AS rewards, sum(reward_amount) AS total,
  min(timestamp) AS first_at, max(timestamp) AS last_at
FROM (SELECT DISTINCT user_id, reward_amount, timestamp FROM nudge_rewards) GROUP BY user_id
"""

# Rewards granted within a day of the user's latest nudge, per nudge type and response.
NUDGE_REWARD_JOIN_SQL = _PROFILES + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, timestamp ORDER BY nudge_type, action_taken NULLS LAST) AS place
  FROM inter WHERE timestamp IS NOT NULL
),
earned AS (
  SELECT n.nudge_type, n.action_taken, r.reward_amount
  FROM (SELECT DISTINCT user_id, reward_amount, timestamp FROM nudge_rewards) r
  ASOF JOIN (SELECT * FROM ranked WHERE place = 1) n ON r.user_id = n.user_id AND r.timestamp >= n.timestamp
  WHERE r.timestamp <= n.timestamp + INTERVAL 24 HOUR
),
totals AS (SELECT nudge_type, action_taken, count(*) AS rewards, sum(reward_amount) AS total FROM earned GROUP BY ALL),
shown AS (SELECT nudge_type, action_taken, count(*) AS nudges FROM inter GROUP BY ALL)
SELECT s.nudge_type, s.action_taken, CAST(s.nudges AS BIGINT) AS nudges,
  CAST(coalesce(t.rewards, 0) AS BIGINT) AS rewards, t.total AS reward_total
FROM shown s LEFT JOIN totals t ON t.nudge_type = s.nudge_type AND t.action_taken IS NOT DISTINCT FROM s.action_taken
"""

# Share of flagged windows per age cohort; users without a profile form the NULL cohort.
COHORT_LABEL_RATES_SQL = _TELEMETRY_PRELUDE + ",\n" + _PROFILES.strip()[len("WITH "):] + """,
summary AS (
  SELECT user_id, count(*) AS windows, sum(label) AS flagged FROM features GROUP BY user_id
)
SELECT p.profile, CAST(count(*) AS BIGINT) AS users, CAST(sum(s.windows) AS BIGINT) AS windows,
       CAST(sum(s.flagged) AS BIGINT) AS flagged, sum(s.flagged) / sum(s.windows) AS flagged_share
FROM summary s LEFT JOIN prof p USING (user_id)
GROUP BY p.profile
"""

# Windows near each nudge, found by comparing every pair of one user.
NUDGE_EFFECT_SQL = _TELEMETRY_PRELUDE + ",\n" + _PROFILES.strip()[len("WITH "):] + """,
nudges AS (SELECT row_number() OVER () AS n, user_id, timestamp AS t, nudge_type, action_taken FROM inter WHERE timestamp IS NOT NULL),
near AS (
  SELECT n, label, end_ts < t AS before
  FROM nudges JOIN features USING (user_id)
  WHERE (end_ts >= t - INTERVAL 24 HOURS AND end_ts < t) OR (start_ts >= t AND start_ts < t + INTERVAL 24 HOURS)
),
counted AS (
  SELECT n, count(*) FILTER (before) AS wb, count(*) FILTER (before AND label = 1) AS fb,
    count(*) FILTER (NOT before) AS wa, count(*) FILTER (NOT before AND label = 1) AS fa
  FROM near GROUP BY n
)
SELECT nudge_type, action_taken, count(*) AS nudges,
  CAST(coalesce(sum(wb), 0) AS BIGINT) AS windows_before, CAST(coalesce(sum(fb), 0) AS BIGINT) AS flagged_before,
  sum(fb) / nullif(sum(wb), 0) AS share_before,
  CAST(coalesce(sum(wa), 0) AS BIGINT) AS windows_after, CAST(coalesce(sum(fa), 0) AS BIGINT) AS flagged_after,
  sum(fa) / nullif(sum(wa), 0) AS share_after
FROM nudges LEFT JOIN counted USING (n) GROUP BY nudge_type, action_taken
"""

# Acceptance by the user's nudges of the day before, found by comparing every pair of one user.
NUDGE_FATIGUE_SQL = _PROFILES + """,
nudges AS (SELECT row_number() OVER () AS n, user_id, timestamp AS t, action_taken FROM inter WHERE timestamp IS NOT NULL),
counted AS (
  SELECT a.n, a.user_id, a.action_taken, count(b.n) AS recent
  FROM nudges a LEFT JOIN nudges b ON a.user_id = b.user_id AND b.t >= a.t - INTERVAL 24 HOURS AND b.t < a.t
  GROUP BY ALL
)
SELECT CAST(recent AS BIGINT) AS recent, count(*) AS nudges, count(DISTINCT user_id) AS users,
  count(*) FILTER (action_taken = 'accepted') AS accepted, count(*) FILTER (action_taken = 'accepted') / count(*) AS rate
FROM counted GROUP BY recent
"""

# Each user's top nudge.
_CHOSEN = """
cohort_users AS (SELECT DISTINCT user_id, profile FROM per_user),
chosen AS (
  SELECT DISTINCT ON (u.user_id) u.user_id, r.nudge_type
  FROM cohort_users u JOIN rates r ON r.profile IS NOT DISTINCT FROM u.profile
  LEFT JOIN per_user o ON o.user_id = u.user_id AND o.nudge_type = r.nudge_type
  ORDER BY u.user_id, (coalesce(o.accepted, 0) + 5 * r.rate) / (coalesce(o.shown, 0) + 5) DESC, r.nudge_type
),
"""

# The first window of every run of flagged ones, with the user's top nudge and strategy.
NUDGE_TRIGGERS_SQL = _TELEMETRY_PRELUDE + ",\n" + _PROFILES.strip()[len("WITH "):] + "," + _CHOSEN + """
runs AS (
  SELECT user_id, window_id, end_ts, label, lag(label, 1, 0) OVER (PARTITION BY user_id ORDER BY window_id) AS before
  FROM features
)
SELECT user_id, window_id, end_ts AS triggered_at, nudge_type, nudge_strategy
FROM runs LEFT JOIN chosen USING (user_id) LEFT JOIN prof USING (user_id)
WHERE label = 1 AND before = 0
"""

# Each user's busiest allowed hour of flagged windows, with their top nudge, strategy and channel.
PLAN_NUDGES_SQL = _TELEMETRY_PRELUDE + ",\n" + _PROFILES.strip()[len("WITH "):] + "," + _CHOSEN + """
versions AS (SELECT user_id, arg_max_null(preferences, updated_at) AS preferences FROM user_profiles GROUP BY user_id),
pairs AS (
  SELECT user_id, [{'name': lower(regexp_replace(p.name, '^\\s+|\\s+$', '', 'g')),
    'value': lower(regexp_replace(p.value, '^\\s+|\\s+$', '', 'g'))} FOR p IN preferences IF p.value IS NOT NULL] AS pairs
  FROM versions
),
wishes AS (
  SELECT user_id, [p.value FOR p IN pairs IF p.name = 'quiet_hours'][1] AS quiet,
    [p.value FOR p IN pairs IF p.name = 'nudge_channel'][1] AS channel
  FROM pairs
),
spans AS (
  SELECT user_id, channel, CASE WHEN ok THEN CAST(quiet[1:2] AS INTEGER) END AS a, CASE WHEN ok THEN CAST(quiet[4:5] AS INTEGER) END AS b
  FROM (SELECT *, regexp_full_match(quiet, '([01][0-9]|2[0-3])-([01][0-9]|2[0-3])') AS ok FROM wishes)
),
hourly AS (
  SELECT user_id, CAST(hour(start_ts) AS INTEGER) AS hour, count(*) AS windows
  FROM features WHERE label = 1 AND start_ts IS NOT NULL GROUP BY ALL
),
allowed AS (
  SELECT h.*, channel FROM hourly h LEFT JOIN spans USING (user_id)
  WHERE channel IS DISTINCT FROM 'none'
    AND NOT coalesce(CASE WHEN a < b THEN hour >= a AND hour < b WHEN a > b THEN hour >= a OR hour < b END, false)
),
best AS (SELECT DISTINCT ON (user_id) * FROM allowed ORDER BY user_id, windows DESC, hour)
SELECT user_id, hour, windows, nudge_type, nudge_strategy, channel
FROM best LEFT JOIN chosen USING (user_id) LEFT JOIN prof USING (user_id)
"""
