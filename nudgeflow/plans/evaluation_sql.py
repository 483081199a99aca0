"""Reference SQL (DuckDB dialect) for the scored-window evaluation queries.

Each constant is a complete query over views named like the tables
(``window_scores``, ``epoch_scores``), written the direct way: every
threshold evaluated against every row. Tests compare the Spark jobs with them.
"""

_SWEEP = """
WITH val AS (SELECT * FROM window_scores WHERE split = 'val' AND y_prob IS NOT NULL),
grid AS (SELECT i / 100 AS threshold FROM range(10, 91) r(i)),
counts AS (
  SELECT g.threshold,
    CAST(count(*) FILTER (WHERE v.y_true = 1 AND v.y_prob > g.threshold) AS BIGINT) AS tp,
    CAST(count(*) FILTER (WHERE v.y_true <> 1 AND v.y_prob > g.threshold) AS BIGINT) AS fp,
    CAST(count(*) FILTER (WHERE v.y_true = 1 AND NOT v.y_prob > g.threshold) AS BIGINT) AS fn
  FROM grid g LEFT JOIN val v ON true
  GROUP BY g.threshold
),
sweep AS (
  SELECT threshold, tp, fp, fn,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM counts
),
best AS (
  SELECT threshold, f1 FROM sweep ORDER BY f1 DESC, threshold ASC LIMIT 1
),
pred AS (
  SELECT s.score_id, s.user_id, s.window_id, s.y_true, s.y_prob,
    CAST(CASE WHEN s.y_prob > b.threshold THEN 1 ELSE 0 END AS INTEGER) AS y_pred
  FROM window_scores s, best b
  WHERE s.split = 'test' AND s.y_prob IS NOT NULL
),
bin AS (
  SELECT CAST(count(*) AS BIGINT) AS n, max(b.threshold) AS threshold,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE count(*) FILTER (WHERE y_pred = y_true) / count(*) END AS accuracy,
    count(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp,
    count(*) FILTER (WHERE y_true <> 1 AND y_pred = 1) AS fp,
    count(*) FILTER (WHERE y_true = 1 AND y_pred <> 1) AS fn
  FROM pred, best b
),
binary_metrics AS (
  SELECT n, threshold, accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
    CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM bin
),
classes AS (SELECT y_true AS c FROM pred UNION SELECT y_pred FROM pred),
cm AS (
  SELECT t.c AS y_true, p.c AS y_pred,
    CAST((SELECT count(*) FROM pred WHERE pred.y_true = t.c AND pred.y_pred = p.c) AS BIGINT) AS n
  FROM classes t, classes p
)
"""

# Validation F1-score at each grid threshold.
THRESHOLD_SWEEP_SQL = _SWEEP + "SELECT threshold, tp, fp, fn, f1 FROM sweep"

# Best threshold, lowest among equal F1-scores.
BEST_THRESHOLD_SQL = _SWEEP + "SELECT threshold, f1 FROM best"

# Test predictions at the tuned threshold.
APPLY_THRESHOLD_SQL = _SWEEP + "SELECT score_id, user_id, window_id, y_true, y_prob, y_pred FROM pred"

# Test accuracy and class-1 precision, recall, F1-score.
BINARY_METRICS_SQL = _SWEEP + "SELECT n, threshold, accuracy, precision, recall, f1 FROM binary_metrics"

# Confusion counts over observed classes.
CONFUSION_MATRIX_SQL = _SWEEP + "SELECT CAST(y_true AS INTEGER) AS y_true, CAST(y_pred AS INTEGER) AS y_pred, n FROM cm"

# Support-weighted metrics over observed classes.
WEIGHTED_METRICS_SQL = _SWEEP + """,
per AS (
  SELECT c.c,
    (SELECT count(*) FROM pred WHERE y_true = c.c) AS support,
    (SELECT count(*) FROM pred WHERE y_pred = c.c) AS predicted,
    (SELECT count(*) FROM pred WHERE y_true = c.c AND y_pred = c.c) AS tp
  FROM classes c
)
SELECT
  sum(tp) / sum(support) AS accuracy,
  sum(CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END * support) / sum(support) AS precision,
  sum(CASE WHEN support = 0 THEN 0.0 ELSE tp / support END * support) / sum(support) AS recall,
  sum(CASE WHEN predicted + support = 0 THEN 0.0 ELSE 2 * tp / (predicted + support) END * support) / sum(support) AS f1_score
FROM per
"""

# The five-row metric report.
METRICS_REPORT_SQL = _SWEEP + """
SELECT 'accuracy' AS metric, accuracy AS value FROM binary_metrics
UNION ALL SELECT 'precision', precision FROM binary_metrics
UNION ALL SELECT 'recall', recall FROM binary_metrics
UNION ALL SELECT 'f1', f1 FROM binary_metrics
UNION ALL SELECT 'best_threshold', threshold FROM binary_metrics
"""

# The per-window prediction report.
PREDICTION_REPORT_SQL = _SWEEP + "SELECT y_true, y_prob, y_pred FROM pred"

# Epoch metrics, early-stopping point and kept epochs.
SELECT_MODEL_SQL = """
WITH m AS (
  SELECT epoch,
    avg(-(y_true * ln(least(greatest(y_prob, 1e-7), 1 - 1e-7))
          + (1 - y_true) * ln(1 - least(greatest(y_prob, 1e-7), 1 - 1e-7)))) AS val_loss,
    avg(CASE WHEN (CASE WHEN y_prob > 0.5 THEN 1 ELSE 0 END) = y_true THEN 1.0 ELSE 0.0 END) AS val_accuracy
  FROM epoch_scores GROUP BY epoch
),
o AS (
  SELECT *, row_number() OVER (ORDER BY epoch) AS idx,
    min(val_loss) OVER (ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
  FROM m
),
i AS (
  SELECT *, max(CASE WHEN prev_min IS NULL OR val_loss < prev_min THEN idx END)
              OVER (ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp
  FROM o
),
s AS (
  SELECT coalesce(min(CASE WHEN idx - last_imp >= 10 THEN idx END), max(idx)) AS stop FROM i
),
kept AS (SELECT i.* FROM i, s WHERE idx <= stop)
SELECT CAST(epoch AS INTEGER) AS epoch, val_loss, val_accuracy,
  epoch = (SELECT epoch FROM kept ORDER BY val_loss, epoch LIMIT 1) AS restored,
  epoch = (SELECT epoch FROM kept ORDER BY val_accuracy DESC, epoch LIMIT 1) AS best_accuracy
FROM kept
"""

# Isotonic regression by its min-max formula: the greatest, over all starts up to
# a score, of the least mean label from that start to any end at or after the score.
CALIBRATE_SCORES_SQL = """
WITH points AS (
  SELECT y_prob AS x, count(*) AS n, sum(y_true) AS s, row_number() OVER (ORDER BY y_prob) AS i
  FROM window_scores WHERE split = 'val' AND NOT isnan(y_prob) GROUP BY y_prob
),
sums AS (SELECT *, sum(n) OVER (ORDER BY i) AS cn, sum(s) OVER (ORDER BY i) AS cs FROM points),
least_means AS (
  SELECT b.i, min((b.cs - a.cs + a.s) / (b.cn - a.cn + a.n)) OVER (PARTITION BY a.i ORDER BY b.i DESC) AS m
  FROM sums a JOIN sums b ON b.i >= a.i
),
curve AS (SELECT x, c FROM points JOIN (SELECT i, max(m) AS c FROM least_means GROUP BY i) USING (i)),
test AS (SELECT * FROM window_scores WHERE split = 'test' AND NOT isnan(y_prob)),
placed AS (
  SELECT t.*, lo.x AS x0, lo.c AS c0, hi.x AS x1, hi.c AS c1
  FROM test t ASOF LEFT JOIN curve lo ON t.y_prob >= lo.x ASOF LEFT JOIN curve hi ON t.y_prob <= hi.x
)
SELECT score_id, user_id, window_id, y_true, y_prob,
  CASE WHEN x0 IS NULL THEN c1 WHEN x1 IS NULL OR x1 = x0 THEN c0
       ELSE c0 + (c1 - c0) * (y_prob - x0) / (x1 - x0) END AS calibrated
FROM placed
"""
