"""DuckDB SQL equivalents of the prediction log reports."""

from pickwise.queries.inputs_sql import MATCHES, RANK_BAND

# Exclude NaN explicitly: Parquet statistics ignore it, and DuckDB optimizes away range checks based on those statistics.
_LOG = """logged AS (
    SELECT *, CAST(win_probability AS DOUBLE) AS p,
           CASE WHEN isfinite(p) AND p BETWEEN 0 AND 1 THEN CAST(least(floor(10 * p), 9) AS INT) END AS bin,
           radiant_win IS NOT NULL AND bin IS NOT NULL AS usable
    FROM prediction_log
)"""

EPOCH_LOSSES = f"""
WITH {_LOG}
SELECT run_id, epoch_no, count(*) FILTER (usable) AS predictions, count(*) FILTER (NOT usable) AS skipped,
       avg(CASE WHEN given = 0 THEN 100 WHEN given > 0 THEN least(-ln(given), 100) END) AS cross_entropy
FROM (SELECT *, CASE WHEN usable THEN if(radiant_win, p, 1 - p) END AS given FROM logged) GROUP BY 1, 2"""

EPOCH_ACCURACIES = f"""
WITH {_LOG}
SELECT run_id, epoch_no,
       count(*) FILTER (p > 0.5 AND radiant_win) AS true_radiant,
       count(*) FILTER (p > 0.5 AND NOT radiant_win) AS false_radiant,
       count(*) FILTER (p <= 0.5 AND NOT radiant_win) AS true_dire,
       count(*) FILTER (p <= 0.5 AND radiant_win) AS false_dire,
       avg(hit) AS accuracy,
       list_avg([avg(hit) FILTER (radiant_win), avg(hit) FILTER (NOT radiant_win)]) AS macro_accuracy
FROM (SELECT *, CAST((p > 0.5) = radiant_win AS DOUBLE) AS hit FROM logged WHERE usable) GROUP BY 1, 2"""

EPOCH_HISTOGRAMS = f"""
WITH {_LOG},
bins AS (SELECT *, CAST(unnest(range(10)) AS INT) AS bin FROM (SELECT DISTINCT run_id, epoch_no FROM logged))
SELECT run_id, epoch_no, bin AS bin_no, bin / 10 AS lower_edge, (bin + 1) / 10 AS upper_edge, count(p) AS predictions
FROM bins LEFT JOIN logged USING (run_id, epoch_no, bin) GROUP BY run_id, epoch_no, bin"""

RUN_OUTPUT_HISTOGRAMS = f"""
WITH {_LOG},
ranges AS (
    SELECT run_id, min(p) - if(min(p) = max(p), 0.5, 0) AS range_low, max(p) + if(min(p) = max(p), 0.5, 0) AS range_high
    FROM logged WHERE isfinite(p) GROUP BY run_id
),
binned AS (
    SELECT run_id, p, least(floor(10 * (p - range_low) / (range_high - range_low)), 9) AS bin_no
    FROM logged JOIN ranges USING (run_id) WHERE isfinite(p)
)
SELECT run_id, bin_no, range_low, range_high, count(p) AS outputs
FROM (SELECT *, CAST(unnest(range(10)) AS INT) AS bin_no FROM ranges) LEFT JOIN binned USING (run_id, bin_no)
GROUP BY ALL"""

EPOCH_AUCS = f"""
WITH {_LOG},
placed AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank FROM logged WHERE usable
    WINDOW rising AS (PARTITION BY run_id, epoch_no ORDER BY p)
)
SELECT run_id, epoch_no, count(*) FILTER (radiant_win) AS radiant_wins, count(*) FILTER (NOT radiant_win) AS dire_wins,
       (sum(mid_rank) FILTER (radiant_win) - radiant_wins * (radiant_wins + 1) / 2)
           / nullif(radiant_wins * dire_wins, 0) AS auc
FROM placed GROUP BY 1, 2"""

CALIBRATION_BY_RANK = f"""
WITH {_LOG}, {MATCHES},
last_pass AS (SELECT * FROM logged QUALIFY epoch_no = max(epoch_no) OVER (PARTITION BY run_id))
SELECT {RANK_BAND} AS rank_band, bin AS bin_no, count(*) AS predictions, count(DISTINCT run_id) AS runs,
       avg(p) AS mean_probability, avg(CAST(last_pass.radiant_win AS DOUBLE)) AS radiant_win_rate
FROM last_pass LEFT JOIN matches USING (match_id) WHERE usable GROUP BY 1, 2"""
