"""DuckDB SQL reference implementations of the exact evaluation queries."""

from beatbook.sql_fragments import (
    CONFUSION_COUNTS,
    IS_VALID_PROBABILITY,
    LAST_VERSIONS_CTE,
)

_VALID_SCORES_CTE = f"rankable AS (SELECT * FROM model_scores WHERE label IN (0, 1) AND {IS_VALID_PROBABILITY})"
_VALID_PREDICTIONS_CTE = "judged AS (SELECT * FROM model_scores WHERE label IN (0, 1) AND prediction IN (0, 1))"

# Compute ROC AUC via the Mann-Whitney U statistic, using the mean ranks of the positives.
_AUC_CTES = f"""{_VALID_SCORES_CTE},
ranks AS (
    SELECT run_id, label,
           rank() OVER (PARTITION BY run_id ORDER BY score)
               + (count(*) OVER (PARTITION BY run_id, score) - 1) / 2 AS mean_rank
    FROM rankable
),
areas AS (
    SELECT run_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
           (sum(mean_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM model_runs LEFT JOIN ranks USING (run_id) GROUP BY run_id
)"""

_METRICS_CTES = f"""{_VALID_PREDICTIONS_CTE},
labelled AS (
    SELECT run_id, label AS class, count(*) AS n_labels, count(*) FILTER (prediction = label) AS hits
    FROM judged GROUP BY ALL
),
predicted AS (SELECT run_id, prediction AS class, count(*) AS n_predictions FROM judged GROUP BY ALL),
classes AS (
    SELECT *, coalesce(hits / n_predictions, 0) AS p, hits / n_labels AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1
    FROM labelled LEFT JOIN predicted USING (run_id, class)
),
quality AS (
    SELECT run_id, coalesce(sum(n_labels), 0)::BIGINT AS n_scored, sum(hits) / n_scored AS accuracy,
           sum(p * n_labels) / n_scored AS weighted_precision, sum(r * n_labels) / n_scored AS weighted_recall,
           sum(f1 * n_labels) / n_scored AS weighted_f1
    FROM model_runs LEFT JOIN classes USING (run_id) GROUP BY run_id
)"""

CONFUSION_MATRIX = f"""
SELECT run_id, model_name, count(scored_at) AS n_rows, {CONFUSION_COUNTS}, n_rows - tn - fp - fn - tp AS n_skipped
FROM model_runs LEFT JOIN model_scores USING (run_id) GROUP BY run_id, model_name
"""

CLASSIFICATION_METRICS = f"""
WITH {_METRICS_CTES} SELECT run_id, model_name, quality.* EXCLUDE (run_id) FROM model_runs JOIN quality USING (run_id)
"""

AUC_EXACT = f"""
WITH {_AUC_CTES} SELECT run_id, model_name, n_positive, n_negative, auc FROM model_runs JOIN areas USING (run_id)
"""

RUN_METRIC_REPORT = f"""
WITH {_AUC_CTES}, {_METRICS_CTES}, counts AS ({CONFUSION_MATRIX})
SELECT sweep_id, run_id, model_runs.model_name,
       unnest(['auc', 'accuracy', 'f1', 'precision', 'recall', 'train_seconds', 'tn', 'fp', 'fn', 'tp']) AS metric,
       unnest([auc, accuracy, weighted_f1, weighted_precision, weighted_recall, train_seconds, tn, fp, fn, tp]) AS value
FROM model_runs JOIN areas USING (run_id) JOIN quality USING (run_id) JOIN counts USING (run_id)
"""

MODEL_COMPARISON_TABLE = f"""
SELECT sweep_id, metric, max(value) FILTER (model_name = 'logistic') AS logistic,
       max(value) FILTER (model_name = 'forest') AS forest, max(value) FILTER (model_name = 'boosted') AS boosted
FROM ({RUN_METRIC_REPORT}) WHERE metric NOT IN ('tn', 'fp', 'fn', 'tp') GROUP BY ALL
"""

CHAMPION_MODEL = f"""
WITH {_AUC_CTES},
sweeps AS (
    SELECT sweep_id, count(auc) AS n_ranked,
           list(struct_pack(run_id, model_name, auc) ORDER BY auc DESC, train_order, run_id)
               FILTER (auc IS NOT NULL) AS ranked
    FROM model_runs JOIN areas USING (run_id) GROUP BY sweep_id
)
SELECT sweep_id, n_ranked, ranked[1].run_id AS run_id, ranked[1].model_name AS model_name, ranked[1].auc AS auc,
       ranked[2].model_name AS runner_up, ranked[2].auc AS runner_up_auc
FROM sweeps
"""

QUALITY_TIME_TRADEOFF = f"""
WITH {_AUC_CTES},
timed AS (
    SELECT * FROM model_runs JOIN areas USING (run_id)
    WHERE auc IS NOT NULL AND isfinite(train_seconds) AND train_seconds > 0
)
SELECT run_id, sweep_id, model_name, auc, train_seconds, auc / nullif(first_value(auc) OVER best_first, 0) AS auc_ratio,
       first_value(train_seconds) OVER best_first / train_seconds AS speedup,
       NOT EXISTS (
           FROM timed other
           WHERE other.sweep_id = run.sweep_id AND other.auc >= run.auc AND other.train_seconds <= run.train_seconds
             AND (other.auc > run.auc OR other.train_seconds < run.train_seconds)
       ) AS efficient
FROM timed run WINDOW best_first AS (PARTITION BY sweep_id ORDER BY auc DESC, train_order, run_id)
"""

AUC_CONFIDENCE_INTERVALS = f"""
WITH {_AUC_CTES},
intervals AS (
    SELECT *, auc / (2 - auc) AS q1, 2 * auc * auc / (1 + auc) AS q2,
           sqrt((auc * (1 - auc) + (n_positive - 1) * (q1 - auc * auc) + (n_negative - 1) * (q2 - auc * auc))
                / (n_positive * n_negative)) AS std_error,
           greatest(auc - 1.96 * std_error, 0) AS auc_low, least(auc + 1.96 * std_error, 1) AS auc_high
    FROM model_runs JOIN areas USING (run_id) WHERE auc IS NOT NULL
)
SELECT run_id, sweep_id, model_name, auc, std_error, auc_low, auc_high,
       auc_high >= first_value(auc_low) OVER best_first AS overlaps_leader
FROM intervals WINDOW best_first AS (PARTITION BY sweep_id ORDER BY auc DESC, train_order, run_id)
"""

THRESHOLD_CURVE = f"""
WITH {_VALID_SCORES_CTE},
thresholds AS (SELECT run_id, label, score, unnest(range(101))::INT AS threshold_pct FROM rankable),
flagged AS (SELECT *, (score > threshold_pct / 100)::INT AS prediction FROM thresholds)
SELECT run_id, threshold_pct, {CONFUSION_COUNTS}, tp / nullif(tp + fn, 0) AS tp_rate,
       fp / nullif(fp + tn, 0) AS fp_rate, tp / nullif(tp + fp, 0) AS flagged_precision
FROM flagged GROUP BY run_id, threshold_pct
"""

BEST_DECISION_THRESHOLD = f"""
SELECT run_id, threshold_pct, tp_rate, flagged_precision, 2 * tp / (2 * tp + fp + fn) AS arrest_f1,
       max(arrest_f1) FILTER (threshold_pct = 50) OVER (PARTITION BY run_id) AS usual_f1
FROM ({THRESHOLD_CURVE}) WHERE tp + fn > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY arrest_f1 DESC, abs(threshold_pct - 50), threshold_pct) = 1
"""

SCORE_CALIBRATION = f"""
WITH {_VALID_SCORES_CTE}
SELECT run_id, list_max([k FOR k IN range(10) IF score >= k / 10])::INT AS band, count(*) AS n_rows,
       avg(score) AS mean_score, avg(label) AS arrest_rate, avg((score - label) ** 2) AS brier
FROM rankable GROUP BY 1, 2
"""

ERRORS_BY_SEGMENT = f"""
WITH {_VALID_PREDICTIONS_CTE}, {LAST_VERSIONS_CTE},
segments AS (
    SELECT run_id, label, prediction, unnest(['primary_type', 'district']) AS dimension,
           unnest([primary_type, district::VARCHAR]) AS segment
    FROM judged LEFT JOIN last_versions USING (incident_id)
)
SELECT run_id, dimension, segment, {CONFUSION_COUNTS},
       fp / nullif(fp + tn, 0) AS fp_rate, fn / nullif(fn + tp, 0) AS fn_rate
FROM segments GROUP BY run_id, dimension, segment
"""

MODEL_DISAGREEMENT = f"""
WITH {_VALID_PREDICTIONS_CTE},
verdicts AS (SELECT run_id, incident_id, bool_and(label = prediction) AS is_right FROM judged GROUP BY ALL),
pairs AS (
    SELECT sweep_id, a.run_id AS run_a, b.run_id AS run_b
    FROM model_runs a JOIN model_runs b USING (sweep_id) WHERE a.run_id < b.run_id
)
SELECT sweep_id, run_a, run_b, count(b.is_right) AS n_shared,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
       (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS mcnemar
FROM pairs
LEFT JOIN verdicts a ON a.run_id = run_a
LEFT JOIN verdicts b ON b.run_id = run_b AND b.incident_id = a.incident_id
GROUP BY sweep_id, run_a, run_b
"""
