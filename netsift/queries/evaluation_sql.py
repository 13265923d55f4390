"""DuckDB SQL equivalents of the evaluation queries."""

from netsift.queries.common_sql import (
    ALL_CLASSES,
    EVALUATION_CASES,
    CATALOG,
    CLASS_LIST,
    DECODED_PREDICTIONS,
    MAPPED_TEST,
    MAPPED_TRAIN,
    MODEL_METRICS,
    per_class_metrics,
    count_where,
)
from netsift.schema import CLASSES, class_columns

_SELECTED = "'Random Forest (Tuned)'"

DECODE_PREDICTIONS = f"""
SELECT model, conn_id, prediction, predicted_class, probability[prediction + 1] AS confidence FROM {DECODED_PREDICTIONS}"""

BINARIZE_LABELS = f"""
SELECT conn_id, attack_class, code AS class_code, (attack_class = own_class)::INT AS is_positive
FROM (SELECT conn_id, attack_class AS own_class, unnest({CLASS_LIST}) AS attack_class FROM {MAPPED_TEST})
JOIN {ALL_CLASSES} USING (attack_class)"""

MODEL_COMPARISON = f"SELECT *, model = {_SELECTED} AS is_selected FROM {MODEL_METRICS}"

CONFUSION_MATRIX = f"""
SELECT model, attack_class AS true_class, predicted_class, count(conn_id) AS n
FROM (
    SELECT *, unnest({CLASS_LIST}) AS predicted_class
    FROM (SELECT DISTINCT model, unnest({CLASS_LIST}) AS attack_class FROM {EVALUATION_CASES}))
LEFT JOIN {EVALUATION_CASES} USING (model, attack_class, predicted_class) GROUP BY ALL"""

CLASS_REPORT = f"SELECT * FROM {per_class_metrics(EVALUATION_CASES)}"

ATTACK_TYPE_DETECTION = f"""
SELECT model, label, attack_class, count(*) AS n, {count_where("predicted_class = attack_class")} AS n_correct,
    {count_where("predicted_class <> 'Normal'")} AS n_flagged, n_correct / n AS recall,
    label IN (SELECT label FROM train_connections WHERE label IS NOT NULL) AS seen_in_training
FROM {EVALUATION_CASES} GROUP BY model, label, attack_class"""

SERVICE_ERROR_RATES = f"""
SELECT model, service, {count_where("attack_class = 'Normal'")} AS n_normal,
    {count_where("attack_class = 'Normal' AND predicted_class <> 'Normal'")} AS n_false_alarms,
    {count_where("attack_class <> 'Normal'")} AS n_attacks,
    {count_where("attack_class <> 'Normal' AND predicted_class = 'Normal'")} AS n_missed,
    n_false_alarms / nullif(n_normal, 0) AS false_alarm_rate, n_missed / nullif(n_attacks, 0) AS miss_rate
FROM {EVALUATION_CASES} GROUP BY model, service"""

_CLASS_SCORES = f"""(
    SELECT model, attack_class, score, attack_class = own_class AS is_positive
    FROM (
        SELECT model, attack_class AS own_class, unnest({CLASS_LIST}) AS attack_class, unnest(probability) AS score
        FROM {EVALUATION_CASES}))"""
_STEPS = f"""(
    SELECT *, sum(pos) OVER down::BIGINT AS tp, sum(neg) OVER down::BIGINT AS fp,
        nullif(sum(pos) OVER curve, 0) AS all_pos, nullif(sum(neg) OVER curve, 0) AS all_neg,
        row_number() OVER down > 1 AND [pos, neg] IS NOT DISTINCT FROM lead([pos, neg]) OVER down AS is_redundant
    FROM (
        SELECT model, attack_class, score, {count_where("is_positive")} AS pos, {count_where("NOT is_positive")} AS neg
        FROM {_CLASS_SCORES} GROUP BY ALL)
    WINDOW curve AS (PARTITION BY model, attack_class),
        down AS (PARTITION BY model, attack_class ORDER BY score DESC))"""

ROC_CURVE = f"""
SELECT model, attack_class,
    row_number() OVER (PARTITION BY model, attack_class ORDER BY score DESC NULLS FIRST) - 1 AS point_no,
    score AS threshold, tp, fp, tp / all_pos AS tpr, fp / all_neg AS fpr
FROM (
    SELECT model, attack_class, score, tp, fp, all_pos, all_neg FROM {_STEPS} WHERE NOT is_redundant
    UNION ALL SELECT DISTINCT model, attack_class, NULL::DOUBLE, 0, 0, all_pos, all_neg FROM {_STEPS})"""

# Compute AUC from the positives' rank sum (Mann-Whitney U) so it is independent of the trapezoidal implementation.
ROC_AUC = f"""
SELECT *, if(count(auc) OVER one_model = {len(CLASSES)}, avg(auc) OVER one_model, NULL) AS mean_auc
FROM (
    SELECT model, attack_class,
        {count_where("is_positive")} AS n_positive, {count_where("NOT is_positive")} AS n_negative,
        (avg(mid_rank) FILTER (WHERE is_positive) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY model, attack_class ORDER BY score)
            + (count(*) OVER (PARTITION BY model, attack_class, score) - 1) / 2 AS mid_rank
        FROM {_CLASS_SCORES})
    GROUP BY model, attack_class)
WINDOW one_model AS (PARTITION BY model)"""

ALERT_THRESHOLDS = f"""
SELECT model, attack_class, threshold, tp, fp, tp / all_pos AS tpr, fp / all_neg AS fpr
FROM (
    SELECT model, attack_class, all_pos, all_neg, min(if(fits, score, NULL)) AS threshold,
        max(if(fits, tp, 0)) AS tp, max(if(fits, fp, 0)) AS fp
    FROM (SELECT *, 100 * fp <= coalesce(all_neg, 0) AS fits FROM {_STEPS} WHERE attack_class <> 'Normal')
    GROUP BY model, attack_class, all_pos, all_neg)"""

_PREDICTED_AS = ", ".join(
    f"{count_where(f'predicted_class = {name!r}')} AS {column}"
    for name, column in zip(CLASSES, class_columns("as"))
)
EVALUATION_REPORT = f"""
SELECT attack_class, support, {_PREDICTED_AS}, precision, recall, f1, auc
FROM {per_class_metrics(EVALUATION_CASES, f"(SELECT {_SELECTED} AS model)")}
LEFT JOIN ({ROC_AUC}) USING (model, attack_class) LEFT JOIN {EVALUATION_CASES} USING (model, attack_class)
GROUP BY ALL"""

_MEAN_AUC = f"(SELECT max(mean_auc) FROM ({ROC_AUC}) WHERE model = {_SELECTED})"
RESULTS_SUMMARY_JSON = f"""
SELECT model, round_even(accuracy, 4) AS accuracy, round_even(f1, 4) AS f1, round_even(precision, 4) AS precision,
    round_even(recall, 4) AS recall, round_even(area, 4) AS mean_auc, {CLASS_LIST} AS class_names
FROM (SELECT *, {_MEAN_AUC} AS area FROM {MODEL_METRICS})"""

RUN_KPIS = f"""
SELECT max(accuracy) AS accuracy, max(precision) AS precision, max(recall) AS recall, max(f1) AS f1,
    {_MEAN_AUC} AS mean_auc, (SELECT count(*)::INT FROM {CATALOG}) AS n_features,
    (SELECT count(*) FROM {MAPPED_TRAIN}) AS n_train, (SELECT count(*) FROM {MAPPED_TEST}) AS n_test
FROM {MODEL_METRICS} WHERE model = {_SELECTED}"""

DIFFICULTY_REPORT = f"""
SELECT *, n_correct / n AS accuracy, n / sum(n) OVER (PARTITION BY model) AS share,
    if(difficulty IS NULL, NULL, sum(n_correct) OVER so_far / sum(n) OVER so_far) AS accuracy_up_to
FROM (
    SELECT model, test_connections.difficulty, count(*) AS n, {count_where("predicted_class = attack_class")} AS n_correct
    FROM {EVALUATION_CASES} JOIN test_connections USING (conn_id) GROUP BY ALL)
WINDOW so_far AS (PARTITION BY model, difficulty IS NULL ORDER BY difficulty)"""

_OUTCOMES = f"(SELECT model, conn_id, predicted_class = attack_class AS is_right FROM {EVALUATION_CASES})"
MODEL_DISAGREEMENT = f"""
SELECT other.model, count(*) AS n, {count_where("selected.is_right AND other.is_right")} AS n_both_right,
    {count_where("selected.is_right > other.is_right")} AS n_only_selected,
    {count_where("selected.is_right < other.is_right")} AS n_only_other,
    n - n_both_right - n_only_selected - n_only_other AS n_both_wrong,
    (n_only_selected - n_only_other) / n AS accuracy_gain,
    (n_only_selected - n_only_other) / sqrt(nullif(n_only_selected + n_only_other, 0)) AS z
FROM {_OUTCOMES} AS selected JOIN {_OUTCOMES} AS other USING (conn_id)
WHERE selected.model = {_SELECTED} AND other.model <> {_SELECTED} GROUP BY other.model"""
