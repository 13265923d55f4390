"""DuckDB SQL equivalents of the feature queries."""

from netsift.queries.common_sql import (
    ALL_CLASSES,
    CATALOG,
    CLASS_COUNTS,
    ENGINEERED_EXPRESSIONS,
    MAPPED_CONNECTIONS,
    SCALER,
    USABLE_CONNECTIONS,
    USABLE_TEST,
    USABLE_TRAIN,
    VALID_LIVE,
    unpivot_categories,
    count_where,
    unpivot_model_features,
    snap_to_zero,
    valid_value,
)

SELECT_FEATURES = (
    f"SELECT * EXCLUDE (label, difficulty, attack_class) FROM {MAPPED_CONNECTIONS}"
)

ENGINEER_FEATURES = f"""
SELECT split, conn_id, {", ".join(f"{valid_value(name)} AS {name}" for name in ENGINEERED_EXPRESSIONS)} FROM {MAPPED_CONNECTIONS}"""

FEATURE_CATALOG = f"SELECT * FROM {CATALOG}"

ONE_HOT_ENCODE = f"""
SELECT split, conn_id,
    coalesce(list((value = 1)::INT ORDER BY feature_pos) FILTER (WHERE kind = 'indicator'), []) AS indicators,
    coalesce(list(feature ORDER BY feature_pos) FILTER (WHERE kind = 'indicator' AND value = 1), []) AS active_columns
FROM {unpivot_model_features(USABLE_CONNECTIONS, CATALOG)} GROUP BY split, conn_id"""

CATEGORY_ALIGNMENT_REPORT = f"""
SELECT column_name, category, {count_where("split = 'train'")} AS n_train, {count_where("split = 'test'")} AS n_test,
    CASE WHEN n_train > 0 AND n_test > 0 THEN 'shared' WHEN n_train > 0 THEN 'zero_filled' ELSE 'dropped' END AS status
FROM {unpivot_categories(USABLE_CONNECTIONS)} GROUP BY column_name, category"""

SCALER_STATS = f"SELECT feature, n, mean, scale FROM {SCALER}"

_RANGES = f"""(
    SELECT feature, mean, scale, min(value) AS low, max(value) AS high
    FROM {SCALER} LEFT JOIN {unpivot_model_features(USABLE_TRAIN, CATALOG)} USING (feature) GROUP BY ALL)"""
TRAIN_TEST_FEATURE_SHIFT = f"""
SELECT feature, {snap_to_zero("favg((value - mean) / scale)")} AS test_mean,
    if(min(value) = max(value), 0, stddev_pop(value / scale)) AS test_std,
    {count_where("low - value > 1e-9 OR value - high > 1e-9")} AS n_outside
FROM {CATALOG} LEFT JOIN {unpivot_model_features(USABLE_TEST, _RANGES)} USING (feature) GROUP BY feature"""

_VECTOR = "list((value - mean) / scale ORDER BY feature_pos) AS features"
BUILD_DESIGN_MATRIX = f"""
SELECT split, conn_id, code AS y, {_VECTOR}
FROM {unpivot_model_features(USABLE_CONNECTIONS, SCALER)} JOIN {ALL_CLASSES} USING (attack_class) GROUP BY ALL"""

STANDARDIZE_NEW_CONNECTIONS = f"""
SELECT record_id, {_VECTOR} FROM {unpivot_model_features(VALID_LIVE, "saved_features")} GROUP BY record_id"""

STRATIFIED_FOLDS = f"""
WITH dealt AS (
    SELECT conn_id, attack_class, (row_number() OVER (ORDER BY first_seen, conn_id) - 1) % 3 AS fold
    FROM (SELECT *, min(conn_id) OVER (PARTITION BY attack_class) AS first_seen FROM {USABLE_TRAIN}))
SELECT conn_id, attack_class, fold::INT AS fold
FROM (SELECT conn_id, attack_class, row_number() OVER (PARTITION BY attack_class ORDER BY conn_id) AS place FROM dealt)
JOIN (SELECT fold, attack_class, row_number() OVER (PARTITION BY attack_class ORDER BY fold) AS place FROM dealt)
USING (attack_class, place)"""

LEARNING_CURVE_SUBSETS = f"""
WITH folds AS ({STRATIFIED_FOLDS}),
outside AS (
    SELECT *, row_number() OVER (PARTITION BY held_out ORDER BY conn_id) AS place
    FROM (SELECT *, unnest([0, 1, 2]) AS held_out FROM folds) WHERE fold <> held_out),
cells AS (
    SELECT (cell // 7)::INT AS fold, (cell % 7)::INT AS step,
        greatest(1, (SELECT count(*) FROM folds WHERE fold > 0) * (10 + 15 * (cell % 7)) // 100) AS train_size
    FROM range(21) numbers(cell))
SELECT cells.fold, step, train_size, {CLASS_COUNTS}, max(conn_id) AS last_conn_id
FROM cells LEFT JOIN outside ON held_out = cells.fold AND place <= train_size
GROUP BY cells.fold, step, train_size"""
