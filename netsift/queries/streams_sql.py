"""DuckDB SQL for the expected output of each streaming job after it has processed all available input."""

from netsift.queries.common_sql import (
    CLASSIFIED_LIVE,
    DEDUPLICATED_LIVE,
    MODEL_METRICS,
    SCALER,
    VALID_LIVE,
    unpivot_categories,
    unpivot_model_features,
    snap_to_zero,
)

STREAM_SCORE_CONNECTIONS = f"""
SELECT record_id, conn_id, sensor, seen_at, predicted_class, confidence FROM {CLASSIFIED_LIVE}"""

STREAM_ALERT_COUNTS = f"""
SELECT to_timestamp(floor(epoch(seen_at) / 3600) * 3600) AS hour_start, sensor, predicted_class,
    count(*) AS n_alerts, max(confidence) AS max_confidence
FROM {CLASSIFIED_LIVE} WHERE seen_at IS NOT NULL AND predicted_class <> 'Normal' GROUP BY ALL"""

STREAM_MODEL_METRICS = f"SELECT * FROM {MODEL_METRICS}"

STREAM_SCALER_STATS = f"SELECT feature, n, mean, scale FROM {SCALER}"

STREAM_FEATURE_DRIFT = f"""
SELECT make_timestamp(epoch_us(seen_at))::DATE AS seen_date, feature, count(*) AS n, favg(value) AS day_mean,
    {snap_to_zero("(day_mean - mean) / scale")} AS shift
FROM {unpivot_model_features(VALID_LIVE, "saved_features")} WHERE seen_at IS NOT NULL GROUP BY seen_date, feature, mean, scale"""

STREAM_UNSEEN_CATEGORIES = f"""
SELECT column_name, category, count(*) AS n_records, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM {unpivot_categories(DEDUPLICATED_LIVE)} ANTI JOIN saved_features USING (feature) GROUP BY ALL"""
