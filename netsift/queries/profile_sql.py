"""DuckDB SQL equivalents of the profiling queries."""

from netsift.operators.correlation import CORRELATED_FEATURES
from netsift.operators.quantiles import PROFILED_CLASSES, PROFILED_FEATURES
from netsift.queries.common_sql import (
    CATALOG,
    CLASS_COUNTS,
    CLASS_LIST,
    ENGINEERED_EXPRESSIONS,
    IS_ENGINEERED,
    MAPPED_CONNECTIONS,
    MAPPED_TRAIN,
    USABLE_TRAIN,
    unpivot_model_features,
    snap_to_zero,
    unpivot,
    valid_value,
    unpivot_valid_values,
)

CLASS_DISTRIBUTION = f"""
SELECT split, attack_class, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY split) AS pct,
    row_number() OVER (PARTITION BY split ORDER BY n DESC, attack_class)::INT AS rank
FROM {MAPPED_CONNECTIONS} GROUP BY split, attack_class"""


def _rank_by_count(column: str) -> str:
    return f"""
    SELECT {column}, count(*) AS n, row_number() OVER (ORDER BY n DESC, {column})::INT AS rank
    FROM {MAPPED_TRAIN} WHERE {column} IS NOT NULL GROUP BY {column}"""


PROTOCOL_COUNTS = _rank_by_count("protocol_type")
TOP_FLAGS = f"SELECT * FROM ({_rank_by_count('flag')}) WHERE rank <= 6"

CLASS_PROFILE = f"""
SELECT attack_class, count(*) AS n, n / sum(n) OVER () AS share,
    {", ".join(f"avg({valid_value(name)}) AS mean_{name}" for name in ENGINEERED_EXPRESSIONS)}
FROM {MAPPED_TRAIN} GROUP BY attack_class"""

SERVICE_PROFILE = f"""
SELECT service, count(*) AS n, {CLASS_COUNTS}, avg((attack_class <> 'Normal')::INT) AS attack_share,
    quantile_cont({valid_value("src_bytes")}, 0.95) AS src_bytes_q95,
    quantile_cont({valid_value("dst_bytes")}, 0.95) AS dst_bytes_q95
FROM {MAPPED_TRAIN} GROUP BY service"""

_VALUES = f"""(
    SELECT conn_id, feature, attack_class, value FROM {unpivot_valid_values(MAPPED_TRAIN, PROFILED_FEATURES)}
    WHERE attack_class IN {PROFILED_CLASSES})"""

CLASS_SLICE = f"SELECT conn_id, attack_class, feature, value FROM {_VALUES}"

CLASS_QUANTILES = f"""
SELECT attack_class, feature, count(*) AS n, quantile_cont(value, 0.95) AS q95 FROM {_VALUES} GROUP BY ALL"""

CLIP_TO_CLASS_QUANTILE = f"""
SELECT conn_id, feature, attack_class, value, least(value, q95) AS clipped
FROM {_VALUES} JOIN ({CLASS_QUANTILES}) USING (attack_class, feature)"""

CLASS_HISTOGRAMS = f"""
WITH capped AS ({CLIP_TO_CLASS_QUANTILE}),
ranges AS (
    SELECT attack_class, feature, count(*) AS total, if(min(clipped) = max(clipped), 0.5, 0) AS margin,
        min(clipped) - margin AS a, (max(clipped) - min(clipped) + 2 * margin) / 25 AS width
    FROM capped GROUP BY attack_class, feature),
counts AS (
    SELECT attack_class, feature, least(24, floor((clipped - a) / width + 1e-9)) AS bin, count(*) AS found
    FROM capped JOIN ranges USING (attack_class, feature) GROUP BY ALL)
SELECT attack_class, feature, bin::INT AS bin, a + bin * width AS lo, a + (bin + 1) * width AS hi,
    coalesce(found, 0) AS n, n / (total * width) AS density
FROM (SELECT *, unnest(range(25)) AS bin FROM ranges) LEFT JOIN counts USING (attack_class, feature, bin)"""

TRAFFIC_PROFILE_REPORT = f"""
SELECT 'classes' AS figure, split AS series, attack_class AS item, n FROM ({CLASS_DISTRIBUTION})
UNION ALL SELECT 'protocols', 'train', protocol_type, n FROM ({PROTOCOL_COUNTS})
UNION ALL SELECT 'flags', 'train', flag, n FROM ({TOP_FLAGS})
UNION ALL SELECT 'histograms', attack_class || '/' || feature, bin::VARCHAR, n FROM ({CLASS_HISTOGRAMS})"""


def _correlation(x: str, y: str) -> str:
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


_CORRELATED = list(CORRELATED_FEATURES)
_EARLIER_FEATURES = {
    name: f"{_CORRELATED[:index]}::VARCHAR[]" for index, name in enumerate(_CORRELATED)
}
FEATURE_CORRELATION = f"""
WITH valid AS (SELECT conn_id, feature, value FROM {unpivot_valid_values(MAPPED_TRAIN, CORRELATED_FEATURES)}),
pairs AS (
    SELECT feature_a, unnest(earlier) AS feature_b
    FROM {unpivot("(SELECT 1)", _EARLIER_FEATURES, "feature_a", "earlier")})
SELECT feature_a, feature_b, count(x) AS n, {_correlation("x", "y")} AS corr
FROM pairs LEFT JOIN (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
    FROM valid a JOIN valid b USING (conn_id)) USING (feature_a, feature_b)
GROUP BY feature_a, feature_b"""

FEATURE_CLASS_CORRELATION = f"""
SELECT feature, class AS attack_class,
    {snap_to_zero(_correlation("value", "(used.attack_class = class)::INT"))} AS corr, {IS_ENGINEERED} AS is_engineered
FROM (SELECT feature, unnest({CLASS_LIST}) AS class FROM {CATALOG})
LEFT JOIN {unpivot_model_features(USABLE_TRAIN, CATALOG)} used USING (feature)
GROUP BY feature, class"""
