"""DuckDB SQL equivalents of the queries that use the saved detector."""

from netsift.queries.common_sql import (
    CLASSIFIED_LIVE,
    IS_ENGINEERED,
    USABLE_TEST,
    per_class_metrics,
    classify_rows,
)
from netsift.schema import class_columns

SCORE_NEW_CONNECTIONS = f"""
SELECT record_id, conn_id, predicted_class,
    {", ".join(f"p[{index}] AS {name}" for index, name in enumerate(class_columns("p"), start=1))}
FROM {CLASSIFIED_LIVE}"""

UPSERT_CONNECTION_PREDICTIONS = f"""
SELECT conn_id, record_id, seen_at, predicted_class, confidence FROM {CLASSIFIED_LIVE}
QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY seen_at DESC NULLS LAST, record_id DESC) = 1"""

_TEST_CASES = (
    f"(SELECT 'saved' AS model, * FROM {classify_rows(USABLE_TEST, 'conn_id')})"
)
SAVED_FOREST_EVALUATION = f"""
SELECT * EXCLUDE (model) FROM {per_class_metrics(_TEST_CASES, "(SELECT 'saved' AS model)")}"""

SAVED_FOREST_IMPORTANCE = f"""
WITH costed AS (
    SELECT tree_id, nodes,
        [list_sum(weights) - list_dot_product(weights, weights) / list_sum(weights)
            FOR weights IN [node.class_weights FOR node IN nodes]] AS costs
    FROM saved_forest),
splits AS (
    SELECT tree_id, node.feature_pos, cost - costs[node.left_child + 1] - costs[node.right_child + 1] AS gain,
        sum(gain) OVER (PARTITION BY tree_id) AS tree_gain
    FROM (SELECT tree_id, costs, unnest(nodes) AS node, unnest(costs) AS cost FROM costed) WHERE node.feature_pos >= 0),
importances AS (
    SELECT feature, count(tree_id) AS n_splits,
        coalesce(sum(gain / tree_gain) FILTER (WHERE tree_gain > 0)
            / (SELECT count(DISTINCT tree_id) FROM splits WHERE tree_gain > 0), 0) AS importance
    FROM saved_features LEFT JOIN splits USING (feature_pos) GROUP BY feature)
SELECT feature, importance, n_splits, row_number() OVER (ORDER BY round(importance, 12) DESC, feature)::INT AS rank,
    {IS_ENGINEERED} AS is_engineered
FROM importances"""
