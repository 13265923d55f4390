"""Shared DuckDB SQL fragments. Each standard table is expected to be registered as a view of the same name."""

from netsift.schema import (
    CATEGORICAL_FEATURES,
    CLASSES,
    NUMERIC_FEATURES,
    class_columns,
)

CLASS_LIST = str(list(CLASSES))
ALL_CLASSES = f"(SELECT unnest({CLASS_LIST}) AS attack_class, unnest(range({len(CLASSES)}))::INT AS code)"

ENGINEERED_EXPRESSIONS = {
    "bytes_ratio": "({src_bytes} + 1) / ({dst_bytes} + 1)",
    "error_rate_combined": "{serror_rate} + {rerror_rate}",
    "srv_ratio": "({count} + 1) / ({srv_count} + 1)",
    "host_srv_ratio": "({dst_host_count} + 1) / ({dst_host_srv_count} + 1)",
    "log_src_bytes": "ln(1 + {src_bytes})",
    "log_dst_bytes": "ln(1 + {dst_bytes})",
}
IS_ENGINEERED = f"feature IN {tuple(ENGINEERED_EXPRESSIONS)}"


def is_valid(name: str) -> str:
    return f'coalesce(isfinite("{name}"::DOUBLE) AND "{name}" >= 0, false)'


def valid_value(name: str) -> str:
    """Return the SQL expression for a numeric or engineered feature, which is null if any input is invalid."""
    if name in ENGINEERED_EXPRESSIONS:
        return ENGINEERED_EXPRESSIONS[name].format(
            **{column: valid_value(column) for column in NUMERIC_FEATURES}
        )
    return f'if({is_valid(name)}, "{name}"::DOUBLE, NULL)'


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def snap_to_zero(value: str) -> str:
    return f"if(abs({value}) <= 1e-12, 0, {value})"


IS_VALID_ROW = " AND ".join(map(is_valid, NUMERIC_FEATURES))
CLASS_COUNTS = ", ".join(
    f"{count_where(f'attack_class = {name!r}')} AS {column}"
    for name, column in zip(CLASSES, class_columns("n"))
)

ALL_CONNECTIONS = """(SELECT 'train' AS split, * FROM train_connections
    UNION ALL BY NAME SELECT 'test' AS split, * FROM test_connections)"""
MAPPED_CONNECTIONS = (
    f"(SELECT * FROM {ALL_CONNECTIONS} JOIN attack_taxonomy USING (label))"
)
MAPPED_TRAIN = "(SELECT * FROM train_connections JOIN attack_taxonomy USING (label))"
MAPPED_TEST = "(SELECT * FROM test_connections JOIN attack_taxonomy USING (label))"
USABLE_CONNECTIONS = f"(SELECT * FROM {MAPPED_CONNECTIONS} WHERE {IS_VALID_ROW})"
USABLE_TRAIN = f"(SELECT * FROM {MAPPED_TRAIN} WHERE {IS_VALID_ROW})"
USABLE_TEST = f"(SELECT * FROM {MAPPED_TEST} WHERE {IS_VALID_ROW})"
DEDUPLICATED_LIVE = "(SELECT DISTINCT ON (record_id) * FROM live_connections)"
VALID_LIVE = f"(SELECT * FROM {DEDUPLICATED_LIVE} WHERE {IS_VALID_ROW})"


def unpivot(
    relation: str, values: dict[str, str], name: str = "feature", value: str = "value"
) -> str:
    """Return a subquery that unpivots ``values``, a mapping of names to SQL expressions, into name/value rows."""
    expressions = ", ".join(values.values())
    return f"(SELECT *, unnest({list(values)}) AS {name}, unnest([{expressions}]) AS {value} FROM {relation})"


def unpivot_valid_values(relation: str, features: tuple[str, ...]) -> str:
    """Return a subquery that unpivots ``features`` and drops invalid values."""
    return f"(SELECT * FROM {unpivot(relation, {name: valid_value(name) for name in features})} WHERE value IS NOT NULL)"


def unpivot_categories(relation: str) -> str:
    """Return a subquery that unpivots non-null categoricals into ``column_name``, ``category`` and one-hot ``feature``."""
    unpivoted = unpivot(
        relation,
        {name: name for name in CATEGORICAL_FEATURES},
        "column_name",
        "category",
    )
    return f"(SELECT *, column_name || '_' || category AS feature FROM {unpivoted} WHERE category IS NOT NULL)"


CATALOG = f"""(
    SELECT (row_number() OVER (ORDER BY block, place, category) - 1)::INT AS feature_pos,
        feature, kind, category, n_rows
    FROM (
        SELECT 0 AS block, unnest(range({len(NUMERIC_FEATURES)})) AS place,
            unnest({list(NUMERIC_FEATURES)}) AS feature, 'numeric' AS kind
        UNION ALL BY NAME
        SELECT 1 AS block, list_position({list(CATEGORICAL_FEATURES)}, column_name) AS place,
            feature, 'indicator' AS kind, category, count(*) AS n_rows
        FROM {unpivot_categories(USABLE_TRAIN)} GROUP BY column_name, feature, category
        UNION ALL BY NAME
        SELECT 2 AS block, unnest(range({len(ENGINEERED_EXPRESSIONS)})) AS place,
            unnest({list(ENGINEERED_EXPRESSIONS)}) AS feature, 'engineered' AS kind))"""


def unpivot_model_features(relation: str, features: str) -> str:
    """Return a subquery that cross joins already validated rows with ``features`` and adds the unscaled ``value``."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {valid_value(name)}"
        for name in (*NUMERIC_FEATURES, *ENGINEERED_EXPRESSIONS)
    )
    indicators = ", ".join(f"'{name}_' || {name}" for name in CATEGORICAL_FEATURES)
    return f"""(
    SELECT *, CASE feature {when_clauses} ELSE if(feature IN ({indicators}), 1, 0) END AS value
    FROM (SELECT *, unnest((SELECT list(entry) FROM {features} entry), recursive := true) FROM {relation}))"""


SCALER = f"""(
    SELECT feature_pos, feature, count(value) AS n,
        if(min(value) = max(value), min(value), favg(value)) AS mean,
        if(min(value) < max(value), stddev_pop(value), 1) AS scale
    FROM {CATALOG} LEFT JOIN {unpivot_model_features(USABLE_TRAIN, CATALOG)} USING (feature_pos, feature)
    GROUP BY ALL)"""


def classify_rows(relation: str, key: str) -> str:
    """Return a subquery adding the saved forest's probabilities ``p``, ``predicted_class`` and ``confidence`` to valid rows."""
    probabilities = ", ".join(
        f"avg(class_weights[{code + 1}] / list_sum(class_weights))"
        for code in range(len(CLASSES))
    )
    return f"""(
    WITH RECURSIVE
    nodes AS MATERIALIZED (
        SELECT tree_id, unnest(range(len(nodes))) AS node_no, unnest(nodes, max_depth := 2) FROM saved_forest),
    inputs AS MATERIALIZED (
        SELECT {key}, feature_pos, (value - mean) / scale AS x FROM {unpivot_model_features(relation, "saved_features")}),
    walks AS (
        SELECT {key}, unnest((SELECT list(tree_id) FROM saved_forest)) AS tree_id, 0::BIGINT AS node_no FROM {relation}
        UNION ALL
        SELECT {key}, tree_id, if(x <= threshold, left_child, right_child)
        FROM walks JOIN nodes USING (tree_id, node_no) JOIN inputs USING ({key}, feature_pos)),
    scores AS (
        SELECT {key}, [{probabilities}] AS p
        FROM walks JOIN nodes USING (tree_id, node_no) WHERE feature_pos < 0
        GROUP BY {key})
    SELECT *, {CLASS_LIST}[place] AS predicted_class, p[place] AS confidence
    FROM (SELECT *, list_position([x >= list_max(p) - 1e-9 FOR x IN p], true) AS place FROM scores)
    JOIN {relation} USING ({key}))"""


CLASSIFIED_LIVE = classify_rows(VALID_LIVE, "record_id")

DECODED_PREDICTIONS = f"""(
    SELECT *, {CLASS_LIST}[prediction + 1] AS predicted_class
    FROM (
        SELECT DISTINCT ON (model, conn_id) *,
            if([coalesce(isfinite(x), false) FOR x IN probability] = {[True] * len(CLASSES)},
                list_position(probability, list_max(probability)) - 1, NULL)::INT AS prediction
        FROM model_scores))"""
EVALUATION_CASES = f"(SELECT * FROM {DECODED_PREDICTIONS} JOIN {MAPPED_TEST} USING (conn_id) WHERE prediction IS NOT NULL)"


def per_class_metrics(cases: str, models: str | None = None) -> str:
    """Return a subquery with the classification report for each model in ``models``, or in ``cases`` by default."""
    return f"""(
    SELECT *,
        coalesce(n_correct / nullif(n_predicted, 0), 0) AS precision,
        coalesce(n_correct / nullif(support, 0), 0) AS recall,
        coalesce(2 * n_correct / nullif(support + n_predicted, 0), 0) AS f1
    FROM (
        SELECT model, class AS attack_class,
            {count_where("cases.attack_class = class")} AS support,
            {count_where("predicted_class = class")} AS n_predicted,
            {count_where("cases.attack_class = class AND predicted_class = class")} AS n_correct
        FROM (SELECT DISTINCT model, unnest({CLASS_LIST}) AS class FROM {models or cases})
        LEFT JOIN {cases} cases USING (model)
        GROUP BY model, class))"""


MODEL_METRICS = f"""(
    SELECT model, sum(support)::BIGINT AS n, sum(n_correct) / sum(support) AS accuracy,
        sum(precision * support) / sum(support) AS precision,
        sum(recall * support) / sum(support) AS recall,
        sum(f1 * support) / sum(support) AS f1
    FROM {per_class_metrics(EVALUATION_CASES)} GROUP BY model)"""
