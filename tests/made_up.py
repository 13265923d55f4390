"""Builders for small test tables. All traffic, labels and corrupted lines are synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from netsift.functions.classes import DEFAULT_TAXONOMY
from netsift.functions.features import ENGINEERED_FEATURES
from netsift.schema import (
    LABELLED_COLUMNS,
    LABELLED_SCHEMA,
    LIVE_SCHEMA,
    NUMERIC_FEATURES,
    SCORE_SCHEMA,
)

LABELS = ("neptune", "normal", "satan", "guess_passwd", "rootkit")
START_TIME = datetime(2025, 3, 3, 22, tzinfo=timezone.utc)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "HTTP",
    "http ",
    'tag"7"',
    '""',
    "a,b",
    "o'relay",
    "a.b`c\\",
    "x\ny",
    "x\r\ny\r",
    "ｚ",
    "😀",
)

_NODE_TYPE = pa.struct(
    {
        "feature_pos": pa.int64(),
        "threshold": pa.float64(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "class_weights": pa.list_(pa.float64()),
    }
)
SCHEMAS = {
    "train_connections": to_arrow_schema(LABELLED_SCHEMA),
    "test_connections": to_arrow_schema(LABELLED_SCHEMA),
    "live_connections": to_arrow_schema(LIVE_SCHEMA),
    "model_scores": to_arrow_schema(SCORE_SCHEMA),
    "capture_lines": pa.schema(
        {"file_id": "int64", "line_no": "int64", "split": "string", "line": "string"}
    ),
    "embeddings": pa.schema(
        {"vec_id": "int64", "embedding": pa.list_(pa.float32()), "label": "int32"}
    ),
    "attack_taxonomy": pa.schema({"label": "string", "attack_class": "string"}),
    "saved_features": pa.schema(
        {
            "feature": "string",
            "feature_pos": "int64",
            "mean": "double",
            "scale": "double",
        }
    ),
    "saved_forest": pa.schema({"tree_id": "int64", "nodes": pa.list_(_NODE_TYPE)}),
}


def make_connection(conn_id: int, **values) -> dict:
    """Return a usable normal connection with all numeric features set to 0. ``values`` overrides the defaults."""
    string_defaults = {
        "protocol_type": "tcp",
        "service": "http",
        "flag": "SF",
        "label": "normal",
    }
    return {
        "conn_id": conn_id,
        **dict.fromkeys(NUMERIC_FEATURES, 0),
        **string_defaults,
        "difficulty": 1,
        **values,
    }


def make_live_record(record_id: int, **values) -> dict:
    """Return a valid live record whose ``conn_id`` defaults to its ``record_id``."""
    timestamps = {"seen_at": START_TIME, "received_at": START_TIME}
    return make_connection(record_id) | {
        "record_id": record_id,
        "sensor": "north",
        **timestamps,
        **values,
    }


def make_df(
    spark: SparkSession,
    rows: list[dict],
    schema: StructType | pa.Schema = LABELLED_SCHEMA,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema) if isinstance(schema, StructType) else schema
    return spark.createDataFrame(pa.Table.from_pylist(rows, arrow_schema))


def generate_traffic(n_rows: int, seed: int, first_id: int = 0) -> list[dict]:
    """Generate usable connections from five slightly overlapping classes."""
    rng = random.Random(seed)
    rows = []
    for conn_id in range(first_id, first_id + 3 * n_rows, 3):
        (y,) = rng.choices(range(5), weights=(6, 8, 3, 2, 1))
        values = {
            "label": LABELS[y],
            "protocol_type": rng.choice(("tcp", "udp")),
            "service": rng.choice(("http", "smtp", "dns")),
            "flag": rng.choice(("SF", "S0", "REJ")),
            "count": rng.randrange(60) + 50 * (y == 0),
            "srv_count": rng.randrange(20),
            "src_bytes": int(rng.lognormvariate(5, 2)),
            "dst_bytes": rng.randrange(3) * 100,
            "serror_rate": rng.randrange(101) / 100,
            "rerror_rate": (rng.randrange(50) + 45 * (y == 2)) / 100,
            "same_srv_rate": 0.1,
            "num_failed_logins": rng.randrange(1, 4) * (y == 3),
            "root_shell": int(y == 4),
        }
        rows.append(make_connection(conn_id, **values))
    return rows


def _inject_faults(rows: list[dict], texts: tuple) -> list[dict]:
    faults = [
        *({"service": text} for text in texts),
        *({"flag": text, "protocol_type": text} for text in texts[:7]),
        *(
            {"label": label}
            for label in (None, "", "Normal", "normal.", " normal", "Other")
        ),
        *(
            {"serror_rate": rate}
            for rate in (None, math.nan, math.inf, -math.inf, -0.5, -0.0)
        ),
        *({"src_bytes": size} for size in (None, -1, -(2**63), 2**63 - 1)),
        {"dst_bytes": -1, "count": None, "label": "unheard_of"},
        {"difficulty": None},
    ]
    return [row | fault for row, fault in zip(rows, faults)] + rows[len(faults) :]


def _make_live_records() -> list[dict]:
    rng = random.Random(3)
    records = [
        row
        | {
            "record_id": record_id,
            "conn_id": record_id // 2,
            "sensor": rng.choice(("north", "North", None)),
            "seen_at": rng.choice(
                (
                    None,
                    START_TIME,
                    *(START_TIME + timedelta(minutes=50 * step) for step in range(5)),
                )
            ),
            "received_at": START_TIME + timedelta(hours=rng.randrange(30)),
        }
        for record_id, row in enumerate(
            _inject_faults(generate_traffic(90, seed=3), EDGE_CASE_TEXTS)
        )
    ]
    return records + records[::4] + records[-1:] * 50


def _make_scores(test_rows: list[dict]) -> list[dict]:
    rng = random.Random(4)
    invalid_probabilities = (
        None,
        [],
        [0.5, 0.5],
        [0.2] * 6,
        [math.nan, 1, 0, 0, 0],
        [math.inf, 1, 0, 0, 0],
        [None, 1, 0, 0, 0],
    )
    conn_ids = [row["conn_id"] for row in test_rows] + [-1]
    probabilities_by_model = {
        "Random Forest (Tuned)": [
            [rng.choice((-0.0, 0.0, 0.25, 0.5)) for _ in range(5)] for _ in conn_ids
        ],
        'a "fine" model.v2': [
            *invalid_probabilities,
            *([rng.uniform(-1, 2) for _ in range(5)] for _ in conn_ids),
        ],
        "one case": [[0.2] * 5],
        "no cases": invalid_probabilities,
    }
    scores = [
        {"conn_id": conn_id, "model": model, "probability": probability}
        for model, probabilities in probabilities_by_model.items()
        for conn_id, probability in zip(conn_ids, probabilities)
    ]
    return scores + scores[::5]


def make_csv_line(columns=LABELLED_COLUMNS, **values) -> str:
    """Return a valid CSV line, with any ``values`` overrides inserted verbatim (no quoting or escaping)."""
    row = make_connection(0, **values)
    return ",".join(str(row.get(name, "extra")) for name in columns)


def capture_lines(
    files: dict[int, list[str | None]], split: str = "train"
) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "split": split, "line": line}
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_captures() -> list[dict]:
    header = ",".join(LABELLED_COLUMNS)
    reversed_columns = LABELLED_COLUMNS[::-1]
    extended_columns = ("x", *LABELLED_COLUMNS, "x")
    numbers = ("", '""', '"7"', "-7", "007")
    numbers += (
        "+7",
        " 7",
        "7 ",
        "7.",
        ".5",
        "2.5",
        "1e3",
        "NaN",
        "-",
        "٣",
        '"1,2"',
        "7\x85",
    )
    extremes = (
        2**63 - 1,
        2**63,
        -(2**63),
        -(2**63) - 1,
        "0" * 30 + "1",
        "0." + "3" * 30,
    )
    texts = (
        "",
        '""',
        '"a,b"',
        '"tag""7"""',
        'tag"7"',
        '"open',
        '"a"b',
        " http",
        '"' + 'x""' * 20_000 + '"',
    )
    body = [
        *(
            make_csv_line(**{name: number})
            for name in ("src_bytes", "serror_rate")
            for number in numbers + extremes
        ),
        *(make_csv_line(service=text) for text in texts),
        *(make_csv_line(label=label) for label in ("", "Normal", '"satan"', "rootkit")),
        *(
            None,
            "",
            " ",
            header,
            make_csv_line(),
            make_csv_line(),
            make_csv_line()[:-2],
            make_csv_line() + ",",
            make_csv_line(difficulty=""),
        ),
    ]
    train_files = {
        1: [header, *body],
        2: [
            ",".join(f'"{name}"' for name in reversed_columns),
            make_csv_line(reversed_columns, src_bytes=2**63),
            make_csv_line(reversed_columns),
        ],
        3: [header.upper(), make_csv_line(), ""],
        4: [header + ",flag", make_csv_line() + ",SF"],
        5: [make_csv_line(), make_csv_line()],
        6: [None, make_csv_line()],
        7: ['"' + header, make_csv_line()],
        8: [header],
        9: ["\N{ZERO WIDTH NO-BREAK SPACE}" + header, make_csv_line()],
    }
    test_files = {
        10: [
            ",".join(extended_columns),
            make_csv_line(extended_columns, src_bytes="", label="neptune"),
        ],
        11: ["a,,a", "1,2.0,", "x"],
    }
    return capture_lines(train_files) + capture_lines(test_files, "test")


def make_tree(spec: tuple | list) -> list[dict]:
    """Flatten nested ``(feature_pos, threshold, left, right)`` tuples into nodes. Leaves are lists of class weights."""
    if isinstance(spec, list):
        return [
            {
                "feature_pos": -1,
                "threshold": 0.0,
                "left_child": -1,
                "right_child": -1,
                "class_weights": spec,
            }
        ]
    feature_pos = spec[0]
    threshold = spec[1]
    left = make_tree(spec[2])
    right = make_tree(spec[3])
    weights = [
        a + b for a, b in zip(left[0]["class_weights"], right[0]["class_weights"])
    ]
    root = {
        "feature_pos": feature_pos,
        "threshold": threshold,
        "left_child": 1,
        "right_child": 1 + len(left),
    }
    nodes = [root | {"class_weights": weights}]
    for subtree in (left, right):
        offset = len(nodes)
        for node in subtree:
            nodes.append(
                node
                | {
                    side: node[side] + offset
                    for side in ("left_child", "right_child")
                    if node[side] >= 0
                }
            )
    return nodes


def make_detector_tables() -> dict[str, list[dict]]:
    """Return saved detector tables covering a feature repeated along a path, a single-leaf tree and tied leaves."""
    feature_names = [
        *NUMERIC_FEATURES,
        "protocol_type_tcp",
        "service_",
        "service_http",
        'service_tag"7"',
        *ENGINEERED_FEATURES,
    ]
    count_pos, rate_pos, http_pos, log_bytes_pos = map(
        feature_names.index, ("count", "rerror_rate", "service_http", "log_src_bytes")
    )
    trees = [
        (
            count_pos,
            24.5,
            (rate_pos, -0.25, [0, 9, 1, 0, 0], [1, 0, 7, 0, 0]),
            (count_pos, 35.0, [4, 4, 0, 0, 0], [9, 0, 0, 0, 0]),
        ),
        (
            http_pos,
            -0.25,
            (
                log_bytes_pos,
                2.0,
                (count_pos, 5.0, [0, 0, 0, 5, 0], [2, 2, 0, 0, 0]),
                [0, 1, 0, 0, 8],
            ),
            [3, 3, 1, 0, 0],
        ),
        [1, 1, 1, 0, 0],
    ]
    return {
        "saved_features": [
            {"feature": name, "feature_pos": position, "mean": 1.0, "scale": 2.0}
            for position, name in enumerate(feature_names)
        ],
        "saved_forest": [
            {"tree_id": 10 * i, "nodes": make_tree(root)}
            for i, root in enumerate(trees)
        ],
    }


def generate_embeddings(n_rows: int = 150) -> list[dict]:
    """Generate vectors with one constant dimension and non-contiguous labels (one a singleton), then invalid rows."""
    rng = random.Random(5)
    labels = [99, *(rng.choice((-3, 7, 20)) for _ in range(n_rows - 1))]
    vectors = [
        [0.7, *(rng.gauss(label % 5 * (dim < 6), 2) for dim in range(63))]
        for label in labels
    ]
    invalid_vectors = (None, [1.0] * 63, [math.nan] * 64, [None] * 64, [math.inf] * 64)
    rows = [
        *zip(vectors, labels),
        *((vector, 7) for vector in invalid_vectors),
        (vectors[1], None),
    ]
    return [
        {"vec_id": vec_id, "embedding": vector, "label": label}
        for vec_id, (vector, label) in enumerate(rows)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return the tables that scale with data volume, with nulls, duplicates, extreme values, edge-case strings and malformed lines."""
    test_rows = _inject_faults(
        generate_traffic(80, seed=2, first_id=2**62),
        ("test_only", *EDGE_CASE_TEXTS[:8]),
    )
    test_rows[-1] |= {"label": "worm", "is_host_login": 1}
    return {
        "train_connections": _inject_faults(
            generate_traffic(200, seed=1, first_id=-30), EDGE_CASE_TEXTS
        )[::-1],
        "test_connections": test_rows,
        "live_connections": _make_live_records(),
        "model_scores": _make_scores(test_rows),
        "capture_lines": _make_captures()[::-1],
        "embeddings": generate_embeddings(),
    }


def append_parquet_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append ``rows`` to a standard table as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[table_name]),
        table_dir / f"part-{part}.parquet",
    )


def write_tables(
    data_dir: Path, tables: dict[str, list[dict]], n_files: int = 1
) -> str:
    """Write the taxonomy, the saved detector and ``tables``; all other standard tables are written empty."""
    taxonomy = [
        {"label": label, "attack_class": attack_class}
        for label, attack_class in DEFAULT_TAXONOMY.items()
    ]
    rows_by_table = {"attack_taxonomy": taxonomy, **make_detector_tables(), **tables}
    for table_name in SCHEMAS:
        for part in range(n_files):
            append_parquet_file(
                data_dir, table_name, rows_by_table.get(table_name, [])[part::n_files]
            )
    return str(data_dir)
