"""Tests for report queries on a few synthetic rows, checked against hand-computed values."""

import math

import pytest

from netsift.models.selection import TUNED_FOREST
from netsift.operators.labelling import filter_usable_rows
from netsift.queries import evaluation, features, ingest, profile
from netsift.schema import LABELLED_COLUMNS
from tests.made_up import make_connection, make_csv_line, write_tables

TRAIN_ROWS = [
    make_connection(1, service="ftp", src_bytes=10, hot=1, label="smurf"),
    make_connection(2, service="ftp", src_bytes=30, hot=3, label="smurf"),
    make_connection(3, service="ftp", src_bytes=20),
    make_connection(4, service="http", src_bytes=5),
    make_connection(
        5,
        service="http",
        src_bytes=-1,
        serror_rate=math.nan,
        count=None,
        label="unknown",
    ),
]
TEST_ROWS = [
    make_connection(1, service="ftp", label="smurf", difficulty=3),
    make_connection(2, service="ftp", label="back", difficulty=3),
    make_connection(3, service="ftp", difficulty=20),
    make_connection(4, service="dns", flag=None, difficulty=None),
]
# Each model's DoS probability for the four test rows; the remaining probability is assigned to Normal.
DOS_PROBABILITIES = {TUNED_FOREST: [0.9, 0.4, 0.6, 0.1], "other": [0.2, 0.7, 0.8, 0.9]}
NUMERIC_STRINGS = [
    "20",
    "20.0",
    " 2e1 ",
    "+2E+1",
    "0.5",
    "1" + "0" * 20,
    "-1",
    "1e999",
    "nan",
    "2 0",
    "",
    "0x14",
]
CSV_LINES = [
    ",".join(LABELLED_COLUMNS),
    *[make_csv_line(count=text, difficulty="hard") for text in NUMERIC_STRINGS],
    make_csv_line() + ",1",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    scores = [
        {"conn_id": conn_id, "model": model, "probability": [p, 1 - p, 0, 0, 0]}
        for model, probabilities in DOS_PROBABILITIES.items()
        for conn_id, p in enumerate(probabilities, 1)
    ]
    captures = {
        1: ["a,b,c,d", "1,1,1,", "2,2.5,x,", ",3,4,", "too,short"],
        2: ["\N{BOM}" + CSV_LINES[0], *CSV_LINES[1:]],
    }
    lines = [
        {"file_id": file_id, "line_no": line_no, "split": "train", "line": line}
        for file_id, file_lines in captures.items()
        for line_no, line in enumerate(file_lines, 1)
    ]
    tables = {
        "train_connections": TRAIN_ROWS,
        "test_connections": TEST_ROWS,
        "model_scores": scores * 2,
        "capture_lines": lines,
    }
    return write_tables(tmp_path_factory.mktemp("by-hand"), tables)


@pytest.fixture
def rows_of(spark, data_dir):
    return lambda query, condition="true": {
        tuple(row) for row in query(spark, data_dir).where(condition).collect()
    }


def test_alert_thresholds(rows_of):
    assert rows_of(evaluation.alert_thresholds, "attack_class = 'DoS'") == {
        (TUNED_FOREST, "DoS", 0.9, 1, 0, 0.5, 0.0),
        ("other", "DoS", None, 0, 0, 0.0, 0.0),
    }


def test_approximate_roc_auc_and_curve(rows_of):
    assert rows_of(evaluation.roc_auc_approx, "attack_class = 'DoS'") == {
        (TUNED_FOREST, "DoS", 2, 2, 0.75, None),
        ("other", "DoS", 2, 2, 0.0, None),
    }
    points = rows_of(
        evaluation.roc_curve_approx, "attack_class = 'DoS' AND model <> 'other'"
    )
    assert {row[2:] for row in points} == {
        (i, i / 100, 0.5 if i < 50 else 1.0) for i in range(101)
    }


def test_service_error_rates(rows_of):
    assert rows_of(evaluation.service_error_rates, "model <> 'other'") == {
        (TUNED_FOREST, "ftp", 1, 1, 2, 1, 1.0, 0.5),
        (TUNED_FOREST, "dns", 1, 0, 0, 0, 0.0, None),
    }


def test_attack_type_detection(rows_of):
    assert rows_of(evaluation.attack_type_detection, "model = 'other'") == {
        ("other", "smurf", "DoS", 1, 0, 0, 0.0, True),
        ("other", "back", "DoS", 1, 1, 1, 1.0, False),
        ("other", "normal", "Normal", 2, 0, 2, 0.0, True),
    }


def test_difficulty_report(rows_of):
    assert rows_of(evaluation.difficulty_report, "model <> 'other'") == {
        (TUNED_FOREST, 3, 2, 1, 0.5, 0.5, 0.5),
        (TUNED_FOREST, 20, 1, 0, 0.0, 0.25, 1 / 3),
        (TUNED_FOREST, None, 1, 1, 1.0, 0.25, None),
    }


def test_model_disagreement(rows_of):
    assert rows_of(evaluation.model_disagreement) == {
        ("other", 4, 0, 2, 1, 1, 0.25, 1 / math.sqrt(3))
    }


def test_service_profile(spark, data_dir):
    actual = profile.service_profile(spark, data_dir).where("service = 'ftp'").first()
    assert list(actual) == pytest.approx(["ftp", 3, 2, 1, 0, 0, 0, 2 / 3, 29, 0])


def test_feature_class_correlation(spark, data_dir):
    correlations = {
        row[:2]: row[2]
        for row in profile.feature_class_correlation(spark, data_dir).collect()
    }
    assert correlations["hot", "DoS"] == pytest.approx(math.sqrt(2 / 3))
    assert correlations["service_ftp", "Normal"] == pytest.approx(-1 / math.sqrt(3))
    assert correlations["hot", "U2R"] is correlations["land", "DoS"] is None


def test_column_quality_report(rows_of):
    assert rows_of(
        ingest.column_quality_report,
        "source = 'train' AND n_null + n_not_finite + n_negative > 0",
    ) == {
        ("train", "src_bytes", 5, 0, 0, 1, -1, 30, False),
        ("train", "count", 5, 1, 0, 0, 0, 0, True),
        ("train", "serror_rate", 5, 0, 1, 0, 0, 0, True),
    }


def test_csv_type_inference(rows_of):
    assert rows_of(ingest.csv_type_inference, "file_id = 1") == {
        (1, 1, "a", 2, 1, "bigint"),
        (1, 2, "b", 3, 0, "double"),
        (1, 3, "c", 3, 0, "string"),
        (1, 4, "d", 0, 3, None),
    }


def test_one_hot_encode(spark, data_dir):
    encoded = {
        row[:2]: row[2:] for row in features.one_hot_encode(spark, data_dir).collect()
    }
    assert len(encoded) == 8
    assert encoded["train", 4] == (
        [1, 0, 1, 1],
        ["protocol_type_tcp", "service_http", "flag_SF"],
    )
    assert encoded["test", 4] == ([1, 0, 0, 0], ["protocol_type_tcp"])
