"""Tests for high-cardinality vocabularies and values near the limits of their data type."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from netsift.models import selection
from netsift.models.training_set import TrainingSet
from netsift.models.trees import TreeSettings
from netsift.queries import features, ingest, profile, streams
from netsift.sources.tables import Tables
from tests import brute_force
from tests.made_up import make_connection, generate_traffic, write_tables


def test_one_hot_encode_handles_over_100k_services_without_fitting_scaler(
    spark, tmp_path
):
    train_rows = [
        make_connection(i, service=f"s{i:06d}", serror_rate=1e200 * (i == 0))
        for i in range(100_100)
    ]
    test_rows = [
        make_connection(1, service="s100099"),
        make_connection(2, service="unseen", protocol_type=None),
    ]
    encoded_df = features.one_hot_encode(
        spark,
        write_tables(
            tmp_path, {"train_connections": train_rows, "test_connections": test_rows}
        ),
    )
    last_service, unseen_service = sorted(
        encoded_df.where(F.col("split") == "test").collect()
    )
    assert len(last_service.indicators) == len(unseen_service.indicators) == 100_102
    assert np.flatnonzero(last_service.indicators).tolist() == [0, 100_100, 100_101]
    assert (sum(unseen_service.indicators), unseen_service.active_columns) == (
        1,
        ["flag_SF"],
    )


@pytest.fixture(scope="module")
def many_services(tmp_path_factory):
    rows = [
        row | {"service": f"s{i % 6000}" if i % 9 else "http"}
        for i, row in enumerate(generate_traffic(9000, seed=5))
    ]
    rows += [make_connection(10**6 + i, service=f"s{i}") for i in range(0, 6000, 3)]
    return rows, write_tables(
        tmp_path_factory.mktemp("services"), {"train_connections": rows}
    )


def test_pca_components_are_leading_eigenvectors_with_6k_services(spark, many_services):
    rows, data_dir = many_services
    components_pdf = features.pca_components(spark, data_dir).toArrow().to_pandas()
    loadings = components_pdf.pivot(
        index="feature", columns="component", values="loading"
    )
    assert len(loadings) > 6000
    feature_index = {name: i for i, name in enumerate(loadings.index)}
    matrix = np.zeros((len(rows), len(loadings)))
    for matrix_row, row in zip(matrix, rows):
        values = brute_force.feature_values(row)
        matrix_row[[feature_index[name] for name in values]] = list(values.values())
    matrix = brute_force.standardize(matrix, matrix)
    eigenvectors = loadings.to_numpy()
    total_sum_of_squares = np.vdot(matrix, matrix)
    eigenvalues = (
        components_pdf.groupby("component").variance_ratio.first().to_numpy()
        * total_sum_of_squares
    )
    np.testing.assert_allclose(
        matrix.T @ (matrix @ eigenvectors) / eigenvalues, eigenvectors, atol=1e-9
    )
    residual = np.ones(len(eigenvectors))
    for _ in range(30):
        residual -= eigenvectors @ (residual @ eigenvectors)
        residual = matrix @ (residual / np.linalg.norm(residual)) @ matrix
    assert np.linalg.norm(residual) <= eigenvalues[1] <= eigenvalues[0]


def test_tree_trains_with_join_based_vocabulary_lookup(spark, many_services):
    train_df = Tables(spark, many_services[1]).usable_train.where("conn_id < 1500")
    train_df = train_df.withColumn("y", (F.col("service") == "http").cast("int"))
    assert (
        selection.evaluate(
            TreeSettings(max_depth=1).fit(TrainingSet.of(train_df)), train_df
        ).accuracy
        == 1
    )


def test_scale_is_finite_when_squared_values_overflow(spark, tmp_path):
    rows = [
        make_connection(0, serror_rate=1e200, label="smurf"),
        *[make_connection(i, serror_rate=0.5) for i in (1, 2, 3)],
    ]
    data_dir = write_tables(tmp_path, {"train_connections": rows})
    for query in features.scaler_stats, streams.stream_scaler_stats:
        stats = query(spark, data_dir).where("feature = 'serror_rate'").first()
        assert (stats.mean, stats.scale) == pytest.approx(
            (1e200 / 4, 1e200 * math.sqrt(3) / 4)
        )
    correlation_df = profile.feature_class_correlation(spark, data_dir)
    assert correlation_df.where(
        "feature = 'serror_rate' AND attack_class = 'DoS'"
    ).first()["corr"] == pytest.approx(1)


def test_adjacent_int64_values_are_not_reported_as_constant(spark, tmp_path):
    rows = [
        make_connection(i, src_bytes=2**63 - i, dst_bytes=2**63 - 1) for i in (1, 2)
    ]
    report_df = ingest.column_quality_report(
        spark, write_tables(tmp_path, {"train_connections": rows})
    )
    assert [row.feature for row in report_df.where("NOT is_constant").collect()] == [
        "src_bytes"
    ]
