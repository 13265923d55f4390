"""Tests that streaming results match batch results despite out-of-order input and crashes between micro-batches."""

import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from netsift.models.detector import Detector
from netsift.operators.labelling import filter_usable_rows
from netsift.queries import streams_sql
from netsift.schema import LABELLED_SCHEMA, LIVE_SCHEMA, SCORE_SCHEMA
from netsift.sources import files
from netsift.sources.outputs import OutputFolder
from netsift.sources.tables import Tables
from netsift.streaming import detection, monitoring
from tests import made_up
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Run three micro-batches, crashing just before the second is published and just after the third is."""
    create_text = files.create_text

    def crash_before_publish(*_):
        raise InterruptedError

    def crash_after_publish(*args):
        create_text(*args)
        raise InterruptedError

    def run(write_batch, start_query):
        for batch_id, crash in enumerate(
            [None, crash_before_publish, crash_after_publish]
        ):
            write_batch(batch_id)
            if crash:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(files, "create_text", crash)
                    start_query().awaitTermination()
            start_query().awaitTermination()

    return run


@pytest.fixture
def run_over_table(spark, tmp_path, run_with_crashes):
    """Stream an edge-case table through ``start_query(stream_df, output_dir)`` and return the output directory."""

    def run(table_name, schema, start_query):
        rows = made_up.make_edge_case_tables()[table_name]
        output_dir = str(tmp_path / "output")
        random.Random(6).shuffle(rows)
        run_with_crashes(
            lambda batch_id: made_up.append_parquet_file(
                tmp_path, table_name, rows[batch_id::3]
            ),
            lambda: start_query(
                Tables(spark, str(tmp_path)).stream(table_name, schema), output_dir
            ),
        )
        assert len(list(OutputFolder(spark, output_dir).versions())) == 3
        return output_dir

    return run


@pytest.fixture(scope="module")
def detector(spark, odd_dir):
    return Detector.load(spark, odd_dir)


def test_scoring(spark, odd_dir, detector, run_over_table):
    output_dir = run_over_table(
        "live_connections", LIVE_SCHEMA, partial(detection.start_scoring, detector)
    )
    predictions_df = detection.read_predictions(spark, output_dir)
    assert_same_rows(
        predictions_df, run_sql(streams_sql.STREAM_SCORE_CONNECTIONS, odd_dir)
    )
    quarantine_df = OutputFolder(spark, output_dir).read_appended("quarantine")
    input_ids_df = Tables(spark, odd_dir).live.select("record_id").distinct()
    assert_same_rows(
        predictions_df.select("record_id").union(quarantine_df.select("record_id")),
        input_ids_df,
    )


def test_alert_counts(spark, odd_dir, detector, run_over_table):
    output_dir = run_over_table(
        "live_connections", LIVE_SCHEMA, partial(detection.start_alert_counts, detector)
    )
    assert_same_rows(
        detection.read_alert_counts(spark, output_dir),
        run_sql(streams_sql.STREAM_ALERT_COUNTS, odd_dir),
    )


def test_model_metrics(spark, odd_dir, run_over_table):
    def start_query(stream_df, output_dir):
        return monitoring.start_model_metrics(
            stream_df, Tables(spark, odd_dir).mapped_test, output_dir
        )

    actual_df = monitoring.read_model_metrics(
        spark, run_over_table("model_scores", SCORE_SCHEMA, start_query)
    )
    assert_same_rows(actual_df, run_sql(streams_sql.STREAM_MODEL_METRICS, odd_dir))


def test_scaler_statistics(spark, odd_dir, run_over_table):
    def start_query(stream_df, output_dir):
        return monitoring.start_scaler_statistics(
            filter_usable_rows(stream_df), output_dir
        )

    actual_df = monitoring.read_scaler_statistics(
        spark, run_over_table("train_connections", LABELLED_SCHEMA, start_query)
    )
    assert_same_rows(actual_df, run_sql(streams_sql.STREAM_SCALER_STATS, odd_dir))


def test_feature_drift(spark, odd_dir, detector, run_over_table):
    def start_query(stream_df, output_dir):
        return monitoring.start_feature_drift(
            detector.preprocessor, stream_df, output_dir
        )

    actual_df = monitoring.read_feature_drift(
        spark, run_over_table("live_connections", LIVE_SCHEMA, start_query)
    )
    assert_same_rows(actual_df, run_sql(streams_sql.STREAM_FEATURE_DRIFT, odd_dir))


def test_unseen_categories(spark, odd_dir, detector, run_over_table):
    def start_query(stream_df, output_dir):
        return monitoring.start_unseen_categories(
            detector.preprocessor, stream_df, output_dir
        )

    actual_df = monitoring.read_unseen_categories(
        spark, run_over_table("live_connections", LIVE_SCHEMA, start_query)
    )
    assert_same_rows(actual_df, run_sql(streams_sql.STREAM_UNSEEN_CATEGORIES, odd_dir))
