"""Tests for atomic publishing, upserts, compaction and cluster safeguards."""

from collections import Counter
from datetime import timedelta
from unittest.mock import Mock

import pytest

from netsift.models.detector import Detector
from netsift.plans.latest_predictions import (
    upsert_deliveries,
    split_into_daily_deliveries,
    prediction_table,
    read_quarantine,
)
from netsift.runtime import (
    collect_bounded,
    create_local_df,
    materialize,
    delete_materialized,
    get_checkpoint_dir,
)
from netsift.schema import LIVE_SCHEMA
from netsift.sources import files
from netsift.sources.outputs import OutputFolder
from netsift.sources.upserts import UpsertTable
from tests.made_up import START_TIME, make_df, make_live_record


def _mock_cluster_session(conf):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(_mock_cluster_session({}))
    session = _mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "things")) == 5
    with pytest.raises(ValueError, match="at most 4 things"):
        collect_bounded(spark.range(5), 4, "things")


def test_interrupted_publish_keeps_previous_version_current(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.current()
    with output.publish() as version:
        version.write("numbers", spark.range(1))
    with pytest.raises(InterruptedError), output.publish() as version:
        version.write("numbers", spark.range(2))
        raise InterruptedError
    assert output.current().read("numbers").count() == 1
    with output.publish() as version:
        version.write("numbers", spark.range(3))
    assert output.current().read("numbers").count() == 3


def test_upserts_keep_latest_row_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        OutputFolder(spark, str(tmp_path)), ["name"], ["time"], max_open_tables=2
    )
    merges = [
        (
            [("a", 5, "kept"), ("a", 4, "older"), (None, None, "no time")],
            {"a": "kept", None: "no time"},
        ),
        ([("a", 3, "late"), (None, 0, "timed")], {"a": "kept", None: "timed"}),
        (
            [("b", 1, "new"), ("a", None, "no time")],
            {"a": "kept", None: "timed", "b": "new"},
        ),
        ([], {"a": "kept", None: "timed", "b": "new"}),
        ([("a", 6, "newer")], {"a": "newer", None: "timed", "b": "new"}),
    ]
    for i, (changes, expected) in enumerate(merges):
        table.merge(
            f"merge-{i}",
            create_local_df(spark, changes, "name string, time int, note string"),
        )
        table.compact()
        assert Counter(
            map(tuple, table.read().select("name", "note").collect())
        ) == Counter(expected.items())
    assert len(list(tmp_path.glob("versions/*.compacted-*"))) == 2


def test_upsert_handles_interrupted_replayed_and_out_of_order_deliveries(
    spark, odd_dir, tmp_path, monkeypatch
):
    detector = Detector.load(spark, odd_dir)
    table = prediction_table(spark, str(tmp_path))
    later_time = START_TIME + timedelta(hours=1)
    monday_df = make_df(
        spark,
        [
            make_live_record(1, conn_id=7),
            make_live_record(2, conn_id=8),
            make_live_record(3, conn_id=9),
        ],
        LIVE_SCHEMA,
    )
    tuesday_df = make_df(
        spark,
        [
            make_live_record(0, conn_id=7, seen_at=later_time),
            make_live_record(5, conn_id=8, hot=None),
        ],
        LIVE_SCHEMA,
    )

    def read_latest_records():
        return sorted(map(tuple, table.read().select("conn_id", "record_id").collect()))

    upsert_deliveries(detector, {"tuesday": tuesday_df}, table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", Mock(side_effect=InterruptedError))
        upsert_deliveries(detector, {"monday": monday_df}, table)
    assert read_latest_records() == [(7, 0)]
    upsert_deliveries(detector, {"monday": monday_df, "tuesday": tuesday_df}, table)
    assert read_latest_records() == [(7, 0), (8, 2), (9, 3)]
    assert [
        row.record_id for row in table.output.read_appended("quarantine").collect()
    ] == [5]


def test_redelivering_a_day_with_additional_records_loses_no_data(
    spark, odd_dir, tmp_path
):
    detector = Detector.load(spark, odd_dir)
    table = prediction_table(spark, str(tmp_path))
    initial_records = [make_live_record(1), make_live_record(2, hot=None)]
    for records in (
        initial_records,
        [*initial_records, make_live_record(3)],
        [make_live_record(3), *initial_records],
    ):
        upsert_deliveries(
            detector,
            split_into_daily_deliveries(make_df(spark, records, LIVE_SCHEMA)),
            table,
        )
    assert sorted(row.record_id for row in table.read().collect()) == [1, 3]
    assert (
        len(list(table.output.versions())) == 2 and read_quarantine(table).count() == 1
    )


def test_write_amplification_and_listing_cost_stay_bounded_with_many_versions(
    spark, tmp_path, monkeypatch
):
    output = OutputFolder(spark, str(tmp_path))
    batch_ids_by_path = {}
    listed_names = []

    def merge_versions(sources, target):
        batch_ids_by_path[target.path] = [
            batch_id
            for source in sources
            for batch_id in batch_ids_by_path[source.path]
        ]

    for batch_id in range(230):
        with output.publish(f"batch-{batch_id}") as version:
            batch_ids_by_path[version.path] = [batch_id]
        output.compact(merge_versions, max_open=4)
    assert sum(map(len, batch_ids_by_path.values())) < 10 * 230

    def track_listing(session, pattern, list_names=files.names_descending):
        names = list(list_names(session, pattern))
        listed_names.extend(names)
        return iter(names)

    monkeypatch.setattr(files, "names_descending", track_listing)
    assert (
        output.has_tag("batch-0")
        and not output.has_tag("batch-230")
        and output.current()
    )
    assert len(listed_names) <= 110
    active_versions = list(output.versions())
    assert len(active_versions) <= 6 and sorted(
        batch_id
        for active in active_versions
        for batch_id in batch_ids_by_path[active.path]
    ) == list(range(230))


def test_compaction_preserves_all_rows_of_all_tables(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    for i in range(4):
        with output.publish() as version:
            version.write_all(
                {"all": spark.range(i, i + 1), f"only_{i % 2}": spark.range(1)}
            )
        output.compact(max_open=2)
    assert len(list(output.versions())) == 2
    assert sorted(row.id for row in output.read_appended("all").collect()) == [
        0,
        1,
        2,
        3,
    ]
    assert output.read_appended("only_0").count() == 2


def test_delete_materialized_deletes_checkpoint_and_rejects_derived_dataframes(spark):
    df = materialize(spark.range(3))
    with pytest.raises(KeyError):
        delete_materialized(df.select("id"))
    pattern = f"{get_checkpoint_dir(spark)}/rdd-*"
    n_before = len(list(files.names_descending(spark, pattern)))
    delete_materialized(df)
    assert len(list(files.names_descending(spark, pattern))) == n_before - 1
