"""Tests for the physical plan properties that keep jobs efficient on large inputs."""

import re

import pytest

from netsift.models.detector import Detector
from netsift.operators.moments import slot_moments
from netsift.queries import evaluation, features, ingest, profile
from netsift.runtime import MAX_CODEGEN_METHOD_BYTES
from netsift.sources.tables import Tables


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_labelling_uses_predicate_pushdown_and_column_pruning(
    spark, small_dir, plan_of
):
    plan = plan_of(profile.top_flags(spark, small_dir))
    assert "In(label" in plan and "ReadSchema: struct<flag:string,label:string>" in plan
    assert "TakeOrderedAndProject" in plan and "Join" not in plan


def test_scoring_does_not_shuffle(spark, small_dir, plan_of):
    assert "Exchange" not in plan_of(
        Detector.load(spark, small_dir).classify(
            Tables(spark, small_dir).usable_test, []
        )
    )


def test_moments_aggregation_fits_whole_stage_codegen_limit(spark, small_dir, plan_of):
    moments_df = slot_moments(Tables(spark, small_dir).usable_train, ["y"])
    moments_df.collect()
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+).*\n.*HashAggregate", plan_of(moments_df, "codegen")
    )
    assert method_sizes and max(map(int, method_sizes)) <= MAX_CODEGEN_METHOD_BYTES


@pytest.mark.parametrize(
    "query",
    [
        evaluation.roc_curve,
        evaluation.confusion_matrix,
        profile.service_profile,
        features.stratified_folds,
        features.learning_curve_subsets,
        ingest.drop_unmapped_rows,
        ingest.csv_ingest_audit,
    ],
)
def test_no_cross_joins_and_only_slice_totals_shuffle_to_single_partition(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir), "simple")
    assert not re.search("Cartesian|NestedLoop", plan)
    for exchange_child in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "HashAggregate(keys=[_slice" in exchange_child


@pytest.mark.parametrize(
    "query",
    [
        profile.class_quantiles_approx,
        evaluation.roc_auc_approx,
        evaluation.roc_curve_approx,
    ],
)
def test_sketches_are_pre_aggregated_by_salted_key(spark, small_dir, plan_of, query):
    plan = plan_of(query(spark, small_dir), "simple")
    [partition_keys] = re.findall(
        r"Exchange hashpartitioning\((.*)\n.*partial_(?:count\(duration|count\(1\), partial_perc)",
        plan,
    )
    assert "salt" in partition_keys


def test_reading_tables_does_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    profile.top_flags(session, small_dir).collect()
    assert session.conf.getAll == conf_before


def test_feature_vector_codegen_stays_below_jit_method_size_limit(
    spark, small_dir, plan_of
):
    vectors_df = Tables(spark, small_dir).usable_train.select(
        Detector.load(spark, small_dir).preprocessor.vector()
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(vectors_df, "codegen")
    )
    assert method_sizes and max(map(int, method_sizes)) < 8000
    assert not re.search(r"\*\(\d+\) Project", plan_of(vectors_df, "simple"))
