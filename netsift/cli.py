"""Command-line entry points for the main jobs."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.functions.classes import DEFAULT_TAXONOMY, Taxonomy
from netsift.operators.captures import loaded_summary
from netsift.plans.ingest import load_captures, read_loaded
from netsift.plans.scoring import score_records
from netsift.plans.study import StudySettings, run_study
from netsift.runtime import tune_session
from netsift.schema import FEATURES
from netsift.sources.csv_files import capture_blocks, number_lines, read_connections
from netsift.sources.tables import read_taxonomy


def _load_taxonomy(spark: SparkSession, options: argparse.Namespace) -> Taxonomy:
    return (
        read_taxonomy(spark.read.parquet(options.taxonomy))
        if options.taxonomy
        else DEFAULT_TAXONOMY
    )


def _run_study_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = StudySettings().with_forests(
        min_leaf_share=options.min_leaf_share,
        max_rows_per_tree=options.max_rows_per_tree,
    )
    paths = options.train_csv, options.test_csv, options.output_dir
    return run_study(
        spark,
        *paths,
        _load_taxonomy(spark, options),
        settings,
        options.multiline,
        options.tolerant
    )


def _run_score_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.csv:
        records = read_connections(spark, options.records, FEATURES, options.multiline)
    else:
        records = spark.read.parquet(options.records)
    if "record_id" not in records.columns:
        records = records.withColumn("record_id", F.col("conn_id"))
    return (
        score_records(options.detector_dir, records, options.output_dir)
        .groupBy("predicted_class")
        .count()
    )


def _run_ingest_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    lines = number_lines(capture_blocks(spark, options.landing_dir))
    load_captures(lines, options.output_dir, _load_taxonomy(spark, options))
    return loaded_summary(read_loaded(spark, options.output_dir))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="netsift", description="Network intrusion detection analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, job, summary: str, *path_args: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(job=job)
        for path_arg in (*path_args, "output_dir"):
            command.add_argument(path_arg)
        return command

    study = add_command(
        "study",
        _run_study_command,
        "profile, train, tune, evaluate and save a detector",
        "train_csv",
        "test_csv",
    )
    study.add_argument(
        "--min-leaf-share",
        type=float,
        default=0.0,
        help="least share of the rows in a forest's leaf",
    )
    study.add_argument(
        "--max-rows-per-tree",
        type=int,
        help="size of each tree's bootstrap sample; default: all rows",
    )
    study.add_argument(
        "--tolerant",
        action="store_true",
        help="read numbers however they are written, such as 0.0",
    )
    score = add_command(
        "score",
        _run_score_command,
        "classify raw records with a saved detector",
        "detector_dir",
        "records",
    )
    score.add_argument(
        "--csv",
        action="store_true",
        help="the records are headed CSV rather than Parquet",
    )
    ingest = add_command(
        "ingest",
        _run_ingest_command,
        "load the CSV capture files under landing_dir/split=NAME/",
        "landing_dir",
    )
    for command in (study, score):
        command.add_argument(
            "--multiline", action="store_true", help="CSV fields may hold line breaks"
        )
    for command in (study, ingest):
        command.add_argument(
            "--taxonomy",
            help="Parquet table of label and attack_class; default: the built-in one",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its summary. Spark configuration comes from ``spark-submit`` or Spark's defaults."""
    options = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName("netsift").config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    )
    spark = tune_session(builder.getOrCreate())
    options.job(spark, options).show(truncate=False)
