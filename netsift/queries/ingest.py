"""Ingestion queries: CSV loading, label mapping and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.operators import captures, labelling, quality
from netsift.operators.copies import drop_copies
from netsift.operators.ordering import with_row_number
from netsift.plans.ingest import (
    load_captures,
    load_study_input,
    read_loaded,
    separate_connections,
)
from netsift.runtime import (
    run_concurrently,
    new_scratch_path,
    repartition_small_input,
    union_all,
)
from netsift.sources.csv_files import read_connections, write_connections
from netsift.sources.tables import Tables


def ingest_csv_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the capture files into a typed, class-labelled table, quarantining lines that fail validation."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "captures")
    load_captures(tables.read("capture_lines"), output_dir, tables.taxonomy)
    return read_loaded(spark, output_dir)


def tolerant_study_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usable rows from the capture files with lenient numeric parsing, quarantining the remaining lines."""
    tables = Tables(spark, data_dir)
    return load_study_input(
        tables.read("capture_lines"),
        new_scratch_path(spark, "study-input"),
        tables.taxonomy,
    )


def csv_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each capture file's lines by outcome: loaded, or the rejection reason."""
    tables = Tables(spark, data_dir)
    return captures.audit_captures(
        captures.parse_captures(tables.read("capture_lines"), tables.taxonomy)
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each capture file's column types from all its values, to detect schema drift."""
    return captures.infer_column_types(Tables(spark, data_dir).read("capture_lines"))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both splits as CSV files with headers and read them back."""
    tables = Tables(spark, data_dir)

    def write_and_read_csv(connections_df: DataFrame) -> DataFrame:
        output_dir = new_scratch_path(spark, "export")
        write_connections(repartition_small_input(connections_df), output_dir)
        return read_connections(spark, output_dir, multiline=True)

    tasks = [
        lambda: write_and_read_csv(tables.train),
        lambda: write_and_read_csv(tables.test),
    ]
    return labelling.union_splits(*run_concurrently(spark, tasks))


def quarantine_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write usable and rejected rows separately, and return the rejected rows with their validation failures."""
    tables = Tables(spark, data_dir)
    rejected_df = separate_connections(
        tables.splits, new_scratch_path(spark, "separated"), tables.taxonomy
    )
    return rejected_df.select("split", "conn_id", "label", "label_ok", "bad_columns")


def column_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, invalid and constant numeric features in training, test and live traffic."""
    tables = Tables(spark, data_dir)
    sources = {
        "train": tables.train,
        "test": tables.test,
        "live": drop_copies(tables.live),
    }
    return union_all(
        quality.column_quality(df).select(F.lit(name).alias("source"), "*")
        for name, df in sources.items()
    )


def map_attack_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row's raw label to its traffic class and class code."""
    tables = Tables(spark, data_dir)
    labelled_df = labelling.with_classes(tables.splits, tables.taxonomy)
    return labelled_df.select("split", "conn_id", "label", "attack_class", "y")


def drop_unmapped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows with unmapped labels and assign zero-based row numbers per split, in file order."""
    tables = Tables(spark, data_dir)
    train_df, test_df = (
        df.select("conn_id", "attack_class")
        for df in (tables.mapped_train, tables.mapped_test)
    )
    tasks = [
        lambda: with_row_number(train_df, ["conn_id"], "ordinal"),
        lambda: with_row_number(test_df, ["conn_id"], "ordinal"),
    ]
    return labelling.union_splits(*run_concurrently(spark, tasks))


def label_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw labels by split, identifying unmapped labels and attacks unseen in training."""
    tables = Tables(spark, data_dir)
    return labelling.label_inventory(tables.splits, tables.taxonomy)


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each split's column count and its row counts before and after label filtering and validation."""
    tables = Tables(spark, data_dir)
    shapes = [
        labelling.table_shape(df, tables.taxonomy) for df in (tables.train, tables.test)
    ]
    return labelling.union_splits(*shapes)
