"""Column names, traffic classes and schemas for connection data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Traffic classes. Each class is encoded as its index here, regardless of which classes occur in the data.
CLASSES = ("DoS", "Normal", "Probe", "R2L", "U2R")
NORMAL = "Normal"
NORMAL_CODE = CLASSES.index(NORMAL)
UNMAPPED = "Other"

SPLITS = ("train", "test")

# The 41 features of a connection record, in file order.
FEATURES = (
    "duration",
    "protocol_type",
    "service",
    "flag",
    "src_bytes",
    "dst_bytes",
    "land",
    "wrong_fragment",
    "urgent",
    "hot",
    "num_failed_logins",
    "logged_in",
    "num_compromised",
    "root_shell",
    "su_attempted",
    "num_root",
    "num_file_creations",
    "num_shells",
    "num_access_files",
    "num_outbound_cmds",
    "is_host_login",
    "is_guest_login",
    "count",
    "srv_count",
    "serror_rate",
    "srv_serror_rate",
    "rerror_rate",
    "srv_rerror_rate",
    "same_srv_rate",
    "diff_srv_rate",
    "srv_diff_host_rate",
    "dst_host_count",
    "dst_host_srv_count",
    "dst_host_same_srv_rate",
    "dst_host_diff_srv_rate",
    "dst_host_same_src_port_rate",
    "dst_host_srv_diff_host_rate",
    "dst_host_serror_rate",
    "dst_host_srv_serror_rate",
    "dst_host_rerror_rate",
    "dst_host_srv_rerror_rate",
)
CATEGORICAL_FEATURES = ("protocol_type", "service", "flag")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)
LABELLED_COLUMNS = (*FEATURES, "label", "difficulty")


def get_column_type(name: str) -> DataType:
    """Return the data type of a labelled or live connection column, defaulting to string."""
    if name in (*NUMERIC_FEATURES, "difficulty", "conn_id", "record_id"):
        return DoubleType() if name.endswith("_rate") else LongType()
    return TimestampType() if name in ("seen_at", "received_at") else StringType()


def build_schema(columns: Iterable[str]) -> StructType:
    """Build the schema for the given connection columns."""
    return StructType([StructField(name, get_column_type(name)) for name in columns])


LABELLED_SCHEMA = build_schema(("conn_id", *LABELLED_COLUMNS))
LIVE_SCHEMA = build_schema(
    ("record_id", "conn_id", "sensor", "seen_at", "received_at", *FEATURES)
)
SCORE_SCHEMA = StructType(
    [
        StructField("conn_id", LongType()),
        StructField("model", StringType()),
        StructField("probability", ArrayType(DoubleType())),
    ]
)


def class_columns(prefix: str) -> list[str]:
    """Return one column name per class, in class order, e.g. ``n_dos`` to ``n_u2r`` for the prefix ``n``."""
    return [f"{prefix}_{name.lower()}" for name in CLASSES]


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` listing every required column missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"the input lacks the columns {', '.join(missing)}")
