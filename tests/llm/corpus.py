"""Small synthetic corpora and helpers for testing the corpus operators."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.runtime import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "bucket bytes chunk content copies digest fingerprint hashes ids keep_id kept key length match no offset "
    "probability row size spans start target value weight _salt _slice"
).split()


def random_text(seed: int, n_words: int, alphabet: str = "aeinorst") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !?",
    "a\x00b\x0b\x0cc\xa0d e",
    "ÉCOLE École 😀 東京",
    random_text(0, 60_000),
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding conflicting columns."""
    return add_conflicting_columns(
        create_local_df(
            spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
        )
    ).repartition(3)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def smallest_reachable(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
