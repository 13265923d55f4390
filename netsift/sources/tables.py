"""The standard input tables: labelled, live and scored connections, and the attack taxonomy."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from netsift.functions.classes import Taxonomy
from netsift.functions.numbers import is_finite_vector
from netsift.operators.labelling import (
    filter_mapped_rows,
    union_splits,
    filter_usable_rows,
)
from netsift.runtime import collect_bounded
from netsift.sources.outputs import TableFolder

MAX_TAXONOMY_LABELS = 10_000
EMBEDDING_DIM = 64


def read_taxonomy(df: DataFrame) -> Taxonomy:
    """Collect the ``label`` to ``attack_class`` mapping into a dict, so that labelling needs no join."""
    return dict(
        collect_bounded(
            df.select("label", "attack_class"), MAX_TAXONOMY_LABELS, "taxonomy labels"
        )
    )


class Tables(TableFolder):
    """A directory of the standard input tables, with the derived views that most jobs use."""

    @cached_property
    def taxonomy(self) -> Taxonomy:
        return read_taxonomy(self.read("attack_taxonomy"))

    @cached_property
    def train(self) -> DataFrame:
        return self.read("train_connections")

    @cached_property
    def test(self) -> DataFrame:
        return self.read("test_connections")

    @cached_property
    def live(self) -> DataFrame:
        return self.read("live_connections")

    @cached_property
    def splits(self) -> DataFrame:
        return union_splits(self.train, self.test)

    @cached_property
    def mapped_train(self) -> DataFrame:
        return filter_mapped_rows(self.train, self.taxonomy)

    @cached_property
    def mapped_test(self) -> DataFrame:
        return filter_mapped_rows(self.test, self.taxonomy)

    @cached_property
    def usable_train(self) -> DataFrame:
        return filter_usable_rows(self.train, self.taxonomy)

    @cached_property
    def usable_test(self) -> DataFrame:
        return filter_usable_rows(self.test, self.taxonomy)

    @cached_property
    def finite_embeddings(self) -> DataFrame:
        return self.read("embeddings").where(
            is_finite_vector("embedding", EMBEDDING_DIM)
        )

    def stream(
        self, name: str, schema: StructType, max_batch_bytes: int = 64 * 2**30
    ) -> DataFrame:
        """Stream a table's existing and new files in micro-batches of up to roughly ``max_batch_bytes``."""
        # The file source accepts a plain path only for directories; a glob also matches a single-file table.
        pattern = self.table_path("{" + name + "}")
        return (
            self.spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", max_batch_bytes)
            .parquet(pattern)
        )
