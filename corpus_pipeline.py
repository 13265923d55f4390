"""Build training sequences from raw documents: language ID, exact and near deduplication, source mixing, packing.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return rows of ``docs`` unchanged, including any extra
columns. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netsift.llm import mixing, packing, simhash
from netsift.llm.digest_index import DigestIndex
from netsift.llm.language import LanguageModel
from netsift.runtime import new_scratch_path
from netsift.sources.outputs import TableFolder

MIN_LANGUAGE_SCORE = 0.5
SOURCE_WEIGHTS = (5, 2, 1)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the document labels and keep documents whose top language scores at least 0.5.

    Null texts and texts with no letters are dropped. If no row has a label, all remaining documents are kept.
    """
    model = LanguageModel.fit(docs)
    prediction = model.identify("text")
    return docs.where(
        prediction.score >= MIN_LANGUAGE_SCORE
        if model.languages
        else prediction.n_words > 0
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id. Null ids are dropped."""
    index = DigestIndex(spark, new_scratch_path(spark, "digests"))
    dedup_results = index.deduplicate(_with_content_hash(docs), keep=["content"])
    return _deduplicate_by_group(docs, dedup_results.where("kept"), "digest")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest id per cluster of SimHash near-duplicates. Null ids are dropped."""
    clusters = simhash.find_near_duplicates(
        _with_content_hash(docs), shingle_words=3, max_distance=3, keep=["content"]
    )
    return _deduplicate_by_group(
        docs, clusters.where("doc_id = component_id"), "component_id"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each document 0 to 3 times, in full and with its original id."""
    sizes = mixing.compute_document_sizes(_with_content_hash(docs), keep=["content"])
    mix = mixing.mix_sources(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS))
    copy_counts = (
        mix.documents.where("copies > 0")
        .groupBy("doc_id", "content")
        .agg(F.sum("copies").alias("copies"))
    )
    return _replicate_selected_rows(docs, copy_counts)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token ``ids``. Every copy of a repeated document is packed."""
    return packing.bucket_by_length(packing.decompose_documents(docs))


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage.

    Tables are written to ``output_dir``, which must be new, or by default to the shared checkpoint directory.
    """
    output = TableFolder(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = TableFolder(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        docs = output.write(name, stage(spark, docs, sf_dir))
    return docs


def _content_hash() -> Column:
    """Hash the text and source to distinguish rows that share an id."""
    return F.xxhash64(F.isnull("text"), "text", F.isnull("source"), "source").alias(
        "content"
    )


def _with_content_hash(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", "source", _content_hash())


def _deduplicate_by_group(
    docs: DataFrame, candidates: DataFrame, group_col: str
) -> DataFrame:
    selected = candidates.groupBy(group_col, "doc_id").agg(
        F.min("content").alias("content"), F.lit(1).alias("copies")
    )
    return _replicate_selected_rows(docs, selected)


def _replicate_selected_rows(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Emit the row for each selected ``doc_id`` and ``content`` ``copies`` times, shuffling the texts only once."""
    keyed = docs.select(
        F.struct("doc_id", _content_hash()).alias("key"), F.struct("*").alias("row")
    )
    # Spark also applies this window limit before the shuffle, so a heavily duplicated row does not cause skew.
    deduped = keyed.withColumn(
        "no", F.row_number().over(Window.partitionBy("key").orderBy("row.lang"))
    ).where("no = 1")
    joined = deduped.join(
        copy_counts.select(F.struct("doc_id", "content").alias("key"), "copies").hint(
            "merge"
        ),
        "key",
    )
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
