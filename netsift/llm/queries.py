"""One ``(spark, data_dir)`` report per corpus operator, over the tables ``documents``, ``pages`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsift.llm import mixing, packing, simhash, transactions, warc
from netsift.llm.digest_index import DigestIndex
from netsift.llm.embeddings import find_near_duplicate_vectors
from netsift.llm.language import LanguageModel
from netsift.llm.repeats import remove_repeated_substrings
from netsift.runtime import new_scratch_path, repartition_small_input
from netsift.sources.outputs import TableFolder


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableFolder(spark, data_dir).read("documents")


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained on 75% of the documents; the rest are ``held_out``."""
    docs = _read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = LanguageModel.fit(docs.where(~held_out))
    predictions = repartition_small_input(docs).select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.mixture",
    )


def power_of_two_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's placement in sequences of up to 1,024 tokens, with a checksum of its token ids."""
    chunks = packing.decompose_documents(_read_documents(spark, data_dir))
    checksummed = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    offset = F.lit(0).cast("bigint").alias("offset")
    return packing.bucket_by_length(checksummed).select(
        *checksummed.columns, "sequence_id", offset, "bucket", "batch"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats 50-byte substrings of earlier ones, with a digest of the remainder."""
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files and report each page's payload size, digest and revisit target."""
    records = transactions.build_page_records(
        TableFolder(spark, data_dir).read("pages")
    )
    archives = warc.write_archives(records, new_scratch_path(spark, "archives"))
    captures = transactions.assemble_captures(
        warc.read_records(archives, http_payloads=False)
    ).select(
        "capture_id",
        transactions.metadata_field("page-id").cast("bigint").alias("page_id"),
        *[
            f"response.{name}"
            for name in ("record_type", "refers_to", "payload_bytes", "payload_digest")
        ],
        F.size("requests").alias("n_requests"),
    )
    original_page_id = F.when(
        F.isnotnull("refers_to"), F.col("original.page_id")
    ).alias("refers_to")
    return transactions.resolve_revisits(captures).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        original_page_id,
        "n_requests",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's same-label matches at cosine similarity >= 0.98, and its duplicate group."""
    return find_near_duplicate_vectors(TableFolder(spark, data_dir).read("embeddings"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, found by loading a new digest index in two increments."""
    index = DigestIndex(spark, new_scratch_path(spark, "digests"))
    results = index.deduplicate(_read_documents(spark, data_dir), increments=2)
    return results.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 3."""
    groups = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document when the source weights cycle through 5, 2 and 1."""
    sizes = mixing.compute_document_sizes(_read_documents(spark, data_dir))
    mix = mixing.mix_sources(sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1)))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
