"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks, without UDFs.

1. The word budget is split across sources by weight, capped at a maximum number of epochs, to give their targets.
2. A source's ``k``-th block has the quotient ``target / (2k + 1)``. Blocks fill the shards in descending quotient
   order, so every shard, and every contiguous range of shards, has integer quotas close to the weights.
3. Each source's documents are arranged in a ring in seeded random order, and consecutive blocks are read from a seeded
   start block. No word repeats until all have been used, and only the first and last documents are partially sampled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsift.llm.skew import salted_join, with_cumulative_offsets
from netsift.llm.text import split_words
from netsift.operators.ordering import with_row_number
from netsift.runtime import repartition_small_input, materialize_to_parquet

MAX_BLOCK_WORDS = 4096
_BLOCKS_PER_SOURCE = 1024


@dataclass(frozen=True)
class MixSettings:
    """``budget_share`` is the mix size as a fraction of all words; ``max_epochs`` caps how often a document is used.

    If ``block_words`` is unset, the average source gets 1,024 blocks, or more if a block would exceed 4,096 words.
    """

    budget_share: float = 1.0
    max_epochs: int = 3
    block_words: int | None = None
    blocks_per_shard: int = 4096
    seed: int = 42


@dataclass(frozen=True)
class MixResult:
    """``quotas`` has ``shard``, ``source`` and ``n_blocks``; ``documents`` has one row per input row.

    ``documents`` adds ``source_size``, ``target``, ``taken`` (words sampled, including repeats) and ``spans``, the
    sampled ranges as ``shard``, ``first_word`` and ``n_words``. For consumers that need whole documents, ``copies``
    counts the spans that contain the document's middle word.
    """

    block_words: int
    quotas: DataFrame
    documents: DataFrame


def compute_document_sizes(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Materialize ``doc_id``, the ``keep`` columns, ``source`` and ``size`` in words (0 for null text) in one scan."""
    return materialize_to_parquet(
        repartition_small_input(docs).select(
            "doc_id",
            *keep,
            "source",
            F.size(split_words("text")).cast("bigint").alias("size")
        )
    )


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, cycling through ``pattern`` over the sources in code-point order, nulls last."""
    ranked = with_row_number(
        sizes.select("source").distinct(), [F.asc_nulls_last("source")], "rank"
    )
    weights = F.array(*[F.lit(float(weight)) for weight in pattern])
    return ranked.select(
        "source",
        F.get(weights, (F.col("rank") % len(pattern)).cast("int")).alias("weight"),
    )


def mix_sources(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> MixResult:
    """Mix the documents from :func:`compute_document_sizes` according to a table of ``source`` and ``weight``.

    Every source ends up within one block of its target. Null is treated as a regular source. Sources without a
    positive weight and documents without words are never sampled. Duplicate rows and rows with a null id count as
    separate documents. The result depends on the rows and the seed, not on their partitioning or order.
    """
    sources = _compute_source_targets(sizes, weights, settings)
    mean_target = sources.select(F.avg("target")).first()[0] or 0
    block_words = settings.block_words or min(
        max(1, int(mean_target / _BLOCKS_PER_SOURCE)), MAX_BLOCK_WORDS
    )
    # Allocating every block whose quotient is at least half the block size rounds each target to whole blocks.
    n_blocks = F.least(
        F.floor(F.col("target") / block_words + 0.5),
        _int_div(F.col("source_size") * settings.max_epochs, block_words),
    )
    blocks_per_epoch = F.greatest(_int_div(F.col("source_size"), block_words), F.lit(1))
    start_offset = (
        F.pmod(F.xxhash64(F.lit(settings.seed), "source_key"), blocks_per_epoch)
        * block_words
    )
    sources = sources.withColumns({"n_blocks": n_blocks, "ring_start": start_offset})
    allocations = _allocate_blocks(sources, settings.blocks_per_shard)
    quotas = allocations.groupBy(
        "shard", F.col("source_key.source").alias("source")
    ).agg(F.count("*").alias("n_blocks"))
    return MixResult(
        block_words,
        quotas,
        _select_blocks(sizes, sources, allocations, block_words, settings),
    )


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_join_key(df: DataFrame) -> DataFrame:
    """Add a join key that is never null, even for the null source."""
    return df.withColumn("source_key", F.struct("source"))


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's size and target, redistributing the excess from capped sources until no more hit the cap."""
    totals = (
        _with_join_key(sizes)
        .groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
    )
    source_weights = (
        _with_join_key(weights)
        .where("weight > 0")
        .groupBy("source_key")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize_to_parquet(
        totals.join(source_weights, "source_key", "left").fillna(0.0, "weight")
    )
    weight = F.col("weight")
    max_words = F.col("source_size") * float(settings.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_budget = F.sum("source_size") * settings.budget_share - F.sum(
            F.when(is_capped, max_words).otherwise(0.0)
        )
        next_words_per_weight = sources.select(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(weight * words_per_weight, max_words)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _allocate_blocks(sources: DataFrame, blocks_per_shard: int) -> DataFrame:
    """Return one row per allocated ``block`` of each source, assigned to a ``shard`` by the rank of its quotient."""
    last_block = F.col("n_blocks") - 1
    # Explode in two steps so that a large source's blocks are generated across many tasks.
    range_starts = F.explode(
        F.sequence(F.lit(0), last_block, F.lit(_BLOCKS_PER_SOURCE))
    )
    block_ranges = (
        sources.where(last_block >= 0)
        .withColumn("first", range_starts)
        .repartition("source_key", "first")
    )
    block = F.explode(
        F.sequence(
            "first", F.least(F.col("first") + _BLOCKS_PER_SOURCE - 1, last_block)
        )
    )
    blocks = block_ranges.select("source_key", "target", block.alias("block"))
    quotients = blocks.withColumn(
        "quotient", F.col("target") / (2 * F.col("block") + 1)
    ).drop("target")
    ranked = with_row_number(
        quotients, [F.desc("quotient"), "source_key", "block"], "rank"
    )
    return ranked.select(
        "source_key", "block", _int_div(F.col("rank"), blocks_per_shard).alias("shard")
    )


def _select_blocks(
    sizes: DataFrame,
    sources: DataFrame,
    allocations: DataFrame,
    block_words: int,
    settings: MixSettings,
) -> DataFrame:
    size = F.col("size")
    doc_offsets = with_cumulative_offsets(
        _with_join_key(sizes),
        "offset",
        size,
        "source_key",
        sizes.columns,
        settings.seed,
    )
    doc_offsets = materialize_to_parquet(
        doc_offsets.withColumn("row_no", F.monotonically_increasing_id())
    )
    docs_with_targets = salted_join(doc_offsets, sources, "source_key", "row_no")

    def get_block_overlaps(epoch: Column) -> Column:
        """Return the document's overlap with each allocated block in the given pass over its source."""
        doc_start = F.col("offset") - F.col("ring_start") + epoch * F.col("source_size")
        low = F.greatest(doc_start, F.lit(0))
        high = F.least(doc_start + size, F.col("n_blocks") * block_words)

        def clip_to_block(block: Column) -> Column:
            start = F.greatest(low, block * block_words)
            end = F.least(high, (block + 1) * block_words)
            return F.struct(
                block.alias("block"),
                (start - doc_start).alias("first_word"),
                (end - start).alias("n_words"),
            )

        return F.when(
            low < high,
            F.transform(
                F.sequence(_int_div(low, block_words), _int_div(high - 1, block_words)),
                clip_to_block,
            ),
        )

    overlaps_by_epoch = F.transform(
        F.sequence(F.lit(0), F.lit(settings.max_epochs)), get_block_overlaps
    )
    doc_columns = [*sizes.columns, "source_size", "target"]
    overlaps = docs_with_targets.select(
        "row_no",
        "source_key",
        *doc_columns,
        F.inline_outer(F.flatten(F.array_compact(overlaps_by_epoch)))
    )
    # Give each unsampled document a unique negative block, which never matches, to avoid skew on a null join key.
    overlaps = overlaps.withColumn("block", F.coalesce("block", -1 - F.col("row_no")))
    span = F.when(F.isnotnull("shard"), F.struct("shard", "first_word", "n_words"))
    contains_midpoint = (_int_div(size, 2) - span.first_word).between(
        0, span.n_words - 1
    )
    per_document = overlaps.join(allocations, ["source_key", "block"], "left").groupBy(
        "row_no", *doc_columns
    )
    return per_document.agg(
        F.coalesce(F.sum(span.n_words), F.lit(0)).alias("taken"),
        F.count_if(contains_midpoint).alias("copies"),
        F.sort_array(F.collect_list(span)).alias("spans"),
    ).drop("row_no")
