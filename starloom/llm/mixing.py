"""Mix sources to target weights, in blocks of a fixed number of words. Built-in Spark functions only.

Each source's documents are concatenated and split into numbered blocks. The number of slots per source
is sampled for each output shard. A source's slots are then mapped to a pseudorandom permutation of its
block numbers, reshuffled every epoch, and joined to their blocks on that number.

Planning uses only word counts; text is shuffled only in ``build_block_texts`` and ``build_mixed_documents``.
No single task has to hold a whole source, and the number of sources is unlimited.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.llm.corpus import extract_words
from starloom.operators.joins import lookup, skew_join
from starloom.operators.ordered import group_sum, sliced_window, sum_before
from starloom.storage.workspace import materialize

_SHUFFLE_ROUNDS = 40
_ROW_KEY = ["doc_id", "source", "content"]


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights, limits and output sizes for a mix.

    ``weights`` is either a mapping by source, where missing sources have weight 0, or a sequence that is
    cycled over the sources in code point order, nulls last. The word budget, ``total_share`` times the
    corpus word count, is divided by weight. Each source is capped at ``max_epochs`` times its own word
    count, and any excess is redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    total_share: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    ``sources`` has each source's ``source_size``, ``weight`` and ``target``. ``layout`` has each
    document's ``size`` and the position (``place``) of its first word in its source. Each row of ``spans``
    maps ``length`` words of a document, from word ``start``, to an ``offset`` in a ``slot`` of a ``shard``.
    """

    sources: DataFrame
    layout: DataFrame
    spans: DataFrame


def plan_mix(documents: DataFrame, config: MixConfig) -> MixPlan:
    """Build a deterministic mix plan for ``documents`` (``doc_id``, ``text``, ``source``).

    Each source contributes exactly its target, rounded to a whole word, so its last block and its last
    sampled block may be partial. No word is resampled until its entire source has been sampled.

    Null or empty texts have size 0 and are never sampled; long texts span several blocks. Null is treated
    as a separate source. Every row counts as a document, including duplicates and rows with a null id; tied
    rows are placed consecutively. Extra columns are ignored, and empty input produces an empty plan.
    """
    size = F.size(extract_words("text")).cast("long").alias("size")
    doc_sizes = materialize(documents.select(*_row_key(), size), "document-sizes")
    shuffled = doc_sizes.withColumn(
        "order", xxhash64("doc_id", "content", lit(config.seed))
    )
    with_offsets = sliced_window(
        shuffled, ["source"], ["order", "doc_id", "content"], place=sum_before("size")
    )
    layout = materialize(with_offsets.drop("order"), "source-layout")
    sources = _with_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")), config
    )

    slots = _assign_slots(_counts_per_shard(sources, config), config)
    spans = (
        skew_join(
            _split_into_blocks(layout, config.block_words),
            slots,
            ["source", "block"],
            nulls_match=True,
        )
        .withColumn("length", least("length", col("wanted") - col("offset")))
        .where("length > 0")
        .select(
            "shard",
            "slot",
            "offset",
            *_ROW_KEY,
            "place",
            "size",
            "epoch",
            "start",
            "length",
        )
    )
    return MixPlan(sources, layout, spans)


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return each document's ``size``, source size and ``target``, and words sampled (``taken``), including repeats."""
    sampled_counts = plan.spans.groupBy(*_ROW_KEY, "place").agg(
        F.sum("length").alias("taken")
    )
    with_counts = lookup(
        plan.layout, sampled_counts, [*_ROW_KEY, "place"], ["taken"], nulls_match=True
    )
    return lookup(
        with_counts, plan.sources, "source", ["source_size", "target"], nulls_match=True
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        "source",
    )


def build_block_texts(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per sampled block: ``shard``, ``slot``, ``source`` and its space-joined words as ``text``."""
    doc_spans = plan.spans.groupBy(*_ROW_KEY).agg(
        collect_list(struct("shard", "slot", "offset", "start", "length")).alias(
            "spans"
        )
    )
    texts = skew_join(
        documents.select(*_row_key(), "text").distinct(),
        doc_spans,
        _ROW_KEY,
        nulls_match=True,
    )
    parts = transform("spans", lambda span: span.withField("part", _span_text(span)))
    sorted_parts = sort_array(collect_list(struct("offset", "part")))
    return (
        _with_words(texts, col("text"))
        .select("source", inline(parts))
        .groupBy("shard", "slot", "source")
        .agg(array_join(sorted_parts["part"], " ").alias("text"))
    )


def build_mixed_documents(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as rows of ``documents``, one for each epoch in which a document is sampled.

    Fully sampled documents keep their original text. Otherwise, the sampled words are joined by spaces.
    """
    spans = sort_array(collect_list(struct("start", "length")))
    samples = plan.spans.groupBy(
        struct(*_ROW_KEY).alias("key"), "place", "size", "epoch"
    ).agg(when(F.sum("length") < col("size"), spans).alias("spans"))
    # A struct join key is null-safe. With identical types on both sides, the join reuses the texts' shuffle.
    join_key = struct(*_row_key()).cast(samples.schema["key"].dataType)
    deduplicated = documents.select(
        join_key.alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    joined = _with_words(
        deduplicated.join(samples, "key"), when(isnotnull("spans"), col("row.text"))
    )
    text = coalesce(array_join(transform("spans", _span_text), " "), "row.text")
    return joined.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1``, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no sort or lookup table.
    """

    def swap_or_not(value: Column, round_index: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_index), size) - value, size)
        return when(
            xxhash64(key, round_index, greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return aggregate(
        sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _row_key() -> list[Column]:
    return [col("doc_id"), col("source"), xxhash64("text").alias("content")]


def _with_words(df: DataFrame, text: Column) -> DataFrame:
    """Add ``words`` via a generator, because Catalyst would inline a projection and split the text once per span."""
    return df.withColumn("words", explode(array(extract_words(text))))


def _span_text(span: Column) -> Column:
    return array_join(F.slice("words", span["start"] + 1, span["length"]), " ")


def _with_weights(
    sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_exprs = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sizes.withColumn("weight", coalesce(*weight_exprs, lit(0.0)))
    ranked = sliced_window(
        sizes.withColumn("unnamed", isnull("source")),
        [],
        ["unnamed", "source"],
        rank=sum_before(lit(1)),
    )
    weight_array = lit([float(weight) for weight in weights])
    return ranked.select(
        *sizes.columns,
        weight_array[(col("rank") % len(weights)).cast("int")].alias("weight"),
    )


def _with_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's target word count using non-iterative water-filling.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assuming that all earlier ones
    are capped gives a candidate level (words per unit of weight) for the rest. The true level is the maximum.
    """
    with_caps = _with_weights(sizes, config.weights).withColumn(
        "most",
        when(col("weight") > 0, col("source_size") * config.max_epochs).otherwise(0),
    )
    totals = sliced_window(
        with_caps.withColumn("full_at", try_divide("most", "weight")),
        [],
        ["full_at", "source"],
        words_before=sum_before("most"),
        weight_before=sum_before("weight"),
        all_words=group_sum("source_size"),
        all_weight=group_sum("weight"),
    )
    remaining_words = config.total_share * col("all_words") - col("words_before")
    level = totals.agg(
        F.max(try_divide(remaining_words, col("all_weight") - col("weight_before")))
    ).first()[0]
    target = least(col("most").cast("double"), col("weight") * (level or 0.0))
    return materialize(
        totals.select("source", "source_size", "weight", target.alias("target")),
        "source-targets",
    )


def _split_into_blocks(layout: DataFrame, block_words: int) -> DataFrame:
    """Split documents into spans at block boundaries."""
    first_block, last_block = (
        expr(f"({position}) DIV {block_words}")
        for position in ("place", "place + size - 1")
    )
    block_start = col("block") * block_words
    begin = greatest("place", block_start)
    end = least(col("place") + col("size"), block_start + block_words)
    return (
        layout.where("size > 0")
        .withColumn("block", explode(sequence(first_block, last_block)))
        .withColumns(
            {
                "start": begin - col("place"),
                "offset": begin - block_start,
                "length": end - begin,
            }
        )
    )


def _counts_per_shard(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Sample slot counts per shard and source from a multinomial conditioned on the source totals.

    Independent draws could exceed a source's cap. Instead, each block in a source's quota gets a global
    index (``ticket``), and a permutation of these indices assigns the blocks to shards.
    """
    block_words = config.block_words
    shard_blocks = config.shard_blocks
    quota_sql = f"owed DIV source_size * blocks + (owed % source_size + {block_words - 1}) DIV {block_words}"
    quotas = (
        sources.selectExpr(
            "source", "source_size", "CAST(round(target) AS BIGINT) AS owed"
        )
        .where("owed > 0")
        .withColumn(
            "blocks", expr(f"(source_size + {block_words - 1}) DIV {block_words}")
        )
        .withColumn("tickets", expr(quota_sql))
    )
    with_offsets = sliced_window(
        quotas,
        [],
        ["source"],
        first=sum_before("tickets"),
        all_tickets=group_sum("tickets"),
    )
    # Generate the indices in batches so that a large source is distributed across all partitions.
    num_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        with_offsets.withColumn(
            "bundle",
            expr(f"explode(sequence(first, first + tickets - 1, {shard_blocks}))"),
        )
        .repartition(num_partitions, "bundle")
        .withColumn(
            "ticket",
            expr(
                f"explode(sequence(bundle, least(bundle + {shard_blocks}, first + tickets) - 1))"
            ),
        )
        .withColumn(
            "drawn", permute_index(col("ticket"), col("all_tickets"), lit(config.seed))
        )
        .groupBy(
            "source",
            "source_size",
            "owed",
            "blocks",
            expr(f"drawn DIV {shard_blocks}").alias("shard"),
        )
        .count()
    )


def _assign_slots(shard_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each slot a ``source``, ``epoch`` and ``block``, with the source's remaining word quota as ``wanted``."""
    draws = (
        sliced_window(shard_counts, ["source"], ["shard"], earlier=sum_before("count"))
        .withColumn("draw", expr("explode(sequence(earlier, earlier + count - 1))"))
        .selectExpr("*", "draw DIV blocks AS epoch", "draw % blocks AS turn")
    )
    index = col("turn")
    full_blocks = expr(f"source_size DIV {config.block_words}")
    # A source's partial block comes last in each epoch, so the words sampled so far need no running sum.
    block = when(
        index < full_blocks,
        permute_index(
            index, full_blocks, xxhash64("source", "epoch", lit(config.seed))
        ),
    )
    words_before = col("epoch") * col("source_size") + index * config.block_words
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("source", "draw"), "source", "draw"
    )
    slots = draws.withColumn("slot", row_number().over(shard_window) - 1)
    block_columns = {
        "block": block.otherwise(index),
        "wanted": col("owed") - words_before,
    }
    return slots.withColumns(block_columns).select(
        "shard", "slot", "source", "epoch", *block_columns
    )
