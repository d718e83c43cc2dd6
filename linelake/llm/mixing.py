"""Mix sources to target weights with Sainte-Laguë apportionment, using only DataFrame operations.

1. Split a word budget across sources by weight, capping each source at `max_passes` passes.
2. Hash-partition each source into shards. Each shard concatenates its documents in a seeded order,
   once per pass, and splits the result into fixed-size blocks.
3. Apportion the budget's blocks (the seats) to sources by highest quotient, then to each source's
   shards in the same way, so every shard gets an integer quota and no block is lost to rounding.
4. Sample each shard's quota of blocks using the seed, exhausting one pass before starting the next.

Large sources span many shards, and no table is collected or broadcast, regardless of the number of sources.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from linelake.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_id,
    compute_running_values,
    text_or_empty,
)
from linelake.operators.joins import broadcast_if_small, null_safe_join
from linelake.operators.ordered import group_sum, sum_before
from linelake.sources.storage import Materializer, materialize, scratch_tables


@dataclass(frozen=True)
class MixConfig:
    """Sampling budget and granularity for source mixing.

    The budget is `share` times the corpus word count. Blocks have `block_words` words, or fewer if a
    source would otherwise get fewer than `min_blocks`, so each source meets its target to a relative
    error of about 1 / `min_blocks`. Blocks are sampled in contiguous runs of `run_blocks` so that few
    documents are split. A shard holds about `shard_blocks` blocks per pass.
    """

    share: float = 1.0
    max_passes: int = 1
    seed: int = 0
    block_words: int = 1024
    min_blocks: int = 500
    run_blocks: int = 32
    shard_blocks: int = 256


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per document: `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `spans`.

    `weights` has a `weight` per `source`. Sizes count words separated by ASCII whitespace. `target`
    is the word budget of the document's source, `spans` are the word ranges sampled in each pass over
    the document, and `taken` is their total length. The result is deterministic for the same rows and
    seed, regardless of partitioning; ties go to the source or shard that sorts first.

    A null source is treated as a regular source. Sources without a positive weight are not sampled,
    and multiple weights for a source are summed. Null and empty texts have size 0 and are never sampled.
    Long documents span multiple blocks. Null and duplicate ids are handled as in `deduplicate_by_id`,
    other columns are ignored, and empty input produces an empty result.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "source", text_or_empty()))
    with scratch_tables(docs.sparkSession, "mix") as save:
        doc_sizes = save(
            texts.select(
                "doc_id",
                "source",
                regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("size"),
            )
        )
        sources = save(_compute_source_targets(doc_sizes, weights, config, save))
        needs_quota = (col("target") > 0) & (
            col("target") < config.max_passes * col("source_size")
        )
        min_target, total_target = (
            sources.filter(needs_quota)
            .agg(F.min("target"), F.sum(F.round("target").cast("bigint")))
            .first()
        )
        block_size = (
            config.block_words
            if min_target is None
            else max(1, min(config.block_words, int(min_target / config.min_blocks)))
        )

        shard_count = ceil(col("source_size") / (config.shard_blocks * block_size))
        shard = pmod(
            xxhash64(lit(config.seed), "doc_id"), greatest(shard_count, lit(1))
        )
        sharded_docs = save(
            null_safe_join(doc_sizes, sources, ["source"]).withColumn("shard", shard)
        )
        eligible_docs = sharded_docs.filter((col("size") > 0) & (col("target") > 0))
        votes = sources.filter(needs_quota).select(
            "source", col("target").alias("votes")
        )
        source_quotas = apportion_sainte_lague(
            votes.withColumn("seats", lit(round((total_target or 0) / block_size))),
            [],
            "source",
            save,
        )
        shard_quotas = _allocate_shard_quotas(
            eligible_docs, source_quotas, block_size, config, save
        )
        spans = _sample_spans(
            null_safe_join(eligible_docs, shard_quotas, ["source", "shard"], "inner"),
            block_size,
            config,
        )

        with_spans = sharded_docs.join(spans, "doc_id", "left").withColumn(
            "spans", coalesce("spans", array())
        )
        sampled_words = aggregate(
            "spans",
            lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        mix = with_spans.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
            "spans",
        )
        return materialize(mix)


def build_mixed_corpus(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the whole documents sampled by `mix_sources`, with all their columns and one row per sampled copy.

    Partially sampled documents are rounded jointly per source, so each source stays within half a
    document of its sampled word count, regardless of how many documents are partially sampled.
    """
    docs = deduplicate_by_id(docs)
    copy_counts = broadcast_if_small(
        _compute_copy_counts(mix_sources(docs, weights, config), config)
    )
    with_counts = docs.select("doc_id", struct("*").alias("row")).join(
        copy_counts, "doc_id"
    )
    return with_counts.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    doc_sources = docs.filter(col("doc_id").isNotNull()).select(
        "source", isnull("source").alias("is_null")
    )
    sources = materialize(doc_sources.distinct())
    ranked = compute_running_values(
        sources, [], ["is_null", "source"], rank=sum_before(lit(1))
    )
    return ranked.select(
        "source",
        get(lit(list(weights)), (col("rank") % len(weights)).cast("int")).alias(
            "weight"
        ),
    )


def apportion_sainte_lague(
    parties: DataFrame,
    keys: Sequence[str],
    party_col: str,
    save: Materializer = materialize,
) -> DataFrame:
    """Apportion each group's `seats` among its parties by positive `votes`; return `keys`, `party_col` and `quota`.

    Seats go to the highest quotients votes / 1, votes / 3, votes / 5 and so on. A quota is the
    party's votes divided by a common divisor and rounded, and with n parties that divisor lies
    between those for n / 2 fewer and n / 2 more seats. Only the quotients in that range need ranking,
    which is a few per party regardless of the number of seats.
    """
    totals = compute_running_values(
        parties, keys, [party_col], total=group_sum("votes"), count=group_sum(lit(1))
    )
    vote_share = col("votes") / col("total")
    margin = col("count") / 2
    quota_bounds = totals.withColumns(
        {
            "sure": greatest(floor(vote_share * (col("seats") - margin) - 0.5), lit(0)),
            "most": ceil(vote_share * (col("seats") + margin) + 0.5),
        }
    )
    candidate_seats = quota_bounds.withColumn(
        "seat", explode(sequence(col("sure") + 1, "most"))
    )
    ranked = compute_running_values(
        save(
            candidate_seats.withColumn(
                "descending_quotient", -col("votes") / (2 * col("seat") - 1)
            )
        ),
        keys,
        ["descending_quotient", party_col],
        ahead=sum_before(lit(1)),
        given=group_sum(when(col("seat") == col("most"), col("sure")).otherwise(0)),
    )
    extra_seats = count_if(col("given") + col("ahead") < col("seats"))
    return ranked.groupBy(*keys, party_col).agg(
        (F.max("sure") + extra_seats).alias("quota")
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig, save: Materializer
) -> DataFrame:
    """Compute each source's `target` by water-filling: its weight times a common scale factor, up to its cap.

    Sources saturate in order of cap / weight. Assuming that only the sources before a given one are
    capped yields a lower bound on the scale factor, and the maximum of these bounds is exact.
    """
    clamped_weight = greatest(col("weight"), lit(0)).cast("decimal(28,12)")
    source_weights = weights.groupBy("source").agg(
        F.sum(clamped_weight).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cap = when(col("weight") > 0, config.max_passes * col("source_size")).otherwise(0)
    weight = col("weight")
    sources = save(
        null_safe_join(source_sizes, source_weights, ["source"]).withColumn(
            "full_at", try_divide(cap, weight.cast("double"))
        )
    )
    running_totals = compute_running_values(
        sources,
        [],
        ["full_at", "source"],
        words=group_sum("source_size"),
        capped=sum_before(cap),
        all_weight=group_sum(weight),
        capped_weight=sum_before(weight),
    )
    remaining_budget = config.share * col("words") - col("capped")
    uncapped_weight = col("all_weight") - col("capped_weight")
    scale = (
        running_totals.agg(
            F.max(try_divide(remaining_budget, uncapped_weight.cast("double")))
        ).first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        least(cap, scale * weight.cast("double")).alias("target"),
    )


def _allocate_shard_quotas(
    eligible_docs: DataFrame,
    source_quotas: DataFrame,
    block_size: int,
    config: MixConfig,
    save: Materializer,
) -> DataFrame:
    """Apportion quotas to shards by block count, never exceeding that count. Capped sources contribute all blocks."""
    shards = eligible_docs.groupBy("source", "shard").agg(
        ceil(config.max_passes * F.sum("size") / block_size).alias("votes")
    )
    shards = save(
        null_safe_join(
            shards, source_quotas.withColumnRenamed("quota", "seats"), ["source"]
        )
    )
    capped_shards = shards.filter(col("seats").isNull()).select(
        "source", "shard", "votes"
    )
    return apportion_sainte_lague(
        shards.filter(col("seats").isNotNull()), ["source"], "shard", save
    ).union(capped_shards)


def _sample_spans(
    eligible_docs: DataFrame, block_size: int, config: MixConfig
) -> DataFrame:
    """Return `doc_id` and `spans` for the documents in sampled blocks. All steps share one shuffle by shard."""
    shard_window = Window.partitionBy("source", "shard")
    run_words = block_size * config.run_blocks

    def sum_preceding_words(word_count: Column, *order_by: Column | str) -> Column:
        return (
            F.sum(word_count).over(
                shard_window.orderBy(*order_by).rowsBetween(
                    Window.unboundedPreceding, 0
                )
            )
            - word_count
        )

    def int_div(dividend: Column, divisor: Column | int) -> Column:
        return call_function("div", dividend, lit(divisor))

    size = col("size")
    doc_start = col("first")
    run = col("run")
    with_offsets = eligible_docs.withColumns(
        {
            "offset": sum_preceding_words(
                size, xxhash64("doc_id", lit(config.seed)), "doc_id"
            ),
            "words": F.sum(size).over(shard_window),
        }
    )
    copies = with_offsets.withColumn(
        "copy", explode(sequence(lit(0), lit(config.max_passes - 1)))
    )
    copies = copies.withColumn("first", col("copy") * col("words") + col("offset"))
    runs = sequence(
        int_div(doc_start, run_words), int_div(doc_start + size - 1, run_words)
    )
    segments = copies.withColumn("run", explode(runs))
    start = greatest(run * run_words - doc_start, lit(0))
    end = least((run + 1) * run_words - doc_start, size)

    # A run that crosses a pass boundary sorts last in its starting pass, as does the shard's final, possibly short, run.
    pass_bounds = int_div(run * run_words, col("words")), int_div(
        (run + 1) * run_words - 1, col("words")
    )
    random_key = xxhash64(lit(config.seed), "source", "shard", run)
    preceding_words = sum_preceding_words(
        end - start, *pass_bounds, random_key, run, doc_start
    )
    sampled = segments.withColumn(
        "room", col("quota") * block_size - preceding_words
    ).filter(col("room") > 0)
    span = struct(
        "copy", start.alias("start"), least(end, start + col("room")).alias("end")
    )
    doc_spans = sampled.groupBy("source", "shard", "doc_id").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return doc_spans.select("doc_id", "spans")


def _compute_copy_counts(mix: DataFrame, config: MixConfig) -> DataFrame:
    """Return `doc_id` and `copies`: one per full pass, plus one while the source has sampled words left to allocate.

    Partially sampled documents rank first, in a seeded order with odds equal to the ratio of sampled
    to unsampled words, which avoids length bias. A document too long to reduce its source's rounding
    error is skipped, and documents that were not split fill the shortfall.
    """
    size = col("size")
    remainder = col("part")
    source_remainder = col("left_over")
    doc_passes = mix.filter(size > 0).select(
        "doc_id",
        "source",
        "size",
        call_function("div", col("taken"), size).alias("passes"),
        (col("taken") % size).alias("part"),
    )
    remainder_stats = (
        doc_passes.filter(remainder > 0)
        .groupBy("source")
        .agg(F.sum(remainder).alias("left_over"), F.max(size).alias("longest"))
    )
    is_fallback = (col("longest") > 2 * source_remainder) & (
        col("passes") < config.max_passes
    )
    candidates = null_safe_join(
        doc_passes, remainder_stats, ["source"], "inner"
    ).filter((size <= 2 * source_remainder) & ((remainder > 0) | is_fallback))
    uniform = pmod(xxhash64(lit(config.seed), "doc_id", "size"), lit(1 << 53)) / (
        1 << 53
    )
    random_key = (
        uniform
        / (1 - uniform)
        * coalesce(try_divide(size - remainder, remainder), lit(1.0))
    )
    with scratch_tables(mix.sparkSession, "copies") as save:
        ranked = save(
            candidates.withColumns({"is_uncut": remainder == 0, "lot": random_key})
        )
        ranked = compute_running_values(
            ranked,
            ["source"],
            ["is_uncut", "passes", "lot", "doc_id"],
            given=sum_before("size"),
        )
        extra_copies = ranked.filter(
            2 * col("given") + size <= 2 * source_remainder
        ).select("doc_id", lit(1))
        all_copies = (
            doc_passes.filter(col("passes") > 0)
            .select("doc_id", "passes")
            .union(extra_copies)
        )
        return materialize(
            all_copies.groupBy("doc_id").agg(
                F.sum("passes").cast("int").alias("copies")
            )
        )
