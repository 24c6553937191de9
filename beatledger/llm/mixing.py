"""Temperature-based source mixing using only DataFrame operations.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``. An exponent of 1
preserves the corpus distribution, and 0 weights all sources equally.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from beatledger.llm.documents import keyed, unnest_rows
from beatledger.llm.groups import with_running_totals
from beatledger.llm.scratch import CheckpointStore

_BISECTIONS_PER_PASS = 6
_NUM_PASSES = 4
_SECTION_BITS = 10


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, repetition limit and token budget for a mixture.

    The exponent is lowered from 1 until the weights reach ``entropy``, given as a fraction of the
    entropy of uniform weights, or until some source would be read more than ``max_repeats``
    times, whichever comes first. ``budget`` is the mixture size in tokens and defaults to the
    corpus size.
    """

    entropy: float = 0.95
    max_repeats: float = 4.0
    budget: int | None = None


def word_count() -> Column:
    """Count whitespace-delimited words in ``text``. Used as the default token count."""
    return F.regexp_count("text", F.lit(r"\S+"))


def _evaluate_mixtures(shares_df: DataFrame, exponents: list[float]) -> list[Row]:
    """Return the normaliser, entropy and maximum weight-to-share ratio for each exponent."""
    candidates_df = shares_df.withColumn("exponent", F.explode(F.lit(exponents)))
    raw_weight = F.pow("share", "exponent")
    normaliser = F.sum(raw_weight)
    stats_df = candidates_df.groupBy("exponent").agg(
        normaliser.alias("normaliser"),
        (F.log(normaliser) - F.sum(raw_weight * F.log(raw_weight)) / normaliser).alias(
            "entropy"
        ),
        (F.max(raw_weight / F.col("share")) / normaliser).alias("boost"),
    )
    return sorted(stats_df.collect())


def _bisect_exponent(
    shares_df: DataFrame, target_entropy: float, max_boost: float
) -> Row:
    """Return mixture stats at the highest exponent that reaches the target entropy or boost limit.

    Entropy and boost both increase as the exponent decreases. Each pass over the sources evaluates
    every midpoint that the next few bisection steps could need.
    """
    bounds = (0.0, 1.0)
    steps = 2**_BISECTIONS_PER_PASS
    for _ in range(_NUM_PASSES):
        start, stop = bounds
        grid = _evaluate_mixtures(
            shares_df, [start + (stop - start) * i / steps for i in range(steps + 1)]
        )
        should_stop = [
            point.entropy >= target_entropy or point.boost > max_boost for point in grid
        ]
        if should_stop[steps]:
            return grid[steps]
        low, high = 0, steps
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if should_stop[middle] else (low, middle)
        bounds = grid[low].exponent, grid[high].exponent
    return grid[low] if grid[low].boost <= max_boost else grid[high]


def compute_source_weights(
    sources: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``exponent, weight, quota``, given one row per source with a positive ``tokens`` count.

    Weights sum to 1 and quotas sum to the budget, up to rounding. Raises ``ValueError`` if even
    the original corpus distribution cannot fill the budget within ``max_repeats``.
    """
    n_sources, total = sources.agg(
        F.count("*"), F.coalesce(F.sum("tokens"), F.lit(1))
    ).first()
    budget = total if target.budget is None else target.budget
    share = F.col("tokens") / total
    exponent, normaliser = 1.0, 1.0
    if n_sources and budget > target.max_repeats * total:
        raise ValueError(
            f"{budget} tokens need more than {target.max_repeats} passes of {total}"
        )
    if n_sources > 1 and budget:
        exponent, normaliser, *_ = _bisect_exponent(
            sources.select(share.alias("share")),
            target.entropy * math.log(n_sources),
            target.max_repeats * total / budget,
        )
    weight = F.pow(share, exponent) / normaliser
    quota = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def _schedule_blocks(blocks_df: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return the block reads whose ``start`` token offset falls within their source's quota.

    Each epoch of a source reads all of its blocks in an independently shuffled order.
    """
    epochs = F.sequence(F.lit(0), F.expr("int((quota - 1) div tokens)"))
    quota_df = sources.where("quota > 0").select(
        "source", "weight", "quota", epochs.alias("epochs")
    )
    reads_df = (
        blocks_df.join(quota_df, "source")
        .withColumn("epoch", F.explode("epochs"))
        .withColumn("turn", F.xxhash64(F.lit(seed), "source", "epoch", "block"))
        .withColumn("section", F.shiftright("turn", 64 - _SECTION_BITS))
    )
    totals_df = with_running_totals(
        reads_df, ["tokens"], ["source", "epoch"], ["turn", "block"]
    )
    start = F.col("epoch") * F.col("tokens_total") + F.col("tokens_before")
    schedule_df = totals_df.select(
        "source", "block", "epoch", "weight", "quota", start.alias("start")
    )
    return schedule_df.where("start < quota")


def mix_sources(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    *,
    tokens: Column | None = None,
    block_tokens: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Resample documents to the target mixture, returning one row each time a document is read.

    Documents are hashed into per-``source`` blocks averaging at most ``block_tokens`` tokens.
    A source's blocks are read in a new permutation per epoch while whole documents fit its
    quota. As a result, no quota is exceeded, any shortfall is smaller than the next document,
    and the read counts of a source's documents differ by at most one.

    Adds or replaces ``n_tokens``, ``source_weight``, ``epoch``, ``block`` and ``position``, the
    fraction of the quota already used; sorting by it keeps the source proportions throughout.
    Pass ``tokens`` to use precomputed counts instead of ``word_count``. Null is treated as its own
    source, documents with no tokens are dropped, duplicate rows are separate documents, ties are
    broken by ``seed``, and empty input returns no rows.
    """
    checkpoints = CheckpointStore(documents.sparkSession)
    n_tokens = F.greatest(word_count() if tokens is None else tokens, F.lit(0)).cast(
        "long"
    )
    keyed_df = keyed(documents.withColumn("n_tokens", n_tokens)).select(
        "row",
        F.struct("row.source").alias("source"),
        F.col("row.n_tokens").alias("tokens"),
        F.xxhash64(F.lit(seed), "key").alias("draw"),
    )
    sizes_df = checkpoints.store(keyed_df.drop("row")).where("tokens > 0")
    token_sum = F.sum("tokens").alias("tokens")
    sources = checkpoints.store(sizes_df.groupBy("source").agg(token_sum))
    n_blocks = math.ceil((sources.agg(F.max("tokens")).first()[0] or 1) / block_tokens)
    block = F.pmod("draw", F.lit(n_blocks)).alias("block")
    blocks_df = sizes_df.groupBy("source", block).agg(token_sum)
    schedule_df = checkpoints.store(
        _schedule_blocks(blocks_df, compute_source_weights(sources, target), seed)
    )

    block_window = Window.partitionBy("source", "block").orderBy("draw", "tokens")
    running_total = F.sum("tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    reads_df = (
        keyed_df.select("*", block)
        .withColumn("spent", running_total)
        .join(schedule_df, ["source", "block"])
    )
    end_offset = F.col("start") + F.col("spent")
    return unnest_rows(
        reads_df.where((F.col("tokens") > 0) & (end_offset <= F.col("quota"))),
        source_weight=F.col("weight"),
        epoch=F.col("epoch"),
        block=F.col("block"),
        position=(end_offset - F.col("tokens")) / F.col("quota"),
    )
