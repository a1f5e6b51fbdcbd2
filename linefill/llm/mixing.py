"""Mix possibly overlapping data sources to target weights.

Documents are aggregated by *pattern*, the set of sources they belong to. A min-cost flow allocates each pattern's words
to the source quotas while minimizing repetition. Each document gets a seeded hash as its sampling key (``lot``), and
each pattern is consumed in key order, epoch by epoch. The plan stores only the cutoff keys between consecutive sources'
shares, so applying it does not shuffle documents unless there are too many patterns to broadcast.

A source with no overlap is an independent network whose flow is simply its quota. Such sources are never collected to
the driver, so their number is not limited.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefill.llm.documents import text_or_empty, word_count
from linefill.llm.min_cost_flow import solve_min_cost_flow
from linefill.llm.steps import with_exclusive_prefix_sum
from linefill.operators.ordered import with_exclusive_running_sum
from linefill.operators.skew import salted_join
from linefill.storage.scratch import materialize

# Patterns of overlapping sources are collected to the driver, so exceeding this limit raises an error.
MAX_OVERLAPPING_PATTERNS = 100_000
MAX_BROADCAST_PATTERNS = 100_000


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan with the ``source_size`` and ``target`` of each ``source``, and for each pattern the cutoffs
    (``cuts``) at which its sources' shares end.
    """

    sources: DataFrame
    cuts: DataFrame
    is_small: bool
    pattern: Column
    lot: Column

    def draws(self, docs: DataFrame, *columns: Column | str) -> DataFrame:
        """Return ``columns`` for every document, plus ``draws``: an array with the source of each sampled copy."""

        def count_copies_before(cutoff: Column) -> Column:
            return F.coalesce(
                cutoff.epoch + (F.col("lot") < cutoff.lot).cast("int"), F.lit(0)
            )

        def repeat_source(cutoff: Column, index: Column) -> Column:
            return F.array_repeat(
                cutoff.source,
                count_copies_before(cutoff)
                - count_copies_before(F.get("cuts", index - 1)),
            )

        keyed_docs = docs.select(
            F.struct(*columns).alias("row"), self.pattern, self.lot
        )
        draws = F.coalesce(F.flatten(F.transform("cuts", repeat_source)), F.array())
        return self.beside(keyed_docs, self.cuts, "lot").select(
            "row.*", draws.alias("draws")
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus: each row of ``docs``, with all its columns, once per sampled copy."""
        return (
            self.draws(docs, F.struct("*").alias("doc"))
            .select("doc", F.explode("draws"))
            .select("doc.*")
        )

    def beside(self, df: DataFrame, plan_df: DataFrame, salt_column: str) -> DataFrame:
        """Left join ``df`` to a plan table on ``pattern``, using a broadcast or salted join to handle skew."""
        if self.is_small:
            return df.join(F.broadcast(plan_df), "pattern", "left")
        return salted_join(df, plan_df, ["pattern"], [salt_column], "left")


def plan_mix(
    docs: DataFrame,
    memberships: Column,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the word count of ``docs``, using each document at most ``max_epochs`` times.

    Reads ``doc_id`` and ``text``. ``memberships`` is the array of a document's sources. ``weight`` is an expression over
    ``source`` and ``place``, the source's zero-based index in code point order, nulls last. Documents are never split,
    so a share can miss its quota by up to half a document at each end, regardless of document length. Overlapping
    sources fall short if their combined quotas exceed what their documents can supply.

    Null is a valid source, but a document whose array is null or empty is never sampled. A null text has zero words.
    Rows with the same id, text and sources are sampled equally often. Other columns may have any names. Empty input
    gives an empty plan. The plan is deterministic for a given ``seed``, regardless of row order or partitioning.
    """
    pattern = F.array_sort(
        F.array_distinct(F.coalesce(memberships.cast("array<string>"), F.array()))
    ).alias("pattern")
    # Keys are even so that a cutoff can be placed immediately after any key.
    sample_key = (
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()).bitwiseAND(-2).alias("lot")
    )
    key_sizes = materialize(
        docs.groupBy(pattern, sample_key).agg(F.sum(word_count()).alias("size"))
    )
    patterns = materialize(
        key_sizes.groupBy("pattern").agg(F.sum("size").alias("capacity"))
    )
    total_words, num_arcs = (
        total or 0
        for total in patterns.selectExpr("sum(capacity)", "sum(size(pattern))").first()
    )

    weighted = _summarize_sources(patterns).withColumns(
        {"weight": weight, "most": max_epochs * F.col("source_size")}
    )
    sources = with_capped_shares(materialize(weighted), budget * total_words)
    cutoffs = materialize(
        _compute_cutoffs(
            key_sizes, _compute_share_boundaries(patterns, sources, max_epochs)
        )
    )
    return MixPlan(
        sources.select("source", "source_size", "target"),
        cutoffs,
        num_arcs <= MAX_BROADCAST_PATTERNS,
        pattern,
        sample_key,
    )


def with_capped_shares(sources: DataFrame, total: float) -> DataFrame:
    """Add ``target`` by splitting ``total`` by ``weight``, redistributing any excess over a source's cap (``most``)."""
    # Use decimals so that sums do not depend on aggregation order.
    weight = F.greatest(F.col("weight").cast("decimal(28,14)"), F.lit(0))
    cap = F.col("most")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= weight.cast("double") * scale
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        num_capped, capped_total, uncapped_weight = sources.agg(*aggregates).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, weight.cast("double") * scale)
            )
        scale = (total - (capped_total or 0)) / float(uncapped_weight)
        prev_num_capped = num_capped


def _summarize_sources(patterns: DataFrame) -> DataFrame:
    """Return each ``source`` with its ``source_size``, its sort index (``place``) and whether it ``overlaps`` another."""
    sizes = (
        patterns.selectExpr("*", "explode(pattern) AS source")
        .groupBy("source")
        .agg(
            F.expr("sum(capacity) AS source_size"),
            F.expr("max(size(pattern)) > 1 AS overlaps"),
        )
    )
    # These ids follow the sort order but are not consecutive: each partition has its own range of 2 ** 33.
    sorted_df = materialize(
        sizes.orderBy(F.asc_nulls_last("source")).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    return with_exclusive_running_sum(
        sorted_df.withColumn("one", F.lit(1)),
        "one",
        "place",
        by="one",
        position="id",
        stretch=2**33,
    )


def _compute_share_boundaries(
    patterns: DataFrame, sources: DataFrame, max_epochs: int
) -> DataFrame:
    """Return the ``epoch`` and word offset (``rest``) at which each source's share of a pattern ends.

    ``turn`` is the source's position within the pattern.
    """
    quotas = sources.selectExpr(
        "*", "bigint(bround(target)) AS quota", "array(source) AS pattern"
    )
    disjoint_sources = quotas.filter("NOT overlaps")
    overlapping_patterns = (
        patterns.filter("size(pattern) > 0")
        .join(disjoint_sources, "pattern", "left_anti")
        .orderBy("pattern")
    )
    capacities = {
        tuple(pattern): size
        for pattern, size in overlapping_patterns.take(MAX_OVERLAPPING_PATTERNS + 1)
    }
    if len(capacities) > MAX_OVERLAPPING_PATTERNS:
        raise ValueError(
            f"Overlapping sources form more than {MAX_OVERLAPPING_PATTERNS} combinations. Merge some."
        )
    flows = solve_min_cost_flow(
        capacities,
        dict(quotas.filter("overlaps").select("source", "quota").collect()),
        max_epochs,
    )
    boundaries = [
        (list(pattern), position, source, *divmod(end, capacities[pattern]))
        for pattern, amounts in flows.items()
        if capacities[pattern]
        for position, (source, end) in enumerate(
            zip(amounts, accumulate(amounts.values()))
        )
    ]
    disjoint_df = disjoint_sources.filter("source_size > 0").selectExpr(
        "pattern",
        "0 AS turn",
        "source",
        "int(quota DIV source_size) AS epoch",
        "quota % source_size AS rest",
    )
    return (
        disjoint_df.union(
            sources.sparkSession.createDataFrame(boundaries, disjoint_df.schema)
        )
        if boundaries
        else disjoint_df
    )


def _compute_cutoffs(key_sizes: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return each pattern's cutoffs in source order: the ``epoch`` and exclusive key (``lot``) where each share ends."""
    with_offsets = with_exclusive_prefix_sum(key_sizes, "pattern", F.col("size"))
    return (
        salted_join(
            with_offsets,
            boundaries,
            ["pattern"],
            ["lot"],
            counts=key_sizes.groupBy("pattern").count(),
        )
        .filter("total_before <= rest AND rest < total_before + size")
        .withColumn("lot", F.expr("lot + if(2 * (rest - total_before) >= size, 1, 0)"))
        .groupBy("pattern")
        .agg(
            F.expr("sort_array(collect_list(struct(turn, source, epoch, lot))) AS cuts")
        )
    )
