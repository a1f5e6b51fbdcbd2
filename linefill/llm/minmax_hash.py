"""Near-duplicate detection with min-max hashing (Ji et al., 2013), verified against the full shingle sets.

Each permutation yields two signature values: the minimum and maximum hash of a set. Each matches between two sets with
probability equal to their Jaccard similarity, and the two are negatively correlated, so half as many permutations give
an unbiased estimate with lower variance. One byte of each value is stored. Each LSH band takes its values from different
permutations, so two sets with similarity 0.75 share none of the 64 bands with probability below four in a million.

Buckets are never expanded into all pairs. The best-connected text in a bucket is its *leader*, and each text is compared
with its top-ranked leader. A leader and the texts in all its buckets form a *candidate group*. Members that have not
joined the leader's component are then compared with their whole group in tiles of bounded size, and each task emits
only edges that merge two components. If there are too many such members for one row of tiles, as with pages from the
same template, an exact prefix filter first prunes the texts that cannot match and partitions the rest.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linefill.llm.documents import id_rank, sha256, text_hash, text_or_empty
from linefill.llm.prefix_filter import find_candidate_sets
from linefill.llm.steps import split_batches_by_bytes, materialize_and_clean_up
from linefill.operators.graph import connected_components
from linefill.operators.skew import bloom_prefilter, salted_join, task_count
from linefill.storage.scratch import materialize

BANDS = 64
BAND_WIDTH = 6
# A tile holds two blocks of about this many bytes of text. Their shingle sets take twenty times as much memory.
BLOCK_BYTES = 500_000

_SIGNATURE_LENGTH = BANDS * BAND_WIDTH
# Each permutation of the 32-bit integers is a multiplication by an odd constant.
_HASH_MULTIPLIERS = np.array(
    [[xxhash.xxh32_intdigest(b"", seed=k) | 1] for k in range(_SIGNATURE_LENGTH // 2)],
    np.uint32,
)
_SHINGLES_PER_BATCH = 1024
# Skip the exact comparison if signature agreement is this many standard deviations below the threshold.
_SAFETY_MARGIN_STDDEVS = 6
_PLACEMENT_COLUMNS = ("leader", "node", "component", "height", "width")


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``words``-word shingle sets is at least ``percent`` percent."""

    words: int = 5
    percent: int = 75

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the word shingles of a UTF-8 text, lowercasing ASCII letters only.

        A text with fewer than ``words`` words yields one shingle, and a text with no words yields none.
        """
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(*(words[start:] for start in range(min(self.words, len(words))))),
            )
        )

    def links(self, left: set[bytes], right: set[bytes]) -> bool:
        """Return whether two non-empty shingle sets meet the Jaccard similarity threshold."""
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def least_agreement(self) -> float:
        """Return the minimum number of equal signature values for a match, with a false negative rate of 1e-8."""
        threshold = self.percent / 100
        return (
            _SIGNATURE_LENGTH * threshold
            - _SAFETY_MARGIN_STDDEVS
            * (_SIGNATURE_LENGTH * threshold * (1 - threshold)) ** 0.5
        )


def signature(shingles: set[bytes]) -> bytes:
    """Compute the min-max hash signature: one byte per permutation for the minima, followed by the maxima."""
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, shingles), np.uint32, len(shingles)
    )
    minima = np.full(len(_HASH_MULTIPLIERS), 2**32 - 1, np.uint32)
    maxima = np.zeros(len(_HASH_MULTIPLIERS), np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        permuted = _HASH_MULTIPLIERS * hashes[start : start + _SHINGLES_PER_BATCH]
        minima = np.minimum(minima, permuted.min(axis=1))
        maxima = np.maximum(maxima, permuted.max(axis=1))
    # A min or max has near-constant high bits and weak low bits, so multiply to mix all bits into the top byte.
    return (
        (np.concatenate([minima, maxima]) * _HASH_MULTIPLIERS[0] >> 24)
        .astype(np.uint8)
        .tobytes()
    )


@materialize_and_clean_up
def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents into connected components of similar texts, and mark the smallest id in each as kept.

    Reads ``doc_id`` and ``text``. Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in its component), ``kept`` (whether the two ids are equal) and ``text_hash``. The LSH bands are tuned
    for thresholds of 70 percent and above.

    A text that is null or has no words forms its own component. Rows with duplicate ids are each evaluated on their own
    text. Null ids sort last, so ``component_id`` is null only if no member has an id. The shingles of a single text
    must fit in task memory. Empty input gives empty output.
    """
    texts = docs.select(
        "doc_id", id_rank(), text_hash(), text_or_empty().cast("binary").alias("text")
    )
    texts = texts.withColumn("digest", sha256(F.col("text")))
    signatures = materialize(
        _compute_signatures(texts, similarity).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    first_copy = F.expr("min(struct(rank, node, n_shingles, signature)) AS first")
    deduped = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(first_copy)
        .select("digest", "first.*")
    )
    candidates = materialize(_find_candidates(deduped, texts))
    groups = materialize(_compare_with_leaders(candidates, similarity))
    leader_edges = groups.filter("component = leader").selectExpr(
        "node", "leader AS other"
    )
    edges = leader_edges.union(
        _compare_within_groups(groups, candidates, similarity, block_bytes)
    )

    components = materialize(
        connected_components(candidates.select("node", "rank"), edges)
    )
    component_stats = components.groupBy("component").agg(
        F.expr("min(rank) AS first"), F.expr("count(*) AS count")
    )
    min_ranks = salted_join(
        components, component_stats, ["component"], ["node"], counts=component_stats
    ).select("node", "first")
    digest_ranks = deduped.join(min_ranks, "node", "left").selectExpr(
        "digest", "coalesce(first, rank) AS first"
    )
    return salted_join(
        signatures, digest_ranks, ["digest"], ["node"], "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "if(first < rank, first, doc_id) AS component_id",
        "(first < rank) IS NOT TRUE AS kept",
        "text_hash",
    )


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            shingle_sets = map(similarity.shingles, batch["text"].to_pylist())
            sizes, signatures = zip(
                *((len(shingles), signature(shingles)) for shingles in shingle_sets)
            )
            with_sizes = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(sizes, pa.int64())
            )
            yield with_sizes.append_column(
                "signature", pa.array(signatures, pa.binary())
            )

    return texts.mapInArrow(
        add_signatures,
        texts.drop("text")
        .selectExpr("*", "0L AS n_shingles", "X'' AS signature")
        .schema,
    )


def _find_candidates(deduped: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the nodes that share an LSH bucket, each with its ``text`` and the ``leaders`` of its shared buckets.

    A node's ``reach`` is the total size of those buckets. The texts are re-read through a Bloom filter, so very few
    non-candidate texts are shuffled.
    """
    members = deduped.selectExpr(
        "*", f"explode(sequence(0, {BANDS - 1})) AS band"
    ).selectExpr(
        "node",
        "rank",
        f"xxhash64(band, substring(signature, band * {BAND_WIDTH} + 1, {BAND_WIDTH})) AS bucket",
    )
    shared_buckets = materialize(members.groupBy("bucket").count().filter("count > 1"))
    # A node has one row per band, which bounds the size of this window and of its leader set.
    members = salted_join(
        members, shared_buckets, ["bucket"], ["node"], counts=shared_buckets
    ).selectExpr(
        "bucket", "node", "rank", "sum(count) OVER (PARTITION BY node) AS reach"
    )
    members = materialize(members)
    leaders = members.groupBy("bucket").agg(
        F.expr("max(struct(reach, node AS leader)) AS leader")
    )
    with_leaders = salted_join(
        members, leaders, ["bucket"], ["node"], counts=shared_buckets
    )
    candidate_texts = bloom_prefilter(
        texts.select("rank", "digest", "text"), members, ["rank"]
    ).dropDuplicates(["rank", "digest"])
    nodes = with_leaders.groupBy("node").agg(F.collect_set("leader").alias("leaders"))
    return nodes.join(deduped, "node").join(candidate_texts, ["rank", "digest"])


def _compare_with_leaders(
    suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each candidate with its top-ranked leader, and return one row per ``node`` and ``leader``.

    ``component`` is the top-ranked leader if the two match, and otherwise the node itself.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_shingles = lru_cache(maxsize=4)(similarity.shingles)
        for batch in split_batches_by_bytes(batches, "leader_text"):
            pairs = zip(batch["leader_text"].to_pylist(), batch["text"].to_pylist())
            is_match = [
                left == right
                or similarity.links(get_shingles(left), get_shingles(right))
                for left, right in pairs
            ]
            yield batch.drop_columns(["leader_text", "text"]).append_column(
                "linked", pa.array(is_match, pa.bool_())
            )

    leader_exprs = ("leaders.leader AS leaders", "array_max(leaders).leader AS leader")
    members = suspects.selectExpr(
        "node", "text", f"length(text) + {_SIGNATURE_LENGTH} AS bytes", *leader_exprs
    )
    leaders = suspects.filter("array_contains(leaders.leader, node)").selectExpr(
        "node AS leader", "text AS leader_text"
    )
    pairs = salted_join(members, leaders, ["leader"], ["node"])
    compared = pairs.mapInArrow(
        compare,
        pairs.selectExpr("* EXCEPT (leader_text, text)", "true AS linked").schema,
    )
    return compared.selectExpr(
        "node",
        "bytes",
        "if(linked, leader, node) AS component",
        "explode(leaders) AS leader",
    )


def _compare_within_groups(
    groups: DataFrame,
    suspects: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return ``(node, other)`` edges giving the same connectivity as comparing each *probe* with its whole group.

    A probe is a member that is neither known to match the leader nor in the leader's component.
    """
    component_stats = groups.groupBy("leader", "component").agg(
        F.expr("bool_or(node = leader) AS is_main"),
        F.expr("sum(bytes) AS bytes"),
        F.expr("count(*) AS count"),
    )
    grids = component_stats.groupBy("leader").agg(
        F.expr("max(if(is_main, component, NULL)) AS main"),
        F.expr(
            f"ceil(sum(if(is_main OR component = leader, 0, bytes)) / {block_bytes}) AS height"
        ),
        F.expr(f"ceil(sum(bytes) / {block_bytes}) AS width"),
        F.expr("sum(count) AS count"),
    )
    grids = materialize(grids.filter("height > 0"))
    members = salted_join(groups, grids, ["leader"], ["node"], counts=grids)
    placements = members.filter("height = 1").selectExpr(
        *_PLACEMENT_COLUMNS, "component NOT IN (leader, main) AS probe"
    )
    if not grids.filter("height > 1").isEmpty():
        oversized = materialize(
            members.filter("height > 1").select("node", "component", "bytes").distinct()
        )
        # Regrouping finds all edges among members of oversized groups, so keep only groups that have other members.
        remaining_groups = (
            placements.join(oversized, "node", "left_anti").select("leader").distinct()
        )
        placements = salted_join(
            placements,
            remaining_groups,
            ["leader"],
            ["node"],
            "left_semi",
            counts=grids,
        )
        placements = placements.unionByName(
            _regroup_oversized_groups(oversized, suspects, similarity, block_bytes)
        )
    return _compare_in_tiles(placements, suspects, similarity)


def _regroup_oversized_groups(
    oversized: DataFrame,
    suspects: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Assign each member of an oversized group that may still match to one new group, its prefix filter set (``kin``).

    Every missing edge has an endpoint outside the largest component and an endpoint matched on its prefix (``by_head``).
    Whichever of these two sets has fewer bytes is used as the probes.
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            shingle_sets = map(similarity.shingles, batch["text"].to_pylist())
            hashes = [
                np.fromiter(map(xxhash.xxh3_64_intdigest, shingles), np.uint64).view(
                    np.int64
                )
                for shingles in shingle_sets
            ]
            yield batch.drop_columns("text").append_column(
                "shingles", pa.array(hashes, pa.list_(pa.int64()))
            )

    texts = oversized.join(suspects, "node").select("node", "component", "text")
    hashed_sets = materialize(
        texts.mapInArrow(
            hash_shingles, "node long, component long, shingles array<long>"
        )
    )
    # Node ids are non-negative, so their bitwise complements cannot collide with existing group ids.
    members = materialize(
        find_candidate_sets(hashed_sets, similarity.percent)
        .selectExpr("*", "~kin AS leader")
        .join(oversized, "node")
    )
    component_stats = members.groupBy("leader", "component").agg(
        F.expr("sum(if(by_head, bytes, 0)) AS heads"),
        F.expr("sum(bytes) AS bytes"),
        F.expr("count(*) AS count"),
    )
    grids = component_stats.groupBy("leader").agg(
        F.expr("max(struct(bytes, component)).component AS main"),
        F.expr("sum(heads) < sum(bytes) - max(bytes) AS heads_ask"),
        F.expr(
            f"ceil(least(sum(heads), sum(bytes) - max(bytes)) / {block_bytes}) AS height"
        ),
        F.expr(f"ceil(sum(bytes) / {block_bytes}) AS width"),
        F.expr("sum(count) AS count"),
    )
    with_grids = salted_join(members, grids, ["leader"], ["node"], counts=grids)
    return with_grids.selectExpr(
        *_PLACEMENT_COLUMNS, "if(heads_ask, by_head, component != main) AS probe"
    )


def _compare_in_tiles(
    members: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges tile by tile, hash-partitioning each group's probes across grid rows and all members across columns."""
    placements = members.selectExpr(
        "*",
        "if(probe, pmod(xxhash64(node), height), -1) AS own_row",
        "pmod(xxhash64(node), width) AS own_column",
    )
    column_tiles = (
        "transform(sequence(0, height - 1), y -> struct(y AS y, own_column AS x))"
    )
    row_tiles = "transform(array_remove(sequence(0, width - 1), own_column), x -> struct(own_row AS y, x AS x))"
    tiles = (
        placements.join(
            suspects.select("node", "n_shingles", "signature", "text"), "node"
        )
        .selectExpr(
            "*",
            f"inline(if(probe, concat({column_tiles}, {row_tiles}), {column_tiles}))",
        )
        .selectExpr(
            "* EXCEPT (height, width)",
            "y = own_row AS asks",
            "x = own_column AS answers",
        )
    )
    tile_key = ["leader", "y", "x"]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in split_batches_by_bytes(batches, "text")
            for row in batch.to_pylist()
        )
        for _, tile_members in groupby(rows, itemgetter(*tile_key)):
            if edges := list(_find_links_in_tile(list(tile_members), similarity)):
                yield pa.record_batch(
                    list(np.array(edges, np.int64).T), names=["node", "other"]
                )

    by_tile = tiles.repartition(task_count(tiles), *tile_key).sortWithinPartitions(
        *tile_key
    )
    return by_tile.mapInArrow(find_edges, "node long, other long")


def _find_links_in_tile(
    members: list[dict], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    node, component, size, is_probe, is_query, is_target = (
        np.array([member[name] for member in members])
        for name in ("node", "component", "n_shingles", "probe", "asks", "answers")
    )
    signatures = np.frombuffer(
        b"".join(member["signature"] for member in members), np.uint8
    ).reshape(-1, _SIGNATURE_LENGTH)
    shingle_cache: dict[int, set[bytes]] = {}

    def get_shingles(index: int) -> set[bytes]:
        if index not in shingle_cache:
            shingle_cache[index] = similarity.shingles(members[index]["text"])
        return shingle_cache[index]

    # Upper bound on the number of shingles each member can share with any other.
    max_overlap, miss_budget = size, len(members)
    for query in np.flatnonzero(is_query):
        if miss_budget < 0 and max_overlap is size:
            # After this many failed comparisons, it pays to tighten the bound by excluding shingles unique to one member.
            doc_freq = Counter(
                chain.from_iterable(map(get_shingles, range(len(members))))
            )
            shared_shingles = {
                shingle for shingle, count in doc_freq.items() if count > 1
            }
            max_overlap = np.array(
                [
                    len(shingle_cache[index] & shared_shingles)
                    for index in range(len(members))
                ]
            )
        may_match = (100 + similarity.percent) * max_overlap.clip(
            max=max_overlap[query]
        ) >= similarity.percent * (size + size[query])
        # Compare each pair of probes only once, with the lower node id as the query.
        targets = np.flatnonzero(
            is_target
            & (component != component[query])
            & (~is_probe | (node > node[query]))
            & may_match
        )
        agreement = np.bitwise_count(
            (signatures[targets] == signatures[query]).view(np.uint64)
        ).sum(axis=1)
        for target in targets[agreement >= similarity.least_agreement()]:
            if component[target] == component[query]:
                continue
            if similarity.links(get_shingles(query), get_shingles(target)):
                yield component[query], component[target]
                component[component == component[target]] = component[query]
            else:
                miss_budget -= 1
