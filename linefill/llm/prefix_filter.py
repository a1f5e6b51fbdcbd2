"""Exact prefix filtering for set similarity joins over large groups of similar sets (Xiao et al., WWW 2008).

Sort the shingles of every set in one global order, rarest first. The first shingle shared by two matching sets
precedes all their other shared shingles, so it falls within a short *prefix* of each set, and within an even shorter
*head* (the indexing prefix) of the smaller set. Pages that share only a template have heads made up of their own
unique text, so they produce no candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linefill.operators.graph import connected_components
from linefill.operators.skew import salted_join
from linefill.storage.scratch import materialize


def find_candidate_sets(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the sets that may reach ``threshold_pct`` percent Jaccard similarity with a set in another ``component``.

    Reads a unique ``node``, its ``component`` and its array of hashed ``shingles``. Returns ``node``, ``kin`` (a
    candidate group id shared by both sets of every such pair) and ``by_head`` (true for at least one set of the pair).
    """
    shingles_df = sets_df.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_counts_df = materialize(
        shingles_df.groupBy("shingle").count().filter("count > 1")
    )
    frequency_desc_window = Window.partitionBy("node").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    prefixes_df = materialize(
        salted_join(
            shingles_df,
            shared_counts_df,
            ["shingle"],
            ["node"],
            counts=shared_counts_df,
        )
        .withColumn("rest", F.row_number().over(frequency_desc_window).cast("long"))
        .filter(f"100 * rest >= {threshold_pct}L * size")
        .selectExpr(
            "node",
            "component",
            "shingle",
            f"{100 + threshold_pct} * rest >= {2 * threshold_pct}L * size AS in_head",
        )
    )
    join_keys_df = materialize(
        prefixes_df.groupBy("shingle")
        .agg(
            F.expr("bool_or(in_head) AND min(component) < max(component) AS joins"),
            F.expr("min(component) AS other"),
            F.expr("count(*) AS count"),
        )
        .filter("joins")
    )
    matches_df = materialize(
        salted_join(
            prefixes_df, join_keys_df, ["shingle"], ["node"], counts=join_keys_df
        )
    )
    edges_df = matches_df.selectExpr("component AS node", "other")
    groups_df = materialize(
        connected_components(edges_df.select("node").distinct(), edges_df).toDF(
            "component", "kin"
        )
    )
    candidates_df = matches_df.groupBy("node", "component").agg(
        F.expr("bool_or(in_head) AS by_head")
    )
    return salted_join(candidates_df, groups_df, ["component"], ["node"]).select(
        "node", "kin", "by_head"
    )
