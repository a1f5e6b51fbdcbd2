"""Exact deduplication by deterministic block naming (after Karp, Miller and Rosenberg, 1972).

Texts are split into blocks, which are dictionary-encoded by sorting so that equal blocks get the same integer id
(``name``). Pairs of adjacent ids are then encoded the same way, level by level, until each document is a single id.
Equality is never decided by a hash. Only DataFrame functions are used.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linefill.llm.documents import text_hash, text_or_empty
from linefill.llm.steps import split_into_chunks, materialize_and_clean_up
from linefill.operators.keys import union_by_name
from linefill.operators.projection import with_columns_once
from linefill.operators.skew import ROWS_PER_SALT, salted_join
from linefill.storage.scratch import materialize

BLOCK_BYTES = 4096
# Up to this many of the most frequent blocks are encoded separately and broadcast. Any block beyond this limit makes
# up at most 1 / MAX_HOT_BLOCKS of all blocks.
MAX_HOT_BLOCKS = 5000
_NULL_BLOCK_ID = -1


@materialize_and_clean_up
def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are equal after ASCII lowercasing, and keep the largest id in each group.

    Reads ``doc_id`` and ``text``. Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` (of the lowercased text) and ``text_hash``.

    Null and empty texts form one group. Exactly one row per group is kept, even with duplicate rows or tied ids; a row
    with a null id is kept only if all ids in its group are null. The number of levels is logarithmic in the text
    length. Empty input produces empty output.
    """
    blocks = materialize(_split_into_blocks(docs, block_bytes))
    rows = blocks.filter("position = 0").select(
        "row", "doc_id", "text_sha256", "text_hash"
    )
    rows = materialize(rows.join(_compute_content_ids(blocks), "row"))
    groups = rows.groupBy("level", "name").agg(
        F.expr("max(struct(doc_id, text_hash, row)) AS keeper"),
        F.expr("count(*) AS group_size"),
    )
    return salted_join(rows, groups, ["level", "name"], ["row"]).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row = keeper.row AS kept",
        "text_sha256",
        "text_hash",
    )


def _lower_ascii(text: Column) -> Column:
    letters = "abcdefghijklmnopqrstuvwxyz"
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, letters.upper(), letters)
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each document into ``width`` blocks. ``row`` identifies the document and ``row + position`` the block."""
    texts = docs.select("doc_id", text_hash(), text_or_empty().alias("text"))
    texts = with_columns_once(
        texts, {"text": _lower_ascii(F.col("text")).cast("binary")}
    )
    texts = texts.withColumns(
        {
            "text_sha256": F.sha2("text", 256),
            "text": split_into_chunks(F.col("text"), block_bytes),
        }
    )
    blocks = texts.selectExpr("*", "size(text) AS width").selectExpr(
        "* EXCEPT (text)", "posexplode_outer(text) AS (position, value)"
    )
    blocks = blocks.withColumn(
        "row", F.monotonically_increasing_id() - F.col("position")
    )
    return blocks.withColumn("value_hash", F.xxhash64("value"))


def _compute_content_ids(blocks: DataFrame) -> DataFrame:
    """Reduce each ``row`` to one (``level``, ``name``) id, which two rows share if and only if their texts match."""
    finished, hot_hashes = [], None
    values = blocks.select("row", "position", "width", "value", "value_hash")
    for level in count():
        # A pair is never more frequent than its first id, so once a level has no hot values, no later level does.
        hot_hashes = [] if hot_hashes == [] else _find_hot_hashes(values)
        encoded = materialize(_dictionary_encode(values, hot_hashes))
        finished.append(
            encoded.filter("width = 1").selectExpr("row", f"{level} AS level", "name")
        )
        unfinished = encoded.filter("width > 1")
        if unfinished.isEmpty():
            return union_by_name(finished)
        sides = (
            F.expr(
                f"max(if(position % 2 = {side}, name, {_NULL_BLOCK_ID})) AS side{side}"
            )
            for side in (0, 1)
        )
        pairs = unfinished.groupBy(
            "row", "width", F.expr("position DIV 2 AS pair")
        ).agg(*sides)
        values = pairs.selectExpr(
            "row",
            "pair AS position",
            "(width + 1) DIV 2 AS width",
            "struct(side0, side1) AS value",
            "xxhash64(side0, side1) AS value_hash",
        )


def _find_hot_hashes(values: DataFrame) -> list[int]:
    counts = values.groupBy("value_hash").count().filter(F.col("count") > ROWS_PER_SALT)
    return [
        row.value_hash
        for row in counts.orderBy(F.desc("count"), "value_hash")
        .limit(MAX_HOT_BLOCKS)
        .collect()
    ]


def _dictionary_encode(values: DataFrame, hot_hashes: list[int]) -> DataFrame:
    """Replace each ``value`` with an integer id (``name``): the ``row + position`` of its first occurrence.

    Values are sorted once. The hash only speeds up comparisons and identifies hot values, which would skew a single
    task; those are partially aggregated before the shuffle, and their ids are broadcast back to the rows.
    """
    is_hot = F.expr(
        f"value_hash IN ({', '.join(map(str, hot_hashes))})" if hot_hashes else "false"
    )
    first_index = F.expr("min(row + position)")
    cold = values.filter(~is_hot).withColumn(
        "name", first_index.over(Window.partitionBy("value_hash", "value"))
    )
    hot_ids = values.filter(is_hot).groupBy("value").agg(first_index.alias("name"))
    hot = values.filter(is_hot).join(F.broadcast(hot_ids), "value")
    return cold.unionByName(hot).select("row", "position", "width", "name")
