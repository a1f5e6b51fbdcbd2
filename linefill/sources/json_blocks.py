"""Parse JSON objects containing one huge array of objects in blocks, so that no task holds an entire document.

A prefix scan over the byte ranges determines each range's starting depth and whether it starts inside a string. The
document is then split before objects in its top-level arrays. Each block is wrapped into a standalone document, with a
sentinel replacing the missing content, and passed to Spark's strict parser. The document is valid if and only if all of
its blocks are.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from linefill.functions.json_values import parse_json_strict
from linefill.operators.keys import with_group_aggregates
from linefill.operators.ordered import with_exclusive_running_sum, run_state_machine
from linefill.operators.projection import with_columns_once
from linefill.sources.byte_ranges import RANGES_PER_SPLIT, assemble_blocks
from linefill.storage.scratch import materialize

# Prefixes that put the scanner in each possible start state: outside a string, inside one, or right after a backslash.
_STATE_PREFIXES = (b"", b'"', b'"\\')
_SCAN_RESULTS_TYPE = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("exit", "rise", "cut", "cut_depth")])
)
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_COMMA_BEFORE_OBJECT = re.compile(rb",\s*+\{")
_DEPTH_DELTAS = np.array(
    [(byte in b"[{") - (byte in b"]}") for byte in range(256)], np.int8
)


def read_in_blocks(
    ranges: DataFrame, key: str, string_fields: Sequence[str], array_field: str
) -> DataFrame:
    """Parse JSON documents from their byte ranges into one row per ``key`` and ``block_no``.

    Each row has the block's slice of ``array_field``, that slice's offset ``items_before``, and the document's
    ``string_fields``. All JSON fields are null in every block of a document that ``parse_json_strict`` would reject.
    """
    scan_options = {"by": key, "stretch": RANGES_PER_SPLIT}
    scan_results = materialize(
        ranges.select(key, "range_no", _scan_ranges("bytes").alias("readings"))
    )
    resolved = materialize(
        run_state_machine(scan_results, position="range_no", **scan_options).select(
            "*", "reading.*"
        )
    )
    boundaries = with_exclusive_running_sum(
        resolved, "rise", "depth", position="range_no", **scan_options
    ).selectExpr(key, "range_no", "IF(depth + cut_depth = 2, cut, NULL) AS cut")
    blocks = materialize(
        _parse_blocks(
            assemble_blocks(ranges, boundaries, key), key, string_fields, array_field
        )
    )

    # For duplicate keys, the last value wins. The array spans from the last block that opens it to the next that closes it.
    field_aggs = (
        f"max_by(own_{name}, block_no) FILTER (WHERE NOT own_{name} <=> mark) AS {name}"
        for name in string_fields
    )
    block_stats = with_group_aggregates(
        blocks.drop("own_items"),
        [key],
        *field_aggs,
        "bool_and(is_valid) AS is_whole",
        "max(struct(block_no, has_list)) FILTER (WHERE begins_list) AS first",
    )
    last_block_agg = (
        "min(block_no) FILTER (WHERE ends_list AND block_no >= first.block_no) AS last"
    )
    block_stats = (
        with_group_aggregates(block_stats, [key], last_block_agg)
        .selectExpr("*", "block_no BETWEEN first.block_no AND last AS in_list")
        .selectExpr("*", "IF(in_list, own_count, 0) AS count")
    )
    block_metadata = with_exclusive_running_sum(
        block_stats, "count", "items_before", position="block_no", **scan_options
    ).selectExpr(
        key,
        "block_no",
        "items_before",
        "IF(is_whole AND first.has_list, count, NULL) AS count",
        *(f"IF(is_whole, {name}, NULL) AS {name}" for name in string_fields),
    )
    joined = blocks.select(key, "block_no", "own_items").join(
        materialize(block_metadata), [key, "block_no"]
    )
    return joined.selectExpr(
        key,
        "block_no",
        "items_before",
        *string_fields,
        f"slice(own_items, 1, count) AS {array_field}",
    )


def _parse_blocks(
    blocks: DataFrame, key: str, string_fields: Sequence[str], array_field: str
) -> DataFrame:
    """Parse each block independently. The sentinel (``mark``) is the block's own hash, so it won't occur in its text."""
    sentinel = F.xxhash64("text").cast("string")
    prefix_template = (
        "{"
        + "".join(f'"{name}":"%1$s",' for name in string_fields)
        + f'"{array_field}":["%1$s"'
    )
    wrapped_text = F.concat(
        F.when(F.col("block_no") == 0, "").otherwise(
            F.format_string(prefix_template, sentinel)
        ),
        "text",
        F.when(F.col("is_last"), "").otherwise(F.format_string(',"%s"]}', sentinel)),
    )
    schema = (
        "".join(f"{name} string, " for name in string_fields)
        + f"{array_field} array<string>"
    )
    wrapped_blocks = with_columns_once(blocks, {"mark": sentinel, "text": wrapped_text})
    return (
        with_columns_once(
            wrapped_blocks, {"document": parse_json_strict("text", schema)}
        )
        .selectExpr(
            key,
            "block_no",
            "mark",
            *(f"document.{name} AS own_{name}" for name in string_fields),
            "document IS NOT NULL AS is_valid",
            f"document.{array_field} IS NOT NULL AS has_list",
            f"NOT get(document.{array_field}, 0) <=> mark AS begins_list",
            f"NOT try_element_at(document.{array_field}, -1) <=> mark AS ends_list",
            f"coalesce(array_remove(document.{array_field}, mark), array()) AS own_items",
        )
        .selectExpr("*", "size(own_items) AS own_count")
    )


@F.arrow_udf(from_arrow_type(_SCAN_RESULTS_TYPE))
def _scan_ranges(ranges: pa.Array) -> pa.Array:
    return pa.array(
        [
            [_scan_range(prefix, data.as_py()) for prefix in _STATE_PREFIXES]
            for data in ranges
        ],
        _SCAN_RESULTS_TYPE,
    )


def _scan_range(prefix: bytes, data: bytes) -> tuple[int, int, int | None, int | None]:
    """Return a range's exit state, net depth change, and the offset and depth of its shallowest comma before an object."""
    text = _ESCAPE.sub(b"__", prefix + data)
    byte_values = np.frombuffer(text, np.uint8)
    in_string = np.logical_xor.accumulate(byte_values == ord('"'))
    depths = np.cumsum(_DEPTH_DELTAS[byte_values] * ~in_string)
    exit_state = 1 + text.endswith(b"\\") if in_string[-1] else 0
    comma_offsets = (match.start() for match in _COMMA_BEFORE_OBJECT.finditer(text))
    if (
        boundary := min(
            (offset for offset in comma_offsets if not in_string[offset]),
            key=depths.__getitem__,
            default=None,
        )
    ) is None:
        return exit_state, depths[-1], None, None
    return exit_state, depths[-1], boundary - len(prefix), depths[boundary]
