"""Test that reading a file in byte ranges matches reading it whole. The malformed files are synthetic."""

import json
import tracemalloc
from collections import Counter
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest
from linefill.operators.ordered import with_exclusive_running_sum, run_state_machine
from linefill.sources.byte_ranges import RANGE_BYTES_KEY, WHOLE_FILE_BYTES_KEY
from linefill.sources.geojson import first_block_per_layer, open_layers
from linefill.storage.scratch import materialize
from tests.building import point
from tests.comparing import collect_by_key, collect_tuples


@pytest.fixture
def in_ranges_of(spark):
    def create_session(range_bytes):
        session = spark.newSession()
        session.conf.set(WHOLE_FILE_BYTES_KEY, range_bytes)
        session.conf.set(RANGE_BYTES_KEY, range_bytes)
        return session

    return create_session


def test_state_and_running_sum_carry_across_chunks(spark):
    rng, rows, expected = Random(0), [], {}
    for group in (1, 2):
        transition_tables = [
            (
                [rng.randrange(3) for _ in range(3)]
                if n % 9 == 0
                else rng.sample(range(3), 3)
            )
            for n in range(50)
        ]
        states = list(
            accumulate(
                transition_tables,
                lambda state, transitions: transitions[state],
                initial=0,
            )
        )
        rows += [
            (group, n, [(state,) for state in transitions])
            for n, transitions in enumerate(transition_tables)
        ]
        expected |= {
            100 * group + n: (states[n + 1], sum(states[: n + 1])) for n in range(50)
        }
    input_df = spark.createDataFrame(
        rows, "file int, place long, readings array<struct<exit int>>"
    )
    ordering_kwargs = {"by": "file", "position": "place", "stretch": 4}
    states_df = run_state_machine(input_df, **ordering_kwargs).select(
        "*", "reading.exit"
    )
    assert (
        collect_by_key(
            with_exclusive_running_sum(states_df, "exit", "before", **ordering_kwargs),
            "100 * file + place",
            "exit",
            "before",
        )
        == expected
    )


@pytest.mark.parametrize("range_bytes", [5, 64])
def test_geojson_byte_range_read_matches_whole_file_read(
    spark, in_ranges_of, range_bytes
):
    def read_layers(session):
        blocks_df = materialize(open_layers(session.createDataFrame(layers)))
        features_df = blocks_df.selectExpr("*", "posexplode(features)").selectExpr(
            "layer_id", "features_before + pos", "col"
        )
        layer_metadata = collect_by_key(
            first_block_per_layer(blocks_df),
            "layer_id",
            "source_crs",
            "features IS NULL",
        )
        return blocks_df.count(), layer_metadata, Counter(collect_tuples(features_df))

    rng = Random(range_bytes)
    notes = ['},{"a":[', "\\", '\\"', "]}", "é😀", ""]
    features = [
        {"properties": {"NOTE": note, "list": [{}, {}]}, "geometry": point(1, 2)}
        for note in notes
    ] + [None, 7]
    members = {
        "type": "FeatureCollection",
        "features": features,
        "crs": {"properties": {"name": "X"}},
        "n": [{}] * 9,
    }
    docs = [
        json.dumps(
            dict(rng.sample(list(members.items()), 4)), indent=rng.choice([None, 0])
        )
        for _ in range(24)
    ]
    for doc in docs[:20] * 5:
        offset = rng.randrange(len(doc))
        suffix = rng.choice([doc[offset + 1 :]] * 4 + [""])
        docs.append(
            doc[:offset] + rng.choice(["", '"', "\\", "[", "}", ",{}"]) + suffix
        )
    duplicate_members = [
        '"features":null',
        '"features":[{"a":1},{"a":2},{"a":3}]',
        '"features":{}',
        '"type":null',
        '"crs":null',
    ]
    docs += [f"{docs[0][:-1]},{member}}}" for member in duplicate_members]
    docs += [
        None,
        "",
        f"{docs[0]},{docs[0]}",
        f"[{docs[0]}]",
        docs[0].replace("features", "feat\\u0075res"),
    ]
    layers = pa.table({"layer_id": range(len(docs)), "geojson": docs})
    (whole_block_count, *whole_result), (range_block_count, *range_result) = (
        read_layers(spark),
        read_layers(in_ranges_of(range_bytes)),
    )
    assert range_result == whole_result and range_block_count > 3 * whole_block_count


def make_shared_strings_sheet(count):
    rows = "".join(
        f'<row><c t="s"><v>{i}</v></c><c><v>{i}</v></c></row>' for i in range(count)
    )
    return rows, "".join(f"<si><t>text {i}</t></si>" for i in range(count))
