"""End-to-end tests that each pipeline stage takes effect and that every job handles empty input."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, product

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from linefill.llm import queries
from linefill.llm.tokens import TOKEN_DTYPE
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    make_documents_df,
    mutate_text,
    random_text,
    tokenizer_path,
    unpack_sequence,
)

JOBS = (
    corpus_pipeline.run,
    queries.substring_dedup,
    queries.source_mixing,
    queries.language_id,
    queries.sharding,
    queries.quality_rules,
    queries.warc_round_trip,
    queries.html_extraction,
    queries.token_counts,
    queries.embedding_whitening,
    queries.vector_codes,
)


def test_each_stage_drops_expected_rows_and_the_rest_are_packed(
    spark, tmp_path, monkeypatch
):
    def spy_on_stage(stage):
        def wrapper(session, docs_df, input_dir):
            assert docs_df.columns == input_df.columns
            stage_inputs.append(collect_multiset(docs_df, "doc_id", "text"))
            return stage(session, docs_df, input_dir)

        return wrapper

    clean = {doc_id: random_text(doc_id, 200) for doc_id in range(100)}
    low_quality = {
        100: "too short",
        101: "again and again " * 50,
        102: random_text(7, 200).replace(" ", " | "),
    }
    duplicates = {110: clean[1], 111: mutate_text(clean[2], 0, 2)}
    rows = [
        (doc_id, text, f"source {doc_id % 3}")
        for doc_id, text in (clean | low_quality | duplicates).items()
    ]
    input_df = make_documents_df(spark, rows + EDGE_CASE_ROWS, "source")
    stage_inputs = []
    input_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(60).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    sequences = corpus_pipeline.run(spark, str(tmp_path)).collect()

    raw, filtered, exact_deduped, near_deduped, mixed = stage_inputs
    assert {doc_id for doc_id, _ in raw - filtered} == {
        100,
        101,
        102,
        9001,
        9002,
        9003,
        9004,
        None,
    }
    assert set(filtered - exact_deduped) == {
        (1, clean[1]),
        (9006, random_text(902, 80)),
        (None, random_text(903, 80)),
    }
    assert set(exact_deduped - near_deduped) == {(111, duplicates[111])}
    assert set(mixed) <= set(near_deduped) and set(mixed.values()) == {1, 2}

    encode = Tokenizer.from_file(tokenizer_path()).encode
    expected = Counter()
    for (doc_id, text), num_copies in mixed.items():
        pieces = batched(
            [*encode(text, add_special_tokens=False).ids, queries.EOS_TOKEN_ID],
            queries.SEQUENCE_TOKENS,
        )
        for (piece_index, ids), copy_index in product(
            enumerate(pieces), range(num_copies)
        ):
            expected[
                doc_id, copy_index, piece_index, np.array(ids, TOKEN_DTYPE).tobytes()
            ] += 1
    assert (
        Counter(piece for sequence in sequences for piece in unpack_sequence(sequence))
        == expected
    )
    assert all(
        len({ids for *_, ids in unpack_sequence(sequence)}) == len(sequence.lengths)
        for sequence in sequences
    )


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS, "source")
    raw = Counter(EDGE_CASE_ROWS)
    with ThreadPoolExecutor(4) as pool:
        *stage_outputs, sequences = pool.map(
            lambda stage: stage[1](spark, docs_df, "").collect(),
            corpus_pipeline.STAGES[1:],
        )
    exact_deduped, near_deduped, mixed = (
        Counter((row.doc_id, row.text) for row in output) for output in stage_outputs
    )
    duplicates = Counter([(9006, random_text(902, 80)), (None, random_text(903, 80))])
    assert exact_deduped == raw - duplicates - Counter([(9001, None), (None, None)])
    assert near_deduped == raw - duplicates
    assert raw <= mixed <= raw + raw and mixed[9006, random_text(902, 80)] % 2 == 0
    packed_doc_ids = (
        doc_id
        for sequence in sequences
        for doc_id, _, piece_index, _ in unpack_sequence(sequence)
        if piece_index == 0
    )
    assert Counter(packed_doc_ids) == Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)


def test_empty_input_produces_empty_output(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), JOBS))
