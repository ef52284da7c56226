"""Test the pipeline stages end to end, and every report on empty tables."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import queries
from starloom.llm.packing import assemble_sequences
from starloom.llm.subwords import Vocabulary
from starloom.sources.scratch import materialize
from tests.llm.corpora import as_multiset, edited, edge_case_rows, generate_text, table

REPORTS = [report for name, report in vars(queries).items() if name.endswith("_report")]


def decode_documents(sequences):
    """Yield (doc_id, text) for every document copy, decoded using only the packed sequences."""
    tokenizer = Tokenizer.from_str(Vocabulary(queries.VOCABULARY).definition)
    pieces_by_copy = defaultdict(dict)
    for sequence in sequences:
        piece_tokens = np.split(
            np.frombuffer(sequence.ids, "<u4"),
            [piece.offset for piece in sequence.pieces[1:]],
        )
        for piece, ids in zip(sequence.pieces, piece_tokens):
            pieces_by_copy[piece.doc_id, piece.copy][piece.piece] = ids.tolist()
    for (doc_id, _), pieces in pieces_by_copy.items():
        *ids, end_id = [
            token for piece_index in range(len(pieces)) for token in pieces[piece_index]
        ]
        assert end_id == queries.END_OF_DOCUMENT_ID
        yield doc_id, tokenizer.decode(ids)


def test_each_stage_transforms_previous_stage_output(spark):
    rng = Random(13)
    clean_rows = [
        (doc_id, generate_text(rng, 200), "en", f"source {doc_id % 4}")
        for doc_id in range(80)
    ]
    low_quality_text, duplicate_text, near_duplicate_base = (
        clean_rows[0][1].replace(" ", " ### "),
        clean_rows[1][1].replace(" ", "  "),
        clean_rows[2][1],
    )
    docs = table(
        spark,
        [
            *clean_rows,
            (100, low_quality_text),
            (101, duplicate_text),
            (102, edited(rng, near_duplicate_base, 1)),
            *edge_case_rows(3000),
        ],
    )
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "unused")))
    *document_dfs, packed_df = results
    assert all(df.dtypes == docs.dtypes for df in document_dfs)

    input_ids, quality_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        as_multiset(df.select("doc_id")) for df in document_dfs
    )
    assert input_ids - quality_ids == as_multiset(
        [doc_id] for doc_id in (100, 9001, 9002, 9003, 9004, 9005, 9007, None)
    )
    assert quality_ids - exact_dedup_ids == as_multiset([[101], [9008], [None]])
    assert exact_dedup_ids - near_dedup_ids == as_multiset([[102]])
    assert (
        mixed_ids.keys() <= near_dedup_ids.keys()
        and mixed_ids.total() > near_dedup_ids.total()
    )
    assert as_multiset(packed_df.filter("piece = 0").select("doc_id")) == mixed_ids
    assert as_multiset(
        decode_documents(assemble_sequences(packed_df).collect())
    ) == as_multiset(document_dfs[-1].select("doc_id", "text"))


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    table(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.range(0).selectExpr("id AS doc_id", "0 AS toxic").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    spark.range(0).selectExpr("id AS item_id", "'' AS text").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "job", [*REPORTS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_tables_produce_empty_results(spark, empty_corpus, job):
    result = job(spark, empty_corpus)
    assert result.columns[0] == "doc_id"
    assert result.collect() == []
