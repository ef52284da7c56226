"""Test the reports on the sample documents using production settings."""

import math
import os
from collections import Counter
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starloom.llm import expected_sql, queries
from starloom.llm.__main__ import main
from tests.llm.corpora import as_multiset, ascii_lower, split_words


@pytest.fixture(scope="module")
def folder(tables_named):
    return tables_named("sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    "report, sql",
    [
        pytest.param(
            queries.license_report, expected_sql.LICENSE_PHRASES, id="licenses"
        ),
        pytest.param(
            queries.quality_report, expected_sql.TEXT_STATISTICS, id="quality"
        ),
        pytest.param(
            queries.repeated_passage_report,
            expected_sql.REPEATED_PASSAGES,
            id="passages",
        ),
        pytest.param(
            queries.near_duplicate_report,
            expected_sql.NEAR_DUPLICATE_GROUPS,
            id="near_duplicates",
        ),
    ],
)
def test_report_matches_reference_sql_on_selected_columns(spark, folder, report, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = conn.sql(sql)
        assert as_multiset(
            report(spark, folder).select(expected.columns)
        ) == as_multiset(expected.fetchall())


def test_cleaned_text_changes_only_when_passages_are_removed(spark, folder, texts):
    for row in queries.repeated_passage_report(spark, folder).collect():
        assert (row.text == texts[row.doc_id]) == (row.n_removed == 0)
        assert row.removed_share * row.n_bytes == pytest.approx(row.n_removed)
        assert (
            "\ufffd" in row.text
            or sha256(row.text.encode()).hexdigest() == row.kept_sha256
        )


def test_mixture_allocates_150_percent_of_corpus_words(spark, folder, texts):
    mixed_pdf = queries.source_mix_report(spark, folder).toPandas()
    assert dict(zip(mixed_pdf.doc_id, mixed_pdf["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert (mixed_pdf.taken <= 2 * mixed_pdf["size"]).all()
    by_source = mixed_pdf.groupby("source", dropna=False)
    assert by_source.target.first().sum() == pytest.approx(
        1.5 * mixed_pdf["size"].sum()
    )
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_unigram_baseline_trains_on_six_sevenths_of_doc_ids(spark, folder, texts):
    tokens = {
        doc_id: [*split_words(ascii_lower(text)), None]
        for doc_id, text in texts.items()
    }
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    scored_rows = queries.language_model_report(spark, folder).collect()
    assert sorted(row.doc_id for row in scored_rows) == sorted(texts)
    for row in scored_rows:
        train_counts = [counts[token] for token in tokens[row.doc_id]]
        assert tuple(row[1:5]) == (
            row.doc_id in held_out,
            len(train_counts),
            np.count_nonzero(train_counts),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in train_counts)
        )
        assert -math.inf < row.score < 0


def test_sequences_contain_every_token_once_without_gaps(spark, folder, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    )
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    pieces = (
        queries.packing_report(spark, folder)
        .toPandas()
        .sort_values(["doc_id", "piece"])
    )
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        pieces.groupby("doc_id").length.cumsum() == pieces.start + pieces.length
    ).all()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == crc32(
            np.array(
                ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
                "<u4",
            )
        )
    sorted_pieces = pieces.sort_values("offset")
    end_offsets = sorted_pieces.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets == sorted_pieces.offset + sorted_pieces.length
    ).all() and end_offsets.max() <= 2048


def test_cli_passes_options_to_report(spark, folder, texts, tmp_path):
    main(
        ["shard_report", folder, "--shards", "3", "--result-dir", f"{tmp_path}/shards"]
    )
    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert as_multiset(shards_df.select("doc_id", "size", "text_crc32")) == as_multiset(
        expected
    )
    assert as_multiset(shards_df.select("shard").distinct()) == as_multiset(
        [[0], [1], [2]]
    )
