"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the schema of ``docs``, including extra columns of any name. Null text is treated
as empty, text is never truncated, and empty input produces empty output.

Run with ``python corpus_pipeline.py INPUT_DIR RESULT_DIR`` or ``spark-submit``. The output has
one row per sequence, with token ids encoded as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.corpus import read_corpus
from starloom.llm.exact_dedup import drop_exact_duplicates
from starloom.llm.minhash import MinHashConfig
from starloom.llm.mixing import mix_sources
from starloom.llm.near_dedup import drop_near_duplicates
from starloom.llm.packing import assemble_sequences, pack_documents
from starloom.llm.quality import drop_low_quality
from starloom.llm.queries import (
    END_OF_DOCUMENT_ID,
    SEQUENCE_LENGTH,
    TRAINING_MIXTURE,
    VOCABULARY,
)
from starloom.llm.subwords import Vocabulary
from starloom.session import build_session
from starloom.sources.scratch import materialize, release_materialized


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty, short and repetitive texts and statistical outliers. Duplicate rows are kept or dropped together."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the row with the lowest id (nulls last)."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each near-duplicate cluster. Texts with no words are kept."""
    return drop_near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample each source, including null, to its target weight. Rows keep their ids and appear at most twice."""
    return mix_sources(docs, TRAINING_MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenized chunks of every row, including duplicates, into sequences of at most 2,048 tokens."""
    return pack_documents(
        docs, Vocabulary(VOCABULARY), SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("input_dir", help="the folder that holds documents.parquet")
    parser.add_argument("result_dir", help="a new folder for the sequences as Parquet")
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.input_dir)).write.parquet(
        options.result_dir
    )
