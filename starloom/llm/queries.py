"""Reports that run each corpus operator with production settings on an input directory's ``documents``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    crc32,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sha2,
    size,
    when,
)

from starloom.llm.alignment import align_tokenizers
from starloom.llm.byte_bpe import compile_merges, round_trip
from starloom.llm.corpus import in_fold, read_corpus, text_or_empty
from starloom.llm.exact_dedup import exact_duplicate_groups
from starloom.llm.language_model import score_with_attention
from starloom.llm.lexicon import Lexicon
from starloom.llm.licenses import scan_licenses
from starloom.llm.minhash import MinHashConfig
from starloom.llm.mixing import MixtureConfig, count_copies
from starloom.llm.near_dedup import near_duplicate_groups
from starloom.llm.packing import pack_pieces, tokenize_into_pieces
from starloom.llm.quality import evaluate_quality
from starloom.llm.resampling import HashedNgramFeatures, rank_by_importance
from starloom.llm.sharding import assign_shards
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.subwords import Vocabulary
from starloom.llm.toxicity import learn_lexicon, score_toxicity
from starloom.llm.unigram import score_with_unigrams
from starloom.operators.rows import select_as

TRAINING_MIXTURE = MixtureConfig(weights=(3, 1, 2), budget=1.5, max_copies=2)
TOXICITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0
VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_VOCABULARY = "piece_bpe_32k.model"


def license_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's licences, as detected by exact phrases and by similar notices.

    ``base_labels`` uses exact phrase matches only; ``labels`` uses both. The score is 1 if a phrase
    matches, otherwise the highest notice containment, or 0 if nothing matches.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    best_notices = F.filter("notices", lambda notice: notice["best"])
    return select_as(
        scan_licenses(read_corpus(spark, input_dir)),
        "doc_id",
        "n_words",
        n_base=size("phrases").cast("bigint"),
        first_word=array_min("phrases.word"),
        last_word=array_max("phrases.word"),
        base_labels=format_labels(col("phrases.label")),
        labels=format_labels(concat("phrases.label", best_notices["label"])),
        score=greatest(
            (size("phrases") > 0).cast("double"), array_max("notices.containment")
        ),
    )


def toxicity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from ``labels``, holding out a quarter of the IDs."""
    docs = read_corpus(spark, input_dir)
    held_out = in_fold(4, 2)
    lexicon = learn_lexicon(
        docs, read_corpus(spark, input_dir, "labels").filter(~held_out), Lexicon.of()
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    scored = score_toxicity(docs, lexicon)
    return select_as(
        scored,
        "doc_id",
        held_out=held_out,
        score="score",
        predicted=predicted,
        n_hits="n_hits",
    )


def source_mix_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mixture, along with its source's target."""
    copy_counts = count_copies(read_corpus(spark, input_dir), TRAINING_MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return copy_counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the heuristic checks and the outlier test."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluate_quality(read_corpus(spark, input_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def repeated_passage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each document is in repeated 400-byte substrings, plus the remaining text and its SHA-256.

    In the remaining ``text``, a partially removed multi-byte character is replaced with U+FFFD.
    """
    removed_bytes = col("n_bytes") - length("kept")
    return select_as(
        remove_repeated_passages(read_corpus(spark, input_dir), min_bytes=400),
        "doc_id",
        "n_bytes",
        n_removed=removed_bytes,
        n_spans=size("spans").cast("bigint"),
        kept_sha256=sha2("kept", 256),
        removed_share=removed_bytes / greatest("n_bytes", lit(1)),
        text=make_valid_utf8(col("kept").cast("string")),
    )


def near_duplicate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using two-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_groups(
        read_corpus(spark, input_dir), MinHashConfig(shingle_words=2, threshold=0.8)
    )


def exact_duplicate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, ignoring whitespace differences, and which member is kept."""
    return exact_duplicate_groups(read_corpus(spark, input_dir))


def language_model_report(
    spark: SparkSession, input_dir: str, vocabulary: str = MULTILINGUAL_VOCABULARY
) -> DataFrame:
    """Report each document's log probability under word unigram and self-attention models, holding out a seventh."""
    docs = read_corpus(spark, input_dir)
    held_out = in_fold(7, 2)
    baseline = score_with_unigrams(docs, held_out).dropDuplicates(["key"])
    scored = score_with_attention(docs, held_out, Vocabulary(vocabulary)).join(
        baseline, "key"
    )
    return scored.select(
        "key.doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def packing_report(
    spark: SparkSession, input_dir: str, vocabulary: str = VOCABULARY
) -> DataFrame:
    """Report the position of each document piece in the packed training sequences."""
    return sequence_layout(read_corpus(spark, input_dir), vocabulary)


def sequence_layout(docs: DataFrame, vocabulary: str = VOCABULARY) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token IDs."""
    pieces = tokenize_into_pieces(
        docs, Vocabulary(vocabulary), SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def shard_report(spark: SparkSession, input_dir: str, shards: int = 8) -> DataFrame:
    """Report each document's shard and slot. Shards are balanced by bytes, so adding one requires resharding."""
    return select_as(
        assign_shards(
            read_corpus(spark, input_dir),
            shards,
            payload=crc32(text_or_empty().cast("binary")),
        ),
        "doc_id",
        "size",
        text_crc32="payload",
        law=lit("bytes"),
        shard="shard",
        slot="slot",
        grown_shard=lit(None).cast("int"),
    )


def tokenizer_alignment_report(
    spark: SparkSession,
    input_dir: str,
    a_vocabulary: str = VOCABULARY,
    b_vocabulary: str = SENTENCEPIECE_VOCABULARY,
) -> DataFrame:
    """Report how two tokenizers align on each document and how common its aligned token pairs are in the corpus."""
    alignment = align_tokenizers(
        read_corpus(spark, input_dir), a_vocabulary, b_vocabulary
    )
    digest = when(col("groups") == "", "").otherwise(sha2("groups", 256))
    digests = select_as(alignment.groups(), "text_id", groups_sha256=digest)
    return alignment.per_document(
        alignment.measures(alignment.pair_counts()).join(digests, "text_id")
    )


def resampling_report(
    spark: SparkSession, input_dir: str, share: float = 0.1, seed: int = 2024
) -> DataFrame:
    """Report each document's unigram importance weight relative to ``benchmark``, and its rank if it is sampled."""
    docs = read_corpus(spark, input_dir)
    target = read_corpus(spark, input_dir, "benchmark")
    ranking = rank_by_importance(
        docs,
        target,
        share,
        HashedNgramFeatures(longest=1, buckets=10_000),
        min_words=20,
        seed=seed,
    )
    return ranking.select("key.doc_id", "n_features", "weight", "score", "rank")


def byte_bpe_report(
    spark: SparkSession, input_dir: str, vocabulary: str = MULTILINGUAL_VOCABULARY
) -> DataFrame:
    """Report each document's token count and the SHA-256 digests of its token IDs and decoded text."""
    return select_as(
        round_trip(read_corpus(spark, input_dir), compile_merges(vocabulary)),
        "doc_id",
        n_tokens=size("ids").cast("bigint"),
        ids_sha256=sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        decoded_sha256=sha2("text", 256),
    )
