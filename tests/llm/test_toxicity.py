"""Tests for text normalization, lexicon matching and lexicon learning. All insults and obfuscations are synthetic."""

import re
from dataclasses import replace
from random import Random

import pytest

from starloom.llm.corpus import read_corpus
from starloom.llm.lexicon import Lexicon, LexiconMatcher, normalize_text
from starloom.llm.queries import TOXICITY_THRESHOLD, toxicity_report
from starloom.llm.toxicity import learn_lexicon, score_toxicity
from tests.llm.corpora import as_multiset, edge_case_rows, generate_text, table
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!!",
        "1d10t",
        "id!o7",
        "ídïöt",
        "idiot$$$",
        "idi\N{CYRILLIC SMALL LETTER O}t",
        "id\N{ZERO WIDTH SPACE}iot",
        "\N{FULLWIDTH LATIN SMALL LETTER I}diot",
    ],
)
def test_obfuscated_spellings_normalize_to_plain_word(disguise):
    assert normalize_text(disguise).replace("1", "i") == " idiot "
    assert LexiconMatcher(Lexicon.of()).hits(normalize_text(disguise)) == [
        (1.0, " idiot ")
    ]


def test_numbers_are_preserved_and_digit_one_matches_i_or_l():
    assert normalize_text("room 455") == " room 455 "
    matcher = LexiconMatcher(
        Lexicon.of({"loser": 0.7, "fail": 0.5, "fall": 0.1, "mail": 0.3, "ill": 0.2})
    )
    assert matcher.hits(normalize_text("1oser fa11 111")) == [
        (0.7, " loser "),
        (0.5, " fail "),
    ]
    assert matcher.hits(normalize_text("fall mall fail")) == [
        (0.1, " fall "),
        (0.5, " fail "),
    ]


def test_entries_match_whole_words_or_stems_outside_exceptions():
    lexicon = Lexicon(
        {" scum ": 1.0, " grob": 0.5, " grobs ": 0.8}, frozenset([" pond scum "])
    )
    hits = LexiconMatcher(lexicon).hits(
        normalize_text("Pond scum, scum scum! Scummy grobs and grobbers; no ungrob.")
    )
    assert hits == [(1.0, " scum "), (1.0, " scum "), (0.8, " grobs "), (0.5, " grob")]
    assert LexiconMatcher(Lexicon({}, frozenset())).hits(normalize_text("scum")) == []
    assert (
        LexiconMatcher(Lexicon.of()).hits(
            normalize_text("Both garbage collectors and trash cans")
        )
        == []
    )


def test_scores_decrease_with_length_and_edge_case_rows_score_zero(spark):
    insult = "You stup1d m0ron."
    rows = [
        (1, insult),
        (2, f"{generate_text(Random(1), 9000)} {insult}"),
        (3, "The trash can is idiot-proof."),
        *edge_case_rows(),
    ]
    scored_rows = score_toxicity(table(spark, rows), Lexicon.of()).collect()
    scores = {row.doc_id: row.score for row in scored_rows if row.score}
    assert as_multiset([row.doc_id] for row in scored_rows) == as_multiset(
        row[:1] for row in rows
    )
    assert scores.keys() == {1, 2}
    assert 1 > scores[1] > TOXICITY_THRESHOLD > scores[2]


def test_learning_adds_new_stems_and_overrides_seed_words(spark, any_size):
    rng = Random(4)
    slurs = [
        (
            " ".join(f"qwarx{generate_text(rng, 1)}" for _ in range(4))
            if i % 8 == 0
            else ""
        )
        for i in range(240)
    ]
    rows = [
        (i, f"{generate_text(rng, 60)} {slur} clown") for i, slur in enumerate(slurs)
    ]
    label_rows = [(i, int(bool(slur))) for i, slur in enumerate(slurs)] + [
        (0, 1),
        (None, 1),
        (9001, None),
        (9008, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    lexicon = learn_lexicon(
        table(spark, rows + edge_case_rows()), labels_df, Lexicon.of()
    )
    unseen_df = table(
        spark,
        [
            (1, "such qwarxish qw4rxers"),
            (2, "clown clown clown"),
            (3, generate_text(rng, 80)),
        ],
    )
    assert [
        row.doc_id
        for row in score_toxicity(unseen_df, lexicon).collect()
        if row.score >= TOXICITY_THRESHOLD
    ] == [1]


def test_rare_word_is_learned_among_thousands_of_toxic_documents(spark):
    texts = ["zorvek"] * 11 + ["you qwarx"] * 6000 + ["thank you"] * 24_000
    docs_df = table(spark, list(enumerate(texts)))
    lexicon = learn_lexicon(
        docs_df,
        docs_df.selectExpr("doc_id", "int(text != 'thank you') AS toxic"),
        Lexicon.of(),
    )
    unseen_df = table(spark, [(1, "zorvek, zorvek!"), (2, "thank you")])
    assert [
        row.doc_id
        for row in score_toxicity(unseen_df, lexicon).collect()
        if row.score >= TOXICITY_THRESHOLD
    ] == [1]


def test_stem_weight_increases_with_frequency(spark):
    stem_counts = {"qwar": 5, "zorv": 6, "mubb": 20}
    toxic_text = " ".join(
        stem + suffix
        for stem, count in stem_counts.items()
        for suffix in "abcdefghijkmnopqrstu"[:count]
    )
    docs_df = table(spark, list(enumerate([toxic_text] * 2 + ["thank you"] * 20)))
    weights = (
        learn_lexicon(
            docs_df,
            docs_df.selectExpr("doc_id", "int(doc_id < 2) AS toxic"),
            Lexicon.of(),
        )
        .part(0)
        .weights
    )
    assert 0 < weights[" qwar"] < weights[" zorv"] < weights[" mubb"] < 1


def test_partitioned_lexicon_keeps_all_entries_and_matches_brute_force_scores(spark):
    rng = Random(5)
    slurs = [f"{generate_text(rng, 1)}x" for _ in range(30)] + [
        "idiot",
        "go to hell",
        "pond scum",
    ]
    rows = [
        (i, " ".join([generate_text(rng, 30), *rng.sample(slurs, 6 * (i % 4 == 0))]))
        for i in range(120)
    ]
    docs_df = table(spark, [*rows, rows[0], (None, rows[4][1]), (121, None)])
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id % 4 = 0) AS toxic")
    lexicon = learn_lexicon(docs_df, labels_df, Lexicon.of(), part_entries=30)
    full_lexicon = replace(lexicon, parts=1).part(0)
    assert lexicon.parts > 2 and len(full_lexicon.weights) > 60

    def score_brute_force(doc_id, text):
        normalized = normalize_text(text or "")
        spans = [
            match.span()
            for phrase in full_lexicon.exceptions
            for match in re.finditer(phrase, normalized)
        ]
        excluded_offsets = {i for span in spans for i in range(*span)}
        word_starts = [
            i
            for i in range(len(normalized) - 1)
            if normalized[i] == " " and i + 1 not in excluded_offsets
        ]
        weights_per_word = (
            [
                weight
                for entry, weight in full_lexicon.weights.items()
                if normalized.startswith(entry, i)
            ]
            for i in word_starts
        )
        hits = [max(weights) for weights in weights_per_word if weights]
        return {
            "doc_id": doc_id,
            "n_hits": len(hits),
            "density": sum(hits) / (1 + len(normalized.split()) / 500),
        }

    expected = [
        score_brute_force(*row) for row in docs_df.select("doc_id", "text").collect()
    ]
    assert_same_rows(
        score_toxicity(docs_df, lexicon).select("doc_id", "n_hits", "density"), expected
    )


def test_held_out_recall_and_precision_meet_thresholds(spark, tables_named):
    data_dir = tables_named("sf0.1")
    held_out_df = (
        toxicity_report(spark, data_dir)
        .filter("held_out")
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
    )
    confusion_matrix = as_multiset(held_out_df.select("toxic", "predicted"))
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tables_named, tmp_path):
    data_dir = tables_named("sf0.01")
    read_corpus(spark, data_dir).write.parquet(f"{tmp_path}/documents.parquet")
    flipped_label_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert as_multiset(toxicity_report(spark, str(tmp_path))) == as_multiset(
        toxicity_report(spark, data_dir)
    )
