"""Test the filtered containment join against a brute-force comparison of all blocks and templates."""

import re
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest

from starloom.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from starloom.llm.licenses import LICENSE_WORD_PATTERN, scan_licenses
from starloom.llm.queries import license_report
from tests.llm.corpora import (
    as_multiset,
    edited,
    ascii_lower,
    edge_case_rows,
    generate_text,
    table,
)

CONTEXT_WINDOW = 24


def tokens(text):
    return re.findall(LICENSE_WORD_PATTERN, ascii_lower(text))


def reference_license_matches(text, threshold):
    words = tokens(text)
    template_bigrams = [set(pairwise(tokens(template.text))) for template in TEMPLATES]
    phrases = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    notices = [
        (start, template_index)
        for start in range(0, max(len(words) - CONTEXT_WINDOW, 1), CONTEXT_WINDOW)
        for template_index, bigrams in enumerate(template_bigrams)
        if len(bigrams & set(pairwise(words[start : start + 2 * CONTEXT_WINDOW + 1])))
        >= Fraction(str(threshold)) * len(bigrams)
    ]
    return len(words), tuple(phrases), tuple(notices)


def test_every_template_fits_in_context_window():
    assert max(len(tokens(template.text)) for template in TEMPLATES) <= CONTEXT_WINDOW


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = Random(3)
    notices = [
        edited(rng, template.text, num_edits)
        for template in TEMPLATES
        for num_edits in (0, 1, 2, 3)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 60))} {notice} {generate_text(rng, 30)}"
        for notice in notices
    ]
    rows = [
        *enumerate(
            [
                *texts,
                "cc by nc CC-BY-NC",
                "acc by nc",
                "cc by ncé",
                "under\nthe MIT_license",
            ]
        ),
        *edge_case_rows(),
    ]
    actual = [
        (
            doc_id,
            size,
            tuple(map(tuple, phrases)),
            tuple(sorted((match.word, match.template) for match in matches)),
        )
        for doc_id, size, phrases, matches in scan_licenses(
            table(spark, rows), threshold=threshold
        ).collect()
    ]
    assert as_multiset(actual) == as_multiset(
        (row[0], *reference_license_matches(row[1], threshold)) for row in rows
    )


def test_report_selects_best_match_among_similar_notices(spark, tmp_path):
    filler = "word " * 120
    texts = [
        "Licensed under the GNU General\nPublic License, version 2.",
        "It is licensed under the GNU Lesser General Public License, version 3.",
        f"Licensed under CC BY-NC 4.0. {filler} Licensed under a Creative Commons Attribution 4.0 International License",
        f"See: Apache License Version 2 {filler} under the MIT license",
        "No licence at all.",
        None,
        "We reserved a table for all who came to talk about voting rights.",
        "The MIT team released a study of drivers under 21 who hold a license.",
        "Licensed under the GNU General Public License, version 3. See section 2.",
    ]
    table(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    assert [
        tuple(row)[2:]
        for row in license_report(spark, str(tmp_path)).orderBy("doc_id").collect()
    ] == [
        (0, None, None, "", "gpl-2", 1.0),
        (0, None, None, "", "lgpl-3", 1.0),
        (1, 2, 2, "cc-by-nc", "cc-by,cc-by-nc", 1.0),
        (2, 1, 125, "apache-2,mit", "apache-2,mit", 1.0),
        *[(0, None, None, "", "", 0.0)] * 4,
        (0, None, None, "", "gpl-3", 1.0),
    ]


def test_detects_full_license_text_at_any_offset(spark):
    rng = Random(8)
    # Both the license and the surrounding text are synthetic.
    long_template = LicenseTemplate("long", "long", generate_text(rng, 900))
    notices = f"{edited(rng, long_template.text, 20)} All rights reserved"
    texts = [
        f"{generate_text(rng, prefix_length)} {notices}"
        for prefix_length in (0, 1500, 400_000)
    ]
    docs = table(
        spark,
        list(enumerate([*texts, long_template.text[: len(long_template.text) // 2]])),
    )
    scanned_rows = scan_licenses(docs, [*TEMPLATES, long_template]).collect()
    labels_by_doc = {
        row.doc_id: {notice.label for notice in row.notices} for row in scanned_rows
    }
    assert labels_by_doc == {
        **dict.fromkeys(range(3), {"long", "all-rights-reserved"}),
        3: set(),
    }
