"""License detection using an exact set-similarity join between text blocks and license templates.

Tokens are word bigrams, so a notice's words don't match when they are scattered across a text.
Each text is split into overlapping blocks of ``2 * stride`` tokens, one every ``stride``, so any passage
of up to ``stride`` words falls entirely within a block, regardless of line breaks. The stride is doubled
until the template fits. A block matches if it contains at least ``threshold`` of the template's distinct tokens.

The join follows Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
Tokens are ordered by ascending corpus frequency. Candidate pairs must pass a prefix filter (both
prefixes share a token), a length filter (enough tokens in total) and a positional filter (enough tokens
from the shared one onward). Overlap is computed only for those pairs; the filters have no false negatives.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starloom.llm.corpus import doc_id, lower_ascii, text_or_empty, extract_words
from starloom.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from starloom.operators.rows import union_all
from starloom.sources.scratch import materialize

# Matches runs of digits, lowercase letters and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_BLOCK_STRIDE = 24


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.85,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, and the position-sorted arrays ``phrases`` and ``notices`` for each row.

    ``phrases`` has a (``word``, ``label``) entry for each occurrence of a phrase. ``notices`` has a
    (``word``, ``label``, ``template``, ``containment``, ``best``) entry for each matching block and
    template. ``best`` is false if a template of the same family scores higher on this or an overlapping
    block, and true for all tied top scores. Word positions are zero-based. Null texts and texts with no
    words produce empty arrays. Duplicate rows and rows with null ids are scanned like any other.
    """
    if (
        not 0 < threshold <= 1
        or not templates
        or not all(_template_bigrams(template) for template in templates)
    ):
        raise ValueError(
            "A scan needs templates of two words or more, and a threshold above 0 and at most 1"
        )
    templates_by_stride: dict[int, dict[int, LicenseTemplate]] = defaultdict(dict)
    for template_id, template in enumerate(templates):
        templates_by_stride[
            MIN_BLOCK_STRIDE
            << ((len(_words(template.text)) - 1) // MIN_BLOCK_STRIDE).bit_length()
        ][template_id] = template

    words = col("words")
    scanned_df = materialize(
        docs.select(
            doc_id(),
            extract_words(lower_ascii(text_or_empty()), LICENSE_WORD_PATTERN).alias(
                "words"
            ),
        )
        .withColumn("spaced", array_join(words, " "))
        .select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            size(words).cast("bigint").alias("n_words"),
            _find_phrase_positions(words, col("spaced"), phrases).alias("phrases"),
            *[
                _tokenize_blocks(words, stride, group).alias(f"blocks_{stride}")
                for stride, group in templates_by_stride.items()
            ],
        )
    )

    def find_matches(stride: int) -> DataFrame:
        blocks_df = scanned_df.select(
            "row", posexplode(f"blocks_{stride}").alias("block", "tokens")
        )
        neighbor_window = (
            Window.partitionBy("row", "family").orderBy("block").rangeBetween(-1, 1)
        )
        score = 2 * col("overlap") - col("length")
        matches_df = _containment_join(
            blocks_df, templates_by_stride[stride], threshold
        ).repartition("row")
        word_offset = col("block").cast("bigint") * stride
        containment = col("overlap") / col("length")
        return matches_df.withColumns(
            {
                "word": word_offset,
                "containment": containment,
                "best": score == F.max(score).over(neighbor_window),
            }
        )

    sorted_notices = sort_array(
        collect_list(struct("word", "label", "template", "containment", "best"))
    )
    notices_df = (
        union_all(map(find_matches, templates_by_stride))
        .groupBy("row")
        .agg(sorted_notices.alias("notices"))
    )
    result_df = scanned_df.join(notices_df, "row", "left")
    return result_df.select(
        "doc_id", "n_words", "phrases", coalesce("notices", array()).alias("notices")
    )


def _words(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())


def _template_bigrams(*templates: LicenseTemplate) -> set[str]:
    return {
        "-".join(pair)
        for template in templates
        for pair in pairwise(_words(template.text))
    }


def _tokenize_blocks(
    words: Column, stride: int, templates: Mapping[int, LicenseTemplate]
) -> Column:
    """Return each block's distinct bigrams that occur in a template.

    Bigrams are built only at words that start a template bigram.
    """
    vocabulary = sorted(_template_bigrams(*templates.values()))
    first_words = sorted({token.partition("-")[0] for token in vocabulary})

    def extract_known_tokens(start: Column) -> Column:
        positions = F.filter(
            sequence(start, start + 2 * stride - 1),
            lambda i: get(words, i).isin(first_words),
        )
        tokens = transform(
            positions, lambda i: concat(get(words, i), lit("-"), get(words, i + 1))
        )
        return array_distinct(F.filter(tokens, lambda token: token.isin(vocabulary)))

    block_starts = sequence(
        lit(0), greatest(size(words) - stride - 1, lit(0)), lit(stride)
    )
    return transform(block_starts, extract_known_tokens)


def _word_array(words: Sequence[str]) -> Column:
    return split(lit(" ".join(words)), " ")


def _find_phrase_positions(
    words: Column, joined_words: Column, phrases: Mapping[str, str]
) -> Column:
    """Return the start position and label, as (word, label), of every phrase occurrence.

    A substring check skips the word-by-word search for texts that don't contain the phrase.
    """

    def find_occurrences(phrase: list[str], label: str) -> Column:
        starts = F.filter(
            sequence(lit(0), size(words) - 1),
            lambda start: F.slice(words, start + 1, len(phrase)) == _word_array(phrase),
        )
        labeled_starts = transform(
            starts, lambda start: struct(start.alias("word"), lit(label).alias("label"))
        )
        return when(joined_words.contains(" ".join(phrase)), labeled_starts).otherwise(
            array()
        )

    occurrences = concat(
        array(),
        *[find_occurrences(_words(phrase), label) for phrase, label in phrases.items()],
    )
    return sort_array(occurrences.cast("array<struct<word: bigint, label: string>>"))


def _containment_join(
    blocks_df: DataFrame, templates: Mapping[int, LicenseTemplate], threshold: float
) -> DataFrame:
    """Return each matching (row, block, template) once, with its ``overlap`` and the template's ``length``.

    Blocks contain only template tokens, so the template vocabulary bounds the size of the
    collected frequencies and the broadcast inverted index.
    """
    token_counts = dict(
        blocks_df.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    rarest_first = sorted(
        _template_bigrams(*templates.values()),
        key=lambda token: (token_counts.get(token, 0), token),
    )
    postings = []
    for template_id, template in templates.items():
        tokens = sorted(_template_bigrams(template), key=rarest_first.index)
        required_overlap = math.ceil(Fraction(str(threshold)) * len(tokens))
        postings.append(
            (
                template_id,
                template.label,
                template.family,
                tokens,
                len(tokens),
                required_overlap,
            )
        )
    index_df = _literal_table(
        blocks_df, postings, "template", "label", "family", "wanted", "length", "needed"
    )
    index_df = index_df.withColumn(
        "token", explode(F.slice("wanted", 1, col("length") - col("needed") + 1))
    )

    min_overlap = min(required_overlap for *_, required_overlap in postings)
    n_tokens = size("tokens")
    prefixes_df = (
        blocks_df.filter(n_tokens >= min_overlap)
        .withColumn("tokens", array_intersect(_word_array(rarest_first), "tokens"))
        .select(
            "*",
            posexplode(F.slice("tokens", 1, n_tokens - min_overlap + 1)).alias(
                "position", "token"
            ),
        )
    )
    length_filter = n_tokens >= col("needed")
    positional_filter = n_tokens - col("position") >= col("needed")
    candidates_df = prefixes_df.join(broadcast(index_df), "token").filter(
        length_filter & positional_filter
    )

    # The join emits a pair once per shared prefix token; deduplicate by keeping only the first.
    shared_tokens = array_intersect("tokens", "wanted")
    matches_df = candidates_df.filter(
        (get(shared_tokens, 0) == col("token")) & (size(shared_tokens) >= col("needed"))
    )
    return matches_df.select(
        "row",
        "block",
        "template",
        "label",
        "family",
        "length",
        size(shared_tokens).alias("overlap"),
    )


def _literal_table(
    df: DataFrame, rows: Sequence[tuple], *column_names: str
) -> DataFrame:
    """Build a small DataFrame from literals in ``df``'s session, so producing it needs no Python workers."""

    def to_literal(value: object, name: str) -> Column:
        return (_word_array(value) if isinstance(value, list) else lit(value)).alias(
            name
        )

    structs = array(*[struct(*map(to_literal, row, column_names)) for row in rows])
    return df.sparkSession.range(0, 1, numPartitions=1).select(inline(structs))
