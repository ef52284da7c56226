"""Small synthetic test corpora, with text generated from random syllables."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "ba ce di fo gu ha ke li mo nu pa re si to vu we zé yö an el in or ust".split()
)
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "key row kept size count score word words node label bucket group rank copies text_sha256 ids _word".split()


def generate_text(rng: Random, num_words: int) -> str:
    """Generate ``num_words`` random words, split into sentences and lines."""
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def edited(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1) + "x"
    return " ".join(words)


def edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicate rows, and duplicate and extreme ids."""
    rng = Random(99)
    duplicate_text = generate_text(rng, 90)
    null_id_text = generate_text(rng, 80)
    return [
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\r\n\x0b\x0c ", "en", None),
        (9004, "one", None, None),
        (
            9005,
            "ÀB\N{NO-BREAK SPACE}c 😀 \x00 İ\N{KELVIN SIGN}\x1c x\N{LINE SEPARATOR}y",
            "xx",
            "",
        ),
        (9006, generate_text(rng, long_text_words), "en", "web"),
        (9007, "a" * 5000, "en", "web"),
        (9008, duplicate_text, "en", "web"),
        (9008, duplicate_text, "en", "web"),
        (9008, generate_text(rng, 70), "en", "web"),
        (None, null_id_text, "en", "web"),
        (2**63 - 1, null_id_text, "en", "web"),
        (-(2**63), generate_text(rng, 60), None, None),
        (None, generate_text(rng, 65), "en", "web"),
        (None, None, None, None),
    ]


def table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with conflicting column names. Rows may omit ``lang`` and ``source``."""
    records = [dict(zip(SCHEMA.names, (*row, "en", "web"))) for row in rows]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(3)
    return docs.select(
        "*", *[lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def as_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def lowest(ids: Iterable[int | None]) -> int | None:
    """Return the minimum non-null id, or ``None`` if there is none."""
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)
