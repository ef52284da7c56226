"""Tests for chunked reads of dump files, checked against a byte-by-byte reference parser. All dumps are synthetic."""

import gzip
import json
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from starloom.plans.hotels import feed
from starloom.sources.documents import read_documents
from starloom.sources.dumps import split_dump_files
from starloom.sources.store import TableStore
from starloom.sources.tables import read_table
from tests.support.awkward import write_tables
from tests.support.compare import tuples_of
from tests.support.plans import physical_plan

UTF8_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}".encode()


@pytest.fixture
def tiny_splits(spark):
    """Shrink input splits to a few hundred bytes, so that tasks start inside strings, escapes and multibyte characters."""
    settings = {
        "spark.sql.files.maxPartitionBytes": "701",
        "spark.sql.files.openCostInBytes": "0",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def reference_split_values(content):
    depth = 0
    start = None
    in_string = False
    escaped = False
    for i in range(len(UTF8_BOM) * content.startswith(UTF8_BOM), len(content)):
        byte = content[i : i + 1]
        if in_string:
            in_string = escaped or byte != b'"'
            escaped = not escaped and byte == b"\\"
        elif depth or byte not in b" \t\r\n":
            if not depth:
                start = i
                if byte not in b"{[":
                    break
            in_string = byte == b'"'
            depth = depth + (byte in b"{[") - (byte in b"}]")
            if not depth:
                yield start, content[start : i + 1]
                start = None
    if start is not None:
        yield start, content[start:]


def generate_edge_case_value(rng, depth=2):
    text = "".join(
        rng.choices(
            ['"', "\\", "}", "}", "{", "]", "é", "\\\\", '\\"}'], k=rng.randrange(6)
        )
    )
    inner = (
        [generate_edge_case_value(rng, depth - 1) for _ in range(rng.randrange(3))]
        if depth
        else text
    )
    return {text: inner}


def test_values_and_malformed_tails_are_independent_of_chunk_boundaries(
    spark, tmp_path, tiny_splits
):
    rng, expected = Random(1), []
    # Some files are deliberately corrupted, either in the middle or at the end.
    for file_index, corruption in enumerate(
        ["", "", '{"cut": "off}', "}", 'stray "text', "[1, {}]", '{"a": [{}', " \n"] * 2
    ):
        values = [
            json.dumps(generate_edge_case_value(rng), indent=indent, ensure_ascii=False)
            for indent in (None, 0, None, 0)
        ]
        values.insert(len(values) if file_index < 8 else 2, corruption)
        content = (
            UTF8_BOM * (file_index % 3 == 0)
            + "".join(rng.choice(["", "", "\r\n"]) + value for value in values).encode()
        )
        (tmp_path / f"{file_index}.json").write_bytes(content)
        expected += [
            (f"{file_index}.json", offset, text.decode())
            for offset, text in reference_split_values(content)
        ]
    for piece_bytes in (1, 90):
        values_df = split_dump_files(spark, str(tmp_path), piece_bytes=piece_bytes)
        assert tuples_of(
            values_df.withColumn("file", substring_index("file", "/", -1))
        ) == sorted(expected)


def test_single_array_is_read_in_parallel_and_rejected_if_truncated(
    spark, tmp_path, tiny_splits
):
    documents = [{"n": n, "text": '}]"\\' * (n % 4)} for n in range(150)]
    (tmp_path / "all.json").write_text(json.dumps(documents, indent=1))
    documents_df = read_documents(
        spark, str(tmp_path), "n bigint, text string", multi_line=True
    )
    assert tuples_of(documents_df) == [
        tuple(document.values()) for document in documents
    ]
    assert len(documents_df.inputFiles()) > 5
    (tmp_path / "all.json").write_text(json.dumps(documents[:3])[:-1])
    with pytest.raises(Exception, match="cut off"):
        read_documents(spark, str(tmp_path), "n bigint", multi_line=True).collect()


def test_unterminated_value_is_split_into_rows_of_bounded_size(spark, tmp_path):
    unterminated_value = '{"never closed": [' + '{"n": 1}, ' * 100
    (tmp_path / "dump.json").write_text("{}" + unterminated_value)
    rows = tuples_of(
        split_dump_files(spark, str(tmp_path), piece_bytes=20, max_payload_bytes=100),
        "offset",
        "payload",
    )
    assert (
        rows[0] == (0, "{}")
        and "".join(payload for _, payload in rows[1:]) == unterminated_value
    )
    assert max(len(payload) for _, payload in rows) <= 130


def test_hidden_files_are_quarantined_and_compressed_files_rejected(spark, tmp_path):
    batch_dir = tmp_path / "dumps" / "batch_no=1"
    document = b'{"_id": {"$oid": "a"}}'
    batch_dir.mkdir(parents=True)
    for name, content in {
        "marked.json": UTF8_BOM + document,
        "_part.json": document,
        "_SUCCESS": b"",
    }.items():
        (batch_dir / name).write_bytes(content)
    imported_df = feed.import_hotel_dumps(
        spark, str(batch_dir.parent), str(tmp_path / "out")
    )
    assert tuples_of(imported_df, "batch_no", "status", "doc_oid") == [
        (1, "malformed", None),
        (1, "ok", "a"),
    ]
    assert (
        TableStore(spark, str(tmp_path / "out"))
        .read("quarantine")
        .first()
        .file.endswith("/_part.json")
    )
    (batch_dir / "packed.json.gz").write_bytes(gzip.compress(document))
    with pytest.raises(ValueError, match="packed.json.gz is compressed"):
        split_dump_files(spark, str(batch_dir))


def test_python_fallback_is_used_only_for_rows_exceeding_parser_limits(spark, tmp_path):
    payloads = [
        json.dumps({"_id": {"$oid": "a"}, "hotel_name": "n" * length})
        for length in (3, 21_000_000)
    ]
    data_dir = write_tables(
        tmp_path,
        hotel_feed=[(n, 1, None, payload) for n, payload in enumerate(payloads)],
    )
    exports_df = read_table(spark, data_dir, "hotel_feed")
    assert "Python" not in physical_plan(feed.parse_feed(exports_df))
    validated_df = feed.validate_exports(exports_df).select(
        "status", F.length("hotel_name")
    )
    assert tuples_of(validated_df) == [("ok", 3), ("ok", 21_000_000)]
