"""Tests that compare hotel jobs with Python's JSON parser and a sequential reference implementation."""

import json
from collections import Counter

import pytest
from pyspark.sql.types import ArrayType, StructType

from starloom.plans.hotels import assembly, backlog, feed, guests, structure
from starloom.sources.documents import read_documents
from starloom.sources.json_text import iter_field_types, parse_json_object
from starloom.sources.store import TableStore
from starloom.sources.tables import SCHEMAS
from starloom.streaming.hotels import hotel_upsert_stream
from tests.support import one_by_one
from tests.support.awkward import write_tables
from tests.support.compare import assert_same_rows, read_table_rows, tuples_of
from tests.support.one_by_one import as_view, elements
from tests.support.plans import physical_plan, record_writes

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def expected_quarantined_exports(tables):
    return [
        export
        for export in one_by_one.validate_exports(tables)
        if export["status"] != "ok"
    ]


def expected_merged_collection(tables):
    hotels_by_oid = {
        hotel["doc_oid"]: {**hotel, "outcome": "kept", "feed_id": None}
        for hotel in read_table_rows(tables, "hotels")
    }
    for oid, export in one_by_one.get_latest_exports(tables).items():
        hotels_by_oid[oid] = {
            **export,
            "outcome": "replaced" if oid in hotels_by_oid else "inserted",
        }
    return [as_view(hotel) for hotel in hotels_by_oid.values()]


def test_import_matches_strict_json_parser(spark, tables, tmp_path):
    assert_same_rows(
        feed.hotel_json_import(spark, tables, str(tmp_path)),
        map(as_view, one_by_one.validate_exports(tables)),
    )
    assert_same_rows(
        TableStore(spark, str(tmp_path)).read("quarantine"),
        expected_quarantined_exports(tables),
    )


def test_upsert_keeps_latest_export_and_is_idempotent(spark, tables, tmp_path):
    expected = expected_merged_collection(tables)
    assert_same_rows(
        feed.hotel_collection_upsert(spark, tables, str(tmp_path)), expected
    )
    assert_same_rows(
        feed.hotel_collection_upsert(spark, tables, str(tmp_path)).drop("outcome"),
        expected,
    )


def test_streaming_upsert_matches_batch_upsert(spark, tables, tmp_path):
    assert_same_rows(
        hotel_upsert_stream(spark, tables, str(tmp_path)),
        expected_merged_collection(tables),
    )
    assert_same_rows(
        TableStore(spark, str(tmp_path)).read("quarantine"),
        expected_quarantined_exports(tables),
    )


def test_version_diff_counts_bookings_in_both_versions(spark, tables):
    def count_bookings(hotel):
        return Counter(
            (
                room["room_id"],
                (booking or {}).get("start_date"),
                (booking or {}).get("end_date"),
            )
            for room in elements(hotel, "rooms")
            for booking in room["bookings"] or []
        )

    diff_df = feed.hotel_version_diff(spark, tables)
    latest_exports = one_by_one.get_latest_exports(tables)
    expected = []
    for hotel in read_table_rows(tables, "hotels"):
        old = count_bookings(hotel)
        new = count_bookings(latest_exports.get(hotel["doc_oid"], hotel))
        for key in (old - new) + (new - old):
            change = (
                hotel["doc_oid"],
                *key,
                old[key],
                new[key],
                "added" if new[key] > old[key] else "removed",
            )
            expected.append(dict(zip(diff_df.columns, change)))
    assert_same_rows(diff_df, expected)


def test_schema_discovery_counts_every_value(spark, tables):
    def iter_path_types(path, value):
        yield path, JSON_TYPES.get(type(value), "null")
        if isinstance(value, dict):
            for name, child in value.items():
                yield from iter_path_types(f"{path}.{name}", child)
        for child in value if isinstance(value, list) else []:
            yield from iter_path_types(f"{path}[]", child)

    value_counts = Counter()
    payload_counts = Counter()
    for row in read_table_rows(tables, "hotel_feed"):
        fields = [
            field
            for item in (one_by_one.json_object(row["payload"]) or {}).items()
            for field in iter_path_types(*item)
        ]
        value_counts.update(fields)
        payload_counts.update(set(fields))
    assert tuples_of(feed.hotel_schema_discovery(spark, tables)) == sorted(
        (*key, value_counts[key], payload_counts[key]) for key in value_counts
    )


def test_exported_json_lines_match_stored_documents(spark, tables):
    exported = [
        (oid, json.loads(line))
        for oid, line in tuples_of(feed.hotel_json_export(spark, tables))
    ]
    stored = sorted(
        (hotel.pop("doc_oid"), hotel) for hotel in read_table_rows(tables, "hotels")
    )
    assert exported == [(oid, {"_id": {"$oid": oid}, **hotel}) for oid, hotel in stored]


@pytest.mark.also_on("awkward+huge")
def test_replay_matches_sequential_reference_and_is_idempotent(spark, tables, tmp_path):
    expected_hotels = one_by_one.apply_hotel_requests(
        read_table_rows(tables, "hotels"), read_table_rows(tables, "hotel_requests")
    )
    for _ in range(2):
        assert_same_rows(
            backlog.hotel_request_replay(spark, tables, str(tmp_path)),
            map(as_view, expected_hotels),
        )


def test_facility_requests_are_applied_sequentially(spark, tables, tmp_path):
    requests = [
        request
        for request in read_table_rows(tables, "hotel_requests")
        if request["request_kind"] == "facility"
    ]
    expected_hotels = {
        hotel["doc_oid"]: hotel
        for hotel in one_by_one.apply_hotel_requests(
            read_table_rows(tables, "hotels"), requests
        )
    }
    expected_changes = [
        {
            "doc_oid": hotel["doc_oid"],
            "room_pos": pos,
            "old_facilities": old["facilities"],
            "new_facilities": new["facilities"],
        }
        for hotel in read_table_rows(tables, "hotels")
        for pos, (old, new) in enumerate(
            zip(hotel["rooms"] or [], expected_hotels[hotel["doc_oid"]]["rooms"] or [])
        )
        if old != new
    ]
    assert_same_rows(
        backlog.hotel_replace_facilities(spark, tables, str(tmp_path)), expected_changes
    )
    assert_same_rows(
        TableStore(spark, str(tmp_path)).read("hotels"), expected_hotels.values()
    )


def test_travel_circles_are_connected_components_of_shared_bookings(spark, tables):
    guest_groups = [
        {
            guest
            for entry in elements(booking, "guests")
            if None not in (guest := (entry["guest_name"], entry["birthday"]))
        }
        for hotel in read_table_rows(tables, "hotels")
        for room in elements(hotel, "rooms")
        for booking in elements(room, "bookings")
    ]
    components = one_by_one.find_connected_components(guest_groups)
    representatives = {
        id(component): min(component)
        for component in {
            id(component): component for component in components.values()
        }.values()
    }
    expected = sorted(
        (*guest, *representatives[id(component)], len(component))
        for guest, component in components.items()
    )
    assert tuples_of(guests.guest_travel_circles(spark, tables)) == expected


def test_flattened_tables_preserve_array_positions(spark, tables_named, tmp_path):
    tables = tables_named("awkward")
    flat_df = structure.hotel_flatten(spark, tables, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    key_columns = []
    for table, key_column in {
        "hotel": "doc_oid",
        "room": "room_pos",
        "booking": "booking_pos",
        "guest": "guest_pos",
    }.items():
        key_columns.append(key_column)
        assert tuples_of(store.read(table), *key_columns) == tuples_of(
            flat_df.select(key_columns).dropna().distinct()
        )
    assert tuples_of(store.read("facility")) == sorted(
        (hotel["doc_oid"], room_pos, facility_pos, facility)
        for hotel in read_table_rows(tables, "hotels")
        for room_pos, room in enumerate(hotel["rooms"] or [])
        for facility_pos, facility in enumerate((room or {}).get("facilities") or [])
    )


def booking(reserving_guests, other_guests=(), notes=None):
    reservation_flags = {
        **dict.fromkeys(reserving_guests, "yes"),
        **dict.fromkeys(other_guests, "no"),
    }
    return {
        "notes": notes,
        "guests": [
            {"guest_name": name, "made_reservation": reservation_flags[name]}
            for name in reservation_flags
        ],
    }


def test_interleaved_notes_preserve_order_with_skewed_guest(
    spark, tmp_path, as_if_huge
):
    bookings = [
        booking(["agent"]),
        booking(["host", "agent"]),
        booking(["agent"]),
        booking(["host"]),
    ]
    requests = [
        (n, 1, "note", "agent" if n % 50 else "host", None, None, str(n))
        for n in range(3000)
    ]
    tables = write_tables(
        tmp_path,
        hotels=[("h", 1, "Inn", [{"bookings": bookings}])],
        hotel_requests=requests,
    )
    expected_hotels = one_by_one.apply_hotel_requests(
        read_table_rows(tables, "hotels"), read_table_rows(tables, "hotel_requests")
    )
    assert_same_rows(
        backlog.hotel_request_replay(spark, tables), map(as_view, expected_hotels)
    )


def test_valid_json_exceeding_parser_limits_is_imported(spark, tmp_path):
    # Synthetic documents with extreme nesting depth or token length. The last one is truncated.
    nested_array = "[" * 30_000 + "]" * 30_000
    long_number = "9" * 5000
    fields = [
        f'"x": {nested_array}',
        f'"x": {long_number}',
        f'"{long_number * 20}": 1',
        f'"hotel_id": {long_number}',
        f'"rooms": {nested_array}',
    ]
    payloads = [
        f'{{"_id": {{"$oid": "é"}}, {field}}}'
        for field in [*fields, f'"x": {nested_array[:-1]}']
    ]
    tables = write_tables(
        tmp_path,
        hotel_feed=[(n, 1, None, payload) for n, payload in enumerate(payloads)],
    )
    imported = [
        row[1:]
        for row in tuples_of(
            feed.hotel_json_import(spark, tables), "feed_id", "status", "doc_oid"
        )
    ]
    assert imported == [("ok", "é")] * 3 + [("wrong_type", None)] * 2 + [
        ("malformed", None)
    ]
    assert (
        sum(
            json_type == "array"
            for _, json_type in iter_field_types(
                parse_json_object(payloads[0].encode())
            )
        )
        == 30_000
    )


def test_dump_import_keeps_valid_documents_and_quarantines_invalid_content(
    spark, tmp_path
):
    # Synthetic dump files, two of which end in deliberately malformed text.
    escaped_doc = json.dumps(
        {"_id": {"$oid": "b"}, "hotel_name": '}{ \\" ]\\'}, indent=1
    )
    dumps = {
        "batch_no=1/whole.json": f'{{"_id": {{"$oid": "a"}}}}{escaped_doc}{{}} \n\n{{"hotel_id": "7"}}{escaped_doc}\n',
        "batch_no=1/empty.json": "",
        "batch_no=2/cut.json": '{"_id": {"$oid": "c"}} {"_id": {"$oid": "}}',
        "loose.json": '{"_id": {"$oid": "d"}}\nfind({})',
    }
    for name, content in dumps.items():
        (tmp_path / "dumps" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "dumps" / name).write_text(content)
    imported_df = feed.import_hotel_dumps(
        spark, str(tmp_path / "dumps"), str(tmp_path / "out")
    )
    assert tuples_of(
        imported_df.filter("status = 'ok'"), "doc_oid", "batch_no", "hotel_name"
    ) == [
        ("a", 1, None),
        *[("b", 1, '}{ \\" ]\\')] * 2,
        ("c", 2, None),
        ("d", None, None),
    ]
    quarantine_df = TableStore(spark, str(tmp_path / "out")).read("quarantine")
    assert tuples_of(
        quarantine_df.selectExpr("substring_index(file, '/', -1)", "status", "payload")
    ) == [
        ("cut.json", "malformed", '{"_id": {"$oid": "}}'),
        ("loose.json", "malformed", "find({})"),
        ("whole.json", "no_id", "{}"),
        ("whole.json", "wrong_type", '{"hotel_id": "7"}'),
    ]


def test_read_documents_parses_concatenated_json_and_rejects_truncated_input(
    spark, tmp_path
):
    (tmp_path / "docs.json").write_text('{\n "n": 1\n}\n{"n": 2}[{"n": 3}, {"n": 4}]')
    assert tuples_of(
        read_documents(spark, str(tmp_path), "n bigint", multi_line=True)
    ) == [(1,), (2,), (3,), (4,)]
    (tmp_path / "cut.json").write_text('{"n": 5} {"n"')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_documents(spark, str(tmp_path), "n bigint", multi_line=True).collect()


def test_assembly_rebuilds_documents_and_quarantines_orphan_rows(
    spark, tables, tmp_path
):
    def fill_null_containers(value, data_type):
        if isinstance(data_type, ArrayType):
            return [
                fill_null_containers(element, data_type.elementType)
                for element in value or []
            ]
        if isinstance(data_type, StructType):
            return {
                field.name: fill_null_containers(
                    (value or {}).get(field.name), field.dataType
                )
                for field in data_type
            }
        return value

    flat_dir = str(tmp_path / "flat")
    collection_dir = str(tmp_path / "built")
    schema = StructType.fromDDL(SCHEMAS["hotels"])
    structure.hotel_flatten(spark, tables, flat_dir)
    with TableStore(spark, flat_dir).transaction() as transaction:
        for table, row in {
            "room": ("nowhere", 0, 1, 2, 3),
            "facility": ("nowhere", 0, 0, "sauna"),
        }.items():
            transaction.append(
                table, spark.createDataFrame([row], transaction.read(table).schema)
            )
    assembled_df = assembly.assemble_hotel_documents(spark, flat_dir, collection_dir)
    assert_same_rows(
        assembled_df,
        [
            as_view(fill_null_containers(hotel, schema))
            for hotel in read_table_rows(tables, "hotels")
        ],
    )
    assert (
        TableStore(spark, collection_dir).read("hotels").schema.simpleString()
        == schema.simpleString()
    )
    assert tuples_of(
        TableStore(spark, collection_dir).read("orphans"), "table_name"
    ) == [("facility",), ("room",)]


def test_assembly_avoids_broadcast_joins_even_for_small_files(
    spark, tables_named, tmp_path, monkeypatch
):
    structure.hotel_flatten(spark, tables_named("awkward"), str(tmp_path))
    written_dfs = record_writes(spark, monkeypatch)
    assembly.assemble_hotel_documents(spark, str(tmp_path))
    assert len(written_dfs) == 2 and not any(
        "Broadcast" in physical_plan(df) for df in written_dfs
    )
