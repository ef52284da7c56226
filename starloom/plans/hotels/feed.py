"""Import, upsert and export hotel documents as JSON."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    from_json,
    lit,
    regexp_extract,
    struct,
    when,
)

from starloom.functions.logic import first_matching_label
from starloom.operators.constraints import require_none
from starloom.operators.joins import mark_matches
from starloom.operators.layout import spread
from starloom.plans.hotels.collection import (
    STAY_DATE_FIELDS,
    HotelCollection,
    explode_bookings,
    document_output_columns,
    read_hotels,
)
from starloom.sources.documents import (
    UNDECIDED,
    discover_fields,
    parse_documents,
    read_documents,
    reparse_documents,
    write_documents,
)
from starloom.sources.dumps import split_dump_files
from starloom.sources.scratch import materialize, materialize_with_metrics, scratch_dir
from starloom.sources.store import TableStore
from starloom.sources.tables import HOTEL_FIELDS, read_table

# The document ID is serialized in JSON as "_id": {"$oid": ...}.
EXPORT_SCHEMA = f"_id struct<`$oid`: string>, {HOTEL_FIELDS}"
CONTENT_COLUMNS = ("hotel_id", "hotel_name", "rooms")
# For quarantined rows, status holds the rejection reason.
QUARANTINE_COLUMNS = ("feed_id", "payload", "status")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse the feed and add a ``status``. Valid rows hold the parsed document; others keep the raw payload.

    Some rows may remain ``UNDECIDED``; :func:`validate_exports` resolves those as well.
    """
    return _parse_exports(
        spread(feed, "feed_id").select("feed_id", "exported_at", "payload")
    )


def _parse_exports(
    exports: DataFrame, parser: Callable[..., DataFrame] = parse_documents
) -> DataFrame:
    parsed = parser(exports, "payload", EXPORT_SCHEMA)
    doc_oid = col("document")["_id"]["$oid"]
    is_valid = doc_oid.isNotNull()
    return parsed.select(
        *exports.drop("payload").columns,
        coalesce("problem", when(is_valid, "ok").otherwise("no_id")).alias("status"),
        when(~is_valid, col("payload")).alias("payload"),
        doc_oid.alias("doc_oid"),
        *[
            when(is_valid, col("document")[name]).alias(name)
            for name in CONTENT_COLUMNS
        ],
    )


def _reparse_undecided(undecided: DataFrame) -> DataFrame:
    return _parse_exports(
        undecided.drop("status", "doc_oid", *CONTENT_COLUMNS), reparse_documents
    )


def validate_exports(feed: DataFrame) -> DataFrame:
    """Parse the feed and resolve ``UNDECIDED`` rows, materializing the result to avoid repeated parsing."""
    is_undecided = col("status") == UNDECIDED
    parsed, metrics = materialize_with_metrics(
        parse_feed(feed), undecided=count_if(is_undecided)
    )
    if not metrics["undecided"]:
        return parsed
    return parsed.filter(~is_undecided).unionByName(
        materialize(_reparse_undecided(parsed.filter(is_undecided)))
    )


def get_invalid_exports(exports: DataFrame) -> DataFrame:
    """Return the exports that failed validation and should be quarantined."""
    return exports.filter(col("status") != "ok").select(*QUARANTINE_COLUMNS)


def export_version() -> Column:
    """Return the sort key for exports: export time (nulls first), then feed ID."""
    return struct("exported_at", "feed_id")


def get_latest_exports(exports: DataFrame) -> DataFrame:
    """Return the latest valid export of each document. Only IDs and timestamps are shuffled to find it."""
    latest_versions = (
        exports.filter(col("status") == "ok")
        .groupBy("doc_oid")
        .agg(F.max(export_version()).alias("version"))
    )
    return exports.join(
        latest_versions.select("version.feed_id"), "feed_id", "left_semi"
    ).drop("status", "payload")


def hotel_json_import(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw hotel JSON into typed documents, quarantine invalid rows and return each row's status."""
    parsed = parse_feed(read_table(spark, input_dir, "hotel_feed"))
    return _store_exports(parsed, output_dir).select(
        "feed_id", "status", *document_output_columns()
    )


def import_hotel_dumps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import a directory of concatenated-JSON dump files and return each document's status.

    Files under a ``batch_no=<n>`` directory get that batch number. Invalid documents and truncated
    or non-JSON trailing content are quarantined with their file, offset and text. Files that Spark
    skips because of their name are also quarantined, without any text.
    """
    batch_no = regexp_extract("file", r".*/batch_no=(-?\d+)/", 1).try_cast("int")
    parsed = _parse_exports(
        spread(split_dump_files(spark, input_dir), "offset").withColumn(
            "batch_no", batch_no
        )
    )
    return _store_exports(parsed, output_dir).select(
        "batch_no", "status", *document_output_columns()
    )


def _store_exports(parsed: DataFrame, output_dir: str | None) -> DataFrame:
    """Store valid exports and quarantine the rest in a single write; return the union of both stored tables."""
    store = TableStore(parsed.sparkSession, output_dir)
    status = col("status")
    routes = {
        "imported_documents": status == "ok",
        "quarantine": ~status.isin("ok", UNDECIDED),
    }
    with store.transaction() as transaction:
        transaction.declare("imported_documents", parsed.drop("payload").schema)
        transaction.declare(
            "quarantine", parsed.drop("exported_at", "doc_oid", *CONTENT_COLUMNS).schema
        )
        transaction.declare(UNDECIDED, parsed.drop("doc_oid", *CONTENT_COLUMNS).schema)
        row_counts = Counter(
            transaction.route(parsed, {**routes, UNDECIDED: status == UNDECIDED})
        )
        if row_counts[UNDECIDED]:
            row_counts.update(
                transaction.route(
                    _reparse_undecided(transaction.read(UNDECIDED)), routes
                )
            )
        transaction.drop(UNDECIDED)
        transaction.report(
            "last_import",
            imported=row_counts["imported_documents"],
            quarantined=row_counts["quarantine"],
        )
    return store.read("imported_documents").unionByName(
        store.read("quarantine"), allowMissingColumns=True
    )


def hotel_collection_upsert(
    spark: SparkSession, input_dir: str, collection_dir: str | None = None
) -> DataFrame:
    """Upsert the latest export of each document into the collection, replacing existing documents in full."""
    collection = HotelCollection(spark, input_dir, collection_dir)
    exports = validate_exports(read_table(spark, input_dir, "hotel_feed"))
    hotels = collection.read()
    latest_exports = get_latest_exports(exports)
    merged = hotels.join(latest_exports, "doc_oid", "left_anti").unionByName(
        latest_exports.select(hotels.columns)
    )
    collection.replace(merged, quarantine=get_invalid_exports(exports))
    upserted_keys = mark_matches(
        latest_exports.select("doc_oid", "feed_id"), hotels.select("doc_oid"), "known"
    )
    outcome = first_matching_label(
        {"replaced": col("known"), "inserted": ~col("known")}
    ).otherwise("kept")
    stored = collection.read().join(upserted_keys, "doc_oid", "left")
    return stored.select(
        *document_output_columns(), outcome.alias("outcome"), "feed_id"
    )


def hotel_version_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find added and removed bookings by comparing each stored hotel with its latest export."""
    booking_cols = ["doc_oid", "room_id", *STAY_DATE_FIELDS]
    hotels = read_hotels(spark, input_dir, *booking_cols)
    latest_exports = get_latest_exports(
        validate_exports(read_table(spark, input_dir, "hotel_feed"))
    )

    def get_bookings_to_compare(
        df: DataFrame, other: DataFrame, stored: bool
    ) -> DataFrame:
        return explode_bookings(df.join(other, "doc_oid", "left_semi")).select(
            *booking_cols, lit(stored).alias("stored")
        )

    return (
        get_bookings_to_compare(hotels, latest_exports, stored=True)
        .unionByName(get_bookings_to_compare(latest_exports, hotels, stored=False))
        .groupBy(booking_cols)
        .agg(
            count_if("stored").alias("stored_count"),
            count_if(~col("stored")).alias("export_count"),
        )
        .filter(col("stored_count") != col("export_count"))
        .withColumn(
            "change_kind",
            when(col("export_count") > col("stored_count"), "added").otherwise(
                "removed"
            ),
        )
    )


def hotel_schema_discovery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Discover the fields and JSON types in the exports to detect schema drift before importing."""
    return discover_fields(
        spread(read_table(spark, input_dir, "hotel_feed"), "feed_id"), "payload"
    )


def export_collection(hotels: DataFrame, output_dir: str) -> DataFrame:
    """Write the documents to a new directory as JSON Lines, then read them back and return them."""
    write_documents(
        hotels.select(
            struct(col("doc_oid").alias("$oid")).alias("_id"), *CONTENT_COLUMNS
        ),
        output_dir,
    )
    reloaded = read_documents(hotels.sparkSession, output_dir, EXPORT_SCHEMA)
    return reloaded.select(col("_id")["$oid"].alias("doc_oid"), *CONTENT_COLUMNS)


def hotel_json_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the collection as JSON Lines, verify the round trip and return the exported lines.

    ``output_dir`` must not exist yet.
    """
    hotels = read_hotels(spark, input_dir)
    output_dir = output_dir or scratch_dir(spark, "hotel-export")
    content = struct(*CONTENT_COLUMNS)
    reloaded = export_collection(spread(hotels, "doc_oid"), output_dir).select(
        "doc_oid", content.alias("read")
    )
    joined = hotels.select("doc_oid", content.alias("stored")).join(
        reloaded, "doc_oid", "full"
    )
    mismatches = joined.filter(~col("stored").eqNullSafe(col("read"))).select("doc_oid")
    require_none(mismatches, "Documents that do not read back")
    lines = spark.read.text(output_dir, lineSep="\n")
    doc_oid = from_json("value", EXPORT_SCHEMA)["_id"]["$oid"]
    return lines.select(doc_oid.alias("doc_oid"), col("value").alias("json_line"))
