"""Expected results of the hotel jobs, written as simple, independent DuckDB reference queries."""


def _parse_date_sql(expr: str) -> str:
    is_iso_date = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_iso_date} THEN try_cast({expr} AS DATE) END"


def _reserved_by_sql(booking: str, names: str) -> str:
    name_matches = f"g.guest_name IS NOT NULL AND list_contains({names}, g.guest_name)"
    predicate = f"lambda g: g.made_reservation = 'yes' AND {name_matches}"
    return f"coalesce(len(list_filter({booking}.guests, {predicate})) > 0, false)"


def _count_bookings_sql(condition: str) -> str:
    return f"coalesce(list_sum([len([b FOR b IN r.bookings IF {condition}]) FOR r IN rooms]), 0)::BIGINT"


def _room_bookings_sql(bookings: str = "r.bookings") -> str:
    return f"[if(r IS NULL, NULL, {{room_id: r.room_id, bookings: {bookings}}}) FOR r IN rooms]"


def _document_columns_sql(
    facilities: str = "r.facilities", bookings: str = "r.bookings"
) -> str:
    scalar_fields = (
        "room_id: r.room_id, room_size: r.room_size, room_capacity: r.room_capacity"
    )
    details = f"{{{scalar_fields}, facilities: {facilities}}}"
    return f"""doc_oid, hotel_id, hotel_name, [if(r IS NULL, NULL, {details}) FOR r IN rooms] AS room_details,
       {_room_bookings_sql(bookings)} AS room_bookings"""


_RESERVED_BY_GUEST = _reserved_by_sql("b", "['Ovrel Tazimund']")
_RESERVED_BY_CANCELLER = _reserved_by_sql("b", "['Ilmeth Quorvane']")
_HAS_GUEST_RESERVATION = f"{_count_bookings_sql(_RESERVED_BY_GUEST)} > 0"
_UNCANCELLED_BOOKINGS = f"[b FOR b IN r.bookings IF NOT {_RESERVED_BY_CANCELLER}]"


def _append_note_sql(bookings: str, hotel_condition: str) -> str:
    notes = "concat(b.notes, '; Arrives after 10pm')"
    updated_booking = f"{{start_date: b.start_date, end_date: b.end_date, notes: {notes}, guests: b.guests}}"
    return f"[if({hotel_condition} AND {_RESERVED_BY_GUEST}, {updated_booking}, b) FOR b IN {bookings}]"


def _replace_tv_sql(hotel_condition: str) -> str:
    return f"[if({hotel_condition} AND f = 'TV', 'Flat-screen TV', f) FOR f IN r.facilities]"


_UNNESTED_CTES = f"""WITH room AS (
    SELECT doc_oid, hotel_name, generate_subscripts(rooms, 1)::INT - 1 AS room_pos, unnest(rooms) AS r FROM hotels
),
booking AS (
    SELECT *, {_parse_date_sql("b.start_date")} AS arrival, {_parse_date_sql("b.end_date")} AS departure
    FROM (
        SELECT doc_oid, room_pos, r.room_capacity, generate_subscripts(r.bookings, 1)::INT - 1 AS booking_pos,
               unnest(r.bookings) AS b
        FROM room
    )
),
guest AS (
    SELECT doc_oid, room_pos, booking_pos, arrival, generate_subscripts(b.guests, 1)::INT - 1 AS guest_pos,
           unnest(b.guests) AS g
    FROM booking
)"""

DOCUMENTS = f"SELECT {_document_columns_sql()} FROM hotels"
DOCUMENTS_WITH_RESERVATION = f"{DOCUMENTS} WHERE {_HAS_GUEST_RESERVATION}"
DOCUMENTS_AFTER_CANCELLING = (
    f"SELECT {_document_columns_sql(bookings=_UNCANCELLED_BOOKINGS)} FROM hotels"
)
DOCUMENTS_AFTER_REPLACING = f"""
SELECT {_document_columns_sql(facilities=_replace_tv_sql("in_chain"))}
FROM (SELECT *, hotel_name = 'Quilvareth Lodge' AS in_chain FROM hotels)
"""
DOCUMENTS_AFTER_FIRST_NOTE = f"""
SELECT {_document_columns_sql(bookings=_append_note_sql("r.bookings", "is_first"))}
FROM (SELECT *, doc_oid = min(doc_oid) FILTER ({_HAS_GUEST_RESERVATION}) OVER () AS is_first FROM hotels)
"""

FOUND_RESERVATIONS = f"SELECT hotel_name, {_room_bookings_sql()} AS rooms FROM hotels WHERE {_HAS_GUEST_RESERVATION}"
BOOKING_COUNTS = f"SELECT doc_oid, hotel_name, {_count_bookings_sql('true')} AS total_bookings FROM hotels"

NOTED_DOCUMENTS = f"""
SELECT {_document_columns_sql(bookings=_append_note_sql("r.bookings", "true"))}, {_count_bookings_sql(_RESERVED_BY_GUEST)} AS noted
FROM hotels WHERE {_HAS_GUEST_RESERVATION}
"""

_RESERVED_BY_ANY_CANCELLER = _reserved_by_sql("b", "cancellers")
DOCUMENTS_AFTER_CANCEL_REQUESTS = f"""
SELECT {_document_columns_sql(bookings=f"[b FOR b IN r.bookings IF NOT {_RESERVED_BY_ANY_CANCELLER}]")},
       {_count_bookings_sql(_RESERVED_BY_ANY_CANCELLER)} AS removed
FROM hotels, (SELECT list(DISTINCT guest_name) AS cancellers FROM hotel_requests WHERE request_kind = 'cancel')
"""

DOCUMENTS_AFTER_SCRIPT = f"""
SELECT {_document_columns_sql(_replace_tv_sql("gets_screens"), _append_note_sql(_UNCANCELLED_BOOKINGS, "gets_note"))},
       {_HAS_GUEST_RESERVATION} AS found, {_count_bookings_sql(f"NOT {_RESERVED_BY_CANCELLER}")} AS total_bookings
FROM (
    SELECT *, doc_oid = min(doc_oid) FILTER (hotel_name = 'Quilvareth Lodge') OVER () AS gets_screens,
           doc_oid = min(doc_oid) FILTER ({_count_bookings_sql(f"{_RESERVED_BY_GUEST} AND NOT {_RESERVED_BY_CANCELLER}")} > 0) OVER ()
               AS gets_note
    FROM hotels
)
"""

FLAT_GUESTS = f"""{_UNNESTED_CTES}
SELECT doc_oid, room_pos, booking_pos, guest_pos, hotels.hotel_name, r.room_id, r.room_capacity,
       b.start_date, b.end_date, b.notes, g.guest_name, g.birthday, g.made_reservation
FROM hotels LEFT JOIN room USING (doc_oid) LEFT JOIN booking USING (doc_oid, room_pos)
LEFT JOIN guest USING (doc_oid, room_pos, booking_pos)
"""

GUEST_DOCUMENTS = f"""{_UNNESTED_CTES},
stays AS (
    SELECT g.guest_name, g.birthday, doc_oid, room_pos, booking_pos, arrival,
           bool_or(g.made_reservation = 'yes') AS reserved
    FROM guest WHERE g.guest_name IS NOT NULL AND g.birthday IS NOT NULL GROUP BY ALL
)
SELECT guest_name, birthday, count(*) AS stay_count, count(DISTINCT doc_oid) AS hotel_count,
       count(*) FILTER (reserved) AS reserved_count,
       coalesce(list({{start_date: arrival, doc_oid: doc_oid, room_pos: room_pos, booking_pos: booking_pos}}
                     ORDER BY arrival DESC, doc_oid, room_pos, booking_pos) FILTER (arrival IS NOT NULL), [])[1:5]
           AS latest_stays
FROM stays GROUP BY guest_name, birthday
"""

BOOKING_FINDINGS = f"""{_UNNESTED_CTES},
measured AS (
    SELECT *, coalesce(len(b.guests), 0) AS party,
           min(booking_pos) OVER (PARTITION BY doc_oid, room_pos, b.start_date, b.end_date, b.notes, b.guests)
               AS first_pos
    FROM booking
)
FROM (
    SELECT doc_oid, room_pos, booking_pos, unnest([
        if(arrival IS NULL OR departure IS NULL, 'bad_date', NULL),
        if(departure <= arrival, 'date_order', NULL),
        if(party = 0, 'no_guests', NULL),
        if(party > 0 AND len([g FOR g IN b.guests IF g.made_reservation = 'yes']) <> 1, 'reserver_count', NULL),
        if(party > room_capacity, 'over_capacity', NULL),
        if(booking_pos > first_pos, 'repeated', NULL)]) AS rule_name
    FROM measured
) WHERE rule_name IS NOT NULL
UNION
SELECT doc_oid, room_pos, booking_pos, 'bad_guest' FROM guest
WHERE g.guest_name IS NULL OR {_parse_date_sql("g.birthday")} IS NULL OR coalesce(g.made_reservation, '') NOT IN ('yes', 'no')
"""

DOUBLE_BOOKINGS = f"""{_UNNESTED_CTES}
SELECT doc_oid, room_pos, x.booking_pos AS first_pos, y.booking_pos AS second_pos,
       greatest(x.arrival, y.arrival) AS first_night, (least(x.departure, y.departure) - first_night)::INT AS nights
FROM booking x JOIN booking y USING (doc_oid, room_pos)
WHERE x.booking_pos < y.booking_pos AND x.arrival < x.departure AND y.arrival < y.departure AND nights > 0
"""

MONTHLY_OCCUPANCY = f"""{_UNNESTED_CTES},
nights AS (SELECT DATE '2025-01-01' + range::INT AS night FROM range(365)),
booked AS (
    SELECT DISTINCT doc_oid, room_pos, night, 1 AS taken
    FROM booking JOIN nights ON arrival <= night AND night < departure
)
SELECT doc_oid, date_trunc('month', night)::DATE AS month_start, count(*) AS available_nights,
       count(taken) AS booked_nights, count(taken) / count(*) AS occupancy
FROM room CROSS JOIN nights LEFT JOIN booked USING (doc_oid, room_pos, night) GROUP BY ALL
"""

FREE_ROOMS = f"""{_UNNESTED_CTES}
SELECT doc_oid, room_pos, hotel_name, r.room_id, r.room_size, r.room_capacity
FROM room ANTI JOIN (
    FROM booking WHERE arrival < departure AND arrival < DATE '2025-07-18' AND departure > DATE '2025-07-11'
) USING (doc_oid, room_pos)
WHERE r.room_capacity >= 2 AND list_contains(r.facilities, 'TV') AND list_contains(r.facilities, 'Wireless')
"""
