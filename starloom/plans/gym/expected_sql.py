"""Expected results of the gym jobs, as independent reference queries in straightforward DuckDB SQL."""


def clock_seconds_sql(column: str) -> str:
    """Return SQL that parses a time string to seconds since midnight, or null if it is invalid."""
    is_valid = (
        f"regexp_full_match({column}, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')"
    )
    return f"CASE WHEN {is_valid} THEN epoch(try_cast({column} AS TIME))::INT END"


def is_invalid_time_sql(column: str) -> str:
    """Return a SQL predicate that is true for a non-null value that cannot be parsed as a time."""
    return f"({column} IS NOT NULL AND {clock_seconds_sql(column)} IS NULL)"


_MINUTES = "CASE WHEN time_in <= time_out THEN (time_out - time_in + 30) // 60 END"
_DAY_PART = """CASE WHEN time_in <= time_out THEN
    CASE WHEN time_in <= 36000 THEN 'Morning' WHEN time_in BETWEEN 36060 AND 61200 THEN 'Day' ELSE 'Evening' END END"""
_DEDUP_COLUMNS = "personal_code, visit_date, gym_code, visitor_name, time_in, time_out"
_FACT_COLUMNS = "gym_id, member_id, visit_date_key, visit_duration, day_part"

_PARSED_TIMES = f"""timed AS (
    SELECT s.* REPLACE ({clock_seconds_sql("time_in")} AS time_in, {clock_seconds_sql("time_out")} AS time_out),
           coalesce(split_feed, false) AS split
    FROM staged_visits s LEFT JOIN gyms USING (gym_code)
)"""

_REPAIRED = f"""{_PARSED_TIMES},
filled AS (
    SELECT t.* REPLACE (coalesce(visitor_name, last_name || ' ' || first_name) AS visitor_name),
           visitor_name AS old_name
    FROM timed t LEFT JOIN gym_members USING (personal_code)
),
repaired AS (
    SELECT * REPLACE (if(swapped, split_part(visitor_name, ' ', 2) || ' ' || split_part(visitor_name, ' ', 1),
                         visitor_name) AS visitor_name)
    FROM (SELECT *, coalesce(split AND visitor_name LIKE '% %', false) AS swapped FROM filled)
)"""

_MERGED = f"""{_REPAIRED},
offered AS (
    SELECT *, split AND personal_code IS NOT NULL AND visit_date IS NOT NULL AND visitor_name IS NOT NULL AS takes,
           min(v_id) FILTER (time_in IS NOT NULL) OVER visitor AS in_donor,
           min(v_id) FILTER (time_out IS NOT NULL) OVER visitor AS out_donor
    FROM repaired WINDOW visitor AS (PARTITION BY personal_code, visit_date, visitor_name)
),
gifts AS (
    SELECT o.v_id, 'time_in' AS filled_column, d.time_in AS filled_time, d.v_id AS donor_v_id
    FROM offered o JOIN timed d ON d.v_id = in_donor WHERE takes AND o.time_in IS NULL
    UNION ALL
    SELECT o.v_id, 'time_out', d.time_out, d.v_id
    FROM offered o JOIN timed d ON d.v_id = out_donor
    WHERE takes AND o.time_out IS NULL AND (o.time_in IS NOT NULL OR in_donor IS NULL)
),
completed AS (
    SELECT r.* REPLACE (if(filled_column = 'time_in', filled_time, time_in) AS time_in,
                        if(filled_column = 'time_out', filled_time, time_out) AS time_out)
    FROM repaired r LEFT JOIN gifts USING (v_id)
)"""

_IS_HALF = """split AND personal_code IS NOT NULL AND visit_date IS NOT NULL AND visitor_name IS NOT NULL
    AND (time_in IS NULL) <> (time_out IS NULL)"""


def _pairs_sql(source_table: str) -> str:
    return f"""halves AS (
    SELECT *, row_number() OVER (PARTITION BY gym_code, personal_code, visit_date, visitor_name
                                 ORDER BY coalesce(time_in, time_out), v_id) AS place
    FROM (SELECT min(v_id) AS v_id, {_DEDUP_COLUMNS} FROM {source_table} WHERE {_IS_HALF} GROUP BY ALL)
),
pairs AS (
    SELECT i.v_id AS in_v_id, o.v_id AS out_v_id, gym_code, personal_code, visit_date, i.time_in, o.time_out
    FROM halves i JOIN halves o USING (gym_code, personal_code, visit_date, visitor_name)
    WHERE o.place = i.place + 1 AND i.time_in < o.time_out
)"""


_PAIRED = f"""{_REPAIRED}, {_pairs_sql("repaired")},
completed AS (
    SELECT * FROM repaired WHERE NOT ({_IS_HALF})
    UNION ALL
    SELECT r.* REPLACE (coalesce(r.time_in, o.time_in) AS time_in, coalesce(r.time_out, i.time_out) AS time_out)
    FROM repaired r SEMI JOIN halves USING (v_id)
    LEFT JOIN pairs i ON i.in_v_id = r.v_id LEFT JOIN pairs o ON o.out_v_id = r.v_id
)"""

_CLASSIFIED = f"""judged AS (
    SELECT c.*, gym_id, member_id, visit_date AS visit_date_key,
           min(v_id) OVER (PARTITION BY {_DEDUP_COLUMNS}) AS kept_v_id,
           NOT coalesce(time_in <= time_out, false) AS bad_times,
           NOT coalesce(split_part(visitor_name, ' ', 1) = last_name AND split_part(visitor_name, ' ', 2) = first_name
                        AND visitor_name IS NOT NULL, false) AS bad_identity,
           {_MINUTES} AS visit_duration, {_DAY_PART} AS day_part
    FROM completed c LEFT JOIN gym_members USING (personal_code) LEFT JOIN gyms USING (gym_code)
),
fated AS (
    SELECT j.*, CASE
        WHEN v_id <> kept_v_id THEN 'duplicate'
        WHEN bad_times OR bad_identity THEN 'review'
        WHEN gym_id IS NULL OR visit_date IS NULL OR (year(visit_date) <> 2025 AND date_key IS NULL) THEN 'unresolved'
        WHEN stored THEN 'present' ELSE 'loaded' END AS fate
    FROM judged j LEFT JOIN calendar_days ON date_key = visit_date
    LEFT JOIN (SELECT DISTINCT {_FACT_COLUMNS}, true AS stored FROM visit_facts) USING ({_FACT_COLUMNS})
)"""

_PASS = f"WITH {_MERGED}, {_CLASSIFIED}"


def _missing_dates_sql(first: str, last: str) -> str:
    return f"""
SELECT d AS date_key, day(d)::INT AS day_number_of_month, month(d)::INT AS month_number_of_year,
       year(d)::INT AS year_number, rpad(dayname(d), 9, ' ') AS day_name, rpad(monthname(d), 9, ' ') AS month_name
FROM (SELECT unnest(generate_series({first}, {last}, INTERVAL 1 DAY))::DATE AS d)
WHERE d NOT IN (SELECT date_key FROM calendar_days)
"""


_MISSING_DATES_2025 = _missing_dates_sql("DATE '2025-01-01'", "DATE '2025-12-31'")

_NEW_MEMBERS = """
SELECT (SELECT coalesce(max(member_id), 0) FROM gym_members) + row_number() OVER (ORDER BY v_id) AS member_id,
       personal_code, words[if(split_feed, 2, 1)] AS last_name, words[if(split_feed, 1, 2)] AS first_name, v_id
FROM (
    SELECT *, string_split(visitor_name, ' ') AS words
    FROM staged_visits ANTI JOIN gym_members USING (personal_code) LEFT JOIN gyms USING (gym_code)
    WHERE personal_code IS NOT NULL AND len(words) = 2 AND words[1] <> '' AND words[2] <> ''
    QUALIFY v_id = min(v_id) OVER (PARTITION BY personal_code)
)
"""

TABLE_SIZES = f"""
SELECT 'dim_gym' AS table_name, count(*) AS row_count, max(gym_id) AS last_id FROM gyms
UNION ALL SELECT 'dim_member', count(*), max(member_id) FROM gym_members
UNION ALL SELECT 'dim_date', count(*), NULL FROM (FROM calendar_days UNION ALL {_MISSING_DATES_2025})
UNION ALL SELECT 'fact_visit', count(*), max(visit_id) FROM visit_facts
UNION ALL SELECT 'staging', count(*), max(v_id) FROM staged_visits
"""

# Expected facts omit their surrogate keys, which only need to be unique and greater than the existing ones.
_LOADED = f"SELECT v_id, {_FACT_COLUMNS} FROM fated WHERE fate = 'loaded'"
LOADED_FACTS = f"{_PASS} {_LOADED}"
PAIRED_FACTS = f"WITH {_PAIRED}, {_CLASSIFIED} {_LOADED}"

REVIEW_QUEUE = f"""{_PASS}
SELECT v_id, visit_date, gym_code, personal_code, visitor_name, time_in, time_out, bad_times, bad_identity,
       visit_duration, day_part, 1 AS times_processed_automatically
FROM fated WHERE fate = 'review'
"""

ROW_LEDGER = f"{_PASS} SELECT v_id, batch_no, fate, nullif(kept_v_id, v_id) AS kept_v_id FROM fated"

FILLED_CALENDAR = f"""
SELECT *, false AS added FROM calendar_days UNION ALL SELECT *, true FROM ({_MISSING_DATES_2025})
"""

ENROLLED_MEMBERS = f"""
SELECT *, false AS added FROM gym_members UNION ALL SELECT * EXCLUDE (v_id), true FROM ({_NEW_MEMBERS})
"""

NAME_REPAIRS = f"""WITH {_REPAIRED}
SELECT v_id, old_name, visitor_name AS new_name, old_name IS NULL AND visitor_name IS NOT NULL AS filled, swapped
FROM repaired WHERE filled OR swapped
"""

MERGE_LOG = f"""WITH {_MERGED}
SELECT v_id, visit_date, personal_code, filled_column, filled_time, donor_v_id FROM gifts JOIN timed USING (v_id)
"""

HALF_PAIRS = f"""WITH {_PARSED_TIMES}, {_pairs_sql("timed")}
FROM pairs
UNION ALL
SELECT if(time_in IS NULL, NULL, v_id), if(time_in IS NULL, v_id, NULL), gym_code, personal_code, visit_date,
       time_in, time_out
FROM halves WHERE v_id NOT IN (SELECT unnest([in_v_id, out_v_id]) FROM pairs)
"""

DUPLICATE_GROUPS = f"""WITH {_PARSED_TIMES}
SELECT min(v_id) AS kept_v_id, count(*) - 1 AS removed, min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM timed GROUP BY {_DEDUP_COLUMNS} HAVING count(*) > 1
"""

CONSTRAINT_VIOLATIONS = f"""
FROM (
    SELECT 'visit_facts' AS table_name, unnest([
        if(gym_id NOT IN (SELECT gym_id FROM gyms), 'gym_fk', NULL),
        if(member_id NOT IN (SELECT member_id FROM gym_members), 'member_fk', NULL),
        if(visit_date_key NOT IN (SELECT date_key FROM calendar_days), 'date_fk', NULL),
        if(day_part NOT IN ('Morning', 'Day', 'Evening'), 'day_part_enum', NULL),
        if(visit_duration < 0, 'duration_check', NULL),
        if(copies > 1, 'unique_visit', NULL)]) AS rule_name, visit_id AS row_id
    FROM (SELECT *, count(*) OVER (PARTITION BY {_FACT_COLUMNS}) AS copies FROM visit_facts)
    UNION ALL
    SELECT 'staged_visits', unnest([
        if(visit_date || gym_code || personal_code || visitor_name || time_in || time_out IS NULL, 'not_null', NULL),
        if(gym_code IS NOT NULL AND gym_code NOT IN (SELECT gym_code FROM gyms), 'gym_fk', NULL),
        if(personal_code IS NOT NULL AND personal_code NOT IN (SELECT personal_code FROM gym_members),
           'member_fk', NULL),
        if(year(visit_date) <> 2025 AND visit_date NOT IN (SELECT date_key FROM calendar_days), 'date_fk', NULL),
        if({is_invalid_time_sql("time_in")} OR {is_invalid_time_sql("time_out")}, 'time_type', NULL),
        if({clock_seconds_sql("time_in")} > {clock_seconds_sql("time_out")}, 'time_check', NULL),
        if(copies > 1, 'unique_visit', NULL)]), v_id
    FROM (SELECT *, count(*) OVER (PARTITION BY {_DEDUP_COLUMNS}) AS copies FROM staged_visits)
) WHERE rule_name IS NOT NULL
"""

FACT_LISTING = """
SELECT row_number() OVER (ORDER BY visit_date_key, gym_code NULLS LAST, personal_code NULLS LAST, visit_id) AS line_no,
       visit_id, visit_date_key, gym_code, personal_code, visit_duration, day_part
FROM visit_facts LEFT JOIN gyms USING (gym_id) LEFT JOIN gym_members USING (member_id)
"""

SUPERSEDED_ROWS = f"""WITH {_PARSED_TIMES}
SELECT a.v_id, min(b.v_id) AS superseded_by, arg_min(b.batch_no - a.batch_no, b.v_id) AS batches_waited
FROM timed a JOIN timed b USING (gym_code, personal_code, visit_date)
WHERE NOT a.split AND (a.time_in IS NULL) <> (a.time_out IS NULL) AND b.v_id > a.v_id AND b.time_in <= b.time_out
  AND (a.time_in = b.time_in OR a.time_out = b.time_out)
GROUP BY a.v_id
"""

FEED_QUALITY = f"""WITH {_PARSED_TIMES}
SELECT batch_no, gym_code, count(*) AS row_count, count(*) FILTER (visitor_name IS NULL) AS null_names,
       count(*) FILTER (member_id IS NULL) AS unknown_cards,
       count(*) FILTER (time_in IS NULL OR time_out IS NULL) AS incomplete,
       count(*) FILTER (time_in > time_out) AS reversed_times, count(*) FILTER (v_id > first_v_id) AS repeats,
       count(*) FILTER (visit_date < DATE '2025-01-01' + to_months(batch_no - 1)) AS late_rows
FROM (SELECT *, min(v_id) OVER (PARTITION BY {_DEDUP_COLUMNS}) AS first_v_id FROM timed)
LEFT JOIN gym_members USING (personal_code)
GROUP BY ALL
"""

CARD_CLASHES = f"""WITH {_PARSED_TIMES},
stays AS (
    SELECT min(v_id) AS v_id, personal_code, visit_date, gym_code, time_in, time_out
    FROM timed WHERE time_in < time_out GROUP BY ALL
)
SELECT a.v_id, personal_code, visit_date, a.gym_code, count(*) AS clashes
FROM stays a JOIN stays b USING (personal_code, visit_date)
WHERE a.gym_code <> b.gym_code AND a.time_in < b.time_out AND b.time_in < a.time_out
GROUP BY ALL
"""

USAGE_SUMMARY = """
SELECT gym_code, month_start, day_name, day_part, count(*) AS visits, count(DISTINCT member_id) AS members,
       sum(visit_duration)::BIGINT AS total_minutes, avg(visit_duration) AS mean_minutes
FROM (
    SELECT * REPLACE (rtrim(day_name, ' ') AS day_name), date_trunc('month', date_key)::DATE AS month_start
    FROM visit_facts JOIN gyms USING (gym_id) JOIN calendar_days ON date_key = visit_date_key
)
GROUP BY CUBE (gym_code, month_start, day_name, day_part) HAVING count(*) > 0
"""

PEAK_OCCUPANCY = f"""WITH {_PARSED_TIMES}, {_pairs_sql("timed")},
stays AS (
    SELECT DISTINCT gym_code, visit_date, personal_code, time_in, time_out
    FROM (FROM timed UNION ALL BY NAME FROM pairs) SEMI JOIN gyms USING (gym_code)
    WHERE visit_date IS NOT NULL AND time_in < time_out
),
moments AS (
    SELECT gym_code, visit_date, moment, count(*) AS stays,
           count(*) FILTER (time_in <= moment AND moment < time_out) AS inside
    FROM (SELECT DISTINCT gym_code, visit_date, time_in AS moment FROM stays) JOIN stays USING (gym_code, visit_date)
    GROUP BY ALL
)
SELECT gym_code, visit_date, stays, max(inside) AS peak, first(moment ORDER BY inside DESC, moment) AS peak_time
FROM moments GROUP BY ALL
"""

HOURLY_CHECKINS = f"""WITH {_PARSED_TIMES}
SELECT gym_id, visit_date, time_in // 3600 AS hour_of_day, count(*) AS checkins
FROM (SELECT DISTINCT gym_id, visit_date, personal_code, time_in FROM timed JOIN gyms USING (gym_code))
WHERE visit_date IS NOT NULL AND time_in IS NOT NULL GROUP BY ALL
"""

ROLLING_ACTIVE_MEMBERS = """
SELECT g.gym_id, date_key, count(*) FILTER (visit_date_key = date_key) AS visits,
       count(DISTINCT member_id) FILTER (visit_date_key = date_key) AS active_1,
       count(DISTINCT member_id) FILTER (visit_date_key > date_key - 7) AS active_7,
       count(DISTINCT member_id) AS active_28
FROM gyms g CROSS JOIN calendar_days
LEFT JOIN visit_facts f ON f.gym_id = g.gym_id AND visit_date_key BETWEEN date_key - 27 AND date_key
WHERE date_key BETWEEN (SELECT min(visit_date_key) FROM visit_facts) AND (SELECT max(visit_date_key) FROM visit_facts)
GROUP BY ALL
"""

MEMBER_PROFILES = """
WITH weeks AS (SELECT DISTINCT member_id, date_trunc('week', visit_date_key)::DATE AS monday FROM visit_facts),
runs AS (
    SELECT member_id, monday - 7 * (row_number() OVER (PARTITION BY member_id ORDER BY monday))::INT AS run FROM weeks
),
streaks AS (
    SELECT member_id, max(weeks) AS streak FROM (SELECT *, count(*) AS weeks FROM runs GROUP BY ALL) GROUP BY ALL
),
facts AS (
    SELECT *, visit_date_key - lag(visit_date_key) OVER (PARTITION BY member_id ORDER BY visit_date_key) AS gap,
           count(*) OVER (PARTITION BY member_id, gym_id) AS at_gym
    FROM visit_facts
)
SELECT member_id, count(visit_id) AS visits, coalesce(sum(visit_duration), 0)::BIGINT AS total_minutes,
       min(visit_date_key) AS first_visit, max(visit_date_key) AS last_visit,
       first(gym_id ORDER BY at_gym DESC, gym_id) AS favourite_gym_id,
       coalesce(max(streak), 0)::INT AS longest_week_streak, nullif(max(gap), 0)::INT AS longest_gap_days
FROM gym_members LEFT JOIN facts USING (member_id) LEFT JOIN streaks USING (member_id)
GROUP BY member_id
"""

RETENTION_COHORTS = """
WITH visits AS (
    SELECT member_id, visit_date_key, max(visit_date_key) OVER () AS latest,
           date_trunc('month', min(visit_date_key) OVER (PARTITION BY member_id))::DATE AS cohort_month
    FROM visit_facts
)
SELECT cohort_month, months_since, count(DISTINCT member_id) AS cohort_size,
       count(DISTINCT member_id) FILTER (date_diff('month', cohort_month, visit_date_key) = months_since)
           AS active_members,
       active_members / cohort_size AS retention
FROM (SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, latest)))::INT AS months_since FROM visits)
GROUP BY cohort_month, months_since
"""

_NULL_WORKING_COLUMNS = """NULL::INT AS times_processed_automatically, NULL::VARCHAR AS day_part,
       NULL::INT AS visit_duration"""

SERIALLY_STAGED_VISITS = f"""WITH {_PARSED_TIMES}
SELECT row_number() OVER (ORDER BY batch_no, t.v_id) AS v_id, * EXCLUDE (v_id, split), 0 AS require_manual_processing,
       {_NULL_WORKING_COLUMNS}, t.v_id AS source_no
FROM timed t
"""

WIDENED_VISITS = f"SELECT *, {_NULL_WORKING_COLUMNS} FROM staged_visits"
MEMBERS_WITH_NEW_CARDS = (
    f"SELECT *, NULL::BIGINT AS v_id FROM gym_members UNION ALL {_NEW_MEMBERS}"
)

CALENDAR_FOR_STAGED_DATES = "FROM calendar_days UNION ALL" + _missing_dates_sql(
    "(SELECT min(visit_date) FROM staged_visits)",
    "(SELECT max(visit_date) FROM staged_visits)",
)

NAMES_FILLED_FROM_CARDS = (
    f"WITH {_REPAIRED} SELECT v_id, personal_code, visitor_name FROM filled"
)

NORMALIZED_NAMES = rf"""WITH {_PARSED_TIMES}
SELECT v_id,
       if(split, regexp_replace(t.visitor_name, '(?s)^([^ ]*) ([^ ]*).*', '\2 \1'), t.visitor_name) AS visitor_name
FROM timed t
"""

TIMES_AFTER_MERGING = f"WITH {_MERGED} SELECT v_id, time_in, time_out FROM completed"
TIMES_AFTER_PAIRING = f"WITH {_PAIRED} SELECT v_id, time_in, time_out FROM completed"
ROWS_CHANGED_BY_MERGING = f"SELECT v_id, visit_date, personal_code, filled_column AS changed_column FROM ({MERGE_LOG})"

DEDUPLICATED_VISITS = f"""WITH {_PARSED_TIMES}
SELECT * EXCLUDE (split) FROM timed QUALIFY v_id = min(v_id) OVER (PARTITION BY {_DEDUP_COLUMNS})
"""

TIME_FLAGS = f"""WITH {_PARSED_TIMES}
SELECT v_id, time_in, time_out, if(time_in <= time_out, 0, 1) AS require_manual_processing FROM timed
"""

IDENTITY_FLAGS = """
SELECT v_id, if(visitor_name IS NOT NULL AND split_part(visitor_name, ' ', 1) = last_name
                AND split_part(visitor_name, ' ', 2) = first_name, 0, 1) AS require_manual_processing
FROM staged_visits LEFT JOIN gym_members USING (personal_code)
"""

REORDERED_TIMES = f"""WITH {_PARSED_TIMES}
SELECT v_id, if(t.time_in > t.time_out, t.time_out, t.time_in) AS time_in,
       if(t.time_in > t.time_out, t.time_in, t.time_out) AS time_out
FROM timed t
"""

ROWS_WITHOUT_VALID_TIMES = f"SELECT v_id, time_in, time_out FROM ({TIME_FLAGS}) WHERE require_manual_processing = 1"
RAW_DURATIONS = (
    f"WITH {_PARSED_TIMES} SELECT v_id, {_MINUTES} AS visit_duration FROM timed"
)
RAW_DAY_PARTS = f"WITH {_PARSED_TIMES} SELECT v_id, {_DAY_PART} AS day_part FROM timed"
KEYED_CLEAN_VISITS = f"{_PASS} SELECT v_id, {_FACT_COLUMNS} FROM fated WHERE fate IN ('present', 'loaded')"

FACTS_AFTER_INSERT = f"""{_PASS}
FROM visit_facts
UNION ALL
SELECT (SELECT coalesce(max(visit_id), 0) FROM visit_facts) + row_number() OVER (ORDER BY v_id), {_FACT_COLUMNS}
FROM fated WHERE fate = 'loaded'
"""

COUNTED_REVIEW_ROWS = f"SELECT v_id, 1 AS require_manual_processing, times_processed_automatically FROM ({REVIEW_QUEUE})"
REQUEUED_REVIEW_ROWS = f"SELECT v_id, 0 AS require_manual_processing, times_processed_automatically FROM ({REVIEW_QUEUE})"
VISITS_BY_DATE = "FROM staged_visits ORDER BY visit_date NULLS LAST, v_id"

MONTHLY_VISITS_PER_GYM = """
SELECT gym_code, year_number, month_number_of_year, count(*) AS visits, sum(visit_duration)::BIGINT AS total_minutes
FROM visit_facts JOIN gyms USING (gym_id) JOIN calendar_days ON date_key = visit_date_key
GROUP BY ALL
"""

MERGED_MEMBERS = """
WITH RECURSIVE namesakes AS (
    SELECT a.member_id AS one, b.member_id AS other, a.personal_code AS x, b.personal_code AS y
    FROM gym_members a JOIN gym_members b USING (last_name, first_name)
),
matches AS (
    SELECT DISTINCT one, other FROM (SELECT *, unnest(range(length(x) + 1)) AS n FROM namesakes)
    WHERE x[:n] = y[:n] AND (x[n + 2:] = y[n + 2:] OR x[n + 2:] = y[n + 1:] OR x[n + 1:] = y[n + 2:])
),
reached(member_id, other) AS (
    SELECT member_id, member_id FROM gym_members
    UNION SELECT member_id, m.other FROM reached r JOIN matches m ON m.one = r.other
),
people AS (
    SELECT member_id, min(other) AS kept_member_id, count(*) AS group_size,
           (SELECT count(*) FROM visit_facts f WHERE f.member_id = reached.member_id) AS facts_before
    FROM reached GROUP BY member_id
)
SELECT member_id, personal_code, kept_member_id, group_size, facts_before,
       if(member_id = kept_member_id, sum(facts_before) OVER (PARTITION BY kept_member_id), 0)::BIGINT AS facts_after
FROM gym_members JOIN people USING (member_id)
"""
