"""The same questions stated in DuckDB SQL, over views named after the input tables.

These statements are an independent second implementation used to test the
Spark plans: each constant computes exactly what the Spark query of the same
name returns. Shared steps are common table expressions defined once here.
"""

# Raw rows of logged loads: table rows plus decoded pages, failed paged loads
# dropped, each row carrying its load's dataset and stamp.
FEED_CTE = r"""
loads AS (
  SELECT DISTINCT ON (load_id) * FROM load_runs
),
responses AS (
  SELECT load_id, page_offset, http_status, body,
         http_status = 200 AND coalesce(json_valid(body), false) AS ok
  FROM (
    SELECT *, row_number() OVER (PARTITION BY load_id, page_offset ORDER BY attempt DESC) AS rn
    FROM feed_pages
  ) WHERE rn = 1
),
failed AS (
  SELECT load_id FROM responses GROUP BY load_id HAVING NOT bool_and(ok)
),
results AS (
  SELECT load_id, page_offset,
         CASE WHEN ok THEN json_extract(CASE WHEN ok THEN body END, '$.results') END AS res
  FROM responses
  WHERE load_id NOT IN (SELECT load_id FROM failed)
),
records AS (
  SELECT load_id, page_offset, unnest(CAST(res AS JSON[])) AS rec
  FROM results WHERE json_type(res) = 'ARRAY'
),
page_rows AS (
  SELECT load_id, page_offset,
         json_extract_string(rec, '$.date') AS date,
         json_extract_string(rec, '$.datatype') AS datatype,
         json_extract_string(rec, '$.station') AS station,
         json_extract_string(rec, '$.attributes') AS attributes,
         CASE WHEN json_type(rec, '$.value') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
               AND TRY_CAST(json_extract_string(rec, '$.value') AS DOUBLE)
                   = floor(TRY_CAST(json_extract_string(rec, '$.value') AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(json_extract_string(rec, '$.value') AS DOUBLE) AS INTEGER) END AS value
  FROM records
),
delivered AS (
  SELECT load_id, page_offset, date, datatype, station, attributes, value FROM readings
  WHERE load_id NOT IN (SELECT load_id FROM failed)
  UNION ALL
  SELECT * FROM page_rows
),
raw AS (
  SELECT d.*, l.dataset, l.ingestion_ts FROM delivered d JOIN loads l USING (load_id)
)"""

# The first failing rule of a raw row (DuckDB reads the date with strptime).
REASON_EXPR = r"""
CASE
  WHEN date IS NULL
    OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
    OR try_strptime(date, '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'eventtime not parseable'
  WHEN datatype IS NULL THEN 'datatype is null'
  WHEN station IS NULL THEN 'station is null'
  WHEN value IS NULL THEN 'value is null'
  WHEN value < 0 THEN 'value < 0'
END"""

CLASSIFIED_CTE = (
    r""",
classified AS (
  SELECT *, """
    + REASON_EXPR
    + r""" AS bad_reason FROM raw
),
valid AS (
  SELECT load_id, dataset, ingestion_ts, datatype, station, attributes, value,
         CAST(strptime(date, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS eventtime,
         CAST(strptime(date, '%Y-%m-%dT%H:%M:%S') AS DATE) AS event_date,
         epoch(CAST(strptime(date, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP))::BIGINT * 1000 AS date_epoch_ms,
         CASE WHEN attributes IS NULL THEN NULL ELSE string_split(attributes, ',') END AS attributes_arr
  FROM classified WHERE bad_reason IS NULL
),
owners AS (
  SELECT dataset, event_date, arg_max(load_id, (ingestion_ts, load_id)) AS load_id
  FROM valid GROUP BY dataset, event_date
),
stored AS (
  SELECT v.* FROM valid v JOIN owners o USING (dataset, event_date, load_id)
)"""
)
VALID_CTE = FEED_CTE + CLASSIFIED_CTE


def with_stored(select: str) -> str:
    """A statement over the raw, classified, valid and stored relations."""
    return "WITH " + VALID_CTE + "\n" + select


STORED_GOOD_SQL = with_stored(
    """SELECT eventtime, datatype, station, attributes_arr, value, date_epoch_ms, ingestion_ts, dataset, event_date
FROM stored"""
)

# The same relations for a feed without recorded pages.
VALID_CTE_NO_PAGES = VALID_CTE.replace(
    """  UNION ALL
  SELECT * FROM page_rows""",
    "",
)


def with_table_rows_only(select: str) -> str:
    """A statement over the relations of a feed whose loads are all table rows."""
    return "WITH " + VALID_CTE_NO_PAGES + "\n" + select


MISSING = "value = 99999"
PARSEABLE = "bad_reason IS DISTINCT FROM 'eventtime not parseable'"
EVENT_DAY = "CAST(try_strptime(date, '%Y-%m-%dT%H:%M:%S') AS DATE)"
SPAN = "(SELECT CAST(unnest(generate_series(DATE '2010-04-01', DATE '2010-09-30', INTERVAL 1 DAY)) AS DATE) AS day)"

# Validation over the readings table alone -----------------------------------------

CLASSIFY_ROWS_SQL = (
    "SELECT load_id, page_offset, date, datatype, station, attributes, value, "
    + REASON_EXPR
    + " AS bad_reason FROM readings"
)

VALID_ROWS_SQL = (
    """
SELECT load_id,
       CAST(strptime(date, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS eventtime,
       datatype, station,
       CASE WHEN attributes IS NULL THEN NULL ELSE string_split(attributes, ',') END AS attributes_arr,
       value,
       epoch(CAST(strptime(date, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP))::BIGINT * 1000 AS date_epoch_ms,
       CAST(strptime(date, '%Y-%m-%dT%H:%M:%S') AS DATE) AS event_date
FROM (SELECT *, """
    + REASON_EXPR
    + """ AS bad_reason FROM readings) WHERE bad_reason IS NULL"""
)

STATION_MISSING_PCT_SQL = (
    """
SELECT station, count(*)::BIGINT AS total_observations,
       count(*) FILTER (WHERE value = 99999)::BIGINT AS missing_observations,
       CAST(count(*) FILTER (WHERE value = 99999) AS DOUBLE) * 100.0 / count(*) AS missing_pct
FROM (SELECT *, """
    + REASON_EXPR
    + """ AS bad_reason FROM readings) WHERE bad_reason IS NULL GROUP BY station"""
)

# Pages ------------------------------------------------------------------------------

PAGE_PLAN_SQL = """
SELECT load_id, CAST(k AS INTEGER) AS page_index, (1 + k * page_limit)::BIGINT AS page_offset
FROM (SELECT load_id, page_limit,
             unnest(range(0, (reported_count + page_limit - 1) // page_limit)) AS k
      FROM (SELECT DISTINCT ON (load_id) * FROM load_runs)
      WHERE reported_count > 0 AND page_limit > 0)"""

DECODE_PAGES_SQL = with_stored("SELECT load_id, page_offset, date, datatype, station, attributes, value FROM page_rows")

PAGE_FETCH_REPORT_SQL = with_stored(
    """
, per_page AS (
  SELECT r.load_id, r.ok,
         CASE WHEN r.ok AND json_type(x.res) = 'ARRAY' THEN json_array_length(x.res) ELSE 0 END AS n
  FROM responses r
  LEFT JOIN (SELECT load_id, page_offset,
                    json_extract(CASE WHEN ok THEN body END, '$.results') AS res
             FROM responses WHERE ok) x USING (load_id, page_offset)
)
SELECT p.load_id,
       CASE WHEN any_value(l.load_id) IS NULL THEN NULL
            WHEN any_value(l.reported_count) = 0 THEN 0
            ELSE (any_value(l.reported_count) + any_value(l.page_limit) - 1) // any_value(l.page_limit) END::BIGINT
         AS pages_expected,
       count(*)::BIGINT AS pages_seen,
       any_value(a.attempts)::BIGINT AS attempts,
       (any_value(a.attempts) - count(*))::BIGINT AS retries,
       NOT bool_and(p.ok) AS failed,
       CASE WHEN bool_and(p.ok) THEN sum(p.n) ELSE 0 END::BIGINT AS records
FROM per_page p
JOIN (SELECT load_id, count(*) AS attempts FROM feed_pages GROUP BY load_id) a USING (load_id)
LEFT JOIN loads l USING (load_id)
GROUP BY p.load_id"""
)

# Stored table -------------------------------------------------------------------------

INGEST_LOADS_SQL = STORED_GOOD_SQL

INGEST_QUARANTINE_SQL = with_stored(
    "SELECT date, datatype, station, attributes, value, bad_reason, ingestion_ts FROM classified WHERE bad_reason IS NOT NULL"
)

STATION_DAY_SUMMARY_SQL = with_stored(
    """SELECT station, event_date, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE value = 99999)::BIGINT AS missing,
       coalesce(sum(value) FILTER (WHERE value <> 99999), 0)::BIGINT AS precip_total,
       max(value) FILTER (WHERE value <> 99999) AS max_value
FROM stored GROUP BY station, event_date"""
)

MONTHLY_STATION_SUMMARY_SQL = with_stored(
    """SELECT station, strftime(event_date, '%Y-%m') AS month, count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE value = 99999)::BIGINT AS missing,
       CAST(count(*) FILTER (WHERE value = 99999) AS DOUBLE) * 100.0 / count(*) AS missing_pct,
       coalesce(sum(value) FILTER (WHERE value <> 99999), 0)::BIGINT AS precip_total,
       CAST(count(DISTINCT event_date) AS INTEGER) AS days_with_readings
FROM stored GROUP BY station, strftime(event_date, '%Y-%m')"""
)

STATION_COVERAGE_SQL = with_stored(
    """SELECT station, min(eventtime) AS first_eventtime, max(eventtime) AS last_eventtime,
       CAST(count(DISTINCT event_date) FILTER (WHERE event_date BETWEEN DATE '2010-04-01' AND DATE '2010-09-30') AS INTEGER)
         AS days_with_readings,
       CAST(count(DISTINCT event_date) FILTER (WHERE event_date BETWEEN DATE '2010-04-01' AND DATE '2010-09-30') AS DOUBLE)
         * 100.0 / 183.0 AS coverage_pct
FROM stored GROUP BY station"""
)

OUTAGE_RUNS_SQL = with_stored(
    """, t AS (SELECT station, datatype, eventtime, bool_and(value = 99999) AS miss FROM stored GROUP BY ALL),
g AS (SELECT *, row_number() OVER (PARTITION BY station, datatype ORDER BY eventtime)
               - row_number() OVER (PARTITION BY station, datatype, miss ORDER BY eventtime) AS grp FROM t)
SELECT station, datatype, min(eventtime) AS run_start, max(eventtime) AS run_end, count(*)::BIGINT AS times
FROM g WHERE miss GROUP BY station, datatype, grp HAVING count(*) >= 4"""
)

CONFLICTING_READINGS_SQL = with_stored(
    """SELECT station, datatype, eventtime, count(*)::BIGINT AS rows, count(DISTINCT value)::BIGINT AS distinct_values,
       min(value) AS min_value, max(value) AS max_value
FROM stored GROUP BY station, datatype, eventtime HAVING count(DISTINCT value) >= 2"""
)

LATEST_READING_PER_KEY_SQL = with_stored(
    """, pl AS (SELECT station, datatype, eventtime, load_id, ingestion_ts, max(value) AS v FROM valid GROUP BY ALL)
SELECT station, datatype, eventtime, arg_max(v, (ingestion_ts, load_id)) AS value,
       arg_max(load_id, (ingestion_ts, load_id)) AS load_id, count(*)::BIGINT AS loads
FROM pl GROUP BY station, datatype, eventtime"""
)

MISSING_PCT_BY_DAY_SQL = with_stored(
    """SELECT event_date, count(*)::BIGINT AS readings, count(*) FILTER (WHERE value = 99999)::BIGINT AS missing,
       CAST(count(*) FILTER (WHERE value = 99999) AS DOUBLE) * 100.0 / count(*) AS missing_pct,
       count(DISTINCT station)::BIGINT AS stations
FROM stored GROUP BY event_date"""
)

ROLLING_MISSING_PCT_SQL = with_stored(
    """, d AS (SELECT station, event_date, count(*) AS n, count(*) FILTER (WHERE value = 99999) AS m FROM stored GROUP BY ALL)
SELECT station, event_date, (sum(n) OVER w)::BIGINT AS total_7d, (sum(m) OVER w)::BIGINT AS missing_7d,
       CAST(sum(m) OVER w AS DOUBLE) * 100.0 / (sum(n) OVER w) AS missing_pct_7d
FROM d WINDOW w AS (PARTITION BY station ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""
)

TOP_MISSING_STATIONS_SQL = with_stored(
    """, m AS (SELECT station, count(*)::BIGINT AS total_observations,
                 count(*) FILTER (WHERE value = 99999)::BIGINT AS missing_observations,
                 CAST(count(*) FILTER (WHERE value = 99999) AS DOUBLE) * 100.0 / count(*) AS missing_pct
          FROM stored GROUP BY station)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY missing_pct DESC, total_observations DESC, station ASC) AS INTEGER) AS rank,
         station, total_observations, missing_observations, missing_pct
  FROM m WHERE total_observations >= 100) WHERE rank <= 20"""
)

ATTRIBUTE_FLAG_COUNTS_SQL = with_stored(
    """SELECT CAST(pos AS INTEGER) AS position, flag, count(*)::BIGINT AS rows
FROM (SELECT unnest(attributes_arr) AS flag, unnest(range(1, len(attributes_arr) + 1)) AS pos
      FROM stored WHERE attributes_arr IS NOT NULL)
GROUP BY pos, flag"""
)

LEARNED_VALUE_BOUNDS_SQL = with_stored(
    """, tr AS (SELECT station, value, row_number() OVER (PARTITION BY station ORDER BY value) AS rn,
                  count(*) OVER (PARTITION BY station) AS n
           FROM stored WHERE value <> 99999 AND event_date < DATE '2010-08-01'),
b AS (SELECT station, min(value) FILTER (WHERE rn * 100 >= 99 * n) AS bound FROM tr GROUP BY station)
SELECT s.station, s.eventtime, s.value, b.bound FROM stored s JOIN b USING (station)
WHERE s.value <> 99999 AND s.event_date >= DATE '2010-08-01' AND s.value > b.bound"""
)

PARTITION_SKEW_REPORT_SQL = with_stored(
    """, ps AS (SELECT event_date, station, count(*) AS n FROM stored GROUP BY ALL)
SELECT event_date, sum(n)::BIGINT AS rows, count(*)::BIGINT AS stations,
       arg_min(station, (-n, station)) AS top_station, max(n)::BIGINT AS top_rows,
       CAST(max(n) AS DOUBLE) * 100.0 / sum(n) AS top_share_pct
FROM ps GROUP BY event_date"""
)

CHECK_VALUE_RANGE_SQL = with_stored(
    "SELECT dataset, station, datatype, eventtime, value FROM stored WHERE (value < 0 OR value > 300) AND value <> 99999"
)

ROWS_SINCE_WATERMARK_SQL = with_stored("SELECT station, value, ingestion_ts FROM stored WHERE ingestion_ts > 0")

CHECK_MISSING_DAYS_SQL = with_stored(
    """, present AS (SELECT DISTINCT dataset, station, event_date FROM stored),
span AS """
    + SPAN
    + """,
a AS (SELECT k.dataset, k.station, s.day FROM (SELECT DISTINCT dataset, station FROM present) k, span s
      EXCEPT SELECT dataset, station, event_date FROM present),
b AS (SELECT d.dataset, CAST(NULL AS VARCHAR) AS station, s.day FROM (SELECT DISTINCT dataset FROM present) d, span s
      EXCEPT SELECT DISTINCT dataset, CAST(NULL AS VARCHAR), event_date FROM present)
SELECT * FROM a UNION ALL SELECT * FROM b"""
)

CHECK_METRICS_SQL = with_stored(
    """, kept AS (SELECT station, count(*) AS t, count(*) FILTER (WHERE value = 99999) AS m FROM valid GROUP BY station),
rec AS (SELECT station, count(*) AS t, count(*) FILTER (WHERE value = 99999) AS m FROM stored GROUP BY station)
SELECT coalesce(k.station, r.station) AS station, k.t::BIGINT AS stored_total, k.m::BIGINT AS stored_missing,
       r.t::BIGINT AS recomputed_total, r.m::BIGINT AS recomputed_missing
FROM kept k FULL OUTER JOIN rec r ON k.station = r.station
WHERE k.t IS DISTINCT FROM r.t OR k.m IS DISTINCT FROM r.m"""
)

# Per-load audits ---------------------------------------------------------------------

REPEATED_ROWS_BY_LOAD_SQL = with_stored(
    """, g AS (SELECT load_id, date, datatype, station, attributes, value, count(*) AS n FROM raw GROUP BY ALL)
SELECT load_id, sum(n)::BIGINT AS raw_rows, count(*)::BIGINT AS distinct_rows, (sum(n) - count(*))::BIGINT AS repeated_rows
FROM g GROUP BY load_id"""
)

LATE_ROWS_REPORT_SQL = with_stored(
    """, d AS (SELECT c.load_id, """
    + EVENT_DAY
    + """ AS d, CAST(l.start_day AS DATE) AS lo, CAST(l.end_day AS DATE) AS hi
          FROM classified c JOIN loads l USING (load_id) WHERE """
    + PARSEABLE.replace("bad_reason", "c.bad_reason")
    + """)
SELECT load_id, count(*) FILTER (WHERE d < lo)::BIGINT AS before_range, count(*) FILTER (WHERE d > hi)::BIGINT AS after_range,
       min(d) AS min_event_date, max(d) AS max_event_date
FROM d WHERE d < lo OR d > hi GROUP BY load_id"""
)

LOAD_DAYS_CTE = ", ld AS (SELECT dataset, event_date, load_id, ingestion_ts, count(*) AS rows FROM valid GROUP BY ALL)"

REPLAY_DAY_DIFF_SQL = with_stored(
    LOAD_DAYS_CTE
    + """
, x AS (SELECT load_id, dataset, event_date, lag(load_id) OVER w AS previous_load_id,
               lag(rows) OVER w AS rows_before, rows AS rows_after
        FROM ld WINDOW w AS (PARTITION BY dataset, event_date ORDER BY ingestion_ts, load_id))
SELECT load_id, dataset, event_date, previous_load_id, rows_before::BIGINT AS rows_before, rows_after::BIGINT AS rows_after
FROM x WHERE previous_load_id IS NOT NULL"""
)

LOAD_DAY_OWNER_SQL = with_stored(
    LOAD_DAYS_CTE
    + """
SELECT dataset, event_date, arg_max(load_id, (ingestion_ts, load_id)) AS owner_load_id,
       arg_max(ingestion_ts, (ingestion_ts, load_id)) AS owner_ingestion_ts,
       arg_max(rows, (ingestion_ts, load_id))::BIGINT AS rows, count(*)::BIGINT AS loads_delivering
FROM ld GROUP BY dataset, event_date"""
)

REJECT_RATES_BY_LOAD_SQL = with_stored(
    """, t AS (SELECT load_id, count(*) AS n FROM classified GROUP BY load_id)
SELECT c.load_id, c.bad_reason, count(*)::BIGINT AS rows, CAST(count(*) AS DOUBLE) * 100.0 / any_value(t.n) AS pct_of_load
FROM classified c JOIN t USING (load_id) WHERE c.bad_reason IS NOT NULL GROUP BY c.load_id, c.bad_reason"""
)

STATION_ID_VARIANTS_SQL = r"""
WITH p AS (SELECT station, count(*)::BIGINT AS rows, lower(regexp_replace(station, '^\s+|\s+$', '', 'g')) AS canonical
           FROM readings WHERE station IS NOT NULL GROUP BY station)
SELECT canonical, station, rows FROM p
WHERE canonical IN (SELECT canonical FROM p GROUP BY canonical HAVING count(*) >= 2)"""

LOAD_LATENCY_SQL = with_stored(
    """SELECT load_id, max(eventtime) AS newest_eventtime, min(eventtime) AS oldest_eventtime,
       (any_value(ingestion_ts) - epoch_ms(max(eventtime)))::BIGINT AS latency_ms
FROM valid GROUP BY load_id"""
)

MISSING_BY_LOAD_STATION_SQL = with_stored(
    """SELECT load_id, station, count(*)::BIGINT AS batch_total, count(*) FILTER (WHERE value = 99999)::BIGINT AS batch_missing,
       max(ingestion_ts) AS batch_max_ingestion_ts_ms
FROM valid GROUP BY load_id, station"""
)

CHECK_DAILY_COUNTS_SQL = with_stored(
    """, dl AS (SELECT load_id, CASE WHEN """
    + PARSEABLE
    + " THEN "
    + EVENT_DAY
    + """ END AS day, count(*)::BIGINT AS delivered_rows FROM classified GROUP BY ALL),
rp AS (SELECT DISTINCT ON (load_id, day) load_id, day, reported_rows FROM source_day_counts),
j AS (SELECT coalesce(dl.load_id, rp.load_id) AS load_id, coalesce(dl.day, rp.day) AS day, rp.reported_rows,
             coalesce(dl.delivered_rows, 0)::BIGINT AS delivered_rows
      FROM dl FULL OUTER JOIN rp ON dl.load_id = rp.load_id AND dl.day IS NOT DISTINCT FROM rp.day)
SELECT * FROM j WHERE reported_rows IS DISTINCT FROM delivered_rows"""
)

CHECK_QUARANTINE_SQL = with_stored(
    "SELECT bad_reason, count(*)::BIGINT AS rows FROM classified WHERE bad_reason IS NOT NULL GROUP BY bad_reason"
)

CHECK_INGEST_SQL = with_stored(
    """, c AS (SELECT load_id, count(*) AS raw_rows, count(*) FILTER (WHERE bad_reason IS NULL) AS good_rows,
                 count(*) FILTER (WHERE bad_reason IS NOT NULL) AS bad_rows FROM classified GROUP BY load_id),
rk AS (SELECT load_id, count(*) FILTER (WHERE n > 1) AS repeated_keys
       FROM (SELECT load_id, station, datatype, eventtime, count(*) AS n FROM valid GROUP BY ALL) GROUP BY load_id),
em AS (SELECT load_id, count(*) FILTER (WHERE date_epoch_ms <> epoch(eventtime)::BIGINT * 1000) AS epoch_mismatch
       FROM valid GROUP BY load_id)
SELECT l.load_id, coalesce(raw_rows, 0)::BIGINT AS raw_rows, coalesce(good_rows, 0)::BIGINT AS good_rows,
       coalesce(bad_rows, 0)::BIGINT AS bad_rows,
       coalesce(raw_rows, 0) = coalesce(good_rows, 0) + coalesce(bad_rows, 0) AS balanced,
       coalesce(epoch_mismatch, 0)::BIGINT AS epoch_mismatch, coalesce(repeated_keys, 0)::BIGINT AS repeated_keys,
       (coalesce(raw_rows, 0) - l.reported_count)::BIGINT AS count_drift
FROM loads l LEFT JOIN c USING (load_id) LEFT JOIN rk USING (load_id) LEFT JOIN em USING (load_id)"""
)

RUN_STAGES_SQL = with_stored(
    """, per AS (
  SELECT l.load_id, l.ingestion_ts,
         CASE WHEN l.load_id IN (SELECT load_id FROM failed) THEN 'failed'
              WHEN count(c.load_id) = 0 THEN 'empty' ELSE 'ok' END AS status,
         count(c.load_id) FILTER (WHERE c.bad_reason IS NULL)::BIGINT AS good_rows,
         count(c.load_id) FILTER (WHERE c.bad_reason IS NOT NULL)::BIGINT AS bad_rows,
         CAST(count(DISTINCT """
    + EVENT_DAY.replace("date", "c.date", 1)
    + """) FILTER (WHERE c.bad_reason IS NULL) AS INTEGER) AS days_replaced
  FROM loads l LEFT JOIN classified c USING (load_id)
  GROUP BY l.load_id, l.ingestion_ts)
SELECT load_id, ingestion_ts, status, good_rows, bad_rows, days_replaced,
       coalesce(max(CASE WHEN good_rows > 0 THEN ingestion_ts END)
                OVER (ORDER BY ingestion_ts, load_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT
         AS watermark_after
FROM per"""
)

BACKFILL_PLAN_SQL = with_stored(
    """, span AS """
    + SPAN
    + """,
grid AS (SELECT d.dataset, s.day FROM (SELECT DISTINCT dataset FROM loads) d, span s),
live AS (SELECT *,
                CASE WHEN regexp_full_match(start_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(start_day, '%Y-%m-%d') AS DATE) END AS s,
                CASE WHEN regexp_full_match(end_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(end_day, '%Y-%m-%d') AS DATE) END AS e
         FROM loads WHERE load_id NOT IN (SELECT load_id FROM failed)),
cov AS (SELECT load_id, dataset, ingestion_ts, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day
        FROM live WHERE s <= e),
own AS (SELECT dataset, day, arg_max(load_id, (ingestion_ts, load_id)) AS load_id FROM cov
        WHERE day BETWEEN DATE '2010-04-01' AND DATE '2010-09-30' GROUP BY dataset, day),
dlv AS (SELECT load_id, """
    + EVENT_DAY
    + """ AS day, count(*) AS n FROM classified WHERE """
    + PARSEABLE
    + """ GROUP BY ALL),
rep AS (SELECT DISTINCT ON (load_id, day) load_id, day, reported_rows FROM source_day_counts),
short AS (SELECT o.dataset, o.day FROM own o JOIN rep r USING (load_id, day) LEFT JOIN dlv d USING (load_id, day)
          WHERE r.reported_rows IS NOT NULL AND coalesce(d.n, 0) < r.reported_rows),
empty AS (SELECT dataset, day FROM grid EXCEPT SELECT DISTINCT dataset, event_date FROM stored),
need AS (SELECT dataset, day FROM empty UNION SELECT dataset, day FROM short),
isl AS (SELECT dataset, day, day - CAST(row_number() OVER (PARTITION BY dataset ORDER BY day) AS INTEGER) AS g FROM need),
runs AS (SELECT dataset, min(day) AS s, max(day) AS e FROM isl GROUP BY dataset, g),
ks AS (SELECT dataset, s, e, unnest(range(0, (e - s) // 31 + 1)) AS k FROM runs)
SELECT dataset, CAST(s + CAST(k * 31 AS INTEGER) AS DATE) AS chunk_start,
       CAST(least(s + CAST(k * 31 + 30 AS INTEGER), e) AS DATE) AS chunk_end
FROM ks"""
)

# Streams replayed over the readings table ---------------------------------------------

STREAMING_INGEST_SQL = with_table_rows_only(
    """SELECT eventtime, datatype, station, attributes_arr, value, date_epoch_ms, ingestion_ts, dataset, event_date
FROM stored"""
)

STREAMING_REJECT_COUNTS_SQL = (
    "SELECT bad_reason, count(*)::BIGINT AS rows FROM (SELECT "
    + REASON_EXPR
    + " AS bad_reason FROM readings) WHERE bad_reason IS NOT NULL GROUP BY bad_reason"
)

STREAMING_STATION_LAST_SEEN_SQL = (
    """
WITH v AS (
  SELECT station, value, CAST(strptime(date, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS eventtime
  FROM (SELECT *, """
    + REASON_EXPR
    + """ AS bad_reason FROM readings) WHERE bad_reason IS NULL)
SELECT station, max(eventtime) AS last_eventtime, arg_max(value, (eventtime, value)) AS last_value,
       count(*)::BIGINT AS readings
FROM v GROUP BY station"""
)

# Each load is one micro-batch; its watermark is the newest valid event time of
# earlier loads minus two days, and a valid row strictly before it is dropped.
STREAMING_DAILY_COUNTS_LATE_SQL = with_table_rows_only(
    """, per_load AS (SELECT l.load_id, l.ingestion_ts, max(v.eventtime) AS newest
                  FROM loads l LEFT JOIN valid v USING (load_id) GROUP BY l.load_id, l.ingestion_ts),
wm AS (SELECT load_id, max(newest) OVER (ORDER BY ingestion_ts, load_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                       - INTERVAL 2 DAY AS watermark
       FROM per_load)
SELECT v.event_date, count(*)::BIGINT AS readings
FROM valid v JOIN wm USING (load_id)
WHERE wm.watermark IS NULL OR v.eventtime >= wm.watermark
GROUP BY v.event_date"""
)

# State log ------------------------------------------------------------------------------

UPSERT_STATE_SQL = """
SELECT pipeline_name, arg_max(last_ingestion_ts_ms, (updated_at_ms, last_ingestion_ts_ms)) AS last_ingestion_ts_ms,
       max(updated_at_ms) AS updated_at_ms
FROM state_updates WHERE last_ingestion_ts_ms IS NOT NULL GROUP BY pipeline_name"""

READ_WATERMARK_SQL = (
    "WITH up AS (" + UPSERT_STATE_SQL + """)
SELECT 'missing_metrics' AS pipeline_name,
       coalesce((SELECT last_ingestion_ts_ms FROM up WHERE pipeline_name = 'missing_metrics'), 0)::BIGINT
         AS last_ingestion_ts_ms"""
)

STATE_ANOMALIES_SQL = """
WITH u AS (SELECT *, row_number() OVER (PARTITION BY pipeline_name, last_ingestion_ts_ms, updated_at_ms) AS copy_no
           FROM state_updates),
p AS (SELECT *, max(last_ingestion_ts_ms) OVER (PARTITION BY pipeline_name ORDER BY updated_at_ms
                  RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM u),
f AS (SELECT pipeline_name, updated_at_ms, last_ingestion_ts_ms,
             CASE WHEN copy_no > 1 THEN 'repeat' WHEN last_ingestion_ts_ms IS NULL THEN 'null'
                  WHEN last_ingestion_ts_ms < prev_max THEN 'regression' END AS issue FROM p)
SELECT * FROM f WHERE issue IS NOT NULL"""

CHECK_STATE_FRESHNESS_SQL = with_stored(
    ", up AS ("
    + UPSERT_STATE_SQL
    + """),
nw AS (SELECT max(ingestion_ts) AS m FROM valid)
SELECT pipeline_name, last_ingestion_ts_ms, nw.m AS newest_ingestion_ts, nw.m - last_ingestion_ts_ms AS lag_ms,
       1293840000000 - updated_at_ms AS age_ms,
       (nw.m - last_ingestion_ts_ms) > 0 OR (1293840000000 - updated_at_ms) > 86400000 AS stale
FROM up, nw"""
)

# Backfill requests --------------------------------------------------------------------

DATE_CHUNKS_SQL = """
WITH r AS (SELECT DISTINCT * FROM backfill_requests),
p AS (SELECT request_id, dataset, chunk_days AS c,
             CASE WHEN regexp_full_match(start_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(start_day, '%Y-%m-%d') AS DATE) END AS s,
             CASE WHEN regexp_full_match(end_day, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(end_day, '%Y-%m-%d') AS DATE) END AS e
      FROM r),
ks AS (SELECT request_id, dataset, s, e, c, unnest(range(0, (e - s) // c + 1)) AS k
       FROM p WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s AND c >= 1)
SELECT request_id, dataset, CAST(s + CAST(k * c AS INTEGER) AS DATE) AS chunk_start,
       CAST(least(s + CAST(k * c + c - 1 AS INTEGER), e) AS DATE) AS chunk_end
FROM ks"""

# Storage listing ------------------------------------------------------------------------

LIVE_FILES_CTE = """
lf AS (SELECT * FROM (SELECT *, max(run_id) OVER (PARTITION BY table_name, dataset, partition_day) AS pmax,
                             max(run_id) OVER (PARTITION BY table_name) AS tmax FROM table_files)
       WHERE CASE WHEN table_name = 'good' THEN run_id = pmax
                  WHEN table_name IN ('missing_metrics', 'pipeline_state') THEN run_id = tmax ELSE true END),
plan AS (SELECT table_name, dataset, partition_day, count(*)::BIGINT AS live_files, sum(size_bytes)::BIGINT AS live_bytes,
                CASE WHEN count(*) FILTER (WHERE record_count IS NULL) = 0 THEN sum(record_count) END::BIGINT AS live_records,
                greatest(1, (sum(size_bytes) + 134217727) // 134217728)::BIGINT AS target_files
         FROM lf GROUP BY table_name, dataset, partition_day),
runs AS (SELECT r.table_name, r.run_id, r.files, r.bytes,
                CAST(row_number() OVER (PARTITION BY r.table_name ORDER BY r.run_id DESC) AS INTEGER) AS run_rank,
                r.run_id IN (SELECT run_id FROM lf WHERE lf.table_name = r.table_name) AS has_live
         FROM (SELECT table_name, run_id, count(*)::BIGINT AS files, sum(size_bytes)::BIGINT AS bytes
               FROM table_files GROUP BY table_name, run_id) r)"""

INSPECT_FILES_SQL = """
SELECT table_name, dataset, partition_day, count(*)::BIGINT AS files,
       CASE WHEN count(*) FILTER (WHERE record_count IS NULL) = 0 THEN sum(record_count) END::BIGINT AS records,
       sum(size_bytes)::BIGINT AS bytes, count(*) FILTER (WHERE size_bytes < 134217728)::BIGINT AS small_files,
       count(*) FILTER (WHERE size_bytes = 0)::BIGINT AS empty_files, count(DISTINCT run_id)::BIGINT AS runs
FROM table_files GROUP BY table_name, dataset, partition_day"""

COMPACT_FILES_SQL = (
    "WITH "
    + LIVE_FILES_CTE
    + """
SELECT table_name, dataset, partition_day, live_files, live_bytes, live_records, target_files,
       live_files > target_files AS rewrite FROM plan"""
)

RETAIN_LAST_RUNS_SQL = (
    "WITH "
    + LIVE_FILES_CTE
    + """
SELECT table_name, run_id, files, bytes, run_rank, run_rank <= 3 OR has_live AS kept FROM runs"""
)

MAINTAIN_TABLES_SQL = (
    "WITH "
    + LIVE_FILES_CTE.replace("FROM table_files", "FROM (SELECT * FROM table_files WHERE table_name IN ('good', 'bad', 'missing_metrics', 'pipeline_state'))")
    + """
SELECT r.table_name, p.live_files_before, p.live_files_after, p.live_bytes, p.live_records, r.runs_before, r.runs_kept
FROM (SELECT table_name, count(*)::BIGINT AS runs_before, count(*) FILTER (WHERE run_rank <= 3 OR has_live)::BIGINT AS runs_kept
      FROM runs GROUP BY table_name) r
LEFT JOIN (SELECT table_name, sum(live_files)::BIGINT AS live_files_before,
                  sum(CASE WHEN live_files > target_files THEN target_files ELSE live_files END)::BIGINT AS live_files_after,
                  sum(live_bytes)::BIGINT AS live_bytes,
                  CASE WHEN count(*) FILTER (WHERE live_records IS NULL) = 0 THEN sum(live_records) END::BIGINT AS live_records
           FROM plan GROUP BY table_name) p USING (table_name)"""
)

STATION_REPORTING_GAPS_SQL = with_stored(
    """, t AS (SELECT DISTINCT station, eventtime FROM stored),
g AS (SELECT station, lag(eventtime) OVER (PARTITION BY station ORDER BY eventtime) AS gap_start, eventtime AS gap_end FROM t),
r AS (SELECT station, gap_start, gap_end, CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds,
             row_number() OVER (PARTITION BY station ORDER BY epoch(gap_end) - epoch(gap_start) DESC, gap_start ASC) AS rn
      FROM g WHERE gap_start IS NOT NULL),
c AS (SELECT station, count(*)::BIGINT AS distinct_times FROM t GROUP BY station)
SELECT r.station, gap_start, gap_end, gap_seconds, distinct_times FROM r JOIN c USING (station) WHERE rn = 1"""
)

GAUGE_READINGS = """, g AS (
  SELECT station, datatype, eventtime AS t, max(value) AS v FROM stored WHERE value <> 99999 GROUP BY ALL
)"""

STORM_EVENTS_SQL = with_stored(
    GAUGE_READINGS
    + """, w AS (
  SELECT *, lag(t) OVER (PARTITION BY station, datatype ORDER BY t) AS before FROM g WHERE v > 0
), s AS (
  SELECT *, sum(CASE WHEN before IS NULL OR t > before + INTERVAL 6 HOUR THEN 1 ELSE 0 END)
            OVER (PARTITION BY station, datatype ORDER BY t) AS storm FROM w
)
SELECT station, datatype, min(t) AS storm_start, max(t) AS storm_end, count(*)::BIGINT AS wet_times, sum(v)::BIGINT AS total,
       max(v) AS peak, arg_max(t, (v, -epoch_us(t))) AS peak_time
FROM s GROUP BY station, datatype, storm"""
)

RAINFALL_EXTREMES_SQL = with_stored(
    GAUGE_READINGS
    + """, h AS (SELECT unnest([1, 3, 6, 12, 24])::INTEGER AS hours),
s AS (
  SELECT a.station, a.datatype, hours, a.t, sum(b.v)::BIGINT AS total
  FROM g a CROSS JOIN h JOIN g b
    ON a.station = b.station AND a.datatype = b.datatype AND b.t <= a.t AND b.t > a.t - to_hours(hours)
  GROUP BY ALL
)
SELECT station, datatype, hours, max(total) AS max_total, arg_max(t, (total, -epoch_us(t))) AS window_end
FROM s GROUP BY station, datatype, hours"""
)

REPROCESS_QUARANTINE_SQL = with_stored(
    r""", fixed AS (
  SELECT * EXCLUDE (date), try_strptime(
    CASE WHEN regexp_full_match(trim(date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{1,2}:[0-9]{2}:[0-9]{2}([.]0+)?Z?')
         THEN replace(regexp_extract(trim(date, ' '), '^[^.Z]*'), 'T', ' ') END, '%Y-%m-%d %H:%M:%S') AS eventtime
  FROM classified WHERE bad_reason = 'eventtime not parseable'
), c AS (
  SELECT *, CAST(eventtime AS DATE) AS event_date FROM fixed
  WHERE eventtime IS NOT NULL AND datatype IS NOT NULL AND station IS NOT NULL AND value >= 0
), takers AS (
  SELECT * FROM owners UNION ALL
  SELECT dataset, event_date, arg_max(load_id, (ingestion_ts, load_id)) FROM c ANTI JOIN owners USING (dataset, event_date) GROUP BY ALL
)
SELECT load_id, eventtime, datatype, station, CASE WHEN attributes IS NOT NULL THEN string_split(attributes, ',') END AS attributes_arr,
       value, epoch(eventtime)::BIGINT * 1000 AS date_epoch_ms, ingestion_ts, dataset, event_date
FROM c SEMI JOIN takers USING (dataset, event_date, load_id)"""
)

# Changes between loads -----------------------------------------------------------------

# Each day's loads in order, with the load before and the one after.
TURNS_CTE = """, turns AS (
  SELECT *, lag(load_id) OVER w AS previous_id, lead(load_id) OVER w AS next_id
  FROM (SELECT DISTINCT dataset, event_date, load_id, ingestion_ts FROM valid)
  WINDOW w AS (PARTITION BY dataset, event_date ORDER BY ingestion_ts, load_id)
)"""

CHANGE_FEED_SQL = with_stored(
    TURNS_CTE
    + """, copies AS (
  SELECT load_id, dataset, event_date, eventtime, datatype, station, attributes_arr, value, count(*) AS n FROM valid GROUP BY ALL
), compared AS (
  SELECT t.load_id, c.* EXCLUDE (load_id, n), n AS after, 0 AS before FROM copies c JOIN turns t USING (dataset, event_date, load_id)
  UNION ALL
  SELECT t.load_id, c.* EXCLUDE (load_id, n), 0, n FROM copies c JOIN turns t
  ON t.dataset = c.dataset AND t.event_date = c.event_date AND t.previous_id = c.load_id
)
SELECT load_id, dataset, event_date, eventtime, datatype, station, attributes_arr, value, (sum(after) - sum(before))::BIGINT AS copies
FROM compared GROUP BY ALL HAVING sum(after) <> sum(before)"""
)

# The metrics of every station after every load, compared with those after the load before.
STATION_METRICS_CHANGES_SQL = with_stored(
    TURNS_CTE
    + """, held AS (
  SELECT station, t.load_id, t.ingestion_ts, next_id, n.ingestion_ts AS next_ts, count(*) AS total, count(*) FILTER (WHERE value = 99999) AS missing
  FROM valid v JOIN turns t USING (dataset, event_date, load_id) LEFT JOIN loads n ON n.load_id = next_id GROUP BY ALL
), after_load AS (
  SELECT l.load_id, l.ingestion_ts, s.station, coalesce(sum(total), 0) AS total, coalesce(sum(missing), 0) AS missing
  FROM loads l CROSS JOIN (SELECT DISTINCT station FROM valid) s LEFT JOIN held h
  ON h.station = s.station AND (h.ingestion_ts, h.load_id) <= (l.ingestion_ts, l.load_id)
     AND (next_id IS NULL OR (next_ts, next_id) > (l.ingestion_ts, l.load_id))
  GROUP BY ALL
), moved AS (
  SELECT *, lag(total, 1, 0) OVER w AS total_before, lag(missing, 1, 0) OVER w AS missing_before
  FROM after_load WINDOW w AS (PARTITION BY station ORDER BY ingestion_ts, load_id)
)
SELECT load_id, station, total::BIGINT AS total_observations, missing::BIGINT AS missing_observations,
       CASE WHEN total = 0 THEN 0.0::DOUBLE ELSE missing * 100.0::DOUBLE / total END AS missing_pct,
       CASE WHEN total_before > 0 THEN missing_before * 100.0::DOUBLE / total_before END AS previous_pct
FROM moved WHERE total <> total_before OR missing <> missing_before"""
)

# A row stays unless a later load was asked for its day and brought rows for it, or repeats its reading.
RESTORED_CTE = """, asked AS (
  SELECT dataset, event_date, max((v.ingestion_ts, v.load_id)) AS whole FROM valid v JOIN loads l USING (load_id, dataset)
  WHERE event_date BETWEEN try_cast(start_day AS DATE) AND try_cast(end_day AS DATE) GROUP BY ALL
), repeated AS (
  SELECT dataset, station, datatype, eventtime, max((ingestion_ts, load_id)) AS newest FROM valid GROUP BY ALL
), restored AS (
  SELECT v.* FROM valid v JOIN repeated USING (dataset, station, datatype, eventtime) LEFT JOIN asked USING (dataset, event_date)
  WHERE (ingestion_ts, load_id) = newest AND (whole IS NULL OR newest >= whole)
)"""

RESTORE_OVERWRITTEN_DAYS_SQL = with_stored(
    RESTORED_CTE
    + """
SELECT eventtime, datatype, station, attributes_arr, value, date_epoch_ms, ingestion_ts, dataset, event_date FROM restored"""
)

FILL_MISSING_READINGS_SQL = with_stored(
    RESTORED_CTE
    + """, times AS (
  SELECT station, datatype, eventtime, max(value) FILTER (WHERE value BETWEEN 0 AND 300) AS reading FROM restored GROUP BY ALL
), normed AS (
  SELECT *, avg(reading) OVER (PARTITION BY station, datatype) AS norm FROM times
), ratios AS (
  SELECT *, avg(CASE WHEN norm > 0 THEN reading / norm END) OVER w AS ratio, count(CASE WHEN norm > 0 THEN reading END) OVER w AS n
  FROM normed WINDOW w AS (PARTITION BY datatype, eventtime)
)
SELECT station, datatype, eventtime, coalesce(reading, norm * ratio)::DOUBLE AS value,
       reading IS NULL AND norm * ratio IS NOT NULL AS estimated,
       (CASE WHEN reading IS NULL AND norm * ratio IS NOT NULL THEN n ELSE 0 END)::BIGINT AS gauges
FROM ratios"""
)

# Requests to the source ---------------------------------------------------------------

# A page's response is its first attempt that is not followed by another one. The order
# of requests takes the place of the load stamp until the rows are stored.
ANSWERS_CTE = r"""
kinds AS (
  SELECT *, CASE WHEN error IN ('connect', 'read') THEN error
                 WHEN error IS NULL AND http_status IN (429, 500, 502, 503, 504) THEN 'status' END AS kind
  FROM source_responses
),
tries AS (
  SELECT *, count(kind) OVER w AS failures, count(*) FILTER (WHERE kind = 'connect') OVER w AS connects,
         count(*) FILTER (WHERE kind = 'read') OVER w AS reads, count(*) FILTER (WHERE kind = 'status') OVER w AS busy
  FROM kinds WINDOW w AS (PARTITION BY request_id, page_offset ORDER BY attempt)
),
answers AS (
  SELECT DISTINCT ON (request_id, page_offset) request_id, page_offset, body,
         error IS NULL AND coalesce(http_status = 200, false) AND coalesce(json_valid(body), false) AS ok
  FROM tries WHERE kind IS NULL OR failures > 8 OR connects > 3 OR reads > 3 OR busy > 5
  ORDER BY request_id, page_offset, attempt
),
firsts AS (
  SELECT request_id, coalesce(TRY_CAST(json_extract_string(CASE WHEN ok THEN body END, '$.metadata.resultset.count') AS BIGINT), 0) AS n
  FROM answers WHERE page_offset = 1 AND ok
),
needed AS (
  SELECT f.request_id, f.n, unnest(range(1, f.n + 1, 1000)) AS page_offset FROM firsts f
),
failed_requests AS (
  SELECT DISTINCT n.request_id FROM needed n LEFT JOIN answers a USING (request_id, page_offset) WHERE NOT coalesce(a.ok, false)
),
bodies AS (
  SELECT a.request_id, json_extract(CASE WHEN a.ok THEN a.body END, '$.results') AS res
  FROM needed n JOIN answers a USING (request_id, page_offset)
  WHERE n.request_id NOT IN (SELECT request_id FROM failed_requests)
),
request_records AS (
  SELECT request_id, unnest(CAST(res AS JSON[])) AS rec FROM bodies WHERE json_type(res) = 'ARRAY'
),
raw AS (
  SELECT r.request_id AS load_id, q.dataset, epoch_us(q.requested_at) AS ingestion_ts,
         json_extract_string(rec, '$.date') AS date, json_extract_string(rec, '$.datatype') AS datatype,
         json_extract_string(rec, '$.station') AS station, json_extract_string(rec, '$.attributes') AS attributes,
         CASE WHEN json_type(rec, '$.value') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
               AND TRY_CAST(json_extract_string(rec, '$.value') AS DOUBLE)
                   = floor(TRY_CAST(json_extract_string(rec, '$.value') AS DOUBLE))
              THEN TRY_CAST(TRY_CAST(json_extract_string(rec, '$.value') AS DOUBLE) AS INTEGER) END AS value
  FROM request_records r JOIN source_requests q USING (request_id)
  WHERE q.day BETWEEN DATE '2010-04-01' AND DATE '2010-09-30'
)"""

LOAD_DATE_RANGE_SQL = (
    "WITH "
    + ANSWERS_CTE
    + CLASSIFIED_CTE
    + """
SELECT eventtime, datatype, station, attributes_arr, value, date_epoch_ms,
       ingestion_ts // 1000000 * 1000 AS ingestion_ts, dataset, event_date
FROM stored"""
)

# Days that any request brought valid rows for hold those of the last such request, other days those of the loads.
FOLLOW_FEED_SQL = (
    "WITH loaded AS (" + STORED_GOOD_SQL + "), asked AS (WITH "
    + ANSWERS_CTE.replace("  WHERE q.day BETWEEN DATE '2010-04-01' AND DATE '2010-09-30'\n", "")
    + CLASSIFIED_CTE
    + """ SELECT * FROM stored), held AS (
  SELECT station, value FROM loaded ANTI JOIN asked USING (dataset, event_date) UNION ALL SELECT station, value FROM asked
)
SELECT station, count(*)::BIGINT AS total_observations, count(*) FILTER (WHERE value = 99999)::BIGINT AS missing_observations,
       count(*) FILTER (WHERE value = 99999) * 100.0::DOUBLE / count(*) AS missing_pct
FROM held GROUP BY station"""
)
