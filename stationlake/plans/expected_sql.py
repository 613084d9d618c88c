"""DuckDB SQL stating what several jobs return, over the four station tables.

Tests run these against views named ``readings``, ``messages``,
``stations`` and ``lookups`` and compare them with the Spark jobs. They are
written for clarity, not speed; the jobs themselves never use them.
"""

# Distinct readings typed; a date counts only as exactly yyyy-MM-dd naming a real day.
TYPED_CTE = """
typed AS (
  SELECT DISTINCT seq, station_id, date AS date_text, degrees, received_at,
         CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day
  FROM readings
),
judged AS (
  SELECT *, CASE WHEN station_id IS NULL OR station_id = '' THEN 'no_station'
                 WHEN day IS NULL THEN 'bad_date'
                 WHEN degrees IS NULL THEN 'no_degrees' END AS reason
  FROM typed
),
acc AS (
  SELECT seq, station_id AS id, day AS date, degrees AS tmax, degrees - 5.0 AS tmin, received_at
  FROM judged WHERE reason IS NULL
)"""

MERGED_CTE = (
    TYPED_CTE
    + """,
merged AS (
  SELECT id, date, tmax, tmin, seq FROM (
    SELECT id, date, tmax, tmin, seq, 0 AS src FROM stations
    UNION ALL
    SELECT id, date, tmax, tmin, seq, 1 AS src FROM acc
  )
  QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY seq DESC NULLS LAST, src DESC) = 1
)"""
)

STATS_OF = """
SELECT id, count(*) AS record_count, avg(tmax) AS avg_temp, max(tmax) AS max_temp
FROM {table} GROUP BY id ORDER BY record_count DESC, id
"""

SPLIT_BUCKET = (
    "CAST(('0x' || substr(md5('41|' || id || '|' || strftime(date, '%Y-%m-%d')), 1, 8)) AS BIGINT) % 100"
)

COMPLETE_ROWS_SQL = """
SELECT * FROM stations
WHERE tmax IS NOT NULL AND tmin IS NOT NULL AND NOT isnan(tmax) AND NOT isnan(tmin)
"""

TYPED_READINGS_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT seq, station_id AS id, day AS date, degrees, degrees AS tmax, degrees - 5.0 AS tmin, received_at FROM typed
"""
)

ACCEPTED_READINGS_SQL = "WITH " + TYPED_CTE + "\nSELECT seq, id, date, tmax, tmin, received_at FROM acc"

REJECTED_READINGS_SQL = (
    "WITH " + TYPED_CTE + "\nSELECT seq, station_id, date_text AS date, degrees, reason FROM judged WHERE reason IS NOT NULL"
)

REJECTION_REPORT_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT reason, count(*) AS readings, count(DISTINCT station_id) AS stations
FROM judged WHERE reason IS NOT NULL GROUP BY reason
"""
)

LATEST_PER_DAY_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT id, date, tmax, tmin, seq FROM acc
QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY seq DESC) = 1
"""
)

INGEST_COUNT_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT count(*) AS received, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM judged
"""
)

INGEST_PROGRESS_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT stored, seq, received_at FROM (
  SELECT seq, received_at, row_number() OVER (ORDER BY seq) AS stored FROM acc
) WHERE stored % 100 = 0
"""
)

OVERWRITE_AUDIT_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT id, sum(n)::BIGINT AS readings, count(*) AS days, (sum(n) - count(*))::BIGINT AS overwritten,
       max(n) AS max_per_day
FROM (SELECT id, date, count(*) AS n FROM acc GROUP BY id, date) GROUP BY id
"""
)

LATE_ARRIVALS_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
lag AS (
  SELECT id, date_diff('day', date, CAST(timezone('UTC', received_at) AS DATE)) AS d FROM acc
)
SELECT id, count(*) FILTER (WHERE d > 0) AS late_readings,
       CAST(coalesce(max(d) FILTER (WHERE d > 0), 0) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE d < 0) AS ahead_readings
FROM lag GROUP BY id HAVING count(*) FILTER (WHERE d <> 0) > 0
"""
)

REDELIVERED_READINGS_SQL = """
SELECT seq, any_value(station_id) AS station_id, count(*) AS copies
FROM readings GROUP BY seq HAVING count(*) > 1
"""

STATION_STATS_DUCKDB_SQL = STATS_OF.format(table="stations")

TOP_STATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY record_count DESC, id) AS INTEGER) AS rank, * FROM (
  SELECT id, count(*) AS record_count, avg(tmax) AS avg_temp, max(tmax) AS max_temp
  FROM stations GROUP BY id ORDER BY record_count DESC, id LIMIT 10
)
"""

STATION_MAX_SQL = "SELECT max(tmax) AS max_temp FROM stations WHERE id = 'S00000001'"

STATION_MAX_SUMMARY_SQL = "SELECT id, max(tmax) AS max_temp FROM stations GROUP BY id"

STATION_SERIES_SQL = "SELECT * FROM stations WHERE id = 'S00000001' ORDER BY date"

STATIONS_ROW_COUNT_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE tmax IS NOT NULL AND tmin IS NOT NULL AND NOT isnan(tmax) AND NOT isnan(tmin))
         AS complete_rows,
       count(*) = 0 AS is_empty
FROM stations
"""

SETUP_STATIONS_TABLE_SQL = "SELECT id, date, tmax, tmin, seq FROM stations"

FEATURE_VECTORS_SQL = (
    "SELECT id, date, tmax, tmin, [tmax, tmin] AS features FROM (" + COMPLETE_ROWS_SQL + ")"
)

TRAIN_TEST_SPLIT_SQL = (
    "SELECT id, date, (" + SPLIT_BUCKET + ") >= 80 AS in_test FROM (" + COMPLETE_ROWS_SQL + ")"
)

BASELINE_RMSE_SQL = (
    "WITH c AS (SELECT tmax, ("
    + SPLIT_BUCKET
    + ") >= 80 AS t FROM ("
    + COMPLETE_ROWS_SQL
    + """)),
tr AS (SELECT count(*) AS train_rows, avg(tmax) AS train_mean FROM c WHERE NOT t),
te AS (SELECT count(*) AS test_rows, sqrt(avg((tmax - (SELECT train_mean FROM tr)) ^ 2)) AS r FROM c WHERE t)
SELECT train_rows, test_rows, train_mean,
       CASE WHEN train_rows > 0 AND test_rows > 0 THEN r END AS rmse
FROM tr, te
"""
)

MERGED_STATIONS_SQL = "WITH " + MERGED_CTE + "\nSELECT id, date, tmax, tmin, seq FROM merged"

MERGED_STATION_STATS_SQL = "WITH " + MERGED_CTE + STATS_OF.format(table="merged")

MERGED_STATION_MAX_SUMMARY_SQL = "WITH " + MERGED_CTE + "\nSELECT id, max(tmax) AS max_temp FROM merged GROUP BY id"

LOWERED_MAXIMA_SQL = (
    "WITH "
    + MERGED_CTE
    + """,
b AS (SELECT id, max(tmax) AS old_max FROM stations GROUP BY id),
a AS (SELECT id, max(tmax) AS new_max FROM merged GROUP BY id)
SELECT b.id, old_max, new_max FROM b LEFT JOIN a USING (id)
WHERE old_max IS NOT NULL AND (new_max IS NULL OR new_max < old_max)
"""
)

STATIONS_CHANGES_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
w AS (
  SELECT id, date, tmax, seq, src FROM (
    SELECT id, date, tmax, seq, 0 AS src FROM stations
    UNION ALL
    SELECT id, date, tmax, seq, 1 AS src FROM acc
  )
  QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY seq DESC NULLS LAST, src DESC) = 1
)
SELECT w.id, w.date, CASE WHEN s.id IS NULL THEN 'insert' ELSE 'update' END AS change,
       s.tmax AS old_tmax, w.tmax AS new_tmax, w.seq AS new_seq
FROM w LEFT JOIN stations s USING (id, date)
WHERE w.src = 1
"""
)

BOUNDED_MERGED_SQL = (
    "WITH "
    + TYPED_CTE.replace(
        "acc AS (\n  SELECT seq, station_id AS id, day AS date, degrees AS tmax, degrees - 5.0 AS tmin, received_at\n"
        "  FROM judged WHERE reason IS NULL\n)",
        "acc AS (\n  SELECT seq, station_id AS id, day AS date, degrees AS tmax, degrees - 5.0 AS tmin, received_at\n"
        "  FROM judged WHERE reason IS NULL ORDER BY seq LIMIT 1000\n)",
    )
    + """,
merged AS (
  SELECT id, date, tmax, tmin, seq FROM (
    SELECT id, date, tmax, tmin, seq, 0 AS src FROM stations
    UNION ALL
    SELECT id, date, tmax, tmin, seq, 1 AS src FROM acc
  )
  QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY seq DESC NULLS LAST, src DESC) = 1
)
SELECT id, date, tmax, tmin, seq FROM merged
"""
)

STATION_LOOKUP_BATCH_SQL = """
WITH mx AS (SELECT id, max(tmax) AS max_temp FROM stations GROUP BY id)
SELECT l.request_id, l.station_id,
       CASE WHEN l.station_id <> '' THEN mx.max_temp END AS max_temp,
       coalesce(mx.max_temp IS NOT NULL AND l.station_id <> '' AND EXISTS (
         SELECT 1 FROM lookups e WHERE e.station_id = l.station_id AND e.request_id < l.request_id), false) AS cached
FROM lookups l LEFT JOIN mx ON mx.id = l.station_id
"""

TOPIC_DUPLICATES_SQL = """
SELECT partition, CAST(key AS VARCHAR) AS key_text, min("offset") AS first_offset, count(*) AS copies
FROM messages GROUP BY partition, key, value, "timestamp" HAVING count(*) > 1
"""

TOPIC_PARTITION_LOAD_SQL = """
SELECT partition, count(*) AS messages, count(DISTINCT key) AS keys,
       count(*) / (SELECT count(*) FROM messages) AS share
FROM messages GROUP BY partition
"""

# Brute force: each request joins every candidate row of its station, then keeps per day the winner.
ASOF_STATION_MAX_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
rows_ AS (
  SELECT id, date, tmax, seq, 0 AS src, NULL::TIMESTAMPTZ AS received_at FROM stations
  UNION ALL
  SELECT id, date, tmax, seq, 1 AS src, received_at FROM acc
),
seen AS (
  SELECT l.request_id, r.date, r.tmax FROM lookups l JOIN rows_ r
    ON r.id = l.station_id AND (r.received_at IS NULL OR r.received_at <= l.asked_at)
  WHERE l.station_id <> ''
  QUALIFY row_number() OVER (PARTITION BY l.request_id, r.date ORDER BY r.seq DESC NULLS LAST, r.src DESC) = 1
)
SELECT l.request_id, l.station_id, m.max_temp FROM lookups l
LEFT JOIN (SELECT request_id, max(tmax) AS max_temp FROM seen GROUP BY request_id) m USING (request_id)
"""
)

STALE_LOOKUPS_SQL = (
    "WITH at_time AS ("
    + ASOF_STATION_MAX_SQL
    + """),
served AS (SELECT id, max(tmax) AS served_max FROM stations GROUP BY id)
SELECT a.request_id, a.station_id, s.served_max, a.max_temp AS asof_max
FROM at_time a LEFT JOIN served s ON s.id = a.station_id
WHERE a.station_id IS NOT NULL AND a.station_id <> '' AND s.served_max IS DISTINCT FROM a.max_temp
"""
)

REJECTIONS_BY_STATION_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT station_id, count(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
       count(*) FILTER (WHERE reason = 'no_degrees') AS no_degrees, count(*) AS rejected
FROM judged WHERE reason IN ('bad_date', 'no_degrees') GROUP BY station_id
"""
)

UNDO_DELIVERY_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
rivals AS (
  SELECT id, date, tmax, tmin, seq, 0 AS src, false AS faulty FROM stations
  UNION ALL
  SELECT id, date, tmax, tmin, seq, -1, received_at >= '2025-02-01' AND received_at < '2025-02-02' FROM acc
),
winner AS (SELECT * FROM rivals QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY seq DESC NULLS LAST, src DESC) = 1),
sound AS (
  SELECT *, true AS present FROM rivals WHERE NOT faulty
  QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY seq DESC NULLS LAST, src DESC) = 1
)
SELECT id, date, CASE WHEN present THEN 'restore' ELSE 'remove' END AS action, w.tmax AS faulty_tmax, s.tmax, s.tmin, s.seq
FROM winner w LEFT JOIN sound s USING (id, date) WHERE w.faulty
"""
)

DAILY_INGEST_RUNS_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
days AS (
  SELECT CAST(received_at AS DATE) AS run_date, count(*) AS received, count(*) FILTER (reason IS NULL) AS accepted
  FROM judged GROUP BY run_date
),
runs AS (SELECT id, date, CAST(received_at AS DATE) AS run_date, max(seq) AS seq FROM acc GROUP BY ALL),
moves AS (
  SELECT r.run_date, s.id IS NULL AND NOT EXISTS
           (SELECT 1 FROM runs e WHERE e.id = r.id AND e.date = r.date AND e.run_date < r.run_date) AS inserted,
         r.seq > greatest(coalesce(s.seq, -1),
           coalesce((SELECT max(e.seq) FROM runs e WHERE e.id = r.id AND e.date = r.date AND e.run_date < r.run_date), -1)) AS later
  FROM runs r LEFT JOIN stations s ON s.id = r.id AND s.date = r.date
),
counts AS (
  SELECT run_date, count(*) FILTER (inserted) AS inserted, count(*) FILTER (later AND NOT inserted) AS replaced
  FROM moves GROUP BY run_date
)
SELECT run_date, received, accepted, received - accepted AS rejected, coalesce(inserted, 0) AS inserted,
       coalesce(replaced, 0) AS replaced,
       (SELECT count(*) FROM stations) + CAST(sum(coalesce(inserted, 0)) OVER (ORDER BY run_date) AS BIGINT) AS table_rows
FROM days LEFT JOIN counts USING (run_date)
"""
)

STATION_OUTAGES_SQL = (
    "WITH "
    + MERGED_CTE
    + """,
last_day AS (SELECT CAST(max(received_at) AS DATE) - 1 AS e FROM readings),
held AS (SELECT id, date FROM merged WHERE tmax IS NOT NULL AND NOT isnan(tmax)),
calendar AS (
  SELECT id, CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST((SELECT e FROM last_day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM held GROUP BY id
),
lacking AS (
  SELECT id, date, date - CAST(row_number() OVER (PARTITION BY id ORDER BY date) AS INTEGER) AS run
  FROM calendar ANTI JOIN held USING (id, date)
),
found AS (SELECT id, min(date) AS first_day, max(date) AS last_day, count(*) AS days FROM lacking GROUP BY id, run)
SELECT f.*, last_day = (SELECT e FROM last_day) AS ongoing,
       (SELECT count(DISTINCT seq) FROM judged j WHERE j.station_id = f.id AND j.day BETWEEN f.first_day AND f.last_day
          AND (j.degrees IS NULL OR isnan(j.degrees))) AS empty_readings
FROM found f
"""
)

REPAIR_STATION_IDS_SQL = (
    "WITH "
    + MERGED_CTE
    + """,
wide AS (SELECT string_agg(chr(CAST(65281 + i AS INTEGER)), '' ORDER BY i) || chr(12288) AS w, string_agg(chr(CAST(33 + i AS INTEGER)), '' ORDER BY i) || ' ' AS p FROM range(94) t(i)),
plain AS (
  SELECT id, count(*) AS n, translate(trim(translate(id, (SELECT w FROM wide), (SELECT p FROM wide)), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' '),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
  FROM merged GROUP BY id
),
meant AS (SELECT id, first_value(id) OVER (PARTITION BY plain ORDER BY n DESC, length(id), id) AS station FROM plain WHERE plain <> '')
SELECT station, date, tmax, tmin, seq FROM merged JOIN meant USING (id)
QUALIFY row_number() OVER (PARTITION BY station, date ORDER BY seq DESC NULLS LAST, id = station DESC, id) = 1
"""
)

SENSOR_BREAKS_SQL = (
    "WITH "
    + MERGED_CTE
    + """,
finite AS (SELECT id, date, tmax FROM merged WHERE isfinite(tmax)),
placed AS (SELECT *, row_number() OVER (PARTITION BY date ORDER BY tmax) AS r, count(*) OVER (PARTITION BY date) AS m FROM finite),
medians AS (SELECT date, tmax AS median FROM placed WHERE r = (m + 1) // 2),
deviations AS (SELECT id, date, tmax - median AS d FROM finite JOIN medians USING (date)),
ranked AS (
  SELECT a.id, a.date, any_value(a.d) AS d, 2 * count(*) FILTER (b.d < a.d) + count(*) FILTER (b.d = a.d) + 1 AS twice_rank
  FROM deviations a JOIN deviations b USING (id) GROUP BY a.id, a.date
),
summed AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY date) AS k, count(*) OVER (PARTITION BY id) AS n,
         sum(twice_rank) OVER (PARTITION BY id ORDER BY date) AS total
  FROM ranked
),
best AS (
  SELECT id, n, k, CAST(abs(total - k * (n + 1)) AS BIGINT) AS strength FROM summed WHERE k < n
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY strength DESC, k) = 1
),
parts AS (
  SELECT id, s.date, d, s.k > b.k AS later, row_number() OVER (PARTITION BY id, later ORDER BY d) AS r, count(*) OVER (PARTITION BY id, later) AS m
  FROM summed s JOIN best b USING (id)
)
SELECT id, any_value(n) AS days, min(date) FILTER (later) AS break_date,
       max(d) FILTER (later AND r = (m + 1) // 2) - max(d) FILTER (NOT later AND r = (m + 1) // 2) AS shift, any_value(strength) AS strength,
       least(1, 2 * exp(-6 * CAST(any_value(strength) AS DOUBLE) ** 2 / (CAST(any_value(n) AS DOUBLE) ** 3 + any_value(n) ** 2))) AS p_value
FROM parts JOIN best USING (id) GROUP BY id
"""
)
