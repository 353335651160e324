"""SQL statements (DuckDB dialect) stating what several jobs return.

Each constant is a plain SQL statement over the input tables registered as
views under their own names. The test suite runs them in DuckDB and compares
the bags of rows with the Spark jobs of the same name.
"""

# Typed news lines: field count, the 58 narrow fields (the wide layout with
# its three ADM2 codes removed) and whether every number parses.
NEWS_LINES_TYPED_CTE = r"""
WITH s AS (
  SELECT file, line_no, line, string_split(line, chr(9)) AS f FROM news_lines
), n AS (
  SELECT file, line_no, line, len(f) AS w,
         CASE WHEN len(f) = 58 THEN f
              WHEN len(f) = 61 THEN list_concat(list_concat(f[1:39], f[41:47]), list_concat(f[49:55], f[57:61]))
         END AS v
  FROM s
), t AS (
  SELECT *,
    (   (nullif(v[31], '') IS NOT NULL AND TRY_CAST(v[31] AS DOUBLE) IS NULL)
     OR (nullif(v[35], '') IS NOT NULL AND TRY_CAST(v[35] AS DOUBLE) IS NULL)
     OR (nullif(v[40], '') IS NOT NULL AND TRY_CAST(v[40] AS DOUBLE) IS NULL)
     OR (nullif(v[41], '') IS NOT NULL AND TRY_CAST(v[41] AS DOUBLE) IS NULL)
     OR (nullif(v[47], '') IS NOT NULL AND TRY_CAST(v[47] AS DOUBLE) IS NULL)
     OR (nullif(v[48], '') IS NOT NULL AND TRY_CAST(v[48] AS DOUBLE) IS NULL)
     OR (nullif(v[54], '') IS NOT NULL AND TRY_CAST(v[54] AS DOUBLE) IS NULL)
     OR (nullif(v[55], '') IS NOT NULL AND TRY_CAST(v[55] AS DOUBLE) IS NULL)
     OR (nullif(v[32], '') IS NOT NULL AND TRY_CAST(v[32] AS INTEGER) IS NULL)
     OR (nullif(v[33], '') IS NOT NULL AND TRY_CAST(v[33] AS INTEGER) IS NULL)
     OR (nullif(v[34], '') IS NOT NULL AND TRY_CAST(v[34] AS INTEGER) IS NULL)) AS bad
  FROM n
), valid AS (
  SELECT file, line_no, line,
         nullif(v[1], '') AS EventID, nullif(v[27], '') AS EventCode, nullif(v[7], '') AS Actor1Name,
         nullif(v[51], '') AS ActionGeo_Fullname, nullif(v[58], '') AS SOURCEURL,
         CASE WHEN regexp_full_match(v[57], '[0-9]{14}') THEN try_strptime(v[57], '%Y%m%d%H%M%S') END AS event_time
  FROM t WHERE w IN (58, 61) AND NOT bad
)
"""

NEWS_CORRUPT_ROWS_SQL = NEWS_LINES_TYPED_CTE + r"""
SELECT file, line_no, line, CASE WHEN w NOT IN (58, 61) THEN 'field_count' ELSE 'bad_number' END AS reason
FROM t WHERE w NOT IN (58, 61) OR bad
"""

NEWS_PROJECT_SQL = NEWS_LINES_TYPED_CTE + r"""
SELECT EventID, EventCode, Actor1Name, ActionGeo_Fullname, SOURCEURL, event_time FROM valid
"""

NEWS_TEXT_SQL = NEWS_LINES_TYPED_CTE + r"""
SELECT EventID, coalesce(Actor1Name, '') || ' ' || coalesce(EventCode, '') || ' ' || coalesce(ActionGeo_Fullname, '')
       AS news_text
FROM valid
"""

EDIT_PROJECT_SQL = r"""
SELECT title, "user", make_timestamp(CAST(timestamp AS BIGINT) * 1000000) AS timestamp, wiki, parsedcomment,
       make_timestamp(CAST(timestamp AS BIGINT) * 1000000) AS event_time
FROM wiki_edits
"""

ENWIKI_FILTER_SQL = EDIT_PROJECT_SQL + " WHERE wiki = 'enwiki'"

EDIT_TEXT_SQL = r"""
SELECT meta_id, title, coalesce(title, '') || ' ' || coalesce(parsedcomment, '') AS edit_text
FROM wiki_edits WHERE wiki = 'enwiki'
"""

BUCKET_JOIN_SQL = NEWS_LINES_TYPED_CTE + r""",
e AS (
  SELECT title, "user", make_timestamp(CAST(timestamp AS BIGINT) * 1000000) AS edit_time
  FROM wiki_edits WHERE wiki = 'enwiki' AND timestamp IS NOT NULL
)
SELECT valid.EventID, valid.event_time AS news_time, e.title, e."user", e.edit_time,
       date_trunc('hour', valid.event_time) AS time_bucket
FROM valid JOIN e ON date_trunc('hour', valid.event_time) = date_trunc('hour', e.edit_time)
"""

EDIT_BRONZE_COMPACT_SQL = "SELECT * FROM wiki_edits"

LABEL_CONFLICTS_SQL = r"""
SELECT event_id, meta_id, count(*) AS judgements,
       count(*) FILTER (WHERE related) AS related_true,
       count(*) FILTER (WHERE NOT related) AS related_false
FROM pair_labels GROUP BY event_id, meta_id
HAVING count(*) FILTER (WHERE related) > 0 AND count(*) FILTER (WHERE NOT related) > 0
"""

ARCHIVE_MANIFEST_SQL = r"""
SELECT request_id, CAST(pos AS INTEGER) AS position, trim(piece) AS stamp,
       base_url || '/' || trim(piece) || '.export.CSV.zip' AS url
FROM (SELECT request_id, base_url, unnest(string_split(stamps, ',')) AS piece,
             unnest(generate_series(1, len(string_split(stamps, ',')))) AS pos
      FROM archive_requests WHERE stamps IS NOT NULL)
WHERE trim(piece) <> ''
"""

WATERMARK_DELAY_PROFILE_SQL = NEWS_LINES_TYPED_CTE + r""",
nd AS (
  SELECT valid.event_time, floor(epoch(l.file_modified)) - floor(epoch(valid.event_time)) AS d
  FROM valid JOIN news_lines l USING (file, line_no) WHERE valid.event_time IS NOT NULL
), ed AS (
  SELECT make_timestamp(CAST(timestamp AS BIGINT) * 1000000) AS event_time,
         floor(epoch(try_strptime(meta_dt, '%Y-%m-%dT%H:%M:%SZ'))) - timestamp AS d
  FROM wiki_edits
  WHERE wiki = 'enwiki' AND timestamp IS NOT NULL AND try_strptime(meta_dt, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
)
SELECT 'news' AS feed, CAST(event_time AS DATE) AS day, count(*) AS rows,
       quantile_cont(d, 0.99) AS p99_delay_s, CAST(max(d) AS BIGINT) AS max_delay_s,
       count(*) FILTER (WHERE d > 14400) AS over_4h
FROM nd GROUP BY 2
UNION ALL
SELECT 'edit', CAST(event_time AS DATE), count(*), quantile_cont(d, 0.99), CAST(max(d) AS BIGINT),
       count(*) FILTER (WHERE d > 14400)
FROM ed GROUP BY 2
"""
