"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant computes one query's rows over the delivered tables registered
as views under their own names (``request_lines``, ``basket_lines``,
``topic_records``, ``service_replies``, ``name_list``, ``word_list``). The
tests compare the Spark jobs with them. Shared steps are written once as CTE
fragments: line cleaning, Java-compatible splitting and tokenizing, and the
recorded-replies lookup.
"""

from __future__ import annotations


def _split(x: str) -> str:
    """Comma split with trailing empty fields dropped; '' gives ['']."""
    return (
        f"(CASE WHEN {x} = '' THEN [''] WHEN rtrim({x}, ',') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({x}, ','), ',') END)"
    )


def _tokens(x: str) -> str:
    """Split at runs of non-word characters, trailing empty tokens dropped."""
    d = "'[^A-Za-z0-9_]+'"
    rest = f"regexp_replace({x}, '[^A-Za-z0-9_]+$', '')"
    return (
        f"(CASE WHEN {x} IS NULL THEN []::VARCHAR[] WHEN {x} = '' THEN [''] WHEN {rest} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({rest}, {d}) END)"
    )


def _reverse(x: str) -> str:
    """Reverse by code points."""
    return f"array_to_string(list_reverse(string_split({x}, '')), '')"


_NO_CR = "regexp_replace(line, '\\r$', '')"

# Request lines cleaned (one trailing CR, a line-1 BOM), split, headers marked.
REQUEST_CTE = f"""
req AS (
  SELECT file, line_no, landed_at, text, {_split('text')} AS f
  FROM (SELECT file, line_no, landed_at,
               CASE WHEN line_no = 1 AND starts_with({_NO_CR}, chr(65279)) THEN substr({_NO_CR}, 2)
                    ELSE {_NO_CR} END AS text
        FROM request_lines)
),
kept AS (
  SELECT file, line_no, landed_at, text, f[1] AS name, f[2] AS query, len(f) AS n
  FROM req WHERE text <> 'name,query' AND len(f) >= 2
)"""

# The recorded-replies stand-in service, for any relation q(query).
SERVICE_CTE = f"""
answered AS (
  SELECT q.query,
         CASE WHEN r.query IS NULL THEN 200 ELSE r.status END AS status,
         CASE WHEN r.query IS NULL THEN {_reverse('q.query')} ELSE r.body END AS body
  FROM asked q LEFT JOIN service_replies r ON q.query = r.query
),
results AS (
  SELECT query, status,
         CASE WHEN status = 200 THEN coalesce(regexp_replace(body, '[\\r\\n]', '', 'g'), '') ELSE '' END AS results
  FROM answered
)"""

# Order lines (header dropped), split, keyed, with their role.
ORDER_CTE = f"""
ord AS (
  SELECT file, line_no, line, f, len(f) AS n,
         CASE WHEN ends_with(file, '.baseline.csv.gz') THEN 'baseline'
              WHEN ends_with(file, '.candidate.csv.gz') THEN 'candidate' END AS role,
         CASE WHEN len(f) >= 2 THEN array_to_string(f[2:len(f) - 1], ',') END AS order_key
  FROM (SELECT file, line_no, line, {_split('line')} AS f FROM basket_lines
        WHERE line <> 'basket_id,quantity,tpnb,regular_product_price,total_price_with_discount,ad_id,order_timestamp')
),
rows AS (SELECT * FROM ord WHERE n >= 2)"""

PARSE_REQUESTS_SQL = f"""
WITH {REQUEST_CTE}
SELECT file, line_no, name, query, (n - 2)::INT AS extra_fields FROM kept
"""

SPLIT_REQUEST_FIELDS_SQL = f"""
SELECT file, line_no, {_split(_NO_CR)} AS fields, len({_split(_NO_CR)})::INT AS n_fields FROM request_lines
"""

QUARANTINE_MALFORMED_REQUESTS_SQL = f"""
WITH {REQUEST_CTE}
SELECT file, line_no, text AS line, CASE WHEN text = '' THEN 'empty' WHEN len(f) = 0 THEN 'no_fields' ELSE 'one_field' END AS reason
FROM req WHERE text <> 'name,query' AND len(f) < 2
"""

DISTINCT_REQUESTS_SQL = f"""
WITH {REQUEST_CTE}
SELECT name, query, count(*) AS lines, count(DISTINCT file) AS files FROM kept GROUP BY name, query
"""

REQUESTS_PER_NAME_SQL = f"""
WITH {REQUEST_CTE}
SELECT name, count(*) AS lines, count(DISTINCT query) AS distinct_queries, count(DISTINCT file) AS files,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM kept GROUP BY name
"""

TOP_REQUESTERS_SQL = f"""
WITH {REQUEST_CTE},
per AS (SELECT name, count(*) AS lines FROM kept GROUP BY name)
SELECT rank::INT AS rank, name, lines, share FROM (
  SELECT row_number() OVER (ORDER BY lines DESC, name) AS rank, name, lines,
         lines / (SELECT count(*) FROM kept)::DOUBLE AS share FROM per)
WHERE rank <= 10
"""

HOT_REQUESTERS_SQL = f"""
WITH {REQUEST_CTE},
per AS (SELECT name, count(*) AS lines FROM kept GROUP BY name)
SELECT name, lines, lines / (SELECT count(*) FROM kept)::DOUBLE AS share FROM per
WHERE lines / (SELECT count(*) FROM kept)::DOUBLE >= 0.01
"""

QUERY_WORD_COUNTS_SQL = f"""
WITH {REQUEST_CTE},
toks AS (SELECT file, line_no, unnest({_tokens('lower(query)')}) AS word FROM kept)
SELECT word, count(*) AS count, count(DISTINCT (file, line_no)) AS queries FROM toks GROUP BY word
"""

TOP_QUERY_WORDS_SQL = f"""
WITH {REQUEST_CTE},
toks AS (SELECT unnest({_tokens('lower(query)')}) AS word FROM kept),
per AS (SELECT word, count(*) AS count FROM toks WHERE word <> '' GROUP BY word)
SELECT rank::INT AS rank, word, count FROM (
  SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, word, count FROM per) WHERE rank <= 20
"""

UNKNOWN_QUERY_WORDS_SQL = f"""
WITH {REQUEST_CTE},
words AS (SELECT file, line_no,
                 unnest(string_split_regex(regexp_replace(query, '^\\s+|\\s+$', '', 'g'), ' +')) AS word FROM kept)
SELECT word, count(*) AS occurrences, count(DISTINCT (file, line_no)) AS lines FROM words
WHERE word <> '' AND word NOT IN (SELECT word FROM word_list) GROUP BY word
"""

NAME_VOCAB_USAGE_SQL = f"""
WITH {REQUEST_CTE},
words AS (SELECT DISTINCT file, line_no, unnest(string_split(name, ' ')) AS name FROM kept),
used AS (SELECT name, count(*) AS lines FROM words GROUP BY name)
SELECT n.pos, n.name, coalesce(u.lines, 0) AS lines FROM name_list n LEFT JOIN used u ON n.name = u.name
"""

DELIVERY_VALIDATION_REPORT_SQL = f"""
WITH {REQUEST_CTE},
c AS (SELECT *, text = 'name,query' AS head, text <> 'name,query' AND len(f) < 2 AS bad,
             text <> 'name,query' AND len(f) >= 2 AS data FROM req)
SELECT file, count(*) AS lines, count(*) FILTER (head) AS header_lines, count(*) FILTER (bad) AS malformed_lines,
       count(*) FILTER (data) AS data_lines,
       count(*) FILTER (data) - count(DISTINCT text) FILTER (data) AS repeated_lines,
       count(DISTINCT (f[1], f[2])) FILTER (data) AS distinct_pairs,
       count(*) FILTER (data AND len(f) > 2) AS extra_field_lines,
       coalesce(bool_or(head AND line_no = 1), false) AS header_first,
       min(landed_at) AS landed_at
FROM c GROUP BY file
"""

DAILY_REQUEST_VOLUME_SQL = f"""
WITH {REQUEST_CTE},
files AS (SELECT file, min(landed_at) AS landed_at FROM request_lines GROUP BY file),
fd AS (SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS day,
              regexp_extract(file, '(^|/)(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 2)::DATE AS path_day FROM files),
pf AS (SELECT day, count(*) AS files, count(*) FILTER (day - path_day >= 2) AS late_files FROM fd GROUP BY day),
pd AS (SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS data_lines,
              count(DISTINCT (name, query)) AS distinct_pairs FROM kept GROUP BY 1)
SELECT pf.day, files, coalesce(data_lines, 0) AS data_lines, coalesce(distinct_pairs, 0) AS distinct_pairs, late_files
FROM pf LEFT JOIN pd USING (day)
"""

INCREMENTAL_NEW_REQUESTS_SQL = f"""
WITH {REQUEST_CTE}
SELECT name, query, arg_min(file, (landed_at, file)) AS file, min(landed_at) AS landed_at
FROM kept GROUP BY name, query
"""

RESENT_DELIVERY_FILES_SQL = f"""
WITH c AS (SELECT file, min(landed_at) AS landed_at, count(*) AS lines,
                  string_agg(regexp_replace(line, '\\r$', ''), chr(10) ORDER BY line_no) AS content
           FROM request_lines GROUP BY file),
o AS (SELECT file, lines, first_value(file) OVER (PARTITION BY content, lines ORDER BY landed_at, file) AS original
      FROM c)
SELECT file, original, lines FROM o WHERE file <> original
"""

DEDUP_ENRICH_FILE_SQL = f"""
WITH {REQUEST_CTE},
pairs AS (SELECT DISTINCT name, query FROM kept),
asked AS (SELECT DISTINCT query FROM pairs),
{SERVICE_CTE}
SELECT p.name, r.results FROM pairs p JOIN results r USING (query)
"""

LOOKUP_RESULTS_SQL = """
SELECT query, coalesce(status = 200, false) AS ok,
       CASE WHEN status = 200 THEN coalesce(regexp_replace(body, '[\\r\\n]', '', 'g'), '') ELSE '' END AS results
FROM service_replies
"""

ENRICHMENT_FAILURE_REPORT_SQL = f"""
WITH {REQUEST_CTE},
asked AS (SELECT query, count(*) AS lines FROM kept GROUP BY query),
{SERVICE_CTE}
SELECT r.status, count(*) AS queries, sum(a.lines)::BIGINT AS request_lines,
       count(*) FILTER (r.results = '') AS empty_results
FROM results r JOIN asked a USING (query) GROUP BY r.status
"""

LOOKUP_CACHE_UPSERT_SQL = f"""
WITH {REQUEST_CTE},
asked AS (SELECT query, arg_min(file, (landed_at, file)) AS first_file FROM kept GROUP BY query),
{SERVICE_CTE}
SELECT r.query, r.status, r.results, a.first_file FROM results r JOIN asked a USING (query)
"""

ORDER_KEYS_SQL = f"""
WITH {ORDER_CTE}
SELECT file, line_no, order_key, n::INT AS n_fields FROM rows
"""

COGROUP_BASELINE_CANDIDATE_SQL = f"""
WITH {ORDER_CTE}
SELECT order_key, count(*) FILTER (role = 'baseline') AS baseline_rows,
       count(*) FILTER (role = 'candidate') AS candidate_rows,
       count(DISTINCT line) FILTER (role = 'candidate') AS distinct_candidate_rows
FROM rows GROUP BY order_key
"""

INCREMENTAL_DEDUP_SQL = f"""
WITH {ORDER_CTE}
SELECT order_key, array_to_string(min(f), ',') AS line FROM rows
WHERE role = 'candidate' AND order_key NOT IN (SELECT order_key FROM rows WHERE role = 'baseline')
GROUP BY order_key
"""

RECOVER_DROPPED_ORDERS_SQL = f"""
WITH {ORDER_CTE},
written AS (SELECT min(f) AS f FROM rows WHERE role = 'candidate'
            AND order_key NOT IN (SELECT order_key FROM rows WHERE role = 'baseline') GROUP BY order_key)
SELECT DISTINCT array_to_string(f, ',') AS line, order_key,
       CASE WHEN order_key IN (SELECT order_key FROM rows WHERE role = 'baseline') THEN 'baseline' ELSE 'candidate' END AS held_by
FROM rows WHERE role = 'candidate'
  AND f NOT IN (SELECT f FROM rows WHERE role = 'baseline') AND f NOT IN (SELECT f FROM written)
"""

INCREMENTAL_DEDUP_SERIES_SQL = f"""
WITH {ORDER_CTE},
firsts AS (SELECT order_key, min(file) AS file FROM rows WHERE role = 'candidate'
           AND order_key NOT IN (SELECT order_key FROM rows WHERE role = 'baseline') GROUP BY order_key)
SELECT x.file, x.order_key, array_to_string(min(r.f), ',') AS line
FROM firsts x JOIN rows r ON r.order_key = x.order_key AND r.file = x.file GROUP BY x.file, x.order_key
"""

BASELINE_MERGE_SQL = f"""
WITH {ORDER_CTE},
src AS (SELECT order_key, CASE WHEN bool_or(role = 'baseline') THEN 'baseline' ELSE 'candidate' END AS source
        FROM rows GROUP BY order_key)
SELECT s.order_key, s.source, array_to_string(min(r.f), ',') AS line
FROM src s JOIN rows r ON r.order_key = s.order_key AND r.role = s.source GROUP BY s.order_key, s.source
"""

INCREMENTAL_DEDUP_COUNTS_SQL = f"""
WITH {ORDER_CTE}
SELECT (SELECT count(*) FROM rows WHERE role = 'candidate') AS candidate_rows,
       (SELECT count(DISTINCT order_key) FROM rows WHERE role = 'candidate'
        AND order_key NOT IN (SELECT order_key FROM rows WHERE role = 'baseline')) AS output_rows
"""

BASKET_DELIVERY_REPORT_SQL = f"""
WITH b AS (SELECT file, line, {_split('line')} AS f,
                  line = 'basket_id,quantity,tpnb,regular_product_price,total_price_with_discount,ad_id,order_timestamp' AS head
           FROM basket_lines)
SELECT file, CASE WHEN ends_with(file, '.baseline.csv.gz') THEN 'baseline'
                  WHEN ends_with(file, '.candidate.csv.gz') THEN 'candidate' END AS role,
       count(*) AS lines, count(*) FILTER (head) AS header_lines,
       count(*) FILTER (NOT head AND len(f) < 7) AS short_rows, count(*) FILTER (NOT head AND len(f) > 7) AS long_rows,
       count(*) FILTER (NOT head AND len(f) >= 2) AS rows,
       count(*) FILTER (NOT head AND len(f) >= 2) - count(DISTINCT line) FILTER (NOT head AND len(f) >= 2) AS repeated_rows,
       count(DISTINCT array_to_string(f[2:len(f) - 1], ',')) FILTER (NOT head AND len(f) >= 2) AS distinct_keys
FROM b GROUP BY file
"""

ORDER_TIMESTAMP_ISSUES_SQL = f"""
WITH {ORDER_CTE}
SELECT file, line_no, n::INT AS n_fields, f[7] AS timestamp,
       CASE WHEN n < 7 THEN 'missing' ELSE 'format' END AS issue
FROM rows WHERE n < 7 OR NOT regexp_full_match(f[7], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
"""

NEW_ORDERS_PER_PRODUCT_SQL = f"""
WITH {ORDER_CTE},
new AS (SELECT order_key, min(f) AS f FROM rows WHERE role = 'candidate'
        AND order_key NOT IN (SELECT order_key FROM rows WHERE role = 'baseline') GROUP BY order_key)
SELECT f[3] AS tpnb, count(*) AS new_keys, coalesce(sum(TRY_CAST(trim(f[2]) AS BIGINT)), 0)::BIGINT AS new_units
FROM new GROUP BY f[3]
"""

TOPIC_PARTITION_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets, max("offset") + 1 AS next_offset,
       count(*) FILTER (value IS NULL) AS null_values, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_records GROUP BY topic, "partition"
"""

TOPIC_LATE_RECORDS_SQL = """
SELECT topic, "partition", "offset",
       floor((epoch_us(m) - epoch_us("timestamp")) / 1000)::BIGINT AS lateness_ms
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM topic_records)
WHERE "timestamp" < m
"""

TOPIC_RESENT_RECORDS_SQL = """
SELECT topic, "partition", "offset", po AS previous_offset
FROM (SELECT *, lag("offset") OVER w AS po, lag("key") OVER w AS pk, lag(value) OVER w AS pv
      FROM topic_records WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset"))
WHERE po IS NOT NULL AND "key" IS NOT DISTINCT FROM pk AND value IS NOT DISTINCT FROM pv
"""

GENERATE_REQUESTS_SQL = """
WITH names AS (SELECT list(name ORDER BY pos) AS v FROM name_list),
     words AS (SELECT list(word ORDER BY pos) AS v FROM word_list),
     ids AS (SELECT range AS id FROM range(10000))
SELECT id,
       concat_ws(' ', n.v[('0x' || substr(md5(concat_ws(':', 42, id, 'name', 0)), 1, 8))::BIGINT % len(n.v) + 1],
                      n.v[('0x' || substr(md5(concat_ws(':', 42, id, 'name', 1)), 1, 8))::BIGINT % len(n.v) + 1]) AS name,
       concat_ws(' ', w.v[('0x' || substr(md5(concat_ws(':', 42, id, 'query', 0)), 1, 8))::BIGINT % len(w.v) + 1],
                      w.v[('0x' || substr(md5(concat_ws(':', 42, id, 'query', 1)), 1, 8))::BIGINT % len(w.v) + 1],
                      w.v[('0x' || substr(md5(concat_ws(':', 42, id, 'query', 2)), 1, 8))::BIGINT % len(w.v) + 1],
                      w.v[('0x' || substr(md5(concat_ws(':', 42, id, 'query', 3)), 1, 8))::BIGINT % len(w.v) + 1],
                      w.v[('0x' || substr(md5(concat_ws(':', 42, id, 'query', 4)), 1, 8))::BIGINT % len(w.v) + 1],
                      w.v[('0x' || substr(md5(concat_ws(':', 42, id, 'query', 5)), 1, 8))::BIGINT % len(w.v) + 1]) AS query
FROM ids, names n, words w
"""

DEDUP_FILE_TO_TOPIC_SQL = f"""
WITH {REQUEST_CTE}
SELECT DISTINCT text AS value FROM req WHERE text <> 'name,query'
"""

FILE_TOPIC_FILE_ENRICH_SQL = f"""
WITH {REQUEST_CTE},
lines AS (SELECT DISTINCT text, f[1] AS name, f[2] AS query FROM req WHERE text <> 'name,query' AND len(f) >= 2),
asked AS (SELECT DISTINCT query FROM lines),
{SERVICE_CTE}
SELECT l.name || ',' || r.results AS line FROM lines l JOIN results r USING (query)
"""

PARSE_BASKET_LINES_SQL = f"""
WITH {ORDER_CTE}
SELECT file, line_no, role, f AS fields, f[1] AS basket_id, f[2] AS quantity, f[3] AS tpnb,
       f[4] AS regular_product_price, f[5] AS total_price_with_discount, f[6] AS ad_id, f[7] AS order_timestamp
FROM ord
"""

ENRICHMENT_RETRY_CANDIDATES_SQL = f"""
WITH {REQUEST_CTE}
SELECT k.query, r.status, r.replied_at, count(*) AS request_lines, count(DISTINCT k.name) AS names
FROM kept k JOIN service_replies r ON k.query = r.query
WHERE r.status IS NULL OR r.status >= 500
GROUP BY k.query, r.status, r.replied_at
"""

LATE_DELIVERY_IMPACT_SQL = f"""
WITH {REQUEST_CTE},
files AS (SELECT file, min(landed_at) AS landed_at, count(*) AS data_lines FROM kept GROUP BY file),
late AS (SELECT *, ((landed_at AT TIME ZONE 'UTC')::DATE
                    - regexp_extract(file, '(^|/)(\\d{{4}}-\\d{{2}}-\\d{{2}})/', 2)::DATE)::INT AS days_late FROM files),
firsts AS (SELECT arg_min(file, (landed_at, file)) AS file FROM kept GROUP BY name, query)
SELECT l.file, l.landed_at, l.days_late, l.data_lines, (SELECT count(*) FROM firsts f WHERE f.file = l.file) AS first_pairs
FROM late l WHERE l.days_late >= 2
"""

ORDER_DELIVERY_LAG_SQL = f"""
WITH {ORDER_CTE},
t AS (SELECT file, role, coalesce(try_strptime(f[7], '%Y-%m-%d %H:%M:%S'),
                                  try_strptime(f[7], '%Y-%m-%dT%H:%M:%SZ')) AS order_at FROM rows),
p AS (SELECT file, role, count(*) AS rows, count(order_at) AS timed_rows, min(order_at) AS first_order_at,
             max(order_at) AS last_order_at FROM t GROUP BY file, role)
SELECT file, role, regexp_extract(file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-\\d+\\.[a-z]+\\.csv\\.gz$', 1)::DATE AS file_date,
       rows, timed_rows, first_order_at, last_order_at,
       (regexp_extract(file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})-\\d+\\.[a-z]+\\.csv\\.gz$', 1)::DATE
        - first_order_at::DATE)::INT AS max_lag_days
FROM p
"""

HOT_PRODUCTS_SQL = f"""
WITH {ORDER_CTE},
per AS (SELECT f[3] AS tpnb, count(*) AS rows, count(DISTINCT order_key) AS distinct_keys FROM rows GROUP BY f[3])
SELECT tpnb, rows, distinct_keys, rows / (SELECT count(*) FROM rows)::DOUBLE AS share FROM per
WHERE rows / (SELECT count(*) FROM rows)::DOUBLE >= 0.01
"""

ORACLE_SQL: dict[str, str] = {
    "parse_requests": PARSE_REQUESTS_SQL,
    "split_request_fields": SPLIT_REQUEST_FIELDS_SQL,
    "quarantine_malformed_requests": QUARANTINE_MALFORMED_REQUESTS_SQL,
    "distinct_requests": DISTINCT_REQUESTS_SQL,
    "requests_per_name": REQUESTS_PER_NAME_SQL,
    "top_requesters": TOP_REQUESTERS_SQL,
    "hot_requesters": HOT_REQUESTERS_SQL,
    "query_word_counts": QUERY_WORD_COUNTS_SQL,
    "top_query_words": TOP_QUERY_WORDS_SQL,
    "unknown_query_words": UNKNOWN_QUERY_WORDS_SQL,
    "name_vocab_usage": NAME_VOCAB_USAGE_SQL,
    "delivery_validation_report": DELIVERY_VALIDATION_REPORT_SQL,
    "daily_request_volume": DAILY_REQUEST_VOLUME_SQL,
    "incremental_new_requests": INCREMENTAL_NEW_REQUESTS_SQL,
    "resent_delivery_files": RESENT_DELIVERY_FILES_SQL,
    "dedup_enrich_file": DEDUP_ENRICH_FILE_SQL,
    "enrich_distinct_queries": DEDUP_ENRICH_FILE_SQL,
    "lookup_results": LOOKUP_RESULTS_SQL,
    "enrichment_failure_report": ENRICHMENT_FAILURE_REPORT_SQL,
    "lookup_cache_upsert": LOOKUP_CACHE_UPSERT_SQL,
    "order_keys": ORDER_KEYS_SQL,
    "cogroup_baseline_candidate": COGROUP_BASELINE_CANDIDATE_SQL,
    "incremental_dedup": INCREMENTAL_DEDUP_SQL,
    "recover_dropped_orders": RECOVER_DROPPED_ORDERS_SQL,
    "incremental_dedup_series": INCREMENTAL_DEDUP_SERIES_SQL,
    "stream_incremental_dedup": INCREMENTAL_DEDUP_SERIES_SQL,
    "baseline_merge": BASELINE_MERGE_SQL,
    "incremental_dedup_counts": INCREMENTAL_DEDUP_COUNTS_SQL,
    "basket_delivery_report": BASKET_DELIVERY_REPORT_SQL,
    "order_timestamp_issues": ORDER_TIMESTAMP_ISSUES_SQL,
    "new_orders_per_product": NEW_ORDERS_PER_PRODUCT_SQL,
    "topic_partition_summary": TOPIC_PARTITION_SUMMARY_SQL,
    "topic_late_records": TOPIC_LATE_RECORDS_SQL,
    "topic_resent_records": TOPIC_RESENT_RECORDS_SQL,
    "generate_requests": GENERATE_REQUESTS_SQL,
    "hot_products": HOT_PRODUCTS_SQL,
    "order_delivery_lag": ORDER_DELIVERY_LAG_SQL,
    "enrichment_retry_candidates": ENRICHMENT_RETRY_CANDIDATES_SQL,
    "late_delivery_impact": LATE_DELIVERY_IMPACT_SQL,
    "dedup_file_to_topic": DEDUP_FILE_TO_TOPIC_SQL,
    "file_topic_file_enrich": FILE_TOPIC_FILE_ENRICH_SQL,
    "parse_basket_lines": PARSE_BASKET_LINES_SQL,
}
