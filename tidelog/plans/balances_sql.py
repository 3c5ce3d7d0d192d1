"""Reference SQL (DuckDB dialect) stating what the balance plans return.

Each constant is a complete query over the topic export registered as the
view ``balance_input``. Tests run them with DuckDB and compare with the Spark
plans. The shared fragment decodes payloads with the same rules as
:func:`tidelog.functions.balance.with_decoded_balance_change`.
"""

# One row per record (copies merged), with its decoding.
DECODED_BALANCE_RECORDS = r"""
recs AS (
  SELECT partition, "offset", any_value(ts) AS ts, any_value(value) AS value, count(*) AS copies
  FROM balance_input GROUP BY partition, "offset"),
parsed AS (
  SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM recs),
typed AS (
  SELECT *, json_type(j) AS jt, json_type(j, '$.name') AS nt, json_type(j, '$.balance') AS bt,
         json_type(j, '$.publishedAt') AS pt,
         json_extract_string(j, '$.balance') AS btext, json_extract_string(j, '$.publishedAt') AS ptext
  FROM parsed),
fields AS (
  SELECT *,
    CASE WHEN nt = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
    CASE WHEN bt IS NULL OR bt = 'NULL' THEN 0::DECIMAL(38,0)
         ELSE trunc(try_cast(btext AS DECIMAL(38,9))) END AS bal,
    CASE WHEN pt IN ('UBIGINT', 'BIGINT') THEN TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(ptext::BIGINT)
         WHEN pt = 'VARCHAR' AND regexp_full_match(ptext, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)')
           THEN try_cast(ptext AS TIMESTAMPTZ) END AS published_at,
    (value IS NULL OR jt = 'NULL') AS is_null,
    coalesce(j IS NULL OR jt <> 'OBJECT'
     OR (nt IS NOT NULL AND nt NOT IN ('VARCHAR', 'NULL'))
     OR (bt IS NOT NULL AND bt NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR'))
     OR (bt = 'VARCHAR' AND try_cast(btext AS DOUBLE) IS NULL)
     OR (pt IS NOT NULL AND pt NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'VARCHAR'))
     OR (pt = 'VARCHAR' AND (NOT regexp_full_match(ptext, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)')
                             OR try_cast(ptext AS TIMESTAMPTZ) IS NULL)), false) AS is_malformed
  FROM typed),
decoded AS (
  SELECT partition, "offset", ts, value, copies, name, published_at,
    CASE WHEN is_null THEN 'null'
         WHEN is_malformed THEN 'malformed'
         WHEN bal IS NULL OR bal NOT BETWEEN -2147483648 AND 2147483647 THEN 'balance_range'
         WHEN name IS NOT NULL AND bal > 0 AND published_at IS NULL THEN 'no_time'
         WHEN name IS NOT NULL AND bal > 0 THEN 'accepted'
         ELSE 'dropped' END AS status,
    CASE WHEN NOT is_null AND NOT is_malformed AND bal BETWEEN -2147483648 AND 2147483647
         THEN bal::INTEGER END AS balance
  FROM fields),
accepted AS (
  SELECT partition, "offset", ts, name, balance, published_at,
         epoch_us(published_at) // 1000 AS pub_ms
  FROM decoded WHERE status = 'accepted'),
running AS (
  SELECT partition, "offset", name, published_at, pub_ms,
    (sum(balance) OVER (w ROWS UNBOUNDED PRECEDING))::BIGINT AS balance,
    greatest(max(pub_ms) OVER (w ROWS UNBOUNDED PRECEDING), 0) AS latest_ms,
    count(*) OVER (w ROWS UNBOUNDED PRECEDING) AS "count",
    greatest(coalesce(max(pub_ms) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS before_ms
  FROM accepted
  WINDOW w AS (PARTITION BY name ORDER BY ts, partition, "offset"))
"""

_MS = "TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds({})"

BALANCE_CHANGES_DECODED = f"""
WITH {DECODED_BALANCE_RECORDS}
SELECT partition, "offset", ts, name, balance, published_at, status = 'accepted' AS accepted
FROM decoded WHERE status IN ('accepted', 'dropped')
"""

BALANCE_INPUT_REJECTS = f"""
WITH {DECODED_BALANCE_RECORDS}
SELECT partition, "offset", value, status AS reason
FROM decoded WHERE status IN ('malformed', 'balance_range', 'no_time')
"""

BALANCE_STATE = f"""
WITH {DECODED_BALANCE_RECORDS}
SELECT name, sum(balance)::BIGINT AS balance,
       {_MS.format("greatest(max(pub_ms), 0)")} AS latest_change_time,
       count(*) AS "count"
FROM accepted GROUP BY name
"""

BALANCE_STATE_AT_TIME = BALANCE_STATE.replace(
    "FROM balance_input GROUP BY", "FROM balance_input WHERE ts <= TIMESTAMPTZ '2026-02-15 00:00:00+00' GROUP BY")

BALANCE_UPDATES = f"""
WITH {DECODED_BALANCE_RECORDS}
SELECT partition, "offset", name, balance, {_MS.format("latest_ms")} AS latest_change_time, "count"
FROM running
"""

BALANCE_LATE_CHANGES = f"""
WITH {DECODED_BALANCE_RECORDS}
SELECT partition, "offset", name, {_MS.format("pub_ms")} AS published_at,
       {_MS.format("before_ms")} AS latest_change_time, before_ms - pub_ms AS lag_ms
FROM running WHERE pub_ms < before_ms
"""

BALANCE_INPUT_QUALITY = f"""
WITH {DECODED_BALANCE_RECORDS}
SELECT (SELECT count(*) FROM balance_input) AS "rows",
       count(*) AS records,
       count(*) FILTER (WHERE status = 'null') AS null_values,
       count(*) FILTER (WHERE status IN ('malformed', 'balance_range', 'no_time')) AS errors,
       count(*) FILTER (WHERE status = 'dropped') AS dropped,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       (SELECT count(*) FROM running WHERE pub_ms < before_ms) AS late
FROM decoded
"""

REPEATED_BALANCE_PAYLOADS = """
WITH recs AS (
  SELECT partition, "offset", any_value(ts) AS ts, any_value(value) AS value
  FROM balance_input GROUP BY partition, "offset")
SELECT value, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts
FROM recs WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

TOP_BALANCES = f"""
WITH {DECODED_BALANCE_RECORDS},
state AS (SELECT name, sum(balance)::BIGINT AS balance, count(*) AS "count" FROM accepted GROUP BY name)
SELECT (row_number() OVER (ORDER BY balance DESC, encode(name) ASC))::INTEGER AS "rank", name, balance, "count"
FROM state ORDER BY balance DESC, encode(name) ASC LIMIT 100
"""

BALANCE_OUTPUT_RECORDS = f"""
WITH {DECODED_BALANCE_RECORDS}
SELECT partition, "offset", name AS "key",
       '{{"name":' || to_json(name) || ',"balance":' || balance || ',"latestChangeTime":' || latest_ms
       || ',"count":' || "count" || '}}' AS "value"
FROM running
"""

BALANCE_DAILY_TOTALS = f"""
WITH {DECODED_BALANCE_RECORDS}
SELECT (DATE '1970-01-01' + CAST(floor(epoch_us(ts) / 86400000000) AS INTEGER)) AS "day",
       count(*) AS changes, sum(balance)::BIGINT AS amount, count(DISTINCT name) AS accounts
FROM accepted GROUP BY 1
"""

BALANCE_HOT_ACCOUNTS = f"""
WITH {DECODED_BALANCE_RECORDS},
per_account AS (
  SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, name, count(*) AS changes FROM accepted GROUP BY 1, 2)
SELECT day, rank::INTEGER AS rank, name, changes, share FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY changes DESC, name) AS rank,
         changes / sum(changes) OVER (PARTITION BY day) AS share FROM per_account)
WHERE rank <= 10
"""
