"""Reference SQL (DuckDB dialect) stating what the preference and join plans return.

Queries run over the topic exports registered as views ``balance_input``,
``preference_changelog`` and ``colour_input``. The as-of join is stated as a
union of both logs ordered by ``(ts, side, partition, offset)`` with the
table side first, taking the last table entry before each balance change.
"""

from tidelog.plans.balances_sql import DECODED_BALANCE_RECORDS
from tidelog.plans.colours_sql import LINES

PREFERENCES = r"""
pref_recs AS (
  SELECT partition, "offset", any_value(ts) AS ts, any_value("key") AS "key", any_value(value) AS value
  FROM preference_changelog GROUP BY partition, "offset"),
snapshot AS (
  SELECT "key" AS "user", value AS colour FROM (
    SELECT *, row_number() OVER (PARTITION BY "key" ORDER BY "offset" DESC) AS rn
    FROM pref_recs WHERE "key" IS NOT NULL) WHERE rn = 1 AND value IS NOT NULL)
"""

_ASOF = """
u AS (
  SELECT name, ts, partition, "offset", 0 AS side, {{'v': colour}} AS entry, NULL::INTEGER AS balance FROM {table}
  UNION ALL
  SELECT name, ts, partition, "offset", 1 AS side, NULL::STRUCT(v VARCHAR) AS entry, balance FROM accepted),
j AS (
  SELECT *, last_value(entry IGNORE NULLS) OVER w AS found, sum(balance) OVER w AS running_balance
  FROM u WINDOW w AS (PARTITION BY name ORDER BY ts, side, partition, "offset" ROWS UNBOUNDED PRECEDING)),
asof_rows AS (SELECT partition, "offset", name, found.v AS colour, running_balance::BIGINT AS balance FROM j WHERE side = 1)
"""

PREFERENCE_SNAPSHOT = f"""
WITH {PREFERENCES}
SELECT "user", colour FROM snapshot
"""

PREFERENCE_SNAPSHOT_AT_TIME = PREFERENCE_SNAPSHOT.replace(
    "FROM preference_changelog GROUP BY",
    "FROM preference_changelog WHERE ts <= TIMESTAMPTZ '2026-02-15 00:00:00+00' GROUP BY")

BALANCE_WITH_COLOUR = f"""
WITH {DECODED_BALANCE_RECORDS}, {PREFERENCES},
table_log AS (SELECT "key" AS name, ts, partition, "offset", value AS colour FROM pref_recs WHERE "key" IS NOT NULL),
{_ASOF.format(table="table_log")}
SELECT * FROM asof_rows
"""

COLOUR_BALANCE_RECORDS = f"""
WITH {DECODED_BALANCE_RECORDS}, {PREFERENCES},
table_log AS (SELECT "key" AS name, ts, partition, "offset", value AS colour FROM pref_recs WHERE "key" IS NOT NULL),
{_ASOF.format(table="table_log")}
SELECT partition, "offset", name AS "key",
       '{{"colour":' || coalesce(to_json(colour)::VARCHAR, 'null') || ',"balance":' || balance || '}}' AS "value"
FROM asof_rows
"""

BALANCE_WITH_FINAL_COLOUR = f"""
WITH {DECODED_BALANCE_RECORDS}, {PREFERENCES}
SELECT r.partition, r."offset", r.name, s.colour, r.balance
FROM running r LEFT JOIN snapshot s ON r.name = s."user"
"""

COLOUR_ASOF_VS_FINAL = f"""
WITH {DECODED_BALANCE_RECORDS}, {PREFERENCES},
table_log AS (SELECT "key" AS name, ts, partition, "offset", value AS colour FROM pref_recs WHERE "key" IS NOT NULL),
{_ASOF.format(table="table_log")}
SELECT a.partition, a."offset", a.name, a.colour AS asof_colour, s.colour AS final_colour
FROM asof_rows a LEFT JOIN snapshot s ON a.name = s."user"
WHERE a.colour IS DISTINCT FROM s.colour
"""

COLOUR_BALANCE_TOTALS = f"""
WITH {DECODED_BALANCE_RECORDS}, {PREFERENCES},
state AS (SELECT name, sum(balance)::BIGINT AS balance FROM accepted GROUP BY name)
SELECT s.colour, count(*) AS names, sum(st.balance)::BIGINT AS total_balance
FROM state st LEFT JOIN snapshot s ON st.name = s."user" GROUP BY s.colour
"""

COLOUR_BALANCE_BY_DAY = f"""
WITH {DECODED_BALANCE_RECORDS}, {PREFERENCES},
days AS (
  SELECT DISTINCT (ts AT TIME ZONE 'UTC')::DATE AS day FROM (SELECT ts FROM recs UNION ALL SELECT ts FROM pref_recs)),
held AS (
  SELECT day, name, sum(balance) AS balance FROM days JOIN accepted ON (ts AT TIME ZONE 'UTC')::DATE <= day GROUP BY day, name),
coloured AS (
  SELECT day, "key" AS name, arg_max({{'v': value}}, (ts, partition, "offset")).v AS colour
  FROM days JOIN pref_recs ON (ts AT TIME ZONE 'UTC')::DATE <= day WHERE "key" IS NOT NULL GROUP BY day, "key")
SELECT day, colour, count(*) AS names, sum(balance)::BIGINT AS total_balance
FROM held LEFT JOIN coloured USING (day, name) GROUP BY day, colour
"""

BALANCE_WITH_DERIVED_COLOUR = f"""
WITH {DECODED_BALANCE_RECORDS}, {LINES},
table_log AS (SELECT "user" AS name, ts, partition, "offset", colour FROM lines),
{_ASOF.format(table="table_log")}
SELECT * FROM asof_rows
"""

COLOUR_BALANCE_LATEST = f"""
WITH {DECODED_BALANCE_RECORDS}, {PREFERENCES},
table_log AS (SELECT "key" AS name, ts, partition, "offset", value AS colour FROM pref_recs WHERE "key" IS NOT NULL),
{_ASOF.format(table="table_log")},
timed AS (SELECT a.*, r.ts FROM asof_rows a JOIN accepted r USING (partition, "offset"))
SELECT name, colour, balance, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY ts DESC, partition DESC, "offset" DESC) AS rn FROM timed)
WHERE rn = 1
"""

PREFERENCE_CHANGELOG_QUALITY = f"""
WITH {PREFERENCES}
SELECT (SELECT count(*) FROM preference_changelog) AS "rows",
       count(*) AS records,
       count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
       count(*) FILTER (WHERE "key" IS NOT NULL AND value IS NULL) AS tombstones,
       count(*) FILTER (WHERE "key" IS NOT NULL AND value IS NOT NULL) AS updates,
       count(DISTINCT "key") AS keys,
       (SELECT count(*) FROM snapshot) AS present_keys
FROM pref_recs
"""

PREFERENCE_PERIODS = f"""
WITH {PREFERENCES},
moments AS (
  SELECT "key" AS "user", ts, value AS colour FROM (
    SELECT *, row_number() OVER (PARTITION BY "key", ts ORDER BY partition DESC, "offset" DESC) AS rn
    FROM pref_recs WHERE "key" IS NOT NULL) WHERE rn = 1),
changes AS (
  SELECT * FROM (SELECT *, lag(colour) OVER (PARTITION BY "user" ORDER BY ts) AS old FROM moments)
  WHERE colour IS DISTINCT FROM old)
SELECT "user", colour, valid_from, valid_to FROM (
  SELECT "user", colour, ts AS valid_from, lead(ts) OVER (PARTITION BY "user" ORDER BY ts) AS valid_to FROM changes)
WHERE colour IS NOT NULL
"""

PREFERENCE_CHANGELOG_DELETES = f"""
WITH {PREFERENCES},
steps AS (
  SELECT "key" AS "user", value, lag(value) OVER w AS old,
         count(value) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sets_before
  FROM pref_recs WHERE "key" IS NOT NULL WINDOW w AS (PARTITION BY "key" ORDER BY ts, partition, "offset"))
SELECT "user", count(*) FILTER (WHERE value IS NULL) AS deletes,
       count(*) FILTER (WHERE value IS NULL AND old IS NULL) AS empty_deletes,
       count(*) FILTER (WHERE value IS NOT NULL AND old IS NULL AND sets_before > 0) AS set_again
FROM steps GROUP BY "user" HAVING count(*) FILTER (WHERE value IS NULL) > 0
"""
