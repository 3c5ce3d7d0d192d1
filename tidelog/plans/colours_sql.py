"""Reference SQL (DuckDB dialect) stating what the colour plans return.

Each constant is a complete query over the topic export registered as the
view ``colour_input``. Lines split on commas after trailing commas are
stripped; ``""`` has one (empty) field.
"""

LINES = r"""
colour_recs AS (
  SELECT partition, "offset", any_value(ts) AS ts, any_value(value) AS value, count(*) AS copies
  FROM colour_input GROUP BY partition, "offset"),
fielded AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 WHEN value = '' THEN ['']
                 WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS parts
  FROM colour_recs),
lines AS (
  SELECT partition, "offset", ts, parts[1] AS "user", parts[2] AS colour
  FROM fielded WHERE len(parts) = 2),
prev AS (
  SELECT *, lag(colour) OVER (PARTITION BY "user" ORDER BY ts, partition, "offset") AS old_colour
  FROM lines),
transitions AS (SELECT * FROM prev WHERE old_colour IS NULL OR old_colour <> colour),
latest AS (
  SELECT "user", colour, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY "user" ORDER BY ts DESC, partition DESC, "offset" DESC) AS rn
    FROM lines) WHERE rn = 1),
favourite AS (
  SELECT c.colour, count(l."user") AS "count"
  FROM (SELECT DISTINCT colour FROM lines) c LEFT JOIN latest l USING (colour) GROUP BY c.colour)
"""

COLOUR_LINES_PARSED = f"""
WITH {LINES}
SELECT partition, "offset", ts, "user", colour FROM lines
"""

COLOUR_LINES_REJECTED = f"""
WITH {LINES}
SELECT partition, "offset", value, len(parts)::INTEGER AS fields,
       CASE WHEN value IS NULL THEN 'null' ELSE 'fields' END AS reason
FROM fielded WHERE value IS NULL OR len(parts) <> 2
"""

COLOUR_INPUT_QUALITY = f"""
WITH {LINES}
SELECT (SELECT count(*) FROM colour_input) AS "rows",
       count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE len(parts) = 2) AS valid,
       count(*) FILTER (WHERE value IS NULL OR len(parts) <> 2) AS invalid,
       (SELECT count(DISTINCT "user") FROM lines) AS users,
       (SELECT count(DISTINCT colour) FROM lines) AS colours
FROM fielded
"""

LATEST_COLOUR_PER_USER = f"""
WITH {LINES}
SELECT "user", colour, ts FROM latest
"""

FAVOURITE_COLOUR = f"""
WITH {LINES}
SELECT colour, "count" FROM favourite
"""

COLOUR_COUNTS_AT_TIME = FAVOURITE_COLOUR.replace(
    "FROM colour_input GROUP BY", "FROM colour_input WHERE ts <= TIMESTAMPTZ '2026-02-15 00:00:00+00' GROUP BY")

COLOUR_TRANSITIONS = f"""
WITH {LINES}
SELECT partition, "offset", "user", old_colour, colour AS new_colour FROM transitions
"""

COLOUR_COUNT_UPDATES = f"""
WITH {LINES},
deltas AS (
  SELECT partition, "offset", ts, colour, CASE WHEN old_colour IS NULL THEN 1 ELSE 0 END AS delta
  FROM prev WHERE old_colour IS NULL OR old_colour = colour
  UNION ALL
  SELECT partition, "offset", ts, old_colour AS colour, -1 AS delta FROM prev WHERE old_colour <> colour
  UNION ALL
  SELECT partition, "offset", ts, colour, 1 AS delta FROM prev WHERE old_colour <> colour)
SELECT partition, "offset", colour,
       (sum(delta) OVER (PARTITION BY colour ORDER BY ts, partition, "offset" ROWS UNBOUNDED PRECEDING))::BIGINT AS "count"
FROM deltas
"""

COLOUR_FLOWS = f"""
WITH {LINES}
SELECT old_colour, colour AS new_colour, count(*) AS moves, count(DISTINCT "user") AS users
FROM transitions GROUP BY old_colour, colour
"""

COLOUR_CHANGES_PER_USER = f"""
WITH {LINES}
SELECT p."user", count(*) AS lines, count(*) FILTER (WHERE old_colour IS NOT NULL AND old_colour <> p.colour) AS changes,
       count(DISTINCT p.colour) AS colours, any_value(l.colour) AS current_colour
FROM prev p JOIN latest l USING ("user") GROUP BY p."user"
"""

USER_PREFERENCE_CHANGELOG = f"""
WITH {LINES}
SELECT "user", row_number() OVER (PARTITION BY "user" ORDER BY ts, partition, "offset") AS seq, colour, ts
FROM lines
"""

CHANGELOG_ROUNDTRIP = f"""
WITH {LINES}
SELECT "user", colour FROM latest
"""

FAVOURITE_COLOUR_RECORDS = f"""
WITH {LINES}
SELECT colour AS "key", "count"::VARCHAR AS "value" FROM favourite
"""
