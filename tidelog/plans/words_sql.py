"""Reference SQL (DuckDB dialect) stating what the word plans return.

Each constant is a complete query over the topic export registered as the
view ``text_input``. Splitting follows :mod:`tidelog.functions.text`: strip a
trailing separator run, keep ``[""]`` for the empty line and ``[]`` for a
line of only separators. DuckDB's ``lower`` maps ``İ`` to a bare ``i``; full
Unicode lowercasing gives ``i`` plus a combining dot, so it is spelled out.
"""

TOKENS = r"""
recs AS (
  SELECT partition, "offset", any_value(ts) AS ts, any_value(value) AS value, count(*) AS copies
  FROM text_input GROUP BY partition, "offset"),
lined AS (
  SELECT *, regexp_replace(lower(replace(value, 'İ', 'i' || chr(775))), '[^A-Za-z0-9_]+$', '') AS t
  FROM recs),
worded AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 WHEN value = '' THEN ['']
                 WHEN t = '' THEN []::VARCHAR[]
                 ELSE regexp_split_to_array(t, '[^A-Za-z0-9_]+') END AS words
  FROM lined),
tokens AS (
  SELECT partition, "offset", ts, (generate_subscripts(words, 1) - 1)::INTEGER AS pos, unnest(words) AS word
  FROM worded WHERE len(words) > 0)
"""

LINE_TOKENS = f"""
WITH {TOKENS}
SELECT partition, "offset", pos, word FROM tokens
"""

WORD_COUNT = f"""
WITH {TOKENS}
SELECT word, count(*) AS "count" FROM tokens GROUP BY word
"""

WORD_COUNT_UPDATES = f"""
WITH {TOKENS}
SELECT partition, "offset", pos, word,
       count(*) OVER (PARTITION BY word ORDER BY ts, partition, "offset", pos ROWS UNBOUNDED PRECEDING) AS "count"
FROM tokens
"""

TOP_WORDS = f"""
WITH {TOKENS},
wc AS (SELECT word, count(*) AS "count" FROM tokens GROUP BY word)
SELECT (row_number() OVER (ORDER BY "count" DESC, encode(word) ASC))::INTEGER AS "rank", word, "count"
FROM wc ORDER BY "count" DESC, encode(word) ASC LIMIT 100
"""

TRENDING_WORDS = f"""
WITH {TOKENS},
daily AS (SELECT (ts AT TIME ZONE 'UTC')::DATE AS day, word, count(*) AS "count" FROM tokens GROUP BY ALL),
rises AS (
  SELECT d.day, d.word, d."count", d."count" - coalesce(p."count", 0) AS rise
  FROM daily d LEFT JOIN daily p ON p.word = d.word AND p.day = d.day - 1),
ranked AS (
  SELECT day, (row_number() OVER (PARTITION BY day ORDER BY rise DESC, encode(word)))::INTEGER AS "rank", word, "count", rise
  FROM rises WHERE rise > 0 AND day > (SELECT min((ts AT TIME ZONE 'UTC')::DATE) FROM recs))
SELECT * FROM ranked WHERE "rank" <= 100
"""

TEXT_INPUT_QUALITY = f"""
WITH {TOKENS}
SELECT (SELECT count(*) FROM text_input) AS "rows",
       count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value = '') AS empty_values,
       count(*) FILTER (WHERE value IS NOT NULL AND len(words) = 0) AS wordless_values,
       coalesce(sum(len(words)), 0)::BIGINT AS words,
       (SELECT count(DISTINCT word) FROM tokens) AS distinct_words
FROM worded
"""

WORD_COUNT_RECORDS = f"""
WITH {TOKENS}
SELECT word AS "key", count(*)::VARCHAR AS "value" FROM tokens GROUP BY word
"""

WORD_COUNT_UPDATE_RECORDS = f"""
SELECT partition, "offset", pos, word AS "key", "count"::VARCHAR AS "value" FROM ({WORD_COUNT_UPDATES})
"""
