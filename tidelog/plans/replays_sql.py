"""Reference SQL (DuckDB dialect) stating what the replay of quarantined balance changes returns."""

from tidelog.plans.balances_sql import _MS, DECODED_BALANCE_RECORDS

BALANCE_REJECTS_REPLAYED = f"""
WITH {DECODED_BALANCE_RECORDS},
applied AS (
  SELECT name, balance, pub_ms, 0 AS replayed FROM accepted
  UNION ALL
  SELECT name, balance, epoch_us(ts) // 1000, 1 FROM decoded WHERE status = 'no_time')
SELECT name, sum(replayed)::BIGINT AS replayed, sum(balance)::BIGINT AS balance,
       {_MS.format("greatest(max(pub_ms), 0)")} AS latest_change_time, count(*) AS "count"
FROM applied GROUP BY name HAVING sum(replayed) > 0
"""
