"""tidelog: keyed event-stream and changelog-table analytics on Apache Spark.

The library turns raw topic exports (``partition, offset, ts, key, value``)
into the results of four stream jobs and their companions:

* word counting over free-text lines,
* users per favourite colour, where a change of colour withdraws the old vote,
* running account balances that accept late events,
* each balance update joined to the account's colour *as of* that update.

Every job is a plain ``DataFrame -> DataFrame`` plan (``tidelog.plans``), built
from reusable column functions (``tidelog.functions``) and operators
(``tidelog.operators``). ``tidelog.streaming`` runs the same jobs as
checkpointed Structured Streaming queries.
"""

__version__ = "0.1.0"
