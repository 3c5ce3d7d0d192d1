"""Batch runs of the four jobs, end to end: read topic exports, write every output folder.

Each job reads its topic exports from an input folder and writes its outputs
as zstd Parquet folders under an output folder:

* ``word-count``: ``word-count-output`` (key = word, value = count as decimal
  text) and ``word-count-updates`` (one record per occurrence with the
  running count);
* ``favourite-colour``: ``user-preference-changelog`` (published for the
  balance-colour job), ``favourite-colour-output`` (key = colour, value =
  count), ``favourite-colour-updates`` (the count after every valid line,
  decreases included), ``colour-input-quarantine`` (invalid lines with the
  reason);
* ``balance``: ``balance-output`` (one JSON state record per accepted
  change), ``balance-state`` (current state per account),
  ``balance-input-quarantine`` (error records with the reason);
* ``balance-colour``: ``balance-colour-changes`` (key = account, value =
  ``{"colour":C,"balance":B}``).

Errors never stop a job: they go to the quarantine folder. The balance job
decodes its input once into a staging table under the output folder and
derives all three outputs from it, cutting the lineage so the JSON payloads
are parsed a single time.

Run as ``python -m tidelog.jobs <job> <input_folder> <output_folder>`` (under
``spark-submit`` on a cluster). Outputs are never overwritten: a job fails if
one of its output folders exists.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.balance import ACCEPTED, ERROR_REASONS
from tidelog.functions.encode import decimal_text
from tidelog.plans import balances, colours, joins, words
from tidelog.plans.common import BALANCE_TOPIC, COLOUR_TOPIC, PREFERENCE_TOPIC, TEXT_TOPIC, read
from tidelog.sinks.records import write_quarantine, write_records
from tidelog.sources.topics import drop_copies


def _out(output_folder: str, name: str) -> str:
    return os.path.join(output_folder, name)


def _update_records(updates: DataFrame, key: str) -> DataFrame:
    """Update-stream records: key, the count as decimal text, and what the updates hold besides."""
    return updates.select(F.col(key).alias("key"), decimal_text(F.col("count")).alias("value"),
                          *[c for c in updates.columns if c != key])


def run_word_count(spark: SparkSession, input_folder: str, output_folder: str) -> dict[str, DataFrame]:
    """Count words over all text lines; write the final counts and the per-occurrence update records."""
    text_input = read(spark, input_folder, TEXT_TOPIC)
    out = {}
    path = _out(output_folder, "word-count-output")
    out["word-count-output"] = write_records(spark, words.count_records(words.counts(text_input)), path, path)
    path = _out(output_folder, "word-count-updates")
    out["word-count-updates"] = write_records(
        spark, _update_records(words.count_updates(text_input), "word"), path, path, order=["key", "count"])
    return out


def run_favourite_colour(spark: SparkSession, input_folder: str, output_folder: str) -> dict[str, DataFrame]:
    """Publish the preference changelog, count users per colour, quarantine invalid lines."""
    colour_input = read(spark, input_folder, COLOUR_TOPIC)
    out = {}
    path = _out(output_folder, "user-preference-changelog")
    out["user-preference-changelog"] = write_records(
        spark, colours.preference_changelog(colour_input), path, path, order=["user", "seq"])
    path = _out(output_folder, "favourite-colour-output")
    out["favourite-colour-output"] = write_records(
        spark, colours.count_records(colours.counts(colour_input)), path, path)
    path = _out(output_folder, "favourite-colour-updates")
    out["favourite-colour-updates"] = write_records(
        spark, _update_records(colours.count_updates(colour_input), "colour"), path, path,
        order=["key", "ts", "partition", "offset"])
    path = _out(output_folder, "colour-input-quarantine")
    out["colour-input-quarantine"] = write_quarantine(spark, colours.rejected(colour_input), path, path)
    return out


def run_balance(spark: SparkSession, input_folder: str, output_folder: str) -> dict[str, DataFrame]:
    """Fold balance changes per account; write updates, current states and the quarantine."""
    staged_path = _out(output_folder, "_staging/balance-decoded")
    decoded = drop_copies(balances.decode_records(read(spark, input_folder, BALANCE_TOPIC)).withColumn(
        "value", F.when(F.col("status").isin(*ERROR_REASONS), F.col("value"))))
    decoded.write.option("compression", "zstd").parquet(staged_path)
    staged = spark.read.parquet(staged_path)

    accepted = staged.where(F.col("status") == ACCEPTED).select(
        "partition", "offset", "ts", "name", "balance", "published_at")
    out = {}
    path = _out(output_folder, "balance-output")
    out["balance-output"] = write_records(
        spark, balances.state_records(balances.updates_of_changes(accepted)), path, path)
    path = _out(output_folder, "balance-state")
    out["balance-state"] = write_records(spark, balances.state_of_changes(accepted), path, path)
    path = _out(output_folder, "balance-input-quarantine")
    rejects = staged.where(F.col("status").isin(*ERROR_REASONS)).select(
        "partition", "offset", "value", F.col("status").alias("reason"))
    out["balance-input-quarantine"] = write_quarantine(spark, rejects, path, path)
    return out


def run_balance_colour(spark: SparkSession, input_folder: str, output_folder: str) -> dict[str, DataFrame]:
    """Join every balance update to the account's colour as of it; write the output records."""
    joined = joins.balance_colour(read(spark, input_folder, BALANCE_TOPIC), read(spark, input_folder, PREFERENCE_TOPIC))
    path = _out(output_folder, "balance-colour-changes")
    return {"balance-colour-changes": write_records(spark, joins.colour_balance_record_rows(joined), path, path)}


JOBS = {
    "word-count": run_word_count,
    "favourite-colour": run_favourite_colour,
    "balance": run_balance,
    "balance-colour": run_balance_colour,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a tidelog batch job over a folder of topic exports.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    args = parser.parse_args(argv)
    from tidelog.session import build_session
    spark = build_session(app_name=f"tidelog-{args.job}")
    for name, df in JOBS[args.job](spark, args.input_folder, args.output_folder).items():
        print(f"{name}: {df.count()} records")


if __name__ == "__main__":
    main()
