"""Batch jobs write every output folder, and the outputs agree with the plans."""

import os

from tidelog import jobs
from tidelog.plans import balances, colours
from tidelog.session import build_session
from tidelog.testing import diff_rows, spark_rows


def test_jobs_write_all_outputs(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path)
    written = {}
    for run in jobs.JOBS.values():
        written.update(run(spark, folder, out))
    assert set(written) == {"word-count-output", "word-count-updates", "favourite-colour-updates",
                            "user-preference-changelog", "favourite-colour-output",
                            "colour-input-quarantine", "balance-output", "balance-state",
                            "balance-input-quarantine", "balance-colour-changes"}
    for name in written:
        assert os.path.exists(os.path.join(out, name, "_SUCCESS"))
    assert diff_rows(spark_rows(written["balance-state"]), spark_rows(balances.balance_state(spark, folder))) == []
    assert diff_rows(spark_rows(written["balance-input-quarantine"]),
                     spark_rows(balances.rejects(balances.read(spark, folder, "balance_input")))) == []
    expected_counts = colours.count_records(colours.favourite_colour(spark, folder))
    assert diff_rows(spark_rows(written["favourite-colour-output"]), spark_rows(expected_counts)) == []


def test_update_records_are_in_order_across_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    written = colours.publish_changelog(spark, folder)
    files = sorted(written.inputFiles())
    rows = [(r.user.encode(), r.seq) for f in files for r in spark.read.parquet(f).collect()]
    assert rows == sorted(rows) and len(rows) == written.count()


def test_balance_job_fills_the_quarantine(spark, data_dir, monkeypatch):
    kept = []
    write = balances.write_quarantine
    monkeypatch.setattr(balances, "write_quarantine", lambda *a: kept.append(write(*a)) or kept[-1])
    folder = os.path.join(data_dir, "sf0.001")
    balances.balance_state(spark, folder)
    expected = balances.rejects(balances.read(spark, folder, "balance_input"))
    assert diff_rows(spark_rows(kept[0]), spark_rows(expected)) == []


def test_session_keeps_the_partitions_it_was_given(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        build_session()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "13"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
