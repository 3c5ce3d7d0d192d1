"""Session helpers: a tuned local session for tools and tests, and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

# Settings every tidelog job relies on or benefits from. Time zone UTC keeps
# ISO-8601 parsing and timestamp rendering independent of the host.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "tidelog",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with tidelog's recommended settings.

    The number of shuffle partitions stays as the cluster or the submit command
    sets it, unless ``shuffle_partitions`` is given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, S3, ...), and a
    session without the setting raises an error. In local mode a folder under
    the system temp directory is configured once for this session instead.
    """
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if root:
        return root
    base = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"tidelog-checkpoints-{uuid.uuid4().hex[:12]}")
    try:
        sc = spark.sparkContext
    except Exception:
        return base
    root = sc.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        sc.setCheckpointDir(base)
        root = sc.getCheckpointDir()
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tidelog`` importable in local Python workers (for pandas-based operators).

    On a cluster the package is installed on every node or shipped with
    ``spark-submit --py-files``, and nothing is done here. In local mode the
    workers may start outside the project folder, so a zip of the package
    (code only, built once per Spark context) is added with ``addPyFile``.
    """
    import shutil
    import tempfile

    import tidelog

    try:
        sc = spark.sparkContext
    except Exception:
        return
    if id(sc) in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(tidelog.__file__))
    archive_base = os.path.join(tempfile.mkdtemp(prefix="tidelog-code-"), "tidelog")
    archive = shutil.make_archive(archive_base, "zip", root_dir=os.path.dirname(package_dir), base_dir="tidelog")
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))
