"""Session helpers: a tuned local or cluster session and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``checkpoint_dir`` is only applied when the cluster does not already name one
    in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.master(master).appName("tidewatch")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs keep their stores, stream checkpoints and lineage cuts under it, so it must be
    storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and required:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if root and not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


# Session setting that separates the job folders of independent runs (test sessions, say)
# under one shared checkpoint root.
NAMESPACE_KEY = "spark.tidewatch.namespace"
# Layout of job folders and stream checkpoints; a new layout starts from fresh folders
# instead of resuming checkpoints an older plan wrote.
STORE_LAYOUT = "2"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input, under the checkpoint root.

    Reruns of the same job on the same input land in the same folder, which is what makes
    appends idempotent and stream restarts resume.
    """
    place = source if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", source) else os.path.abspath(source)
    digest = hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]
    namespace = spark.conf.get(NAMESPACE_KEY, f"main-{STORE_LAYOUT}")
    return f"{checkpoint_root(spark).rstrip('/')}/tidewatch/{namespace}/{job}/{digest}"


def default_parallelism(spark: SparkSession) -> int:
    return max(int(spark.sparkContext.defaultParallelism), 1)


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for the pandas-based stateful steps).

    The package is zipped in memory, written once under the shared checkpoint folder (named by
    its content hash) and added with ``addPyFile``, which copies it to every executor, as
    ``--py-files`` would.
    """
    import io
    import zipfile

    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(package_dir)):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    info = zipfile.ZipInfo(os.path.relpath(full, os.path.dirname(package_dir)))
                    with open(full, "rb") as source:
                        zf.writestr(info, source.read())
    payload = buffer.getvalue()
    digest = hashlib.sha1(payload).hexdigest()[:16]
    target = f"{checkpoint_root(spark).rstrip('/')}/tidewatch/pyfiles/{digest}/tidewatch.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        out = fs.create(path, True)
        try:
            out.write(bytearray(payload))
        finally:
            out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
