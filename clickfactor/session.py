"""Session settings and shared storage locations.

Jobs that cut lineage or write intermediate tables put them under the shared
folder named by ``spark.checkpoint.dir``. On a cluster that setting must name
shared storage; only a local session without it falls back to a fresh
temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings every job relies on: adaptive execution re-plans joins with the
# measured sizes, splits skewed partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "clickfactor",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Reads ``spark.checkpoint.dir`` from the session. A local session without
    it gets a fresh temporary folder; a cluster session without it is an
    error, because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="clickfactor-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def local_path(uri: str) -> str | None:
    """The local file-system path of a ``file:`` URI or plain path; None for shared storage."""
    if uri.startswith("file:"):
        return "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri or ":" in uri.split("/")[0]:
        return None
    return uri


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's tables."""
    return _folder(spark, checkpoint_root(spark).rstrip("/") + f"/clickfactor/{name}-{uuid.uuid4().hex[:12]}")


def lasting_dir(spark: SparkSession, name: str, *identity: object) -> str:
    """The folder of a job that goes on where it stopped, also from another application.

    Jobs of one name share the folder only if all parts of their ``identity`` (inputs and parameters) agree.
    """
    # Each application's checkpoint root is a folder of its own below the configured one.
    shared = checkpoint_root(spark).rstrip("/").rpartition("/")[0]
    digest = hashlib.sha256(repr(identity).encode()).hexdigest()[:16]
    return _folder(spark, f"{shared}/clickfactor/{name}-{digest}")


def _folder(spark: SparkSession, path: str) -> str:
    """Makes the folder, on a local or shared file system."""
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
        return local
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)
    return path


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Removes what an action inside the block has shuffled as soon as it ends.

    For actions that store their result: nothing reads those files again, but
    they would stay on disk until the whole job is over.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder (survives lost executors)."""
    checkpoint_root(df.sparkSession)
    with releasing_shuffles(df.sparkSession):
        return df.checkpoint(eager=True)


def store_rows(df: DataFrame) -> DataFrame:
    """``df``, written once to the shared checkpoint folder as compressed Parquet and read from there.

    That takes a small part of a checkpoint's space, and later reads fetch only the columns that they use.
    """
    path = work_dir(df.sparkSession, "rows") + "/table"
    with releasing_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in Python workers (once per application).

    Operators that run Python on executors (Arrow-batched pandas functions)
    call this first. The package is zipped into the shared checkpoint folder
    and added with ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = work_dir(spark, "code")
    local = local_path(folder)
    staging = local if local is not None else tempfile.mkdtemp(prefix="clickfactor-code-")
    archive = os.path.join(staging, "clickfactor.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = archive
    if local is None:
        jvm = sc._jvm
        target = folder.rstrip("/") + "/clickfactor.zip"
        dest = jvm.org.apache.hadoop.fs.Path(target)
        fs = dest.getFileSystem(sc._jsc.hadoopConfiguration())
        fs.copyFromLocalFile(jvm.org.apache.hadoop.fs.Path(archive), dest)
    sc.addPyFile(target)
    _SHIPPED.add(app)
