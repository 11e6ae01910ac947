"""Session construction and the shared storage root for written layers."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings the library relies on: UTC session time, AQE re-planning
#: with partition coalescing and skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "aeolus",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the library (creates one if needed)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present (executors have to reach the
    folder). Only a local-mode session without it gets a fresh private
    folder, registered as the context's checkpoint folder; the choice is
    kept for the life of the application.
    """
    app = spark.sparkContext.applicationId
    if app in _ROOTS:
        return _ROOTS[app]
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="aeolus-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    _ROOTS[app] = qualified(spark, root.rstrip("/"))
    return _ROOTS[app]


def work_root(spark: SparkSession) -> str:
    """A folder for this application's layer tables under the shared root.

    It is stable for the life of the application, so a rerun of a job
    replaces its earlier output instead of writing a second copy.
    """
    app = spark.sparkContext.applicationId
    return f"{shared_root(spark)}/aeolus-{app}"


def table_root(spark: SparkSession, folder: str) -> str:
    """The folder of the tables made from the inputs in ``folder``, the same at each call."""
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/tables-{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder path under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system that Spark would find it on."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(target).toString()


def local_path(path: str) -> str | None:
    """The local file-system path behind a ``file:`` or plain path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):] if not path.startswith("file://") else path[len("file://"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


_SHIPPED_FLAG = "spark.aeolus.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (like ``--py-files``).

    The package is zipped once per application into the work folder and
    registered with ``addPyFile``, which distributes it to every executor,
    so Arrow UDFs and transports defined here can be unpickled on the
    workers. When the work folder is not on a file system this process can
    write to directly, the package is expected on the executors already
    (installed, or passed with ``--py-files``).
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    import zipfile

    import aeolus

    folder = local_path(work_root(spark))
    if folder is None:
        spark.conf.set(_SHIPPED_FLAG, "true")
        return
    os.makedirs(folder, exist_ok=True)
    package_dir = os.path.dirname(os.path.abspath(aeolus.__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(folder, f"aeolus-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
