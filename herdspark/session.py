"""Session construction and the shared work folder."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "herdspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    Dynamic partition overwrite makes per-farm rewrites idempotent; AQE re-plans joins
    at run time (broadcasting a side only when its measured size is below the threshold)
    and splits skewed shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must cut lineage or land intermediate tables write below it, so every
    executor (and a restarted driver) sees the same files.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # a single-machine session (tests, notebooks): a fresh scratch folder of its own
        path = os.path.join(tempfile.mkdtemp(prefix="herdspark-local-"), "checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return (sc.getCheckpointDir() or path).rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for grouped pandas steps).

    The package is zipped once per application into the shared work folder, which may be on any
    file system Spark can write, and added with ``addPyFile``, as ``--py-files`` would on submission.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as z:
        for module in sorted(package.rglob("*.py")):
            z.write(module, module.relative_to(package.parent))
    target = spark._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark)}/pyfiles-{uuid.uuid4().hex}/{package.name}.zip")
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(archive.getvalue()))
    out.close()
    spark.sparkContext.addPyFile(target.toString())
    _SHIPPED.add(app)
