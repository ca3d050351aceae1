"""Spark session helpers and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "kobo", driver_memory: str = "8g") -> SparkSession:
    """A local session with the settings the jobs are written for.

    Adaptive execution stays on so that joins against small dimensions become broadcast joins
    only after their real size has been measured, skewed partitions are split and small
    shuffle partitions are coalesced. The web UI stays off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``. A local session without
    that setting gets a fresh temporary folder, which is only acceptable because everything
    runs on one machine; a cluster session without it is refused.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running kobo jobs")
    # The setting cannot be changed on a running session; the context's folder can.
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kobo-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared checkpoint root, e.g. for stream state or job output."""
    return os.path.join(checkpoint_root(spark), "kobo", *parts)


def run_id() -> str:
    """A short unique name for one run's own scratch folders."""
    return uuid.uuid4().hex[:12]


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package=None) -> None:
    """Make a package (this one by default) importable by Python workers, as ``--py-files``
    would.

    Jobs that run Python inside tasks (Pandas UDFs) call this once per application; when the
    package is already installed on the workers it is harmless.
    """
    import zipfile

    if package is None:
        import kobo as package

    sc = spark.sparkContext
    key = (sc.applicationId, package.__name__)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(package.__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="kobo-pyfiles-"),
                           f"{package.__name__}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
