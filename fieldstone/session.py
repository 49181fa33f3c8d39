"""Session defaults and the shared folders jobs write to.

Every job computes in UTC. Jobs that must survive executor loss cut lineage with
``DataFrame.checkpoint()`` into the folder the cluster names in ``spark.checkpoint.dir``;
stored tables, models and snapshots live under :func:`store_root`.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

STORE_CONF = "spark.fieldstone.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "fieldstone", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    AQE re-plans joins at run time: it turns sort-merge joins into broadcast joins when a side
    is measured small, splits skewed shuffle partitions, and coalesces tiny ones.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Jobs define days, hours and buckets in UTC; pin the session zone before planning."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the SparkContext.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that setting gets a
    fresh folder of its own (there is a single machine then); a cluster session without it is an
    error, because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="fieldstone-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_root(spark: SparkSession) -> str:
    """Folder holding stored tables, models, snapshots and cached aggregates.

    ``spark.fieldstone.store.dir`` when set, else a ``fieldstone`` folder in the SQL warehouse.
    """
    configured = spark.conf.get(STORE_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/fieldstone"


def store_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([store_root(spark), *parts])


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, module) -> None:
    """Make the top-level package of ``module`` importable in executor Python workers.

    The package is zipped once per session and handed to ``SparkContext.addPyFile`` (the
    programmatic form of ``--py-files``), so functions that run on executors (model calls,
    pandas UDFs) resolve even where the package is not installed on the workers.
    """
    import importlib
    import zipfile

    name = module.__name__ if hasattr(module, "__name__") else str(module)
    top = name.split(".")[0]
    key = (id(spark.sparkContext), top)
    if key in _SHIPPED or top in ("__main__", "builtins"):
        return
    package = importlib.import_module(top)
    source = getattr(package, "__file__", None)
    if not source:
        return
    _SHIPPED.add(key)
    if os.path.basename(source) != "__init__.py":
        spark.sparkContext.addPyFile(os.path.abspath(source))
        return
    pkg_dir = os.path.dirname(os.path.abspath(source))
    archive = os.path.join(tempfile.mkdtemp(prefix="fieldstone-code-"), f"{top}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
