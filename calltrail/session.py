"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Private folder of a local session that has no shared folder configured,
# keyed by the application id so a new session gets a new folder.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "calltrail",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes`` on a cluster.

    Shuffle partitions are sized so each holds about ``partition_bytes``
    before AQE coalesces small ones; scans split at the same size; skewed
    join partitions are split; keyed streaming state lives in RocksDB.
    """
    shuffle = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  Only
    a local session without the setting gets a private folder of its own.
    The folder is also registered for ``DataFrame.checkpoint``.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        try:
            root = spark.conf.get(CHECKPOINT_CONF, None)
        except Exception:
            root = None
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running jobs")
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="calltrail-")
        root = _LOCAL_ROOTS[app]
    root = root.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{root}/rdd")
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable, shared folder."""
    shared_dir(spark)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Jobs that run Python on executors (pandas UDFs, ``mapInPandas``, the API
    data source) pickle references to this package's functions.  The
    package is zipped once per application and added with ``addPyFile``,
    which Spark distributes to the executors.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    handle, zip_path = tempfile.mkstemp(prefix="calltrail-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, parent))
    sc.addPyFile(zip_path)
    _SHIPPED.add(sc.applicationId)
