"""Session-level helpers: shared work folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have before it is broadcast to every executor.
# Broadcast tables are built on the driver, so the bound is in rows of narrow
# tables (dimension members of a name, a price and an ID: about 100 MB at the
# bound); beyond it the join shuffles. Wider tables pass a smaller bound.
DEFAULT_BROADCAST_ROWS = 1_000_000


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are written for (adaptive execution, skew splitting,
    zone-free timestamps)."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def local_session(app: str = "starledger", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in recommended_conf().items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_OWN_DIRS: dict[str, str] = {}
_WORK_DIRS: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local session
    without the setting gets a fresh folder of its own, one for the whole
    application, which is then also its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or _OWN_DIRS.get(sc.applicationId)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = _OWN_DIRS[sc.applicationId] = tempfile.mkdtemp(prefix="starledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    path = f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    _WORK_DIRS.add(path)
    return path


def drop_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_work_dir`` named in this process, and no other."""
    _WORK_DIRS.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    shared_dir(spark)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows;
    otherwise return it unchanged so the join shuffles (and adaptive execution
    may still split skewed partitions).

    At most one row more than the bound is computed to tell. These rows are
    written to the checkpoint folder, so nothing stays cached in memory and the
    broadcast need not compute them again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = Observation()
    first = df.limit(max_rows + 1).observe(rows, F.count(F.lit(1)).alias("n")).checkpoint()
    return F.broadcast(first) if rows.get["n"] <= max_rows else df


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread the rows of a table scan over the session's cores when its files
    have fewer splits than there are cores, as with one small row group.
    Counting splits reads no data."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.inputFiles() and df.rdd.getNumPartitions() < cores else df


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for the steps that run
    Python inside tasks), once per Spark application.

    The package is zipped in memory, written into the shared work folder
    through Hadoop's file system API and registered with ``addPyFile``, which
    is how ``--py-files`` distributes code to every executor.
    """
    import io
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{new_work_dir(spark, 'code')}/starledger.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)
