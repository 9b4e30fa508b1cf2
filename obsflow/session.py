"""Session helpers: sane defaults, the shared scratch folder, checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Largest number of rows a side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000


def build_session(app: str = "obsflow", master: str | None = None, partitions: int = 8) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Times are UTC, AQE re-plans joins and coalesces shuffle partitions at run
    time, and the web UI stays off for batch runs.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, stream checkpoints and per-run outputs live below
    the session's checkpoint folder, so they survive the loss of any
    executor.  Only a local-mode session without that setting (a test or a
    laptop) gets a fresh temporary folder; on a cluster the setting is
    required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="obsflow-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


_BUILT: dict[tuple[int, str], object] = {}


def built_once(name: str, build):
    """``build()`` once per Spark context and name, then the same object again.

    Large column expressions (the schema rules, the typed record fields) take
    a noticeable time to construct through the Python bridge; an unresolved
    Column is reusable by any number of frames of the same context.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    key = (id(sc._jsc) if sc is not None else 0, name)
    if key not in _BUILT:
        _BUILT[key] = build()
    return _BUILT[key]


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the scratch folder for one run of one job."""
    return f"{scratch_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    The frame is persisted while the checkpoint is written: an eager
    checkpoint runs one job to count and another to write, and without the
    cache the second would compute every partition again.
    """
    scratch_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def as_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder of the scratch folder and read it back.

    One job materialises the frame; readers then prune columns and push
    filters into the files, which an RDD checkpoint cannot do.  The folder is
    on the shared storage of ``spark.checkpoint.dir``, so it survives the
    loss of any executor.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``df`` is within ``max_rows``.

    Beyond the bound the frame is returned unchanged and the planner falls
    back to a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def dirs_with(spark: SparkSession, path: str, prefix: str, file: str = "_SUCCESS") -> list[str]:
    """Names of the sub-folders of ``path`` that start with ``prefix`` and hold ``file``, by one listing."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{prefix}*/{file}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(st.getPath().getParent().getName() for st in found or [])


def stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files below ``paths``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folders = [jvm.org.apache.hadoop.fs.Path(p) for p in paths]
    return sum(f.getFileSystem(conf).getContentSummary(f).getLength() for f in folders)


__all__ = [
    "BROADCAST_MAX_ROWS",
    "as_table",
    "broadcast_if_small",
    "built_once",
    "build_session",
    "cut_lineage",
    "dirs_with",
    "exists",
    "list_dirs",
    "run_dir",
    "scratch_dir",
    "stored_bytes",
]
