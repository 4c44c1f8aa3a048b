"""Session helpers: recommended settings and the shared scratch folder.

Intermediate tables, staging copies and stream checkpoints live under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor
can reach.  A local session without that setting gets a fresh folder of its
own; a cluster session without it is refused rather than writing to a
machine-local disk.
"""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Bytes of a table's files that one task sorts, and the size beyond which an estimate is no longer believed.
SORT_TASK_BYTES = 8 * 2**20
LARGEST_TABLE_BYTES = 2**40

# Settings the jobs are designed for.  AQE coalesces small shuffle partitions,
# splits skewed join partitions and re-plans joins from measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Scan sizes are estimated from compressed files; count them four times
    # larger so a table is only broadcast when it fits in memory as rows.
    "spark.sql.sources.fileCompressionFactor": "4.0",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def local_session(
    app_name: str = "climalake",
    cores: str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session with the recommended settings and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_SETTING, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sort_tasks(df: DataFrame) -> int:
    """How many tasks should share a table's rows, so that each can sort its part in memory.

    Readings take about 5 bytes in a file and 250 in a sort.  The answer is 1 where
    Spark knows no size: it then assumes an endless one, also for what is joined with it.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return 1 if size > LARGEST_TABLE_BYTES else -(-size // SORT_TASK_BYTES) or 1


def gather(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Rows with equal keys brought together to be sorted, in more parts than the session's when the table is large."""
    tasks = sort_tasks(df)
    return df.repartition(*[tasks] * (tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and staging, from the session.

    Only a local session may get a folder of its own, and only when none is set.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_SETTING, None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="climalake-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing path under the shared folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
