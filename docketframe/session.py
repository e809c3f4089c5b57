"""Session set-up and the shared work folder.

Jobs that write intermediate tables, stream checkpoints or sink output put them
under the folder the cluster names in ``spark.checkpoint.dir`` (a shared,
fault-tolerant file system on a cluster). Only a local session may leave it
unset; it then uses a folder under the SQL warehouse.
"""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Pages can be large; keep Arrow batches to the shredder small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once the DataFrames that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


LOCAL_DRIVER_MEMORY = "4g"


def build_session(master: str | None = None, app_name: str = "docketframe", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    settings = {**DEFAULT_CONF, **(conf or {})}
    if master:
        builder = builder.master(master)
        # A local session runs every task in the driver's JVM; its 1 GiB
        # default heap is too small for the text jobs' plans and buffers.
        if master.startswith("local"):
            settings.setdefault("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job output and state: ``spark.checkpoint.dir``, or
    in a local session without it a folder under the SQL warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_docketframe_work"
    root = root.rstrip("/")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder under the shared
    checkpoint folder and return a DataFrame that reads it back, cutting the
    lineage: jobs that use one expensive intermediate table in many branches
    compute it once (a single job, unlike an RDD checkpoint, which computes its
    input a second time to write it), the read is columnar and splittable, and a
    lost executor re-reads the table instead of recomputing the whole plan."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Folders that ``materialize`` wrote within the innermost ``only_last_table``.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def only_last_table(spark: SparkSession) -> Iterator[None]:
    """Free the disk that a job of many steps used: of the tables that ``materialize`` writes
    inside, only the last stays.

    The job must read the others no more once that one is written. After an error all stay."""
    outer = _written.get()
    written: list[str] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
    for folder in written[:-1]:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    if outer is not None:
        outer += written[-1:]
    # Spark removes shuffle files once no plan in memory refers to them.
    gc.collect()
    spark._jvm.System.gc()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder (not yet created) under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
