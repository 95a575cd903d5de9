"""Session-level helpers: shared work folders and lineage cuts."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and lineage cuts.

    This is ``spark.checkpoint.dir`` when the cluster names one. Otherwise a
    ``_reelscope`` folder under the session's warehouse directory is used and
    registered as the checkpoint folder. On a cluster a warehouse on the local
    file system is refused: each executor would write to its own disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not is_shared(spark.sparkContext.master, warehouse):
            raise ValueError(
                f"the warehouse {warehouse} is a local folder; set spark.checkpoint.dir to one that every executor shares")
        folder = f"{warehouse.rstrip('/')}/_reelscope"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def is_shared(master: str, folder: str) -> bool:
    """Whether all executors see ``folder``: always in one process, else unless it is a local path."""
    one_process = re.match(r"local(\[|$)", master) is not None
    return one_process or re.match(r"(?!file:)[A-Za-z][A-Za-z0-9+.-]*:", folder) is not None


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared folder for one job's output."""
    return f"{shared_folder(spark)}/reelscope/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it.

    Used where two consumers must see exactly the same rows (for example
    partition-local numbering after a range sort), and to keep long
    lineages short so a lost executor recomputes little.
    """
    from pyspark import StorageLevel

    shared_folder(df.sparkSession)
    # Persist first: writing a reliable checkpoint otherwise computes the
    # rows a second time after the eager action.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Spark then knows its true size, and can broadcast it if that is small.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
