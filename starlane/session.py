"""Session-level helpers: where jobs may write shared intermediate tables.

Jobs that store tables (bronze/silver/gold layers, lineage cuts) write below
the cluster's shared folder named by ``spark.checkpoint.dir``. On a cluster
that setting is required. Only a local-mode session without it (a laptop or a
test) gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; also the RDD checkpoint folder."""
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or (jdir.get() if jdir.isDefined() else None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that store tables need a shared folder")
        root = tempfile.mkdtemp(prefix="starlane-")
    if not jdir.isDefined():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df):
    """Cut ``df``'s lineage with a reliable checkpoint in the shared folder.

    The frame is persisted while the checkpoint is written: a checkpoint job
    runs after the action that triggers it and would otherwise compute the
    frame a second time.
    """
    shared_root(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def stored(df, purpose: str, compression: str | None = None):
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Cuts the lineage: a lost executor costs a read, not a recomputation.
    ``compression`` is a Parquet codec; by default the session's.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
