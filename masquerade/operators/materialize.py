"""Cut lineage once, without computing the input twice.

``DataFrame.checkpoint(eager=True)`` runs one job to count the rows and a
second one to write the checkpoint files, and without a cached input the
second job recomputes the whole plan.  Persisting first lets the writing job
read the cached blocks instead; the cache is dropped once the checkpoint files
exist.  The checkpoint keeps the partitioning and the order inside each
partition, which the distributed numbering relies on.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the session's checkpoint folder, computed once."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist(blocking=False)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Cheaper than a checkpoint when the partitioning and row order need not
    survive: one columnar, compressed write, and later reads prune columns.
    """
    root = df.sparkSession.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for intermediate tables")
    path = f"{root.rstrip('/')}/masquerade-{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
