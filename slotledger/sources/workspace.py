"""Where jobs keep the tables they write.

Stored tables, stream checkpoints and exports go under the shared folder that the
cluster names in ``spark.checkpoint.dir``. Each run takes a new sub-folder, so runs
never overwrite or delete one another's files. Only a ``local[...]`` session without
that setting falls back to a fresh folder in the system temporary directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="slotledger-")
        spark.sparkContext.setCheckpointDir(local)
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder ``<shared root>/slotledger/<label>-<uuid>``."""
    return f"{shared_root(spark)}/slotledger/{label}-{uuid.uuid4().hex}"
