"""Where jobs keep files they write for themselves.

On a cluster every executor must see the same folder, so tillroll never uses a
machine-local temporary directory: its working folders live under the shared
folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "tillroll needs a shared folder: set spark.checkpoint.dir on the session"
        )
    return root.rstrip("/")


def work_area(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared root, unique to this call."""
    return f"{shared_root(spark)}/tillroll/{label}-{uuid.uuid4().hex[:12]}"
