"""Where jobs put what they write: a run folder under the shared checkpoint dir.

Jobs land tables, checkpoints and quarantines into paths named by their
instructions (such as ``/lake/landing/<topic>``).  A run re-roots those paths
under one fresh folder inside ``spark.checkpoint.dir``, the shared location
the cluster provides, so runs never collide and no executor-local temporary
folder is used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def new_run(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{shared_dir(spark)}/landfall-runs/{label}-{uuid.uuid4().hex[:12]}"


def under(root: str, path: str) -> str:
    """``path`` (absolute or relative) re-rooted under ``root``."""
    return root.rstrip("/") + "/" + path.lstrip("/")
