"""Where jobs keep state that must survive executor loss and restarts.

Streaming checkpoints, merged tables and lineage cuts live under the shared
folder the cluster names in ``spark.checkpoint.dir``.  A local session with
no such setting (as in tests) gets a fresh folder in the system temp area;
on a cluster the setting is required, since a machine-local folder would not
be visible to the other executors.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on local sessions when missing."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="cfspark-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), f"{purpose}-{uuid.uuid4().hex}")
