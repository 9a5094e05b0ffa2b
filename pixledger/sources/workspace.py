"""Where jobs keep state and intermediate tables.

Streaming checkpoints, quarantine tables, exports and snapshots that a job
writes for itself go under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach. Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs only."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        # Named in the session but not yet applied to the context.
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="pixledger-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "pixledger", purpose, uuid.uuid4().hex)
