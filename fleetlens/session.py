"""Session-level helpers: where shared job output lives.

Jobs that write (reports, plans, stream sinks and checkpoints) place their
files under the shared folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder must be set by the operator (HDFS, object store);
the library refuses to invent one there.  In local mode, when nothing is
configured, a fresh temporary folder is created and registered, which is what
tests and single-machine runs want.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint dir).  When
    neither is set and the master is local, registers a new temporary folder.
    """
    configured = spark.conf.get(_LOCAL_DIR_CONF, None)
    if not configured:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            configured = sc_dir
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write output need a "
            "shared folder visible to every executor"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlens-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once with a reliable checkpoint, which also cuts its lineage."""
    shared_dir(df.sparkSession)  # sets a folder in a local session that has none
    return df.checkpoint(eager=True)


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's output under the shared folder."""
    return os.path.join(shared_dir(spark), "fleetlens", *parts)


def input_key(base_dir: str) -> str:
    """A short stable name for an input folder.

    Output and checkpoint folders are keyed by it, so a job restarted on the
    same input resumes its own checkpoint and never mixes in another input.
    """
    return hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
