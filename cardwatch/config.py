"""Where jobs keep the tables they write.

Jobs write their outputs (snapshots, landed tables, models, stream
checkpoints) below the shared folder the session names in
``spark.checkpoint.dir``.  Tables that later runs read, replace or append to have
a lasting home there, one for each folder of input tables; everything else goes
to a run folder of the job's own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Without the setting, the context's checkpoint folder is used; on a local
    session without either, a fresh temporary folder becomes the context's
    checkpoint folder (as in tests).  On a cluster the setting is required,
    because executors on other hosts must see the same files.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardwatch-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that belongs to one invocation of ``job``."""
    return f"{shared_dir(spark)}/cardwatch-runs/{job}-{uuid.uuid4().hex[:12]}"


def table_home(spark: SparkSession, tables_dir: str) -> str:
    """The folder of the lasting tables made from the tables in ``tables_dir``."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/cardwatch-tables/{source}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The context's checkpoint folder for ``DataFrame.checkpoint``, set
    below :func:`shared_dir` when the context has none yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return sc.getCheckpointDir()
