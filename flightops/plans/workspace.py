"""Where jobs keep what they write: tables, models and artifacts.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(a distributed file system path on a cluster), in a subfolder per input feed
folder so that jobs over different inputs never overwrite each other. Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions that lack one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="flightops-")
        root = _LOCAL_ROOTS[app]
        spark.sparkContext.setCheckpointDir(root + "/checkpoints")
    return root.rstrip("/")


def job_root(spark: SparkSession, folder: str) -> str:
    """Folder for the outputs of jobs that read the feeds in ``folder``."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/flightops/{tag}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back, so that many readers don't compute it anew."""
    path = f"{shared_root(frame.sparkSession)}/flightops/aside/{name}-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
