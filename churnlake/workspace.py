"""Where jobs put the tables they write, and how they name them.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor can read what another wrote and the
files outlive a lost executor. Only when that setting is missing (a laptop, a
test) does the library pick a local folder and set it.
"""

from __future__ import annotations

import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set to a local one only when unset."""
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    configured = spark.sparkContext.getConf().get(_CHECKPOINT_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_CONF} to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="churnlake-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder under the shared root for one table of one run."""
    return f"{shared_root(spark)}/churnlake/{name}-{uuid.uuid4().hex[:12]}"


def lasting_location(spark: SparkSession, name: str) -> str:
    """The folder of a table or namespace that later runs and sessions find again under the same name."""
    root = spark.sparkContext.getConf().get(_CHECKPOINT_CONF, None) or shared_root(spark)
    return f"{root.rstrip('/')}/churnlake-tables/{name}"


def local_path(location: str) -> str | None:
    """The local file-system path of a location, or None for remote storage."""
    parsed = urlparse(location)
    if parsed.scheme in ("", "file"):
        return parsed.path
    return None
