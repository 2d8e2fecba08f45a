"""Where jobs write their tables, logs and streaming checkpoints.

Output goes under the shared folder named by the session's ``spark.checkpoint.dir`` (on a
cluster, a distributed file system every executor can reach). Only when the session names
none does the library pick a folder under the SQL warehouse and register it as the
checkpoint folder; on a cluster it refuses a warehouse on local disk. Each job run writes into a fresh sub-folder, so runs never overwrite
each other and nothing is deleted.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared root folder for job output, taken from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        on_disk = warehouse.startswith(("/", "file:"))
        if on_disk and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{warehouse.rstrip('/')}/_repo_pulse_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/repo_pulse/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
