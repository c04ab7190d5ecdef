"""Where the library's own tables and checkpoints live.

Pipelines that land tables need a folder every executor can reach. The
cluster names one in ``spark.checkpoint.dir``; that is the default root. A
session without it falls back to the warehouse folder
(``spark.sql.warehouse.dir``), unless that is on one machine's disk while the
executors run on others. A caller can always pass an explicit root instead.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "goldleaf"


def storage_root(spark: SparkSession) -> str:
    """The shared folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if root.startswith("file:") and not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set spark.checkpoint.dir to a folder that all executors reach; {root} is on one machine")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the session's checkpoint folder, with
    its lineage cut there, so later branches read it instead of recomputing it
    and a lost executor does not force a recomputation from the sources. The
    folder is ``spark.checkpoint.dir``; only a session without one gets a
    folder under the warehouse."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{storage_root(df.sparkSession)}/{PACKAGE_FOLDER}/checkpoints")
    return df.checkpoint(eager=True)


def new_run_location(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    base = (root or storage_root(spark)).rstrip("/")
    return f"{base}/{PACKAGE_FOLDER}/{_slug(job)}-{uuid.uuid4().hex[:12]}"


def unique_table_name(job: str) -> str:
    """Catalog name for a table that belongs to one run of ``job``."""
    return f"{_slug(job)}_{uuid.uuid4().hex[:10]}"


def _slug(text: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]+", "_", text).strip("_").lower() or "job"
