"""Session helpers: where jobs keep their checkpoints and work tables, and
running independent Spark jobs side by side.

Jobs that write (staging tables, mart tables, stream checkpoints, quarantine
tables) keep them under the session's checkpoint folder, which a cluster
names in ``spark.checkpoint.dir`` and which every executor can reach. A
local session without one gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    On a cluster this must be set (``spark.checkpoint.dir``); only a local
    session falls back to a new folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationflow-"))
    return sc.getCheckpointDir()


def fresh_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of one job."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex}")


def in_parallel(actions, workers: int) -> None:
    """Run independent Spark actions from a few driver threads at once.

    Each action is its own Spark job; submitting several together lets the
    scheduler fill the cluster while small ones finish. The first failure is
    raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    if workers <= 1:
        for act in actions:
            act()
        return
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for f in [pool.submit(a) for a in actions]:
            f.result()
