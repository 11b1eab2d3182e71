"""Session settings and shared work folders.

Jobs that write (reports, exports, stream checkpoints) put their files under
the cluster's shared checkpoint folder, ``spark.checkpoint.dir``, so that any
executor can read them back and a lost executor loses nothing.  The folder is
read from the session; callers on a cluster must configure it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with
# partition coalescing and skew-join splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "basketry", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the defaults above; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder.

    Each call names a new folder, so reruns never collide and nothing has to
    be cleared first.
    """
    return f"{checkpoint_root(spark)}/basketry/{label}-{uuid.uuid4().hex[:12]}"


#: Rows that one task of a shuffle is to hold at most, on average.
ROWS_OF_A_TASK = 500_000


@contextmanager
def tasks_for(spark: SparkSession, rows: int, rows_of_a_task: int = ROWS_OF_A_TASK) -> Iterator[None]:
    """Within the block, shuffles have at least as many partitions as ``rows`` need, so that
    tasks need no more memory when tables grow.  Afterwards the setting is as before."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), -(-rows // rows_of_a_task))))
    try:
        yield
    finally:
        spark.conf.set(name, before)
