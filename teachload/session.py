"""Session settings and the shared work folder.

Jobs that store results (issue log segments, curated tables, exports, stream checkpoints) write
under the folder named by ``spark.checkpoint.dir``, which on a cluster must be shared storage.
The setting is read from the session. Only in local mode, where it is unset, a private folder is
created and set, so the same jobs run on a laptop.
"""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
import zipfile

from pyspark import SparkContext
from pyspark.sql import SparkSession

import teachload

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Stream state on the executors' disks instead of in their memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "teachload", **conf) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and a UTC session zone."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; set to a private folder in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so jobs can store results"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="teachload-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@functools.lru_cache(maxsize=None)
def ship_package(context: SparkContext) -> None:
    """Send this package's modules to the executors, for clusters where it is not installed."""
    root = os.path.dirname(teachload.__file__)
    archive = os.path.join(tempfile.mkdtemp(prefix="teachload-"), "teachload_modules.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(root):
            for n in names:
                if n.endswith(".py"):
                    path = os.path.join(folder, n)
                    out.write(path, os.path.join("teachload", os.path.relpath(path, root)))
    context.addPyFile(archive)
