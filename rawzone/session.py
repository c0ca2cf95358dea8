"""Where jobs keep their state and intermediate tables.

State (stream checkpoints, bronze tables written by examples and reports) lives
under the folder the cluster names in ``spark.checkpoint.dir`` -- a shared,
durable location that survives executor loss.  Only when it is unset (a laptop
or a test) do we create a private scratch folder and set it.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def state_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set to a fresh scratch folder if unset."""
    root = spark.conf.get(_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not root:
        root = tempfile.mkdtemp(prefix="rawzone-state-")
        spark.conf.set(_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the state root for one job run."""
    root = state_root(spark)
    path = f"{root}/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        local = path[5:] if path.startswith("file:") else path
        os.makedirs(local, exist_ok=True)
    return path


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def limit_listing_tasks(spark: SparkSession) -> None:
    """Let tasks that list landed files take many paths each instead of one.

    Spark starts up to 10,000 tasks for it.  A stream lists its whole micro-batch once
    more for every file with a glob character in its name, such as ``claims[1].jsonl``.
    """
    most = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(_LISTING_TASKS, "10000")) > most:
        spark.conf.set(_LISTING_TASKS, str(most))


_shipped: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application.

    Functions that run in Python workers are unpickled by import, so a package
    found only on the driver's path would fail there.
    """
    context = spark.sparkContext
    with _SHIPPING:  # feeds load side by side, and Spark refuses a second file of the same name
        if context.applicationId in _shipped:
            return
        package = os.path.dirname(os.path.abspath(__file__))
        folder = tempfile.mkdtemp(prefix="rawzone-package-")
        context.addPyFile(shutil.make_archive(f"{folder}/rawzone", "zip", os.path.dirname(package), "rawzone"))
        _shipped.add(context.applicationId)
