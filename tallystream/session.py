"""Session helpers: the shared work folder and the settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh folder under the cluster's checkpoint directory.

    Jobs that write tables (archives, merged tables, cut lineage) put them in
    the shared folder named by ``spark.checkpoint.dir``.  A local session
    without that setting gets a new temporary folder; a cluster session
    without it is an error, because a machine-local folder is not shared.
    """
    base = _checkpoint_base(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def _checkpoint_base(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallystream-"))
    return sc.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder; return it."""
    return _checkpoint_base(spark)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run a block with other session settings, then put back what was there."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
