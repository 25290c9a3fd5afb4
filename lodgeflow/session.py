"""Session-level helpers: where stored state lives and how a job names its inputs."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_FALLBACK = "lodgeflow-checkpoints"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and stream checkpoints.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and Spark runs in
    local mode, a folder under the system temp directory is named and registered as the
    checkpoint dir; on a cluster an unset value is an error, since executors need a folder
    they all see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    root = os.path.join(tempfile.gettempdir(), _LOCAL_FALLBACK)
    spark.sparkContext.setCheckpointDir(root)
    return root


_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove what each write within has shuffled as soon as it ends.

    Otherwise shuffle files stay on the disks until the driver happens to collect its garbage, so a job that writes many
    tables needs room for the shuffles of all of them.
    """
    before = spark.conf.get(_REMOVE_SHUFFLES, None)
    spark.conf.set(_REMOVE_SHUFFLES, True)
    try:
        yield
    finally:
        spark.conf.unset(_REMOVE_SHUFFLES) if before is None else spark.conf.set(_REMOVE_SHUFFLES, before)


def input_fingerprint(*paths: str, salt: str = "") -> str:
    """Short digest naming a set of inputs, so stored state built from them can be reused.

    Local files contribute their size and modification time, so changed inputs get fresh
    state; remote paths contribute their name only.
    """
    h = hashlib.sha1(salt.encode())
    for p in paths:
        h.update(p.encode())
        local = p[len("file:"):] if p.startswith("file:") else p
        if os.path.exists(local):
            for dirpath, _, files in sorted(os.walk(local)) if os.path.isdir(local) else [("", [], [local])]:
                for f in sorted(files):
                    st = os.stat(os.path.join(dirpath, f))
                    h.update(f"{f}:{st.st_size}:{int(st.st_mtime)}".encode())
    return h.hexdigest()[:16]


def table_path(sf_dir: str, name: str) -> str:
    """Path of a staged table ``name`` in a folder of Parquet tables."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"
