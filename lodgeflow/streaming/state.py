"""Small append-only logs that name the current version of a table written by a stream."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class VersionLog:
    """Delivery numbers whose table version is complete, one JSON line per entry, each
    with an optional text note (for example the largest timestamp the version added).

    A version is logged only after it is fully written, so a reader never sees a half
    written version; a replayed batch rewrites its own version and logs it again.  The log
    is read once per instance and then kept in memory, as a stream has one writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._entries: dict[int, str | None] | None = None

    def entries(self) -> dict[int, str | None]:
        if self._entries is None:
            try:
                rows = self.spark.read.schema("version int, note string").json(self.path).collect()
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            self._entries = {r.version: r.note for r in rows}
        return self._entries

    def versions(self) -> list[int]:
        return sorted(self.entries())

    def before(self, version: int) -> int | None:
        earlier = [v for v in self.versions() if v < version]
        return earlier[-1] if earlier else None

    def latest(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def add(self, version: int, note: str | None = None) -> None:
        payload = json.dumps({"version": version, "note": note})
        self.spark.range(1).select(F.lit(payload).alias("value")).write.mode("append").text(self.path)
        self.entries()[version] = note
