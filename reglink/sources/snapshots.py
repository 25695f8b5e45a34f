"""Tables kept as numbered, immutable Parquet snapshots.

Parquet files cannot be updated in place, and overwriting a table while reading it loses
data. Each new state of a table is therefore written to a fresh folder ``v<number>`` under
the table root. Spark marks a finished write with ``_SUCCESS``; readers take the highest
numbered snapshot that has it, so the previous state stays readable until the next one is
complete and a failed write never becomes visible. A snapshot may record the streaming
batch that produced it, which lets a replayed batch be skipped. One writer per table is
assumed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_NAME = re.compile(r"^v(\d{8})(?:_b(-?\d+))?$")


@dataclass(frozen=True)
class Snapshot:
    version: int
    batch_id: int | None
    path: str


class SnapshotTable:
    """A table root holding numbered snapshots."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[Snapshot] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def snapshots(self) -> list[Snapshot]:
        """Complete snapshots, oldest first."""
        root, fs = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            if not status.isDirectory():
                continue
            m = _NAME.match(status.getPath().getName())
            if not m:
                continue
            jvm = self.spark.sparkContext._jvm
            if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                continue
            batch = int(m.group(2)) if m.group(2) is not None else None
            found.append(Snapshot(int(m.group(1)), batch, f"{self.root}/{status.getPath().getName()}"))
        return sorted(found, key=lambda s: s.version)

    def latest(self) -> Snapshot | None:
        snaps = self.snapshots()
        return snaps[-1] if snaps else None

    def _next_version(self) -> int:
        root, fs = self._fs()
        if not fs.exists(root):
            return 1
        versions = [
            int(m.group(1))
            for status in fs.listStatus(root)
            if (m := _NAME.match(status.getPath().getName()))
        ]
        return max(versions, default=0) + 1

    def write(self, df: DataFrame, batch_id: int | None = None) -> Snapshot:
        """Write ``df`` as the next snapshot and return it once complete."""
        version = self._next_version()
        name = f"v{version:08d}" + (f"_b{batch_id}" if batch_id is not None else "")
        path = f"{self.root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        self._written.append(Snapshot(version, batch_id, path))
        return self._written[-1]

    def keep_last(self, count: int) -> None:
        """Remove the snapshots that this object wrote, but for its last ``count``.

        Snapshots that were there before, or that another writer left, always stay.
        """
        if count < 1:
            raise ValueError("at least the latest snapshot must stay")
        _, fs = self._fs()
        while len(self._written) > count:
            fs.delete(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._written.pop(0).path), True)

    def create_empty(self, schema: T.StructType) -> Snapshot:
        """Create the table with an explicit schema and no rows."""
        return self.write(self.spark.createDataFrame([], schema))

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """The latest complete snapshot."""
        snap = self.latest()
        if snap is None:
            raise FileNotFoundError(f"no complete snapshot under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(snap.path)

    def last_batch_id(self) -> int | None:
        """Highest streaming batch recorded by a complete snapshot."""
        batches = [s.batch_id for s in self.snapshots() if s.batch_id is not None]
        return max(batches) if batches else None
