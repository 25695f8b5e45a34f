"""Table scans, snapshots, file and database connectors."""

from reglink.sources.schemas import SCHEMAS
from reglink.sources.snapshots import SnapshotTable
from reglink.sources.tables import Tables, read_table
from reglink.sources.workdir import work_dir

__all__ = ["SCHEMAS", "SnapshotTable", "Tables", "read_table", "work_dir"]
