"""The subscription change feed as a streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reglink.sources.schemas import SCHEMAS
from reglink.sources.tables import table_path

CHANGE_SCHEMA = SCHEMAS["subscription_change"]


def read_change_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet change files arriving in ``folder``, with the declared schema.

    ``file_glob`` picks files by name inside the folder; new matching files are picked up
    as they arrive.
    """
    reader = spark.readStream.schema(CHANGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_change_table(spark: SparkSession, root: str, table: str = "subscription_change") -> DataFrame:
    """Stream a change table stored under ``root``, as a folder of part files or as one file.

    A folder is watched itself, so part files that arrive later are read as well. Spark cannot
    stream the path of a single file, so that one is picked by name from its folder.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, table))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return read_change_stream(spark, table_path(root, table))
    return read_change_stream(spark, root, file_glob=f"{table}.parquet")
