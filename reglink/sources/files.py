"""Incoming attachment files read with Spark's binary file source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Manifest of a mail drop: which file belongs to which mail and attachment number.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("mail_uid", T.StringType(), False),
        T.StructField("attachment_id", T.IntegerType(), False),
        T.StructField("filename", T.StringType(), False),
        T.StructField("mail_timestamp", T.TimestampNTZType(), False),
        T.StructField("file", T.StringType(), False),
    ]
)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON-lines manifest with its declared schema."""
    return spark.read.schema(MANIFEST_SCHEMA).json(path)


def read_attachment_files(spark: SparkSession, files_dir: str, manifest: DataFrame) -> DataFrame:
    """Incoming attachments: each manifest row joined to the bytes of its file.

    ``manifest.file`` is the file name inside ``files_dir``. Files without a manifest row
    are ignored; a manifest row without a file drops out. Spark's file scans skip files of
    zero length, so those are taken from the folder listing (names only) and given an
    empty payload; an empty attachment is still an attachment.
    """
    files = (
        spark.read.format("binaryFile")
        .load(files_dir)
        .select(F.element_at(F.split("path", "/"), -1).alias("file"), F.col("content").alias("payload"))
    )
    empty = _empty_files(spark, files_dir)
    if empty:
        files = files.unionByName(
            spark.createDataFrame([(name, bytearray()) for name in empty], "file string, payload binary")
        )
    return manifest.join(files, "file").select(
        "mail_uid", "attachment_id", "filename", "mail_timestamp", "payload"
    )


def _empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the zero-length files directly inside ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(path) if s.isFile() and s.getLen() == 0]
