"""Dense, gap-free numbering of a table without a single-partition window.

A global ``row_number()`` moves every row into one task, and ``monotonically_increasing_id``
leaves gaps. Instead the rows are range-partitioned on a unique ordering and sorted within
each partition; each row's position inside its partition is read off
``monotonically_increasing_id`` (which counts rows per partition in iteration order). The
result is checkpointed to the shared checkpoint folder, so the partition bounds and
positions cannot change if a stage is recomputed after an executor loss. Partition sizes
are then summed into offsets; that table has one row per partition, so broadcasting it is
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reglink.sources.workdir import checkpoint_root


def dense_number(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str = "id",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start + 1, ...`` in ``order_by`` order.

    ``order_by`` must order the rows totally (end it with a unique column); the numbering
    then does not depend on how the input is partitioned.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    pid = F.spark_partition_id().cast("bigint")
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", pid)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid, 33))
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_rows"))
    # One row per partition: a window over it is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    ident = (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("bigint").alias(id_col)
    rest = [c for c in df.columns if c != id_col]
    return numbered.select(ident, *rest)
