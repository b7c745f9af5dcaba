"""Running totals per key that never put a whole key in one task.

A window over each key would gather all rows of a frequent key. Here the rows
are range-partitioned on (key, order) and checkpointed, and each partition
adds up its own slice of a key. A key that began in an earlier partition also
gets the totals of its earlier slices. Such a key is the first of its
partition, so that table has at most one row per partition and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scorewright.session import ensure_checkpoint_dir


def with_earlier(df: DataFrame, key: str, order: str, sums: list[str], greatest: list[str] | None = None,
                 ties: bool = False, partitions: int | None = None) -> DataFrame:
    """Add ``earlier_<column>`` for every column of ``sums`` (0 without earlier
    rows) and of ``greatest`` (NULL without them), taken over the rows of the
    same key with a smaller ``order``.

    ``order`` is never NULL and unique within a key. With ``ties`` it may
    repeat and must be a long; equal rows then do not count each other. Rows
    with a NULL key form a key of their own.
    """
    ensure_checkpoint_dir(df.sparkSession)
    greatest = greatest or []
    ranged = (df.repartitionByRange(*([partitions] if partitions else []), key, order)
              .withColumn("_part", F.spark_partition_id()).checkpoint())

    def totals(window: WindowSpec, prefix: str) -> list[Column]:
        return ([F.sum(c).over(window).alias(prefix + c) for c in sums]
                + [F.max(c).over(window).alias(prefix + c) for c in greatest])

    slices = ranged.groupBy("_part", key).agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in greatest])
    by_slice = Window.partitionBy(key).orderBy("_part")
    carried = (slices.select(F.col("_part").alias("_slice"), F.col(key).alias("_slice_key"),
                             F.row_number().over(by_slice).alias("_nth"),
                             *totals(by_slice.rowsBetween(Window.unboundedPreceding, -1), "_carried_"))
               .where("_nth > 1").drop("_nth"))
    inside = Window.partitionBy("_part", key).orderBy(order)
    inside = (inside.rangeBetween if ties else inside.rowsBetween)(Window.unboundedPreceding, -1)
    rows = ranged.select("*", *totals(inside, "_inside_"))
    rows = rows.join(F.broadcast(carried), (F.col("_part") == F.col("_slice")) & F.col(key).eqNullSafe(F.col("_slice_key")), "left")
    zero = F.lit(0)
    return rows.select(
        *df.columns,
        *[(F.coalesce(f"_inside_{c}", zero) + F.coalesce(f"_carried_{c}", zero)).alias(f"earlier_{c}") for c in sums],
        *[F.greatest(f"_inside_{c}", f"_carried_{c}").alias(f"earlier_{c}") for c in greatest])
