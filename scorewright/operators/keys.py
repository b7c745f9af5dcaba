"""Dense surrogate keys 1..N without a single-task window.

A global ``row_number()`` runs in one task, and ``monotonically_increasing_id``
leaves gaps. Instead the rows are range-partitioned on the ordering columns
(plus a row tie-breaker, so that one hot value or a large group of copies is
still spread over many partitions), sorted within each partition and numbered
there; the count of every earlier partition is added as an offset. The
offsets form a table with one row per partition, which is broadcast. The
rows are stored with their places before they are counted, so that counting
and numbering see the same places, however the stored files are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorewright.session import new_work_dir
from scorewright.sources.tables import write_and_read

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def number_in_place(df: DataFrame, name: str) -> DataFrame:
    """Store the rows and add ``name``, which numbers them 1..N partition by
    partition, in their present order and without moving them."""
    placed = write_and_read(df.withColumn("_mid", F.monotonically_increasing_id()), new_work_dir(df.sparkSession, "numbered") + "/rows")
    place = F.coalesce("_mid", F.lit(0))  # never null, which stored columns cannot declare
    local = placed.withColumn("_mid", place).withColumn("_part", F.shiftright("_mid", _ROW_BITS))
    counts = local.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)) + 1).cast("long"))
            .drop("_part", "_off", "_mid"))


def with_dense_key(df: DataFrame, order_by: list[Column | str], name: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows 1..N in ascending ``order_by`` order
    (NULLs first). Rows equal on ``order_by`` get consecutive keys in an
    unspecified order."""
    n_parts = partitions or _partitions(df)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    staged = df.withColumn("_tb", F.monotonically_increasing_id())
    ranged = (staged.repartitionByRange(n_parts, *order, F.col("_tb"))
              .sortWithinPartitions(*order, F.col("_tb"))
              .drop("_tb"))
    return number_in_place(ranged, name)
