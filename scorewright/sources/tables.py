"""Reading the input tables and writing layer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def file_statuses(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of the files and folders that match a
    pattern, in any store that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted((s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in found or ())


def table_signature(spark: SparkSession, path: str) -> tuple:
    """Changes whenever a table's file, or a file in a table's folder, does."""
    return tuple(file_statuses(spark, path) + file_statuses(spark, f"{path}/*"))


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   mode: str = "overwrite") -> DataFrame:
    """Store a layer as Parquet and return the stored rows.

    Reading the table back cuts the lineage, so later steps scan compact
    columnar files instead of recomputing the layer.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


class VersionedTable:
    """A table kept as numbered Parquet versions under one folder.

    A new state is written beside the old one as ``version=<n+1>`` and
    becomes current once its write has committed, which Spark marks with a
    ``_SUCCESS`` file; readers always take the highest committed version. So a
    merge never overwrites the files it is reading, and a job that stops
    mid-write leaves the previous state current.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self, pattern: str) -> list[int]:
        found = file_statuses(self.spark, f"{self.root}/{pattern}")
        return sorted(int(path.split("/version=")[-1].split("/")[0]) for path, *_ in found)

    def versions(self) -> list[int]:
        """The committed versions."""
        return self._numbers("version=*/_SUCCESS")

    def current(self) -> DataFrame | None:
        vs = self.versions()
        if not vs:
            return None
        return self.spark.read.parquet(f"{self.root}/version={vs[-1]}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return the stored rows."""
        started = self._numbers("version=*")
        path = f"{self.root}/version={started[-1] + 1 if started else 0}"
        df.write.mode("error").parquet(path)
        return self.spark.read.parquet(path)
