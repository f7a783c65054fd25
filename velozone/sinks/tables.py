"""Stored tables as Parquet folders.

* ``replace_table`` drops the old content and writes the new as a whole
  (static overwrite), optionally partitioned.
* ``replace_partitions`` rewrites only the partitions present in the new
  rows (dynamic overwrite), for incremental refreshes.
* ``VersionedTable`` keeps numbered versions and reads the newest complete
  one; a merge writes a new version from the old one and the changes, which
  is idempotent per version number and never overwrites what it reads.

Empty strings in partition columns would come back as nulls from a
partitioned Parquet folder, so they are stored under a marker value and
restored on read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMPTY_PARTITION_VALUE = "__empty__"


def _encode(df: DataFrame, partition_by) -> DataFrame:
    for c in partition_by or []:
        if isinstance(df.schema[c].dataType, T.StringType):
            df = df.withColumn(c, F.when(F.col(c) == "", F.lit(EMPTY_PARTITION_VALUE)).otherwise(F.col(c)))
    return df


def decode(df: DataFrame, columns) -> DataFrame:
    for c in columns:
        if c in df.columns and isinstance(df.schema[c].dataType, T.StringType):
            df = df.withColumn(c, F.when(F.col(c) == EMPTY_PARTITION_VALUE, F.lit("")).otherwise(F.col(c)))
    return df


def content_digest(columns: list[str]) -> list[Column]:
    """Aggregates ``rows`` and ``checksum`` that agree for equal rows in any order, repeats included."""
    return [F.count(F.lit(1)).alias("rows"),
            F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(20,0)")), F.lit(0)).cast("string").alias("checksum")]


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  sort_by: list[str] | None = None, file_per_partition: bool = True,
                  written: Observation | None = None) -> None:
    """Replace the table at ``path`` as a whole with ``df``.

    ``sort_by`` orders the rows in storage (a global sort, so readers of the
    files see them in that order).  With ``partition_by``, rows are first
    routed by the partition columns so each partition is written as one file
    instead of one per task; the layer tables partitioned by month hold at
    most a grid's or a zone table's rows per month.  Pass
    ``file_per_partition=False`` for tables whose partitions are large.
    ``written`` receives the ``content_digest`` of the rows as they are written.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    elif partition_by and file_per_partition:
        df = df.repartition(*partition_by)
    if written is not None:
        df = df.observe(written, *content_digest(sorted(df.columns)))
    writer = _encode(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], file_per_partition: bool = True) -> None:
    """Rewrite only the partitions that ``df`` has rows for; others stay untouched."""
    if file_per_partition:
        df = df.repartition(*partition_by)
    (_encode(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def read_back(spark: SparkSession, path: str, schema: T.StructType | None = None,
              partition_by: list[str] | None = None) -> DataFrame:
    """Read a stored table, restoring empty partition strings and the column order of ``schema``."""
    reader = spark.read
    df = reader.parquet(path)
    df = decode(df, partition_by or [])
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


class VersionedTable:
    """Numbered versions of a table under ``root``: ``root/v=<number>``.

    A version is complete once Spark's commit marker ``_SUCCESS`` exists, so
    a job that died while writing leaves no half version behind for readers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        path, fs = self._fs()
        if not fs.exists(path):
            return []
        found = []
        for status in fs.listStatus(path):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def latest_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def latest_before(self, version: int) -> int | None:
        older = [v for v in self.versions() if v < version]
        return older[-1] if older else None

    def read(self, version: int | None = None) -> DataFrame | None:
        version = self.latest_version() if version is None else version
        return None if version is None else self.spark.read.parquet(self.path(version))

    def write(self, version: int, df: DataFrame) -> None:
        """Write ``version``; rewriting the same version with the same rows is harmless."""
        df.write.mode("overwrite").parquet(self.path(version))


def merge_latest(table: VersionedTable, changes: DataFrame, key: list[str], version_col: str,
                 version: int | None = None) -> DataFrame:
    """Merge ``changes`` into the newest version: a row replaces the stored row of its key only
    when its ``version_col`` is later.  Writes the next version and returns it read back."""
    nxt = version if version is not None else (table.latest_version() or 0) + 1
    base = table.latest_before(nxt)
    current = None if base is None else table.read(base)
    rows = changes if current is None else current.unionByName(changes.select(*current.columns))
    cols = [c for c in rows.columns if c not in key]
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(version_col)).alias("r")) \
        .select(*key, *[F.col(f"r.{c}").alias(c) for c in cols])
    table.write(nxt, best)
    return table.read(nxt)


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict,
                       column_types: str | None = None, num_partitions: int | None = None) -> None:
    """Replace a relational table through Spark's JDBC writer.

    ``column_types`` declares SQL types for the created table (for example a
    geometry column as ``TEXT`` holding WKT); ``num_partitions`` caps the
    number of concurrent connections.
    """
    writer = df.write.mode("overwrite")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.jdbc(url, table, properties=properties)


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    """Read a relational table back through JDBC."""
    return spark.read.jdbc(url, table, properties=properties)
