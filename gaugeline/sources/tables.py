"""Reading source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


class Sources:
    """Lazy accessors for every source table of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in schemas.TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._tables:
            self._tables[name] = read_table(self.spark, self.data_dir, name)
        return self._tables[name]


def scan_relational(values: DataFrame, source: str | None = None) -> DataFrame:
    """An ODM1 database's values with their declared types; optionally one database only.

    The filter on ``source_name`` is a plain column predicate, so it reaches the Parquet
    scan (or the JDBC query) as a pushed filter.
    """
    if source is not None:
        values = values.where(F.col("source_name") == F.lit(source))
    return values.select(*schemas.ODM1_DATA_VALUES.fieldNames())


def scan_jdbc(spark: SparkSession, url: str, table: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Read a relational table over JDBC, split into range partitions on a numeric column.

    With ``partition_column`` the read runs as ``num_partitions`` parallel queries, one per
    range of that column, instead of one query through a single connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()
