"""The stored series catalog: versions of a Parquet table with the catalog schema plus ``SeriesID``.

Layout under the catalog's folder:

* ``rows-ID/``: the rows of one version;
* ``versions/``: one row per version, naming its folder. The highest number is the catalog.

A replacement writes a folder of its own and names it last, in one small file. One that stops
half-way leaves the catalog as it was. Readers keep the version they began with. Folders of older
versions may be removed once no reader is left on them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import schemas

VERSIONS = "number bigint, folder string"


def conform_catalog(rows: DataFrame, with_series_id: bool = False) -> DataFrame:
    """Match rows to the catalog columns by name; missing columns are NULL."""
    schema = schemas.STORED_CATALOG if with_series_id else schemas.CATALOG
    present = set(rows.columns)
    return rows.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields])


def create_catalog(spark: SparkSession, path: str) -> None:
    """Create an empty catalog; fails if one is already stored at ``path``."""
    spark.createDataFrame([], VERSIONS).write.mode("error").parquet(f"{path}/versions")


def ensure_catalog(spark: SparkSession, path: str) -> None:
    """Create an empty catalog unless one is already stored at ``path``."""
    spark.createDataFrame([], VERSIONS).write.mode("ignore").parquet(f"{path}/versions")


def _latest(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """Number and folder of the current version; 0 and None for a catalog without any."""
    versions = spark.read.schema(VERSIONS).parquet(f"{path}/versions")
    last = versions.agg(F.max(F.struct("number", "folder"))).first()[0]
    return (last["number"], f"{path}/{last['folder']}") if last else (0, None)


def _publish(spark: SparkSession, path: str, folder: str) -> None:
    """Make a written folder the current version."""
    number = _latest(spark, path)[0] + 1
    spark.createDataFrame([(number, folder)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{path}/versions")


def scan_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored catalog with its declared schema: every row, all sources."""
    folder = _latest(spark, path)[1]
    if folder is None:
        return spark.createDataFrame([], schemas.STORED_CATALOG)
    return spark.read.schema(schemas.STORED_CATALOG).parquet(folder)


def catalog_append(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Append rows by column name (missing columns NULL, nothing de-duplicated)."""
    rows, folder = conform_catalog(rows, with_series_id=True), _latest(spark, path)[1]
    if folder is None:
        return catalog_replace(spark, path, rows, force=True)
    rows.write.mode("append").parquet(folder)
    return scan_catalog(spark, path)


def catalog_replace(spark: SparkSession, path: str, rows: DataFrame, force: bool = False) -> DataFrame:
    """Replace all catalog rows with ``rows`` as a new version.

    An empty replacement is refused unless ``force`` is set: a source that returned
    nothing (an outage, a failed query) must not wipe the catalog.
    """
    folder = f"rows-{uuid.uuid4().hex}"
    conform_catalog(rows, with_series_id=True).write.parquet(f"{path}/{folder}")
    if force or not spark.read.schema(schemas.STORED_CATALOG).parquet(f"{path}/{folder}").isEmpty():
        _publish(spark, path, folder)
    return scan_catalog(spark, path)
