"""Rebuilding the series catalog from every source and replacing the stored one once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators import catalog as C
from gaugeline.operators import points as P
from gaugeline.session import materialize
from gaugeline.sources import catalog_store
from gaugeline.sources.points_store import PointsStore
from gaugeline.sources.tables import Sources


@dataclass
class CatalogBuild:
    """The rebuilt catalog rows, with and without lineage columns."""

    rows: DataFrame  # 45 catalog columns
    lineage: DataFrame  # the same rows plus source_kind, source_name and series_key
    odm2: DataFrame  # ODM2 rows with lineage
    odm1: DataFrame  # ODM1 rows with lineage
    gauges: DataFrame  # gauge-list rows with lineage


def build_catalog(src: Sources, params: C.CatalogParams = C.CatalogParams()) -> CatalogBuild:
    """Catalog rows of all sources: ODM2, every registered ODM1 database and the gauge list."""
    C.assert_registered(src.odm1_series_catalog, src.networks)
    odm2 = C.catalog_odm2(src.odm2_results, src.odm2_feature_actions, src.odm_variables,
                          src.odm_units, src.odm_levels, src.odm2_values, params, lineage=True)
    odm1 = C.catalog_odm1(src.odm1_series_catalog, src.odm_variables, src.odm_units,
                          src.odm_levels, src.networks, params, lineage=True)
    gauges = C.catalog_seed(src.station_list, params, lineage=True)
    lineage = C.catalog_union(odm2, odm1, gauges)
    rows = lineage.select(*C.schemas.CATALOG_COLUMNS)
    return CatalogBuild(rows=rows, lineage=lineage, odm2=odm2, odm1=odm1, gauges=gauges)


def materialized_build(build: CatalogBuild) -> CatalogBuild:
    """The same catalog, written once: later uses read the table instead of rebuilding it."""
    lineage = materialize(build.lineage, "catalog-lineage")
    kind = F.col("source_kind")
    return CatalogBuild(rows=lineage.select(*C.schemas.CATALOG_COLUMNS), lineage=lineage,
                        odm2=lineage.where(kind == "odm2"), odm1=lineage.where(kind == "odm1"),
                        gauges=lineage.where(kind == "gauge"))


def refresh_catalog(spark: SparkSession, src: Sources, catalog_path: str,
                    params: C.CatalogParams = C.CatalogParams(), force: bool = False,
                    build: CatalogBuild | None = None) -> DataFrame:
    """Rebuild the whole catalog, number it, and replace the stored catalog in one write.

    An ODM1 database missing from the network registry fails the job before anything is
    written; an empty rebuild leaves the stored catalog alone unless ``force`` is set.
    """
    C.assert_registered(src.odm1_series_catalog, src.networks)
    build = build or build_catalog(src, params)
    numbered = C.catalog_renumber(build.rows)
    return catalog_store.catalog_replace(spark, catalog_path, numbered, force=force)


def refresh_extents(spark: SparkSession, catalog_path: str, store: PointsStore) -> DataFrame:
    """Set each stored catalog row's period, count and last update to what the store holds.

    Every row stays, with its number and other columns. One without stored points gets a count of
    0 and no times, so that viewers offer no period that would come out empty.
    """
    catalog = catalog_store.scan_catalog(spark, catalog_path)
    held = P.stored_extents(store.current(summarised=True))
    rows = catalog.join(held, "InfluxIdentifier", "left").withColumns({
        "BeginDateTime": F.col("first_time"), "EndDateTime": F.col("last_time"), "DateLastUpdated": F.col("last_time"),
        "NumberObservations": F.coalesce("n_points", F.lit(0))})
    return catalog_store.catalog_replace(spark, catalog_path, rows)
