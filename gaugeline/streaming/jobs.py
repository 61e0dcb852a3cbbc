"""Streaming jobs over a folder of source tables, run until the arrivals present are loaded."""

from __future__ import annotations

from gaugeline import schemas
from gaugeline.operators import catalog as C
from gaugeline.operators import observations as O
from gaugeline.plans import sync as S
from gaugeline.session import new_work_dir
from gaugeline.sources.points_store import PointsStore
from gaugeline.sources.tables import Sources, table_path
from gaugeline.streaming import sync as T

PARAMS = C.CatalogParams()


def _table_stream(spark, data_dir: str, name: str):
    """A file stream over one source table, be it a single file or a folder of part files.

    A stream's path must be a folder or a pattern; the braces make the table's own path a
    pattern that only it matches.
    """
    path = table_path(data_dir, name)
    folder, _, file = path.rpartition("/")
    return spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).parquet(f"{folder}/{{{file}}}")


def stream_sync(spark, data_dir):
    """Stream ODM2 values into a store holding the stored points; return the points written."""
    s = Sources(spark, data_dir)
    work = new_work_dir(spark, "stream")
    store = PointsStore.create(spark, f"{work}/store", initial=s.stored_points)
    catalog = C.catalog_odm2(s.odm2_results, s.odm2_feature_actions, s.odm_variables,
                             s.odm_units, s.odm_levels, s.odm2_values, PARAMS)
    listed = O.odm2_series(catalog, s.odm2_results)
    q = T.start_odm2_stream(spark, store, listed, _table_stream(spark, data_dir, "odm2_values"),
                            f"{work}/odm2")
    q.awaitTermination()
    return T.stream_written(spark, store, f"{work}/odm2")


def stream_waterml_sync(spark, data_dir):
    """Stream landed payloads into a store holding the stored points; return points written."""
    s = Sources(spark, data_dir)
    work = new_work_dir(spark, "stream")
    store = PointsStore.create(spark, f"{work}/store", initial=s.stored_points)
    series = S.gauge_series(C.catalog_seed(s.station_list, PARAMS))
    q = T.start_waterml_stream(spark, store, series,
                               _table_stream(spark, data_dir, "waterml_payloads"), f"{work}/waterml")
    q.awaitTermination()
    return T.stream_written(spark, store, f"{work}/waterml")
