"""Ready-to-run jobs over a folder of source tables.

Each function takes a session and the folder holding the source tables, runs one job over
whole tables with default parameters, and returns its result as a DataFrame. Jobs that
write (catalog replacement, loads into the points store) work in a fresh folder under the
session's ``spark.checkpoint.dir`` and start from the tables as given, so every call is
independent of earlier calls.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.functions import identifiers as ids
from gaugeline.operators import catalog as C
from gaugeline.operators import observations as O
from gaugeline.operators import points as P
from gaugeline.operators import waterml as W
from gaugeline.plans import gaps, harvest
from gaugeline.plans import refresh as R
from gaugeline.plans import sync as S
from gaugeline.session import materialize, new_work_dir
from gaugeline.sources import catalog_store
from gaugeline.sources.fetch import land_payloads, recorded_replies
from gaugeline.sources.points_store import PointsStore
from gaugeline.sources.tables import Sources, scan_relational as _scan_relational

PARAMS = C.CatalogParams()


def _src(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(spark, data_dir)


def _odm2_catalog(src: Sources, lineage: bool = False) -> DataFrame:
    return C.catalog_odm2(src.odm2_results, src.odm2_feature_actions, src.odm_variables,
                          src.odm_units, src.odm_levels, src.odm2_values, PARAMS, lineage=lineage)


def _odm1_catalog(src: Sources, lineage: bool = False) -> DataFrame:
    C.assert_registered(src.odm1_series_catalog, src.networks)
    return C.catalog_odm1(src.odm1_series_catalog, src.odm_variables, src.odm_units,
                          src.odm_levels, src.networks, PARAMS, lineage=lineage)


def _store(spark: SparkSession, src: Sources, label: str) -> PointsStore:
    """A fresh points store holding the stored points as given, as load 0."""
    return PointsStore.create(spark, new_work_dir(spark, label), initial=src.stored_points)


def _given_marks(src: Sources) -> DataFrame:
    return P.marks(src.stored_points)


# ----------------------------------------------------------------------------- catalog

def catalog_odm2(spark, data_dir):
    """Catalog rows of every listed ODM2 time-series result that has values."""
    return _odm2_catalog(_src(spark, data_dir))


def catalog_odm1(spark, data_dir):
    """Catalog rows of every ODM1 series with values declared, across registered databases."""
    return _odm1_catalog(_src(spark, data_dir))


def catalog_seed(spark, data_dir):
    """The external gauge list conformed to the catalog, with identifiers and store URLs."""
    return C.catalog_seed(_src(spark, data_dir).station_list, PARAMS)


def join_odm2_metadata(spark, data_dir):
    """Each ODM2 result with its variable, level, units, action, method and organisations."""
    s = _src(spark, data_dir)
    return C.join_odm2_metadata(s.odm2_results, s.odm2_feature_actions, s.odm_variables,
                                s.odm_units, s.odm_levels, PARAMS)


def join_optional_time_units(spark, data_dir):
    """Each ODM2 time-series result with its time-spacing unit, NULL when unknown."""
    s = _src(spark, data_dir)
    return C.join_optional_time_units(s.odm2_results, s.odm_units)


def join_odm1_metadata(spark, data_dir):
    """Each ODM1 series row with its variable level, units and QC level."""
    s = _src(spark, data_dir)
    return C.join_odm1_metadata(s.odm1_series_catalog, s.odm_variables, s.odm_units, s.odm_levels)


def join_network_registry(spark, data_dir):
    """Each ODM1 series row with its database's network label, service path and id."""
    s = _src(spark, data_dir)
    C.assert_registered(s.odm1_series_catalog, s.networks)
    return C.join_network_registry(s.odm1_series_catalog, s.networks).select(
        *schemas.ODM1_KEY, "Network", "wof", "SourceDataServiceID")


def latest_value_time(spark, data_dir):
    """Latest value time of every ODM2 result that has values."""
    return C.latest_value_time(_src(spark, data_dir).odm2_values)


def filter_nonempty_series(spark, data_dir):
    """ODM2 results and ODM1 series whose declared value count is positive."""
    s = _src(spark, data_dir)
    return C.filter_nonempty_series(s.odm2_results, s.odm1_series_catalog)


def catalog_union(spark, data_dir):
    """All catalog rows of all sources, stacked by column name."""
    return R.build_catalog(_src(spark, data_dir), PARAMS).rows


def refresh_catalog(spark, data_dir, force: bool = False):
    """Rebuild, number and store the whole catalog; return the stored rows."""
    path = new_work_dir(spark, "catalog")
    catalog_store.create_catalog(spark, path)
    return R.refresh_catalog(spark, _src(spark, data_dir), path, PARAMS, force=force)


def catalog_replace(spark, data_dir, force: bool = False):
    """Replace a stored catalog (holding the gauge list) with the rebuilt union."""
    s = _src(spark, data_dir)
    path = new_work_dir(spark, "catalog")
    catalog_store.create_catalog(spark, path)
    catalog_store.catalog_append(spark, path, C.catalog_seed(s.station_list, PARAMS))
    return catalog_store.catalog_replace(spark, path, R.build_catalog(s, PARAMS).rows,
                                         force=force).select(*schemas.CATALOG_COLUMNS)


def catalog_append(spark, data_dir):
    """Append the conformed gauge list to an empty catalog table."""
    path = new_work_dir(spark, "catalog")
    catalog_store.create_catalog(spark, path)
    rows = C.catalog_seed(_src(spark, data_dir).station_list, PARAMS)
    return catalog_store.catalog_append(spark, path, rows).select(*schemas.CATALOG_COLUMNS)


def catalog_renumber(spark, data_dir):
    """Series numbers 1..n of the rebuilt catalog, per network in turn."""
    rows = R.build_catalog(_src(spark, data_dir), PARAMS).rows
    return C.catalog_renumber(rows).select("SeriesID", "Network", "SiteCode", "VariableCode",
                                           "InfluxIdentifier")


def catalog_sorted(spark, data_dir):
    """The ODM1 catalog ranked by site code, variable code and identifier."""
    return C.catalog_sorted(_odm1_catalog(_src(spark, data_dir), lineage=True))


def catalog_by_network(spark, data_dir, network: str = PARAMS.network):
    """Stored catalog rows of one network."""
    return C.catalog_by_network(refresh_catalog(spark, data_dir), network).select(
        *schemas.CATALOG_COLUMNS)


def catalog_by_organization(spark, data_dir, organization: str = "USGS"):
    """Stored catalog rows of one source organisation, active or not."""
    return C.catalog_by_organization(refresh_catalog(spark, data_dir), organization).select(
        *schemas.CATALOG_COLUMNS)


def scan_catalog(spark, data_dir):
    """Refresh the catalog, then read it back as the list of series to sync."""
    path = new_work_dir(spark, "catalog")
    catalog_store.create_catalog(spark, path)
    R.refresh_catalog(spark, _src(spark, data_dir), path, PARAMS)
    return catalog_store.scan_catalog(spark, path)


def scan_relational(spark, data_dir, source: str | None = None):
    """The ODM1 values table with its declared types (optionally one database)."""
    return _scan_relational(_src(spark, data_dir).odm1_data_values, source)


def catalog_repeats(spark, data_dir):
    """Identifiers listed on several catalog rows, with their distinct-row counts."""
    return C.catalog_repeats(R.build_catalog(_src(spark, data_dir), PARAMS).rows)


def identifier_collisions(spark, data_dir):
    """Identifiers shared by several distinct series of the catalog."""
    return C.identifier_collisions(R.build_catalog(_src(spark, data_dir), PARAMS).lineage)


# ----------------------------------------------------------------------------- derivations

def identifier_wof(spark, data_dir):
    """Store identifier of every ODM1 series row."""
    return C.identifier_wof(_src(spark, data_dir).odm1_series_catalog)


def identifier_uuid(spark, data_dir):
    """Store identifier of every ODM2 result."""
    r = _src(spark, data_dir).odm2_results
    return r.select("ResultID", ids.identifier_uuid(F.col("ResultUUID")).alias("InfluxIdentifier"))


def identifier_usgs(spark, data_dir):
    """Store identifier of every external gauge series."""
    return C.identifier_usgs(_src(spark, data_dir).station_list)


def data_url_odm2(spark, data_dir):
    """Web-service data URL of every ODM2 catalog row."""
    return C.data_url_odm2(_odm2_catalog(_src(spark, data_dir)))


def data_url_odm1(spark, data_dir):
    """Web-service data URL of every registered ODM1 series row."""
    s = _src(spark, data_dir)
    return C.data_url_odm1(s.odm1_series_catalog, s.networks, PARAMS)


def store_query_url(spark, data_dir):
    """Store query URL of every catalog row."""
    return C.store_query_url(R.build_catalog(_src(spark, data_dir), PARAMS).rows)


def utc_offset_hours(spark, data_dir):
    """Hour boundaries from UTC to local begin time of every ODM1 series row."""
    return C.utc_offset_hours(_src(spark, data_dir).odm1_series_catalog)


def split_timestamp_offset(spark, data_dir):
    """Local time and UTC offset split out of every prefixed WaterML value."""
    return W.split_timestamp_offset(W.parse_payloads(_src(spark, data_dir).waterml_payloads))


# ----------------------------------------------------------------------------- observations

def values_odm1(spark, data_dir):
    """Values of every series the ODM1 databases list."""
    s = _src(spark, data_dir)
    return O.values_odm1(s.odm1_data_values, s.odm1_series_catalog)


def values_odm2(spark, data_dir):
    """Values of every ODM2 result, requested by UUID."""
    s = _src(spark, data_dir)
    return O.values_odm2(s.odm2_values, s.odm2_results, s.odm2_results.select("ResultUUID"))


def _listed_odm2(s: Sources) -> DataFrame:
    return O.odm2_series(_odm2_catalog(s), s.odm2_results)


def _listed_odm1(s: Sources) -> DataFrame:
    return O.odm1_series(_odm1_catalog(s, lineage=True))


def join_catalog_values(spark, data_dir):
    """Source values of every listed series, keyed by store identifier."""
    s = _src(spark, data_dir)
    return O.join_catalog_values(_listed_odm2(s), _listed_odm1(s), s.odm2_values, s.odm1_data_values)


def clean_observations(spark, data_dir):
    """Observations of both sources whose value, offset and time are usable."""
    s = _src(spark, data_dir)
    return O.clean_observations(s.odm1_data_values, s.odm2_values)


def incremental_delta(spark, data_dir):
    """Values of listed ODM2 series at or after their mark in the given store."""
    s = _src(spark, data_dir)
    return S.incremental_delta(_listed_odm2(s), s.odm2_values, _given_marks(s))


def late_rows(spark, data_dir):
    """Values older than their series' mark that the store does not hold."""
    s = _src(spark, data_dir)
    return S.late_rows(_listed_odm2(s), s.odm2_values, _given_marks(s), s.stored_points)


def repeated_timestamps(spark, data_dir):
    """Source series and times present more than once."""
    s = _src(spark, data_dir)
    return O.repeated_timestamps(s.odm2_values, s.odm1_data_values)


def nodata_counts(spark, data_dir):
    """Per ODM2 result: value rows, no-data sentinel rows and NaN rows."""
    s = _src(spark, data_dir)
    return O.nodata_counts(s.odm2_values, s.odm2_results, C.odm2_variables(s.odm_variables, PARAMS))


def orphan_values(spark, data_dir):
    """Value rows of series no catalog lists, per source series."""
    s = _src(spark, data_dir)
    return O.orphan_values(s.odm2_values, s.odm2_results, _odm2_catalog(s), s.odm1_data_values,
                           _odm1_catalog(s, lineage=True))


def sync_lag(spark, data_dir):
    """How far each listed series' stored data trails its source, before syncing."""
    s = _src(spark, data_dir)
    return S.sync_lag(_listed_odm2(s), _listed_odm1(s), s.odm2_values, s.odm1_data_values,
                      _given_marks(s))


# ----------------------------------------------------------------------------- stored points

def series_end_time(spark, data_dir):
    """Last stored point with a value, per series."""
    return P.series_end_time(_src(spark, data_dir).stored_points)


def series_start_time(spark, data_dir):
    """First stored point with a value, per series."""
    return P.series_start_time(_src(spark, data_dir).stored_points)


def series_range(spark, data_dir):
    """Points strictly inside each stored series' own first and last time."""
    pts = _src(spark, data_dir).stored_points
    requests = pts.groupBy("InfluxIdentifier").agg(F.min("DateTime").alias("start"),
                                                    F.max("DateTime").alias("end"))
    return P.series_range(pts, requests)


def series_profile(spark, data_dir):
    """Per stored series: counts, first and last time, value range."""
    return P.series_profile(_src(spark, data_dir).stored_points)


def stale_store_series(spark, data_dir):
    """Stored series that no catalog row names any more."""
    s = _src(spark, data_dir)
    return P.stale_store_series(s.stored_points, R.build_catalog(s, PARAMS).rows)


def _odm2_batch(s: Sources) -> DataFrame:
    """Every ODM2 value as raw store points, uncleaned, under its result's identifier."""
    batch = O.values_odm2(s.odm2_values, s.odm2_results, s.odm2_results.select("ResultUUID"))
    return batch.select(ids.identifier_uuid(F.col("ResultUUID")).alias("InfluxIdentifier"),
                        "DateTime", "DataValue", F.col("UTCOffset").cast("double").alias("UTCOffset"))


def points_upsert(spark, data_dir):
    """Load every ODM2 value as one batch over the stored points; return the current store."""
    s = _src(spark, data_dir)
    store = _store(spark, s, "points")
    store.append(_odm2_batch(s), kind="upsert")
    return store.current()


def points_upsert_by_details(spark, data_dir):
    """Load headed WaterML documents under identifiers built from their headers."""
    s = _src(spark, data_dir)
    store = _store(spark, s, "points")
    parsed = W.parse_payloads(s.waterml_payloads)
    vals = W.waterml_values(parsed).where(F.col("DataValue").isNotNull())
    batch = vals.join(S.headed_series(parsed), "doc_id").select(
        "InfluxIdentifier", "DateTime", "DataValue", "UTCOffset")
    store.append(batch, kind="upsert_by_details")
    return store.current()


def points_delete_all(spark, data_dir):
    """Delete every stored series; return the (empty) store."""
    s = _src(spark, data_dir)
    return _store(spark, s, "points").delete_all()


# ----------------------------------------------------------------------------- WaterML

def _parsed(spark, data_dir):
    return W.parse_payloads(_src(spark, data_dir).waterml_payloads)


def waterml_site_codes(spark, data_dir):
    """Sites of every site-list document, in document order."""
    return W.waterml_site_codes(_parsed(spark, data_dir))


def waterml_site_series(spark, data_dir):
    """Series of the first site of each site-list document."""
    return W.waterml_site_series(_parsed(spark, data_dir))


def waterml_series(spark, data_dir):
    """Header of the first time series of each headed values document."""
    return W.waterml_series(_parsed(spark, data_dir))


def waterml_values(spark, data_dir):
    """Values of the first values block of each headed document."""
    return W.waterml_values(_parsed(spark, data_dir))


def waterml_values_prefixed(spark, data_dir):
    """Values of every prefixed gauge document."""
    return W.waterml_values_prefixed(_parsed(spark, data_dir))


def waterml_errors(spark, data_dir):
    """One reason per payload that yields no rows."""
    return W.waterml_errors(_parsed(spark, data_dir))


def _gauges(s: Sources) -> DataFrame:
    return S.gauge_series(C.catalog_seed(s.station_list, PARAMS))


def errors_by_series(spark, data_dir):
    """Sorted error reasons per gauge series."""
    s = _src(spark, data_dir)
    return S.errors_by_series(_gauges(s), s.waterml_payloads, _given_marks(s))


# ----------------------------------------------------------------------------- syncs

def sync_odm2(spark, data_dir):
    """Load new ODM2 values into a store holding the stored points; return the points written."""
    s = _src(spark, data_dir)
    store = _store(spark, s, "sync")
    return S.sync_odm2(store, _listed_odm2(s), s.odm2_values).written


def sync_odm1(spark, data_dir):
    """Load new ODM1 values into a store holding the stored points; return the points written."""
    s = _src(spark, data_dir)
    store = _store(spark, s, "sync")
    # The catalog feeds both the listed series and the collision report: write it once.
    catalog = materialize(_odm1_catalog(s, lineage=True), "odm1-catalog")
    return S.sync_odm1(store, O.odm1_series(catalog), s.odm1_data_values,
                       collisions=C.identifier_collisions(catalog)).written


def sync_waterml(spark, data_dir):
    """Load the latest gauge documents into a store holding the stored points; return points written."""
    s = _src(spark, data_dir)
    store = _store(spark, s, "sync")
    return S.sync_waterml(store, _gauges(s), s.waterml_payloads).written


def run_sync_all(spark, data_dir, work: str | None = None):
    """Refresh the catalog, then run all three loads against the store as given.

    The catalog and the store are written under ``work``, by default a fresh folder.
    """
    s = _src(spark, data_dir)
    work = work or new_work_dir(spark, "sync-all")
    return S.sync_all(spark, s, f"{work}/catalog", PointsStore.create(
        spark, f"{work}/store", initial=s.stored_points), PARAMS)


def sync_all(spark, data_dir):
    """Refresh the catalog and run all three loads; return the points written."""
    return run_sync_all(spark, data_dir).written


def sync_stored_catalog(spark, data_dir):
    """Run all three loads for the series of the stored catalog; return the points written."""
    s = _src(spark, data_dir)
    return S.sync_stored_catalog(s, refresh_catalog(spark, data_dir), _store(spark, s, "sync")).written


def load_counts(spark, data_dir):
    """Per-series counts of one scheduled run: found, after the mark, clean, written."""
    return run_sync_all(spark, data_dir).counts


def load_failures(spark, data_dir):
    """Series of one scheduled run that failed, with one reason each."""
    return run_sync_all(spark, data_dir).failures


def declared_vs_loaded(spark, data_dir):
    """Declared observation count of each catalog identifier against the points stored after a run."""
    run = run_sync_all(spark, data_dir)
    return S.declared_vs_loaded(run.catalog, run.store.current(summarised=True))


def daily_summaries(spark, data_dir):
    """Every stored series by day after a scheduled run, without no-data values."""
    run = run_sync_all(spark, data_dir)
    return P.daily_summaries(P.overlay(_src(spark, data_dir).stored_points, run.loaded, with_month=True), run.catalog)


def series_gaps(spark, data_dir):
    """Periods in which a stored series lacks valid readings, after a scheduled run."""
    run = run_sync_all(spark, data_dir)
    return gaps.series_gaps(run.store.current(), run.catalog)


def catalog_extents(spark, data_dir):
    """The stored catalog after a scheduled run, with periods and counts set to what the store holds."""
    work = new_work_dir(spark, "sync-all")
    run = run_sync_all(spark, data_dir, work)
    return R.refresh_extents(spark, f"{work}/catalog", run.store).select(*schemas.CATALOG_COLUMNS)


def harvest_services(spark, data_dir):
    """Load all values that web services serve; report on each series announced or delivered."""
    s = _src(spark, data_dir)
    return harvest.harvest_services(_store(spark, s, "harvest"), s.waterml_payloads)


def served_vs_stored(spark, data_dir):
    """How the values that web services serve agree with the store after a scheduled run."""
    s = _src(spark, data_dir)
    parsed = materialize(W.parse_payloads(s.waterml_payloads.where("status = 200")).drop("sites"), "parsed")
    return S.served_vs_stored(parsed, P.overlay(s.stored_points, run_sync_all(spark, data_dir).loaded))


def store_backfill(spark, data_dir):
    """Reload every series in full; return the points that this adds to the store or changes."""
    s = _src(spark, data_dir)
    work = new_work_dir(spark, "backfill")
    return S.backfill(spark, s, f"{work}/catalog", _store(spark, s, "points"), f"{work}/full", PARAMS)


def fetch_payloads(spark, data_dir):
    """Request every catalog row's data URL once and land the replies, here from recorded payloads."""
    s = _src(spark, data_dir)
    urls = R.build_catalog(s, replace(PARAMS, wof_base=f"{PARAMS.base}/odm2")).rows.select(F.col("GetDataURL").alias("url"))
    landed = land_payloads(urls, new_work_dir(spark, "landing"), recorded_replies(s.waterml_payloads))
    return landed.select("url", "status", "body", "error")


def fetch_and_sync_waterml(spark, data_dir):
    """Fetch all gauge series, here from recorded payloads, load them and report on each series."""
    s = _src(spark, data_dir)
    run = S.fetch_and_sync_waterml(_store(spark, s, "sync"), materialize(_gauges(s), "gauges"),
                                   new_work_dir(spark, "landing"), recorded_replies(s.waterml_payloads))
    return run.report


def store_compaction(spark, data_dir):
    """Upsert every ODM2 value over the stored points, then fold all loads into one.

    Readers then use a single load whose points equal the resolved store before compaction, so
    they no longer need to resolve loads.
    """
    s = _src(spark, data_dir)
    store = _store(spark, s, "points")
    store.append(_odm2_batch(s), kind="upsert")
    return store.compact()
