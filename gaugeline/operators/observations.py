"""Observation reads, cleaning and data-quality reports over the source value tables.

ODM2 values are keyed by ``ResultID``; ODM1 values by the six-column series key, whose ids
are local to a database. Aggregations pre-aggregate per task before shuffling, so one
series holding a large share of all rows does not pile up in one reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gaugeline import schemas
from gaugeline.functions import identifiers as ids

ODM1_KEY = schemas.ODM1_KEY


def is_number(c) -> Column:
    """Neither NULL nor NaN."""
    c = c if isinstance(c, Column) else F.col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_clean(value, offset, time) -> Column:
    """An observation that can be stored: value and offset are numbers and time is set."""
    t = time if isinstance(time, Column) else F.col(time)
    return is_number(value) & is_number(offset) & t.isNotNull()


def values_odm1(values: DataFrame, requests: DataFrame, from_time=None) -> DataFrame:
    """Values of the requested ODM1 series (six-column keys), time column named ``DateTime``."""
    picked = values.join(requests.select(*ODM1_KEY).distinct(), ODM1_KEY, "left_semi")
    if from_time is not None:
        picked = picked.where(F.col("LocalDateTime") >= F.lit(from_time).cast("timestamp_ntz"))
    return picked.select(*ODM1_KEY, "DataValue", F.col("LocalDateTime").alias("DateTime"),
                         "UTCOffset")


def values_odm2(values: DataFrame, results: DataFrame, uuids: DataFrame) -> DataFrame:
    """Values of the ODM2 results whose UUID is requested; UUIDs match ignoring case."""
    wanted = uuids.select(F.lower(F.col(uuids.columns[0])).alias("_uuid")).distinct()
    picked = results.join(wanted, F.lower(results["ResultUUID"]) == wanted["_uuid"], "left_semi")
    return (values.join(picked.select("ResultID", "ResultUUID"), "ResultID")
            .select("ResultUUID", "ValueID", "DataValue",
                    F.col("ValueDateTime").alias("DateTime"),
                    F.col("ValueDateTimeUTCOffset").alias("UTCOffset")))


def odm2_series(catalog: DataFrame, results: DataFrame) -> DataFrame:
    """Distinct ODM2 series listed in a catalog: ``ResultID`` and store identifier.

    Catalog rows of other sources carry the all-zero or no UUID and find no result.
    """
    uuids = catalog.select(F.lower("ResultUUID").alias("_uuid")).where(
        F.col("_uuid").isNotNull()).distinct()
    r = results.select("ResultID", "ResultUUID")
    listed = r.join(uuids, F.lower(r["ResultUUID"]) == uuids["_uuid"], "left_semi")
    return listed.select("ResultID", ids.identifier_uuid(F.col("ResultUUID")).alias("InfluxIdentifier"))


def odm2_series_from_catalog(catalog: DataFrame, results: DataFrame) -> DataFrame:
    """Distinct ODM2 series of a stored catalog under the identifiers that its rows give them."""
    listed = catalog.select(F.lower("ResultUUID").alias("_uuid"), "InfluxIdentifier").where(
        F.col("InfluxIdentifier").isNotNull()).distinct()
    return (results.join(listed, F.lower(results["ResultUUID"]) == listed["_uuid"])
            .select("ResultID", "InfluxIdentifier").distinct())


def odm1_series(catalog_with_source: DataFrame) -> DataFrame:
    """Distinct ODM1 series (six-column key) of a catalog and their store identifiers."""
    return catalog_with_source.select(*ODM1_KEY, "InfluxIdentifier").dropDuplicates(ODM1_KEY)


def odm1_series_from_catalog(catalog: DataFrame, networks: DataFrame,
                             name_contains: str | None = None) -> DataFrame:
    """Distinct ODM1 series of a stored catalog (45 columns), with their database names.

    A stored catalog row names its database only by network label, so the registry maps it
    back to ``source_name``: every database with that label. Rows of other sources find no entry
    and drop. ``name_contains`` keeps databases whose name contains it, ignoring case.
    """
    registry = networks.select("source_name", "Network")
    if name_contains is not None:
        registry = registry.where(F.lower("source_name").contains(name_contains.lower()))
    rows = catalog.join(registry, "Network")
    return rows.select(*ODM1_KEY, "InfluxIdentifier").dropDuplicates(ODM1_KEY)


def join_catalog_values(odm2_listed: DataFrame, odm1_listed: DataFrame, odm2_values: DataFrame,
                        odm1_values: DataFrame) -> DataFrame:
    """Source values of every listed series at once, keyed by store identifier.

    One join per source replaces a query per series; the listed-series side is distinct,
    so a series repeated in the catalog does not repeat its values.
    """
    a = odm2_values.join(odm2_listed, "ResultID").select(
        "InfluxIdentifier", F.col("ValueDateTime").alias("DateTime"), "DataValue",
        F.col("ValueDateTimeUTCOffset").cast("double").alias("UTCOffset"))
    b = odm1_values.join(odm1_listed, ODM1_KEY).select(
        "InfluxIdentifier", F.col("LocalDateTime").alias("DateTime"), "DataValue",
        F.col("UTCOffset").cast("double").alias("UTCOffset"))
    return a.unionByName(b)


def _observations(odm1_values: DataFrame, odm2_values: DataFrame) -> DataFrame:
    a = odm1_values.select(F.lit("odm1").alias("kind"), F.col("LocalDateTime").alias("DateTime"),
                           "DataValue", F.col("UTCOffset").cast("double").alias("UTCOffset"))
    b = odm2_values.select(F.lit("odm2").alias("kind"), F.col("ValueDateTime").alias("DateTime"),
                           "DataValue",
                           F.col("ValueDateTimeUTCOffset").cast("double").alias("UTCOffset"))
    return a.unionByName(b)


def clean_observations(odm1_values: DataFrame, odm2_values: DataFrame,
                       dropped: Observation | None = None) -> DataFrame:
    """Observations whose value and offset are numbers and whose time is set.

    No-data sentinels are ordinary numbers here and stay; repeats are kept. The rows dropped of each
    kind are counted in the same pass: ``dropped`` holds the counts (odm1, odm2) after an action, and
    query listeners get them under its name.
    """
    obs = _observations(odm1_values, odm2_values)
    clean = is_clean("DataValue", "UTCOffset", "DateTime")
    counts = [F.count_if(~clean & (F.col("kind") == kind)).alias(kind) for kind in ("odm1", "odm2")]
    return obs.observe(dropped or "dropped_observations", *counts).where(clean)


def dropped_observations(odm1_values: DataFrame, odm2_values: DataFrame) -> DataFrame:
    """Rows that ``clean_observations`` drops, per kind."""
    obs = _observations(odm1_values, odm2_values)
    dropped = ~is_clean("DataValue", "UTCOffset", "DateTime")
    return obs.groupBy("kind").agg(F.count_if(dropped).alias("n_dropped"))


def repeated_timestamps(odm2_values: DataFrame, odm1_values: DataFrame) -> DataFrame:
    """Series and local times present more than once, which would overwrite each other."""
    a = odm2_values.select(F.lit("odm2").alias("kind"),
                           F.col("ResultID").cast("string").alias("series"),
                           F.col("ValueDateTime").alias("DateTime"), "DataValue",
                           F.col("ValueDateTimeUTCOffset").cast("double").alias("offset"))
    b = odm1_values.select(F.lit("odm1").alias("kind"),
                           F.concat_ws("|", *[F.col(k).cast("string") for k in ODM1_KEY])
                           .alias("series"),
                           F.col("LocalDateTime").alias("DateTime"), "DataValue",
                           F.col("UTCOffset").alias("offset"))
    both = a.unionByName(b).where(F.col("DateTime").isNotNull())
    key = ["kind", "series", "DateTime"]
    # Repeated keys are found with a plain count (partial aggregation per task); only
    # their rows go through the distinct counts, which need the values themselves.
    repeated = both.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)
    rows = both.join(repeated, key, "left_semi")
    distinct = rows.groupBy(*key).agg(F.count_distinct("DataValue").alias("n_values"),
                                      F.count_distinct("offset").alias("n_offsets"))
    return repeated.join(distinct, key).select(*key, "n_rows", "n_values", "n_offsets")


def nodata_counts(odm2_values: DataFrame, results: DataFrame, odm2_variables: DataFrame) -> DataFrame:
    """Per ODM2 result: value rows, rows equal to its variable's no-data sentinel, NaN rows."""
    sentinel = results.select("ResultID", "VariableID").join(
        odm2_variables.select("VariableID", "NoDataValue"), "VariableID")
    j = odm2_values.select("ResultID", "DataValue").join(sentinel, "ResultID")
    return j.groupBy("ResultID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("DataValue") == F.col("NoDataValue")).alias("n_nodata"),
        F.count_if(F.isnan("DataValue")).alias("n_nan"))


def orphan_values(odm2_values: DataFrame, results: DataFrame, odm2_catalog: DataFrame,
                  odm1_values: DataFrame, odm1_catalog_with_source: DataFrame) -> DataFrame:
    """Value rows of series no catalog lists, counted per source series.

    Values are counted per series before any join, so the joins see one row per series.
    """
    per_result = odm2_values.groupBy("ResultID").agg(F.count(F.lit(1)).alias("n_rows"))
    with_uuid = per_result.join(results.select("ResultID", "ResultUUID"), "ResultID", "left")
    listed = odm2_catalog.select(F.lower("ResultUUID").alias("_uuid")).distinct()
    odm2 = with_uuid.join(listed, F.lower(with_uuid["ResultUUID"]) == listed["_uuid"], "left_anti")
    odm2 = odm2.select(F.lit("odm2").alias("kind"), F.col("ResultID").cast("string").alias("series"),
                       "n_rows")
    per_series = odm1_values.groupBy(*ODM1_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    keys = odm1_catalog_with_source.select(*ODM1_KEY).distinct()
    odm1 = per_series.join(keys, [per_series[k].eqNullSafe(keys[k]) for k in ODM1_KEY], "left_anti")
    odm1 = odm1.select(F.lit("odm1").alias("kind"),
                       F.concat_ws("|", *[F.col(k).cast("string") for k in ODM1_KEY]).alias("series"),
                       "n_rows")
    return odm2.unionByName(odm1)
