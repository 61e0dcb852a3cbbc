"""Taking over whole web services: every series their site lists announce and all values they serve.

Other loads follow the catalog. This one follows the services, so it also finds series that no
catalog lists yet, and series that a service announces but never delivers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import identifiers as ids
from gaugeline.operators import waterml as W
from gaugeline.plans.sync import headed_series
from gaugeline.session import materialize
from gaugeline.sources.points_store import PointsStore


def announced_series(parsed: DataFrame) -> DataFrame:
    """Store identifiers of all series that site lists name with every code and id they need."""
    parts = ["site_code", "variable_code", "qc_id", "source_id", "method_id"]
    named = W.waterml_listed_series(parsed)
    for part in parts:
        named = named.where(F.col(part) != "")
    return named.select(ids.identifier_wof(*parts).alias("InfluxIdentifier")).distinct()


def served_values(parsed: DataFrame, payloads: DataFrame) -> DataFrame:
    """Numeric values of all headed documents, with their series and the time they were fetched."""
    docs = headed_series(parsed).join(payloads.select("doc_id", "fetched_at"), "doc_id")
    return W.waterml_values(parsed).where(F.col("DataValue").isNotNull()).join(docs, "doc_id").select(
        "InfluxIdentifier", "DateTime", "DataValue", "UTCOffset", "doc_id", "pos", "fetched_at")


def delivered_documents(parsed: DataFrame) -> DataFrame:
    """Per series, the number of headed documents with a numeric value.

    Values become one row per document before they meet their series, so no join moves single values.
    """
    delivering = W.waterml_values(parsed).where(F.col("DataValue").isNotNull()).select("doc_id").distinct()
    return (delivering.join(headed_series(parsed), "doc_id").select("InfluxIdentifier", "doc_id").distinct()
            .groupBy("InfluxIdentifier").agg(F.count(F.lit(1)).alias("n_documents")))


def harvest_services(store: PointsStore, payloads: DataFrame) -> DataFrame:
    """Load every served value as one new load and report on each announced or delivered series.

    Values older than the stored ones are loaded, too. At a repeated time the latest fetch counts,
    then the larger document id, then the later position. Only replies with status 200 are parsed,
    and a bad document gives no points. Per series: whether a site list names it, the documents
    that gave points, the points written and the last of them, and the points stored afterwards.
    """
    fetched = payloads.where(F.col("status") == 200)
    parsed = materialize(W.parse_payloads(fetched), "parsed")
    values = served_values(parsed, fetched)
    newest = F.max(F.struct("fetched_at", "doc_id", "pos", "DataValue", "UTCOffset")).alias("newest")
    written = store.append(values.groupBy("InfluxIdentifier", "DateTime").agg(newest)
                           .select("InfluxIdentifier", "DateTime", "newest.DataValue", "newest.UTCOffset"), kind="harvest")

    loaded = written.groupBy("InfluxIdentifier").agg(
        F.count(F.lit(1)).alias("n_written"), F.max("DateTime").alias("last_time"),
        F.max_by("DataValue", "DateTime").alias("last_value"))
    stored = store.current(summarised=True).groupBy("InfluxIdentifier").agg(F.count(F.lit(1)).alias("n_stored"))
    announced = announced_series(parsed).withColumn("announced", F.lit(True))
    return (announced.join(delivered_documents(parsed).join(loaded, "InfluxIdentifier"), "InfluxIdentifier", "full")
            .join(stored, "InfluxIdentifier", "left")
            .na.fill(False, ["announced"]).na.fill(0, ["n_documents", "n_written", "n_stored"])
            .select("InfluxIdentifier", "announced", "n_documents", "n_written", "last_time", "last_value", "n_stored"))
