"""Fetching WaterML payloads from the series' data URLs on the executors.

Each distinct trimmed URL is fetched once. URLs are spread over ``partitions`` tasks and
each task opens its transport once and reuses it for all of its URLs. A non-200 reply
keeps its status with no body; a transport error keeps the message and has no status. The result has the
landed-payload layout and should be written (landed) before it is parsed, so a parse never
triggers a second round of requests.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.urls import with_start_date
from gaugeline.session import materialize

GROUP_CHARS = 16_000_000  # a task hands on its replies when they hold so many characters
PAYLOAD_SCHEMA = ("doc_id bigint, url string, fetched_at timestamp_ntz, status int, "
                  "body string, error string")

# A transport is made once per task and maps a URL to (HTTP status, body text).
Transport = Callable[[str], tuple[int, str | None]]


def http_transport(timeout: float = 60.0) -> Transport:
    """A transport over ``urllib``: returns the status and, for 200, the decoded body."""
    import urllib.error
    import urllib.request

    def get(url: str) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as reply:
                status = reply.status
                return status, reply.read().decode("utf-8", "replace") if status == 200 else None
        except urllib.error.HTTPError as e:
            return e.code, None

    return get


def _doc_id(url: str, fetched_at: _dt.datetime) -> int:
    digest = hashlib.sha1(f"{url}\n{fetched_at.isoformat()}".encode()).digest()
    return int.from_bytes(digest[:8], "big") & ((1 << 63) - 1)


def fetch_from_marks(series: DataFrame, marks: DataFrame) -> DataFrame:
    """Gauge series with their URL asking only for data from the series' mark on.

    Series that share a URL share one request, from the earliest of their marks; if one of them
    has no mark, the request is for all data.
    """
    series = series.select("InfluxIdentifier", F.trim(F.col("url")).alias("url"))
    start = F.when(F.count("mark") == F.count(F.lit(1)), F.min("mark")).alias("start")
    starts = series.join(marks, "InfluxIdentifier", "left").groupBy("url").agg(start)
    return series.join(starts, "url").select(
        "InfluxIdentifier", "url", with_start_date(F.col("url"), F.col("start")).alias("fetch_url"))


def _requests(series: DataFrame) -> DataFrame:
    """Distinct trimmed URLs, each with the address to request for it."""
    url = F.trim(F.col("url"))
    target = F.col("fetch_url") if "fetch_url" in series.columns else url
    return series.select(url.alias("url"), target.alias("fetch_url")).where(F.col("url") != "").distinct()


def _in_place(rows: DataFrame, label: str) -> DataFrame:
    """Rows written once in the order of their URLs' hashes, ``place``, so that a slice of them is read alone."""
    return materialize(rows.withColumn("place", F.xxhash64("url")).repartitionByRange("place").sortWithinPartitions("place"), label)


def recorded_replies(payloads: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A stand-in for ``fetch_payloads`` that answers from landed payloads, without a network.

    A URL gets the latest reply recorded under exactly that URL (ties: larger doc_id), or none. The
    first call lays out the latest replies, and each call reads only those near its own URLs.
    """
    laid_out = []

    def latest_replies() -> DataFrame:
        # Chosen without bodies, so that only the chosen replies' bodies are read.
        latest = (payloads.groupBy("url").agg(F.max(F.struct("fetched_at", "doc_id")).alias("last"))
                  .select("url", "last.doc_id"))
        return _in_place(latest.join(payloads.drop("url", "error"), "doc_id"), "replies")

    def answer(series: DataFrame) -> DataFrame:
        if not laid_out:
            laid_out.append(latest_replies())
        urls, place = _requests(series).select("url"), F.xxhash64("url")
        least, greatest = urls.agg(F.min(place), F.max(place)).first()
        found = laid_out[0].where(F.col("place").between(F.lit(least), F.lit(greatest))).drop("place")
        ok = F.col("status").eqNullSafe(200)
        return urls.join(found, "url", "left").select(
            "doc_id", "url", "fetched_at", "status", F.when(ok, F.col("body")).alias("body"),
            F.when(~ok, F.coalesce(F.concat(F.lit("HTTP status "), "status"), F.lit("no reply"))).alias("error"))

    return answer


def land_payloads(series: DataFrame, folder: str, fetch: Callable[[DataFrame], DataFrame],
                  slice_urls: int = 10_000) -> DataFrame:
    """Fetch every URL of ``series`` into ``folder``, about ``slice_urls`` at a time.

    Each slice's replies are written before the next is requested. After a failure, call this again
    with the same folder: URLs whose replies have landed, failed ones included, aren't requested
    again. A lost executor repeats only its own requests of the slice at hand. A slice is a range of
    the URLs' hashes.
    """
    spark = series.sparkSession
    spark.createDataFrame([], PAYLOAD_SCHEMA).write.mode("ignore").parquet(folder)
    landed = spark.read.schema(PAYLOAD_SCHEMA)
    requests = _in_place(_requests(series).join(landed.parquet(folder).select("url"), "url", "left_anti"), "requests")
    slices = -(-requests.count() // slice_urls)
    for k in range(slices):
        first, after = (2**64 * i // slices - 2**63 for i in (k, k + 1))
        mine = requests.where(F.col("place").between(first, after - 1)).drop("place")
        fetch(mine).write.mode("append").parquet(folder)
    return landed.parquet(folder)


def fetch_payloads(series: DataFrame, partitions: int = 64,
                   make_transport: Callable[[], Transport] = http_transport) -> DataFrame:
    """Fetch every distinct trimmed ``url`` of ``series`` and return landed payload rows.

    When ``series`` has a ``fetch_url`` (see ``fetch_from_marks``) that address is requested,
    and the payload is still recorded under ``url``, the catalog's address of the series.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = make_transport()
        names = ["doc_id", "url", "fetched_at", "status", "body", "error"]
        for batch in batches:
            out, held = [], 0
            for url, fetch_url in zip(batch["url"], batch["fetch_url"]):
                now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body = get(fetch_url)
                    error = None if status == 200 else f"HTTP status {status}"
                    body = body if status == 200 else None
                except Exception as e:  # a failed request is data, not a failed job
                    status, body, error = None, None, f"{type(e).__name__}: {e}"
                out.append((_doc_id(url, now), url, now, status, body, error))
                held += len(body or "")
                if held >= GROUP_CHARS:
                    yield pd.DataFrame(out, columns=names)
                    out, held = [], 0
            if out:
                yield pd.DataFrame(out, columns=names)

    return _requests(series).repartition(partitions).mapInPandas(fetch, PAYLOAD_SCHEMA)
