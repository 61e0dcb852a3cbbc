"""Store identifiers of series.

A store identifier names one series in the points store. It is built from the series'
codes and ids, percent-encoded so that every byte outside ``A-Za-z0-9_.-`` becomes ``%XX``,
and then every character outside ``A-Za-z0-9_`` becomes ``_``. Codes that differ only in
``-``, ``.`` or ``_`` therefore share an identifier; ``identifier_collisions`` reports them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.functions.urls import fill

# Identifier formats before sanitizing; names in braces are filled per series.
WOF_IDENTIFIER = "wof_{site}_{variable}_{qc_id}_{source_id}_{method_id}"
USGS_IDENTIFIER = "usgs_{site_name}_{variable}_{service_id}_{param}"
UUID_IDENTIFIER = "uuid_{uuid}"


def _text(c) -> Column:
    return (c if isinstance(c, Column) else F.col(c)).cast("string")


def sanitize(s: Column) -> Column:
    """Percent-encode UTF-8 bytes outside ``A-Za-z0-9_.-``, then map non-word characters to ``_``.

    ``url_encode`` follows form encoding: it writes a space as ``+`` (a literal plus is
    already ``%2B``) and leaves ``*`` alone, so both are rewritten to their percent form.
    """
    encoded = F.url_encode(s)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.regexp_replace(encoded, r"[^A-Za-z0-9_]", "_")


def identifier_wof(site_code, variable_code, qc_id, source_id, method_id, raw: bool = False) -> Column:
    """``wof_{site}_{variable}_{qc id}_{source id}_{method id}``, sanitized; NULL if any part is.

    With ``raw`` the joined text is returned unsanitized, as some older stores named series.
    """
    joined = fill(WOF_IDENTIFIER, site=_text(site_code), variable=_text(variable_code),
                  qc_id=_text(qc_id), source_id=_text(source_id), method_id=_text(method_id))
    return joined if raw else sanitize(joined)


def identifier_uuid(result_uuid) -> Column:
    """``uuid_`` and the lower-case UUID with hyphens as underscores."""
    return fill(UUID_IDENTIFIER, uuid=F.replace(F.lower(_text(result_uuid)), F.lit("-"), F.lit("_")))


def url_query_param(url, name: str) -> Column:
    """Value of one query parameter of a URL, or NULL when the URL does not carry it."""
    pattern = rf"(?:^|[?&]){name}=([^&#]*)"
    url = _text(url)
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1))


def gauge_param(url) -> Column:
    """The statistic code of a gauge URL, or its parameter code when it has no statistic."""
    return F.coalesce(url_query_param(url, "statCd"), url_query_param(url, "parameterCd"))


def identifier_usgs(site_name, variable_code, service_id, url) -> Column:
    """``usgs_{site name}_{variable}_{service id}_{param}`` with white space collapsed, sanitized.

    The site name is used as delivered, padding included: runs of white space become one
    space and the ends are trimmed only after the parts are joined.
    """
    raw = fill(USGS_IDENTIFIER, site_name=_text(site_name), variable=_text(variable_code),
               service_id=_text(service_id), param=gauge_param(url))
    collapsed = F.trim(F.regexp_replace(raw, r"\s+", " "))
    return sanitize(collapsed)
