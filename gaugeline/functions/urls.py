"""Access URLs of series: web-service data URLs and the store's query URL.

Text is joined unescaped and untrimmed, and any NULL part makes the URL NULL, as SQL
string concatenation does. Base URLs and database names are parameters, so no host or
credential is part of the data.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL formats; names in braces are filled per series, the rest is literal text.
ODM2_DATA_URL = ("{wof_base}/GetValues?location=wofpy:{site}&variable=wofpy:{variable}"
                 "&methodCode={method_id}&sourceCode={organization_id}"
                 "&qualityControlLevelCode={level_code}&startDate=&endDate=")
ODM1_DATA_URL = ("{base}/{wof}/REST/waterml_1_1.svc/datavalues?location={ns}:{site}"
                 "&variable={ns}:{variable}/methodCode={method_id}/sourceCode={source_id}"
                 "/qualityControlLevelCode={qc_id}&startDate=&endDate=")
STORE_QUERY_URL = "{store_base}/query?db={db}&q=SELECT%20%2A%20FROM%20%22{identifier}%22"

_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def _text(c) -> Column:
    if isinstance(c, Column):
        return c.cast("string")
    return F.lit(c) if isinstance(c, str) else F.col(c).cast("string")


def fill(template: str, **parts) -> Column:
    """The template as a column: literal text joined with the given parts, NULL if any is."""
    pieces, pos = [], 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos:m.start()]))
        part = parts[m.group(1)]
        pieces.append(part.cast("string") if isinstance(part, Column) else F.lit(str(part)))
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces)


def data_url_odm2(wof_base: str, site_code, variable_code, method_id, organization_id,
                  level_code) -> Column:
    """GetValues URL of an ODM2 series on its WaterOneFlow service."""
    return fill(ODM2_DATA_URL, wof_base=wof_base, site=_text(site_code),
                variable=_text(variable_code), method_id=_text(method_id),
                organization_id=_text(organization_id), level_code=_text(level_code))


def data_url_odm1(base: str, ns: str, wof, site_code, variable_code, method_id, source_id,
                  qc_id) -> Column:
    """REST data-values URL of an ODM1 series on its database's service path."""
    return fill(ODM1_DATA_URL, base=base, wof=_text(wof), ns=ns, site=_text(site_code),
                variable=_text(variable_code), method_id=_text(method_id),
                source_id=_text(source_id), qc_id=_text(qc_id))


def store_query_url(store_base: str, db: str, identifier) -> Column:
    """Store URL whose query returns every point of the series (``SELECT * FROM "id"``)."""
    return fill(STORE_QUERY_URL, store_base=store_base, db=db, identifier=_text(identifier))


def with_start_date(url, mark) -> Column:
    """The URL asking only for data from the mark's date on: ``startDT`` becomes that date.

    Without a mark the URL is unchanged; a URL without ``startDT`` gets one appended.
    Fetching from the mark's date re-reads at most that day, which the inclusive mark
    drops again on load.
    """
    url = _text(url)
    day = F.date_format(mark if isinstance(mark, Column) else F.col(mark), "yyyy-MM-dd")
    replaced = F.regexp_replace(url, r"([?&])startDT=[^&#]*", F.concat(F.lit("$1startDT="), day))
    appended = F.concat(url, F.when(url.contains("?"), F.lit("&")).otherwise(F.lit("?")),
                        F.lit("startDT="), day)
    return (F.when(day.isNull(), url)
            .when(url.rlike(r"[?&]startDT="), replaced)
            .otherwise(appended))
