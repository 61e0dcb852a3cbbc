"""Column expressions: store identifiers, access URLs, time and number parsing.

Everything here is built from Spark's own functions, so it runs inside whole-stage code
generation and never calls back into Python.
"""

from gaugeline.functions.identifiers import (
    identifier_usgs, identifier_uuid, identifier_wof, sanitize,
)
from gaugeline.functions.times import (
    offset_text_hours, split_local_time, split_offset_text, truncate_to_second, utc_offset_hours,
)
from gaugeline.functions.urls import data_url_odm1, data_url_odm2, store_query_url

__all__ = [
    "data_url_odm1", "data_url_odm2", "identifier_usgs", "identifier_uuid", "identifier_wof",
    "offset_text_hours", "sanitize", "split_local_time", "split_offset_text", "store_query_url",
    "truncate_to_second", "utc_offset_hours",
]
