"""Row-local column expressions: URL parsing and the conversion flag."""

from clickpath.functions.actions import flag_action
from clickpath.functions.urls import (
    extract_brand,
    extract_query_keys,
    extract_utm,
    extract_utm_medium,
    extract_utm_source,
    extract_vehicle,
    url_path,
    url_query,
)

__all__ = [
    "extract_brand",
    "extract_query_keys",
    "extract_utm",
    "extract_utm_medium",
    "extract_utm_source",
    "extract_vehicle",
    "flag_action",
    "url_path",
    "url_query",
]
