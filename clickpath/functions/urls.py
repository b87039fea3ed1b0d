"""Column expressions that read vehicles, query keys and UTM tags out of hit page paths.

All are built-in Spark expressions (regex and string functions), so they run inside whole-stage
code generation with no Python in the data path. Page paths have no scheme: ``host/path?query``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Unicode word character: any letter, any digit, or underscore.
WORD = r"[\p{L}\p{N}_]"
# One vehicle fragment: brand and model joined by '/' or '-'.
VEHICLE_PATTERN = r"[\p{L}\p{N}_-]+[/-][\p{L}\p{N}_-]+"
# A query key: two or more word characters followed by '='.
QUERY_KEY_PATTERN = WORD + WORD + "+="


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_path(url: Column | str) -> Column:
    """The page path: the text before the first '?' (the whole text when there is none)."""
    return F.split_part(_col(url), F.lit("?"), F.lit(1))


def url_query(url: Column | str) -> Column:
    """The query: text between the first and second '?'; null when there is no '?'."""
    u = _col(url)
    return F.when(F.instr(u, "?") > 0, F.split_part(u, F.lit("?"), F.lit(2)))


def extract_vehicle(url: Column | str) -> Column:
    """``brand/model`` of a car page.

    The path is cut to the piece between the first and second 'cars', then to the piece between the
    first and second 'all'; every non-overlapping brand/model fragment in it is concatenated.
    A page without 'cars' or 'all', or without a fragment, has no vehicle (null).
    """
    # A missing piece is empty text, which holds no fragment; testing for it would repeat all the steps before.
    after_cars = F.split_part(url_path(url), F.lit("cars"), F.lit(2))
    after_all = F.split_part(after_cars, F.lit("all"), F.lit(2))
    joined = F.array_join(F.regexp_extract_all(after_all, F.lit(VEHICLE_PATTERN), F.lit(0)), "")
    return F.nullif(joined, F.lit(""))


def extract_brand(vehicle: Column | str) -> Column:
    """The vehicle text before its first '/', the whole text when it has none; null stays null."""
    return F.substring_index(_col(vehicle), "/", 1)


def extract_query_keys(url: Column | str) -> Column:
    """Query keys in order of appearance, each with its '='; null without a query."""
    return F.regexp_extract_all(url_query(url), F.lit(QUERY_KEY_PATTERN), F.lit(0))


def utm_pattern(tag: str) -> str:
    """Regex whose group 1 is the value of the leftmost query key that begins with ``tag``."""
    return f"(?<!{WORD}){tag}{WORD}*=([^&]*)"


def extract_utm(url: Column | str, tag: str) -> Column:
    """Value of the leftmost query key starting with ``tag``, up to the next '&'.

    The key must start at the query start or after a non-word character, matching is
    case-sensitive, the value is not decoded, and an empty or absent value is null.
    """
    return F.nullif(F.regexp_extract(url_query(url), utm_pattern(tag), 1), F.lit(""))


def extract_utm_source(url: Column | str) -> Column:
    return extract_utm(url, "utm_source")


def extract_utm_medium(url: Column | str) -> Column:
    return extract_utm(url, "utm_medium")
