"""Row predicates of the jobs: what is a page view and what is a page request."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The behaviour value that marks a page view; compared exactly (case and spaces matter).
VIEW_BEHAVIOR = "pv"

# The request method counted by the hot-pages job; compared exactly.
PAGE_METHOD = "GET"

# URL endings of static assets, tested case-sensitively against the whole URL, query included.
STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")


def is_view(behavior: str = "behavior", value: str = VIEW_BEHAVIOR) -> Column:
    """True for rows whose behaviour equals ``value`` exactly; null (dropped by a filter) when
    the behaviour is null.

    A plain equality is pushed to the Parquet scan, where column statistics and dictionaries can
    skip row groups without the value; wrapping it in ``coalesce`` would stop that.
    """
    return F.col(behavior) == F.lit(value)


def is_static_asset(url: str = "url", suffixes: tuple[str, ...] = STATIC_SUFFIXES) -> Column:
    u = F.col(url)
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | u.endswith(s)
    return cond


def is_page_request(method: str = "method", url: str = "url") -> Column:
    """GET requests (exact method) for URLs that do not end in a static-asset suffix; null
    (dropped by a filter) when the method or URL is null. The method test is pushed to the scan."""
    return (F.col(method) == F.lit(PAGE_METHOD)) & ~is_static_asset(url)
