"""Column functions for URL validation and host extraction."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_like,
    when,
)

from feedlake.functions.binding import ColumnOrName

# Spark's parse_url rejects spaces in paths and underscores in hosts, which occur in real URLs.
_SCHEME_AND_AUTHORITY = r"\A[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)"


def is_valid_url(url: ColumnOrName) -> Column:
    """Return whether the URL starts with a scheme and a non-empty authority; false for null."""
    return coalesce(regexp_like(url, lit(_SCHEME_AND_AUTHORITY)), lit(False))


def url_host(url: ColumnOrName) -> Column:
    """Return the URL's full authority in lowercase, or null if the URL is invalid."""
    return when(is_valid_url(url), lower(regexp_extract(url, _SCHEME_AND_AUTHORITY, 1)))
