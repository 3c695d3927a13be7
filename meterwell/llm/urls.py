"""URL parsing and canonicalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures scheme, host, port, path and query. Archives may wrap a URL in angle brackets.
_URL_PATTERN = (
    r"^[\s<]*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:>\s]+)(?::(\d*))?"
    r"([^?#>]*)(?:\?([^#>]*))?"
)
# Tracking query parameters, which do not affect the page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.regexp_extract(F.rtrim(url), _URL_PATTERN, group_index)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host without a leading `www.` or trailing dot, or null if missing."""
    return F.nullif(
        F.regexp_replace(F.lower(_extract_url_part(url, 2)), r"^www\.|\.$", ""),
        F.lit(""),
    )


def canonical_url(url: Column | str) -> Column:
    """Normalize a URL to its host, port, path and sorted query, or null if it has no host.

    As in web archive indexes, the scheme, credentials, ports 80 and 443, fragment and tracking
    parameters are dropped.
    """
    port = F.regexp_replace(
        F.concat(F.lit(":"), _extract_url_part(url, 3)), "^:(80|443)?$", ""
    )
    path = F.regexp_replace(_extract_url_part(url, 4), "^$", "/")
    parameters = F.filter(
        F.split(_extract_url_part(url, 5), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.regexp_replace(F.array_join(F.sort_array(parameters), "&"), "^(?=.)", "?")
    return F.concat(extract_host(url), port, path, query)
