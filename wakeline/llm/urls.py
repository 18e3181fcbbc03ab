"""Normalise equivalent URLs to one canonical form (RFC 3986, section 6)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.llm.corpus import let

_URL_PATTERN = (
    r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#\s>]+)([^?#>]*)\??([^#>]*)"
)
# Query parameters that only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of `url`, or null if it is not an absolute URL.

    Lowercases the scheme and host; drops userinfo, default port, fragment and tracking parameters; normalises dot
    segments and percent-encoding; and sorts the remaining parameters. Different schemes and subdomains stay distinct.
    """
    scheme, authority, path, query = (
        F.regexp_extract(F.trim(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = F.lower(
        F.concat(
            scheme, F.lit("://"), F.regexp_replace(authority, r"\.?(:[0-9]+)?:?$", "$1")
        )
    )
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    parameters = F.filter(
        F.split(_normalize_percent_encoding(query), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.regexp_replace(F.array_join(F.sort_array(parameters), "&"), "^(?=.)", "?")
    return F.when(
        scheme != "",
        F.concat(
            origin, _remove_dot_segments(_normalize_percent_encoding(path)), query
        ),
    )


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        hex_code = F.upper(F.substr(part, F.lit(1), F.lit(2)))
        rest = F.substr(part, F.lit(3))
        is_unreserved = hex_code.rlike("2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E")
        return (
            F.when(is_unreserved, F.concat(F.unhex(hex_code).cast("string"), rest))
            .when(hex_code.rlike("[0-9A-F]{2}"), F.concat(F.lit("%"), hex_code, rest))
            .otherwise(F.concat(F.lit("%"), part))
        )

    parts = F.transform(
        F.split(text, "%"),
        lambda part, index: F.when(index == 0, part).otherwise(normalize_escape(part)),
    )
    return F.array_join(parts, "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    # A trailing dot segment refers to a directory and an empty path to the root, so both get a trailing slash.
    padded_path = F.regexp_replace(path, r"(^|/\.\.?)$", "$1/")
    return let(
        F.split(padded_path, "/"),
        lambda parts: F.aggregate(
            F.slice(parts, 2, F.size(parts)), F.lit(""), apply_segment
        ),
    )
