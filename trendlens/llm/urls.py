"""Column expressions for parsing URLs. Malformed URLs yield empty components instead of raising an error."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
# Tracking query parameters, which don't affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid)(=|$)"
# Percent-encoded unreserved characters (letters, digits and -._~), which are equivalent to their decoded form.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)%(2[de]|3\d|[46][1-9a-f]|[57][\da]|5f|7e)"


def lower_ascii(text: Column) -> Column:
    """Lower-case only the ASCII letters A-Z in ``text``."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the lower-cased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return lower_ascii(
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    )


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def extract_linked_hosts(html: Column) -> Column:
    """Extract the host of each link that has one. Relative links point to the same host and are skipped."""
    return F.transform(
        F.regexp_extract_all(html, F.lit(_LINK_HOST_PATTERN)), lower_ascii
    )


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it lacks a scheme or host.

    Scheme and host are lower-cased, an empty path becomes ``/`` and query parameters are sorted.
    Angle brackets, default ports, tracking parameters and the fragment are removed. Percent-encoding
    and the path segments ``.`` and ``..`` are normalised as in RFC 3986, section 6.2.2.
    """
    pattern = r"^\s*<?([A-Za-z][A-Za-z0-9+.-]*://[^/?#>\s]+)([^?#>]*)\??([^#>]*)"
    normalized = F.rtrim(
        F.when(url.contains("%"), _normalize_percent_encoding(url)).otherwise(url)
    )
    origin, path, query = (
        F.regexp_extract(normalized, pattern, group) for group in (1, 2, 3)
    )
    path = F.when(normalized.contains("/."), _remove_dot_segments(path)).otherwise(path)
    origin = F.regexp_replace(
        lower_ascii(origin), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.concat(
        F.nullif(origin, F.lit("")),
        F.concat_ws("?", F.regexp_replace(path, "^/?", "/"), query),
    )


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and upper-case the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        prefix = F.substring(part, 1, 3)
        decoded = F.when(prefix.rlike(_UNRESERVED_ESCAPE_PATTERN), F.url_decode(prefix))
        prefix = decoded.when(
            prefix.rlike(r"%\p{XDigit}{2}"), F.upper(prefix)
        ).otherwise(prefix)
        return F.concat(prefix, F.substr(part, F.lit(4)))

    return F.array_join(F.transform(F.split(url, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    # A trailing dot segment denotes a directory. The empty root segment before the first slash is never removed.
    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), resolve_segment), "/"
    )
