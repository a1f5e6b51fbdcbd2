"""Extract download links from landing pages. HTML is scanned in the JVM; Python decodes and resolves the candidates."""

import re
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linefill.functions.entities import unescape
from linefill.operators.projection import with_columns_once

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTES = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
# Also match comments, raw text elements and other tags, so that anchor-like text inside them is skipped.
# Group 2 captures the attributes of an anchor.
_MARKUP = (
    r"(?is)<!(?=--).*?(?:--!?>|\z)"
    r"|<(script|style|textarea|title)[\s/>].*?(?:</\1(?=[\s/>])|\z)"
    rf"|<a(?=[\s/>])({_ATTRIBUTES})>"
    rf"|<[a-z]{_ATTRIBUTES}>?"
)
_OTHER_ATTRIBUTE = rf"[\s/]*+(?!href(?:[\s/=]|\z))[^\s/=]++(?:\s*+=\s*+{_VALUE})?"
_FIRST_HREF = rf"(?i)^(?:{_OTHER_ATTRIBUTE})*+[\s/]*+href\s*+=\s*+({_VALUE})"

_ENTITY = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9A-Fa-f]+;?|([A-Za-z0-9]+[;=]?))")
# RFC 3986 URI components, each including its delimiter: scheme, authority, path, query, fragment.
_URI = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
)


def extract_link_targets(pages_df: DataFrame) -> DataFrame:
    """Replace the ``html`` column with ``targets``, the raw hrefs of the page's anchors in document order."""

    def extract_href(attributes: Column) -> Column:
        return F.regexp_replace(
            F.regexp_extract(attributes, _FIRST_HREF, 1),
            r"""(?s)^(["'])(.*)\1\z""",
            "$2",
        )

    anchors = F.array_remove(F.regexp_extract_all("html", F.lit(_MARKUP), 2), "")
    return pages_df.withColumn("targets", F.transform(anchors, extract_href)).drop(
        "html"
    )


def with_file_link(pages_df: DataFrame) -> DataFrame:
    """Add ``file_url`` to pages that have ``targets``, ``url`` and ``file_extensions`` columns.

    The value is the absolute URL of the first target that ends with one of the extensions, or null if none does.
    """

    def is_candidate(target: Column) -> Column:
        return target.contains("&") | F.exists(
            "file_extensions", lambda extension: target.endswith(extension)
        )

    # Spark fails on a UDF argument that contains nested lambdas, so compute the candidates as a separate column.
    candidates_df = with_columns_once(
        pages_df, {"targets": F.filter("targets", is_candidate)}
    )
    return candidates_df.withColumn(
        "file_url", _first_matching_url("targets", "url", "file_extensions")
    )


def decode_entities(value: str) -> str:
    """Decode HTML entities in an attribute value. As in browsers, ``&copy=1`` in a query string is left unchanged."""
    return _ENTITY.sub(
        lambda match: (
            unescape(match[0]) if not match[1] or match[1] in html5 else match[0]
        ),
        value,
    )


def resolve_url(base_url: str, target: str) -> str:
    """Resolve ``target`` against ``base_url`` per RFC 3986.

    Unlike ``urljoin``, this preserves empty path segments and never raises.
    """
    scheme, authority, path, query, fragment = _URI.fullmatch(target).groups("")
    base_scheme, base_authority, base_path, base_query, _ = _URI.fullmatch(
        base_url
    ).groups("")
    if not scheme and not authority:
        authority = base_authority
        if not path:
            return (
                base_scheme + authority + base_path + (query or base_query) + fragment
            )
        if not path.startswith("/"):
            path = (base_path[: base_path.rfind("/") + 1] or "/") + path
    return (
        (scheme or base_scheme)
        + authority
        + _remove_dot_segments(path)
        + query
        + fragment
    )


def _remove_dot_segments(path: str) -> str:
    root, *segments = path.split("/")
    output_segments: list[str] = []
    for segment in segments:
        if segment == "..":
            del output_segments[-1:]
        elif segment != ".":
            output_segments.append(segment)
    needs_trailing_slash = bool(segments) and segments[-1] in (".", "..")
    return "/".join([root, *output_segments]) + ("/" if needs_trailing_slash else "")


@F.arrow_udf(StringType())
def _first_matching_url(
    targets: pa.Array, urls: pa.Array, extensions: pa.Array
) -> pa.Array:
    def find_url(
        hrefs: list[str] | None, base_url: str, suffixes: list[str]
    ) -> str | None:
        matches = (
            href
            for href in map(decode_entities, hrefs or ())
            if href.endswith(tuple(suffixes))
        )
        return next((resolve_url(base_url, href) for href in matches), None)

    return pa.array(
        map(find_url, targets.to_pylist(), urls.to_pylist(), extensions.to_pylist()),
        pa.string(),
    )
