"""Path spellings and naming rules for landed files.

Spark reports a file two ways: the ``binaryFile`` source's ``path`` column is
the plain location (``a b.csv``), while ``_metadata.file_path`` of the text
readers is a percent-encoded URI (``a%20b.csv``).  Bronze ids hash whichever
spelling the feed stores, so both are kept apart on purpose.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

_GLOB_CHARS = re.compile(r"([\\\[\]{}*?])")


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so a listed file path is read literally."""
    return _GLOB_CHARS.sub(r"\\\1", path)


def to_uri(path: str) -> str:
    """Local path to Spark's percent-encoded ``file:`` URI spelling."""
    if "://" in path or path.startswith("file:"):
        return path
    return "file:" + quote(path, safe="/~!$&'()*+,;=:@-._")


def strip_scheme(path: str) -> str:
    """A plain path without a ``file:`` scheme; nothing is decoded."""
    p = path[5:] if path.startswith("file:") else path
    while p.startswith("//"):
        p = p[1:]
    return p


def uri_to_plain(uri: str) -> str:
    """A percent-encoded URI to a plain path: ``file:/x/a%20b.csv`` -> ``/x/a b.csv``."""
    p = uri[5:] if uri.startswith("file:") else uri
    while p.startswith("//"):
        p = p[1:]
    return unquote(p)


def strip_scheme_col(col: Column) -> Column:
    """Column version of :func:`strip_scheme`."""
    return F.regexp_replace(col, r"^file:(//)?", "")


def plain_path(col: Column) -> Column:
    """Column version of :func:`uri_to_plain` (handles ``file:`` and ``%xx``)."""
    no_scheme = F.regexp_replace(col, r"^file:(//)?", "")
    return F.url_decode(F.regexp_replace(no_scheme, r"\+", "%2B"))


def relative_path(col: Column, root: str, encoded: bool = True) -> Column:
    """Path below the plain path ``root``, starting with ``/``.

    ``encoded`` says whether ``col`` is a percent-encoded URI (the text readers'
    ``_metadata.file_path``) or already a plain path (``binaryFile``'s ``path``).
    """
    root_plain = strip_scheme(root).rstrip("/")
    p = plain_path(col) if encoded else strip_scheme_col(col)
    return F.when(p.startswith(root_plain), F.substring(p, len(root_plain) + 1, 1 << 30)).otherwise(p)


def file_name(col: Column) -> Column:
    """Last path segment."""
    return F.regexp_extract(col, r"([^/]*)$", 1)


def is_hidden_name(col: Column) -> Column:
    """True when the file name starts with ``_`` or ``.``, which file sources skip."""
    return file_name(col).rlike(r"^[_.]")


def extension(col: Column) -> Column:
    """Lower-cased text after the last dot of the file name, or empty."""
    name = file_name(col)
    return F.lower(F.when(name.contains("."), F.regexp_extract(name, r"\.([^.]*)$", 1)).otherwise(F.lit("")))


def feed_folder(col: Column) -> Column:
    """Feed folder of a landing path: the segment after ``/landing/<domain>/``."""
    return F.regexp_extract(col, r"/landing/[^/]+/([^/]+)/", 1)


def month_folder(col: Column) -> Column:
    """``yyyy-MM`` folder directly under the feed folder, or empty."""
    return F.regexp_extract(col, r"/landing/[^/]+/[^/]+/(\d{4}-\d{2})/", 1)
