"""Text helpers: percent-decoding, HTML character references, length limits."""

from __future__ import annotations

import html
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tapeline.functions.shipping import ship_by_value


def percent_decode(col: Column) -> Column:
    """Decode ``%XX`` escapes to UTF-8 text, as a browser-style unquote does.

    ``+`` stays ``+`` and a ``%`` not followed by two hex digits stays as it
    is; invalid UTF-8 byte sequences become U+FFFD.  The JVM decoder reads
    ``+`` as a space and refuses a stray ``%``, so both are escaped first.
    """
    escaped = F.regexp_replace(col, r"\+", "%2B")
    escaped = F.regexp_replace(escaped, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(escaped)


def _unescape_value(value):
    if isinstance(value, str) and "&" in value:
        return html.unescape(value)
    return value


def _unescape_series(text: pd.Series) -> pd.Series:
    return text.map(_unescape_value)


@lru_cache(maxsize=1)
def _unescape_udf():
    ship_by_value(__name__)
    return pandas_udf(_unescape_series, "string")


def html_unescape(text: Column) -> Column:
    """Decode HTML5 character references once (named, numeric, legacy).

    Runs in Arrow batches; values without ``&`` pass through untouched.  The
    JVM's HTML decoders differ from HTML5 on legacy names and some numeric
    references, so the standard library's decoder is used.
    """
    return _unescape_udf()(text)


def char_len(col: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col)


def cut(col: Column, limit: int) -> Column:
    """The first ``limit`` code points."""
    return F.substring(col, 1, limit)
