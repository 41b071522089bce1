"""JSON values in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column) -> Column:
    """The JSON value that ``text`` is, as a variant; null if it is none or has more behind it.

    The parser stops behind the first value.  So it is given an array of the text and the text's
    own checksum: the checksum comes second only if the text is one value.
    """
    checksum = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "bigint") == checksum, F.try_variant_get(both, "$[0]", "variant"))
