"""Parsing the timeline's post time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter weekday and month names, as the timeline writes them.
WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")

# 'Www Mmm d H:m:s +0000 yyyy' with any white space between; names in any case, the offset
# literal, numbers of one or two digits.
POST_TIME_PATTERN = (
    r"^(?i:" + "|".join(WEEKDAYS) + r")\s+(?i:(" + "|".join(MONTHS) + r"))\s+([0-9]{1,2})\s+"
    r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\s+\+0000\s+([0-9]{4})\z"
)


def parse_post_time(text: Column) -> Column:
    """The UTC instant of a post time such as ``Tue Jan 02 09:30:05 +0000 2024``.

    NULL for any other shape, another offset, an impossible date or NULL.
    Spark's parser refuses weekday names in patterns, so one replacement leaves out
    weekday and offset and puts the year first.
    """
    parts = F.regexp_replace(text, POST_TIME_PATTERN, "$6 $1 $2 $3:$4:$5")
    return F.when(text.rlike(POST_TIME_PATTERN), F.try_to_timestamp(parts, F.lit("yyyy MMM d H:m:s")))
