"""UTC time parsing that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cfspark.functions.text import strip_ws

# The only accepted layout of event times: 'yyyy-MM-dd HH:mm:ss'.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ZONED_FORMAT = "yyyy-MM-dd HH:mm:ssX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(text) -> Column:
    """Parse stripped text in exactly 'yyyy-MM-dd HH:mm:ss' as a UTC instant.

    Anything else (NULL, empty, a clock time only, other layouts, impossible
    dates such as '0000-00-00 00:00:00' or '2005-02-29 10:00:00') gives NULL.
    """
    t = strip_ws(_col(text))
    parsed = F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(_ZONED_FORMAT))
    return F.when(t.rlike(TIMESTAMP_PATTERN), parsed)


def utc_month_start(text) -> Column:
    """First instant of the UTC month of a valid event time text, else NULL."""
    t = strip_ws(_col(text))
    month = F.try_to_timestamp(F.concat(F.substring(t, 1, 7), F.lit("-01 00:00:00Z")), F.lit(_ZONED_FORMAT))
    return F.when(utc_instant(text).isNotNull(), month)


def utc_day_text(text) -> Column:
    """The UTC calendar date ('yyyy-MM-dd') of a valid event time text, else NULL."""
    t = strip_ws(_col(text))
    return F.when(utc_instant(text).isNotNull(), F.substring(t, 1, 10))
