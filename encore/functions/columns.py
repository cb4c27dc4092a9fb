"""Scalar column expressions.

Every function returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.  Timestamps are
``TIMESTAMP_NTZ`` holding UTC wall time: results never depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _epoch() -> Column:
    """The first instant of the Unix epoch, as a zone-free timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# A daily log file is named ``.../YYYY-MM-DD-events.json``; its date is the batch date.
_DATE_IN_NAME = r"(\d{4}-\d{2}-\d{2})[^/]*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnOrName) -> Column:
    """True when the text is NULL or only spaces."""
    return F.coalesce(F.trim(_col(c)), F.lit("")) == ""


def user_id(c: ColumnOrName = "userid") -> Column:
    """Numeric user id from staged text.

    The text is trimmed; blank or NULL gives NULL, anything else must spell an
    INT (a malformed id fails the job rather than being hidden).
    """
    return F.nullif(F.trim(_col(c)), F.lit("")).cast("int")


def epoch_ms_to_second(c: ColumnOrName = "ts") -> Column:
    """Epoch milliseconds to a whole-second ``TIMESTAMP_NTZ`` (the milliseconds are dropped)."""
    ms = _col(c)
    seconds = F.floor(ms / F.lit(1000))
    return F.timestamp_add("SECOND", seconds, _epoch())


def epoch_ms_to_instant(c: ColumnOrName = "ts") -> Column:
    """Epoch milliseconds to a ``TIMESTAMP_NTZ`` that keeps the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(c), _epoch())


def weekday_name(c: ColumnOrName) -> Column:
    """Full English weekday name ('Sunday' .. 'Saturday'); NULL stays NULL."""
    return F.date_format(_col(c), "EEEE")


def batch_date(c: ColumnOrName = "source_file") -> Column:
    """The date written in a daily file's name, as a DATE (NULL when there is none)."""
    text = F.regexp_extract(_col(c), _DATE_IN_NAME, 1)
    return F.nullif(text, F.lit("")).cast("date")


def bounded_text(c: ColumnOrName, length: int) -> Column:
    """Text cut to at most ``length`` characters."""
    return F.substring(_col(c), 1, length)


def default_if_blank(c: ColumnOrName, default) -> Column:
    """``default`` when the text is NULL or blank; otherwise the text, untrimmed."""
    return F.when(is_blank(c), F.lit(default)).otherwise(_col(c))


def text_to_double(c: ColumnOrName) -> Column:
    """Number written as text (outer spaces allowed) to DOUBLE; junk fails the job."""
    return F.trim(_col(c)).cast("double")
