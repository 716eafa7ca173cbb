"""Scalar column functions.

All of these are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.schemas import BUCKET_MINUTES

ColumnOrName = Column | str

# Labels given to anomalies; "weekday" marks a Saturday or Sunday bucket.
REASON_DATA_LACK = "data_lack"
REASON_WEEKEND = "weekday"
REASON_UNKNOWN = "unknown"

UNKNOWN = "unknown"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(ts: ColumnOrName, minutes: int = BUCKET_MINUTES) -> Column:
    """Floor a ``TIMESTAMP_NTZ`` to the start of its ``minutes``-wide bucket.

    Buckets are aligned to midnight, so ``minutes`` must divide a day.  The
    result keeps the ``TIMESTAMP_NTZ`` type (``date_trunc`` would not).
    """
    if 1440 % minutes:
        raise ValueError("bucket width must divide a day")
    c = _col(ts)
    if 60 % minutes == 0:
        return F.make_timestamp_ntz(
            F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
            F.floor(F.minute(c) / minutes) * minutes, F.lit(0),
        )
    minute_of_day = F.hour(c) * 60 + F.minute(c)
    return F.timestamp_add(
        "MINUTE", F.floor(minute_of_day / minutes) * minutes,
        F.to_date(c).cast("timestamp_ntz"),
    )


def bucket_end(start: ColumnOrName, minutes: int = BUCKET_MINUTES) -> Column:
    """End of a bucket: its start plus the bucket width."""
    return _col(start) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def bucket_index(start: ColumnOrName, origin: ColumnOrName, minutes: int = BUCKET_MINUTES) -> Column:
    """Number of whole buckets from ``origin`` to ``start`` (both bucket starts)."""
    return (F.timestamp_diff("MINUTE", _col(origin), _col(start)) / F.lit(minutes)).cast("long")


def strip_blanks(c: ColumnOrName) -> Column:
    """Remove surrounding spaces and tabs (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def device_identity(device: ColumnOrName, port: ColumnOrName | None = None) -> Column:
    """Identity stored for a sensor: ``device:port``, or the device alone.

    Both parts are stripped of surrounding spaces and tabs; a NULL device is
    written ``unknown`` and a NULL, empty or blank port is left out.
    """
    dev = F.coalesce(strip_blanks(device), F.lit(UNKNOWN))
    if port is None:
        return dev
    p = F.nullif(strip_blanks(port), F.lit(""))
    return F.when(p.isNull(), dev).otherwise(F.concat(dev, F.lit(":"), p))


def direction_label(origin: ColumnOrName, destination: ColumnOrName) -> Column:
    """``"<origin> - <destination>"``, a missing side written ``unknown``."""
    return F.concat(
        F.coalesce(_col(origin), F.lit(UNKNOWN)), F.lit(" - "),
        F.coalesce(_col(destination), F.lit(UNKNOWN)),
    )


def clean_direction(c: ColumnOrName) -> Column:
    """NULL or empty direction becomes ``unknown``; anything else is kept as is."""
    d = _col(c)
    return F.when(d.isNull() | (d == ""), F.lit(UNKNOWN)).otherwise(d)


def short_label(c: ColumnOrName, n: int = 30) -> Column:
    """First ``n`` characters, with ``...`` appended when something was cut."""
    s = _col(c)
    return F.when(F.length(s) > n, F.concat(F.substring(s, 1, n), F.lit("..."))).otherwise(s)


def anomaly_reason(count: ColumnOrName, weekday: ColumnOrName | None = None) -> Column:
    """Likely reason for a flagged row, first matching rule wins.

    A NULL or zero count means missing data; a Saturday or Sunday bucket
    (``weekday >= 5``) is labelled ``weekday``; a count below 10 again means
    missing data; anything else is ``unknown``.  Without a weekday column the
    two middle rules are skipped.
    """
    cnt = _col(count)
    rule = F.when(cnt.isNull() | (cnt == 0), F.lit(REASON_DATA_LACK))
    if weekday is not None:
        rule = rule.when(_col(weekday) >= 5, F.lit(REASON_WEEKEND)).when(cnt < 10, F.lit(REASON_DATA_LACK))
    return rule.otherwise(F.lit(REASON_UNKNOWN))
