"""Date and time expressions.

Parsing is strict: text that is present but does not parse raises an error in
the task instead of turning into NULL, whatever the session's ANSI setting.
Timestamps are zoneless (``TIMESTAMP_NTZ``), so results do not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
US_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _fail_unparsed(raw: Column, parsed: Column, what: str) -> Column:
    message = F.concat(F.lit(f"cannot parse {what}: '"), raw, F.lit("'"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def parse_us_date(raw: Column, what: str = "US date") -> Column:
    """``M/d/yyyy`` text (zero padding optional) to DATE; NULL stays NULL."""
    parsed = F.when(raw.rlike(US_DATE_PATTERN), F.try_to_date(raw, "M/d/yyyy"))
    return _fail_unparsed(raw, parsed, what)


def parse_timestamp_strict(raw: Column, what: str = "timestamp") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a zoneless timestamp; NULL stays NULL."""
    parsed = F.when(raw.rlike(ISO_TIMESTAMP_PATTERN), F.to_timestamp_ntz(raw, F.lit("yyyy-MM-dd HH:mm:ss")))
    return _fail_unparsed(raw, parsed, what)


def yyyymmdd(date: Column) -> Column:
    """The date as the whole number ``year * 10000 + month * 100 + day``."""
    return F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)


def monday_week_start(date: Column) -> Column:
    """The Monday on or before ``date``."""
    return F.date_sub(date, F.weekday(date))


def aligned_week_start(date: Column, anchor: dt.date | str) -> Column:
    """Start of the seven-day block, aligned to ``anchor``, that holds ``date``."""
    anchor_col = F.lit(anchor if isinstance(anchor, dt.date) else dt.date.fromisoformat(anchor))
    return F.date_sub(date, F.pmod(F.datediff(date, anchor_col), F.lit(7)))
