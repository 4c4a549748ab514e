"""Calendar features. Timestamps are timezone-naive, so results do not depend on the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankloom.schema import CALENDAR_FEATURES, TIME

_PART_EXTRACTORS = {
    "year": F.year,
    "month": F.month,
    "hour": F.hour,
    "dayofweek": F.weekday,
}


def extract_calendar_parts(
    parts: Sequence[str] = CALENDAR_FEATURES, time_col: str = TIME
) -> dict[str, Column]:
    """Extract ``parts`` from ``time_col`` for ``withColumns``. Months are 1-based; hours and weekdays are 0-based."""
    unknown = [part for part in parts if part not in _PART_EXTRACTORS]
    if unknown:
        raise ValueError(
            f"unknown calendar parts {unknown}; choose from {list(_PART_EXTRACTORS)}"
        )
    return {part: _PART_EXTRACTORS[part](time_col) for part in parts}


def month_label(year_col: str = "year", month_col: str = "month") -> Column:
    """Format a year and month as a label such as 'Apr 2024'."""
    return F.concat_ws(
        " ", F.monthname(F.make_date(year_col, month_col, F.lit(1))), year_col
    )
