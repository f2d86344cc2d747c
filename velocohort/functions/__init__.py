"""Column expressions shared by every job."""

from velocohort.functions.time import (
    DAY_MICROS,
    age_days,
    floor_div,
    parse_instant,
    utc_date,
)

__all__ = ["DAY_MICROS", "age_days", "floor_div", "parse_instant", "utc_date"]
