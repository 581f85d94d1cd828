"""Date keys, labels and calendar attributes. All are independent of the session time zone."""


def date_key(date: str) -> str:
    """Convert the date to a ``yyyyMMdd`` integer key, such as 20210103."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def month_label(date: str) -> str:
    """Format the date as a chronologically sortable ``yyyy-MM`` string, such as ``2020-03``."""
    return f"substring(cast({date} AS string), 1, 7)"


def week_start(date: str) -> str:
    """Return the Monday on or before the date."""
    return f"trunc({date}, 'week')"


def is_weekend(date: str) -> str:
    """Check whether the date is a Saturday or Sunday."""
    return f"(weekday({date}) >= 5)"


def calendar_parts(date: str) -> dict[str, str]:
    """Build the calendar attributes. ``year`` is the calendar year, not the ISO week-based year."""
    return {
        "day": f"smallint(day({date}))",
        "month": f"smallint(month({date}))",
        "year": f"smallint(year({date}))",
        "iso_dow": f"smallint(weekday({date}) + 1)",
        "iso_week": f"smallint(weekofyear({date}))",
        "is_weekend": is_weekend(date),
    }
