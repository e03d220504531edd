"""SQL expressions for date parsing and calendar attributes."""

# Sentinel for a missing or unparseable production date.
UNKNOWN_DATE = "DATE '2000-01-01'"

# Meteorological seasons of three months each, beginning with December.
SEASONS = ("Winter", "Spring", "Summer", "Autumn")

# Relative amplitude of the annual cycle in planned resource usage.
SEASONAL_SWING = 0.07
DAYS_PER_YEAR = 365.25


def is_iso_shaped(text: str) -> str:
    """Check that trimmed text matches yyyy-mm-dd in ASCII digits, without validating the date itself."""
    return rf"(trim({text}) RLIKE r'^\d{{4}}-\d\d-\d\d\z')"


def parse_date(text: str) -> str:
    """Parse a yyyy-mm-dd date, returning null if it is invalid. Year 0000 is invalid."""
    return f"if({is_iso_shaped(text)} AND trim({text}) >= '0001', try_cast(trim({text}) AS date), NULL)"


def date_key(date: str) -> str:
    """Convert a date to an integer key in yyyymmdd format."""
    return f"(year({date}) * 10000 + month({date}) * 100 + day({date}))"


def calendar_attributes(date: str) -> dict[str, str]:
    """Return the date dimension's column expressions, using the ISO week but the calendar quarter and year."""
    return {
        "date_id": f"bigint({date_key(date)})",
        "full_date": date,
        "day": f"day({date})",
        "week": f"weekofyear({date})",
        "month": f"month({date})",
        "quarter": f"quarter({date})",
        "year": f"year({date})",
        "season": f"array{SEASONS}[int(pmod(month({date}), 12) / 3)]",
    }


def year_angle(date: str) -> str:
    """Convert the day of the year to an angle in radians."""
    return f"(2 * pi() * dayofyear({date}) / {DAYS_PER_YEAR}D)"


def season_factor(date: str) -> str:
    """Return the seasonal multiplier for planned resource usage, which peaks in early April."""
    return f"(1 + {SEASONAL_SWING}D * sin({year_angle(date)}))"


def trend(date: str, start_date: str, end_date: str) -> str:
    """Return the fraction of a period elapsed at `date`: 0 on the first day and 1 on the last."""
    return f"(datediff({date}, {start_date}) / greatest(1, datediff({end_date}, {start_date})))"
