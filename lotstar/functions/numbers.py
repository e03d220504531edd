"""SQL expressions for parsing, clamping and formatting numbers."""


def is_number(text: str, sql_type: str) -> str:
    """Check that trimmed text is ASCII digits with an optional minus; decimals allow a fraction after a point or comma.

    The pattern ends in `\\z` because Java's `$` would accept a trailing newline.
    """
    fraction_pattern = r"(?:[.,]\d++)?" if _is_decimal(sql_type) else ""
    return rf"(trim({text}) RLIKE r'^-?\d++{fraction_pattern}\z')"


def parse_number(text: str, sql_type: str) -> str:
    """Parse `text` as `sql_type`, rounding half away from zero. Return null on malformed input or overflow."""
    normalized = (
        f"replace(trim({text}), ',', '.')" if _is_decimal(sql_type) else f"trim({text})"
    )
    return (
        f"if({is_number(text, sql_type)}, try_cast({normalized} AS {sql_type}), NULL)"
    )


def overflows(value: str, sql_type: str) -> str:
    """Check whether a numeric value overflows `sql_type` after rounding to its scale."""
    return f"({value} IS NOT NULL AND try_cast({value} AS {sql_type}) IS NULL)"


def clamp(value: str, low: str | float, high: str | float | None = None) -> str:
    """Clamp `value` to the given bounds, which may be SQL expressions. Null becomes `low`."""
    lower_bounded = f"greatest({value}, {low})"
    return lower_bounded if high is None else f"least({lower_bounded}, {high})"


def fixed_point(value: str, scale: int) -> str:
    """Format a number with exactly `scale` decimal places, without scientific notation or negative zero."""
    return f"string(cast({value} AS decimal(18, {scale})))"


def ratio(numerator: str, denominator: str, per: int = 1) -> str:
    """Return the ratio scaled by `per` as a double, or null if the denominator is 0."""
    return f"try_divide({per} * double({numerator}), double({denominator}))"


def per_unit(measure: str) -> str:
    """Divide a measure by `units_produced`.

    Both operands are scaled to whole numbers first, so equal rates such as 0.3 / 3 and 0.1 / 1 give identical doubles.
    """
    return f"try_divide(rint(double({measure}) * 1e6), units_produced * 1e6)"


def _is_decimal(sql_type: str) -> bool:
    return sql_type.startswith("decimal")
