"""SQL expression builders for ratios, bucketing and clamping."""


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return the unrounded ratio as a double; null if the divisor is zero or an input is null."""
    return f"try_divide(double({numerator}), {denominator})"


def rounded_mean(total: str, count: str) -> str:
    """Return ``total / count`` to three decimals, rounding half away from zero.

    Uses integer division in thousandths, because an intermediate double or decimal quotient can
    fall on the wrong side of a rounding tie. ``total`` must be an integer or a decimal.
    """
    rounding_offset = f"if({total} < 0, -{count}, {count})"
    return f"(((2000 * {total} + {rounding_offset}) div (2 * {count})) / 1000D)"


def bucketize(value: str, width: int, max_bucket: int) -> str:
    """Floor a non-negative integer to a multiple of ``width``; cap it at ``max_bucket``."""
    return f"if({value} >= {max_bucket}, {max_bucket}, {value} - {value} % {width})"


def clamp(value: str, lower_bound: float, upper_bound: float) -> str:
    """Clamp a non-null value to the given bounds, as a double."""
    return f"greatest({lower_bound!r}D, least({upper_bound!r}D, {value}))"


def logistic(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"
