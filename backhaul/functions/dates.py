"""SQL expressions for wall-clock date and time arithmetic, independent of the session time zone."""

MICROS_PER_DAY = 86_400_000_000


def to_micros(timestamp: str) -> str:
    """Convert a date or ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return f"((CAST({timestamp} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01 00:00:00') div INTERVAL '0.000001' SECOND)"


def from_micros(micros: str) -> str:
    """Convert epoch microseconds to a ``timestamp_ntz``; the inverse of ``to_micros``."""
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.000001' SECOND * ({micros}))"


def whole_days(duration: str) -> str:
    """Convert a duration in microseconds to 24-hour days, rounding down: minus two hours gives -1."""
    return (
        f"int((({duration}) - pmod({duration}, {MICROS_PER_DAY})) div {MICROS_PER_DAY})"
    )


def elapsed_days(start: str, end: str) -> str:
    """Return the number of 24-hour days from ``start`` to ``end``, rounded down."""
    return whole_days(f"{to_micros(end)} - {to_micros(start)}")


def week_end(timestamp: str) -> str:
    """Return the last day of the Monday-to-Sunday week containing ``timestamp``."""
    return f"date_add(date({timestamp}), 6 - weekday(date({timestamp})))"


def week_number(timestamp: str) -> str:
    """Return a sequential week index that increments every Monday."""
    return f"floor(unix_date({week_end(timestamp)}) / 7)"


def month_number(timestamp: str) -> str:
    """Return a sequential month index that increments on the first of each month."""
    return f"(year({timestamp}) * 12L + month({timestamp}))"


def format_time(timestamp: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return f"substring_index(string({timestamp}), '.', 1)"
