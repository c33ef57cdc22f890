"""SQL expressions for string trimming, lenient parsing and key generation."""

from backhaul.functions.sql import flag, is_in, literal

UNKNOWN = "Unknown"

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Strings that represent null and true in source exports.
NULL_STRINGS = ("", "nan", "None")
TRUE_STRINGS = ("true", "1", "yes")

_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-5][0-9])?\z"


def trimmed(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def is_missing(text: str) -> str:
    """Check whether an already trimmed string is one of ``NULL_STRINGS``."""
    return is_in(text, NULL_STRINGS)


def missing_as_null(text: str) -> str:
    """Replace ``NULL_STRINGS`` values with null. The input must already be trimmed."""
    return f"IF({is_missing(text)}, NULL, {text})"


def or_unknown(text: str) -> str:
    """Trim a string, replacing null and blank values with 'Unknown'."""
    return f"coalesce(nullif({trimmed(text)}, ''), '{UNKNOWN}')"


def parse_number(text: str, data_type: str = "double") -> str:
    """Parse a plain decimal string. Other formats, such as '1,250.00' or '1e3', become null."""
    return f"IF({text} RLIKE {literal(_PLAIN_DECIMAL)}, try_cast({text} AS {data_type}), NULL)"


def parse_time(text: str) -> str:
    """Parse ``yyyy-MM-dd`` with optional ``HH:mm:ss`` as a timestamp. Invalid dates and other formats become null."""
    return f"IF({text} RLIKE {literal(_ISO_DATE)}, try_cast({text} AS timestamp_ntz), NULL)"


def parse_flag(text: str) -> str:
    """Parse 'true', '1' or 'yes' (case-insensitive) as 1 and anything else as 0."""
    return flag(is_in(f"lower({text})", TRUE_STRINGS))


def contains_any(text: str, substrings) -> str:
    """Check whether the text contains any of the literal ``substrings``."""
    return (
        "("
        + " OR ".join(
            f"contains({text}, {literal(substring)})" for substring in substrings
        )
        + ")"
    )


def sanitize_name(text: str) -> str:
    """Replace each run of characters other than ASCII letters and digits with one underscore."""
    return f"regexp_replace({text}, '[^0-9A-Za-z]+', '_')"


def serial_id(prefix: str, number: str, width: int) -> str:
    """Build an ID from a prefix and a number zero-padded to at least ``width`` digits."""
    return f"concat({literal(prefix)}, repeat('0', {width} - length(string({number}))), string({number}))"
