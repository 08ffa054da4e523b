"""Column expressions for reading CTD text lines.

Every helper here returns a ``Column`` built from Spark's native functions, so
the line grammar, tokenizer and number parser run inside whole-stage codegen
on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cast header grammar: cruise (two capitals, four digits), station code twice,
# year, month, day, hour, minute, latitude (degrees, minutes, optional N/S) and
# longitude (degrees, minutes, optional E/W). Anchored at the first character,
# open at the end. ``(?U)`` makes \s and \d Unicode-aware.
STATION_PATTERN = r"A[0-2]\d"
ONE_STATION_PATTERN = rf"(?U)^{STATION_PATTERN}$"
HEADER_PATTERN = (
    r"(?U)^[A-Z]{2}\d{4}\s+A[0-2]\d\s+A[0-2]\d\s+\d{4}\s+[01]?\d\s+[0-3]?\d"
    r"\s+[0-2]?\d\s+[0-6]?\d\s+[01]?[0-8]?\d\s+[0-6]?\d\.\d+\s*[NS]?"
    r"\s+[01]?[0-8]?\d\s+[0-6]?\d\.\d+\s*[EW]?"
)

# Record validator: a cruise code at the start, a station code anywhere and a
# number with two decimals anywhere.
CRUISE_PREFIX_PATTERN = r"(?U)^[A-Z]{2}\d{4}"
STATION_CODE_PATTERN = r"(?U)A[0-2]\d"
TWO_DECIMAL_PATTERN = r"(?U)\d*\.\d{2}"

# A decimal literal: optional sign, digits with an optional point (or a point
# and digits), optional exponent. Java suffixes such as ``1d`` are not numbers.
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Tokens that stand for a missing value rather than a malformed one.
MISSING_VALUE_PATTERN = r"(?i)^[+-]?(?:nan|inf|infinity)$"
MISSING_VALUE_TOKENS = ["NA"]

TOKEN_PATTERN = r"(?U)\S+"
NON_SPACE_PATTERN = r"(?U)\S"

HEADER_FIELDS = [
    "cruise", "station", "_station", "year", "month", "day", "hour", "minute",
    "lat_deg", "lat_min", "lat_dir", "lon_deg", "lon_min", "lon_dir",
]
HEADER_INT_FIELDS = ["year", "month", "day", "hour", "minute"]
HEADER_DOUBLE_FIELDS = ["lat_deg", "lat_min", "lon_deg", "lon_min"]
HEADER_NUMERIC_FIELDS = HEADER_INT_FIELDS + HEADER_DOUBLE_FIELDS
HEADER_TEXT_FIELDS = ["cruise", "station", "_station", "lat_dir", "lon_dir"]

RECORD_FIELDS = [
    "cruise", "station", "pressure", "temperature", "salinity", "potential_temp", "density",
]
READING_FIELDS = RECORD_FIELDS[2:]

MAX_HEADER_FIELDS = len(HEADER_FIELDS)
MAX_RECORD_FIELDS = len(RECORD_FIELDS)


def strip_carriage_return(line: Column) -> Column:
    """Drop one trailing carriage return, as left by CRLF files."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def is_blank(line: Column) -> Column:
    """True for empty lines and lines of Unicode white space only."""
    return ~line.rlike(NON_SPACE_PATTERN)


def is_header(line: Column, station: str = STATION_PATTERN) -> Column:
    """True when the line matches the cast header grammar from its first character.

    ``station`` is the pattern of a station code.
    """
    return line.rlike(HEADER_PATTERN.replace(STATION_PATTERN, station))


def tokens(line: Column) -> Column:
    """Split a line at runs of Unicode white space, dropping empty ends."""
    return F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0)


def tokens_once(line: Column) -> Column:
    """Tokens of a line as a generator output, for use in ``select``.

    Exploding a one-element array makes the token array the output of a
    ``Generate`` node. Filters on fields parsed from it (``pressure IS NOT
    NULL``) cannot be pushed below that node, so the tokenizer runs once per
    line instead of once per filtered field.
    """
    return F.explode(F.array(tokens(line)))


def has_more_tokens(line: Column, n: int) -> Column:
    """True for lines of more than ``n`` tokens, without splitting them."""
    return line.rlike(rf"(?U)^\s*+(?:\S++\s++){{{n}}}\S")


def token(tokens_col: Column, index: int) -> Column:
    """The token at a 0-based position, or NULL past the end."""
    return F.get(tokens_col, index)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and both infinities with NULL."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def is_number_token(tok: Column) -> Column:
    return tok.rlike(NUMBER_PATTERN)


def is_missing_token(tok: Column) -> Column:
    """True for NULL and for tokens that spell a missing value (NaN, inf, NA...)."""
    return tok.isNull() | tok.rlike(MISSING_VALUE_PATTERN) | tok.isin(MISSING_VALUE_TOKENS)


def parse_double(tok: Column) -> Column:
    """Decimal value of a numeric token; NULL for anything else or non-finite."""
    value = tok.try_cast("double")
    return F.when(is_number_token(tok) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_int(tok: Column) -> Column:
    """Integer value of a numeric token whose value is whole; NULL otherwise."""
    value = parse_double(tok)
    return F.when(value == F.floor(value), value.try_cast("int"))


def is_bad_number(tok: Column) -> Column:
    """A present token that is neither a number nor a missing-value marker."""
    return ~is_missing_token(tok) & ~is_number_token(tok)


def _without_exponent(s: Column) -> Column:
    """Plain decimal text of a number written with an exponent, such as ``1.5E-4``."""
    mantissa = F.substring_index(s, "E", 1)
    exponent = F.substring_index(s, "E", -1).try_cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.rtrim(F.regexp_replace(mantissa, r"[-.]", ""), F.lit("0"))
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    int_len = exponent + 1
    positive = F.when(
        F.length(digits) <= int_len,
        F.concat(F.rpad(digits, int_len, "0"), F.lit(".0")),
    ).otherwise(
        F.concat(F.substring(digits, F.lit(1), int_len), F.lit("."),
                 F.substring(digits, int_len + 1, F.lit(400)))
    )
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.concat(sign, F.when(exponent >= 0, positive).otherwise(negative))


def float_text(value: Column) -> Column:
    """Shortest round-trip decimal text of a double with at least one fraction digit.

    ``0.0``, ``10.5``, ``1200.0``; large and small magnitudes are written in
    plain decimal (``10000000.0``, ``0.0005``) rather than with an exponent.
    NULL stays NULL.
    """
    s = value.cast("string")
    # Exponents are rare. As an array function their rules stay out of the code generated for all rows,
    # which Java would otherwise find too long to compile.
    return F.when(s.contains("E"), F.get(F.transform(F.array(s), _without_exponent), 0)).otherwise(s)


def text_or_none(value: Column) -> Column:
    """Text of a value for hashing, with NULL written as ``None``."""
    return F.coalesce(value, F.lit("None"))
