"""SQL expressions for parsing text cells and inferring their types. Each function takes and returns SQL.

Spark's casts are too lenient for this: they accept '2024-01' and '-1234' as timestamps, '1d' as a number and
'y' as a boolean. Every cast is therefore guarded by a regex for the accepted format.
"""

from enum import StrEnum

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyard.functions.columns import literal


class CellType(StrEnum):
    """The inferred storage type of a cell or column."""

    BLANK = "BLANK"
    BOOLEAN = "BOOLEAN"
    TIMESTAMP = "TIMESTAMP"
    INTEGER = "INTEGER"
    BIGINT = "BIGINT"
    NUMERIC = "NUMERIC"
    TEXT = "TEXT"


WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" \d{2}:\d{2}:\d{2}"
FRACTION_PATTERN = r"(\.\d+)?"

BOOLEAN_PATTERN = r"(?i:true|false)"
DATE_OR_TIMESTAMP_PATTERN = (
    rf"(?!0000){DATE_PATTERN}([ T]\d{{2}}:\d{{2}}(:\d{{2}}{FRACTION_PATTERN})?)?"
)
INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)"
NON_FINITE_PATTERN = r"[+-]?(?i:nan|inf|infinity)"
NUMBER_PATTERN = rf"{DECIMAL_PATTERN}([eE][+-]?\d++)?|{NON_FINITE_PATTERN}"

DOUBLE_DIGITS = 15

_INSIGNIFICANT_CHARS_PATTERN = r"\A[-+0.]++|(?<=[1-9])[0.]*+([eE].*)?\z|[eE].*|\."


def strip(text: str) -> str:
    """Strip all leading and trailing whitespace; Spark's ``trim`` would leave tabs."""
    # Trimming by a character list is slow, so skip it when both ends are visible ASCII.
    boundary_chars = (text, f"string(substring(binary({text}), -1))")
    is_trimmed = " AND ".join(f"{char} BETWEEN '!' AND '~'" for char in boundary_chars)
    return f"IF({is_trimmed}, {text}, btrim({text}, {literal(WHITE_SPACE)}))"


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire text matches the pattern."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def _pattern_for_type(data_type: DataType) -> str:
    if isinstance(data_type, BooleanType):
        return BOOLEAN_PATTERN
    if isinstance(data_type, IntegralType):
        return INTEGER_PATTERN
    if isinstance(data_type, FractionalType):
        return NUMBER_PATTERN
    if isinstance(data_type, DateType | TimestampNTZType | TimestampType):
        return DATE_OR_TIMESTAMP_PATTERN
    raise TypeError(f"text cells cannot be read as {data_type.simpleString()}")


def parse_stripped(text: str, data_type: DataType) -> str:
    """Cast stripped text to a non-string type; null if it is blank or malformed."""
    value = f"try_cast({text} AS {data_type.simpleString()})"
    if isinstance(data_type, DoubleType | FloatType):
        # A signed 'nan' is the only accepted format that Spark cannot cast.
        value = f"coalesce({value}, CAST('NaN' AS {data_type.simpleString()}))"
    return f"IF({full_match(text, _pattern_for_type(data_type))}, {value}, NULL)"


def significant_digits(number: str) -> str:
    """Extract the significant digits of a numeric string, from the first nonzero digit to the last."""
    return f"regexp_replace({number}, {literal(_INSIGNIFICANT_CHARS_PATTERN)}, '')"


def loses_precision(text: str, value: str, data_type: FractionalType) -> str:
    """Check whether parsing the stripped ``text`` into ``value`` lost precision."""
    digits_differ = (
        f"{significant_digits(text)} != {significant_digits(f'string({value})')}"
    )
    if isinstance(data_type, DecimalType):
        may_exceed_scale = literal(rf"[eE]|\.\d{{{data_type.scale + 1}}}")
        return f"{text} RLIKE {may_exceed_scale} AND {digits_differ}"
    # In its normal range a double preserves 15 significant digits, even if the JVM prints more.
    fits_double = f"length({significant_digits(text)}) <= {DOUBLE_DIGITS} AND abs({value}) BETWEEN 1e-307 AND 1e308"
    is_non_finite = full_match(text, NON_FINITE_PATTERN)
    return f"NOT ({isinstance(data_type, DoubleType)} AND {fits_double}) AND NOT {is_non_finite} AND {digits_differ}"


def parse(text: str, data_type: DataType) -> str:
    """Parse text as ``data_type``. Strings are unchanged; other types ignore surrounding whitespace."""
    return (
        text
        if isinstance(data_type, StringType)
        else parse_stripped(strip(text), data_type)
    )


def infer_cell_type(text: str) -> str:
    """Infer the narrowest ``CellType`` of stripped text. Zero-padded codes such as '007' remain text."""
    is_zero_padded = (
        f"(startswith({text}, '0') AND {text} != '0' AND NOT contains({text}, '.'))"
    )
    return f"""
        CASE
            WHEN {text} IS NULL OR {text} = '' THEN '{CellType.BLANK}'
            WHEN NOT {is_zero_padded} AND {full_match(text, INTEGER_PATTERN)} THEN
                CASE
                    WHEN try_cast({text} AS int) IS NOT NULL THEN '{CellType.INTEGER}'
                    WHEN try_cast({text} AS bigint) IS NOT NULL THEN '{CellType.BIGINT}'
                    ELSE '{CellType.NUMERIC}'
                END
            WHEN {parse_stripped(text, TimestampNTZType())} IS NOT NULL THEN '{CellType.TIMESTAMP}'
            WHEN NOT {is_zero_padded} AND {full_match(text, NUMBER_PATTERN)} THEN '{CellType.NUMERIC}'
            WHEN {full_match(text, BOOLEAN_PATTERN)} THEN '{CellType.BOOLEAN}'
            ELSE '{CellType.TEXT}'
        END"""
