"""SQL expressions for parsing raw CSV records. Each function takes and returns SQL.

Dialect: fields are comma-delimited and optionally double-quoted, embedded quotes are doubled, and
backslashes are literal. Unlike ``from_csv``, these expressions need no schema, so a single job can process
files with different column counts, and they expose each record's actual field count.
"""

from tallyard.functions.columns import literal

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches one field and its trailing comma. Possessive quantifiers prevent a stack overflow on very long fields.
_FIELD_PATTERN = r'\G((?:"(?:[^"]++|"")*+")?+[^,]*+),'
# Matches any complete fields followed by an unterminated quoted field.
_UNTERMINATED_RECORD_PATTERN = (
    r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'
)

_QUOTE = literal('"')
_DOUBLED_QUOTE = literal('""')


def split_raw_fields(record: str) -> str:
    """Split a record into an array of fields, preserving their quotes."""
    quote_aware_split = (
        f"regexp_extract_all(concat({record}, ','), {literal(_FIELD_PATTERN)}, 1)"
    )
    return (
        f"IF(contains({record}, {_QUOTE}), {quote_aware_split}, split({record}, ','))"
    )


def unquote_field(field: str) -> str:
    """Unquote and unescape a raw field. An empty field becomes null; a quoted empty field becomes an empty string."""
    is_quoted = f"startswith({field}, {_QUOTE}) AND endswith({field}, {_QUOTE}) AND length({field}) > 1"
    unquoted = f"replace(substring({field}, 2, length({field}) - 2), {_DOUBLED_QUOTE}, {_QUOTE})"
    return f"CASE WHEN {is_quoted} THEN {unquoted} WHEN {field} != '' THEN {field} END"


def parse_header(header: str) -> str:
    """Parse a header line into unquoted column names, removing any byte-order mark."""
    fields = split_raw_fields(
        f"regexp_replace({header}, {literal('^' + BYTE_ORDER_MARK)}, '')"
    )
    return f"transform({fields}, field -> coalesce({unquote_field('field')}, ''))"


def ends_inside_quotes(line: str, begins_inside: bool = False) -> str:
    """Check whether a line ends inside a quoted field, meaning the record continues on the next line."""
    record = f"concat({_QUOTE}, {line})" if begins_inside else line
    return f"({record} RLIKE {literal(_UNTERMINATED_RECORD_PATTERN)})"
