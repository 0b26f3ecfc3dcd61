"""DuckDB SQL equivalents of the ingestion jobs, reading from the ``csv_lines`` table."""

from tallyard.plans.common_sql import column_types, union_all

# Parse each line into ``fields``. The header is line 0 of its file, and an unquoted empty field is null.
CSV_CELLS = r"""
    numbered AS (
        SELECT file_name, line_text, row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1 AS line
        FROM csv_lines WHERE lower(file_name) LIKE '%.csv'),
    split AS (
        SELECT file_name, line,
               [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
                FOR f IN regexp_extract_all(
                    CASE WHEN line = 0 THEN ltrim(line_text, chr(65279)) ELSE line_text END || ',',
                    '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
        FROM numbered),
    header AS (
        SELECT file_name, generate_subscripts(fields, 1)::INT AS ordinal, unnest(fields) AS column_name
        FROM split WHERE line = 0),
    cells AS (
        SELECT file_name, line, ordinal, column_name, fields[ordinal] AS raw,
               trim(coalesce(fields[ordinal], ''), E' \t') AS text, ordinal <= len(fields) AS is_present
        FROM split JOIN header USING (file_name) WHERE line > 0)"""

CELL_AS_TIMESTAMP = r"""
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?')
         THEN try_cast(text AS TIMESTAMP) END"""


def typed_file_query(file_name: str, schema: str) -> str:
    """Build a query that selects and casts columns from one CSV file according to a Spark schema."""

    def build_cast(data_type: str) -> str:
        if data_type in ("int", "bigint"):
            return rf"CASE WHEN regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS {data_type}) END"
        return {"string": "raw", "timestamp_ntz": CELL_AS_TIMESTAMP}.get(
            data_type, f"try_cast(text AS {data_type})"
        )

    columns = column_types(schema).items()
    select_list = ", ".join(
        f"max({build_cast(dtype)}) FILTER (column_name = '{name}') AS {name}"
        for name, dtype in columns
    )
    return f"WITH {CSV_CELLS} SELECT {select_list} FROM cells WHERE file_name = '{file_name}' GROUP BY line"


_TYPED_CELLS = rf"""{CSV_CELLS},
    typed AS (
        SELECT *, CASE
            WHEN text = '' THEN 'BLANK'
            WHEN lower(text) IN ('true', 'false') THEN 'BOOLEAN'
            WHEN {CELL_AS_TIMESTAMP} IS NOT NULL THEN 'TIMESTAMP'
            WHEN regexp_full_match(text, '0[^.]+') THEN 'TEXT'
            WHEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INT) IS NOT NULL THEN 'INTEGER'
            WHEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL THEN 'BIGINT'
            WHEN regexp_full_match(lower(text), '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
                THEN 'NUMERIC'
            ELSE 'TEXT' END AS cell_type
        FROM cells WHERE is_present)"""

CELL_TYPE_COUNTS = f"""
    WITH {_TYPED_CELLS}
    SELECT file_name, ordinal, column_name, cell_type, count(*) AS cells FROM typed GROUP BY ALL"""

COLUMN_TYPES = f"""
    WITH {_TYPED_CELLS},
    seen AS (
        SELECT file_name, ordinal, list(DISTINCT cell_type ORDER BY cell_type) AS types
        FROM typed WHERE cell_type != 'BLANK' GROUP BY ALL)
    SELECT file_name, file_name[:-5] AS table_name, ordinal, column_name,
           CASE WHEN types IS NULL OR lower(column_name) = 'cpf' THEN 'TEXT'
                WHEN len(types) = 1 THEN types[1]
                WHEN list_has_any(types, ['BOOLEAN', 'TIMESTAMP', 'TEXT']) THEN 'TEXT'
                WHEN list_contains(types, 'NUMERIC') THEN 'NUMERIC'
                ELSE 'BIGINT' END AS column_type
    FROM header LEFT JOIN seen USING (file_name, ordinal)"""

RECORD_ORDINALS = f"WITH {CSV_CELLS} SELECT file_name, line AS ordinal, line_text FROM numbered WHERE line > 0"

LOAD_REPORT = f"""
    WITH {CSV_CELLS},
    files AS (
        SELECT file_name, column_count, count(*) - 1 AS records,
               count(*) FILTER (len(fields) != column_count) AS bad
        FROM split JOIN (SELECT file_name, count(*)::INT AS column_count FROM header GROUP BY ALL) USING (file_name)
        GROUP BY ALL),
    outcomes AS (
        SELECT *, CASE WHEN file_name = stop THEN 'failed' WHEN file_name > stop THEN 'not_reached'
                       ELSE 'loaded' END AS status
        FROM (SELECT *, (SELECT min(file_name) FROM files WHERE bad > 0) AS stop FROM files))
    SELECT file_name, file_name[:-5] AS table_name, status, column_count,
           if(status = 'loaded', records, 0) AS rows_in_table, if(status = 'failed', bad, 0) AS bad_records
    FROM outcomes"""

REJECTED_RECORDS = f"""
    WITH {CSV_CELLS}
    SELECT file_name, line AS ordinal, len(fields) || ' fields instead of ' || width AS fault, line_text
    FROM split JOIN numbered USING (file_name, line)
    JOIN (SELECT file_name, count(*) AS width FROM header GROUP BY ALL) USING (file_name)
    WHERE len(fields) != width"""

_TIMESTAMP_PATTERNS = {
    "placed_at": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "expected_delivery_at": r"\d{4}-\d\d-\d\d",
    "created_at": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "updated_at": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
}

TIMESTAMP_TEXT_QUALITY = f"""
    WITH {CSV_CELLS},
    moments AS (SELECT *, {CELL_AS_TIMESTAMP} AS moment FROM cells WHERE file_name = 'purchase_orders.csv'),
    created AS (SELECT line, moment AS created FROM moments WHERE column_name = 'created_at')
""" + union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS records, count(*) FILTER (text = '') AS blank,
               count(*) - count(moment) AS invalid,
               count(*) FILTER (text != '' AND NOT regexp_full_match(raw, '{pattern}')) AS off_format,
               count(*) FILTER (moment < created) AS before_created
        FROM moments JOIN created USING (line) WHERE moments.column_name = '{name}'"""
    for name, pattern in _TIMESTAMP_PATTERNS.items()
)
