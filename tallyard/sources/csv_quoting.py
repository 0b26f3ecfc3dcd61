"""Reassemble CSV records whose quoted fields contain line breaks, without scanning each file sequentially.

Each line is evaluated independently for both possible start states: outside or inside a quoted field. A line either
preserves the state, flips it, or resets it to a fixed value. The state after a line is therefore the value of the
last reset, flipped once for each flipping line since. This can be computed for blocks of lines in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from tallyard.functions.csv_text import ends_inside_quotes
from tallyard.operators.core.joins import skew_join_aggregate
from tallyard.operators.core.ordering import with_row_number
from tallyard.sources.scratch import materialize

# Each record is held in task memory as a single value. Records above this limit cannot be read.
MAX_RECORD_BYTES = 128 << 20
LINES_PER_BLOCK = 1 << 16

_LINE_KEY = ["file_name", "line_id"]
_RECORD_KEY = ["file_name", "opens"]


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Return one row per record, keyed by the ``line_id`` of its first line. Input line IDs must be consecutive.

    A quote opens a quoted field only at the start of the field; elsewhere it is literal text. Records that have an
    unterminated quote or exceed ``MAX_RECORD_BYTES`` get a null ``line_text``, so a load rejects only the affected file.
    """
    quote_states = lines.filter("line_id > 0 AND contains(line_text, '\"')").selectExpr(
        *_LINE_KEY,
        f"int({ends_inside_quotes('line_text')}) AS from_outside",
        f"int({ends_inside_quotes('line_text', begins_inside=True)}) AS from_inside",
    )
    if quote_states.filter("from_outside = 1").isEmpty():
        return lines
    record_spans = (
        with_row_number(
            _find_quote_transitions(materialize(quote_states, "quoted-lines")),
            ["file_name"],
            ["line_id"],
            "turn",
        )
        .groupBy("file_name", expr("(turn + 1) DIV 2"))
        .agg(F.min("line_id").alias("opens"), F.max("line_id").alias("closes"))
    )
    record_line_ids = record_spans.selectExpr(
        "*", f"explode(sequence(opens, closes, {LINES_PER_BLOCK})) AS first"
    ).selectExpr(
        *_RECORD_KEY,
        f"explode(sequence(first, least(first + {LINES_PER_BLOCK - 1}, closes))) AS line_id",
    )
    record_lines = materialize(
        lines.join(record_line_ids, _LINE_KEY), "continued-lines"
    )
    return lines.join(record_lines, _LINE_KEY, "left_anti").unionByName(
        materialize(_assemble_records(record_lines), "long-records")
    )


def _accumulate_quote_states(
    quote_states: DataFrame, partition_by: str, order: str
) -> DataFrame:
    """Replace ``from_outside`` and ``from_inside`` with the cumulative quote state up to and including each row."""
    running_window = f"OVER (PARTITION BY {partition_by} ORDER BY {order})"
    return (
        quote_states.selectExpr(
            "*", f"count_if(from_outside > from_inside) {running_window} AS flips"
        )
        .selectExpr(
            "*",
            f"last(IF(from_outside = from_inside, from_outside + flips, NULL), true) {running_window} AS settled",
        )
        .withColumn("from_outside", expr("(coalesce(settled, 0) + flips) % 2"))
        .withColumn("from_inside", expr("(coalesce(settled, 1) + flips) % 2"))
        .drop("flips", "settled")
    )


def _find_quote_transitions(quote_states: DataFrame) -> DataFrame:
    """Return the lines that change the quote state. These alternately open and close a multiline record."""
    with_block_ids = quote_states.withColumn(
        "block", expr(f"line_id DIV {LINES_PER_BLOCK}")
    )
    within_block_states = _accumulate_quote_states(
        with_block_ids, "file_name, block", "line_id"
    )
    block_end_states = within_block_states.groupBy("file_name", "block").agg(
        *(
            max_by(state_col, "line_id").alias(state_col)
            for state_col in ("from_outside", "from_inside")
        )
    )
    block_start_states = _accumulate_quote_states(
        block_end_states, "file_name", "block"
    ).selectExpr(
        "file_name",
        "block",
        "lag(from_outside, 1, 0) OVER (PARTITION BY file_name ORDER BY block) AS at_start",
    )
    previous_state_expr = "coalesce(lag(after) OVER (PARTITION BY file_name, block ORDER BY line_id), at_start)"
    return (
        within_block_states.join(block_start_states, ["file_name", "block"])
        .selectExpr("*", "IF(at_start = 1, from_inside, from_outside) AS after")
        .selectExpr(*_LINE_KEY, f"after != {previous_state_expr} AS turns")
        .filter("turns")
    )


def _assemble_records(record_lines: DataFrame) -> DataFrame:
    record_validity = record_lines.groupBy(*_RECORD_KEY).agg(
        expr(
            f"count(*) > 1 AND sum(octet_length(line_text) + 1) <= {MAX_RECORD_BYTES} AS is_readable"
        )
    )
    sorted_lines_expr = (
        "sort_array(collect_list(IF(is_readable, struct(line_id, line_text), NULL)))"
    )
    return (
        skew_join_aggregate(record_lines, record_validity, _RECORD_KEY)
        .groupBy(*_RECORD_KEY, "is_readable")
        .agg(
            expr(
                f"IF(is_readable, array_join({sorted_lines_expr}.line_text, '\\n'), NULL) AS line_text"
            )
        )
        .selectExpr("file_name", "opens AS line_id", "line_text")
    )
