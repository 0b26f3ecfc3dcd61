"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "en": "the ing er and ion st ly wh ou".split(),
    "de": "sch ein ung keit ü ß ver zu pf".split(),
    "fr": "eau é ment que oi è ç aux le".split(),
    "el": "κα λο με τρ ος ην πι".split(),
}


def generate_prose(seed: int, num_words: int, language: str = "en") -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def create_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from tuples, which may contain very long strings."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows, texts and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, generate_prose(4, 120)),
        (4, generate_prose(4, 120)),
        (5, generate_prose(4, 120)),
        (6, generate_prose(6, 90)),
        (6, generate_prose(7, 90)),
        (None, generate_prose(8, 90)),
        (None, None),
        (-9, "né\x00e 😀 \x1c x"),
        (10, generate_prose(10, 60_000)),
    ]


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the given columns, plus others whose names are likely to collide with an operator's internal columns."""
    internal_columns = "id doc variant start key size spans member first shard slot label vector language found".split()
    return df.withColumns(
        {name: lit("mine") for name in (*internal_columns, *extra_columns)}
    )
