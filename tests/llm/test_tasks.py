"""Tests for passing Arrow batches and models to Python workers."""

import json
import os
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import col

from tallyard import cli
from tallyard.llm import jobs
from tallyard.llm.bpe import (
    DEFAULT_TOKENIZER,
    decode_tokens,
    encode_texts,
    parse_vocabulary,
)
from tallyard.llm.genetic import Island
from tallyard.llm.golay import FuzzyKeys
from tallyard.llm.hilbert import HilbertCurves
from tallyard.llm.language import LanguageModels, fit_language_models, identify_language
from tallyard.llm.licenses import TokenAutomaton
from tallyard.llm.quality import QualityModel
from tallyard.llm.stretches import MinimiserWindows
from tallyard.llm.tasks import iter_groups, with_arrow_columns
from tests.support import physical_plan, collect_rows


def test_models_unpickle_without_importing_package(tmp_path):
    vocabulary = parse_vocabulary(
        json.loads(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text())
    )
    models = [
        vocabulary,
        HilbertCurves,
        FuzzyKeys,
        Island,
        LanguageModels,
        QualityModel,
        TokenAutomaton,
        MinimiserWindows,
    ]
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'tallyard' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(models),
        cwd=tmp_path,
        check=True,
    )


def test_with_arrow_columns_replaces_columns_case_insensitively_and_evaluates_once(
    spark,
):
    df = spark.range(3).selectExpr(
        "id", "7 AS COPY", "8 AS `a.b`", "9 AS twice", "10 AS twice"
    )
    result = with_arrow_columns(
        df, "copy long, again long", lambda ids: (ids, ids), col("id")
    ).filter("copy = 2")
    assert result.columns == ["id", "a.b", "twice", "twice", "copy", "again"]
    assert physical_plan(result).count("ArrowEvalPython") == 1
    assert collect_rows(result) == [(2, 8, 9, 10, 2, 2)]


def test_group_can_span_multiple_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    assert [
        (key, sum(map(len, parts))) for key, parts in iter_groups(batches, "key")
    ] == [((1,), 1), ((2,), 3), ((3,), 1)]


def test_invalid_utf8_is_treated_as_replacement_characters(spark):
    # The text is deliberately corrupted.
    documents = spark.range(1).selectExpr("string(X'53E36F') AS text", "'pt' AS lang")
    assert collect_rows(decode_tokens(encode_texts(documents)), "decoded_text") == [
        ("S�o",)
    ]
    assert collect_rows(
        identify_language(documents, fit_language_models(documents)), "lang_pred"
    ) == [("pt",)]


def test_every_job_is_exposed_as_cli_command():
    options = cli.build_parser([jobs]).parse_args(
        ["repeated_words", "corpus", "--window", "50"]
    )
    assert (options.job, options.data_dir, options.window) == (
        "repeated_words",
        "corpus",
        50,
    )
    assert len(cli.discover_jobs([jobs])) == 9
