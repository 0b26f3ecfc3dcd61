"""Tests for the corpus pipeline, using a synthetic corpus with a test case for each stage."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tallyard.llm.bpe import DEFAULT_TOKENIZER
from tallyard.llm.corpus import read_table
from tallyard.llm.packing import END_TOKEN, SEQUENCE_TOKENS
from tallyard.llm.tasks import materialize_durably
from tests.llm.corpora import (
    create_df,
    edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long"


def write_corpus(spark, corpus_dir, rows, labels) -> str:
    documents = add_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "rejected",
        "kept_text",
        "document",
        "length",
    )
    documents.write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    clean_rows = [
        (n, generate_prose(n, 60 + n, language), language)
        for n, language in enumerate(["en", "fr"] * 50, 100)
    ]
    # These texts are deliberately corrupted.
    low_quality_rows = [
        (n, generate_prose(n, 80).upper().replace(" ", "!! "), "en")
        for n in range(300, 320)
    ]
    unknown_language = (400, generate_prose(400, 150, "de"), None)
    near_duplicate = (401, clean_rows[0][1].replace(" ", "  ", 3), "en")
    partial_duplicate = (
        402,
        f"{generate_prose(402, 200)}\n{' '.join(clean_rows[2][1].split()[:60])}",
        "en",
    )
    edge_cases = [(doc_id, text, None) for doc_id, text in edge_case_rows()[:-2]]
    rows = [
        (*row, row[1] and len(row[1]) or 0)
        for row in (
            *clean_rows,
            *low_quality_rows,
            unknown_language,
            near_duplicate,
            partial_duplicate,
            *edge_cases,
        )
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [(row[0], 1) for row in clean_rows] + [(row[0], 0) for row in low_quality_rows],
    )

    documents, dropped_ids_by_stage = (
        spark.read.parquet(f"{corpus_dir}/documents.parquet"),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_durably(stage(spark, documents, corpus_dir), name)
        assert output_df.dtypes == documents.dtypes
        dropped_ids_by_stage.append(
            {
                row.doc_id
                for row in documents.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            }
        )
        documents = output_df
    assert dropped_ids_by_stage == [
        {*range(300, 320), 1, 2, 3, None},
        {400},
        {401, 4, 5},
        set(),
    ]

    final_rows = documents.collect()
    modified_rows = [
        (row.text, row.n_chars, row.score)
        for row in final_rows
        if row.text not in {row[1] for row in rows}
    ]
    assert modified_rows == [
        (f"{generate_prose(402, 200)}\n", len(generate_prose(402, 200)) + 1, "mine")
    ]
    assert {row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()} == {
        row.doc_id for row in final_rows
    }


def test_training_set_contains_tokens_of_cleaned_documents(spark, tmp_path):
    texts = [generate_prose(n, 40 + 3 * n) for n in range(30)]
    rows = [
        (n, text, "en", len(text or ""))
        for n, text in enumerate([*texts, texts[0], None])
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, [])
    output_dir = f"{tmp_path}/training"
    sequences = corpus_pipeline.write_training_set(
        spark, corpus_dir, output_dir
    ).collect()
    assert sorted(
        row.text for row in read_table(spark, output_dir, "substring_dedup").collect()
    ) == sorted(texts)

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )
    pieces = []
    for row in sequences:
        token_ids = np.frombuffer(row.token_ids, "<u4")
        assert len(token_ids) <= SEQUENCE_TOKENS
        pieces += [
            piece.tolist()
            for piece in np.split(token_ids, np.cumsum(row.piece_lengths)[:-1])
        ]
    assert sorted(pieces) == sorted(
        [*tokenizer.encode(text).ids, END_TOKEN] for text in texts
    )
    assert (
        corpus_pipeline.write_training_set(spark, corpus_dir, output_dir).collect()
        == sequences
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )
