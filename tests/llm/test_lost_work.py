"""Tests that jobs recover from lost shuffle output and clean up intermediate tables they no longer need."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from tallyard.llm import jobs
from tallyard.sources.scratch import scratch_path
from tests.llm.corpora import create_df, generate_prose
from tests.support import assert_survives_lost_shuffles

SHUFFLING_JOBS = [
    jobs.embedding_neighbours,
    jobs.packed_pieces,
    jobs.repeated_bytes,
    jobs.repeated_words,
    jobs.simhash_groups,
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        f"{generate_prose(n % 150, 60 + n % 150)} {generate_prose(1000 + n % 3, 90) if n % 5 == 0 else ''}"
        for n in range(200)
    ]
    create_df(spark, enumerate(texts)).write.parquet(f"{base_dir}/documents.parquet")
    vectors = enumerate(np.random.default_rng(0).standard_normal((600, 8)).tolist())
    create_df(spark, vectors, "vec_id long, embedding array<double>").write.parquet(
        f"{base_dir}/embeddings.parquet"
    )
    return str(base_dir)


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_lost_shuffle_output_does_not_change_results(spark, corpus_dir, job):
    assert_survives_lost_shuffles(spark, job, corpus_dir)


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_removes_scratch_tables_not_referenced_by_result(spark, corpus_dir, job):
    scratch_dir = Path(scratch_path(spark, "unused")).parent
    existing_dirs = set(scratch_dir.iterdir())
    referenced_dirs = {
        Path(urlparse(file).path).parent for file in job(spark, corpus_dir).inputFiles()
    }
    remaining_dirs = {
        part_file.parent
        for new_dir in set(scratch_dir.iterdir()) - existing_dirs
        for part_file in new_dir.rglob("part-*")
    }
    assert remaining_dirs and remaining_dirs <= referenced_dirs
