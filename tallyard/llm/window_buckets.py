"""Shuffle identical corpus windows into bounded-size buckets for a caller-supplied, sort-based duplicate detector.

Stretches are bucketed by minimiser and shuffled as compressed packets. Two optimisations keep buckets small on
skewed data without affecting results. Identical stretches are pre-aggregated before and after the shuffle. A hot
minimiser (one found in many distinct stretches, e.g. in a common phrase) is replaced by a longer one for those windows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyard.llm.arrays import members, chunk_ranges, is_run_start
from tallyard.llm.stretches import (
    POSITION_COLUMNS,
    SCHEMA,
    MinimiserWindows,
    has_text,
    get_position_columns,
    build_repeat_markers,
    find_shared_key_rows,
    preaggregate_stretches,
)
from tallyard.llm.tasks import (
    Batches,
    coalesce_batches,
    iter_groups,
    map_batches,
    broadcast_model,
    repartition_and_sort,
    temp_column_name,
    materialize_durably,
    utf8,
)
from tallyard.session import shuffle_partitions
from tallyard.sources.scratch import temporary_table

# Takes stretches in corpus order and returns a boolean mask of the windows to remove.
DuplicateDetector = Callable[[pa.RecordBatch], np.ndarray]

_TEXT_BYTES_PER_CHUNK = 4 << 20
_WINDOWS_PER_SORT = 1 << 12
_KEY_BITS_IN_BUCKET = 22


@dataclass(frozen=True)
class BucketingConfig:
    """Partitioning settings. These affect performance only, never results.

    Hot minimisers are detected by sampling one in ``sample_one_in`` documents. A key is hot if it has at least
    ``crowded_in_sample`` distinct stretches in the sample; only the top ``max_crowded`` are kept. A task writes to at
    most ``fan_out`` destinations so packets stay large enough to compress; more buckets need multiple shuffle rounds.
    """

    bucket_bytes: int = 12 << 20
    fan_out: int = 1 << 14
    sample_one_in: int = 16
    crowded_in_sample: int = 64
    max_crowded: int = 1 << 20


def with_repeated_spans(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    windows: MinimiserWindows,
    judge: DuplicateDetector,
    config: BucketingConfig,
) -> tuple[DataFrame, str]:
    """Add a column of the ``(start, end)`` unit ranges flagged by ``judge``; return the DataFrame and column name.

    Ranges are sorted and may overlap; the column is null if there are none. Corpus order is by id, text hash, then
    position. Rows with the same id and text count as one document. Rows with a null id are excluded from detection.
    """
    doc_key = [col(id_column).cast("long"), F.hash(utf8(text_column))]
    texts = (
        documents.select(*doc_key, lit(0), utf8(text_column))
        .toDF(*POSITION_COLUMNS, "text")
        .filter("doc IS NOT NULL")
    )
    text_bytes, hot_keys = _plan_buckets(texts, windows, config)
    num_partitions = shuffle_partitions(documents.sparkSession)
    num_buckets = num_partitions * max(
        1,
        math.ceil(
            text_bytes * windows.expansion() / config.bucket_bytes / num_partitions
        ),
    )
    packets = _shuffle_to_buckets(
        texts,
        windows,
        broadcast_model(documents.sparkSession, hot_keys),
        num_buckets,
        config,
    )

    detect_duplicates = partial(
        _detect_bucket_duplicates, judge=judge, bucket_bytes=config.bucket_bytes
    )
    duplicate_runs = map_batches(
        packets, "doc long, variant int, start int, windows int", detect_duplicates
    )
    span = struct(
        "start", (col("start") + col("windows") + (windows.length - 1)).alias("end")
    )
    spans_by_doc = duplicate_runs.groupBy("doc", "variant").agg(
        sort_array(collect_list(span)).alias("spans")
    )
    return _join_spans(documents, doc_key, materialize_durably(spans_by_doc, "repeats"))


def _join_spans(
    documents: DataFrame, doc_key: list[Column], spans: DataFrame
) -> tuple[DataFrame, str]:
    doc_col = temp_column_name()
    variant_col = temp_column_name()
    spans_col = temp_column_name()
    join_condition = (doc_key[0] == col(doc_col)) & (doc_key[1] == col(variant_col))
    # Force a sort-merge join: span lists compress so well that their on-disk size understates the broadcast cost.
    return (
        documents.join(
            spans.toDF(doc_col, variant_col, spans_col).hint("merge"),
            join_condition,
            "left",
        ).drop(doc_col, variant_col),
        spans_col,
    )


def merge_spans(spans: pa.Array) -> Iterator[list[tuple[int, int]]]:
    """Merge overlapping or adjacent ranges in each sorted list of spans."""
    ranges = zip(*(field.to_numpy().tolist() for field in spans.flatten().flatten()))
    for count in spans.value_lengths().fill_null(0).to_numpy().tolist():
        merged = []
        for _, (start, end) in zip(range(count), ranges):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((start, end))
        yield merged


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Return ``text`` with the given byte ranges removed. Ranges must be sorted and disjoint."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _plan_buckets(
    texts: DataFrame, windows: MinimiserWindows, config: BucketingConfig
) -> tuple[int, list[np.ndarray]]:
    """Return the total text size in bytes and the sorted hot keys for each minimiser level."""
    is_sampled = pmod(xxhash64("doc", "variant"), lit(config.sample_one_in)) == 0
    sizes_and_samples = texts.withColumns(
        {"size": octet_length("text"), "text": when(is_sampled, col("text"))}
    )
    hot_keys: list[np.ndarray] = []
    with temporary_table(sizes_and_samples, "sample") as sample:
        for _ in windows.grams()[1:]:
            extract_stretches = partial(
                _finest_stretches, windows=windows, crowded=list(hot_keys)
            )
            hot_key_counts = (
                map_batches(
                    sample.filter("text IS NOT NULL"),
                    "key long, text binary",
                    extract_stretches,
                )
                .groupBy("key")
                .agg(expr("count(DISTINCT xxhash64(text)) AS stretches"))
                .filter(col("stretches") >= config.crowded_in_sample)
                .orderBy(desc("stretches"), "key")
                .limit(config.max_crowded)
                .toArrow()
            )
            if not len(hot_key_counts):
                break
            hot_keys.append(np.sort(hot_key_counts["key"].to_numpy()))
        return sample.agg(F.sum("size")).first()[0] or 0, hot_keys


def _finest_stretches(
    batches: Batches, windows: MinimiserWindows, crowded: list[np.ndarray]
) -> Iterator[list[pa.Array]]:
    for documents in batches:
        stretches = windows.keyed(documents, crowded)[-1]
        yield stretches.filter(has_text(stretches)).select(["key", "text"]).columns


def _shuffle_to_buckets(
    texts: DataFrame,
    windows: MinimiserWindows,
    crowded: Broadcast,
    num_buckets: int,
    config: BucketingConfig,
) -> DataFrame:
    """Shuffle packets of stretches and sort each partition by ``destination``, the bucket id after the last round."""

    def pack_documents(batches: Batches, reach: int) -> Iterator[tuple]:
        for documents in coalesce_batches(batches, _TEXT_BYTES_PER_CHUNK):
            stretches = pa.concat_batches(windows.keyed(documents, crowded.value))
            routing_keys = stretches["key"].to_numpy() % (
                num_buckets << _KEY_BITS_IN_BUCKET
            )
            yield _serialize_packets(
                stretches.set_column(
                    SCHEMA.get_field_index("key"), "key", pa.array(routing_keys)
                ),
                reach,
            )

    def reroute_packets(batches: Batches, reach: int) -> Iterator[tuple]:
        return (
            _serialize_packets(stretches, reach)
            for stretches in coalesce_batches(
                _deserialize_packets(batches), config.bucket_bytes
            )
        )

    packet_schema, reach = "destination long, packet binary", 1
    while reach * config.fan_out < num_buckets:
        reach *= config.fan_out
    packets = map_batches(texts, packet_schema, partial(pack_documents, reach=reach))
    while reach > 1:
        salted = packets.withColumn("lane", pmod(xxhash64("packet"), lit(reach)))
        reach //= config.fan_out
        packets = map_batches(
            repartition_and_sort(salted, ["destination", "lane"]),
            packet_schema,
            partial(reroute_packets, reach=reach),
        )
    # Assign buckets round-robin: with only a few buckets per task, hash partitioning would be heavily skewed.
    num_partitions = shuffle_partitions(texts.sparkSession)
    return packets.repartitionById(
        num_partitions, expr(f"int(destination % {num_partitions})")
    ).sortWithinPartitions("destination")


def _serialize_packets(
    stretches: pa.RecordBatch, reach: int
) -> tuple[np.ndarray, list[bytes]]:
    """Build one compressed packet per destination. Each destination covers ``reach`` consecutive buckets."""
    destinations = (stretches["key"].to_numpy() >> _KEY_BITS_IN_BUCKET) // reach
    order = np.argsort(destinations, kind="stable")
    stretches, destinations = stretches.take(order), destinations[order]
    group_starts = np.flatnonzero(is_run_start(destinations))
    compress = zstandard.ZstdCompressor(level=2).compress
    ranges = pairwise([*group_starts.tolist(), len(stretches)])
    return destinations[group_starts], [
        compress(stretches[start:end].serialize()) for start, end in ranges
    ]


def _deserialize_packets(batches: Batches) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for packet in batch["packet"].to_pylist():
            yield pa.ipc.read_record_batch(pa.py_buffer(decompress(packet)), SCHEMA)


def _detect_bucket_duplicates(
    batches: Batches, judge: DuplicateDetector, bucket_bytes: int
) -> Iterator[list[pa.Array]]:
    for _, packets in iter_groups(batches, "destination"):
        bucket = pa.RecordBatch.from_pylist([], SCHEMA)
        for batch in coalesce_batches(_deserialize_packets(packets), 2 * bucket_bytes):
            bucket = preaggregate_stretches(pa.concat_batches([bucket, batch]))
            yield bucket.select([*POSITION_COLUMNS, "windows"]).filter(
                ~has_text(bucket)
            ).columns
            bucket = bucket.filter(has_text(bucket))
        duplicate_runs = [
            runs.select([*POSITION_COLUMNS, "windows"])
            for runs in _find_duplicate_runs(bucket, judge)
        ]
        if duplicate_runs:
            yield pa.concat_batches(duplicate_runs).columns


def _find_duplicate_runs(
    bucket: pa.RecordBatch, judge: DuplicateDetector
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows to remove, sorting a few keys at a time so the working set fits in the CPU cache."""
    candidate_rows = find_shared_key_rows(bucket)
    positions = get_position_columns(bucket)
    window_counts = bucket["windows"].to_numpy()
    keys = bucket["key"].to_numpy()
    for chunk_start, chunk_end in chunk_ranges(
        window_counts[candidate_rows],
        _WINDOWS_PER_SORT,
        is_run_start(keys[candidate_rows]),
    ):
        chunk_rows = candidate_rows[chunk_start:chunk_end]
        chunk_rows = chunk_rows[
            np.lexsort([column[chunk_rows] for column in reversed(positions)])
        ]
        is_duplicate = judge(bucket.take(chunk_rows))
        stretch_idx, window_idx = (
            column[is_duplicate] for column in members(window_counts[chunk_rows])
        )
        doc, variant, start = (column[chunk_rows[stretch_idx]] for column in positions)
        yield build_repeat_markers(
            doc, variant, start + window_idx, np.ones(len(window_idx), np.int32)
        )
