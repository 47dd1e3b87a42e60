"""Remove passages that also occur in an earlier document, using a distributed suffix merge sort.

1. Each task samples the suffixes of its texts (``suffix_sampling``) and sorts them in bounded runs.
2. The runs are partitioned into buckets by their leading bytes, front-coded and shuffled.
3. A loser tree merges each bucket's runs into its part of the suffix array, along with the longest
   common prefix (LCP) of adjacent suffixes. With more buckets than ``fan_out``, steps 2 and 3
   repeat as a multi-level merge sort, which keeps runs long and individual merges small.
4. Duplicates are detected as soon as a run is sorted, and only first occurrences are shuffled. A
   passage shared by a third of all documents therefore reaches its bucket only once per run.

Hashes are used only for partitioning. Every match is based on an exact byte comparison.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from trailmood.llm.batches import RaggedArray, rebatch_by_text_bytes, lengths_to_offsets
from trailmood.llm.corpus import select_texts_by_id, store
from trailmood.llm.suffix_runs import SPAN_DTYPE, SuffixRun
from trailmood.llm.suffix_sampling import SuffixSampler, hash_rows

# ``spans`` carries the duplicate spans found so far, distributed evenly across the slices.
_SLICE_SCHEMA = "merge int, suffixes binary, spans binary"
_RESULT_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>, kept binary"
)

# Hot anchors are serialized with each task (8 bytes each). Omitting one only slows its merge.
_MAX_HOT_ANCHORS = 250_000
_SAMPLES_PER_HOT_ANCHOR = 64
_MAX_TASKS = 65_536
_TEXT_BYTES_PER_BATCH = 2 << 20


def remove_repeated_passages(
    docs: DataFrame,
    *,
    min_bytes: int = 50,
    run_records: int = 150_000,
    fan_out: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, removed ``spans`` and ``kept`` per document.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also
    occurs in a document with a smaller id. Matching uses the original input and ignores repeats
    within a document. ``spans`` are the maximal removed byte ranges, end-exclusive. ``kept`` is
    binary because a span boundary may split a multi-byte character.

    Null, empty and short texts are unchanged. Rows with a null id are dropped, and the rest are
    deduplicated by id. ``run_records`` and ``fan_out`` control task size and never affect results.
    Texts are never truncated, other columns are ignored, and empty input yields empty output.
    """
    texts = select_texts_by_id(docs)
    sampler = SuffixSampler(min_bytes)
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_runs = n_bytes / sampler.bytes_per_record / run_records
    plan = _SortPlan.of(
        max(n_runs, docs.sparkSession.sparkContext.defaultParallelism), fan_out
    )
    hot_routes = _find_hot_routes(texts, sampler, min_records=max(run_records // 2, 2))
    pass_results = [
        store(
            _run_sort_pass(texts, sampler, hot_routes, run_records, plan, pass_index),
            "repeats",
        )
        for pass_index in range(plan.n_passes)
    ]
    spans_agg = collect_list(struct("start", "end")).alias("cuts")
    spans_by_doc = (
        reduce(DataFrame.union, pass_results).groupBy("doc_id").agg(spans_agg)
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )


class _SortPlan(NamedTuple):
    """Multi-pass sort plan: each pass sorts a subset of the suffixes through all merge levels.

    Each pass then frees its files. With more passes than levels, the files on disk always total
    less than one full copy of the runs.
    """

    n_passes: int
    n_levels: int
    fan_out: int

    @classmethod
    def of(cls, n_runs: float, max_fan_out: int) -> _SortPlan:
        n_levels = next(
            n for n in itertools.count(1) if (n + 1) * max_fan_out**n >= n_runs
        )
        return cls(
            n_levels + 1,
            n_levels,
            math.ceil((n_runs / (n_levels + 1)) ** (1 / n_levels)),
        )


def _run_sort_pass(
    texts: DataFrame,
    sampler: SuffixSampler,
    hot_routes: np.ndarray,
    run_records: int,
    plan: _SortPlan,
    pass_index: int,
) -> DataFrame:
    """Return the spans (``doc_id``, ``start``, ``end``) of the duplicate windows in one pass."""
    n_passes, n_levels, fan_out = plan

    def iter_pass_records(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for records in _sample_suffixes(batches, sampler, pass_index, n_passes):
            yield sampler.split_up(records, hot_routes)

    def partition_for_level(
        run: SuffixRun, prior_spans: bytes, level: int, source_id: int
    ) -> pa.RecordBatch:
        # Before the final level, a bucket is too large for one merge, so split it across several.
        n_merges = fan_out ** (n_levels - level)
        return _partition_run(
            run,
            prior_spans,
            fan_out**level,
            first_merge=source_id % n_merges * fan_out**level,
        )

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for run_index, chunks in enumerate(
            _batch_records(iter_pass_records(batches), run_records)
        ):
            yield partition_for_level(
                SuffixRun.sort(sampler, sampler.join(chunks)),
                b"",
                1,
                hash((partition_id, run_index)),
            )

    def merge_slices(slices: pa.Table) -> tuple[SuffixRun, bytes]:
        # Sort the inputs so that a retried task partitions its rows deterministically.
        encoded_runs, spans = (
            sorted(slices[name].to_pylist()) for name in ("suffixes", "spans")
        )
        return SuffixRun.merge(
            [SuffixRun.decode(sampler, run) for run in encoded_runs]
        ), b"".join(spans)

    def make_merge_fn(level: int) -> Callable[[pa.Table], pa.Table]:
        def merge(slices: pa.Table) -> pa.Table:
            run, prior_spans = merge_slices(slices)
            source_id = slices["merge"][0].as_py() // fan_out ** (level - 1)
            return pa.table(
                partition_for_level(run.restored(), prior_spans, level, source_id)
            )

        return merge

    def merge_final_level(slices: pa.Table) -> pa.Table:
        run, prior_spans = merge_slices(slices)
        spans = np.frombuffer(run.repeats()[0].tobytes() + prior_spans, SPAN_DTYPE)
        return pa.table({name: spans[name].copy() for name in SPAN_DTYPE.names})

    def group_by_merge_id(slices: DataFrame) -> GroupedData:
        return slices.repartitionById(
            min(fan_out**n_levels, _MAX_TASKS), "merge"
        ).groupBy("merge")

    slices = texts.sortWithinPartitions("doc_id").mapInArrow(sort_runs, _SLICE_SCHEMA)
    for level in range(2, n_levels + 1):
        slices = group_by_merge_id(slices).applyInArrow(
            make_merge_fn(level), _SLICE_SCHEMA
        )
    return group_by_merge_id(slices).applyInArrow(
        merge_final_level, "doc_id bigint, start int, end int"
    )


def _find_hot_routes(
    texts: DataFrame, sampler: SuffixSampler, min_records: int
) -> np.ndarray:
    """Estimate from a sample which anchor hashes would skew a bucket. Only affects load balancing.

    Anchors are ranked by distinct context count, since exact duplicates are dropped along the way.
    """
    sample_modulus = max(1, min_records // _SAMPLES_PER_HOT_ANCHOR)

    def compute_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _sample_suffixes(batches, sampler):
            hashes = sampler.routes(records), hash_rows(sampler.contexts(records))
            yield pa.record_batch(
                [column.view(np.int64) for column in hashes], ["route", "context"]
            )

    sample = texts.filter(pmod(xxhash64("doc_id"), lit(sample_modulus)) == 0)
    contexts = sample.mapInArrow(
        compute_hashes, "route bigint, context bigint"
    ).distinct()
    counts = contexts.groupBy("route").count()
    hot_routes = counts.filter(col("count") * sample_modulus >= min_records)
    top_routes = (
        hot_routes.orderBy(desc("count"), "route").limit(_MAX_HOT_ANCHORS).toArrow()
    )
    return np.sort(top_routes["route"].to_numpy().view(np.uint64))


def _sample_suffixes(
    batches: Iterable[pa.RecordBatch],
    sampler: SuffixSampler,
    partition: int = 0,
    n_partitions: int = 1,
) -> Iterator[np.ndarray]:
    for batch in rebatch_by_text_bytes(batches, _TEXT_BYTES_PER_BATCH):
        texts = RaggedArray.of_bytes(batch["text"])
        yield from sampler.records(
            batch["doc_id"].to_numpy(), texts, partition, n_partitions
        )


def _batch_records(
    chunks: Iterable[np.ndarray], n_records: int
) -> Iterator[list[np.ndarray]]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= n_records:
            yield buffer
            buffer, n_buffered = [], 0
    if buffer:
        yield buffer


def _partition_run(
    run: SuffixRun, prior_spans: bytes, n_buckets: int, first_merge: int
) -> pa.RecordBatch:
    """Deduplicate a run into one front-coded run per bucket, attaching the spans found so far."""
    spans, keep_mask = run.repeats()
    records = run.records.compress(keep_mask)
    buckets = (run.sampler.routes(records) % np.uint64(n_buckets)).view(np.int64)
    bucket_ids, sizes = np.unique(buckets, return_counts=True)
    partitions = np.split(
        records.take(np.argsort(buckets, kind="stable")),
        lengths_to_offsets(sizes)[1:-1],
    )
    spans = np.frombuffer(spans.tobytes() + prior_spans, SPAN_DTYPE)
    columns = {
        "merge": (first_merge + bucket_ids).astype(np.int32),
        "suffixes": [
            SuffixRun.of_sorted(run.sampler, partition).front_coded()
            for partition in partitions
        ],
        "spans": [chunk.tobytes() for chunk in np.array_split(spans, len(bucket_ids))],
    }
    return pa.record_batch(columns)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, _TEXT_BYTES_PER_BATCH):
        data, offsets = RaggedArray.of_bytes(batch["text"])
        row_indices, starts, ends = _merge_overlapping_spans(batch["cuts"], offsets)
        n_removed = np.bincount(row_indices, ends - starts, len(batch)).astype(np.int64)
        boundaries = np.column_stack([starts, ends]) + offsets[row_indices, None]
        segment_lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        spans = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(row_indices, minlength=len(batch))).astype(
                np.int32
            ),
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": n_removed,
            "spans": spans,
            "kept": RaggedArray(
                data[keep_mask], offsets - lengths_to_offsets(n_removed)
            ).to_binary(),
        }
        yield pa.record_batch(columns)


def _merge_overlapping_spans(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each row's overlapping or adjacent spans into sorted row indices, starts and ends."""
    row_indices = pc.list_parent_indices(spans).to_numpy()
    # Leave a one-byte gap between texts so that spans from adjacent rows are not merged.
    bases = offsets[row_indices] + row_indices
    starts, ends = (bases + field.to_numpy() for field in spans.flatten().flatten())
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    is_start = starts > np.concatenate([[-1], ends])[:-1]
    first_idx = order[is_start]
    return (
        row_indices[first_idx],
        starts[is_start] - bases[first_idx],
        ends[np.roll(is_start, -1)] - bases[first_idx],
    )
