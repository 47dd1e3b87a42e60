"""Stores a corpus as binary files of token ids, with random access to individual tokens.

A store is a directory. ``segments/`` holds the files, each a sequence of complete documents::

    "TOKDAC01", i64 document count, i64[] document ids, i64[] start offsets plus the end offset,
    then all token ids as directly addressable codes

``manifest/`` is a Parquet table listing each file and its offset in the corpus. Spark commits it
after the files are written, so orphaned files from failed or retried tasks are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import cached_property
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence

from trailmood.filesystem import HadoopPath
from trailmood.functions.columns import long_array
from trailmood.llm.addressable_codes import AddressableCodes, encode
from trailmood.llm.batches import RaggedArray, rebatch_by_text_bytes
from trailmood.llm.corpus import store
from trailmood.llm.paged_files import PagedFile, Source, read_items
from trailmood.llm.ranges import compute_partition_offsets, sort_texts_by_id
from trailmood.llm.tokenizer import TextEncoder, BroadcastWrapper
from trailmood.primitives.joins import join_lookup
from trailmood.settings import n_tasks

_MAGIC = b"TOKDAC01"
_MANIFEST_SCHEMA = (
    "file string, start bigint, n_tokens bigint, "
    "first_doc_id bigint, last_doc_id bigint, part bigint"
)
_TOKENS_PER_READ = 1 << 16
_TOKENS_PER_PAGE = 1 << 22


def write_token_store(
    docs: DataFrame,
    path: str,
    *,
    end_id: int,
    tokenizer_path: str | None = None,
    segment_bytes: int = 16 << 20,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write the ids to ``path`` in ``doc_id`` order.

    ``path`` must be new or empty, on a file system writable by both Spark and PyArrow. Each segment
    covers about ``segment_bytes`` of text and never splits a document. Null or empty texts encode
    to just ``end_id``. Rows with a null ``doc_id`` are dropped and the rest are deduplicated on it.
    Texts are never truncated, other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    if HadoopPath(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    segment_dir = _segment_folder(spark, path)
    encoder = spark.sparkContext.broadcast(
        BroadcastWrapper(TextEncoder(tokenizer_path))
    )
    HadoopPath(spark, f"{path}/segments").make_folder()
    _validate_executor_access(spark, segment_dir)

    def write_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        for segment_idx, batch in enumerate(
            rebatch_by_text_bytes(batches, segment_bytes * 5 // 4)
        ):
            doc_ids = batch["doc_id"].to_numpy()
            tokens = encoder.value.encode(batch["text"], end_id)
            filename = f"{partition_id:05}-{segment_idx:05}-{uuid.uuid4().hex[:8]}.dac"
            Segment.write(f"{segment_dir}/{filename}", doc_ids, tokens)
            entry = {"file": filename, "start": start, "n_tokens": len(tokens.values)}
            entry |= {
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
                "part": partition_id,
            }
            yield pa.RecordBatch.from_pylist([entry])
            start += len(tokens.values)

    manifest = sort_texts_by_id(docs, segment_bytes).mapInArrow(
        write_segments, _MANIFEST_SCHEMA
    )
    manifest = store(manifest, "segments")
    partition_offset = long_array(
        compute_partition_offsets(manifest, "part", F.sum("n_tokens"))
    )[col("part")]
    manifest.withColumn("start", partition_offset + col("start")).write.parquet(
        f"{path}/manifest"
    )
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a store created by ``write_token_store``."""

    def __init__(self, spark: SparkSession, path: str):
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
        self._folder = _segment_folder(spark, path)

    def documents(self) -> DataFrame:
        """Return ``doc_id``, corpus offset ``start``, ``n_tokens`` and ``ids`` (little-endian u32)."""
        segment_dir = self._folder

        def read_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                segment = Segment(f"{segment_dir}/{entry['file']}", whole=True)
                columns = {
                    "doc_id": segment.doc_ids,
                    "start": entry["start"] + segment.offsets[:-1],
                    "n_tokens": np.diff(segment.offsets),
                    "ids": RaggedArray(
                        segment.read(0, len(segment.codes)), segment.offsets
                    ).to_binary(),
                }
                yield pa.record_batch(columns)

        files = self.manifest.repartition(n_tasks(self.manifest.sparkSession), "file")
        return files.mapInArrow(
            read_segments, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return each row's ``position`` and ``token_id``, dropping positions outside the corpus."""
        segment_dir = self._folder

        def lookup_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                requests = pa.table(batch).group_by(["file", "start"])
                requests = requests.aggregate([("position", "list")])
                for filename, start, position_list in zip(
                    *requests.select(["file", "start", "position_list"])
                ):
                    codes = Segment(f"{segment_dir}/{filename}").codes
                    ids = codes.take(
                        position_list.values.to_numpy() - start.as_py()
                    ).astype(np.int64)
                    yield pa.record_batch(
                        {"position": position_list.values, "token_id": ids}
                    )

        start = col("start")
        position = col("position").cast("bigint")
        last_position = start + col("n_tokens") - 1
        pages = sequence(
            floor(start / _TOKENS_PER_PAGE), floor(last_position / _TOKENS_PER_PAGE)
        )
        requests = positions.select(
            position.alias("position"), floor(position / _TOKENS_PER_PAGE).alias("page")
        )
        matched = join_lookup(
            requests, self.manifest.withColumn("page", explode(pages)), ["page"]
        )
        matched = matched.filter(position.between(start, last_position)).select(
            "file", "start", "position"
        )
        by_file = matched.hint("rebalance", "file").sortWithinPartitions("position")
        return by_file.mapInArrow(lookup_tokens, "position bigint, token_id bigint")


class Segment:
    """A single segment file. It does not need Spark, so a training data loader can also open it.

    Local files are memory-mapped. Remote files use range reads of a few pages per token, unless
    ``whole`` is set, which fetches the entire file in one request.
    """

    def __init__(self, file: str | pa.NativeFile, *, whole: bool = False):
        self._source = _open_source(file, whole)
        if read_items(self._source, 0, "u1", 8).tobytes() != _MAGIC:
            raise ValueError(f"{file} is not a segment of a token store")
        self._n_docs = int(read_items(self._source, 8, "<i8", 1)[0])
        self.codes = AddressableCodes(self._source, 24 + 16 * self._n_docs)

    @cached_property
    def doc_ids(self) -> np.ndarray:
        """The ids of the documents in this segment."""
        return read_items(self._source, 16, "<i8", self._n_docs)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The token offset of each document in this segment, followed by the end offset."""
        return read_items(self._source, 16 + 8 * self._n_docs, "<i8", self._n_docs + 1)

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the segment-relative range ``[start, end)``."""
        ids = np.empty(end - start, "<u4")
        for chunk_start in range(start, end, _TOKENS_PER_READ):
            chunk_end = min(chunk_start + _TOKENS_PER_READ, end)
            ids[chunk_start - start : chunk_end - start] = self.codes.take(
                np.arange(chunk_start, chunk_end)
            )
        return ids

    @staticmethod
    def write(uri: str, doc_ids: np.ndarray, tokens: RaggedArray) -> None:
        """Write document ids and their tokens to a new segment file."""
        index = np.concatenate([[len(doc_ids)], doc_ids, tokens.offsets]).astype("<i8")
        filesystem, path = fs.FileSystem.from_uri(uri)
        with filesystem.open_output_stream(path, compression=None) as file:
            file.write(_MAGIC + index.tobytes() + encode(tokens.values))


def _open_source(file: str | pa.NativeFile, whole: bool) -> Source:
    if isinstance(file, str):
        filesystem, path = fs.FileSystem.from_uri(file)
        opener = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        file = opener(path)
    if whole or isinstance(file, pa.MemoryMappedFile):
        with file:
            return memoryview(file.read_buffer())
    return PagedFile(file)


def _validate_executor_access(spark: SparkSession, segment_dir: str) -> None:
    """Fail fast if an executor cannot access the directory; PyArrow ignores the Hadoop config."""

    def check_access(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = fs.FileSystem.from_uri(segment_dir)
        if filesystem.get_file_info(path).type != fs.FileType.Directory:
            raise FileNotFoundError(
                f"PyArrow on the executors cannot reach {segment_dir}"
            )
        return batches

    spark.range(1, numPartitions=1).mapInArrow(check_access, "id bigint").collect()


def _segment_folder(spark: SparkSession, path: str) -> str:
    return quote(HadoopPath(spark, f"{path}/segments").uri(), safe=":/@").replace(
        "s3a:", "s3:", 1
    )
