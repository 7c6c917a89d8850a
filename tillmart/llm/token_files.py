"""Read and write binary files of Simple-8b encoded token ids with Spark.

A file is a sequence of frames, each holding whole documents. A frame consists of little-endian
64-bit words, so a file can be memory-mapped and any block decoded in place:

    MAGIC
    range_no, token offset within that range, document, block and word counts, crc32 of the body
    per document: its doc_id;  per document: 1 if doc_id is null;  documents + 1 token offsets
    blocks + 1 word offsets
    the Simple-8b words
    TRAILER

Files are written with Spark's text sink, the only one that writes raw bytes under Spark's commit
protocol. This makes task retries safe on any file system, at the cost of a ``.txt`` extension.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillmart.llm import batches, simple8b
from tillmart.llm.ranges import range_partition_and_sort, sum_preceding_ranges
from tillmart.llm.tokens import Vocabulary
from tillmart.sources.scratch import materialize

MAGIC, TRAILER = b"S8BIDS01", b"S8BIDEND"
FRAMES_PER_FILE = 8
_HEADER_WORDS = 7


@dataclass(frozen=True)
class Frame:
    """Block-encoded token ids of consecutive documents, delimited by ``doc_offsets``."""

    range_no: int
    ids_before: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    words: np.ndarray
    block_offsets: np.ndarray

    def ids(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return the token ids in ``[start, end)``, decoding only the blocks that contain them."""
        total = int(self.doc_offsets[-1])
        block_size = simple8b.BLOCK_IDS
        end = total if end is None else end
        start_block = start // block_size
        end_block = -(-end // block_size)
        count = min(total, end_block * block_size) - start_block * block_size
        ids = simple8b.decode(
            self.words, self.block_offsets[start_block : end_block + 1], count
        )
        return ids[start - start_block * block_size : end - start_block * block_size]

    def to_bytes(self) -> bytes:
        """Serialize the frame, excluding its trailer."""
        null_mask = self.doc_ids.is_null().to_numpy(zero_copy_only=False)
        doc_ids = self.doc_ids.fill_null(0).to_numpy()
        index = [doc_ids, null_mask, self.doc_offsets, self.block_offsets]
        body = (
            np.concatenate(index).astype("<i8").tobytes()
            + self.words.astype("<u8").tobytes()
        )
        sizes = [len(self.doc_ids), len(self.block_offsets) - 1, len(self.words)]
        header = np.array(
            [self.range_no, self.ids_before, *sizes, zlib.crc32(body)], "<i8"
        )
        return MAGIC + header.tobytes() + body


def iter_frames(content) -> Iterator[Frame]:
    """Yield the frames in a file's bytes. Raise ``ValueError`` if it is corrupt or truncated."""
    remaining = np.frombuffer(content, "<i8")
    while len(remaining):
        if remaining[:1].tobytes() != MAGIC:
            raise ValueError("this is not a file of token ids")
        range_no, ids_before, num_docs, num_blocks, num_words, checksum = remaining[
            1:_HEADER_WORDS
        ].tolist()
        bounds = np.cumsum(
            [num_docs, num_docs, num_docs + 1, num_blocks + 1, num_words]
        )
        body, trailer, remaining = np.split(
            remaining[_HEADER_WORDS:], [bounds[-1], bounds[-1] + 1]
        )
        if trailer.tobytes() != TRAILER or zlib.crc32(body) != checksum:
            raise ValueError("a frame of token ids is damaged")
        doc_ids, null_mask, doc_offsets, block_offsets, words = np.split(
            body, bounds[:-1]
        )
        doc_ids = pa.array(doc_ids, mask=null_mask.astype(bool))
        yield Frame(
            range_no, ids_before, doc_ids, doc_offsets, words.view("<u8"), block_offsets
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    frames_per_file: int = FRAMES_PER_FILE,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write to a new folder in ``doc_id`` order.

    A null or empty text is encoded as just ``end_id``. No rows are dropped: null ``doc_id`` values
    sort first, and ties are broken by text hash. Empty input produces no frames.
    """

    def encode_frames(input_batches: batches.Batches) -> batches.Batches:
        range_no = TaskContext.get().partitionId()
        ids_before = 0
        for batch in batches.slice_text_batches(input_batches):
            ids, offsets = vocabulary.encode(batch["text"], end_id)
            frame = Frame(
                range_no, ids_before, batch["doc_id"], offsets, *simple8b.encode(ids)
            )
            yield pa.record_batch({"frame": [frame.to_bytes()]})
            ids_before += len(ids)

    sanitized_docs = docs.select(col("doc_id").cast("long"), batches.sanitize_text())
    sorted_docs = range_partition_and_sort(sanitized_docs, ["doc_id", xxhash64("text")])
    frames = batches.map_batches(sorted_docs, encode_frames, "frame binary")
    writer = frames.select(col("frame").cast("string")).write
    writer.option("maxRecordsPerFile", frames_per_file).text(
        folder, "none", TRAILER.decode()
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``n_tokens`` and little-endian 32-bit ``ids``.

    ``range_no`` and ``range_start`` locate the document in the token stream;
    ``with_stream_offsets`` combines them into a global offset.
    """

    def decode_frames(file_batches: batches.Batches) -> batches.Batches:
        for content in (
            content for batch in file_batches for content in batch["content"]
        ):
            for frame in iter_frames(content.as_buffer()):
                yield pa.record_batch(
                    {
                        "doc_id": frame.doc_ids,
                        "range_no": np.full(
                            len(frame.doc_ids), frame.range_no, np.int32
                        ),
                        "range_start": frame.ids_before + frame.doc_offsets[:-1],
                        "n_tokens": np.diff(frame.doc_offsets),
                        "ids": batches.to_binary_array(frame.ids(), frame.doc_offsets),
                    }
                )

    contents = spark.read.format("binaryFile").load(folder).select("content")
    schema = "doc_id long, range_no int, range_start long, n_tokens long, ids binary"
    return batches.map_batches(contents, decode_frames, schema)


def with_stream_offsets(docs: DataFrame) -> DataFrame:
    """Add ``start``, the global token offset, to the full output of ``read_token_files``.

    The input is materialized, so drop or hash the ``ids`` column first.
    """
    docs = materialize(docs, "token-index")
    start = sum_preceding_ranges(docs, F.sum("n_tokens")) + col("range_start")
    return docs.withColumn("start", start).drop("range_no", "range_start")
