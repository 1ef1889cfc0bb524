"""Store a corpus as a single compressed stream of token ids, with an index for range reads.

The high bytes of adjacent ids vary far less than their low bytes, so each block of ids is transposed into byte
planes or bit planes, and each plane is compressed as a separate zstandard frame.

The output directory holds three Parquet tables, which Spark commits atomically on any supported file system:

- `chunks`: one file per shard of consecutive documents, and one row per chunk (about 1 MB of whole documents).
  `frames` holds the planes of the chunk's blocks, least significant first, and `frame_bounds` holds their offsets.
- `shards`: the start offset of each shard in the stream.
- `index`: each chunk's offset in its shard and in the stream, and its first and last doc_id. It is written last.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflume.llm.tasks import (
    Columns,
    lengths_to_offsets,
    select_id_and_text,
    map_batches,
)
from leadflume.llm.tokens import ID_TYPE, encode_documents, ids_to_binary
from leadflume.operators.joins import lookup_dimension

ID_BITS = 8 * ID_TYPE.itemsize

CHUNK_SCHEMA = """shard int, offset long, n_ids long, doc_ids array<long>, doc_bounds array<long>,
    block_ids int, plane_bits int, frame_bounds array<long>, frames binary"""
SHARD_SCHEMA = "shard int, shard_start long"

# Frames are already compressed and rows are large. Small row groups limit reader and writer memory usage.
CHUNK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}


@dataclass(frozen=True)
class PlaneLayout:
    """Block size in ids (a chunk's last block may be shorter) and plane width in bits (1 or 8)."""

    block_ids: int = 65536
    plane_bits: int = 8

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.block_ids < 1:
            raise ValueError("planes have 1 or 8 bits, and blocks at least one id")

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose a block of ids into one row of bytes per plane."""
        planes = ids.view(np.uint8).reshape(len(ids), -1).T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def from_planes(self, planes: np.ndarray, n_ids: int) -> np.ndarray:
        """Reconstruct a block of ids from its planes."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1, count=n_ids), axis=0, bitorder="little"
            )
        return np.stack(planes, axis=1).reshape(-1).view(ID_TYPE)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    layout: PlaneLayout = PlaneLayout(),
    level: int = 3,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the token ids in ascending `doc_id` order.

    `tokenizer_file` is a `tokenizers` JSON file and `level` is the zstandard compression level. The shard count is at
    most the number of shuffle partitions. If `path` already holds token files, the write fails without modifying them.

    A null or empty text produces only `end_id`. Null doc_ids sort first; rows with duplicate doc_ids are all stored,
    ordered by text hash. Even a very long text is tokenized by a single task. Other columns are dropped, and empty
    input produces files with no token ids.
    """
    spark = docs.sparkSession
    sort_keys = ["doc_id", "tie_break"]
    texts_df = select_id_and_text(docs).withColumn("tie_break", F.xxhash64("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    compress = partial(
        _encode_and_compress_chunks,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        end_id,
        layout,
        level,
    )
    map_batches(sorted_df, compress, CHUNK_SCHEMA).write.options(
        **CHUNK_FILE_OPTIONS
    ).parquet(f"{path}/chunks")

    shard_sizes = (
        spark.read.schema(CHUNK_SCHEMA)
        .parquet(f"{path}/chunks")
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )

    doc_range = ["doc_ids[0] AS first_doc_id", "element_at(doc_ids, -1) AS last_doc_id"]
    _read_chunks(spark, path).selectExpr(
        "shard", "offset", "start", "n_ids", *doc_range
    ).write.parquet(f"{path}/index")


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each chunk's `shard`, `offset` (in shard), `start` (in stream), `n_ids`, `first_doc_id`, `last_doc_id`."""
    return spark.read.parquet(f"{path}/index")


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read all documents as `doc_id`, `start` (stream offset), `n_tokens` and `ids` (little-endian 32-bit integers).

    Frames are checksummed, so a corrupt file fails the job instead of returning incorrect ids.
    """
    return map_batches(
        _read_chunks(spark, path),
        _decompress_documents,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at stream offsets `[start, stop)`, as one (`start`, `ids`) row per overlapping chunk.

    The index is used to prune row groups, and only blocks that overlap the range are decompressed.
    """
    overlaps_range = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_ids"), F.lit(stop)
    )
    min_max_exprs = [
        agg_func(name) for name in ("shard", "offset") for agg_func in (F.min, F.max)
    ]
    min_shard, max_shard, min_offset, max_offset = (
        read_chunk_index(spark, path).where(overlaps_range).agg(*min_max_exprs).first()
    )
    pushdown_filter = F.col("shard").between(min_shard, max_shard) & F.col(
        "offset"
    ).between(min_offset, max_offset)
    chunks = _read_chunks(spark, path).where(pushdown_filter & overlaps_range)
    return map_batches(
        chunks, partial(_decompress_ranges, start, stop), "start long, ids binary"
    )


def _read_chunks(spark: SparkSession, path: str) -> DataFrame:
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(f"{path}/chunks")
    joined_df = lookup_dimension(
        chunks, spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards"), "shard"
    )
    return joined_df.withColumn("start", F.col("shard_start") + F.col("offset"))


def _encode_and_compress_chunks(
    tokenizer: str,
    end_id: int,
    layout: PlaneLayout,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    offset = 0
    for doc_ids, ids, doc_offsets in encode_documents(batches, tokenizer, end_id):
        blocks = np.split(ids, range(layout.block_ids, len(ids), layout.block_ids))
        frames = [
            compressor.compress(plane)
            for block in blocks
            for plane in layout.to_planes(block)
        ]
        chunk = {
            "shard": TaskContext.get().partitionId(),
            "offset": offset,
            "n_ids": len(ids),
            "doc_ids": doc_ids.to_pylist(),
            "doc_bounds": doc_offsets,
            "block_ids": layout.block_ids,
            "plane_bits": layout.plane_bits,
            "frame_bounds": lengths_to_offsets([len(frame) for frame in frames]),
            "frames": b"".join(frames),
        }
        yield {name: [value] for name, value in chunk.items()}
        offset += len(ids)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_idx in range(batch.num_rows):
            yield from batch.slice(row_idx, 1).to_pylist()


def _decompress_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in _iter_chunks(batches):
        doc_offsets = np.array(chunk["doc_bounds"])
        yield {
            "doc_id": chunk["doc_ids"],
            "start": chunk["start"] + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids": ids_to_binary(
                _decompress_chunk(chunk, 0, chunk["n_ids"]), doc_offsets
            ),
        }


def _decompress_ranges(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for chunk in _iter_chunks(batches):
        local_start = max(start - chunk["start"], 0)
        local_stop = min(stop - chunk["start"], chunk["n_ids"])
        yield {
            "start": [chunk["start"] + local_start],
            "ids": [_decompress_chunk(chunk, local_start, local_stop).tobytes()],
        }


def _decompress_chunk(chunk: dict, start: int, stop: int) -> np.ndarray:
    """Decompress the token ids at chunk-relative offsets `[start, stop)`."""
    layout = PlaneLayout(chunk["block_ids"], chunk["plane_bits"])
    decompressor = zstandard.ZstdDecompressor()
    block_size = layout.block_ids
    n_planes = ID_BITS // layout.plane_bits
    blocks = []
    for block_idx in range(start // block_size, (stop - 1) // block_size + 1):
        offsets = chunk["frame_bounds"][
            block_idx * n_planes : (block_idx + 1) * n_planes + 1
        ]
        data = b"".join(
            decompressor.decompress(chunk["frames"][a:b])
            for a, b in zip(offsets, offsets[1:])
        )
        planes = np.frombuffer(data, np.uint8).reshape(n_planes, -1)
        blocks.append(
            layout.from_planes(
                planes, min(block_size, chunk["n_ids"] - block_idx * block_size)
            )
        )
    return np.concatenate(blocks)[start % block_size :][: stop - start]
