"""Store tokenized documents as one long array of ids with compact document boundaries.

A table of tokens is a sequence of segments in doc_id order. Each segment is a block of bytes:

* a header: magic, bytes per id, low bits, documents, ids
* the documents' ends, Elias-Fano encoded: of each end the low bits as they are, the high bits
  as a bitmap in which the i-th set bit stands at place ``high + i``
* for every 256th document the place of its set bit, so that any end is found by reading a
  small piece of the bitmap
* the ids, two bytes each if the vocabulary allows it, else four

Boundaries take about two bits a document more than the low bits, instead of eight bytes.
Segments are rows of a Parquet folder, so they can be in any store that Spark reaches.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kobo.llm.text import documents
from kobo.llm.tokens import encoder, tokenizer_text
from kobo.session import run_id, ship_package, work_folder

HEADER = struct.Struct("<4sBBxxQQ")
MAGIC = b"KTS1"
#: A select sample stands for so many documents.
SAMPLE = 256
#: A segment is closed once it holds so many ids.
SEGMENT_IDS = 1 << 20


def _low_bits(count: int, total: int) -> int:
    return max(0, (total // count).bit_length() - 1) if count else 0


def pack_segment(documents_ids: list[bytes]) -> bytes:
    """A segment of documents, each given as little-endian unsigned 32-bit ids."""
    ids = np.frombuffer(b"".join(documents_ids), "<u4")
    ends = np.cumsum([len(d) // 4 for d in documents_ids], dtype=np.uint64)
    low = _low_bits(len(ends), len(ids))
    bits = (ends[:, None] >> np.arange(low, dtype=np.uint64)) & np.uint64(1)
    places = (ends >> np.uint64(low)) + np.arange(len(ends), dtype=np.uint64)
    bitmap = np.zeros(int(places[-1]) + 1 if len(places) else 0, np.uint8)
    bitmap[places.astype(np.int64)] = 1
    width = 2 if not len(ids) or int(ids.max()) < 1 << 16 else 4
    return b"".join([
        HEADER.pack(MAGIC, width, low, len(ends), len(ids)), np.packbits(bits.astype(np.uint8), bitorder="little").tobytes(),
        places[::SAMPLE].astype("<u8").tobytes(), struct.pack("<Q", (len(bitmap) + 7) // 8),
        np.packbits(bitmap, bitorder="little").tobytes(), ids.astype(f"<u{width}").tobytes()])


class Segment:
    """Reads a segment; ``segment[i]`` is the i-th document's ids."""

    def __init__(self, data: bytes):
        magic, width, self.low, self.count, total = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a token segment")
        at = HEADER.size
        self._lows = np.frombuffer(data, np.uint8, (self.count * self.low + 7) // 8, at)
        at += len(self._lows)
        self._samples = np.frombuffer(data, "<u8", -(-self.count // SAMPLE), at)
        at += self._samples.nbytes
        (size,) = struct.unpack_from("<Q", data, at)
        self._bitmap = np.frombuffer(data, np.uint8, size, at + 8)
        self.ids = np.frombuffer(data, f"<u{width}", total, at + 8 + size)

    def _lows_of(self, begin: int, end: int) -> np.ndarray:
        first = begin * self.low
        piece = np.unpackbits(self._lows[first // 8:-(-end * self.low // 8)], bitorder="little")
        piece = piece[first % 8:first % 8 + (end - begin) * self.low].reshape(end - begin, self.low)
        return piece.astype(np.int64) @ (1 << np.arange(self.low, dtype=np.int64))

    def end(self, i: int) -> int:
        """Where document i ends: its sample, then the set bits after it."""
        place, left = int(self._samples[i // SAMPLE]), i % SAMPLE
        byte, width = place // 8, 64
        while True:
            bits = np.unpackbits(self._bitmap[byte:byte + width], bitorder="little")
            ones = np.flatnonzero(bits[place - 8 * byte:])
            if len(ones) > left:
                return ((place + int(ones[left]) - i) << self.low) + int(self._lows_of(i, i + 1)[0])
            width *= 4

    def ends(self) -> np.ndarray:
        """All ends at once."""
        places = np.flatnonzero(np.unpackbits(self._bitmap, bitorder="little"))[:self.count]
        return ((places - np.arange(self.count)) << self.low) + self._lows_of(0, self.count)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.ids[self.end(i - 1) if i else 0:self.end(i)]


def write_tokens(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None) -> None:
    """Encodes ``docs`` (doc_id, text) and writes their ids to ``path`` in doc_id order.

    Every document ends with ``end_id``; a null text is just that. Null doc_ids come first.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spec = spark.sparkContext.broadcast(tokenizer_text(tokenizer))
    closing = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        names, texts, held = [], [], 0

        def closed() -> pa.RecordBatch:
            nonlocal names, texts, held, before
            row = pa.RecordBatch.from_pylist(
                [{"part": part, "before": before, "n_ids": held, "doc_ids": names, "segment": pack_segment(texts)}],
                pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
                           ("doc_ids", pa.list_(pa.int64())), ("segment", pa.binary())]))
            names, texts, held, before = [], [], 0, before + held
            return row

        for batch in batches:
            for name, ids in zip(batch.column("doc_id").to_pylist(), encoder(spec.value).encode(batch.column("text"))):
                names.append(name)
                texts.append(ids + closing)
                held += len(ids) // 4 + 1
                if held >= SEGMENT_IDS:
                    yield closed()
        if names:
            yield closed()

    # The row number lets rows of one doc_id spread over ranges.
    placed = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row"))
    ordered = placed.repartitionByRange("doc_id", "_row").sortWithinPartitions("doc_id", "_row").select("doc_id", "text")
    ordered.mapInArrow(segments, "part int, before long, n_ids long, doc_ids array<long>, segment binary") \
        .write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): each document's ids and how many stand before them."""
    ship_package(spark)
    stored = spark.read.parquet(path)
    upto = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each written partition, however many documents there are.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("earlier"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = Segment(batch.column("segment")[row].as_py())
                ends = segment.ends()
                starts = np.concatenate([[0], ends[:-1]])
                ids = segment.ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[row].values, pa.array(starts + batch.column("start")[row].as_py()),
                     pa.array(ends - starts), pa.array([ids[4 * a:4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return stored.join(F.broadcast(parts), "part") \
        .select("doc_ids", "segment", (F.col("before") + F.col("earlier")).alias("start")) \
        .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents as tokens and reads back where each lies, with a checksum."""
    path = work_folder(spark, "llm", f"tokens-{run_id()}")
    write_tokens(documents(spark, tables), path, end_id=1)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
