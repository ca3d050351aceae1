"""Pack documents into training sequences of fixed length, nearly without gaps.

Only the number of pieces of each length matters for the packing, and there are no more
lengths than tokens in a sequence. So the packing is planned on that small table:

1. Linear grouping: large pieces, longest first, are cut into groups of equal cardinality and
   rounded up to the longest of their group, which leaves few sizes.
2. For the largest size left, the combination of sizes that fills a sequence best is found
   exactly and used as often as the counts allow, until all groups are used up.
3. Actual pieces take the places of the rounded sizes.
4. Small pieces go where they fit best into what is left.

The plan says which places exist for each length. The pieces of a length are numbered, in
parallel, and take the places in that order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kobo.llm.text import documents, stored
from kobo.llm.tokens import encoder, id_bytes, tokenizer_text
from kobo.session import ship_package

SEQUENCE_TOKENS = 2048
#: Groups of equal cardinality; pieces up to a 16th of a sequence are small.
GROUPS, SMALL = 256, 16

_PIECE = "doc_id long, piece int, start long, length int, ids binary, part int, place long"
#: Lengths in a sequence, and how many sequences look like this.
Pattern = tuple[tuple[int, ...], int]


def _groups(counts: dict[int, int]) -> list[tuple[int, list[list[int]]]]:
    """(rounded size, its [length, count] runs, longest first), of about equal cardinality."""
    share = max(1, -(-sum(counts.values()) // GROUPS))
    groups: list[tuple[int, list[list[int]]]] = []
    free = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            # What a length has beyond its group starts groups of its own, in which nothing is rounded.
            if not free:
                groups.append((length, []))
                free = max(share, left)
            took = min(left, free)
            groups[-1][1].append([length, took])
            left, free = left - took, free - took
    return groups


def _best_filling(sizes: list[int], counts: list[int], room: int) -> dict[int, int]:
    """{index: copies} of the sizes whose sum comes closest to ``room`` without exceeding it."""
    mask = (1 << (room + 1)) - 1
    sums, steps = 1, []
    for i, (size, count) in enumerate(zip(sizes, counts)):
        if size > room:
            continue
        for _ in range(min(count, room // size)):
            steps.append((i, size, sums))
            sums |= (sums << size) & mask
        if sums >> room & 1:
            break
    at, used = sums.bit_length() - 1, defaultdict(int)
    for i, size, before in reversed(steps):
        if not before >> at & 1:
            used[i] += 1
            at -= size
    return used


def _large_patterns(counts: dict[int, int], capacity: int) -> list[Pattern]:
    groups = _groups(counts)
    sizes, left = [g[0] for g in groups], [sum(c for _, c in g[1]) for g in groups]
    patterns = []
    for i in range(len(groups)):
        while left[i]:
            left[i] -= 1
            used = _best_filling(sizes[i:], left[i:], capacity - sizes[i])
            left[i] += 1
            used[0] += 1
            times = min(left[i + j] // n for j, n in used.items())
            places = []
            for j, n in used.items():
                left[i + j] -= n * times
                places += [_take(groups[i + j][1], times) for _ in range(n)]
            patterns += _aligned(places)
    return patterns


def _take(runs: list[list[int]], count: int) -> list[list[int]]:
    """The first ``count`` actual lengths of a group, as [length, count] runs."""
    taken = []
    while count:
        n = min(count, runs[0][1])
        taken.append([runs[0][0], n])
        runs[0][1] -= n
        count -= n
        if not runs[0][1]:
            runs.pop(0)
    return taken


def _aligned(places: list[list[list[int]]]) -> Iterator[Pattern]:
    """Patterns of actual lengths, from the runs of lengths that fill each place."""
    while places[0]:
        n = min(runs[0][1] for runs in places)
        yield tuple(runs[0][0] for runs in places), n
        for runs in places:
            runs[0][1] -= n
            if not runs[0][1]:
                runs.pop(0)


def plan_packing(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Pattern]:
    """Patterns that hold every piece of the given {length: count} once."""
    small = capacity // SMALL
    rooms: dict[int, list[Pattern]] = defaultdict(list)
    for lengths, n in _large_patterns({k: c for k, c in counts.items() if k > small}, capacity):
        rooms[capacity - sum(lengths)].append((lengths, n))
    for length in sorted((k for k in counts if k <= small), reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, p in rooms.items() if p and r >= length), default=None)
            lengths, n = rooms[room].pop() if room is not None else ((), left)
            each = min((capacity if room is None else room) // length, left)
            full = min(n, left // each)
            lengths_after = lengths + (length,) * each
            rooms[capacity - sum(lengths_after)].append((lengths_after, full))
            if n > full and lengths:
                rooms[room].append((lengths, n - full))
            left -= full * each
    return [p for same in rooms.values() for p in same]


def token_pieces(docs: DataFrame, end_id: int, capacity: int = SEQUENCE_TOKENS,
                 tokenizer: str | None = None, width: int = 4) -> DataFrame:
    """The tokens of ``docs`` (doc_id, text) in pieces of at most ``capacity``, stored.

    ``ids`` are little-endian unsigned integers of ``width`` bytes and end with ``end_id``.
    ``part`` and ``place`` number the pieces of each length within their task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spec = spark.sparkContext.broadcast(tokenizer_text(tokenizer))
    closing = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            columns = [[] for _ in range(7)]
            for name, ids in zip(batch.column("doc_id").to_pylist(), encoder(spec.value).encode(batch.column("text"))):
                ids += closing
                if width < 4:
                    ids = np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()
                for piece, at in enumerate(range(0, len(ids), width * capacity)):
                    data = ids[at:at + width * capacity]
                    length = len(data) // width
                    for column, value in zip(columns, (name, piece, at // width, length, data, part, seen[length])):
                        column.append(value)
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids", "part", "place"])

    return stored(docs.select("doc_id", "text").mapInArrow(cut, _PIECE), "pieces", compression="zstd")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds sequence_id and offset to stored pieces, and drops part and place."""
    spark = pieces.sparkSession
    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    # At most one row for each length.
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places, used, sequence = [], defaultdict(int), 0
    for lengths, n in plan_packing(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, used[length], used[length] + n, sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    plan = spark.createDataFrame(places, "of int, low long, high long, first long, offset long")

    upto = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_part.select("part", "length", F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("earlier"))
    number = F.col("place") + F.col("earlier")
    # The plan's size depends on the sequence length, not on the data, so it can be broadcast.
    return pieces.join(earlier, ["part", "length"]).withColumn("_n", number).join(
        F.broadcast(plan), (F.col("length") == F.col("of")) & (F.col("_n") >= F.col("low")) & (F.col("_n") < F.col("high"))) \
        .withColumn("sequence_id", F.col("first") + F.col("_n") - F.col("low")) \
        .select(*[c for c in pieces.columns if c not in ("part", "place")], "sequence_id", "offset")


def packed_sequences(docs: DataFrame, end_id: int = 0, capacity: int = SEQUENCE_TOKENS,
                     tokenizer: str | None = None) -> DataFrame:
    """(sequence_id, n_tokens, ids, pieces): sequences ready for training.

    ``ids`` are little-endian unsigned integers of two bytes, or of four where the tokenizer or
    ``end_id`` needs them; ``pieces`` tells which part of which document lies where. A null text
    is an empty document: its end id alone. Repeated rows are packed each for itself.
    """
    width = id_bytes(tokenizer_text(tokenizer), end_id)
    placed = pack(token_pieces(docs, end_id, capacity, tokenizer, width), capacity)
    row = F.struct("offset", "length", "doc_id", "piece", "start", "ids")
    joined = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))
    ids = F.aggregate("rows", F.lit(b""), lambda all_, r: F.concat(all_, r["ids"]))
    return joined.select(
        "sequence_id", F.aggregate("rows", F.lit(0), lambda n, r: n + r["length"]).alias("n_tokens"), ids.alias("ids"),
        F.transform("rows", lambda r: F.struct(*[r[c].alias(c) for c in ("doc_id", "piece", "start", "length", "offset")])).alias("pieces"))


def document_packing(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    pieces = token_pieces(documents(spark, tables), end_id=0)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")
