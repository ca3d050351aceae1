"""Find near-duplicate documents by their shingles.

A document is the set of its five-word shingles. Its SetSketch registers hold truncated minima
of that set on an exponential scale: two documents agree in a register about as often as their
sets overlap, and the registers of a union are the larger ones of each pair (Ertl, "SetSketch:
Filling the Gap between MinHash and HyperLogLog", 2021).

1. Texts with equal sets become one class, which its smallest doc_id stands for.
2. Registers are hashed in bands. Classes that share a band are candidates, and candidates
   joined by shared bands form a candidate group; similar classes are never in two groups.
3. Within a group, pairs whose registers make the wanted similarity likely are compared on
   their full sets, unless links found before already join them. A large group is cut into
   blocks and every pair of blocks is a task, so no task holds more than two blocks. Loosely
   similar texts can chain into a group of very many blocks; such a group is taken band by
   band instead, and only classes that share a band meet.
4. Verified links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.llm.text import documents, stored
from kobo.llm.word_hashes import hash_words, mix, pieces
from kobo.operators.graph import connected_components
from kobo.session import ship_package

SHINGLE = 5
REGISTERS = 500
#: Bands are as wide as they can be while fewer pairs of the wanted similarity share none.
MISSED = 2e-5
#: Neighbouring steps of the register scale are this factor apart.
BASE = 1.001
#: Standard errors by which an estimate may fall short before a pair is ruled out.
SLACK = 5.0
#: Documents, and shingles, that a block holds about.
BLOCK_DOCS, BLOCK_SHINGLES = 1000, 4_000_000

_ORDER = mix(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)
_HASHERS = (mix(np.arange(1000, 1000 + REGISTERS, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's shingles. Fewer than five words make one shingle."""
    for begin, end in pieces(texts):
        words = hash_words(texts.slice(begin, end - begin))
        h = words.hashes
        n = max(0, len(h) - SHINGLE + 1)
        windows = np.zeros(n, np.uint64)
        for k in range(SHINGLE):
            windows += h[k:k + n] * _ORDER[k]
        windows = mix(windows)
        for first, last in zip(words.first[:-1], words.first[1:]):
            if last - first >= SHINGLE:
                yield np.unique(windows[first:last - SHINGLE + 1])
            elif last > first:
                short = h[first:last] * _ORDER[:last - first]
                yield mix(np.add.reduce(short, keepdims=True) + np.uint64(last - first))
            else:
                yield np.zeros(0, np.uint64)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch registers of a set that isn't empty."""
    halves = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for k in range(0, len(halves), 2048):
        np.minimum(least, (halves[None, k:k + 2048] * _HASHERS[:, None]).min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 2**16 - 1).astype(np.uint16)


def likely_similarity(own: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of one set with others.

    It weighs how often registers are equal, larger and smaller against the sets' known sizes.
    """
    equal = (others == own).sum(axis=1)
    more = (own > others).sum(axis=1)
    u = size / (size + sizes)
    v = 1 - u
    s = u**2 * (equal + (REGISTERS - equal - more)) + v**2 * (equal + more)
    return (s - np.sqrt(np.maximum(0, s**2 - 4 * REGISTERS * equal * (u * v)**2))) / (2 * REGISTERS * u * v)


def band_width(percent: int) -> int:
    """Registers in a band for a similarity: 10 for 85 percent, 8 for 80."""
    return max(r for r in range(1, 40) if r == 1 or (1 - (percent / 100)**r)**(REGISTERS // r) <= MISSED)


@cache
def _band_factors(width: int) -> tuple[np.ndarray, np.ndarray]:
    return (mix(np.arange(50, 50 + width, dtype=np.uint64)) | np.uint64(1),
            mix(np.arange(900, 900 + REGISTERS // width, dtype=np.uint64)))


def band_hashes(parts: np.ndarray, width: int) -> np.ndarray:
    """One hash for each band of ``width`` registers; equal bands at different places differ."""
    multipliers, place = _band_factors(width)
    rows = parts[:len(place) * width].reshape(len(place), width).astype(np.uint64)
    return mix((rows * multipliers).sum(axis=1, dtype=np.uint64) + place).view(np.int64)


_SKETCH = "doc_id long, n_shingles long, s1 long, s2 long, bands array<long>"


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    count = REGISTERS // width
    for batch in batches:
        sizes, sums, bands = [], [], []
        for shingles in shingle_sets(batch.column("text")):
            sizes.append(len(shingles))
            sums.append((np.add.reduce(shingles), np.add.reduce(mix(shingles))))
            if len(shingles):
                bands.append(band_hashes(registers(shingles), width))
        pair = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
        ends = np.cumsum([0] + [count * (n > 0) for n in sizes]).astype(np.int32)
        values = np.concatenate(bands) if bands else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(pair[:, 0].copy()), pa.array(pair[:, 1].copy()),
             pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
            names=["doc_id", "n_shingles", "s1", "s2", "bands"])


def _links(percent: int):
    def links(group: pa.Table) -> pa.Table:
        """Links that join the group's similar documents, at most one fewer than documents.

        Documents that met in a band are compared only if it is the first one they share.
        """
        ids, side = group["rep"].to_numpy(), group["block"].to_numpy()
        sets = list(shingle_sets(group["text"].combine_chunks()))
        sizes = np.array([len(s) for s in sets])
        sketches = np.array([registers(s) for s in sets])
        across = len(np.unique(side)) > 1
        band = group["component"][0].as_py() if group["by_band"][0].as_py() else None
        if band is not None:
            bands = np.array([band_hashes(s, band_width(percent)) for s in sketches])
        least = percent / 100
        least_likely = least - SLACK * np.sqrt(least * (1 - least) / REGISTERS)
        root = np.arange(len(ids))
        found = []
        for i in range(len(ids) - 1):
            open_ = np.flatnonzero((root[i + 1:] != root[i]) & (sizes[i + 1:] * 100 >= percent * sizes[i])
                                   & (sizes[i] * 100 >= percent * sizes[i + 1:])
                                   & (~across | (side[i + 1:] != side[i]))) + i + 1
            if band is not None:
                first = (bands[open_] == bands[i]).argmax(axis=1)
                open_ = open_[bands[i][first] == band]
            if not len(open_):
                continue
            likely = likely_similarity(sketches[i], sizes[i], sketches[open_], sizes[open_])
            for j in open_[likely >= least_likely]:
                if root[i] == root[j]:
                    continue
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    found.append((ids[i], ids[j]))
                    root[root == root[j]] = root[i]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a.copy(), "b": b.copy()})

    return links


def _in_blocks(grouped: DataFrame, block_docs: int) -> DataFrame:
    """The groups of at least two classes, with the number ``n`` of blocks that each is cut into."""
    group = ["by_band", "component"]
    blocks = grouped.groupBy(*group).agg(F.count("*").alias("n_docs"), F.ceil(F.greatest(
        F.count("*") / block_docs, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("n"))
    return grouped.join(blocks.where("n_docs > 1").drop("n_docs"), group)


def candidate_tasks(classes: DataFrame, percent: int, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Which classes (rep, n_shingles, bands) are to be compared in which task: a group and two of its blocks.

    In a group of n blocks, a text goes to n tasks. Where that is more than it has bands, the classes of each
    shared band are a group of their own, so the work no longer grows with the square of the chain.
    """
    bands = classes.select("rep", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("rep").alias("leader"), F.max("rep").alias("other")).where("leader < other")
    pairs = bands.join(shared, "band").where("rep != leader").select(F.col("leader").alias("a"), F.col("rep").alias("b"))
    groups = connected_components(pairs).withColumnRenamed("node", "rep")

    members = classes.select("rep", "n_shingles", F.lit(False).alias("by_band")).join(groups, "rep")
    placed = stored(_in_blocks(members, block_docs), "candidate-groups")
    chained = F.col("n") > REGISTERS // band_width(percent)
    if not placed.where(chained).isEmpty():
        by_band = classes.join(placed.where(chained).select("rep"), "rep").select(
            "rep", "n_shingles", F.lit(True).alias("by_band"), F.explode("bands").alias("component"))
        placed = placed.where(~chained).unionByName(_in_blocks(by_band, block_docs))

    # Each block meets itself and every other one.
    task = ["rep", "by_band", "component", "block"]
    return placed.withColumn("block", F.pmod(F.xxhash64("rep"), F.col("n")).cast("int")) \
        .select(*task, F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("with")) \
        .select(*task, F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"))


def near_duplicates(docs: DataFrame, percent: int = 85, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Words are compared without the case of A to Z. Documents whose shingle sets overlap by
    ``percent`` of their union are linked; component_id is the smallest doc_id that links lead
    to. Texts without words, or null, are linked with nothing. Rows without a doc_id never
    stand for others; alone or among themselves their component_id is null. Rows that share a
    doc_id are one document for the links. ``block_docs`` bounds what a task compares at a time,
    not what is found.
    """
    ship_package(docs.sparkSession)
    sketched = stored(docs.select("doc_id", "text").mapInArrow(partial(_sketch, width=band_width(percent)), _SKETCH), "sketches")
    sets = ["n_shingles", "s1", "s2"]
    full = sketched.where("n_shingles > 0")
    classes = full.groupBy(*sets).agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"))
    classes = stored(classes.where("rep is not null"), "shingle-classes")

    tasks = stored(candidate_tasks(classes, percent, block_docs), "candidates")
    links = stored(docs.select(F.col("doc_id").alias("rep"), "text").join(tasks, "rep")
                   .groupBy("by_band", "component", "low", "high").applyInArrow(_links(percent), "a long, b long"), "links")
    joined = connected_components(links).select(F.col("node").alias("rep"), "component")

    named = classes.select(*sets, "rep").join(joined, "rep", "left") \
        .select(*sets, F.coalesce("component", "rep").alias("component_id"))
    return sketched.select("doc_id", *sets).join(named, sets, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Columns stay as they are. Of repeated rows, equal in doc_id and text, one stays.
    """
    found = near_duplicates(docs, percent)
    lost = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(lost, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
    return kept.dropDuplicates(["doc_id", "text"])


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document, and whether the document stands for it."""
    return near_duplicates(documents(spark, tables)).select(
        "*", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
