"""Join documents whose sets of word n-grams overlap by a wanted share.

1. Texts with equal sets become one class, which its smallest doc_id stands for.
2. Sets are put into bands of sizes, so narrow that similar sets lie in one band or in
   neighbours. For each band it is known how many n-grams similar sets can differ in at most.
   The space of hashes is cut into a few more bins than that, so two similar sets agree in
   some bin. Sets of neighbouring bands that agree in a bin share a tile. Long documents would
   have thousands of bins, of which similar ones agree in over a third; 48 of them are enough.
3. A first pass compares each document with others that lie mostly beside the same one, which
   joins most copies. A second one compares the pairs of a tile that are still apart.
4. Every comparison starts with hashed bitmaps: a bit that only one set has stands for an
   n-gram that the other lacks, so counting bits bounds the overlap from above. Only pairs
   that pass have their sorted arrays intersected.
5. Links are joined into components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.llm.text import documents, stored
from kobo.llm.word_hashes import hash_words, mix, pieces
from kobo.operators.graph import connected_components
from kobo.session import ship_package

NGRAM = 4
#: Bins of a size band that are looked at. Up to so many, no link can be missed; of more, a pair
#: at the very limit of similarity differs in all of these with a chance under 0.64^48 = 5e-10.
BINS = 48
#: Words of 64 bits in the bitmap that tiles compare; a task comparing sets makes longer ones.
BITMAP_WORDS = 32
#: Documents that are compared at once, and about how many a task takes from small tiles.
BLOCK, TILE_ROWS = 1000, 20_000

_LONG = 2**64 - 1


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's word n-grams; a shorter text is one n-gram as a whole."""
    order = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for begin, end in pieces(texts):
        words = hash_words(texts.slice(begin, end - begin))
        for first, last in zip(words.first[:-1], words.first[1:]):
            h = words.hashes[first:last]
            count = min(size, len(h))
            grams = np.full(len(h) - count + 1 if count else 0, count, np.uint64)
            for k in range(count):
                grams += h[k:k + len(grams)] * order[k]
            grams = np.sort(mix(grams))
            yield grams[np.append(True, grams[1:] != grams[:-1])[:len(grams)]]


@lru_cache(maxsize=None)
def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of each band, and the bins for sets of a band and the next.

    Sets that overlap by ``percent`` of their union differ in at most (100 - percent) / percent of
    the smaller one's size. No bins are needed where that is less than one n-gram.
    """
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(starts[-1] * 100 // percent + 1)
    differ = [(100 - percent) * (end - 1) // percent for end in starts[1:]]
    # More bins than needed let sets do without tiles for bins in which they have nothing.
    return np.array(starts[:-1]), np.array([d and d + 3 + d // 50 for d in differ])


@lru_cache(maxsize=None)
def _bins(percent: int, level: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Edges of a level's bins, a seed for each, and in how many of them similar sets agree at least."""
    starts, bins = size_bands(percent)
    count = int(bins[level])
    used = min(count, BINS)
    edges = np.array([_LONG * i // count for i in range(used + 1)], np.uint64)
    agreeing = count - (100 - percent) * (int(starts[level + 1]) - 1) // percent if used == count else used + 1
    return edges, mix(np.arange(used, dtype=np.uint64) + np.uint64(level << 40)), agreeing


def tiles(grams: np.ndarray, mixed: np.ndarray, percent: int) -> np.ndarray:
    """Names of the tiles that a set lies in; ``mixed`` holds other hashes of its members."""
    starts, bins = size_bands(percent)
    band = int(np.searchsorted(starts, len(grams), side="right")) - 1
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(mixed, out=sums[1:])
    names = []
    for level in (band - 1, band):
        if level < 0 or not bins[level]:
            continue
        edges, seeds, agreeing = _bins(percent, level)
        edges = np.searchsorted(grams, edges)
        name = (sums[edges[1:]] - sums[edges[:-1]]) ^ seeds
        filled = edges[1:] > edges[:-1]
        # With fewer empty bins than bins that agree, one of these is filled.
        names.append(name[filled] if len(seeds) - np.count_nonzero(filled) < agreeing else name)
    return np.concatenate(names) if names else np.zeros(0, np.uint64)


def bitmap(grams: np.ndarray, words: int) -> np.ndarray:
    """``words`` 64-bit words in which each hash sets a bit; a power of two."""
    bits = np.zeros(words * 64, np.uint8)
    bits[grams & np.uint64(words * 64 - 1)] = 1
    return np.packbits(bits, bitorder="little").view("<u8")


_SKETCH = "doc_id long, n_shingles long, s1 long, s2 long, tiles array<long>, bits array<long>"


def _sketch(batches: Iterator[pa.RecordBatch], percent: int, size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, names, bits = [], [], [np.zeros(0, np.uint64)], []
        for grams in ngram_sets(batch.column("text"), size):
            mixed = mix(grams)
            sizes.append(len(grams))
            sums.append((np.add.reduce(grams), np.add.reduce(mixed)))
            names.append(tiles(grams, mixed, percent) if len(grams) else names[0])
            bits.append(bitmap(grams, BITMAP_WORDS))
        sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
        bits = np.array(bits, np.uint64).reshape(-1, BITMAP_WORDS).view(np.int64)

        def lists(values: np.ndarray, lengths: list[int]) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(values))

        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy()),
             lists(np.concatenate(names).view(np.int64), [len(n) for n in names[1:]]), lists(bits.ravel(), [BITMAP_WORDS] * len(bits))],
            names=["doc_id", "n_shingles", "s1", "s2", "tiles", "bits"])


def _links(percent: int, size: int) -> Callable[[pa.Table], pa.Table]:
    def links(group: pa.Table) -> pa.Table:
        """Links that join the group's similar documents, at most one fewer than components."""
        sets = list(ngram_sets(group["text"].combine_chunks(), size))
        sizes = np.array([len(s) for s in sets])
        order = np.argsort(sizes, kind="stable")
        ids, sizes, sets = group["rep"].to_numpy()[order], sizes[order], [sets[i] for i in order]
        words = 1 << max(3, int(sizes.max()).bit_length() - 6)
        bits = np.stack([bitmap(s, words) for s in sets])
        root = np.unique(group["component"].to_numpy()[order], return_inverse=True)[1]
        found = []
        for i in range(len(ids) - 1):
            # Larger sets follow, up to the size at which this one is too small a part.
            upto = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
            apart = np.flatnonzero(root[i + 1:upto] != root[i]) + i + 1
            if not len(apart):
                continue
            missing = np.bitwise_count(bits[i] & ~bits[apart]).sum(axis=1, dtype=np.int64)
            extra = np.bitwise_count(bits[apart] & ~bits[i]).sum(axis=1, dtype=np.int64)
            most = np.minimum(sizes[i] - missing, sizes[apart] - extra)
            for j in apart[(100 + percent) * most >= percent * (sizes[i] + sizes[apart])]:
                if root[i] == root[j]:
                    continue
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    found.append((ids[i], ids[j]))
                    root[root == root[j]] = root[i]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a.copy(), "b": b.copy()})

    return links


def _in_blocks(pairs: DataFrame) -> DataFrame:
    """(first, block, rep): the documents paired with each ``first``, cut into blocks that all hold it."""
    blocks = pairs.groupBy("first").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    placed = pairs.join(blocks, "first").select("first", F.pmod(F.xxhash64("rep"), F.col("n")).cast("int").alias("block"), "rep")
    return placed.unionByName(blocks.select("first", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("block"),
                                            F.col("first").alias("rep")))


def _possible(percent: int) -> Callable[[pa.Table], pa.Table]:
    def possible(group: pa.Table) -> pa.Table:
        """Pairs that share a tile, aren't in one component and may be similar by sizes and bitmaps."""
        group = group.sort_by([("tile", "ascending"), ("n_shingles", "ascending")])
        tile, ids, sizes, component, block = (group[c].to_numpy() for c in ("tile", "rep", "n_shingles", "component", "block"))
        bits = group["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        lacking = ~bits
        ends = np.searchsorted(tile, tile, side="right")
        # Where two blocks of a large tile meet, pairs within one are left to that block's own task.
        across = group["low"][0].as_py() != group["high"][0].as_py()
        found = set()
        for i, end in enumerate(ends):
            j = np.arange(i + 1, i + 1 + np.searchsorted(sizes[i + 1:end], sizes[i] * 100 // percent, side="right"))
            j = j[component[j] != component[i]]
            j = j[block[j] != block[i]] if across else j
            if len(j):
                missing = np.bitwise_count(bits[i] & lacking[j]).sum(axis=1, dtype=np.int64)
                extra = np.bitwise_count(bits[j] & lacking[i]).sum(axis=1, dtype=np.int64)
                most = np.minimum(sizes[i] - missing, sizes[j] - extra)
                j = j[(100 + percent) * most >= percent * (sizes[i] + sizes[j])]
                found.update(zip(np.minimum(ids[i], ids[j]).tolist(), np.maximum(ids[i], ids[j]).tolist()))
        return pa.table({"first": pa.array([f for f, _ in found], pa.int64()), "rep": pa.array([r for _, r in found], pa.int64())})

    return possible


def _still_apart(shared: DataFrame, classes: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """(first, rep) pairs that share a tile, may be similar and aren't in one component yet."""
    placed = stored(shared.join(joined, "rep", "left").withColumn("component", F.coalesce("component", "rep")), "placed-tiles")
    mixed = placed.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                       F.ceil(F.count("*") / BLOCK).cast("int").alias("n")).where("low < high")
    bins = placed.count() // TILE_ROWS + 1
    rows = placed.join(mixed.select("tile", "n"), "tile").join(classes.select("rep", "n_shingles", "bits"), "rep")
    # Small tiles share tasks. A large one is cut into blocks, and each pair of blocks meets in a task.
    rows = rows.withColumn("block", F.pmod(F.xxhash64("rep"), F.col("n"))).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
    return rows.select("tile", "rep", "component", "n_shingles", "bits", "block", F.least("block", "with").alias("low"),
                       F.greatest("block", "with").alias("high"), F.pmod(F.xxhash64("tile"), F.lit(bins)).alias("bin")) \
        .groupBy("bin", "low", "high").applyInArrow(_possible(percent), "first long, rep long").distinct()


def jaccard_join(docs: DataFrame, percent: int = 85, size: int = NGRAM) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked if their sets of ``size``-word n-grams share ``percent`` of their union,
    compared without the case of A to Z; component_id is the smallest doc_id that links lead to.
    Fewer words than ``size`` are one n-gram. Texts without words, or null, are linked with
    nothing. Very long texts are compared whole. Rows without a doc_id never stand for others;
    alone or among themselves their component_id is null. Rows that share a doc_id are one
    document for the links.
    """
    ship_package(docs.sparkSession)
    sketched = stored(docs.select("doc_id", "text").mapInArrow(partial(_sketch, percent=percent, size=size), _SKETCH), "ngram-sketches")
    sets = ["n_shingles", "s1", "s2"]
    classes = sketched.where("n_shingles > 0").groupBy(*sets).agg(
        F.min("doc_id").alias("rep"), F.first("tiles").alias("tiles"), F.first("bits").alias("bits"))
    classes = stored(classes.where("rep is not null"), "ngram-classes")

    lying = classes.select("rep", F.explode("tiles").alias("tile"))
    mates = lying.groupBy("tile").agg(F.min("rep").alias("first"), F.max("rep").alias("last")).where("first < last")
    shared = stored(lying.join(mates.select("tile", "first"), "tile"), "shared-tiles")

    def compared(pairs: DataFrame, joined: DataFrame, name: str) -> DataFrame:
        texts = docs.select(F.col("doc_id").alias("rep"), "text")
        members = _in_blocks(pairs).join(joined, "rep", "left").withColumn("component", F.coalesce("component", "rep"))
        return stored(texts.join(members, "rep").groupBy("first", "block").applyInArrow(_links(percent, size), "a long, b long"), name)

    beside = shared.groupBy("rep", "first").agg(F.count("*").alias("n"))
    nearest = beside.groupBy("rep").agg(F.max_by("first", F.struct("n", -F.col("first"))).alias("first")).where("first < rep")
    nearest, none = stored(nearest, "nearest-mates"), classes.sparkSession.createDataFrame([], "rep long, component long")
    links = compared(nearest, none, "links")
    joined = connected_components(links).withColumnRenamed("node", "rep")
    apart = stored(_still_apart(shared, classes, joined, percent), "still-apart")
    links = links.unionByName(compared(apart, joined, "more-links"))
    joined = connected_components(links).withColumnRenamed("node", "rep")

    named = classes.select(*sets, "rep").join(joined, "rep", "left").select(*sets, F.coalesce("component", "rep").alias("component_id"))
    return sketched.select("doc_id", *sets).join(named, sets, "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of every document by its four-word n-grams."""
    return jaccard_join(documents(spark, tables))
