"""Mine hard negatives: vectors of another label that score nearly as high as a true match.

Scores are exact inner products of whole numbers, several at a time. A task takes the components
of a few candidates, biased so that none is negative, and puts them into separate fields of one
wide integer. One multiplication by an anchor's component then serves all of them, and fields as
wide as the largest possible sum never run into each other. A double holds whole numbers up to
2^53 exactly, so the sums of such products are an ordinary, fast matrix product; numbers too
large for that are multiplied as Python's unlimited integers.

Anchors and vectors are cut into blocks, and every pair of blocks is a task. A first pass finds
each anchor's positives, a second the negatives within reach of each positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kobo.llm.text import stored
from kobo.llm.vectors import in_steps, sound
from kobo.session import ship_package

#: Anchors and vectors that a task holds at once, about.
ANCHOR_BLOCK, VECTOR_BLOCK = 4096, 16384
#: Anchors that are scored together.
CHUNK = 128
#: Bits of a whole number that a double holds exactly.
EXACT_BITS = 53


def packed_scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The inner product of every anchor with every vector, exact; both are matrices of int64."""
    low_a, low_v = int(anchors.min()), int(vectors.min())
    largest = anchors.shape[1] * (int(anchors.max()) - low_a) * (int(vectors.max()) - low_v)
    if largest.bit_length() > EXACT_BITS:
        anchors, vectors = anchors.astype(object), vectors.astype(object)
    a, v = anchors - low_a, vectors - low_v
    if largest.bit_length() <= EXACT_BITS:
        # By Cauchy's inequality no sum exceeds the product of the norms.
        norms = [np.sqrt(np.square(x.astype(float)).sum(axis=1).max()) for x in (a, v)]
        largest = min(largest, int(norms[0] * norms[1] * (1 + 1e-9)) + 1)
    width = largest.bit_length()
    fields = max(1, EXACT_BITS // max(width, 1))
    groups = -(-len(v) // fields)
    padded = np.zeros((groups * fields, v.shape[1]), v.dtype)
    padded[:len(v)] = v
    places = np.arange(fields) * width
    wide = (padded.reshape(groups, fields, -1) << places[:, None]).sum(axis=1)
    if v.dtype == object:
        products = a @ wide.T
    else:
        products = (a.astype(float) @ wide.astype(float).T).astype(np.int64)
    biased = (products[:, :, None] >> places) & ((1 << width) - 1)
    biased = biased.reshape(len(a), -1)[:, :len(v)]
    return biased + low_v * anchors.sum(axis=1)[:, None] + low_a * vectors.sum(axis=1) - anchors.shape[1] * low_a * low_v


def _ranked(scores: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, int]:
    """Allowed scores of each row in rising order, each with its column as a tie-break in one key.

    ``key // n`` is the score and ``n - 1 - key % n`` the column. The others come first, as the
    second result.
    """
    n = scores.shape[1]
    if max(abs(int(scores.max())), abs(int(scores.min()))) >= 2**62 // n:
        scores = scores.astype(object)
    none = (int(scores.min()) - 1) * n
    keys = np.where(allowed, scores * n + (n - 1 - np.arange(n)), none)
    keys.sort(axis=1)
    return keys, none


def _each_chunk(group: pa.Table) -> Iterator[tuple]:
    """(first anchor, its chunk's scores, whether labels are equal, own columns) of a task's rows."""
    asks = group["asks"].to_numpy(zero_copy_only=False)
    width = len(group["vector"][0])
    matrix = group["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)
    ids = group["vec_id"].to_numpy()
    labels = group["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.flatnonzero(~asks)
    order = order[np.argsort(ids[order])]
    anchors = np.flatnonzero(asks)
    if not len(order):
        return
    for c in range(0, len(anchors), CHUNK):
        part = anchors[c:c + CHUNK]
        yield part, ids[order], packed_scores(matrix[part], matrix[order]), labels[part][:, None] == labels[order], \
            ids[part][:, None] == ids[order]


def _positives(k: int) -> Callable[[pa.Table], pa.Table]:
    def positives(group: pa.Table) -> pa.Table:
        anchor_ids, found = group["vec_id"].to_numpy(), []
        for part, ids, scores, same, own in _each_chunk(group):
            keys, none = _ranked(scores, same & ~own)
            n = len(ids)
            for anchor, row in zip(anchor_ids[part], keys[:, -k:]):
                found += [(anchor, ids[n - 1 - int(key % n)], int(key // n)) for key in row if key != none]
        return pa.Table.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(3)],
                                    names=["anchor_id", "positive_id", "positive_score"])

    return positives


def _negatives(k: int, low: int, high: int) -> Callable[[pa.Table], pa.Table]:
    def negatives(group: pa.Table) -> pa.Table:
        anchor_ids, wanted, found = group["vec_id"].to_numpy(), group["positives"], []
        for part, ids, scores, same, _ in _each_chunk(group):
            keys, none = _ranked(scores, ~same)
            n = len(ids)
            for i, row in zip(part, keys):
                for positive in wanted[int(i)].as_py() or ():
                    score = positive["positive_score"]
                    # Scores from low to high percent of the positive's, as whole numbers.
                    least, most = -(-low * score // 100), high * score // 100
                    first, last = np.searchsorted(row, [max(least * n, none + 1), max((most + 1) * n, none + 1)])
                    found += [(anchor_ids[i], positive["positive_id"], ids[n - 1 - int(key % n)], score, int(key // n))
                              for key in row[max(first, last - k):last]]
        return pa.Table.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in range(5)],
                                    names=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return negatives


def _best(found: DataFrame, keys: list[str], score: str, name: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and vector, an array of whole numbers (array<long>) without nulls.
    An anchor's positives are the ``positives`` other rows of its label with the largest inner
    products. For each, the result holds the ``negatives`` best rows of other labels that score
    ``low`` to ``high`` percent of the positive; equal scores go to the smaller vec_id. A positive
    below zero has no such range and gets none. Rows with a null vec_id, label or vector take no
    part; of rows that share a vec_id one does. Vectors of different lengths aren't compared.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    row = F.struct("label", "vector")
    sound_rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0))
    named = stored(sound_rows.groupBy("vec_id").agg(F.min(row).alias("row")).select(
        "vec_id", "row.*", F.size("row.vector").alias("width")).withColumn("asks", is_anchor), "labelled-vectors")
    asked, rows = named.agg(F.count_if("asks"), F.count("*")).first()
    anchor_blocks, vector_blocks = -(-asked // ANCHOR_BLOCK) or 1, -(-rows // VECTOR_BLOCK) or 1

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def meet(anchors: DataFrame, *more: str):
        """Each block of anchors with each block of vectors."""
        held = ["width", "vec_id", "label", "vector"]
        asking = anchors.select(*held, *more, F.lit(True).alias("asks"), block(anchor_blocks).alias("a"), every(vector_blocks).alias("v"))
        others = named.select(*held, F.lit(False).alias("asks"), every(anchor_blocks).alias("a"), block(vector_blocks).alias("v"))
        return asking.unionByName(others, allowMissingColumns=True).groupBy("width", "a", "v")

    anchors = named.where("asks")
    matched = meet(anchors).applyInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    matched = stored(_best(matched, ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")
    # A handful for each anchor.
    wanted = matched.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = meet(anchors.join(wanted, "vec_id"), "positives").applyInArrow(
        _negatives(negatives, low, high),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives of every 100th of the given embeddings (vec_id, label, embedding), in steps of 1/256."""
    usable = rows.where(sound("embedding")).select("vec_id", "label", in_steps("embedding", 256).alias("vector"))
    return hard_negatives(usable, F.col("vec_id") % 100 == 0)
