"""Drop lines that many documents repeat: menus, licences, footers.

What is known about lines is kept in sorted runs of line hashes, each with the number of
documents holding the line and the last of them. A new batch of documents is matched against
the runs; only what they do not already say is written, as a run of its own. When a level has
collected enough runs they are merged into one run of the next level, so a line is rewritten a
few times however many batches come.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.llm.text import SPACES, ascii_lower, documents, let, lines, stored, with_text

KEY = ["h1", "h2"]
#: Runs that a level collects before they are merged.
FANOUT = 4
#: Batches that a table is taken in: the first level fills and is merged before the last one comes.
BATCHES = FANOUT + 1


def line_key(line: Column) -> Column:
    """128 bits of the line without outer white space and case, null if under 20 characters."""
    key = ascii_lower(F.btrim(line, F.lit(SPACES)))
    return F.when(F.char_length(key) >= 20, F.struct(
        F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")))


class LineRuns:
    """Sorted runs of (h1, h2, n_docs, last_doc), by level."""

    def __init__(self, min_docs: int = 3):
        self.min_docs = min_docs
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = reduce(DataFrame.unionByName, runs)
        return rows.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def _write(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) == FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    def add(self, keyed: DataFrame) -> None:
        """Adds a batch of (doc_id, h1, h2) rows, one for each document and line.

        A line known from enough documents, of which one is as late as this batch's, needs no
        new entry.
        """
        batch = keyed.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        if any(self.levels):
            known = self.repeated().select(*KEY, F.col("last_doc").alias("known_last"))
            settled = [batch[k] == known[k] for k in KEY] + [F.col("known_last") >= F.coalesce("last_doc", "known_last")]
            batch = batch.join(known, settled, "left_anti")
        self._write(batch, 0)

    def repeated(self) -> DataFrame:
        """(h1, h2, n_docs, last_doc) of lines in at least ``min_docs`` documents.

        ``n_docs`` may be less than the true number, never below the limit.
        """
        return self._merged([run for level in self.levels for run in level]).where(F.col("n_docs") >= self.min_docs)


def keyed_lines(text: Column) -> Column:
    """(h1, h2, at, first) of every line that has a key: where it is, and whether no line above is the same."""
    placed = F.transform(lines(text), lambda line, i: F.struct(line_key(line).alias("key"), i.alias("at")))
    ordered = F.sort_array(F.filter(placed, lambda p: p["key"].isNotNull()))
    return let(ordered, lambda same: F.transform(same, lambda p, i: F.struct(
        p["key"]["h1"].alias("h1"), p["key"]["h2"].alias("h2"), p["at"].alias("at"),
        (~p["key"].eqNullSafe(F.get(same, i - 1)["key"])).alias("first"))))


def without_lines(text: Column, lost: Column) -> Column:
    """The text without the lines at the places in ``lost``, which ascend; what lies between them is kept."""
    def kept(all_lines: Column, ends: Column) -> Column:
        def after_last(i: Column) -> Column:
            return F.coalesce(F.get(ends, i - 1) + 1, F.lit(0))

        return F.flatten(F.transform(ends, lambda end, i: F.slice(all_lines, after_last(i) + 1, end - after_last(i))))

    return F.array_join(let(lines(text), lambda found: let(
        F.concat(lost, F.array(F.size(found))), lambda ends: kept(found, ends))), "\n")


def without_repeated_lines(docs: DataFrame, min_docs: int = 3, batches: int = BATCHES,
                           count: str | None = None) -> DataFrame:
    """``docs`` with repeated lines gone from all but the largest doc_id that holds them.

    Lines are compared without outer white space and the case of A to Z; shorter ones than 20
    characters stay. Needs doc_id and text; a null text becomes an empty one. Rows that share a
    doc_id count as documents of their own but keep or lose a line together. A null doc_id is
    smaller than any other. ``count`` names a column to add: how many lines the row lost. The time
    grows about as a text does, however many lines it has.
    """
    # Rows that share a doc_id may differ in text, and so in where their lines are.
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(keyed_lines(F.col("text"))).alias("line"))
    keyed = stored(found.select("doc_id", "text_hash", "line.*"), "line-keys")
    runs = LineRuns(min_docs)
    for batch in range(batches):
        runs.add(keyed.where(F.col("first") & (F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)))

    # Once stored, the repeated lines have a known size, and a line that most documents hold can be split between tasks.
    repeated = stored(runs.repeated(), "repeated-lines")
    lost = keyed.join(repeated, KEY).where(~F.col("doc_id").eqNullSafe(F.col("last_doc"))) \
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).agg(F.sort_array(F.collect_set("at")).alias("_lost"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    joined = docs.select(row.alias("_row")).join(
        lost, F.col("_row.doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64("_row.text") == F.col("_hash")), "left")
    columns = {c: F.col("_row")[c] for c in docs.columns}
    columns["text"] = F.when(F.col("_lost").isNull(), F.coalesce("_row.text", F.lit(""))).otherwise(
        without_lines(F.col("_row.text"), F.col("_lost")))
    if count:
        columns[count] = F.coalesce(F.size("_lost"), F.lit(0)).cast("long")
    return with_text(joined.select(*[value.alias(name) for name, value in columns.items()]), F.col("text"))


def lines_kept(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what stays."""
    docs = documents(spark, tables).select("doc_id", "text", F.size(lines(F.col("text"))).cast("long").alias("n_lines"))
    return without_repeated_lines(docs, count="n_dropped").select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
