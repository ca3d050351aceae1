"""Mix sources to target weights.

Every source gets a share of the words of the mix. Its documents are put in a random order
in which good documents tend to come first (Efraimidis and Spirakis: each document draws an
exponential key divided by its quality weight, smallest keys first). The mix then takes the
source whole as often as its target allows, and from the next pass over it the leading
documents whose sizes add up to the rest, and one more where that brings it nearer.

Prefix sums over a source would bring a large source into one task. Keys are therefore
grouped into cells; the running sum over cells finds the one in which the target is
reached, and only that cell's documents are summed one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kobo.llm.text import documents, removed, stored, words
from kobo.operators.ranking import running_total

#: Documents per key cell, about, in a source that holds every document.
CELL_ROWS = 500


@dataclass(frozen=True)
class MixPlan:
    """``sources``: one row per source with source_size, target, epochs and
    which documents one more pass takes: those up to a key, and one more."""

    sources: DataFrame
    cells_per_unit: int


def sampling_key(doc_id: Column, quality: Column, seed: int) -> Column:
    """Exponential draw over the quality weight, the same for the same id and seed."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + F.lit(0.5)) / F.lit(2.0 ** 53)
    return -F.log(uniform) / quality


def text_quality(text: Column) -> Column:
    """From 1 for plain prose down to 0.25 for text full of markup symbols."""
    clean = F.coalesce(text, F.lit(""))
    share = removed(clean, r"[#*$%&|<>]+") / F.greatest(F.char_length(clean), F.lit(1))
    return F.greatest(F.lit(0.25), F.lit(1.0) - F.lit(4.0) * share)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   most_repeats: float) -> DataFrame:
    """Adds each source's target to (source, source_size).

    Sources by code point, null last, take the weights in turn. Together they get ``share``
    times all words. No target exceeds ``most_repeats`` times its source; what a source
    cannot take is shared among the others by weight, until none is above.
    """
    order = [F.col("source").asc_nulls_last()]
    ranked = running_total(sizes, order, "source_size", rank_name="place")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = stored(ranked.select(
        "source", "source_size",
        F.element_at(cycle, (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
        .alias("weight")), "mix-sources")
    ceiling = F.col("source_size") * F.lit(most_repeats)
    level = 0.0
    while True:
        full = ceiling <= F.col("weight") * F.lit(level)
        total, held, free = weighted.agg(
            F.sum("source_size"), F.sum(F.when(full, ceiling)),
            F.sum(F.when(~full, F.col("weight")))).first()
        if not total or not free:
            break
        raised = (share * total - (held or 0.0)) / free
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return weighted.select("source", "source_size",
                           F.least(ceiling, F.col("weight") * F.lit(level)).alias("target"))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
             most_repeats: float = 2.0) -> MixPlan:
    """Plans the mix of (source, size, key) rows, one per document."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    totals = stored(totals, "mix-totals")
    rows = totals.agg(F.sum("n")).first()[0] or 0
    per_unit = max(1, rows // CELL_ROWS)
    targets = source_targets(totals.select("source", "source_size"), weights, share, most_repeats)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))) \
        .otherwise(F.lit(0)).cast("long")
    targets = targets.withColumn("epochs", epochs) \
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    cell = F.floor(F.col("key") * per_unit)
    cells = sized.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("cell_size"))
    upto = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("before", F.sum("cell_size").over(upto) - F.col("cell_size"))
    crossed = cells.withColumnRenamed("source", "cell_source") \
        .join(targets, F.col("cell_source").eqNullSafe(F.col("source"))) \
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("cell_size"))) \
        .select("cell_source", "cell", (F.col("rest") - F.col("before")).alias("wanted"))

    # Rows with one key are copies of one document and stay together.
    edge = sized.withColumn("_cell", cell).join(
        crossed, F.col("source").eqNullSafe(F.col("cell_source")) & (F.col("_cell") == F.col("cell"))) \
        .groupBy("cell_source", "cell", "wanted", "key").agg(F.sum("size").alias("size"))
    source = Window.partitionBy("cell_source")
    upto = F.sum("size").over(source.orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    fits = F.col("upto") <= F.col("wanted")
    edge = edge.withColumn("upto", upto).withColumn(
        "gap", F.col("wanted") - F.coalesce(F.max(F.when(fits, F.col("upto"))).over(source), F.lit(0)))
    # One document more, the one that fills the gap best, if that brings the source nearer.
    off = F.abs(F.col("size") - F.col("gap"))
    cuts = edge.groupBy("cell_source").agg(
        F.first("cell").alias("cut_cell"), F.max(F.when(fits, F.col("key"))).alias("cut_key"),
        F.min(F.when(~fits & (off < F.col("gap")), F.struct(off.alias("off"), "key")))["key"].alias("extra_key"))
    plan = targets.join(cuts, F.col("source").eqNullSafe(F.col("cell_source")), "left").select(
        "source", "source_size", "target", "epochs", F.coalesce("cut_cell", F.lit(-1)).alias("cut_cell"),
        F.coalesce("cut_key", F.lit(-1.0)).alias("cut_key"), F.coalesce("extra_key", F.lit(-1.0)).alias("extra_key"))
    return MixPlan(stored(plan, "mix-plan"), per_unit)


def with_copies(sized: DataFrame, plan: MixPlan) -> DataFrame:
    """Adds ``copies``, how often the mix takes each row, and the row's source_size and target.

    ``sized`` carries source and key, and keeps its other columns.
    """
    chosen = plan.sources.select(F.col("source").alias("_source"), "source_size", "target",
                                 "epochs", "cut_cell", "cut_key", "extra_key")
    cell = F.floor(F.col("key") * plan.cells_per_unit)
    once_more = (cell < F.col("cut_cell")) | (F.col("key") == F.col("extra_key")) \
        | ((cell == F.col("cut_cell")) & (F.col("key") <= F.col("cut_key")))
    return sized.join(chosen, F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("copies", F.col("epochs") + F.when(once_more, 1).otherwise(0)) \
        .drop("_source", "epochs", "cut_cell", "cut_key", "extra_key")


def mix_documents(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """The documents of the mix: each row as often as the mix takes it, columns unchanged.

    Needs doc_id, text and source. A null text has no words; a null source is a source of its
    own. Rows of one doc_id are taken together. Documents without words come with every whole
    pass over their source.
    """
    key = sampling_key(F.col("doc_id"), text_quality(F.col("text")), seed)
    sized = docs.select("source", F.size(words(F.col("text"))).cast("long").alias("size"), key.alias("key"))
    plan = plan_mix(stored(sized, "mix-sizes"), **targets)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    picked = with_copies(docs.select(row.alias("row"), "source", key.alias("key")), plan)
    return picked.where(F.col("copies") > 0) \
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix with weights 5, 2, 1 takes, repeats counted."""
    sized = stored(documents(spark, tables).select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
        sampling_key(F.col("doc_id"), text_quality(F.col("text")), 17).alias("key")), "mix-sizes")
    return with_copies(sized, plan_mix(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")
