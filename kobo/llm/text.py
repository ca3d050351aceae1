"""Shared column expressions and storage for document tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.session import run_id, work_folder

#: ASCII white space, as characters to strip and as a pattern of what separates words.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"

#: Bytes of text that Python code in a task gets at a time; a record count says little here.
BATCH_BYTES = 1 << 24
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def stored(frame: DataFrame, name: str, **options: str) -> DataFrame:
    """Writes ``frame`` to a fresh folder below the shared checkpoint folder and reads it back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    spark = frame.sparkSession
    path = work_folder(spark, "llm", f"{name}-{run_id()}")
    before = spark.conf.get(_BATCH_BYTES)
    spark.conf.set(_BATCH_BYTES, BATCH_BYTES)
    try:
        frame.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_BATCH_BYTES, before)
    return spark.read.schema(frame.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body mentions it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Every element combined with all before it, as running sums or maxima are.

    Each pass combines elements twice as far apart as the last, so n elements take log2 n passes. A fold that
    appends to an array would copy it n times.
    """
    distances = F.array(*[F.lit(1 << k) for k in range(31)])

    def scan(array: Column) -> Column:
        return F.aggregate(F.filter(distances, lambda d: d < F.size(array)), array, lambda done, d: F.transform(
            done, lambda v, i: F.when(i >= d, combine(F.get(done, i - d), v)).otherwise(v)))

    return let(values, scan)


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def lines(text: Column) -> Column:
    """The text cut at each line feed; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def ascii_lower(text: Column) -> Column:
    """Lower-cases A to Z only. ``lower`` does the same, faster, where every character is ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)) \
        .otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def removed(text: Column, pattern: str) -> Column:
    """How many characters ``pattern`` matches in the text."""
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))).cast("long")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new text; a character count beside it follows."""
    changed = docs.withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.char_length("text").cast(kind))
    return changed
