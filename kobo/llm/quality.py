"""Reject low-quality documents with a cascade of rules.

A document is rejected as soon as one rule fails, so the order of the rules decides how much
work the others are spared, not who is kept. On a sample of the whole table, each rule's cost is
timed and its rejections are counted. The rule that rejects most for its cost runs first, then
the one that rejects most of what is left for its cost, and so on.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.llm.text import documents, let, lines, removed, words

#: Rows, about, on which rules are timed. More rows sharpen the order; they never change the result.
SAMPLE_ROWS = 2000
#: Timed runs of a rule; the fastest counts, since only other work can make a run slower.
RUNS = 3

SYMBOLS = r"[#*$%&|<>]+"


@dataclass(frozen=True)
class Rule:
    """``rejects`` turns the text column, which holds no null, into a condition."""

    name: str
    rejects: Callable[[Column], Column]


def repeated_words(word_list: Column) -> Column:
    """How many words lie in a window of three words that occurs at least twice."""
    def windows(hashes: Column) -> Column:
        n = F.greatest(F.size(hashes) - 2, F.lit(0))
        pairs = F.zip_with(F.slice(hashes, 1, n), F.slice(hashes, 2, n), lambda a, b: F.xxhash64(a, b))
        return F.zip_with(pairs, F.slice(hashes, 3, n), lambda a, b: F.xxhash64(a, b))

    def covered(found: Column) -> Column:
        """Sorts (window, place), so that equal windows meet; then adds up what their words cover."""
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = let(placed, lambda s: F.flatten(F.zip_with(
            F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s) - 1),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))))
        places = F.sort_array(F.array_distinct(twins))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda s, i: F.struct(
            i.alias("last"), (s["n"] + F.least(F.lit(3), i - s["last"])).alias("n")), lambda s: s["n"])

    hashes = F.transform(word_list, lambda w: F.xxhash64(w))
    return let(let(hashes, windows), lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found))).cast("long")


def duplicate_lines(text: Column) -> Column:
    """How many lines with a word in them equal an earlier line."""
    full = F.filter(lines(text), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(full, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")


def few_words(least: int = 50) -> Rule:
    return Rule("few_words", lambda text: F.size(words(text)) < least)


def repetitive(percent: int = 50) -> Rule:
    return Rule("repetitive", lambda text: let(words(text), lambda w: 100 * repeated_words(w) > percent * F.size(w)))


def symbol_heavy(percent: int = 10) -> Rule:
    """More markup symbols than a tenth of the words, or thereabouts: a word takes six characters."""
    return Rule("symbol_heavy", lambda text: 600 * removed(text, SYMBOLS) > percent * F.char_length(text))


def shouting(percent: int = 40) -> Rule:
    """Capitals make up much of the text."""
    return Rule("shouting", lambda text: 100 * removed(text, r"\p{Lu}+") > percent * F.char_length(text))


def copied_lines(percent: int = 50) -> Rule:
    return Rule("copied_lines", lambda text: 100 * duplicate_lines(text) > percent * F.size(lines(text)))


BASE_RULES = (few_words(), repetitive())
STYLE_RULES = (symbol_heavy(), shouting(), copied_lines())


def _seconds(sample: DataFrame, condition: Column) -> float:
    """The fastest of a few runs over the sample, after one that compiles the condition."""
    def run() -> float:
        began = time.perf_counter()
        sample.where(condition).count()
        return time.perf_counter() - began

    run()
    return min(run() for _ in range(RUNS))


def order_by_yield(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules, most rejections per second first, as measured on a sample of ``docs``.

    A rule is judged by what the rules before it let pass. What a job without a rule takes is no cost of the rule.
    """
    rows = docs.count()
    if not rows:
        return list(rules)
    # In one partition, a job is a single task and its time nearly all the rule's.
    sample = docs.select(F.coalesce("text", F.lit("")).alias("text")) \
        .sample(min(1.0, sample_rows / rows), seed=5).repartition(1).cache()
    try:
        text = F.col("text")
        verdicts = sample.groupBy(*[rule.rejects(text).alias(rule.name) for rule in rules]).count().collect()
        idle = _seconds(sample, F.char_length(text) < 0)
        cost = {rule.name: max(_seconds(sample, rule.rejects(text)) - idle, 1e-4) for rule in rules}
    finally:
        sample.unpersist()

    ordered, left = [], list(rules)
    while left:
        # One more rejection for every rule: among those that reject nothing, the cheapest comes first.
        best = max(left, key=lambda rule: (1 + sum(v["count"] for v in verdicts if v[rule.name])) / cost[rule.name])
        verdicts = [v for v in verdicts if not v[best.name]]
        ordered.append(best)
        left.remove(best)
    return ordered


def rejected_by(text: Column, rules: Sequence[Rule]) -> Column:
    """The name of the first rule that rejects the text, or null; later rules are not computed."""
    cascade = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        cascade = cascade.when(rule.rejects(F.coalesce(text, F.lit(""))), F.lit(rule.name))
    return cascade


def keep_good(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The documents that pass every rule, columns unchanged. A null text counts as empty."""
    return docs.where(rejected_by(F.col("text"), order_by_yield(docs, rules)).isNull())


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = documents(spark, tables).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    verdict = rejected_by(F.col("text"), order_by_yield(docs, STYLE_RULES))
    counts = let(words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).alias("n_repeat_words")))
    counted = docs.select("doc_id", "text", counts.alias("c"))
    failed = (F.col("c.n_words") < 50) | (100 * F.col("c.n_repeat_words") > 50 * F.col("c.n_words"))
    return counted.select(
        "doc_id", "c.n_words", "c.word_chars", removed(F.col("text"), SYMBOLS).alias("n_symbols"),
        duplicate_lines(F.col("text")).alias("n_dup_lines"), "c.n_repeat_words", failed.alias("base_failed"),
        F.when(failed, F.lit(False)).otherwise(verdict.isNull()).alias("kept"))
