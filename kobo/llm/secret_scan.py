"""Find secrets in text: known key formats, and strings too random to be language.

Known formats are patterns. Beside them, every long run of key characters is a candidate: a
window slides over it, keeping the count of each character as one enters and one leaves, and
with them the window's Shannon entropy. The run is a secret if any window reaches the limit of
the run's character class and the run is not on the allow-list.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kobo.llm.text import documents, let, running

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: kind: (pattern, group whose length counts, characters it needs)
KNOWN = {
    "assign": (ASSIGNMENT, 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
#: What must be in a text for a kind to occur; most texts have none and are done with it.
HINTS = {
    "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
    "access": r"AKIA[A-Z0-9]{16}",
    "hex": r"[0-9a-f]{24}",
}
KINDS = [*KNOWN, "entropy"]

WINDOW = 20
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Character class of a candidate and the bits per character that make a window of it random.
#: Long numbers are in none. Without digits, more is asked than long words reach.
CLASSES = [
    (r"^[A-Za-z+/_=-]+$", 3.75),
    (r"^[0-9a-fA-F]+$", 3.0),
    (r"^(?:[0-9a-z]+|[0-9A-Z]+)$", 3.5),
    (r"^[0-9A-Za-z+/_=-]+$", 3.75),
]
#: Harmless strings that look random: UUIDs, content digests, the alphabet, documented examples, words
#: joined by marks or by capitals. The joined words repeat possessively, since backtracking needs a stack as deep as they are many.
ALLOWED = (r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$|^sha(?:1|256|384|512)-"
           r"|abcdefghijklmnop|0123456789|example|^[a-z]+(?:[/_=-][a-z]+)++[0-9]*$"
           r"|(?-i:^(?:[A-Z]?[a-z]{2,}|[A-Z]{2,5}(?=[A-Z][a-z]))(?:[A-Z][a-z]{2,}|[A-Z]{2,5}(?=[A-Z][a-z]|$)|By|Id|In|Of|On|To)++$)")

_SPAN = "struct<start:bigint,kind:int,end:bigint,string:string>"


def _matches(text: Column, kind: int, pattern: str) -> Column:
    """Spans (start, kind, end, string) of the pattern's matches.

    The pieces between matches and the matches themselves alternate, so their lengths add up to
    positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(
        match.alias("string"), (F.char_length(gap) + F.char_length(match)).cast("long").alias("length")))
    # After the last match only a piece of text is left.
    pairs = F.filter(pairs, lambda p: p["string"].isNotNull())
    ends = running(F.transform(pairs, lambda p: p["length"]), lambda a, b: a + b)
    return F.zip_with(pairs, ends, lambda p, end: F.struct(
        (end - F.char_length(p["string"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), p["string"].alias("string")))


def _known(text: Column, name: str) -> Column:
    pattern, group, least = KNOWN[name]
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    spans = F.zip_with(_matches(text, KINDS.index(name), pattern), counted,
                       lambda span, s: F.when(F.char_length(s) >= least, span))
    return F.when(text.rlike(HINTS[name]), F.array_compact(spans)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of the string.

    With n characters in the window and counts c, the entropy is log2 n - sum(c log2 c) / n; a
    step changes two counts and so two terms of the sum.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    start = F.struct(F.create_map().cast("map<string,int>").alias("counts"),
                     F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))

    def count(counts: Column, char: Column) -> Column:
        return F.coalesce(F.try_element_at(counts, char), F.lit(0))

    def put(counts: Column, char: Column, n: Column) -> Column:
        rest = F.map_filter(counts, lambda k, _: k != char)
        return F.map_concat(rest, F.create_map(char, n))

    def step(state: Column, pair: Column) -> Column:
        def leave(counted: Column) -> Column:
            gone = count(counted["counts"], pair["out"])
            moved = F.struct(put(counted["counts"], pair["out"], gone - 1).alias("counts"),
                             (counted["sum"] - F.get(terms, gone) + F.get(terms, gone - 1)).alias("sum"))
            return F.when(pair["out"] == "", counted).otherwise(moved)

        came = count(state["counts"], pair["in"])
        entered = F.struct(put(state["counts"], pair["in"], came + 1).alias("counts"),
                           (state["sum"] - F.get(terms, came) + F.get(terms, came + 1)).alias("sum"))
        return let(let(entered, leave), lambda s: F.struct(
            s["counts"].alias("counts"), s["sum"].alias("sum"),
            F.when(pair["full"], F.least(state["least"], s["sum"])).otherwise(state["least"]).alias("least")))

    chars = F.split(string, "")
    steps = F.zip_with(
        chars, F.concat(F.array_repeat(F.lit(""), window), F.slice(chars, 1, F.greatest(F.size(chars) - window, F.lit(0)))),
        lambda a, b: F.struct(a.alias("in"), F.coalesce(b, F.lit("")).alias("out")))
    steps = F.transform(steps, lambda p, i: F.struct(p["in"].alias("in"), p["out"].alias("out"),
                                                     (i >= window - 1).alias("full")))
    return F.aggregate(steps, start, step, lambda s: F.greatest(
        F.lit(0.0), F.lit(math.log2(window)) - s["least"] / window))


def looks_random(string: Column) -> Column:
    lettered = string.rlike("[A-Za-z]") & ~string.rlike(ALLOWED)
    limit = F.coalesce(*[F.when(string.rlike(p), F.lit(bits)) for p, bits in CLASSES])
    return F.when(lettered, peak_entropy(string) >= limit).otherwise(F.lit(False))


def secret_spans(text: Column) -> Column:
    """Spans (start, kind, end) of secrets, by start and then kind, as an array.

    Positions count code points, ``end`` is exclusive and ``kind`` indexes KINDS. A null text
    has none. A random string is reported only where no known format overlaps it. The time grows
    about as a text does, also if it is one long list of digests.
    """
    text = F.coalesce(text, F.lit(""))
    known = F.concat(*[_known(text, name) for name in KNOWN])
    candidates = F.when(text.rlike(CANDIDATE), _matches(text, KINDS.index("entropy"), CANDIDATE)) \
        .otherwise(F.array().cast(f"array<{_SPAN}>"))

    def is_known(span: Column) -> Column:
        return span["kind"] < len(KNOWN)

    def secret(spans: Column) -> Column:
        """Candidates don't overlap each other, so one meets a known format only if such a span before it
        reaches into it or the very next one starts within it."""
        reach = running(F.transform(spans, lambda s: F.when(is_known(s), s["end"]).otherwise(0)), F.greatest)

        def met(ends: Column, span: Column, i: Column) -> Column:
            after = F.get(spans, i + 1)
            return (F.get(ends, i) > span["start"]) | F.coalesce(is_known(after) & (after["start"] < span["end"]), F.lit(False))

        return let(reach, lambda ends: F.filter(
            spans, lambda s, i: is_known(s) | (~met(ends, s, i) & looks_random(s["string"]))))

    spans = let(F.sort_array(F.concat(known, candidates)), lambda all_: F.when(
        F.exists(all_, lambda s: ~is_known(s)), secret(all_)).otherwise(all_))
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by a mark; overlapping spans give one mark."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))
    done = F.aggregate(spans, start, lambda s, x: F.struct(
        F.greatest(s["at"], x["end"]).alias("at"),
        F.when(x["start"] >= s["at"], F.concat(
            s["text"], F.substring(text, (s["at"] + 1).cast("int"), (x["start"] - s["at"]).cast("int")), F.lit(mark)))
        .otherwise(s["text"]).alias("text")))
    return let(done, lambda s: F.concat(s["text"], F.substring(text, (s["at"] + 1).cast("int"), F.lit(2**31 - 1))))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = documents(spark, tables).select("doc_id", secret_spans(F.col("text")).alias("found"))

    def count(name: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(name))).cast("long").alias(f"n_{name}")

    base = F.filter("found", lambda s: s["kind"] < KINDS.index("entropy"))
    return found.select("doc_id", *[count(name) for name in KNOWN],
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"), count("entropy"))
