"""Operators over whole small tables: exact round trips, size limits, targets and held-out accuracy."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import Whitespace

from kobo.llm import mixing, packing, quality, secret_scan, sharding, token_files, toxicity
from kobo.llm.text import stored

VOCABULARY = {"[UNK]": 0, **{f"w{i}": i + 1 for i in range(50)}}


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """A file with a fixed small vocabulary."""
    made = Tokenizer(WordLevel(VOCABULARY, unk_token="[UNK]"))
    made.pre_tokenizer = Whitespace()
    path = str(tmp_path_factory.mktemp("tokenizer") / "words.json")
    made.save(path)
    return path


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    lengths = [0, 1, 7, 15, 16, 17, 60] + [rng.randrange(1, 20) for _ in range(40)]
    return [None, ""] + [" ".join(f"w{rng.randrange(50)}" for _ in range(n)) for n in lengths]


def _ids(text, end_id):
    return [VOCABULARY[w] for w in (text or "").split()] + [end_id]


def _unpacked(ids, width=4):
    return [int.from_bytes(ids[i:i + width], "little") for i in range(0, len(ids), width)]


def test_tokens_come_back_in_document_order(spark, texts, tokenizer, scratch):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)][::-1], "doc_id long, text string, start long")
    token_files.write_tokens(docs, f"{scratch}/tokens", end_id=77, tokenizer=tokenizer)
    found = token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    before = 0
    for row, text in zip(found, texts, strict=True):
        ids = _ids(text, 77)
        assert (row.start, row.n_tokens, _unpacked(row.ids)) == (before, len(ids), ids)
        before += len(ids)


@pytest.mark.parametrize("end_id, width", [(0, 2), (70_000, 4)])
def test_packed_sequences_hold_every_token_once(spark, texts, tokenizer, end_id, width):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = packing.packed_sequences(docs, end_id=end_id, capacity=16, tokenizer=tokenizer).collect()
    rebuilt = {}
    for row in found:
        ids, at = _unpacked(row.ids, width), 0
        assert row.n_tokens == len(ids) <= 16
        for piece in row.pieces:
            assert piece.offset == at
            at += piece.length
            rebuilt.setdefault(piece.doc_id, {})[piece.start] = ids[piece.offset:at]
        assert at == len(ids)
    assert {doc: sum((p[k] for k in sorted(p)), []) for doc, p in rebuilt.items()} \
        == {i: _ids(t, end_id) for i, t in enumerate(texts)}
    assert packing.packed_sequences(docs.limit(0), tokenizer=tokenizer).count() == 0


def test_shards_keep_to_their_limit_when_one_key_dominates(spark):
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"), F.lit(10).cast("long").alias("n_bytes"))
    rows = rows.unionByName(spark.createDataFrame([(None, 5000), (-1, 0)], "key long, n_bytes long"))
    addressed = stored(rows.withColumn("address", sharding.address(F.col("key"))), "rows")
    found = sharding.split_by_size(addressed, limit=1000).groupBy("shard").agg(
        F.count("*").alias("n"), F.sum("n_bytes").alias("size"), F.max("shard_bytes").alias("told"),
        F.max("n_bytes").alias("largest")).collect()
    assert sum(r.n for r in found) == 3002
    assert all(r.size == r.told and (r.size <= 1000 or r.largest == 5000) for r in found)
    names = sorted(r.shard for r in found)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.split_by_size(addressed.limit(0)).count() == 0


def test_shards_hold_whole_documents(spark, texts, scratch):
    docs = spark.createDataFrame([(i % 40, t, i) for i, t in enumerate(texts)] + [(None, "no id", -1)],
                                 "doc_id long, text string, address long")
    for limit in (300, 1 << 20):
        folder = f"{scratch}/shards-{limit}"
        found = sharding.write_shards(docs, folder, limit).collect()
        assert sorted(map(str, (r[:3] for r in found))) == sorted(map(str, map(tuple, docs.collect())))
        shards = {r.shard for r in found}
        assert (len(shards) > 1) == (limit == 300)
        for shard in shards:
            held = spark.read.parquet(f"{folder}/part=s{shard}").collect()
            size = sum(len(r.text or "") for r in held)
            assert {(r.shard, r.shard_bytes) for r in held} == {(shard, size)} and (size <= limit or len(held) == 1)
    assert sharding.write_shards(docs.limit(0), f"{scratch}/none").count() == 0


def _targets(sizes, weights, share, most):
    """Targets by raising all that are still free, one full source at a time."""
    full, total = set(), sum(sizes)
    while True:
        free = [i for i in range(len(sizes)) if i not in full]
        rest = share * total - sum(most * sizes[i] for i in full)
        level = rest / sum(weights[i % len(weights)] for i in free) if free else 0
        over = {i for i in free if level * weights[i % len(weights)] > most * sizes[i]}
        if not over:
            return [most * s if i in full else level * weights[i % len(weights)] for i, s in enumerate(sizes)]
        full |= over


def test_mix_meets_the_targets_of_its_sources(spark):
    rng = random.Random(5)
    names = ["B", "a", "z", "é", None]  # by code point
    rows = [(i, names[min(4, int(rng.expovariate(0.7)))], rng.randrange(0, 60)) for i in range(4000)]
    sized = spark.createDataFrame(rows, "doc_id long, source string, size long") \
        .withColumn("key", mixing.sampling_key(F.col("doc_id"), F.lit(1.0), 3))
    found = mixing.with_copies(sized, mixing.plan_mix(sized)).groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"),
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()
    found = {r.source: r for r in found}
    sizes = [sum(s for _, name, s in rows if name == n) for n in names]
    for name, size, target in zip(names, sizes, _targets(sizes, (5, 2, 1), 1.5, 2.0)):
        assert found[name].size == size and found[name].most <= 2
        assert found[name].target == pytest.approx(target)
        assert abs(found[name].taken - target) <= 30


def test_toxic_words_are_learned_and_found(spark):
    rng = random.Random(2)
    # "zorgface" is an insult made up for the test.
    def text(toxic):
        words = [f"word{rng.randrange(400)}" for _ in range(40)]
        return " ".join(words[:20] + ["zorgface"] * toxic + words[20:])

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("doc_id < 450").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "é zorgface!"), (None, "word1")], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score_documents(docs.select("doc_id", "text").unionByName(odd), model).collect()}
    assert all((found[i].score >= 0.7) == bool(toxic) for i, _, toxic in rows[450:])
    assert found[1000].score == found[1001].score < 0.5
    assert [tuple(s) for s in found[1002].spans] == [(2, 10)]
    assert None in found

    untaught = toxicity.train(docs.select("doc_id", "text"), docs.limit(0).select("doc_id", "toxic"))
    assert all(0 <= r.score < 0.5 for r in toxicity.score_documents(odd, untaught).collect())


def test_rarer_toxic_words_are_learned_from_many_documents(spark):
    # "zorgface" and "blimhead" are insults made up for the test; one toxic document in 40 has the second.
    rows = [(i, f"word{i % 97} word{i % 89} " + ("blimhead" if i % 80 == 0 else "zorgface" if i % 2 == 0 else "kind"), i % 2 == 0)
            for i in range(4000)]
    docs = spark.createDataFrame([(i, f"{text} word{i % 83} no{i}", int(toxic)) for i, text, toxic in rows],
                                 "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    found = toxicity.score_documents(spark.createDataFrame([(1, "a blimhead b")], "doc_id long, text string"), model).first()
    assert [tuple(s) for s in found.spans] == [(2, 10)]


def test_rule_order_never_changes_who_is_kept(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(1, prose, 1), (2, None, 2), (3, "", 3), (4, "again and " * 60, 4), (5, prose.upper(), 5), (6, prose + " #" * 40, 6), (1, prose, 1)],
        "doc_id long, text string, n_words long")
    rules = quality.BASE_RULES + quality.STYLE_RULES
    for order in (rules, rules[::-1]):
        kept = docs.where(quality.rejected_by(F.col("text"), order).isNull())
        assert [r.doc_id for r in kept.collect()] == [1, 1]
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_rules_run_by_what_they_reject_for_their_cost(spark):
    texts = [" ".join(f"w{i * j % 997}" for j in range(1500)) + "!" * (i % 2) for i in range(400)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    odd = quality.Rule("odd", lambda text: text.endswith("!"))
    costly = quality.Rule("costly", lambda text: text.endswith("!") & (quality.repeated_words(quality.words(text)) >= 0)
                          | (quality.repeated_words(quality.words(text)) < 0))
    even = quality.Rule("even", lambda text: ~text.endswith("!") & (F.char_length(F.regexp_replace(text, "[0-9]", "")) > 0))
    for rules in ([odd, costly, even], [costly, even, odd]):
        # Once the odd ones are gone, the costly rule has nothing left to reject.
        assert [r.name for r in quality.order_by_yield(docs, rules)] == ["odd", "even", "costly"]
    assert quality.order_by_yield(docs.limit(0), [costly, odd]) == [costly, odd]


def test_random_strings_and_very_long_runs(spark):
    # Made-up strings: a random key, an identifier in words, and a run far longer than any key.
    texts = ["key q7Zk2Xw9Lm4Tn8Rb5Vc1Yd6 end", "see some-module/with_words-and-marks12 there", "ab-" * 20_000 + "c1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(secret_scan.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in docs.select(
        "doc_id", secret_scan.secret_spans(F.col("text")).alias("spans")).collect()}
    assert found == {0: [("entropy", 4, 27)], 1: [], 2: []}


def test_random_letters_are_told_from_long_words(spark):
    # Made-up strings: a random key without digits, a long word, and names joined by capitals.
    texts = ["key qZkXwLmTnRbVcYdPaGhJ end", "Rechtsschutzversicherungsgesellschaften", "getHTTPResponseFromCustomerById",
             "AbstractWorkbookSheetFactory", "12345678901234567890123"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(secret_scan.KINDS[s.kind], s.start, s.end) for s in r.spans] for r in docs.select(
        "doc_id", secret_scan.secret_spans(F.col("text")).alias("spans")).collect() if r.spans}
    assert found == {0: [("entropy", 4, 24)]}
