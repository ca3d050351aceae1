"""The n-gram join against a comparison of all pairs, on small made-up texts."""

import random

import numpy as np
import pytest

from kobo.llm import jaccard_join as join
from tests.llm import brute


def _edited(rng, words, edits):
    words = words.copy()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [None, "", " \n", "One two", "one TWO ", "a b c d", "a b c d e"]
    passage = [f"shared{i}" for i in range(60)]
    for length in (8, 30, 90, 400, 1500):
        base = [f"w{rng.randrange(5000)}" for _ in range(length)]
        # From exact copies to texts on either side of the limit; some share a passage with all others.
        texts += [" ".join(_edited(rng, base, e * length // 300)) for e in (0, 0, 3, 6, 9, 12, 15, 18, 40) for _ in range(2)]
        texts += [" ".join(base[: length // 2] + passage), " ".join(passage + base[length // 2:])]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block", [1000, 7])
def test_groups_are_those_of_all_pairs(spark, monkeypatch, rows, block):
    monkeypatch.setattr(join, "BLOCK", block)
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, tile long")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join.jaccard_join(docs).collect()}
    assert found == brute.near_duplicates(rows, size=4)


def test_empty_tables_missing_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "x y z"), (4, "A b c d e"), (4, "p q"), (7, "p q")],
                                 "doc_id long, text string")
    found = sorted(join.jaccard_join(docs).collect(), key=str)
    assert [tuple(r) for r in found] == [(4, 1, 4), (4, 2, 4), (7, 1, 4), (None, 1, None), (None, 2, 4)]
    assert join.jaccard_join(docs.limit(0)).count() == 0


def test_similar_sets_always_share_a_tile():
    rng = np.random.default_rng(1)
    for size in list(range(6, 60)) + [100, 150, 215]:
        both = rng.integers(0, 2**64, size, np.uint64, endpoint=False)
        for extra in range(int(size / 0.85) - size + 1):
            other = np.append(both, rng.integers(0, 2**64, extra, np.uint64))
            names = [set(join.tiles(s, join.mix(s), 85).tolist()) for s in (np.sort(both), np.sort(other))]
            assert not extra or names[0] & names[1]
