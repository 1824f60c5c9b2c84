"""The n-gram similarity join against all pairs compared in plain Python."""

import random

import numpy as np
import pytest

from tidewatch.llm.components import connected_components
from tidewatch.llm.ngram_join import fewest_different, fine_sketch, signatures, similarity_components


def shingles(text, n):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def components(rows, n, percent):
    sets = {d: shingles(t, n) for d, t in rows}
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d)) for d in ids}


def near_copies(seed, groups=12, copies=9):
    """Made-up texts: groups of edited copies of one text, from a few words to several hundred."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for _ in range(groups):
        base = rng.choices(vocabulary, k=rng.choice([1, 3, 5, 8, 11, 16, 25, 60, 150, 400]))
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 40 + 1)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((len(rows), rng.choice([" ", "\n", "\t "]).join(text)))
    return rows


@pytest.mark.parametrize("ngram,percent,star_rounds", [(4, 85, 2), (5, 80, 0)])
def test_same_components_as_all_pairs(spark, ngram, percent, star_rounds):
    rows = near_copies(ngram)
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "one"), (1004, "ONE"), (1005, "one two"),
             (-5, "é" * 3), (-6, "É" * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = similarity_components(docs, ngram, percent, star_rounds).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(rows, ngram, percent)


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(5)
    for size in [*range(1, 40), 55, 90, 200, 700]:
        for _ in range(30):
            base = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
            other = base.copy()
            for _ in range(rng.integers(0, 1 + size * 15 // 185 + 1)):
                other[rng.integers(0, size)] = rng.integers(0, 1 << 63, dtype=np.uint64)
            other = other[rng.integers(0, 2):]
            a, b = np.unique(base), np.unique(other)
            both = len(np.intersect1d(a, b))
            if len(b) and 100 * both >= 85 * (len(a) + len(b) - both):
                assert len(np.intersect1d(signatures(a, 85), signatures(b, 85)))


def test_sketches_never_tell_more_differences_than_there_are():
    rng = np.random.default_rng(2)
    for size in (100, 140, 500, 1030, 5000):
        values = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        for dropped in (0, 1, size // 5, size // 2):
            other = values[dropped:]
            assert fewest_different(fine_sketch(values), fine_sketch(other)) <= dropped
        apart = fewest_different(fine_sketch(values), fine_sketch(values + np.uint64(1 << 20) * np.uint64(7) + np.uint64(1)))
        assert apart > size // 2 or size < 129


def test_empty_table_repeated_rows_and_other_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similarity_components(empty).count() == 0
    twice = spark.createDataFrame([(3, "a b c", 1, 2), (3, "a b c", 1, 2), (1, "a b c", 5, 6)],
                                  "doc_id long, text string, node long, component long")
    assert sorted(map(tuple, similarity_components(twice).collect())) == [(1, 1, 1), (3, 1, 1), (3, 1, 1)]


def test_shared_passage_and_rows_without_id(spark):
    """Unlike documents around one passage stay apart, whatever the size of its buckets; near copies among them link."""
    rng = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, f"{' '.join(f'w{rng.randrange(10**6)}' for _ in range(40))} {passage}") for i in range(80)]
    rows += [(100 + i, f"{rows[i][1]} end") for i in range(0, 80, 8)]
    docs = spark.createDataFrame([*rows, (None, rows[0][1]), (None, None)], "doc_id long, text string")
    for star_rounds in (0, 2):
        got = similarity_components(docs, star_rounds=star_rounds).collect()
        assert sorted(r.n_shingles for r in got if r.doc_id is None) == [0, 96]
        assert all(r.component_id is None for r in got if r.doc_id is None)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == components(rows, 5, 80)


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(100, 99), (99, 101)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {**{i: 0 for i in range(21)}, 99: 99, 100: 99, 101: 99}
