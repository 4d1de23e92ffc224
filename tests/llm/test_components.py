"""Near-duplicate components against brute force over all pairs, on small made-up texts."""

import random
import re

import numpy as np
import pytest

from velocast.llm import setsketch


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice("river stone walk under green light after many quiet year".split()) + str(rng.randrange(9)) for _ in range(n)]


def expected(rows: list[tuple]) -> dict:
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.fixture(scope="module")
def texts():
    """A chain whose ends differ, near copies of one base, exact copies, short, odd and empty texts."""
    rows = [" ".join(words(i, 50)) for i in range(30)]
    base = words(77, 150)
    rows += [" ".join(base[:i * 4] + [f"new{i}"] + base[i * 4 + 1:]) for i in range(30)]
    chain = words(78, 120)
    rows += [" ".join(chain[:k] + [f"other{j}" for j in range(k)] + chain[k * 2:]) for k in range(0, 40, 4)]
    rows += [" ".join(base[i:i + 140]) for i in range(10)]
    rows += [rows[0], rows[0].upper(), "", None, " \t ", "one two", "One\x0btwo", "one two", "ÉTÉ a b c d", "été a b c d", "a b c d"]
    order = random.Random(5)
    ids = order.sample(range(1000), len(rows))
    return list(zip(ids, rows))


@pytest.mark.parametrize("tile", [200_000, 900])
def test_components_equal_brute_force(spark, texts, monkeypatch, tile):
    monkeypatch.setattr(setsketch, "TILE", tile)
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in texts], "doc_id long, text string, component_id string, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in setsketch.near_duplicates(df).collect()}
    assert got == expected(texts)


def test_rows_without_or_with_repeated_ids(spark):
    text = " ".join(words(1, 30))
    df = spark.createDataFrame([(5, text), (3, text), (3, text), (None, text), (None, "alone here now then"), (9, None)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.component_id, r.kept) for r in setsketch.near_duplicates(df).collect()), key=str)
    assert got == [(0, 3, False), (0, None, True), (3, 3, True), (3, 3, True), (5, 3, False), (9, 9, True)]
    assert setsketch.near_duplicates(df.limit(0)).count() == 0


def test_registers_merge_and_tell_similarity():
    make = setsketch.register_maker(2000)
    rng = np.random.default_rng(3)
    grams = np.sort(rng.integers(0, 2 ** 63, 3000, dtype=np.uint64))
    a, b = grams[:2000], grams[1000:]
    assert (np.maximum(make(a), make(b)) == make(grams)).all()
    assert abs((make(a) == make(b)).mean() - 1 / 3) < 0.05
    sizes = np.array([2000, 2000])
    others = np.stack([make(b), make(np.concatenate([a[:1850], b[-150:]]))])
    assert setsketch.may_reach(0.8, 2000, sizes, make(a), others).tolist() == [False, True]
