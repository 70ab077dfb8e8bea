"""Near duplicates, close vectors and fingerprints against brute force."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import covertree, minhash, simhash
from tillroll.llm.components import connected_components

from .rows import ODD, SCHEMA, by_id, documents, sentences


def groups_of(n: int, linked) -> list[int]:
    group = list(range(n))
    for a, b in combinations(range(n), 2):
        if linked(a, b):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    return group


def edited(text: str, seed: int, changes: int) -> str:
    words = text.split()
    rng = np.random.default_rng(seed)
    for i in rng.choice(len(words), changes, replace=False):
        words[i] = f"edit{seed}-{i}"
    return " ".join(words)


def test_near_duplicates_match_all_pairs(spark):
    base = sentences(1, 200)
    texts = [*ODD, None, "", "one", "ONE", base, base, base.upper()]
    texts += [edited(base, s, 1 + s % 9) for s in range(40)] + [sentences(s, 60) for s in range(2, 12)]

    def shingles(t):
        w = (t or "").encode().lower().split()
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} or ({tuple(w)} if w else set())

    sets = [shingles(t) for t in texts]
    expected = groups_of(len(texts), lambda a, b: sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    got = by_id(minhash.near_duplicates(documents(spark, texts), 3, 85))
    assert [got[i]["component_id"] for i in range(len(texts))] == expected
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_one_of_each_group_stays(spark):
    base = sentences(1, 200)
    docs = documents(spark, [base, base, edited(base, 3, 1), sentences(2, 200), None, None])
    twice = docs.unionAll(docs.where("doc_id = 3")).unionAll(spark.createDataFrame([(None, base, None, None, None, None)] * 2, SCHEMA))
    kept = minhash.deduplicated(twice)
    assert kept.columns == docs.columns
    assert sorted((r[0] is None, r[0] or 0) for r in kept.select("doc_id").collect()) == [(False, 0), (False, 3), (False, 4), (False, 5), (True, 0), (True, 0)]
    assert minhash.deduplicated(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(10, 30)] + [(100, 100 + i) for i in range(50)] + [(None, 3)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 31)}, **{i: 100 for i in range(100, 150)}}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(3, 16))
    rows = [(centre[i % 3] + rng.normal(scale=0.03 * (i % 9), size=16)).tolist() for i in range(120)]
    rows += [rows[0], [2 * x for x in rows[1]], rng.normal(size=16).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    vectors = spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<double>")
    x = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    cosine = x @ x.T
    got = {r["vec_id"]: r for r in covertree.vector_groups(vectors).collect()}
    n = len(rows)
    assert [got[i]["n_links"] for i in range(n)] == ((cosine >= 0.95).sum(1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(n)] == groups_of(n, lambda a, b: cosine[a, b] >= 0.95)
    assert [got[n + i]["n_links"] for i in range(len(odd))] == [0, 0, 0, 0, 0, 1, 1]
    assert covertree.vector_groups(vectors.limit(0)).count() == 0


def test_blocks_of_a_tree_find_each_link_once():
    rng = np.random.default_rng(8)
    x = np.repeat(rng.normal(size=(30, 8)), 10, axis=0) + rng.normal(scale=0.1, size=(300, 8))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    ids = np.arange(300)
    a, b = (covertree.CoverTree(p, covertree.levels_of(p)) for p in (x[:170], x[170:]))
    total = np.zeros(300, int)
    for left, right, i, j in ((a, a, ids[:170], ids[:170]), (a, b, ids[:170], ids[170:]), (b, b, ids[170:], ids[170:])):
        found, n, _ = covertree.block_links(i, left, j, right, 0.95)
        total[found] += n
    assert total.tolist() == ((x @ x.T >= 0.95).sum(1) - 1).tolist()


def test_fingerprints_of_equal_and_similar_texts(spark):
    base = sentences(1, 300)
    docs = documents(spark, [base, base, edited(base, 2, 6), sentences(2, 300), *ODD])
    got = by_id(simhash.fingerprints(docs, ["doc_id"], "text"))
    bits = {i: (r["high"] % 2**64) << 64 | r["low"] % 2**64 for i, r in got.items()}
    assert len(bits) == 4 + len(ODD) and bits[0] == bits[1] and bits[4] == bits[5] == bits[6] == 0
    assert (bits[0] ^ bits[2]).bit_count() < 40 < (bits[0] ^ bits[3]).bit_count()


def test_near_fingerprints_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    values = [int(rng.integers(2**63)) << 64 | int(rng.integers(2**63)) for _ in range(5)]
    values += [v ^ sum(1 << int(b) for b in rng.choice(128, k, replace=False)) for v in values for k in (1, 2, 3, 4, 5)]
    signed = [(i, *(int(np.uint64(h).astype(np.int64)) for h in (v >> 64, v & (2**64 - 1)))) for i, v in enumerate(values)]
    table = spark.createDataFrame(signed, "id long, high long, low long")
    expected = {(a, b) for a in range(len(values)) for b in range(len(values)) if a != b and (values[a] ^ values[b]).bit_count() <= 3}
    assert {(r["query"], r["found"]) for r in simhash.near_fingerprints(table, table, radius=3).collect()} == expected


def test_no_fingerprint_within_the_radius_is_missed(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(128) for _ in range(200)]
    values += [v ^ sum(1 << b for b in rng.sample(range(128), 13 + i % 5)) for i, v in enumerate(values)]
    halves = [(i, *((half ^ (1 << 63)) - (1 << 63) for half in (v >> 64, v % (1 << 64)))) for i, v in enumerate(values)]
    table = spark.createDataFrame(halves, "id long, high long, low long")
    expected = {(a, b, (v ^ w).bit_count()) for a, v in enumerate(values) for b, w in enumerate(values) if a != b and (v ^ w).bit_count() <= 16}
    found = [tuple(r) for r in simhash.near_fingerprints(table, table).collect()]
    assert len(expected) == 320 and len(found) == len(expected) and set(found) == expected


def test_nine_in_ten_near_copies_are_close(spark):
    """Texts that share four in five of their five-word runs, found by comparing all runs, against the search."""
    rng, texts = random.Random(9), []
    for i in range(150):
        words = sentences(i, rng.randrange(120, 500), 3000).split()
        texts += [" ".join(words), " ".join(f"new{rng.random()}" if rng.random() < rng.choice([0.005, 0.02]) else w for w in words)]
    runs = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    alike = {(a, b) for a in range(len(texts)) for b in range(len(texts)) if a != b and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b])}
    made = simhash.fingerprints(documents(spark, texts), ["doc_id"], "text").withColumnRenamed("doc_id", "id")
    index = made.groupBy("high", "low").agg(F.min("id").alias("id"))  # equal texts are found by their equal fingerprints
    pairs = simhash.near_fingerprints(made, index).collect()
    found = {(r["query"], r["found"]) for r in pairs}
    assert len(found) == len(pairs) and found <= alike | {(a, b) for a, b in found if a // 2 == b // 2}
    ids = {(r["high"], r["low"]): r["id"] for r in index.collect()}
    stands_for = {r["id"]: ids[r["high"], r["low"]] for r in made.collect()}
    caught = [(a, b) for a, b in alike if stands_for[a] == stands_for[b] or (a, stands_for[b]) in found]
    assert len(alike) > 200 and len(caught) >= 0.9 * len(alike)


@pytest.mark.parametrize("rows_in_range", [2, 7, 2000])
def test_successors_across_ranges(spark, monkeypatch, rows_in_range):
    monkeypatch.setattr(simhash, "RANGE_ROWS", rows_in_range)
    ids = [3, 90, 7, 8, 1000, 12, 13, 14, -5, 20, 21]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    down = sorted(ids, reverse=True)
    expected = {a: b for a, b in zip(down, down[1:] + down[:1])}
    rows = simhash.with_successor(docs).collect()
    assert {r["doc_id"]: r["next_id"] for r in rows} == expected and len(rows) == len(ids)
    assert all(r["next_text"] == f"t{r['next_id']}" for r in rows)
    assert simhash.with_successor(docs.limit(0)).select(F.count("*")).first()[0] == 0


def test_hex_of_halves(spark):
    row = spark.range(1).select(simhash.as_hex(F.lit(-1).cast("long"), F.lit(10).cast("long"))).first()
    assert row[0] == "f" * 16 + "000000000000000a" and len(hashlib.md5(b"").hexdigest()) == 32
