"""Exact search and near-duplicate groups against brute force."""

import random

import xxhash
from pyspark.sql import functions as F

from hotcube.llm import exact_search, simhash

WORDS = "ein kleiner Text wird hier aus Wörtern gebaut und danach verglichen damit Gruppen entstehen".split()


def test_search_equals_brute_force_with_ties_repeats_and_unusable_vectors(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice((0.0, 0.25, -0.5, 0.013)) for _ in range(6)]) for i in range(120)]
    rows += [(7, [0.25] * 6), (200, None), (201, [0.1, None]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (None, [0.5] * 6), (204, []), (205, [0.5] * 9)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", exact_search.integer_weights(F.col("embedding")).alias("weights"))
    usable = [(r.vec_id, r.weights) for r in df.collect() if r.vec_id is not None and r.weights is not None]
    assert {i for i, _ in usable}.isdisjoint({200, 201, 202, 203})
    asking = {}
    for i, w in usable:
        if i % 10 == 0 or i == 7:
            asking[i] = min(asking.get(i, w), w)
    want = set()
    for q, weights in asking.items():
        found = sorted((-sum(a * b for a, b in zip(weights, w)), i) for i, w in usable if i != q)[:5]
        want |= {(q, r, i, -s) for r, (s, i) in enumerate(found, 1)}
    got = exact_search.top_k(df, (F.col("vec_id") % 10 == 0) | (F.col("vec_id") == 7), k=5)
    assert {tuple(r) for r in got.collect()} == want
    assert exact_search.top_k(df.limit(0), F.lit(True)).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(items):
    """Smallest id reachable over fingerprints that differ in at most two bits."""
    root = {i: i for i, _ in items}
    changed = True
    while changed:
        changed = False
        for i, a in items:
            for j, b in items:
                if root[j] < root[i] and (a ^ b).bit_count() <= 2:
                    root[i], changed = root[j], True
    return root


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(WORDS, k=rng.choice((0, 1, 2, 3, 40, 200)))) for _ in range(60)]
    texts += [t + " ende" for t in texts[:30]] + texts[:20] + [None, "", " \n", "ÄB ÄB"]
    rows = [(i * 3 + 1, t, "x") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string")).collect()
    want = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == want
    assert {r.doc_id: r.component_id for r in found} == components(sorted(want.items()))


def test_links_connect_dense_clouds_and_chains(spark):
    rng = random.Random(3)
    codes = {rng.getrandbits(64) for _ in range(50)}
    for base in list(codes)[:6]:
        code = base
        for _ in range(60):  # a chain of small steps
            code ^= 1 << rng.randrange(64)
            codes.add(code)
        codes |= {base ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)}
    signed = [(c - 2**64 if c >= 2**63 else c,) for c in codes]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"))
    assert links.count() < 3 * len(codes)
    roots = {r.node: r.root for r in simhash.connected_components(links).collect()}
    want = components(sorted((s, s % 2**64) for (s,) in signed))
    assert {s: roots.get(s, s) for (s,) in signed} == want


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", "p"), (3, "A b c d", "q"), (9, "something else entirely here", "r"), (None, "a b c d", "s")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    assert {(r.doc_id, r.fingerprint) for r in kept.collect()} == {(3, "q"), (9, "r")}


def test_repeated_and_null_ids_leave_one_row_of_each_group(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (2, "nothing like the others here"), (None, "a b c d"), (None, "only without an id"), (None, "only without an id"), (7, None), (7, None)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], rows[3], rows[5], rows[7]]))
