"""SimHash components against a brute-force version, on rows made up for the tests."""

import itertools
import random
import re

import pytest
import xxhash

from factloom.llm.simhash import fingerprint, fingerprint_links, simhash_components


def slow_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def components(values):
    """Smallest index reachable from each value over pairs that differ in at most two bits."""
    label = list(range(len(values)))
    pairs = [(i, j) for i, j in itertools.combinations(range(len(values)), 2) if (values[i] ^ values[j]).bit_count() <= 2]
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            if label[i] != label[j]:
                label[i] = label[j] = min(label[i], label[j])
                changed = True
    return label


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["Alpha", "beta", "GAMMA", "straße", "Éa", "x", "y z", "1.", "½"]
    texts = [None, "", " \t\r\n", "one", "One", "one\x0btwo", " ", "A" * 5000]
    for _ in range(25):
        base = [rng.choice(vocabulary) + str(rng.randrange(40)) for _ in range(rng.randrange(1, 300))]
        for _ in range(6):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    rows = [(n, t, "x") for n, t in enumerate(texts)]
    found = simhash_components(spark.createDataFrame(rows + [rows[3], (None, "one", "x")], "doc_id long, text string, fingerprint string")).collect()
    values = [slow_fingerprint(t) for t in texts]
    expected = [(n, f"{v:016x}", c) for n, (v, c) in enumerate(zip(values, components(values), strict=True))]
    assert len({c for _, _, c in expected}) < len(texts) - 20
    assert sorted(tuple(r) for r in found if r["doc_id"] is not None) == sorted([*expected, expected[3]])
    assert [tuple(r)[1:] for r in found if r["doc_id"] is None] == [expected[3][1:]]


@pytest.mark.parametrize("crowd", [1, 8, 1000])
def test_links_connect_what_brute_force_connects(spark, crowd):
    rng = random.Random(crowd)
    centres = [rng.getrandbits(64) for _ in range(12)]
    values = set()
    for centre in centres:
        for _ in range(40):
            values.add(centre ^ sum({1 << rng.randrange(20, 44) for _ in range(rng.randrange(5))}))
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), crowd).collect()
    label = {v: v for v in values}
    for a, b in links * len(values):
        if label[a] != label[b]:
            label[a] = label[b] = min(label[a], label[b])
    expected = components([v % (1 << 64) for v in values])
    assert [values.index(label[v]) for v in values] == expected


def test_exploded_fingerprints_are_never_broadcast(spark, tmp_path):
    spark.range(3000).selectExpr("xxhash64(id) AS fingerprint").write.parquet(f"{tmp_path}/distinct")
    links = fingerprint_links(spark.read.parquet(f"{tmp_path}/distinct"))
    lines = [re.match(r"[\s:+|-]*", line).end() * " " + re.sub(r"^[\s:+|-]*", "", line) for line in links._jdf.queryExecution().executedPlan().toString().splitlines()]
    depth = None
    for line in lines:
        indent = len(line) - len(line.lstrip())
        depth = None if depth is not None and indent <= depth else depth
        assert depth is None or "Generate" not in line
        depth = indent if depth is None and "BroadcastExchange" in line else depth
    assert any("Generate" in line for line in lines)


def test_empty_table_and_long_texts(spark):
    assert simhash_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    text = " ".join(str(n % 977) for n in range(150_000))
    assert fingerprint(text.encode()) % (1 << 64) == slow_fingerprint(text)
