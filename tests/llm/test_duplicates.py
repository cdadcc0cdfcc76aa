import random

import numpy as np
import xxhash

from shelfrank.llm import decontamination, fingerprints, repeated_passages, simhash
from shelfrank.llm.components import connected_components
from shelfrank.llm.scratch import Scratch


def _texts(seed, count, words, vocabulary=400):
    draw = random.Random(seed)
    return [" ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words)) for _ in range(count)]


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def test_fingerprint_is_the_majority_of_shingle_bits():
    for text in ["A b c D e", "one two", "x"]:
        words = text.lower().split()
        runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_links_equal_brute_force(spark):
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(300)]
    near = [x ^ sum(1 << b for b in draw.sample(range(64), draw.randrange(4))) for x in base for _ in range(3)]
    values = np.array(sorted({*base, *near}), np.uint64)
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    group = {int(v): int(v) for v in values}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for i, v in enumerate(values):
        for w in values[:i][np.bitwise_count(values[:i] ^ v) <= 2]:
            group[root(int(v))] = root(int(w))
    wanted = {frozenset(x for x in group if root(x) == r) for r in {root(x) for x in group}}
    for part in (8192, 4):   # also with keys that must be dealt out in parts
        links = simhash.fingerprint_links(prints, 2, part=part)
        labels = {r["node"]: r["component"] for r in connected_components(links, Scratch(spark)).collect()}
        found = {}
        for v in values:
            own = int(v.view(np.int64))
            found.setdefault(labels.get(own, own), set()).add(int(v))
        assert {frozenset(x) for x in found.values()} == wanted


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 95), (95, 99), (7, 7)], "a bigint, b bigint")
    labels = {r["node"]: r["component"] for r in connected_components(edges, Scratch(spark)).collect()}
    assert labels == {**{i: 0 for i in range(1, 41)}, 95: 90, 99: 90}


def test_near_duplicates_of_odd_documents(spark, odd_documents, no_documents):
    groups = {r["doc_id"]: r for r in simhash.near_duplicates(odd_documents).collect()}
    assert {groups[i]["component_id"] for i in (1, 2, 3)} == {1}
    assert groups[1]["fingerprint"] == "0" * 16
    kept = simhash.without_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(6) == 1 and None in ids and 2 not in ids
    assert simhash.near_duplicates(no_documents).count() == 0


def test_contained_items_equal_brute_force(spark):
    texts = _texts(1, 60, 900)
    items = _texts(2, 40, 12) + _texts(3, 20, 45) + ["tiny item", "alone", "three short words"]
    for i, item in enumerate(items):
        words = texts[i % 60].split()
        inserted = item.split()
        if i % 3 == 0:
            inserted[len(inserted) // 2] = "changed"
        texts[i % 60] = " ".join(words[:100 + i] + inserted + words[100 + i:])
    shingles = lambda t, n: {tuple(t.split()[k:k + n]) for k in range(len(t.split()) - n + 1)}
    wanted = set()
    for d, text in enumerate(texts):
        own = {n: shingles(text, n) for n in range(1, 6)}
        for i, item in enumerate(items):
            n = min(5, len(item.split()))
            if len(shingles(item, n) & own[n]) >= 0.8 * len(shingles(item, n)):
                wanted.add((d, i))
    table = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    for block in (16 << 20, 2000):
        found = decontamination.contaminated_pairs(_docs(spark, texts), table, block_bytes=block)
        assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == wanted
    assert {(1, 61), (2, 62)} <= wanted


def test_decontamination_of_odd_documents(spark, odd_documents, no_documents):
    items = odd_documents.where("doc_id in (1, 2, 4, 6)").selectExpr("doc_id as item_id", "text", "score as doc_id")
    found = decontamination.contaminated_pairs(odd_documents.where("doc_id is not null"), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(6, 6), (7, 6), (4, 4)}
    kept = decontamination.without_contaminated(odd_documents, items)
    assert kept.columns == odd_documents.columns and kept.count() == 7
    assert decontamination.contaminated_pairs(no_documents, items).count() == 0
    assert decontamination.contaminated_pairs(odd_documents, items.limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    texts = _texts(5, 30, 200)
    passage = _texts(6, 1, 57)[0]
    for i in (3, 9, 20):
        texts[i] = texts[i][:300 + i] + " " + passage + " " + texts[i][300 + i:]
    texts[25] = texts[4]
    texts[26] = passage + " " + passage
    for size in (50, 7):
        seen, wanted = {}, {}
        for d, text in enumerate(texts):
            words = text.split()
            gone = set()
            for i in range(len(words) - size + 1):
                if seen.setdefault(tuple(words[i:i + size]), d) < d:
                    gone.update(range(i, i + size))
            wanted[d] = " ".join(w for i, w in enumerate(words) if i not in gone)
        found = repeated_passages.without_repeated_passages(_docs(spark, texts), size).collect()
        assert {r["doc_id"]: r["kept_text"] for r in found} == wanted
        assert all(r["n_words"] - r["n_removed"] == len(r["kept_text"].split()) for r in found)


def test_repeated_passages_of_odd_documents(odd_documents, no_documents):
    found = repeated_passages.without_repeated_passages(odd_documents, 10).collect()
    assert len(found) == odd_documents.count()
    left = {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in found}
    assert left[1] == left[2] == left[3] == (0, 0)
    assert left[6] == (42, 0) and left[7] == (28000, 28000) and left[None] == (14, 0)
    assert repeated_passages.without_repeated_passages(no_documents).count() == 0


def test_sketches_estimate_containment(spark, odd_documents):
    long, short = _texts(8, 2, 4000, 100_000)
    rows = [(long, " ".join(long.split()[1000:1800])), (long, long), (long, short), ("", ""), ("", long)]
    table = spark.createDataFrame(rows, "a string, b string")
    table = fingerprints.with_sketch(fingerprints.with_sketch(table, "a", "x"), "b", "y")
    got = table.select(fingerprints.containment("y", "x"), fingerprints.containment("x", "y"),
                       fingerprints.likeness("x", "y"), fingerprints.merged("x", "y"), "x").collect()
    assert got[0][0] == 1 and abs(got[0][1] - 0.2) < 0.06
    assert got[1][2] == 1 and got[2][2] == 0 and got[3][2] == 1 and got[4][2] == 0
    assert got[0][3] == got[0][4]
    # Short texts beside a long one: where no hash can be compared, all shingles decide.
    words, other = long.split(), short.split()
    rows = [(long, " ".join(source[i:i + 8]), float(source is words))
            for source in (words, other) for i in range(0, 1600, 40)]
    table = spark.createDataFrame([*rows, ("", "", 1.0), (long, None, 0.0)], "a string, b string, want double")
    table = fingerprints.with_sketch(fingerprints.with_sketch(table, "a", "x"), "b", "y")
    got = table.select("want", "b", fingerprints.containment("y", "x").alias("part"),
                       fingerprints.likeness("x", "y").alias("near"),
                       fingerprints.exact_likeness("a", "b").alias("exact")).collect()
    assert all(r["exact"] == r["want"] and r["near"] in (None, r["want"]) for r in got)
    assert all(r["part"] in (None, r["want"]) for r in got if r["b"])
    assert 0 < sum(r["near"] is None for r in got) < len(got)
    odd = fingerprints.with_sketch(odd_documents, "text", "sketch")
    assert odd.columns == [*odd_documents.columns, "sketch"]
    sizes = {r["doc_id"]: len(r["sketch"]) for r in odd.collect()}
    assert sizes[1] == sizes[3] == 0 and sizes[4] == 1
