"""Archives, resampling and manifests against plain versions on small rows that the tests build."""
import math
import re
import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from shelfrank.llm import manifest, resampling, web_archives
from tests.llm.conftest import NORTH, SOUTH

#: Payloads that look like the end of a record, a chunk or the start of an archive; made up for the tests.
PAYLOADS = [None, "", "<p>a</p>", "<p>a</p>", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc", "0\r\n\r\n",
            "é" * 3000, "é" * 3000, "x" * 70_000 + "\U0001F600", NORTH * 50]


def stored(row):
    return tuple(row[c] for c in ("page", "record_type", "refers", "payload_bytes", "payload_digest"))


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip(spark, out_dir, compression):
    pages = [(i, f"http://example.org/{i}/é \n", html) for i, html in enumerate(PAYLOADS)]
    pages += [(None, None, "<p>a</p>"), (3, None, "<p>a</p>"), (None, "", "only")]
    frame = spark.createDataFrame([(*p, "?") for p in pages], "page_id bigint, url string, html string, payload string")
    web_archives.write_archives(frame, f"{out_dir}/a", segment_bytes=1001, compression=compression)
    own = F.col("fields")
    read = web_archives.read_archives(spark, f"{out_dir}/a").withColumns(
        {"page": own["page-id"].cast("int"), "refers": own["refers-to-page-id"].cast("int")}).collect()
    first = {}
    for i, _, html in pages:
        first[html or ""] = max(first.get(html or "", -1), -1 if i is None else i)
    wanted, texts = [], []
    for i, _, html in pages:
        data = (html or "").encode()
        head = first[html or ""]
        again = head not in (i, -1)
        wanted.append((i, "revisit" if again else "response", head if again else None, len(data),
                       b32encode(sha1(data).digest()).decode()))
        texts += [] if again else [data]
    assert Counter(map(stored, read)) == Counter(wanted)
    assert Counter(bytes(r["payload"]) for r in read if r["record_type"] == "response") == Counter(texts)
    short = web_archives.read_archives(spark, f"{out_dir}/a", payloads=False)
    assert short.where("payload is not null").count() == 0 and short.count() == len(pages)


def test_archives_that_are_not_whole(spark, out_dir):
    empty = spark.createDataFrame([], "page_id bigint, url string, html string")
    web_archives.write_archives(empty, f"{out_dir}/none")
    assert web_archives.read_archives(spark, f"{out_dir}/none").count() == 0
    segments = list(web_archives.page_records(
        {"page_id": 1, "url": None, "html": "text " * 100, "first_id": None, "first_url": None}, "2020-01-01T00:00:00Z", 200))
    assert len(segments) == 3
    for name, kept in (("first", segments[1:]), ("middle", segments[:1] + segments[2:]), ("last", segments[:-1])):
        rows = spark.createDataFrame([(r.decode(),) for r in kept], "record string")
        rows.write.option("lineSep", "\r\n\r\n").text(f"{out_dir}/{name}")
        with pytest.raises(PythonException, match="are not the whole record"):
            web_archives.read_archives(spark, f"{out_dir}/{name}").collect()
    with pytest.raises(ValueError, match="cut off"):
        list(web_archives.records(segments[0][:-1]))


def resampled(docs, target, most_words, buckets=50, least=3, percent=30):
    """The draw in plain Python, for texts without letters outside ASCII in upper case."""
    def bag(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]
    own = [(i, *bag(text)) for i, text in docs]
    s, t = Counter(b for _, _, x in own for b in x), Counter(b for text in target for b in bag(text)[1])
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)}
    rows = []
    for i, words, x in own:
        weight = sum(map(gain.get, x)) // len(x) if x else 0
        h = int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((words >= least, weight - math.ceil(1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), i, len(x), weight))
    rows.sort(key=lambda r: (not r[0], -r[1], r[2] is not None, r[2], r[3]))
    last = percent * sum(r[0] for r in rows) // 100
    return [(i, n, weight, score, k if k <= last else None) for k, (_, score, i, n, weight) in enumerate(rows, 1)]


@pytest.mark.parametrize("most_words", [1, 3])
def test_resampling_equals_plain_version(spark, odd_documents, no_documents, most_words, monkeypatch):
    target = spark.createDataFrame([(SOUTH,), (None,), ("",)], "text string")
    settings = {"percent": 30, "least_words": 3, "buckets": 50, "most_words": most_words}
    found = resampling.ranked(odd_documents, target, **settings).collect()
    wanted = resampled([(r["doc_id"], r["text"]) for r in odd_documents.collect()], [SOUTH, None, ""], most_words)
    assert Counter(map(tuple, found)) == Counter(wanted)
    kept = resampling.drawn(odd_documents, target, **settings)
    assert kept.columns == odd_documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {w[0] for w in wanted if w[4]} - {None}
    assert resampling.ranked(no_documents, target).count() == 0
    assert resampling.ranked(odd_documents, target.limit(0)).count() == odd_documents.count()


def test_long_texts_are_split_between_words():
    split = resampling.Split(resampling.Regex(resampling.WORD), "removed", invert=True)
    text = "word1 " * 100_000 + "y" * 300_000 + " END"
    assert [w for ws in resampling.word_lists(text, split) for w in ws] == text.lower().split()


def test_the_pattern_splits_only_texts_with_white_space_inside_words():
    class Pattern:
        asked = []

        def pre_tokenize_str(self, text):
            self.asked.append(text)
            return [(word, None) for word in re.findall(resampling.WORD, text)]

    texts = ["".join(map(chr, range(128))) + " A_b", "É\x7f½a b²", "one\u00a0word two", "x\u2003y\x85 z"]
    for text in texts:
        lower = text.encode().lower().decode()
        found = [w for ws in resampling.word_lists(text, Pattern()) for w in ws]
        assert found == re.findall(resampling.WORD, lower)
    assert Pattern.asked == [t.lower() for t in texts[2:]]


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([sha256("".join(last[i:i + 8]).encode()).hexdigest() for i in range(0, len(last), 8)])
    return levels


@pytest.mark.parametrize("most_levels", [1, 3])
def test_manifest_equals_plain_trees(spark, most_levels):
    odd = [(None, None, None, None, None, "x"), (5, "", "", 0, "", ""), (5, "", "", 0, "", ""), (6, "s", "", 1, "Aé", "aé")]
    rows = odd + [(i, "s", "n", i, f"T{i}", f"t{i}" if i % 7 == 0 else f"T{i}") for i in range(700)]
    rows += [(i, "s", f"l{i}", i, "t", "t") for i in range(70)]
    docs = spark.createDataFrame([(*r, "?") for r in rows], "doc_id int, source string, lang string, n_chars int, "
                                                            "text string, arrived string, digest string")
    found = manifest.manifest(docs.repartition(5), "arrived", most_levels).collect()

    def leaf(*fields):
        return sha256("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields).encode()).hexdigest()

    groups = {}
    for i, source, lang, n, text, arrived in rows:
        groups.setdefault(lang, []).append((i, leaf(i, source, lang, n, text), leaf(i, source, lang, n, arrived)))
    order = sorted(groups, key=lambda k: (k is not None, (k or "").encode()))
    trees = [levels_of([x[1] for x in sorted(groups[k], key=lambda x: (x[0] or -1, x[1]))]) for k in order]
    top = levels_of([t[-1][0] for t in trees])
    wanted = Counter()
    for place, (k, tree) in enumerate(zip(order, trees)):
        for at, (i, own, arrived) in enumerate(sorted(groups[k], key=lambda x: (x[0] or -1, x[1]))):
            proof, node = "", arrived
            for levels, j in ((tree, at), (top, place)):
                for nodes in levels[:-1]:
                    run = j // 8 * 8
                    left, right = "".join(nodes[run:j]), "".join(nodes[j + 1:run + 8])
                    proof, node, j = proof + left + right, sha256((left + node + right).encode()).hexdigest(), j // 8
            wanted[i, own, tree[-1][0], top[-1][0], sha256(proof.encode()).hexdigest(), node, node == top[-1][0]] += 1
    assert Counter(map(tuple, found)) == wanted
    assert manifest.manifest(docs.limit(0)).count() == 0
    assert manifest.manifest(docs.where("doc_id = 6")).select("verified").first()[0]
