import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfrank.llm import jobs, language_id, mixing, personal_data, quality, token_files, toxicity
from tests.llm.conftest import NORTH, SOUTH


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [(i, " ".join(random.Random(i).sample((NORTH, SOUTH)[i % 2].split(), 12)), "ns"[i % 2])
            for i in range(60)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_languages_of_mixed_text(spark, two_languages, odd_documents, no_documents):
    model = language_id.fit(two_languages)
    docs = spark.createDataFrame([(1, NORTH * 2 + SOUTH), (2, SOUTH), (3, "1, 2")], "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in language_id.identify(docs, model).collect()}
    assert [(s["words"], s["lang"]) for s in found[1]["spans"]] == [(28, "n"), (14, "s")]
    assert found[1]["lang_pred"] == "n" and found[2]["lang_pred"] == "s" and found[2]["score"] == 1
    assert found[3]["lang_pred"] == "und"
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(odd_documents, model).collect()}
    assert odd[1] == odd[2] == odd[3] == odd[5] == "und" and odd[7] == "n" and odd[9] == "s"
    kept = language_id.in_known_language(odd_documents, model)
    assert kept.columns == odd_documents.columns and kept.where("doc_id in (1, 2, 3, 5)").count() == 0
    assert language_id.fit(no_documents) is None
    assert language_id.identify(odd_documents, None).where("lang_pred != 'und'").count() == 0


def test_single_language_texts_need_no_search():
    draw = np.random.default_rng(1)
    scores = -draw.exponential(2, (4000, 3)).astype(np.float32)
    firsts = np.array([0, 0, 1, 40, 900, 900, 4000])
    assert (language_id.best_paths(scores, firsts, 12) == language_id.viterbi(scores, firsts, 12)).all()


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_round_trip(spark, odd_documents, no_documents, tokenizer_file, out_dir):
    docs = odd_documents.where("doc_id is not null").unionByName(
        odd_documents.limit(1).withColumn("doc_id", F.lit(-5).cast("bigint"))
        .withColumn("text", F.lit("ΑΣ Σ. don't <|endoftext|> I'LL a\xa0b ½")))
    token_files.write_tokens(docs, f"{out_dir}/a", tokenizer_file, block_bytes=50)
    encode = Tokenizer.from_file(tokenizer_file).encode
    start, wanted = 0, []
    for doc_id, text in sorted((r["doc_id"], r["text"] or "") for r in docs.collect()):
        ids = np.array(encode(text, add_special_tokens=False).ids + [1], "<u4").tobytes()
        wanted.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), ids))
        start += len(ids) // 4
    found = token_files.read_tokens(spark, f"{out_dir}/a").orderBy("start").collect()
    assert [tuple(r)[:4] + (bytes(r[4]),) for r in found] == wanted
    some = token_files.read_tokens(spark, f"{out_dir}/a", [7, 9, 1000]).orderBy("start").collect()
    assert [tuple(r)[:4] for r in some] == [w[:4] for w in wanted if w[0] in (7, 9)]
    token_files.write_tokens(no_documents, f"{out_dir}/b", tokenizer_file)
    assert token_files.read_tokens(spark, f"{out_dir}/b").count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Invented texts: toxic ones hold an insult, poor ones are all marks."""
    rows = []
    for i in range(900):
        draw = random.Random(i)
        words = ["".join(draw.choices("aeioubdgklmnprst", k=draw.randrange(2, 8))) for _ in range(60)]
        toxic, poor = i % 3 == 1, i % 3 == 2
        if toxic:
            words[draw.randrange(60)] = draw.choice(["nincompoop", "blockhead"])
        rows.append((i, " ".join(w + "###" * poor for w in words), int(toxic), int(not poor)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, quality int")


def test_toxicity_of_held_out_and_misspelled(spark, labelled, odd_documents, no_documents):
    model = toxicity.fit(labelled.where("doc_id < 600"), labelled)
    scores = toxicity.score(labelled.where("doc_id >= 600"), model).join(labelled, "doc_id")
    right = scores.agg(F.avg(((F.col("score") >= 0.7) == (F.col("toxic") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    new = spark.createDataFrame([(1, "nu dola nincompooop ti"), (2, "nu dola ti bes")], "doc_id bigint, text string")
    odd, clean = (r["score"] for r in toxicity.score(new, model).orderBy("doc_id").collect())
    assert odd > clean
    assert toxicity.score(odd_documents, model).where("score between 0 and 1").count() == odd_documents.count()
    empty = toxicity.fit(odd_documents, labelled.limit(0))
    assert toxicity.score(odd_documents, empty).select("score").distinct().collect() == [(0.5,)]
    assert toxicity.score(no_documents, model).count() == 0


def test_quality_of_held_out(labelled, odd_documents, no_documents):
    model = quality.fit(labelled.where("doc_id < 600"), labelled)
    scores = quality.score(labelled.where("doc_id >= 600"), model).join(labelled, "doc_id")
    right = scores.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.98
    assert quality.score(odd_documents, model).where("score between 0 and 1").count() == odd_documents.count()
    assert quality.score(no_documents, quality.fit(no_documents, labelled)).count() == 0


def test_pairs_are_summed_in_linear_time():
    draw = np.random.default_rng(2)
    model = quality.FactorisationMachine(0.3, draw.normal(size=9), draw.normal(size=(4, 9)))
    x = draw.normal(size=9)
    pairs = sum(model.factors[:, i] @ model.factors[:, j] * x[i] * x[j] for i in range(9) for j in range(i))
    got = model.odds(np.zeros(9, int), np.arange(9), x)[0]
    assert got == pytest.approx(0.3 + model.weights @ x + pairs)


def test_mixture_meets_targets(labelled, odd_documents, no_documents):
    labels = labelled.where("doc_id < 600").select("doc_id", mixing.domain_of().alias("domain"))
    targets = {"good": 0.6, "poor": 0.3, "toxic": 0.1}
    rates = mixing.mixture(labelled, labels, targets)
    parts = [F.sum(F.col("n_tokens") * F.col("rate") * F.col("posterior")[i]) for i in range(3)]
    total = np.array(rates.agg(*parts).first())
    assert total / total.sum() == pytest.approx(list(targets.values()), abs=0.01)
    assert rates.where("rate < 0").count() == 0 and rates.count() == 900
    kept = mixing.mixed(odd_documents, labels, targets)
    assert kept.columns == odd_documents.columns and kept.where("doc_id is null").count() == 1
    assert mixing.mixture(no_documents, labels).count() == 0


def test_every_word_counts_in_domain_scores(spark):
    words = [f"word{i}" for i in range(300)]
    weights = {w: [i / 100, 0.0] for i, w in enumerate(words, 1)}
    model = mixing.DomainClassifier(["a", "b"], [0.0, 0.0], weights)
    docs = spark.createDataFrame([(w,) for w in words], "text string")
    got = {r["text"]: r["posterior"][0] for r in model.with_posteriors(docs).collect()}
    assert got == pytest.approx({w: 1 / (1 + np.exp(-x)) for w, (x, _) in weights.items()}, abs=1e-3)


def test_personal_data(spark, odd_documents, no_documents):
    # All names, numbers and addresses here are made up for the test.
    rows = [(1, "é a.b@mail.example.com, b@c@d.e 1.2.3.4.5 300.1.1.1"), (2, "+1 (555) 010-9999 or 4111 1111-1111 1111 x")]
    rows += [(10 + i, f"my account is user{i}@mail.example.com today") for i in range(5)]
    rows += [(20, "my account is qx77-1902 today"), (21, "his score was qx88-1902 then")]
    found = {r["doc_id"]: r for r in personal_data.personal_data(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    spans = lambda i, c: [tuple(s) for s in found[i][c]]
    assert spans(1, "seeds") == [(2, 0, 22), (26, 0, 31), (32, 1, 39)]
    assert spans(2, "seeds") == [(0, 3, 17), (21, 2, 40)]
    assert spans(20, "found") == [(14, 4, 23)] and spans(21, "found") == []
    odd = personal_data.personal_data(odd_documents)
    assert odd.count() == odd_documents.count() and odd.where("size(seeds) > 0").count() == 0
    assert personal_data.personal_data(no_documents).count() == 0


def test_identifiers_at_the_end_of_a_long_chain(spark):
    # Made up for the test: each pair of contexts precedes four known values and four new ones.
    known, rows = [f"user{i}@mail.example.com" for i in range(4)], []
    for step in "abcdefgh":
        new = [f"{step}q-100{i}" for i in range(4)]
        rows += [f"left{step} {v}" for v in known + new[:2]] + [f"right{step} {v}" for v in known + new[2:]]
        known = new
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    found = personal_data.personal_data(docs)
    assert found.where("size(seeds) + size(found) = 1").count() == len(rows)
    with pytest.raises(RuntimeError):
        personal_data.personal_data(docs, most_rounds=4)


def test_identifiers_written_in_groups(spark):
    # All addresses and numbers here are made up for the test.
    values = ["123 45 6789", "AB 12 34 56 C", "12ab 34cd", "qx77-1902"]
    rows = [f"my account is user{i}@mail.example.com today" for i in range(9)]
    rows += [f"my account is {v} today" for v in values] + ["his score was 123 45 9876 then", "my account is 12 today"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    found = {r["doc_id"]: [rows[r["doc_id"]][s["start"]:s["end"]] for s in r["found"]]
             for r in personal_data.personal_data(docs).collect()}
    assert [found[i] for i in range(9, 15)] == [[v] for v in values] + [[], []]


def test_labels_of_held_out_documents_teach_nothing(spark, out_dir):
    docs = spark.createDataFrame(
        [(i, " ".join(random.Random(i).sample((NORTH, SOUTH)[i % 2].split(), 10))) for i in range(90)],
        "doc_id bigint, text string")
    scores = []
    for flipped in (0, 1):
        folder = f"{out_dir}/{flipped}"
        labels = [(i, i % 2 ^ (flipped and zlib.crc32(str(i).encode()) % 3 == 1)) for i in range(90)]
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, int(x), int(x)) for i, x in labels], "doc_id bigint, quality int, toxic int") \
            .write.parquet(f"{folder}/labels.parquet")
        scores.append([sorted(map(tuple, job(spark, folder).collect()))
                       for job in (jobs.toxic_documents, jobs.good_documents)])
    assert scores[0] == scores[1] and len({r[2] for r in scores[0][0]}) > 2


def plain_spans(text):
    """Seeds by the forms as they are defined, leftmost first and without retries."""
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    digits = lambda v: "".join(c for c in v if c in "0123456789")
    forms = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (form, valid) in enumerate(forms)
                  for m in re.finditer(form, text) if valid(m.group()))


def test_known_forms_equal_plain_patterns(spark):
    # Made-up strings: fragments of addresses and numbers in random order.
    draw = random.Random(3)
    parts = ["a.b", "@", "x-1", ".", "10", "1.2.3.4", "256", " ", "+", "12 345", "(0)", "4111 1111 1111 1111", "é", "\n",
             "79927398713", "-", "%", "\U0001F600", "+49 30 1234567"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 40))) for _ in range(300)]
    texts.append(" ".join(f"m{i}@x.org 10.0.{i % 256}.1" for i in range(3000)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.scan(docs).select("doc_id", "seeds").collect():
        assert [(s["start"], s["kind"], s["end"]) for s in row["seeds"]] == plain_spans(texts[row["doc_id"]]), row["doc_id"]
