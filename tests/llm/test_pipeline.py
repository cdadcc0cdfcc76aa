"""The corpus pipeline over a small folder with odd rows."""
import random

import corpus_pipeline
from tests.llm.conftest import NORTH, SOUTH


def test_pipeline_keeps_clean_documents(spark, odd_documents, out_dir):
    words = [(NORTH + SOUTH).split(), SOUTH.split()]
    texts = {i: " ".join(random.Random(i).choices((NORTH, SOUTH)[i % 2].split(), k=40)) for i in range(100, 160)}
    item = " ".join(random.Random(0).choices(words[0], k=20))
    rows = [(i, text, "ns"[i % 2]) for i, text in texts.items()]
    rows += [(200, texts[100], "n"), (200, texts[100], "n"), (201, f"{texts[103]} {item} {texts[105]}", "s"),
             (202, None, None), (203, "", None), (204, "1 2 3", "n"), (None, texts[101], None)]
    docs = spark.createDataFrame([(*r, "web", len(r[1] or ""), "?") for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score string")
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in texts], "doc_id long, quality int, toxic int")
    for folder, kept in (("all", docs), ("none", docs.limit(0))):
        kept.write.parquet(f"{out_dir}/{folder}/documents.parquet")
        benchmark.write.parquet(f"{out_dir}/{folder}/benchmark.parquet")
        labels.write.parquet(f"{out_dir}/{folder}/labels.parquet")
    found = corpus_pipeline.run(spark, f"{out_dir}/all").orderBy("start").collect()
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, f"{out_dir}/all")
        assert kept.columns == docs.columns
    # Near copies, benchmark leaks and texts without words go; the mixture thins out the rest.
    ids = {r["doc_id"] for r in kept.collect()}
    assert set(texts) <= ids and not {200, 201, 202, 203, 204} & ids
    assert found and {r["doc_id"] for r in found} <= ids
    assert sum(r["n_tokens"] for r in found[:-1]) == found[-1]["start"]
    assert corpus_pipeline.run(spark, f"{out_dir}/none").count() == 0
