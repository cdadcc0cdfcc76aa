"""TF-IDF cosine similarity of query and product text, as relational jobs.

Fitted state is the IDF table ``(term, df, idf)`` over the product text
``p = t + ' ' + d`` of every *training pair* (a product shown in k training
pairs counts k times), with ``idf = ln((1 + N) / (1 + df)) + 1``.

Everything runs on narrow tables and distinct texts, before any pair row is
widened with its description:

* documents are the distinct (product_uid, title) combinations, each with its
  number of training pairs and one map ``term -> count``, built within the row:
  terms are never shuffled together with the document they come from;
* the IDF fit sums up the documents of each term, and a document's length needs
  one number per term, sent under a number that stands for the document;
* each distinct query becomes a map ``term -> count x idf`` over its known terms,
  with the IDF beside it and its Euclidean norm;
* a pair's score is the dot product of its query map and its document map,
  divided by both norms, after equi-joins.  No pair is exploded into terms.

The term joins against the IDF table are skewed on common terms; Adaptive
Query Execution splits those partitions (or broadcasts the table when its
runtime size is under the configured threshold).  Hot products or queries only
lengthen the pair side of the final joins, which AQE splits likewise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import terms
from shelfrank.session import materialize

DOC_KEYS = ["product_uid", "t"]


def product_text(t, d):
    return F.concat(t, F.lit(" "), d)


def documents(pairs: DataFrame, descriptions: DataFrame | None) -> DataFrame:
    """Distinct (product_uid, t) documents with their sorted ``words``, repeats included.

    ``pairs`` has product_uid, t and is_train; ``descriptions`` has
    product_uid and d, or is None for empty descriptions.  ``k_train`` counts
    the document's training pairs.
    """
    docs = pairs.groupBy(*DOC_KEYS).agg(F.sum(F.col("is_train").cast("long")).alias("k_train"))
    if descriptions is None:
        texts = F.array(F.lit(""))
    else:
        # Of a product with several descriptions, the words of all of them count.
        known = descriptions.groupBy("product_uid").agg(F.collect_list(F.coalesce("d", F.lit(""))).alias("ds"))
        docs = docs.join(known, "product_uid", "left")
        texts = F.coalesce("ds", F.array(F.lit("")))
    words = F.flatten(F.transform(texts, lambda d: terms(product_text(F.col("t"), d))))
    return docs.select(*DOC_KEYS, "k_train", F.sort_array(words).alias("words"))


def document_terms(docs: DataFrame) -> DataFrame:
    """product_uid, t, k_train, counts: how often each term occurs in each document (term -> count)."""
    new = F.transform("words", lambda w, i: F.when(~w.eqNullSafe(F.get("words", i - 1)), i))
    found = docs.where(F.size("words") > 0).withColumn("starts", F.filter(new, lambda i: i.isNotNull()))
    counts = F.transform("starts", lambda start, i: F.coalesce(F.get("starts", i + 1), F.size("words")) - start)
    return found.select(*DOC_KEYS, "k_train", F.map_from_arrays(F.array_distinct("words"), counts).alias("counts"))


def idf_from(doc_terms: DataFrame, n_docs: int) -> DataFrame:
    doc_freq = (doc_terms.where(F.col("k_train") > 0)
                .select("k_train", F.explode(F.map_keys("counts")).alias("term"))
                .groupBy("term").agg(F.sum("k_train").alias("df")))
    return doc_freq.select(
        "term", F.col("df").cast("long").alias("df"),
        (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"))


def training_pair_count(pairs: DataFrame) -> int:
    """N: every training pair is one document, with or without known terms."""
    return pairs.agg(F.count_if(F.col("is_train"))).first()[0] or 0


def fit_idf(pairs: DataFrame, descriptions: DataFrame | None) -> DataFrame:
    """IDF table over the product text of the training rows of ``pairs``."""
    train = pairs.where(F.col("is_train"))
    return idf_from(document_terms(documents(train, descriptions)), training_pair_count(train))


def _map_of(value: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct("term", value)))


def weight_maps(counts: DataFrame, keys: list[str], idf: DataFrame,
                 vec: str, norm: str, *more: Column) -> DataFrame:
    """keys, vec (term -> c x idf over known terms), norm (its length), and ``more`` aggregates."""
    weighted = counts.join(idf.select("term", "idf"), "term") \
        .select(*keys, "term", "idf", (F.col("c") * F.col("idf")).alias("w"))
    return weighted.groupBy(*keys).agg(
        _map_of("w").alias(vec), F.sqrt(F.sum(F.col("w") * F.col("w"))).alias(norm), *more)


def query_weights(pairs: DataFrame, idf: DataFrame) -> DataFrame:
    """q, qvec, qnorm and qidf (term -> idf) for every distinct query of ``pairs``."""
    counts = (pairs.select("q").distinct()
              .select("q", F.explode(terms(F.col("q"))).alias("term"))
              .groupBy("q", "term").agg(F.count(F.lit(1)).alias("c")))
    return weight_maps(counts, ["q"], idf, "qvec", "qnorm", _map_of("idf").alias("qidf"))


def document_norms(doc_terms: DataFrame, idf: DataFrame) -> DataFrame:
    """doc, dnorm: the length of each numbered document that holds a known term."""
    return (doc_terms.select("doc", F.explode("counts").alias("term", "c")).join(idf.select("term", "idf"), "term")
            .select("doc", (F.col("c") * F.col("idf")).alias("w"))
            .groupBy("doc").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("dnorm")))


def with_tfidf_similarity(pairs: DataFrame, descriptions: DataFrame | None,
                          idf: DataFrame | None = None) -> DataFrame:
    """Add ``tfidf_similarity`` to every row of ``pairs`` (id, product_uid, q, t, is_train).

    ``idf`` is fitted state from elsewhere; when None it is fitted here on the
    training rows of ``pairs``, from the same term counts as the documents.
    """
    # The term counts feed the fit, the lengths and the scores, and the fitted
    # table both sides: compute each once.
    doc_terms = materialize(document_terms(documents(pairs, descriptions))
                            .withColumn("doc", F.monotonically_increasing_id()))
    if idf is None:
        idf = materialize(idf_from(doc_terms, training_pair_count(pairs)))
    # A document's weight of a term is its count times the IDF, which the query brings along.
    qw = query_weights(pairs, idf)
    dot = F.aggregate(F.map_keys("qvec"), F.lit(0.0), lambda acc, term: acc + F.col("qvec")[term] * F.coalesce(
        F.col("counts")[term] * F.col("qidf")[term], F.lit(0.0)))
    met = (pairs.join(qw, "q", "left").join(doc_terms.select(*DOC_KEYS, "doc", "counts"), DOC_KEYS, "left")
           .withColumn("dot", dot).drop("qvec", "qidf", "counts"))
    # A query or document without a known term has no length (a zero vector).
    return (met.join(document_norms(doc_terms, idf), "doc", "left")
            .withColumn("tfidf_similarity", F.coalesce(F.col("dot") / (F.col("qnorm") * F.col("dnorm")), F.lit(0.0)))
            .drop("doc", "dot", "qnorm", "dnorm"))
