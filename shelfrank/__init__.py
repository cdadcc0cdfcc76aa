"""Product-search relevance analytics on Spark.

Joins search queries to a product catalog, normalizes and stems the text,
computes lexical, fuzzy, TF-IDF and attribute-match features for every
query-product pair, profiles the grades, trains, tunes and compares
regressors, ranks feature sets by cross-validated error and scores ungraded
pairs -- all as DataFrame and Spark ML jobs.
"""
