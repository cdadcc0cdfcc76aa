"""Bounded training samples and the split between fitted and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents whose labels no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def stratified(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, all of a rarer one.

    Rows are chosen by a hash of their doc_id, so the choice does not depend on
    how the table is stored.
    """
    counts = [r for r in rows.groupBy(label).count().collect() if r[label] is not None]
    if not counts:
        return rows.limit(0)
    shares = {r[label]: min(1.0, per_label / r["count"]) for r in counts}
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.where((draw < max(shares.values())) & (draw < share[F.col(label)]))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id, text`` and ``label`` of about ``per_label`` documents of each of two classes.

    The sample has a bounded number of rows, so it is sent to the documents and
    no text outside it is shuffled.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .select("doc_id", F.col(label).cast("int").alias(label)).dropDuplicates(["doc_id"]))
    return (docs.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(stratified(known, label, per_label)), "doc_id")
            .orderBy(F.xxhash64("doc_id", F.lit("order"))))
