"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept back from learning, decided by its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts with labels 0 and 1, at most ``most`` of each: ``text, label``.

    Which rows are taken is drawn from the ids. The drawn labels are small by that bound and
    go to the documents, so no text is shuffled. Rows without a label are left out.
    """
    drawn = None
    for value in (0, 1):
        some = labels.where(F.col(label) == value).select("doc_id", F.col(label).alias("label"))
        some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        drawn = some if drawn is None else drawn.unionByName(some)
    return docs.select("doc_id", "text").join(F.broadcast(drawn.dropDuplicates(["doc_id"])), "doc_id").select("text", "label")
