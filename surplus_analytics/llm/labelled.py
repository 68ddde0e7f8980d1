"""A bounded sample of labelled texts to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(place, text, label) for about ``most`` of the texts with a label, or for all if fewer.

    They are picked by a hash of their id, which is also their place, so the sample is the same in
    every run. Rows with a null id, text or label are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    below = F.lit((most << 30) // max(1, known.count(), most))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(place < below).dropna()
    return texts.join(known.where(place < below), "id").select(place.alias("place"), "text", "label")
