"""Bounded samples of labelled documents for the models trained here."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, per_class: int,
    max_bytes: int = 20_000, key: str = "doc_id", text: str = "text",
) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``per_class`` documents of each class.

    The choice follows a hash of the key, so it is the same on every run. Rows
    without a key, label or text are left out, as are texts over ``max_bytes``:
    the sample never holds more than 2 * per_class * max_bytes bytes.
    """
    classes = [
        labels.where((F.col(label) == value) & F.col(key).isNotNull())
        .select(key, F.col(label).cast("int").alias("_label"))
        .distinct()
        .orderBy(F.xxhash64(key), key)
        .limit(per_class)
        for value in (0, 1)
    ]
    chosen = F.broadcast(classes[0].union(classes[1]))
    rows = (
        documents.select(key, F.col(text).alias("_text"))
        .where(F.octet_length("_text") <= max_bytes)
        .join(chosen, key)
        .select("_text", "_label", F.xxhash64(key).alias("_order"))
        .orderBy("_order", "_text", "_label")
        .limit(2 * per_class)
        .collect()
    )
    return [r["_text"] for r in rows], [r["_label"] for r in rows]
