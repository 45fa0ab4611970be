"""Select documents using narrow key and label tables, avoiding a shuffle of the text where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laurelink.llm.texts import select_id_and_text
from laurelink.operators.sparse_lookup import sparse_lookup
from laurelink.sources.scratch import stage

# Broadcast up to this many 64-bit keys (about 50 MB); larger key sets are joined with ``sparse_lookup``.
MAX_BROADCAST_KEYS = 1_000_000


def aggregate_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with a ``quality`` of 0 or 1, where ``good`` is true unless any of its labels is 0."""
    valid_df = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    return valid_df.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        (F.min("quality") == 1).alias("good")
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``good`` for at most ``size`` labelled documents, sampled by a hash of their id.

    Rows with the same id are deduplicated by keeping the lexicographically greatest text.
    """
    texts_df = select_id_and_text(documents)
    labelled_df = stage(
        aggregate_quality_labels(labels).join(
            texts_df.select("doc_id").distinct(), "doc_id"
        )
    )
    # Pre-filter so that only about twice the sample size reaches the single task that selects the lowest hashes.
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    fraction = (2 * size + 100) / max(labelled_df.count(), 1)
    sample_df = (
        labelled_df.where(id_hash < fraction).orderBy(id_hash, "doc_id").limit(size)
    )
    return (
        texts_df.join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.max("text").alias("text"))
    )


def flag_listed_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return each row as a ``row`` struct, with ``listed`` true if its ``key`` is in the single integer column of ``keys``."""
    keys = stage(
        keys.toDF("key")
        .select(F.col("key").cast("long"))
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    keyed_df = rows.select(
        F.struct("*").alias("row"),
        key.cast("long").alias("key"),
        F.xxhash64("doc_id").alias("spread"),
    )
    if keys.count() <= MAX_BROADCAST_KEYS:
        joined_df = keyed_df.join(F.broadcast(keys), "key", "left")
    else:
        joined_df = sparse_lookup(keyed_df, ("key",), keys, spread_by=["spread"])
    return joined_df.select("row", F.col("listed").isNotNull().alias("listed"))
