"""Helpers for joining small lookup tables to the corpus without shuffling document text."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from unspent.sources.scratch import materialize

# A broadcast hash table with this many narrow rows takes tens of megabytes.
MAX_BROADCAST_ITEMS = 500_000


def materialize_small(df: DataFrame, purpose: str) -> DataFrame:
    """Rebalance and `materialize` a small DataFrame, to avoid writing one tiny file per shuffle partition."""
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    return materialize(df.hint("rebalance", num_partitions, df.columns[0]), purpose)


def prepare_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Prepare a DataFrame aggregated by `key` for joining back to rows that may be skewed on that key.

    Spark splits a skewed partition only if both sides of the join are shuffled. Hiding the aggregate's existing
    partitioning from the optimizer forces that shuffle.
    """
    return aggregated_df.withColumn(key, explode(array(key)))


def broadcast_if_small(
    materialized_df: DataFrame, items_per_row: Column | None = None
) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame has few enough fixed-width items. Otherwise its joins shuffle.

    Each row counts as one item unless `items_per_row` is given. The hint affects only the join strategy, not results.
    """
    total_items = (
        materialized_df.count()
        if items_per_row is None
        else materialized_df.agg(F.sum(items_per_row)).first()[0] or 0
    )
    return (
        broadcast(materialized_df)
        if total_items <= MAX_BROADCAST_ITEMS
        else materialized_df
    )


def filter_documents_by_id(
    documents: DataFrame, materialized_df: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the documents whose `doc_id` appears in `id_column` of a materialized DataFrame."""
    ids_df = materialized_df.select(col(id_column).alias("doc_id")).distinct()
    return documents.join(broadcast_if_small(ids_df), "doc_id", "left_semi")


def text_key() -> Column:
    """Return a 128-bit digest of `text`, used as a join key so that null or duplicate ids cannot cause mismatches."""
    return unhex(sha2("text", 256)).substr(1, 16)


def with_lookup_column(
    documents: DataFrame, key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join `lookup_df` on its first column, a unique `key`, and add its second. Unmatched documents get null.

    An existing column with the same name is replaced. Temporary aliases prevent any other column name collisions.
    """
    key_alias, value_alias = (
        f"{name}_{uuid.uuid4().hex}" for name in lookup_df.columns
    )
    joined_df = documents.join(
        lookup_df.toDF(key_alias, value_alias), key == col(key_alias), "left"
    )
    return joined_df.withColumn(lookup_df.columns[1], col(value_alias)).drop(
        key_alias, value_alias
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of `key`. A prefilter limits the sort to a few times that many rows."""
    key_hash = xxhash64(key)
    candidates_df = df.filter(
        pmod(key_hash, max(1, df.count() // (2 * max_rows + 1))) == 0
    )
    return candidates_df.orderBy(key_hash, key).limit(max_rows)


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return `text` and `label` for at most `max_rows` documents, sampled by a hash of `doc_id`.

    Label rows with a null in `doc_id` or `label_column` are dropped. If a `doc_id` has multiple labels or multiple
    texts, the maximum of each is used.
    """
    valid_labels_df = labels.select(
        "doc_id", col(label_column).cast("int").alias("label")
    ).dropna()
    deduplicated_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    matched_labels_df = deduplicated_labels_df.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df = bounded_sample(matched_labels_df, "doc_id", max_rows)
    texts_df = documents.select("doc_id", "text").join(broadcast(sample_df), "doc_id")
    return (
        texts_df.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select("text", "label")
    )
