"""Test scalability: hot keys are spread across tasks, and shuffle joins give the same results as broadcast joins."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from tests.llm.support import TextGenerator, documents
from tests.support import get_physical_plan
from unspent.llm.decontamination import find_contamination
from unspent.llm.joins import prepare_skew_join, materialize_small
from unspent.llm.personal_data import sanitize, compute_document_frequencies
from unspent.llm.repeated_passages import remove_repeated_passages
from unspent.llm.tasks import ARRAY_SLICE_LENGTH, sum_partition_arrays

PASSAGE = TextGenerator(19).text(60)


def contamination(given):
    return find_contamination(
        given, documents(given.sparkSession, [PASSAGE]).toDF("item_id", "text")
    )


@pytest.mark.parametrize(
    "operator", [sanitize, contamination, remove_repeated_passages]
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, settings, monkeypatch, operator
):
    gen = TextGenerator(20)
    # A third of the documents share a passage and a synthetic email address.
    texts = [
        gen.text(40) + f" {PASSAGE} a@example.org" * (i % 3 == 0) for i in range(90)
    ]
    input_df = documents(spark, [*texts, texts[0], None])
    expected = operator(input_df).orderBy("doc_id").collect()
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("unspent.llm.joins.MAX_BROADCAST_ITEMS", -1)
    shuffled = operator(input_df)
    assert (
        "Broadcast" not in get_physical_plan(shuffled)
        and shuffled.orderBy("doc_id").collect() == expected
    )


def test_join_with_aggregate_splits_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    id_col = col("id")
    df = spark.range(0, 100_000, numPartitions=16).select(
        (id_col % 2 * id_col).alias("key"), xxhash64(id_col)
    )
    joined = df.join(prepare_skew_join(df.groupBy("key").count(), "key"), "key")
    result = joined.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    assert (
        len(result) == 100_000
        and result[result.key == 0].task.value_counts().max() < 10_000
    )


@pytest.mark.parametrize("partitions", ["8", "128"], ids=["at once", "in branches"])
def test_sums_arrays_across_partitions(spark, settings, partitions):
    settings({"spark.sql.shuffle.partitions": partitions})
    length = 2 * ARRAY_SLICE_LENGTH + 5

    def compute_partial_counts(batches):
        return sum(
            np.bincount(batch["id"].to_numpy() % length, minlength=length)
            for batch in batches
        )

    total = sum_partition_arrays(
        spark.range(0, 500_000, numPartitions=10), compute_partial_counts, (length,)
    )
    assert (total == np.bincount(np.arange(500_000) % length)).all()


@pytest.mark.parametrize(
    "max_items, steps",
    [
        (1, ["BroadcastHashJoin", "partial_count"]),
        (0, ["partial_count", "SortMergeJoin"]),
    ],
)
def test_word_counts_are_partially_aggregated_before_shuffle(
    spark, settings, monkeypatch, max_items, steps
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("unspent.llm.joins.MAX_BROADCAST_ITEMS", max_items)
    terms = materialize_small(
        spark.range(1).select(xxhash64(lit("the")).alias("term")), "test"
    )
    counts = compute_document_frequencies(
        documents(spark, ["The the", "the end", "end", None]), terms
    )
    assert (
        re.findall(r"\w+Join|partial_count", get_physical_plan(counts))[::-1] == steps
    )
    assert [row.with_term for row in counts.collect()] == [2]


def test_small_table_is_materialized_as_single_file(spark):
    materialized_df = materialize_small(spark.range(0, 1000, numPartitions=100), "test")
    assert (materialized_df.count(), len(materialized_df.inputFiles())) == (1000, 1)
