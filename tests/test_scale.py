"""Scalability tests for skew handling, shuffle counts, column pruning and predicate pushdown."""

import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    nullif,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tests.samples import make_skewed_tables
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    get_reference_sql,
    write_csv,
    write_data_folder,
)
from unspent import cohort_mart, read_ledgers
from unspent.operators import customers, reports
from unspent.operators.card_months import card_month_ledger
from unspent.operators.quality import validate_feed
from unspent.operators.running import CardBlocks, running_max, running_sum
from unspent.operators.skew import skew_aware_join
from unspent.operators.updates import latest_updates
from unspent.plans.colocate import save_bucketed_ledgers
from unspent.queries import auditing, card_level, changes, feeds, streams, views
from unspent.schemas import REDEMPTION_SPEC
from unspent.sources.csv_files import read_csv_table
from unspent.sources.parquet import read_feeds, read_table

ROWS = 60_000


@pytest.fixture
def shuffle_joins(settings):
    """Disable automatic broadcast joins and partition coalescing to simulate joining two large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def transactions(spark):
    """Return skewed transactions where half the rows belong to one card and a third have a null time."""
    row_id = col("id")
    return spark.range(ROWS).select(
        when(row_id % 2 == 0, "0")
        .otherwise((row_id % 5_000).cast("string"))
        .alias("card_id"),
        when(row_id % 3 > 0, row_id % 7).alias("time"),
        xxhash64(row_id).alias("entry"),
        (row_id % 101 - 50).alias("cents"),
    )


@pytest.fixture
def cards(spark):
    return spark.range(4_000).select(
        col("id").cast("string").alias("card_id"), col("id").alias("face")
    )


@pytest.fixture
def ledgers(spark, data_root):
    return read_ledgers(spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("skewed"), **make_skewed_tables())


def largest_task_share(df):
    row_counts = [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(count("*"), F.max(struct("*")))
        .collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("blanked", ["0", "1"])
def test_skew_aware_join_matches_plain_join_with_hot_or_rare_null_keys(
    shuffle_joins, transactions, cards, how, blanked
):
    transactions = transactions.withColumn("card_id", nullif("card_id", lit(blanked)))
    joined_df = skew_aware_join(transactions, cards, "card_id", how)
    assert collect_rows(joined_df) == collect_rows(
        transactions.join(cards, "card_id", how)
    )
    assert largest_task_share(joined_df) < 0.25


def test_skew_aware_join_distributes_duplicate_rows(shuffle_joins, spark, cards):
    duplicates_df = spark.range(0, ROWS, numPartitions=32).select(
        floor(col("id") / ROWS).cast("string").alias("card_id")
    )
    assert largest_task_share(duplicates_df.join(cards, "card_id")) == 1
    assert largest_task_share(skew_aware_join(duplicates_df, cards, "card_id")) < 0.3


def test_validating_large_feed_with_few_invalid_keys_avoids_shuffle(
    spark, data_root, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    issuance_df, redemptions_df = read_feeds(spark, str(data_root / "sf0.01"))
    assert "Exchange hashpartitioning" not in get_physical_plan(
        validate_feed(redemptions_df, REDEMPTION_SPEC, issuance_df)
    )


def test_card_blocks_match_plain_window_with_less_skew(
    shuffle_joins, transactions, cards
):
    blocks = CardBlocks(transactions, ["time", "entry"], min_block_rows=1)
    cents = col("cents")
    sparse_entry = when(cents == 50, col("entry"))
    actual_df = blocks.accumulate(
        blocks.with_cards(cards).filter(cents != 0),
        net=running_sum(cents),
        latest=running_max(sparse_entry),
    )
    window = Window.partitionBy("card_id").orderBy("time", "entry")
    expected_df = transactions.join(cards, "card_id").filter(cents != 0)
    expected_df = expected_df.withColumns(
        {"net": F.sum(cents).over(window), "latest": F.max(sparse_entry).over(window)}
    )
    assert collect_rows(actual_df.select(*expected_df.columns)) == collect_rows(
        expected_df
    )
    assert largest_task_share(expected_df) > 0.5
    assert largest_task_share(actual_df) < 0.25


@pytest.mark.parametrize(
    "query",
    [
        card_level.card_statements,
        auditing.refund_matching,
        feeds.duplicate_keys,
        feeds.orphan_redemptions,
        feeds.load_raw_tables,
        changes.upsert_redemptions,
        changes.card_version_history,
        streams.stream_overdraft_alerts,
        streams.stream_same_month_redemptions,
    ],
)
def test_skew_aware_queries_match_reference_sql(
    shuffle_joins, spark, skewed_dir, query
):
    assert_matches_sql(query(spark, skewed_dir), get_reference_sql(query), skewed_dir)


def test_large_csv_header_join_is_distributed_across_tasks(
    shuffle_joins, settings, spark, tmp_path
):
    write_csv(
        tmp_path / "huge.csv",
        REDEMPTION_SPEC.columns,
        [(i, "K", "2024-01-05", 1) for i in range(ROWS)],
    )
    write_csv(
        tmp_path / "small.csv",
        reversed(REDEMPTION_SPEC.columns),
        [(2, "2024-01-05", "K", "R")],
    )
    settings({"spark.sql.files.maxPartitionBytes": "100k"})
    ledger_df = read_csv_table(spark, str(tmp_path), REDEMPTION_SPEC)
    assert "SortMergeJoin" in get_physical_plan(ledger_df)
    assert largest_task_share(ledger_df) < 0.1
    assert ledger_df.agg(F.sum("redemption_amount")).first()[0] == ROWS + 2


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (changes.upsert_issuance, 2),
        (changes.upsert_redemptions, 2),
        (views.total_issued, 0),
        (views.cohort_is_expired, 1),
        (views.cohort_sizes, 4),
    ],
)
def test_queries_avoid_unnecessary_shuffles(
    shuffle_joins, spark, data_root, query, shuffles
):
    plan = get_physical_plan(query(spark, str(data_root / "sf0.001")))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert plan.count("SortMergeJoin") == (query.__module__ == changes.__name__)


def test_card_statements_reshuffle_only_hot_keys(shuffle_joins, spark, data_root):
    plan = get_physical_plan(
        card_level.card_statements(spark, str(data_root / "sf0.001"))
    )
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning\(card_id#\d+, block.*\n(.*)", plan
    )
    assert [
        bool(re.search(r"Filter \(block#\d+ > 0\)", node)) for node in shuffle_inputs
    ] == [False, False, True, True]


def test_mart_scans_prune_columns_and_push_down_filters(ledgers):
    plan = get_physical_plan(cohort_mart(ledgers))
    assert "EqualTo(status,ACTIVE)" in plan
    assert not re.search("customer_id|currency|redemption_id|posted_at", plan)


def test_expiring_balances_push_down_date_filters(settings, ledgers):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(customers.expiring_balances(ledgers))
    assert "GreaterThanOrEqual(redemption_date," in plan
    assert (
        "GreaterThanOrEqual(issuance_date," in plan
        and "LessThan(issuance_date," in plan
    )


def test_flow_only_report_has_no_window_operator(ledgers):
    assert "Window" not in get_physical_plan(
        reports.redemption_velocity(cohort_mart(ledgers))
    )


def test_card_months_are_exploded_after_last_shuffle(shuffle_joins, ledgers):
    plan = get_physical_plan(card_month_ledger(ledgers))
    assert plan.index("explode(sequence(") < plan.index("Exchange hashpartitioning")
    assert plan.count("Exchange hashpartitioning") == 3


def test_bucketed_ledgers_give_same_results_without_card_id_shuffle(
    shuffle_joins, ledgers, tmp_path
):
    bucketed_ledgers = save_bucketed_ledgers(
        ledgers, "month_end", str(tmp_path), buckets=4
    )
    for analysis in (cohort_mart, customers.customer_rollup, card_month_ledger):
        assert "hashpartitioning(card_id" not in get_physical_plan(
            analysis(bucketed_ledgers)
        )
        assert "hashpartitioning(flow_card_id" not in get_physical_plan(
            analysis(bucketed_ledgers)
        )
        assert collect_rows(analysis(bucketed_ledgers)) == collect_rows(
            analysis(ledgers)
        )


def test_bucketing_does_not_overwrite_non_empty_directory(ledgers, tmp_path):
    (tmp_path / "cards").mkdir()
    (tmp_path / "cards/kept.txt").write_text("someone else's file")
    with pytest.raises(AnalysisException):
        save_bucketed_ledgers(ledgers, "occupied", str(tmp_path), buckets=4)
    assert (tmp_path / "cards/kept.txt").exists()


def test_rankings_apply_window_group_limit_before_shuffle(spark, data_root, ledgers):
    updates_df = read_table(spark, str(data_root / "sf0.001"), "issuance_updates")
    for ranked_df in (
        customers.top_customers_by_balance(ledgers),
        latest_updates(updates_df, "card_id"),
    ):
        assert re.search("WindowGroupLimit.*Partial", get_physical_plan(ranked_df))
