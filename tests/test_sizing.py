"""Test that task counts scale with ledger size so that partition sizes stay bounded."""

import re

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import get_physical_plan, collect_rows
from unspent import Warehouse, read_ledgers
from unspent.models.card_breakage import breakage_risk, expected_breakage
from unspent.models.profiles import redemption_profiles
from unspent.operators.card_months import card_month_ledger
from unspent.operators.lifecycle import monthly_flows
from unspent.plans.close import close_months
from unspent.plans.colocate import save_bucketed_ledgers
from unspent.sources.scratch import materialize


@pytest.fixture
def ledgers(spark, data_root):
    return read_ledgers(spark, str(data_root / "sf0.001"))


@pytest.fixture
def outgrow(spark, data_root, monkeypatch):
    """Provide a function that lowers bytes per task to require two tasks per core and returns the task count."""

    def reduce_bytes_per_task():
        num_tasks = 2 * spark.sparkContext.defaultParallelism
        total_bytes = sum(
            (data_root / f"sf0.001/card_{name}.parquet").stat().st_size
            for name in ("issuance", "redemption")
        )
        monkeypatch.setattr(
            "unspent.operators.sizing.STORED_BYTES_PER_TASK", total_bytes // num_tasks
        )
        return num_tasks

    return reduce_bytes_per_task


@pytest.fixture
def state_plans(monkeypatch):
    """Capture the physical plans of the card states materialized by the breakage models."""
    plans = []

    def record_and_materialize(df, purpose):
        plans.append(get_physical_plan(df))
        return materialize(df, purpose)

    monkeypatch.setattr(
        "unspent.models.card_breakage.materialize", record_and_materialize
    )
    return plans


def test_close_months_task_count_scales_with_input(spark, ledgers, outgrow):
    expected = collect_rows(close_months(ledgers, Warehouse.temporary(spark).journal))
    num_tasks = outgrow()
    journal_df = close_months(ledgers, Warehouse.temporary(spark).journal)
    assert (
        len(journal_df.inputFiles()) >= num_tasks
        and collect_rows(journal_df) == expected
    )


def test_large_bucketed_ledgers_are_not_repartitioned(ledgers, outgrow, tmp_path):
    bucketed_ledgers = save_bucketed_ledgers(ledgers, "large", str(tmp_path), buckets=4)
    outgrow()
    assert "REPARTITION_BY_NUM" in get_physical_plan(card_month_ledger(ledgers))
    assert "REPARTITION_BY_NUM" not in get_physical_plan(
        card_month_ledger(bucketed_ledgers)
    )


def test_profile_clustering_uses_bounded_partition_sizes(ledgers, monkeypatch):
    row_counts, original_fit = [], KMeans.fit

    def record_sizes_and_fit(estimator, training_df):
        row_counts.extend(
            row[1]
            for row in training_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, training_df)

    monkeypatch.setattr(KMeans, "fit", record_sizes_and_fit)
    monkeypatch.setattr("unspent.models.profiles.CURVES_PER_TASK", 200)
    assert (
        redemption_profiles(ledgers).count() == sum(row_counts) > 400
        and max(row_counts) < 260
    )


def test_breakage_risk_task_count_scales_with_input(ledgers, outgrow):
    expected = collect_rows(breakage_risk(ledgers))
    num_tasks = outgrow()
    risk_df = breakage_risk(ledgers)
    assert len(risk_df.inputFiles()) >= num_tasks and collect_rows(risk_df) == expected


def test_expected_breakage_task_count_scales_with_input(ledgers, outgrow):
    expected = {row[:-1]: row[-1] for row in collect_rows(expected_breakage(ledgers))}
    num_tasks = outgrow()
    result_df = expected_breakage(ledgers)
    assert len(result_df.inputFiles()) >= num_tasks
    assert {row[:-1]: row[-1] for row in collect_rows(result_df)} == pytest.approx(
        expected
    )


def test_card_state_shuffle_partitions_scale_with_input(ledgers, outgrow, state_plans):
    num_tasks = outgrow()
    expected_breakage(ledgers)
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\),", state_plans[0]
    )
    assert len(partition_counts) <= 3 and set(partition_counts) == {str(num_tasks)}


def test_large_ledger_is_repartitioned_before_aggregation_with_same_flows(
    ledgers, outgrow
):
    def compute_flows():
        return monthly_flows(
            ledgers.redemptions, ledgers.issuance, last_date=F.max("redemption_date")
        )

    expected = collect_rows(compute_flows())
    outgrow()
    assert (
        "Aggregate" not in get_physical_plan(compute_flows()).rpartition("Exchange")[2]
    )
    assert collect_rows(compute_flows()) == expected


def test_breakage_risk_does_not_sort_exploded_spans(ledgers, state_plans):
    breakage_risk(ledgers)
    plan_after_explode, _ = state_plans[0].split("Generate explode")
    assert "Sort" not in plan_after_explode


def test_expected_breakage_does_not_sort_exploded_spans(ledgers, state_plans):
    expected_breakage(ledgers)
    plan_after_explode, _ = state_plans[0].split("Generate explode")
    assert "Sort" not in plan_after_explode
