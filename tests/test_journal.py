"""Tests for the incremental month-end close."""

import pytest

from tests.samples import make_edge_case_ledgers
from tests.support import day, make_ledgers, collect_rows
from unspent import Warehouse
from unspent.plans.close import close_months


def test_incremental_close_with_interruption_and_reruns_matches_full_close(
    spark, monkeypatch
):
    ledgers = make_ledgers(spark, *make_edge_case_ledgers())
    journal = Warehouse.temporary(spark).journal
    initial_rows = collect_rows(close_months(ledgers, journal, day("2023-06-30")))

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "unspent.sources.filesystem.SharedPath.create_file", raise_interrupted
        )
        close_months(ledgers, journal, day("2024-01-01"))
    for closed_month in ("2023-06-01", "2022-01-01"):
        assert (
            collect_rows(close_months(ledgers, journal, day(closed_month)))
            == initial_rows
        )
    assert collect_rows(close_months(ledgers, journal)) == collect_rows(
        close_months(ledgers, Warehouse.temporary(spark).journal)
    )
    assert len(journal.versions()) == 2 and max(row[1] for row in initial_rows) == day(
        "2023-06-01"
    )
