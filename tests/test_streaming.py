"""Streaming jobs must match the batch result regardless of micro-batch boundaries and restarts."""

import datetime
import os
import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import make_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_dataframe,
    make_ledgers,
    collect_rows,
    write_data_folder,
)
from unspent import read_ledgers
from unspent.operators.mart import cast_to_reporting_types
from unspent.operators.scope import unexpired_card_predicate, summarize_batch
from unspent.queries import streams
from unspent.schemas import REDEMPTION_SPEC
from unspent.sources.parquet import INPUT_SCHEMAS, stream_files
from unspent.streaming.balances import CardBalances
from unspent.streaming.catalog import JOB_NAMES, create_job
from unspent.streaming.job import (
    StaticCardLookup,
    get_month_card_sort_keys,
    union_ledger_streams,
)

TABLES = make_edge_case_tables()
NUM_BATCHES = 3

# Job name -> (streaming source tables, table written last in each micro-batch).
JOBS = {
    "redemption_ingest": (["redemption_updates"], "redemptions"),
    "card_balances": (["card_redemption"], "balances"),
    "redemption_velocity": (["card_redemption"], "months"),
    "overdraft_alerts": (["card_redemption"], "totals"),
    "cohort_mart": (["card_issuance", "card_redemption"], "mart"),
    "same_month_redemptions": (["card_issuance", "card_redemption"], "waiting"),
}


def sort_for_delivery(name, table):
    """Sort rows by posting time for alerts, and shuffle them for the other jobs, which accept out-of-order input."""
    rows = TABLES[table]
    if name == "overdraft_alerts":
        return sorted(
            rows, key=lambda row: ((*row, None)[4] or datetime.datetime.min, row[0])
        )
    return random.Random(3).sample(rows, len(rows))


def deliver_batch(name, data_dir, batch_index):
    for table in JOBS[name][0]:
        rows = sort_for_delivery(name, table)
        path = data_dir / f"{table}.parquet" / f"{batch_index}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        batch_rows = rows[
            batch_index
            * len(rows)
            // NUM_BATCHES : (batch_index + 1)
            * len(rows)
            // NUM_BATCHES
        ]
        pq.write_table(make_arrow_table(INPUT_SCHEMAS[table], batch_rows), path)
        os.utime(path, (1e9 + batch_index, 1e9 + batch_index))


def stop(*arguments, **options):
    raise InterruptedError("stopped on purpose")


def run_with_stops(spark, name, folder):
    data_dir = folder / "data"
    data_dir.mkdir()
    if "card_issuance" not in JOBS[name][0]:
        cards = make_arrow_table(
            INPUT_SCHEMAS["card_issuance"], TABLES["card_issuance"]
        )
        pq.write_table(cards, data_dir / "card_issuance.parquet")

    def restart():
        return create_job(
            name, spark, str(data_dir), str(folder / "job"), files_per_batch=1
        )

    # Fail after the first batch is written but before Spark commits it to the checkpoint, forcing a full replay.
    deliver_batch(name, data_dir, 0)
    job, stream = restart()
    original_apply = job.apply
    job.apply = lambda batch_df, batch_number: stop(
        original_apply(batch_df, batch_number)
    )
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up(stream)

    # Fail during the second batch, after all tables but the last have been written.
    for batch_index in range(1, NUM_BATCHES):
        deliver_batch(name, data_dir, batch_index)
    job, stream = restart()
    getattr(job, JOBS[name][1]).publish = stop
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up(stream)

    job, stream = restart()
    job.catch_up(stream)
    return job


@pytest.fixture(scope="module")
def finished_jobs(spark, tmp_path_factory):
    with ThreadPoolExecutor(len(JOB_NAMES)) as pool:
        return {
            name: pool.submit(
                run_with_stops, spark, name, tmp_path_factory.mktemp(name)
            )
            for name in JOB_NAMES
        }


@pytest.fixture(scope="module")
def whole_tables(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("whole"), **TABLES)


@pytest.mark.parametrize("name", JOB_NAMES)
def test_stream_matches_batch_result_after_restarts(finished_jobs, whole_tables, name):
    job = finished_jobs[name].result()
    assert getattr(job, JOBS[name][1]).current().number == NUM_BATCHES
    result_df = (
        cast_to_reporting_types(job.result()) if name == "cohort_mart" else job.result()
    )
    assert not result_df.isEmpty()
    assert_matches_sql(
        result_df, getattr(streams, f"STREAM_{name.upper()}_SQL"), whole_tables
    )


def test_long_run_compacts_state_and_drops_superseded_versions(
    spark, tmp_path, whole_tables, monkeypatch
):
    monkeypatch.setattr("unspent.streaming.job.COMPACT_EVERY", 2)
    ledgers = read_ledgers(spark, whole_tables)
    ledgers.redemptions.repartition(6).write.parquet(str(tmp_path / "arrivals"))
    job = CardBalances(ledgers.issuance, str(tmp_path / "job"))
    result_df = job.catch_up(
        stream_files(spark, str(tmp_path / "arrivals"), ledgers.redemptions.schema, 1)
    )
    assert_matches_sql(result_df, streams.STREAM_CARD_BALANCES_SQL, whole_tables)
    retained_versions = [
        (version.number, version.kind) for version in job.balances.versions()
    ]
    assert retained_versions == [
        (4, "merged"),
        (5, "changes"),
        (6, "changes"),
        (6, "merged"),
    ]
    assert [
        version.label for version in job.balances.versions() if version.kind == "merged"
    ] == ["1", "5"]


def corrupt_parquet_data(path):
    """Zero a Parquet file's data but keep its footer, so a scan fails unless statistics let it skip the file."""
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(content[:4] + bytes(footer_offset - 4) + content[footer_offset:])
    path.with_name(f".{path.name}.crc").write_bytes(b"")


@pytest.mark.parametrize(
    "name", [name for name in JOB_NAMES if name != "redemption_velocity"]
)
def test_small_batch_skips_unrelated_state_files(spark, tmp_path, name):
    def make_batch_rows(prefix, date):
        cards = [(f"{prefix}{i}", "U", date, 10, "USD", "ACTIVE") for i in range(3)]
        redemptions = [(f"{prefix}{i}-R", f"{prefix}{i}", date, 15) for i in range(3)]
        return (
            cards,
            redemptions,
            [
                (ord(prefix) * 10 + i, *row, f"{date} 00:00:00")
                for i, row in enumerate(redemptions)
            ],
        )

    def apply_batch(batch_number, cards, redemptions, updates):
        ledgers = make_ledgers(spark, cards, redemptions)
        batch_df = (
            union_ledger_streams(ledgers)
            if "card_issuance" in JOBS[name][0]
            else ledgers.redemptions
        )
        job.apply(
            (
                make_dataframe(spark, REDEMPTION_SPEC.update_schema, updates)
                if name == "redemption_ingest"
                else batch_df
            ),
            batch_number,
        )

    old_batch = make_batch_rows("A", "2020-01-05")
    new_batch = make_batch_rows("B", "2024-01-05")
    data_dir = write_data_folder(
        tmp_path / "data", card_issuance=old_batch[0] + new_batch[0]
    )
    job, _ = create_job(name, spark, data_dir, str(tmp_path / "job"))
    apply_batch(1, *old_batch)
    state_files = (
        path
        for path in tmp_path.glob("job/*/*/*.parquet*")
        if path.parts[-3] not in ("cohort_mart", "horizon")
    )
    backups = {path: path.read_bytes() for path in state_files}
    for path in backups:
        if path.suffix == ".parquet":
            corrupt_parquet_data(path)
    apply_batch(2, *new_batch)
    for path, content in backups.items():
        path.write_bytes(content)
    assert backups and job.result().count() == (25 if name == "cohort_mart" else 6)


def test_later_batches_skip_files_of_expired_cards(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    cards = [
        (f"K{i:03}", "U", f"{2000 + i % 25}-01-05", 10, "USD", "ACTIVE")
        for i in range(500)
    ]
    ledgers = make_ledgers(
        spark, cards, [(card[0], card[0], "2024-06-01", 1) for card in cards]
    )
    lookup = StaticCardLookup(
        ledgers.issuance, get_month_card_sort_keys("issuance_date")
    )
    first_df, second_df = (
        lookup.read(unexpired_card_predicate(ledgers.redemptions, 24)) for _ in range(2)
    )
    files = [Path(urlparse(uri).path) for uri in second_df.inputFiles()]
    expired_files = [
        path
        for path in files
        if max(pq.read_table(path)["issuance_date"].to_pylist()).year < 2022
    ]
    for path in expired_files:
        corrupt_parquet_data(path)
    assert (
        len(expired_files) >= 6
        and collect_rows(second_df) == collect_rows(first_df)
        and second_df.count() == 40
    )


def test_alerts_scan_each_batch_at_most_four_times(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cards = [
        (card_id, "U", "2024-01-05", 9_000, "USD", "ACTIVE")
        for card_id in ("POOLED", "RARE")
    ]
    redemptions = [
        (f"R{i:05}", "POOLED" if i else "RARE", "2024-02-01", 1) for i in range(10_000)
    ]
    data_dir = write_data_folder(
        tmp_path / "data", card_issuance=cards, card_redemption=redemptions
    )
    job, stream = create_job("overdraft_alerts", spark, data_dir, str(tmp_path / "job"))
    query = job.start(stream)
    query.awaitTermination()
    assert collect_rows(job.result()) == [("R09001", "POOLED", 9_000, 9_001, 1)]
    # numInputRows counts a batch's rows once per scan.
    assert (
        len(redemptions)
        <= sum(progress.numInputRows for progress in query.recentProgress)
        <= 4 * len(redemptions)
    )


def test_alerts_skip_nulls_and_count_duplicate_rows(spark, tmp_path):
    # Synthetic rows that intentionally violate the ledger constraints.
    cards = [
        (card_id, "U", "2024-01-05", 10, "USD", "ACTIVE")
        for card_id in ("A", "B", "B", None)
    ]
    redemptions = [
        *[("R1", "A", "2024-02-01", 6)] * 2,
        ("R0", "A", None, 20),
        ("R2", "A", "2024-02-01", None),
    ]
    redemptions += [(None, "B", "2024-03-01", 11), ("R3", None, "2024-02-01", 20)]
    data_dir = write_data_folder(
        tmp_path, card_issuance=cards, card_redemption=redemptions
    )
    assert collect_rows(streams.stream_overdraft_alerts(spark, data_dir)) == [
        (None, "B", 10, 11, 1),
        ("R1", "A", 10, 12, 2),
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 8, 300])
def test_batch_summary_selects_same_cards_as_full_batch(spark, size):
    cards = [
        (f"K{i:03}", "U", f"{2000 + i % 25}-01-05", 10, "USD", "ACTIVE")
        for i in range(500)
    ]
    redemptions = [
        ("R", "K024", None, 1),
        ("R", None, "2024-06-01", 1),
        *(("R", card[0], card[2], 1) for card in cards[50:]),
    ]
    issuance_df, batch_df = make_ledgers(spark, cards, redemptions[:size])
    summary = summarize_batch(batch_df)
    actual, expected = (
        collect_rows(issuance_df.filter(unexpired_card_predicate(df, 24)))
        for df in (summary.rows, batch_df)
    )
    assert (summary.size, actual) == (size, expected)


def test_job_fails_when_state_is_ahead_of_checkpoint(spark, tmp_path, whole_tables):
    job, stream = create_job("card_balances", spark, whole_tables, str(tmp_path))
    job.balances.add(job.balances.read(), number=5)
    with pytest.raises(StreamingQueryException, match="ahead of its progress"):
        job.catch_up(stream)


def test_each_rejected_message_is_quarantined_once(finished_jobs):
    card_ids = {card[0] for card in TABLES["card_issuance"]}
    rejected_ids = {
        message[0]
        for message in TABLES["redemption_updates"]
        if None in message or message[2] not in card_ids
    }
    quarantine_df = finished_jobs["redemption_ingest"].result().quarantine.read()
    assert [row[0] for row in collect_rows(quarantine_df)] == sorted(rejected_ids)


def test_only_payments_for_unknown_cards_remain_pending(finished_jobs):
    pending_df = finished_jobs["same_month_redemptions"].result().waiting.read()
    assert collect_rows(pending_df.select("card_id").distinct()) == [("UNKNOWN",)]
