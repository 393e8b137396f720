"""Tests that streaming jobs handle restarts, redeliveries and late-arriving data."""

import itertools
import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sparkspread.plans.costs import sql as cost_sql
from sparkspread.plans.settlements import sql as settlement_sql
from sparkspread.plans.settlements.monthly import paid_market_rows
from sparkspread.sources.commits import CommitLog
from sparkspread.sources.concept_rules import STANDARD_RULES
from sparkspread.sources.folders import read_files_stream
from sparkspread.sources.incremental import (
    Delivery,
    IncrementalTable,
    month_partition,
    trading_day_partition,
    year_partition,
)
from sparkspread.sources.outputs import OutputFolder
from sparkspread.streaming import margin, settlements, sql
from sparkspread.streaming.feeds import run_available_now, read_table_stream
from tests.awkward import generate_edge_case_tables
from tests.builders import arrow_table, balance, settlement_text, trade_row, trade_line
from tests.compare import assert_matches_sql, assert_rows_equal


@pytest.mark.parametrize(
    "job, expected, committed",
    [
        (
            settlements.stream_monthly_settlements,
            settlement_sql.MONTHLY_SETTLEMENTS,
            False,
        ),
        (settlements.stream_settlement_files, sql.COMPANY_DAYS, True),
        (settlements.stream_distinct_settlements, sql.DISTINCT_TRADE_TOTALS, False),
        (margin.stream_ledger_monthly, cost_sql.ACCOUNT_MONTHS, True),
        (margin.stream_plant_margin, sql.PLANT_MARGINS, True),
        (margin.stream_rival_cost_scoring, sql.RIVAL_ESTIMATES, True),
    ],
    ids=["totals", "files", "distinct", "ledger", "margin", "rivals"],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, tables, output_dir, monkeypatch, job, expected, committed
):
    """Fail after the second micro-batch is written, with or without a table commit, but before Spark marks it complete."""
    data_dir = tables(**generate_edge_case_tables())
    original_commit = CommitLog.commit

    def failing_commit(log, record):
        is_second_batch = record.get("deliveries") == {"stream": 1}
        if committed or not is_second_batch:
            original_commit(log, record)
        if is_second_batch:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(CommitLog, "commit", failing_commit)
        job(spark, data_dir, output_dir)
    assert_matches_sql(job(spark, data_dir, output_dir), expected, data_dir)


@pytest.mark.parametrize(
    "job, expected, source",
    [
        (
            settlements.stream_monthly_settlements,
            settlement_sql.MONTHLY_SETTLEMENTS,
            "market_settlements",
        ),
        (settlements.stream_settlement_files, sql.COMPANY_DAYS, "settlement_files"),
        (
            settlements.stream_distinct_settlements,
            sql.DISTINCT_TRADE_TOTALS,
            "market_settlements",
        ),
        (margin.stream_ledger_monthly, cost_sql.ACCOUNT_MONTHS, "ledger_balances"),
        (margin.stream_plant_margin, sql.PLANT_MARGINS, "stage_costs"),
        (margin.stream_rival_cost_scoring, sql.RIVAL_ESTIMATES, "stage_market"),
    ],
    ids=["totals", "files", "distinct", "ledger", "margin", "rivals"],
)
def test_stream_reads_files_added_between_runs(
    spark, tables, output_dir, job, expected, source
):
    data_dir = tables(**generate_edge_case_tables() | {source: None})
    source_dir = Path(data_dir, f"{source}.parquet")
    source_table = arrow_table(source, generate_edge_case_tables()[source])
    source_dir.mkdir()
    for index, chunk in enumerate((source_table[:3], source_table[3:])):
        pq.write_table(chunk, source_dir / f"{index}.parquet")
        result = job(spark, data_dir, output_dir)
    assert_matches_sql(result, expected, data_dir)


def test_stream_reads_rows_added_to_single_file_table_between_runs(
    spark, tmp_path, output_dir
):
    for n_rows in (1, 3, 3):
        pq.write_table(
            arrow_table("market_settlements", [trade_row()] * n_rows),
            tmp_path / "market_settlements.parquet",
        )
        result = settlements.stream_monthly_settlements(
            spark, str(tmp_path), output_dir
        )
        assert_rows_equal(
            result.select("id_unidad", "valor"),
            [("EUROS", 10.0 * n_rows), ("MWH", 1.0 * n_rows)],
        )


class StreamingFileSource:
    """A file-based streaming source that tests populate with rows of a single table."""

    def __init__(self, spark, base_dir, table_name):
        self._folder = base_dir / f"{table_name}.parquet"
        self._name = table_name
        self._numbers = itertools.count()
        self._folder.mkdir()
        self.stream = read_table_stream(spark, str(self._folder), table_name)

    def drop(self, *rows):
        """Write rows to a file dated a year before the previous one, simulating a late copy with its original mtime."""
        file_index = next(self._numbers)
        path = self._folder / f"{file_index}.parquet"
        mtime = datetime(2020 - file_index, 1, 1).timestamp()
        pq.write_table(arrow_table(self._name, rows), path)
        os.utime(path, (mtime, mtime))


def test_late_arriving_balance_corrects_following_month(spark, tmp_path):
    source = StreamingFileSource(spark, tmp_path, "ledger_balances")
    accounts = IncrementalTable(OutputFolder(spark), "t", year_partition())
    for new_rows, expected in (
        (
            [balance("201801", "10"), balance("201803", "45")],
            [("201801", 10), ("201803", 35)],
        ),
        ([balance("201802", "25")], [("201801", 10), ("201802", 15), ("201803", 20)]),
    ):
        source.drop(*new_rows)
        run_available_now(
            margin.build_account_months_writer(source.stream, STANDARD_RULES, accounts)
        )
        assert_rows_equal(
            accounts.read().selectExpr("version_ym", "int(monthly)"), expected
        )


def test_earlier_energy_is_included_after_market_is_paid(spark, tmp_path):
    source = StreamingFileSource(spark, tmp_path, "market_settlements")
    totals = IncrementalTable(OutputFolder(spark), "t", month_partition())
    for new_row, expected in (
        (trade_row("15/01/2018", i_v_tot=0), []),
        (trade_row("15/06/2018", q_v_tot=0), [("201801", "MWH"), ("201806", "EUROS")]),
    ):
        source.drop(new_row)
        run_available_now(settlements.build_market_totals_writer(source.stream, totals))
        assert_rows_equal(
            paid_market_rows(totals.read()).select("version_ym", "id_unidad"), expected
        )


def test_multi_file_table_is_streamed_in_place_and_deduplicated(
    spark, tmp_path, output_dir
):
    source = StreamingFileSource(spark, tmp_path, "market_settlements")
    for _ in range(3):
        source.drop(
            trade_row(q_h01=1),
            trade_row(q_h02=1),
            trade_row(id_grupo=""),
            trade_row(),
            trade_row(),
        )
    result = settlements.stream_distinct_settlements(spark, str(tmp_path), output_dir)
    assert_rows_equal(result, [("201801", "U1", 4, 40.0, 4.0)])
    outputs = OutputFolder(spark, output_dir)
    assert IncrementalTable(
        outputs, "distinct_trades", trading_day_partition()
    ).has_applied(Delivery("stream", 2))
    assert not Path(output_dir, "market_settlements_feed").exists()


def test_deduplication_reads_only_partitions_for_trading_days_in_batch(spark, tmp_path):
    source = StreamingFileSource(spark, tmp_path, "market_settlements")
    distinct_trades = IncrementalTable(
        OutputFolder(spark), "booked", trading_day_partition()
    )
    for new_rows in ([trade_row("01/01/2018")], [trade_row("02/01/2018")]):
        source.drop(*new_rows)
        run_available_now(
            settlements.build_distinct_trades_writer(source.stream, distinct_trades)
        )
    (other_partition_file,) = distinct_trades.read(["2018-01-01"]).inputFiles()
    Path(other_partition_file.removeprefix("file://")).write_text(
        "Spoilt on purpose, so that reading it would fail."
    )
    source.drop(trade_row("02/01/2018"), trade_row("02/01/2018", id_upr="U2"))
    run_available_now(
        settlements.build_distinct_trades_writer(source.stream, distinct_trades)
    )
    assert_rows_equal(
        distinct_trades.read(["2018-01-02"]).select("id_upr"), [("U1",), ("U2",)]
    )


def test_file_stream_counts_redelivered_file_once(spark, tmp_path):
    totals, processed_files = settlements.company_day_tables(OutputFolder(spark))
    for day, file_names in (
        ("monday", ["a b+.csv"]),
        ("tuesday", ["a b+.csv", "renamed.csv"]),
    ):
        (tmp_path / day).mkdir()
        for file_name in file_names:
            (tmp_path / day / file_name).write_bytes(
                settlement_text(trade_line(id_grupo_empresarial="COMPAÑÍA"))
            )
        run_available_now(
            settlements.build_company_days_writer(
                read_files_stream(spark, str(tmp_path)), totals, processed_files
            )
        )
    result = totals.read().select("trade_day", "id_grupo_empresarial", "n_rows")
    assert_rows_equal(result, [(date(2018, 1, 15), "COMPAÑÍA", 2)])
    assert_rows_equal(
        processed_files.read().select("file_name"), [("a b+.csv",), ("renamed.csv",)]
    )
