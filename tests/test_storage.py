"""Tests for input validation, the shared directory, output folders and incremental tables."""

from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from sparkspread import runtime
from sparkspread.plans.settlements.monthly import add_up
from sparkspread.runtime import create_small_dataframe
from sparkspread.sources import incremental
from sparkspread.sources.concept_rules import STANDARD_RULES, read_concept_rules
from sparkspread.sources.delimited import (
    to_delimited_lines,
    read_delimited,
    write_delimited,
)
from sparkspread.sources.incremental import Delivery, IncrementalTable, month_partition
from sparkspread.sources.outputs import OutputFolder, VerificationError, require_equal
from sparkspread.sources.tables import SchemaError, read_table
from tests.compare import assert_rows_equal, read_exported_lines


def test_read_table_rejects_schema_mismatch(spark, tmp_path):
    create_small_dataframe(spark, [(1,)], "id_upr int").write.parquet(
        str(tmp_path / "unit_aliases.parquet")
    )
    with pytest.raises(
        SchemaError, match="id_upr should be string but is int; alias_upr .* missing"
    ):
        read_table(spark, str(tmp_path), "unit_aliases")


def test_concept_rules_load_from_data_dir_or_default_to_standard_rules(
    spark, sample_dir, tables, tmp_path
):
    assert (
        read_concept_rules(spark, str(tmp_path))
        == read_concept_rules(spark, sample_dir)
        == STANDARD_RULES
    )
    custom_rules_dir = tables(
        concept_rules=[
            {"id_concepto_ctrl": "X", "margin_side": "cost", "ledger_removed": False}
        ]
    )
    assert read_concept_rules(spark, custom_rules_dir).sides == {"X": "cost"}


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = runtime.materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )
    assert Path(OutputFolder(spark).path).parent == checkpoint_dir


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(runtime.TooManyRowsError):
        runtime.collect_bounded(spark.range(4), 3, "ids")


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_delimited_text_round_trip(spark, output_dir, encoding):
    texts = [
        "ESPAÑA",
        "",
        None,
        " pad ",
        "a;b",
        'say "x"',
        '"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "back\\slash",
        "NA",
        "#1",
    ]
    rows = [
        (index, text, Decimal(index - 2) / 2 if index else None)
        for index, text in enumerate(texts)
    ]
    df = create_small_dataframe(
        spark, rows, "number int, text string, amount decimal(18, 2)"
    ).coalesce(1)
    write_delimited(df, output_dir, encoding)
    assert_rows_equal(read_delimited(spark, output_dir, df.schema, encoding), rows)

    lines = [line for _, line in to_delimited_lines(df, "number").collect()]
    assert lines[:6] == [
        "0;ESPAÑA;",
        '1;"";-0,50',
        "2;;0,00",
        "3; pad ;0,50",
        '4;"a;b";1,00',
        '5;"say ""x""";1,50',
    ]
    (csv_file,) = Path(output_dir).glob("*.csv")
    assert csv_file.read_bytes().decode(encoding) == "\n".join(
        ["number;text;amount", *lines, ""]
    )


def test_rerun_replaces_output_unless_verification_fails(spark, output_dir):
    outputs = OutputFolder(spark, output_dir)
    assert not outputs.has("ids")
    outputs.write("ids", spark.range(1))
    outputs.write("ids", spark.range(2))
    with pytest.raises(VerificationError):
        outputs.write(
            "ids",
            spark.range(3),
            lambda written_df: require_equal("Rows", 4, written_df.count()),
        )
    assert_rows_equal(OutputFolder(spark, output_dir).read("ids"), [(0,), (1,)])
    assert [
        spark.read.parquet(folder).count() for folder in outputs.unused_folders("ids")
    ] == [1, 3]


def test_export_sorts_by_month_and_splits_large_month_across_files(
    spark, configure, output_dir
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    months = ["201802", None, "201801", "201802", "201712", "201802"] * 50
    outputs = OutputFolder(spark, output_dir)
    outputs.publish(
        "costs",
        create_small_dataframe(
            spark, [(month, 1.5) for month in months], "version_ym string, valor double"
        ),
    )
    header, *lines = read_exported_lines(outputs, "costs")
    assert header == "version_ym;valor"
    assert (
        lines
        == ["201712;1,5"] * 50
        + ["201801;1,5"] * 50
        + ["201802;1,5"] * 150
        + [";1,5"] * 50
    )
    assert (
        sum(
            "201802" in part_file.read_text()
            for part_file in Path(outputs.location("costs_csv")).glob("*.csv")
        )
        > 2
    )


@pytest.fixture
def totals(spark, output_dir):
    return IncrementalTable(
        OutputFolder(spark, output_dir), "totals", month_partition()
    )


def _make_amounts_df(spark, *rows):
    return create_small_dataframe(spark, rows, "version_ym string, amount bigint")


_sum_by_month = partial(add_up, keys=["version_ym"])


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, totals):
    totals.merge(
        Delivery("first"),
        _make_amounts_df(spark, ("201801", 1), ("201802", 2), (None, 3), ("../x", 4)),
        _sum_by_month,
    )
    january_files = totals.read(["201801"]).inputFiles()
    snapshot_df = totals.read()
    for _ in range(2):
        totals.merge(
            Delivery("second"),
            _make_amounts_df(spark, ("201802", 10), ("201803", 20), (None, 30)),
            _sum_by_month,
        )
    totals.merge(
        Delivery("first"), _make_amounts_df(spark, ("201801", 1)), _sum_by_month
    )
    assert_rows_equal(
        totals.read(),
        [("201801", 1), ("201802", 12), ("201803", 20), (None, 33), ("../x", 4)],
    )
    assert totals.read(["201801"]).inputFiles() == january_files
    assert snapshot_df.count() == 4


def test_merge_write_failure_leaves_table_unchanged(spark, totals):
    totals.append(Delivery("feed", 0), _make_amounts_df(spark, ("201801", 1)))
    changes_df = _make_amounts_df(spark, ("201801", 1), ("201802", 2))
    with pytest.raises(Exception, match="lost"):
        totals.merge(
            Delivery("feed", 1),
            changes_df,
            lambda df: df.filter("if(amount = 2, raise_error('lost'), true)"),
        )
    assert_rows_equal(totals.read(), [("201801", 1)])
    totals.merge(Delivery("feed", 1), changes_df, _sum_by_month)
    assert_rows_equal(totals.read(), [("201801", 2), ("201802", 2)])


def test_partition_with_many_appends_is_compacted(spark, totals, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_FOLDERS_PER_PERIOD", 2)
    for batch_id, month in enumerate(["201801", "201801", "201802"]):
        totals.append(
            Delivery("feed", batch_id), _make_amounts_df(spark, (month, batch_id))
        )
    assert_rows_equal(totals.read(), [("201801", 0), ("201801", 1), ("201802", 2)])
    assert len(totals.read().inputFiles()) == 2
