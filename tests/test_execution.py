"""Tests for job execution: physical plans and staging of intermediate data."""

import re
from pathlib import Path

import pytest

from marketframe import workspace
from marketframe.operators.samples import split_rows
from marketframe.operators.scaling import fit_scaler
from marketframe.plans import calendars, indicators, macro, prices, reports, trials
from marketframe.presets import SEQUENCE
from marketframe.runs.inputs import MarketData
from tests.builders import day, collect_sorted_rows


@pytest.fixture
def plan_of(capsys, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, market, plan_of):
    plan = plan_of(prices.scan_price_range(spark, market, ["A", "B"]).select("volume"))
    scan_metadata = plan.partition("PushedFilters")[2]
    assert "In(symbol" in scan_metadata and "LessThan(bar_date" in scan_metadata
    assert (
        "struct<symbol:string,bar_date:date,volume:double,fetched_at:timestamp>"
        in scan_metadata
    )


def test_feature_table_avoids_redundant_shuffles_and_sorts(spark, market, plan_of):
    plan = plan_of(MarketData(market).features(spark, SEQUENCE))
    assert "partial_max_by" in plan
    assert plan.count("Exchange hashpartitioning(symbol") == 2
    assert plan.count("Sort [symbol") == 1


def test_outlier_filter_computes_features_once(spark, market, plan_of):
    plan = plan_of(split_rows(MarketData(market).features(spark, SEQUENCE), SEQUENCE))
    assert plan.count("MapInArrow") == 1 and "ReusedExchange" in plan


def test_reads_bucketed_samples_without_shuffle_or_extra_sort(spark, market, plan_of):
    samples = MarketData(market).training_set(spark, SEQUENCE).samples()
    plan = plan_of(samples.ordered())
    assert "Bucketed: true" in plan and plan.count("Sort [symbol") == 1
    # The bucketed scan is on the left of every join, so its downstream operators print before it.
    assert "Exchange" not in plan.partition("Bucketed: true")[0]
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_bucketed_stage_preserves_rows_and_is_deleted_on_exit(spark, frame, tmp_path):
    rows = [(None, 0), ("A", 1), ("A", 1), ("B", None)]
    source = workspace.write_table(
        frame("key string, n int", rows), str(tmp_path / "a 100% ñ")
    )
    shared_dir = Path(workspace.get_shared_folder(spark))
    paths_before = set(shared_dir.iterdir())
    with workspace.temporary_stages(spark):
        assert collect_sorted_rows(workspace.stage_bucketed(source, "key")) == rows
    assert set(shared_dir.iterdir()) == paths_before


def test_scaler_aggregation_uses_whole_stage_codegen(frame, plan_of):
    feature_schema = ", ".join(f"{name} double" for name in SEQUENCE.columns)
    df = frame(
        f"symbol string, bar_date date, {feature_schema}", [("A", day(0), *[1.0] * 16)]
    )
    plan = plan_of(fit_scaler(df, SEQUENCE.columns))
    # An asterisk marks whole-stage codegen. The aggregate that reads the input is printed last.
    assert re.findall(r"(\*\(\d+\) )?HashAggregate", plan)[-1]


@pytest.mark.parametrize(
    "job",
    [
        macro.macro_point_in_time,
        calendars.missing_business_days,
        indicators.intraday_window_indicators,
        prices.price_file_rejects,
        reports.forecast_error_by_horizon,
        trials.pending_grid_trials,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, tables, plan_of, job):
    plan = plan_of(job(spark, str(tables / "sf0.001")))
    assert not any(
        name in plan for name in ("Cartesian", "NestedLoop", "Python", "Arrow")
    )


def test_temporary_stages_deletes_only_data_staged_inside_context(spark):
    shared_dir = Path(spark.conf.get(workspace.CHECKPOINT_SETTING))
    outer_df = workspace.stage(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with workspace.temporary_stages(spark):
        assert workspace.stage(outer_df).count() == 3
        assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert set(shared_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(spark)
