"""Check that a feature refresh shuffles only bars and keys, never the wide feature rows."""

from datetime import date

from marketframe import workspace
from marketframe.plans import features
from marketframe.sources.landed import SCHEMAS
from marketframe.sources.market import scan_releases
from tests.builders import bar, day, timestamp_at, collect_sorted_rows


def test_late_and_new_bars_are_written_and_flagged_without_shuffling_features(
    spark, frame, market, tmp_path, scattered, written_plans, capsys
):
    initial_bars = [bar("A", n, 10.0 + n % 4) for n in range(40) if n != 36]
    updates = [bar("A", n, 12.0, fetched=2) for n in (36, 37, 42)]
    frame(SCHEMAS["price_bars"], initial_bars + updates).write.parquet(
        f"{tmp_path}/price_bars.parquet"
    )
    scan_releases(spark, market).write.parquet(f"{tmp_path}/macro_observations.parquet")
    result = features.incremental_feature_refresh(
        spark, str(tmp_path), built_at=timestamp_at(1)
    )
    assert collect_sorted_rows(result.filter("is_new"), "bar_date") == [
        (day(36),),
        (day(42),),
    ]
    result.explain()
    assert "partitioning" not in capsys.readouterr().out
    # Plans print root first, so operators downstream of the feature computation precede MapInArrow.
    downstream_plans = [
        plan.split("MapInArrow")[0]
        for path, plan in written_plans
        if "/features/" in path
    ]
    assert len(downstream_plans) == 3 and "partitioning" not in "".join(
        downstream_plans
    )


def test_lookup_is_broadcast_only_when_arrays_fit_size_threshold(
    frame, monkeypatch, capsys
):
    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 1000)
    for array_size, join_strategy in (
        (10, "BroadcastHashJoin"),
        (200, "SortMergeJoin"),
    ):
        lookup_df = frame(
            "symbol string, days array<date>", [("A", [date(2024, 1, 1)] * array_size)]
        )
        frame("symbol string", [("A",)]).join(
            workspace.stage_lookup(lookup_df), "symbol"
        ).explain()
        assert join_strategy in capsys.readouterr().out


def test_revised_rows_are_flagged_without_shuffle(spark, market, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = features.macro_revision_refresh(spark, market, built_on=date(2023, 3, 1))
    result.explain()
    assert "partitioning" not in capsys.readouterr().out
    assert {("updated",), ("unchanged",)} <= set(
        collect_sorted_rows(result, "row_state")
    )
