"""Sample files preserve all values with little storage overhead relative to their source rows."""

from pathlib import Path

from marketframe import workspace
from marketframe.operators.windows import WindowShape
from marketframe.plans import samples
from marketframe.presets import AUTOML, SEQUENCE
from tests.builders import collect_sorted_rows


def total_part_file_bytes(directory: Path) -> int:
    return sum(path.stat().st_size for path in directory.glob("part-*"))


def test_lag_columns_are_stored_compactly_and_round_trip(spark, market, tmp_path):
    sample_rows = collect_sorted_rows(
        samples.automl_training_samples(spark, market, str(tmp_path))
    )
    assert total_part_file_bytes(tmp_path / "samples") < 2 * 8 * len(
        AUTOML.columns
    ) * len(sample_rows)
    written_df = spark.read.load(str(tmp_path / "samples"), workspace.AVRO)
    lag_columns = WindowShape(AUTOML.steps, AUTOML.features).lag_names()
    written_rows = collect_sorted_rows(
        written_df, "symbol", "bar_date", "split_name", *lag_columns, "label"
    )
    assert written_rows == [
        (*key, *values, label) for *key, values, label in sample_rows
    ]


def test_nested_windows_are_stored_compactly(spark, market, tmp_path):
    sample_count = samples.sequence_training_samples(
        spark, market, str(tmp_path)
    ).count()
    assert (
        total_part_file_bytes(tmp_path / "samples")
        < 1.5 * 8 * len(SEQUENCE.columns) * sample_count
    )
