"""Compare the price snapshots stored by consecutive runs."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, count, count_if, lag, struct

from marketframe.operators.series import choose_layout
from marketframe.sources.landed import BAR_VALUES, nullify_non_finite
from marketframe.workspace import stage

SNAPSHOT_KEY = ["symbol", "execution_id"]


def count_snapshot_revisions(snapshots: DataFrame) -> DataFrame:
    """Count each snapshot's added, removed, changed and unchanged dates since the previous one."""
    pairs_df = _pair_consecutive_snapshots(snapshots)
    current_df = nullify_non_finite(snapshots).select(
        *SNAPSHOT_KEY, "bar_date", struct(*BAR_VALUES).alias("bar")
    )
    previous_df = current_df.withColumnsRenamed(
        {"execution_id": "previous_id", "bar": "previous_bar"}
    )
    overlap_counts_df = (
        current_df.join(pairs_df.select(*SNAPSHOT_KEY, "previous_id"), SNAPSHOT_KEY)
        .join(previous_df, ["symbol", "previous_id", "bar_date"])
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("shared"),
            count_if(col("bar").eqNullSafe(col("previous_bar"))).alias("dates_same"),
        )
    )
    counts_df = pairs_df.join(overlap_counts_df, SNAPSHOT_KEY, "left").fillna(
        0, ["shared", "dates_same"]
    )
    return counts_df.select(
        *SNAPSHOT_KEY,
        "previous_id",
        (col("dates") - col("shared")).alias("dates_added"),
        (col("previous_dates") - col("shared")).alias("dates_removed"),
        (col("shared") - col("dates_same")).alias("dates_changed"),
        "dates_same",
    )


def _pair_consecutive_snapshots(snapshots: DataFrame) -> DataFrame:
    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_id": lag("execution_id").over(window),
            "previous_dates": lag("dates").over(window),
        }

    date_counts_df = stage(
        snapshots.groupBy(*SNAPSHOT_KEY).agg(count("*").alias("dates"))
    )
    layout = choose_layout(date_counts_df, ["symbol"], ["execution_id"])
    return layout.trailing(date_counts_df, 1, build_lag_columns).filter(
        col("previous_id").isNotNull()
    )
