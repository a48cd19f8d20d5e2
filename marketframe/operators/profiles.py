"""Per-symbol profiles of price history coverage and row counts through sample preparation."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    greatest,
    isnull,
    lit,
    min_by,
    when,
)

from marketframe.functions.dates import is_weekday
from marketframe.operators.features import (
    get_derived_columns,
    drop_incomplete,
    build_feature_rows,
)
from marketframe.operators.outliers import iqr_filter
from marketframe.presets import AUTOML, SEQUENCE, Preset
from marketframe.sources.landed import BAR_VALUES
from marketframe.workspace import stage


def series_extent(bars: DataFrame) -> DataFrame:
    """Summarise each symbol's total and incomplete bar counts, date range and close prices."""
    close = col("close_price")
    return bars.groupBy("symbol").agg(
        count("*").alias("n_bars"),
        F.min("bar_date").alias("first_date"),
        F.max("bar_date").alias("last_date"),
        count_if(greatest(*map(isnull, BAR_VALUES))).alias("incomplete_bars"),
        F.min(close).alias("min_close"),
        F.max(close).alias("max_close"),
        min_by(close, when(close.isNotNull(), col("bar_date"))).alias("first_close"),
    )


def sample_attrition(bars: DataFrame, releases: DataFrame) -> DataFrame:
    """Count the rows remaining after each preparation stage, per symbol and standard preset."""
    # The two feature tables differ only in the target, so the indicators are computed once.
    features = build_feature_rows(bars, releases, AUTOML)
    features = drop_incomplete(features, [*BAR_VALUES, *get_derived_columns(SEQUENCE)])
    features = stage(features.select("symbol", *SEQUENCE.columns, AUTOML.label))
    summary_df = bars.groupBy("symbol").agg(
        count("*").alias("n_bars"),
        count_if(is_weekday("bar_date")).alias("weekdays"),
        is_weekday(F.max("bar_date")).cast("long").alias("last_is_weekday"),
    )
    summary_df = stage(summary_df)
    attrition_dfs = [
        _preset_attrition(summary_df, features, preset) for preset in (SEQUENCE, AUTOML)
    ]
    return reduce(DataFrame.unionByName, attrition_dfs)


def _preset_attrition(
    summary_df: DataFrame, features: DataFrame, preset: Preset
) -> DataFrame:
    complete_df = features.filter(col(preset.label).isNotNull()).select(
        "symbol", *preset.columns
    )
    stages = {
        "complete_rows": complete_df,
        "kept_rows": iqr_filter(complete_df, preset.fenced, preset.fence_width),
    }
    for name, remaining_df in stages.items():
        counts_df = remaining_df.groupBy("symbol").agg(count("*").alias(name))
        summary_df = summary_df.join(counts_df, "symbol", "left").fillna({name: 0})
    train_count = floor(preset.train_share * col("kept_rows"))
    test_count = col("kept_rows") - train_count
    return summary_df.select(
        "symbol",
        lit(preset.name).alias("preset"),
        "n_bars",
        (col("weekdays") - preset.target_lead * col("last_is_weekday")).alias(
            "weekday_bars"
        ),
        *stages,
        train_count.alias("train_rows"),
        test_count.alias("test_rows"),
        greatest(train_count - preset.steps, lit(0)).alias("train_samples"),
        greatest(test_count - preset.steps, lit(0)).alias("test_samples"),
    )
