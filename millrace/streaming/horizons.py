"""Optional watermarks that limit state retention in windowed jobs."""

from pyspark.sql import DataFrame


def with_horizon(
    stream_df: DataFrame, window_start_col: str, horizon: str | None
) -> DataFrame:
    """Add a watermark that closes windows starting ``horizon`` (e.g. "3 days") or more before the latest window seen.

    Their state is evicted and late rows for them are dropped, which is why there is no watermark by default. Choose
    a horizon greater than the window duration, the maximum delay and the worst clock skew combined.
    """
    return stream_df.withWatermark(window_start_col, horizon) if horizon else stream_df
