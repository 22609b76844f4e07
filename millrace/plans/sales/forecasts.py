"""Forecasts of daily invoice counts per store."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace import storage
from millrace.commands import command
from millrace.functions.numbers import coalesce_zero, total
from millrace.functions.times import DAY, time_bucket_index
from millrace.plans.invoices.payloads import current_invoices, sale_date
from millrace.sources.files import read_table

DAYS_PER_WEEK = 7
# Age at which a day gets half the weight of yesterday. Weights decay with the square of the age and never reach 0.
HALF_LIFE_DAYS = 56
# Invoice count at which a store's own weekday seasonality gets the same weight as the chain-wide prior.
SEASONALITY_PRIOR_WEIGHT = 400


def get_last_week_start(messages: DataFrame) -> int:
    """Return the start of the seven-day period ending on the latest message's date, in days since the epoch."""
    return (
        messages.agg(coalesce_zero(time_bucket_index(F.max("msg_time"), DAY))).first()[
            0
        ]
        - DAYS_PER_WEEK
        + 1
    )


def forecast_demand(messages: DataFrame, start_day: int) -> DataFrame:
    """Forecast each store's invoice count for the seven days from ``start_day``, using only earlier invoices.

    The forecast is the store's daily mean times the chain-wide weekday factor, blended with the store's own history for
    that weekday according to its volume. History covers every day the chain has traded since the store opened, weighted
    by recency. ``actual`` and ``week_before`` are included for backtesting.
    """
    invoices = current_invoices(messages, "StoreID", "CreatedTime")
    day = F.col("day")
    days_ahead = F.col("ahead")
    count = F.col("count")
    invoice_days = invoices.select(
        "StoreID", (F.unix_date(sale_date()) - start_day).alias("day")
    ).dropna()
    daily_counts = storage.stage(invoice_days.groupBy("StoreID", day).count())

    def get_recency_weight(offset: int) -> Column:
        is_history = (day < 0) & (F.pmod(day, F.lit(DAYS_PER_WEEK)) == offset)
        return F.when(is_history, 1 / (1 + (day / HALF_LIFE_DAYS) ** 2)).otherwise(0.0)

    cumulative_weights = (
        F.sum(get_recency_weight(offset)).over(Window.orderBy(day.desc()))
        for offset in range(DAYS_PER_WEEK)
    )
    calendar = (
        daily_counts.select(day)
        .distinct()
        .select(day.alias("opened"), F.array(*cumulative_weights).alias("days_since"))
    )
    weekday_aggs = (
        F.struct(
            total(F.when(day == offset, count)).alias("actual"),
            total(F.when(day == offset - DAYS_PER_WEEK, count)).alias("week_before"),
            F.sum(get_recency_weight(offset) * count).alias("seen"),
        )
        for offset in range(DAYS_PER_WEEK)
    )
    stores = daily_counts.groupBy("StoreID").agg(
        F.min(day).alias("opened"), F.array(*weekday_aggs).alias("weekdays")
    )
    store_window = Window.partitionBy("StoreID")
    weighted_count = F.col("seen")
    days_open = F.col("days_open")
    store_weekdays = storage.stage(
        stores.where("opened < 0")
        .join(calendar, "opened")
        .select(
            "StoreID", "days_since", F.posexplode("weekdays").alias("ahead", "counts")
        )
        .select(
            "StoreID",
            days_ahead,
            F.col("days_since")[days_ahead].alias("days_open"),
            "counts.*",
        )
        .withColumn(
            "mean",
            F.sum(weighted_count).over(store_window)
            / F.sum(days_open).over(store_window),
        )
    )
    factor = F.coalesce(
        F.try_divide(F.sum(weighted_count), F.sum(F.col("mean") * days_open)),
        F.lit(1.0),
    )
    weekday_factors = store_weekdays.groupBy(days_ahead).agg(factor.alias("factor"))
    expected = F.col("mean") * F.col("factor")
    return store_weekdays.join(F.broadcast(weekday_factors), "ahead").select(
        "StoreID",
        F.date_from_unix_date(days_ahead + start_day).alias("sale_date"),
        "actual",
        "week_before",
        (
            expected
            * (weighted_count + SEASONALITY_PRIOR_WEIGHT)
            / (expected * days_open + SEASONALITY_PRIOR_WEIGHT)
        ).alias("forecast"),
    )


@command
def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's daily invoice counts for the last week from earlier weeks, alongside the actuals."""
    messages = read_table(spark, data_dir, "invoice_messages")
    return forecast_demand(messages, get_last_week_start(messages))
