"""Forecast daily orders with a linear trend in weekly volume and day-of-week seasonality.

The model is fitted to all weeks before the cutoff, with recent weeks weighted most. Orders are
aggregated to daily counts first, so the window functions process only one row per calendar day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    percentile,
    pmod,
    struct,
    when,
)

from orderlake.audit.arrivals import count_orders_per_day
from orderlake.functions.measures import null_to_zero, safe_divide
from orderlake.silver.current import CurrentRecords
from orderlake.storage.scratch import materialize

DEFAULT_CUTOFF = date(2024, 6, 3)
HALF_LIFE_WEEKS = 8.0
BASELINE_DAYS = 28

# Outlier threshold, as a multiple of the weighted median absolute residual. Weeks beyond it, such
# as promotions, are excluded from the fit.
OUTLIER_RESIDUAL_FACTOR = 4


def forecast_orders(
    orders: DataFrame,
    cut: date,
    horizon_days: int = 28,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return actual, baseline and forecast order counts for `horizon_days` days starting at `cut`.

    The baseline is the mean of the 28 days before the cutoff. Only data before the cutoff is used
    for fitting, with weekly weights that decay exponentially, halving every `half_life_weeks`.
    """
    day = col("day")
    global_window = Window.partitionBy()
    counts = materialize(count_orders_per_day(orders), "daily-orders")
    (history_days,) = counts.agg(F.max(datediff(lit(cut), "order_date"))).first()
    first_day = -max(history_days or 0, BASELINE_DAYS) // 7 * 7
    calendar = orders.sparkSession.range(
        first_day, horizon_days, numPartitions=1
    ).select(
        col("id").alias("day"),
        floor(col("id") / 7).alias("week"),
        F.pow(2, floor(col("id") / 7) / half_life_weeks).alias("weight"),
        pmod("id", lit(7)).alias("weekday"),
        date_add(lit(cut), col("id").cast("int")).alias("order_date"),
    )
    daily = calendar.join(counts, "order_date", "left").withColumn(
        "known", when(day < 0, null_to_zero("order_count"))
    )
    # Exclude the weeks before the first order, which would distort the trend.
    first_week = F.min(when(col("known") > 0, col("week"))).over(global_window)
    volume = F.sum("known").over(Window.partitionBy("week"))
    median_residual = percentile("miss", 0.5, ceil(col("weight") * 1e9)).over(
        global_window
    )
    is_inlier = col("miss") <= OUTLIER_RESIDUAL_FACTOR * median_residual + 1
    fitted = (
        daily.withColumn("volume", when(col("week") >= first_week, volume))
        .withColumn("miss", F.abs(col("volume") - _fit_trend(col("volume"))))
        .withColumn("ordinary", when(is_inlier, struct("volume", "known")))
    )
    inlier_orders = F.sum(col("ordinary.known") * col("weight"))
    weekday_share = safe_divide(
        inlier_orders.over(Window.partitionBy("weekday")),
        inlier_orders.over(global_window),
    )
    forecast = greatest(_fit_trend(col("ordinary.volume")) * weekday_share, lit(0.0))
    baseline = avg(when(day >= -BASELINE_DAYS, col("known"))).over(global_window)
    return fitted.select(
        col("order_date").alias("forecast_date"),
        null_to_zero("order_count").alias("actual_orders"),
        baseline.alias("baseline_orders"),
        F.round(forecast, 6).alias("forecast_orders"),
    ).filter(col("forecast_date") >= lit(cut))


def sales_forecast(
    spark: SparkSession,
    data_dir: str,
    cut: date = DEFAULT_CUTOFF,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Forecast daily orders for 28 days starting at `cut`, with actuals and a flat baseline."""
    orders = CurrentRecords(spark, data_dir).orders
    return forecast_orders(orders, cut, half_life_weeks=half_life_weeks)


def _fit_trend(volume: Column) -> Column:
    """Fit a weighted least-squares line to non-null volumes and evaluate it at each row's week."""
    global_window = Window.partitionBy()
    week = col("week")
    weight = when(volume.isNotNull(), col("weight"))

    def mean(value: Column) -> Column:
        return safe_divide(
            F.sum(weight * value).over(global_window), F.sum(weight).over(global_window)
        )

    variance = F.round(mean(week * week) - mean(week) ** 2, 9)
    slope = null_to_zero(
        safe_divide(mean(week * volume) - mean(week) * mean(volume), variance)
    )
    return mean(volume) + slope * (week - mean(week))
