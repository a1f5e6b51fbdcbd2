"""Gap detection, outlier detection and annual volumes for the product flows in the flow table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linefill.functions.dates import days_in_month, month_index
from linefill.functions.numbers import BARRELS_PER_CUBIC_METRE

# Modified z-score (Iglewicz and Hoaglin, 1993): scale factor, outlier threshold and minimum series length to score.
MODIFIED_Z_SCALE = 0.6745
MODIFIED_Z_THRESHOLD = 3.5
MIN_SERIES_LENGTH = 12

_KEY_POINT_KEY = ("feed_id", "key_point_standard")


def find_missing_months(flows_df: DataFrame) -> DataFrame:
    """Return the ranges of missing months between the first and last month of each key point and product."""
    series_key = [*_KEY_POINT_KEY, "product"]
    return (
        flows_df.select(*series_key, "date")
        .distinct()
        .withColumn(
            "before",
            F.lag("date").over(Window.partitionBy(*series_key).orderBy("date")),
        )
        .withColumn("months", month_index("date") - month_index("before") - 1)
        .filter("months > 0")
        .selectExpr(
            *series_key,
            "add_months(before, 1) AS gap_start",
            "add_months(date, -1) AS gap_end",
            "months",
        )
    )


def detect_outliers(flows_df: DataFrame) -> DataFrame:
    """Return flows that are outliers in their series by modified z-score, based on the median absolute deviation."""
    series_window = Window.partitionBy(
        *_KEY_POINT_KEY, "product", "trade_type_standard"
    )
    return (
        flows_df.withColumn(
            "median_m3_d", F.median("throughput_m3_d").over(series_window)
        )
        .withColumn("length", F.count("*").over(series_window))
        .filter(f"length >= {MIN_SERIES_LENGTH}")
        .withColumn(
            "spread",
            F.expr("median(abs(throughput_m3_d - median_m3_d))").over(series_window),
        )
        .selectExpr(
            "feed_id",
            "row_number",
            "date",
            "key_point_standard",
            "product",
            "throughput_m3_d",
            "median_m3_d",
            f"try_divide({MODIFIED_Z_SCALE}D * (throughput_m3_d - median_m3_d), spread) AS score",
        )
        .filter(f"abs(score) > {MODIFIED_Z_THRESHOLD}")
    )


def aggregate_annual_volumes(flows_df: DataFrame) -> DataFrame:
    """Roll up volumes per key point at three levels: year and product, year, and all time.

    Volumes are never summed across key points, since the same oil passes several of them and would be double counted.
    """
    monthly_df = (
        flows_df.groupBy(*_KEY_POINT_KEY, "date", "product")
        .agg(F.sum(F.col("throughput_m3_d") * days_in_month("date")).alias("volume"))
        .withColumn("year", F.year("date"))
    )
    grouping_sets = [
        [*_KEY_POINT_KEY, "year", "product"],
        [*_KEY_POINT_KEY, "year"],
        [*_KEY_POINT_KEY],
    ]
    return (
        monthly_df.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr("sum(volume) AS volume_m3"),
            F.expr("count(DISTINCT date) AS months_reported"),
        )
        .selectExpr(
            *_KEY_POINT_KEY,
            "CASE WHEN year IS NULL THEN 'point' WHEN product IS NULL THEN 'year' ELSE 'product' END AS level",
            "coalesce(year, 0) AS year",
            "coalesce(product, 'all') AS product",
            "volume_m3",
            f"volume_m3 * {BARRELS_PER_CUBIC_METRE} AS volume_barrels",
            "months_reported",
        )
    )


def get_top_key_points(flows_df: DataFrame, top_n: int) -> DataFrame:
    """Return the top N key points by volume for each year and product. Each task keeps only its local top N."""
    sort_order = (
        F.desc("volume_m3"),
        F.asc("feed_id"),
        F.asc_nulls_last("key_point_standard"),
    )
    rank_window = Window.partitionBy("year", "product").orderBy(*sort_order)
    return (
        flows_df.groupBy(F.year("date").alias("year"), "product", *_KEY_POINT_KEY)
        .agg(
            F.round(F.sum(F.col("throughput_m3_d") * days_in_month("date")), 1).alias(
                "volume_m3"
            )
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select("year", "product", "rank", *_KEY_POINT_KEY, "volume_m3")
    )
