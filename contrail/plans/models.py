"""Learned views of the booking data: passenger segments and a monthly
booking forecast per route. Both train on features Spark aggregates from the
whole table; the models themselves are small."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.aggregates import row_count
from contrail.functions.dates import readable_date
from contrail.operators.lineage import RoundKeeper, written
from contrail.plans.cotravel import companion_summary
from contrail.plans.flyers import country_visits, home_country

SEGMENT_FEATURES = ["log_bookings", "log_countries", "home_share", "log_companions"]


def passenger_features(bookings: DataFrame, passengers: DataFrame) -> DataFrame:
    """Per flying passenger: booking rows, distinct country codes touched,
    share of departures from its home code and its number of regular
    companions (pairs sharing more than 3 flights)."""
    visits = written(country_visits(bookings), "country-visits")
    per = visits.groupBy("passengerId").agg(F.sum("n").alias("bookings"), F.count("from").alias("countries"))
    homes = home_country(bookings, visits).select("passengerId", F.col("share").alias("home_share"))
    comps = companion_summary(bookings, passengers).select("passengerId", "companions")
    return (
        per.join(homes, "passengerId", "left")
        .join(comps, "passengerId", "left")
        .select(
            "passengerId",
            "bookings",
            F.col("countries").cast("int").alias("countries"),
            F.coalesce("home_share", F.lit(0.0)).alias("home_share"),
            F.coalesce("companions", F.lit(0)).cast("int").alias("companions"),
        )
    )


def passenger_segments(bookings: DataFrame, passengers: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Cluster passengers into ``k`` travel segments with k-means on
    standardised features (log frequency, log reach, home share, log
    companions). Segment numbers order the clusters by mean bookings."""
    feats = passenger_features(bookings, passengers).select(
        "*",
        F.log1p("bookings").alias("log_bookings"),
        F.log1p("countries").alias("log_countries"),
        F.log1p("companions").alias("log_companions"),
    )
    # The features feed several passes (scaling, k-means rounds): compute once.
    # In order of id, as k-means draws its first centres by position.
    feats = RoundKeeper(bookings.sparkSession).keep(feats.sortWithinPartitions("passengerId"))
    vec = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled)
    order = clustered.groupBy("cluster").agg(F.avg("bookings").alias("m"))
    ranked = order.select("cluster", (F.row_number().over(Window.orderBy("m", "cluster")) - 1).alias("segment"))
    return clustered.join(ranked, "cluster").select(
        "passengerId",
        F.col("segment").cast("int").alias("segment"),
        "bookings",
        "countries",
        "home_share",
        "companions",
    )


def booking_volume_forecast(bookings: DataFrame) -> DataFrame:
    """Next month's booking rows per route (from, to as exact text).

    Each route's monthly series runs from its first readable month to the
    last month of the whole table, empty months as 0. A least-squares line
    over that series is extended one month past the end; forecasts are
    clipped at 0.
    """
    d = readable_date("date")
    monthly = (
        bookings.select("from", "to", F.trunc(d, "month").alias("m"))
        .where(F.col("from").isNotNull() & F.col("to").isNotNull() & F.col("m").isNotNull())
        .groupBy("from", "to", "m")
        .agg(row_count().alias("n"))
    )
    # The table's last month: one value, read once.
    last_month = monthly.agg(F.max("m")).first()[0]
    if last_month is None:
        last_month = "1970-01-01"
    first = monthly.groupBy("from", "to").agg(F.min("m").alias("first")).withColumn(
        "last", F.lit(last_month).cast("date")
    )
    # A route's calendar: its first month to the table's last month.
    calendar = first.select(
        "from", "to", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("m"), "last"
    )
    series = calendar.join(monthly, ["from", "to", "m"], "left").select(
        "from", "to", "m", "last", F.coalesce("n", F.lit(0)).cast("double").alias("y"),
        F.months_between("m", "last").cast("double").alias("x"),
    )
    fit = series.groupBy("from", "to").agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("last").alias("last"),
        F.max(F.when(F.col("x") == 0, F.col("y"))).alias("last_y"),
    )
    denom = F.col("k") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("k") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("k")
    nxt = F.add_months("last", 1)
    return fit.select(
        "from",
        "to",
        F.year(nxt).cast("int").alias("year"),
        F.month(nxt).cast("int").alias("month"),
        F.greatest(F.lit(0.0), intercept + slope * F.lit(1.0)).alias("forecast"),
        F.col("k").cast("int").alias("history_months"),
        F.col("last_y").cast("bigint").alias("last_month_bookings"),
    )
