"""Learned views of occupancy: forecasts, sensor profiles and device roles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall import config
from footfall.operators.sightings import presence
from footfall.scratch import stored

SLOTS_PER_DAY = config.DAY_S // config.BUCKET_S


def occupancy_grid(cells: DataFrame, sensors: DataFrame, first_bucket: int,
                   last_bucket: int) -> DataFrame:
    """``(sensor_id, bucket_start, day, slot, y)`` for every listed sensor and
    every bucket in ``[first_bucket, last_bucket]``, ``y`` being the cell's
    devices or 0 where no cell exists."""
    grid = sensors.select(
        "sensor_id",
        F.explode(
            F.sequence(F.lit(first_bucket).cast("bigint"), F.lit(last_bucket).cast("bigint"),
                       F.lit(config.BUCKET_S).cast("bigint"))
        ).alias("bucket_start"),
    )
    offset = F.col("bucket_start") - F.lit(config.PERIOD_START)
    return grid.join(cells, ["sensor_id", "bucket_start"], "left").select(
        "sensor_id",
        "bucket_start",
        F.floor(offset / config.DAY_S).cast("int").alias("day"),
        (F.pmod(offset, F.lit(config.DAY_S)) / config.BUCKET_S).cast("int").alias("slot"),
        F.coalesce(F.col("n_devices"), F.lit(0)).cast("double").alias("y"),
    )


def _smoothed(col: str, radius: int):
    w = Window.partitionBy("sensor_id").orderBy("slot").rowsBetween(-radius, radius)
    return F.avg(col).over(w)


def forecast_occupancy(cells: DataFrame, radii: tuple[int, ...] = (0, 1, 2, 3)) -> tuple[DataFrame, dict]:
    """Forecast day 2 of the festival from days 0 and 1.

    The model is the per-sensor, per-time-of-day mean of the training days,
    smoothed over neighbouring 10-minute slots.  The smoothing radius is
    learned by back-testing on the training days alone: day 0, smoothed with
    each radius, predicts day 1, and the radius with the lowest mean absolute
    error wins (radius 0 is the plain two-day mean).  Returns the forecast
    ``(sensor_id, bucket_start, predicted)`` and a metrics dict with the chosen
    radius and, on day 2, the mean absolute error of model and baseline.
    """
    start = config.PERIOD_START
    train_last = start + 2 * config.DAY_S - config.BUCKET_S
    test_first = start + 2 * config.DAY_S
    test_last = start + 3 * config.DAY_S - config.BUCKET_S
    train_cells = cells.filter(F.col("bucket_start").between(start, train_last))
    sensors = train_cells.select("sensor_id").distinct()
    train = occupancy_grid(train_cells, sensors, start, train_last)
    wide = train.groupBy("sensor_id", "slot").agg(
        F.sum(F.when(F.col("day") == 0, F.col("y"))).alias("y0"),
        F.sum(F.when(F.col("day") == 1, F.col("y"))).alias("y1"),
    ).checkpoint(eager=True)
    backtest = wide.select(
        "y1", *[_smoothed("y0", r).alias(f"p{r}") for r in radii]
    ).agg(*[F.avg(F.abs(F.col(f"p{r}") - F.col("y1"))).alias(f"mae{r}") for r in radii]).first()
    maes = {r: backtest[f"mae{r}"] for r in radii}
    radius = min(radii, key=lambda r: (maes[r], r))
    model = wide.withColumn("_mean", (F.col("y0") + F.col("y1")) / 2).select(
        "sensor_id", "slot",
        _smoothed("_mean", radius).alias("predicted"),
        F.col("_mean").alias("baseline"),
    )
    forecast = model.select(
        "sensor_id",
        (F.lit(test_first) + F.col("slot") * config.BUCKET_S).cast("bigint").alias("bucket_start"),
        F.greatest(F.col("predicted"), F.lit(0.0)).alias("predicted"),
        "baseline",
    ).filter(F.col("bucket_start") <= test_last).checkpoint(eager=True)
    truth = occupancy_grid(cells.filter(F.col("bucket_start").between(test_first, test_last)),
                           sensors, test_first, test_last)
    scored = forecast.join(truth.select("sensor_id", "bucket_start", "y"), ["sensor_id", "bucket_start"])
    quality = scored.agg(
        F.avg(F.abs(F.col("predicted") - F.col("y"))).alias("mae_model"),
        F.avg(F.abs(F.col("baseline") - F.col("y"))).alias("mae_baseline"),
    ).first()
    metrics = {
        "radius": radius,
        "backtest_mae": maes,
        "mae_model": quality["mae_model"],
        "mae_baseline": quality["mae_baseline"],
    }
    return forecast.select("sensor_id", "bucket_start", "predicted"), metrics


def sensor_profiles(cells: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster sensors by the shape of their daily occupancy profile.

    A sensor's profile is its share of device-buckets in each hour of the
    festival day (24 values summing to 1), so clusters group sensors by when
    they are busy, not how busy.  k-means runs on Spark ML.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    hour = (F.pmod(F.col("bucket_start") - F.lit(config.PERIOD_START), F.lit(config.DAY_S)) / 3600).cast("int")
    hourly = (
        cells.withColumn("hour", hour).groupBy("sensor_id").pivot("hour", list(range(24))).agg(F.sum("n_devices"))
    )
    hcols = [str(h) for h in range(24)]
    hourly = hourly.fillna(0, subset=hcols)
    total = sum(F.col(c) for c in hcols)
    # Stored, so that counting, fitting and labelling don't each build the heat map anew.
    shares = stored(hourly.select(
        "sensor_id",
        total.cast("bigint").alias("device_buckets"),
        *[(F.col(c) / total).alias(f"h{c}") for c in hcols],
    ), "profiles")
    n = shares.count()
    assembled = VectorAssembler(inputCols=[f"h{c}" for c in hcols], outputCol="features").transform(shares)
    km = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster")
    clustered = km.fit(assembled).transform(assembled)
    peak = F.array_position(
        F.array(*[F.col(f"h{c}") for c in hcols]), F.array_max(F.array(*[F.col(f"h{c}") for c in hcols]))
    ) - 1
    return clustered.select(
        "sensor_id", F.col("cluster").cast("int"), "device_buckets", peak.cast("int").alias("peak_hour")
    )


def device_roles(sightings: DataFrame, beacon_share: float = 0.9, staff_night_hours: int = 6,
                 staff_share: float = 0.5) -> DataFrame:
    """Tell fixed beacons and staff from visitors by presence pattern.

    Per device: hours of the period with a sighting, night hours among them
    (00:00-05:00 UTC, the small hours on site) and days seen.  A device seen
    in at least ``beacon_share`` of all hours is a ``fixed_beacon``; one seen
    at night for at least ``staff_night_hours`` hours or in ``staff_share``
    of all hours is ``staff``; the rest are ``visitor``.
    """
    n_hours = (config.PERIOD_STOP - config.PERIOD_START) // 3600
    rows = presence(sightings)
    hour_idx = F.floor((F.col("ts") - F.lit(config.PERIOD_START)) / 3600)
    per_hour = rows.select("device", hour_idx.alias("h"), "ts").groupBy(
        "device", "h"
    ).agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("t"))
    utc_hour = F.pmod(F.floor(F.col("t") / 3600), F.lit(24))
    feats = per_hour.groupBy("device").agg(
        F.count(F.lit(1)).alias("hours_present"),
        F.sum((utc_hour < 5).cast("int")).alias("night_hours"),
        F.count_distinct(F.floor(F.col("h") / 24)).alias("n_days"),
        F.sum("n").alias("n_rows"),
    )
    role = (
        F.when(F.col("hours_present") >= beacon_share * n_hours, "fixed_beacon")
        .when((F.col("night_hours") >= staff_night_hours) | (F.col("hours_present") >= staff_share * n_hours), "staff")
        .otherwise("visitor")
    )
    return feats.select(
        "device", role.alias("role"), F.col("hours_present").cast("bigint"),
        F.col("night_hours").cast("bigint"), F.col("n_days").cast("bigint"), F.col("n_rows").cast("bigint"),
    )
