"""Segment senders by payment frequency, mean amount and inter-city share."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log, rint, stddev_pop, struct

from cauriflow.concurrency import run_concurrently
from cauriflow.operators.joins import Measured
from cauriflow.plans.cleaning import successes
from cauriflow.sources.parquet import read_raw
from cauriflow.sources.scratch import Scratch

NUM_SEGMENTS = 5

_CELLS_PER_STDDEV = 16
_CELLS_PER_TASK = 20_000
_SMALL_GRID_CELLS = 100
_SEEDS = (1, 2, 3)


def sender_profiles(transactions: DataFrame) -> DataFrame:
    """Return the count, mean amount and inter-city share of each sender's successful payments."""
    return (
        successes(transactions.where(F.col("id_expediteur").isNotNull()))
        .groupBy("id_expediteur")
        .agg(
            count("*").alias("nb_lignes"),
            (F.sum("montant_fcfa") / count("*")).alias("montant_moyen"),
            avg("inter_ville").alias("part_inter_ville"),
        )
    )


def _standardize(feature: Column, mean: float | None, stddev: float | None) -> Column:
    """Return the z-score, rounding the moments to remove float noise from task merge order."""
    stddev = round(stddev or 0, 9)
    return (feature - round(mean, 9)) / stddev if stddev else lit(0.0)


def _fit_best_kmeans(cells: Measured, num_segments: int) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    Grid cells are partitioned and sorted by feature value to make the result reproducible.
    """
    grid = (
        cells.rows.repartition(cells.count // _CELLS_PER_TASK + 1, "features")
        .sortWithinPartitions("features")
        .withColumn("features", array_to_vector("features"))
    )
    params = {
        "k": min(num_segments, cells.count),
        # On very small grids the default initialization may find too few centroids and Spark fails.
        "initMode": "k-means||" if cells.count > _SMALL_GRID_CELLS else "random",
        "weightCol": "senders",
        "maxIter": 50,
        "tol": 2e-3,
    }

    def fit(seed: int) -> KMeansModel:
        return KMeans(seed=seed, **params).fit(grid)

    models = run_concurrently(grid.sparkSession, fit, _SEEDS).values()
    return min(models, key=lambda model: round(model.summary.trainingCost, 3))


def segment_senders(
    transactions: DataFrame, scratch: Scratch, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster standardized profiles with k-means and assign each sender to its nearest centroid.

    The centroids are fitted on the cells of a fine grid, weighted by sender count, so the cost per
    iteration is independent of the number of senders.
    """
    features = {
        "often": log("nb_lignes"),
        "much": log("montant_moyen"),
        "far": F.col("part_inter_ville"),
    }
    moments = {
        name: struct(avg(col), stddev_pop(col)) for name, col in features.items()
    }
    profiles = scratch.keep(sender_profiles(transactions), **moments)
    z_scores = [
        _standardize(col, *profiles.metrics[name]) for name, col in features.items()
    ]
    cell = array(*(rint(x * _CELLS_PER_STDDEV) / _CELLS_PER_STDDEV for x in z_scores))
    cells = scratch.keep(
        profiles.rows.groupBy(cell.alias("features")).agg(count("*").alias("senders"))
    )
    if cells.count < 2:
        return profiles.rows.withColumn("segment", lit(0))
    model = _fit_best_kmeans(cells, num_segments)
    feature_vector = array_to_vector(array(*z_scores))
    predictions = model.transform(profiles.rows.withColumn("features", feature_vector))
    return predictions.select(
        *profiles.rows.columns, F.col("prediction").alias("segment")
    )


def sender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's profile and assign it to one of five segments.

    The profile is the number of successful payments, their mean amount and the share that go to
    another zone. The first two are log-transformed for clustering.
    """
    return segment_senders(read_raw(spark, data_dir), Scratch(spark, "segments"))
