"""Cluster inventory records with similar behaviour so they can share a stocking policy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom import storage
from stockroom.operators.cleansing import valid_reports
from stockroom.operators.history import versions
from stockroom.schema import KEY_COLUMN
from stockroom.sources.tables import read_table

# Features per record: average stock, low-stock frequency and reporting frequency.
CLUSTER_FEATURES = {
    "size": "log1p(mean_available)",
    "lowness": "low_share",
    "activity": "ln(versions)",
}
# k-means can converge to a poor local optimum, so keep the lowest-cost model from this many runs.
KMEANS_RUNS = 2


def stock_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records into six segments by stock size, low-stock frequency and reporting frequency."""
    return segment_records(valid_reports(read_table(spark, data_dir, "inventory_feed")))


def segment_records(
    reports: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Run k-means on standardised features. Segments are numbered in ascending order of stock size."""
    available = F.col("available_stock")
    records = (
        versions(reports, "available_stock", "reorder_level")
        .groupBy(KEY_COLUMN)
        .agg(
            F.count("*").alias("versions"),
            (F.sum(available) / F.count("*")).alias("mean_available"),
            (F.count_if(available <= F.col("reorder_level")) / F.count("*")).alias(
                "low_share"
            ),
        )
    )
    records = storage.materialize(records, "records")
    if records.isEmpty():
        return records.withColumn("segment", F.lit(0))

    assembler = VectorAssembler(inputCols=list(CLUSTER_FEATURES), outputCol="features")
    features = assembler.transform(_standardise(records))
    models = (
        KMeans(k=num_segments, seed=seed + run, maxIter=30, tol=0.02).fit(features)
        for run in range(KMEANS_RUNS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features).select(
        *records.columns, segment_ids[F.col("prediction")].alias("segment")
    )


def _standardise(records: DataFrame) -> DataFrame:
    """Add the feature columns, scaled to zero mean and unit variance. Constant features are set to 0."""
    stats = records.selectExpr(
        *(
            f"struct(avg({expr}), stddev_pop({expr}), min({expr}) = max({expr}))"
            for expr in CLUSTER_FEATURES.values()
        )
    ).first()
    return records.withColumns(
        {
            name: F.lit(0.0) if is_constant else (F.expr(expr) - mean) / stddev
            for (name, expr), (mean, stddev, is_constant) in zip(
                CLUSTER_FEATURES.items(), stats
            )
        }
    )
