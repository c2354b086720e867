"""K-means segmentation of sellers by volume and average order value, rating and freight."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from salesmart.operators.marts import aggregate_totals
from salesmart.scratch import materialize
from salesmart.session import run_concurrently

_MEANS = ("ticket_medio", "avaliacao_media", "frete_medio")
# Clip extreme means so that squaring them cannot overflow.
_FEATURES = (
    "ln(total_pedidos)",
    *(f"least(greatest({mean}, -1e100), 1e100)" for mean in _MEANS),
)

# K-means can converge to a poor local optimum, so try several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def _with_features(sellers: DataFrame) -> DataFrame:
    """Add a ``features`` vector standardized to mean 0 and variance 1. Constant features are 0."""
    stats = sellers.selectExpr(
        *(f"struct(avg({f}), stddev_pop({f}))" for f in _FEATURES)
    ).first()
    scaled = {
        f"_trait_{i}": (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for i, (feature, (mean, stddev)) in enumerate(zip(_FEATURES, stats))
    }
    assembler = VectorAssembler(inputCols=[*scaled], outputCol="features")
    return assembler.transform(sellers.withColumns(scaled))


def segment_sellers(silver: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return the metrics and ``segmento`` of each seller that has price, rating and freight data.

    Segments are numbered from 1 by descending volume. Fewer than ``num_segments`` are used only
    if there are too few sellers with distinct metrics.
    """
    totals = aggregate_totals(silver, "vendedor").select(
        "vendedor", "total_pedidos", *_MEANS
    )
    sellers = materialize(totals.dropna(), "sellers")
    num_clusters = sellers.drop("vendedor").distinct().limit(num_segments).count()
    if num_clusters < 2:
        return sellers.withColumn("segmento", lit(1))
    features_df = _with_features(sellers)

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, tol=0.01).fit(features_df)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    model = min(
        run_concurrently(silver.sparkSession, fit_kmeans, _SEEDS), key=selection_key
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = [
        sorted(centroids, reverse=True).index(centroid) + 1 for centroid in centroids
    ]
    segment = lit(segment_ids)[col("prediction")].alias("segmento")
    return model.transform(features_df).select(*sellers.columns, segment)
