"""Predict the probability that a sale receives a low rating.

Sellers and products have too high a cardinality for one coefficient each, so they are target
encoded: their deviation from the global mean rating is stored in tables and joined to the sales.
A logistic regression combines these encodings with distance and the freight-to-price ratio. It is
fitted on sale counts grouped by features rounded to one decimal, which keeps iterations cheap.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, exp, expr, lit

from salesmart.functions.numbers import round_half_even
from salesmart.functions.sums import exact_mean, exact_sum
from salesmart.operators.joins import join_salted
from salesmart.session import cached, run_concurrently

_RATED_ENTITIES = ("vendedor", "produto")

# Smooth each encoding with this many pseudo-ratings at the global mean to stabilize small samples.
_PRIOR_RATINGS = 10

_FREIGHT_PRICE_RATIO = "if(preco > 0 AND frete > 0, frete / preco, 0)"
_TERMS = {
    "_distance": "if(distancia_sp_km <= 5000, distancia_sp_km / 4000, 0)",
    "_no_distance": "if(distancia_sp_km <= 5000, 0, 1)",
    "_burden": f"least({_FREIGHT_PRICE_RATIO}, 1) / 2",
    "_no_burden": "if(preco > 0 AND frete IS NOT NULL, 0, 1)",
    "_free_shipping": "if(frete = 0, 1, 0)",
}
_FEATURES = (*_TERMS, *(f"_{entity}" for entity in _RATED_ENTITIES))


def label_low_ratings(sales: DataFrame) -> DataFrame:
    """Add ``nota_baixa`` (two stars or fewer) and drop sales rated outside the 1-5 range."""
    valid_sales = sales.filter("avaliacao IS NULL OR avaliacao BETWEEN 1 AND 5")
    return valid_sales.withColumn("nota_baixa", col("avaliacao") <= 2)


def _with_features(sales: DataFrame, path: str, *, in_records: bool) -> DataFrame:
    """Add ``_FEATURES``, encoding training rows (``in_records``) leave-one-out to avoid leakage."""
    own_residual, own_count = (
        ("avaliacao - overall_mean", 1) if in_records else ("0", 0)
    )
    encoding_sql = (
        f"(surplus - ({own_residual})) / (ratings - {own_count} + {_PRIOR_RATINGS})"
    )
    for entity in _RATED_ENTITIES:
        rating_stats = sales.sparkSession.read.parquet(f"{path}/{entity}")
        joined = join_salted(
            sales, rating_stats, [entity], row_id="bronze_id", how="left"
        )
        sales = joined.selectExpr(
            *sales.columns, f"zeroifnull({encoding_sql}) AS _{entity}"
        )
    return sales.withColumns({name: expr(term) for name, term in _TERMS.items()})


def train_rating_model(train_df: DataFrame, path: str) -> None:
    """Train on labelled sales with geography columns, and save the model to a new ``path``."""
    (overall_mean,) = train_df.agg(exact_mean("avaliacao")).first()

    def write_rating_stats(entity: str) -> None:
        train_df.groupBy(entity).agg(
            count("*").alias("ratings"),
            (exact_sum("avaliacao") - count("*") * overall_mean).alias("surplus"),
            lit(overall_mean).alias("overall_mean"),
        ).write.parquet(f"{path}/{entity}")

    run_concurrently(train_df.sparkSession, write_rating_stats, _RATED_ENTITIES)
    bins = (
        _with_features(train_df, path, in_records=True)
        .groupBy(
            "nota_baixa",
            *(expr(f"rint({name} * 10) / 10 AS {name}") for name in _FEATURES),
        )
        .count()
    )
    features = array_to_vector(array(*_FEATURES)).alias("features")
    label = col("nota_baixa").cast("double").alias("label")
    with cached(bins):
        regression = LogisticRegression(
            family="binomial", weightCol="count", regParam=1e-4, tol=1e-3
        )
        regression.fit(bins.select(features, label, "count")).save(f"{path}/regression")


def score_low_ratings(sales: DataFrame, path: str) -> DataFrame:
    """Add ``probabilidade`` from the saved model. Unseen sellers and products count as average."""
    model = LogisticRegressionModel.load(f"{path}/regression")
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (col(name) * w for name, w in zip(_FEATURES, weights)), model.intercept
    )
    probability = round_half_even(1 / (1 + exp(-log_odds)), 4).alias("probabilidade")
    return _with_features(sales, path, in_records=False).select(
        *sales.columns, probability
    )


def area_under_curve(predictions: DataFrame) -> float:
    """Return the ROC AUC, given scored sales with known ratings."""
    labelled = predictions.selectExpr(
        "probabilidade", "CAST(nota_baixa AS DOUBLE) AS label"
    )
    return BinaryClassificationEvaluator(rawPredictionCol="probabilidade").evaluate(
        labelled
    )
