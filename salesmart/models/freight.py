"""Predict a sale's freight cost from its price, category and destination.

Freight scales with parcel size and distance, so log freight is modelled as piecewise linear in
log price and distance. A single aggregation groups the sales into weighted bins, and the
regression is fitted on those.
"""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, percentile_approx

from salesmart.functions.numbers import round_half_even
from salesmart.functions.sums import exact_mean
from salesmart.session import cached

# Each input is null when its price or distance is missing or implausible.
_INPUTS = (
    "CASE WHEN preco > 0 THEN log1p(least(preco, 1e4)) END AS log_price",
    "CASE WHEN distancia_sp_km <= 5000 THEN distancia_sp_km / 1000 END AS thousand_km",
)
_TERMS = (
    "if(log_price IS NULL, 1, 0)",
    "if(thousand_km IS NULL, 1, 0)",
    *(f"greatest(log_price - {knot}, 0)" for knot in (0, 4, 5, 6, 7, 8)),
    *(f"greatest(thousand_km - {knot}, 0)" for knot in (0, 0.5, 1, 2)),
)
# Bin edges align with the knots, so the terms are linear within each bin.
_CELL = ("floor(log_price * 4)", "floor(thousand_km * 4)", "frete > 0 AS paid")

# Feature hashing supports any cardinality. Each column is hashed twice to mitigate collisions.
_LEVELS = ("categoria", "estado")
_HASH_BUCKETS = 256

# Down-weight free shipping: it is a promotion and says little about the actual cost.
_FREE_SHIPPING_WEIGHT = 0.01


def _with_features(df: DataFrame) -> DataFrame:
    terms = {f"_term_{i}": expr(term) for i, term in enumerate(_TERMS)}
    categoricals = {f"_level_{i}": col(column) for i, column in enumerate(_LEVELS * 2)}
    hasher = FeatureHasher(
        inputCols=[*categoricals], outputCol="_levels", numFeatures=_HASH_BUCKETS
    )
    assembler = VectorAssembler(inputCols=[*terms, "_levels"], outputCol="features")
    return assembler.transform(hasher.transform(df.withColumns(terms | categoricals)))


def train_freight_model(train_df: DataFrame, path: str) -> None:
    """Train on sales with freight and geography columns, and save the model to a new ``path``."""
    means = (
        exact_mean(name).alias(name) for name in ("log_price", "thousand_km", "label")
    )
    bins = (
        train_df.selectExpr("*", *_INPUTS, "log1p(greatest(frete, 0)) AS label")
        .groupBy(*_LEVELS, *map(expr, _CELL))
        .agg(count("*").alias("sales"), *means)
        .withColumn("weight", expr(f"sales * if(paid, 1D, {_FREE_SHIPPING_WEIGHT})"))
    )
    with cached(bins):
        regression = LinearRegression(
            weightCol="weight", solver="normal", regParam=1e-4
        )
        regression.fit(_with_features(bins)).save(path)


def predict_freight(sales: DataFrame, path: str) -> DataFrame:
    """Add ``frete_previsto`` from the saved model: finite, non-negative and rounded to cents."""
    features = _with_features(sales.selectExpr("*", *_INPUTS))
    predictions = LinearRegressionModel.load(path).transform(features)
    freight = expr("expm1(least(greatest(prediction, 0), 30))")
    return predictions.select(
        *sales.columns, round_half_even(freight, 2).alias("frete_previsto")
    )


def freight_errors(predictions: DataFrame, train_df: DataFrame) -> Row:
    """Return the mean absolute error of the ``model`` and the ``baseline`` (training median)."""
    median = train_df.agg(percentile_approx("frete", 0.5)).scalar()
    errors = predictions.select(
        F.abs(col("frete") - col("frete_previsto")).alias("model"),
        F.abs(col("frete") - median).alias("baseline"),
    )
    return errors.agg(*(avg(name).alias(name) for name in errors.columns)).first()
