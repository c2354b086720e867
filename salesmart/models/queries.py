"""Entry points that run each model on a data directory. Supervised models log test metrics."""

import logging

from pyspark.sql import DataFrame, SparkSession

from salesmart.models import categories, forecast, freight, ratings, segments, unusual
from salesmart.models.holdout import split_by_time
from salesmart.operators.geography import add_geography
from salesmart.scratch import materialize, new_scratch_path
from salesmart.sources.inputs import read_silver, read_states

logger = logging.getLogger(__name__)


def _split_sales(spark: SparkSession, data_dir: str, target_col: str) -> DataFrame:
    sales = split_by_time(read_silver(spark, data_dir), target_col)
    return add_geography(sales, read_states(spark, data_dir))


def predict_freight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict freight for sales where it is missing and for sales from the last 90 days."""
    sales = _split_sales(spark, data_dir, "frete")
    train_df = sales.filter("conjunto = 'train'")
    scoring_df = sales.filter("conjunto != 'train'")
    columns = ("bronze_id", "conjunto", "frete")
    if train_df.isEmpty():
        return scoring_df.selectExpr(*columns, "CAST(NULL AS DOUBLE) AS frete_previsto")
    model_path = new_scratch_path(spark, "freight-model")
    freight.train_freight_model(train_df, model_path)
    predictions = freight.predict_freight(scoring_df, model_path).select(
        *columns, "frete_previsto"
    )
    predictions = materialize(predictions, "freight")
    errors = freight.freight_errors(predictions, train_df)
    logger.info(
        "freight: mean absolute test error %s, baseline %s",
        errors.model,
        errors.baseline,
    )
    return predictions


def predict_low_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the low-rating probability for unrated sales and for sales from the last 90 days."""
    sales = ratings.label_low_ratings(_split_sales(spark, data_dir, "avaliacao"))
    train_df = sales.filter("conjunto = 'train'")
    scoring_df = sales.filter("conjunto != 'train'")
    columns = ("bronze_id", "conjunto", "nota_baixa")
    if train_df.isEmpty():
        return scoring_df.selectExpr(*columns, "CAST(NULL AS DOUBLE) AS probabilidade")
    model_path = new_scratch_path(spark, "rating-model")
    ratings.train_rating_model(train_df, model_path)
    predictions = ratings.score_low_ratings(scoring_df, model_path).select(
        *columns, "probabilidade"
    )
    predictions = materialize(predictions, "ratings")
    auc = ratings.area_under_curve(predictions.filter("conjunto = 'test'"))
    logger.info("low ratings: test area under the curve %.3f", auc)
    return predictions


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories by name for products that are uncategorized or new in the last year."""
    products = materialize(
        categories.list_products(read_silver(spark, data_dir)), "products"
    )
    train_df = products.filter("conjunto = 'train'")
    scoring_df = products.filter("conjunto != 'train'")
    ngram_model = materialize(categories.train_ngram_model(train_df), "category-model")
    predictions = materialize(
        categories.predict_categories(scoring_df, ngram_model), "categories"
    )
    logger.info("categories: test accuracy %s", categories.accuracy(predictions))
    return predictions


def forecast_category_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily orders per category for a four-week backtest and the next four weeks."""
    forecast_df = materialize(
        forecast.forecast_orders(read_silver(spark, data_dir)), "forecast"
    )
    errors = forecast.backtest_errors(forecast_df)
    logger.info(
        "forecast: absolute backtest error %s, baseline %s",
        errors.model,
        errors.baseline,
    )
    return forecast_df.drop("pedidos_base")


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into five segments by volume and average order value, rating and freight."""
    return segments.segment_sellers(read_silver(spark, data_dir))


def unusual_sales_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's anomaly score and its top contributing feature."""
    return unusual.score_sale_anomalies(
        read_silver(spark, data_dir), read_states(spark, data_dir)
    )
