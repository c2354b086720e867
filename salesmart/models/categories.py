"""Predict a product's category from its name using character n-grams.

The model is a lookup table mapping each n-gram to its most frequent category and a confidence
weight. Predictions are a weighted vote over a name's n-grams. N-grams tolerate typos better than
whole words, and a table scales to any number of n-grams and categories.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    upper,
    when,
)

from salesmart.models.holdout import cutoff_date
from salesmart.operators.joins import join_salted
from salesmart.operators.ranking import top_name_by_score

_NGRAM_LENGTH = 5
_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"


def list_products(silver: DataFrame, test_days: int = 365) -> DataFrame:
    """Return each named product with its most frequent ``categoria`` and its dataset split.

    The split (``conjunto``) is ``missing`` if the product has no category, ``test`` if it was first
    sold within the last ``test_days``, and ``train`` otherwise.
    """
    products = (
        silver.filter("produto != ''")
        .groupBy("produto", "categoria")
        .agg(count("*").alias("sales"), F.min("data_compra").alias("first_sold"))
        .groupBy("produto")
        .agg(
            top_name_by_score("categoria", "sales").alias("categoria"),
            F.min("first_sold").alias("first_sold"),
        )
    )
    split = (
        when(col("categoria").isNull(), "missing")
        .when(col("first_sold") > cutoff_date(silver, test_days), "test")
        .otherwise("train")
    )
    return products.select("produto", split.alias("conjunto"), "categoria")


def _explode_char_ngrams(products: DataFrame) -> DataFrame:
    """Explode each name into distinct n-grams, normalizing case, accents and non-letters."""
    normalized = translate(lower(upper("produto")), _ACCENTED, _PLAIN)
    padded = concat(lit(" "), regexp_replace(normalized, r"\p{M}", ""), lit(" "))
    words = regexp_replace(padded, r"\P{L}+", " ")
    ngrams = regexp_extract_all(words, lit(f"(?=(.{{{_NGRAM_LENGTH}}}|^.*))"))
    return products.withColumn("fragment", explode(array_distinct(ngrams)))


def train_ngram_model(train_df: DataFrame) -> DataFrame:
    """Return the top category (``votes_for``) and vote ``weight`` of each n-gram (``fragment``).

    N-grams that are rare or span many categories, such as brand names, are heavily down-weighted.
    Weights are integers so that their sum does not depend on aggregation order.
    """
    return (
        _explode_char_ngrams(train_df)
        .groupBy("fragment", "categoria")
        .count()
        .groupBy("fragment")
        .agg(
            top_name_by_score("categoria", "count").alias("votes_for"),
            expr("ceil(1e6 * pow(max(count) / (sum(count) + 1), 4)) AS weight"),
            F.sum("count").alias("names"),
        )
    )


def predict_categories(products: DataFrame, ngram_model: DataFrame) -> DataFrame:
    """Add ``categoria_prevista``, falling back to the most common category if no n-gram matches."""
    product_ngrams = _explode_char_ngrams(products.select("produto"))
    predictions = (
        join_salted(product_ngrams, ngram_model, ["fragment"], row_id="produto")
        .groupBy("produto", "votes_for")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("produto")
        .agg(top_name_by_score("votes_for", "votes").alias("categoria_prevista"))
    )
    category_support = ngram_model.groupBy("votes_for").agg(
        F.sum("names").alias("names")
    )
    fallback_category = category_support.agg(
        top_name_by_score("votes_for", "names")
    ).scalar()
    return products.join(predictions, "produto", "left").withColumn(
        "categoria_prevista", coalesce("categoria_prevista", fallback_category)
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy over products with a known category."""
    return predictions.selectExpr(
        "avg(CAST(categoria = categoria_prevista AS INT))"
    ).first()[0]
