"""Forecast daily orders per category several weeks ahead.

Spark aggregates sales to daily counts per category, so the date range bounds the size of each
series. A Poisson regression on trend, day of week and week of year is then fitted per category.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, when

from salesmart.models.holdout import cutoff_date
from salesmart.session import register_module_by_value

register_module_by_value(__name__)

# L2 regularization strength for the seasonal and trend coefficients, as a pseudo-count of orders.
_SHRINKAGE = 20.0
# Half-lives of the observation weights in days, for the seasonal shape and the current level.
_SHAPE_HALF_LIFE = 730
_LEVEL_HALF_LIFE = 45

# One row per (week of year, day of week): an intercept plus one-hot encodings of both.
_SEASONS = np.c_[
    np.ones(52 * 7), np.tile(np.eye(7), (52, 1)), np.repeat(np.eye(52), 7, axis=0)
]


class _DesignMatrix:
    """Implicit design matrix ``X`` for the given day offsets, with the trend as its last column.

    Days of the same season share a row of ``_SEASONS``, so the full matrix is never materialized.
    Even a very long history needs only a few values per day.
    """

    def __init__(self, days: np.ndarray):
        self._years = days / 365
        self._season = np.minimum(days % 365.25 // 7, 51).astype(int) * 7 + days % 7

    def log_rates(self, coefs: np.ndarray) -> np.ndarray:
        return (_SEASONS @ coefs[:-1])[self._season] + coefs[-1] * self._years

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return ``X.T @ values``, given one value per day."""
        by_season = np.bincount(self._season, values, len(_SEASONS))
        return np.append(by_season @ _SEASONS, values @ self._years)

    def normal_matrix(self, weights: np.ndarray) -> np.ndarray:
        """Return ``X.T @ diag(weights) @ X``, given one weight per day."""
        seasonal_block = (
            _SEASONS.T * np.bincount(self._season, weights, len(_SEASONS))
        ) @ _SEASONS
        trend_row = self.sums(weights * self._years)
        return np.vstack([np.c_[seasonal_block, trend_row[:-1]], trend_row])


def _fit_poisson(
    days: _DesignMatrix, orders: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Fit by Newton's method with step halving, L2-penalizing all but the intercept."""
    penalty = np.diag([1e-9] + [_SHRINKAGE] * _SEASONS.shape[1])
    observed = np.exp(log_weights) * orders
    tolerance = 1e-12 * (1 + observed.sum())

    def loss(coefs: np.ndarray) -> float:
        log_rates = days.log_rates(coefs)
        with np.errstate(over="ignore"):
            neg_log_likelihood = (
                np.exp(log_weights + log_rates).sum() - observed @ log_rates
            )
        return neg_log_likelihood + coefs @ penalty @ coefs / 2

    coefs = np.append(np.log(orders.mean()), np.zeros(_SEASONS.shape[1]))
    while True:
        expected = np.exp(log_weights + days.log_rates(coefs))
        current_loss = loss(coefs)
        neg_gradient = days.sums(observed - expected) - penalty @ coefs
        step = np.linalg.solve(days.normal_matrix(expected) + penalty, neg_gradient)
        while neg_gradient @ step > tolerance and loss(coefs + step) >= current_loss:
            step /= 2
        if not neg_gradient @ step > tolerance:
            return coefs
        coefs += step


def _forecast_series(history: pd.Series, horizon: int) -> np.ndarray:
    """Forecast days 1 to ``horizon`` from daily orders up to day 0. Missing days count as zero."""
    offsets = np.arange(history.index.min(), 1)
    x_train = _DesignMatrix(offsets)
    x_future = _DesignMatrix(np.arange(1, horizon + 1))
    orders = history.reindex(offsets, fill_value=0).to_numpy(float)
    coefs = _fit_poisson(x_train, orders, np.log(2) * offsets / _SHAPE_HALF_LIFE)
    log_weights = np.log(2) * offsets / _LEVEL_HALF_LIFE
    level = (
        np.exp(log_weights)
        @ orders
        / np.exp(log_weights + x_train.log_rates(coefs)).sum()
    )
    return level * np.exp(x_future.log_rates(coefs))


def forecast_orders(
    silver: DataFrame, backtest_days: int = 28, horizon_days: int = 28
) -> DataFrame:
    """Forecast each category for the last ``backtest_days`` (held out) and ``horizon_days`` beyond.

    ``total_pedidos`` is the actual count, where known. ``pedidos_base`` is the naive baseline:
    the category's daily mean over the training period.
    """

    def forecast_category(days: pd.DataFrame) -> pd.DataFrame:
        orders = days.set_index("offset")["orders"]
        history = orders[orders.index <= 0]
        if history.empty:
            return pd.DataFrame()
        offsets = np.arange(1, backtest_days + horizon_days + 1)
        return pd.DataFrame(
            {
                "categoria": days["categoria"][0],
                "offset": offsets,
                "orders": orders.reindex(offsets, fill_value=0).to_numpy(),
                "predicted": _forecast_series(history, len(offsets)),
                "training_orders": history.sum(),
            }
        )

    sales = silver.where("categoria IS NOT NULL AND data_compra IS NOT NULL")
    cutoff = cutoff_date(sales, backtest_days)
    training_days = sales.agg(datediff(cutoff, F.min("data_compra")) + 1).scalar()
    schema = "categoria STRING, offset INT, orders BIGINT, predicted DOUBLE, training_orders BIGINT"
    return (
        sales.groupBy("categoria", datediff("data_compra", cutoff).alias("offset"))
        .agg(count("*").alias("orders"))
        .groupBy("categoria")
        .applyInPandas(forecast_category, schema)
        .select(
            "categoria",
            date_add(cutoff, "offset").alias("dia"),
            when(col("offset") <= backtest_days, col("orders")).alias("total_pedidos"),
            col("predicted").alias("pedidos_previstos"),
            (col("training_orders") / training_days).alias("pedidos_base"),
        )
    )


def backtest_errors(forecast: DataFrame) -> Row:
    """Return the total absolute error of the ``model`` and ``baseline`` over the backtest days."""
    return forecast.selectExpr(
        "sum(abs(total_pedidos - pedidos_previstos)) AS model",
        "sum(abs(total_pedidos - pedidos_base)) AS baseline",
    ).first()
