"""Tests for model accuracy on holdout data, data leakage and edge-case inputs."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from salesmart.models import forecast, queries
from salesmart.models.segments import segment_sellers
from salesmart.models.unusual import score_sale_anomalies
from salesmart.sources.inputs import read_silver, read_states
from tests.compare import assert_same_rows
from tests.tables import make_silver_df, write_data_dir

OLD, NEW = date(2020, 1, 1), date(2024, 1, 1)


def read_sales_pdf(data_dir: str) -> pd.DataFrame:
    sales = pd.read_parquet(f"{data_dir}/produtos_clean.parquet")
    purchase_dates = pd.to_datetime(sales.data_compra)
    return sales.assign(age=(purchase_dates.max() - purchase_dates).dt.days)


def write_modified_recent_sales(
    spark, data_dir: str, output_dir, days: int, get_updates
) -> str:
    sales = [row.asDict() for row in read_silver(spark, data_dir).collect()]
    cutoff = max(sale["data_compra"] or OLD for sale in sales) - timedelta(days=days)
    modified_sales = [
        sale | get_updates(sale) if (sale["data_compra"] or OLD) > cutoff else sale
        for sale in sales
    ]
    return write_data_dir(spark, output_dir, silver=modified_sales)


def test_freight_model_beats_median_baseline(spark, medium_dir):
    sales = read_sales_pdf(medium_dir)
    result = queries.predict_freight(spark, medium_dir).toPandas()
    test = result[result.conjunto == "test"]
    missing = result[result.conjunto == "missing"]
    assert set(test.bronze_id) == set(
        sales.bronze_id[(sales.age < 90) & sales.frete.notna()]
    )
    assert set(missing.bronze_id) == set(sales.bronze_id[sales.frete.isna()])
    baseline_mae = (test.frete - sales.frete[sales.age >= 90].median()).abs().mean()
    assert (test.frete - test.frete_previsto).abs().mean() <= 0.7 * baseline_mae


def test_low_rating_model_meets_auc_threshold(spark, medium_dir):
    sales = read_sales_pdf(medium_dir)
    result = queries.predict_low_rating(spark, medium_dir).toPandas()
    test = result[result.conjunto == "test"]
    missing = result[result.conjunto == "missing"]
    assert set(test.bronze_id) == set(
        sales.bronze_id[(sales.age < 90) & sales.avaliacao.between(1, 5)]
    )
    assert set(missing.bronze_id) == set(sales.bronze_id[sales.avaliacao.isna()])
    is_low = test.nota_baixa.astype(bool)
    pos_scores = test.probabilidade[is_low].to_numpy()
    neg_scores = test.probabilidade[~is_low].to_numpy()
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.7


@pytest.mark.parametrize(
    ("query", "target", "prediction", "most"),
    [
        (queries.predict_freight, "frete", "frete_previsto", 1e6),
        (queries.predict_low_rating, "avaliacao", "probabilidade", 1),
    ],
)
def test_edge_case_predictions_are_bounded_and_ignore_test_labels(
    spark, awkward_dir, tmp_path, query, target, prediction, most
):
    def perturb_label(sale: dict) -> dict:
        return {
            target: {1: 5, 2: 4, 4: 2, 5: 1, 7.5: 900}.get(sale[target], sale[target])
        }

    before = query(spark, awkward_dir).select("bronze_id", prediction).collect()
    modified_dir = write_modified_recent_sales(
        spark, awkward_dir, tmp_path, 90, perturb_label
    )
    assert before and all(0 <= row[prediction] <= most for row in before)
    assert_same_rows(
        query(spark, modified_dir).select("bronze_id", prediction).collect(), before
    )


def test_models_fit_on_one_row_and_predict_null_without_training_data(
    spark, tmp_path_factory
):
    def get_predictions(*sales: dict) -> list:
        data_dir = write_data_dir(spark, tmp_path_factory.mktemp("sales"), silver=sales)
        models = (
            queries.predict_freight,
            queries.predict_low_rating,
            queries.predict_category,
        )
        return [query(spark, data_dir).first()[-1] for query in models]

    test_sale = {
        "produto": "Xyz",
        "categoria": "B",
        "data_compra": NEW,
        "frete": 1,
        "avaliacao": 5,
    }
    train_sale = {
        "produto": "1",
        "categoria": "A",
        "data_compra": OLD,
        "frete": 7,
        "avaliacao": 1,
    }
    assert get_predictions(test_sale) == [None, None, None]
    assert get_predictions(test_sale, train_sale) == [7, 1, "A"]


@pytest.mark.parametrize(
    ("folder", "least"), [("medium_dir", 0.6), ("large_dir", 0.85)]
)
def test_category_model_accuracy_on_new_products(request, spark, folder, least):
    result = queries.predict_category(spark, request.getfixturevalue(folder)).toPandas()
    test = result[result.conjunto == "test"]
    assert result.categoria_prevista.notna().all()
    assert (test.categoria == test.categoria_prevista).mean() >= least


def test_category_model_ignores_case_accents_and_test_labels(spark, tmp_path):
    labeled = [("Sofá Retrátil", "Sala"), ("Mesa De Centro", "Sala"), ("Pá", "Jardim")]
    sales = [{"produto": name, "categoria": category} for name, category in labeled]
    sales += [{"produto": name} for name in ("PÁ", "pá 7", "sofa", "🎁")]
    sales += [{"produto": "Violão", "categoria": "Música", "data_compra": NEW}]
    assert_same_rows(
        queries.predict_category(
            spark, write_data_dir(spark, tmp_path, silver=sales)
        ).collect(),
        [
            ("PÁ", "missing", None, "Jardim"),
            ("pá 7", "missing", None, "Jardim"),
            ("sofa", "missing", None, "Sala"),
            ("🎁", "missing", None, "Sala"),
            ("Violão", "test", "Música", "Sala"),
        ],
    )


def test_forecast_beats_historical_mean_baseline(spark, large_dir):
    sales = read_sales_pdf(large_dir).dropna(subset=["categoria", "age"])
    daily_mean = sales[sales.age >= 28].groupby("categoria").size() / (
        sales.age.max() - 27
    )
    result = queries.forecast_category_orders(spark, large_dir).toPandas()
    test = result.dropna()
    assert (len(result), len(test)) == (56 * len(daily_mean), 28 * len(daily_mean))
    assert test.total_pedidos.sum() == (sales.age < 28).sum()
    baseline_error = (test.total_pedidos - test.categoria.map(daily_mean)).abs().sum()
    assert (
        test.total_pedidos - test.pedidos_previstos
    ).abs().sum() <= 0.8 * baseline_error


def test_forecast_handles_sparse_history_without_backtest_leakage(spark):
    def run_forecast(recent_sales: list) -> list:
        cutoff = NEW - timedelta(days=28)
        sales = [
            ("Ancient", date(1022, 1, 1)),
            ("Burst", OLD),
            *[("Burst", cutoff)] * 500,
        ]
        sales += [("One Day", cutoff), ("Too New", NEW), *recent_sales]
        silver = make_silver_df(
            spark, [{"categoria": c, "data_compra": day} for c, day in sales]
        )
        result = forecast.forecast_orders(silver)
        return result.select("categoria", "dia", "pedidos_previstos").collect()

    rows = run_forecast([])
    assert len(rows) == 3 * 56 and all(
        0 <= row.pedidos_previstos < math.inf for row in rows
    )
    assert_same_rows(run_forecast([("Burst", NEW)] * 99), rows)


def test_forecast_trains_on_full_history(spark):
    def run_forecast(*old_dates: date) -> list:
        days = [*old_dates, *(NEW - timedelta(days=age) for age in range(90))]
        silver = make_silver_df(
            spark, [{"categoria": "A", "data_compra": day} for day in days]
        )
        return [
            row.pedidos_previstos for row in forecast.forecast_orders(silver).collect()
        ]

    assert run_forecast() == pytest.approx([1] * 56)
    forecast_with_gap = run_forecast(date(1024, 1, 1))
    assert forecast_with_gap != pytest.approx([1] * 56)
    assert all(0 < orders < 5 for orders in forecast_with_gap)


def test_five_segments_meet_explained_variance_threshold(spark, medium_dir):
    result = queries.seller_segments(spark, medium_dir).toPandas()
    sellers = result.set_index("vendedor").sort_index()
    by_seller = read_sales_pdf(medium_dir).groupby("vendedor")
    means = by_seller[["preco", "avaliacao", "frete"]].mean()
    np.testing.assert_allclose(
        sellers.iloc[:, :4], pd.concat([by_seller.size(), means], axis=1).dropna()
    )
    features = sellers.iloc[:, :4].assign(total_pedidos=np.log(sellers.total_pedidos))
    standardized = (features - features.mean()) / features.std(ddof=0)
    residuals = standardized - standardized.groupby(sellers.segmento).transform("mean")
    assert set(sellers.segmento) == {1, 2, 3, 4, 5}
    assert (residuals**2).sum().sum() <= 0.7 * (standardized**2).sum().sum()


def test_sellers_with_identical_features_share_segment(spark):
    def get_segments(prices: list) -> list:
        sales = [
            {"vendedor": f"{i:03}", "preco": p, "avaliacao": 0.1, "frete": 1}
            for i, p in enumerate(prices)
        ]
        rows = segment_sellers(make_silver_df(spark, sales)).collect()
        return [row.segmento for row in sorted(rows)]

    assert get_segments([5, 5, None]) == [1, 1]
    assert get_segments([5, 9, 5]) == get_segments([5, 1e300, 5]) == [2, 1, 2]
    skewed_segments = get_segments([5] * 300 + list(range(10, 30)))
    assert (len(set(skewed_segments[:300])), len(set(skewed_segments))) == (1, 5)


def test_injected_anomalies_rank_in_top_two_percent(spark, medium_dir):
    sales = [row.asDict() for row in read_silver(spark, medium_dir).collect()]
    candidates = [
        sale for sale in sales if all(sale.values()) and sale["estado"] == "Sp"
    ]
    anomalies = [
        ("preco", {"preco": 250_000.0}),
        ("frete", {"frete": 3000.0}),
        ("parcelas", {"parcelas": 48.0}),
        ("local", {"lat": 48.85, "lon": 2.35}),
    ]
    expected = {}
    for sale, (reason, updates) in zip(
        random.Random(1).sample(candidates, 12), anomalies * 3
    ):
        sale.update(updates)
        expected[sale["bronze_id"]] = reason
    scores = score_sale_anomalies(
        make_silver_df(spark, sales), read_states(spark, medium_dir)
    )
    rows = sorted(scores.collect(), key=lambda row: -row.pontuacao)
    top_reasons = {row.bronze_id: row.motivo for row in rows[: len(rows) // 50]}
    assert len(rows) == len(sales)
    assert {
        sale_id: top_reasons.get(sale_id, "").split("_")[0] for sale_id in expected
    } == expected


def test_edge_case_anomaly_scores_are_finite_and_match_across_join_strategies(
    request, spark, awkward_dir
):
    rows = queries.unusual_sales_scores(spark, awkward_dir).collect()
    assert len(rows) == read_silver(spark, awkward_dir).count()
    assert all(0 <= row.pontuacao < math.inf for row in rows)
    request.getfixturevalue("as_if_large")
    assert_same_rows(queries.unusual_sales_scores(spark, awkward_dir).collect(), rows)
