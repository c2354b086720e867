"""Tests for the gold tables' business rules and the job that writes them."""

from datetime import date

from salesmart.operators import marts
from salesmart.operators.geography import add_geography
from salesmart.plans import gold
from salesmart.session import run_concurrently
from salesmart.sources.warehouse import Warehouse
from tests.tables import NEXT_RUN_TIME, RUN_TIME, make_silver_df, make_states_df


def collect_geo_mart(spark, revenues: list[float]) -> list:
    sales = [
        {"estado": f"S{i}", "preco": r, "lat": -10, "lon": -50}
        for i, r in enumerate(revenues)
    ]
    enriched_df = add_geography(make_silver_df(spark, sales), make_states_df(spark))
    return marts.sales_on_map(enriched_df).orderBy("estado").collect()


def test_marts_handle_null_prices_and_null_keys(spark):
    silver_df = make_silver_df(
        spark, [{"categoria": "A", "avaliacao": 3}, {"categoria": None, "preco": 5}]
    )
    assert marts.sales_by_category(silver_df).collect() == [("A", 0, None, 0, 3)]
    assert marts.ranked_categories(silver_df).first().participacao_vendas is None
    kpis = marts.headline_kpis(silver_df).first()
    assert (kpis.total_vendas, kpis.total_pedidos, kpis.total_categorias) == (5, 2, 1)


def test_growth_compares_last_31_days_with_all_history(spark):
    def compute_growth(prices: dict) -> tuple:
        sales = [{"data_compra": day, "preco": price} for day, price in prices.items()]
        return marts.headline_kpis(make_silver_df(spark, sales)).first()[-2:]

    recent = {date(2022, 3, 31): 100, date(2022, 3, 1): 50, None: 1000}
    assert compute_growth(recent | {date(2022, 2, 28): 200, date(2022, 1, 1): 400}) == (
        -75,
        0,
    )
    assert compute_growth(recent | {date(2022, 2, 28): None}) == (None, 100)
    assert compute_growth(recent) == (None, None)


def test_tied_states_share_rank_and_boundary_values_fall_in_lower_tier(spark):
    rows = collect_geo_mart(spark, [30, 20, 20, 10, 0])
    assert [row.ranking_vendas for row in rows] == [1, 2.5, 2.5, 4, 5]
    tiers = [row.categoria_performance for row in rows]
    assert tiers == ["Alta", "Média", "Média", "Baixa", "Baixa"]
    assert [row.categoria_performance for row in collect_geo_mart(spark, [7, 7])] == [
        "Média",
        "Média",
    ]


def test_state_ranking_is_consistent_for_large_inputs(spark, as_if_large):
    assert [row.ranking_vendas for row in collect_geo_mart(spark, [30, 20, 20, 0])] == [
        1,
        2.5,
        2.5,
        4,
    ]


def test_top_states_computes_shares_before_limit_and_breaks_ties_by_name(spark):
    names = [f"S{number:02}" for number in range(12)]
    top_df = marts.top_states(
        make_silver_df(spark, [{"estado": name, "preco": 1} for name in names[::-1]])
    )
    assert top_df.select("estado", "participacao_vendas").collect() == [
        (n, 8.33) for n in names[:10]
    ]


def test_gold_is_timestamped_and_overwritten_unless_silver_is_empty(spark, warehouse):
    def build(sales: list, run_time) -> int:
        enriched_df = add_geography(make_silver_df(spark, sales), make_states_df(spark))
        return gold.build_gold(warehouse, enriched_df, gold.ALL_MARTS, run_time)

    sale = {"produto": "A", "categoria": "B", "estado": "Sp", "preco": 1}
    assert build([sale], RUN_TIME) == build([sale | {"preco": 2}], NEXT_RUN_TIME) == 8
    assert build([], RUN_TIME) == 0
    for mart in gold.ALL_MARTS:
        result_df = gold.query_gold(
            warehouse, f"SELECT total_vendas, atualizado_em FROM {mart.name}"
        )
        assert result_df.collect() == [(2, NEXT_RUN_TIME)]
    assert spark.catalog.currentDatabase() == "default"


def test_concurrent_queries_on_separate_warehouses_are_isolated(spark):
    def build_and_query(price: int) -> set:
        warehouse = Warehouse.in_scratch(spark)
        sales_df = make_silver_df(spark, [{"estado": "Sp", "preco": price}])
        gold.build_gold(warehouse, sales_df, [gold.STATE_SALES_MART], RUN_TIME)
        query = f"SELECT total_vendas FROM {gold.STATE_SALES_MART.name}"
        return {
            (
                gold.query_gold(warehouse, query).first()[0],
                spark.catalog.currentDatabase(),
            )
            for _ in range(20)
        }

    assert run_concurrently(spark, build_and_query, [1, 2]) == [
        {(1, "default")},
        {(2, "default")},
    ]
