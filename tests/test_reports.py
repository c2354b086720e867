"""Tests for reports with no SQL equivalent, using brute-force results or stated error bounds."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesmart.functions.geo import ORIGIN
from salesmart.quality.queries import product_name_groups
from salesmart.quality.sales import check_states_against_points, group_product_names
from salesmart.reports import estimates, origins, queries
from salesmart.reports.maps import find_hotspots
from salesmart.reports.origins import find_optimal_origins
from salesmart.sources.inputs import read_silver, read_states
from tests import brute_force
from tests.compare import assert_same_rows
from tests.tables import STATES, make_silver_df, make_states_df


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def grouped(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def revenue(sales) -> float:
    return math.fsum(sale.preco or 0 for sale in sales)


def expected_name_groups(names: list) -> list[tuple]:
    counts = Counter(name for name in names if name)
    groups = brute_force.components(
        counts, lambda a: [b for b in counts if brute_force.is_one_edit_apart(a, b)]
    )
    return [
        (
            name,
            counts[name],
            min(group, key=lambda other: (-counts[other], other)),
            len(group),
        )
        for group in groups
        for name in group
    ]


def expected_areas(sales: list) -> list[tuple]:
    geocoded = list(filter(brute_force.is_on_map, sales))
    cells = grouped(
        geocoded, lambda sale: (math.floor(sale.lat * 16), math.floor(sale.lon * 16))
    )
    dense_cells = [
        cell for cell, rows in cells.items() if len(rows) * len(cells) >= len(geocoded)
    ]
    offsets = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    areas = brute_force.components(
        dense_cells, lambda cell: [(cell[0] + i, cell[1] + j) for i, j in offsets]
    )
    area_sales = [[sale for cell in area for sale in cells[cell]] for area in areas]
    return [
        (*min(area), len(area), len(rows), revenue(rows))
        for area, rows in zip(areas, area_sales)
    ]


def assert_best_origins(rows: list, sales: list, states: list) -> None:
    region_by_state = {state[0]: state[1] for state in states}
    geocoded = filter(brute_force.is_on_map, sales)
    sales_by_region = grouped(
        geocoded,
        lambda sale: region_by_state.get((sale.estado or "").upper(), "Outros"),
    )
    expected_counts = {
        name: len(region_sales) for name, region_sales in sales_by_region.items()
    }
    assert {row.regiao: row.total_pedidos for row in rows} == expected_counts
    for row in rows:
        points = np.array(
            [(sale.lat, sale.lon) for sale in sales_by_region[row.regiao]]
        )
        true_mean = brute_force.mean_distance_km((row.latitude, row.longitude), points)
        optimal_mean = brute_force.min_mean_distance_km(points)
        assert row.distancia_media_sp == pytest.approx(
            brute_force.mean_distance_km(ORIGIN, points)
        )
        assert row.distancia_media_km == pytest.approx(true_mean, abs=1e-6)
        assert true_mean <= optimal_mean + max(optimal_mean / 1000, 0.1)


def test_name_groups_match_brute_force(spark, data_dir):
    names = [sale.produto for sale in read_silver(spark, data_dir).collect()]
    assert_same_rows(
        product_name_groups(spark, data_dir).collect(), expected_name_groups(names)
    )


def test_name_groups_find_all_fuzzy_matches_for_short_and_long_names(
    spark, as_if_large
):
    rng = random.Random(1)
    names = [
        "".join(rng.choices("aAé 🎁Ａ", k=rng.randrange(1, 7))) for _ in range(400)
    ]
    pad = "x" * 1500
    names += [pad + "a" + pad, pad + pad, pad + "ab" + pad, "y" + pad, None, ""]
    groups = group_product_names(
        make_silver_df(spark, [{"produto": name} for name in names])
    )
    assert_same_rows(groups.collect(), expected_name_groups(names))


def test_name_groups_handle_very_long_names(spark):
    names = ["é" * 100_000, "é" * 100_001, "é" * 50_000 + "ab" + "é" * 50_001]
    groups = group_product_names(
        make_silver_df(spark, [{"produto": name} for name in names])
    )
    assert sorted(row.nomes_no_grupo for row in groups.collect()) == [1, 2, 2]


def test_hotspots_match_brute_force(spark, data_dir):
    sales = read_silver(spark, data_dir).collect()
    assert_same_rows(
        queries.sales_hotspots(spark, data_dir).collect(), expected_areas(sales)
    )


def test_hotspots_merge_diagonal_cells_across_equator(spark, as_if_large):
    rng = random.Random(2)
    cells = [
        (i, j) for i in range(-10, 10) for j in range(-800, -780) if rng.random() < 0.4
    ]
    silver = make_silver_df(
        spark, [{"lat": i / 16, "lon": j / 16, "preco": 0.1} for i, j in cells]
    )
    assert_same_rows(find_hotspots(silver).collect(), expected_areas(silver.collect()))


def test_delivery_zones_match_reference_kmeans(spark, data_dir):
    sales = list(filter(brute_force.is_on_map, read_silver(spark, data_dir).collect()))
    centres = {
        state.uf: (state.lat, state.lon)
        for state in read_states(spark, data_dir).collect()
    }

    def find_nearest_zone(sale) -> str:
        sq_dists = {
            uf: (sale.lat - a) ** 2 + (sale.lon - b) ** 2
            for uf, (a, b) in centres.items()
        }
        return min(sorted(sq_dists), key=sq_dists.get)

    for _ in range(10):
        zones = grouped(sales, find_nearest_zone)
        centres |= {
            uf: np.mean([(s.lat, s.lon) for s in zones[uf]], axis=0) for uf in zones
        }
    expected = [
        (uf, *centre, len(zones[uf]), revenue(zones[uf]))
        for uf, centre in centres.items()
    ]
    assert_same_rows(queries.delivery_zones(spark, data_dir).collect(), expected)


def test_empty_zones_keep_initial_centres(spark, empty_dir):
    expected = [(uf, lat, lon, 0, 0.0) for uf, _, lat, lon in STATES]
    assert_same_rows(queries.delivery_zones(spark, empty_dir).collect(), expected)


def test_nearest_state_breaks_ties_by_lowest_state_code(spark):
    silver = make_silver_df(
        spark, [{"estado": "Sp", "lat": -22 - i / 8, "lon": -45.5} for i in range(9)]
    )
    rows = check_states_against_points(silver, make_states_df(spark)).collect()
    assert {(row.uf_proxima, row.situacao) for row in rows} == {("RJ", "mismatch")}


def test_shipping_origins_match_brute_force(spark, data_dir):
    sales = read_silver(spark, data_dir).collect()
    states = read_states(spark, data_dir).collect()
    assert_best_origins(
        queries.best_shipping_origin(spark, data_dir).collect(), sales, states
    )


def test_shipping_origins_converge_on_degenerate_inputs(spark):
    rng = random.Random(3)
    dense_cluster = [
        (-30 + rng.random() / 100, -51 + rng.random() / 100) for _ in range(99)
    ]
    state_points = {
        "Am": [(-3, -60)] * 501 + [(-30, -35)] * 499,
        "Ba": [(-12, -40)],
        "Rs": [*dense_cluster, (5, -74)],
        "Sp": [ORIGIN] * 3 + [(-20, -40), (-26, -53)],
        "Xx": [(0, -50)] + [(0, -49)] * 9 + [(0, -59)],
    }
    sales = [
        {"estado": uf, "lat": a, "lon": b}
        for uf, points in state_points.items()
        for a, b in points
    ]
    silver = make_silver_df(spark, sales)
    assert_best_origins(
        find_optimal_origins(silver, make_states_df(spark)).collect(),
        silver.collect(),
        STATES,
    )


@pytest.mark.parametrize("limit", [("_MAX_SCANS", 1), ("_STEPS_PER_SCAN", 0)])
def test_shipping_origins_raise_when_not_converged(spark, monkeypatch, limit):
    monkeypatch.setattr(origins, "_MAX_SCANS", 3)
    monkeypatch.setattr(origins, *limit)
    sales = [{"lat": -3, "lon": -60}] * 3 + [{"lat": -30, "lon": -35}]
    with pytest.raises(ArithmeticError, match="Outros"):
        find_optimal_origins(make_silver_df(spark, sales), make_states_df(spark))


def test_distinct_estimates_per_month_year_and_overall(spark, data_dir):
    sales = read_silver(spark, data_dir).collect()
    periods = grouped(
        sales, lambda sale: f"{sale.data_compra:%Y-%m}" if sale.data_compra else "NaT"
    )
    periods |= grouped(
        (s for s in sales if s.data_compra), lambda sale: f"{sale.data_compra:%Y}"
    )
    periods["total"] = sales
    rows = queries.approx_distinct_kpis(spark, data_dir).collect()
    expected_counts = {
        period: len(period_sales) for period, period_sales in periods.items()
    }
    assert {row.periodo: row.total_pedidos for row in rows} == expected_counts
    for row in rows:
        approx_counts = {
            "produto": row.total_produtos,
            "vendedor": row.total_vendedores,
        }
        for field, estimate in approx_counts.items():
            exact_count = len({sale[field] for sale in periods[row.periodo]} - {None})
            assert estimate == pytest.approx(exact_count, rel=0.05)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    categories = grouped(
        read_silver(spark, data_dir).collect(), lambda sale: sale.categoria
    )
    rows = queries.approx_price_quantiles(spark, data_dir).collect()
    assert len(rows) == len(categories.keys() - {None}) * 2 * len(estimates.PERCENTILES)
    for row in rows:
        values = np.array(
            [
                s[row.medida]
                for s in categories[row.categoria]
                if s[row.medida] is not None
            ]
        )
        rank = len(values) * row.percentil / 100
        error = 0.005 * len(values) + 1
        assert row.quantidade == len(values)
        assert (
            (values < row.valor).sum() - error
            <= rank
            <= (values <= row.valor).sum() + error
        )


def assert_frequent(rows: list, counts: Counter) -> None:
    n = counts.total()
    assert {name for name in counts if counts[name] >= 0.005 * n} <= {
        row.produto for row in rows
    }
    for row in rows:
        assert counts[row.produto] >= 0.0025 * n and row.total_pedidos == n
        assert abs(row.pedidos_estimados - counts[row.produto]) <= 0.0025 * n


def test_frequent_products_are_within_error_bounds(spark, data_dir):
    names = read_silver(spark, data_dir).select("produto").dropna().collect()
    rows = queries.approx_frequent_products(spark, data_dir).collect()
    assert_frequent(rows, Counter(name for (name,) in names))


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    counts = Counter(
        {f"rare {i}": 1 for i in range(90_000)} | {"": 500, "just": 500, "not": 249}
    )
    counts["rest"] = 100_000 - counts.total()
    names = list(counts.elements())
    random.Random(4).shuffle(names)
    silver = make_silver_df(spark, [{"produto": name} for name in names])
    assert_frequent(estimates.find_frequent_products(silver).collect(), counts)
    overall = estimates.estimate_distinct_per_period(
        estimates.build_monthly_sketches(silver)
    ).first()
    assert overall.total_produtos == pytest.approx(len(counts), rel=0.05)
    assert overall.total_vendedores == 0
