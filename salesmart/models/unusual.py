"""Anomaly scores that rank sales for manual review.

Each feature is bucketed and compared within a peer group: price against other sales of the
product, freight against similar parcels, and so on. Its surprisal grows with the bucket's rarity
relative to the group's modal bucket, and with the distance between the two. This extends the
histogram-based outlier score (HBOS) of Goldstein and Dengel (2012) to one histogram per peer
group. It needs only counts, is non-parametric and identifies the top contributing feature.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesmart.functions.geo import distance_km
from salesmart.operators.geography import join_state_lookup
from salesmart.operators.joins import join_salted
from salesmart.scratch import materialize
from salesmart.session import run_concurrently

# Surprisal added per step away from the modal bucket after the first, and the cap on those steps.
_SURPRISAL_PER_STEP = 0.5
_MAX_STEPS = 10


@dataclass(frozen=True)
class AnomalyFeature:
    """SQL expressions for a feature's peer group and bucket. A null bucket has zero surprisal.

    If ``ordered``, buckets are numeric and their distance is scored; otherwise they are nominal.
    """

    name: str
    peers: str
    bucket: str
    ordered: bool = True


def _log2_bucket(amount: str) -> str:
    """Return SQL for log2 buckets, with distant sentinel buckets for zero and negative amounts."""
    return f"if({amount} > 0, floor(log2({amount})), sign({amount}) - 2000)"


# Buckets are half an instalment wide, scaled so that four instalments equal one distance step.
_INSTALMENT_BUCKET = "if(abs(parcelas) > 120, 30, ceil(parcelas * 2) / 8)"

ANOMALY_FEATURES = (
    AnomalyFeature(
        "preco_do_produto",
        "produto",
        f"if(produto != '', {_log2_bucket('preco')}, NULL)",
    ),
    AnomalyFeature("preco_da_categoria", "categoria", _log2_bucket("preco")),
    AnomalyFeature("frete", "categoria, regiao", _log2_bucket("frete + 10")),
    AnomalyFeature(
        "parcelas",
        f"tipo_pagamento, {_log2_bucket('sqrt(abs(preco))')}",
        _INSTALMENT_BUCKET,
    ),
    AnomalyFeature(
        "vendedor",
        "vendedor",
        "if(vendedor != '' AND estado != '', regiao, NULL)",
        False,
    ),
    AnomalyFeature("local", "estado", _log2_bucket("km_from_centre + 100")),
)


def _cell_key(feature: AnomalyFeature) -> str:
    """Return SQL that hashes the peer group and bucket into one join key, keeping joins narrow."""
    return f"xxhash64({feature.peers}, '|', {feature.bucket})"


def _histogram(sales: DataFrame, feature: AnomalyFeature) -> DataFrame:
    """Return the sale count and surprisal per peer group and bucket. Each group has few buckets.

    Null buckets are counted too, so that the join can salt them if they are skewed.
    """
    counts = sales.groupBy(
        expr(f"xxhash64({feature.peers}) AS peers"),
        expr(f"{feature.bucket} AS bucket"),
        expr(f"{_cell_key(feature)} AS cell"),
    ).count()
    mode_window = (
        "OVER (PARTITION BY peers ORDER BY bucket IS NULL, count DESC, bucket DESC)"
    )
    surprisal = f"ln(first(count) {mode_window} / count)"
    if feature.ordered:
        steps = f"greatest(abs(bucket - first(bucket) {mode_window}) - 1, 0)"
        surprisal += f" + {_SURPRISAL_PER_STEP} * least({steps}, {_MAX_STEPS})"
    histogram = counts.selectExpr(
        "cell", "count", f"if(bucket IS NULL, 0, {surprisal}) AS surprise"
    )
    return materialize(histogram, feature.name)


def score_sale_anomalies(silver: DataFrame, states: DataFrame) -> DataFrame:
    """Return each sale's score (``pontuacao``), top feature (``motivo``) and feature surprisals.

    The score is the L2 norm of the surprisals, so one extreme feature outweighs several mildly
    unusual ones. A sale that is typical in every feature scores 0 and has a null ``motivo``.
    """
    enriched = join_state_lookup(silver, states)
    sales = enriched.withColumn(
        "km_from_centre", distance_km(("centre.lat", "centre.lon"))
    )
    histograms = run_concurrently(
        silver.sparkSession, partial(_histogram, sales), ANOMALY_FEATURES
    )
    for feature, histogram in zip(ANOMALY_FEATURES, histograms):
        keyed = sales.withColumn("cell", expr(_cell_key(feature)))
        joined = join_salted(
            keyed, histogram, ["cell"], size="count", row_id="bronze_id"
        )
        sales = joined.selectExpr(
            *sales.columns, f"surprise AS surpresa_{feature.name}"
        )
    surprisal_cols = [f"surpresa_{feature.name}" for feature in ANOMALY_FEATURES]
    sum_of_squares = " + ".join(f"{column} * {column}" for column in surprisal_cols)
    reason_cases = " ".join(
        f"WHEN surpresa_{feature.name} THEN '{feature.name}'"
        for feature in ANOMALY_FEATURES
    )
    return sales.selectExpr(
        "bronze_id",
        f"sqrt({sum_of_squares}) AS pontuacao",
        f"CASE greatest({', '.join(surprisal_cols)}) WHEN 0 THEN NULL {reason_cases} END AS motivo",
        *surprisal_cols,
    )
