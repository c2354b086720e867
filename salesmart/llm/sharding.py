"""Shards of equal size that each cover a small box of metadata, cut by a k-d tree.

Readers that want one language, source or range of lengths can then skip most shards. The tree is
grown level by level from aggregates over a table of points; no text is moved to plan it, and only
built-in functions touch the rows.
"""

import json
import math
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    col,
    count,
    crc32,
    expr,
    from_json,
    grouping,
    ifnull,
    length,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    zeroifnull,
)

from salesmart.llm.documents import uniform_hash
from salesmart.llm.numbering import number_within
from salesmart.operators.joins import join_salted
from salesmart.operators.ranking import add_running_totals
from salesmart.scratch import materialize

_ROW_OVERHEAD_BYTES = 8

# A histogram has about this many bins over all nodes of a level, and at least so many per node.
_LEVEL_BINS = 2**15
_MIN_NODE_BINS = 8


class _SplitSearch(NamedTuple):
    """A node's cut lies on ``axis``, ``wanted`` bytes above ``low`` and not above ``high``."""

    node: int
    axis: int
    low: float
    high: float
    wanted: float


class _Split(NamedTuple):
    """The last point on ``axis`` that goes to the node's left child."""

    node: int
    axis: int
    cut: float


def _join_by_node(
    points: DataFrame, nodes: Sequence[_SplitSearch | _Split], fields: str
) -> DataFrame:
    """Give points the ``fields`` of their node. There are fewer nodes than shards to broadcast."""
    as_json = lit(json.dumps([node._asdict() for node in nodes]))
    rows = from_json(as_json, f"ARRAY<STRUCT<node INT, {fields}>>")
    return points.join(broadcast(points.sparkSession.tvf.inline(rows)), "node", "left")


def _as_points(rows: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Replace the ``axes`` columns by arrays of coordinates, which are shares of all bytes.

    Each value takes up a stretch of its axis as wide as its share, so widths can be compared
    between columns of any type. ``centre`` is the middle of the stretch. ``point`` scatters the
    value's rows over it, so that a cut can pass through even the commonest value.
    """
    values = rows.groupingSets([[axis] for axis in axes], *axes).agg(
        array_position(array(*map(grouping, axes)), 0).alias("axis"),
        F.sum("size").alias("bytes"),
        count("*").alias("rows"),
    )
    ranked = add_running_totals(values, axes, {"bytes": col("bytes")}, ["axis"])
    shares = ("bytes_so_far / bytes_overall AS top", "bytes / bytes_overall AS share")
    stretches = materialize(
        ranked.selectExpr("axis", *axes, "rows", *shares), "stretches"
    )
    for number, axis in enumerate(axes, 1):
        own = stretches.filter(col("axis") == number).select(
            axis, "rows", "top", "share"
        )
        scatter = uniform_hash(lit(number), "id", "text_crc32")
        rows = (
            join_salted(rows, own, [axis], size="rows", row_id="id, text_crc32")
            .withColumns(
                {
                    f"{axis}_centre": col("top") - col("share") / 2,
                    f"{axis}_point": col("top") - col("share") * scatter,
                }
            )
            .drop("rows", "top", "share")
        )
    coordinates = (
        array(*(f"{axis}_{kind}" for axis in axes)).alias(kind)
        for kind in ("centre", "point")
    )
    return rows.select("id", "size", "text_crc32", *coordinates)


def _init_split_searches(points: DataFrame, axes: int) -> list[_SplitSearch]:
    """Where to look for the cut of each node that is to have several leaves."""
    extents = [
        struct(
            expr(f"min(centre[{axis}]) - max(centre[{axis}]) AS narrowness"),
            lit(axis).alias("axis"),
            expr(f"min(point[{axis}]) AS low"),
            expr(f"max(point[{axis}]) AS high"),
        )
        for axis in range(axes)
    ]
    nodes = (
        points.filter("leaves > 1")
        .groupBy("node", "leaves")
        .agg(
            array_min(array(*extents)).alias("widest"),
            expr("sum(size) / leaves * (leaves div 2) AS wanted"),
        )
    )
    return [
        _SplitSearch(row.node, *row.widest[1:], row.wanted) for row in nodes.collect()
    ]


def _histograms(
    points: DataFrame, searches: Sequence[_SplitSearch]
) -> dict[int, list[Row]]:
    """Per node, the filled bins of its search range in order: bytes, least and greatest point."""
    bins = max(_LEVEL_BINS // len(searches), _MIN_NODE_BINS)
    filled = (
        _join_by_node(points, searches, "axis INT, low DOUBLE, high DOUBLE")
        .withColumn("at", expr("point[axis]"))
        .filter("at BETWEEN low AND high")
        .groupBy("node", expr(f"width_bucket(at, low, high, {bins})"))
        .agg(
            F.min("at").alias("low"),
            F.max("at").alias("high"),
            F.sum("size").alias("bytes"),
        )
        .select("node", "low", "high", "bytes")
    )
    return {
        node: list(own)
        for node, own in groupby(sorted(filled.collect()), lambda row: row[0])
    }


def _weighted_medians(
    points: DataFrame, searches: Sequence[_SplitSearch], tolerance: int
) -> list[_Split]:
    """The cut of each node.

    Histograms zoom in on the bin that holds the median until it has at most ``tolerance`` bytes.
    """
    cuts = []
    while searches:
        histograms = _histograms(points, searches)
        narrowed = []
        for node, axis, _, _, wanted in searches:
            for _, low, high, size in histograms[node]:
                if wanted <= size:
                    break
                wanted -= size
            if size > tolerance and low < high:
                narrowed.append(_SplitSearch(node, axis, low, high, wanted))
            else:
                cut = high if wanted >= size / 2 else math.nextafter(low, -1)
                cuts.append(_Split(node, axis, cut))
        searches = narrowed
    return cuts


def _assign_child_nodes(points: DataFrame, cuts: Sequence[_Split]) -> DataFrame:
    """Move each point to a child of its node. A node is named after the first of its leaves."""
    return (
        _join_by_node(points, cuts, "axis INT, cut DOUBLE")
        .withColumns(
            {
                "node": expr("int(if(point[axis] > cut, node + leaves div 2, node))"),
                "leaves": expr(
                    "int(if(point[axis] <= cut, leaves div 2, leaves - leaves div 2))"
                ),
            }
        )
        .drop("axis", "cut")
    )


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int = 2**28,
    id_column: str = "doc_id",
) -> DataFrame:
    """Per row its id, ``size``, ``text_crc32``, ``shard``, and ``slot`` there, gapless from 0.

    There are as many shards as it takes to reach ``target_bytes``, unless ``shards`` says how
    many. Each node is split along its widest column among ``dimensions``, at the median by bytes,
    or near it for an odd number of leaves. Every cut is right to within half the largest row.

    A row's size is that of its ``text`` in UTF-8, plus 8; a null text is an empty one. Null
    metadata is the least value. Rows that tie on a dimension are split by a hash, so no common
    value or text unbalances the shards; only rows that repeat in id, text and metadata stay
    together. With few rows some shards stay empty, and with none all. Other columns are ignored.
    """
    axes = [f"axis_{number}" for number in range(len(dimensions))]
    encoded = ifnull("text", lit("")).cast("binary")
    rows = documents.select(
        col(id_column).alias("id"),
        (length(encoded).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        crc32(encoded).alias("text_crc32"),
        *(col(dimension).alias(axis) for dimension, axis in zip(dimensions, axes)),
    )
    rows = materialize(rows, "sizes")
    total, largest = rows.agg(zeroifnull(F.sum("size")), F.max("size")).first()
    shards = shards or max(math.ceil(total / target_bytes), 1)

    points = _as_points(rows, axes).withColumns({"node": lit(0), "leaves": lit(shards)})
    points = materialize(points, "points")
    for _ in range((shards - 1).bit_length()):
        cuts = _weighted_medians(
            points, _init_split_searches(points, len(axes)), largest
        )
        points = _assign_child_nodes(points, cuts)
    leaves = points.selectExpr("id", "size", "text_crc32", "node AS shard")
    slots = number_within(leaves, "shard", ["id", "text_crc32"], "slot")
    return slots.select(
        col("id").alias(id_column), "size", "text_crc32", "shard", "slot"
    )


def write_shards(
    documents: DataFrame, path: str, dimensions: Sequence[str], **size: int
) -> None:
    """Write all rows to ``path``, which must be new: one folder and file per shard, by slot.

    ``size`` is ``shards`` or ``target_bytes``, as for ``assign_shards``. Columns called ``shard``
    or ``slot`` are replaced.
    """
    whole = struct(
        *(documents[f"`{name}`"] for name in documents.drop("shard", "slot").columns)
    )
    digest = unhex(md5(to_json(whole)))
    rows = documents.select(digest.alias("id"), "text", whole.alias("row"))
    nested = [f"row.{dimension}" for dimension in dimensions]
    places = assign_shards(rows, nested, id_column="id", **size).select(
        "id", "shard", "slot"
    )
    placed = rows.drop("text").dropDuplicates(["id"]).join(places, "id")
    ordered = placed.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.select("row.*", "shard", "slot").write.partitionBy("shard").parquet(path)
