"""Find names at Levenshtein distance 1 without pairwise comparison.

A name of n characters has 2n + 1 edit slots: even slots are insertion points and odd slots are
characters. The prefix and suffix around a slot form its wildcard pattern. Two distinct names are
one edit apart if and only if they share a pattern.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, desc, expr, md5, struct, unhex


def _build_wildcard_pattern(name_col: str, slot_col: str) -> Column:
    prefix = f"left({name_col}, {slot_col} div 2)"
    suffix = f"substr({name_col}, ({slot_col} + 1) div 2 + 1)"
    return expr(f"array({prefix}, {suffix})")


def _hash_wildcard_patterns(keyed_names: DataFrame) -> DataFrame:
    """Hash the prefix (``before``) and suffix (``after``) of every ``slot``.

    Each hash is a cumulative XOR of the characters, hashed with their offset from that end of the
    name, so the cost is linear in the name length.
    """
    characters = (
        keyed_names.repartition("key")
        .selectExpr("key", "array_append(split(name, ''), '') AS characters")
        .selectExpr(
            "key",
            "size(characters) AS size",
            "posexplode(characters) AS (at, character)",
        )
        .withColumn("head", expr("xxhash64(character, at)"))
        .withColumn("tail", expr("xxhash64(character, at - size)"))
    )
    name_window = Window.partitionBy("key")
    hashed = characters.withColumns(
        {
            "before": bit_xor("head")
            .over(name_window.orderBy("at"))
            .bitwiseXOR(col("head")),
            "rest": bit_xor("tail").over(name_window.orderBy(desc("at"))),
        }
    )
    slots_expr = "stack(2, 2 * at, rest, 2 * at + 1, rest ^ tail) AS (slot, after)"
    return hashed.selectExpr("*", slots_expr).filter("slot < 2 * size - 1")


def build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges connecting names that differ by one inserted, deleted or substituted code point.

    ``names`` must be a single column of distinct names and is read three times. Names that share
    a pattern are linked to one representative rather than pairwise. A pattern matches at most one
    name per code point, which bounds the window size. Patterns are matched by hash, then each
    edge is verified once against the text to rule out hash collisions.
    """
    keyed_names = names.toDF("name").withColumn("key", unhex(md5("name")))
    representative = F.min(struct("key", "slot")).over(
        Window.partitionBy("before", "after")
    )
    candidate_edges = (
        _hash_wildcard_patterns(keyed_names)
        .select("key", "slot", representative.alias("first"))
        .filter("key != first.key")
        .groupBy("key", col("first.key").alias("other_key"))
        .agg(expr("min(struct(slot AS own, first.slot AS other)) AS slots"))
    )
    name_pairs = candidate_edges.join(keyed_names, "key").join(
        keyed_names.toDF("neighbour", "other_key"), "other_key"
    )
    patterns_match = _build_wildcard_pattern(
        "name", "slots.own"
    ) == _build_wildcard_pattern("neighbour", "slots.other")
    return name_pairs.filter(patterns_match).select("name", "neighbour")
