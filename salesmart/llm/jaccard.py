"""Near-duplicate detection using an exact Jaccard join on word shingles and connected components.

``shingle_sets`` reduces the documents to distinct candidate sets, ``set_join`` clusters similar
sets, and this module assigns each document to its set's group.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from salesmart.llm.documents import DOCUMENT_KEY, drop_by_keys, filter_by_keys
from salesmart.llm.set_join import cluster_similar_sets
from salesmart.llm.shingle_sets import (
    distinct_sets,
    profile_documents,
    load_full_shingle_sets,
)
from salesmart.operators.joins import join_salted
from salesmart.scratch import materialize


def _grouped_sets(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``copies``, ``n_links`` and ``keeper`` per ``digest`` in a multi-document group."""
    grouped = sets.join(components, "set_id", "left").selectExpr(
        "digest",
        "copies",
        "first",
        "ifnull(partners, 0) + ifnull(kin, copies) - 1 AS n_links",
        "ifnull(component, set_id) AS component",
    )
    grouped = materialize(grouped.filter("n_links > 0"), "grouped")
    canonical_docs = grouped.groupBy("component").agg(
        F.min("first").alias("keeper"), count("*").alias("sets")
    )
    canonical_docs = materialize(canonical_docs, "keepers")
    with_canonical = join_salted(
        grouped, canonical_docs, ["component"], size="sets", row_id="digest"
    )
    return materialize(
        with_canonical.select("digest", "copies", "n_links", "keeper"), "groups"
    )


def _with_groups(
    documents: DataFrame, shingle_words: int, similarity: float, *, count_links: bool
) -> DataFrame:
    """Return each row's key and ``size``, plus ``n_links`` and ``keeper`` for linked rows.

    ``keeper`` is the group's canonical document. Disabling ``count_links`` produces the same
    groups, but ``n_links`` may be overestimated.
    """
    threshold = Fraction(similarity).limit_denominator(10_000)
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the similarity must be above 0 and at most 1"
        )
    profiles = profile_documents(documents, shingle_words, threshold)
    sets = distinct_sets(profiles, threshold)
    full_sets = load_full_shingle_sets(documents, sets, shingle_words)
    groups = _grouped_sets(
        sets, cluster_similar_sets(full_sets, threshold, count_links=count_links)
    )
    doc_metadata = profiles.drop("shingles")
    return join_salted(
        doc_metadata, groups, ["digest"], size="copies", row_id="row", how="left"
    )


def group_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and link count ``n_links`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its set
    of distinct shingles, or by its full word sequence if it is shorter than one shingle. Two
    documents are linked if the Jaccard similarity of their sets is at least ``similarity``.
    ``component_id`` is the lowest id in the connected component, including the document's own.

    Texts that are null or have no words have an empty set and no links. Identical rows count as
    duplicates of each other. Rows with null ids are processed normally, and ``component_id`` is
    null only if every id in the group is null. Texts may be any length. Empty input returns no
    rows, and extra columns are ignored.
    """
    return _with_groups(
        documents, shingle_words, similarity, count_links=True
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "ifnull(keeper.doc_id, doc_id) AS component_id",
        "ifnull(n_links, 0) AS n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate each ``group_near_duplicates`` group, keeping its lowest-id row unchanged."""
    grouped = _with_groups(documents, shingle_words, similarity, count_links=False)
    linked = grouped.filter("keeper IS NOT NULL")
    is_canonical = expr(
        "doc_id <=> keeper.doc_id AND text_hash = keeper.text_hash"
    ).alias("stays")
    key_counts = materialize(
        linked.groupBy(*DOCUMENT_KEY, is_canonical).count(), "linked"
    )
    unique_docs = drop_by_keys(documents, key_counts.filter("NOT stays OR count > 1"))
    duplicate_canonical_keys = key_counts.filter("stays AND count > 1")
    if duplicate_canonical_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_keys(documents, duplicate_canonical_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )
