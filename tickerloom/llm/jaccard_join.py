"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar sets are partitioned into groups of bounded size, and each group stores the union of its
members' tokens as its row of the matrix (Li, Yu and Koudas, 2021). A query's overlap with that
union is an upper bound on its overlap with any member, so a group is verified only against queries
whose bound reaches the threshold. The grouping affects performance, never the result.

Document pairs are never materialised. Identical sets are deduplicated first, and many near
duplicates form a pivot cluster (``family``) whose links are inferred from each member's overlap
with one pivot, so its groups are never compared with each other. Only sets too dissimilar from the
pivot must be compared with the whole cluster, using matrix products that yield a link count and
one edge per set.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.arrays import flatten_list_array, sizes_to_offsets, parent_indices
from tickerloom.llm.components import connected_components
from tickerloom.llm.joins import (
    flag_bloom_matches,
    skew_safe_left_join,
    anti_join_documents,
)
from tickerloom.llm.shingles import build_shingle_sets
from tickerloom.workspace import checkpointed, settled

BLOCK_BYTES = 4 << 20
GROUP_TOKENS = 1 << 16

# Per-member overhead in tokens, which also bounds the number of members in a group.
_MEMBER_TOKENS = 128
_COLUMN_BATCH_SIZE = 2048
_NO_NODE = np.iinfo(np.int64).max


def find_near_duplicates(
    documents: DataFrame,
    threshold_pct: int = 75,
    shingle_size: int = 5,
    count_links: bool = True,
    group_tokens: int = GROUP_TOKENS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Each text becomes a set of shingles of ``shingle_size`` words, split on ASCII whitespace with
    A-Z lowercased; a shorter text is a single shingle. Two rows are linked if their Jaccard
    similarity is at least ``threshold_pct`` percent (inclusive). ``n_links`` counts the other rows
    a row is linked to, and ``component_id`` is the minimum id in its connected component.
    Disabling ``count_links`` omits ``n_links`` and allows larger pivot clusters.

    Null or blank texts have no links. Duplicate rows are linked to each other. A row with a null
    id is linked as usual but never supplies the component id. Other columns are ignored, and empty
    input gives empty output. Shingles are identified by 62-bit hashes.
    """
    rows = _materialise_shingle_sets(
        documents, threshold_pct, shingle_size, block_bytes
    )
    linked = _assign_components(rows, threshold_pct, group_tokens, count_links)
    singletons = rows.filter(F.size("tokens") == 0).select(
        "doc_id", "n_shingles", "doc_id", F.lit(0)
    )
    component_id = F.col("first_row.doc_id").alias("component_id")
    result = linked.select("doc_id", "n_shingles", component_id, "n_links").union(
        singletons
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, threshold_pct: int = 75, shingle_size: int = 5
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with all its columns.

    The row with the lowest id is kept, with nulls ordered last. Rows that share an id are compared
    by their own texts, and the text hash breaks the tie if they are in the same component. Null
    and blank texts have no links, so all of them are kept.
    """
    rows = _materialise_shingle_sets(
        documents, threshold_pct, shingle_size, BLOCK_BYTES
    )
    linked = _assign_components(rows, threshold_pct, GROUP_TOKENS, count_links=False)
    is_canonical = (_dedup_sort_key() == F.col("first_row")).alias("stays")
    duplicates = (
        linked.groupBy("doc_id", "text_hash", is_canonical)
        .count()
        .filter("NOT stays OR count > 1")
    )
    return anti_join_documents(documents, duplicates, keep_one=F.col("stays"))


def _materialise_shingle_sets(
    documents: DataFrame, threshold_pct: int, shingle_size: int, block_bytes: int
) -> DataFrame:
    if not 0 < threshold_pct <= 100 or shingle_size < 1:
        raise ValueError(
            "percent must lie above 0 and up to 100, and words must be positive"
        )
    return settled(
        build_shingle_sets(documents, shingle_size, threshold_pct, block_bytes)
    )


def _dedup_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")


def _assign_components(
    rows: DataFrame, threshold_pct: int, group_tokens: int, count_links: bool
) -> DataFrame:
    """Return the linkable rows with ``n_links`` and their component's ``first_row``."""
    linkable = rows.filter(F.size("tokens") > 0)
    sets = settled(
        linkable.groupBy("fingerprint", "n_shingles", "anchor", "typicality")
        .agg(
            F.first("tokens").alias("tokens"),
            F.min(_dedup_sort_key()).alias("first_row"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    sets = _assign_pivot_clusters(
        sets, threshold_pct, group_tokens, all_linked=count_links
    )
    groups = settled(_build_token_groups(sets, threshold_pct, group_tokens))
    verified_links = _find_candidate_groups(groups, threshold_pct).mapInArrow(
        lambda batches: _verify_candidate_groups(batches, threshold_pct),
        "node long, parent long, links long",
    )
    results = _aggregate_set_results(
        sets, settled(verified_links.union(_pivot_cluster_links(sets)))
    )
    return skew_safe_left_join(
        linkable, results, "fingerprint", "copies", F.xxhash64("doc_id")
    )


def _jaccard_margin(overlap: Column, size_sum: Column, threshold_pct: int) -> Column:
    """Return a margin that is non-negative if and only if two sets meet the Jaccard threshold."""
    return overlap.cast("long") * (100 + threshold_pct) - size_sum * threshold_pct


def _summarise_anchors(sets: DataFrame, group_tokens: int) -> DataFrame:
    """Return each anchor's number of ``sets``, group count (``parts``) and most typical ``node``."""
    total_tokens = F.sum(F.size("tokens") + _MEMBER_TOKENS)
    return sets.groupBy("anchor").agg(
        F.count("*").alias("sets"),
        F.ceil(total_tokens / group_tokens).alias("parts"),
        _representative_node(),
    )


def _representative_node() -> Column:
    return F.max(F.struct("typicality", "n_shingles", "node"))["node"].alias("node")


def _assign_pivot_clusters(
    sets: DataFrame, threshold_pct: int, group_tokens: int, all_linked: bool
) -> DataFrame:
    """Add ``family``, the pivot a set is linked to, for anchors that span multiple groups.

    The pivot is the most typical set known to contain the anchor, so different anchors of the same
    near duplicates select the same pivot. With ``all_linked``, members must overlap the pivot
    enough that any two are linked to each other, even if they are missing different pivot tokens.
    """
    hot_anchors = checkpointed(
        _summarise_anchors(sets, group_tokens).filter("parts > 1")
    )
    if hot_anchors.isEmpty():
        return sets.withColumn("family", F.lit(None).cast("long"))
    representatives = hot_anchors.select("node")
    representatives = (
        flag_bloom_matches(sets, representatives)
        .filter("suspect")
        .join(representatives, "node")
    )
    candidates = representatives.select(
        F.explode("tokens").alias("anchor"), "typicality", "n_shingles", "node"
    )
    pivot_nodes = candidates.groupBy("anchor").agg(_representative_node())
    pivots = representatives.select(
        "node", F.struct("node", "n_shingles", "tokens").alias("pivot")
    )
    pivots = (
        hot_anchors.drop("node")
        .join(pivot_nodes, "anchor")
        .join(pivots, "node")
        .drop("node")
    )

    overlap = F.col("overlap")
    size = F.col("n_shingles")
    is_member = (
        _jaccard_margin(overlap, size + F.col("pivot.n_shingles"), threshold_pct) >= 0
    )
    if all_linked:
        is_member &= (
            _jaccard_margin(
                2 * overlap - F.size("pivot.tokens"), 2 * size, threshold_pct
            )
            >= 0
        )
    assigned = skew_safe_left_join(
        sets, checkpointed(pivots), "anchor", "sets", F.xxhash64("fingerprint")
    )
    assigned = assigned.withColumn(
        "overlap", F.size(F.array_intersect("tokens", "pivot.tokens"))
    )
    assigned = assigned.select(
        *sets.columns, F.when(is_member, F.col("pivot.node")).alias("family")
    )
    return settled(assigned.withColumn("anchor", F.xxhash64("anchor", "family")))


def _pivot_cluster_links(sets: DataFrame) -> DataFrame:
    """Return each member's intra-cluster link count and pivot edge, in the verified links schema."""
    members = sets.filter("family IS NOT NULL").select("node", "family", "copies")
    cluster_sizes = members.groupBy("family").agg(F.sum("copies").alias("rows"))
    with_sizes = skew_safe_left_join(
        members, cluster_sizes, "family", "rows", F.xxhash64("node")
    )
    edges = members.select(
        F.greatest("node", "family"), F.least("node", "family"), F.lit(0)
    )
    return with_sizes.selectExpr(
        "node", "node AS parent", "rows - copies AS links"
    ).union(edges)


def _build_token_groups(
    sets: DataFrame, threshold_pct: int, group_tokens: int
) -> DataFrame:
    """Return one row per ``group`` with its ``members``, ``token_union`` and ``rare_tokens``.

    ``rare_tokens`` supports prefix filtering: two linked sets must share a token in their
    rarest-first prefixes, each long enough that the remaining tokens cannot reach the required
    overlap. Shingles unique to a set lower its ``margin``, and the margins of two linked sets must
    sum to at least 0. A group stores the maximum margin of its members.
    """
    anchors = _summarise_anchors(sets, group_tokens).drop("node")
    salt_hash = F.xxhash64("fingerprint")
    slack = F.size("tokens") - F.ceil(F.col("n_shingles") * threshold_pct / 100).cast(
        "int"
    )
    members = skew_safe_left_join(sets, anchors, "anchor", "sets", salt_hash).select(
        F.xxhash64("anchor", F.pmod(salt_hash, F.col("parts"))).alias("group"),
        "family",
        _jaccard_margin(F.size("tokens"), 2 * F.col("n_shingles"), threshold_pct).alias(
            "margin"
        ),
        F.struct("node", "n_shingles", "copies", "tokens", slack.alias("spare")).alias(
            "member"
        ),
    )
    prefixes = F.transform(
        "members", lambda member: F.slice(member.tokens, 1, member.spare + 1)
    )
    return (
        members.groupBy("group", "family")
        .agg(F.collect_list("member").alias("members"), F.max("margin").alias("margin"))
        .withColumn("token_union", F.array_distinct(F.flatten("members.tokens")))
        .withColumn("rare_tokens", F.array_distinct(F.flatten(prefixes)))
    )


def _find_candidate_groups(groups: DataFrame, threshold_pct: int) -> DataFrame:
    """Return each candidate group's ``members`` and the ``queries`` to verify against them.

    Empty ``queries`` means the members are compared with each other. The matrix is sparse: only
    groups that share a rare token are checked against each other's token unions, and each pair in
    one direction only. All groups of a pivot cluster are treated as a single unit when pairing.
    """
    unit = F.nvl2("family", F.xxhash64("family"), F.col("group"))
    units = groups.select(unit.alias("unit"), "group", "margin", "rare_tokens")
    postings = (
        units.select(F.explode("rare_tokens").alias("token"), "unit", "margin")
        .groupBy("token", "unit")
        .agg(F.max("margin").alias("margin"))
    )
    candidate_pairs = (
        postings.filter("margin >= 0")
        .toDF("token", "other", "other_margin")
        .join(postings, "token")
        .filter("other != unit AND other_margin + margin >= 0")
        .selectExpr("least(other, unit) AS query_unit", "greatest(other, unit) AS unit")
        .distinct()
        .join(
            units.selectExpr("unit AS query_unit", "group AS query_group"), "query_unit"
        )
        .join(units.select("unit", "group"), "unit")
    )
    queries = groups.select(
        F.col("group").alias("query_group"), F.col("members").alias("queries")
    )
    sizes = F.col("members.n_shingles")
    targets = groups.withColumns(
        {"smallest": F.array_min(sizes), "largest": F.array_max(sizes)}
    )

    def can_meet_threshold(query: Column) -> Column:
        max_overlap = F.least(
            F.size(F.array_intersect("token_union", query.tokens)), F.col("largest")
        )
        min_match_size = F.greatest(
            F.col("smallest"), F.ceil(query.n_shingles * threshold_pct / 100)
        )
        return (
            _jaccard_margin(
                max_overlap, query.n_shingles + min_match_size, threshold_pct
            )
            >= 0
        )

    inter_group = candidate_pairs.join(queries, "query_group").join(targets, "group")
    inter_group = inter_group.select(
        F.filter("queries", can_meet_threshold).alias("queries"), "members"
    )
    intra_group = groups.filter("family IS NULL AND margin >= 0 AND size(members) > 1")
    intra_group = intra_group.select(F.slice("members", 1, 0), "members")
    return inter_group.filter(F.size("queries") > 0).union(intra_group)


def _aggregate_set_results(sets: DataFrame, verified_links: DataFrame) -> DataFrame:
    """Return ``fingerprint``, ``copies``, ``first_row`` and ``n_links`` for each distinct set."""
    roots = connected_components(verified_links.filter("parent < node"))
    link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
    assigned = checkpointed(
        sets.join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .select(
            "fingerprint",
            "copies",
            "first_row",
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    components = assigned.groupBy("root").agg(
        F.min("first_row").alias("first_row"), F.count("*").alias("sets")
    )
    return skew_safe_left_join(
        assigned.drop("first_row"),
        components,
        "root",
        "sets",
        F.xxhash64("fingerprint"),
    )


class _TokenSets(NamedTuple):
    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    tokens: np.ndarray
    token_owners: np.ndarray


def _iter_token_sets(lists: pa.ListArray) -> Iterator[_TokenSets]:
    sets = lists.flatten()
    fields = [sets.field(name).to_numpy() for name in ("node", "n_shingles", "copies")]
    tokens, token_counts = flatten_list_array(sets.field("tokens"))
    offsets = sizes_to_offsets(lists.value_lengths())
    token_offsets = sizes_to_offsets(token_counts)
    for start, end in zip(offsets, offsets[1:]):
        token_slice = tokens[token_offsets[start] : token_offsets[end]]
        field_slices = (field[start:end] for field in fields)
        yield _TokenSets(
            *field_slices, token_slice, parent_indices(token_counts[start:end])
        )


def _verify_candidate_groups(
    batches: Iterator[pa.RecordBatch], threshold_pct: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(
            _iter_token_sets(batch["queries"]), _iter_token_sets(batch["members"])
        )
        links = [
            side
            for queries, members in pairs
            for side in _find_links(queries, members, threshold_pct)
        ]
        if links:
            links = np.concatenate(links, axis=1)
            yield pa.record_batch(
                list(links[:, links[2] > 0]), ["node", "parent", "links"]
            )


def _find_links(
    queries: _TokenSets, members: _TokenSets, threshold_pct: int
) -> Iterator[np.ndarray]:
    """Yield each side's nodes, their minimum locally reachable nodes and linked row counts."""
    is_self_join = not len(queries.nodes)
    queries = members if is_self_join else queries
    size_sums = queries.sizes[:, None] + members.sizes
    adjacency = (
        _overlaps(queries, members) * (100 + threshold_pct) >= threshold_pct * size_sums
    )
    if is_self_join:
        np.fill_diagonal(adjacency, False)
    query_labels = queries.nodes
    member_labels = members.nodes
    while True:
        member_labels = np.minimum(
            member_labels,
            np.where(adjacency, query_labels[:, None], _NO_NODE).min(axis=0),
        )
        new_labels = np.minimum(
            query_labels, np.where(adjacency, member_labels, _NO_NODE).min(axis=1)
        )
        if np.array_equal(new_labels, query_labels):
            break
        query_labels = new_labels
    yield np.stack([queries.nodes, query_labels, adjacency @ members.copies])
    if not is_self_join:
        yield np.stack([members.nodes, member_labels, queries.copies @ adjacency])


def _overlaps(queries: _TokenSets, members: _TokenSets) -> np.ndarray:
    """Compute all query-member intersection sizes by multiplying incidence matrices."""
    tokens = np.append(queries.tokens, members.tokens)
    order = np.argsort(tokens)
    rows = np.append(queries.token_owners, members.token_owners + len(queries.nodes))[
        order
    ]
    columns = sizes_to_offsets(np.diff(tokens[order]) != 0)
    overlaps = np.zeros((len(queries.nodes), len(members.nodes)))
    for start in range(0, columns[-1] + 1, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (sum(overlaps.shape), columns[batch][-1] - start + 1), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        overlaps += incidence[: len(queries.nodes)] @ incidence[len(queries.nodes) :].T
    return overlaps
