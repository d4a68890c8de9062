"""An exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Equivalent sets are deduplicated, and similar sets are partitioned into groups of bounded size.
2. Each group stores the union of its members' tokens (its row of the matrix) and encodes its
   members as bitmaps over that union.
3. A document's overlap with a group's union is an upper bound on its overlap with any member.
4. A document is compared with a group's members only if that bound can reach the threshold.

Queries are batched by group. Only groups that share one of their rarest tokens become candidate
pairs (prefix filtering); no other pair can reach the threshold. Document pairs are never
materialised as rows: each group pair yields a count and one spanning edge per linked document.
Counting the links in a cluster of near duplicates is quadratic, so the work is distributed across
tasks by group pair. Deduplication needs no counts, so it first connects such a cluster along a tree
of its groups and then skips the remaining comparisons within it. The ``family`` column holds the
cluster id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    lit,
    pmod,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from tallyhouse.llm.shingle_sets import build_shingle_sets
from tallyhouse.operators.graph import component_labels
from tallyhouse.operators.joins import lookup_join, stack
from tallyhouse.scratch import Workspace, materialise

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
MAX_GROUP_MEMBERS = 256
MAX_GROUP_TOKENS = 1 << 20

_COLUMN_BATCH_SIZE = 8192


def _group_sets(sets: DataFrame, group_members: int) -> DataFrame:
    """Group sets by signature and ``family``, collecting the ``members`` of each ``group``.

    Oversized groups are split into ``parts`` that form a binary tree whose root is its own ``parent``.
    """
    sets = sets.withColumn("kin", xxhash64("signature", "family"))
    capacity_share = greatest(size("shared") / MAX_GROUP_TOKENS, lit(1 / group_members))
    part_counts = sets.groupBy("kin").agg(ceil(F.sum(capacity_share)).alias("parts"))
    part_index = pmod(xxhash64("set_id"), col("parts"))
    group_id = xxhash64("kin", part_index)
    parent_id = xxhash64("kin", shiftright(part_index, 1))
    member = struct("set_id", "size", "copies", "n_rarest", "shared")
    return (
        lookup_join(sets, part_counts, ["kin"])
        .withColumns({"group": group_id, "parent": parent_id, "member": member})
        .repartition("group")
        .groupBy("group", "parent", "parts", "family")
        .agg(collect_list("member").alias("members"))
    )


def _build_matrix_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unions, bitmaps, prefix_tokens = [], [], []
        for members in (member_list.values for member_list in batch["members"]):
            tokens = members.field("shared").flatten().to_numpy()
            counts = members.field("shared").value_lengths().to_numpy()
            union, token_indices = np.unique(tokens, return_inverse=True)
            bits = np.zeros((len(union), -(-len(counts) // 8)), np.uint8)
            member_indices = counts_to_parent_indices(counts)
            byte_indices = token_indices * bits.shape[1] + (member_indices >> 3)
            np.add.at(
                bits.ravel(),
                byte_indices,
                (128 >> (member_indices & 7)).astype(np.uint8),
            )
            prefix_indices = concat_ranges(
                counts_to_offsets(counts)[:-1], members.field("n_rarest").to_numpy()
            )
            unions.append(union.astype("<i8").tobytes())
            bitmaps.append(bits.tobytes())
            prefix_tokens.append(np.unique(tokens[prefix_indices]))
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("group", "parent", "family", "roster")
                },
                "union": pa.array(unions, pa.binary()),
                "bitmaps": pa.array(bitmaps, pa.binary()),
                "rarest": pa.array(prefix_tokens, pa.list_(pa.int64())),
            }
        )


def _build_token_group_matrix(groups: DataFrame) -> DataFrame:
    """Build one row per group with its token ``union``, member ``bitmaps`` and ``rarest`` tokens."""
    member_metadata = transform(
        "members", lambda member: member.dropFields("n_rarest", "shared")
    )
    return groups.withColumn("roster", member_metadata).mapInArrow(
        _build_matrix_rows,
        "group long, parent long, family string, "
        "roster array<struct<set_id: string, size: long, copies: long>>, "
        "union binary, bitmaps binary, rarest array<long>",
    )


def _find_candidate_group_pairs(matrix: DataFrame) -> DataFrame:
    """Return the query and target groups (``asking, asked``) that share a prefix token.

    Related groups share many tokens, so only one token per distinct set of groups is joined.
    Groups in the same cluster share a join side and are never paired. They are placed on the target
    side, so a group that matches all of them fans out in the join that Spark can split.
    """
    is_unclustered = col("family").isNull()
    side_key = struct("family", when(is_unclustered, col("group")).alias("group"))
    postings = matrix.select(
        "group", side_key.alias("side"), explode("rarest").alias("token")
    )
    join_tokens = (
        postings.groupBy("token")
        .agg(count("*").alias("height"), bit_xor("group").alias("pattern"))
        .filter(col("height") > 1)
        .groupBy("height", "pattern")
        .agg(F.min("token").alias("token"))
    )
    postings = lookup_join(postings, join_tokens.select("token"), ["token"])
    cross_group_pairs = (
        postings.toDF("asking", "own_side", "token")
        .join(postings.select("side", "token").distinct(), "token")
        .filter(col("own_side") < col("side"))
        .join(postings.toDF("asked", "side", "token"), ["side", "token"])
        .select("asking", "asked")
        .distinct()
    )
    return cross_group_pairs.union(
        matrix.filter(is_unclustered & (size("roster") > 1)).select("group", "group")
    )


@dataclass(frozen=True)
class _Group:
    set_ids: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    bitmaps: np.ndarray

    @classmethod
    def of(cls, record: pa.StructScalar) -> _Group:
        member_fields = (
            field.to_numpy(False) for field in record["roster"].values.flatten()
        )
        union = np.frombuffer(record["union"].as_py(), "<i8")
        bitmaps = np.frombuffer(record["bitmaps"].as_buffer(), np.uint8)
        return cls(*member_fields, union, bitmaps.reshape(len(union), -1))

    def holders(self, token_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield unpacked token-by-member bitmaps for the given union indices, in batches."""
        for start in range(0, len(token_indices), _COLUMN_BATCH_SIZE):
            packed = self.bitmaps[token_indices[start : start + _COLUMN_BATCH_SIZE]]
            yield np.unpackbits(packed, axis=1, count=len(self.sizes))


def _compute_link_matrix(query: _Group, target: _Group, percent: int) -> np.ndarray:
    """Return a boolean matrix marking the member pairs that meet the similarity threshold."""
    _, query_indices, target_indices = np.intersect1d(
        query.union, target.union, True, return_indices=True
    )
    upper_bounds = sum(
        bits.sum(axis=0, dtype=np.int64) for bits in query.holders(query_indices)
    )
    upper_bounds = np.minimum(upper_bounds, target.sizes.max())
    is_candidate = 100 * upper_bounds >= percent * np.maximum(
        query.sizes, target.sizes.min()
    )

    linked = np.zeros((len(query.sizes), len(target.sizes)), bool)
    if is_candidate.any():
        overlaps = sum(
            (
                query_bits[:, is_candidate].T.astype(np.float32)
                @ target_bits.astype(np.float32)
            ).astype(np.int64)
            for query_bits, target_bits in zip(
                query.holders(query_indices), target.holders(target_indices)
            )
        )
        union_sizes = query.sizes[is_candidate, None] + target.sizes - overlaps
        linked[is_candidate] = 100 * overlaps >= percent * union_sizes
    return linked


def _min_connected_ids(
    linked: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> list[np.ndarray]:
    """Return the smallest id in the connected component of each row and column of ``linked``."""
    unique_ids, labels = np.unique(np.concatenate((rows, columns)), return_inverse=True)
    left = labels[: len(rows)]
    right = labels[len(rows) :]
    prev_left = None
    while not np.array_equal(left, prev_left):
        prev_left = left
        right = np.minimum(
            right, np.where(linked, left[:, None], len(unique_ids)).min(axis=0)
        )
        left = np.minimum(left, np.where(linked, right, len(unique_ids)).min(axis=1))
    return [unique_ids[left], unique_ids[right]]


def _build_link_rows(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for query_record, target_record in zip(batch["mine"], batch["theirs"]):
            query = _Group.of(query_record)
            target = _Group.of(target_record) if target_record.is_valid else query
            linked = _compute_link_matrix(query, target, percent)
            if not linked.any():
                continue
            query_roots, target_roots = _min_connected_ids(
                linked, query.set_ids, target.set_ids
            )
            if target is query:
                np.fill_diagonal(linked, False)
            else:
                results.append((target.set_ids, target_roots, query.copies @ linked))
            results.append((query.set_ids, query_roots, linked @ target.copies))
        if results:
            set_ids, roots, counts = map(np.concatenate, zip(*results))
            rows = pa.record_batch({"set_id": set_ids, "hub": roots, "n_links": counts})
            yield rows.filter(counts > 0)


def _link_sets(matrix: DataFrame, meetings: DataFrame, percent: int) -> DataFrame:
    """Return ``set_id, hub, n_links`` for each linked set of each group pair in ``meetings``."""
    group_records = matrix.select("group", struct("roster", "union", "bitmaps"))
    target_record = when(col("asking") != col("asked"), col("theirs"))
    return (
        meetings.join(group_records.toDF("asked", "theirs"), "asked")
        .withColumn("theirs", target_record)
        .join(group_records.toDF("asking", "mine"), "asking")
        .select("mine", "theirs")
        .mapInArrow(
            partial(_build_link_rows, percent),
            "set_id string, hub string, n_links long",
        )
    )


def _find_large_clusters(
    sets: DataFrame, percent: int, group_members: int
) -> DataFrame:
    """Return ``set_id, family`` for sets in clusters with more than ``group_members`` members.

    Each part of a split signature is compared only with its parent, and roots with each other. A
    set missed by this pass gets no cluster id and is later compared with all its candidates.
    """
    with Workspace(sets.sparkSession) as work:
        matrix = work.write(
            _build_token_group_matrix(
                _group_sets(sets, group_members).filter("parts > 1")
            )
        )
        if matrix.isEmpty():
            return sets.select("set_id", "family").limit(0)
        is_root = col("group") == col("parent")
        tree_edges = matrix.filter(~is_root).select("group", "parent")
        group_pairs = work.write(
            _find_candidate_group_pairs(matrix.filter(is_root)).union(tree_edges)
        )
        links = _link_sets(matrix, group_pairs, percent)
        labels = component_labels(links.select("set_id", "hub").toDF("a", "b"))
    large_clusters = (
        labels.groupBy("label")
        .count()
        .filter(col("count") > group_members)
        .select("label")
    )
    return materialise(
        lookup_join(labels, large_clusters, ["label"]).toDF("set_id", "family")
    )


def _find_all_links(
    work: Workspace, sets: DataFrame, percent: int, group_members: int
) -> DataFrame:
    """Return ``set_id, hub, n_links`` for all candidate group pairs not within one ``family``."""
    matrix = work.write(_build_token_group_matrix(_group_sets(sets, group_members)))
    return work.write(
        _link_sets(matrix, work.write(_find_candidate_group_pairs(matrix)), percent)
    )


def _find_spanning_links(
    work: Workspace, sets: DataFrame, percent: int, group_members: int
) -> DataFrame:
    """Return enough links to preserve the components; a set's intra-cluster links count as one."""
    clusters = _find_large_clusters(sets, percent, group_members)
    sets = sets.drop("family").join(clusters, "set_id", "left")
    return _find_all_links(work, sets, percent, group_members).union(
        clusters.select("*", lit(1))
    )


def _row_key(doc_id: Column, text_hash: Column) -> Column:
    """Build a key that identifies rows and sorts them by id (nulls last), then by text hash."""
    fields = {"nameless": doc_id.isNull(), "doc_id": doc_id, "text_hash": text_hash}
    return struct(*(value.alias(name) for name, value in fields.items()))


def _with_components(
    work: Workspace, sets: DataFrame, links: DataFrame, percent: int
) -> DataFrame:
    """Return ``set_id, n_links`` and the component's ``first`` row key for sets with linked rows."""
    labels = component_labels(links.select("set_id", "hub").toDF("a", "b"))
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    # Two rows with the same set_id overlap only in the set's shared shingles.
    overlap = size("shared").cast("long")
    meets_threshold = 100 * overlap >= percent * (2 * col("size") - overlap)
    n_links = zeroifnull("n_links") + when(
        meets_threshold, col("copies") - 1
    ).otherwise(0)
    labelled = work.write(
        sets.join(labels.toDF("set_id", "label"), "set_id", "left")
        .join(link_counts, "set_id", "left")
        .withColumns({"label": coalesce("label", "set_id"), "n_links": n_links})
        .select("set_id", "first", "label", "n_links")
        .filter(col("n_links") > 0)
    )
    canonical_keys = labelled.groupBy("label").agg(F.min("first").alias("first"))
    return lookup_join(labelled.drop("first"), canonical_keys, ["label"])


def _run_similarity_join(
    docs: DataFrame,
    shingle_size: int,
    percent: int,
    group_members: int,
    find_links: Callable[[Workspace, DataFrame, int, int], DataFrame],
) -> DataFrame:
    """Return ``doc_id, text_hash, size, n_links`` and the component's ``first`` row key per row."""
    if not 0 < percent <= 100:
        raise ValueError("percent must lie in 1 to 100")
    row_key = _row_key(col("doc_id"), col("text_hash"))
    with Workspace(docs.sparkSession) as work:
        rows = work.write(build_shingle_sets(docs, shingle_size, percent))
        set_attributes = [
            first(name).alias(name)
            for name in ("size", "shared", "n_rarest", "signature")
        ]
        sets = work.write(
            rows.dropna(subset="set_id")
            .groupBy("set_id")
            .agg(
                count("*").alias("copies"),
                F.min(row_key).alias("first"),
                *set_attributes,
            )
        ).withColumn("family", lit(None).cast("string"))
        links = find_links(work, sets, percent, group_members)

        linked_sets = _with_components(work, sets, links, percent)
        component_cols = zeroifnull("n_links").alias("n_links"), coalesce(
            "first", row_key
        ).alias("first")
        has_set_id = col("set_id").isNotNull()
        parts = [
            rows.filter(has_set_id).join(linked_sets, "set_id", "left"),
            rows.filter(~has_set_id),
        ]
        return materialise(
            stack(parts).select("doc_id", "text_hash", "size", *component_cols)
        )


def jaccard_components(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for each row, dropping other columns.

    Text is split on whitespace and ASCII letters are lowercased. Two rows are linked when their
    sets of ``shingle_size``-word shingles have a Jaccard similarity of at least ``percent``
    (inclusive). Each connected component is identified by its smallest ``doc_id``, or null if all
    its ids are null. Texts that are null or have no words are never linked. Each row counts as a
    separate document, so duplicate rows link to each other.
    """
    return _run_similarity_join(
        docs, shingle_size, percent, group_members, _find_all_links
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    group_members: int = MAX_GROUP_MEMBERS,
) -> DataFrame:
    """Deduplicate to one row per component (see :func:`jaccard_components`), keeping all columns.

    The row with the smallest ``doc_id`` is kept. If several share its id and text, only one is kept.
    """
    canonical_keys = (
        _run_similarity_join(
            docs, shingle_size, percent, group_members, _find_spanning_links
        )
        .select("first")
        .distinct()
    )
    row_key = _row_key(col("doc_id").cast("long"), xxhash64("text"))
    rows = docs.select(row_key.alias("first"), struct("*").alias("row"))
    return (
        rows.join(canonical_keys, "first", "semi")
        .dropDuplicates(["first"])
        .select("row.*")
    )
