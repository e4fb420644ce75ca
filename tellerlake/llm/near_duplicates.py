"""Near-duplicate clustering using an inverted index on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. Index each representative by every (coordinate, value) in its signature. A pair with enough
   collisions must share a posting list in both documents' *prefixes* (their shortest lists), so
   longer lists are skipped. Most documents have so few collisions in their first coordinates that
   they can be filtered out before the rest are indexed.
3. Group posting lists with the same minimum document id into a *cell*. Tasks merge a cell's lists,
   count collisions, verify candidates on the full sets, and emit a spanning forest, not all pairs.
4. Split cells that are too large for one task into overlapping blocks. This connects a large
   cluster of near duplicates in linear time.
5. Recover any edges missed by the split: compare documents outside a cell's main component with
   all other blocks, except where shared shingle counts rule out a match.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.corpus import (
    DOC_KEY_COLUMNS,
    with_document_keys,
    store,
    stored_alone,
)
from tellerlake.llm.minhash import SimilarityConfig, CandidateBlock, list_shingles, sign
from tellerlake.operators.components import components
from tellerlake.operators.lookup import lookup_join

BLOCK_BYTES = 1024 * 1024
_BYTES_BESIDE_TEXT = 2048
_FIRST_BLOCKS_PER_BLOCK = 4
_MIN_BLOCK_MEMBERS = 4
_SCREENING_MATCHES = 16

# Member roles in a split cell, and the inclusive range of roles each must still be compared with.
# A leaf shares so few shingles that it can only match a smaller set, so two leaves never match.
_MAIN_HUB, _OUTER_HUB, _OUTER_LEAF, _MAIN_LEAF = range(4)
_PARTNERS = {
    _MAIN_HUB: [_OUTER_HUB, _OUTER_LEAF],
    _OUTER_HUB: [_MAIN_HUB, _MAIN_LEAF],
    _OUTER_LEAF: [_MAIN_HUB, _OUTER_HUB],
    _MAIN_LEAF: [_OUTER_HUB, _OUTER_HUB],
}


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Label each document with the minimum id in its connected component of similar documents.

    Text is split on whitespace, and ASCII letters are lowercased. Null or blank texts match
    nothing. Rows with a null id also match nothing and are kept with a null component. Rows with
    the same id belong to the same component.

    Texts are never truncated. Extra columns are ignored, and empty input produces no rows.

    Args:
        block_bytes: Target block size. A task compares up to about twice this much text at a time.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.
    """
    return _assign_groups(with_document_keys(documents), similarity, block_bytes)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one copy of the lowest-id document in each group, preserving all columns."""
    duplicates = near_duplicate_groups(documents, similarity).filter(~F.col("kept"))
    retained = with_document_keys(documents).join(
        duplicates.select(F.col("doc_id").alias("id_key")), "id_key", "anti"
    )
    return (
        retained.select(*DOC_KEY_COLUMNS, "row")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select("row.*")
    )


@stored_alone
def _assign_groups(
    documents: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    profiles = _build_profiles(documents, similarity)
    prefixes = (
        profiles.select(*DOC_KEY_COLUMNS, "n_shingles", "prefix")
        .dropna()
        .dropDuplicates(DOC_KEY_COLUMNS)
    )
    candidates = store(
        documents.select(*DOC_KEY_COLUMNS, "text")
        .join(prefixes, DOC_KEY_COLUMNS)
        .dropDuplicates(DOC_KEY_COLUMNS)
    )
    members = _cell_members(candidates, block_bytes / _FIRST_BLOCKS_PER_BLOCK)

    exact_match_edges = profiles.select("first_id", "doc_id").filter(
        "first_id < doc_id"
    )
    edges = store(
        exact_match_edges.union(
            _link_tiles(_assign_overlapping_blocks(members), similarity)
        )
    )
    groups = store(components(edges))
    unresolved = store(_get_unresolved_members(members, groups))
    if not unresolved.isEmpty():
        members_with_roles = store(_with_roles(unresolved, similarity))
        extra_edges = store(
            _link_tiles(_remaining_tiles(members_with_roles, block_bytes), similarity)
        )
        groups = (
            groups if extra_edges.isEmpty() else components(edges.union(extra_edges))
        )

    component_id = F.coalesce("group_id", "doc_id")
    return profiles.join(
        groups.withColumnRenamed("node", "id_key"), "id_key", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


@stored_alone
def _build_profiles(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute ``n_shingles``, ``first_id`` and ``prefix`` for each row.

    ``first_id`` is the minimum id with the same shingle set. Only that representative gets a
    prefix, and only if it may be similar to another set.
    """
    signed = store(
        documents.select(*DOC_KEY_COLUMNS, "doc_id", "text").mapInArrow(
            partial(sign, similarity=similarity),
            "id_key bigint, text_key bigint, doc_id bigint, "
            "n_shingles bigint, digest binary, signature array<bigint>",
        )
    )
    eligible = signed.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    first_per_digest = eligible.groupBy("digest").agg(
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first")
    )
    representatives = store(first_per_digest.select("digest", "first.*"))
    candidate_keys = store(
        _prefilter_candidates(eligible, similarity).join(
            representatives, DOC_KEY_COLUMNS, "semi"
        )
    )
    candidates = (
        signed.select(*DOC_KEY_COLUMNS, "signature")
        .join(candidate_keys, DOC_KEY_COLUMNS, "semi")
        .dropDuplicates(DOC_KEY_COLUMNS)
    )
    prefixes = _compute_prefixes(store(candidates), similarity)
    first_ids = representatives.select("digest", F.col("id_key").alias("first_id"))
    return (
        lookup_join(signed.drop("signature"), first_ids, "digest", spread_by="id_key")
        .join(prefixes, DOC_KEY_COLUMNS, "left")
        .drop("digest")
    )


def _build_shared_postings(signed: DataFrame, coordinates: int) -> DataFrame:
    """Index the first ``coordinates`` signature values, dropping singleton posting lists."""
    values = F.posexplode(F.slice("signature", 1, coordinates)).alias(
        "coordinate", "value"
    )
    list_id = F.xxhash64("coordinate", "value").alias("list")
    postings = signed.select(*DOC_KEY_COLUMNS, values).select(*DOC_KEY_COLUMNS, list_id)
    list_stats = postings.groupBy("list").agg(
        F.count("*").alias("length"), F.min("id_key").alias("cell")
    )
    return lookup_join(
        postings,
        store(list_stats.filter("length > 1")),
        "list",
        "inner",
        spread_by="id_key",
    )


def _prefilter_candidates(signed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the keys of documents with enough collisions in their first coordinates."""
    max_mismatches = similarity.coordinates - similarity.min_matches()
    required_matches = min(_SCREENING_MATCHES, similarity.min_matches())
    collision_counts = (
        _build_shared_postings(signed, max_mismatches + required_matches)
        .groupBy(*DOC_KEY_COLUMNS)
        .count()
    )
    return collision_counts.filter(F.col("count") >= required_matches).select(
        *DOC_KEY_COLUMNS
    )


def _compute_prefixes(signed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``prefix`` of each document with enough shared postings to meet the threshold."""
    shortest_first = F.sort_array(F.collect_list(F.struct("length", "list", "cell")))
    prefix_length = F.size("shared") - similarity.min_matches() + 1
    return (
        _build_shared_postings(signed, similarity.coordinates)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(shortest_first.alias("shared"))
        .filter(prefix_length > 0)
        .select(*DOC_KEY_COLUMNS, F.slice("shared", 1, prefix_length).alias("prefix"))
    )


def _cell_members(candidates: DataFrame, block_bytes: float) -> DataFrame:
    """Return one row per document and non-singleton cell, with the cell's ``blocks`` count."""
    members = candidates.withColumn(
        "cell", F.explode(F.array_distinct("prefix.cell"))
    ).select(
        "cell",
        *DOC_KEY_COLUMNS,
        "n_shingles",
        "text",
        F.filter("prefix", lambda entry: entry["cell"] == F.col("cell"))["list"].alias(
            "lists"
        ),
        (F.octet_length("text").cast("bigint") + _BYTES_BESIDE_TEXT).alias("bytes"),
    )
    # Cap the block count: blocks need several members each to connect, regardless of text size.
    num_blocks = F.ceil(
        F.least(F.sum("bytes") / block_bytes, F.count("*") / _MIN_BLOCK_MEMBERS)
    )
    cells = members.groupBy("cell").agg(
        F.count("*").alias("members"), num_blocks.alias("blocks")
    )
    shared_cells = store(cells.filter("members > 1").drop("members"))
    return lookup_join(members, shared_cells, "cell", "inner", spread_by="id_key")


def _hash_to_block(num_blocks: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "cell", *DOC_KEY_COLUMNS), num_blocks)


def _assign_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to up to two blocks in its cell so that components can span blocks."""
    block_ids = F.array_distinct(
        F.array(*(_hash_to_block(F.col("blocks"), seed) for seed in (0, 1)))
    )
    return members.withColumn("block", F.explode(block_ids)).withColumns(
        {"low": F.col("block"), "high": F.col("block"), "component": F.col("id_key")}
    )


def _get_unresolved_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return members of split cells with multiple components; ``main`` is the largest in bytes."""
    split_members = store(
        members.filter("blocks > 1")
        .join(groups.withColumnRenamed("node", "id_key"), "id_key", "left")
        .select(*members.columns, F.coalesce("group_id", "id_key").alias("component"))
    )
    cells = (
        split_members.groupBy("cell", "component")
        .agg(F.struct(F.sum("bytes"), "component").alias("sized"))
        .groupBy("cell")
        .agg(
            F.max("sized")["component"].alias("main"), F.count("*").alias("components")
        )
    )
    unresolved_cells = store(cells.filter("components > 1"))
    return lookup_join(
        split_members, unresolved_cells, "cell", "inner", spread_by="id_key"
    )


def _with_roles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add a ``role`` column and prune members that cannot match any other in their cell.

    The number of shingles unique to a member bounds its overlap with any other set, and therefore
    the maximum size of a matching set. This prunes large groups that share only a template.
    """
    texts = members.select(*DOC_KEY_COLUMNS, "text").dropDuplicates(DOC_KEY_COLUMNS)
    extract_shingles = partial(list_shingles, similarity=similarity)
    unshared_counts = (
        texts.mapInArrow(
            extract_shingles, "id_key bigint, text_key bigint, shingle bigint"
        )
        .groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in DOC_KEY_COLUMNS),
        )
        .filter("holders = 1")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.count("*").alias("unshared"))
    )
    members_with_counts = store(members.join(unshared_counts, DOC_KEY_COLUMNS, "left"))
    min_set_sizes = members_with_counts.groupBy("cell").agg(
        F.min("n_shingles").alias("smallest")
    )

    def can_match(other_size_col: str) -> Column:
        max_overlap = F.col("n_shingles") - F.zeroifnull("unshared")
        min_union = F.col("n_shingles") + F.col(other_size_col) - max_overlap
        return 100 * max_overlap >= similarity.min_percent * min_union

    is_main = F.col("component") == F.col("main")
    is_hub = can_match("n_shingles")
    role = (
        F.when(is_main & is_hub, _MAIN_HUB)
        .when(is_main, _MAIN_LEAF)
        .when(is_hub, _OUTER_HUB)
        .otherwise(_OUTER_LEAF)
    )
    candidates = lookup_join(
        members_with_counts, store(min_set_sizes), "cell", "inner", spread_by="id_key"
    )
    return candidates.filter(can_match("smallest")).withColumn("role", role)


def _remaining_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Split each cell into blocks by role, and pair each with all blocks of its partner roles."""
    role, starts = F.col("role"), F.col("starts")
    bytes_per_role = (
        F.sum(F.when(role == role_id, F.col("bytes")).otherwise(0))
        for role_id in _PARTNERS
    )
    block_offsets = accumulate(
        (F.ceil(size / block_bytes) for size in bytes_per_role), initial=F.lit(0)
    )
    cells = members.groupBy("cell").agg(F.array(*block_offsets).alias("starts"))
    partner_roles = F.lit(list(_PARTNERS.values()))[role]
    start = starts[partner_roles[0]]
    end = starts[partner_roles[1] + 1]
    return (
        lookup_join(members, store(cells), "cell", "inner", spread_by="id_key")
        .withColumn(
            "block", starts[role] + _hash_to_block(starts[role + 1] - starts[role])
        )
        .withColumn(
            "partner", F.explode(F.when(start < end, F.sequence(start, end - 1)))
        )
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
    )


def _link_tiles(placed: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the spanning forest edges of each tile, a (``low``, ``high``) block pair in a cell."""
    min_matches = similarity.min_matches()

    def find_edges(rows: pa.Table) -> pa.Table:
        edges = list(CandidateBlock(rows, similarity, min_matches).spanning_links())
        return pa.table(
            {
                name: pa.array([edge[i] for edge in edges], pa.int64())
                for i, name in enumerate("ab")
            }
        )

    tile_key = ["cell", "low", "high"]
    tile_rows = placed.select(
        *tile_key, "block", "id_key", "component", "lists", "text"
    )
    return tile_rows.groupBy(*tile_key).applyInArrow(find_edges, "a bigint, b bigint")
