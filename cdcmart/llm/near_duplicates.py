"""A Jaccard self-join on word shingles, using an LSH forest with exact verification.

1. Deduplicate texts with identical words, so any number of exact duplicates is processed as one text.
2. Range-partition and sort all paths. Each trie node at the shortest prefix that holds several texts uses the
   minimum text hash as its *leader*. A text is shuffled once per leader rather than once per tree.
3. In larger groups, prune texts with too many unique shingles to reach the threshold. This loses no links and
   removes the many candidates that only share boilerplate.
4. Split groups that are still large into blocks and compare each text to the leader. Texts close to the leader
   form its *core*. Jaccard distance is a metric, so texts within half the allowed distance all link to each other
   and only need to be counted. When counts are not needed, a link to the leader is sufficient.
5. Verify the remaining pairs in *tiles* of two blocks, one per task. Each pair is assigned to the first tree in
   which it collides, so it is verified in only one tile.
6. Return link counts and a spanning forest from each tile, never the pairs. Connected components are the clusters.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    length,
    lit,
    min_by,
    nullif,
    pmod,
    posexplode,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from cdcmart.functions.columns import is_true, alias_columns, coalesce_zero
from cdcmart.llm.frames import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    Materializer,
    document_key,
    map_batches,
    read_table,
    steps,
    make_text_udf,
    wrap_rows,
)
from cdcmart.llm.lsh_forest import LSHForest, ShingleSets
from cdcmart.llm.texts import (
    TokenizedTexts,
    counts_to_offsets,
    find_run_boundaries,
    unique_with_inverse,
    iter_utf8_chunks,
)
from cdcmart.operators.components import component_roots, connected_components
from cdcmart.operators.joins import aggregate_by_key
from cdcmart.sinks.scratch import materialize

# Approximate limits on the number of texts and shingles per block.
BLOCK_TEXTS = 1024
_BLOCK_SHINGLES = 1 << 19

# Minimum group size at which pruning candidates is worthwhile.
_LARGE_GROUP_THRESHOLD = 16


def jaccard_join(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` for each row of `docs`.

    Two rows are linked if their shingle sets meet the similarity threshold. `n_links` counts a row's links,
    including exact duplicates, and `class_id` is the minimum id in its connected component. Every counted link is
    verified, and the forest's target recall bounds the false negative rate.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle yields one shingle.
    A null text or one without words has no links and forms its own cluster. Repeated rows are exact duplicates.
    Null ids are included, but `class_id` is null only if the cluster has no other id. Other columns are ignored,
    and empty input returns an empty result.
    """
    with steps(docs.sparkSession) as store:
        clusters = _cluster_documents(
            docs, forest, (1 + forest.threshold) / 2, block_texts, store
        )
        id_columns = alias_columns(
            doc_id=nullif("doc", lit(NULL_ID_SENTINEL)),
            class_id=nullif("first.doc", lit(NULL_ID_SENTINEL)),
        )
        return materialize(clusters.select(*id_columns, "n_links"), "near-duplicates")


def remove_near_duplicates(
    docs: DataFrame, forest: LSHForest = LSHForest(), block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Keep the row with the minimum id in each `jaccard_join` cluster, preserving all columns."""
    with steps(docs.sparkSession) as store:
        linked_docs = _cluster_documents(
            docs, forest, forest.threshold, block_texts, store
        ).filter("n_links > 0")
        is_canonical = bool_or(struct(*DOC_KEY_COLUMNS) == col("first"))
        dedup_status = materialize(
            aggregate_by_key(
                linked_docs,
                DOC_KEY_COLUMNS,
                *alias_columns(stays=is_canonical, rows=count("*"))
            ),
            "near-duplicates",
        )
    duplicate_keys = dedup_status.filter("stays AND rows > 1")
    rows = wrap_rows(docs, *document_key())
    deduplicated = rows.join(
        dedup_status.filter("NOT stays OR rows > 1").hint("shuffle_hash"),
        DOC_KEY_COLUMNS,
        "left_anti",
    )
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.join(duplicate_keys, DOC_KEY_COLUMNS, "left_semi").dropDuplicates(
                DOC_KEY_COLUMNS
            )
        )
    return deduplicated.select("row.*")


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_table(spark, source_dir, "documents"))


def _cluster_documents(
    docs: DataFrame,
    forest: LSHForest,
    core_threshold: float,
    block_texts: int,
    store: Materializer,
) -> DataFrame:
    """Return each row's key, its cluster's `first` key and `n_links`, which treats all rows in its core as linked."""
    docs = docs.select(*document_key(), "text")
    signature_udf = make_text_udf(
        partial(_compute_signatures, forest=forest),
        "digest binary, length long, paths array<long>",
    )
    signatures = store(
        docs.select(*DOC_KEY_COLUMNS, signature_udf("text").alias("signature")).select(
            *DOC_KEY_COLUMNS, "signature.*"
        ),
        "signatures",
    )
    agg_exprs = alias_columns(
        first=F.min(struct(*DOC_KEY_COLUMNS)),
        copies=count("*"),
        length=first("length"),
        paths=first("paths"),
    )
    texts = store(
        signatures.filter("length > 0").groupBy("digest").agg(*agg_exprs),
        "distinct-texts",
    )

    members = store(
        _get_group_members(_find_candidate_leaves(texts, forest, store)), "members"
    )
    shingle_sets = store(
        _with_shingles(texts.join(members, "digest", "left_semi"), docs, forest),
        "shingle-sets",
    )
    members = store(_prune_candidates(members, shingle_sets, forest), "hopeful-members")
    cores = store(
        _find_cores(members, shingle_sets, core_threshold, block_texts), "cores"
    )
    tiles = (
        _tiles(_with_cores(members, cores), block_texts)
        .join(shingle_sets, "digest")
        .groupBy("leader", "low", "high")
    )
    verified_links = tiles.applyInArrow(
        lambda tile: _verify_candidates(tile, forest),
        "digest binary, root binary, links long",
    )
    all_links = verified_links.unionByName(_count_intra_core_links(cores))
    return signatures.join(
        _cluster_texts(texts, store(all_links, "links"), store), "digest", "left"
    ).select(
        *DOC_KEY_COLUMNS,
        *alias_columns(
            first=coalesce("first", struct(*DOC_KEY_COLUMNS)),
            n_links=coalesce_zero("n_links"),
        )
    )


def _cluster_texts(
    texts: DataFrame, found: DataFrame, store: Materializer
) -> DataFrame:
    edges = found.filter("digest != root").select(
        *alias_columns(graph=lit(""), a=F.hex("digest"), b=F.hex("root"))
    )
    components = connected_components(edges).select(
        unhex("node").alias("digest"), "component"
    )
    link_counts = found.groupBy("digest").agg(F.sum("links").alias("links"))
    linked_texts = store(
        components.join(link_counts, "digest").join(
            texts.select("digest", "first"), "digest"
        ),
        "linked-texts",
    )
    canonical_keys = aggregate_by_key(
        linked_texts, ["component"], F.min("first").alias("class_first")
    )
    clusters = linked_texts.drop("first").join(canonical_keys, "component")
    clustered_texts = texts.select("digest", "first", "copies").join(
        clusters, "digest", "left"
    )
    canonical_key = coalesce("class_first", "first")
    n_links = col("copies") - 1 + coalesce_zero("links")
    # Materialize so that Spark can split skewed groups of duplicates in the downstream join.
    return store(
        clustered_texts.select(
            "digest", *alias_columns(first=canonical_key, n_links=n_links)
        ).filter("n_links > 0"),
        "classes",
    )


def _compute_signatures(texts: list[bytes], forest: LSHForest) -> pa.Array:
    shingles, counts = TokenizedTexts(texts).ngrams(forest.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(counts_to_offsets(counts))
    ]
    paths = forest.paths(shingles, counts).view(np.int64).ravel()
    path_lists = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * forest.trees, paths
    )
    return pa.StructArray.from_arrays(
        [digests, counts, path_lists], ["digest", "length", "paths"]
    )


def _find_candidate_leaves(
    texts: DataFrame, forest: LSHForest, store: Materializer
) -> DataFrame:
    """Sort the trie leaves and keep those that share the shortest prefix with a neighbour or lie on a batch boundary."""

    def filter_adjacent_matches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        nodes = batch["path"].to_numpy() >> forest.bits_after(forest.shortest_prefix)
        matches = np.concatenate([[True], nodes[1:] == nodes[:-1], [True]])
        yield batch.drop_columns("path").append_column("node", pa.array(nodes)).filter(
            matches[1:] | matches[:-1]
        )

    leaves = texts.select("digest", "length", posexplode("paths").alias("tree", "path"))
    sorted_leaves = leaves.orderBy("path", "tree", "digest")
    return store(
        map_batches(
            sorted_leaves,
            filter_adjacent_matches,
            "digest binary, length long, tree int, node long",
        ),
        "trie-nodes",
    )


def _get_group_members(leaves: DataFrame) -> DataFrame:
    """Return one row per leader and text, with a bitmask of the `trees` in which the leader's node holds the text."""
    nodes = aggregate_by_key(
        leaves,
        ["tree", "node"],
        *alias_columns(leader=F.min(xxhash64("digest")), texts=count("*"))
    )
    colliding_leaves = leaves.join(nodes.filter("texts > 1"), ["tree", "node"])
    return colliding_leaves.groupBy("leader", "digest", "length").agg(
        bit_or(expr("shiftleft(1L, tree)")).alias("trees")
    )


def _with_shingles(texts: DataFrame, docs: DataFrame, forest: LSHForest) -> DataFrame:
    def pack_distinct_shingles(chunk: list[bytes]) -> pa.Array:
        shingles, counts = TokenizedTexts(chunk).ngrams(forest.shingle_words)
        sorted_shingles = (
            np.sort(shingles[start:end])
            for start, end in pairwise(counts_to_offsets(counts))
        )
        return pa.array(
            [
                hashes[find_run_boundaries(hashes)[:-1]].tobytes()
                for hashes in sorted_shingles
            ],
            pa.binary(),
        )

    candidates = texts.select("first.*", "digest", "copies", "paths").hint(
        "shuffle_hash"
    )
    shingles = make_text_udf(pack_distinct_shingles, "binary")("text").alias("shingles")
    return (
        docs.join(candidates, DOC_KEY_COLUMNS)
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select("digest", "copies", "paths", shingles)
    )


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, forest: LSHForest
) -> DataFrame:
    """Prune large groups using an upper bound on similarity: the fraction of a text's shingles found in other texts."""
    large_groups = aggregate_by_key(
        members, ["leader"], count("*").alias("texts")
    ).filter(col("texts") >= _LARGE_GROUP_THRESHOLD)
    members = members.join(large_groups, "leader", "left")

    def find_shingle_holders(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in iter_utf8_chunks(batch["shingles"], 8 * _BLOCK_SHINGLES):
            chunk_rows = batch[: len(chunk)]
            batch = batch[len(chunk) :]
            shingles, sizes = _unpack_shingle_sets(chunk)
            distinct_shingles, inverse_indices = unique_with_inverse(shingles)
            holder_ids = np.empty(len(distinct_shingles), np.int64)
            holder_ids[inverse_indices] = np.repeat(
                chunk_rows["holder"].to_numpy(), sizes
            )
            sole_holder_ids = pa.array(
                holder_ids, mask=np.bincount(inverse_indices) > 1
            )
            yield pa.record_batch(
                {"shingle": distinct_shingles.view(np.int64), "holder": sole_holder_ids}
            )

    large_group_sets = shingle_sets.join(
        members.filter("texts IS NOT NULL"), "digest", "left_semi"
    )
    holder_id = xxhash64("digest").alias("holder")
    shingle_holders = map_batches(
        large_group_sets.select(holder_id, "shingles"),
        find_shingle_holders,
        "shingle long, holder long",
    )
    sole_holders = shingle_holders.groupBy("shingle").agg(
        when(count("*") == 1, F.max("holder")).alias("holder")
    )
    unique_counts = sole_holders.groupBy("holder").agg(count("*").alias("own"))
    shingle_counts = shingle_sets.select(
        "digest", holder_id, (length("shingles") / 8).alias("size")
    ).join(unique_counts, "holder")
    below_threshold = shingle_counts.filter(
        (col("size") - col("own")) / col("size") < forest.threshold
    ).select("digest", "own")
    return (
        members.join(below_threshold, "digest", "left")
        .filter("texts IS NULL OR own IS NULL")
        .drop("texts", "own")
    )


def _block_count_expr(condition: Column, block_texts: int) -> Column:
    """Build an aggregate expression for the number of blocks needed by the group members matching `condition`."""
    n_texts = count_if(condition)
    n_shingles = F.sum(when(condition, col("length")))
    return least(
        ceil(greatest(n_texts / block_texts, n_shingles / _BLOCK_SHINGLES)),
        greatest(n_texts - 1, lit(1)),
    )


def _find_cores(
    members: DataFrame, shingle_sets: DataFrame, core_threshold: float, block_texts: int
) -> DataFrame:
    """Find texts at least `core_threshold` similar to a large group's leader. `core` is the lowest-hash such leader."""

    def filter_similar_to_leader(block: pa.Table) -> pa.Table:
        leader_indices = np.flatnonzero(block["leads"].to_numpy())[:1].repeat(
            len(block)
        )
        row_indices = np.arange(len(leader_indices))
        is_similar = (
            ShingleSets(*_unpack_shingle_sets(block["shingles"].to_pylist())).jaccard(
                leader_indices, row_indices
            )
            >= core_threshold
        )
        similar_rows = block.select(["digest", "copies", "leader"]).take(
            row_indices[is_similar]
        )
        return similar_rows.append_column(
            "core", block["digest"].take(leader_indices[is_similar])
        )

    large_groups = aggregate_by_key(
        members, ["leader"], _block_count_expr(lit(True), block_texts).alias("blocks")
    ).filter("blocks > 1")
    is_leader = xxhash64("digest") == col("leader")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = pmod(xxhash64("digest"), "blocks")
    block_columns = alias_columns(
        leads=is_leader,
        block=explode(when(is_leader, all_blocks).otherwise(array(assigned_block))),
    )
    block_assignments = members.join(large_groups, "leader").select(
        "leader", "digest", *block_columns
    )
    blocks = block_assignments.join(shingle_sets.drop("paths"), "digest").groupBy(
        "leader", "block"
    )
    core_members = blocks.applyInArrow(
        filter_similar_to_leader, "digest binary, copies long, leader long, core binary"
    )
    return core_members.groupBy("digest", "copies").agg(
        min_by("core", "leader").alias("core")
    )


def _count_intra_core_links(cores: DataFrame) -> DataFrame:
    core_sizes = aggregate_by_key(cores, ["core"], F.sum("copies").alias("rows"))
    return cores.join(core_sizes, "core").select(
        "digest", *alias_columns(root="core", links=col("rows") - col("copies"))
    )


def _with_cores(members: DataFrame, cores: DataFrame) -> DataFrame:
    """Add each member's `core`, if any, and an `inner` flag for members of the largest core in their group."""
    members = members.join(cores.select("digest", "core"), "digest", "left")
    core_sizes = members.filter("core IS NOT NULL").groupBy("leader", "core").count()
    largest_cores = aggregate_by_key(
        core_sizes, ["leader"], F.max(struct("count", "core"))["core"].alias("core")
    )
    flagged_members = members.join(
        largest_cores.withColumn("inner", lit(True)), ["leader", "core"], "left"
    )
    return flagged_members.withColumn("inner", is_true("inner"))


def _tiles(members: DataFrame, block_texts: int) -> DataFrame:
    """Replicate each member to every tile (block pair `low`, `high`) that includes its `block`.

    Inner members are assigned to the last blocks, which are never paired with each other.
    """
    is_inner = col("inner")
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    digest_hash = xxhash64("digest")
    agg_exprs = alias_columns(
        texts=count("*"),
        n_outer=_block_count_expr(~is_inner, block_texts),
        n_inner=_block_count_expr(is_inner, block_texts),
    )
    groups = aggregate_by_key(members, ["leader"], *agg_exprs).filter(
        "texts > 1 AND n_outer > 0"
    )
    assigned_block = when(is_inner, n_outer + pmod(digest_hash, n_inner)).otherwise(
        pmod(digest_hash, n_outer)
    )
    paired_blocks = sequence(
        lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    replicated_members = (
        members.join(groups, "leader")
        .withColumn("block", assigned_block)
        .withColumn("other", explode(paired_blocks))
    )
    tile_columns = alias_columns(
        low=least("block", "other"), high=greatest("block", "other")
    )
    return replicated_members.select(
        "leader", *tile_columns, "block", "digest", "trees", "core"
    )


def _verify_candidates(tile: pa.Table, forest: LSHForest) -> pa.Table:
    """Verify a tile's candidate pairs and return each linked text's linked row count and spanning tree root."""
    blocks = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    core_ids = (
        tile["core"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    pair_mask = np.outer(blocks == low, blocks == high) & (
        (core_ids[:, None] != core_ids) | (core_ids < 0)
    )
    left, right = np.nonzero(np.triu(pair_mask, 1) if low == high else pair_mask)
    paths = (
        pc.list_flatten(tile["paths"]).to_numpy().view(np.uint64).reshape(len(tile), -1)
    )
    first_tree, closest_match = forest.meetings(paths, left, right)
    belongs_to_tile = tile["trees"].to_numpy()[left] >> first_tree & 1 == 1
    left = left[belongs_to_tile]
    right = right[belongs_to_tile]
    closest_match = closest_match[belongs_to_tile]
    if len(left):
        is_linked = forest.links(
            ShingleSets(*_unpack_shingle_sets(tile["shingles"].to_pylist())),
            left,
            right,
            closest_match,
        )
        left, right = left[is_linked], right[is_linked]

    copies = tile["copies"].to_numpy()
    digests = tile["digest"]
    link_counts = (
        np.bincount(left, copies[right], len(tile))
        + np.bincount(right, copies[left], len(tile))
    ).astype(np.int64)
    linked_indices = np.flatnonzero(link_counts)
    roots = component_roots(left, right, len(tile))[linked_indices]
    return pa.table(
        {
            "digest": digests.take(linked_indices),
            "root": digests.take(roots),
            "links": link_counts[linked_indices],
        }
    )


def _unpack_shingle_sets(packed_sets: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated shingles of all sets and the size of each set."""
    return np.frombuffer(b"".join(packed_sets), np.uint64), np.array(
        [len(packed) // 8 for packed in packed_sets]
    )
