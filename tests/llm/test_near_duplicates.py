from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cdcmart.llm import near_duplicates
from cdcmart.llm.lsh_forest import LSHForest, ShingleSets
from cdcmart.llm.near_duplicates import jaccard_join, remove_near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
)


def brute_force_join(texts: list[str | None]) -> list[tuple[int, int, int]]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in tokenized
    ]
    cluster_ids, degrees = list(range(len(texts))), Counter()
    for a, b in combinations(range(len(texts)), 2):
        if shingle_sets[a] and 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            degrees.update((a, b))
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, degrees[doc_id])
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def test_clusters_and_degrees_match_brute_force_when_groups_are_tiled(spark):
    original = generate_text(1, 150)
    boilerplate = generate_text(2, 120)
    long_text = generate_text(3, 20_000)
    chain_words = [f"w{i}" for i in range(200)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[original] * 20,
        original.upper().replace("É", "é").replace(" ", "\n "),
        *(replace_random_words(original, 1 + seed % 4, seed) for seed in range(45)),
        *(
            f"{boilerplate} {generate_text(seed, seed % 45)}"
            for seed in range(100, 145)
        ),
        *(" ".join(chain_words[start : start + 94]) for start in range(0, 100, 10)),
        *(generate_text(seed, 60) for seed in range(200, 220)),
        long_text,
        replace_random_words(long_text, 100, 0),
    ]
    clusters_df = jaccard_join(make_documents(spark, enumerate(texts)), block_texts=8)
    assert sorted(clusters_df.collect()) == brute_force_join(texts)


def test_cluster_cores_and_peripheral_texts_match_brute_force(spark):
    originals = [generate_text(seed, 500) for seed in range(2)]
    edit_counts = [1, 1, 1, 2, 2, 3, 4, 6, 8, 10, 12, 16]
    texts = [
        replace_random_words(original, edit_counts[seed % len(edit_counts)], seed)
        for original in originals
        for seed in range(48)
    ]
    texts += texts[::7]
    docs_df = make_documents(spark, enumerate(texts))
    expected = brute_force_join(texts)
    assert sorted(jaccard_join(docs_df, block_texts=8).collect()) == expected
    deduplicated_rows = remove_near_duplicates(docs_df, block_texts=8).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        {cluster_id for _, cluster_id, _ in expected}
    )


def test_dense_cluster_is_counted_without_tiling(spark, monkeypatch):
    make_tiles = near_duplicates._tiles
    tile_row_counts = []

    def spy_on_tiles(*args):
        tiles_df = make_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    original, n = generate_text(1, 80), 3000
    clusters_df = jaccard_join(
        make_documents(
            spark, ((doc_id, f"{original} page{doc_id}") for doc_id in range(n))
        )
    )
    assert sorted(clusters_df.collect()) == [(doc_id, 0, n - 1) for doc_id in range(n)]
    assert tile_row_counts == [0]


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    expected = [
        (2, replace_random_words(first, 1, 0)),
        (7, second),
        (7, third),
        (8, None),
        (9, None),
    ]
    docs_df = make_documents(spark, [(5, first), (None, first), (7, second), *expected])
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(make_documents(spark, [])).collect() == []


def test_collision_rate_at_threshold_matches_theory_and_prefix_search_stops_at_target_recall():
    n = 3000
    shingle_pools = np.random.default_rng(0).integers(0, 2**63, (n, 50), np.uint64)
    shingles = np.concatenate([shingle_pools[:, :45], shingle_pools[:, 5:]]).ravel()
    sizes = np.full(2 * n, 45)
    forest = LSHForest()
    a = np.arange(n)
    b = np.arange(n, 2 * n)
    _, min_distances = forest.meetings(forest.paths(shingles, sizes), a, b)
    for prefix_length in range(forest.shortest_prefix, forest.depth + 1):
        collision_rate = np.mean(min_distances >> forest.bits_after(prefix_length) == 0)
        assert collision_rate == pytest.approx(
            forest.chance_to_meet(0.8, prefix_length), abs=0.006
        )
    assert (
        forest.links(ShingleSets(shingles, sizes), a, b, min_distances).mean() >= 0.999
    )

    # If all matches so far are exact duplicates, the longest prefix already achieves the target recall.
    min_distances = np.append(np.zeros(n - 1, np.uint64), np.uint64(1))
    assert (
        forest.links(
            ShingleSets(np.tile(shingles[: 45 * n], 2), sizes), a, b, min_distances
        ).sum()
        == n - 1
    )


def test_rejects_unreachable_target_recall():
    with pytest.raises(ValueError, match="too few trees"):
        LSHForest(threshold=0.1, trees=4)
