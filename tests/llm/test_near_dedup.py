import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from statmill.llm import near_dedup
from statmill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from statmill.llm.queries import near_duplicate_groups
from statmill.llm.sketches import EMPTY_BIN, SimilarityConfig, fast_sketch
from tests.llm.corpus import (
    assert_rows,
    with_conflicting_columns,
    documents,
    random_text,
    random_words,
)


def brute_force(rows, shingle_words):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words, 0) + 1) if words else []
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in shingles
    ]


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.randrange(3)}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    config = SimilarityConfig()
    estimates = []
    false_negatives = 0
    sketch_size = config.bands * config.band_size
    for _ in range(200):
        union = rng.integers(0, 2**64, size, dtype=np.uint64)
        left, right = (
            fast_sketch(hashes, sketch_size)
            for hashes in (union, union[: size * 4 // 5])
        )
        estimates.append(np.mean(left == right))
        false_negatives += (
            not (left == right).reshape(config.bands, -1).all(axis=1).any()
        )
    assert fast_sketch(union[:1], sketch_size).max() < EMPTY_BIN
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01) and not false_negatives
    assert np.std(estimates) < 1.15 * (0.8 * 0.2 / sketch_size) ** 0.5


def test_near_duplicate_groups_matches_brute_force(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    expected = brute_force([(row["doc_id"], row["text"]) for row in rows], 4)
    assert not all(kept for *_, kept in expected)
    assert_rows(near_duplicate_groups(spark, small_dir), expected)


def test_finds_all_borderline_duplicates_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 1500)
    monkeypatch.setattr(near_dedup, "LEADER_BLOCKS", 4)
    rng, base_words, chain_words = (
        random.Random(3),
        random_words(60, "base"),
        random_words(80, "chain"),
    )
    texts = [apply_random_edits(base_words, rng.randint(2, 4), rng) for _ in range(250)]
    texts += [chain_words := apply_random_edits(chain_words, 2, rng) for _ in range(12)]
    texts += [base_words[:45] + random_words(15, n) for n in range(40)]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    expected = brute_force(rows, 3)
    assert 60 < sum(kept for *_, kept in expected) < 280
    assert_rows(
        find_near_duplicates(documents(spark, rows), SimilarityConfig(shingle_words=3)),
        expected,
    )


def test_shared_template_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    tile_row_counts = []
    original_confirm = near_dedup._confirm

    def confirm_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_confirm(tiles, *args)

    monkeypatch.setattr(near_dedup, "_confirm", confirm_spy)
    rows = [
        (n, f"{random_text(100, 'template')} {random_text(15, n)}") for n in range(1500)
    ]
    assert find_near_duplicates(documents(spark, rows)).filter("NOT kept").isEmpty()
    assert len(tile_row_counts) == 1 and tile_row_counts[0] < 15 * len(rows)


def test_handles_edge_cases_skewed_group_and_exact_threshold(spark, either_join):
    long_words = random_words(60_000, "long")
    boundary_words = random_words(14, "edge")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\tTWO "),
        (6, "É"),
        (7, "é"),
    ]
    rows += [(8, " ".join(long_words)), (-9, " ".join(long_words[100:]))]
    rows += [
        (10, " ".join(boundary_words)),
        (11, " ".join(boundary_words[:12])),
        (12, " ".join(boundary_words[3:])),
    ]
    rows += [(n, "a hot text that a third of all rows hold") for n in range(100, 400)]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[3], (8, "shorter"), (None, "one two")])
    )
    assert_rows(find_near_duplicates(docs), brute_force(rows, 5))


def test_drop_near_duplicates_keeps_one_per_group_and_preserves_columns(spark):
    rows = [
        (3, random_text(90, 0)),
        (1, random_text(88, 0)),
        (2, random_text(90, 1)),
        (4, None),
        (None, random_text(90, 0)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df.select("doc_id", "text"), rows[1:])


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
