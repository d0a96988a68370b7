import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from balcao.llm.queries import simhash_groups
from balcao.llm.simhash import drop_near_duplicates, simhash
from balcao.llm.vantage import (
    IndexSizes,
    find_near_pairs,
    assign_shards,
    find_spanning_edges,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_edge_case_rows,
    generate_text,
    create_df_with_conflicting_columns,
    write_corpus,
)
from tests.support.frames import collect_multiset, create_df


def compute_reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 3, 1)) if words else ()
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + 4]).encode(), 42).intdigest()
        for n in shingle_starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.fixture(scope="module")
def points():
    """Return signed 64-bit fingerprints: random walks of 3-5 bit flips per step, plus one dense cluster."""
    rng = random.Random(0)
    fingerprints = {
        sum(1 << b for b in bit_pair) for bit_pair in combinations(range(18), 2)
    }
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(3, 5))
            )
            fingerprints.add(fingerprint)
    return sorted(
        fingerprint - 2**64 * (fingerprint >> 63) for fingerprint in fingerprints
    )


@pytest.mark.parametrize(
    "text", ["", " ", "One", "a B c", "a b c d", "É é x " * 9, generate_text(1)]
)
def test_simhash_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text) % 2**64 == compute_reference_simhash(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash("word " * 140_000) == simhash("word " * 4)


@pytest.mark.parametrize("sizes", [IndexSizes(leaf=4), IndexSizes(leaf=4, shard=40)])
def test_near_pairs_match_brute_force_regardless_of_shard_size(spark, points, sizes):
    expected = Counter(
        pair for pair in combinations(points, 2) if hamming_distance(*pair) <= 4
    )
    assert (
        collect_multiset(
            find_near_pairs(create_df(spark, "fingerprint long", zip(points)), 4, sizes)
        )
        == expected
    )


def test_each_fingerprint_belongs_to_one_bounded_shard_per_tree(spark, points):
    sharded_df = assign_shards(
        create_df(spark, "fingerprint long", zip(points)), 4, IndexSizes(shard=110)
    )
    members_df = sharded_df.filter("NOT visitor")
    assert collect_multiset(members_df, "fingerprint") == Counter(zip(points * 5))
    assert max(collect_multiset(members_df, "shard").values()) <= 110
    assert not sharded_df.filter("visitor").isEmpty()


def test_spanning_edges_preserve_components_with_fewer_edges(spark, points):
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    fingerprints_df = create_df(small_batch_session, "fingerprint long", zip(points))
    edges = collect_multiset(
        find_spanning_edges(fingerprints_df, 4, IndexSizes(leaf=4, shard=110))
    )
    near_pairs = [
        pair for pair in combinations(points, 2) if hamming_distance(*pair) <= 4
    ]
    assert find_connected_components(edges) == find_connected_components(near_pairs)
    assert len(edges) < 3 * len(points) < len(near_pairs) / 5


def test_group_id_is_min_doc_id_in_connected_component(spark_at_scale, tmp_path):
    words = generate_text("drifting", 400).split()
    rows = make_edge_case_rows(generate_text("copied"))
    for step in range(40):
        words[10 * step] = "edited"
        rows.append((100 - step, " ".join(words)))
    fingerprints = [(doc_id, compute_reference_simhash(text)) for doc_id, text in rows]
    components = find_connected_components(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if hamming_distance(a[1], b[1]) <= 4
    )
    assert any(
        hamming_distance(a[1], b[1]) > 4 for a in fingerprints for b in components[a]
    )

    source_dir = write_corpus(tmp_path, documents=(DOCUMENTS_SCHEMA, rows))
    assert collect_multiset(simhash_groups(spark_at_scale, source_dir)) == Counter(
        (
            doc_id,
            f"{fingerprint:016x}",
            min(n for n, _ in components[doc_id, fingerprint] if n is not None),
        )
        for doc_id, fingerprint in fingerprints
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows(generate_text("copied"))
    expected = {row for row in rows if row[0] not in (2, 3, None)}
    deduplicated_df = drop_near_duplicates(
        create_df_with_conflicting_columns(spark, rows)
    )
    assert collect_multiset(deduplicated_df) == collect_multiset(
        create_df_with_conflicting_columns(spark, expected)
    )
