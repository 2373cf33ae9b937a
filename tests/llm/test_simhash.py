import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from placelink.llm import bktree, jobs
from placelink.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
    spanning_links,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    with_extra_columns,
)
from tests.support import rows, session_setting


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        )
        or "0",
        2,
    )


def partition(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def generate_clustered_fingerprints(count):
    """Generate fingerprints by flipping a few random bits at a time, so many pairs fall just inside or outside the radius."""
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def test_bktree_search_finds_all_matches_and_prunes_most_nodes(monkeypatch):
    fingerprints = generate_clustered_fingerprints(1500)
    roots = np.zeros(len(fingerprints), np.int64)
    parents = bktree.build_trees(fingerprints, roots)
    edges = list(
        zip(parents[1:], bktree.hamming(fingerprints, fingerprints[parents])[1:])
    )
    assert len(set(edges)) == len(edges)

    visit_counts = []
    original_hamming = bktree.hamming
    monkeypatch.setattr(
        bktree,
        "hamming",
        lambda left, right: visit_counts.append(len(left))
        or original_hamming(left, right),
    )
    monkeypatch.setattr(bktree, "_STEP_VISITS", 1000)
    actual = [
        pair
        for batch in bktree.search(fingerprints, parents, fingerprints, roots, 3)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == find_pairs_within_radius(
        dict(enumerate(fingerprints.tolist())), 3
    )
    assert sum(visit_counts) < len(fingerprints) ** 2 / 4


@pytest.mark.parametrize(
    ("radius", "tree_size", "broadcast"),
    [(3, 4096, "10m"), (3, 16, "-1"), (1, 16, "10m")],
)
def test_spanning_links_yield_same_components_as_all_pairs(
    spark, table, radius, tree_size, broadcast
):
    fingerprints = generate_clustered_fingerprints(800).tolist()
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast):
        links = rows(
            spanning_links(
                table("fingerprint long", zip(fingerprints)), radius, tree_size
            )
        )
    assert partition(fingerprints, links) == partition(
        fingerprints,
        find_pairs_within_radius(dict(zip(fingerprints, fingerprints)), radius),
    )


def test_simhash_matches_reference_implementation(docs_of):
    texts = [
        None,
        "",
        " \t\r\n",
        "One",
        "one\x0bTWO",
        "É é\xa0x \x1c y",
        "a b c d",
        "a a a a a b",
        generate_text(0, 50_000),
    ]
    actual = dict(docs_of(texts).select("doc_id", simhash(F.col("text"))).collect())
    assert [actual[doc_id] % 2**64 for doc_id in range(len(texts))] == [
        reference_simhash(text) for text in texts
    ]


def test_job_matches_brute_force(spark, sample_docs, tmp_path):
    suffixed_df = sample_docs.withColumns(
        {"doc_id": -1 - F.col("doc_id"), "text": F.expr("text || ' and so on'")}
    )
    docs_df = sample_docs.union(suffixed_df)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    fingerprints = {
        row.doc_id: reference_simhash(row.text) for row in docs_df.collect()
    }
    component_ids = partition(fingerprints, find_pairs_within_radius(fingerprints, 3))
    assert (
        len(set(component_ids.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert rows(jobs.simhash_components(spark, str(tmp_path))) == rows(expected)


def test_keeps_one_document_per_group_with_null_and_duplicate_rows(docs_of):
    long_text = generate_text(1, 3000)
    duplicate_text = generate_text(2, 50)
    unique_text = generate_text(3, 50)
    edge_cases = [
        (5, long_text),
        (4, f"{long_text} more"),
        (None, long_text),
        (2, None),
        (1, ""),
        (7, duplicate_text),
        (7, duplicate_text),
        (None, unique_text),
    ]
    docs_df = with_extra_columns(docs_of(edge_cases), "fingerprint", "leads")
    groups_df = near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert rows(groups_df) == rows(
        [(5, 4), (4, 4), (None, 4), (2, 1), (1, 1), (7, 7), (7, 7), (None, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df.select("doc_id", "text")) == rows(
        [(4, f"{long_text} more"), (1, ""), (7, duplicate_text), (None, unique_text)]
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input(docs_of):
    assert drop_near_duplicates(docs_of([])).count() == 0
