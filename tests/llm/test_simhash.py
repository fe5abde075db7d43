import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from rowtide.llm.gray_index import GrayIndex, gray_rank
from rowtide.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    TextGenerator,
    make_corpus,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_executed_plan


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))


def all_close_pairs(values, max_distance):
    return [
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_gray_rank_follows_gray_code_order(spark):
    ranks = [0, 1, 2, 3, 77, 2**63 - 1, 2**63, 2**64 - 1]
    codes = (
        np.array([rank ^ rank >> 1 for rank in ranks], np.uint64)
        .view(np.int64)
        .tolist()
    )
    actual = (
        spark.createDataFrame(codes, "long").select(gray_rank(col("value"))).collect()
    )
    assert [row[0] + 2**63 for row in actual] == ranks


@pytest.mark.parametrize(
    ("distance", "page_size"), [(3, 10_000), (3, 7), (0, 50), (6, 50)]
)
def test_index_components_match_brute_force(spark_at_scale, distance, page_size):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(100)]
    # Add a dense cluster sharing most bits, like near-duplicates, then chains of random bit flips.
    values += [values[0] ^ rng.getrandbits(22) << 5 for _ in range(200)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = np.unique(np.array(values, np.uint64)).view(np.int64).tolist()

    fingerprints_df = spark_at_scale.createDataFrame(values, "long").toDF("fingerprint")
    edges = GrayIndex(distance, page_size).links(fingerprints_df).collect()
    assert reference_components(values, edges) == reference_components(
        values, all_close_pairs(values, distance)
    )


def test_dense_cluster_produces_few_edges(spark):
    assert GrayIndex(3).links(spark.range(4096).toDF("fingerprint")).count() < 20 * 4096


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(spark_at_scale):
    words, rows = TextGenerator().words(3000), edge_case_rows()
    for n in range(100, 130):
        words[n * 20] = "edit"
        rows.append((n, " ".join(words)))
    rows += [(n, rows[0][1].upper()) for n in range(200, 230)]
    docs_df = with_conflicting_columns(make_corpus(spark_at_scale, rows))

    doc_hashes = [(row[0], reference_simhash(row[1])) for row in rows]
    fingerprints = {value for _, value in doc_hashes}
    groups = reference_components(fingerprints, all_close_pairs(fingerprints, 3))
    min_ids = {
        g: min(n for n, value in doc_hashes if value in g and n is not None)
        for g in groups
    }
    assert max(map(len, groups)) > 3
    assert to_multiset(near_duplicate_groups(docs_df)) == to_multiset(
        [
            (n, f"{value:016x}", min_ids[g])
            for n, value in doc_hashes
            for g in groups
            if value in g
        ]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == sorted(
        min_ids.values()
    )


def test_empty_corpus_returns_no_groups(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []


def test_dedup_tie_break_is_independent_of_input_order(spark_at_scale):
    rows = [(1, "the very same words", "north", source) for source in "cabd"]
    for input_rows in (rows, rows[::-1]):
        deduped_df = drop_near_duplicates(make_corpus(spark_at_scale, input_rows))
        assert deduped_df.collect() == [rows[1]]
        assert "Partial" in get_executed_plan(deduped_df)
