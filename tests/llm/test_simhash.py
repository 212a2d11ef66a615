import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from patientflow.llm.queries import near_duplicate_report
from patientflow.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    group_near_duplicates,
)
from patientflow.operators.rows import create_local_df
from tests.llm.support import make_documents, generate_text, run_sql
from tests.support import collect_sorted_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    bit_strings = [f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


@pytest.mark.parametrize(
    ("most_bits", "most_per_block"), [(3, 1_000), (3, 60), (1, 20), (0, 20)]
)
def test_connected_components_match_all_pairs_comparison(
    spark, most_bits, most_per_block
):
    rng = random.Random(most_bits)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    signed_fingerprints = {value - 2**63 for value in fingerprints}
    fingerprints_df = create_local_df(
        spark, zip(signed_fingerprints), "fingerprint long"
    )
    similar_pairs = (
        pair
        for pair in combinations(signed_fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= most_bits
    )
    edges = collect_sorted_rows(
        link_fingerprints(fingerprints_df, most_bits, most_per_block=most_per_block)
    )
    assert reference_components(signed_fingerprints, edges) == reference_components(
        signed_fingerprints, similar_pairs
    )


def test_dense_cluster_is_connected_with_few_edges_per_node(spark):
    edges = collect_sorted_rows(
        link_fingerprints(spark.range(4096).toDF("fingerprint"), 3)
    )
    assert len(edges) <= 4 * 4096
    assert set(reference_components(range(4096), edges).values()) == {0}


def test_handles_edge_case_rows(spark):
    text = generate_text(random.Random(0), 100_000)
    rows = [
        (9, None),
        (8, ""),
        (7, "\n"),
        (6, "Two  WORDS"),
        (5, "two words"),
        (None, "two words"),
        (None, "no id"),
    ]
    rows += [
        (4, text),
        (3, text + " more"),
        (2, "repeated row"),
        (2, "repeated row"),
        (1, "one id"),
        (1, "É other"),
    ]
    docs_df = make_documents(spark, rows)
    actual = group_near_duplicates(docs_df).collect()
    assert sorted(row.fingerprint % 2**64 for row in actual) == sorted(
        reference_simhash(text) for _, text in rows
    )
    assert {(row.doc_id, row.component_id) for row in actual} == {
        *(
            (9, 7),
            (8, 7),
            (7, 7),
            (6, 5),
            (5, 5),
            (None, 5),
            (None, None),
            (4, 3),
            (3, 3),
            (2, 2),
            (1, 1),
        )
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (1,),
        (1,),
        (2,),
        (3,),
        (5,),
        (7,),
        (None,),
    ]


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_documents(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_report_matches_reference_on_sample_data(spark, sample_tables):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in run_sql(sample_tables, "SELECT doc_id, text FROM documents")
    }
    component_ids = reference_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ),
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert collect_sorted_rows(near_duplicate_report(spark, sample_tables)) == expected
