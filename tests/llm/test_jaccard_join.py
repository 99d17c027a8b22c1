import math
import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from loglathe.llm import queries
from loglathe.llm.components import connected_components
from loglathe.llm.corpus import working_tables
from loglathe.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from loglathe.llm.token_groups import (
    TokenGroup,
    compute_prefix_bounds,
    find_links_between,
)
from loglathe.llm.workers import map_partitions
from loglathe.queries.definitions import load_sql_definition
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import (
    assert_same_table,
    collect_multiset,
    data_folder,
    run_sql,
    collect_tuples,
)


def brute_force_jaccard_join(rows, width, percent):
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        } - {()}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    neighbours = [
        {
            i
            for i, right in enumerate(shingle_sets)
            if left and 100 * len(left & right) >= percent * len(left | right)
        }
        for left in shingle_sets
    ]
    expected = Counter()
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while (
            frontier := set().union(*(neighbours[member] for member in component))
            - component
        ):
            component |= frontier
        component_id = min(
            {rows[member][0] for member in component} - {None}, default=None
        )
        expected[
            doc_id, len(shingle_sets[i]), component_id, len(neighbours[i] - {i})
        ] += 1
    return expected


def make_overlapping_rows():
    """Build rows with variants near the threshold, a transitive chain, duplicates, boilerplate and exact ties."""
    rng = random.Random(1)
    base_words = generate_prose("base", 110).split()
    chain_words = generate_prose("ribbon", 200).split()
    texts = [
        " ".join(
            f"x{rng.randrange(3)}" if rng.random() < 0.015 else word
            for word in base_words
        )
        for _ in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 5)]
    texts += [
        f"{generate_prose(i, i)} {generate_prose('footer', 40)}" for i in range(30)
    ]
    texts += [generate_prose("tie", n_words) for n_words in (12, 14, 17)] + [
        "Two words",
        "two  WORDS\n",
        "Éa",
        "éa",
        "two",
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, start=10), *EDGE_CASE_ROWS, (None, texts[0])]


@pytest.mark.parametrize("width, percent, group_members", [(5, 80, 7), (2, 55, 512)])
def test_clusters_and_link_counts_match_brute_force(
    spark, width, percent, group_members
):
    rows = make_overlapping_rows()
    docs = with_clashing_columns(documents(spark, rows))
    result = cluster_by_jaccard(docs, width, percent, group_members, count_links=True)
    assert collect_multiset(result) == brute_force_jaccard_join(rows, width, percent)


def generate_near_duplicates(count, most_edits):
    rng = random.Random(3)
    base_words = generate_prose("form letter", 120).split()
    for i in range(count):
        edit_positions = rng.sample(range(len(base_words)), rng.randint(1, most_edits))
        yield " ".join(
            f"edit{i}" if position in edit_positions else word
            for position, word in enumerate(base_words)
        )


def test_clique_with_outliers_matches_brute_force(spark):
    texts = list(generate_near_duplicates(150, most_edits=4))
    rows = list(enumerate(texts + texts[:9]))
    result = cluster_by_jaccard(
        documents(spark, rows), group_members=8, count_links=True
    )
    assert collect_multiset(result) == brute_force_jaccard_join(rows, 5, 80)


@pytest.fixture
def meetings():
    """Count the join's group comparisons, both `within` one group and `between` two groups."""
    counts = Counter()

    def spy_map_partitions(pairs, *args):
        counts.update(
            kind
            for kind, in collect_tuples(
                pairs, "if(queries = content, 'within', 'between')"
            )
        )
        return map_partitions(pairs, *args)

    with patch("loglathe.llm.jaccard_join.map_partitions", spy_map_partitions):
        yield counts


def test_clique_needs_no_group_comparisons(spark, meetings):
    docs = documents(spark, enumerate(generate_near_duplicates(400, most_edits=1)))
    result = cluster_by_jaccard(docs, group_members=8, count_links=True)
    assert not meetings and collect_multiset(result, "component_id", "n_links") == {
        (0, 399): 400
    }


def test_drops_near_duplicates_of_one_document_without_group_comparisons(
    spark, meetings
):
    texts = [
        *generate_near_duplicates(400, most_edits=2),
        generate_prose("form letter", 120),
    ]
    deduplicated = drop_near_duplicates(
        documents(spark, enumerate(texts)), group_members=8
    )
    assert not meetings and collect_tuples(deduplicated, "doc_id") == [(0,)]


def test_sparse_cluster_prunes_most_group_comparisons_and_preserves_components(
    spark, meetings
):
    # A template with five placeholders. Two variants link if they differ in at most two; rare values produce outliers.
    rng = random.Random(5)
    template = generate_prose("form", 120).split()
    variants = np.array(
        [rng.choices(range(20), [30] * 8 + [1] * 12, k=5) for _ in range(5000)]
    )
    texts = [
        " ".join(
            f"v{row[i // 20 - 1]}" if i and i % 20 == 0 else word
            for i, word in enumerate(template)
        )
        for row in variants
    ]
    neighbours = [
        np.flatnonzero((variants != row).sum(axis=1) <= 2) for row in variants
    ]
    labels, previous_labels = np.arange(len(variants)), None
    while not np.array_equal(labels, previous_labels):
        labels, previous_labels = (
            np.array([labels[indices].min() for indices in neighbours]),
            labels,
        )
    result = cluster_by_jaccard(documents(spark, enumerate(texts)), group_members=64)
    assert (
        dict(collect_tuples(result, "doc_id", "component_id"))
        == dict(enumerate(labels))
        and len(set(labels)) > 1
    )
    assert meetings["between"] < math.comb(len(set(texts)) // 64, 2) / 3


def test_shared_passage_below_threshold_needs_no_cross_group_comparisons(
    spark, meetings
):
    passage = generate_prose("terms of use", 88)
    texts = [
        " ".join([passage, *(f"own{i}x{position}" for position in range(16))])
        for i in range(200)
    ]
    result = cluster_by_jaccard(
        documents(spark, enumerate(texts)), group_members=8, count_links=True
    )
    assert set(meetings) == {"within"} and collect_multiset(
        result, "component_id = doc_id", "n_links"
    ) == {(True, 0): 200}


@pytest.mark.parametrize("width, percent", [(5, 80), (3, 90)])
def test_dedup_keeps_lowest_id_of_each_brute_force_cluster(spark, width, percent):
    texts = [text for _, text in make_overlapping_rows()] + list(
        generate_near_duplicates(150, most_edits=6)
    )
    rows = list(enumerate(texts))
    deduplicated = drop_near_duplicates(
        documents(spark, rows), width, percent, group_members=7
    )
    assert collect_multiset(deduplicated, "doc_id") == {
        (component_id,): 1
        for _, _, component_id, _ in brute_force_jaccard_join(rows, width, percent)
    }


def test_similar_sets_satisfy_prefix_bounds_at_first_shared_token():
    def get_size_bounds(tokens, percent):
        prefix_length = len(tokens) - (len(tokens) * percent + 99) // 100 + 1
        prefix_tokens, _, max_sizes = compute_prefix_bounds(
            [np.array(sorted(tokens))],
            np.array([len(tokens)]),
            np.array([prefix_length]),
            percent,
        )
        return dict(zip(prefix_tokens, max_sizes))

    rng, n_matches = random.Random(4), 0
    for _ in range(5000):
        percent = rng.choice([50, 75, 80, 100])
        left, right = (set(rng.sample(range(12), rng.randint(1, 12))) for _ in range(2))
        if 100 * len(left & right) >= percent * len(left | right):
            first_shared = min(left & right)
            n_matches = n_matches + 1
            assert get_size_bounds(left, percent)[first_shared] >= len(
                right
            ) and get_size_bounds(right, percent)[first_shared] >= len(left)
    assert n_matches > 300


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    sql = load_sql_definition("near_duplicate_classes", queries.SQL_FOLDER)
    assert_same_table(
        queries.near_duplicate_classes(spark, data_dir).toArrow(),
        run_sql(sql, data_dir),
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    near_duplicates = [
        (None, generate_prose(1)),
        (8, generate_prose(1, 61)),
        (7, generate_prose(1, 62)),
    ]
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + near_duplicates))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id in (1, 2, 3, 4, 4, None, -5, 7)
    )


def test_empty_table(spark):
    assert cluster_by_jaccard(documents(spark, [])).count() == 0


def test_incidence_matrix_is_skipped_when_bounds_rule_out_links():
    def make_group(set_id, tokens):
        return TokenGroup.of([set_id], [1], [len(tokens)], [np.array(tokens)])

    with patch.object(TokenGroup, "incidence", side_effect=AssertionError):
        assert not len(
            find_links_between(
                make_group(1, range(10)), make_group(2, range(3, 13)), 80
            )
        )
    assert find_links_between(
        make_group(1, range(10)), make_group(2, range(8)), 80
    ).tolist() == [[1, 1, 1], [2, 1, 1]]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    with working_tables(spark) as store:
        roots = dict(
            collect_tuples(
                connected_components(
                    spark.createDataFrame(edges, "a long, b long"), store
                )
            )
        )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
