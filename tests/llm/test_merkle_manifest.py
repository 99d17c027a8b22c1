from collections import Counter

import pytest
from pyspark.sql.functions import col

from loglathe.llm.merkle_manifest import MerkleManifest, TreeLayout, is_valid_proof
from loglathe.llm.midstates import Parent
from tests.llm.corpus import EDGE_CASE_ROWS, generate_prose, with_clashing_columns
from tests.llm.hash_trees import (
    digest,
    build_manifest_entries,
    leaf_of,
    verify_altered_rows,
)
from tests.support import collect_multiset, collect_tuples

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"

# Shard sizes near the boundaries where a level or tile is added. The last two keys sort differently in UTF-8 and UTF-16.
SHARD_SIZES = {
    None: 3,
    "": 1,
    "B": 8,
    "a": 9,
    "c": 64,
    "d": 65,
    "e": 2,
    "f": 530,
    "￮": 4,
    "\U0001f600": 17,
}


def make_sharded_rows():
    langs = [lang for lang, size in SHARD_SIZES.items() for _ in range(size)]
    rows = [
        (7919 * i % 1009 + 10, "web", lang, i, generate_prose(i, 3))
        for i, lang in enumerate(langs)
    ]
    return rows + [(doc_id, None, "odd", None, text) for doc_id, text in EDGE_CASE_ROWS]


def altered(row):
    """Simulate tampering by modifying the text if the document id is a multiple of five."""
    return (*row[:4], f"{row[4]}!") if row[0] is not None and row[0] % 5 == 0 else row


@pytest.mark.parametrize("arity, tile_levels", [(8, 3), (3, 2)])
def test_roots_proofs_and_verification_match_reference_tree(
    spark, tmp_path, arity, tile_levels
):
    rows = make_sharded_rows()
    manifest = MerkleManifest(spark, str(tmp_path))
    root, entries = build_manifest_entries(rows, arity)
    docs = with_clashing_columns(spark.createDataFrame(rows, SCHEMA)).selectExpr(
        "*", "1 AS digest", "2 AS index"
    )
    assert (
        manifest.write(docs, TreeLayout(arity=arity, tile_levels=tile_levels))
        == manifest.root
        == root
    )
    assert collect_multiset(manifest.proofs()) == Counter(
        (row[0], leaf_of(row), *rest) for row, *rest in entries
    )
    tampered_docs = with_clashing_columns(
        spark.createDataFrame(map(altered, rows), SCHEMA)
    )
    assert collect_multiset(manifest.verify(tampered_docs)) == Counter(
        verify_altered_rows(rows, altered, arity)
    )


def test_single_leaf_is_root_and_missing_and_added_rows_are_detected(spark, tmp_path):
    row = (1, "web", "en", 2, "hi")
    manifest = MerkleManifest(spark, str(tmp_path))
    docs = spark.createDataFrame([row], SCHEMA)
    unlisted_docs = spark.createDataFrame([(2, *row[1:])], SCHEMA)
    assert manifest.write(docs) == leaf_of(row)
    assert collect_tuples(manifest.verify(docs), "proof_sha256", "verified") == [
        (digest([]), True)
    ]
    assert collect_tuples(
        manifest.verify(unlisted_docs), "doc_id", "folded_root", "verified"
    ) == [(1, None, False)]
    assert collect_tuples(manifest.unlisted(docs.union(unlisted_docs)), "doc_id") == [
        (2,)
    ]
    with pytest.raises(FileExistsError):
        manifest.write(unlisted_docs)


def test_validates_inclusion_proofs_without_manifest(spark):
    root, entries = build_manifest_entries(make_sharded_rows())
    cases = [(*altered(row), proof, altered(row) == row) for row, _, proof in entries]
    row, _, ((slot, siblings), *upper_levels) = entries[100]
    # Synthetic forged proofs.
    invalid_levels = [
        (-1, siblings),
        (99, siblings),
        (None, siblings),
        (slot, None),
        (slot, (*siblings, None)),
        None,
    ]
    forged_proofs = [
        None,
        [],
        upper_levels,
        entries[101][2],
        *([level, *upper_levels] for level in invalid_levels),
    ]
    cases += [(*row, proof, False) for proof in forged_proofs]
    schema = f"{SCHEMA}, proof array<struct<slot: int, siblings: array<string>>>, expected boolean"
    docs = with_clashing_columns(spark.createDataFrame(cases, schema))
    result = docs.select(
        "expected",
        is_valid_proof(col("proof"), root),
        is_valid_proof(col("proof"), None),
    )
    assert set(collect_multiset(result)) == {(True, True, False), (False, False, False)}


def test_changes_between_releases_match_row_level_diff(spark, tmp_path):
    old_rows = make_sharded_rows()
    new_rows = [
        altered(row) if row[2] == "f" else row for row in old_rows if row[2] != "d"
    ]
    new_rows += [
        old_rows[0],
        (None, None, None, None, None),
        (5000, "web", "new", 0, ""),
    ]
    releases = [MerkleManifest(spark, f"{tmp_path}/{name}") for name in ("old", "new")]
    for manifest, rows in zip(releases, (old_rows, new_rows)):
        manifest.write(spark.createDataFrame(rows, SCHEMA))
    added = Counter(
        row[0] for row in (Counter(new_rows) - Counter(old_rows)).elements()
    )
    removed = Counter(
        row[0] for row in (Counter(old_rows) - Counter(new_rows)).elements()
    )
    change_types = dict.fromkeys(added, "added") | dict.fromkeys(removed, "removed")
    change_types |= dict.fromkeys(added & removed, "changed")
    expected = Counter(
        (doc_id, added[doc_id], removed[doc_id], change_type)
        for doc_id, change_type in change_types.items()
    )
    assert (
        collect_multiset(releases[1].changes_since(releases[0])) == expected
        and len(set(change_types.values())) == 3
    )
    assert (
        collect_multiset(
            releases[0].changes_in(
                with_clashing_columns(spark.createDataFrame(new_rows, SCHEMA))
            )
        )
        == expected
    )


def test_partial_proofs_and_verification_read_only_relevant_tiles(spark, tmp_path):
    rows = make_sharded_rows()
    manifest = MerkleManifest(spark, str(tmp_path))
    manifest.write(spark.createDataFrame(rows, SCHEMA), TreeLayout(tile_levels=2))
    ids = {
        None,
        4,
        next(row[0] for row in rows if row[2] == "f" and altered(row) != row),
    }
    subset_rows = [
        *(altered(row) for row in rows if row[0] in ids),
        (9999, None, None, None, None),
    ]
    subset_df = spark.createDataFrame(subset_rows, SCHEMA).selectExpr(
        "*", "false AS wanted", "1 AS tile"
    )
    expected_proofs = Counter(
        (row[0], leaf_of(row), *rest)
        for row, *rest in build_manifest_entries(rows)[1]
        if row[0] in ids
    )
    assert collect_multiset(manifest.proofs(among=subset_df)) == expected_proofs
    expected_results = Counter(
        result for result in verify_altered_rows(rows, altered, 8) if result[0] in ids
    )
    assert (
        collect_multiset(manifest.verify(subset_df, partial=True)) == expected_results
    )
    assert manifest._entries_around(subset_df).count() <= 64 + len(EDGE_CASE_ROWS)
    assert manifest.proofs(among=subset_df.limit(0)).count() == 0


def test_parent_digest_does_not_rehash_left_siblings():
    children = [digest([letter]) for letter in "abcde"]
    parent = Parent(children)
    parent.children[:3] = [None] * 3
    assert parent.digest_with(3, digest(["x"])) == digest(
        [*children[:3], digest(["x"]), children[4]]
    )


def test_empty_table(spark, tmp_path):
    empty_df = spark.createDataFrame([], SCHEMA)
    manifest = MerkleManifest(spark, str(tmp_path))
    assert manifest.write(empty_df) is None and manifest.verify(empty_df).count() == 0
    assert (
        manifest.changes_since(manifest).count()
        == manifest.changes_in(empty_df).count()
        == 0
    )
