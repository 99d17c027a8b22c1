"""A Merkle tree manifest that commits to a corpus with one root digest and provides per-document inclusion proofs.

Each document is a leaf. The leaves of a shard, such as a language, form a hash tree with a subroot, and the
subroots form a top-level tree with the root. Trees are split into tiles of a few levels, each processed by one
task, so shards of any size are distributed. Tile roots are aggregated bottom-up, tier by tier, and each tile's
path to the root is then propagated top-down.

To verify, a task rebuilds its tile with parent nodes that cache the SHA-256 midstate before each child. Recomputing
the root from a leaf resumes that state at each level, hashing only the replacement and its right siblings.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_insert,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    forall,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from loglathe.functions.sql import identifier
from loglathe.llm.corpus import Store, make_temp_column_name, working_tables
from loglathe.llm.midstates import (
    Parent,
    Path,
    Subtree,
    compute_root_digest,
    compute_proof_digest,
)
from loglathe.llm.workers import to_column_batches, map_partitions
from loglathe.plans.joins import broadcast_if_small
from loglathe.plans.lineage import materialize
from loglathe.plans.parallelism import spread
from loglathe.storage import Location

_TILE_KEY = ["tree", "tile"]
_PATH_TYPE = "array<struct<slot: int, children: array<string>>>"
_PROOF_TYPE = "array<struct<slot: int, siblings: array<string>>>"
_ROWS_PER_BATCH = 1024
# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_SERIAL_BITS = 33


@dataclass(frozen=True)
class TreeLayout:
    """Configuration for leaf hashing and tree shape.

    A leaf is the digest of the concatenated `fields`, each encoded as `-` if null, and otherwise as its UTF-8 byte
    length, a colon and its text. A parent is the digest of up to `arity` consecutive digests. `tile_levels` sets
    the size of a task's unit of work, and has no effect on any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    shard_by: str = "lang"
    arity: int = 8
    tile_levels: int = 3

    def __post_init__(self):
        if self.arity < 2 or self.tile_levels < 1 or not self.fields:
            raise ValueError(
                "a tree needs fields, an arity of at least 2 and tiles of at least one level"
            )

    @property
    def tile_nodes(self) -> int:
        return self.arity**self.tile_levels

    def leaf(self) -> Column:
        values = (col(identifier(name)).cast("string") for name in self.fields)
        length_prefixed = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(
            concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256
        )

    def subtree(self, tile: dict) -> Subtree:
        """Build the subtree for a `_group_into_tiles` row. A single-tile tree stops once one node remains."""
        height = sum(
            self.arity**level < tile["width"] for level in range(self.tile_levels)
        )
        return Subtree([node["digest"] for node in tile["nodes"]], self.arity, height)


@dataclass(frozen=True)
class MerkleManifest:
    """A manifest stored in `folder`. It contains digests and ids, but no document text."""

    spark: SparkSession
    folder: str

    def write(self, docs: DataFrame, layout: TreeLayout = TreeLayout()) -> str | None:
        """Write a manifest for all rows of `docs` and return the root digest.

        Leaves are sorted by `doc_id` (nulls last), then by digest. Shards are sorted bytewise (null first). A single
        leaf is its shard's subroot, and a single subroot is the root. Duplicate rows get separate leaves, and texts
        are hashed without truncation. Columns not in `layout` are ignored. Empty input produces a manifest with no
        entries or root. The write is atomic and never overwrites an existing manifest.
        """
        if self._location.exists():
            raise FileExistsError(f"{self.folder} holds a manifest already")
        shard = col(identifier(layout.shard_by)).cast("string")
        leaves = docs.select(col("doc_id").cast("long"), shard, layout.leaf()).toDF(
            "doc_id", "shard", "digest"
        )
        with working_tables(self.spark) as store, Location(
            self.spark, self.folder
        ).staging() as staging_dir:
            entries, shards = _index_leaves(store(leaves), store)
            entries.write.parquet((staging_dir / "entries").path)
            root, branches = _compute_root_and_tile_paths(
                self.spark.read.parquet((staging_dir / "entries").path),
                shards,
                layout,
                store,
            )
            branches.write.parquet((staging_dir / "branches").path)
            (staging_dir / "header.json").write_text(
                json.dumps({"root": root, "layout": asdict(layout)})
            )
            staging_dir.publish_as(self._location)
        return root

    @property
    def root(self) -> str | None:
        return self._header["root"]

    @property
    def layout(self) -> TreeLayout:
        return TreeLayout(**self._header["layout"])

    def proofs(self, among: DataFrame | None = None) -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot` and a leaf-to-root inclusion `proof` for each entry.

        For each level, a proof holds the node's `slot` in its parent and the sibling digests from left to right.
        If `among` is given, only entries matching its `doc_id`s (null-safe) get proofs, using only their tiles.
        """
        layout = self.layout

        def generate_proofs(tile: dict) -> Iterator[tuple]:
            for node, path in _iter_requested_paths(tile, layout):
                proof = [(slot, parent.siblings(slot)) for parent, slot in path]
                yield node["doc_id"], node["digest"], tile["subroot"], proof

        schema = f"doc_id long, leaf string, subroot string, proof {_PROOF_TYPE}"
        return _map_tiles(
            self._leaf_tiles(self._entries_around(among), "doc_id"),
            generate_proofs,
            schema,
        )

    def verify(self, docs: DataFrame, partial: bool = False) -> DataFrame:
        """Verify `docs` against the manifest.

        Returns `doc_id`, `leaf`, `subroot`, `root`, `proof_sha256`, `folded_root` and `verified` for each entry.
        `folded_root` is the root recomputed from the document in `docs`, and `verified` is true if it equals `root`.
        `proof_sha256` is the digest of all siblings in the entry's proof.

        Each entry is matched by id to its unchanged row if there is one, otherwise to the row with the smallest
        digest. If no row matches, `folded_root` is null. One row verifies all of its duplicate entries; use
        `changes_in` to compare duplicate counts and `unlisted` to find added rows. With `partial`, only entries
        whose ids appear in `docs` are checked, so no other tiles are shuffled or rebuilt.
        """
        layout = self.layout

        def verify_tile(tile: dict) -> Iterator[tuple]:
            for node, path in _iter_requested_paths(tile, layout):
                recomputed_root = node["presented"] and compute_root_digest(
                    node["presented"], path
                )
                yield node["doc_id"], node["digest"], tile[
                    "subroot"
                ], compute_proof_digest(path), recomputed_root

        doc_digests = docs.select(col("doc_id").cast("long"), layout.leaf()).toDF(
            "row_id", "unchanged"
        )
        doc_digests = materialize(doc_digests.distinct())
        fallback_digests = (
            doc_digests.groupBy("row_id")
            .agg(F.min("unchanged"))
            .toDF("namesake_id", "namesake")
        )
        entries = (
            self._entries_around(
                doc_digests.selectExpr("row_id AS doc_id") if partial else None
            )
            .join(doc_digests, expr("digest = unchanged AND doc_id <=> row_id"), "left")
            .join(materialize(fallback_digests), expr("doc_id <=> namesake_id"), "left")
            .withColumn("presented", coalesce("unchanged", "namesake"))
        )
        schema = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"
        root = lit(self.root).cast("string")
        return _map_tiles(
            self._leaf_tiles(entries, "doc_id", "presented"), verify_tile, schema
        ).select(
            "doc_id",
            "leaf",
            "subroot",
            root.alias("root"),
            "proof_sha256",
            "folded_root",
            col("folded_root").eqNullSafe(root).alias("verified"),
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Filter `docs` to new or modified rows, whose digests are not in the manifest."""
        digest_col = make_temp_column_name()
        manifest_digests = (
            self._read("entries").select(col("digest").alias(digest_col)).distinct()
        )
        return docs.join(
            manifest_digests, self.layout.leaf() == col(digest_col), "left_anti"
        )

    def changes_since(self, previous: "MerkleManifest") -> DataFrame:
        """Return `n_added`, `n_removed` and the `change` type for each `doc_id` that differs from `previous`.

        The type is `added`, `removed`, or `changed` if the id has both. Duplicate rows are counted individually, and
        null ids form one group. No text is read, and entries in shards with an unchanged subroot are not shuffled.
        """
        if list(self.layout.fields) != list(previous.layout.fields):
            raise ValueError("the leaves of the two manifests cover different fields")
        return _changes(
            self._entries_outside(previous), previous._entries_outside(self)
        )

    def changes_in(self, docs: DataFrame) -> DataFrame:
        """Diff `docs` against this manifest as in `changes_since`, including changes in duplicate counts."""
        leaves = docs.select(col("doc_id").cast("long"), self.layout.leaf()).toDF(
            "doc_id", "digest"
        )
        return _changes(leaves, self._read("entries").select("doc_id", "digest"))

    def _entries_around(self, doc_ids: DataFrame | None) -> DataFrame:
        """Return all entries in tiles containing `doc_ids`, flagging matches as `wanted`. None matches every entry."""
        entries = self._read("entries")
        if doc_ids is None:
            return entries.withColumn("wanted", lit(True))
        requested_ids = doc_ids.select(
            col("doc_id").cast("long").alias("asked"), lit(True).alias("wanted")
        ).distinct()
        flagged_entries = entries.join(
            broadcast_if_small(requested_ids), expr("doc_id <=> asked"), "left"
        )
        flagged_entries = flagged_entries.withColumn(
            "tile", expr(f"index div {self.layout.tile_nodes}")
        )
        tiles = broadcast_if_small(
            flagged_entries.filter("wanted").select(*_TILE_KEY).distinct()
        )
        return flagged_entries.join(tiles, _TILE_KEY, "left_semi").select(
            *entries.columns, "wanted"
        )

    def _entries_outside(self, other: "MerkleManifest") -> DataFrame:
        """Return `doc_id` and `digest` for entries in shards whose subroot is not in `other`."""
        subroots, other_subroots = (
            manifest._read("branches").filter("tile = 0").select("tree", "subroot")
            for manifest in (self, other)
        )
        changed_shards = broadcast_if_small(
            subroots.join(other_subroots, "subroot", "left_anti").select("tree")
        )
        return (
            self._read("entries")
            .join(changed_shards, "tree", "left_semi")
            .select("doc_id", "digest")
        )

    @property
    def _location(self) -> Location:
        return Location(self.spark, self.folder) / "manifest"

    @property
    def _header(self) -> dict:
        return json.loads((self._location / "header.json").read_text())

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet((self._location / name).path)

    def _leaf_tiles(self, entries: DataFrame, *extra_cols: str) -> DataFrame:
        return _group_into_tiles(entries, self.layout, "wanted", *extra_cols).join(
            self._read("branches"), _TILE_KEY
        )


def is_valid_proof(
    proof: Column, root: str | None, layout: TreeLayout = TreeLayout()
) -> Column:
    """Check that a `proof` from `MerkleManifest.proofs` links the row's fields to the published `root`.

    This verifies a subset of a corpus from its proofs, without the manifest, in one pass with no shuffle.
    Evaluates to false if the proof is null, malformed or for another document, or if `root` is None.
    """

    def compute_parent_digest(digest: Column, level: Column) -> Column:
        n_siblings = array_size(level.siblings)
        siblings_valid = forall(
            level.siblings, lambda sibling: sibling.rlike(r"\A[0-9a-f]{64}\z")
        )
        children = array_insert(level.siblings, level.slot + 1, digest)
        is_valid = (
            level.slot.between(0, n_siblings)
            & (n_siblings < layout.arity)
            & siblings_valid
            & digest.isNotNull()
        )
        return when(is_valid, sha2(array_join(children, ""), 256))

    return coalesce(
        aggregate(proof, layout.leaf(), compute_parent_digest) == lit(root), lit(False)
    )


def _changes(new_leaves: DataFrame, old_leaves: DataFrame) -> DataFrame:
    """Count the net added and removed leaves for each `doc_id` and classify the change."""
    change_type = "CASE WHEN n_removed = 0 THEN 'added' WHEN n_added = 0 THEN 'removed' ELSE 'changed' END"
    return (
        new_leaves.withColumn("copies", lit(1))
        .union(old_leaves.withColumn("copies", lit(-1)))
        .groupBy("doc_id", "digest")
        .agg(F.sum("copies").alias("net"))
        .filter("net != 0")
        .groupBy("doc_id")
        .agg(
            expr("sum(greatest(net, 0)) AS n_added"),
            expr("sum(greatest(-net, 0)) AS n_removed"),
        )
        .withColumn("change", expr(change_type))
    )


def _index_leaves(leaves: DataFrame, store: Store) -> tuple[DataFrame, DataFrame]:
    """Return (entries, shards), adding each leaf's shard number (`tree`), shard size (`width`) and `index` in it."""
    sorted_leaves = _numbered(
        leaves, "position", ["shard", col("doc_id").asc_nulls_last(), "digest"], store
    )
    shard_ranges = (
        sorted_leaves.groupBy("shard")
        .agg(F.min("position"), count("*"))
        .toDF("name", "start", "width")
    )
    shards = _numbered(store(shard_ranges), "tree", ["start"], store)
    entries = sorted_leaves.join(broadcast_if_small(shards), expr("shard <=> name"))
    return (
        entries.selectExpr(
            "doc_id", "shard", "digest", "tree", "width", "position - start AS index"
        ),
        shards,
    )


def _numbered(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str], store: Store
) -> DataFrame:
    """Add a zero-based global row number. Range partitions are stored so a retry cannot resample their boundaries."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = store(
        sorted_df.withColumns(
            {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    partition_sizes = dict(sorted_df.groupBy("part").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(part, 0)
            for part in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    row_number = get(lit(list(offsets)), "part") + col("serial") % 2**_SERIAL_BITS
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def _compute_root_and_tile_paths(
    leaves: DataFrame, shards: DataFrame, layout: TreeLayout, store: Store
) -> tuple[str | None, DataFrame]:
    """Return the root digest and, for each leaf tile, its `subroot` and the `path` from the tile to the root."""
    n_shards, max_width = shards.selectExpr(
        "count(*)", "coalesce(max(width), 0)"
    ).first()
    shard_tiers = _build_tiers(leaves, max_width, layout, store)
    subroots = shard_tiers[-1]
    upper_leaves = subroots.selectExpr(
        "0L AS tree", f"{n_shards}L AS width", "tree AS index", "digest"
    )
    upper_tiers = _build_tiers(upper_leaves, n_shards, layout, store)
    root_path = upper_tiers[-1].selectExpr(
        "tree", "index AS tile", f"CAST(array() AS {_PATH_TYPE}) AS path"
    )
    subroot_paths = _propagate_paths_down(
        upper_tiers[:-1], root_path, layout
    ).selectExpr("tile AS tree", "0L AS tile", "path")
    branches = _propagate_paths_down(shard_tiers[1:-1], subroot_paths, layout)
    root = upper_tiers[-1].agg(F.max("digest")).first()[0]
    return root, branches.join(subroots.selectExpr("tree", "digest AS subroot"), "tree")


def _build_tiers(
    nodes: DataFrame, max_width: int, layout: TreeLayout, store: Store
) -> list[DataFrame]:
    """Return `nodes` followed by successive tiers of tile roots, until each tree is reduced to one node."""

    def compute_tile_root(tile: dict) -> Iterator[tuple]:
        yield tile["tree"], -(-tile["width"] // layout.tile_nodes), tile[
            "tile"
        ], layout.subtree(tile).top

    tiers = [nodes]
    while len(tiers) == 1 or max_width > layout.tile_nodes ** (len(tiers) - 1):
        tile_roots = _map_tiles(
            _group_into_tiles(tiers[-1], layout),
            compute_tile_root,
            "tree long, width long, index long, digest string",
        )
        tiers.append(store(tile_roots))
    return tiers


def _propagate_paths_down(
    tiers: Sequence[DataFrame], paths: DataFrame, layout: TreeLayout
) -> DataFrame:
    """Extend `paths` from the last tier's tile roots to the first tier's nodes, each the root of a tile below."""

    def extend_paths(tile: dict) -> Iterator[tuple]:
        for node, path in _iter_paths(tile, layout):
            yield tile["tree"], node["index"], [
                (slot, parent.children) for parent, slot in path
            ]

    for nodes in reversed(tiers):
        paths = _map_tiles(
            _group_into_tiles(nodes, layout).join(paths, _TILE_KEY),
            extend_paths,
            f"tree long, tile long, path {_PATH_TYPE}",
        )
    return paths


def _group_into_tiles(
    nodes: DataFrame, layout: TreeLayout, *extra_cols: str
) -> DataFrame:
    """Return one row per `tree` and `tile`, with its sorted `nodes` and the tree's `width` at that level."""
    tiled_nodes = spread(
        nodes.withColumn("tile", expr(f"index div {layout.tile_nodes}")), *_TILE_KEY
    )
    sorted_nodes = sort_array(collect_list(struct("index", "digest", *extra_cols)))
    return tiled_nodes.groupBy(*_TILE_KEY).agg(
        F.max("width").alias("width"), sorted_nodes.alias("nodes")
    )


def _iter_paths(tile: dict, layout: TreeLayout) -> Iterator[tuple[dict, Path]]:
    """Yield each node in a tile with its full path to the root. Paths share parent nodes and their midstates."""
    subtree = layout.subtree(tile)
    tile_path = [(Parent(step["children"]), step["slot"]) for step in tile["path"]]
    return (
        (node, subtree.path(index) + tile_path)
        for index, node in enumerate(tile["nodes"])
    )


def _iter_requested_paths(
    tile: dict, layout: TreeLayout
) -> Iterator[tuple[dict, Path]]:
    return ((node, path) for node, path in _iter_paths(tile, layout) if node["wanted"])


def _map_tiles(
    tiles: DataFrame, func: Callable[[dict], Iterable[tuple]], schema: str
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tile_rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        return to_column_batches(
            (row for tile in tile_rows for row in func(tile)),
            column_names,
            _ROWS_PER_BATCH,
        )

    return map_partitions(tiles, process_partition, schema)
