"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Similar sets are grouped, and each group is stored with the union of its tokens. A set's overlap with that union is
an upper bound on its overlap with any member, so only sets that pass this bound are verified against the members
(Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search", 2021). Two sets are linked if their Jaccard
similarity meets the threshold, and clusters are the connected components of those links.

1. Deduplicate identical sets.
2. Apply the bound to the coarsest group first: the union of all other sets. This prunes most sets.
3. Bucket the remaining sets into families by min-hash, and split large families into groups of bounded size.
4. Mark the central sets of each large family as settled (known to be in one cluster) without comparing its groups.
   When counting links, these are the clique of sets so close to the family's core that every pair provably links.
   Otherwise, they are the much larger star of sets linked to the family's most representative member.
5. Find the remaining candidate group pairs by prefix and positional filtering on their members' rarest tokens.
   Verification bounds each query by the other group's union, compares the qualifying queries with its members,
   and emits a spanning forest and link counts rather than every matching pair.
6. When not counting links and a token is shared by very many groups, first compare each group with a small sample
   of the others. Sets connected by these trials are settled, regrouped and never compared with each other again.
   All remaining candidate pairs are then verified.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes. Runtime is linear for exact duplicates, sets
in a large cluster, and sets that only share a passage too short to link them. A set that resembles a large family but
links to few of its members is compared with the whole family, using matrix products distributed across tasks.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from loglathe.llm.components import connected_components
from loglathe.llm.corpus import (
    ROW_KEY_TYPE,
    Store,
    select_keyed_texts,
    row_key,
    make_temp_column_name,
    working_tables,
)
from loglathe.llm.token_groups import (
    TokenGroup,
    compute_prefix_bounds,
    find_links_between,
)
from loglathe.llm.words import to_list_array, shingle_sets
from loglathe.llm.workers import map_batches, map_partitions
from loglathe.plans.joins import broadcast_if_small
from loglathe.plans.lineage import materialize
from loglathe.plans.parallelism import spread

GROUP_MEMBERS = 512
GROUP_TOKENS = 500_000

# Step 2 samples tokens at this multiple of the maximum fraction of unshared tokens in a linked set.
_SCREENING_MARGIN = 1.75
_GROUP_PAIRS_PER_BATCH = 256
# Comparisons per group and salting pass in the first trial. Each later trial multiplies this budget by the growth
# factor. A trial only runs if comparing all pairs would cost at least that factor times as much as one pass.
_INITIAL_TRIAL_COMPARISONS = 2
_TRIAL_GROWTH_FACTOR = 4
_GROUP_KEY = ("group_id", "block", "family", "is_settled")
_GROUP_TYPE = "struct<tokens: binary, members: binary, columns: binary>"
_PREFIX_FIELDS = ("token", "least_size", "largest_partner")
_PROBE_CONDITION = "least_size <= largest_partner"

# Takes the sets, the cores, the threshold in percent and a store, and returns the sets with `is_settled` added.
_SettleStrategy = Callable[[DataFrame, DataFrame, int, Store], DataFrame]


def cluster_by_jaccard(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    group_members: int = GROUP_MEMBERS,
    count_links: bool = False,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the cluster) for each document.

    Each document is represented by its distinct shingles of `shingle_words` words, with A-Z lowercased; a shorter
    text is a single shingle. Two documents are linked if their Jaccard similarity is at least `min_percent` percent.
    `count_links` adds `n_links`, the number of directly linked rows, which requires comparing all members of a
    loosely similar family. `group_members` is the target group size and does not affect the result.

    Null, empty and blank texts have no shingles and no links. Each row is a separate document: duplicate rows link
    to each other, but sharing an id does not create a link. `component_id` is null only if all ids in the cluster
    are null. Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    clusters = _compute_clusters(
        docs, shingle_words, min_percent, group_members, count_links
    ).select(
        col("row_key.id").alias("doc_id"),
        "n_shingles",
        col("first_row.id").alias("component_id"),
        "n_links",
    )
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    group_members: int = GROUP_MEMBERS,
) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_by_jaccard` cluster, preserving all columns.

    Ties are broken by the smallest text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_col = make_temp_column_name()
    clusters = _compute_clusters(
        docs, shingle_words, min_percent, group_members, count_links=False
    )
    candidate_docs, unique_docs = _split_by_candidate_keys(
        docs, row_key(), clusters.filter("n_links > 0 OR n_shingles = 0")
    )
    canonical_keys = clusters.filter("row_key = first_row").select(
        col("row_key").alias(key_col)
    )
    canonical_docs = (
        candidate_docs.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
    )
    return unique_docs.union(canonical_docs.drop(key_col))


def _split_by_candidate_keys(
    df: DataFrame, key: Column, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may match a `row_key` in `candidates`, and all other rows.

    `df` is not shuffled as long as the candidate key hashes are small enough to broadcast.
    """
    hash_col = make_temp_column_name()
    hashes = broadcast_if_small(
        candidates.select(xxhash64("row_key").alias(hash_col)).distinct()
    )
    return tuple(
        df.join(hashes, xxhash64(key) == col(hash_col), how)
        for how in ("left_semi", "left_anti")
    )


def _compute_clusters(
    docs: DataFrame, width: int, percent: int, group_members: int, count_links: bool
) -> DataFrame:
    """Return `row_key`, `n_shingles`, `first_row` (the smallest key in the cluster) and `n_links` for each row.

    Clusters are always exact. Without `count_links`, `n_links` only indicates whether a row has any links.
    """
    if width < 1 or group_members < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingle_words and group_members must be positive, and min_percent from 1 to 100"
        )
    texts = select_keyed_texts(docs)
    with working_tables(docs.sparkSession) as store:
        sketch_schema = f"row_key {ROW_KEY_TYPE}, n_shingles long, fingerprint binary, screened array<long>"
        sketches = store(
            map_batches(
                texts,
                partial(_compute_sketches, width=width, percent=percent),
                sketch_schema,
            )
        )
        sets = store(_deduplicate_sets(sketches, percent))
        members = store(
            _rank_tokens(texts, sets.filter("may_link"), width, percent, store)
        )
        assignments = store(
            _assign_families(
                members,
                group_members,
                percent,
                _settle_cliques if count_links else _settle_stars,
                store,
            )
        )
        groups = store(
            _build_group_matrix(members, assignments, group_members, percent, store)
        )
        if not count_links:
            assignments, groups = _run_sampling_trials(
                members, assignments, groups, group_members, percent, store
            )
        links = store(
            _verify_group_pairs(
                groups, _explode_prefix_tokens(groups), percent
            ).unionByName(_get_settled_links(assignments, store))
        )
        clusters = store(
            _summarize_linked_sets(
                sets, links, _find_component_roots(links, store), store
            )
        )
        return materialize(
            sketches.join(clusters, "fingerprint", "left").select(
                "row_key",
                "n_shingles",
                coalesce("first_row", "row_key").alias("first_row"),
                coalesce("n_links", lit(0)).alias("n_links"),
            )
        )


def _compute_sketches(batch: pa.RecordBatch, width: int, percent: int) -> dict:
    """Compute each shingle set's size, fingerprint and a deterministic hash-based sample of its tokens."""
    sets = shingle_sets(batch["text"], width)
    sample_threshold = 256 * _SCREENING_MARGIN * (100 - percent) / 100 + 1
    return {
        "row_key": batch["row_key"],
        "n_shingles": list(map(len, sets)),
        "fingerprint": [
            xxhash.xxh3_128_digest(tokens.tobytes()) if len(tokens) else None
            for tokens in sets
        ],
        "screened": to_list_array(
            [tokens[(tokens & 255) < sample_threshold] for tokens in sets]
        ),
    }


def _deduplicate_sets(sketches: DataFrame, percent: int) -> DataFrame:
    """Deduplicate non-empty sets. `may_link` is false if too many of a set's tokens are known to be unique to it.

    Sampled tokens are checked across all documents. Unsampled tokens are assumed to be shared, which can only
    raise the upper bound on overlap.
    """
    unshared_counts = (
        sketches.select(xxhash64("fingerprint").alias("owner"), "screened")
        .select("owner", explode("screened").alias("token"))
        .groupBy("token")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("n_private"))
    )
    overlap_bound = col("size") - coalesce("n_private", lit(0))
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("row_key").alias("row_key"),
            F.count("*").alias("copies"),
            F.max("n_shingles").alias("size"),
        )
        .withColumn("owner", xxhash64("fingerprint"))
        .join(unshared_counts, "owner", "left")
        .withColumn("may_link", 100 * overlap_bound >= percent * col("size"))
        .withColumn("set_id", monotonically_increasing_id())
        .drop("owner", "n_private")
    )


def _rank_tokens(
    texts: DataFrame, sets: DataFrame, width: int, percent: int, store: Store
) -> DataFrame:
    """Return each set's shared `tokens` (rarest first), prefix length `n_leads` and grouping key `anchor`.

    Linked sets always share one of their first `n_leads` tokens. The anchor is the smallest token whose frequency
    is close to the set's median, so neither rare edits nor common boilerplate determine the group.
    """

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        return {
            "set_id": batch["set_id"],
            "tokens": to_list_array(shingle_sets(batch["text"], width)),
        }

    candidate_texts, _ = _split_by_candidate_keys(texts, col("row_key"), sets)
    set_texts = (
        candidate_texts.dropDuplicates(["row_key"])
        .join(sets, "row_key")
        .select("set_id", "text")
    )
    shingled = store(
        map_batches(set_texts, shingle_batch, "set_id long, tokens array<long>")
    )
    postings = shingled.select("set_id", explode("tokens").alias("token"))
    frequencies = store(
        postings.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    near_median = F.filter(
        "ranked",
        lambda entry: entry.frequency.between(col("median") / 2, col("median") * 2),
    )
    return (
        postings.join(frequencies, "token")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("frequency", "token"))).alias("ranked"))
        .join(sets, "set_id")
        .withColumn(
            "n_leads", expr(f"size(ranked) - (size * {percent} + 99) div 100 + 1")
        )
        .filter("n_leads > 0")
        .withColumn("median", expr("ranked[int(size(ranked) div 2)].frequency"))
        .withColumns(
            {"tokens": col("ranked.token"), "anchor": array_min(near_median.token)}
        )
        .select("set_id", "copies", "size", "n_leads", "tokens", "anchor")
    )


def _assign_families(
    members: DataFrame,
    group_members: int,
    percent: int,
    settle_strategy: _SettleStrategy,
    store: Store,
) -> DataFrame:
    """Assign each set a `family`, flagged `is_settled` if the family is known to lie within one cluster.

    For an anchor that spans several groups, the core is the tokens present in most of its sets. If an edit removed
    that anchor from a set, another core token becomes its anchor, so each set is compared with the core that has
    the most sets among those containing its anchor.
    """
    frequent_anchors = store(
        members.groupBy("anchor")
        .agg(F.count("*").alias("sets"))
        .filter(col("sets") > group_members)
    )
    cores = store(
        members.join(frequent_anchors, "anchor")
        .select(
            col("anchor").alias("core_id"), "sets", explode("tokens").alias("token")
        )
        .groupBy("core_id", "sets", "token")
        .count()
        .filter("2 * count > sets")
        .groupBy("core_id", "sets")
        .agg(collect_list("token").alias("core"))
    )
    core_by_anchor = store(
        cores.select("core_id", "sets", explode("core").alias("anchor"))
        .groupBy("anchor")
        .agg(max_by("core_id", struct("sets", "core_id")).alias("core_id"))
    )
    assigned = members.join(core_by_anchor, "anchor", "left").withColumn(
        "core_id", coalesce("core_id", "anchor")
    )
    return (
        settle_strategy(assigned, cores, percent, store)
        .withColumn(
            "family", expr("xxhash64(is_settled, if(is_settled, core_id, anchor))")
        )
        .select("set_id", "copies", "size", "family", "is_settled")
    )


def _settle_cliques(
    sets: DataFrame, cores: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Mark sets as settled if they are close enough to their core that every pair is guaranteed to link.

    Two sets containing a and b of the same c tokens share at least a + b - c tokens. They therefore link if each
    contributes its half of the required overlap.
    """
    guaranteed_overlap = 2 * size(array_intersect("tokens", "core")).cast(
        "long"
    ) - size("core")
    is_close = (100 + percent) * guaranteed_overlap >= 2 * percent * col("size")
    return sets.join(cores, "core_id", "left").withColumn(
        "is_settled", col("core").isNotNull() & is_close
    )


def _settle_stars(
    sets: DataFrame, cores: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Mark each core's hub (the set most similar to the core) and all sets linked to that hub as settled."""
    similarity = size(array_intersect("tokens", "core")) / (col("size") + size("core"))
    hub = max_by(struct("set_id", "size", "tokens"), struct(similarity, "set_id"))
    hubs = store(sets.join(cores, "core_id").groupBy("core_id").agg(hub.alias("hub")))
    overlap = size(array_intersect("tokens", "hub.tokens")).cast("long")
    is_linked = (100 + percent) * overlap >= percent * (col("size") + col("hub.size"))
    is_settled = col("hub").isNotNull() & (
        is_linked | (col("set_id") == col("hub.set_id"))
    )
    return sets.join(hubs, "core_id", "left").withColumn("is_settled", is_settled)


def _get_settled_links(assignments: DataFrame, store: Store) -> DataFrame:
    """Return the links within settled families, with the same schema as `_verify_group_pairs`.

    Each set is counted as linked to every document of the other sets in its family.
    """
    settled_sets = assignments.filter("is_settled")
    family_totals = store(
        settled_sets.groupBy("family").agg(
            F.min("set_id").alias("reaches"), F.sum("copies").alias("documents")
        )
    )
    links = settled_sets.join(family_totals, "family").selectExpr(
        "set_id", "reaches", "documents - copies AS n_links"
    )
    return links.filter("n_links > 0")


def _build_group_matrix(
    members: DataFrame,
    assignments: DataFrame,
    group_members: int,
    percent: int,
    store: Store,
) -> DataFrame:
    """Build the token-group matrix: one row per `group_id` with its members, token union and `_PREFIX_FIELDS` arrays.

    Groups in the same settled family share a `block`; every other group gets its own block.
    """
    num_parts = ceil(
        greatest(F.count("*") / group_members, F.sum("size") / GROUP_TOKENS)
    )
    large_families = store(
        assignments.groupBy("family").agg(num_parts.alias("parts")).filter("parts > 1")
    )
    salt = pmod(xxhash64("set_id"), coalesce("parts", lit(1)))
    group_assignments = (
        assignments.join(large_families, "family", "left")
        .withColumn("group_id", xxhash64("family", salt))
        .selectExpr(
            "set_id",
            "group_id",
            "if(is_settled, family, group_id) AS block",
            "family",
            "is_settled",
        )
    )
    grouped_sets = (
        members.join(group_assignments, "set_id")
        .groupBy(*_GROUP_KEY)
        .agg(
            collect_list(struct("set_id", "copies", "size", "n_leads", "tokens")).alias(
                "sets"
            )
        )
    )
    prefix_schema = ", ".join(f"{name} array<long>" for name in _PREFIX_FIELDS)
    schema = f"group_id long, block long, family long, is_settled boolean, {prefix_schema}, content {_GROUP_TYPE}"
    return map_batches(grouped_sets, partial(_build_groups, percent=percent), schema)


def _build_groups(batch: pa.RecordBatch, percent: int) -> dict:
    prefix_bounds, contents = [], []
    for sets in batch["sets"]:
        *numeric_columns, token_lists = sets.values.flatten()
        ids, copies, sizes, prefix_lengths = (
            column.to_numpy() for column in numeric_columns
        )
        tokens = [member.values.to_numpy() for member in token_lists]
        prefix_bounds.append(
            compute_prefix_bounds(tokens, sizes, prefix_lengths, percent)
        )
        contents.append(TokenGroup.of(ids, copies, sizes, tokens).to_row())
    prefix_arrays = {
        name: to_list_array(arrays)
        for name, arrays in zip(_PREFIX_FIELDS, zip(*prefix_bounds))
    }
    return (
        {name: batch[name] for name in _GROUP_KEY}
        | prefix_arrays
        | {"content": contents}
    )


def _run_sampling_trials(
    members: DataFrame,
    assignments: DataFrame,
    groups: DataFrame,
    group_members: int,
    percent: int,
    store: Store,
) -> tuple[DataFrame, DataFrame]:
    """Run sampling trials until no prefix token is skewed, and return the updated family assignments and groups."""
    for budget in (
        _INITIAL_TRIAL_COMPARISONS * _TRIAL_GROWTH_FACTOR**trial_index
        for trial_index in count()
    ):
        skewed_tokens = store(_find_skewed_prefix_tokens(groups, budget))
        if skewed_tokens.isEmpty():
            return assignments, groups
        salted_tokens = store(_salt_prefix_tokens(groups, skewed_tokens, budget))
        trial_families = store(salted_tokens.select("family").distinct())
        links = _verify_group_pairs(
            groups.join(trial_families, "family", "left_semi"), salted_tokens, percent
        )
        reassigned = store(
            _reassign_families(
                store(assignments.join(trial_families, "family", "left_semi")),
                links,
                group_members,
                store,
            )
        )
        regrouped = _build_group_matrix(
            members, reassigned, group_members, percent, store
        )
        assignments = store(
            assignments.join(trial_families, "family", "left_anti").unionByName(
                reassigned
            )
        )
        groups = store(
            groups.join(trial_families, "family", "left_anti").unionByName(regrouped)
        )


def _find_skewed_prefix_tokens(groups: DataFrame, budget: int) -> DataFrame:
    """Return each `token` skewed enough to justify a sampling trial.

    `lots` is the number of salt buckets that gives about `budget` comparisons per group.
    """
    return (
        _explode_prefix_tokens(groups)
        .filter(_PROBE_CONDITION)
        .groupBy("token", "block")
        .count()
        .groupBy("token")
        .agg(
            expr("sum(count) AS holders"),
            expr("(sum(count) * sum(count) - sum(count * count)) div 2 AS pairs"),
        )
        .selectExpr("token", f"pairs div ({budget} * holders) AS lots")
        .filter(col("lots") >= _TRIAL_GROWTH_FACTOR)
    )


def _salt_prefix_tokens(
    groups: DataFrame, skewed_tokens: DataFrame, seed: int
) -> DataFrame:
    """Salt each group's most skewed prefix token so that it only matches groups in the same bucket.

    Salting is done in two passes so that the buckets overlap and their links form larger components.
    """
    return (
        _explode_prefix_tokens(groups)
        .filter(_PROBE_CONDITION)
        .join(skewed_tokens, "token")
        .groupBy("group_id", "block", "family")
        .agg(F.max(struct("lots", *_PREFIX_FIELDS)).alias("lead"))
        .selectExpr(
            "group_id", "block", "family", "lead.*", "explode(array(1, 2)) AS deal"
        )
        .withColumn(
            "token",
            expr(
                f"xxhash64(token, deal, pmod(xxhash64(group_id, deal, {seed}), lots))"
            ),
        )
    )


def _reassign_families(
    assignments: DataFrame, links: DataFrame, group_members: int, store: Store
) -> DataFrame:
    """Assign a settled family to each component that exceeds `group_members` or already contains settled sets."""
    roots = _find_component_roots(
        links.unionByName(_get_settled_links(assignments, store)), store
    )
    with_roots = store(
        assignments.join(roots, "set_id", "left").withColumn(
            "root", coalesce("root", "set_id")
        )
    )
    components = with_roots.groupBy("root").agg(
        expr(f"count(*) > {group_members} OR max(is_settled) AS is_large")
    )
    return with_roots.join(
        store(components.filter("is_large")), "root", "left"
    ).selectExpr(
        "set_id",
        "copies",
        "size",
        "if(is_large, xxhash64(root), family) AS family",
        "is_large IS TRUE AS is_settled",
    )


def _find_component_roots(links: DataFrame, store: Store) -> DataFrame:
    edges = links.filter("set_id != reaches").select("set_id", "reaches")
    return connected_components(edges, store).toDF("set_id", "root")


def _explode_prefix_tokens(groups: DataFrame) -> DataFrame:
    return groups.select(
        "group_id", "block", "family", inline(arrays_zip(*_PREFIX_FIELDS))
    )


def _verify_group_pairs(
    groups: DataFrame, prefix_tokens: DataFrame, percent: int
) -> DataFrame:
    """Verify candidate group pairs and return the links found in each.

    Each row has a `set_id`, a set it is connected to (`reaches`) and its link count for that pair (`n_links`).
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _GROUP_PAIRS_PER_BATCH):
                rows = batch.slice(start, _GROUP_PAIRS_PER_BATCH).to_pylist()
                pairs = (
                    map(TokenGroup.from_row, (row["queries"], row["content"]))
                    for row in rows
                )
                links = np.concatenate(
                    [find_links_between(*pair, percent) for pair in pairs]
                )
                yield dict(zip(("set_id", "reaches", "n_links"), links.T))

    unsettled_groups = groups.filter("NOT is_settled")
    candidate_pairs = (
        _find_candidate_group_pairs(
            prefix_tokens.select("group_id", "block", *_PREFIX_FIELDS)
        )
        .join(
            groups.select(
                col("group_id").alias("query_id"), col("content").alias("queries")
            ),
            "query_id",
        )
        .join(groups.select("group_id", "content"), "group_id")
        .unionByName(
            unsettled_groups.selectExpr(
                "group_id AS query_id", "group_id", "content AS queries", "content"
            )
        )
    )
    repartitioned_pairs = spread(candidate_pairs, "query_id", "group_id").select(
        "queries", "content"
    )
    return map_partitions(
        repartitioned_pairs, verify_partition, "set_id long, reaches long, n_links long"
    )


def _find_candidate_group_pairs(prefix_tokens: DataFrame) -> DataFrame:
    """Return distinct cross-block (`query_id`, `group_id`) pairs that pass the size filter on a shared prefix token.

    The join probes from the smaller set of a link, which must also pass the filter for a set of its own size, so a
    shared passage too short to create a link generates no candidates. Prefix tokens are joined to blocks first and
    only then to their groups, so pairs within a block are never generated.
    """
    blocks = prefix_tokens.groupBy("block", "token").agg(
        F.min("least_size").alias("least_size"),
        F.max("largest_partner").alias("largest_partner"),
    )
    size_filter = "query_size <= largest_partner AND least_size <= query_partner"
    return (
        prefix_tokens.filter(_PROBE_CONDITION)
        .toDF("query_id", "query_block", "token", "query_size", "query_partner")
        .join(blocks, "token")
        .filter(f"query_block != block AND {size_filter}")
        .drop("least_size", "largest_partner")
        .join(prefix_tokens, ["block", "token"])
        .filter(size_filter)
        .selectExpr(
            "least(query_id, group_id) AS query_id",
            "greatest(query_id, group_id) AS group_id",
        )
        .distinct()
    )


def _summarize_linked_sets(
    sets: DataFrame, links: DataFrame, roots: DataFrame, store: Store
) -> DataFrame:
    """Return `fingerprint`, `first_row` and `n_links` for each set that has exact duplicates or links."""
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked_sets = store(
        sets.filter("may_link OR copies > 1")
        .join(link_counts, "set_id", "left")
        .join(roots, "set_id", "left")
        .select(
            "fingerprint",
            "row_key",
            coalesce("root", "set_id").alias("root"),
            (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    canonical_keys = store(
        linked_sets.groupBy("root").agg(F.min("row_key").alias("first_row"))
    )
    return linked_sets.join(canonical_keys, "root").select(
        "fingerprint", "first_row", "n_links"
    )
