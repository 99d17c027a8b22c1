"""Reference Merkle tree, built level by level in memory. Each parent is hashed from scratch, without midstates."""

import hashlib
from itertools import groupby


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def build_merkle_tree(nodes, arity):
    """Return the root and each leaf's inclusion proof: its slot and siblings at every level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, slot = divmod(leaf_index // span, arity)
            proof.append(
                (slot, (*groups[group_index][:slot], *groups[group_index][slot + 1 :]))
            )
        nodes, span = list(map(digest, groups)), span * arity
    return nodes[0], proofs


def build_manifest_entries(rows, arity=8):
    """Return the Merkle root of rows `(doc_id, source, lang, n_chars, text)` and a `(row, subroot, proof)` for each."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is None,
            row[0] or 0,
            leaf_of(row),
        )

    shards = [
        list(shard)
        for _, shard in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [build_merkle_tree(list(map(leaf_of, shard)), arity) for shard in shards]
    root, shard_proofs = build_merkle_tree([subroot for subroot, _ in trees], arity)
    return root, [
        (row, subroot, (*proof, *shard_proof))
        for shard, (subroot, proofs), shard_proof in zip(shards, trees, shard_proofs)
        for row, proof in zip(shard, proofs)
    ]


def compute_root_from_proof(node, proof) -> str:
    for slot, siblings in proof:
        node = digest([*siblings[:slot], node, *siblings[slot:]])
    return node


def verify_altered_rows(rows, alter_row, arity=8):
    """Yield the expected verification result for each row after applying `alter_row` to it."""
    root, entries = build_manifest_entries(rows, arity)
    for row, subroot, proof in entries:
        computed_root = compute_root_from_proof(leaf_of(alter_row(row)), proof)
        siblings = (node for _, level in proof for node in level)
        yield row[0], leaf_of(row), subroot, root, digest(
            siblings
        ), computed_root, computed_root == root
