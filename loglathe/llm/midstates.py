"""In-memory Merkle subtrees for a single task. Digests are SHA-256, encoded as lower-case hex strings."""

import hashlib
from collections.abc import Sequence


class Parent:
    """An internal node that caches the hash state before each child to avoid rehashing left siblings."""

    def __init__(self, children: Sequence[str]):
        self.children = list(children)
        self._midstates, state = [], hashlib.sha256()
        for child in children:
            self._midstates.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def digest_with(self, slot: int, replacement: str) -> str:
        """Compute this node's digest with `replacement` substituted for the child at `slot`."""
        state = self._midstates[slot].copy()
        state.update("".join([replacement, *self.children[slot + 1 :]]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> list[str]:
        return self.children[:slot] + self.children[slot + 1 :]


# A bottom-up Merkle path, as one (parent, child slot) pair per level.
Path = list[tuple[Parent, int]]


class Subtree:
    """A tree of `height` parent levels over consecutive `nodes`. A level's last parent may have as few as one child."""

    def __init__(self, nodes: Sequence[str], arity: int, height: int):
        self._arity, self._levels = arity, []
        for _ in range(height):
            self._levels.append(
                [
                    Parent(nodes[start : start + arity])
                    for start in range(0, len(nodes), arity)
                ]
            )
            nodes = [parent.digest for parent in self._levels[-1]]
        (self.top,) = nodes

    def path(self, index: int) -> Path:
        """Return the path from the node at `index` to the subtree root."""
        steps = []
        for parents in self._levels:
            index, slot = divmod(index, self._arity)
            steps.append((parents[index], slot))
        return steps


def compute_root_digest(digest: str, path: Path) -> str:
    """Recompute the root digest by hashing `digest` up along `path`."""
    for parent, slot in path:
        digest = parent.digest_with(slot, digest)
    return digest


def compute_proof_digest(path: Path) -> str:
    """Hash all sibling digests along `path`, level by level and from left to right."""
    siblings = "".join(
        [sibling for parent, slot in path for sibling in parent.siblings(slot)]
    )
    return hashlib.sha256(siblings.encode()).hexdigest()
