"""An adaptive radix tree over keys made of fixed-width ids."""

from __future__ import annotations

from collections.abc import Iterator

#: up to so many children a node searches a short string of labels; beyond, it has a slot for every byte
LISTED = 48


class Node:
    """The keys below one point of the tree.

    ``path`` holds all bytes since the parent's path, so a stretch without
    branches is one node.  ``count`` and ``least`` tell how many members lie
    below it and the smallest; ``ends`` are those whose key ends here.
    """

    __slots__ = ("children", "count", "ends", "labels", "least", "path", "sizes")

    def __init__(self, path: bytes, sizes: list[int]):
        self.path, self.sizes = path, sizes
        self.labels: bytearray | None = bytearray()
        self.children: list[Node | None] = []
        self.ends: list[int] = []
        self.count, self.least = 0, None

    def child(self, label: int) -> Node | None:
        if self.labels is None:
            return self.children[label]
        at = self.labels.find(label)
        return self.children[at] if at >= 0 else None

    def add(self, child: Node) -> None:
        label = child.path[0]
        if self.labels is not None and len(self.labels) == LISTED:
            slots: list[Node | None] = [None] * 256
            for known, node in zip(self.labels, self.children):
                slots[known] = node
            self.labels, self.children = None, slots
        if self.labels is None:
            self.children[label] = child
        else:
            self.labels.append(label)
            self.children.append(child)

    def split(self, at: int) -> None:
        """Move all but the first ``at`` bytes of the path into a child."""
        lower = Node(self.path[at:], self.sizes)
        lower.labels, lower.children, lower.ends = self.labels, self.children, self.ends
        lower.count, lower.least = self.count, self.least
        self.path, self.labels, self.children, self.ends = self.path[:at], bytearray(), [], []
        self.add(lower)


def _shared(path: bytes, key: bytes, at: int) -> int:
    """How many bytes of ``path`` agree with ``key`` from ``at`` on."""
    if key.startswith(path, at):
        return len(path)
    low, high = 0, len(path)  # the first `low` bytes agree, the first `high` do not
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if key.startswith(path[:middle], at) else (low, middle)
    return low


class RadixTree:
    """Keys with a member each; equal keys share their place."""

    def __init__(self) -> None:
        self.root = Node(b"", [])

    def insert(self, key: bytes, member: int, sizes: list[int]) -> None:
        """Add a member; ``sizes`` has a number for each id of the key."""
        node, at = self.root, 0
        while True:
            shared = _shared(node.path, key, at)
            if shared < len(node.path):
                node.split(shared)
            node.count += 1
            node.least = member if node.least is None else min(node.least, member)
            at += shared
            if at == len(key):
                node.ends.append(member)
                return
            below = node.child(key[at])
            if below is None:
                below = Node(key[at:], sizes)
                node.add(below)
            node = below

    def walk(self, width: int, ways: tuple[bytes, ...]) -> Iterator[tuple[int, int, Node, bool, list[bool]]]:
        """(parent, depth, node, last, on) for each distinct run of leading ids, parents first.

        Only byte depths that are multiples of ``width`` count; a node's path
        may cross several of them or none.  ``parent`` is the place of the run
        without its last id.  ``last`` marks the run at the end of the node's
        path, where its ``ends`` belong.  ``on`` tells for each of the keys
        ``ways``, which are in the tree, whether the run leads to it.
        """
        place, waiting = -1, [(self.root, -1, 0, [True] * len(ways))]
        while waiting:
            node, parent, start, on = waiting.pop()
            end = start + len(node.path)
            for depth in range(start // width + 1 if parent >= 0 else 0, end // width + 1):
                yield parent, depth, node, depth * width == end, on
                place += 1
                parent = place
            for child in node.children:
                if child:
                    waiting.append((child, parent, end, [o and w[end : end + 1] == child.path[:1] for o, w in zip(on, ways)]))
