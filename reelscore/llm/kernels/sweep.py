"""Build trie nodes from the sorted suffixes of one container."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

TURN_ID_BYTES = 16


@dataclass(slots=True)
class Node:
    """A trie node for one prefix. Its counts cover its whole subtree once it is finalized."""

    turn_id: bytes
    level: int
    n_chars: int
    conv_id: int
    parent: "Node | None"
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_chars: int = 0
    ending: list[int] = field(default_factory=list)


def build_trie_nodes(
    suffixes: Iterable[Mapping[str, Any]], counted_levels: range
) -> list[Node]:
    """Build trie nodes from suffixes sorted by ``turn_ids`` in ascending order.

    Sorting makes suffixes with a common prefix adjacent, so one stack of open nodes is enough: each
    suffix finalizes the nodes beyond its common prefix with the stack, then pushes its own. Only
    nodes at ``counted_levels`` contribute to the totals. A suffix's ``later_leaves`` and
    ``later_chars`` are also added to every node on its path.
    """
    nodes: list[Node] = []
    stack: list[Node] = []

    def finalize_from(level: int) -> None:
        while len(stack) > level:
            nodes.append(node := stack.pop())
            if node.level in counted_levels:
                node.n_leaves += not node.n_children
                node.saved_chars += (node.n_convs - 1) * node.n_chars
            if parent := node.parent:
                parent.conv_id = min(parent.conv_id, node.conv_id)
                parent.n_convs += node.n_convs
                parent.n_children += 1
                parent.n_leaves += node.n_leaves
                parent.saved_chars += node.saved_chars

    for suffix in suffixes:
        conv_id = suffix["conv_id"]
        turn_ids = suffix["turn_ids"]
        lengths = suffix["lengths"]
        for level, n_chars in enumerate(lengths):
            turn_id = turn_ids[level * TURN_ID_BYTES : (level + 1) * TURN_ID_BYTES]
            if level == len(stack) or stack[level].turn_id != turn_id:
                finalize_from(level)
                stack.append(
                    Node(turn_id, level, n_chars, conv_id, stack[-1] if stack else None)
                )
        end_node = stack[-1]
        end_node.conv_id = min(end_node.conv_id, conv_id)
        end_node.n_convs += 1
        end_node.n_leaves += suffix["later_leaves"]
        end_node.saved_chars += suffix["later_chars"]
        end_node.ending.append(conv_id)
    finalize_from(0)
    return nodes
