"""Pure Python representation of a fitted fraud model: a feature encoding and decision trees."""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from txnscore.model.encoding import Encoding

NO_POSITION = -1


class Node(NamedTuple):
    """A tree node. Rows go left if their scaled ``slot`` value is <= ``threshold``, else right."""

    slot: int
    threshold: float
    left_pos: int
    right_pos: int
    legit_weight: float
    fraud_weight: float

    @classmethod
    def leaf(cls, legit_weight: float, fraud_weight: float) -> "Node":
        """Create a leaf node with the given class weights."""
        return cls(
            NO_POSITION, 0.0, NO_POSITION, NO_POSITION, legit_weight, fraud_weight
        )

    @property
    def is_leaf(self) -> bool:
        """Whether this node has no children."""
        return self.slot == NO_POSITION

    @property
    def weight(self) -> float:
        """The weighted count of training rows at this node."""
        return self.legit_weight + self.fraud_weight

    @property
    def share(self) -> float:
        """The weighted fraud rate of the training rows at this node."""
        return self.fraud_weight / self.weight

    @property
    def gini(self) -> float:
        """The Gini impurity of this node."""
        return 2 * self.share * self.legit_weight / self.weight


class PathStep(NamedTuple):
    """A parent-to-child edge in a decision path."""

    parent: Node
    child: Node
    went_left: bool


class LeafPath(NamedTuple):
    """A leaf and its decision path from the root."""

    tree_id: int
    node_pos: int
    leaf: Node
    moves: tuple[PathStep, ...]


class Tree(NamedTuple):
    """A decision tree stored as a flat tuple of nodes, with the root at position 0."""

    tree_id: int
    nodes: tuple[Node, ...]

    def leaf_paths(self) -> Iterator[LeafPath]:
        """Yield every root-to-leaf path in depth-first order."""
        stack: list[tuple[int, tuple[PathStep, ...]]] = [(0, ())]
        while stack:
            position, steps = stack.pop()
            node = self.nodes[position]
            if node.is_leaf:
                yield LeafPath(self.tree_id, position, node, steps)
                continue
            for child, went_left in ((node.right_pos, False), (node.left_pos, True)):
                stack.append(
                    (child, (*steps, PathStep(node, self.nodes[child], went_left)))
                )


@dataclass(frozen=True)
class FraudModel:
    """A random forest that scores a row as the mean fraud rate of the leaves it reaches."""

    name: str
    encoding: Encoding
    trees: tuple[Tree, ...] = field(repr=False)

    @property
    def base_probability(self) -> float:
        """The prior fraud probability: the mean fraud rate of the root nodes."""
        return sum(tree.nodes[0].share for tree in self.trees) / len(self.trees)

    def renamed(self, name: str) -> "FraudModel":
        """Return a copy of the model with a new name."""
        return replace(self, name=name)
