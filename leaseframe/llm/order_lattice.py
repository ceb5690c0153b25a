"""Represent filter orderings as paths through the lattice of filter subsets.

A *state* is a bitmask of the filters applied so far, and an *edge* applies one more filter. The data removed by a step
depends only on its edge, so k filters have k! orderings but only k * 2^(k - 1) distinct steps.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple


class Edge(NamedTuple):
    """A transition that applies the filter at index `filter` after the filters in `state`."""

    state: int
    filter: int

    @property
    def target(self) -> int:
        """The state after the filter is applied."""
        return self.state | 1 << self.filter


class OrderLattice:
    """All orderings in which each filter runs after the prerequisites in its `dependency_masks` entry.

    `reaching[state]` is the number of paths to a state, computed in a forward pass. `leaving[state]` is the number of
    paths from it to the final state, computed in a backward pass.
    """

    def __init__(self, dependency_masks: Sequence[int]):
        num_states = 1 << len(dependency_masks)
        self.reaching = [1] + [0] * (num_states - 1)
        self.leaving = [0] * (num_states - 1) + [1]
        self._edges_from: list[list[Edge]] = [[] for _ in range(num_states)]
        for state in range(num_states):
            for filter_index, required_mask in enumerate(dependency_masks):
                if (
                    self.reaching[state]
                    and not state >> filter_index & 1
                    and state & required_mask == required_mask
                ):
                    self._edges_from[state].append(edge := Edge(state, filter_index))
                    self.reaching[edge.target] += self.reaching[state]
        self.edges = [edge for edges in self._edges_from for edge in edges]
        for edge in reversed(self.edges):
            self.leaving[edge.state] += self.leaving[edge.target]
        if not self.orders:
            raise ValueError("the filters wait for each other, so no order is possible")

    @property
    def orders(self) -> int:
        """The number of complete orderings."""
        return self.leaving[0]

    def orders_through(self, edge: Edge) -> int:
        """Return the number of complete orderings that include `edge`."""
        return self.reaching[edge.state] * self.leaving[edge.target]

    def paths(self, state: int = 0) -> Iterator[tuple[Edge, ...]]:
        """Yield every path from `state` to the final state, in which all filters are applied."""
        if not self._edges_from[state]:
            yield ()
        for edge in self._edges_from[state]:
            yield from ((edge, *rest) for rest in self.paths(edge.target))
