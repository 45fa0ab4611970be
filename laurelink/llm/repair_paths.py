"""Find the minimum-cost edit sequence that makes conversation roles alternate, breaking ties lexicographically.

A *node* is a position between two turns, paired with the role expected there. A backward pass computes each
node's cost to the end, which identifies the arcs on shortest paths. Nodes are then ranked by prefix
doubling over the first 1, 2, 4, ... edits of their best path: each round combines two earlier ranks and
doubles the jump pointers (Karp, Miller and Rosenberg, STOC 1972). Full paths are compared by rank
and reconstructed from the pointers, so edit lists are never copied or compared.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from laurelink.llm.tasks import sizes_to_offsets, enumerate_runs

# Delete, Insert, Keep and Rerole, in tie-breaking order.
EDIT_CODES = "DIKR"
_DELETE, _INSERT, _KEEP, _REROLE = range(4)

# What is expected next: a system turn, the user turn that must follow it, an assistant turn, or a user turn or the end.
_STATES = _SYSTEM, _FIRST_USER, _ASSISTANT, _USER_OR_END = range(4)
EXPECTED_ROLES = ("system", "user", "assistant", "user")
_NEXT_STATE = np.array([_FIRST_USER, _ASSISTANT, _USER_OR_END, _ASSISTANT])
_START_STATES = (_SYSTEM, _USER_OR_END)
# Sentinel entry or exit state for a segment of turns that starts or ends its conversation.
BOUNDARY_STATE = 4

# A turn is encoded as the ASCII code of its role's first letter (otherwise 0), plus at most one of these flags.
TRUNCATED, UNUSABLE = 128, 256

_INFINITE_COST = 1 << 56


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated turn. The insertion cost must be positive."""

    delete: int = 4
    insert: int = 3
    rerole: int = 3
    truncated: int = 3

    def __post_init__(self):
        if self.insert < 1 or min(self.delete, self.rerole, self.truncated) < 0:
            raise ValueError(f"{self} has no cheapest repair")


class RepairLattice:
    """Edit lattice for a batch of conversation segments. Each must end in its exit state, which may be ``BOUNDARY_STATE``."""

    def __init__(
        self,
        turn_codes: np.ndarray,
        sizes: np.ndarray,
        exit_states: np.ndarray,
        costs: EditCosts,
    ):
        offsets = sizes_to_offsets(sizes + 1)
        self._firsts, ends = offsets[:-1], offsets[1:] - 1
        arc_costs = np.full(
            (offsets[-1], len(_STATES), len(EDIT_CODES)), _INFINITE_COST
        )
        arc_costs[np.delete(np.arange(offsets[-1]), ends)] = _compute_arc_costs(
            turn_codes, costs
        )
        arc_costs[ends[exit_states == BOUNDARY_STATE], _FIRST_USER:, _INSERT] = (
            costs.insert
        )
        nodes = np.arange(offsets[-1] * len(_STATES))
        targets = np.minimum(
            nodes[:: len(_STATES), None, None] + _build_arc_offsets(), nodes[-1]
        )

        cost_to_end = np.full(arc_costs.shape[:2], _INFINITE_COST)
        cost_to_end[ends, np.minimum(exit_states, _USER_OR_END)] = 0
        self._costs = cost_to_end.reshape(-1)
        for steps_from_end in range(sizes.max() + 1):
            positions = ends[sizes >= steps_from_end] - steps_from_end
            # Insertions do not advance the position, and a shortest path has at most two in a row.
            for _ in range(3):
                candidate_costs = (
                    arc_costs[positions] + self._costs[targets[positions]]
                ).min(axis=2)
                cost_to_end[positions] = np.minimum(
                    cost_to_end[positions], candidate_costs
                )

        arc_costs = arc_costs.reshape(-1, len(EDIT_CODES))
        targets = targets.reshape(-1, len(EDIT_CODES))
        is_optimal = (arc_costs + self._costs[targets] == self._costs[:, None]) & (
            self._costs < _INFINITE_COST
        )[:, None]
        has_next = is_optimal.any(axis=1)
        self._edits = is_optimal.argmax(axis=1)
        self._prices = arc_costs[nodes, self._edits]
        self._rank_paths(
            np.where(has_next, self._edits + 1, 0),
            np.where(has_next, targets[nodes, self._edits], nodes),
        )

    def _rank_paths(self, ranks: np.ndarray, pointers: np.ndarray) -> None:
        """Rank all paths lexicographically by prefix doubling. A terminal node has rank 0 and points to itself."""
        self._pointers, self._lengths = [pointers], np.sign(ranks)
        while ranks[pointers].any():
            ranks = np.unique(
                ranks * (ranks.max() + 1) + ranks[pointers], return_inverse=True
            )[1]
            self._lengths = self._lengths + self._lengths[pointers]
            pointers = pointers[pointers]
            self._pointers.append(pointers)
        self._ranks = ranks

    def beginnings(self) -> np.ndarray:
        """Return the cost and rank of the best path from each entry state, indexed by ``[segment, state]``."""
        nodes = self._firsts[:, None] * len(_STATES) + _STATES
        return np.stack([self._costs[nodes], self._ranks[nodes]], axis=2)

    def paths(
        self, entry_states: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the length of each segment's best path from its entry state, and each edit's type, turn, state and cost."""
        cost, rank = self.beginnings()[:, _START_STATES].transpose(2, 0, 1)
        states = np.where(
            entry_states == BOUNDARY_STATE,
            np.take(_START_STATES, np.lexsort((rank, cost))[:, 0]),
            entry_states,
        )
        start_nodes = self._firsts * len(_STATES) + states
        segment_indices, steps = enumerate_runs(self._lengths[start_nodes])
        nodes = start_nodes[segment_indices]
        for level, pointers in enumerate(self._pointers):
            nodes = np.where(steps >> level & 1, pointers[nodes], nodes)
        positions, node_states = np.divmod(nodes, len(_STATES))
        edits = {
            "edit": self._edits[nodes],
            "turn": positions - self._firsts[segment_indices],
            "due": node_states,
        }
        return self._lengths[start_nodes], edits | {"cost": self._prices[nodes]}


def _build_arc_offsets() -> np.ndarray:
    """Return each arc's target node relative to the first node at its source position, indexed by ``[state, edit]``."""
    stride = len(_STATES)
    return np.column_stack(
        [
            stride + np.array(_STATES),
            _NEXT_STATE,
            stride + _NEXT_STATE,
            stride + _NEXT_STATE,
        ]
    )


def _compute_arc_costs(turn_codes: np.ndarray, costs: EditCosts) -> np.ndarray:
    """Return arc costs indexed by ``[turn, state, edit]``. A system turn can be kept but never created by an edit."""
    role_matches = turn_codes[:, None] % TRUNCATED == [
        ord(role[0]) for role in EXPECTED_ROLES
    ]
    keep_costs = np.where(
        turn_codes & UNUSABLE,
        _INFINITE_COST,
        np.where(turn_codes & TRUNCATED, costs.truncated, 0),
    )[:, None]
    arc_costs = np.empty((*role_matches.shape, len(EDIT_CODES)), np.int64)
    arc_costs[..., _DELETE], arc_costs[..., _INSERT] = costs.delete, costs.insert
    arc_costs[..., _KEEP] = np.where(role_matches, keep_costs, _INFINITE_COST)
    arc_costs[..., _REROLE] = np.where(
        role_matches, _INFINITE_COST, keep_costs + costs.rerole
    )
    arc_costs[:, _SYSTEM, [_INSERT, _REROLE]] = _INFINITE_COST
    return arc_costs


def compute_transition_costs(turn_codes: np.ndarray, costs: EditCosts) -> np.ndarray:
    """Return the cost and rank of the best path through one segment of a longer conversation, indexed by ``[exit, entry]``."""
    exits = np.arange(BOUNDARY_STATE + 1)
    return RepairLattice(
        np.tile(turn_codes, len(exits)),
        np.full(len(exits), len(turn_codes)),
        exits,
        costs,
    ).beginnings()


def find_boundary_states(segment_costs: Sequence[Sequence]) -> list[int]:
    """Return each segment's optimal entry state, given its ``compute_transition_costs``, followed by ``BOUNDARY_STATE``."""
    suffixes, best_exits = {BOUNDARY_STATE: (0, 0)}, []
    for matrix in reversed(segment_costs):
        best_paths = [
            min(
                (matrix[exit_][entry][0] + cost, matrix[exit_][entry][1], rank, exit_)
                for exit_, (cost, rank) in suffixes.items()
            )
            for entry in _STATES
        ]
        rank_pairs = sorted({path[1:3] for path in best_paths})
        suffixes = {
            entry: (path[0], rank_pairs.index(path[1:3]))
            for entry, path in enumerate(best_paths)
        }
        best_exits.append([path[3] for path in best_paths])
    states = [min(_START_STATES, key=suffixes.get)]
    for exit_states in reversed(best_exits):
        states.append(exit_states[states[-1]])
    return states
