"""Find the minimum-cost edits that make a conversation match ``(system? (user assistant)+)?``.

The result depends only on the conversation's *signature*, which has one letter per turn: ``s``,
``u``, ``a`` or ``o`` (other) for the role, uppercase if the turn is truncated, or ``x`` if it must
be deleted. The optimal edits from any turn onward depend only on the remaining suffix and the
grammar state. Signatures are therefore merged into an acyclic automaton with one node per distinct
suffix. Each node is solved once per state, regardless of how many conversations share it.

Earlier decisions depend only on a node's relative costs, which are bounded by the cost of a few
edits. Nodes with equal relative costs are therefore merged too, so all nodes share a small number
of solutions regardless of conversation length.
"""

from dataclasses import dataclass
from os.path import commonprefix

UNUSABLE = "x"

_STATES = _OPENING, _PRIMED, _ASKED, _ANSWERED = range(4)
_ACCEPTING_STATES = (_OPENING, _ANSWERED)
# For each state, maps the allowed roles to their next states.
_TRANSITIONS = (
    {"s": _PRIMED, "u": _ASKED},
    {"u": _ASKED},
    {"a": _ANSWERED},
    {"u": _ASKED},
)
# Next state after an insertion or role change. Each state allows only one of user and assistant.
_STATE_AFTER_EXPECTED_ROLE = (_ASKED, _ASKED, _ANSWERED, _ASKED)

_INFINITE_COST = 1 << 62

# (cost-to-go, initial edits, state after those edits)
_EditPath = tuple[int, bytes, int]


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a turn is free; each retained truncated turn adds ``truncated``."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "edits must cost something, and nothing may cost less than nothing"
            )


@dataclass(frozen=True, slots=True)
class _Solution:
    """The optimal solution from a node onward, for each state.

    ``to_go`` holds each state's cost-to-go relative to the minimum, and ``added`` is the increase
    in that minimum over the next node's. ``moves`` holds the edits to apply at this node and the
    resulting state. ``earlier`` memoizes solutions for the preceding turn, keyed by letter.
    """

    to_go: tuple[int, ...]
    added: int
    moves: tuple[tuple[bytes, int], ...]
    earlier: dict[str, "_Solution"]


class SuffixAutomaton:
    """Dynamic programming solver for reversed signatures supplied in sorted order.

    Sorting makes signatures with a common suffix adjacent, so nodes that are not on the current
    signature's path are never needed again and only that path is retained. A node's optimal audit
    is its own edits followed by the next node's optimal audit for the resulting state.
    """

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._path = ""
        self._by_costs = {}
        self.nodes_solved, self.solutions = 1, 0
        terminal_paths = [
            (0 if state in _ACCEPTING_STATES else _INFINITE_COST, b"", state)
            for state in _STATES
        ]
        self._nodes = [self._with_insertions(terminal_paths)]

    def solve(self, reversed_signature: str) -> tuple[int, str]:
        """Return the minimum edit cost and its audit string, breaking ties by ASCII order."""
        prefix_length = len(commonprefix([self._path, reversed_signature]))
        del self._nodes[prefix_length + 1 :]
        node = self._nodes[-1]
        for letter in reversed_signature[prefix_length:]:
            if letter not in node.earlier:
                best_paths = [
                    min(self._ways(letter, state, node.to_go)) for state in _STATES
                ]
                node.earlier[letter] = self._with_insertions(best_paths)
            node = node.earlier[letter]
            self._nodes.append(node)
        self._path = reversed_signature
        self.nodes_solved += len(reversed_signature) - prefix_length

        cost, audit, state = node.to_go[_OPENING], bytearray(), _OPENING
        for node in reversed(self._nodes):
            edits, state = node.moves[state]
            audit += edits
            cost += node.added
        return cost, audit.decode()

    def _ways(
        self, letter: str, state: int, next_costs: tuple[int, ...]
    ) -> list[_EditPath]:
        """Return the candidate edit paths that consume one input turn."""
        paths = [(self._costs.delete, b"D", state)]
        if letter != UNUSABLE:
            truncation_cost = self._costs.truncated * letter.isupper()
            paths.append(
                (
                    truncation_cost + self._costs.rerole,
                    b"R",
                    _STATE_AFTER_EXPECTED_ROLE[state],
                )
            )
            if letter.lower() in _TRANSITIONS[state]:
                paths.append(
                    (truncation_cost, b"K", _TRANSITIONS[state][letter.lower()])
                )
        return [
            (cost + next_costs[next_state], edit, next_state)
            for cost, edit, next_state in paths
        ]

    def _with_insertions(self, best_paths: list[_EditPath]) -> _Solution:
        """Build a node's solution, adding insertions where they improve a path.

        Insertions consume no input, and two are enough to get to any state reachable by insertion.
        """
        for _ in range(2):
            next_paths = (best_paths[state] for state in _STATE_AFTER_EXPECTED_ROLE)
            insertion_paths = [
                (self._costs.insert + cost, b"I" + edits, next_state)
                for cost, edits, next_state in next_paths
            ]
            best_paths = list(map(min, best_paths, insertion_paths))
        min_cost = min(best_paths)[0]
        relative_costs = tuple(path[0] - min_cost for path in best_paths)
        moves = tuple(path[1:] for path in best_paths)
        self.solutions += 1
        return _Solution(
            relative_costs,
            min_cost,
            moves,
            self._by_costs.setdefault(relative_costs, {}),
        )
