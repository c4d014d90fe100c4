"""Infer the format of a set of strings as a probabilistic automaton, using state merging.

Implements ALERGIA (Carrasco and Oncina, 1994). The strings form a prefix tree, and states whose
suffix distributions are indistinguishable under a Hoeffding test are merged. Edges are labeled with
character *classes* so that random credentials share paths. Each state still counts individual
characters, which keeps a fixed prefix distinct from the random body that follows it.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

PUNCTUATION = "+/_-"
SEPARATORS = ".="
CHARACTER_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *SEPARATORS,
    PUNCTUATION,
)
ALPHABET = "".join(CHARACTER_CLASSES)
_END = "$"
_CHAR_TO_CLASS = {
    char: members for members in (*CHARACTER_CLASSES, _END) for char in members
}


@dataclass(eq=False)
class _State:
    seen: Counter = field(default_factory=Counter)
    successors: dict[str, "_State"] = field(default_factory=dict)


@dataclass(frozen=True)
class Automaton:
    """A transition table of (cost in bits, next state) per state and character; starts at 0."""

    moves: list[dict[str, tuple[float, int]]]

    def bits(self, text: str) -> float:
        """Return the negative log2 probability of ``text``, which must use only ``ALPHABET``."""
        total, state, transitions = 0.0, 0, self.moves
        for char in text:
            cost, state = transitions[state][char]
            total += cost
        return total + transitions[state][_END][0]


def _build_prefix_tree(strings: Iterable[str]) -> _State:
    root = _State()
    for text in strings:
        state = root
        for char in text:
            state.seen[char] += 1
            if _CHAR_TO_CLASS[char] not in state.successors:
                state.successors[_CHAR_TO_CLASS[char]] = _State()
            state = state.successors[_CHAR_TO_CLASS[char]]
        state.seen[_END] += 1
    return root


def _count_by_char_class(char_counts: Counter) -> Counter:
    totals = Counter()
    for char, count in char_counts.items():
        totals[_CHAR_TO_CLASS[char]] += count
    return totals


def _are_compatible(
    target: _State, candidate: _State, bound_factor: float, incompatible_pairs: set
) -> bool:
    """Check that frequencies agree within the Hoeffding bound for two states and their descendants.

    Pairs leading to a mismatch are cached in ``incompatible_pairs`` to avoid traversing long paths
    twice.
    """
    stack, path = [(0, target, candidate)], []
    while stack:
        depth, a, b = stack.pop()
        path[depth:] = [(a, b)]
        total_a, total_b = a.seen.total(), b.seen.total()
        tolerance = bound_factor * (total_a**-0.5 + total_b**-0.5)
        if tolerance >= 1:
            continue
        if (a, b) in incompatible_pairs or any(
            abs(counts_a[key] / total_a - counts_b[key] / total_b) > tolerance
            for counts_a, counts_b in (
                (a.seen, b.seen),
                (_count_by_char_class(a.seen), _count_by_char_class(b.seen)),
            )
            for key in {*counts_a, *counts_b}
        ):
            incompatible_pairs.update(path)
            return False
        shared_edges = sorted(a.successors.keys() & b.successors.keys())
        stack += [
            (depth + 1, a.successors[edge], b.successors[edge]) for edge in shared_edges
        ]
    return True


def _merge_states(target: _State, source: _State) -> None:
    """Merge the subtree of ``source`` into ``target``, keeping the automaton deterministic."""
    stack = [(target, source)]
    while stack:
        a, b = stack.pop()
        a.seen.update(b.seen)
        for edge, successor in b.successors.items():
            if a.successors.setdefault(edge, successor) is not successor:
                stack.append((a.successors[edge], successor))


def _compute_bit_costs(char_counts: Counter) -> dict[str, float]:
    """Compute each character's cost in bits from smoothed class and within-class probabilities."""
    class_counts = _count_by_char_class(char_counts)
    num_classes = len(CHARACTER_CLASSES) + 1
    costs = {}
    for char, char_class in _CHAR_TO_CLASS.items():
        class_prob = (class_counts[char_class] + 0.1 / num_classes) / (
            char_counts.total() + 0.1
        )
        conditional_prob = (char_counts[char] + 0.5) / (
            class_counts[char_class] + 0.5 * len(char_class)
        )
        costs[char] = -math.log2(class_prob * conditional_prob)
    return costs


def infer_automaton(strings: Iterable[str], significance: float = 0.01) -> Automaton:
    """Infer an automaton from strings over ``ALPHABET``; a lower ``significance`` merges more."""
    bound_factor = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {_build_prefix_tree(sorted(strings)): 0}
    incompatible_pairs = set()
    while frontier := [
        (parent, edge, child)
        for parent in state_ids
        for edge, child in parent.successors.items()
        if child not in state_ids
    ]:
        parent, edge, candidate = max(frontier, key=lambda entry: entry[2].seen.total())
        # Try the parent first: a low-count branch matches any state, but likely behaves like it.
        targets = (parent, *sorted(state_ids, key=lambda state: -state.seen.total()))
        target = next(
            (
                s
                for s in targets
                if _are_compatible(s, candidate, bound_factor, incompatible_pairs)
            ),
            None,
        )
        if target is None:
            state_ids[candidate] = len(state_ids)
        else:
            parent.successors[edge] = target
            _merge_states(target, candidate)
    return Automaton(
        [
            {
                char: (
                    cost,
                    state_ids[state.successors.get(_CHAR_TO_CLASS[char], state)],
                )
                for char, cost in _compute_bit_costs(state.seen).items()
            }
            for state in state_ids
        ]
    )
