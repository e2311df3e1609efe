"""Learn a string format as a probabilistic automaton and use it to score strings.

Uses ALERGIA (Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State Merging
Method", 1994): states in the examples' prefix tree are merged unless a Hoeffding test shows that
their suffix distributions differ. Random strings share few prefixes, so only characters that are
frequent at a state get a dedicated transition; the rest share a fallback. Symbols are ASCII bytes.
"""

import math
import string
from collections import defaultdict, deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SYMBOLS = 128
END = 0

_SIGNIFICANCE = 0.05
_OTHER_SYMBOL = -1
# Up to this many strings, a scalar loop is faster than numpy, and one of them may be very long.
_SMALL_SAMPLE_SIZE = 32
_OWN_BRANCH_SHARE, _OWN_BRANCH_COUNT = 0.25, 10
# A state observed to emit one character of a class may also emit the rest of that class.
_CHAR_CLASSES = (
    chr(END),
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    string.punctuation,
)
_CLASS_MEMBERSHIP = np.array(
    [[chr(symbol) in chars for chars in _CHAR_CLASSES] for symbol in range(SYMBOLS)],
    float,
)
# States reached by a single example share these arrays to save memory, as it may be very long.
_ONE_HOT_COUNTS = list(np.eye(SYMBOLS, dtype=np.int64))


@dataclass(frozen=True)
class Automaton:
    """Transition and log probability tables indexed by state and symbol. State 0 is the start."""

    next_states: np.ndarray
    log_probabilities: np.ndarray

    def log_likelihoods(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of each ``data[start:end]``, vectorized across strings."""
        totals = np.zeros(len(starts))
        states = np.zeros(len(starts), np.int64)
        positions = starts.copy()
        active = np.flatnonzero(starts < ends)
        while len(active) > _SMALL_SAMPLE_SIZE:
            transitions = states[active], data[positions[active]]
            totals[active] += self.log_probabilities[transitions]
            states[active] = self.next_states[transitions]
            positions[active] += 1
            active = active[
                (positions[active] < ends[active]) & np.isfinite(totals[active])
            ]
        for i in active:
            states[i], totals[i] = self._read_on(
                states[i], totals[i], data[positions[i] : ends[i]]
            )
        return totals + self.log_probabilities[states, END]

    def shortest(self) -> int:
        """Return the length of the shortest accepted string."""
        allowed = np.isfinite(self.log_probabilities)
        states = [0]
        length = 0
        while not allowed[states, END].any():
            states = np.unique(self.next_states[states][allowed[states]])
            length = length + 1
        return length

    def may_outweigh(self, other: "Automaton", log_odds: float) -> bool:
        """Return False only if no string's log-likelihood ratio to ``other`` reaches ``log_odds``.

        ``other`` must assign a nonzero probability to every string.
        """
        best_odds = np.full((len(self.next_states), len(other.next_states)), -np.inf)
        best_odds[0, 0] = 0
        for _ in self.next_states:
            states, other_states = np.nonzero(np.isfinite(best_odds))
            log_ratios = (
                self.log_probabilities[states] - other.log_probabilities[other_states]
            )
            odds = best_odds[states, other_states][:, None] + log_ratios
            if (odds[:, END] >= log_odds).any():
                return True
            best_odds[:] = odds[:, END] = -np.inf
            np.maximum.at(
                best_odds,
                (self.next_states[states], other.next_states[other_states]),
                odds,
            )
        # Any remaining path has entered a cycle, so its log odds may be unbounded.
        return bool(np.isfinite(best_odds).any())

    def _read_on(
        self, state: int, total: float, suffix: np.ndarray
    ) -> tuple[int, float]:
        for symbol in suffix.tobytes():
            total += self.log_probabilities.item(state, symbol)
            state = self.next_states.item(state, symbol)
            if total == -math.inf:
                break
        return state, total


def infer_automaton(examples: Sequence[bytes]) -> Automaton:
    """Infer an automaton by merging compatible states in the examples' prefix tree."""
    tree = _PrefixTree(examples)
    retained_states = [0]
    while transitions := tree.branches_leaving(retained_states):
        parent, label, state = max(
            transitions, key=lambda edge: tree.counts[edge[2]].sum()
        )
        merge_target = next(
            (other for other in retained_states if tree.compatible(other, state)), None
        )
        if merge_target is None:
            retained_states.append(state)
        else:
            tree.children[parent][label] = merge_target
            tree.fold(merge_target, state)
    return tree.automaton(retained_states)


def bigram_automaton(counts: np.ndarray) -> Automaton:
    """Build an automaton from bigram counts, using the previous symbol as the state."""
    # Treat bigrams seen once like unseen ones, so a single string cannot inflate its own score.
    smoothed = np.maximum(counts, 1)
    probabilities = smoothed / smoothed.sum(axis=1, keepdims=True)
    return Automaton(np.tile(np.arange(SYMBOLS), (SYMBOLS, 1)), np.log(probabilities))


class _PrefixTree:
    """Prefix tree with next-symbol ``counts`` and transitions (``children``) for each state."""

    def __init__(self, examples: Sequence[bytes]):
        self.counts = []
        self.children = []
        self._telling_path = []
        queue = deque([(0, [example + bytes([END]) for example in examples])])
        while queue:
            depth, state_examples = queue.popleft()
            counts = np.bincount(
                [example[depth] for example in state_examples], minlength=SYMBOLS
            )
            is_frequent = counts >= max(
                _OWN_BRANCH_SHARE * len(state_examples), _OWN_BRANCH_COUNT
            )
            examples_by_label = defaultdict(list)
            for example in state_examples:
                if (symbol := example[depth]) != END:
                    examples_by_label[
                        symbol if is_frequent[symbol] else _OTHER_SYMBOL
                    ].append(example)
            self.counts.append(
                counts
                if len(state_examples) != 1
                else _ONE_HOT_COUNTS[state_examples[0][depth]]
            )
            n_states = len(self.counts) + len(queue)
            self.children.append(
                {label: n_states + i for i, label in enumerate(examples_by_label)}
            )
            queue.extend(
                (depth + 1, child_examples)
                for child_examples in examples_by_label.values()
            )

    def branches_leaving(self, states: list[int]) -> list[tuple[int, int, int]]:
        """Return ``(parent, label, child)`` for each transition that leaves the set ``states``."""
        state_set = set(states)
        return [
            (parent, label, child)
            for parent in states
            for label, child in self.children[parent].items()
            if child not in state_set
        ]

    def compatible(self, state: int, subtree: int) -> bool:
        """Return True if symbol frequencies do not differ significantly along any shared path."""
        # Try the last distinguishing path first: in long formats it usually applies again.
        left, right = state, subtree
        for label in self._telling_path:
            if label not in self.children[left] or label not in self.children[right]:
                break
            left = self.children[left][label]
            right = self.children[right][label]
        if not self._alike([(state, subtree), (left, right)]).all():
            return False

        pairs, backpointers = [(state, subtree)], [None]
        for i, (left, right) in enumerate(pairs):
            # A single example can never produce a significant difference.
            if self.counts[right].sum() > 1:
                left_children = self.children[left]
                right_children = self.children[right]
                for label in left_children.keys() & right_children.keys():
                    pairs.append((left_children[label], right_children[label]))
                    backpointers.append((i, label))
        mismatches = np.flatnonzero(~self._alike(pairs))
        if len(mismatches):
            i, self._telling_path = mismatches[-1], deque()
            while i:
                i, label = backpointers[i]
                self._telling_path.appendleft(label)
        return not len(mismatches)

    def _alike(self, pairs: list[tuple[int, int]]) -> np.ndarray:
        counts = np.array(
            [[self.counts[state] for state in side] for side in zip(*pairs)], float
        )
        totals = counts.sum(axis=2, keepdims=True)
        diffs = np.subtract(*(counts / totals))
        bounds = math.sqrt(math.log(2 / _SIGNIFICANCE) / 2) * (totals**-0.5).sum(axis=0)
        return (abs(diffs) < bounds).all(axis=1) & (
            abs(diffs @ _CLASS_MEMBERSHIP) < bounds
        ).all(axis=1)

    def fold(self, state: int, subtree: int) -> None:
        """Merge a subtree's counts and transitions into ``state`` along matching paths."""
        pairs = [(state, subtree)]
        for target, source in pairs:
            self.counts[target] = self.counts[target] + self.counts[source]
            for label, child in self.children[source].items():
                if self.children[target].setdefault(label, child) != child:
                    pairs.append((self.children[target][label], child))

    def automaton(self, states: list[int]) -> Automaton:
        """Build a smoothed automaton from ``states``. Symbols with no transition get probability 0."""
        next_states = np.full((len(states), SYMBOLS), -1)
        for row, state in zip(next_states, states):
            for label, child in sorted(self.children[state].items()):
                row[slice(None) if label == _OTHER_SYMBOL else label] = states.index(
                    child
                )
        next_states[:, END] = 0

        # Witten-Bell smoothing: states with more distinct symbols give more weight to unseen ones.
        counts = np.array([self.counts[state] for state in states], float)
        class_means = (
            counts @ _CLASS_MEMBERSHIP / _CLASS_MEMBERSHIP.sum(axis=0)
        ) @ _CLASS_MEMBERSHIP.T
        backoff_weight = (counts > 0).sum(axis=1, keepdims=True) / counts.sum(
            axis=1, keepdims=True
        )
        weights = (counts + backoff_weight * class_means) * (next_states >= 0)
        with np.errstate(divide="ignore"):
            log_probabilities = np.log(weights / weights.sum(axis=1, keepdims=True))
        return Automaton(next_states.clip(0), log_probabilities)
