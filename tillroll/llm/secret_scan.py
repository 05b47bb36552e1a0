"""Leaked credentials found by one automaton for all rules.

The rules' regular expressions are compiled once, by subset construction and
minimisation, into one table of transitions.  A text is then read a single
time, one byte per character, whatever the number of rules; the automaton
tells where matches end, and the few matches are traced back to their start.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import numpy as np
from pyspark.sql import DataFrame

from tillroll.llm.texts import annotate


@dataclass(frozen=True)
class Rule:
    """A kind of credential.  ``tail`` is the least number of characters from
    the first at which the pattern is complete, ``length`` that of the match;
    shorter matches are dropped."""

    kind: str
    pattern: str
    length: int = 0
    tail: int = 0
    ignore_case: bool = False


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        tail=8,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("github", r"gh[opsu]_[A-Za-z0-9]+", length=40),
    Rule("slack", r"xox[abpr]-[A-Za-z0-9-]+", length=24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


class _Pattern:
    """A rule as a nondeterministic automaton whose edges carry byte sets."""

    def __init__(self, rule: Rule) -> None:
        self._ignore_case = rule.ignore_case
        self.edges: list[list[tuple[frozenset[int], int]]] = [[]]
        self.free: list[list[int]] = [[]]
        self.final = self._sequence(_parser.parse(rule.pattern), 0)
        self.start = self.closed({0})
        self.back: dict[int, list[tuple[frozenset[int], int]]] = defaultdict(list)
        self.back_free: dict[int, list[int]] = defaultdict(list)
        for state, edges in enumerate(self.edges):
            for letters, following in edges:
                self.back[following].append((letters, state))
            for following in self.free[state]:
                self.back_free[following].append(state)

    def _add(self) -> int:
        self.edges.append([])
        self.free.append([])
        return len(self.edges) - 1

    def _letters(self, kind: object, value: object) -> frozenset[int]:
        if kind is op.LITERAL:
            letters = {value}
        elif kind is op.RANGE:
            letters = set(range(value[0], value[1] + 1))
        elif kind is op.IN:
            letters = set().union(*(self._letters(*item) for item in value))
        else:
            raise ValueError(f"a rule may not use {kind}")
        if self._ignore_case:
            letters |= {ord(f(chr(x))) for x in letters for f in (str.lower, str.upper)}
        return frozenset(letters)

    def _sequence(self, items: Iterable, state: int) -> int:
        for kind, value in items:
            if kind is op.SUBPATTERN:
                state = self._sequence(value[3], state)
            elif kind is op.BRANCH:
                end = self._add()
                for branch in value[1]:
                    self.free[self._sequence(branch, state)].append(end)
                state = end
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    before, state = state, self._sequence(body, state)
                if most is op.MAXREPEAT:
                    if least == 0:
                        before = self._add()
                        self.free[state].append(before)
                        state = self._sequence(body, before)
                        end = self._add()
                        self.free[before].append(end)
                        self.free[state].append(before)
                        state = end
                    else:
                        self.free[state].append(before)
                else:
                    end = self._add()
                    for _ in range(most - least):
                        self.free[state].append(end)
                        state = self._sequence(body, state)
                    self.free[state].append(end)
                    state = end
            else:
                following = self._add()
                self.edges[state].append((self._letters(kind, value), following))
                state = following
        return state

    def closed(self, states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for following in self.free[todo.pop()]:
                if following not in states:
                    states.add(following)
                    todo.append(following)
        return frozenset(states)

    def step(self, states: frozenset[int], letter: int) -> frozenset[int]:
        """Next states when searching for the leftmost, longest match.

        Until a match is complete, another may start at any character.  Once
        it is, only that match goes on; when it ends, the search starts anew.
        """
        after = {to for s in states for letters, to in self.edges[s] if letter in letters}
        complete = [s for s in after if self.final in self.closed({s})]
        if complete:
            return self.closed(set(complete))
        if self.final in states:
            if after:
                raise ValueError("a complete match may only end or stay complete")
            return self.step(self.start, letter)
        return self.closed(after) | self.start

    def start_before(self, data: bytes, last: int, floor: int) -> int:
        """Start of the longest match that ends with the byte at ``last``."""
        states, found = {self.final}, last
        for position in range(last, floor - 2, -1):
            todo = list(states)
            while todo:
                for earlier in self.back_free[todo.pop()]:
                    if earlier not in states:
                        states.add(earlier)
                        todo.append(earlier)
            if 0 in states:
                found = position + 1
            if position < floor:
                break
            states = {to for s in states for letters, to in self.back[s] if data[position] in letters}
            if not states:
                break
        return found


class SecretAutomaton:
    """All rules as one minimal deterministic automaton."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        self.patterns = [_Pattern(rule) for rule in rules]
        # Bytes that no rule tells apart share a column of the table.
        sets = {letters for p in self.patterns for edges in p.edges for letters, _ in edges}
        columns: dict[tuple, int] = {}
        self.column = bytes(columns.setdefault(tuple(b in s for s in sets), len(columns)) for b in range(256))
        sample = [self.column.index(c) for c in range(len(columns))]
        first = tuple(p.start for p in self.patterns)
        numbers, order, table = {first: 0}, [first], []
        steps: dict[tuple, frozenset[int]] = {}
        for state in order:  # grows while it is read
            row = []
            for letter in sample:
                following = []
                for i, pattern in enumerate(self.patterns):
                    key = (i, state[i], letter)
                    if key not in steps:
                        steps[key] = pattern.step(state[i], letter)
                    following.append(steps[key])
                following = tuple(following)
                if following not in numbers:
                    numbers[following] = len(order)
                    order.append(following)
                row.append(numbers[following])
            table.append(row)
        accepts = np.array([sum((p.final in s) << i for i, (p, s) in enumerate(zip(self.patterns, state, strict=True))) for state in order])
        self.transitions, self.accepts = _minimised(np.array(table), accepts)

    def scan(self) -> Callable[[str], list[tuple[int, int, int]]]:
        """A function giving (start, rule number, end) of a text's credentials."""
        rows: list[list] = [[] for _ in self.accepts]
        for row, following, accepted in zip(rows, self.transitions.tolist(), self.accepts.tolist(), strict=True):
            row.extend([rows[state] for state in following] + [accepted])
        column = self.column

        def spans(text: str) -> list[tuple[int, int, int]]:
            # One byte per character; characters beyond Latin-1 match no rule.
            data = text.encode("latin-1", "replace")
            row, complete = rows[0], []
            for position, letter in enumerate(data.translate(column)):
                row = row[letter]
                if row[-1]:
                    complete.append((position, row[-1]))
            return self._traced(data, complete) if complete else []

        return spans

    def _traced(self, data: bytes, complete: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        found = []
        for number, (rule, pattern) in enumerate(zip(self.rules, self.patterns, strict=True)):
            ends = [position for position, accepted in complete if accepted >> number & 1]
            floor = 0
            for i, first in enumerate(ends):
                if i and ends[i - 1] == first - 1:
                    continue
                last = first
                while i + 1 < len(ends) and ends[i + 1] == last + 1:
                    i, last = i + 1, last + 1
                start = pattern.start_before(data, first, floor)
                if last + 1 - start >= rule.length and last + 1 - first >= rule.tail:
                    found.append((start, number, last + 1))
                floor = last + 1
        return sorted(found)


def _minimised(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same automaton with equivalent states merged; state 0 stays first."""
    _, block = np.unique(accepts, return_inverse=True)
    while True:
        _, first, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == block.max():
            break
        block = finer
    order = np.argsort(first)
    number = np.empty_like(order)
    number[order] = np.arange(len(order))
    return number[finer][table[first[order]]], accepts[first[order]]


def scan_secrets(documents: DataFrame, more_rules: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """One row per document with the credentials found in it.

    ``spans`` lists ``kind:start:end`` by start, in characters with the end
    excluded; ``base_sha256`` digests those of the base kinds alone.  Matches
    of one kind never overlap, those of different kinds may.  A null or empty
    text has none; repeated rows are scanned each on their own, and further
    columns are ignored.
    """
    automaton = SecretAutomaton((*BASE_RULES, *more_rules))
    kinds = [rule.kind for rule in automaton.rules]

    def make() -> Callable:
        spans = automaton.scan()

        def one(text: str) -> tuple:
            found = spans(text)
            said = [f"{kinds[number]}:{start}:{end}" for start, number, end in found]
            base = ",".join(x for x, (_, number, _) in zip(said, found, strict=True) if number < len(BASE_RULES))
            counts = [sum(number == n for _, number, _ in found) for n in range(len(BASE_RULES))]
            return (*counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(said))

        def compute(texts: Iterator[str]) -> Iterable[tuple]:
            return map(one, texts)

        return compute

    return annotate(documents, make, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
