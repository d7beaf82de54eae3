"""Credentials in texts, by patterns and by formats learned from the credentials those find.

The base patterns label credentials.  From a bounded sample of each kind a
probabilistic automaton is inferred: the strings form a prefix tree, and states
whose continuations don't differ significantly are merged.  Every other
token of at least twelve characters is then scored by how much likelier the automata make it
than an automaton learned from ordinary long tokens does.
"""

from __future__ import annotations

import heapq
import re
import sys
from collections.abc import Iterator, Sequence
from math import inf, log, sqrt
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The code that runs in tasks ships with them, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("assign", "access", "hex", "learned")
ORDINARY = "ordinary"
# The look-ahead passes over most places without trying each name there.
ASSIGN = re.compile(
    r"""(?=[past])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LONG = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
# What a text must hold for ASSIGN or HEX to match.  Looking for it in the bytes is much faster than the patterns are.
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
HEX_AS_ZERO = bytes(ord("0") if byte in b"0123456789abcdef" else ord(" ") for byte in range(256))


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, credential)`` of the base patterns' matches, by start and kind."""
    found = [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    raw = text.encode()
    if b"0" * 16 in raw.translate(HEX_AS_ZERO):
        found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    lower = raw.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    return sorted(found)


def other_tokens(text: str, spans: list[tuple[int, int, int, str]]) -> Iterator[re.Match]:
    """Long tokens that touch none of the spans."""
    ends, at, reach = sorted((s[0], s[2]) for s in spans), 0, -1
    for m in LONG.finditer(text):
        while at < len(ends) and ends[at][0] < m.end():
            reach = max(reach, ends[at][1])
            at += 1
        if reach <= m.start():
            yield m


def _symbol(char: str) -> tuple[str, int]:
    """A character's class and the size of the class."""
    if char in "0123456789":
        return "0", 10
    if char in "abcdef":
        return "a", 6
    if "a" <= char <= "z":
        return "z", 20
    if "A" <= char <= "Z":
        return "A", 26
    return char, 1


SYMBOLS = {c: _symbol(c) for c in map(chr, range(128))}


class Automaton(NamedTuple):
    """Per state: strings that pass it, strings that end in it, and for each symbol the next state and how often.

    ``steps`` has the next state and the log-likelihood for each character.
    """

    passed: list[int]
    ended: list[int]
    moves: list[dict[str, list[int]]]
    steps: Sequence[dict[str, tuple[int, float]]] = ()


def infer(strings: list[str], confidence: float = 0.05) -> Automaton:
    """Merge the states of the strings' prefix tree that are statistically compatible."""
    tree = Automaton([0], [0], [{}])
    for string in strings:
        state = 0
        for char in string:
            tree.passed[state] += 1
            move = tree.moves[state].setdefault(SYMBOLS[char][0], [len(tree.passed), 0])
            if move[0] == len(tree.passed):
                for column, empty in zip(tree[:3], (0, 0, {}), strict=True):
                    column.append(empty)
            move[1] += 1
            state = move[0]
        tree.passed[state] += 1
        tree.ended[state] += 1
    width = sqrt(0.5 * log(2 / confidence))

    def differ(x: int, n: int, y: int, m: int) -> bool:
        return abs(x / n - y / m) > width * (n**-0.5 + m**-0.5)

    def compatible(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = tree.passed[a], tree.passed[b]
            if differ(tree.ended[a], n, tree.ended[b], m):
                return False
            for symbol in tree.moves[a].keys() | tree.moves[b].keys():
                one, two = tree.moves[a].get(symbol, (None, 0)), tree.moves[b].get(symbol, (None, 0))
                if differ(one[1], n, two[1], m):
                    return False
                if one[1] and two[1]:
                    pairs.append((one[0], two[0]))
        return True

    def fold(a: int, b: int) -> None:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            tree.passed[a] += tree.passed[b]
            tree.ended[a] += tree.ended[b]
            for symbol, (to, n) in tree.moves[b].items():
                if symbol in tree.moves[a]:
                    tree.moves[a][symbol][1] += n
                    pairs.append((tree.moves[a][symbol][0], to))
                else:
                    tree.moves[a][symbol] = [to, n]

    settled = [0]
    while True:
        fringe = [(n, -to, state, symbol) for state in settled for symbol, (to, n) in tree.moves[state].items() if to not in settled]
        if not fringe:
            return _compact(tree, settled)
        _, to, state, symbol = max(fringe)
        match = next((s for s in settled if compatible(s, -to)), None)
        if match is None:
            settled.append(-to)
        else:
            tree.moves[state][symbol][0] = match
            fold(match, -to)


def _compact(tree: Automaton, states: list[int]) -> Automaton:
    number = {state: i for i, state in enumerate(states)}
    passed = [tree.passed[s] for s in states]
    moves = [{c: [number[to], n] for c, (to, n) in tree.moves[s].items()} for s in states]
    return Automaton(passed, [tree.ended[s] for s in states], moves, [*map(_steps, passed, moves)])


def _steps(passed: int, moves: dict[str, list[int]]) -> dict[str, tuple[int, float]]:
    """A symbol never seen in a state has a small probability and leads to the start."""
    steps = {}
    for char, (symbol, size) in SYMBOLS.items():
        to, n = moves.get(symbol, (0, 0))
        steps[char] = to, log((n + 0.1) / (passed + 10) / size)
    return steps


def likelihood(string: str, automaton: Automaton) -> float:
    """Log-likelihood per character."""
    total, state, steps = 0.0, 0, automaton.steps
    for char in string:
        state, step = steps[state][char]
        total += step
    return total / len(string)


class Formats(NamedTuple):
    automata: list[Automaton]
    ordinary: Automaton
    limits: list[float]

    def matches(self, token: str) -> bool:
        usual = likelihood(token, self.ordinary)
        return any(likelihood(token, a) - usual >= limit for a, limit in zip(self.automata, self.limits, strict=True))


def learn_formats(docs: DataFrame, max_examples: int = 300) -> Formats:
    """Automata from at most ``max_examples`` credentials of each kind, and as many ordinary tokens, of all documents.

    Those with the smallest hashes are taken, in each task and then overall, so
    the sample is the same however the table is split.  A kind's limit is the
    score that 95% of its examples reach.
    """
    schema = "kind string, value string, rank long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[str, dict[str, int]] = {}
        for batch in batches:
            for text in batch.column("text").to_pylist():
                spans = base_spans(text or "")
                found = [(KINDS[kind], value) for _, kind, _, value in spans]
                found += [(ORDINARY, m[0]) for m in other_tokens(text or "", spans)]
                for kind, value in found:
                    # Very long values say no more about a format than their beginning.
                    value = value[:200]
                    least.setdefault(kind, {})[value] = xxhash.xxh64_intdigest(value) >> 1
            for kind, values in least.items():
                if len(values) > max_examples:
                    least[kind] = dict(heapq.nsmallest(max_examples, values.items(), key=lambda v: (v[1], v[0])))
        rows = [(kind, value, rank) for kind, values in least.items() for value, rank in values.items()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))], names=["kind", "value", "rank"])

    place = F.row_number().over(Window.partitionBy("kind").orderBy("rank", "value"))
    sample = docs.select("text").mapInArrow(run, schema).distinct().withColumn("place", place).filter(F.col("place") <= max_examples)
    values: dict[str, list[str]] = {}
    for row in sample.orderBy("kind", "place").collect():
        values.setdefault(row.kind, []).append(row.value)
    ordinary = infer(values.pop(ORDINARY, []))
    automata, limits = [], []
    for examples in values.values():
        automaton = infer(examples)
        scores = sorted(likelihood(e, automaton) - likelihood(e, ordinary) for e in examples)
        automata.append(automaton)
        # Fewer than ten examples are no format.
        limits.append(max(0.5, scores[len(scores) // 20]) if len(scores) >= 10 else inf)
    return Formats(automata, ordinary, limits)


def scan(docs: DataFrame, formats: Formats) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` (``kind:start:end``, in code points), one row per row.

    ``base`` has the matches of the base patterns, ``spans`` also the tokens
    that fit a learned format.  Both are in order of start, then kind.  Null
    texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, every = [], []
            for text in batch.column("text").to_pylist():
                spans = base_spans(text or "")
                more = [(m.start(), 3, m.end(), "") for m in other_tokens(text or "", spans) if formats.matches(m[0])]
                for out, found in ((base, spans), (every, sorted(spans + more))):
                    out.append([f"{KINDS[kind]}:{start}:{end}" for start, kind, end, _ in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, pa.list_(pa.string())) for x in (base, every))],
                                             names=["doc_id", "base", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, base array<string>, spans array<string>")
