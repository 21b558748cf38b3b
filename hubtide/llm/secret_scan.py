"""Finding credentials by pattern and by a format grammar learned from them.

Patterns find credentials that a keyword or a prefix gives away.  Those are
the labelled examples from which a probabilistic automaton is inferred: their
prefix tree, with states merged while their continuations are statistically
compatible.  A second automaton comes from ordinary long words.  Every other
token of at least twelve characters is then scored by how much likelier it is as
a credential, of a learned format or of random characters, than as a word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubtide.session import materialize

KINDS = ("assign", "access", "hex", "format")

# Values of a credential may hold these characters: A-Z a-z 0-9 + / _ . = -
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{12,}")

Automaton = tuple[list[dict[str, tuple[int, float]]], list[float]]


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the credentials that patterns find, in that order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def symbols(token: str) -> str:
    """A token as character classes: letters a-f and the others apart, in both cases, digits, punctuation."""
    return token.translate(_CLASSES)


_CLASSES = {ord(c): name for name, group in {
    "x": "abcdef", "l": "ghijklmnopqrstuvwxyz", "X": "ABCDEF", "U": "GHIJKLMNOPQRSTUVWXYZ",
    "9": "0123456789", "-": "+/_.=-"}.items() for c in group}
_ALPHABET = "xlXU9-"

# Keys of random characters, about twenty of them: no corpus shows every format with a keyword beside it.
_RANDOM: Automaton = ([{s: (0, math.log(0.95 * list(_CLASSES.values()).count(s) / len(_CLASSES))) for s in _ALPHABET}], [math.log(0.05)])


def infer_automaton(examples: Iterable[str], alpha: float = 0.05, depth: int = 24) -> Automaton:
    """Merge compatible states of the examples' prefix tree into a probabilistic automaton.

    Two states are compatible if the shares of every next symbol, and of
    ending, differ by no more than Hoeffding's bound at level ``alpha``, and
    so do the states behind them.  Beyond ``depth`` symbols the tree folds
    back one level, so repeated formats loop.  Returns, for each state, its
    moves (symbol to next state and log-probability) and the log-probability
    of ending there.
    """
    moves: list[dict[str, int]] = [{}]
    passed: list[Counter] = [Counter()]
    for word, times in Counter(examples).items():
        state, level = 0, 0
        for symbol in word:
            passed[state][symbol] += times
            if level == depth:
                continue
            if symbol not in moves[state]:
                moves[state][symbol] = len(moves)
                moves.append({})
                passed.append(Counter())
            state, level = moves[state][symbol], level + 1
        passed[state][""] += times
    for state, counts in enumerate(passed):
        for symbol in counts:
            if symbol and symbol not in moves[state]:
                moves[state][symbol] = state

    bound = math.sqrt(0.5 * math.log(2 / alpha))

    def differs(a: int, b: int) -> bool:
        n, m = passed[a].total(), passed[b].total()
        if not n or not m:
            return False
        most = bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
        return any(abs(passed[a][s] / n - passed[b][s] / m) > most for s in {*passed[a], *passed[b]})

    def compatible(a: int, b: int) -> bool:
        todo, seen = [(a, b)], set()
        while todo:
            pair = todo.pop()
            if pair in seen or pair[0] == pair[1]:
                continue
            seen.add(pair)
            if differs(*pair):
                return False
            todo += [(moves[pair[0]][s], moves[pair[1]][s]) for s in moves[pair[0]].keys() & moves[pair[1]].keys()]
        return True

    merged: dict[int, int] = {}

    def find(state: int) -> int:
        while state in merged:
            state = merged[state]
        return state

    def merge(a: int, b: int) -> None:
        todo = [(a, b)]
        while todo:
            a, b = map(find, todo.pop())
            if a == b:
                continue
            merged[b] = a
            passed[a] += passed[b]
            for symbol, to in moves[b].items():
                if symbol in moves[a]:
                    todo.append((moves[a][symbol], to))
                else:
                    moves[a][symbol] = to

    kept, border = [0], [moves[0][s] for s in sorted(moves[0])]
    while border:
        state = find(border.pop(0))
        if state in kept:
            continue
        for other in kept:
            if find(other) == other and compatible(other, state):
                merge(other, state)
                break
        else:
            kept.append(state)
            border += [moves[state][s] for s in sorted(moves[state])]
        border += [to for k in kept if find(k) == k for s in sorted(moves[k]) if (to := find(moves[k][s])) not in kept and to not in border]

    numbers = {state: i for i, state in enumerate(s for s in range(len(moves)) if s not in merged)}
    states, ends = [], []
    for state in numbers:
        total = passed[state].total() + 0.5 * (len(_ALPHABET) + 1)
        chance = {s: math.log((passed[state][s] + 0.5) / total) for s in [*_ALPHABET, ""]}
        states.append({s: (numbers[find(moves[state][s])] if s in moves[state] else 0, chance[s]) for s in _ALPHABET})
        ends.append(chance[""])
    return states, ends


def log_likelihood(automaton: Automaton, word: str) -> float:
    """Log-probability of a word of :func:`symbols`."""
    states, ends = automaton
    state, total = 0, 0.0
    for symbol in word:
        state, chance = states[state][symbol]
        total += chance
    return total + ends[state]


def credential_score(token: str, secret: Automaton, ordinary: Automaton) -> float:
    """Logarithm of how much likelier a token is as a credential than as an ordinary one.

    A word in capitals is as ordinary as in small letters.
    """
    word = symbols(token)
    plain = log_likelihood(ordinary, word)
    if token.isupper():
        plain = max(plain, log_likelihood(ordinary, symbols(token.lower())))
    return max(log_likelihood(secret, word), log_likelihood(_RANDOM, word)) - plain


def _free_tokens(text: str, spans: Sequence[tuple[int, int, int]]) -> Iterator[re.Match]:
    """Tokens that overlap none of the spans, which are ordered by start."""
    at = covered = 0
    for m in _TOKEN.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            covered = max(covered, spans[at][2])
            at += 1
        if covered <= m.start():
            yield m


def learn_formats(docs: DataFrame, documents: int = 20_000, examples: int = 5_000) -> tuple[Automaton, Automaton]:
    """Automata of credentials and of ordinary long tokens.

    The labelled examples come from a bounded sample: about ``documents``
    rows, chosen by a hash of doc_id and text, and of each kind at most
    ``examples`` different formats.
    """
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in batch.column(0).to_pylist():
                spans = known_spans(text)
                for start, kind, end in spans:
                    value = text[start:end]
                    if kind == 0:
                        value = _ASSIGN.match(value)[2]
                    found.add((True, symbols(value)))
                found.update((False, symbols(m[0])) for m in _free_tokens(text, spans))
            yield pa.RecordBatch.from_pylist([{"secret": s, "word": w} for s, w in sorted(found)],
                                             pa.schema([("secret", pa.bool_()), ("word", pa.string())]))

    texts = docs.filter("text is not null")
    share = min(1.0, documents / max(1, texts.count()))
    sample = texts.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < int(share * (1 << 30))).select("text")
    words = materialize(sample.mapInArrow(tokens, "secret boolean, word string").distinct())
    learned = []
    for secret in (True, False):
        rows = words.filter(F.col("secret") == secret).orderBy(F.xxhash64("word"), "word").limit(examples).collect()
        learned.append(infer_automaton(r.word for r in rows))
    return learned[0], learned[1]


def find_secrets(docs: DataFrame, formats: tuple[Automaton, Automaton], threshold: float = 12.0) -> DataFrame:
    """Credentials in every whole text, as ``secrets``: an array of (kind, start, end).

    Positions count code points; end is exclusive.  The kinds ``assign``,
    ``access`` and ``hex`` come from patterns.  ``format`` marks a further
    token of at least 12 characters whose :func:`credential_score` reaches
    ``threshold`` and that overlaps no other; lines of punctuation are none.  Spans are ordered by start, then kind.  NULL and
    empty texts have none.  All columns of ``docs`` are kept; one named
    secrets is replaced.
    """
    docs = docs.drop("secrets")
    model = docs.sparkSession.sparkContext.broadcast(formats)

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        secret, ordinary = model.value
        for column in texts:
            yield pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in _spans(text or "", secret, ordinary, threshold)]
                            for text in column.to_pylist()],
                           pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    scanned = F.arrow_udf(scan, "array<struct<kind string, start bigint, end bigint>>")
    return docs.withColumn("secrets", scanned("text"))


def _spans(text: str, secret: Automaton, ordinary: Automaton, threshold: float) -> Sequence[tuple[int, int, int]]:
    found = known_spans(text)
    more = []
    for m in _free_tokens(text, found):
        token = m[0]
        if not token.strip("+/_=-"):
            continue
        if credential_score(token, secret, ordinary) >= threshold:
            more.append((m.start(), 3, m.end()))
    return sorted(found + more) if more else found


def redact(docs: DataFrame, mark: str = "[REDACTED]") -> DataFrame:
    """Replace the spans of ``secrets`` in ``text`` by ``mark``; overlapping ones by one mark."""
    def cut(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, found in texts:
            yield pa.array([_without(t, spans, mark) if spans else t
                            for t, spans in zip(column.to_pylist(), found.to_pylist(), strict=True)], pa.string())

    return docs.withColumn("text", F.arrow_udf(cut, "string")("text", "secrets"))


def _without(text: str, spans: list[dict], mark: str) -> str:
    kept, at = [], 0
    for span in spans:
        if span["start"] >= at:
            kept += [text[at:span["start"]], mark]
        at = max(at, span["end"])
    return "".join(kept) + text[at:]
