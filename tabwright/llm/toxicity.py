"""Toxicity scores from a lexicon, misspellings included.

The lexicon is learned from labelled documents: word beginnings that occur
in many toxic and hardly any other documents. Their trie is intersected
with a Levenshtein automaton of one edit, and the product is made
deterministic, so one table lookup per letter decides for a word whether
it starts with a term, with a term that has one letter wrong, missing or
added, or with neither. Whole batches of texts run through the table at once.

Every hit is then read in its window of neighbouring text: inside quotation
marks or after a word of reporting it counts as quoted, otherwise as abuse,
which weighs more when other hits are near. A misspelt term counts as most of
an exact one, unless clean documents hold that word too. A logistic model of
these counts, fitted to the same labelled documents, gives the score.

Defined cases: null and empty texts have no hits and get the model's base
score; words are lowered and compared whole; in scripts without spaces a term may
begin at any letter; a table without labelled toxic
documents gives an empty lexicon and scores at the base rate; repeated rows
are scored each.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.storage import store

# Labelled documents that the lexicon and the model are fitted to, at most.
FIT_ROWS = 8_000
_SHORTEST, _LONGEST = 4, 12
_WORD = re.compile(r"[^\W\d_]+")
_DEAD, _EXACT = 0, 1
# A misspelt term has ended, and any ending may follow.
_ENDING = (-1, 1)
# Scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana, bopomofo and Chinese characters.
_UNSPACED = ((0xE00, 0xF00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x3005, 0x3008), (0x3040, 0x3130), (0x31A0, 0x3200), (0x3400, 0xA000), (0xF900, 0xFB00), (0xFF66, 0xFFA0), (0x1B000, 0x1B170), (0x20000, 0x32000))
# A letter is a syllable or a word in these and in Korean, so two make a term.
_DENSE = re.compile("[\u1100-\u11ff\u3005-\u9fff\uac00-\ud7a3\uf900-\ufaff\uff66-\uff9f\U0001b000-\U0001b16f\U00020000-\U00031fff]")
_NEAR = 60
# What a misspelt term counts, next to 1 for an exact one. Labelled documents hold too few of them to learn it.
_MISSPELT = 0.7
_OPENING = re.compile(r"[\"“„«‹‘「『]\s*[^\"”“»›’」』]*$")
_CLOSING = re.compile(r"^[^\"“„«‹‘「『]*[\"”“»›’」』]")
_REPORTED = re.compile(r"\b(said|says|say|called|calls|call|wrote|writes|quoted?|the (?:word|term|phrase|insult))\W+(?:\w+\W+){0,3}$", re.I)


@dataclass
class Automaton:
    """States 0 (no term any more) and 1 (a term begins the word) are final; ``fuzzy`` marks ends of misspelt terms."""

    letters: np.ndarray
    step: np.ndarray
    fuzzy: np.ndarray
    start: int
    longest: int


def lexicon_automaton(terms: list[str], fuzzy_from: int = 5, harmless: Iterable[str] = ()) -> Automaton:
    """The terms' trie intersected with one edit, for terms of ``fuzzy_from`` letters or more.

    A word that begins with a ``harmless`` one is no misspelling up to there.
    """
    children: list[dict[str, int]] = [{}]
    ends: set[int] = set()
    deepest = [0]
    for term in terms:
        node = 0
        for i, c in enumerate(term):
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                deepest.append(0)
            deepest[node] = max(deepest[node], len(term))
            node = children[node][c]
        deepest[node] = max(deepest[node], len(term))
        ends.add(node)
    plain: set[int] = set()
    for word in harmless:
        node = 0
        for c in word:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                deepest.append(0)
            node = children[node][c]
        plain.add(node)
    alphabet = sorted({c for kids in children for c in kids})

    def with_gaps(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """A term's letter may be missing from the word."""
        gaps = {(kid, 1) for node, edits in places if not edits for kid in children[node].values() if deepest[kid] >= fuzzy_from}
        return frozenset(places | gaps)

    def after(places: frozenset[tuple[int, int]], c: str) -> frozenset[tuple[int, int]]:
        if _ENDING in places:
            # Only an exact term can add to that.
            places = frozenset(place for place in places if not place[1])
            found = {_ENDING}
        else:
            found = set()
        for node, edits in places:
            if c in children[node]:
                found.add((children[node][c], edits))
                if edits and children[node][c] in ends:
                    found.add(_ENDING)
            if not edits and deepest[node] >= fuzzy_from:
                found.add((node, 1))
                found.update((kid, 1) for kid in children[node].values() if deepest[kid] >= fuzzy_from)
        if any(not edits and node in plain for node, edits in found):
            exact = {place for place in found if not place[1]}
            return frozenset(place for place in with_gaps(exact) if not place[1] or place[0] not in ends)
        if _ENDING in found:
            return frozenset({_ENDING, *(place for place in found if not place[1])})
        return with_gaps(found)

    start = with_gaps({(0, 0)})
    numbers, steps, todo = {frozenset(): _DEAD, start: 2}, {_DEAD: [_DEAD] * (len(alphabet) + 1), _EXACT: [_EXACT] * (len(alphabet) + 1)}, [start]
    while todo:
        places = todo.pop()
        row = []
        for c in [*alphabet, ""]:
            to = after(places, c)
            if any(not edits and node in ends for node, edits in to):
                row.append(_EXACT)
                continue
            if to not in numbers:
                numbers[to] = len(numbers) + 1
                todo.append(to)
            row.append(numbers[to])
        steps[numbers[places]] = row
    fuzzy = np.zeros(len(steps), bool)
    for places, n in numbers.items():
        fuzzy[n] = any(node in ends or node == _ENDING[0] for node, _ in places)
    # The last place is for all letters beyond the lexicon's own.
    letters = np.full(max(map(ord, alphabet), default=0) + 2, len(alphabet), np.int32)
    letters[[ord(c) for c in alphabet]] = np.arange(len(alphabet))
    table = np.array([steps[i] for i in range(len(steps))], np.int32)
    return Automaton(letters, table, fuzzy, 2, max(map(len, terms), default=0))


_IS_DIGIT = np.array([chr(i).isdecimal() for i in range(0x110000)])
_IS_LETTER = np.array([chr(i).isalpha() for i in range(0x110000)])
_IS_UNSPACED = np.zeros(0x110000, bool)
for _from, _to in _UNSPACED:
    _IS_UNSPACED[_from:_to] = _IS_LETTER[_from:_to]


def _word_places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; without spaces between them, one may start at any letter."""
    letter = np.concatenate([[False], _IS_LETTER[codes], [False]])
    turns = np.flatnonzero(letter[1:] != letter[:-1])
    starts, ends = turns[::2], turns[1::2]
    # One digit between letters belongs to the word, as a wrong letter; more would be too many.
    joined = np.flatnonzero(starts[1:] - ends[:-1] == 1)
    joined = joined[_IS_DIGIT[codes[ends[joined]]]]
    if len(joined):
        last = np.delete(np.arange(len(ends)), joined)
        ends = ends[last[np.searchsorted(last, np.arange(len(ends)))]]
    anywhere = np.flatnonzero(_IS_UNSPACED[codes])
    if len(anywhere):
        # A word of another script may follow such a letter directly.
        after = anywhere[letter[anywhere + 2]] + 1
        starts = np.union1d(starts, np.concatenate([anywhere, after]))
        ends = ends[np.searchsorted(ends, starts, side="right")]
    return starts, ends


def _apart(starts: np.ndarray, ends: np.ndarray, exact: np.ndarray) -> np.ndarray:
    """Which hits stay: a misspelt one beside another in the same run of letters is the same term, begun elsewhere."""
    beside = (np.diff(starts) <= 2) & (ends[1:] == ends[:-1])
    return exact | ~(np.append(False, beside)[: len(exact)] | np.append(beside & exact[1:], False)[: len(exact)])


def find_terms(texts: list[str], automaton: Automaton) -> Iterator[list[tuple[int, int, bool]]]:
    """For each text its hits: (start, end, exact), by code point of the lowered text."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts, ends = _word_places(codes)
    letters = automaton.letters[np.minimum(codes, len(automaton.letters) - 1)]
    state, active = np.full(len(starts), automaton.start, np.int32), np.arange(len(starts))
    for i in range(automaton.longest + 2):
        active = active[(starts[active] + i < ends[active]) & (state[active] > _EXACT)]
        if not len(active):
            break
        state[active] = automaton.step[state[active], letters[starts[active] + i]]
    hit = np.flatnonzero((state == _EXACT) | automaton.fuzzy[state])
    hit = hit[_apart(starts[hit], ends[hit], state[hit] == _EXACT)]
    edges = np.cumsum([0] + [len(t) + 1 for t in texts])
    of = np.searchsorted(starts[hit], edges)
    for i in range(len(texts)):
        some = hit[of[i] : of[i + 1]]
        yield [(int(a - edges[i]), int(b - edges[i]), bool(e)) for a, b, e in zip(starts[some], ends[some], state[some] == _EXACT)]


def is_quoted(text: str, start: int, end: int) -> bool:
    """Whether the window around a hit quotes or reports it."""
    left, right = text[max(0, start - _NEAR) : start], text[end : end + _NEAR]
    return bool(_OPENING.search(left) and _CLOSING.search(right) or _REPORTED.search(left))


def _in_blocks(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts lowered, in blocks of about a million letters; a text is never cut."""
    block, size = [], 0
    for t in texts:
        block.append((t or "").lower())
        size += len(block[-1])
        if size > 1_000_000:
            yield block
            block, size = [], 0
    yield block


def features(texts: list[str | None], automaton: Automaton) -> np.ndarray:
    """Per text: abuse, quoted hits, and the densest window; a misspelt term counts as a part of an exact one."""
    out = np.zeros((len(texts), 3))
    found = ((text, hits) for block in _in_blocks(texts) for text, hits in zip(block, find_terms(block, automaton)))
    for row, (text, hits) in zip(out, found):
        own = [(a, 1.0 if exact else _MISSPELT) for a, b, exact in hits if not is_quoted(text, a, b)]
        places, sums = np.array([a for a, _ in own]), np.cumsum([0.0, *(part for _, part in own)])
        crowd = (sums[np.searchsorted(places, places + 2 * _NEAR)] - sums[:-1]).max(initial=0)
        quoted = sum(1.0 if exact else _MISSPELT for *_, exact in hits) - sums[-1]
        row[:] = np.log1p([sums[-1], quoted, crowd])
    return out


@dataclass
class Model:
    automaton: Automaton
    weights: np.ndarray
    terms: list[str]

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-(features(texts, self.automaton) @ self.weights[1:] + self.weights[0])))


def _first_places(text: str) -> dict[str, str]:
    """Each word, or what follows a letter where no spaces part words, and what stands before its first place."""
    first: dict[str, str] = {}
    before = ""
    for word in _WORD.findall(text):
        first.setdefault(word, before)
        if not word.isascii():
            for i in range(len(word)):
                if _IS_UNSPACED[ord(word[i])] or i and _IS_UNSPACED[ord(word[i - 1])]:
                    first.setdefault(word[i : i + _LONGEST], word[max(0, i - 3) : i] or before)
        before = word
    return first


def _shortest(word: str) -> int:
    return 2 if _DENSE.match(word) else _SHORTEST


def _contexts(docs: DataFrame, only: set[str] | None = None) -> dict[str, int]:
    """After how many different words each word beginning first occurs in a document.

    Unlike a count of documents, copies of one passage do not add to it.
    """
    heads = {p[: _shortest(p)] for p in only or ()}

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = set()
            for t in b["text"]:
                first: dict[str, str] = {}
                for word, before in reversed(_first_places((t or "").lower()).items()):
                    least = _shortest(word)
                    if len(word) >= least and (only is None or word[:least] in heads):
                        first.update((word[:n], before) for n in range(least, min(len(word), _LONGEST) + 1))
                found.update((p, zlib.crc32(w.encode("utf-8", "surrogatepass"))) for p, w in first.items() if only is None or p in only)
            yield pd.DataFrame(list(found), columns=["part", "place"]).astype({"part": str, "place": "int64"})

    counts = docs.select("text").mapInPandas(work, "part string, place long").groupBy("part").agg(F.countDistinct("place").alias("n"))
    least = max(3, docs.count() // 100) if only is None else 1
    return {r["part"]: r["n"] for r in counts.filter(F.col("n") >= least).collect()}


def learn_terms(labelled: DataFrame, ratio: float = 50.0) -> list[str]:
    """Word beginnings at least ``ratio`` times as frequent in toxic documents, each as long as it stays as frequent."""
    toxic, clean = labelled.filter("label = 1"), labelled.filter("label = 0")
    in_toxic = _contexts(toxic)
    in_clean = _contexts(clean, set(in_toxic)) if in_toxic else {}
    even = max(1, toxic.count()) / max(1, clean.count())
    telling = {p for p, n in in_toxic.items() if n >= ratio * even * (in_clean.get(p, 0) + 0.5)}
    terms = []
    for part in sorted(p for p in telling if p[:-1] not in telling):
        while longer := [p for p in telling if len(p) == len(part) + 1 and p.startswith(part) and in_toxic[p] >= 0.9 * in_toxic[part]]:
            part = longer[0]
        terms.append(part)
    return terms


def harmless_words(labelled: DataFrame, automaton: Automaton, ratio: float = 10.0) -> list[str]:
    """Words that only look like misspelt terms: in several clean documents, and not ``ratio`` times as frequent in toxic ones."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = []
            for label, text in zip(b["label"], b["text"]):
                text = (text or "").lower()
                found += [(w, label) for w in {text[a:e] for a, e, exact in next(find_terms([text], automaton)) if not exact}]
            yield pd.DataFrame(found, columns=["word", "label"]).astype({"word": str, "label": "int64"})

    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    even = sizes.get(1, 0) / max(1, sizes.get(0, 0))
    counts = labelled.select("label", "text").mapInPandas(work, "word string, label long").groupBy("word")
    counts = counts.agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic"))
    return sorted(r["word"] for r in counts.filter((F.col("clean") > 1) & (F.col("toxic") < ratio * even * F.col("clean"))).collect())


def fit(labelled: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Fit lexicon and model to at most ``rows`` labelled documents (text, label), chosen by hash."""
    sample = store(labelled.select("text", "label").orderBy(F.xxhash64("text"), "label").limit(rows).repartition(32), "toxicity_sample")
    terms = learn_terms(sample)
    automaton = lexicon_automaton(terms)
    automaton = lexicon_automaton(terms, harmless=harmless_words(sample, automaton))

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            x = features(b["text"].tolist(), automaton)
            yield pd.DataFrame({f"x{i}": x[:, i] for i in range(3)} | {"label": b["label"].astype("int64")})

    found = sample.mapInPandas(work, "x0 double, x1 double, x2 double, label long").toPandas().to_numpy(float)
    return Model(automaton, _logistic(found[:, :-1], found[:, -1]), terms)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model, its constant first, by Newton's method; the constant is not shrunk."""
    x = np.column_stack([np.ones(len(x)), x])
    w, shrink = np.zeros(x.shape[1]), np.diag([1e-3] + [ridge] * (x.shape[1] - 1))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x + shrink, x.T @ (p - y) + shrink @ w)
    return w


def with_scores(docs: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 in column ``name``."""

    def work(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return docs.withColumn(name, F.pandas_udf(work, "double")(F.col(text)))
