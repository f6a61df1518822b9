"""Secrets in text, by patterns and by a conditional random field.

Three patterns find assignments, access keys and long hexadecimal runs. A
linear-chain conditional random field learns from what they find and adds
what looks and stands alike but fits no pattern. It tags words as the
beginning, the inside or the outside of a secret by their shape, the words
before and after, and traits of the whole text, and is decoded by Viterbi.

All words of a text form one chain. Where a word is so plainly outside that
no neighbour can change it, the chain falls apart; only the short runs
between such words are decoded, with the same result as the whole chain.

Defined cases: a null text has no secrets; a text is read whole; spans are
in code points, the end exclusive; where the model's span overlaps that of
a pattern, the pattern's stays; without any secret to learn from, the model
adds nothing.
"""

from __future__ import annotations

import re
import sys
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, chain, groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.sampling import bounded_sample
from tabwright.storage import store

# Documents, and of these windows of words, that the model is fitted to, at most.
FIT_DOCS, FIT_RUNS = 20_000, 4_000
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# One of these stands in every assignment; looking for them is much faster than the pattern.
_NAMES = ("passw", "secret", "token", "api")
_WORD = re.compile(r"\S+")
_NUMBERED = re.compile(r"\d\S*", re.A)
_CORE = re.compile(r"[A-Za-z0-9+/_.=-]*[A-Za-z0-9+/_=-]")
_MARKS = "\"'`,;.()[]{}<>"
_SIZE, _FEATURES, _WINDOW = 1 << 12, 11, 8
# Distinct words whose weights a task remembers, and characters of the texts that it tags at once.
_REMEMBERED, _BLOCK = 400_000, 1 << 18
_B, _I, _O = range(3)
SPAN = "array<struct<kind:string,start:long,end:long>>"

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """What the three patterns find, by start, then kind."""
    lower = text.lower()
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6] if any(n in lower for n in _NAMES) else []
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(("assign", "access", "hex")[kind], start, end) for start, kind, end in sorted(found)]


# ASCII letters as A or a, decimal digits of all scripts as 9.
_CLASSES = np.arange(sys.maxunicode + 1, dtype="<u4")
_CLASSES[[c for c in range(sys.maxunicode + 1) if chr(c).isdecimal()]] = ord("9")
_CLASSES[ord("A") : ord("Z") + 1], _CLASSES[ord("a") : ord("z") + 1] = ord("A"), ord("a")


def _hashed(*features: str) -> list[int]:
    return [zlib.crc32(f.encode("utf-8", "surrogatepass")) % _SIZE for f in features]


def _traits(words: list[str]) -> np.ndarray:
    """Hashed features of each word: six for itself, then what it tells the next word, the one after that, and the one before."""
    # No word holds a line break, so all are worked on as one text.
    whole, bare = "\n".join(words), "\n".join([w.strip(_MARKS) for w in words])
    chars = _code_points(bare)
    of_word = np.cumsum(chars == ord("\n"))
    past_f = np.bincount(of_word, (chars >= ord("g")) & (chars <= ord("z")), len(words)) > 0
    classes = _classes(bare)
    own = chain.from_iterable(map(_own_traits, classes, _entropies(chars, of_word, len(words)), past_f.tolist()))
    before = np.array([zlib.crc32(w[-12:].encode("utf-8", "surrogatepass")) for w in whole.lower().split("\n")])
    # A lone mark tells the next word as little as no word.
    after = [_after_trait(c[:30] if len(c) > 1 else b) for c, b in zip(_classes(whole), classes)]
    return np.column_stack([np.fromiter(own, int).reshape(-1, 6), before % _SIZE, before // _SIZE % _SIZE, after])


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def _classes(lines: str) -> list[str]:
    return _CLASSES[_code_points(lines)].tobytes().decode("utf-32-le", "surrogatepass").split("\n")


def _entropies(chars: np.ndarray, of_word: np.ndarray, n: int) -> list[str]:
    """Bits a character in each word, rounded; -0 where all characters are the same."""
    inside = chars != ord("\n")
    kinds, counts = _runs(np.sort(of_word[inside] << 32 | chars[inside]))
    share = counts / np.bincount(of_word[inside], minlength=n)[kinds >> 32]
    bits = np.bincount(kinds >> 32, -share * np.log2(share), n).round(9).round().astype(int)
    bits[(kinds >> 32)[share == 1]] = -1
    return [str(b) if b >= 0 else "-0" for b in bits.tolist()]


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct value and how often it stands."""
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[starts], np.diff(starts, append=len(ordered))


def _shape(classes: str) -> str:
    return re.sub(r"(.)\1+", r"\1", classes)[:8]


@lru_cache(1 << 16)
def _own_traits(classes: str, entropy: str, past_f: bool) -> list[int]:
    n = max(1, len(classes))
    kinds = "".join(k for k in "Aa9" if k in classes) + "x" * past_f
    if not classes.replace("_", "a").isalnum():
        kinds += "."
    digits = 4 * sum(map(str.isdigit, classes)) // n if "9" in kinds else 0
    return _look_traits(min(n, 64) // 4, entropy, kinds, _shape(classes), digits)


@lru_cache(1 << 14)
def _look_traits(length: int, entropy: str, kinds: str, shape: str, digits: int) -> list[int]:
    return _hashed(f"length {length}", f"entropy {entropy}", f"kinds {kinds}", f"kinds {kinds} {length // 2}", f"shape {shape}", f"digits {digits}")


@lru_cache(1 << 14)
def _after_trait(classes: str) -> int:
    return _hashed(f"after {_shape(classes)}")[0]


def _text_traits(text: str) -> list[int]:
    return _hashed(f"crowd {min(len(_NUMBERED.findall(text)), 255).bit_length()}", f"text {'{' in text} {';' in text}")


def _window_features(words: list[str], start: int, end: int, of_text: list[int]) -> list[int]:
    near = _traits([words[i] if 0 <= i < len(words) else "" for i in range(start - 2, end + 1)])
    rows = np.column_stack([near[2:-1, :6], near[1:-2, 6], near[:-3, 7], near[3:, 8], np.tile(of_text, (end - start, 1))])
    return rows.ravel().tolist()


def _tags(places: list[tuple[int, int]], text: str) -> np.ndarray:
    """Tags of all words by what the patterns find; of an assignment only the value is secret."""
    tags, starts = np.full(len(places), _O), [a for a, _ in places]
    values = [m.span(2) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    for start, end in values + [m.span() for p in (_ACCESS, _HEX) for m in p.finditer(text)]:
        first, last = bisect_right(starts, start) - 1, bisect_left(starts, end)
        tags[first], tags[first + 1 : last] = _B, _I
    return tags


# What a text's end is worth for each tag.
_END = (0, 0, np.inf)


class _Places(dict):
    """Words numbered as they come."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


class Field:
    """Weights of the features for each tag, and of each tag after another."""

    def __init__(self) -> None:
        self.words = np.zeros((_SIZE, 3))
        self.steps = np.zeros((3, 3))
        self._forget(0)

    def _forget(self, room: int) -> None:
        self._places, self._known = _Places(), 0
        self._sums = np.zeros((room, 4, 3))

    def emissions(self, words: list[str]) -> np.ndarray:
        """How well each tag fits each word, by itself and its neighbours; an empty word stands for none."""
        if len(self._places) + len(words) > len(self._sums):
            self._forget(max(_REMEMBERED, len(words)))
        places = np.fromiter(map(self._places.__getitem__, words), int, len(words))
        new = len(self._places) - self._known
        if new:
            weights = self.words[_traits(list(islice(reversed(self._places), new))[::-1])]
            sums = self._sums[self._known : self._known + new]
            sums[:, 0], sums[:, 1:] = weights[:, :6].sum(axis=1), weights[:, 6:]
            self._known += new
        sums = self._sums[places]
        emit = sums[:, 0].copy()
        emit[1:] += sums[:-1, 1]
        emit[2:] += sums[:-2, 2]
        emit[:-1] += sums[1:, 3]
        return emit

    def tag_texts(self, texts: list[list[str]], of_texts: list[list[int]]) -> list[np.ndarray]:
        """The likeliest tags of the words of each text."""
        # Two empty words keep a text from the one before; they are surely outside.
        emit = self.emissions([w for words in texts for w in ("", "", *words)] + [""])
        sizes = [len(words) + 2 for words in texts]
        emit[:-1] += np.repeat(self.words[of_texts].sum(axis=1), sizes, axis=0)
        starts = np.cumsum([0, *sizes])
        emit[starts], emit[starts[:-1] + 1] = _END, _END
        return [part[2:] for part in np.split(self.tag(emit), starts[1:])[:-1]]

    def tag(self, emit: np.ndarray) -> np.ndarray:
        """The likeliest tags of a whole text, or of several with ends between them."""
        # Another tag of one word changes three steps at most, and may turn an inside after it into a beginning.
        turn = np.append(np.maximum(emit[1:, _I] - emit[1:, _B], 0), 0)
        unsure = emit[:, _O] - np.maximum(emit[:, _B], emit[:, _I]) <= 3 * np.ptp(self.steps) + turn
        tags, edges = np.full(len(emit), _O), np.flatnonzero(np.diff(np.concatenate([[False], unsure, [False]])))
        for start, end in zip(edges[::2], edges[1::2]):
            # With the plain word that follows, if one does, for the step to it.
            end += end < len(emit) and emit[end, _O] < np.inf
            tags[start:end] = self.decode(emit[start:end])
        return tags

    def _after(self) -> np.ndarray:
        """An inside only follows a beginning or an inside."""
        steps = self.steps.copy()
        steps[_O, _I] = -1e9
        return steps

    def decode(self, emit: np.ndarray) -> list[int]:
        """The likeliest tags of one run, by Viterbi."""
        steps = self._after()
        best, back = emit[0] + steps[_O], []
        for e in emit[1:]:
            ways = best[:, None] + steps
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + e
        tags = [int(best.argmax())]
        for b in reversed(back):
            tags.append(int(b[tags[-1]]))
        return tags[::-1]

    def fit(self, examples: list[tuple[np.ndarray, np.ndarray]], rounds: int = 150, rate: float = 0.3, ridge: float = 0.01) -> None:
        """Climb the likelihood of the tags; expected counts come from forward and backward sums."""
        by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for f, t in examples:
            by_length.setdefault(len(t), []).append((f, t))
        groups = [(np.stack([f for f, _ in g]), np.stack([t for _, t in g])) for g in by_length.values()]
        seen = [np.full_like(self.words, 1e-6), np.full_like(self.steps, 1e-6)]
        for _ in range(rounds):
            words, steps = -ridge * self.words, -ridge * self.steps
            for f, t in groups:
                self._add_gradient(f, t, words, steps)
            for weights, gradient, square in zip((self.words, self.steps), (words, steps), seen):
                square += gradient**2
                weights += rate * gradient / np.sqrt(square)

    def _add_gradient(self, f: np.ndarray, t: np.ndarray, words: np.ndarray, steps: np.ndarray) -> None:
        n, length = t.shape
        emit, after, one = self.words[f].sum(axis=2), self._after(), np.eye(3)
        ahead, behind = np.zeros((length, n, 3)), np.zeros((length, n, 3))
        ahead[0] = emit[:, 0] + after[_O]
        for i in range(1, length):
            ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, :, None] + after, axis=1) + emit[:, i]
            j = length - 1 - i
            behind[j] = np.logaddexp.reduce(after + (emit[:, j + 1] + behind[j + 1])[:, None], axis=2)
        total = np.logaddexp.reduce(ahead[-1], axis=1)
        for i in range(length):
            wrong = one[t[:, i]] - np.exp(ahead[i] + behind[i] - total[:, None])
            for tag in (_B, _I, _O):
                words[:, tag] += np.bincount(f[:, i].ravel(), np.repeat(wrong[:, tag], f.shape[2]), _SIZE)
            if i:
                pair = np.exp(ahead[i - 1][:, :, None] + after + (emit[:, i] + behind[i])[:, None] - total[:, None, None])
                steps += np.einsum("na,nb->ab", one[t[:, i - 1]], one[t[:, i]]) - pair.sum(axis=0)
            else:
                steps[_O] += wrong.sum(axis=0)


def all_spans(text: str | None, field: Field) -> list[Span]:
    """The patterns' spans and those that the model adds, by start."""
    return spans_of_texts([text], field)[0]


def spans_of_texts(texts: Iterable[str | None], field: Field) -> list[list[Span]]:
    """All spans of each text; texts are tagged together, block by block."""
    texts = [t or "" for t in texts]
    sizes, found = accumulate(map(len, texts)), []
    for _, block in groupby(texts, lambda _: next(sizes) // _BLOCK):
        block = list(block)
        tags = field.tag_texts([t.split() for t in block], [_text_traits(t) for t in block])
        found += map(_with_tagged, block, tags)
    return found


def _with_tagged(text: str, tags: np.ndarray) -> list[Span]:
    """The patterns' spans and the tagged ones that touch none of these."""
    fixed, own = pattern_spans(text), []
    if (tags == _O).all():
        return fixed
    places = [m.span() for m in _WORD.finditer(text)]
    for i in np.flatnonzero(tags != _O):
        if tags[i] == _I:
            own[-1] = (own[-1][0], places[i][1])
        else:
            own.append(places[i])
    added = []
    for start, end in own:
        core = max(_CORE.finditer(text, start, end), key=lambda m: m.end() - m.start(), default=None)
        if core and not any(s < end and start < e for _, s, e in fixed):
            added.append(("model", core.start(), core.end()) if core.end() - core.start() >= end - start - 4 else ("model", start, end))
    return sorted(fixed + added, key=lambda s: s[1])


def fit(docs: DataFrame, text: str = "text", rows: int = FIT_DOCS, most: int = FIT_RUNS) -> Field:
    """A field fitted to windows of at most ``rows`` documents, chosen by hash, and what the patterns find there."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for t in b["text"]:
                places = [m.span() for m in _WORD.finditer(t)]
                words, tags, of_text = [t[a:e] for a, e in places], _tags(places, t), _text_traits(t)
                secret = {int(i) // _WINDOW for i in np.flatnonzero(tags != _O)}
                # Of the plain windows one a text, anywhere in it.
                plain = {zlib.crc32(t.encode("utf-8", "surrogatepass")) % (len(words) // _WINDOW + 1)} - secret
                for start in (_WINDOW * i for i in sorted(secret | plain)):
                    end = min(start + _WINDOW, len(words))
                    if start < end:
                        out.append((_window_features(words, start, end, of_text), tags[start:end].tolist()))
            yield pd.DataFrame(out, columns=["features", "tags"])

    chosen = docs.filter(F.col(text).isNotNull()).select(F.col(text).alias("text"), F.xxhash64(text).alias("place"))
    # Spread again, since the sample's limit leaves it in one partition.
    chosen = bounded_sample(chosen, F.col("place"), rows).repartition(F.col("place"))
    found = chosen.select("text").mapInPandas(work, "features array<long>, tags array<long>")
    found = store(found.distinct().withColumn("secret", F.exists("tags", lambda t: t != _O)), "secret_windows")
    some = lambda kind: found.filter(kind).orderBy(F.xxhash64("features")).limit(most // 2)
    found = some(F.col("secret")).unionAll(some(~F.col("secret"))).toPandas()
    field = Field()
    if found["secret"].any():
        field.fit([(np.reshape(f, (-1, _FEATURES)), np.asarray(t)) for f, t in zip(found["features"], found["tags"])])
    else:
        field.words[:, _O] = 1.0
    return field


def with_secrets(docs: DataFrame, field: Field, text: str = "text", name: str = "secrets") -> DataFrame:
    """``docs`` with all spans of each text in column ``name``."""

    def work(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in spans_of_texts(texts, field)])

    return docs.withColumn(name, F.pandas_udf(work, SPAN)(F.col(text)))
