"""Toxicity of texts whose authors hide their words: ``st0pid``, ``s t u p i d``, ``stuuupid``.

Hidden writing is treated as a noisy channel. Each written character may stand for one of
a few letters, for nothing (a spacer), for the end of a word, or repeat the letter before it.
Words known from the labelled documents are weighed by how common they are, all others by a
character language model counted over the whole corpus, and the Viterbi algorithm finds the
likeliest path through them. A row of single characters is read as one, so that the same
path says where its words end. Only what looks hidden has more than one path, so the rest of
a text is its own restoration.

The restored words are then scored. From labelled documents, each word and each word
beginning has a chance of making a text toxic by itself, and a text is toxic unless none
of its words does (a noisy-or model). Beginnings let inflected forms count together.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
import string
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import by_size, in_fold, read_table, stored
from starloom.session import filter_before_joins

# Letters that digits and signs are written for.
LEET = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
_SIGNS = re.escape("".join(LEET))
_LETTER = r"[^\W\d_]"
_SINGLE = rf"(?:[^\W_]|[{_SIGNS}])"
# A sign before a letter or at the end of a word, a letter twice over, or single characters
# kept apart by marks.
_HIDDEN = re.compile(
    rf"[{_SIGNS}]{_LETTER}|{_LETTER}[{_SIGNS}]++(?![^\W_])|({_LETTER})\1"
    rf"|(?<![^\W_]){_SINGLE}(?:[\W_]{_SINGLE}){{2,}}+(?![^\W_])"
)
# Three or more neighbours with at most one letter or digit each, in a text with single spaces.
_SPACED = re.compile(r" (?:(?:[^\w ]|_)*+[^\W_]?+(?:[^\w ]|_)*+ ){3,}+")
_WORDS = re.compile(rf"{_LETTER}+")
_PAIR = re.compile(r"(.)\1")
_TRIPLE = re.compile(r"(.)\1\1")
_REPEAT = re.compile(r"(.)\1+")
_MARKS = "".join(x for x in string.punctuation if x not in LEET)
_EDGE = 0  # the language model's symbol for anything but a letter
_SYMBOLS = 27
_UNKNOWN = -math.log(0.1)  # a tenth is left to words that are not known


@functools.cache
def _symbols() -> np.ndarray:
    """The language model's symbol of each code point: 1 to 26 for a to z, accents left off."""
    out = np.zeros(0x110000, np.uint8)
    for code in range(0x250):
        base = unicodedata.normalize("NFD", chr(code).lower())[0]
        out[code] = ord(base) - 96 if "a" <= base <= "z" else _EDGE
    return out


@functools.cache
def _symbol(letter: str) -> int:
    return int(_symbols()[ord(letter)])


def letter_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How unlikely (negative log) each letter is after two others, over all ``docs``.

    Every task counts the triples in its texts. The sums have at most 27^3 rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SYMBOLS**3, np.int64)
        for batch in batches:
            texts = [t for t in batch.column(0).to_pylist() if t]
            for start, end in by_size(texts, 1 << 20):
                codes = np.frombuffer("\n\n".join(texts[start:end]).encode("utf-32-le", "surrogatepass"), np.uint32)
                s = _symbols()[codes].astype(np.int32)
                total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["triple", "times"])

    sums = docs.select(text).mapInArrow(count, "triple long, times long").groupBy("triple").agg(F.sum("times").alias("times"))
    counts = np.zeros(_SYMBOLS**3)
    for triple, times in sums.collect():
        counts[triple] += times
    counts = counts.reshape((_SYMBOLS,) * 3)
    single = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + _SYMBOLS)
    # A tenth is left to the letter's own share, so that rare words stay possible.
    return -np.log(0.9 * (counts + single) / (counts.sum(axis=2, keepdims=True) + 1) + 0.1 * single)


def lexicon(texts: list[str], least: int = 3) -> dict[str, float]:
    """The price (negative log of its share) of each word that occurs ``least`` times in the clear.

    Beginnings of these words that are no words themselves are there too, at an infinite price.
    """
    counts = Counter(w for t in texts for w in _clear_words(t))
    return _priced({w: n for w, n in counts.items() if n >= least}, sum(counts.values()))


def _clear_words(text: str | None) -> list[str]:
    return _WORDS.findall(" ".join(x for x in _chunks(text) if " " not in x))


def _priced(counts: dict[str, int], total: int) -> dict[str, float]:
    words = {w: math.log(total / n) for w, n in counts.items()}
    return {w[:n]: math.inf for w in words for n in range(1, len(w))} | words


def restore(
    written: str, letters: np.ndarray, words: dict[str, float], change: float = 1.0, keep: float = 2.0,
    double: float = 7.0, skip: float = 9.0,
) -> str:
    """The likeliest words behind ``written``, by the Viterbi algorithm.

    ``change`` is the price of reading a sign as a letter, ``keep`` that of reading it as
    itself, between words, and ``skip`` that of reading it as nothing. One of two equal letters
    is left out for ``double``. Longer repeats, and marks that stand for no letter, cost little
    to leave out.
    """
    word = written.strip(_MARKS)  # marks around a word end it, and change nothing else
    if word.isalpha() and len(pairs := _PAIR.findall(word)) < 5 and not _TRIPLE.search(word):
        before, after = written.split(word, 1)
        return before + _restored_pairs(word, len(pairs), letters, words, double) + after
    # The cheapest way to each state: price, and what was read, last first. A state is the
    # beginning of a known word, or the last two symbols of any other.
    paths: dict[str | tuple[int, int], tuple[float, tuple]] = {"": (0.0, ())}
    marks = [(mark, sum(1 for _ in same)) for mark, same in itertools.groupby(written.replace(" ", ""))]
    repeats = iter([(i > 0, n) for _, n in marks for i in range(n)])
    for mark in written:
        repeated, times = (False, 1) if mark == " " else next(repeats)
        options = [(x, change) for x in LEET.get(mark, "")] or ([(mark, 0.0)] if mark.isalpha() else [])
        if not options:
            silent, ending = 0.1, 0.0
        else:
            silent = (0.1 if times > 2 else double) if repeated else None if mark.isalpha() else skip
            ending = None if mark.isalpha() else keep
        onward: dict[str | tuple[int, int], tuple[float, tuple]] = {}
        for state, (price, read) in paths.items():
            steps = [] if silent is None else [(state, price + silent, read)]
            for x, cost in options:
                symbol = _symbol(x)
                if isinstance(state, tuple):
                    steps.append(((state[1], symbol), price + cost + letters.item(*state, symbol), (x, read)))
                    continue
                if state + x in words:
                    steps.append((state + x, price + cost, (x, read)))
                if not state:
                    steps.append(((_EDGE, symbol), price + cost + _UNKNOWN + letters.item(_EDGE, _EDGE, symbol), (x, read)))
            for after, cost, longer in steps:
                if after not in onward or cost < onward[after][0]:
                    onward[after] = (cost, longer)
        if ending is not None:
            price, read = _ended(paths, letters, words)
            if "" not in onward or price + ending < onward[""][0]:
                onward[""] = (price + ending, (mark, read))
        paths = onward
    read, out = _ended(paths, letters, words)[1], []
    while read:
        x, read = read
        out.append(x)
    return "".join(reversed(out))


def _restored_pairs(written: str, pairs: int, letters: np.ndarray, words: dict[str, float], double: float) -> str:
    """The likeliest reading of one word of letters, in which only one letter of each pair can be left out."""
    best, cheapest = written, math.inf
    parts = _PAIR.split(written)  # what stands between the pairs, and the letter of each pair
    readings = {
        single: "".join(x * 2 if i % 2 and not single[i // 2] else x for i, x in enumerate(parts))
        for single in itertools.product((False, True), repeat=pairs)
    }
    if all(words.get(read, math.inf) == math.inf for read in readings.values()):
        # No word is known, so each pair is judged by itself: it only changes what its neighbours follow.
        s = [_EDGE, *map(_symbol, written), _EDGE]
        at = [pair.start() + 1 for pair in _PAIR.finditer(written)]
        return readings[tuple(
            double + letters.item(s[i - 1], s[i], s[i + 2]) < letters.item(s[i - 1], s[i], s[i]) + letters.item(s[i], s[i], s[i + 2])
            for i in at
        )]
    for single, read in readings.items():
        a = b = _EDGE
        unknown = _UNKNOWN
        for x in read:
            symbol = _symbol(x)
            unknown += letters.item(a, b, symbol)
            a, b = b, symbol
        price = double * sum(single) + min(unknown + letters.item(a, b, _EDGE), words.get(read, math.inf))
        if price < cheapest:
            best, cheapest = read, price
    return best


def _ended(paths: dict, letters: np.ndarray, words: dict[str, float]) -> tuple[float, tuple]:
    """The cheapest of ``paths`` if a word ends here."""
    return min(
        (
            (price + (letters.item(*state, _EDGE) if isinstance(state, tuple) else words[state] if state else 0.0), read)
            for state, (price, read) in paths.items()
        ),
        key=lambda path: path[0],
    )


def restored(text: str | None, letters: np.ndarray, words: dict[str, float] | None = None) -> str:
    """``text`` in lower case with single spaces, hidden words in the clear."""
    return " ".join(_clear(x, letters, words or {}) for x in _chunks(text))


def _clear(chunk: str, letters: np.ndarray, words: dict[str, float]) -> str:
    return restore(chunk, letters, words) if _hidden(chunk, words) else chunk


def _hidden(chunk: str, words: dict[str, float]) -> bool:
    looks_hidden = _PAIR if chunk.isalpha() else _HIDDEN  # of letters alone, only pairs can be hidden writing
    return " " in chunk or (words.get(chunk, math.inf) == math.inf and looks_hidden.search(chunk) is not None)


def _beginnings(chunk: str) -> set[str]:
    """The first three letters of every word that :func:`restore` could find in ``chunk``, and perhaps of others."""
    found, begun, before = set(), {""}, ""
    for mark in chunk:
        if mark.isalpha():
            longer = {b + mark for b in begun}
            begun = longer | begun if mark == before else longer
        else:  # it may stand for a letter or for nothing, or end a word
            found |= begun
            begun = {b + x for b in begun for x in LEET.get(mark, "") + mark} | begun | {""}
        found |= {b for b in begun if len(b) == 3}
        begun = {b for b in begun if len(b) < 3}
        before = mark
    return found | begun


def _chunks(text: str | None) -> list[str]:
    """What stands between spaces, in lower case; single characters in a row stay together."""
    apart = (text or "").lower().split()
    line = f" {' '.join(apart)} "
    if not _SPACED.search(line):
        return apart
    out, at = [], 0
    for row in _SPACED.finditer(line):
        if _WORDS.search(row[0]):
            out += [*line[at : row.start()].split(), row[0].strip()]
            at = row.end()
    return out + line[at:].split()


def features(word: str) -> list[str]:
    """A restored word itself, and how it begins."""
    return [word, *[f"{word[:n]}-" for n in (3, 4, 5, 6) if len(word) > n]]


class _Evidence(dict):
    """How much each chunk of text speaks for toxicity; worked out when first asked for."""

    def __init__(self, model: Model, size: int = 600_000):
        self._model, self._size = model, size
        self._heads = {f[:3] for f in model.weights}  # every feature of a word begins with its first three letters
        # How words of letters alone are written that begin so, with letters repeated or not.
        self._written = {x[:3] for h in self._heads for x in (h, h[0] + h, h[:2] + h[1:], h[0] * 2, h[0] * 3)}
        # The features without repeated letters, which are all that restoring such a word can change.
        self._single = {_REPEAT.sub(r"\1", f.rstrip("-"))[:6] for f in model.weights}

    def of(self, text: str | None) -> Iterator[float]:
        """The evidence of each different chunk of ``text`` that may have any."""
        written = self._written
        return map(self.__getitem__, [x for x in set(_chunks(text)) if x[:3] in written or not x.isalpha()])

    def __missing__(self, chunk: str) -> float:
        if len(self) >= self._size:
            self.clear()
        word = chunk.strip(_MARKS)
        if word.isalpha():
            single = _REPEAT.sub(r"\1", word)
            if word[:3] not in self._written or not any([single[:n] in self._single for n in range(1, 7)]):
                self[chunk] = 0.0
                return 0.0
        model = self._model
        clear = chunk
        if _hidden(chunk, model.words):
            if " " not in chunk and self._heads.isdisjoint(_beginnings(chunk)):
                self[chunk] = 0.0  # whatever it stands for, it has no say
                return 0.0
            clear = restore(chunk, model.letters, model.words)
        likely = [w for w in _WORDS.findall(clear) if w[:3] in self._heads]
        known = [model.weights[f] for w in likely for f in features(w) if f in model.weights]
        self[chunk] = most = max(known, default=0.0)
        return most


@dataclass
class Model:
    """``letters`` and ``words`` restore words. ``weights`` has, for each telling word or beginning, minus the
    log of the chance that it leaves a text clean, and ``base`` the same for all other words."""

    letters: np.ndarray
    base: float
    weights: dict[str, float]
    words: dict[str, float]

    def __post_init__(self) -> None:
        self._evidence = _Evidence(self)

    def __reduce__(self):
        return Model, (self.letters, self.base, self.weights, self.words)

    def tells(self, text: str | None) -> bool:
        """Whether ``text`` has a telling word or beginning."""
        return any(self._evidence.of(text))

    def score(self, text: str | None) -> float:
        return 1 - math.exp(-self.base - sum(self._evidence.of(text)))


def _telling(
    counts: Iterable[tuple[str, int, int]], bad: int, good: int, share: float, evidence: float, least: float
) -> dict[str, float]:
    """The weights of the telling features among (feature, toxic texts with it, clean texts with it)."""
    size = bad + good

    def ratio(k: int, n: int) -> float:
        cells = ((k, n, bad), (n - k, n, good), (bad - k, size - n, bad), (good - n + k, size - n, good))
        return 2 * sum(x * math.log(x * size / (row * column)) for x, row, column in cells if x > 0)

    weights = {}
    for feature, k, others in counts:
        odds = _odds(k, others, bad, good, share)
        if odds > least and ratio(k, k + others) >= evidence:
            weights[feature] = math.log1p(odds)
    return weights


def _odds(k, others, bad: int, good: int, share: float):
    """The odds (number or column) that a feature in ``k`` toxic and ``others`` clean texts makes a text toxic."""
    return (k + 0.5) / (others + 0.5) * ((good + 1) / (bad + 1) * share / (1 - share))


def _base(missed: float, quiet: float, share: float) -> float:
    """The model's base, from the shares of toxic and of clean texts without a telling feature."""
    base = (missed * share + 1e-4) / (missed * share + quiet * (1 - share) + 2e-4)
    return -math.log(1 - min(base, 0.49))


def _unlearned(letters: np.ndarray, share: float) -> Model:
    return Model(letters, -math.log(1 - min(max(share, 0.001), 0.999)), {}, {})


class _Features(dict):
    """The features of each chunk of text; worked out when first asked for."""

    def __init__(self, letters: np.ndarray, words: dict[str, float], size: int = 200_000):
        self._given = letters, words, size

    def __reduce__(self):
        return _Features, self._given

    def __missing__(self, chunk: str) -> tuple[str, ...]:
        letters, words, size = self._given
        if len(self) >= size:
            self.clear()
        self[chunk] = found = tuple(f for w in _WORDS.findall(_clear(chunk, letters, words)) for f in features(w))
        return found

    def of(self, text: str | None) -> set[str]:
        return set().union(*map(self.__getitem__, set(_chunks(text))))


def fit(texts: list[str], toxic: list[int], letters: np.ndarray, share: float, evidence: float = 18.0, least: float = 6.0) -> Model:
    """Learn from texts marked toxic (1) or not (0); ``share`` of all texts are toxic.

    Only features whose link with the mark has a log-likelihood ratio of at least
    ``evidence`` count, and that make a text toxic at odds of ``least`` or better, so that
    chance words have no say.
    """
    bad = sum(toxic)
    good = len(toxic) - bad
    if not bad or not good:
        return _unlearned(letters, share)
    words = lexicon(texts)
    found = list(map(_Features(letters, words).of, texts))
    in_bad = Counter(f for x, y in zip(found, toxic) if y for f in x)
    in_good = Counter(f for x, y in zip(found, toxic) if not y for f in x if f in in_bad)
    weights = _telling(((f, k, in_good[f]) for f, k in in_bad.items()), bad, good, share, evidence, least)
    silent = [not (x & weights.keys()) for x in found]
    missed = sum(1 for x, y in zip(silent, toxic) if x and y) / bad
    quiet = sum(1 for x, y in zip(silent, toxic) if x and not y) / good
    return Model(letters, _base(missed, quiet, share), weights, words)


def _tally(rows: DataFrame, entries: Callable[[str | None], Iterable[str]], most: int = 300_000) -> DataFrame:
    """How often each of the ``entries`` of a text occurs in toxic and in clean ``rows``.

    Every task adds up its texts, and passes its sums on when it has ``most`` of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, Counter] = {0: Counter(), 1: Counter()}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for mark, times in sums.items():
                columns = [pa.array(list(times), pa.string()), pa.array([mark] * len(times), pa.int32()), pa.array(list(times.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["entry", "mark", "times"])
                times.clear()

        for batch in batches:
            for text, mark in zip(batch["text"], batch["mark"].to_pylist()):
                sums[mark].update(entries(text.as_py()))
                if len(sums[0]) + len(sums[1]) >= most:
                    yield from passed_on()
        yield from passed_on()

    times = lambda mark: F.sum(F.when(F.col("mark") == mark, F.col("times")).otherwise(0))
    sums = rows.select("text", "mark").mapInArrow(count, "entry string, mark int, times long")
    return sums.groupBy("entry").agg(times(1).alias("toxic"), times(0).alias("clean"))


def fit_rows(
    rows: DataFrame, letters: np.ndarray, share: float, evidence: float = 18.0, least: float = 6.0, rare: float = 2e-6
) -> Model:
    """As :func:`fit`, from all ``rows`` (``text`` and ``mark``), which are counted where they are.

    Words known in the clear are those that occur three times and are at least the share
    ``rare`` of all words, so the model stays small however many texts there are.
    """
    sizes = dict(rows.groupBy("mark").count().collect())
    bad, good = sizes.get(1, 0), sizes.get(0, 0)
    if not bad or not good:
        return _unlearned(letters, share)
    clear = stored(_tally(rows, _clear_words).select("entry", (F.col("toxic") + F.col("clean")).alias("times")), "words")
    total = clear.agg(F.sum("times")).first()[0] or 0
    words = _priced(dict(clear.where(F.col("times") >= max(3, rare * total)).collect()), total)

    known = rows.sparkSession.sparkContext.broadcast(_Features(letters, words))
    counts = _tally(rows, lambda text: known.value.of(text))
    likely = counts.where((F.col("toxic") > 0) & (_odds(F.col("toxic"), F.col("clean"), bad, good, share) > least))
    weights = _telling(likely.collect(), bad, good, share, evidence, least)

    told = rows.sparkSession.sparkContext.broadcast(Model(letters, 0.0, weights, words))
    silent = _tally(rows, lambda text: () if told.value.tells(text) else ("",)).collect()
    missed, quiet = (silent[0].toxic / bad, silent[0].clean / good) if silent else (0.0, 0.0)
    return Model(letters, _base(missed, quiet, share), weights, words)


def train(
    docs: DataFrame, labels: DataFrame, letters: np.ndarray, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
) -> Model:
    """Learn from all ``labels`` (``doc_id`` and ``label``, 0 or 1) of ``docs``.

    Documents without a label, and labels without a document, are left out, and of several
    texts under one id the first in order is used.
    """
    marks = labels.select(F.col(doc_id).alias("marked"), F.col(label).cast("int").alias("mark")).where("mark in (0, 1)")
    counts = dict(marks.groupBy("mark").count().collect())
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    filter_before_joins(docs.sparkSession)  # most texts have no label, and need not be shuffled
    rows = docs.select(F.col(doc_id).alias("marked"), F.col(text).alias("text")).join(marks, "marked")
    return fit_rows(stored(rows.groupBy("marked", "mark").agg(F.min("text").alias("text")), "labelled"), letters, share)


def toxicity(text: Column, model: Model) -> Column:
    """How likely ``text`` is toxic, from 0 to 1. An empty or null text has the base rate."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model = shared.value
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, from a model that a fifth of them had no part in."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = train(docs, labels.where(~held_out), letter_model(docs))
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
