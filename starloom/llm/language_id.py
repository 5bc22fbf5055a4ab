"""Language identification of words in mixed text, by a linear-chain conditional random field.

Every word gets a score for each language from its affixes, its letter n-grams and, for
words common in the training text, the word itself. Learned transitions say how readily
one language follows another. The forward-backward algorithm combines both into the
probability of each language for each word, and a text's language is the one that most of
its words are expected to have.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.corpus import by_size, in_fold, read_table

UNDETERMINED = "und"
_BITS = 17  # feature weights are found by hash in a table of 2^17 rows
_STRETCH = 256  # words that are worked through in step; longer texts are cut into such stretches


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@dataclass
class Words:
    """The words of several texts and the rows of the weight table that their features use."""

    text: np.ndarray  # of each word, the number of its text
    name: np.ndarray  # of each word, a hash of its letters
    starts: np.ndarray  # of each word, where its letters start in ``features``
    features: np.ndarray  # rows of the weight table, (3, letters)


def _row(*letters: np.ndarray | int) -> np.ndarray:
    number = np.full(1, len(letters), np.uint64)
    for x in letters:
        number = (number ^ np.uint64(x)) * np.uint64(0x9E3779B97F4A7C15)
    return (number >> np.uint64(64 - _BITS)).astype(np.int32)


def words_of(texts: list[str]) -> Words:
    """Words are runs of letters, in lower case."""
    texts = [t.lower() for t in texts]  # one by one, since this can make a text longer
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = _letters()[codes]
    at = np.flatnonzero(inside)
    if not len(at):
        none = np.empty(0, np.int64)
        return Words(none, none, none, np.empty((3, 0), np.int32))
    letters = np.where(inside, codes, 0).astype(np.uint64)
    letters = np.concatenate((np.zeros(3, np.uint64), letters, np.zeros(1, np.uint64)))
    a, b, c, after = letters[at + 1], letters[at + 2], letters[at + 3], letters[at + 4]
    a = np.where(b == 0, 0, a)  # nothing of the word before
    first = b == 0
    starts = np.flatnonzero(first)
    # Two and three letters up to here; the start of a word counts as one, so prefixes are among them.
    before = np.where(a == 0, 0, letters[at])
    longer = np.where(after == 0, _row(1, a, b, c), _row(before, a, b, c))  # a suffix, or four letters
    features = np.stack([_row(b, c), _row(a, b, c), longer])
    with np.errstate(over="ignore"):
        place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
        mixed = (c + np.uint64(1)) * (np.uint64(0x9E3779B97F4A7C15) * (2 * place + 1).astype(np.uint64))
        mixed ^= mixed >> np.uint64(29)
        name = np.add.reduceat(mixed * np.uint64(0xBF58476D1CE4E5B9), starts)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return Words(np.searchsorted(ends, at[starts], "right"), name, starts, features)


@dataclass
class Model:
    """A trained labeller. ``lexicon`` holds the hashes of the common words, ascending."""

    languages: list[str]
    weights: np.ndarray
    lexicon: np.ndarray
    word_weights: np.ndarray
    transitions: np.ndarray
    typical: np.ndarray | None = None  # of each language, the median evidence of its training texts

    def scores(self, words: Words) -> np.ndarray:
        total = np.zeros((words.features.shape[1], len(self.languages)), np.float32)
        for rows in words.features:
            total += self.weights[rows]
        scores = np.add.reduceat(total, words.starts) if len(words.starts) else total
        return scores + self.word_weights[self.in_lexicon(words.name)]

    def in_lexicon(self, names: np.ndarray) -> np.ndarray:
        """Rows of ``word_weights``; the last, which stays 0, for other words."""
        at = np.searchsorted(self.lexicon, names)
        known = np.append(self.lexicon, np.uint64(0))[at] == names
        return np.where(known, at, len(self.lexicon))


def stretches(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and number within its text of each stretch, longest first."""
    new = np.flatnonzero(np.diff(text, prepend=-1))
    lengths = np.diff(np.append(new, len(text)))
    parts = -(-lengths // _STRETCH)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(new, parts) + number * _STRETCH
    sizes = np.minimum(_STRETCH, np.repeat(lengths, parts) - number * _STRETCH)
    order = np.argsort(-sizes, kind="stable")
    return starts[order], sizes[order], number[order]


def messages(
    heat: np.ndarray, moves: np.ndarray, starts: np.ndarray, sizes: np.ndarray, numbers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """What each stretch learns from the words before it in its text, and from those after.

    A stretch acts on what comes in like one matrix, the product of its steps. With these
    products the messages go from stretch to stretch, and are the same as word by word.
    """
    before = np.ones((len(starts), heat.shape[1]), heat.dtype)
    after = before.copy()
    place = np.argsort(starts)  # in the order of the text
    previous = place[np.maximum(np.arange(len(place)) - 1, 0)][np.argsort(place)]
    later = np.flatnonzero(numbers)  # stretches with another before them
    chosen = np.union1d(later, previous[later])  # still longest first
    if not len(chosen):
        return before, after
    product = np.where(numbers[chosen, None, None] == 0, np.eye(heat.shape[1], dtype=heat.dtype), moves)
    product = product * heat[starts[chosen]][:, None, :]
    for t in range(1, int(sizes[chosen[0]])):
        n = int(np.searchsorted(-sizes[chosen], -t, "left"))
        step = (product[:n] @ moves) * heat[starts[chosen[:n]] + t][:, None, :]
        product[:n] = step / step.max(axis=(1, 2), keepdims=True)
    row = np.zeros(len(starts), np.int64)
    row[chosen] = np.arange(len(chosen))
    rounds = [later[numbers[later] == k] for k in range(1, int(numbers.max()) + 1)]
    for here in rounds:
        come = np.einsum("si,sij->sj", before[previous[here]], product[row[previous[here]]])
        before[here] = come / come.sum(axis=1, keepdims=True)
    for here in reversed(rounds):
        come = np.einsum("sij,sj->si", product[row[here]], after[here])
        after[previous[here]] = come / come.sum(axis=1, keepdims=True)
    return before, after


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, sizes: np.ndarray, numbers: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each label for each word, and the expected number of each transition.

    All stretches go forward and back together; ``sizes`` must descend. With their ``numbers``
    within their texts, the chain of a text runs through all of its stretches; without, each
    is a chain of its own. The transitions counted are those within stretches.
    """
    heat = np.exp(scores - scores.max(axis=1, keepdims=True))
    moves = np.exp(transitions)
    entry = after = np.ones((len(starts), heat.shape[1]), heat.dtype)
    if numbers is not None:
        before, after = messages(heat, moves, starts, sizes, numbers)
        entry = np.where(numbers[:, None] == 0, entry, before @ moves)
    active = [int(np.searchsorted(-sizes, -t, "left")) for t in range(int(sizes[0]) if len(sizes) else 0)]
    ahead = np.empty_like(heat)
    state = None
    for t, n in enumerate(active):
        at = starts[:n] + t
        state = (entry if state is None else state[:n] @ moves) * heat[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    chances, expected = np.empty_like(heat), np.zeros_like(moves)
    back = np.empty((0, heat.shape[1]), heat.dtype)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        back = np.concatenate((back, after[len(back) : n]))
        at = starts[:n] + t
        both = ahead[at] * back
        chances[at] = both / both.sum(axis=1, keepdims=True)
        arriving = heat[at] * back
        if t:
            leaving = ahead[at - 1]
            expected += moves * (leaving.T @ (arriving / ((leaving @ moves) * arriving).sum(axis=1, keepdims=True)))
        back = arriving @ moves.T
        back /= back.sum(axis=1, keepdims=True)
    return chances, expected


def fit(texts: list[str], languages: list[str], steps: int = 40, passage: int = 30, min_count: int = 5) -> Model:
    """Train on texts in one known language each.

    Their passages of ``passage`` words are shuffled into texts that switch between
    languages, so the transitions are learned from switches too. Words that occur
    ``min_count`` times get a weight of their own.
    """
    labels = sorted(set(languages))
    words = words_of(texts)
    truth = np.array([labels.index(x) for x in languages], np.int64)[words.text]
    count, size = len(words.text), len(labels)
    # Passages in a new order; features stay where they are, only the chain is dealt anew.
    cuts = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.arange(count) % passage == 0))
    order = np.random.default_rng(5).permutation(len(cuts))
    lengths = np.diff(np.append(cuts, count))[order]
    chain = np.repeat(cuts[order] - (np.cumsum(lengths) - lengths), lengths) + np.arange(count)
    starts, sizes, _ = stretches(np.zeros(count, np.int64))
    names, counts = np.unique(words.name, return_counts=True)
    lexicon = names[counts >= min_count]
    model = Model(
        labels, np.zeros((1 << _BITS, size), np.float32), lexicon,
        np.zeros((len(lexicon) + 1, size), np.float32), np.zeros((size, size)),
    )
    known = model.in_lexicon(words.name)
    word = np.repeat(np.arange(count), np.diff(np.append(words.starts, words.features.shape[1])))
    gold = np.zeros((count, size))
    gold[np.arange(count), truth] = 1
    inner = np.ones(count, bool)
    inner[starts] = False
    follows = np.flatnonzero(inner)
    seen = np.zeros((size, size))
    np.add.at(seen, (truth[chain][follows - 1], truth[chain][follows]), 1)
    sums = [np.full(x.shape, 1e-6) for x in (model.weights, model.word_weights, model.transitions)]
    for _ in range(steps if size > 1 and count else 0):
        chances, expected = forward_backward(model.scores(words)[chain].astype(float), model.transitions, starts, sizes)
        missing = np.empty_like(gold)
        missing[chain] = gold[chain] - chances
        up = [np.zeros(x.shape) for x in sums]
        for label in range(size):
            each = missing[word, label]
            for rows in words.features:
                up[0][:, label] += np.bincount(rows, each, 1 << _BITS)
            up[1][:, label] = np.bincount(known, missing[:, label], len(lexicon) + 1)
        up[1][-1] = 0
        up[2] = seen - expected
        for value, step, total in zip((model.weights, model.word_weights, model.transitions), up, sums):
            step -= 0.05 * value  # towards 0, so that rare features stay weak
            total += step**2
            value += 0.3 * step / np.sqrt(total)
    if not count:
        return model
    evidence, present = _evidence(model.scores(words), words, len(texts)), np.unique(words.text)
    of_text = np.array([labels.index(x) for x in languages], np.int64)[present]
    model.typical = np.array([np.median(evidence[present][of_text == i]) if (of_text == i).any() else 0.0 for i in range(size)])
    return model


def _evidence(scores: np.ndarray, words: Words, texts: int) -> np.ndarray:
    """Of each text, the mean over its words of the best score for a language."""
    return np.bincount(words.text, scores.max(axis=1), texts) / np.maximum(np.bincount(words.text, minlength=texts), 1)


def training_text(
    docs: DataFrame, doc_id: str, text: str, lang: str, per_language: int, chars: int, languages: int
) -> tuple[list[str], list[str]]:
    """Passages of up to ``chars`` characters from about ``per_language`` documents of each language.

    Rows with one id, or with none, are chosen together, so the sample of a language is cut
    at twice that number. Only the ``languages`` most frequent ones are taken.
    """
    rows = docs.select(F.xxhash64(doc_id).alias("hash"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "text is not null and lang is not null"
    )
    counts = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages)
    chosen = rows.join(F.broadcast(counts), "lang").where(F.pmod("hash", F.col("count")) < per_language)
    room = F.greatest(F.length("text") - chars, F.lit(0)) + 1
    passage = F.substr("text", F.pmod(F.shiftright("hash", 20), room).cast("int") + 1, F.lit(chars))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "passage"))
    bounded = chosen.select("hash", passage.alias("passage"), "lang").withColumn("place", place).where(F.col("place") <= 2 * per_language)
    found = sorted((r.hash, r.passage, r.lang) for r in bounded.collect())
    return [r[1] for r in found], [r[2] for r in found]


def train(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
    per_language: int = 200, chars: int = 1500, languages: int = 200,
) -> Model:
    """A labeller for the languages of ``docs``, from a bounded sample of them."""
    return fit(*training_text(docs, doc_id, text, lang, per_language, chars, languages))


def language(text: Column, model: Model) -> Column:
    """The language of each text: a struct of ``lang``, ``score``, ``spans``, ``words`` and ``evidence``.

    ``score`` is the expected share of words in that language. Among the known languages one
    always comes first, even for a text in another. ``evidence`` therefore tells how much the
    ``words`` look like that language: their mean score, divided by what is typical of training
    texts in it (1 if the model knows no other language). ``spans`` lists runs of words with the same likeliest language (``lang``, ``words``), in order. A null text, one
    without letters, and any text if the model knows no language, is ``und`` with score 0.
    """
    spark = SparkSession.active()
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, spans array<struct<lang: string, words: int>>, words int, evidence double")
    def label(texts: pa.Array) -> pa.Array:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        column = [t or "" for t in texts.to_pylist()]
        out = []
        for start, end in by_size(column, 1 << 20):
            out.append(_label(model, names, column[start:end]))
        found = (np.concatenate(x) for x in zip(*out)) if out else ([],) * 7
        langs, scores, run_ends, run_langs, run_words, counts, evidence = found
        offsets = np.concatenate(([0], np.cumsum(run_ends))).astype(np.int32)
        runs = pa.StructArray.from_arrays(
            [pa.array(run_langs, pa.string()), pa.array(run_words, pa.int32())], ["lang", "words"]
        )
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.ListArray.from_arrays(pa.array(offsets), runs),
             pa.array(counts, pa.int32()), pa.array(evidence, pa.float64())],
            ["lang", "score", "spans", "words", "evidence"],
        )

    return label(text)


def _label(model: Model, names: np.ndarray, texts: list[str]) -> tuple[np.ndarray, ...]:
    """Language, score and number of runs of each text; language and words of each run; words and evidence."""
    words = words_of(texts)
    size = len(model.languages)
    counts = np.bincount(words.text, minlength=len(texts))
    if not size or not len(words.text):
        none = np.empty(0, np.int64)
        unknown = np.full(len(texts), UNDETERMINED, object)
        return unknown, np.zeros(len(texts)), np.zeros(len(texts), np.int64), none, none, counts, np.zeros(len(texts))
    scores = model.scores(words)
    chances, _ = forward_backward(scores, model.transitions.astype(np.float32), *stretches(words.text))
    new = np.flatnonzero(np.diff(words.text, prepend=-1))
    share = np.zeros((len(texts), size))
    share[words.text[new]] = np.add.reduceat(chances.astype(float), new) / np.diff(np.append(new, len(words.text)))[:, None]
    best = np.where(share.any(axis=1), share.argmax(axis=1), size)
    # How large scores get differs between languages and models, so only the ratio says something.
    typical = np.append(np.zeros(size) if model.typical is None else model.typical, 0.0)[best]
    evidence = np.where(typical > 0, _evidence(scores, words, len(texts)) / np.where(typical > 0, typical, 1), 1.0)
    likeliest = chances.argmax(axis=1)
    runs = np.flatnonzero(np.diff(words.text * size + likeliest, prepend=-1))
    return (
        names[best], np.minimum(share.max(axis=1), 1.0), np.bincount(words.text[runs], minlength=len(texts)),
        names[likeliest[runs]], np.diff(np.append(runs, len(words.text))), counts, evidence,
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from a model that a fifth of them had no part in."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", F.size("found.spans").alias("n_spans")
    )
