"""Words in which only pairs of equal letters could be left out take a short way to the same reading."""

import itertools

import numpy as np
import pytest

from starloom.llm import toxicity


@pytest.mark.parametrize("written, read", [
    ("stuppid", "stupid"), ("(stuppid", "cstupid"), ('"stuppidd".', '"stupid".'), ("coffee,", "coffee,"), ("zzorrn", "zzorrn"),
])
def test_one_of_two_letters_is_left_out_where_that_gives_a_known_word(written, read):
    letters = np.full((27, 27, 27), 3.0)
    words = toxicity._priced({"stupid": 5, "cstupid": 5, "coffee": 5}, 100)  # made-up counts
    assert toxicity.restore(written, letters, words) == read


def test_a_text_tells_only_by_its_telling_words():
    model = toxicity.Model(np.full((27, 27, 27), 3.0), 0.1, {"stupid": 2.0, "idio-": 1.0}, {})
    assert [model.tells(t) for t in ("so stupid", "idiotic", "idio", "stu", "", None)] == [True, True, False, False, False, False]


def test_words_that_begin_like_no_telling_word_are_not_restored(monkeypatch):
    model = toxicity.Model(np.full((27, 27, 27), 3.0), 0.1, {"stupid": 2.0, "idio-": 1.0}, {})
    expected = model.score("")
    monkeypatch.setattr(toxicity, "restore", lambda *_: pytest.fail("restored a word that has no say"))
    assert model.score("coffeee bott1e grreen$$$ letter, st1ll") == expected


def test_leaving_words_out_changes_no_score():
    rng = np.random.default_rng(5)
    letters = rng.uniform(0.5, 9.0, (27, 27, 27))
    model = toxicity.Model(letters, 0.1, {"bad": 2.0, "aab-": 1.0, "bi": 0.5}, {"bad": 2.0, "ba": np.inf, "b": np.inf})
    for chunk in {"".join(rng.choice(list("aabbdi14$.-é"), rng.integers(1, 9))) for _ in range(2000)}:  # made-up words
        words = toxicity._WORDS.findall(toxicity.restored(chunk, letters, model.words))
        known = [model.weights.get(f, 0.0) for w in words for f in toxicity.features(w)]
        assert sum(model._evidence.of(chunk)) == max(known, default=0.0), chunk


def test_pairs_are_judged_as_in_whole_words():
    rng = np.random.default_rng(6)
    letters = rng.uniform(0.0, 20.0, (27, 27, 27))
    for written in ("coffee", "aabbcc", "xaab", "aab", "baa", "aabaabb"):
        parts = toxicity._PAIR.split(written)

        def price(single):
            read = "".join(x * 2 if i % 2 and not single[i // 2] else x for i, x in enumerate(parts))
            s = [0, 0, *map(toxicity._symbol, read), 0]
            return 7.0 * sum(single) + sum(letters[s[i - 2], s[i - 1], s[i]] for i in range(2, len(s))), read

        best = min(price(single) for single in itertools.product((False, True), repeat=len(parts) // 2))[1]
        assert toxicity._restored_pairs(written, len(parts) // 2, letters, {}, 7.0) == best
