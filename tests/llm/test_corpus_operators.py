"""The corpus operators against brute force, other libraries and held-out rows.

All texts and vectors are made up for the tests.
"""

import itertools
import random
import re
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm import (
    byte_bpe, components, fixity, language_id, packing, quality_model, simhash, text_outliers, token_counts,
    toxicity, vector_links, word_tokens,
)
from starloom.llm.corpus import tokenizer_file

ODD = [None, "", " \t\n", "a", "one two", "One two three\n" * 3, "x\x1cy é İ ß 漢字 <|endoftext|>!", "word " * 9000, "&&& $$$ ***"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the operators use themselves."""
    rows = [(i, t, "x", 0.5, "y") for i, t in enumerate([*ODD, "one two"])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, fingerprint string")


def texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    parts = ["the", "ing", " ", "  ", "\n", "é", "Σ", "'s", "12", "!", "<|", "漢", "ab", "er", "on", "\x1c", " ", ","]
    return ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(count)]


def test_word_tokens_match_the_library():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    encoder = word_tokens.WordEncoder(path, max_words=500)
    some = texts(1, 3000)
    for text, ids in zip(some, encoder.ids(some)):
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == library.encode(text, add_special_tokens=False).ids


def test_byte_bpe_cuts_texts_at_any_white_space_as_the_library_does():
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    own = byte_bpe.ByteBPE(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    draw = random.Random(3)
    marks = ["a", "it's", "!", "7", "é", " ", " ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x1f", "\x85", "\xa0", "\u2003", "\u200b", "\u3000"]
    for _ in range(3000):
        text = "".join(draw.choices(marks, k=draw.randrange(12)))
        assert list(memoryview(own.encode(text)).cast("I")) == library.encode_ordinary(text), repr(text)


def test_byte_bpe_matches_the_library_and_round_trips():
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    own = byte_bpe.ByteBPE(path, most=500)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for text in texts(2, 3000) + [t for t in ODD if t] + ["a" * 5000]:
        ids = own.encode(text)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == library.encode_ordinary(text)
        assert own.decode(ids) == text.encode()
    assert own.encode(None) == b"" and own.decode(None) == b""


def test_packing_keeps_every_token_once(docs):
    path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.packed(docs, path, window=64, buffer_tokens=100).collect()
    counts = {r.doc_id: r.n for r in docs.select("doc_id", token_counts.token_count(F.col("text"), path).alias("n")).collect()}
    encoder = word_tokens.word_encoder(path)
    for doc_id, text in enumerate([*ODD, "one two"]):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == encoder.ids([text])[0] + b"\2\0\0\0"
        assert {p.doc_tokens for p in own} == {counts[doc_id] + 1}
    for _, sequence in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        at = 0
        for piece in sequence:
            assert piece.offset == at
            at += piece.length
        assert at <= 64


def test_best_fit_takes_the_tightest_window():
    windows = packing.OpenWindows(10)
    for free in (7, 3, 5):
        windows.put([(free, 0, 10 - free)], free)
    assert [windows.take(n)[1] for n in (4, 4, 1, 1)] == [5, 7, 3, 10]


def test_simhash_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *[base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(4)]]))
    far = np.bitwise_count(prints[:, None] ^ prints[None, :])
    want = components.smallest_reachable(len(prints), *np.nonzero(far <= 2))
    links = simhash.linked_fingerprints(spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "print long"))
    place = {int(x): i for i, x in enumerate(prints.view(np.int64))}
    pairs = np.array([(place[a], place[b]) for a, b in links.collect()])
    assert (components.smallest_reachable(len(prints), *pairs.T) == want).all()


def test_near_duplicates_of_odd_texts(docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert len(got) == len(ODD) + 1
    assert got[0].fingerprint == got[1].fingerprint == got[2].fingerprint == 0 and got[2].component_id == 0
    assert got[9].component_id == 4  # the same text


def test_one_document_of_each_group_is_kept(spark):
    one, two, three = "one two three four", "five six seven eight", "nine ten eleven twelve"
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (3, three), (None, three), (3, two)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(1, one), (3, two), (3, three)]
    unnamed = corpus_pipeline.without_near_duplicates(spark, docs.where("doc_id is null"), "")
    assert sorted(r.text for r in unnamed.collect()) == sorted([one, two, three])


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (1, 0)]
    got = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == 61 + 50
    assert len({r.component for r in got if r.node < 100}) == len({r.component for r in got if r.node >= 100}) == 1


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 24))
    x = np.concatenate([x, x[:20] + 0.05 * rng.normal(size=(20, 24)), x[:5]])
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [])]
    got = {r.vec_id: r for r in vector_links.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    root = components.smallest_reachable(len(x), *np.nonzero(near))
    assert [(got[i].n_links, got[i].component_id) for i in range(len(x))] == [(near[i].sum() - 1, root[i]) for i in range(len(x))]
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_text_statistics_match_brute_force(spark):
    some = [*ODD, *["a b c d e f " * n + "g h" for n in (1, 2, 3)], "l1\n\nl1\nl2 x\nl2 x\n"]
    frame = spark.createDataFrame(list(enumerate(some)), "doc_id long, text string").withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s")})
    for row in text_outliers.judged(frame).collect():
        text = some[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = {w: windows.count(w) for w in set(windows)} if len(words) < 5000 else {w: 9 for w in windows}
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        if row.base_failed:
            assert row.kept is False


def test_languages_of_mixed_text():
    rng = random.Random(5)
    sounds = {"aa": ["ba", "la", "ma", "na"], "ee": ["ke", "te", "pe", "se"]}
    text = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))
    labels = ["aa", "ee"] * 20
    model = language_id.fit([text(x, 60) for x in labels], labels)
    names = np.array([*model.languages, language_id.UNDETERMINED], object)
    lang, score, runs, run_langs, run_words, words, evidence = language_id._label(model, names, [text("aa", 30), text("ee", 9) + " " + text("aa", 20), "12 !", ""])
    assert lang.tolist() == ["aa", "aa", "und", "und"] and score[0] > 0.9 and score[2] == 0
    assert runs.tolist() == [1, 2, 0, 0] and run_langs.tolist() == ["aa", "ee", "aa"] and run_words.tolist() == [30, 9, 20]


@pytest.mark.parametrize("count", [20, 400])
def test_evidence_is_near_one_in_known_languages_however_much_was_learned(count):
    rng = random.Random(8)
    sounds = {"aa": ["ba", "la", "ma", "na"], "ee": ["ke", "te", "pe", "se"], "oo": ["go", "do", "ro", "xo"]}
    text = lambda lang: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(40))
    labels = ["aa", "ee", "ee", "ee"] * count  # one language is rarer than the other
    model = language_id.fit([text(x) for x in labels], labels)
    names = np.array([*model.languages, language_id.UNDETERMINED], object)
    *_, evidence = language_id._label(model, names, [text("aa"), text("ee"), text("oo")])
    assert evidence[:2] == pytest.approx(1, abs=0.25) and evidence[2] < 0.5

    alone = language_id.fit([text("aa")], ["aa"])
    assert language_id._label(alone, names[[0, 2]], [text("ee")])[-1].tolist() == [1]
    assert language_id.fit([], []).languages == []


def test_hidden_words_are_restored_and_scored(spark):
    clean = ["the cat sat on the mat and was stupendous"] * 40
    rude = [f"the cat is stupid and sat {i}" for i in range(20)]
    letters = toxicity.letter_model(spark.createDataFrame([(t,) for t in [*clean, *rude, None]], "text string"))
    model = toxicity.fit([*clean, *rude], [0] * 40 + [1] * 20, letters, 0.3)
    for written in ("stupid", "$tup1d", "stuuuupid", "s t u p i d", "s.t.u.p.i.d", "STUP!D"):
        assert toxicity.restored(written, letters) == "stupid"
        assert model.score(f"the mat is {written}") > 0.5
    assert model.score("the cat sat on the mat") < 0.5 and 0 <= model.score(None) < 0.5


def test_hidden_words_among_others(spark):
    # Sentences made up for the test.
    clean = ["the cat sat on a mat", "a good man and you saw the letter", "you took all the books"] * 20
    rude = ["you are a stupid man", "what an idiot you are"] * 15
    letters = toxicity.letter_model(spark.createDataFrame([(t,) for t in [*clean, *rude]], "text string"))
    model = toxicity.fit([*clean, *rude], [0] * 60 + [1] * 30, letters, 0.3)
    for written, meant in {
        "a s t u p i d man": "a stupid man", "y o u i d i o t": "you idiot", "1 d 1 0 t": "idiot", "$ t u p 1 d": "stupid",
        "s.t.u.p.1.d": "stupid", "idio7": "idiot", "stuupid": "stupid", "an i d i o t, you": "an idiot, you",
    }.items():
        assert toxicity.restored(written, letters, model.words) == meant
        assert model.score(f"the cat saw {written}") > 0.5
    for written in ("a good letter", "all the books!", "1 2 3 4 5", "a b c 1 2 3", "a 5 | b 7 | c 1"):
        assert model.score(written) < 0.5


def test_quality_model_learns_an_interaction():
    rng = np.random.default_rng(6)
    x = rng.random((4000, len(quality_model.MEASURES)))
    good = (x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)  # neither measure says anything alone
    model = quality_model.fit(x[:3000], good[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == good[3000:]).mean() > 0.9
    assert np.isfinite(model.predict(quality_model.measures(ODD))).all()


def test_fixity_audit_finds_the_damage(spark):
    rows = [(f"f{i % 3}", i * 1000, f"record {i}".encode()) for i in range(300)]
    schema = "warc_file string, record_offset long, record binary"
    other = [r for r in rows if r[1] != 5000]
    other[100] = (*other[100][:2], b"changed")
    trees = [fixity.hash_tree(spark.createDataFrame(x, schema), stretch=10_000, fanout=2) for x in (rows, other)]
    got = {(r.record_offset, r.problem) for r in fixity.differences(*trees, stretch=10_000, fanout=2).collect()}
    assert got == {(5000, "missing_right"), (other[100][1], "changed")}
    assert fixity.differences(trees[0], trees[0], stretch=10_000, fanout=2).count() == 0


def test_fixity_audit_of_trees_of_different_height(spark):
    schema = "warc_file string, record_offset long, record binary"
    long = [("a", i * 1000, b"same") for i in range(100)]
    short = [*long[:5], ("b", 0, b"only here")]
    trees = [fixity.hash_tree(spark.createDataFrame(x, schema), stretch=10_000, fanout=2) for x in (long, short)]
    lost = {("a", i * 1000) for i in range(5, 100)}
    for sides, there, here in ((trees, "missing_right", "missing_left"), (trees[::-1], "missing_left", "missing_right")):
        found = fixity.differences(*sides, stretch=10_000, fanout=2).collect()
        assert {(r.file, r.record_offset, r.problem) for r in found} == {(*x, there) for x in lost} | {("b", 0, here)}
        assert len(found) == 96


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    path = tokenizer_file("word_bpe_49k.json")
    assert packing.packed(none, path).count() == simhash.near_duplicates(none).count() == text_outliers.judged(none).count() == 0
    assert language_id.train(none).languages == []
    assert vector_links.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
