"""Nothing is lost in long texts, mixed tables and tables with repeated ids. All rows are made up for the tests."""

import itertools

import numpy as np
import pytest
import corpus_pipeline
from starloom.llm import language_id, quality_model, simhash, toxicity, vector_links


def chain(count, labels=3, seed=1):
    draw = np.random.default_rng(seed)
    return draw.normal(size=(count, labels)) * 2, draw.normal(size=(labels, labels))


def test_word_probabilities_match_a_list_of_all_label_paths():
    scores, moves = chain(7)
    expected = np.zeros_like(scores)
    for path in itertools.product(range(3), repeat=7):
        weight = np.exp(sum(scores[t, x] for t, x in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        expected[np.arange(7), path] += weight
    expected /= expected.sum(axis=1, keepdims=True)
    for stretch in (256, 3, 1):
        found = in_stretches(scores, moves, np.zeros(7, np.int64), stretch)
        assert np.allclose(found, expected)


def in_stretches(scores, moves, text, stretch):
    before = language_id._STRETCH
    language_id._STRETCH = stretch
    try:
        return language_id.forward_backward(scores, moves, *language_id.stretches(text))[0]
    finally:
        language_id._STRETCH = before


@pytest.mark.parametrize("dtype,tolerance", [(np.float64, 1e-9), (np.float32, 1e-3)])
def test_long_texts_are_labelled_as_one_chain(dtype, tolerance):
    scores, moves = (x.astype(dtype) for x in chain(5000))
    text = np.repeat([0, 1, 2, 5], [1000, 1, 3500, 499])
    whole = in_stretches(scores, moves, text, 10_000)
    assert np.abs(in_stretches(scores, moves, text, 256) - whole).max() < tolerance


def test_samples_stay_bounded_where_ids_repeat_or_lack(spark):
    rows = [(None, f"a b c {i}", "en") for i in range(3000)] + [(7, f"d e f {i}", "de") for i in range(3000)] + [(i, "x", "fr") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    _, langs = language_id.training_text(docs, "doc_id", "text", "lang", 50, 100, 10)
    assert langs.count("en") <= 100 and langs.count("de") <= 100 and 20 <= langs.count("fr") <= 90
    assert set(language_id.training_text(docs, "doc_id", "text", "lang", 50, 100, 1)[1]) == {"fr"}


def test_one_text_is_learned_of_a_repeated_document(spark, monkeypatch):
    docs = spark.createDataFrame([(1, f"stupid {i}") for i in range(2000)] + [(2, "fine")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 1), (3, 1, 1), (4, None, None)], "doc_id long, toxic int, quality int")
    seen = []
    monkeypatch.setattr(toxicity, "fit_rows", lambda rows, *rest: seen.append([r.text for r in rows.orderBy("marked").collect()]))
    toxicity.train(docs, labels, None)
    assert seen == [["stupid 0", "fine"]]
    monkeypatch.setattr(quality_model, "fit", lambda values, marks: seen.append(len(values)))
    quality_model.train(docs, labels)
    assert seen[1] == 2


def test_toxicity_is_learned_from_every_label(spark):
    # Texts made up for the test. The rare word stands in 12 of 5,000 toxic texts.
    rows = [(i, "you zorgling" if i < 12 else "you stupid man", 1) for i in range(5000)] + [(i, f"a good man {i}", 0) for i in range(5000, 12_000)]
    both = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    letters = toxicity.letter_model(both)
    model = toxicity.train(both, both.drop("text"), letters)
    alike = toxicity.fit([r[1] for r in rows], [r[2] for r in rows], letters, 5 / 12)
    assert "zorgling" in model.weights and model.weights == pytest.approx(alike.weights)
    assert model.words == pytest.approx(alike.words) and model.base == pytest.approx(alike.base)


def test_vectors_of_other_lengths_and_repeated_ids_break_no_links(spark):
    draw = np.random.default_rng(3)
    rows = []
    for i, size in enumerate([5, 6, 7, 8] * 60):
        one = draw.normal(size=size)
        rows += [(10 * i, one.tolist()), (10 * i + 1, (one + draw.normal(size=size) * 0.01).tolist())]
    rows += [(None, rows[0][1]), (0, [9.0, -3.0, 1.0, 0.5, 0.25])]  # a null id, and an id used twice
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in vector_links.linked_vectors(vectors, tables=30).collect()]
    units = [np.array(v) / np.linalg.norm(v) for _, v in rows]
    links = [sum(i != j and len(u) == len(v) and u @ v >= 0.9 for j, v in enumerate(units)) for i, u in enumerate(units)]
    key = lambda r: (r[0] is None, r)
    assert sorted([(r[0], r[1]) for r in found], key=key) == sorted([(i, n) for (i, _), n in zip(rows, links)], key=key)


def test_near_duplicates_hold_for_common_and_rare_fingerprints(spark):
    rows = [(i, "the same text for many rows" if i % 3 == 0 else f"row {i} has words {i * 7919} of its own {i * 104729}") for i in range(3000)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 3000
    assert all(r.component_id == 0 for r in found if r.doc_id % 3 == 0)
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints == {i: np.uint64(simhash.text_fingerprint(t, 3, 42)).astype(np.int64) for i, t in rows}


def test_stages_drop_toxic_and_foreign_texts_and_pack_the_rest(spark, small, data_dir):
    """The first two stages and the last; the toxic words are learned from a folder with enough labels."""
    docs = spark.read.parquet(f"{small}/documents.parquet")
    foreign = spark.createDataFrame(
        [(10**6 + i, " ".join(f"{a}wzq{b}" for a in "xkvj" for b in "uyoo"), None, "web", 0) for i in range(5)], "doc_id long, text string, lang string, source string, n_chars int"
    )
    both = docs.unionByName(foreign.select([foreign[f.name].cast(f.dataType) for f in docs.schema.fields]))
    kept = corpus_pipeline.in_known_language(spark, both, small)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    clean = {r.doc_id for r in docs.where("text rlike '[a-z]{3}'").select("doc_id").collect()}
    assert not ids & set(range(10**6, 10**6 + 5)) and len(clean - ids) <= 0.01 * len(clean)
    labelled = f"{data_dir}/sf0.01"
    more = spark.read.parquet(f"{labelled}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{labelled}/labels.parquet").collect()}
    calm = {r.doc_id for r in corpus_pipeline.without_toxic(spark, more, labelled).select("doc_id").collect()}
    toxic = [i for i, t in labels.items() if t == 1]
    assert sum(i in calm for i in toxic) <= 0.5 * len(toxic) and len(calm) >= 0.85 * more.count()
    pieces = corpus_pipeline.packed_sequences(spark, docs, small)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
