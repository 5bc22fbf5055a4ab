"""Batches and buffers that bound a task's memory, and what must not change with them.

All texts are made up for the tests.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import byte_bpe, packing, text_outliers, token_counts
from starloom.llm.corpus import tokenizer_file


def test_token_counts_are_those_of_whole_texts():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    draw = random.Random(4)
    parts = ["the", "ing", " ", " ", "  ", "\n", "é", "é", " ́", "Σ", "'s", " 's", "12", "!", "<|endoftext|>", "漢", "\x1c", " "]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(2000)] + [None, "", " ", "x" * 5000, "one two " * 5000]
    expected = [len(library.encode(t or "", add_special_tokens=False)) for t in texts]
    for size in (1, 7, 1 << 16):
        assert token_counts.TokenCounter(path, batch_bytes=300, piece_chars=size).counts(texts) == expected


def test_pieces_and_batches_hold_everything_once_and_evenly():
    draw = random.Random(5)
    text = " ".join("w" * draw.randrange(1, 9) for _ in range(3000))
    pieces = list(token_counts.safe_pieces(text, 100))
    assert "".join(pieces) == text and max(map(len, pieces)) < 120
    sizes = [len(p) for p in pieces]
    ranges = list(token_counts.balanced(sizes, 1000))
    assert [i for a, b in ranges for i in range(a, b)] == list(range(len(sizes)))
    loads = [sum(sizes[a:b]) for a, b in ranges]
    assert max(loads) - min(loads) <= 2 * max(sizes)
    assert list(token_counts.balanced([], 10)) == []
    assert [i for a, b in token_counts.balanced([1, 500, 0, 0, 1], 10) for i in range(a, b)] == list(range(5))


def test_packing_carries_no_more_than_its_bound():
    """Documents of 2,500 tokens never share a window of 4,096."""
    waiting = [(i, 0, 2500) for i in range(400)]
    done, left = packing.settled(waiting, 4096, 64, carry=100_000)
    assert sum(p[2] for p in left) <= 100_000
    tokens = sorted((doc, at) for pieces in [*done, left] for doc, start, n in pieces for at in range(start, start + n))
    assert tokens == [(doc, at) for doc in range(400) for at in range(2500)]
    assert all(sum(p[2] for p in pieces).bit_count() == 1 for pieces in done)


def test_every_token_is_packed_once_whatever_the_buffer(spark):
    draw = random.Random(6)
    texts = [(i, "word " * draw.choice([0, 3, 40, 41, 63, 64, 200])) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(2)
    path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.packed(docs, path, window=64, buffer_tokens=300).collect()
    rebuilt: dict = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = rebuilt.setdefault(p.doc_id, [])
        assert p.start == len(ids) and p.length == len(p.ids) // 4
        ids += np.frombuffer(p.ids, "<u4").tolist()
        assert p.doc_tokens == len(texts[p.doc_id][1].split()) + 1
    assert {d: len(ids) for d, ids in rebuilt.items()} == {i: len(t.split()) + 1 for i, t in texts}
    assert all(ids[-1] == 2 and len(set(ids[:-1])) <= 1 for ids in rebuilt.values())


def test_each_text_is_encoded_once(spark, tmp_path):
    spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = byte_bpe.encode_documents(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("both(") == 1
    assert {r.doc_id: r.n_tokens for r in found.collect()} == {1: 2, 2: 0}


@pytest.mark.parametrize("most", [0, text_outliers.FEW_GROUPS])
def test_distances_match_numpy_whether_groups_are_sent_or_joined(spark, monkeypatch, most):
    monkeypatch.setattr(text_outliers, "FEW_GROUPS", most)
    draw = random.Random(7)
    words = [f"w{i}" for i in range(2000)]
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(40, 80))), "en", "a") for i in range(120)]
    rows += [(900, " ".join(f"#$%{w}&&&" * 9 for w in words[:60]), "en", "a"), (901, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in text_outliers.judged(docs).collect()}
    assert len(found) == 122 and not found[900].kept and not found[901].kept
    assert all(found[i].kept for i in range(120))

    # The same estimates by numpy, from the statistics that the operator reports.
    x = np.array([[
        np.log(max(r.n_words, 1)), np.log((r.word_chars + 1) / r.n_words), np.log(1 + 100 * r.n_symbols / r.n_words),
        np.log(1 + 100 * r.n_dup_lines / r.n_words), np.log(1 + 100 * r.n_repeat_words / r.n_words),
    ] for r in found.values() if not r.base_failed])
    least = np.array([s for _, s in text_outliers.FEATURES])

    def lower_median(values):
        return np.sort(values, axis=0)[(len(values) - 1) // 2]

    centre, spread = lower_median(x), np.diag(least**2)
    for _ in range(6):
        distance = np.einsum("ij,jk,ik->i", x - centre, np.linalg.inv(spread), x - centre)
        near = x[distance <= lower_median(distance)]
        last, centre = distance, near.mean(axis=0)
        spread = 1.92 * np.cov(near.T, bias=True) + np.diag(least**2)
    expected = dict(zip([d for d, r in found.items() if not r.base_failed], last))
    for doc_id, value in expected.items():
        assert found[doc_id].distance == pytest.approx(value, rel=1e-6)
