"""Exact duplicates against a plain grouping. All texts and keys are made up for the tests."""

import random
import re
from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from starloom.llm.exact_dedup import CuckooIndex, exact_duplicates


def digest(i) -> bytes:
    return sha256(str(i).encode()).digest()


def test_index_agrees_with_a_dictionary_under_inserts_deletes_and_growth():
    draw, index, plain = random.Random(5), CuckooIndex(2), {}
    for step in range(60000):
        key = digest(draw.randrange(9000))
        entry = index.get(key)
        assert (entry and entry[1]) == plain.get(key)
        if entry is None:
            index.insert(key, step)
            plain[key] = step
        elif draw.random() < 0.4:
            index.delete(key)
            del plain[key]
    assert index.size == len(plain) and len(index.marks) > 1000
    assert sum(map(len, index.marks)) == len(plain)


def test_keys_with_one_mark_and_bucket_make_the_filter_grow_no_further_than_needed():
    index = CuckooIndex(2)
    keys = [bytes(8) + bytes([i]) for i in range(8)]  # eight keys fill both buckets of their mark
    for k in keys:
        index.insert(k, k)
    assert all(index.get(k)[1] == k for k in keys) and index.get(bytes(8) + b"x") is None


def test_groups_match_a_plain_grouping_whatever_the_bounds(spark):
    texts = ["a b", "a\t b", "a  b", "a b ", " a b", "", None, " ", "\n\n", "ab", "A b", "a b", "long " * 30000, "long\n" * 30000]
    draw = random.Random(2)
    rows = [(i, draw.choice(texts + ["a b"] * 20 + [f"only {i}"]), "x") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5)
    content = F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    wanted = {i: (min(ids), len(ids), i == min(ids), sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    for live in (4, 1 << 16):
        found = exact_duplicates(docs, content, live=live).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest) for r in found} == wanted


def test_repeated_and_null_ids_keep_one_row_of_each_group(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact_duplicates(docs, F.col("text")).collect()
    assert sorted((r.keep_id or 0, r.group_size) for r in found if r.kept) == [(0, 2), (1, 3), (2, 1)]
    assert exact_duplicates(docs.limit(0), F.col("text")).collect() == []
