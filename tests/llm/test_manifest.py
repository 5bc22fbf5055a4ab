"""The manifest against a plain recursive hash tree. All rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starloom.llm.manifest import DOCUMENT_FIELDS, Parent, manifest, row_hash


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def root_of(nodes, fanout):
    while len(nodes) > 1:
        nodes = [h(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def proof_of(nodes, at, fanout):
    out = []
    while len(nodes) > 1:
        start = at // fanout * fanout
        out += [n for i, n in enumerate(nodes[start : start + fanout], start) if i != at]
        nodes = [h(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
        at //= fanout
    return out


def expected(rows, fanout, change):
    by_source = {}
    for row in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [leaf(r) for r in by_source[s]] for s in sources}
    subroots = [root_of(leaves[s], fanout) for s in sources]
    out = {}
    for i, s in enumerate(sources):
        for j, row in enumerate(by_source[s]):
            now = leaves[s][:j] + [leaf(change(row))] + leaves[s][j + 1 :]
            folded = root_of(subroots[:i] + [root_of(now, fanout)] + subroots[i + 1 :], fanout)
            proof = h(*proof_of(leaves[s], j, fanout), *proof_of(subroots, i, fanout))
            out[row[0]] = (leaves[s][j], subroots[i], root_of(subroots, fanout), proof, folded)
    return out


@pytest.mark.parametrize("fanout", [4, 16])
def test_every_node_matches_a_plain_hash_tree(spark, fanout):
    sizes = {"web": 300, "b\u00fccher": 17, None: 16, "one": 1, "": 2, "Z": 33}
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            rows.append((n * 7 % 1000, source, None if n % 5 == 0 else "en", n, None if n % 11 == 0 else f"T\u00e9xt {n}"))
            n += 1
    change = lambda r: (*r[:4], r[4].lower() if r[4] and r[0] % 3 == 0 else r[4])
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumns({"tree": F.lit(1), "root": F.lit("x")})
    now = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))
    found = manifest(
        docs, row_hash(*map(F.col, DOCUMENT_FIELDS)), row_hash(*map(F.col, DOCUMENT_FIELDS[:-1]), now), fanout=fanout
    ).collect()
    wanted = expected(rows, fanout, change)
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) == wanted[r.doc_id]
        assert r.verified == (r.folded_root == r.root)
    assert any(not r.verified for r in found)


def test_empty_tables_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    whole = row_hash(*map(F.col, DOCUMENT_FIELDS))
    assert manifest(spark.createDataFrame([], schema), whole).collect() == []
    rows = [(None, None, None, None, None)] * 3 + [(1, "a", "en", 0, "")] * 20
    found = manifest(spark.createDataFrame(rows, schema), whole).collect()
    assert len(found) == 23 and all(r.verified for r in found)
    assert {r.leaf for r in found if r.doc_id is None} == {leaf([None] * 5)}


def test_folding_reads_nothing_left_of_the_slot():
    parent = Parent([b"a", b"b", b"c"])
    parent.children = [b"?", b"?", b"c"]
    assert parent.fold(1, b"X") == sha256(b"aXc").hexdigest().encode()
