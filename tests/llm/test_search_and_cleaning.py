"""Repeated lines, ranked search and whitening against brute force, on small made-up rows with odd ones among them."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm import queries, ranked_search, repeated_lines, whitening
from strata.llm.tables import saved
from tests.conftest import spark, scratch  # the same fixtures

WHITE_SPACE = " \t\n\x0b\f\r"
FOLD = {c: c + 32 for c in range(65, 91)}
LINES = ["A line that many texts share, long enough to count", "  a line that MANY texts share, long enough to count\t",
         "short line", "", "Überall die gleiche Zeile, ÄÖÜ, immer wieder gleich", "überall die gleiche zeile, äöü, immer wieder gleich"]


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(5)
    words = ["".join(rnd.choice("abcdeé9") for _ in range(rnd.randint(1, 5))) for _ in range(300)]
    texts = [None, "", " ", "\n\n", "...", "word " * 30_000, "a\x00b\x1cc"]
    for _ in range(80):
        texts.append("\n".join(rnd.choice([*LINES, " ".join(rnd.choices(words, k=rnd.randint(1, 30)))]) for _ in range(rnd.randint(1, 9))))
    rows = [(i, text, f"s{i % 3}", i) for i, text in enumerate(texts)]
    rows += [rows[20], (None, LINES[0], None, 0), (None, None, None, 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_dropped string, n_terms int").repartition(5)


def test_repeated_lines_stay_once(spark, docs):
    rows = docs.collect()
    holders = defaultdict(list)
    for i, row in enumerate(rows):
        for key in {line.strip(WHITE_SPACE).translate(FOLD) for line in (row.text or "").split("\n")}:
            if len(key) >= 40:
                holders[key].append(row.doc_id)
    last = {key: max(i for i in ids if i is not None) for key, ids in holders.items() if len(ids) >= 5}
    assert len(last) == 3  # folding the case of A-Z alone leaves the two lines with umlauts apart

    def want(row):
        lines = (row.text or "").split("\n")
        kept = [x for x in lines if row.doc_id is None or last.get(x.strip(WHITE_SPACE).translate(FOLD), row.doc_id) == row.doc_id]
        return row.doc_id, None if row.text is None else "\n".join(kept), row.n_terms, len(lines), len(lines) - len(kept)

    for size in (64 << 20, 1):  # also with a filter of the least size
        got = repeated_lines.drop_repeated_lines(docs, max_filter_bytes=size)
        assert got.columns == ["doc_id", "text", "n_terms", "n_lines", "n_dropped"]
        assert Counter(map(tuple, got.collect())) == Counter(map(want, rows))
    assert repeated_lines.drop_repeated_lines(docs.where("false")).count() == 0


def test_filter_misses_no_repeated_digest():
    rnd = np.random.default_rng(1)
    digests = [rnd.bytes(16) for _ in range(4000)]
    parts = [repeated_lines.SeenFilter(1 << 16) for _ in range(3)]
    for part, own in zip(parts, (digests[:2000], digests[1500:3000], digests[2900:] + digests[3900:])):
        part.add(b"".join(own))
    for part in parts[1:]:
        parts[0].merge(0, part.once.tobytes(), part.twice.tobytes())
    found = parts[0].repeated(b"".join(digests))
    assert found[1500:2000].all() and found[2900:3000].all() and found[3900:].all()
    assert found.mean() < 0.25


def terms(text):
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD)))


def test_search_equals_scoring_all_documents(spark, docs):
    rnd = random.Random(6)
    counts = [(row.doc_id, terms(row.text)) for row in docs.collect() if terms(row.text)]
    known = sorted({t for _, c in counts for t in c})
    items = [(i, " ".join(rnd.choices(known, k=rnd.randint(1, 12)))) for i in range(40)]
    items += [(90, None), (91, "?!"), (92, "nowhere"), (93, "A a É é"), items[0], (None, "line")]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)

    def score(item, text):
        m = 25 + 75 * sum(text.values()) * n // total
        return sum(k * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10 ** 9 * text[t] // (1000 * text[t] + 8 * m))
                   for t, k in item.items() if t in text)

    want = []
    for item_id, text in set(items):
        ranked = sorted((-score(terms(text), c), i) for i, c in counts if i is not None and score(terms(text), c) > 0)[:10]
        want += [(item_id, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    for block in (10_000, 20):
        assert Counter(map(tuple, ranked_search.search(docs, table, block=block).collect())) == Counter(want)
    assert ranked_search.search(docs.where("false"), table).count() == 0
    assert ranked_search.search(docs, table.where("false")).count() == 0


def test_buckets_prune_without_losing_hits():
    """Short vectors are passed over once k better documents are known."""
    import pyarrow as pa
    rnd = np.random.default_rng(3)
    size, weights = 50, np.arange(1, 51)
    found = ranked_search.Queries([{1: 1, 40: 2, 49: 1}, {0: 1}], weights)
    docs = []
    for i in range(3 * ranked_search._BUCKET):
        own = np.sort(rnd.choice(size, 6, replace=False))
        docs.append((i, own.tolist(), (rnd.integers(1, 1000, 6) * (10 if i < 100 else 1)).tolist()))
    docs.sort(key=lambda d: -sum(x * x for x in d[2]))
    batch = pa.RecordBatch.from_pydict({"doc_id": [d[0] for d in docs], "terms": pa.array([d[1] for d in docs], pa.list_(pa.int32())),
                                        "impacts": pa.array([d[2] for d in docs], pa.list_(pa.int64()))})
    got = [b.to_pylist() for b in ranked_search._search(iter([batch]), found, 5, np.ones(2, np.int64))][0]
    for q, query in enumerate(({1: 2, 40: 82, 49: 50}, {0: 1})):
        scores = sorted((-sum(query.get(t, 0) * x for t, x in zip(d[1], d[2])), d[0]) for d in docs)[:5]
        assert [(-r["score"], r["doc_id"]) for r in got if r["item"] == q] == scores


def test_spectrum_slicing_equals_eigh():
    rnd = np.random.default_rng(2)
    q, _ = np.linalg.qr(rnd.standard_normal((30, 30)))
    for values in (np.geomspace(1e4, 1e-3, 30), np.r_[[7.0] * 3, np.ones(27)], np.r_[5.0, 5 - 1e-9, 3, np.zeros(27)], np.zeros(30)):
        matrix = (q * values) @ q.T
        matrix = (matrix + matrix.T) / 2
        assert whitening.eigenvalues_above(matrix, 4.5) == (values > 4.5).sum()
        got, vectors = whitening.leading_eigenpairs(matrix, 8)
        want = values[:8][values[:8] > 1e-9]
        assert np.allclose(got, want, rtol=1e-11) and len(vectors) == len(want)
        if len(want):
            assert np.abs(vectors @ vectors.T - np.eye(len(want))).max() < 1e-9
            assert np.abs(matrix @ vectors.T - vectors.T * got).max() < 1e-9 * values.max()


def test_whitened_vectors_have_unit_covariance(spark):
    rnd = np.random.default_rng(4)
    rows = [(i, (rnd.standard_normal(6) * [9, 5, 3, 1, 1, .1] + 4).tolist(), "mine") for i in range(500)]
    odd = [None, [], [1.0, None] + [1.0] * 4, [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0]]
    rows += [rows[3], (None, [1.0] * 6, "mine"), *((900 + i, v, "mine") for i, v in enumerate(odd))]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, whitened string").repartition(3)
    model = whitening.learn(vectors, 4)
    white = whitening.whiten(vectors, model)
    assert white.columns == ["vec_id", "embedding", "whitened"] and white.count() == 502 == model.rows
    _, _, matrix = whitening.covariance(saved(white.selectExpr("whitened as embedding"), "test"), 4)
    assert np.abs(matrix - np.eye(4)).max() < 1e-12
    want = np.linalg.eigvalsh(np.cov(np.array([r[1] for r in rows[:502]]).T, bias=True))[::-1]
    assert np.allclose(model.values, want[:4]) and np.isclose(model.total, want.sum())
    nobody = vectors.where("vec_id >= 900 and vec_id < 905")
    assert whitening.whiten(nobody, whitening.learn(nobody)).count() == 0


def test_queries_on_a_folder_of_odd_and_empty_tables(spark, docs, scratch):
    embeddings = spark.createDataFrame([(1, [0.5, 1.0]), (2, [1.5, -1.0]), (3, None), (4, [0.5, 0.0])], "vec_id bigint, embedding array<float>")
    items = spark.createDataFrame([(1, "line that"), (2, None)], "item_id bigint, text string")
    for folder, rows in (("odd", "true"), ("empty", "false")):
        for name, table in (("documents", docs), ("benchmark", items), ("embeddings", embeddings)):
            table.where(rows).write.parquet(f"{scratch}/{folder}/{name}.parquet")
    assert queries.documents_without_repeated_lines(spark, f"{scratch}/odd").count() == docs.count()
    assert queries.benchmark_matches(spark, f"{scratch}/odd").where("item_id = 1").count() == 10
    white = queries.whitened_embeddings(spark, f"{scratch}/odd").collect()
    x = np.array([[512, 1024], [1536, -1024], [512, 0]]) + 100_000
    assert {(r.vec_id, r.deviation) for r in white} == set(zip([1, 2, 4], ((3 * x - x.sum(0)) ** 2).sum(1).tolist()))
    assert len(white) == 6 and math.isclose(sum(r.explained for r in white), 3) and white[0].identity_error < 1e-12
    for query in (queries.documents_without_repeated_lines, queries.benchmark_matches, queries.whitened_embeddings):
        assert query(spark, f"{scratch}/empty").count() == 0
