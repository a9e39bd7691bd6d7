"""Corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import gc
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from strata.llm import (
    chat_format, embedding_graph, language_filters, merge_replay, minhash_groups, ngram_automaton, quality_votes,
    source_mix, token_store, toxicity_neighbours)
from strata.llm.components import connected_components
from strata.llm.words import hash_words
from tests.conftest import spark, scratch  # the same fixtures

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "a  b", "\n\n x \n y  ", "aaaaaaa aaaa", "<|endoftext|> ok", "日本語 🙂🙂", "é" * 50, "word " * 3000, "a\x00b",
       "word, word. word word! it's naïve; naïve ǅa, x., 12, a²: ok?"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows, a NULL id, and a column with a name that operators add."""
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7))) for _ in range(400)]
    texts = ODD + [" ".join(rnd.choices(words, k=rnd.randint(1, 120))) for _ in range(60)]
    texts += [texts[20] + " end", texts[20], texts[21] + " more words"]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", "mine") for i, t in enumerate(texts)]
    rows += [rows[15], (None, "no id here at all " * 8, None, None, "mine")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, score string")


def test_merge_replay_equals_reference_encoder(spark, docs):
    reference = tiktoken.Encoding("test", pat_str=merge_replay.SPLIT_PATTERN, mergeable_ranks=merge_replay.read_ranks(RANKS),
                                  special_tokens={})
    rows = merge_replay.decode(merge_replay.encode(docs, RANKS), RANKS).collect()
    assert len(rows) == docs.count() and rows[0].score == "mine"
    for row in rows:
        assert row.ids == reference.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    both = merge_replay.encode(docs, RANKS, and_decode=True).collect()
    assert sorted(map(str, both)) == sorted(map(str, rows))


def test_workers_keep_no_remembered_words_after_encoding(spark, docs):
    def kept(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [sum(type(o).__name__ == "PieceEncoder" and bool(o.known) for o in gc.get_objects())]})

    assert merge_replay.encode(docs.repartition(8), RANKS).where("size(ids) > 0").count() > 0
    assert {row.n for row in spark.range(0, 8, 1, 8).mapInArrow(kept, "n bigint").collect()} == {0}


def test_token_store_round_trip(spark, docs, scratch):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    token_store.write_token_store(docs, f"{scratch}/ids", TOKENIZER)
    rows = token_store.read_token_store(spark, f"{scratch}/ids").orderBy("start").collect()
    want = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    assert [r.doc_id for r in rows] == [r.doc_id for r in want]
    at = 0
    for row, doc in zip(rows, want):
        assert row.start == at and row.ids == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        at += len(row.ids)
    sums = {r.start: r.ids_crc32 for r in token_store.with_checksums(token_store.read_token_store(spark, f"{scratch}/ids")).collect()}
    assert all(sums[r.start] == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)


def test_text_encoder_equals_the_tokenizer_on_any_white_space():
    rnd, encoder = random.Random(5), token_store.TextEncoder(TOKENIZER, capacity=500)
    parts = ["a", "The", "it's", "'s", "12", ",", "...", " ", "  ", " word", " b", "\n", "\n\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0",
             "\u2028", "\u3000", "\u200b", "é", "ÀÉ", "日本", "²", "Ġ", "Ċ", "\x00", "<|endoftext|>"]
    for _ in range(40):
        texts = [None] + ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(100)]
        for text, ids in zip(texts, encoder(pa.array(texts)), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert encoder(pa.array([], pa.string())) == []


def test_chat_events_fold_and_render_reversibly(spark, scratch):
    text = r"</s>[INST] a <\s> <|end|> [\\/INST]"  # made up: control strings inside a text
    events = [(1, 0, 0, 0, "message", "user", text), (1, 1, 0, 1, "delta", "assistant", "Hel"), (1, 1, 0, 2, "delta", None, "lo"),
              (1, 1, 0, 3, "regenerate", None, None), (1, 1, 0, 4, "delta", None, "Hi "), (1, 1, 0, 5, "delta", None, "you"),
              (1, 2, 0, 6, "message", "user", "x"), (1, 2, 0, 7, "edit", None, "y"), (2, 0, 0, 0, "message", None, None)]
    log = spark.createDataFrame(events, "conv_id bigint, turn bigint, copy int, seq int, kind string, role string, text string")
    chat_format.write_transcripts(log, f"{scratch}/chat")
    back = chat_format.read_transcripts(spark, f"{scratch}/chat").orderBy("conv_id", "turn").collect()
    assert [(r.role, r.text, r.loss_text) for r in back] == [
        ("user", text, None), ("assistant", "Hi you", "Hi you"), ("user", "y", None), ("", "", None)]


def test_automaton_probabilities_sum_to_one(spark, docs):
    scored = ngram_automaton.score_documents(docs.selectExpr("*", "true as training"), slice_bytes=2000)
    assert scored.count() == docs.count() and scored.where("score > 0 or score is null").count() == 0
    assert scored.where("n_known <> n_tokens").count() == 0
    # A small automaton by hand: words a, b and the end, with one longer arc from a to b.
    words = np.sort(hash_words(pa.array(["a b"]))[0])
    a = int(np.searchsorted(words, hash_words(pa.array(["a"]))[0][0]))
    b = 1 - a
    counts, half = np.array([4, 4]), 0.5
    model = ngram_automaton.BackoffAutomaton(10, 3, half, words, np.array([(a + 1) * 2 + b]), np.array([b + 1]), np.zeros(1),
                                             np.zeros(3, np.int64), np.zeros(3))
    alone = 10 ** model.alone(np.array([*counts, 2, 0]))
    assert abs(alone.sum() - 1) < 1e-9
    share = (3 - 0.75) / 4
    model.backoff = np.log10([1, 1, 1]).astype(float)
    model.backoff[a + 1] = np.log10(1 - share)
    model.gain = np.log10([share + (1 - share) * alone[b]])
    last = {w: 10 ** model.walk(np.array([words[a], t], np.uint64), model.alone(np.array([4, c])), np.array([0, 2]))[0] / alone[0]
            for w, t, c in (("a", words[a], 4), ("b", words[b], 4), ("end", 0xE0D, 2), ("new", 12345, 0))}
    assert abs(sum(last.values()) - 1) < 1e-9


def test_rare_phrases_count_in_a_large_corpus(spark):
    rows = [(0, "pad " * 400_000, True), (1, "red green blue", True), (2, "red green blue", True), (3, "red green blue", False), (4, "green red blue", False)]
    scores = {r.doc_id: r.score for r in ngram_automaton.score_documents(spark.createDataFrame(rows, "doc_id int, text string, training boolean")).collect()}
    assert scores[3] == pytest.approx(scores[1]) and scores[3] > scores[4] + 5


def test_language_and_toxicity_on_held_out_rows(spark):
    rnd = random.Random(5)
    parts = {"xx": ["tha", "ing", "ed"], "yy": ["qué", "ión", "ar"]}
    make = lambda lang, bad: " ".join(["".join(rnd.choices(parts[lang], k=3)) for _ in range(30)] + ["vilewort"] * (3 * bad))
    rows = [(i, make(lang := "xy"[i % 2] * 2, i % 5 == 0), lang, int(i % 5 == 0)) for i in range(200)] + [(900, "123 !", None, None), (901, None, None, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    seen, unseen = frame.where("doc_id % 3 > 0"), frame.where("doc_id % 3 = 0")
    found = language_filters.identify(unseen, language_filters.learn(seen)).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found)
    scored = toxicity_neighbours.score(unseen, toxicity_neighbours.learn(seen, max_examples=1000)).collect()
    assert all(r.predicted == (r.toxic or 0) for r in scored)
    assert all(r.evidence for r in scored if r.predicted)
    none = frame.limit(0)
    assert {r.lang_pred for r in language_filters.identify(frame, language_filters.learn(none)).collect()} == {"und"}
    assert toxicity_neighbours.score(frame, toxicity_neighbours.learn(none)).where("predicted = 1").count() == 0


def test_copy_of_an_example_with_rare_words_gets_its_label(spark):
    rnd = random.Random(8)
    letters = "abcdefghij"
    word = lambda i: "".join(letters[int(c)] for c in str(i))
    # Made up: every toxic example has insults of its own.
    rows = [(i, " ".join([*(word(rnd.randint(100, 160)) for _ in range(20)), *([f"vile{word(i + 1000)}", f"{word(i + 5000)}scum"] if i % 5 == 0 else [])]),
             int(i % 5 == 0)) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    alone = spark.createDataFrame([(900, "qqzzwort xxkkwort", 1)], frame.schema)
    index = toxicity_neighbours.learn(frame.union(alone))
    scored = toxicity_neighbours.score(frame.union(alone), index).collect()
    assert all(r.predicted == r.toxic and r.doc_id in r.evidence for r in scored)
    vectors = {t: (p, w) for t, p, _, w in toxicity_neighbours._vectors(pa.array([r[1] for r in rows]), index.terms, index.worth)}
    full = np.zeros((len(rows), len(index.terms)))
    for text, (places, weights) in vectors.items():
        full[text, places] = weights
    for text in range(0, 300, 25):
        assert index.nearest(*vectors[text], 15)[1][:14] == pytest.approx(np.sort(full @ full[text])[::-1][:14], abs=1e-5)


def test_mix_reaches_targets(spark, docs):
    rows = source_mix.plan_copies(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 2 and r.score == "mine" for r in rows)
    sizes, targets = {}, {}
    for r in rows:
        assert r["size"] == len([w for w in (r.text or "").encode().split()])
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        targets[r.source] = r.target
    weights, left, want = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (3, 1, 2, 3))), 1.5 * sum(sizes.values()), {}
    while open_ := [s for s in sizes if s not in want]:
        level = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if level * weights[s] > 2 * sizes[s]]
        want |= {s: 2 * sizes[s] for s in full} if full else {s: level * weights[s] for s in open_}
        left -= sum(2 * sizes[s] for s in full)
    assert targets == pytest.approx(want)
    assert source_mix.mix_sources(docs).columns == docs.columns and source_mix.mix_sources(docs.limit(0)).count() == 0


def test_columns_of_any_name_pass_and_ties_keep_their_order(spark):
    names = ["has_letter", "mix_salt", "mix_hash", "mix_class", "quality_counts"]
    rows = [(7, f"same size {i % 50}", "a", *names) for i in range(200)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, source string, " + ", ".join(f"{n} string" for n in names))
    labelled = frame.select("text", "source", F.lit("xx").alias("lang"))
    for out in (language_filters.identify(frame, language_filters.learn(labelled)), quality_votes.measure(frame), source_mix.plan_copies(frame)):
        assert out.columns[:len(frame.columns)] == frame.columns and len(out.columns) > len(frame.columns)
        assert all([row[n] for n in names] == names for row in out.collect())
    mixed = [sorted(map(str, source_mix.mix_sources(rows).collect())) for rows in (frame, frame.orderBy(F.desc("text")).repartition(5))]
    assert mixed[0] == mixed[1]


def test_near_duplicates_equal_brute_force(spark, docs):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect() if r.doc_id is not None]
    root = {i: i for i, _ in rows}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if len(rows) > 5:
            break
    for block in (1500, 2):
        got = minhash_groups.near_duplicate_groups(docs, block_docs=block).collect()
        assert len(got) == docs.count()
        assert all(r.component_id == root[r.doc_id] and r.kept == (r.doc_id == root[r.doc_id]) for r in got if r.doc_id is not None)
        assert all(r.kept and r.component_id is None for r in got if r.doc_id is None)


def test_quality_measures_and_verdicts(spark, docs):
    line = "one two three four five six seven eight nine"
    noisy = " ".join(f"w{i}%%%" for i in range(60))
    more = spark.createDataFrame([(500, f"{line}\n{line}\n\nother"), (501, noisy)], "doc_id bigint, text string")
    measured = quality_votes.measure(docs.select("doc_id", "text").union(more))
    rows = {r.doc_id: r for r in quality_votes.judge(measured).collect()}
    assert (rows[500].n_words, rows[500].n_dup_lines, rows[500].n_repeat_words) == (19, 1, 18)
    assert rows[501].n_symbols == 180 and rows[0].n_words == 0 and rows[0].base_failed and not rows[0].kept
    assert quality_votes.judge(measured.limit(0)).count() == 0


def test_embedding_links_equal_brute_force(spark):
    rnd = np.random.default_rng(2)
    base = rnd.normal(size=(12, 8))
    vectors = [(base[i % 12] + rnd.normal(size=8) * 0.12).tolist() for i in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(200, vectors[0], 0), (201, None, 0), (202, [0.0] * 8, 0),
                                                             (203, [float("nan")] * 8, 1), (204, vectors[0], None), (205, [1.0, None], 1)]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    good = [(i, np.array(v) / np.linalg.norm(v), l) for i, v, l in rows if i < 201]
    links = {i: [j for j, w, m in good if i != j and l == m and v @ w >= 0.93] for i, v, l in good}
    root = {i: i for i, *_ in rows}
    while changed := [(i, j) for i, js in links.items() for j in js if root[j] < root[i]]:
        for i, j in changed:
            root[i] = min(root[i], root[j])
    for shard_size in (8192, 20):
        got = embedding_graph.near_duplicate_vectors(frame, shard_size=shard_size).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (len(links.get(i, ())), root[i]) for i in root}


def test_search_widens_without_links_among_the_samples():
    rnd = np.random.default_rng(4)
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    shard, queries = unit(rnd.normal(size=(1500, 24))), unit(rnd.normal(size=(1500, 24)))
    audited = set(np.linspace(0, 1499, 64).astype(int).tolist())
    copies = [i for i in range(1, 1500, 10) if i not in audited]
    queries[copies] = unit(shard[copies] + rnd.normal(size=(len(copies), 24)) * 0.02)
    graph = embedding_graph.SmallWorld.build(shard, links=3, candidates=6)  # so sparse that a narrow search gets lost
    table = lambda ids, v: pa.table({"vec_id": ids, "copies": np.ones(len(v), np.int64), "unit": [x.tobytes() for x in v]})
    target = table(np.arange(5000, 6500), shard).append_column("neighbours", pa.array(graph.neighbours, pa.list_(pa.list_(pa.int32()))))
    key = (pa.scalar(0), pa.scalar(0), pa.scalar(1))
    found = embedding_graph._search(0.93, 4, 64, 0.999, key, table(np.arange(1500), queries), target).to_pylist()
    assert {(r["a"], r["b"]) for r in found if r["a"] != r["b"]} == {(i, 5000 + i) for i in copies}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 101)], "a bigint, b bigint")
    assert {(r.node, r.root) for r in connected_components(edges, "test").collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}
