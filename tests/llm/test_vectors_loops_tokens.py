"""Whitening, periodic runs and token counts on small rows made up here, against plain versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import eigen, periodic_runs, token_counts, whitening

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_vocabulary = pytest.mark.skipif(not os.path.isfile(VOCABULARY), reason="TOKENIZER_DIR names no folder with word_bpe_49k.json")


def plain_runs(words: list[bytes], least: int) -> list[tuple[int, int, int]]:
    n, found = len(words), []
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smaller = any(all(words[i + k] == words[i + k + d] for k in range(length - d)) for d in range(1, q))
            if length >= max(least, 2 * q) and not smaller:
                found.append((i, length, q))
            i = j + 1
    return sorted(found)


def looping_words(rng: random.Random) -> list[bytes]:
    words = [b"w%d" % rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randrange(60))]
    if words and rng.random() < 0.5:
        a = rng.randrange(len(words))
        p = 1 + (len(words) - a) // rng.randint(2, 9)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_all_periods_tried(least):
    rng = random.Random(3)
    for _ in range(400):
        texts = [looping_words(rng) for _ in range(rng.randint(1, 4))]
        found = periodic_runs.find_in_group(texts, least)
        assert [list(map(tuple, f.tolist())) for f in found] == [plain_runs(t, least) for t in texts]


def test_runs_of_odd_rows(spark):
    looped = "start " + "one two\tthree\n" * 5 + "end"
    rows = [(1, looped, 7), (1, looped, 7), (2, None, 7), (3, "", 7), (4, " \n", 7), (5, "é " * 20_000, 7), (6, "no loop here", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, RUNS int")
    found = {r.doc_id: r for r in periodic_runs.find_periodic_runs(docs).collect()}
    assert [tuple(r) for r in found[1].runs] == [(1, 15, 3)]
    assert found[1].collapsed == "start one two three end"
    assert [tuple(r) for r in found[5].runs] == [(0, 20_000, 1)] and found[5].collapsed == "é"
    assert [(found[i].runs, found[i].collapsed) for i in (2, 3, 4, 6)] == [([], ""), ([], ""), ([], ""), ([], "no loop here")]
    assert periodic_runs.find_periodic_runs(docs).count() == len(rows)
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0


def test_runs_of_texts_that_are_not_utf8(spark):
    docs = spark.sql("select cast(unhex(repeat('FF20', 12)) as string) as text")
    row = periodic_runs.find_periodic_runs(docs).selectExpr("runs", "hex(collapsed) as kept").first()
    assert [tuple(r) for r in row.runs] == [(0, 12, 1)] and row.kept == "FF"


@pytest.mark.parametrize("kind", ["random", "repeated", "diagonal", "zero", "single"])
def test_eigenvectors_solve_their_equation(kind):
    rng = np.random.default_rng(4)
    turned = np.linalg.qr(rng.normal(size=(20, 20)))[0]
    a = {
        "random": lambda: np.cov(rng.normal(size=(20, 50))),
        "repeated": lambda: turned @ np.diag([5.0] * 3 + [1.0] * 17) @ turned.T,
        "diagonal": lambda: np.diag([3.0, 3.0, 2.0, 1.0, 0.0]),
        "zero": lambda: np.zeros((4, 4)),
        "single": lambda: np.array([[2.0]]),
    }[kind]()
    values, vectors = eigen.leading_eigenpairs(a, 4)
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1][:4], atol=1e-13)
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-13)
    assert np.allclose(vectors @ a, values[:, None] * vectors, atol=1e-12)


def test_whitening_counts_each_vector_once(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 1]).tolist()
    odd = [None, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0], []]
    rows = [(i, v, 1) for i, v in enumerate([*vectors, *vectors[:1] * 500, *odd])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, Whitened int")
    model = whitening.fit_whitening(frame)
    x = np.unique(np.floor(np.array(vectors) * 256), axis=0)
    assert model.n == 300 and np.array_equal(model.sums, x.sum(axis=0))
    assert model.identity_error < 1e-12
    found = {r.vec_id: r for r in whitening.whiten(frame, model).collect()}
    assert sorted(found) == list(range(800))
    assert found[0].whitened == found[799].whitened
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (np.floor(np.array(vectors[0]) * 256) - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(found[0].whitened), np.abs(expected))
    assert found[0].deviation == sum((300 * int(a) - int(s)) ** 2 for a, s in zip(np.floor(np.array(vectors[0]) * 256), model.sums, strict=True))


def test_whitening_without_variation_or_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    rows = whitening.whiten(frame, whitening.fit_whitening(frame)).collect()
    assert [(r.whitened, r.deviation) for r in rows] == [([None, None], 0)] * 2
    none = frame.limit(0)
    assert whitening.whiten(none, whitening.fit_whitening(none)).count() == 0


def test_deviations_beyond_a_long_are_null():
    model = whitening.Whitening(10**6, np.array([0, 0]), np.eye(2), np.ones(2), 2.0)
    assert whitening.deviations(np.array([[3, 4], [3000, 0], [4000, 0]]), model) == [25 * 10**12, 9 * 10**18, None]


@needs_vocabulary
def test_tokens_equal_the_tokenizer(spark):
    rng = random.Random(6)
    signs = "abcXYZ 019.,'\"-\t\n\x0b\x0c\r\x1c\x1f\x85\xa0 　éÉßΣςİǅ̸́<=>😀漢字한글​\x00"
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += ["It's the dog's; they'LL don't", "a <|endoftext|> b<|startoftext|>", "<|ENDOFTEXT|>", "x" * 50_000, "word " * 30_000, "", None]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, N_Tokens int")
    tokenizer = Tokenizer.from_file(VOCABULARY)
    found = token_counts.count_tokens(frame, VOCABULARY, keep=["doc_id"]).collect()
    expected = {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == expected
    assert token_counts.count_tokens(frame.limit(0), VOCABULARY).count() == 0


@needs_vocabulary
def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError, match="white space|split"):
        token_counts.load(VOCABULARY.replace("word_bpe_49k", "byte_bpe_50k"))
