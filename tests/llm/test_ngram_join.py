import random
import re

import numpy as np
import pyarrow as pa
import pytest
from rows import SCHEMA, documents, prose

from sparklots.llm import ngram_join
from sparklots.llm.components import component_labels
from sparklots.llm.ngram_join import similar_documents
from sparklots.llm.words import SPACED, word_blocks


def shingles(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = [(i, shingles(text, size)) for i, text in rows]
    group = {i: i for i, _ in sets}

    def root(i):
        return i if group[i] == i else root(group[i])

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[max(root(i), root(j))] = min(root(i), root(j))
    return {i: (len(s), root(i)) for i, s in sets}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(["neu", "alt", prose(rng, 1).strip()])
    return " ".join(words)


@pytest.mark.parametrize(("size", "percent", "frequent", "block"), [(3, 90, 32, 1000), (5, 80, 4, 7), (3, 90, 3, 20)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, size, percent, frequent, block):
    monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_join, "FAMILY_BLOCK", block)
    monkeypatch.setattr(ngram_join, "SMALL_GROUP", frequent // 2)
    rng = random.Random(size + frequent)
    rows = [(i, text) for i, text, *_ in documents()]
    for length in (11, 25, 60, 118, 125, 140, 400):
        base = prose(rng, length)
        rows += [(1000 + 50 * length + i, edited(rng, base, rng.randrange(length // 30 + 3))) for i in range(40)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), words=size, percent=percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows, size, percent)


def test_odd_rows_and_empty_tables(spark):
    table = spark.createDataFrame(documents(), SCHEMA)
    rows = spark.createDataFrame([(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (None, None)], "doc_id long, text string")
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in similar_documents(rows).collect()}
    assert found == {(None, 2, 5), (5, 2, 5), (None, 0, 5)}
    assert similar_documents(table.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = np.random.default_rng(3)
    order = rng.permutation(200).tolist()
    chain = list(zip(order[:-1], order[1:], strict=True))
    links = chain + [(1000, 1000 + i) for i in range(30)] + [(500, 500), (700, 701), (701, 700)]
    labels = {r.node: r.component for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {i: 0 for i in range(1, 200)} | {1000 + i: 1000 for i in range(1, 30)} | {701: 700}
    assert labels == expected


def test_small_sets_with_one_common_frequent_shingle(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "FREQUENT", 3)
    rows = [(i, text) for i, text in enumerate(["a b c x", "a b c", "a b c y", "x b c", "z", "a b c x y"] * 2)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=50)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows, 3, 50)


def test_long_words_of_two_letters_differ():
    """Such words share a polynomial hash, whatever its base, from 1,024 letters on."""
    word = "a"
    while len(word) < 2048:
        word += word.translate({97: "b", 98: "a"})
    other = word.translate({97: "b", 98: "a"})
    block = next(word_blocks(pa.array([f"{word} {other} {word.upper()}"]), SPACED, fold_case=True))
    assert block.hashes[0] == block.hashes[2] != block.hashes[1]


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_of_frequent_shingles_have_few_signatures_and_linked_ones_share_one(percent):
    rng = np.random.default_rng(percent)

    def index(items):
        return ngram_join.signatures(np.sort(items), np.ones(len(items), bool), len(items), percent)

    for size in range(2, 160):
        for _ in range(20):
            pool = rng.integers(0, 2**64, 2 * size, np.uint64)
            # As many shingles of their own as linked sets of this size can have, dealt to both sides.
            own = (100 - percent) * size // 100
            first = rng.integers(0, own + 1)
            common = pool[: size - own]
            one = np.concatenate([common, pool[size : size + first]])
            other = np.concatenate([common, pool[size + first : size + own]])
            assert ngram_join.linked(len(common), len(one), len(other), percent)
            assert len(np.intersect1d(index(one), index(other)))
            assert len(index(one)) <= 2 * len(one) + 20
