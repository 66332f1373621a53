"""Toxicity from character n-grams, so that unseen spellings are recognised.

A word is the mean of vectors that belong to its character n-grams, a passage
the mean of its words, and a linear softmax judges passages. Vectors and
softmax are trained together on labelled documents; a document is as toxic as
its worst passage, so a few words in a long text still count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklots.llm.training import labelled_texts
from sparklots.llm.words import ALPHANUMERIC, Words, mixed, word_blocks

#: Labelled documents of each class that the model is fitted to, at most.
SAMPLE_PER_CLASS = 2_000
PASSAGE_WORDS = 8
GRAM_SIZES = (4, 5, 6)
BUCKETS = 1 << 18
DIMENSIONS = 8
STEPS = 120
#: Step sizes for the vectors, the softmax and its offsets, and the pull of vectors towards 0.
RATES = (10.0, 0.1, 0.1)
DECAY = 1e-4
#: What toxic documents weigh in training; clean ones have the rest, as false alarms cost more.
TOXIC_WEIGHT = 0.4
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def word_grams(block: Words, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of the given words, and where each word's begin.

    Words are framed by a start and an end mark; letters A-Z count as a-z. A
    word's buckets are those of its n-grams and one for the word as a whole.
    """
    lengths = block.ends[words] - block.starts[words] + 2
    edge = np.concatenate([[0], np.cumsum(lengths)])
    inside = np.arange(edge[-1]) - np.repeat(edge[:-1], lengths)
    source = np.repeat(block.starts[words], lengths) + inside - 1
    last = inside == np.repeat(lengths, lengths) - 1
    chars = _LOWER[block.data[np.clip(source, 0, max(len(block.data) - 1, 0))]]
    chars[inside == 0] = 1
    chars[last] = 2
    left = np.repeat(lengths, lengths) - inside
    number = np.repeat(np.arange(len(words)), lengths)
    buckets, owner = [block.hashes[words] % np.uint64(BUCKETS)], [np.arange(len(words))]
    for size in GRAM_SIZES:
        at = np.flatnonzero(left >= size)
        code = np.full(len(at), size, np.uint64)
        for k in range(size):
            code = code * np.uint64(0x100000001B3) + chars[at + k]
        buckets.append(mixed(code) % np.uint64(BUCKETS))
        owner.append(number[at])
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return (
        np.concatenate(buckets)[order].astype(np.int64),
        np.searchsorted(owner[order], np.arange(len(words) + 1)),
    )


def _means(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The mean of values[edges[i]:edges[i + 1]]; no range is empty."""
    counts = np.diff(edges).reshape(-1, *[1] * (values.ndim - 1))
    return np.add.reduceat(values, edges[:-1]) / counts if len(counts) else values[:0]


@dataclass
class ToxicityModel:
    """What scoring needs: each bucket's part in the softmax's log odds, and the offset."""

    buckets: np.ndarray
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text is toxic; texts without words get the lowest."""
        scores = [self._block(block) for block in word_blocks(texts, ALPHANUMERIC, fold_case=True)]
        odds = np.concatenate(scores) if scores else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def _block(self, block: Words) -> np.ndarray:
        odds = np.full(len(block.counts), -30.0)
        if len(block.hashes):
            _, one, which = np.unique(block.hashes, return_index=True, return_inverse=True)
            grams, edges = word_grams(block, one)
            sums = np.concatenate([[0.0], np.cumsum(_means(self.buckets[grams], edges)[which])])
            length = np.minimum(PASSAGE_WORDS, np.repeat(block.counts, block.counts))
            # A passage starts at each word; near the end of a text the last whole one counts.
            start = np.arange(len(which)) - np.maximum(length - block.left, 0)
            passages = (sums[start + length] - sums[start]) / length
            filled = block.counts > 0
            odds[filled] = np.maximum.reduceat(passages, block.first[:-1][filled]) + self.offset
        return odds


def train(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit n-gram vectors and softmax together, by gradient steps on the whole sample.

    Labels are known for documents, not passages: the first steps learn from
    every passage of a document, later ones only from its worst. Words found in
    one document alone are left out of training. Without documents of both
    classes every text with words scores 1 if all documents are toxic, else 0.
    """
    wanted = np.array(labels, float)
    model = ToxicityModel(np.zeros(BUCKETS), 30.0 if len(wanted) and wanted.all() else -30.0)
    if not 0 < wanted.sum() < len(wanted):
        return model
    block = next(word_blocks(pa.array(texts, pa.string()), ALPHANUMERIC, True, block_bytes=1 << 40))
    _, one, which = np.unique(block.hashes, return_index=True, return_inverse=True)
    pairs = np.unique(which * len(texts) + block.document)
    common = np.bincount(pairs // len(texts), minlength=len(one)) > 1
    grams, edges = word_grams(block, one[common])
    used = common[which]
    renumbered = np.cumsum(common) - 1
    words = renumbered[which[used]]
    place = np.arange(len(which)) - np.repeat(block.first[:-1], block.counts)
    longest = int(block.counts.max()) // PASSAGE_WORDS + 1
    passage = (block.document * longest + place // PASSAGE_WORDS)
    ids, of_word = np.unique(passage[used], return_inverse=True)
    size = np.bincount(np.unique(passage, return_inverse=True)[1])[np.isin(np.unique(passage), ids)]
    document = ids // longest
    first = np.flatnonzero(np.diff(document, prepend=-1))
    counts = np.diff(np.append(first, len(document)))
    target = wanted[document[first]]
    toxic = target.sum()
    balance = np.where(target == 1, TOXIC_WEIGHT / toxic, (1 - TOXIC_WEIGHT) / (len(target) - toxic))

    random = np.random.default_rng(7)
    active, local = np.unique(grams, return_inverse=True)
    gram_word = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    gram_share = 1 / np.diff(edges)
    vectors = random.normal(0, 0.1, (len(active), DIMENSIONS))
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2))
    offsets = np.zeros(2)
    values = [vectors, softmax, offsets]
    moments = [[np.zeros_like(v), 0.0] for v in values]
    for step in range(1, STEPS + 1):
        # Only the difference of the two outputs counts, so one number per n-gram is summed up.
        contrast = softmax[:, 1] - softmax[:, 0]
        word_odds = _means((vectors @ contrast)[local], edges)
        odds = np.bincount(of_word, word_odds[words], len(ids)) / size + offsets[1] - offsets[0]
        if step <= STEPS // 4:
            weight = np.repeat(balance / counts, counts)
        else:
            worst = np.maximum.reduceat(odds, first)
            top = (odds == np.repeat(worst, counts)).astype(float)
            weight = np.repeat(balance, counts) * top / np.repeat(np.add.reduceat(top, first), counts)
        error = weight * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - np.repeat(target, counts))
        by_word = np.bincount(words, (error / size)[of_word], len(edges) - 1) * gram_share
        by_gram = np.bincount(local, by_word[gram_word], len(active))
        shared = vectors.T @ by_gram
        slopes = [
            np.outer(by_gram, contrast) + DECAY * vectors / len(active),
            np.column_stack([-shared, shared]),
            np.array([-error.sum(), error.sum()]),
        ]
        for value, slope, moment, rate in zip(values, slopes, moments, RATES, strict=True):
            moment[0] = 0.9 * moment[0] + 0.1 * slope
            moment[1] = 0.99 * moment[1] + 0.01 * (slope**2).sum()
            scale = np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-12
            value -= rate * (moment[0] / (1 - 0.9**step)) / scale
    model.buckets[active] = vectors @ (softmax[:, 1] - softmax[:, 0])
    model.offset = offsets[1] - offsets[0]
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The chance that ``text`` is toxic, 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)


def with_toxicity(
    documents: DataFrame, labels: DataFrame,
    key: str = "doc_id", text: str = "text", label: str = "toxic",
) -> DataFrame:
    """Add ``toxicity`` to ``documents``, from a model fitted to ``labels``.

    Whole texts are scored. Null and empty texts score near 0; a column named
    toxicity is replaced.
    """
    model = train(*labelled_texts(documents, labels, label, SAMPLE_PER_CLASS, key=key, text=text))
    return documents.withColumn("toxicity", toxicity(F.col(text), model))
