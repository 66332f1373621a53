"""Quality rules: counts that need no training, and a verdict learnt from labelled texts.

The learnt part is a logistic regression on hashed n-grams of words and of
characters. Each of a text's n-grams adds its weight, and the means over the
text give the odds, so that long and short texts compare. Odds become chances
by a calibration on labelled texts that were kept out of the fit, and fixed
thresholds decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklots.llm.training import labelled_texts
from sparklots.llm.words import SPACED, Words, gram_hashes, mixed, run_hashes, word_blocks

#: Labelled documents of each class that the model is fitted to, at most.
SAMPLE_PER_CLASS = 1_500
#: Every so many-th sampled text calibrates and takes no part in the fit.
CALIBRATE_EVERY = 4
#: A text is kept when good quality is at least this likely, ...
KEEP_FROM = 0.5
#: ... it has this many words, and no more than this share of them repeats.
LEAST_WORDS = 50
MOST_REPEATED = 0.5

WORD_GRAMS = (1, 2)
CHARACTER_GRAMS = (2, 3)
BUCKETS = 1 << 18
STEPS = 150
RATE = 2.0
PENALTY = 1e-6

_SPACES = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_BYTE_CODES = np.arange(1, 257, dtype=np.uint64)
_TWICE = np.uint64(0xA24BAED4963EE407)


def word_gram_hashes(block: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words, and the word it starts at; runs stay within a text."""
    starts = np.flatnonzero(block.left >= size)
    return gram_hashes(block.hashes, size)[starts], starts


def _characters(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each character of a block, and the text it belongs to."""
    starts = np.flatnonzero((block.data & 0xC0) != 0x80)
    hashes = run_hashes(_BYTE_CODES[block.data], starts, np.append(starts[1:], len(block.data)))
    return hashes, np.searchsorted(block.offsets, starts, "right") - 1


def _grams(block: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of n-gram the buckets and the texts they are found in.

    Two equal words in a row count as one and the same pair, whatever the word.
    """
    found = []
    for size in WORD_GRAMS:
        hashes, starts = word_gram_hashes(block, size)
        if size == 2:
            hashes = np.where(block.hashes[starts] == block.hashes[starts + 1], _TWICE, hashes)
        found.append((mixed(hashes + np.uint64(size)), block.document[starts]))
    characters, text = _characters(block)
    for size in CHARACTER_GRAMS:
        inside = np.flatnonzero(text[: max(0, len(text) - size + 1)] == text[size - 1 :])
        hashes = gram_hashes(characters, size)[inside]
        found.append((mixed(hashes + np.uint64(256 + size)), text[inside]))
    return [((hashes % np.uint64(BUCKETS)).astype(np.int64), text) for hashes, text in found]


def _repeated_words(block: Words) -> np.ndarray:
    """For each text how many words lie in a run of three that it has twice or more."""
    hashes, starts = word_gram_hashes(block, 3)
    text = block.document[starts]
    order = np.argsort(mixed(hashes ^ mixed(text.astype(np.uint64) + np.uint64(1))))
    same = (hashes[order][1:] == hashes[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(order), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(block.hashes) + 1, np.int64)
    for place in range(3):
        covered[starts[again] + place] = 1
    sums = np.concatenate([[0], np.cumsum(covered[:-1])])
    return sums[block.first[1:]] - sums[block.first[:-1]]


@dataclass
class QualityModel:
    """Weights of the n-gram buckets, and the line that turns odds into calibrated odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def odds(self, block: Words) -> np.ndarray:
        """The log odds of each text of a block for good quality, not calibrated."""
        texts = len(block.counts)
        odds = np.zeros(texts)
        for buckets, text in _grams(block):
            odds += np.bincount(text, self.weights[buckets], texts) / np.maximum(np.bincount(text, minlength=texts), 1)
        return odds

    def chances(self, odds: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * odds + self.offset, -30, 30)))


def _fit_weights(texts: list[str], wanted: np.ndarray) -> np.ndarray:
    """Logistic regression by gradient steps with a step size for each weight; classes count alike."""
    number = rows = np.zeros(0, np.int64)
    values = np.zeros(0)
    for block in word_blocks(pa.array(texts, pa.string()), SPACED):
        for buckets, text in _grams(block):
            pairs, counts = np.unique(text * BUCKETS + buckets, return_counts=True)
            number = np.append(number, pairs % BUCKETS)
            rows = np.append(rows, pairs // BUCKETS + block.row)
            values = np.append(values, counts / np.bincount(text, minlength=len(block.counts))[pairs // BUCKETS])
    active, local = np.unique(number, return_inverse=True)
    balance = np.where(wanted == 1, 0.5 / wanted.sum(), 0.5 / (len(wanted) - wanted.sum()))
    weights, squares = np.zeros(len(active)), np.full(len(active), 1e-12)
    for _ in range(STEPS):
        odds = np.bincount(rows, values * weights[local], len(texts))
        error = balance * (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - wanted)
        slopes = np.bincount(local, values * error[rows], len(active)) + PENALTY * weights
        squares += slopes**2
        weights -= RATE * slopes / np.sqrt(squares)
    found = np.zeros(BUCKETS)
    found[active] = weights
    return found


def _calibrate(odds: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on the odds (Platt), by Newton's method."""
    line = np.array([1.0, 0.0])
    inputs = np.column_stack([odds, np.ones(len(odds))])
    # Targets short of 0 and 1 keep the line finite when the classes do not overlap.
    target = np.where(good == 1, 1 - 1 / (good.sum() + 2), 1 / (len(good) - good.sum() + 2))
    for _ in range(50):
        likely = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        curve = (inputs * (weight * likely * (1 - likely))[:, None]).T @ inputs + np.eye(2) * 1e-6
        step = np.linalg.solve(curve, inputs.T @ (weight * (target - likely)))
        line += np.clip(step, -1, 1)
    return float(line[0]), float(line[1])


def train(texts: list[str], labels: list[int], good_share: float) -> QualityModel:
    """Fit and calibrate on labelled texts; ``good_share`` of all labelled texts are good.

    Without texts of both classes for either step, every text gets ``good_share``.
    """
    good = np.array(labels, float)
    held_out = np.arange(len(texts)) % CALIBRATE_EVERY == 0
    share = min(max(good_share, 1e-6), 1 - 1e-6)
    model = QualityModel(np.zeros(BUCKETS), 1.0, float(np.log(share / (1 - share))))
    if any(not 0 < part.mean() < 1 for part in (good[held_out], good[~held_out]) if len(part)) or len(texts) < 2:
        return model
    model.weights = _fit_weights([t for t, out in zip(texts, held_out, strict=True) if not out], good[~held_out])
    kept_out = pa.array([t for t, out in zip(texts, held_out, strict=True) if out], pa.string())
    odds = np.concatenate([model.odds(block) for block in word_blocks(kept_out, SPACED)])
    part = good[held_out]
    weight = np.where(part == 1, share / part.sum(), (1 - share) / (len(part) - part.sum()))
    model.slope, model.offset = _calibrate(odds, part, weight * len(part))
    return model


def judged(text: Column, model: QualityModel) -> Column:
    """``n_words``, ``n_repeat_words`` and ``quality``, the chance that ``text`` is good."""

    @F.arrow_udf("n_words bigint, n_repeat_words bigint, quality double")
    def judge(texts: pa.Array) -> pa.Array:
        parts = [
            (block.counts, _repeated_words(block), model.chances(model.odds(block)))
            for block in word_blocks(texts, SPACED)
        ]
        columns = [np.concatenate(column) for column in zip(*parts)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["n_words", "n_repeat_words", "quality"])

    return judge(text)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def with_rules(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
) -> DataFrame:
    """The key of every document with its counts, and whether it is kept.

    Words are split at white space. ``word_chars`` counts characters within them,
    ``n_symbols`` the characters # * $ % & | < >, ``n_dup_lines`` lines with words
    that equal an earlier line, and ``n_repeat_words`` words in runs of three that
    the text has more than once. ``base_failed`` marks texts with too few words or
    too many of the last kind; others are kept if the model finds them good. Null
    and empty texts have no words and fail.
    """
    good = labels.where(F.col(label).isin(0, 1)).agg(F.avg(F.col(label).cast("double"))).first()[0]
    sample = labelled_texts(documents, labels, label, SAMPLE_PER_CLASS, key=key, text=text)
    model = train(*sample, KEEP_FROM if good is None else good)
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(_without(line, _SPACES)) > 0)
    counted = documents.select(
        key,
        F.length(_without(whole, _SPACES)).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(_without(whole, _SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        judged(F.col(text), model).alias("_judged"),
    )
    failed = (F.col("_judged.n_words") < LEAST_WORDS) | (
        F.col("_judged.n_repeat_words") > MOST_REPEATED * F.col("_judged.n_words")
    )
    return counted.select(
        key, "_judged.n_words", "word_chars", "n_symbols", "n_dup_lines", "_judged.n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("_judged.quality") >= KEEP_FROM)).alias("kept"),
        "_judged.quality",
    )
