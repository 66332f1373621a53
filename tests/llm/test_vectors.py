"""Vector codes and clusters against a plain loop over the same vectors."""

import hashlib
import math
import random

import pytest

from sparklots.llm.clustering import cluster_vectors
from sparklots.llm.vector_codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def made_up_vectors(length, count=150):
    """Vectors with many equal ones, exact ties, and odd rows."""
    rng = random.Random(5)
    values = [[rng.choice([-0.5, 0.0, 0.25, 0.3]) for _ in range(length)] for _ in range(count)]
    values += [values[3]] * 70
    odd = [None, [], [None] * length, [float("nan")] * length, [1.0] * (length - 1), [float("-inf")] + [0.0] * (length - 1)]
    ids = rng.sample(range(-50, 1000), len(values) + len(odd))
    return [(i, v, rng.choice([1, 2, None]), "extra") for i, v in zip(ids, values + odd, strict=True)]


def kept(rows, length, scale):
    return {
        i: [math.floor(scale * x) for x in as_floats(v)]
        for i, v, *_ in sorted(rows, key=lambda r: r[0])
        if v and len(v) == length and all(x is not None and math.isfinite(x) for x in v)
    }


def as_floats(vector):
    import struct

    return struct.unpack(f"{len(vector)}f", struct.pack(f"{len(vector)}f", *vector))


def squared(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def lloyd(vectors, centres, rounds):
    """Centres after some rounds, and each vector's nearest with its distance."""
    for done in range(rounds + 1):
        found = [min((squared(v, c), k) for k, c in enumerate(centres)) for v in vectors]
        if done == rounds:
            return centres, found
        for k in range(len(centres)):
            members = [v for v, (_, nearest) in zip(vectors, found, strict=True) if nearest == k]
            if members:
                centres = [*centres[:k], [sum(x) // len(members) for x in zip(*members, strict=True)], *centres[k + 1 :]]


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


@pytest.mark.parametrize("entries", [5, 16])
def test_codes_equal_a_plain_loop(spark, entries):
    rows = made_up_vectors(16)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    vectors = kept(rows, 16, 4096)
    codes, errors, books = dict.fromkeys(vectors, ""), dict.fromkeys(vectors, 0), []
    for part in range(8):
        parts = [v[2 * part : 2 * part + 2] for v in vectors.values()]
        centres, found = lloyd(parts, parts[:entries], 6)
        books += [x for centre in centres for x in centre]
        for key, (distance, entry) in zip(vectors, found, strict=True):
            codes[key] += f"{entry:02x}"
            errors[key] += distance
    labels = {r[0]: r[2] for r in rows}
    sums = {}
    for key, error in errors.items():
        sums[labels[key]] = sums.get(labels[key], 0) + error
    expected = {(k, codes[k], errors[k], sums[labels[k]], digest(books)) for k in vectors}
    found = compress_vectors(table, entries=entries).collect()
    assert len(found) == len(vectors)
    assert {tuple(r) for r in found} == expected


def test_clusters_equal_a_plain_loop(spark):
    rows = made_up_vectors(12)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    vectors = kept(rows, 12, 256)
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres, found = lloyd(list(vectors.values()), [vectors[i] for i in order[:40]], 5)
    inertia = {}
    for distance, cluster in found:
        inertia[cluster] = inertia.get(cluster, 0) + distance
    expected = {
        (key, cluster, distance, inertia[cluster], sum(inertia.values()), digest(centres[cluster]))
        for key, (distance, cluster) in zip(vectors, found, strict=True)
    }
    result = cluster_vectors(table, dimensions=12).collect()
    assert len(result) == len(vectors)
    assert {tuple(r) for r in result} == expected


def test_tables_without_vectors_and_repeated_keys(spark):
    empty = spark.createDataFrame([(1, None, 1, ""), (2, [float("nan")] * 8, 1, "")], SCHEMA)
    copies = spark.createDataFrame([(7, [0.5] * 8, None, "")] * 3 + [(None, [1e30] * 8, 1, "")], SCHEMA)
    for few, none in ((compress_vectors(copies), compress_vectors(empty)),
                      (cluster_vectors(copies, dimensions=8), cluster_vectors(empty, dimensions=8))):
        assert few.count() == 4
        assert none.count() == 0 and none.dtypes == few.dtypes
