import hashlib
import re
from collections import defaultdict

from rows import SCHEMA, documents

from sparklots.llm.exact_dedup import mark_copies


def test_marks_copies_like_a_plain_grouping(spark):
    rows = documents() + [(900 + i, "same   text" + " " * i, "en", "web", 1) for i in range(40)]
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), doc_id))
    expected = set()
    for text, members in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        keep = min(members)[1]
        expected |= {(i, keep, len(members), i == keep, digest) for _, i in members}
    found = mark_copies(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in found.collect()} == expected
    assert found.count() == len(rows)


def test_takes_empty_tables_and_clashing_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mark_copies(empty).count() == 0
    clash = spark.createDataFrame([(1, "a", "x", 0), (2, " a", "y", 0)], "doc_id long, text string, id string, cell int")
    assert {r.keep_id for r in mark_copies(clash).collect()} == {2}
