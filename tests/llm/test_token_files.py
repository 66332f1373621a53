import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from rows import SCHEMA, documents
from tokenizers import Tokenizer

from sparklots.llm.jobs import TOKENIZER, tokenizer_json
from sparklots.llm.token_codes import Segment, encode, segments
from sparklots.llm.token_files import WordEncoder, read_documents, write_tokens
from sparklots.session import run_dir


@pytest.mark.parametrize("top", [1, 200, 60_000, 2**32 - 1])
def test_codes_give_back_every_id_alone_and_together(top):
    ids = np.random.default_rng(top).integers(0, top, 3000, dtype=np.uint32, endpoint=True)
    segment = Segment(encode(ids, np.array([4, 9]), np.array([10, 3000]), 1, 2))
    assert (segment.tokens() == ids).all()
    assert [segment.token(i) for i in range(3000)] == ids.tolist()
    assert (segment.part, segment.number, segment.keys.tolist(), segment.ends.tolist()) == (1, 2, [4, 9], [10, 3000])


def test_codes_of_nothing():
    segment = Segment(encode(np.zeros(0, np.uint32), np.zeros(0, int), np.zeros(0, int), 0, 0))
    assert len(segment.tokens()) == 0


def test_a_file_holds_several_segments():
    parts = [np.arange(size, dtype=np.uint32) for size in (0, 70_000, 5)]
    content = b"".join(
        encode(ids, np.array([7]), np.array([len(ids)]), 3, number) + b"\n" for number, ids in enumerate(parts)
    )
    found = list(segments(content))
    assert [s.number for s in found] == [0, 1, 2]
    assert all((s.tokens() == ids).all() for s, ids in zip(found, parts, strict=True))
    assert found[1].token(66_000) == 66_000


def test_files_hold_what_the_tokenizer_gives_for_whole_texts(spark):
    odd = ["it's a.'s b.'ll x,'d", "é.e\u0301 A.\u0301b", "<|endoftext|>a <|endoftext|>. x<|startoftext|>y", "n't.,;a!!b??'re"]
    rows = documents() + [(500 + i, text, "en", "web", 1) for i, text in enumerate(odd)] + [(None, "no key", "", "", 1)]
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER)))
    path = run_dir(spark, "tokens-test")
    write_tokens(spark.createDataFrame(rows, SCHEMA), path, tokenizer_json(), 2)
    found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_documents(spark, path).collect()}
    start, expected = 0, {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert found == expected


def test_encoder_forgets_and_goes_on(monkeypatch):
    monkeypatch.setattr("sparklots.llm.token_files.KNOWN_PIECES", 3)
    encoder = WordEncoder(tokenizer_json())
    texts = pa.array(["one two three four", "", None])
    (row, first, ends), = encoder.encode(texts, 2)
    (_, again, _), = encoder.encode(texts, 2)
    assert row == 0 and again.tolist() == first.tolist() and ends.tolist() == [5, 6, 7]


def test_empty_table(spark):
    path = run_dir(spark, "tokens-test")
    write_tokens(spark.createDataFrame([], SCHEMA), path, tokenizer_json(), 2)
    assert read_documents(spark, path).count() == 0
