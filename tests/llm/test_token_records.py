"""Token id files: the library's ids, their order, the frames and the index."""

import itertools
import os
import random
import struct
import zlib
from urllib.parse import urlparse

import numpy as np
import pytest
from tokenizers import Tokenizer

from skyvane.llm import token_records as tr


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], tr.VOCABULARY)


def odd_texts():
    rng = random.Random(5)
    parts = ["The", "tion", "'LL", "'s", " ", "  ", "\n", "\r\n", "\t", "é", "́", "ΑΣ", "日本", "🙂", "12", "--", "<|endoftext|>", "<|startof", "Σ,", "J̌", "ÀÉ", "ß", "_", "'S!", "\x1c", "\x85", " ", "\xa0", "İ", ".", "\x00"]
    return ["".join(rng.choice(parts) for _ in range(rng.randint(1, 15))) for _ in range(400)] + ["", " ", "a " * 30_000]


def slow_checksum(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = (crc >> 1) ^ (0x82F63B78 if crc & 1 else 0)
    crc ^= 0xFFFFFFFF
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def test_checksums(monkeypatch):
    monkeypatch.setattr(tr, "BLOCK", 64)
    rng = random.Random(3)
    messages = [rng.randbytes(n) for n in [*range(4, 40), 64, 65, 127, 1000, 3000]] + [b"123456789"]
    got = tr.masked_checksums(messages).tolist()
    assert got == [slow_checksum(m) for m in messages]
    crc = (got[-1] - 0xA282EAD8) & 0xFFFFFFFF
    assert ((crc << 15) | (crc >> 17)) & 0xFFFFFFFF == 0xE3069283  # the published check value
    assert tr.masked_checksums([]).tolist() == []


def test_words_give_the_ids_of_whole_texts(path):
    library, tool, texts = Tokenizer.from_file(path), tr.WordEncoder(path), odd_texts()
    for text, ids in zip(texts, tool.encode(texts)):
        assert np.frombuffer(ids, tool.kind).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_round_trip(spark, scratch, path, monkeypatch):
    monkeypatch.setattr(tr, "PART_BYTES", 30_000)
    library, texts = Tokenizer.from_file(path), [*odd_texts()[-60:], None]
    rows = [(i * 7 % len(texts), t, "x") for i, t in enumerate(texts)] + [(None, "no id", "y"), (3, "same id", "z"), (3, "same id", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    files = tr.write_token_records(docs, f"{scratch}/a b", path)
    assert files.count() > 1
    out = tr.with_starts(tr.read_token_records(files), files).collect()
    got = sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in out if r.doc_id is not None)
    assert [k for _, k, _ in got] == sorted(k for k, *_ in rows if k is not None)
    at = next(len(r.ids) // 4 for r in out if r.doc_id is None)
    for start, _, ids in got:
        assert start == at
        at += len(ids)
    want = [(k, library.encode(t or "", add_special_tokens=False).ids + [tr.END]) for k, t, _ in rows]
    assert sorted((k, ids) for _, k, ids in got) == sorted(w for w in want if w[0] is not None)
    mixed = tr.read_token_records(files, seed=1).collect()
    assert sorted(zlib.crc32(r.ids) for r in mixed) == sorted(zlib.crc32(r.ids) for r in out)
    assert [r.ids for r in mixed] != [r.ids for r in tr.read_token_records(files).collect()]


def test_a_changed_byte_is_found(spark, scratch, path):
    files = tr.write_token_records(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), scratch, path)
    data = open(urlparse(files.first().path).path, "rb").read()
    length = struct.unpack_from("<Q", data)[0]
    assert len(data) == length + tr.FRAME and len(tr._records(data)) == 1
    with pytest.raises(ValueError, match="checksum"):
        tr._records(data[:20] + b"\xff" + data[21:])


def test_empty_table(spark, scratch, path):
    files = tr.write_token_records(spark.createDataFrame([], "doc_id long, text string"), scratch, path)
    assert tr.with_starts(tr.read_token_records(files), files).count() == 0


def test_new_words_reach_the_library_together(path):
    encoder, handed = tr.WordEncoder(path), []

    class Counted:
        def __init__(self, tool):
            self.tool = tool

        def encode(self, text, **options):
            handed.append(text)
            return self.tool.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            handed.extend(texts)
            return self.tool.encode_batch_fast(texts, **options)

    encoder.tool = Counted(encoder.tool)
    words = ["".join(letters) for letters in itertools.product("aeioußé", "bdkst", "aeiouü")]
    got = encoder.encode([" ".join(words), "Abe's 42 " + words[7].upper()])
    assert len(handed) < 10 < len(words)
    for ids, text in zip(got, [" ".join(words), "Abe's 42 " + words[7].upper()]):
        assert np.frombuffer(ids, encoder.kind).tolist() == encoder.tool.tool.encode(text, add_special_tokens=False).ids


def test_each_piece_is_looked_up_once(path):
    encoder, asked = tr.WordEncoder(path), []

    class Counted(dict):
        def get(self, piece, default=None):
            asked.append(piece)
            return super().get(piece, default)

    encoder.known = Counted()
    texts = ["The straße, the end. " * 500, "", "THE END's Straße\xa0the ΑΣ, end." * 3, "don't've 4x4=16 the-end"]
    got = encoder.encode(texts)
    assert len(asked) == len(set(asked)) < 40
    for ids, text in zip(got, texts):
        assert np.frombuffer(ids, encoder.kind).tolist() == encoder.tool.encode(text, add_special_tokens=False).ids


def test_forgotten_words_are_encoded_again(path, monkeypatch):
    monkeypatch.setattr(tr, "REMEMBERED", 20)
    encoder, rng = tr.WordEncoder(path), random.Random(2)
    words = ["".join(rng.choices("aeiostéß", k=5)) for _ in range(60)]
    for _ in range(30):
        text = " ".join(rng.choices(words, k=8))
        assert np.frombuffer(encoder.encode([text])[0], encoder.kind).tolist() == encoder.tool.encode(text, add_special_tokens=False).ids
        assert len(encoder.known) + len(encoder.older) < 50
