"""Token ids in length-delimited binary files, ready for a training run.

Each document becomes one record. A record stands in a frame of its length (8
bytes), the masked CRC-32C of these bytes, the record, and its masked CRC-32C:
the layout that TFRecord readers expect. The record starts with 16 bytes: the
document's id (8 bytes), 1 if it has an id (4), and the bytes for each token id
(4); the token ids follow, all little-endian.

``<file>.idx`` has one line for each record: where its frame starts, how long it
is, and the token ids before it in the file. A trainer can so fetch records in
any order. Files are numbered in the order of the documents.
"""

from __future__ import annotations

import itertools
import os
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.llm.tables import broadcast_if_small, corpus_table, stored, text_bytes
from skyvane.operators.scan import running
from skyvane.session import new_work_dir
from skyvane.sources.files import make_folder, open_store

VOCABULARY = "word_bpe_49k.json"
END = 1
#: Bytes of text for each writing task, and of frames after which a file ends.
PART_BYTES = 64 << 20
FILE_BYTES = 256 << 20
#: Bytes of records handled at once.
BLOCK = 1 << 20
#: Pieces of words whose ids a Python worker remembers.
REMEMBERED = 400_000
#: File numbers set aside for each writing task.
FILES_A_PART = 1 << 20

HEAD = "<qII"
HEAD_BYTES = struct.calcsize(HEAD)
FRAME = 16
FILES = "number long, path string, records long, ids long"
RECORDS = "number long, ids_before long, doc_id long, ids binary"


#: Texts whose letters have one lower-case form and no parts to compose.
_LATIN = re.compile(r"[\x00-\x7FÀ-ÖØ-öø-ÿ]*")
_LETTERS = re.compile(r"[a-zß-öø-ÿ]+")
#: What each byte of such a text in lower case belongs to.
SPACE, LETTER, OTHER = range(3)
_KINDS = np.array([SPACE if b in b"\t\n\v\f\r " else LETTER if b >= 128 or chr(b).islower() else OTHER for b in range(256)], dtype=np.uint8)


def _byte_checksums() -> np.ndarray:
    """CRC-32C of each single byte, without the inversions at both ends."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = (crc >> np.uint32(1)) ^ np.where(crc & np.uint32(1), np.uint32(0x82F63B78), np.uint32(0))
    return crc


_CRC = _byte_checksums()
#: At index k, what 2^k following zero bytes make of each byte of a checksum.
_SHIFTS: list[np.ndarray] = []


def _shifted(crc: np.ndarray, level: int) -> np.ndarray:
    """Checksums of the same messages with 2^level zero bytes after them."""
    while len(_SHIFTS) <= level:
        if _SHIFTS:
            _SHIFTS.append(_shifted(_SHIFTS[-1], len(_SHIFTS) - 1))
        else:
            byte = np.arange(256, dtype=np.uint32)
            first = [_CRC, *(byte << np.uint32(8 * i) for i in range(3))]
            _SHIFTS.append(np.stack(first))
    table = _SHIFTS[level]
    out = table[0].take(crc & np.uint32(255))
    for i in range(1, 4):
        out = out ^ table[i].take((crc >> np.uint32(8 * i)) & np.uint32(255))
    return out


#: Checksums of two bytes, by their value as a little-endian number.
_PAIRS = (_shifted(_CRC, 0)[None, :] ^ _CRC[:, None]).ravel()


def _folded(crc: np.ndarray, level: int) -> np.ndarray:
    """Join neighbouring checksums of 2^level bytes until each row has one."""
    while crc.shape[1] > 1:
        crc = _shifted(crc[:, ::2], level) ^ crc[:, 1::2]
        level += 1
    return crc


def masked_checksums(messages: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of messages of at least four bytes.

    Messages of like length are computed together, padded in front with zeros,
    which don't change a checksum that starts from zero.
    """
    sizes = np.array([len(m) for m in messages])
    levels = np.ceil(np.log2(sizes)).astype(int) if len(sizes) else sizes
    out = np.zeros(len(messages), dtype=np.uint32)
    for level in np.unique(levels):
        rows, width = np.flatnonzero(levels == level), 1 << int(level)
        grid = np.zeros((len(rows), width), dtype=np.uint8)
        for line, r in zip(grid, rows):
            line[width - sizes[r] :] = np.frombuffer(messages[r], np.uint8)
            line[width - sizes[r] :][:4] ^= 255
        piece = min(width, BLOCK)
        pairs = grid.reshape(-1, piece).view("<u2")
        step = max(1, BLOCK // piece)
        done = [_folded(_PAIRS.take(pairs[i : i + step]), 1) for i in range(0, len(pairs), step)]
        out[rows] = _folded(np.concatenate(done).reshape(len(rows), -1), piece.bit_length() - 1)[:, 0]
    out = ~out
    return ((out >> np.uint32(15)) | (out << np.uint32(17))) + np.uint32(0xA282EAD8)


class WordEncoder:
    """Token ids under a vocabulary file that drops white space and case.

    No token of such a vocabulary reaches from one word into the next, or from
    letters on to other characters, so the library encodes each of these pieces
    once and its ids are remembered. The pieces of many texts are looked up
    together, each different one once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tool = Tokenizer.from_file(path)
        self.kind = np.dtype("<u2" if self.tool.get_vocab_size() <= 1 << 16 else "<u4")
        self.specials = [t.content for t in self.tool.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.model = self.tool.model
        #: How the vocabulary spells the letters of plain words.
        self.spelling = {ord(x): "".join(y for y, _ in self._split(x)) for x in map(chr, range(256)) if _LETTERS.fullmatch(x)}

    def _split(self, text: str) -> list[tuple]:
        return self.tool.pre_tokenizer.pre_tokenize_str(text) if self.tool.pre_tokenizer else [(text, None)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes of ``kind``."""
        pieces = pc.ascii_split_whitespace(self._spaced(texts))
        coded = pieces.values.dictionary_encode()
        ids = pa.array(self._ids(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[pieces.offsets]
        return pa.Array.from_buffers(ids.type, len(texts), [None, pa.py_buffer(ends), data]).to_pylist()

    def _spaced(self, texts: list[str]) -> pa.Array:
        """Texts with white space between all pieces."""
        lower = [x.lower() for x in texts]
        latin = np.array([bool(_LATIN.fullmatch(x)) and not any(s in y for s in self.specials) for x, y in zip(texts, lower)], dtype=bool)
        joined = pa.array([y if plain else x for x, y, plain in zip(texts, lower, latin)], pa.large_string())
        _, ends, data = joined.buffers()
        ends, data = np.frombuffer(ends, np.int64), np.frombuffer(data or b"", np.uint8)
        kinds = _KINDS[data]
        cuts = np.flatnonzero((kinds[:-1] == LETTER) & (kinds[1:] == OTHER)) + 1
        cuts = cuts[latin[np.searchsorted(ends, cuts, "right") - 1]]
        ends = ends + np.searchsorted(cuts, ends)
        buffers = [None, pa.py_buffer(ends), pa.py_buffer(np.insert(data, cuts, ord(" ")))]
        return pa.Array.from_buffers(joined.type, len(texts), buffers)

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of different pieces."""
        if len(self.known) > REMEMBERED // 2:  # forget what was not in use since the last time
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, pieces))
        gaps = [i for i, ids in enumerate(found) if ids is None]
        kept = {pieces[i]: self.older[pieces[i]] for i in gaps if pieces[i] in self.older}
        self.known.update(kept)
        self._learn([pieces[i] for i in gaps if pieces[i] not in kept])
        for i in gaps:
            found[i] = self.known[pieces[i]]
        return found

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces and remember their ids.

        Plain words go straight to the library's model: its steps for whole texts
        leave them as they are, and cost more than the encoding.
        """
        plain = [x for x in pieces if _LETTERS.fullmatch(x)]
        ids, ends = [], [0]
        for piece in plain:
            ids += [token.id for token in self.model.tokenize(piece.translate(self.spelling))]
            ends.append(len(ids) * self.kind.itemsize)
        data = np.array(ids, self.kind).tobytes()
        self.known.update((piece, data[a:b]) for piece, a, b in zip(plain, ends, ends[1:]))
        rest = [x for x in pieces if x not in self.known]
        for piece, encoded in zip(rest, self.tool.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[piece] = np.array(encoded.ids, dtype=self.kind).tobytes()


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, read once in each process."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


class _File:
    """A record file being written, with its index."""

    def __init__(self, folder: str, number: int):
        self.path, self.number = f"{folder}/{number:016d}-{uuid.uuid4().hex}.tfrecord", number
        system, place = open_store(self.path)
        self.out = system.open_output_stream(place, compression=None)
        self.index = system.open_output_stream(place + ".idx", compression=None)
        self.at = self.records = self.ids = 0

    def add(self, records: list[bytes], width: int) -> None:
        lengths = [len(r).to_bytes(8, "little") for r in records]
        heads, tails = masked_checksums(lengths).astype("<u4"), masked_checksums(records).astype("<u4")
        for length, head, record, tail in zip(lengths, heads, records, tails):
            self.out.write(b"".join((length, head.tobytes(), record, tail.tobytes())))
            self.index.write(b"%d %d %d\n" % (self.at, len(record) + FRAME, self.ids))
            self.at += len(record) + FRAME
            self.ids += (len(record) - HEAD_BYTES) // width
        self.records += len(records)

    def closed(self) -> pa.RecordBatch:
        self.out.close()
        self.index.close()
        return pa.RecordBatch.from_pylist([{"number": self.number, "path": self.path, "records": self.records, "ids": self.ids}])


def _blocks(texts: list[str | None]) -> Iterator[slice]:
    """Runs of rows with about ``BLOCK`` characters."""
    first = size = 0
    for n, text in enumerate(texts):
        size += len(text or "")
        if size >= BLOCK:
            yield slice(first, n + 1)
            first, size = n + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def write_token_records(docs: DataFrame, folder: str, vocabulary: str, end: int | None = END) -> DataFrame:
    """Write the token ids of ``doc_id, text`` in ascending order of ids.

    Returns the list of files: ``number, path, records, ids``. ``vocabulary`` is
    a tokenizers file that drops white space and case, which every executor can read;
    ``end`` is an id put after each document. Null counts as an empty text. Rows
    without an id come first; repeated rows are all written. Texts are sorted
    before they are encoded, over ranges of ids that split large groups of
    equal ones too. A lost task leaves a file that the list doesn't name.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = text_bytes(docs) // PART_BYTES + 1

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, file, made = encoder(vocabulary), None, 0
        width = tool.kind.itemsize
        last = b"" if end is None else np.array(end, dtype=tool.kind).tobytes()
        for batch in batches:
            keys, texts = (c.to_pylist() for c in batch.columns)
            for rows in _blocks(texts):
                file = file or _File(folder, TaskContext.get().partitionId() * FILES_A_PART + made)
                encoded = tool.encode([x or "" for x in texts[rows]])
                file.add([struct.pack(HEAD, k or 0, k is not None, width) + ids + last for k, ids in zip(keys[rows], encoded)], width)
                if file.at >= FILE_BYTES:
                    yield file.closed()
                    file, made = None, made + 1
        if file is not None:
            yield file.closed()

    make_folder(folder)
    ranged = docs.repartitionByRange(parts, "doc_id", F.rand(7)).sortWithinPartitions("doc_id")
    return stored(ranged.mapInArrow(write, FILES), "token-files")


def _records(frames: bytes) -> list[bytes]:
    """The records of whole frames, after a test of both checksums."""
    lengths, records, sums, at = [], [], [], 0
    while at < len(frames):
        lengths.append(frames[at : at + 8])
        end = at + 12 + int.from_bytes(lengths[-1], "little")
        records.append(frames[at + 12 : end])
        sums.append((frames[at + 8 : at + 12], frames[end : end + 4]))
        at = end + 4
    found = zip(masked_checksums(lengths).astype("<u4"), masked_checksums(records).astype("<u4"))
    if any((a.tobytes(), b.tobytes()) != pair for (a, b), pair in zip(found, sums)):
        raise ValueError("a record does not match its checksum")
    return records


def _reads(index: np.ndarray, seed: int | None) -> Iterator[np.ndarray]:
    """Index lines to fetch with one read: neighbours up to ``BLOCK`` bytes, or
    single records in random order."""
    if seed is not None:
        yield from np.random.default_rng(seed).permutation(index)[:, None]
        return
    first = 0
    while first < len(index):
        end = max(first + 1, int(np.searchsorted(index[:, 0], index[first, 0] + BLOCK)))
        yield index[first:end]
        first = end


def read_token_records(files: DataFrame, seed: int | None = None) -> DataFrame:
    """All records of a list of files: ``number`` of the file, ``ids_before`` in
    it, ``doc_id``, and ``ids`` as little-endian unsigned 32-bit integers.

    With a ``seed``, each file's records come in random order.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, path in zip(*(c.to_pylist() for c in batch.columns)):
                system, place = open_store(path)
                with system.open_input_stream(place + ".idx", compression=None) as f:
                    index = np.array(f.read().split(), dtype=np.int64).reshape(-1, 3)
                with system.open_input_file(place) as f:
                    for lines in _reads(index, None if seed is None else seed + number):
                        records = _records(f.read_at(int(lines[:, 1].sum()), int(lines[0, 0])))
                        heads = [struct.unpack_from(HEAD, r) for r in records]
                        ids = [np.frombuffer(r, f"<u{h[2]}", offset=HEAD_BYTES).astype("<u4").tobytes() for r, h in zip(records, heads)]
                        yield pa.record_batch(
                            [
                                pa.array([number] * len(records), pa.int64()), pa.array(lines[:, 2]),
                                pa.array([h[0] if h[1] else None for h in heads], pa.int64()), pa.array(ids, pa.binary()),
                            ],
                            ["number", "ids_before", "doc_id", "ids"],
                        )

    return files.select("number", "path").repartition(max(1, files.count())).mapInArrow(read, RECORDS)


def with_starts(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records with ``start``: the token ids of all records before, in all files."""
    ahead = running(files, "number", "ids", "ahead", how="sum", inclusive=False, block_size=FILES_A_PART * 4096)
    ahead = stored(ahead.select("number", F.coalesce("ahead", F.lit(0)).alias("ahead")), "token-starts")
    joined = records.join(broadcast_if_small(ahead, ahead.count(), 16), "number")
    return joined.select("doc_id", (F.col("ahead") + F.col("ids_before")).alias("start"), "ids")


def token_id_records(spark: SparkSession, folder: str) -> DataFrame:
    """Where each of all ``documents`` stands in files of token ids, as read back."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = corpus_table(spark, folder, "documents")
    files = write_token_records(docs, new_work_dir(spark, "token-records"), vocabulary)
    records = with_starts(read_token_records(files), files)
    n_tokens = F.octet_length("ids").cast("long") / 4
    return records.select("doc_id", "start", n_tokens.cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
