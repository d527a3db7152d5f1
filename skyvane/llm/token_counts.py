"""Exact token counts at every prefix of a text, for byte-level BPE vocabularies.

The encoding of a prefix is the encoding of a shorter prefix and one more
token. Which token that is follows from the pair it forms with the token
before: a sequence is the tokenizer's own output exactly when each
neighbouring pair is. Dynamic programming over the bytes of a piece therefore
gives the count at every prefix in one pass, and questions about truncation and
budgets need no further encoding.
"""

from __future__ import annotations

import bisect
import itertools
import json
import operator
import os
import re

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.llm.tables import corpus_table

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
#: Words and token pairs remembered in each Python worker.
REMEMBERED = 400_000
#: Texts whose words are counted together.
TOGETHER = 500

_S = r"\p{White_Space}"
_PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|{_S}+")
_RUNS = regex.compile(rf"({_S}*)([^{_S}]*)")
#: White space other than one space between words.
_UNEVEN = re.compile(r"^\s|\s$|\s\s|[\x1c-\x1f]")


#: Marks that end words and form a piece of their own.
_MARKS = ".,;:!?#*$%&|"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class _Memory(dict):
    """Results of a function, computed when first asked for."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        value = self[key] = self.make(key)
        return value


class PrefixCounter:
    """Token counts at prefixes, as the library of the vocabulary file gives them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        to_bytes = lambda s: bytes(letters[c] for c in s)
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(to_bytes(a), to_bytes(b)): n for n, (a, b) in enumerate(merges)}
        self.tokens = {a + b for a, b in self.ranks} | {bytes([b]) for b in range(256)}
        self.specials = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, self.specials)) or r"(?!)")
        self.splits = {a + b: (a, b) for a, b in self.ranks}
        self.edges = _Memory(lambda key: self._edge(*key))
        self.fits = _Memory(self._fit)
        self.pieces = _Memory(self._piece)
        self.chunks = _Memory(self._chunk)
        self.known: tuple[bytes, list[int], list[bytes]] = (b"", [0], [b""])

    def prepare(self, texts: list[str]) -> None:
        """Count the new words of some texts in order, so that each one reuses
        what it shares with the one before; forget old words when there are many."""
        for memory in (self.chunks, self.pieces, self.fits):
            if len(memory) > REMEMBERED:
                memory.clear()
        new = {word for text in texts for word in text.replace("\n", " \n").split(" ")}
        for word in sorted(new - self.chunks.keys()):
            self.chunks[word]

    def _chunk(self, word: str) -> bytes | list[int]:
        """Counts at each character of a word and the space (or the new line
        that the word starts with) before it."""
        if word[:1] == "\n":
            counts = self._plain(word).tolist()
        elif word.isalpha():
            counts = self._piece(" " + word)
        elif (stem := word.rstrip(_MARKS)).isalpha():
            counts = list(self.chunks[stem])
            counts += [counts[-1] + n for n in self.pieces[word[len(stem) :]]]
        else:
            counts = self._plain(" " + word).tolist()
        return bytes(counts) if counts and max(counts) < 256 else counts

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """The parts that stand at one edge of a token while it is merged, from
        a single byte up, each with the rank of the merge that takes it in."""
        parts, taken = [], 1 << 30
        while True:
            parts.append((token, taken))
            if len(token) == 1:
                return parts[::-1]
            pair = self.splits[token]
            token, taken = pair[side], self.ranks[pair]

    def _fit(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether two tokens stay apart: no merge across them comes first."""
        left, right = self.edges[pair[0], 1], self.edges[pair[1], 0]
        i = j = 0
        while True:
            (x, x_taken), (y, y_taken) = left[i], right[j]
            rank = self.ranks.get((x, y), 1 << 31)
            if rank < x_taken and rank <= y_taken:
                return False
            if x_taken == y_taken == 1 << 30:
                return True
            if x_taken <= y_taken:
                i += 1
            else:
                j += 1

    def _piece(self, piece: str) -> list[int]:
        """Counts at each character of one piece."""
        data = piece.encode("utf-8", "surrogatepass")
        tokens, fits = self.tokens, self.fits
        before, counts, last = self.known
        same = 0
        for x, y in zip(data, before):
            if x != y:
                break
            same += 1
        counts, last = counts[: same + 1], last[: same + 1]
        for end in range(same + 1, len(data) + 1):
            start = end - 1
            token = data[start:end]
            while not (token in tokens and (not start or fits[last[start], token])):
                start -= 1
                token = data[start:end]
            counts.append(counts[start] + 1)
            last.append(token)
        self.known = data, counts, last
        if len(data) == len(piece):
            out = counts[1:]
        else:
            out = [counts[i] for i in range(1, len(data) + 1) if i == len(data) or data[i] & 0xC0 != 0x80]
        if piece in ("'re", "'ve", "'ll"):
            out[1] = 2  # cut short, it is no contraction
        return out

    def _plain(self, text: str) -> np.ndarray:
        """Counts at each character of a text without special tokens."""
        out, closed = [], 0
        for space, word in _RUNS.findall(text):
            if space:
                run = self.pieces[space]
                out += [closed + n for n in run]
                if word:  # a last space belongs to the word; another last character stands alone
                    closed += (run[-2] if len(space) > 1 else 0) + (0 if space[-1] == " " else self.pieces[space[-1]][-1])
            lead = " " if word and space[-1:] == " " else ""
            skip = len(lead)
            for piece in _PIECE.findall(lead + word) if word else ():
                counts = self.pieces[piece]
                out += [closed + n for n in counts[skip:]]
                closed, skip = closed + counts[-1], 0
        return np.array(out, dtype=np.int64)

    def counts(self, text: str) -> np.ndarray:
        """Tokens of ``text[:i + 1]`` at index i, for every character."""
        out, closed, at = [], 0, 0
        for special in self.special.finditer(text):
            part = text[at : special.start()]
            out.append(closed + self._plain(part + special[0][:-1]))
            closed += (int(self._plain(part)[-1]) if part else 0) + 1
            out.append([closed])
            at = special.end()
        out.append(closed + self._plain(text[at:]))
        return np.concatenate(out).astype(np.int64)

    def total(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of the text, and characters of its longest prefix within ``limit``."""
        if _UNEVEN.search(text) or self.special.search(text):
            counts = self.counts(text)
            return int(counts[-1]), max(np.flatnonzero(counts <= limit) + 1, default=0)
        first, *rest = text.replace("\n", " \n").split(" ")
        known = [self._plain(first).tolist(), *map(self.chunks.__getitem__, rest)]
        ends = list(itertools.accumulate(map(operator.itemgetter(-1), known)))
        if ends[-1] <= limit:
            return ends[-1], len(text)
        last = bisect.bisect_left(ends, limit)
        closed = ends[last - 1] if last else 0
        inside = max((i + 1 for i, n in enumerate(known[last]) if closed + n <= limit), default=0)
        return ends[-1], sum(map(len, known[:last])) + inside


_counters: dict[str, PrefixCounter] = {}


def counter(path: str) -> PrefixCounter:
    """The counter of a vocabulary file, read once in each process."""
    if path not in _counters:
        _counters[path] = PrefixCounter(path)
    return _counters[path]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT, text: str = "text", prefixes: bool = False) -> DataFrame:
    """The other columns with ``tokens``: ``n_bytes``, ``n_tokens``, ``fit_chars``.

    ``fit_chars`` is the length of the longest prefix with at most ``limit``
    tokens. With ``prefixes``, ``counts`` holds the token count at every
    character. Null counts as empty: no bytes, no tokens. ``vocabulary`` is a
    file that every executor can read. Repeated rows are counted alike.
    """
    schema = "n_bytes long, n_tokens long, fit_chars long, counts array<long>"

    @F.pandas_udf(schema)
    def counted(texts: pd.Series) -> pd.DataFrame:
        tool, rows = counter(vocabulary), []
        for n, x in enumerate(texts):
            if n % TOGETHER == 0:
                tool.prepare([x for x in texts[n : n + TOGETHER] if x])
            total, fit = tool.total(x, limit) if x else (0, 0)
            rows.append((len(x.encode("utf-8")) if x else 0, total, fit, tool.counts(x) if prefixes and x else None))
        return pd.DataFrame(rows, columns=["n_bytes", "n_tokens", "fit_chars", "counts"])

    return docs.withColumn("tokens", counted(F.col(text))).drop(text)


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all ``documents`` under the 50k byte-level vocabulary,
    whose file lies in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    out = count_tokens(corpus_table(spark, folder, "documents").select("doc_id", "text"), path)
    return out.select("doc_id", "tokens.n_bytes", "tokens.n_tokens", (F.col("tokens.n_tokens") > TOKEN_LIMIT).alias("over_limit"), "tokens.fit_chars")
