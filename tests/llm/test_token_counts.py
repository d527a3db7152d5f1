"""Token counts at every prefix against the tokenizers library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from skyvane.llm.token_counts import VOCABULARY, PrefixCounter, count_tokens


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def odd_texts():
    rng = random.Random(11)
    parts = ["the", "tion", "'ll", "'re", "'s", "'", " ", "  ", "\n", "\t", "é", "日本", "🙂", "1234", "--", "=====", "<|endoftext|>", "<|endof", " ", "don't", "WH", "erent", ".", "\x1c", "$$$"]
    out = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(250)]
    return out + [" " * 90 + "x", "=" * 90, "the the, that.\nThen", "supercalifragilistic " * 3, "a", " ", "\n\n a"]


def test_every_prefix(path):
    library, tool = Tokenizer.from_file(path), PrefixCounter(path)
    for text in odd_texts():
        want = [len(library.encode(text[: i + 1], add_special_tokens=False).ids) for i in range(len(text))]
        assert tool.counts(text).tolist() == want, text
        for limit in (1, 3, want[-1], want[-1] + 1):
            fit = max((i + 1 for i, n in enumerate(want) if n <= limit), default=0)
            assert tool.total(text, limit) == (want[-1], fit), (text, limit)


def test_table(spark, path):
    library = Tokenizer.from_file(path)
    texts = [*odd_texts()[:60], None, "", "long word " * 9_000]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(None, "a b", 1)] * 2
    out = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens long"), path, 10, prefixes=True).collect()
    assert len(out) == len(rows)
    for r in out:
        text = ("a b" if r.doc_id is None else texts[r.doc_id]) or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.tokens.n_bytes, r.tokens.n_tokens) == (len(text.encode()), n) and (not text or r.tokens.counts[-1] == n)
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
