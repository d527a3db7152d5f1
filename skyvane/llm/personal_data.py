"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find the usual forms. A semi-Markov conditional random field
adds spans in other forms, such as phone numbers without a country code, IPv6
addresses and card numbers of 13 to 15 digits. It
scores whole candidate spans (their shape, digit groups and the word before),
and dynamic programming over spans of at most ``MAX_WORDS`` words chooses
boundaries and types together. It is trained on lines made up from known forms
and look-alikes, so it needs no labelled corpus.
"""

from __future__ import annotations

import bisect
import functools
import hashlib
import ipaddress
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvane.llm.tables import corpus_table

KINDS = ("email", "ip", "card", "phone")
MAX_WORDS = 5
#: Words with more characters are scored by the parts that could be personal data.
MAX_CHARS = 80

_HINT = re.compile(r"[0-9@]|::|[(\[]at[)\]]")
_PART = re.compile(r"[A-Za-z0-9@.()\[\]:%+_-]+")
_FORM = re.compile(
    r"[A-Za-z0-9._%+-]{1,40}[(\[]at[)\]][A-Za-z0-9-]{1,40}(?:\.[A-Za-z0-9-]{1,40})+"
    r"|(?:[0-9A-Fa-f]{1,4}:|::)[0-9A-Fa-f:]{2,}|\(?[0-9](?:[0-9().-]|\[\.\])*[0-9]"
)
#: First digits of card numbers by their length.
_ISSUER = {13: r"4", 14: r"3[0689]", 15: r"3[47]|2131|1800"}
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9][0-9.]*")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    values = [int(d) for d in digits[::-1]]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        local = _LOCAL.match(text[done:at][::-1]).end()
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            yield at - local, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all strict matches, by kind and start."""
    if not _HINT.search(text):
        return []
    out = [(0, *x) for x in _emails(text)]
    for run in _DOTTED.finditer(text):
        if run[0].count(".") >= 3:
            for m in _IP.finditer(text, run.start(), run.end()):
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                    out.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append((2, m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(map(len, _DIGITS.findall(m[0]))) <= 15:
                out.append((3, m.start(), m.end()))
    return out


def is_ipv6(span: str) -> bool:
    """Whether this is an IPv6 address, perhaps with brackets, port or prefix."""
    m = re.fullmatch(r"\[?([0-9A-Fa-f:.]+)(?:%\w+)?(?:\](?::[0-9]+)?|/[0-9]+)?", span) if span.count(":") > 1 else None
    try:
        return bool(m and re.search("[0-9]|:.*:.*:", m[1]) and ipaddress.IPv6Address(m[1]))
    except ValueError:
        return False


_CUES = {
    "mail": 0, "email": 0, "e-mail": 0, "ip": 1, "host": 1, "card": 2, "visa": 2, "karte": 2, "tarjeta": 2, "carte": 2,
    "phone": 3, "tel": 3, "tel.": 3, "call": 3, "fax": 3, "mobile": 3, "telefon": 3,
}


def span_features(span: str, before: str) -> list[str]:
    """Features of a whole candidate span and the word before it."""
    groups = [len(x) for x in _DIGITS.findall(span)]
    n = sum(groups)
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))
    body = span.strip(".,;:()")
    out = [f"shape:{shape[:24]}", f"digits:{min(n, 20)}", f"groups:{'-'.join(map(str, groups[:6]))}"]
    out.append(f"cue:{_CUES.get(before.lower().strip(':'), '-')}")
    if re.search(r"[^\W\d_]", span):
        out.append("letters")
    if re.fullmatch(r"[\w.%+-]+ ?(@|\(at\)|\[at\]) ?[\w-]+( ?(\.|\(dot\)|\[dot\]) ?[\w-]+)+", body):
        out.append("address")
    if re.fullmatch(r"\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}", span.strip(".,;:")):
        out.append("national")
    if 13 <= n <= 19 and luhn(digits := "".join(_DIGITS.findall(span))):
        out.append("checksum")
        if n in _ISSUER and re.match(_ISSUER[n], digits) and re.fullmatch(r"[0-9]+([ -][0-9]+)*", body):
            out.append("card")
    if is_ipv6(span.strip(".,;()")) or is_ipv6(body):
        out.append("ipv6")
    if re.fullmatch(r"[0-9]{1,3}((\[\.\]|\(\.\))[0-9]{1,3}){3}", body):
        out.append("brackets")
    return out


class SemiMarkovField:
    """Segment scores by type; words outside all segments score nothing."""

    def __init__(self):
        self.weights: dict[str, np.ndarray] = {}

    def candidates(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, list[str]]]:
        """(first word, end word, features) of spans that hold a hint."""
        out = []
        for i in range(len(words)):
            before = text[slice(*words[i - 1])] if i else ""
            for j in range(i + 1, min(i + MAX_WORDS, len(words)) + 1):
                span = text[words[i][0] : words[j - 1][1]]
                if len(span) <= MAX_CHARS and _HINT.search(text[slice(*words[i])]) and _HINT.search(text[slice(*words[j - 1])]):
                    out.append((i, j, span_features(span, before)))
        return out

    def scores(self, features: list[str]) -> np.ndarray:
        zero = np.zeros(len(KINDS))
        return sum((self.weights.get(f, zero) for f in features), zero) - 1.0

    def decode(self, text: str, words: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """The best set of segments: (kind, first word, end word)."""
        ending: dict[int, list] = {}
        for i, j, features in self.candidates(text, words):
            s = self.scores(features)
            if s.max() > 0:
                ending.setdefault(j, []).append((i, int(s.argmax()), float(s.max())))
        best, back = [0.0], [None]
        for j in range(1, len(words) + 1):
            top = (best[j - 1], None)
            for i, kind, s in ending.get(j, ()):
                if best[i] + s > top[0]:
                    top = (best[i] + s, (kind, i, j))
            best.append(top[0])
            back.append(top[1])
        out, j = [], len(words)
        while j:
            if back[j]:
                out.append(back[j])
            j = back[j][1] if back[j] else j - 1
        return out[::-1]

    def fit(self, lines: list[tuple[str, list[Span]]], rounds: int = 12, rate: float = 0.3) -> SemiMarkovField:
        """Gradient steps on the log likelihood of whole segmentations."""
        data = []
        for text, spans in lines:
            words = [m.span() for m in re.finditer(r"\S+", text)]
            gold = {(a, b): kind for kind, a, b in spans}
            found = [(i, j, f, gold.get((words[i][0], words[j - 1][1]))) for i, j, f in self.candidates(text, words)]
            data.append((len(words), found))
        for _ in range(rounds):
            for n, found in data:
                scores = [self.scores(f) for _, _, f, _ in found]
                ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
                ahead[0] = behind[n] = 0.0
                for j in range(1, n + 1):
                    ways = [ahead[j - 1], *(ahead[i] + np.logaddexp.reduce(s) for (i, e, _, _), s in zip(found, scores) if e == j)]
                    ahead[j] = np.logaddexp.reduce(ways)
                for i in range(n - 1, -1, -1):
                    ways = [behind[i + 1], *(behind[e] + np.logaddexp.reduce(s) for (b, e, _, _), s in zip(found, scores) if b == i)]
                    behind[i] = np.logaddexp.reduce(ways)
                for (i, j, features, kind), s in zip(found, scores):
                    step = -np.exp(ahead[i] + s + behind[j] - ahead[n])
                    if kind is not None:
                        step[kind] += 1.0
                    for f in features:
                        self.weights[f] = self.weights.get(f, np.zeros(len(KINDS))) + rate * step / len(features)
        return self


def training_lines(count: int = 1_400, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """Made-up lines with personal data in forms the strict patterns miss, and
    with numbers that are none: versions, dates, prices, codes and hashes."""
    rng = random.Random(seed)
    d = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    w = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9)))
    area = lambda: str(rng.randint(200, 999))
    h = lambda: f"{rng.randrange(1 << 16):x}"

    def card(*groups: int) -> str:
        n = sum(groups)
        start = rng.choice({13: ["4"], 14: ["30", "36", "38"], 15: ["34", "37"]}[n])
        digits = start + d(n - 1 - len(start))
        digits += next(x for x in "0123456789" if luhn(digits + x))
        ends = [sum(groups[: k + 1]) for k in range(len(groups))]
        return rng.choice(" -").join(digits[b - g : b] for g, b in zip(groups, ends))

    personal = [
        (0, lambda: f"{w()}.{w()}(at){w()}.com"), (0, lambda: f"{w()}{d(2)}[at]{w()}.org"), (0, lambda: f"{w()}(at){w()}.{w()}.net"),
        (3, lambda: f"({area()}) {d(3)}-{d(4)}"), (3, lambda: f"{area()}-{d(3)}-{d(4)}"), (3, lambda: f"{area()}.{d(3)}.{d(4)}"),
        (3, lambda: f"{area()} {d(3)} {d(4)}"),
        (1, lambda: ":".join(h() for _ in range(8))), (1, lambda: f"{h()}:{h()}::{h()}"), (1, lambda: f"{h()}::{h()}:{h()}:{h()}"),
        (1, lambda: "[.]".join(str(rng.randrange(256)) for _ in range(4))),
        (2, lambda: card(rng.choice((13, 14, 15)))), (2, lambda: card(4, 6, 5)), (2, lambda: card(4, 6, 4)), (2, lambda: card(4, 3, 3, 3)),
    ]
    other = [
        lambda: f"{d(1)}.{d(1)}", lambda: f"{d(1)}.{d(1)}.{d(2)}", lambda: d(4), lambda: d(rng.randint(1, 9)), lambda: f"{d(4)}-{d(2)}-{d(2)}",
        lambda: f"{d(2)}/{d(2)}/{d(4)}", lambda: f"${d(3)}.{d(2)}", lambda: "AKIA" + w().upper() + d(3), lambda: f"{d(2)}:{d(2)}",
        lambda: f"password={w()}{d(3)}{w()}", lambda: f"{d(5)}{w()}{d(6)}{w()}{d(4)}", lambda: d(16), lambda: f"{d(3)}.{d(3)}.{d(3)}.{d(3)}",
        lambda: d(rng.randint(13, 15)), lambda: "1" + d(12), lambda: f"{d(2)}:{d(2)}:{d(2)}", lambda: f"{w()}::{w()}{d(1)}",
        lambda: f"{d(4)} {d(6)} {d(5)}", lambda: f"@{w()}", lambda: f"{d(3)} {d(3)}", lambda: f"{d(4)} {d(4)}", lambda: f"{d(3)}-{d(2)}-{d(4)}",
    ]
    out = []
    for _ in range(count):
        text, spans = w(), []
        for _ in range(rng.randint(1, 3)):
            kind, make = rng.choice(personal) if rng.random() < 0.5 else (None, rng.choice(other))
            value = make()
            text += " " + " ".join(w() for _ in range(rng.randint(1, 3))) + " "
            if kind is not None:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + " " + w()
        out.append((text, spans))
    return out


@functools.cache
def trained_field() -> SemiMarkovField:
    """The field, trained once in a process."""
    return SemiMarkovField().fit(training_lines())


def _parts(text: str, a: int, b: int) -> Iterator[tuple[int, int]]:
    """Parts of a long word that could be personal data."""
    for part in _PART.finditer(text, a, b):
        if len(part[0]) <= MAX_CHARS:
            if _HINT.search(part[0]):
                yield part.span()
        else:
            yield from (m.span() for m in _FORM.finditer(text, *part.span()) if len(m[0]) <= MAX_CHARS)


def added_spans(text: str, known: list[Span], field: SemiMarkovField) -> list[Span]:
    """Spans of the field that touch no known span."""
    out: list[Span] = []
    taken = sorted((a, b) for _, a, b in known)
    words: list[tuple[int, int]] = []

    def close() -> None:
        for kind, i, j in field.decode(text, words) if words else ():
            a, b = words[i][0], words[j - 1][1]
            while b > a and text[b - 1] in ".,;:":
                b -= 1
            out.append((kind, a, b))
        words.clear()

    last = 0
    for hint in _HINT.finditer(text):
        if hint.start() < last:
            continue
        a = hint.start()
        while a > last and not text[a - 1].isspace():
            a -= 1
        b = hint.end()
        while b < len(text) and not text[b].isspace():
            b += 1
        if words and a != words[-1][1] + 1:
            close()
        if not words:  # the word before is a feature of the first span
            start = text.rfind(" ", max(0, a - 20), max(a - 1, 0)) + 1
            if last <= start < a - 1 and not text[start].isspace():
                words.append((start, a - 1))
        if b - a > MAX_CHARS:
            close()
            for x, y in _parts(text, a, b):
                if not _touches(taken, x, y):
                    words.append((x, y))
                    close()
        elif any(x < b and a < y for x, y in taken) if len(taken) < 50 else _touches(taken, a, b):
            close()
        else:
            words.append((a, b))
        last = b
    close()
    return out


def _touches(taken: list[tuple[int, int]], a: int, b: int) -> bool:
    at = bisect.bisect_left(taken, (a, a))
    return any(x < b and a < y for x, y in taken[max(0, at - len(KINDS)) : at + 1])


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(docs: DataFrame, text: str = "text", redact: bool = False) -> DataFrame:
    """The table's columns with ``personal``: counts of strict matches by kind,
    ``base_sha256`` and ``spans``.

    Spans are ``kind:start:end`` in code points. With ``redact`` the text has
    ``<KIND>`` in place of each span; otherwise it is dropped. Null texts hold
    nothing and stay null. Every row keeps its place and its other columns.
    """
    weights = trained_field()
    counts = [f"n_{k}" for k in KINDS]

    @F.pandas_udf(", ".join(f"{c} long" for c in counts) + ", base_sha256 string, spans string, clean string")
    def found(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for x in texts:
            base = pattern_spans(x) if x else []
            spans = base + (added_spans(x, base, weights) if x and _HINT.search(x) else [])
            clean = None
            if redact and x is not None:
                clean, at = [], 0
                for a, b, k in sorted((a, b, k) for k, a, b in spans):
                    if b > at:
                        clean += [x[at : max(a, at)], f"<{KINDS[k].upper()}>" if a >= at else ""]
                        at = b
                clean = "".join([*clean, x[at:]])
            kinds = [k for k, _, _ in base]
            rows.append((*(kinds.count(k) for k in range(len(KINDS))), hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans), clean))
        return pd.DataFrame(rows, columns=[*counts, "base_sha256", "spans", "clean"])

    out = docs.withColumn("personal", found(F.col(text)))
    out = out.withColumn(text, F.col("personal.clean")) if redact else out.drop(text)
    return out.withColumn("personal", F.col("personal").dropFields("clean"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``."""
    out = find_personal_data(corpus_table(spark, folder, "documents").select("doc_id", "text"))
    return out.select("doc_id", *[f"personal.n_{k}" for k in KINDS], "personal.base_sha256", "personal.spans")
