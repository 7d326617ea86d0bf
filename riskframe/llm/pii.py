"""Personal data in texts: fixed patterns, and a character tagger for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  A bidirectional LSTM
with CRF transitions (``bilstm_crf``) learns from labelled spans and adds further ones, such as card
numbers that stand side by side, phone numbers without a country code, and access tokens.

The tagger learns from the surroundings of digits and ``@`` and reads every character of a text, in
overlapping windows.  Each character takes its tag from the window in which it lies farthest from an
edge, and spans are formed over the whole text.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.bilstm_crf import Tagger, symbols
from riskframe.session import table_path

KINDS = ("email", "ip", "card", "phone", "secret")
WINDOW, STEP, MARGIN = 96, 48, 32
#: Windows that the tagger reads are longer than those it learns from, so fewer characters are read twice.
READ, READ_STEP, READ_AT_ONCE = 384, 336, 512
#: Most windows of the corpus that the tagger is trained on, those with the smallest hash.
TRAINING_WINDOWS = 4000
MADE_WINDOWS = 3000

Span = tuple[str, int, int]

_TRIGGER = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_CARD_GROUPS = re.compile(r"(?<![0-9])([0-9]{4}[\x20-]?){3}[0-9]{4}(?![0-9])")
_TOKEN = re.compile(r"(?<=[\"'=:\x20])(?=[a-zA-Z]*[0-9])[0-9a-fA-F]{24,64}(?![0-9A-Za-z])")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and start; kinds may overlap."""
    spans = list(_emails(text))
    if not _TRIGGER.search(text):
        return spans
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p[-9:]) <= 255 and len(p.lstrip("0")) <= 3
                                                                for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return spans


def labelled_spans(text: str) -> list[Span]:
    """Training labels: the patterns' spans and quoted or assigned hexadecimal tokens."""
    return pattern_spans(text) + [("secret", *m.span()) for m in _TOKEN.finditer(text)]


def regions(text: str) -> list[tuple[int, int]]:
    """Parts of a text within ``MARGIN`` characters of a digit or ``@``, merged."""
    out: list[list[int]] = []
    for m in _TRIGGER.finditer(text):
        if out and m.start() - MARGIN <= out[-1][1]:
            out[-1][1] = min(len(text), m.start() + MARGIN)
        else:
            out.append([max(0, m.start() - MARGIN), min(len(text), m.start() + MARGIN)])
    return [tuple(r) for r in out]


def _windows(start: int, end: int, width: int = WINDOW, step: int = STEP) -> range:
    return range(start, max(start + 1, end - width + step), step)


def _training_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            for start, end in regions(text or ""):
                for at in _windows(start, end):
                    part = text[at:at + WINDOW]
                    tags = np.zeros(len(part), np.uint8)
                    for kind, a, b in labelled_spans(text[max(0, at - 200):at + WINDOW + 200]):
                        a, b = (min(max(0, x + max(0, at - 200) - at), len(part)) for x in (a, b))
                        tags[a:b] = KINDS.index(kind) + 1
                    rows.append((part, tags.tobytes()))
        yield pd.DataFrame(rows, columns=["part", "tags"])


def made_windows(count: int, seed: int = 7) -> list[tuple[str, np.ndarray]]:
    """Invented windows with labelled spans in spellings that the patterns do not cover."""
    rng = random.Random(seed)

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def word() -> str:
        return "".join(rng.choices("aeiounrstlhdéü", k=rng.randrange(2, 10)))

    def card() -> str:
        body = digits(15)
        number = next(body + d for d in "0123456789" if luhn(body + d))
        return rng.choice([number, " ".join(re.findall("....", number)), "-".join(re.findall("....", number))])
    kinds = {
        "email": lambda: f"{word()}.{digits(2)}{rng.choice(['@', ' @ ', '(at)', ' [at] '])}mail{digits(1)}.example.{rng.choice(['com', 'org'])}",
        "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        "card": card,
        "phone": lambda: rng.choice(["+1 ", "", "001 "]) + f"({digits(3)}) {digits(3)}-{digits(4)}",
        "secret": lambda: "".join(rng.choices("0123456789abcdef", k=32)),
        "": lambda: rng.choice([digits(rng.randrange(1, 8)), f"{digits(1)}.{digits(1)}", f"{digits(2)}.{digits(2)}.20{digits(2)}",
                                f"20{digits(2)}-{digits(2)}-{digits(2)}", f"{digits(1)},{digits(3)}", f"{word()}{digits(2)}"]),
    }
    out = []
    for _ in range(count):
        text, tags = "", []
        kind = rng.choice(list(kinds))
        while len(text) < WINDOW:
            if rng.random() < 0.2:
                kind = rng.choice([kind, *kinds])
                made = kinds[kind]()
                quote = '"' if kind == "secret" else ""
                text += f"{quote}{made}{quote}"
                tags += [0] * len(quote) + [KINDS.index(kind) + 1 if kind else 0] * len(made) + [0] * len(quote)
            else:
                made = word() + rng.choice(["", "", "", ".", ","])
                text, tags = text + made, tags + [0] * len(made)
            gap = rng.choice([" ", " ", " ", "\n"])
            text, tags = text + gap, tags + [0]
        at = rng.randrange(0, max(1, len(text) - WINDOW))
        out.append((text[at:at + WINDOW], np.array(tags[at:at + WINDOW], np.int64)))
    return out


def train_tagger(docs: DataFrame, steps: int = 600) -> Tagger:
    """Fit a tagger on at most ``TRAINING_WINDOWS`` labelled windows of ``docs`` and on invented ones."""
    rows = docs.select(F.col("text").cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    sample = (rows.mapInPandas(_training_rows, "part string, tags binary").distinct()
              .orderBy(F.xxhash64("part"), "part").limit(TRAINING_WINDOWS).collect())
    labelled = [(r["part"], np.frombuffer(bytes(r["tags"]), np.uint8)) for r in sample] + made_windows(MADE_WINDOWS)
    x = np.stack([symbols(part, WINDOW) for part, _ in labelled])
    y = np.stack([np.pad(tags.astype(np.int64), (0, WINDOW - len(tags))) for _, tags in labelled])
    tagger = Tagger(len(KINDS) + 1)
    tagger.fit(x, y, steps)
    return tagger


def _plausible(kind: str, part: str) -> bool:
    """Whether a tagged span has the characters that its kind needs."""
    digits = len(re.sub("[^0-9]", "", part))
    return {"email": "." in part and ("@" in part or "at" in part) and len(part) >= 8, "ip": False,
            "phone": 10 <= digits <= 15, "secret": len(part) >= 20 and digits >= 2 and part.isalnum()}[kind]


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    places = [(k, at) for k, text in enumerate(texts) if text for at in _windows(0, len(text), READ, READ_STEP)]
    found: list[list[Span]] = [[] for _ in texts]
    best = {k: (np.zeros(len(text), np.int8), np.full(len(text), -1, np.int16)) for k, text in enumerate(texts) if text}
    places.sort(key=lambda place: min(len(texts[place[0]]) - place[1], READ))  # short ones together need less padding
    for first in range(0, len(places), READ_AT_ONCE):
        part = places[first:first + READ_AT_ONCE]
        width = min(len(texts[part[-1][0]]) - part[-1][1], READ)
        tags = tagger.decode(np.stack([symbols(texts[k][at:at + width], width) for k, at in part]))
        for (k, at), own in zip(part, tags, strict=True):
            tag, depth = best[k]
            n = min(width, len(tag) - at)
            place = np.arange(n)
            inner = np.minimum(place if at else np.full(n, n), (n - 1 - place) if at + n < len(tag) else n)
            here = slice(at, at + n)
            better = inner > depth[here]
            tag[here][better] = own[:n][better]
            depth[here][better] = inner[better]
    for k, (tag, _) in best.items():
        edges = np.flatnonzero(np.diff(tag, prepend=0, append=0))
        for a, b in zip(edges, edges[1:], strict=False):
            if tag[a]:
                kind, text = KINDS[tag[a] - 1], texts[k][a:b]
                if kind == "card":  # neighbouring numbers may come as one span
                    found[k] += [(kind, int(a + m.start()), int(a + m.end()))
                                 for m in _CARD_GROUPS.finditer(text) if luhn(re.sub("[^0-9]", "", m[0]))]
                    continue
                lead = len(text) - len(text.lstrip(" \n\t\"'.,;:="))
                text = text.strip(" \n\t\"'.,;:=")
                if text and _plausible(kind, text):
                    found[k].append((kind, int(a + lead), int(a + lead + len(text))))
    return found


def all_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and those with what the tagger adds beside them."""
    out = []
    for base, more in zip(map(pattern_spans, texts), tagged_spans(texts, tagger), strict=True):
        new = [s for s in more if all(s[2] <= b[1] or s[1] >= b[2] for b in base)]
        out.append((base, sorted(base + new, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def _find(model):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = all_spans([t or "" for t in batch["text"]], model.value)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), **{
                name: [[{"kind": k, "start": a, "end": b} for k, a, b in pair[i]] for pair in both]
                for i, name in enumerate(("base", "spans"))}})
    return run


def find_pii(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``doc_id``, ``base`` (the patterns' spans) and ``spans`` (with the tagger's) for every row.

    Spans are structs of ``kind``, ``start`` and ``end`` in code points, by kind and start.  Null and
    empty texts have none; repeated rows are searched alike.  Only ``doc_id`` and ``text`` are read.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger or train_tagger(docs))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = "array<struct<kind string, start long, end long>>"
    return rows.mapInPandas(_find(model), f"doc_id long, base {kind}, spans {kind}".replace(
        "kind string, start long, end long", "kind: string, start: long, end: long"))


def redact(text: str, spans: list[Span]) -> str:
    """Replace spans by their kind in angle brackets; overlapping ones by that of the first."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redacted(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns stay as they are."""
    model = docs.sparkSession.sparkContext.broadcast(tagger or train_tagger(docs))

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        found = all_spans([t or "" for t in texts], model.value)
        return pd.Series([None if t is None else redact(t, spans) for t, (_, spans) in zip(texts, found, strict=True)], dtype=object)
    return docs.withColumn("text", clean("text"))


def _joined(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digests(found: DataFrame) -> DataFrame:
    """From ``find_pii``'s result: counts of the patterns' spans, their digest, and all spans as text."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans"))


def personal_data(spark: SparkSession, data_root: str) -> DataFrame:
    """Counts, digest and spans of the personal data in ``documents``."""
    return span_digests(find_pii(spark.read.parquet(table_path(data_root, "documents"))))
