"""Personal data in texts: fixed patterns, extended by a skip-chain conditional random field.

The patterns find addresses and numbers in their usual written forms. The random field looks at
all tokens with a digit or an at sign. Neighbours share a potential, and so do distant tokens with
the same digits or the same address, so a number once written in full is also recognised where it
returns in a shorter form. Loopy message passing settles the labels of a text together, with what
the patterns found held fixed. Its weights are learned from the corpus by pseudo-likelihood.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from triagebox.llm.common import saved
from triagebox.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # label 0: not personal data
CERTAIN = 0.95
ROUNDS = 10
FIXED = 50.0  # log weight of a label the patterns have settled

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TELLING = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S+")
EDGES = ".,;:!?\"'<>[]{}"


class Span(NamedTuple):
    kind: int  # place in KINDS
    start: int
    end: int


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """From each at sign outwards, which takes linear time on long runs without one."""
    free, at = 0, text.find("@")
    while at >= 0:
        local = LOCAL_PART.match(text[free:at][::-1])
        domain = local and DOMAIN.match(text, at + 1)
        if domain:
            yield at - local.end(), domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and place."""
    found = [Span(0, *ends) for ends in emails(text)] if "@" in text else []
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match[0].split(".")):
            found.append(Span(1, *match.span()))
    for match in CARD.finditer(text):
        digits = digits_of(match[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span(2, *match.span()))
    found += [Span(3, *match.span()) for match in PHONE.finditer(text) if 8 <= len(digits_of(match[0])) <= 15]
    return found


class Tokens:
    """The tokens of a text that hold a digit or an at sign: places, shapes, pattern labels and links."""

    def __init__(self, text: str, spans: list[Span]):
        self.ends: list[tuple[int, int]] = []
        self.shape: list[list[float]] = []
        self.chain: list[int] = []  # tokens that the next one directly follows
        self.skip: list[tuple[int, int]] = []  # a token and the last one before it with the same key
        seen: dict[str, int] = {}
        previous = -2
        for number, match in enumerate(TOKEN.finditer(text)):
            if not TELLING.search(match[0]):
                continue
            core = match[0].strip(EDGES)
            start = match.start() + len(match[0]) - len(match[0].lstrip(EDGES))
            node, digits = len(self.ends), digits_of(core)
            if number == previous + 1:
                self.chain.append(node - 1)
            previous = number
            key = core.lower() if "@" in core else digits[-7:] if len(digits) > 2 else ""
            if key in seen:
                self.skip.append((seen[key], node))
            if key:
                seen[key] = node
            self.ends.append((start, start + len(core)))
            self.shape.append(shape(core, len(digits)))
        self.label = np.zeros(len(self.ends), np.int64)
        starts = [start for start, _ in self.ends]
        for span in spans:
            low, high = np.searchsorted(starts, (span.start, span.end))
            while low and self.ends[low - 1][1] > span.start:
                low -= 1
            self.label[low:high] = span.kind + 1


def shape(token: str, digits: int) -> list[float]:
    others = len(token) - digits
    signs = (
        "@" in token, token[:1] == "+", token[:1] == "(", "-" in token, token.count(".") == 3, token.count(".") in (1, 2),
        any(c.isalpha() for c in token), others == 0, others > digits,
        *(low <= digits <= high for low, high in ((1, 2), (3, 3), (4, 6), (7, 7), (8, 11), (12, 15), (16, 19))), digits > 19,
    )
    return [float(sign) for sign in signs]


SHAPES = len(shape("0", 1))


def said_again(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with every span repeated at its end in another written form: what a returning mention
    looks like, which the patterns alone would teach as harmless."""
    spans = spans[:]
    for span in spans[:]:
        said = text[span.start : span.end]
        if span.kind == KINDS.index("phone"):
            local = said.partition(" ")[2] or said[1:]
            said = local if span.start % 2 else "-".join(re.findall("[0-9]+", local))
        elif span.kind == KINDS.index("card"):
            said = " ".join(re.findall("[0-9]{1,4}", digits_of(said)))
        text += " again "
        spans.append(Span(span.kind, len(text), len(text) + len(said)))
        text += said
    return text, spans


def learning_rows(docs: DataFrame) -> DataFrame:
    """label, features: every such token of the corpus with its shape and the labels next to it."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                if not text or not TELLING.search(text):
                    continue
                tokens = Tokens(*said_again(text, pattern_spans(text)))
                near = np.zeros((len(tokens.label), 3, LABELS))
                for left in tokens.chain:
                    near[left + 1, 0, tokens.label[left]] += 1
                    near[left, 1, tokens.label[left + 1]] += 1
                for a, b in tokens.skip:
                    near[b, 2, tokens.label[a]] += 1
                    near[a, 2, tokens.label[b]] += 1
                features = np.hstack([tokens.shape, near.reshape(len(near), -1)])
                yield pd.DataFrame({"label": tokens.label.astype(float), "features": list(features)})

    return docs.select("text").mapInPandas(rows, "label double, features array<double>")


class Field(NamedTuple):
    """Log potentials of the random field."""

    bias: np.ndarray
    shape: np.ndarray  # by shape and label
    chain: np.ndarray  # by label of a token and of the next
    skip: np.ndarray


def learn_field(docs: DataFrame) -> Field | None:
    """Each token's label given its neighbours' is a logistic regression, whose weights are the
    potentials. None if the corpus shows fewer than two labels."""
    rows = saved(learning_rows(docs).select("label", array_to_vector("features").alias("features")))
    if rows.select("label").distinct().count() < 2:
        return None
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40, standardization=False).fit(rows)
    weights = np.zeros((LABELS, SHAPES + 3 * LABELS))
    bias = np.full(LABELS, -FIXED)
    weights[: model.numClasses] = model.coefficientMatrix.toArray()
    bias[: model.numClasses] = model.interceptVector.toArray()
    after, before, alike = (weights[:, SHAPES + i * LABELS :][:, :LABELS] for i in range(3))
    return Field(bias, weights[:, :SHAPES].T, (after.T + before) / 2, (alike + alike.T) / 2)


def beliefs(field: Field, tokens: Tokens) -> np.ndarray:
    """Label probabilities of all tokens after loopy message passing."""
    own = field.bias + np.array(tokens.shape) @ field.shape
    fixed = tokens.label > 0
    own[fixed, tokens.label[fixed]] += FIXED
    left = np.array(tokens.chain, int)
    pairs = np.concatenate([np.column_stack([left, left + 1]), np.array(tokens.skip, int).reshape(-1, 2)])
    potential = np.concatenate([np.repeat(field.chain[None], len(left), 0), np.repeat(field.skip[None], len(tokens.skip), 0)])
    source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
    potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(pairs))  # the same link in the other direction
    messages = np.zeros((len(source), LABELS))
    for _ in range(ROUNDS if len(source) else 0):
        total = own.copy()
        np.add.at(total, target, messages)
        sent = np.logaddexp.reduce((total[source] - messages[back])[:, :, None] + potential, axis=1)
        messages = (messages + sent - sent.max(1, keepdims=True)) / 2
    total = own.copy()
    np.add.at(total, target, messages)
    total = np.exp(total - total.max(1, keepdims=True))
    return total / total.sum(1, keepdims=True)


def plausible(kind: int, text: str) -> bool:
    digits = len(digits_of(text))
    return ("@" in text[1:-1], text.count(".") == 3, 16 <= digits <= 19, 7 <= digits <= 15)[kind]


def added_spans(text: str, field: Field, found: list[Span]) -> list[Span]:
    """Neighbouring tokens the field is certain of, where the patterns found nothing."""
    tokens = Tokens(text, found)
    chance = beliefs(field, tokens)
    best = np.where((chance.max(1) >= CERTAIN) & (tokens.label == 0), chance.argmax(1), 0)
    joined, out = set(tokens.chain), []
    for node in np.flatnonzero(best).tolist():
        start, end = tokens.ends[node]
        if node - 1 in joined and best[node - 1] == best[node]:
            start = out.pop().start
        out.append(Span(int(best[node]) - 1, start, end))
    return [span for span in out if plausible(span.kind, text[span.start : span.end])]


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[span.kind]}:{span.start}:{span.end}" for span in sorted(spans))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans for every row of ``docs``.

    ``spans`` lists kind:start:end in code points, by kind, then place. The counts and the hash cover
    what the patterns find. A missing text counts as empty, which has no spans. Repeated rows are
    treated alike. An empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    field = learn_field(docs)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = pattern_spans(text) if text and TELLING.search(text) else []
                more = added_spans(text, field, found) if field and text and TELLING.search(text) else []
                counts = [sum(span.kind == kind for span in found) for kind in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(listed(found).encode()).hexdigest(), listed(found + more)))
            out = pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy())
            yield out.astype({"doc_id": "Int64"})

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select("doc_id", "text").mapInPandas(search, schema)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses and numbers of persons in the corpus."""
    return find_personal_data(read_table(spark, tables_dir, "documents"))
