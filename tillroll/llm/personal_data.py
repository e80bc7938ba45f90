"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns find what is written in full. A skip-chain conditional random field then
judges the other number groups and address-like words of the same text, such as a
phone number given again without its country code. Its nodes are these candidates
and what the patterns found; edges join neighbours and, however far apart, mentions
of the same mailbox name or number. A number may come again without its first digits
or with zeros in their place; one that merely ends alike is another number. Messages along the edges carry
the certain labels over to repeated mentions, so a text is labelled consistently.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NOTHING = len(KINDS)  # the label of a candidate that is no personal data
LABELS = len(KINDS) + 1
PASSES = 12
SHAPES = 128
SHORTEST = 7  # digits that are left when a number is given again in part

# Possessive and anchored forms of the plain patterns, which match the same but
# take linear time on any text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DOTTED = re.compile(r"\.[0-9]++\.[0-9]++\.[0-9]")  # in every match of _IP, and quick to look for
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![A-Za-z0-9])[0-9][ ().0-9-]{5,}[0-9](?![A-Za-z0-9])")
_DIGIT = re.compile(r"[0-9]")
_NAME = re.compile(r"[A-Za-z0-9._%+-]{5,}+")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """``text[start:end]`` is personal data of ``KINDS[kind]``."""

    start: int
    kind: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the check digit at the end fits."""
    doubled = sum(int("0246813579"[int(x)]) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, leftmost first and without overlap for each kind."""
    found = []
    free = 0
    if "@" in text:
        for match in _DOMAIN.finditer(text):
            before = text[free : match.start()]
            start = free + len(before.rstrip(_MAILBOX))
            free = match.start() + 1
            if start < match.start():
                found.append(Span(start, 0, match.end()))
                free = match.end()
    for match in _IP.finditer(text) if _DOTTED.search(text) else ():
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in match[0].split(".")):
            found.append(Span(match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if 14 <= match.end() - match.start() <= 37:
            digits = _NOT_DIGITS.sub("", match[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGITS.sub("", match[0])) <= 15:
                found.append(Span(match.start(), 3, match.end()))
    return sorted(found)


class Nodes(NamedTuple):
    spans: list[tuple[int, int]]
    labels: np.ndarray  # of pattern matches; -1 for candidates
    shapes: np.ndarray
    near: np.ndarray  # (edges, 2): neighbours
    far: np.ndarray  # (edges, 2): each mention and a sure one that it repeats or shortens, else its last repeat


def nodes_of(text: str, base: list[Span]) -> Nodes | None:
    """The nodes and edges of a text; nothing if it has no candidate."""
    taken = sorted({(x.start, x.end, x.kind) for x in base})
    mailboxes = {text[x.start : x.end].partition("@")[0].lower() for x in base if x.kind == 0}
    names = {x for x in mailboxes if re.search(r"[0-9._]", x)}
    others = [(m.start(), m.end()) for m in _NUMBER.finditer(text)] if _DIGIT.search(text) else []
    if names:
        others += [(m.start(), m.end()) for m in _NAME.finditer(text) if m[0].lower().strip(".") in names]
    found, covered, k = [], 0, 0
    for start, end in sorted(others):
        while k < len(taken) and taken[k][0] < end:
            covered = max(covered, taken[k][1])
            k += 1
        if start >= covered:
            found.append((start, end, -1))
            covered = end
    if not found:
        return None
    every = sorted(taken + found)
    keys, shapes = [], []
    for start, end, _ in every:
        own = text[start:end]
        digits = _NOT_DIGITS.sub("", own)
        letters = any(x.isalpha() for x in own)
        keys.append(own.partition("@")[0].lower().strip(".") if letters else digits)
        shapes.append(min(len(digits), 20) // 2 + 16 * ("." in own) + 32 * (own[0] == "+") + 64 * letters)
    sure: dict[str, int] = {}
    for i, (key, (_, _, label)) in enumerate(zip(keys, every)):
        if label >= 0:
            sure.setdefault(key, i)
            for left_out in range(1, len(key) - SHORTEST + 1 if key.isdigit() else 0):
                sure.setdefault(key[left_out:], i)
    last: dict[str, int] = {}
    far = []
    for i, key in enumerate(keys):
        other = sure.get(key, sure.get(key.lstrip("0"), last.get(key, i)))
        if other != i:
            far.append((other, i))
        last[key] = i
    near = np.column_stack([np.arange(len(every) - 1), np.arange(1, len(every))])
    return Nodes(
        [x[:2] for x in every], np.array([x[2] for x in every]), np.array(shapes), near, np.array(far, int).reshape(-1, 2)
    )


class Field(NamedTuple):
    """Log potentials: of a label for a shape, and of the label pairs along edges."""

    shape: np.ndarray
    near: np.ndarray
    far: np.ndarray


def fit_field(docs: DataFrame) -> Field:
    """Potentials from how often shapes and label pairs meet in all texts, each factor
    by itself (piecewise). Pattern matches are the labels; candidates count as nothing,
    but for those that repeat a pattern match, which are what the field has to find and
    so are left out. Two labels for one mention stay less likely than anything that its
    shape and neighbours can say."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape, near, far = np.zeros((SHAPES, LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS))
        for batch in batches:
            for value in batch["text"]:
                text = value.as_py() or ""
                base = pattern_spans(text)
                nodes = nodes_of(text, base)
                if nodes is None:
                    continue
                known = nodes.labels >= 0
                labels = np.where(known, nodes.labels, NOTHING)
                counted = np.ones(len(labels), bool)
                counted[nodes.far[known[nodes.far].any(1)]] = False
                counted |= known
                np.add.at(shape, (nodes.shapes[counted], labels[counted]), 1)
                for pairs_met, edges in ((near, nodes.near), (far, nodes.far)):
                    np.add.at(pairs_met, tuple(labels[edges[counted[edges].all(1)].T]), 1)
        counts = np.concatenate([x.ravel() for x in (shape, near, far)])
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int32()), pa.array(counts[met])], ["place", "n"])

    total = np.zeros((SHAPES + 2 * LABELS) * LABELS)
    for row in docs.select("text").mapInArrow(count, "place int, n double").groupBy("place").agg(F.sum("n").alias("n")).collect():
        total[row.place] = row.n
    shape, near, far = np.split(total, [SHAPES * LABELS, (SHAPES + LABELS) * LABELS])

    def pairs(counts: np.ndarray, least: float) -> np.ndarray:
        counts = counts.reshape(LABELS, LABELS)
        counts = counts + counts.T + least + np.eye(LABELS)
        return np.log(counts * counts.sum() / np.outer(counts.sum(0), counts.sum(1)))

    seen = shape.reshape(SHAPES, LABELS) + np.where(np.arange(LABELS) == NOTHING, 1.0, 0.01)
    return Field(np.log(seen / seen.sum(1, keepdims=True)), pairs(near, 1.0), pairs(far, 1e-6 / (1 + shape.sum()) ** 3))


def judge(nodes: Nodes, field: Field) -> np.ndarray:
    """The likeliest label of every node after loopy message passing."""
    own = field.shape[nodes.shapes]
    known = nodes.labels >= 0
    own[known] = -1000.0
    own[known, nodes.labels[known]] = 0.0
    ends = np.concatenate([nodes.near, nodes.far])
    pull = np.concatenate([np.repeat(field.near[None], len(nodes.near), 0), np.repeat(field.far[None], len(nodes.far), 0)])
    source, target = np.concatenate([ends, ends[:, ::-1]]).T
    pull = np.concatenate([pull, pull.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(ends))  # the same edge the other way
    messages = np.zeros((len(source), LABELS))
    for _ in range(PASSES):
        belief = own.copy()
        np.add.at(belief, target, messages)
        out = (belief[source] - messages[back])[:, :, None] + pull
        out = np.logaddexp.reduce(out, axis=1)
        messages = 0.5 * messages + 0.5 * (out - out.max(1, keepdims=True))
    belief = own.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(1)


def all_spans(text: str, base: list[Span], field: Field) -> list[Span]:
    """The pattern matches ``base`` and what the field adds to them."""
    nodes = nodes_of(text, base)
    if nodes is None or not base:
        return base  # without a sure mention there is nothing to repeat
    labels = judge(nodes, field)
    added = [
        Span(start, int(label), end)
        for (start, end), known, label in zip(nodes.spans, nodes.labels, labels)
        if known < 0 and label != NOTHING
    ]
    return sorted(base + added)


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of every span, comma-joined."""
    return ",".join(f"{KINDS[x.kind]}:{x.start}:{x.end}" for x in spans)


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """The personal data in every text of ``docs`` (doc_id, text), a row each.

    Returns doc_id, the number of pattern matches of each kind, base_sha256 (the
    SHA-256 of their list) and spans (the list with what the field adds). Places
    are code points, end exclusive. A null text has none, like an empty one;
    repeated documents and null ids are kept as they come.
    """
    columns = [*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch["text"]:
                text = value.as_py() or ""
                base = pattern_spans(text)
                kinds = [x.kind for x in base]
                rows.append(
                    (*(kinds.count(k) for k in range(len(KINDS))), hashlib.sha256(listed(base).encode()).hexdigest(), listed(all_spans(text, base, field)))
                )
            arrays = [
                pa.array([x[k] for x in rows], pa.int64() if k < len(KINDS) else pa.string()) for k in range(len(columns))
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names=["doc_id", *columns])

    kinds = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, f"doc_id long, {kinds}, base_sha256 string, spans string"
    )


def redact(docs: DataFrame, field: Field) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as ``<email>``.
    Overlapping spans give way together; n_chars, if there, follows the new text."""

    def clean(text: str) -> str:
        parts, at = [], 0
        for start, kind, end in all_spans(text, pattern_spans(text), field):
            if start >= at:
                parts += [text[at:start], f"<{KINDS[kind]}>"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if x is None else clean(x) for x in (v.as_py() for v in batch["text"])]
            place = batch.schema.names.index("text")
            yield batch.set_column(place, "text", pa.array(texts, pa.string()))

    changed = docs.mapInArrow(replace, docs.schema)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed
