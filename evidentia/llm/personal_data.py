"""Personal data in texts: patterns, and a conditional random field that finds what they miss.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Where two
of them touch, a pattern can swallow both and fail.  A linear-chain conditional
random field over the shapes of words learns from a small labelled table where
each kind begins and ends, and adds the spans that pass the same checks.

Only words with a digit or an ``@`` can belong to personal data.  Any other word
is certain to be outside, so each run of the former is decoded by itself, with
the same result as decoding the whole text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: An e-mail address is characters of LOCAL, an @, and a DOMAIN.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Stretches that hold every match of the other kinds.
NUMBER = re.compile(r"[0-9+][0-9+().\x20-]*")
#: outside, then beginning and inside of each kind
LABELS = 1 + 2 * len(KINDS)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    own, other = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, own)) + sum(sum(divmod(2 * int(d), 10)) for d in other)) % 10 == 0


def passes(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in found.split("."))
    digits = re.sub(r"[^0-9]", "", found)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def email_spans(text: str) -> list[tuple[int, int, int]]:
    """Leftmost matches that don't overlap, in time linear in the text."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            out.append((0, start, free))
        at = text.find("@", free)
    return out


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of all pattern matches that pass their check, in that order."""
    out = email_spans(text)
    for part in NUMBER.finditer(text):
        if len(part[0]) >= 7:
            for k, kind in enumerate(KINDS[1:], 1):
                out += [(k, part.start() + m.start(), part.start() + m.end()) for m in PATTERNS[kind].finditer(part[0]) if passes(kind, m[0])]
    return sorted(out)


def shape(word: str) -> list[str]:
    """Features of a word: its letters and digits by class, runs of them once, and the number of digits."""
    plain = re.sub(r"[0-9]", "0", re.sub(r"[^\W\d_]", "a", word.strip(".,;:!?")))
    return [f"shape={re.sub(r'a+', 'a', plain)}"[:40], f"short={re.sub(r'(.)\1+', r'\1', plain)}"[:40],
            f"first={plain[:1]}", f"last={plain[-1:]}", f"digits={min(plain.count('0'), 20)}", f"at={'@' in word}"]


def features(words: list[str]) -> list[list[str]]:
    own = [shape(w) for w in words]
    before, after = [["edge"], *own[:-1]], [*own[1:], ["edge"]]
    return [[*o, f"before:{b[0]}", f"after:{a[0]}", "any"] for o, b, a in zip(own, before, after, strict=True)]


class Field(NamedTuple):
    """A trained random field: scores of each feature for each label, and of each label after another."""

    names: dict[str, int]
    emit: np.ndarray
    follow: np.ndarray


#: An inside label only follows the beginning or inside of its kind.
ALLOWED = np.array([[b % 2 == 1 or b == 0 or a in (b, b - 1) for b in range(LABELS)] for a in range(LABELS)])


def emissions(field: Field, runs: list[list[str]]) -> np.ndarray:
    """Label scores of runs of the same length: run, word, label."""
    out = np.zeros((len(runs), len(runs[0]), LABELS))
    for i, words in enumerate(runs):
        for j, names in enumerate(features(words)):
            out[i, j] = field.emit[[field.names[f] for f in names if f in field.names]].sum(axis=0)
    return out


def viterbi(field: Field, runs: list[list[str]]) -> np.ndarray:
    """Best labels of runs of the same length, all at once; a plain word stands before and after each."""
    scores = emissions(field, runs)
    follow = np.where(ALLOWED, field.follow, -1e9)
    best, back = scores[:, 0] + follow[0], []
    for j in range(1, scores.shape[1]):
        way = best[:, :, None] + follow
        back.append(way.argmax(axis=1))
        best = way.max(axis=1) + scores[:, j]
    labels = [(best + follow[:, 0]).argmax(axis=1)]
    for step in reversed(back):
        labels.append(step[np.arange(len(runs)), labels[-1]])
    return np.stack(labels[::-1], axis=1)


def run_words(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words with a digit or @, as spans of the words."""
    out, end = [], 0
    for found in re.finditer(r"[0-9@]\S*", text):
        between = text[end : found.start()]
        start = found.start() - (len(between.rsplit(None, 1)[-1]) if between and not between[-1].isspace() else 0)
        if not out or not text[end:start].isspace():
            out.append([])
        out[-1].append((start, found.end()))
        end = found.end()
    return out


def labelled_runs(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[list[str], list[int]]]:
    """Training examples: words of each run with a label each, from the spans in a text."""
    out = []
    for words in run_words(text):
        labels = []
        for a, b in words:
            hit = next(((k, s) for k, s, e in spans if s < b and a < e), None)
            labels.append(0 if hit is None else 1 + 2 * hit[0] + (hit[1] < a))
        out.append(([text[a:b] for a, b in words], labels))
    return out


def side_by_side(examples: list[tuple[list[str], list[int]]], seed: int) -> list[tuple[list[str], list[int]]]:
    """Runs joined in pairs: patterns can't label data that touches, but the field should know it."""
    held = [e for e in examples if any(e[1])]
    order = np.random.default_rng(seed).permutation(len(held))
    return [(held[a][0] + held[b][0], held[a][1] + held[b][1]) for a, b in zip(order[:-1], order[1:], strict=True)]


def train_field(examples: list[tuple[list[str], list[int]]], rounds: int = 150, rate: float = 0.2, decay: float = 1e-3) -> Field:
    """Maximise the likelihood of the labels by gradient ascent with a step size for each weight."""
    names = {f: i for i, f in enumerate(dict.fromkeys(f for words, _ in examples for own in features(words) for f in own))}
    alike = pd.Series([("\0".join(map(repr, features(w))), tuple(y)) for w, y in examples]).value_counts()
    first = {("\0".join(map(repr, features(w))), tuple(y)): (w, y) for w, y in examples}
    groups: dict[int, list] = {}
    for key, times in alike.items():
        words, labels = first[key]
        groups.setdefault(len(words), []).append(([[names[f] for f in own] for own in features(words)], labels, times))
    field = Field(names, np.zeros((len(names), LABELS)), np.zeros((LABELS, LABELS)))
    squares = [np.full_like(field.emit, 1e-8), np.full_like(field.follow, 1e-8)]
    packed = []
    for length, rows in groups.items():
        at = [(i, j, f) for i, (own, _, _) in enumerate(rows) for j in range(length) for f in own[j]]
        packed.append((np.array(at).T, np.array([y for _, y, _ in rows]), np.array([t for *_, t in rows], float)))
    total = sum(times.sum() for *_, times in packed)
    for _ in range(rounds):
        slope = [-decay * field.emit, -decay * field.follow]
        follow = np.where(ALLOWED, field.follow, -1e9)
        for (i, j, f), gold, times in packed:
            n, length = gold.shape
            scores = np.zeros((n, length, LABELS))
            np.add.at(scores, (i, j), field.emit[f])
            ahead, behind = [scores[:, 0] + follow[0]], [np.tile(follow[:, 0], (n, 1))]
            for k in range(1, length):
                ahead.append(np.logaddexp.reduce(ahead[-1][:, :, None] + follow, axis=1) + scores[:, k])
                behind.append(np.logaddexp.reduce(follow + (scores[:, length - k] + behind[-1])[:, None], axis=2))
            behind = behind[::-1]
            whole = np.logaddexp.reduce(ahead[-1] + follow[:, 0], axis=1)
            share = times / total
            miss = -np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - whole[:, None, None])
            miss[np.arange(n)[:, None], np.arange(length), gold] += 1
            np.add.at(slope[0], f, (miss * share[:, None, None])[i, j])
            for k in range(length + 1):
                a = gold[:, k - 1] if k else np.zeros(n, int)
                b = gold[:, k] if k < length else np.zeros(n, int)
                np.add.at(slope[1], (a, b), share)
                if 0 < k < length:
                    pair = ahead[k - 1][:, :, None] + follow + (scores[:, k] + behind[k])[:, None] - whole[:, None, None]
                    slope[1] -= (np.exp(pair) * share[:, None, None]).sum(axis=0)
                else:
                    edge = np.exp((scores[:, 0] + behind[0] + follow[0] if not k else ahead[-1] + follow[:, 0]) - whole[:, None])
                    slope[1][(0, slice(None)) if not k else (slice(None), 0)] -= (edge * share[:, None]).sum(axis=0)
        for weights, s, g in zip((field.emit, field.follow), squares, slope, strict=True):
            s += g * g
            weights += rate * g / np.sqrt(s)
    return field


def field_spans(field: Field, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Spans that the field finds in each text and that pass the check of their kind."""
    waiting: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    for i, text in enumerate(texts):
        for words in run_words(text):
            waiting.setdefault(len(words), []).append((i, words))
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for runs in waiting.values():
        for labels, (i, words) in zip(viterbi(field, [[texts[i][a:b] for a, b in words] for i, words in runs]), runs, strict=True):
            begins = [j for j, label in enumerate(labels) if label % 2]
            for j in begins:
                last = j
                while last + 1 < len(labels) and labels[last + 1] == labels[j] + 1:
                    last += 1
                kind = int(labels[j]) // 2
                start, end = words[j][0], words[last][1]
                found = PATTERNS[KINDS[kind]].search(texts[i], start, end) if kind else None  # no address escapes the pattern
                if found and passes(KINDS[kind], found[0]):
                    out[i].append((kind, *found.span()))
    return out


def find_personal_data(docs: DataFrame, labelled: DataFrame | None = None, sample: int = 4000, seed: int = 5) -> DataFrame:
    """Find personal data in ``docs`` (doc_id, text).

    ``labelled`` (text, spans array<struct<kind,start,end>>) trains the random
    field.  Without it, pattern matches in a seeded sample of at most ``sample``
    documents that hold a digit or @ are the labels.

    Returns for each row: doc_id, n_email, n_ip, n_card and n_phone (pattern
    matches), base_sha256 (of the pattern matches), spans (those and the added
    ones, each as kind:start:end in code points) and n_added.  A null text
    counts as empty and has no spans.  An added span never overlaps a pattern
    match.  Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    if labelled is None:
        chosen = docs.select("doc_id", "text").filter(F.col("text").rlike("[0-9@]")).orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(sample)
        examples = chosen.select("text")
    else:
        examples = labelled.select("text", "spans")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            runs = [run for r in rows for run in labelled_runs(r["text"] or "", pattern_spans(r["text"] or "") if "spans" not in r else [
                (KINDS.index(s["kind"]), s["start"], s["end"]) for s in r["spans"] or []])]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in runs], pa.list_(pa.string())), pa.array([y for _, y in runs], pa.list_(pa.int32()))], ["words", "labels"])

    learned = examples.mapInArrow(label, "words array<string>, labels array<int>").filter(F.size("words") <= 12).toPandas()
    examples = sorted((list(w), [int(k) for k in y]) for w, y in zip(learned["words"], learned["labels"], strict=True))
    trained = train_field(examples + side_by_side(examples, seed)) if examples else Field({}, np.zeros((0, LABELS)), np.zeros((LABELS, LABELS)))
    saved = spark.sparkContext.broadcast(tuple(trained))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = Field(*saved.value)
        show = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)
        for batch in batches:
            texts = batch["text"].fill_null("").to_pylist()
            base = [pattern_spans(text) for text in texts]
            extra = [[s for s in more if not any(s[1] < e and b < s[2] for _, b, e in own)] for more, own in zip(field_spans(field, texts), base, strict=True)]
            counts = [pa.array([sum(s[0] == k for s in own) for own in base], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], *counts, pa.array([hashlib.sha256(show(own).encode()).hexdigest() for own in base]),
                pa.array([show(sorted(own + more)) for own, more in zip(base, extra, strict=True)]), pa.array([len(more) for more in extra], pa.int64())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])

    counts = ", ".join(f"n_{k} long" for k in KINDS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, {counts}, base_sha256 string, spans string, n_added long")
