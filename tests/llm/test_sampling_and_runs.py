"""Importance resampling and periodic runs against plain Python versions; all texts are made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from evidentia.llm.importance import SpanCrc, importance_sample
from evidentia.llm.periodic_runs import collapse_runs

KIND = "doc_id long, text string, rank string, weight string, bucket string, n string"


def documents(spark, rows):
    """Extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "x", "x", "x") for i, t in rows], KIND).repartition(3)


def test_crc_of_spans():
    pick = np.random.default_rng(3)
    data = pick.integers(0, 256, 5000).astype(np.uint8)
    starts = pick.integers(0, 4000, 400)
    ends = starts + pick.integers(1, 1000, 400)
    want = [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
    for reach, at_once in ((4, 50), (7, 1 << 20), (256, 900)):
        assert SpanCrc(reach)(data, starts, ends, at_once).tolist() == want


def plain_sample(rows, target, percent, longest, buckets, least):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = [features(t) for _, t in rows]
    source, aim = Counter(b for _, f in found for b in f), Counter(b for t in target for b in features(t)[1])
    s, t = sum(source.values()), sum(aim.values())
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (s + buckets) / ((source[b] + 1) * (t + buckets))))
    out = []
    for (i, _), (n, f) in zip(rows, found, strict=True):
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        out.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n])
    able = sorted((r for r in out if r[4] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    ranks = {id(r): k + 1 for k, r in enumerate(able[: len(able) * percent // 100])}
    return sorted(((*r[:4], ranks.get(id(r))) for r in out), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_sample(spark, longest):
    pick = random.Random(longest)
    word = lambda: pick.choice(["Stone", "river", "lamp", "törn", "漢字", "x9", "quiet"]) + pick.choice(["", "s", "A"])
    text = lambda n: "".join(word() + pick.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    rows = [(i, text(pick.randrange(60))) for i in range(150)]
    rows += [(150, None), (151, ""), (152, "--"), (None, text(30)), rows[3], rows[3], (153, "y" * 3000 + " z"), (154, text(4000))]
    target = [text(20) + " lamp lamp" for _ in range(5)] + [None]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance_sample(documents(spark, rows), table, 30, longest, 50, 5)
    assert sorted(map(tuple, got.collect()), key=str) == plain_sample(rows, target, 30, longest, 50, 5)


def test_importance_sample_of_nothing(spark):
    none = documents(spark, [(1, "a")]).filter("false")
    assert importance_sample(none, none, 10).count() == 0
    assert importance_sample(documents(spark, [(1, "a b")]), none, 100, least_words=1).collect()[0]["rank"] == 1


def plain_runs(words):
    """Every lag from every place, and only runs without a shorter period."""
    found = []
    for lag in range(1, len(words) // 3 + 1):
        i = 0
        while i + lag < len(words):
            j = i
            while j + lag < len(words) and words[j] == words[j + lag]:
                j += 1
            if j - i + lag >= max(24, 3 * lag) and not any(
                    lag % d == 0 and all(words[k] == words[k + d] for k in range(i, j + lag - d)) for d in range(1, lag)):
                found.append((i, j - i + lag, lag))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_periodic_runs(spark):
    pick = random.Random(4)
    texts = [None, "", " \n", "one", "Hey hey " * 30, "x" * 100_000, " ".join(["the same line\n"] * 3000)]
    for _ in range(80):
        words = []
        for _ in range(pick.randrange(1, 5)):
            block = [pick.choice("abé") if pick.random() < 0.5 else f"w{pick.randrange(40)}" for _ in range(pick.choice([1, 3, 20, 47, 48, 50, 95, 97, 200]))]
            words += (block * pick.randrange(1, 6))[: pick.randrange(1, 700)]
        texts.append(pick.choice(["", "\t"]) + " \n".join(words))
    rows = [*enumerate(texts), (None, texts[-1]), (5, texts[4]), (5, texts[4])]
    got = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["text"]) for r in collapse_runs(documents(spark, [r for r in rows if r[0] is not None])).collect())
    want = []
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if i != 6 else [(0, 9000, 3)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        want.append((i, runs, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert got == sorted(w for w in want if w[0] is not None)
    assert collapse_runs(documents(spark, rows[-3:-2])).collect()[0]["text"] == want[-3][2]
    assert collapse_runs(documents(spark, rows).filter("false")).count() == 0
    assert [len(r["runs"]) for r in collapse_runs(documents(spark, [(1, "a b " * 12)]), least_periods=13).collect()] == [0]
