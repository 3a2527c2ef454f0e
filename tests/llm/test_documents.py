"""Operators on documents against plain Python versions, on rows made up here.

Texts, numbers and addresses below are invented for these tests.
"""

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from evidentia.llm.decontamination import build_index, find_leaks, retrieve
from evidentia.llm.exact_dedup import exact_duplicates
from evidentia.llm.language_model import load_pieces, score_texts
from evidentia.llm.mixing import fit_budget, mix_sources, source_targets
from evidentia.llm.ngram_join import SIDE, choose_bands, near_duplicates
from evidentia.llm.personal_data import find_personal_data
from evidentia.llm.queries import fold, word_count
from evidentia.llm.token_files import pack, read_token_files, unpack, write_token_files
from evidentia.llm.toxicity import score_toxicity, train_toxicity
from evidentia.llm.words import PUNCTUATION, hashed_words

KIND = "doc_id long, text string, source string, key string, size string, n string, hash string, score string"
SPACE = r"[\x20\x09-\x0D]+"


def sentence(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(["stone", "river", "Lamp", "quiet", "market", "window", "sugar", "törn"]) + pick.choice("abcdefgh") + pick.choice("uvwxyz")
                    for _ in range(n))


def documents(spark, texts):
    """Extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, ["b", "a", None][i % 3], "x", "x", "x", "x", "x") for i, t in enumerate(texts)], KIND).repartition(3)


@pytest.fixture(scope="module")
def texts():
    base = [sentence(i, 60) for i in range(12)]
    near = [t.replace(t.split()[30], "changed") for t in base[:6]]
    return [*base, *near, base[0], base[0].replace(" ", "\n\t"), None, "", " ", "one", "one", "x" * 5000, sentence(99, 20_000), base[3]]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_duplicates(spark, texts):
    plain = {i: re.sub(SPACE, " ", t or "") for i, t in enumerate(texts)}
    for settings in ({}, {"bits_per_row": 1, "probes": 1}):
        got = by_id(exact_duplicates(documents(spark, texts), **settings))
        assert len(got) == len(texts)
        for i, row in got.items():
            same = [j for j in plain if plain[j] == plain[i]]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (min(same), len(same), i == min(same))
            assert row["text_sha256"] == hashlib.sha256(plain[i].encode()).hexdigest()


def brute_links(texts, n=5):
    sets = []
    for t in texts:
        w = words(lower(t))
        sets.append({tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set())
    return [[j for j, b in enumerate(sets) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]


def test_near_duplicates(spark, texts):
    got, links = by_id(near_duplicates(documents(spark, texts))), brute_links(texts)
    for i, linked in enumerate(links):
        reach, new = {i}, {i}
        while new:
            new = {k for j in new for k in links[j]} - reach
            reach |= new
        assert (got[i]["n_links"], got[i]["class_id"]) == (len(linked), min(reach))


def test_near_duplicates_without_ids(spark):
    a, b = sentence(5, 100), f"{sentence(5, 100)} changed"
    docs = spark.createDataFrame([(None, a), (2, b), (None, a), (None, sentence(6, 60))], "doc_id long, text string")
    got = sorted(((r["doc_id"], r["n_links"], r["class_id"]) for r in near_duplicates(docs).collect()), key=str)
    assert got == [(2, 2, 2), (None, 0, None), (None, 2, 2), (None, 2, 2)]


def test_exact_duplicates_keep_one_row_of_each_group(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (4, "a"), (None, "b"), (None, "b"), (None, "c")], "doc_id long, text string")
    got = [(r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(None, 3, 4, False), (3, 3, 4, True), (3, 3, 4, False), (4, 3, 4, False),
                                           (None, None, 2, True), (None, None, 2, False), (None, None, 1, True)], key=str)


def test_near_duplicates_in_a_group_larger_than_a_square(spark):
    base = sentence(5, 200).split()
    texts = [" ".join([*base[:100], f"v{i}", *base[100:]]) for i in range(SIDE + 150)]
    got = near_duplicates(documents(spark, texts)).groupBy("class_id", "n_links").count().collect()
    assert [tuple(r) for r in got] == [(0, len(texts) - 1, len(texts))]


def test_bands_reach_the_recall():
    for similarity, recall in itertools.product((0.7, 0.8, 0.9), (0.9, 0.99)):
        bands, rows = choose_bands(similarity, recall, 128)
        assert bands * rows <= 128 and 1 - (1 - similarity**rows) ** bands >= recall


def test_mix(spark, texts):
    rows = mix_sources(documents(spark, texts), word_count()).collect()
    again = mix_sources(documents(spark, texts), word_count()).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again)) and len(rows) == len(texts)
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert all(r["size"] == len(words(texts[r["doc_id"]])) and r["taken"] <= 2 * r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own)


def test_targets_and_budget():
    import numpy as np

    assert source_targets([100, 100, 1000], [3, 1, 2], 1800, 2) == [200, 200, 1400]
    assert source_targets([0, 0], [3, 1], 0, 2) == [0, 0]
    for seed in range(20):
        pick = random.Random(seed)
        lengths = np.array(sorted(pick.sample(range(1, 40), 4)))
        counts, budget = np.array([pick.randrange(4) for _ in lengths]), pick.randrange(120)
        sums = {sum(a * b for a, b in zip(c, lengths.tolist())) for c in itertools.product(*(range(c + 1) for c in counts))}
        taken = fit_budget(lengths, counts, budget)
        assert (taken <= counts).all() and (taken * lengths).sum() <= budget
        near = max(s for s in sums if s <= budget)
        assert near - (taken * lengths).sum() <= lengths.max()


def test_personal_data(spark):
    card = "4539148803436467"
    samples = [f"write to jo.{i}@mail.example.org now, +1 (20{i % 10}) 555-01{i:02} or 10.0.{i}.7 or {card} today" for i in range(60)]
    touching = f"call +1 (202) 555-0177 {card} soon"
    odd = [None, "", "a" * 50_000 + "@", "1" * 20_000, "1.2.3.400 and 1.2.3.4.5", touching, "@ @@ a@b", "x@y.z@q.example"]
    got = by_id(find_personal_data(documents(spark, samples + odd)))
    assert [got[3][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [1, 1, 1, 1]
    row = got[len(samples) + odd.index(touching)]
    assert row["n_phone"] == 0 and set(row["spans"].split(",")) == {"phone:5:22", "card:23:39"}  # the pattern runs into the card number
    assert [got[len(samples) + i]["spans"] for i in (0, 1, 2, 3)] == [""] * 4
    assert got[len(samples) + 4]["spans"] == "ip:14:21"
    assert got[len(samples) + 7]["base_sha256"] == hashlib.sha256(b"email:0:5").hexdigest()


def plain_leaks(texts, items):
    """BM25 of every passage against every item; the best passage of each pair that overlaps enough."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    grams = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)}
    own = {i: split(t) for i, t in items}
    mean, step = sum(map(len, own.values())) / len(own), max(map(len, own.values()))
    df = Counter(w for t in own.values() for w in set(t))
    idf = {w: math.log1p((len(own) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
    score = lambda passage, item: sum(idf[w] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(item) / mean)) for w, n in Counter(item).items() if w in passage)
    found = {}
    for i, text in enumerate(texts):
        w = split(text)
        for start in range(0, max(len(w) - step, 1), step):
            passage = w[start : start + 2 * step]
            for item_id, t in items:
                s = score(set(passage), own[item_id])
                question, _, answer = (t or "").partition(". ")
                if own[item_id] and s >= 0.5 * score(set(own[item_id]), own[item_id]) and all(
                        len(grams(split(side)) & grams(passage)) >= least * len(grams(split(side))) for side, least in ((question, 0.8), (answer, 0.5))):
                    found[i, item_id] = max(found.get((i, item_id), 0), s)
    return found


def test_leaks(spark):
    items = [(i, f"{sentence(1000 + i, 25)}. {sentence(2000 + i, 8)}.") for i in range(40)] + [(40, None), (41, "")]
    hidden = re.sub("[a-z]", lambda m: m[0].upper(), items[7][1])
    texts = [sentence(i, 300) for i in range(20)] + [f"{sentence(50, 500)} {hidden} {sentence(51, 500)}", items[3][1], items[5][1].split(". ")[0], None, ""]
    table = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (20_000, 15):
        got = {(r["doc_id"], r["item_id"]): r["score"] for r in find_leaks(documents(spark, texts), table, items_at_once=at_once).collect()}
        assert got == pytest.approx(plain_leaks(texts, items)) and set(got) == {(20, 7), (21, 3)}
    assert find_leaks(documents(spark, texts), table.limit(0)).count() == 0


def test_search_holds_few_postings_of_frequent_words():
    """1,000 items share 20 words, and every passage of the text has these."""
    shared = " ".join(f"common{j}" for j in range(20))
    items = pd.DataFrame({"item_id": range(1000), "text": [f"{shared} own{i}" for i in range(1000)]})
    frequency = Counter(hashed_words(pa.array(items["text"]), PUNCTUATION).hashes.tolist())
    index = build_index(items, frequency, 1000, 21, 21, 0.5)
    text = pa.array([" ".join(items["text"])])
    tracemalloc.start()
    found = retrieve(index, text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert set(found["item"]) == set(range(1000)) and (found["question_overlap"] == 1).any()
    assert peak < 100 << 20
    parts = retrieve(index, text, at_once=1)
    assert parts.equals(found)


def test_toxicity_on_held_out_rows(spark):
    texts = [sentence(i, 40) + (" you Nitwit, " if i % 4 == 0 else " you there ") + sentence(-i, 10) for i in range(600)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)], "doc_id long, toxic int")
    got = by_id(score_toxicity(docs, train_toxicity(docs, labels)))
    assert all((got[i]["score"] >= 0.5) == (i % 4 == 0) for i in range(400, 600))
    assert got[600]["score"] == got[601]["score"] < 0.5
    assert by_id(score_toxicity(docs, train_toxicity(docs, labels.limit(0))))[0]["score"] < 0.5


def test_toxicity_learns_from_8000_documents(spark):
    """Only the last 1,500 documents in the order of the sample are toxic."""
    ids = [r[0] for r in spark.range(8000).orderBy(F.xxhash64(F.lit(3), "id")).collect()]
    toxic = set(ids[-1500:])
    docs = spark.createDataFrame([(i, "you nitwit" if i in toxic else "you there") for i in range(8000)] + [(8000, "you nitwit")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(8000)], "doc_id long, toxic int")
    assert by_id(score_toxicity(docs.filter("doc_id = 8000"), train_toxicity(docs, labels)))[8000]["score"] > 0.5


def test_token_files(spark, texts, scratch):
    import numpy as np
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    texts = [*texts, "It's <|endoftext|> É, don't.", "a.b.,c 12.5"]
    for by_word in (False, True):
        got, start = by_id(read_token_files(write_token_files(documents(spark, texts), f"{scratch}/{by_word}", path, 1, by_word))), 0
        for i, text in enumerate(texts):
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
            assert tuple(got[i])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
            start += len(ids)
    for bits in (1, 11, 16, 17, 32):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000)
        assert (unpack(pack(ids, bits), bits, 130, 333) == ids[130:463]).all()


def test_scores(spark, texts):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    learned = [i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 10]
    own = {i: [*words(lower(t)), None] for i, t in enumerate(texts)}
    counts = Counter(w for i in learned for w in own[i])
    n, v = sum(counts.values()), len(counts)
    results = [by_id(score_texts(documents(spark, texts), fold(10) == 0, pieces, share)) for share in (2.0**-21, 0.01)]
    for i in own:
        a, b = (r[i] for r in results)  # all words looked up, and most of them joined
        assert a["score"] == pytest.approx(b["score"]) and a["score"] < 0
        for r in (a, b):
            assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (i not in learned, len(own[i]), sum(counts[w] > 0 for w in own[i]), n)
            assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own[i]))


def test_empty_tables(spark, scratch):
    none = documents(spark, ["a"]).filter("false")
    path = os.environ["TOKENIZER_DIR"]
    results = [exact_duplicates(none), near_duplicates(none), mix_sources(none, word_count()), find_personal_data(none),
               read_token_files(write_token_files(none, f"{scratch}/empty", f"{path}/word_bpe_49k.json", 1)),
               score_texts(none, F.lit(False), load_pieces(f"{path}/piece_bpe_32k.model"))]
    assert [df.count() for df in results] == [0] * len(results)
