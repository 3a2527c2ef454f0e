"""Stretches of text that repeat themselves: the same words again and again at a fixed distance.

Short periods are found by comparing the words with themselves at every lag.
Longer ones are found at scales that double: in a run, the smallest hash of a
window comes back one period later, so equal minimizers a window apart are seeds
that are then extended word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evidentia.llm.words import MULTIPLIER, hashed_words, joined_words, mix, text_slices

#: A run has at least so many words and periods.  Seeds at every scale rely on both.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Periods below this are found by direct comparison; it is twice LEAST_WORDS.
FIRST_WINDOW = 48


def agreement(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The widest span around ``at`` in which every word equals the one ``lag`` words on."""
    ends = []
    for here, there in ((words[at : len(words) - lag], words[at + lag :]), (words[:at][::-1], words[lag : at + lag][::-1])):
        done, step = 0, 64
        while done < len(here):
            differ = here[done : done + step] != there[done : done + step]
            if differ.any():
                done += int(differ.argmax())
                break
            done, step = min(done + step, len(here)), step * 2
        ends.append(done)
    return at - ends[1], at + ends[0]


def repeats_inside(words: np.ndarray, start: int, lag: int) -> bool:
    """Whether the ``lag`` words from ``start`` are a shorter block written several times."""
    rest, factors = lag, []
    for f in range(2, int(lag**0.5) + 1):
        if rest % f == 0:
            factors.append(f)
            while rest % f == 0:
                rest //= f
    factors += [rest] if rest > 1 else []
    return any((words[start : start + lag] == words[start + lag // f : start + lag // f + lag]).all() for f in factors)


def window_minimizers(rank: np.ndarray, window: int) -> np.ndarray:
    """Places with the smallest ``rank`` of any ``window`` neighbouring places, the leftmost of equal ones.

    Only the high bits of a rank count; the largest rank marks a place that is never chosen.
    """
    bits = np.uint64(len(rank).bit_length())
    chosen = (rank >> bits << bits) | np.arange(len(rank), dtype=np.uint64)
    never, width = np.uint64(2**64 - 1) >> bits, 1
    while width < window:
        step = min(width, window - width)
        chosen = np.minimum(chosen[:-step], chosen[step:])
        width += step
    chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])] if len(chosen) else chosen
    return (chosen[chosen >> bits != never] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs in texts of hashed ``words``; text i has those from ``first[i]`` to ``first[i + 1]``.

    Returns rows of start (place in ``words``), end and period, sorted.  A run is
    as long as its smallest period lasts, and has at least LEAST_WORDS words and
    LEAST_PERIODS periods.
    """
    counts = np.diff(first)
    text = np.insert(np.repeat(np.arange(len(counts)), counts), first[1:], np.arange(len(counts)))
    ends = mix(np.arange(len(counts), dtype=np.uint64) ^ np.uint64(MULTIPLIER))  # a word of its own after each text
    line = np.insert(words, first[1:], ends)
    was = np.arange(len(line))  # short texts leave the line as the scale grows
    runs: dict[tuple[int, int], int] = {}  # period and start to end, as places in the first line

    def keep(low: int, high: int, lag: int) -> None:
        """Take the run in which words from ``low`` to ``high`` equal those ``lag`` words on."""
        if high - low + lag >= max(LEAST_WORDS, LEAST_PERIODS * lag) and not repeats_inside(line, low, lag):
            runs[lag, int(was[low])] = int(was[high - 1 + lag]) + 1

    for lag in range(1, min(FIRST_WINDOW, int(counts.max(initial=0)) // LEAST_PERIODS + 1)):
        same = np.flatnonzero(line[lag:] == line[:-lag])
        least = max(LEAST_WORDS, LEAST_PERIODS * lag) - lag
        if len(same) >= least:
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(same) > 1) + 1, [len(same)]])
            for i in np.flatnonzero(np.diff(cuts) >= least):
                keep(int(same[cuts[i]]), int(same[cuts[i + 1] - 1]) + 1, lag)

    def joined(grams: np.ndarray, more: np.ndarray, by: int) -> np.ndarray:
        """Hash of each run of words together with that of the run ``by`` places on."""
        return mix(grams * np.uint64(MULTIPLIER) + np.concatenate([more[by:], np.arange(min(by, len(more)), dtype=np.uint64)]))

    eight = line
    for by in (1, 2, 4):
        eight = joined(eight, eight, by)
    window, grams = FIRST_WINDOW, joined(joined(eight, eight, 8), eight, 16)
    while (long := counts[text[was]] >= LEAST_PERIODS * window).any():
        line, grams, was, size = line[long], grams[long], was[long], window // 2
        # Inside runs of much shorter periods every gram is repeated nearby, which seeds nothing new.
        short = np.array([(start, end, lag) for (lag, start), end in runs.items() if 4 * lag <= window and end - start >= size + lag], np.int64).reshape(-1, 3)
        start, end, lag = short[counts[text[short[:, 0]]] >= LEAST_PERIODS * window].T
        begin, hidden = np.searchsorted(was, start), np.zeros(len(line) + 1, np.int64)
        np.add.at(hidden, begin + lag, 1)
        np.add.at(hidden, begin + end - start - size + 1, -1)
        at = window_minimizers(np.where(np.cumsum(hidden[:-1]) > 0, np.uint64(2**64 - 1), grams), window)
        at = at[np.argsort(grams[at], kind="stable")]
        seeds, step = [], 1
        while (near := (grams[at[step:]] == grams[at[:-step]]) & (at[step:] - at[:-step] < 2 * window)).any():
            pair = np.flatnonzero(near & (at[step:] - at[:-step] >= window))
            seeds += zip(at[pair].tolist(), (at[pair + step] - at[pair]).tolist(), strict=True)
            step += 1
        reached: dict[int, int] = {}
        for place, apart in sorted(seeds):
            if place >= reached.get(apart, 0):
                low, reached[apart] = agreement(line, place, apart)
                keep(low, reached[apart], apart)
        grams, window = joined(grams, grams, size), window * 2
    found = np.array(sorted((start, end, lag) for (lag, start), end in runs.items()), np.int64).reshape(-1, 3)
    return found - np.stack([text[found[:, 0]]] * 2 + [np.zeros(len(found), np.int64)], axis=1)


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Find what repeats itself in ``docs`` (doc_id, text), and keep one period of each run.

    Words stand between ASCII white space and count as written.  A run is a
    stretch of words with a smallest period, as long as that period lasts, with
    at least ``least_words`` words (24 or more) and ``least_periods`` periods (3
    or more).  Texts of any length are searched whole, for periods of any length.

    Returns for each row: doc_id, runs (array of start, length and period in
    words, sorted by start, then period) and text: its words joined by one
    space, without those that a run holds after its first period.  Null and
    empty texts have no runs and become empty.  Repeated rows stay rows of their
    own, and doc_id may be null.  Other columns are not read.
    """
    if least_words < LEAST_WORDS or least_periods < LEAST_PERIODS:
        raise ValueError(f"a run has at least {LEAST_WORDS} words and {LEAST_PERIODS} periods")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                words = hashed_words(part["text"], lower=False)
                runs = find_runs(words.hashes, words.first)
                length = runs[:, 1] - runs[:, 0]
                start, end, period = runs[(length >= least_words) & (length >= least_periods * runs[:, 2])].T
                steps = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(steps, start + period, 1)
                np.add.at(steps, end, -1)
                kept = np.cumsum(steps[:-1]) == 0
                data, at = joined_words(words, kept)
                edges = at[np.concatenate([[0], np.cumsum(kept)])[words.first]]  # of the texts
                filled = np.diff(edges) > 0
                text = np.delete(data, edges[1:][filled] - 1)
                offsets = edges - np.concatenate([[0], np.cumsum(filled)])
                texts = pa.Array.from_buffers(pa.string(), part.num_rows, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(text)])
                of = np.searchsorted(words.first, start, "right") - 1
                found = pa.StructArray.from_arrays([pa.array(start - words.first[of]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.first).astype(np.int32)), found)
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, texts], ["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, runs array<struct<start long, length long, period long>>, text string")
