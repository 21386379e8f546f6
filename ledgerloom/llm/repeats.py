"""Periodic runs: stretches of a text that say the same words over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A run repeats its period at least so often, and has at least so many words.
LEAST_REPEATS = 4
LEAST_WORDS = 6

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())])


def surviving_segments(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Segments in which every word is frequent enough to be part of a run.

    Every word of a run occurs in it at least four times.  So a word that is rarer than that in its
    segment ends every run, and splits the segment.  The parts are split again until nothing changes.
    """
    segments = [(0, len(words))]
    while segments:
        start, end = segments.pop()
        if end - start < LEAST_WORDS:
            continue
        _, number, count = np.unique(words[start:end], return_inverse=True, return_counts=True)
        rare = np.flatnonzero(count[number] < LEAST_REPEATS)
        if not len(rare):
            yield start, end
            continue
        edges = np.concatenate([[-1], rare, [end - start]])
        long = np.flatnonzero(np.diff(edges) > LEAST_WORDS)
        segments += [(start + int(edges[i]) + 1, start + int(edges[i + 1])) for i in long]


def first_difference(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two sequences have in common from their start."""
    n, at, step = min(len(a), len(b)), 0, 16
    while at < n:
        differ = np.flatnonzero(a[at : min(at + step, n)] != b[at : min(at + step, n)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 4
    return n


def runs_in(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a segment as (start, length, period), found by comparing words one lag apart.

    A run of period q holds three multiples of q in a row whose words are equal to those q later.
    Only there is the stretch followed to both ends.
    """
    n, found, known = len(words), [], set()
    run_at = np.full(n, -1)
    for lag in range(1, n // LEAST_REPEATS + 1):
        marks = words[::lag]
        same = marks[1:] == marks[:-1]
        places = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * lag
        at = 0
        while at < len(places):
            first, inside = int(places[at]), run_at[places[at]]
            run_start, length, period = found[inside] if inside >= 0 else (0, 0, 1)
            if lag % period == 0 and first + lag < run_start + length:
                end = run_start + length  # inside a run whose period divides the lag, the stretch is that run
            else:
                start = first - first_difference(words[:first][::-1], words[lag : first + lag][::-1])
                end = first + lag + first_difference(words[first + lag :], words[first:])
                if end - start >= max(LEAST_WORDS, LEAST_REPEATS * lag) and (start, end) not in known:
                    known.add((start, end))
                    run_at[start:end] = len(found)
                    found.append((start, end - start, lag))
            at = max(at + 1, int(np.searchsorted(places, end - lag)))
    return found


def find_in(text: str | None) -> dict:
    words = (text or "").encode().split()  # of bytes: at white space of ASCII only
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = sorted((start + s, length, period) for start, end in surviving_segments(ids) for s, length, period in runs_in(ids[start:end]))
    runs.sort(key=lambda r: (r[0], r[2]))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return {"n_words": len(ids), "runs": [{"start": s, "length": n, "period": q} for s, n, q in runs], "collapsed": b" ".join(words).decode()}


@F.arrow_udf(FOUND)
def _find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])
    for batch in texts:
        yield pa.array([find_in(t.as_py()) for t in batch], kind)


def find_runs(text: Column) -> Column:
    """The periodic runs of a text, and the text with each run cut to its first period.

    Words are what white space of ASCII separates.  A run is a stretch in which words one period
    apart are equal, of at least four periods and six words, that no neighbouring word extends; its
    period is the smallest that fits.  Returns ``n_words``, ``runs`` (``start`` as a word number
    from 0, ``length`` and ``period`` in words; by start, then period) and ``collapsed`` (the words
    that stay, joined by one space).  A word stays unless some run holds it after its first period.

    A null, empty or blank text has no words and no runs.  Texts of any length are searched whole;
    each row is judged by itself, so repeated rows and empty tables need no rule.
    """
    return _find(text)
