"""Document quality: a linear-chain conditional random field labels every line good or bad."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCUMENTS = 4000
TRAINING_CHARS = 20_000_000
ACCEPT = 0.3
BATCH_LINES = 20_000
BAD, GOOD = 0, 1
UPPER, LOWER, DIGIT, SPACE, STOP, MARK, SYMBOL, OTHER = range(8)


@lru_cache(maxsize=1)
def char_classes() -> np.ndarray:
    """The class of each character of the basic plane, by its Unicode category."""
    by_category = {"Lu": UPPER, "Lt": UPPER, "Ll": LOWER, "Lo": LOWER, "Lm": LOWER, "Mn": LOWER, "Mc": LOWER, "Nd": DIGIT, "Zs": SPACE}
    classes = np.full(0x10000, OTHER, np.uint8)
    for code in range(0x10000):
        category = unicodedata.category(chr(code))
        classes[code] = by_category.get(category, MARK if category[0] == "P" else SYMBOL if category[0] == "S" else OTHER)
    classes[[ord(c) for c in ".,;:?'\"-"]] = STOP
    classes[[9, 10, 13]] = SPACE
    return classes


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line that has text, and the lines' lengths.

    The features are shares of character classes and of repeated words, the mean length of a word,
    and how the line ends, each also for the line before and the line after.
    """
    lines = [line for line in text.split("\n") if line.strip()]
    if not lines:
        return np.zeros((0, N_FEATURES), np.float32), np.zeros(0, np.float32)
    lengths = np.array([len(line) for line in lines])
    starts = np.cumsum(lengths) - lengths
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = char_classes()[np.minimum(codes, 0xFFFF)]
    shares = np.stack([np.add.reduceat(classes == c, starts, dtype=np.int64) for c in range(8)], axis=1) / lengths[:, None]
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words]) + 1e-9
    distinct = np.array([len(set(w)) for w in words]) / n_words
    own = np.column_stack(
        [
            shares * [1, 1, 4, 4, 4, 4, 4, 4],
            np.where(n_words > 4, 1 - distinct, 0),
            np.minimum(lengths / n_words, 40) / 10,
            np.log1p(lengths) / 5,
            [line.rstrip()[-1] in ".?!…" for line in lines],
            [line.lstrip()[0].isupper() for line in lines],
        ]
    )
    none = np.zeros((1, own.shape[1]))
    edge = np.zeros((len(lines), 2))
    edge[0, 0] = edge[-1, 1] = 1
    around = [np.concatenate([none, own[:-1]]), np.concatenate([own[1:], none])]
    return np.column_stack([own, *around, edge, np.ones(len(lines))]).astype(np.float32), lengths.astype(np.float32)


N_OWN = 13
N_FEATURES = 3 * N_OWN + 3


def marginals(unary: np.ndarray, pairwise: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many documents at once.

    ``unary`` has the scores of both labels for each line, ``pairwise`` those of neighbouring
    labels, ``ends`` where each document's lines end.  Returns the probability of each line's
    labels, and the expected number of each pair of neighbouring labels.
    """
    starts = np.concatenate([[0], ends[:-1]])
    order = np.argsort(starts - ends, kind="stable")
    starts, sizes = starts[order], (ends - starts)[order]
    forward, backward = np.empty_like(unary), np.zeros_like(unary)
    trans = np.exp(pairwise)
    local = np.exp(unary - unary.max(axis=1, keepdims=True))
    steps = [int(np.searchsorted(-sizes, -k, side="left")) for k in range(int(sizes[0]) if len(sizes) else 0)]
    for k, n in enumerate(steps):
        at = starts[:n] + k
        row = local[at] if k == 0 else local[at] * (forward[at - 1] @ trans)
        forward[at] = row / row.sum(axis=1, keepdims=True)
    backward[ends - 1] = 1
    for k in range(len(steps) - 1, 0, -1):
        at = starts[: steps[k]] + k
        row = (local[at] * backward[at]) @ trans.T
        backward[at - 1] = row / row.sum(axis=1, keepdims=True)
    labels = forward * backward
    labels /= labels.sum(axis=1, keepdims=True)
    inner = np.ones(len(unary), bool)
    inner[starts] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] * trans * (local[at] * backward[at])[:, None, :]
    return labels, (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


def fit(features: np.ndarray, labels: np.ndarray, ends: np.ndarray, steps: int = 300, rate: float = 0.05) -> dict[str, np.ndarray]:
    """Weights that make the labelled lines likely, by gradient ascent with momentum and a small penalty."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    mean[-1], scale[-1] = 0, 1
    x = (features - mean) / scale
    truth = np.eye(2)[labels]
    inner = np.ones(len(labels), bool)
    inner[np.concatenate([[0], ends[:-1]])] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[at - 1], labels[at]), 1)
    theta = np.zeros((x.shape[1] + 2, 2))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        found, pairs = marginals(x @ theta[:-2], theta[-2:], ends)
        gradient = np.concatenate([x.T @ (truth - found), seen - pairs]) / len(x) - 1e-4 * theta
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return {"mean": mean, "scale": scale, "unary": theta[:-2], "pairwise": theta[-2:]}


def train(documents: DataFrame, labels: DataFrame) -> dict[str, np.ndarray]:
    """Fit the line model on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 good, 0 bad); each line takes its document's label.
    The sample is the same for the same documents: up to 4,000 of them by the hash of their id,
    and of those each that fits into what is left of 20 million characters.  Without labels of both kinds every
    document scores alike.
    """
    chosen = labels.filter("label is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    rows = rows.filter(F.coalesce(F.length("text"), F.lit(0)) <= TRAINING_CHARS)
    features, truth, ends, chars, all_labels, blank = [], [], [], 0, [], []
    for row in rows.orderBy(F.xxhash64("doc_id"), "doc_id").toLocalIterator():
        size = len(row.text or "")
        if chars + size > TRAINING_CHARS:
            continue
        chars += size
        found, _ = line_features(row.text or "")
        all_labels.append(int(row.label))
        if not len(found):
            blank.append(int(row.label))
        else:
            features.append(found)
            truth.append(np.full(len(found), int(row.label)))
            ends.append(len(found))
    # Few texts are empty, so what all documents tell counts as one more of them.
    share = float(np.mean(all_labels)) if all_labels else 0.5
    empty = {"empty": np.array((sum(blank) + share) / (len(blank) + 1))}
    if not features:
        return fit(np.zeros((2, N_FEATURES)), np.array([BAD, GOOD]), np.array([1, 2]), steps=1) | empty
    return fit(np.concatenate(features).astype(float), np.concatenate(truth), np.cumsum(ends)) | empty


def quality_of(texts: list[str], model: dict[str, np.ndarray]) -> np.ndarray:
    """Each text's chance to be good: its lines' marginals, weighted by their lengths; for one without text, the chance of such texts."""
    scores, found, held = np.full(len(texts), float(model["empty"])), [], 0

    def settle() -> None:
        features, lengths = (np.concatenate([f[k] for f in found]) for k in (1, 2))
        sizes = np.array([len(f[2]) for f in found])
        ends = np.cumsum(sizes)
        good = marginals(((features - model["mean"]) / model["scale"]) @ model["unary"], model["pairwise"], ends)[0][:, GOOD]
        starts = ends - sizes
        scores[[f[0] for f in found]] = np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts)
        found.clear()

    for i, text in enumerate(texts):
        features, lengths = line_features(text)
        if len(features):
            found.append((i, features, lengths))
            held += len(features)
        if found and (held >= BATCH_LINES or i == len(texts) - 1):
            settle()
            held = 0
    if found:
        settle()
    return scores


def score(text: Column, model: dict[str, np.ndarray]) -> Column:
    """Quality of a whole text from 0 to 1; null, empty and blank texts score as labelled ones of that kind do."""

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(quality_of([t.as_py() or "" for t in texts], model), pa.float64())

    return score_texts(text)
