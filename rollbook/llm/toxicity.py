"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents carry labels, so the tokens' labels are derived first: in a toxic document, those
tokens are marked that have a word or a word beginning which toxic documents hold far more often than
others. The field is fitted on these tokens. Forward-backward marginals then give each token's
probability. Their squares are summed over a document, so that the faint doubts about many tokens of
a long text count for nothing; from the sum, a logistic curve gives the document's score.

The field has two states, so its forward and backward passes are products of 2 x 2 matrices, taken
over all tokens of many documents at once. The matrix of a document's first token does not depend on
the state before it, which keeps documents apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.stored import bound_batches
from rollbook.llm.words import WHITE_SPACE, Words, find_words, run_hashes, text_groups

#: The field is fitted on about so many labelled documents, drawn by their hash ...
TRAINING_DOCUMENTS = 2500
#: ... with so many characters of each. Longer texts give so many windows from all over them.
TRAINING_CHARACTERS = 6_000
WINDOWS = 12
SEPARATORS = WHITE_SPACE + b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: A token's features are its whole word and its first bytes.
BEGINNINGS = (4, 5, 6)
FEATURE_BITS = 20
#: A feature marks tokens if it is so many times as frequent in toxic documents as in others.
LEAST_RATIO = 8.0
ROUNDS, STEP, SHRINKAGE = 30, 0.5, 1e-3
SPAN_PROBABILITY = 0.5
SPANS = "array<struct<start:int,end:int,probability:double>>"


@dataclass
class ToxicityModel:
    """Feature weights for the toxic state, log weights of state changes, and the document curve."""

    weights: np.ndarray
    changes: np.ndarray
    curve: np.ndarray


def token_features(words: Words) -> np.ndarray:
    """Hashed features, a row for each token; a short word has its whole self for longer beginnings."""
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] = folded[97:123]
    values = (folded[words.data] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    columns = [words.hashes] + [run_hashes(values, words.starts, np.minimum(words.starts + n, words.ends)) for n in BEGINNINGS]
    return (np.stack(columns, axis=1) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def running_products(matrices: np.ndarray) -> np.ndarray:
    """For each place, the product of all 2 x 2 matrices up to it, scaled to a largest entry of 1.

    Neighbours are multiplied first, then the half as many products in the same way. `matrices` has
    the shape (2, 2, n).
    """
    n = matrices.shape[2]
    if n < 2:
        return matrices

    def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        product = a[:, 0, None] * b[None, 0] + a[:, 1, None] * b[None, 1]
        return product / product.max(axis=(0, 1))

    pairs = running_products(times(matrices[:, :, 0 : n - 1 : 2], matrices[:, :, 1::2]))
    out = np.empty_like(matrices)
    out[:, :, 0] = matrices[:, :, 0] / matrices[:, :, 0].max()
    out[:, :, 1::2] = pairs
    out[:, :, 2::2] = times(pairs[:, :, : (n - 1) // 2], matrices[:, :, 2::2])
    return out


def marginals(scores: np.ndarray, first: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state for each token, and expected numbers of state changes.

    `scores` are the tokens' log weights for the toxic state; `first` says where documents begin.
    """
    if not len(scores):
        return np.zeros(0), np.zeros((2, 2))
    steps = np.exp(changes)[:, :, None] * np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))])
    steps[:, :, first] = steps[:1, :, first]
    forward = running_products(steps)[0]
    after = running_products(steps.transpose(1, 0, 2)[:, :, :0:-1])
    backward = np.ones_like(forward)
    backward[:, :-1] = after.sum(axis=0)[:, ::-1]
    both = forward * backward
    inner = np.setdiff1d(np.arange(1, len(scores)), first)
    pairs = forward[:, None, inner - 1] * steps[:, :, inner] * backward[None, :, inner]
    return both[1] / both.sum(axis=0), (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)


@dataclass
class Sample:
    """Some labelled texts as numbers: features of their different words, and for each token its word and text."""

    features: np.ndarray
    word: np.ndarray
    document: np.ndarray
    first: np.ndarray
    toxic: np.ndarray


def labelled_samples(texts: list[str], labels: list[int]) -> list[Sample]:
    """The texts in groups of bounded size, which the fit goes through one by one."""
    samples = []
    for group in text_groups(iter([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string()), "toxic": pa.array(labels, pa.int64())})])):
        words = find_words(group.column("text"), separators=SEPARATORS)
        counts = np.diff(words.first)
        _, at, word = np.unique(words.hashes, return_index=True, return_inverse=True)
        features = token_features(Words(words.data, words.starts[at], words.ends[at], words.hashes[at], words.first))
        samples.append(Sample(
            features, word.astype(np.int32), np.repeat(np.arange(len(counts), dtype=np.int32), counts),
            words.first[:-1][counts > 0], np.array(group.column("toxic")) > 0))
    return samples


def telling_features(samples: list[Sample]) -> np.ndarray:
    """Which features toxic documents hold and others hardly do."""
    size = 1 << FEATURE_BITS
    bad, good = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for s in samples:
        word, document = np.divmod(np.unique(s.word.astype(np.int64) * len(s.toxic) + s.document), len(s.toxic))
        held = np.unique(document[:, None] * size + s.features[word])
        is_toxic = s.toxic[held // size]
        bad += np.bincount(held[is_toxic] % size, minlength=size)
        good += np.bincount(held[~is_toxic] % size, minlength=size)
    share = max(sum(s.toxic.sum() for s in samples) / max(sum(len(s.toxic) for s in samples), 1), 1e-9)
    both = np.maximum(bad + good, 1)
    rate = bad / both
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = bad * np.log(rate / share) + np.where(good > 0, good * np.log((1 - rate) / max(1 - share, 1e-9)), 0)
    ratio = (bad + 0.5) / (good + 0.5) * (1 - share) / share
    tested = max((both >= 4).sum(), 2)  # of so many features, about one passes by chance
    return (rate > share) & (evidence >= math.log(tested)) & (ratio >= LEAST_RATIO)


def document_curve(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the log of the summed evidence; without any, a score is below one half."""
    x = np.stack([np.ones(len(evidence)), np.log(evidence + 0.01)], axis=1)
    curve = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ curve))
        curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (toxic - p) - 0.1 * curve)
    slope = max(curve[1], 0.0)
    return np.array([min(curve[0], -0.1 - slope * math.log(0.01)), slope])


def fit_toxicity(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Fit the field and the document curve on labelled texts."""
    samples = labelled_samples(texts, labels)
    telling = telling_features(samples)
    marks = [s.toxic[s.document] & telling[s.features].any(axis=1)[s.word] for s in samples]
    seen = np.zeros((2, 2))
    for s, marked in zip(samples, marks, strict=True):
        inner = np.setdiff1d(np.arange(1, len(marked)), s.first)
        seen += np.bincount(2 * marked[inner - 1] + marked[inner], minlength=4).reshape(2, 2)
    weights, changes = np.zeros(1 << FEATURE_BITS), np.log((seen + [[1, 0.1]]) / (seen + [[1, 0.1]]).sum(axis=1, keepdims=True))
    model = ToxicityModel(weights, changes, np.zeros(2))
    sums = [np.full_like(weights, 1e-8), np.full_like(changes, 1e-8)]
    for _ in range(ROUNDS if any(marked.any() for marked in marks) else 0):
        slopes = [-SHRINKAGE * weights, seen.copy()]
        for s, marked in zip(samples, marks, strict=True):
            chance, pairs = marginals(weights[s.features].sum(axis=1)[s.word], s.first, changes)
            missing = np.repeat(np.bincount(s.word, marked - chance, len(s.features)), s.features.shape[1])
            slopes[0] += np.bincount(s.features.ravel(), missing, len(weights))
            slopes[1] -= pairs
        for values, slope, total in zip((weights, changes), slopes, sums, strict=True):
            total += slope**2
            values += STEP * slope / np.sqrt(total)
    evidence = [np.zeros(0)]
    for s in samples:
        chance, _ = marginals(weights[s.features].sum(axis=1)[s.word], s.first, changes)
        evidence.append(np.bincount(s.document, chance**2, len(s.toxic)))
    model.curve = document_curve(np.concatenate(evidence), np.array(labels, bool))
    return model


def _evidence(model: ToxicityModel, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's probability and document, and each document's summed evidence."""
    counts = np.diff(words.first)
    chance, _ = marginals(model.weights[token_features(words)].sum(axis=1), words.first[:-1][counts > 0], model.changes)
    document = np.repeat(np.arange(len(counts)), counts)
    return chance, document, np.bincount(document, chance**2, len(counts))


def _weigh(model: ToxicityModel):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            evidence = _evidence(model, find_words(group.column("text"), separators=SEPARATORS))[2]
            yield pa.RecordBatch.from_arrays([group.column("toxic"), pa.array(evidence, pa.float64())], ["toxic", "evidence"])

    return weigh


def _score(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            words = find_words(group.column("text"), separators=SEPARATORS)
            chance, document, evidence = _evidence(model, words)
            found = np.flatnonzero(chance >= SPAN_PROBABILITY)
            characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            text_starts = np.cumsum([0, *(len((t.as_py() or "").encode()) for t in group.column("text"))])
            spans: list[list[dict]] = [[] for _ in evidence]
            for i in found:
                begin = characters[text_starts[document[i]]]
                spans[document[i]].append({
                    "start": int(characters[words.starts[i]] - begin), "end": int(characters[words.ends[i]] - begin),
                    "probability": float(chance[i]),
                })
            yield pa.RecordBatch.from_arrays([
                group.column("id"),
                pa.array(1 / (1 + np.exp(-(model.curve[0] + model.curve[1] * np.log(evidence + 0.01))))),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))),
            ], ["id", "score", "spans"])

    return score


def _excerpt(text: Column) -> Column:
    """A text of up to TRAINING_CHARACTERS characters, or whole words in windows from all over a longer one."""
    size = TRAINING_CHARACTERS // WINDOWS

    def window(i: Column) -> Column:
        room = F.length(text) / WINDOWS - size
        at = (i * F.length(text) / WINDOWS + room * F.pmod(F.xxhash64(F.length(text), i), F.lit(1000)) / 1000).cast("int")
        return F.regexp_replace(F.substring(text, at + 1, F.lit(size)), r"^\S+\s|\s\S+$", "")

    windows = F.transform(F.sequence(F.lit(0), F.lit(WINDOWS - 1)), window)
    return F.when(F.length(text) <= TRAINING_CHARACTERS, text).otherwise(F.concat_ws(" ", windows))


def learn_toxicity(
    documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model on a sample of the documents that have a label.

    The sample has about TRAINING_DOCUMENTS documents of any length and up to TRAINING_CHARACTERS
    characters of each, so the fit takes the same time for any corpus. The document curve is fitted on
    the sampled documents' whole texts. Labels that are null, and ids with both labels, are
    left out. Without labels of both kinds, every document gets the same score.
    """
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).groupBy(
        F.col(id_column).cast("long").alias("id")
    ).agg(F.min(label_column).alias("label"), F.max(label_column).alias("most")).where("label = most").select("id", "label")
    share = min(1.0, TRAINING_DOCUMENTS / max(known.count(), 1))
    drawn = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sample = texts.where("text is not null").join(drawn, "id").select(
        "id", "text", (F.col("label") > 0).alias("toxic"), (F.length("text") > TRAINING_CHARACTERS).alias("is_long"))
    rows = sample.select("id", _excerpt(F.col("text")).alias("text"), "toxic", "is_long").limit(
        2 * TRAINING_DOCUMENTS).collect()  # repeated ids give further rows
    rows.sort(key=lambda r: (r["id"], r["text"]))
    model = fit_toxicity([r["text"] for r in rows], [int(r["toxic"]) for r in rows])
    if any(r["is_long"] for r in rows):
        bound_batches(documents.sparkSession)
        weighed = sample.select("toxic", "text").mapInArrow(_weigh(model), "toxic boolean, evidence double").limit(
            2 * TRAINING_DOCUMENTS).collect()
        weighed.sort()
        model.curve = document_curve(np.array([r["evidence"] for r in weighed]), np.array([r["toxic"] for r in weighed]))
    return model


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """`id`, `score` (0 to 1) and toxic `spans` of every row's whole text.

    A span has the characters from `start` to before `end`. A null or empty text has no spans and the
    score of a text without toxic tokens. Rows with the same id are scored each on its own.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_score(model), f"id long, score double, spans {SPANS}")
