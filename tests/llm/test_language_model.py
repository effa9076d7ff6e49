"""Text probabilities against a plain context tree, and against word frequencies on held-out texts."""

import math
from collections import Counter, defaultdict

import pytest

from rollbook.llm.language_model import score_texts
from rollbook.llm.queries import text_probabilities
from tests.llm.support import WORD, table_rows
from tests.support import data_dir


def normal(text):
    return b" ".join((text or "").encode().lower().split()) + b"\n"


def plain_scores(training, texts, depth):
    """log10 probabilities from a context tree that is built node by node."""
    counts = defaultdict(lambda: [0, 0])

    def choices(data):
        data = b"\n" * depth + data
        for i in range(depth, len(data)):
            for bit in range(8):
                yield data[i - depth : i], (1 << bit) + (data[i] >> (8 - bit)), data[i] >> (7 - bit) & 1

    for text in training:
        for context, prefix, bit in choices(normal(text)):
            for size in range(depth + 1):
                counts[context[depth - size :], prefix][bit] += 1
    children = defaultdict(list)
    for context, prefix in counts:
        if context:
            children[context[1:], prefix].append((context, prefix))

    def own(node):
        zeros, ones = counts[node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)

    weighted = {}
    for node in sorted(counts, key=lambda n: -len(n[0])):
        if len(node[0]) == depth:
            weighted[node] = own(node)
        else:
            below = sum(weighted[child] for child in children[node])
            top = max(own(node), below)
            weighted[node] = top + math.log(math.exp(own(node) - top) + math.exp(below - top)) - math.log(2)

    def one(context, prefix, size=0):
        node = (context[depth - size :], prefix)
        zeros, ones = counts[node]
        estimate = (ones + 0.5) / (zeros + ones + 1)
        if size == depth or (context[depth - size - 1 :], prefix) not in weighted:
            return estimate
        share = math.exp(own(node) - math.log(2) - weighted[node])
        return share * estimate + (1 - share) * one(context, prefix, size + 1)

    return [sum(math.log10(one(c, p) if bit else 1 - one(c, p)) for c, p, bit in choices(normal(text))) for text in texts]


def base_scores(training, texts):
    def tokens(text):
        return [w.encode().lower() for w in WORD.findall(text or "")] + [None]

    counts = Counter(t for text in training for t in tokens(text))
    total = sum(counts.values())
    return total, [(len(tokens(text)), sum(counts[t] > 0 for t in tokens(text)),
                    sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens(text))) for text in texts]


TEXTS = ["The cat sat on the mat.", "the  CAT\tsat", None, "", " \n ", "Ünïcode ÉTÉ 漢字", "a", "the cat sat on the mat. " * 40, "zebra quartz",
         "The cat sat on the mat."]


@pytest.mark.parametrize("frequent,depth", [(100_000, 3), (20, 3), (1, 2)])
def test_scores_agree_with_a_plain_context_tree(spark, frequent, depth):
    ids = list(range(len(TEXTS) - 1)) + [0]
    frame = spark.createDataFrame(list(zip(TEXTS, ids, ["x"] * len(ids), strict=True)), "text string, doc_id long, score string")
    got = sorted(score_texts(frame, "doc_id % 4 != 1", depth=depth, frequent_keys=frequent).collect(), key=lambda r: r["id"])
    order = sorted(range(len(ids)), key=lambda i: ids[i])
    training = [t for t, i in zip(TEXTS, ids, strict=True) if i % 4 != 1]
    total, base = base_scores(training, [TEXTS[i] for i in order])
    plain = plain_scores(training, [TEXTS[i] for i in order], depth)
    assert [r["id"] for r in got] == [ids[i] for i in order]
    for r, expected, score, i in zip(got, base, plain, order, strict=True):
        assert (r["train_tokens"], r["n_tokens"], r["n_known"]) == (total, *expected[:2])
        assert r["base_score"] == pytest.approx(expected[2], rel=1e-5)
        assert r["score"] == pytest.approx(score, rel=1e-5)
        assert r["bits_per_byte"] == pytest.approx(-score * math.log2(10) / len(normal(TEXTS[i])), rel=1e-5)


def test_empty_table_and_no_training_texts(spark):
    frame = spark.createDataFrame([("ab", 1), (None, None)], "text string, doc_id long")
    assert score_texts(frame.limit(0), "true").collect() == []
    got = {r["id"]: (r["score"], r["n_known"]) for r in score_texts(frame, "false").collect()}
    assert got == {1: (pytest.approx(3 * math.log10(1 / 256)), 0), None: (pytest.approx(math.log10(1 / 256)), 0)}


def test_held_out_documents_are_more_probable_than_by_word_frequencies(spark):
    got = text_probabilities(spark, data_dir("sf0.01")).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, in table_rows("documents", "doc_id"))
    held_out = [r for r in got if r["held_out"]]
    assert 60 < len(held_out) < 140
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
