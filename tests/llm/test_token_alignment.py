"""Token alignment against a plain pass over both token lists, and its fragments cut anywhere."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rollbook.llm.byte_pair import byte_characters, vocabulary_path
from rollbook.llm.queries import aligned_tokens
from rollbook.llm.stored import stored
from rollbook.llm.token_alignment import (
    Tokens, align_tokens, close, compose, fragment, piece_vocabulary_path, vocabularies, weigh_links,
)
from tests.llm.support import table_rows
from tests.support import data_dir


@pytest.fixture(scope="module")
def encoders():
    """Functions that give each vocabulary's (id, bytes) for a text."""
    a, b = Tokenizer.from_file(vocabulary_path()), SentencePieceProcessor(model_file=piece_vocabulary_path())
    a.encode_special_tokens = True
    back = {c: n for n, c in byte_characters().items()}

    def byte_level(text):
        return [(i, bytes(back[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]

    def pieces(text):
        names = [(i, b.id_to_piece(i)) for i in b.encode(text)]
        return [(i, bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode()) for i, n in names]

    return byte_level, pieces


def plain_alignment(text, encoders):
    """Groups as text, and the linked pairs, by walking along both token lists."""
    a, b = (encode(text or "") for encode in encoders)
    whole = (" " + (text or "")).encode()
    if not text or b"".join(w for _, w in a) != whole or b"".join(w for _, w in b) != whole:
        return 0, 0, [], []
    groups, links, i, j, end_a, end_b, own = [], [], 0, 0, len(a[0][1]), len(b[0][1]), ([a[0][0]], [b[0][0]])
    while True:
        links.append((a[i][0], b[j][0]))
        step_a, step_b = end_a <= end_b, end_b <= end_a
        if step_a and step_b:
            groups.append("|".join(",".join(map(str, side)) for side in own))
            own = ([], [])
            if end_a == len(whole):
                return len(a), len(b), groups, links
        if step_a:
            i += 1
            end_a += len(a[i][1])
            own[0].append(a[i][0])
        if step_b:
            j += 1
            end_b += len(b[j][1])
            own[1].append(b[j][0])


# Made-up texts with marks of special tokens, signs that a vocabulary lacks, and odd white space.
ODD_TEXTS = [
    None, "", " ", "  a  b ", "<|endoftext|> </s> <s>", "a▁b", "tab\tnew\r\n\nline ", "naïve façade 漢字かな 😀👩‍👩‍👧", "x" * 900,
    "12345 6.7 don't we'll", "\x00\x1c\x85", "word " * 3000, "no-spaces,but;signs." * 900, "漢字" * 4000,
]


def test_alignment_and_links_agree_with_a_plain_pass(spark, encoders):
    rows = [*ODD_TEXTS, *(t for _, t in table_rows("documents", "doc_id", "text")[:120]), "word " * 3000]
    frame = spark.createDataFrame([(t, i, "x") for i, t in enumerate(rows)], "text string, doc_id long, links string")
    aligned = stored(align_tokens(frame, vocabulary_path(), piece_vocabulary_path(), range_characters=1000)
                     .withColumn("row", F.monotonically_increasing_id()), "aligned")
    expected = {i: plain_alignment(t, encoders) for i, t in enumerate(rows)}
    got = aligned.collect()
    assert sorted(r["id"] for r in got) == list(range(len(rows)))
    for r in got:
        n_a, n_b, groups, links = expected[r["id"]]
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (n_a, n_b, len(groups)), r["id"]
        assert r["groups"] == ";".join(groups)
        assert {divmod(x, 1 << 32): n for x, n in zip(r["links"], r["times"], strict=True)} == Counter(links)
    held = Counter(pair for *_, links in expected.values() for pair in set(links))
    most: dict = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    for frequent in (100_000, 40):  # with few frequent links, the others are joined by shuffles
        weighed = {r["row"]: r for r in weigh_links(aligned, frequent).collect()}
        for r in got:
            links = expected[r["id"]][3]
            if links:
                own = weighed[r["row"]]
                assert own["n_links"] == len(links)
                assert own["count_sum"] == sum(held[pair] for pair in links)
                assert own["n_best"] == sum(held[pair] == most[pair[0]] for pair in links)
            else:
                assert r["row"] not in weighed


def test_fragments_compose_in_any_order():
    own = vocabularies(vocabulary_path(), piece_vocabulary_path())
    draw = random.Random(3)
    for _ in range(300):
        size = draw.randint(1, 40)
        ends = [np.array(sorted({*draw.sample(range(1, size + 1), draw.randint(1, size)), size})) for _ in range(2)]
        tokens = Tokens([np.array([draw.randrange(99) for _ in e]) for e in ends], ends)
        cuts = [sorted(draw.randint(0, size) for _ in range(4)) for _ in range(2)]
        parts = []
        for begin_a, end_a, begin_b, end_b in zip([0, *cuts[0]], [*cuts[0], size], [0, *cuts[1]], [*cuts[1], size], strict=True):
            a, b = tokens.part(begin_a, end_a), tokens.part(begin_b, end_b)
            parts.append(fragment(Tokens([a.ids[0], b.ids[1]], [a.ends[0], b.ends[1]]), own))
        while len(parts) > 1:
            i = draw.randrange(len(parts) - 1)
            parts[i : i + 2] = [compose(parts[i], parts[i + 1], own)]
        groups, n_groups, links = close(parts[0].head, own)
        expected = close(tokens, own)
        assert ";".join(filter(None, [groups, parts[0].groups])) == expected[0]
        assert n_groups + parts[0].n_groups == expected[1]
        assert sorted([*links, *parts[0].links]) == sorted(expected[2])


def test_report_has_a_row_for_each_document(spark):
    got = aligned_tokens(spark, data_dir("sf0.001")).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(i for i, in table_rows("documents", "doc_id", scale="sf0.001"))
    assert all(r["n_links"] == r["n_a"] + r["n_b"] - r["n_groups"] for r in got)
