"""Aligned tokens against a plain version that encodes whole texts and compares all tokens of a group.

All texts are made up for the test.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = [
    None, "", " ", "word", "Two words", "Two words", "a  b", "  two   spaces before ", "\n x", "a \n b\t c", "a b 　c", "  x  y",
    "▁x", "a ▁ b", "a▁ b", "café café", "中文 字 中文字", "\U0001F600 \U0001F600\U0001F600", "<|endoftext|> and </s> <s>x", "nul\0l \x85 x",
    "don't won't 's", "1234567 890", "naïve façade", "word " * 3000, "ab" * 4000, "  x  y", "́x ́y", "…x … y"]


def expected(rows: list[tuple]) -> list[tuple]:
    a_model, b_model = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_model.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    as_a = lambda i: bytes(letters[c] for c in a_model.id_to_token(i))
    as_b = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    found, held = [], Counter()
    for key, text in rows:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        whole = (" " + text).encode() if text else b""
        if b"".join(map(as_a, a)) != whole or b"".join(map(as_b, b)) != whole:
            a = b = []
        groups, left, right, at_a, at_b = [], [], [], 0, 0
        b_left = list(b)
        for i in a:
            left.append(i)
            at_a += len(as_a(i))
            while at_b < at_a and b_left:
                right.append(b_left.pop(0))
                at_b += len(as_b(right[-1]))
            if at_a == at_b:
                groups.append((left, right))
                left, right = [], []
        links = [(x, y) for left, right in groups for x in left for y in right]
        held.update(set(links))
        found.append((key, a, b, groups, links))
    best = {}
    for (x, _), n in held.items():
        best[x] = max(n, best.get(x, 0))
    out = []
    for key, a, b, groups, links in found:
        text = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        out.append((key, len(a), len(b), len(groups), len(links), sum(held[x] == best[x[0]] for x in links), sum(held[x] for x in links),
                    hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return out


def test_alignment_matches_plain_python(spark, monkeypatch):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeiou strnl", k=rng.randint(2, 9))) for _ in range(300)]
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(150)]
    rows = [(None if i % 50 == 7 else i // 2, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "doc_id bigint, text string, run int, links string").repartition(5)
    got = [tuple(r) for r in token_alignment.align(docs, BYTES, PIECES).collect()]
    order = lambda row: tuple((x is not None, x) for x in row)
    assert sorted(got, key=order) == sorted(expected(rows), key=order)


def test_small_runs_of_texts_give_the_same_measures():
    import pyarrow as pa
    pair = token_alignment.token_pair(BYTES, PIECES)
    whole = token_alignment.align_run(pair, pa.array(TEXTS))
    for i, text in enumerate(TEXTS):
        alone = token_alignment.align_run(pair, pa.array([text], pa.string()))
        assert [alone[m][0] for m in token_alignment.MEASURES] == [whole[m][i] for m in token_alignment.MEASURES]
        assert alone["groups_sha256"][0] == whole["groups_sha256"][i]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_text(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [tuple(r) for r in token_alignment.align(docs, BYTES, PIECES).collect()] == [(i, 0, 0, 0, 0, 0, 0, "") for i, _ in rows]


def test_tasks_follow_the_number_of_runs(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "RUNS_PER_TASK", 1)
    runs = 3 * spark.sparkContext.defaultParallelism
    docs = spark.range(runs, numPartitions=runs).selectExpr("id AS doc_id", "concat('some words ', id) AS text")
    aligned = token_alignment.align(docs, BYTES, PIECES)
    assert aligned.rdd.getNumPartitions() == runs and aligned.count() == runs
