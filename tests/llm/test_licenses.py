"""License notices: the join finds exactly the blocks that a plain comparison of all blocks with all notices finds."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from binledger.llm import licenses
from binledger.llm.notices import NOTICES

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_matches(text: str | None, notices) -> set:
    """(label, first word of the block, share of the notice's word pairs)."""
    words = re.findall(WORD, (text or "").lower())
    found = set()
    for label, notice in notices:
        own = re.findall(WORD, notice.lower())
        pairs, stride = set(zip(own, own[1:], strict=False)), licenses.SHORTEST
        while stride < len(own):
            stride *= 2
        for start in range(0, len(words), stride):
            # A block holds the pairs that start in it.
            shared = len(pairs & set(zip(words[start : start + 2 * stride], words[start + 1 : start + 2 * stride + 1], strict=False))) / len(pairs)
            if shared >= licenses.LEAST_SHARED:
                found.add((label, start, round(shared, 9)))
    return found


def scanned(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r.matches for r in licenses.scan(docs).collect()}


def test_equals_a_comparison_of_all_blocks(spark):
    rng = random.Random(5)
    texts = [None, "", "license", "the MIT License " * 3000]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 4)):
            notice = rng.choice(NOTICES)[1].split()
            words += rng.choices(["the", "license", "software", "of", "under", "a", "red"], k=rng.randint(0, 40))
            words += [w for w in notice if rng.random() > rng.choice([0, 0.02, 0.1])] * rng.choice([1, 1, 2])
        texts.append(" ".join(words))
    got = {i: {(m.label, m.first_word, round(m.shared, 9)) for m in found} for i, found in scanned(spark, texts).items()}
    want = {i: plain_matches(t, NOTICES) for i, t in enumerate(texts)}
    assert got == want
    assert sum(map(len, want.values())) > 100


@pytest.mark.parametrize("label, notice", NOTICES)
def test_every_notice_is_found_inside_other_text(spark, label, notice):
    text = "word " * 37 + notice.upper().replace(" ", "\n# ") + " word" * 50
    assert label in {m.label for m in scanned(spark, [text])[0]}


def test_scattered_words_are_no_notice(spark):
    texts = ["The MIT team released its measurements under a new license", "Permission to enter is granted free of charge to any person with a copy of the ticket"]
    assert not any(scanned(spark, texts).values())


def test_no_python_code_runs(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string").withColumn("row", F.lit(1))
    plan = licenses.scan(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
