"""Periodic runs against a plain search for every period."""

from random import Random

import pyarrow as pa
import pytest

from booksmith.llm import jobs
from booksmith.llm.batches import text_blocks
from booksmith.llm.periods import RunLimits, collapse_runs, find_runs

RUNS = "runs array<struct<start:bigint,length:bigint,period:bigint>>"


def plain_runs(words, limits):
    """Tries every period at every place."""
    found = []
    for period in range(1, len(words) // limits.periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            run = words[start:start + length]
            shorter = any(run[p:] == run[:-p] for p in range(1, period))
            if end > start and length >= max(limits.words, limits.periods * period) and not shorter:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


@pytest.mark.parametrize("limits", [RunLimits(), RunLimits(2, 2), RunLimits(5, 3), RunLimits(12, 5)])
def test_runs_equal_a_plain_search(limits):
    random = Random(3)
    texts = []
    for _ in range(400):
        letters, words = "abcdefgh"[:random.randint(1, 5)], []
        for _ in range(random.randint(0, 6)):
            part = random.choices(letters, k=random.randint(1, 7)) * 8
            words += part[:random.randint(1, len(part))]
        texts.append(words)
    found = []
    for data, rows in text_blocks(pa.array([" ".join(t) for t in texts]), 3000):
        _, _, firsts, runs = find_runs(data, rows, limits)
        for first, last in zip(firsts[:-1], firsts[1:], strict=True):
            found.append([(s - first, length, period) for s, length, period in runs if first <= s < last])
    assert found == [plain_runs(t, limits) for t in texts]


def test_odd_texts_and_clashing_columns(spark):
    long = "la di da " * 30_000
    texts = [None, "", " \n\t ", "one", "a\ta\na a  a a", "a a a a a", "é é é é é é é", long, "same same", "same same", "x y " * 5 + "x y z"]
    docs = spark.createDataFrame([(i, t, "mine", "theirs") for i, t in enumerate(texts)], "doc_id long, text string, runs string, found string")
    found = {r["doc_id"]: r["f"] for r in docs.select("doc_id", "runs", collapse_runs("text").alias("f")).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 90_000, 3)] if text == long else plain_runs(words, RunLimits())
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert (found[i]["text"], found[i]["n_words"]) == (collapsed(words, runs), len(words))


def test_summary_names_the_longest_run_and_empty_tables_give_none(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b b b b b b"), (2, "nothing here"), (2, "nothing here"), (None, None)], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in jobs.summarise_runs(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 6, 1, 6000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[None]["runs_sha256"] == rows[2]["runs_sha256"] != rows[1]["runs_sha256"]
    assert jobs.summarise_runs(docs).count() == 4
    assert jobs.summarise_runs(docs.where("false")).collect() == []
