"""Corpus jobs on small made-up tables against plain Python versions."""

import hashlib
import re
import zlib
from random import Random

import pytest
import xxhash

from booksmith.llm import jobs

BENCHMARK = [("b1", " ".join(f"q{i}" for i in range(14))), ("b2", "Short one, here"), ("b3", None), ("b4", ""), ("b5", " ".join(["same"] * 12)), ("b1", "q1 again")]
# Made-up addresses, numbers and cards for the test; none belongs to anyone.
PERSONAL = ["write to a.b+c@mail.example.org.", "x@y", "10.0.0.255 and 10.0.0.256", "1.2.3.4.5", "card 4111 1111 1111 1111!", "4111-1111-1111-1112", "+49 (30) 1234-5678", "+1 2", "é@a.b ü@c.d.e"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def documents():
    random = Random(9)
    texts = [None, "", " \t\n", "one", "Two words", "x" * 30_000, "SHORT ONE HERE", "same " * 40]
    for _ in range(60):
        parts = [" ".join(random.choices(["q1", "q2", "Word", "other,", "é", "same"], k=random.randint(1, 9))) for _ in range(3)]
        parts += random.sample(PERSONAL, 2) + ([BENCHMARK[0][1][random.randint(0, 9):]] if random.random() < 0.4 else [])
        texts.append(random.choice([" ", "\n", "  "]).join(random.sample(parts, len(parts))))
    return [(i * 3, t) for i, t in enumerate(texts + texts[-5:])]


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_simhash_fingerprints(spark, folder, documents):
    found = {r.doc_id: r.fingerprint for r in jobs.group_near_duplicates(spark, folder).collect()}
    for doc_id, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
        assert found[doc_id] == f"{bits:016x}"


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_values(spark, folder, documents):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    found = {r.doc_id: r for r in jobs.find_personal_data(spark, folder).collect()}
    total = 0
    for doc_id, text in documents:
        spans = [(m.start(), k, m.end(), name) for k, (name, (pattern, valid)) in enumerate(kinds.items()) for m in re.finditer(pattern, text or "") if valid(m[0])]
        total += len(spans)
        assert [found[doc_id][f"n_{name}"] for name in kinds] == [sum(s[3] == name for s in spans) for name in kinds]
        assert found[doc_id].base_sha256 == digest(",".join(f"{name}:{start}:{end}" for start, _, end, name in sorted(spans)))
    assert total > 40


def test_benchmark_windows(spark, folder, documents):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = {}
    for item, text in BENCHMARK:
        item_words = words(text)
        for i in range(max(1, len(item_words) - 9) if item_words else 0):
            windows.setdefault(tuple(item_words[i:i + 10]), set()).add(item)
    found = {r.doc_id: r for r in jobs.find_benchmark_passages(spark, folder).collect()}
    for doc_id, text in documents:
        own, hit, items = words(text), set(), set()
        for window, of in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= of
        row = found[doc_id]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (len(own), len(hit), len(items), bool(hit))
        assert row.items_sha256 == digest(",".join(sorted(items)))
    assert sum(r.contaminated for r in found.values()) > 10


def test_learned_scores_keep_folds_and_thresholds(spark, folder, documents, tmp_path):
    rows = [(i, "fine words stand here in order" if i % 2 else "$$$ !!! BUY 111 $$$ !!!") for i in range(200)] + [(900, None), (901, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, i % 2, 1 - i % 2) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for job, least in ((jobs.score_quality, 0.7), (jobs.score_toxicity, 0.3)):
        found = job(spark, str(tmp_path)).collect()
        assert len(found) == len(rows)
        for r in found:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
            assert 0 <= r.score <= 1 and r.predicted == int(r.score >= least)
