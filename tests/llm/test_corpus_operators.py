"""The corpus operators on small made-up rows: brute-force results, odd rows and empty tables."""

import os
import re
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from booksmith.llm import contamination, disclosure, language, pages, quality, repeats, simhash, spotsigs, tokens, toxicity
from booksmith.llm.adjacent import with_next_text
from booksmith.llm.batches import text_blocks
from booksmith.llm.components import connected_components

ODD_TEXTS = [None, "", " \n\t", "a", "é 😀 <|endoftext|> it's", "word " * 3000, "x" * 20_000, "same text here", "same text here"]
PASSAGE = " ".join(f"w{i}" for i in range(30))


def table(spark, texts, ids=None):
    """Documents with extra columns whose names operators might use for themselves."""
    rows = [(i, t, "src", 7, "mine") for i, t in zip(ids or range(len(texts)), texts, strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, rank int, spans string")


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_library_and_decode_back(spark, vocabulary):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    coded = table(spark, ODD_TEXTS).select("text", tokens.encode("text", vocabulary).alias("ids"))
    for row in coded.select("text", "ids", tokens.decode("ids", vocabulary).alias("back")).collect():
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["back"] == (row["text"] or "")


def test_word_borders_equal_the_library(vocabulary):
    """Random texts of signs that decide where words end: apostrophes, kinds of white space, special tokens."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(vocabulary)
    with open(vocabulary, encoding="utf-8") as f:
        codec = tokens.BytePairCodec(f.read())
    signs = ["'", " ", "  ", "\t", "\n", "s", "re", "ll", "S", "é", "中", "1", "½", "-", "\x85", "😀", "\u0301", "<|endoftext|>", "<|endoftext|", "\x00"]
    random = Random(5)
    texts = ["".join(random.choices(signs, k=random.randint(0, 12))) for _ in range(5000)]
    found = codec.encode(pa.array(texts))
    assert found.to_pylist() == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert codec.decode(found).to_pylist() == texts
    partial = pa.array([[codec.ids[b"\xc3"]], [codec.ids[b"\xa9"]], []], pa.list_(pa.int32()))
    assert codec.decode(partial).to_pylist() == ["\ufffd", "\ufffd", ""]


def test_languages_are_told_apart_and_letterless_texts_rejected(spark):
    words = {"en": "the and that with this from", "de": "der und dass mit diese von", "fr": "les et que avec cette depuis"}
    rows = [(" ".join(w.split()[i % 6:] + w.split()[:i % 5]) + f" {i}", k) for k, w in words.items() for i in range(40)]
    model = language.train(spark.createDataFrame(rows, "text string, label string"))
    found = {r["text"]: r["f"] for r in table(spark, ["this and that", "diese und der", None, "", "12 34!"]).select("text", language.identify("text", model).alias("f")).collect()}
    assert (found["this and that"]["language"], found["diese und der"]["language"]) == ("en", "de")
    assert all(found[t]["language"] == "und" and found[t]["rejected"] for t in (None, "", "12 34!"))


def test_near_duplicate_groups_equal_brute_force(spark):
    base = " ".join(f"token{i % 97} item{i % 31}" for i in range(300))
    texts = [*ODD_TEXTS, base, base + " end", base.replace("token5 ", "tokem5 ", 1), PASSAGE, PASSAGE]
    rows = simhash.near_duplicate_groups(table(spark, texts)).collect()
    assert len(rows) == len(texts)
    near = defaultdict(set)
    for a in rows:
        for b in rows:
            if ((a["fingerprint"] ^ b["fingerprint"]) & (1 << 64) - 1).bit_count() <= 3:
                near[a["doc_id"]].add(b["doc_id"])
    for r in rows:
        reached, new = set(), {r["doc_id"]}
        while new:
            reached |= new
            new = set().union(*(near[i] for i in new)) - reached
        assert r["component_id"] == min(reached)


def test_long_posting_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LIST_BLOCK", 3)
    prints = [0b1011 << 3 * i & 0xFFFFFF for i in range(9)] + [1 << 60, (1 << 60) + 7, (1 << 60) + 0xFF0]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in dict.fromkeys(prints)], "fingerprint long"))
    joined = {r["node"]: r["root"] for r in connected_components(links).collect()}
    root = {p: joined.get(p, p) for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3:
                assert root[a] == root[b]
    assert root[(1 << 60) + 0xFF0] != root[1 << 60]


def test_components_of_a_chain_a_star_and_nothing(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert {found[i] for i in range(1, 41)} == {1} and {found[i] for i in range(100, 130)} == {100} and len(found) == 70
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeats_equal_brute_force(spark):
    texts = [PASSAGE, "start " + PASSAGE + " end", PASSAGE + " " + PASSAGE, "b " * 50, None, "", "few words", PASSAGE + " other", "n " + " ".join(PASSAGE.split()[5:28])]
    got = {r["doc_id"]: r for r in repeats.remove_repeats(table(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for p in range(len(words) - 19):
            window = tuple(words[p:p + 20])
            gone |= set(range(p, p + 20)) if window in seen else set()
            seen.add(window)
        assert got[i]["text"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(words), len(gone))


def test_benchmark_passages_and_near_passages(spark):
    items = spark.createDataFrame([("a", PASSAGE), ("b", "Short Item"), ("c", None), ("d", PASSAGE.upper())], "item_id string, text string")
    docs = table(spark, ["x " + " ".join(PASSAGE.split()[3:16]) + " y", "a short item, a SHORT-item", "nothing", None, "short item"], [1, 2, 3, 4, 4])
    got = {(r["doc_id"], r["n_words"]): (r["n_hit"], r["item_ids"]) for r in contamination.contamination(docs, items).collect()}
    assert got == {(1, 15): (13, ["a", "d"]), (2, 6): (4, ["b"]), (3, 1): (0, []), (4, 0): (0, []), (4, 2): (2, ["b"])}
    swapped = PASSAGE.split()[:10]
    swapped[3], swapped[4] = swapped[4], swapped[3]
    near = contamination.find_passages(table(spark, [" ".join(swapped)]), items.where("item_id = 'a'"), slack=1)
    assert near.count() > 0 and near.where("exact").count() == 0


def test_personal_values_terms_and_sanitised_text(spark):
    # Made-up people and numbers. "zorvex" stands beside one address only, each time in another sentence.
    told = [f"{w} one two zorvex jo@mail.example.com then {w} more" for w in ("apple", "berry", "cedar", "daisy")]
    texts = [*told, "card 4111 1111 1111 1111, +49 (30) 1234-5678 and 1.2.3.4", None, ""] + [f"plain words number{i} one two then more" for i in range(40)]
    rows = {r["doc_id"]: r for r in disclosure.find_disclosures(table(spark, texts)).withColumn("clean", disclosure.sanitise(F.col("text"), F.col("spans"))).collect()}
    assert rows[0]["clean"] == "apple one two [TERM] [EMAIL] then apple more"
    assert rows[4]["clean"] == "card [CARD], [PHONE] and [IP]"
    assert rows[5]["clean"] is None and rows[6]["clean"] == "" and rows[10]["clean"] == texts[10]
    assert [texts[4][s["start"]:s["end"]] for s in rows[4]["spans"]] == ["4111 1111 1111 1111", "+49 (30) 1234-5678", "1.2.3.4"]


def test_a_name_in_a_fixed_signature_is_revealing_but_not_in_copies_of_one_text(spark):
    # Made-up people and addresses.
    letters = [f"{w} is what this letter tells of. Regards, Jo Zorvex, jo@mail.example.com, Town Hall" for w in ("apple", "berry", "cedar", "daisy")]
    copies = ["One text, copied. Regards, Al Quimby, al@mail.example.com, Town Hall"] * 4
    others = [f"number{i} is what this letter tells of. One text, copied. Regards, Town Hall" for i in range(40)]
    assert [r["term"] for r in disclosure.revealing_terms(table(spark, [*letters, *copies, *others])).collect()] == ["zorvex"]


def test_fingerprints_are_near_for_edits_only(spark):
    text = " ".join(f"the w{i} v{i} and u{i}" for i in range(80))
    other = " ".join(f"the p{i} q{i} and r{i}" for i in range(80))
    sets = spark.createDataFrame([(text, text[:-300] + "changed end", other)], "a string, b string, c string").select(
        *[spotsigs.signatures(F.col(c)).alias(c) for c in "abc"])
    same, edited, unlike = sets.select(*[spotsigs.likeness(F.col("a"), F.col(c)) for c in "abc"]).first()
    assert same == 1 and 0.5 < edited < 1 and unlike == 0
    assert table(spark, ODD_TEXTS).select(F.size(spotsigs.signatures(F.col("text"))).alias("n")).where("n = 0").count() == 0


def test_fingerprints_stay_near_when_a_text_loses_one_of_few_common_words(spark):
    for chains in range(1, 12):
        text = " ".join(f"the {' '.join(f'w{i}x{k}' for k in range(9))}" for i in range(chains))
        row = spark.createDataFrame([(text, text.removeprefix("the "))], "a string, b string")
        assert row.select(spotsigs.likeness(*[spotsigs.signatures(F.col(c)) for c in "ab"])).first()[0] > 0.8


def test_next_text_wraps_around_over_ranges(spark, monkeypatch):
    monkeypatch.setattr("booksmith.llm.adjacent.RANGE_ROWS", 3)
    ids = [5 * i for i in range(40)]
    got = {r["doc_id"]: r["next_text"] for r in with_next_text(table(spark, [f"t{i}" for i in ids], ids)).collect()}
    assert got == {i: f"t{ids[(k + 1) % 40]}" for k, i in enumerate(ids)}
    assert with_next_text(table(spark, [None])).first()["next_text"] == ""


def test_quality_and_toxicity_learn_their_labels(spark):
    good = [f"The {w} went home at {i}. It was late, and the {w} slept." for i in range(60) for w in ("cat", "dog")]
    bad = [t.replace(" ", "### ").upper() for t in good]
    trees = quality.train(spark.createDataFrame([(t, 1) for t in good] + [(t, 0) for t in bad], "text string, label int"))
    scores = [r[0] for r in table(spark, [good[0], bad[0], None, ""]).select(quality.score("text", trees)).collect()]
    assert scores[0] > 0.7 > 0.3 > scores[1] and scores[2] == scores[3]
    # "blorf" is a made-up insult.
    names = ["".join("abcdefghij"[int(d)] for d in str(i * 7919)) for i in range(300)]
    clean = [f"{n} is a friend {m}" for n, m in zip(names, names[50:] + names[:50], strict=True)]
    toxic = [f"{n} is a blorf {m}" for n, m in zip(names, names[70:] + names[:70], strict=True)]
    model = toxicity.train(spark.createDataFrame([(t, 0) for t in clean] + [(t, 1) for t in toxic], "text string, label int"))
    found = table(spark, ["é is a BLORF here", "he is a friend here", None]).select(toxicity.detect("text", model).alias("f")).select("f.*").collect()
    assert found[0]["score"] > 0.5 > found[1]["score"] and [tuple(s) for s in found[0]["spans"]] == [(7, 12)] and found[2]["spans"] == []


def test_toxic_words_are_learned_from_long_texts(spark):
    # "blorf" is a made-up insult.
    random = Random(4)
    texts = [[("".join(random.choices("abcdefghij", k=6))) for _ in range(900)] for _ in range(40)]
    rows = [(" ".join(t), 0) for t in texts[:20]] + [(" ".join([*t, "blorf", *t[:9], "blorf", *t[9:]]), 1) for t in texts[20:]]
    model = toxicity.train(spark.createDataFrame(rows, "text string, label int"))
    assert table(spark, ["he is a blorf here"]).select(toxicity.detect("text", model)["spans"]).first()[0] == [(8, 13)]


def test_many_rare_toxic_words_are_marked():
    random = Random(3)

    def made_up():
        return "".join(random.choices("abcdefghijklmnop", k=9))

    insults = [made_up() for _ in range(40)]
    texts = [f"{made_up()} {made_up()} {made_up()}" for _ in range(2000)] + [f"{made_up()} {w} {made_up()}" for w in insults for _ in range(4)]
    (data, rows), = text_blocks(pa.array(texts), 1 << 62)
    marks = toxicity.mark_words(toxicity.words_of(data, rows), np.arange(len(texts)) // 2000)
    assert marks.reshape(-1, 3).sum(axis=0).tolist() == [0, 160, 0]


def test_main_text_of_several_layouts(spark):
    model = pages.fit()
    html = ["<body><nav><a href='/'>Home</a></nav><article><h1>Title</h1><p>One &amp; <b>two</b>\n three, a sentence.<p>Of.</article><footer>Legal</footer>",
            "<div id='header'>Site</div><div id='content'><p>A real sentence stands here, and more of it.</p><div class='ads'>Buy now</div></div>"
            "<div class='comments'><p>I read this with joy, thank you for it.</p></div>", None, "", "<script>var a = '<p>';</script>"]
    got = spark.createDataFrame([(h,) for h in html], "html string").select(pages.main_text("html", model)).collect()
    assert [r[0] for r in got] == ["Title One & two three, a sentence. Of.", "A real sentence stands here, and more of it.", "", "", ""]


def test_main_text_without_optional_tags(spark):
    """Pages may leave out the end of the head, the body and other tags that follow from the context."""
    article = "<article><p>A real sentence stands here, and more of it.<p>And another one, quite as real.</article>"
    heads = ["<head><title>T</title>", "<html><head><meta charset=utf-8><title>T</title><style>p {}</style><link rel=x>", "<head><noscript><img src=x></noscript></head><body>",
             "<!doctype html><title>T</title>", "<html><head><script>let a = '<article>'</script><template><p>No.</template>"]
    pages_table = spark.createDataFrame([(h + article,) for h in heads], "html string")
    assert {r[0] for r in pages_table.select(pages.main_text("html", pages.fit())).collect()} == {"A real sentence stands here, and more of it. And another one, quite as real."}


def test_small_likeness_is_told(spark):
    words = [f"w{i}" for i in range(400)]
    pair = spark.createDataFrame([(" ".join(words), " ".join(words[:20] + [f"v{i}" for i in range(380)])), ("one two", "three four")], "a string, b string")
    shared, none = [r[0] for r in pair.select(spotsigs.likeness(spotsigs.signatures(F.col("a")), spotsigs.signatures(F.col("b")))).collect()]
    assert 0.02 < shared < 0.03 and none == 0


def test_empty_tables_give_empty_results(spark, vocabulary):
    none = table(spark, []).limit(0)
    items = spark.createDataFrame([], "item_id string, text string")
    labelled = none.select("text", F.lit(1).alias("label"))
    results = [simhash.near_duplicate_groups(none), repeats.remove_repeats(none), contamination.contamination(none, items), disclosure.find_disclosures(none),
               with_next_text(none), none.select(tokens.encode("text", vocabulary)), none.select(language.identify("text", language.train(labelled))),
               none.select(quality.score("text", quality.train(labelled))), none.select(toxicity.detect("text", toxicity.train(labelled)))]
    assert [r.count() for r in results] == [0] * len(results)
    one = table(spark, ["some text"])
    assert one.select(quality.score("text", quality.train(labelled))).first()[0] == 0.5


def test_postings_of_stored_fingerprints_are_not_broadcast(spark, tmp_path, capsys):
    # Made-up fingerprints in a small file, as Spark sees their size before the join.
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(str(tmp_path / "prints"))
    simhash.fingerprint_links(spark.read.parquet(str(tmp_path / "prints"))).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_languages_copy_only_a_part_of_a_batch_at_once(monkeypatch):
    lower, lowered = language.pc.utf8_lower, []
    monkeypatch.setattr(language.pc, "utf8_lower", lambda texts: lowered.append(len(texts)) or lower(texts))
    weights = np.random.default_rng(7).normal(size=(language.BUCKETS, 2)).astype(np.float32)
    model = language.LanguageModel(("de", "en"), weights, np.zeros(2), 1.0, 0.0)
    texts = pa.array([None if i % 97 == 0 else f"Wort {i} WORD" * (i % 5) for i in range(1200)])
    whole = model.logits(texts)
    assert max(lowered) < len(texts)
    assert np.array_equal(whole, np.concatenate([model.logits(texts.slice(i, 1)) for i in range(len(texts))]))
