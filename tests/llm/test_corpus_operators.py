"""Corpus operators against brute force, round trips and the tokenizers' own libraries.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import (byte_bpe, decontamination, jaccard_join, language_id, personal_data, quality_rules,
                           sharding, substring_dedup, token_counts, token_files)
from tidewater.llm.pieces import read_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = f"{FOLDER}/byte_bpe_50k.tiktoken"
SCHEMA = "doc_id bigint, text string, source string, lang string, quality string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base, passage = prose(120), prose(40)
    near = base.split()
    near[60] = "changed"
    return [None, "", " \n\t", "one", "One two", base, base, " ".join(near), prose(50) + " " + passage,
            passage + "\n" + prose(30), "ab" * 150, "same line here\nsame line here\n" + prose(12),
            "don't Éa  x\n\n 12 中文 \U0001F600", prose(3000), "la la la la la la la la la la la la", base.upper()]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, ["a", "b", None][i % 3], None, "x") for i, t in enumerate(_texts())], SCHEMA)


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_measures_match_plain_python(docs):
    for row in quality_rules.apply_rules(docs).select("doc_id", "text", "quality").collect():
        text, q = row.text or "", row.quality
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)} if len(words) < 500 else None
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (q.n_words, q.word_chars, q.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert q.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert again is None or q.n_repeat_words == len(again)
        assert not q.kept or not q.failed


def test_bad_host_loses_doubtful_documents_only(spark):
    clean = " ".join(f"w{i}" for i in range(40))
    rows = [(i, clean if i % 10 == 0 else clean.replace(" ", "$$$ "), "bad") for i in range(60)]
    rows += [(100 + i, clean.replace(" ", "$$$ ") if i == 0 else clean, f"good{i % 4}") for i in range(80)]
    kept = {r.doc_id for r in quality_rules.apply_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
            .filter("quality.kept").collect()}
    assert kept == {i for i in range(0, 60, 10)} | set(range(100, 180))


def test_byte_tokens_match_the_library_and_decode(docs):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=read_ranks(RANKS), special_tokens={})
    ids = docs.select("text", byte_bpe.encode_text(F.col("text"), RANKS).alias("ids"))
    for text, packed, decoded in ids.select("text", "ids", byte_bpe.decode_ids(F.col("ids"), RANKS)).collect():
        assert np.frombuffer(packed, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(decoded) == (text or "").encode()


def test_edited_prefixes_match_a_fresh_encoding():
    codec, rng = byte_bpe.codec(RANKS), random.Random(2)
    prefixes = byte_bpe.Prefixes(codec, b"the quick brown fox")
    prefixes.append(b"es jumped over")
    for _ in range(15):
        at = rng.randint(0, len(prefixes.data))
        prefixes.replace(at, min(len(prefixes.data), at + rng.randint(0, 4)), bytes(rng.choices(b"abc the", k=rng.randint(0, 6))))
        assert prefixes.tokens() == np.frombuffer(codec.encode_pieces([prefixes.data])[0], "<u4").tolist()


def test_token_files_hold_the_ids_in_order(docs, tmp_path):
    files = token_files.write_token_files(docs, str(tmp_path), f"{FOLDER}/word_bpe_49k.json", 2, length=64)
    found = {r.doc_id: r for r in token_files.read_token_files(files).collect()}
    tokenizer, start = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json"), 0
    for i, text in enumerate(_texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    first = token_files.Sequences(files.orderBy("part").first().file)
    assert len(first.sequence(len(first) - 1)) == len(first.mask(len(first) - 1)) == 64
    assert not first.sequence(0).flags.owndata


def _components(texts: list[str | None], size: int = 5, percent: int = 80) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked key of each text, from all pairs."""
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    part = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            part = [min(part[i], part[j]) if p in (part[i], part[j]) else p for p in part]
    return {i: (len(s), part[i]) for i, s in enumerate(sets)}


def _linked(docs, **settings) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_similar(docs, **settings).collect()}


def test_components_match_all_pairs(docs):
    assert _linked(docs) == _components(_texts())
    assert _linked(docs, words=4, percent=85) == _components(_texts(), 4, 85)


def test_edited_copies_and_a_common_passage_match_all_pairs(spark):
    rng = random.Random(11)
    prose = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    passage, texts = prose(60), []
    for original in (prose(100), prose(90) + passage):
        for edits in [0, 1, 1, 2, 2, 3, 4] * 4:
            copy = list(original)
            for place in rng.sample(range(len(copy)), edits):
                copy[place] = prose(1)[0]
            texts.append(" ".join(copy[:len(copy) - rng.randrange(12)]))
    texts += [" ".join(prose(rng.randint(5, 80)) + passage) for _ in range(40)]
    rng.shuffle(texts)
    assert _linked(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")) == _components(texts)


def test_null_and_repeated_ids_keep_their_texts(spark):
    rng = random.Random(8)
    prose = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(80))
    a, b, c, d, e = (prose() for _ in range(5))
    near = lambda text: text.rsplit(" ", 2)[0]
    rows = [(1, a), (2, near(a)), (2, b), (None, c), (None, near(c)), (None, d), (None, near(b)), (3, e), (3, e), (3, near(e)), (4, None), (4, None), (None, " ")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    of_three = [r for r in kept if r[0] == 3]
    assert len(of_three) == 1 and of_three[0][1] in (e, near(e))
    of_c = [r for r in kept if r in ((None, c), (None, near(c)))]
    assert len(of_c) == 1
    rest = [r for r in kept if r not in of_three + of_c]
    assert sorted(rest, key=str) == sorted([(1, a), (2, b), (None, d), (4, None), (4, None), (None, " ")], key=str)


def test_null_and_repeated_ids_are_linked_by_their_own_texts(spark):
    rng = random.Random(9)
    a, b = (" ".join(f"w{rng.randrange(5000)}" for _ in range(80)) for _ in range(2))
    near = lambda text: text.rsplit(" ", 2)[0]
    docs = spark.createDataFrame([(None, a), (5, near(a)), (1, b), (1, "other words " + a[::-1]), (7, near(b))], "doc_id bigint, text string")
    got = sorted(((r.doc_id, r.component_id) for r in jaccard_join.link_similar(docs).collect()), key=str)
    assert got == sorted([(None, 5), (5, 5), (1, 1), (1, 1), (7, 1)], key=str)


def test_low_similarities_are_refused(docs):
    with pytest.raises(ValueError, match="percent"):
        jaccard_join.link_similar(docs, percent=50)


def test_repeats_are_cut_as_by_brute_force(docs):
    seen, got = set(), {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    for i, text in enumerate(_texts()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"x" * 100
            seen.add(data[at:at + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        row = got[i]
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(data), len(data) - len(kept), len(re.findall(b"x+", gone)), kept)


def test_repeats_in_documents_without_a_key_go_last(spark):
    rng = random.Random(21)
    prose = lambda: " ".join(f"w{rng.randrange(5000)}" for _ in range(60))
    a, b, c = prose(), prose(), prose()
    docs = spark.createDataFrame([(None, a), (None, b + a), (2, c + a), (None, c)], "doc_id bigint, text string")
    got = {(r.doc_id, r.n_bytes): (bytes(r.kept).decode(), r.n_spans) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got[2, len(c + a)] == (c + a, 0)
    assert got[None, len(a)] == ("", 1) and got[None, len(c)] == ("", 1)
    kept, spans = got[None, len(b + a)]
    assert spans == 1 and b.startswith(kept[:-1])


def test_benchmark_passages_survive_replaced_words(spark, docs):
    item = " ".join(f"word{i}" for i in range(30))
    changed = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(item.split()))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id bigint, text string")
    rows = [(1, f"before {item.upper()} after"), (2, f"x y {changed} z"), (3, " ".join(item.split()[:6])), (4, None)]
    found = decontamination.find_overlaps(spark.createDataFrame(rows, "doc_id bigint, text string"), benchmark)
    assert {r.doc_id: [o.item for o in r.overlaps] for r in found.collect()} == {1: [7], 2: [7], 3: [], 4: []}
    assert decontamination.find_overlaps(docs, benchmark.limit(0)).filter("size(overlaps) > 0").count() == 0


def test_a_passage_of_a_long_item_is_found(spark):
    words = [f"word{i}" for i in range(400)]
    quote = words[100:130]
    changed = ["other" if i % 7 == 3 else w for i, w in enumerate(quote)]
    split = [*quote[:10], "so", "to", "say", *quote[10:20]]
    texts = [quote, changed, split, words[100:113], words[100:110], words[100:108] + ["x"] * 20 + words[200:208]]
    docs = spark.createDataFrame([(i, " ".join(["before", *t, "after"])) for i, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, " ".join(words))], "item_id bigint, text string")
    found = decontamination.find_overlaps(docs, benchmark).filter("size(overlaps) > 0")
    assert {r.doc_id for r in found.collect()} == {0, 1, 2, 3}


def test_short_items_and_scripts_without_spaces_are_found(spark):
    rng = random.Random(6)
    han = lambda n: "".join(chr(rng.randrange(0x4E00, 0x9F00)) for _ in range(n))
    long, brief = han(60), han(6)
    items = [(1, "Name the largest moon"), (2, long), (3, brief), (4, ""), (5, "name the largest moon")]
    texts = ["name the largest moon", "now name the  LARGEST moon please", "name the moon", f"{han(9)}{long[:20]}{han(1)}{long[21:40]}{han(9)}",
             han(5) + brief + han(5), brief[:5], han(80), long[:12] + han(40), f"x{brief}y", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = decontamination.find_overlaps(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    got = {r.doc_id: [o.item for o in r.overlaps] for r in found.collect() if r.overlaps}
    assert got == {0: [1, 5], 1: [1, 5], 3: [2], 4: [3], 8: [3]}


def test_neighbouring_personal_data_is_told_apart(spark):
    card, phone, mail, ip = "4111111111111111", "+1 (578) 555-6437", "ann.lee@mail.example.com", "10.20.30.40"
    rows = [(i, f"call {v} now") for i, v in enumerate([card, phone, mail, ip] * 5)]
    text = f"see {mail} {phone} {card} or 1999"
    docs = spark.createDataFrame([*rows, (100, text), (101, None)], "doc_id bigint, text string")
    spans = docs.withColumn("spans", personal_data.find_spans(F.col("text"), personal_data.train(docs)))
    out = {r.doc_id: r for r in spans.withColumn("masked", personal_data.mask_spans(F.col("text"), F.col("spans"))).collect()}
    assert {text[s.start:s.end] for s in out[100].spans} == {mail, phone, card}
    assert out[100].masked == "see <email> <phone> <card> or 1999"
    assert out[101].spans == [] and out[101].masked is None


def test_overlapping_spans_are_masked_to_the_last_end(spark):
    texts = ["+49 170 1234567 007bond@mail.example", "call +49 170 1234567 007bond@mail.example or 10.20.30.40 now"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    spans = personal_data.find_spans(F.col("text"), personal_data.SpanModel())
    masked = docs.withColumn("spans", spans).select(personal_data.mask_spans(F.col("text"), F.col("spans")).alias("m"))
    assert [r.m for r in masked.collect()] == ["<phone>", "call <phone> or <ip> now"]


def test_patterns_match_plain_search():
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(rng.choices(["a", "@", ".", "-", "+", " ", "(", "12", "255", "4111111111111111", "b.c", "é", "\n"], k=14))
        plain = [("email", m.start(), m.end()) for m in personal_data.EMAIL.finditer(text)]
        plain += [(k, m.start(), m.end()) for k, p in personal_data.PATTERNS.items() for m in p.finditer(text) if personal_data.holds(k, m[0])]
        assert personal_data.pattern_spans(text) == plain


def test_shards_are_even_complete_and_repeatable(docs, tmp_path):
    runs = [sharding.shuffle_into_shards(docs, f"{tmp_path}/{n}", shards=5, bucket_bytes=4000).select("doc_id", "shard", "slot", "text").collect() for n in (1, 2)]
    assert sorted(runs[0]) == sorted(runs[1]) if all(r.text is not None for r in runs[0]) else {tuple(r) for r in runs[0]} == {tuple(r) for r in runs[1]}
    by = {s: sorted(r.slot for r in runs[0] if r.shard == s) for s in range(5)}
    assert all(slots == list(range(len(slots))) for slots in by.values())
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1
    assert {r.doc_id for r in runs[0]} == set(range(len(_texts())))


def test_languages_of_held_out_documents(spark):
    rng = random.Random(4)
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["sch", "ung", "keit", "der"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(20))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame([*rows, (900, "12 !", None), (901, None, None)], "doc_id bigint, text string, lang string")
    model = language_id.train(docs.filter("doc_id < 40"), f"{FOLDER}/byte_bpe_multi_50k.tiktoken")
    got = docs.filter("doc_id >= 40").select("lang", language_id.predict(F.col("text"), model).alias("p")).collect()
    assert all(r.p.language == (r.lang or "und") and 0 <= r.p.score <= 1 for r in got)


def test_rare_languages_are_in_the_model(spark):
    rows = [(i, f"common words {i}", "aa") for i in range(3000)] + [(None, f"rare sounds {i}", "zz") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert language_id.train(docs, f"{FOLDER}/byte_bpe_multi_50k.tiktoken", sample=10, rounds=1).languages == ["aa", "zz"]


def test_token_counts_across_blocks(spark, tmp_path):
    ids = [5, 9, 9, 1, 2, 3, 4, 5, 6, 7, 8, 9, 1]
    np.array(ids, "<u2").tofile(tmp_path / "a.bin")
    (tmp_path / "b.bin").touch()
    got = token_counts.count_tokens(spark, str(tmp_path), 9, block_ids=4).orderBy("document").collect()
    assert [(r.start, r.n_tokens, r.complete) for r in got] == [(0, 2, True), (2, 1, True), (3, 9, True), (12, 1, False)]


def test_empty_tables(empty, tmp_path):
    assert quality_rules.apply_rules(empty).count() == 0
    assert jaccard_join.link_similar(empty).count() == 0
    assert substring_dedup.remove_repeats(empty).count() == 0
    assert sharding.shuffle_into_shards(empty, f"{tmp_path}/s").count() == 0
    assert token_files.write_token_files(empty, f"{tmp_path}/t", f"{FOLDER}/word_bpe_49k.json", 2).count() == 0
    assert language_id.train(empty, f"{FOLDER}/byte_bpe_multi_50k.tiktoken") is None
    assert personal_data.train(empty).weights["card"] == [0.0] * 5


def test_long_numbers_take_little_time_and_leading_zeros_count_for_nothing():
    """Addresses are made up; the last one has parts of many thousand digits."""
    assert personal_data.pattern_spans("7" * 1_000_000 + " x") == []
    text = "0" * 5000 + "1.2.3." + "0" * 5000 + "4 and 1.2.3.4000 and 9.9.9.9"
    assert [s for s in personal_data.pattern_spans(text) if s[0] == "ip"] == [("ip", 0, 10007), ("ip", len(text) - 7, len(text))]


def test_stages_leave_columns_of_any_name_alone(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text, "a", "good", "mine", 7, "kept", "s", "v")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, quality string, overlaps string, _hash int, _spans string, spans string, verdict string")
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert [tuple(r) for r in stage(spark, docs, str(tmp_path)).collect()] == rows


def test_shards_accept_clashing_columns_and_spread_rows_without_a_key(spark, tmp_path):
    docs = spark.createDataFrame([(None, f"text {i}", i, "s") for i in range(200)], "doc_id bigint, text string, shard int, Slot string")
    out = sharding.shuffle_into_shards(docs, f"{tmp_path}/out", shards=4, bucket_bytes=500)
    assert sorted(r.shard_ for r in out.select("shard_").collect()) == list(range(200))
    assert {r["count"] for r in out.groupBy("shard").count().collect()} == {50}


def test_copies_of_an_anchor_are_merged_before_the_sort(spark, monkeypatch):
    """Far more equal passages than are held at once."""
    monkeypatch.setattr(substring_dedup, "CONTEXTS", 40)
    import pyarrow as pa
    passage = bytes(range(65, 91)) * 8
    contexts = pa.Table.from_pydict({"name": list(range(300)), "anchor": [5] * 300, "place": [10] * 300, "first": [0] * 300,
                                     "context": [passage if i % 50 else passage[:150] + b"%d" % i * 20 for i in range(300)]})
    spans = pa.Table.from_batches(substring_dedup._resolve(iter(contexts.to_batches(max_chunksize=30))))
    whole = {n for n, lo, hi in zip(*(spans[c].to_pylist() for c in ("name", "begin", "end"))) if (lo, hi) == (0, len(passage))}
    assert whole == {i for i in range(2, 300) if i % 50}


def test_a_frequent_passage_is_searched_in_parts(spark, monkeypatch):
    """A passage in many documents, with different words around it, and parts of it at text ends."""
    rng = random.Random(8)
    words = lambda n: " ".join(f"w{rng.randrange(9000)}" for _ in range(n))
    passage = words(50)
    texts = [words(20) + " " + passage[i % 7:len(passage) - i % 5] + " " * (i % 2) + words(20 * (i % 3)) for i in range(90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    whole = {tuple(r) for r in substring_dedup.remove_repeats(docs).collect()}
    monkeypatch.setattr(substring_dedup, "CONTEXTS", 10)
    assert {tuple(r) for r in substring_dedup.remove_repeats(docs).collect()} == whole
    sizes = {}

    import pyarrow as pa
    from tidewater.llm import texts as tx
    counts = np.diff(np.searchsorted(substring_dedup.anchors(b := tx.as_bytes(pa.array(texts)))[1], b.bounds))
    for parts in (1, 8):
        wanted = pa.array([[{"number": i, "parts": parts} for i in range(n)] for n in counts], pa.list_(pa.struct([("number", pa.int32()), ("parts", pa.int32())])))
        found = substring_dedup._contexts(pa.array(texts), wanted).flatten().to_pylist()
        strings = {}
        for c in found:
            strings.setdefault(c["anchor"], set()).add(c["context"])
        # Different contexts are what a task has to sort.
        sizes[parts] = max(sum(len(c) - 99 for c in group) for group in strings.values())
    assert sizes[8] * 4 < sizes[1]
