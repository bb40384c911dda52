"""Corpus operators against brute force, round trips and held-out rows. All texts are made up."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyhouse.llm import (decontamination, frames, linededup, mixing, quality, simhash,
                            syncmers, toxicity, wavelet)
from tallyhouse.llm.words import hash_words
from tallyhouse.operators.components import connected_components
from tallyhouse.session import settle


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def test_word_hashes_tell_words_apart(texts):
    column = pa.array(list(texts.values()))
    found, seen = hash_words(column), {}
    at = found.bounds()
    for i, text in enumerate(texts.values()):
        expected = words(lower(text or ""))
        assert len(expected) == at[i + 1] - at[i]
        for word, value in zip(expected, found.hashes[at[i]:at[i + 1]].tolist()):
            assert seen.setdefault(word, value) == value
    assert len(set(seen.values())) == len(seen)


def test_components_join_chains(spark):
    links = [(i + 1, i) for i in range(10, 40)] + [(100, 7), (101, 100), (5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 10 for i in range(11, 41)}, 100: 7, 101: 7}


def test_masks_cover_every_pair_within_the_radius():
    r = random.Random(1)
    for radius in (1, 2, 3):
        masks = simhash.covering_masks(radius)
        for _ in range(2000):
            apart = sum(1 << b for b in r.sample(range(64), radius))
            assert any(not apart & m for m in masks)


def test_near_duplicates_match_brute_force(documents, texts):
    prints = {}
    for i, text in texts.items():
        w = words(lower(text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[j:j + 3]), 42) for j in range(max(1, len(w) - 2))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            group[a] = min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 3)
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(documents).collect()}
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in rows.items()} == {
        i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_links_of_a_large_bucket_span_it():
    r = np.random.default_rng(2)
    values = np.bitwise_xor(np.uint64(12345), np.uint64(1) << r.integers(0, 64, 500).astype(np.uint64))
    links = simhash.spanning_links(values, 3)
    assert len(links) == len(np.unique(values)) - 1


def test_links_count_the_sign_bit_like_any_other():
    near = np.array([5, 5 ^ (1 << 63 | 1), 5 ^ (1 << 20 | 1 << 10)], np.uint64).view(np.int64)
    assert {x for link in simhash.spanning_links(near, 3) for x in link} == set(near.tolist())
    far = np.array([5, 5 ^ (15 << 60)], np.uint64).view(np.int64)
    assert simhash.spanning_links(far, 3) == []


def test_common_lines_leave_all_but_the_largest_id(documents, texts):
    blank = " \t\n\x0b\x0c\r"
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[lower(line.strip(blank))].add(i)
    rows = {r["doc_id"]: r for r in linededup.drop_common_lines(documents).collect()}
    assert len(rows) == len(texts)
    for i, text in texts.items():
        lines = (text or "").split("\n")
        keys = [lower(line.strip(blank)) for line in lines]
        kept = [x for x, k in zip(lines, keys) if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        assert (rows[i]["n_lines"], rows[i]["n_dropped"], rows[i]["kept"]) == (
            len(lines), len(lines) - len(kept), "\n".join(kept))


def test_rows_that_share_an_id_lose_only_their_own_lines(spark):
    common = "a line that many documents share"
    rows = [(1, f"{common}\nfirst"), (1, f"second\n{common}"), (2, common), (3, common)]
    found = linededup.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["kept"]) for r in found) == [(1, "first"), (1, "second"), (2, ""), (3, common)]


def test_mix_meets_targets_and_repeats_nothing_thrice(documents, texts):
    known, mix = mixing.mix_sources(documents, block_words=8)
    rows = {r["doc_id"]: r for r in known.collect()}
    assert {i: r["size"] for i, r in rows.items()} == {i: len(words(t)) for i, t in texts.items()}
    taken, per_word = collections.Counter(), collections.Counter()
    for r in mix.collect():
        taken[r["doc_id"]] += r["words"]
        per_word.update((r["doc_id"], w) for w in range(r["from_word"], r["from_word"] + r["words"]))
    assert max(per_word.values()) <= 2
    by_target = collections.Counter()
    for i, r in rows.items():
        by_target[r["target"]] += taken[i]
    assert all(abs(n - target) <= 16 for target, n in by_target.items())
    mixed = {r["doc_id"]: r["text"] for r in mixing.mixed_documents(documents, block_words=8).collect()}
    assert {i: len(words(t)) for i, t in mixed.items()} == {i: n for i, n in taken.items() if n}


def test_rows_with_repeated_and_null_ids_are_mixed_apart(spark):
    """Columns with the names of intermediates, and text that differs under one id."""
    rows = [(1, "a b c d", "x"), (1, "e f g h", "y"), (1, "e f g h", "y"), (None, "i j", "z"), (None, None, "z")]
    table = settle(spark.createDataFrame([(i, t, "s", c, c) for i, t, c in rows],
                                         "doc_id long, text string, source string, _words string, _row string"), "t")
    mixed = mixing.mixed_documents(table, block_words=2).collect()
    assert mixed and all(set(r["text"].split()) <= set(dict((c, t) for _, t, c in rows[:4])[r["_words"]].split()) for r in mixed)
    assert all(len(r["text"].split()) <= 8 and r["_words"] == r["_row"] for r in mixed)


def test_permutation_reaches_every_index(spark):
    for size in (1, 2, 7, 64, 1000, 1000003):
        rows = spark.range(size).select(mixing.permuted(F.col("id"), F.lit(size).cast("long"), F.lit(9)).alias("x"))
        assert rows.agg(F.count_distinct("x"), F.min("x"), F.max("x")).first()[:] == (size, 0, size - 1)


def test_passages_match_brute_force(spark, documents, texts):
    long = words(texts[1004])
    items = [(1, " ".join(long[50:75])), (2, "one"), (3, None), (4, " - "), (5, " ".join(long[55:70])), (None, "the")]
    split = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or ""))
    found = decontamination.find_passages(documents, spark.createDataFrame(items, "item_id long, text string"))
    rows = {r["doc_id"]: r for r in found.collect()}
    for i, text in texts.items():
        w, hit, names = split(text), set(), set()
        for name, item in items:
            v = split(item)
            for k in range(max(1, len(v) - 9) if v and name is not None else 0):
                window = v[k:k + 10]
                for j in range(len(w) - len(window) + 1):
                    if w[j:j + len(window)] == window:
                        hit |= set(range(j, j + len(window)))
                        names.add(str(name))
        spans = {x for h in rows[i]["hits"] for x in range(h["start"], h["end"])}
        assert (rows[i]["n_words"], spans, rows[i]["items"]) == (len(w), hit, sorted(names))


def test_passages_in_blocks_of_windows(spark, documents, texts, monkeypatch):
    items = spark.createDataFrame([(1, " ".join(words(texts[1004])[50:90]))], "item_id long, text string")
    whole = {r["doc_id"]: r for r in decontamination.find_passages(documents, items).collect()}
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 9)
    assert {r["doc_id"]: r for r in decontamination.find_passages(documents, items).collect()} == whole


def test_wavelet_matrix_answers_from_its_planes():
    values = np.random.default_rng(3).integers(0, 50257, 20000).astype(np.uint16)
    values[::5] = 7
    matrix = wavelet.WaveletMatrix.encode(values, 16)
    assert (matrix.decode() == values).all()
    assert all(matrix.access(i) == values[i] for i in (0, 1, 4095, 4096, 19999))
    assert matrix.count(7) == (values == 7).sum() and matrix.count(7, 5001) == (values[:5001] == 7).sum()
    assert matrix.find(7, 123) == np.flatnonzero(values == 7)[123]
    assert wavelet.WaveletMatrix.encode(values[:0], 16).decode().size == 0


def test_token_files_hold_every_text(documents, texts, tmp_path):
    encode = wavelet.encoder(wavelet.default_tokenizer()).tokenizer.encode
    path = str(tmp_path / "tokens")
    wavelet.write_shards(documents, path, wavelet.default_tokenizer(), shard_ids=500)
    rows = {r["doc_id"]: r for r in wavelet.token_index(documents.sparkSession, path).collect()}
    start = 0
    for i in sorted(texts):
        ids = np.array(encode(texts[i] or "", add_special_tokens=False).ids + [2], "<u4")
        assert rows[i][1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_odd_texts_are_encoded_as_by_the_library():
    odd = ["", " a", "a ", "a  b", "a\n b", "a \n b", "a b \xa0c", "x<|endoftext|> y", "don't 'stop'", "\t \t", "a\x1c b",
           "Ünï, cödé. 12x ...", "a\n\nb", "\na", "ª² x'll"]
    encoder = wavelet.Encoder(wavelet.default_tokenizer())
    for text, ids in zip(odd, encoder(odd)):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_any_white_space_is_encoded_as_by_the_library():
    r = random.Random(12)
    pool = [*"abX09.,!'- \n\t\xa0\u3000\u2009\x1c\x85\r", " ", " ", "\n", "  ", "é", "ß", "ª", "²", "中文", "\u0301", "\u200b", "<|endoftext|>", "'s"]
    made = ["\xa0\xa0Indented start", *("".join(r.choices(pool, k=r.randrange(9))) for _ in range(20000))]
    encoder = wavelet.Encoder(wavelet.default_tokenizer())
    whole = encoder.tokenizer.encode_batch_fast(made, add_special_tokens=False)
    assert [ids.tolist() for ids in encoder(made)] == [e.ids for e in whole]


def test_classifiers_learn_from_labels(spark):
    r = random.Random(8)
    plain = [f"w{i}" for i in range(400)]

    def text(bad: bool, mark: str) -> str:
        return " ".join(r.choice(plain) + (mark if bad and r.random() < 0.4 else "") for _ in range(60))

    rows = [(text(i % 4 == 0, " rudeword"), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame([(i, *x) for i, x in enumerate(rows)] + [(-1, None, 0)], "doc_id long, text string, label int")
    weights = toxicity.fit(table.where("doc_id % 3 != 1 and doc_id >= 0"))
    found = {x["doc_id"]: x["score"] for x in toxicity.toxicity(table, weights).collect()}
    assert len(found) == 601 and all((found[i] >= 0.7) == bool(y) for i, (_, y) in enumerate(rows) if i % 3 == 1)
    rows = [(text(i % 4 == 0, "%%%"), int(i % 4 != 0)) for i in range(600)]
    table = spark.createDataFrame([(i, *x) for i, x in enumerate(rows)] + [(-1, None, 0)], "doc_id long, text string, label int")
    learn = table.where("doc_id % 3 != 1 and doc_id >= 0")
    model = quality.fit(learn, learn.select("text"))
    found = {x["doc_id"]: x["score"] for x in quality.quality(table, model).collect()}
    assert len(found) == 601 and all((found[i] >= 0.3) == bool(y) for i, (_, y) in enumerate(rows) if i % 3 == 1)


def test_quality_tells_wording_and_repetition(spark):
    r = random.Random(9)
    plain = [f"{a}{b}" for a in ("stone", "river", "lamp", "walk") for b in ("", "s", "ing", "er", "ed", "less")]

    def text(i: int) -> str:
        chosen = [r.choice(plain) for _ in range(60)]
        # Made-up low quality: one sentence over and over, random letters, search terms.
        bad = {0: chosen[:10] * 6, 4: ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in chosen],
               8: r.choices("cheap buy best price online deal discount shop".split(), k=60)}
        return " ".join(bad.get(i % 12, chosen))

    table = spark.createDataFrame([(i, text(i), int(i % 4 != 0)) for i in range(900)], "doc_id long, text string, label int")
    learn = table.where("doc_id % 5 != 1")
    found = {x["doc_id"]: x["score"] for x in quality.quality(table, quality.fit(learn, learn.select("text"))).collect()}
    right = [(found[i] >= 0.3) == (i % 4 != 0) for i in range(1, 900, 5)]
    assert sum(right) >= 0.97 * len(right)


def plain_fingerprint(text: str, k: int = 5) -> str:
    def run_hash(run: list[int]) -> int:
        seed = 42
        for h in run:
            seed = xxhash.xxh64_intdigest(h.to_bytes(8, "little", signed=True), seed)
        return seed

    hashes = [int.from_bytes(xxhash.xxh64_digest(w, 42), "big", signed=True) for w in re.split("[\x20\x09-\x0D]+", text)]
    runs = [(i, hashes[i:i + k]) for i in range(max(1, len(hashes) - k + 1))]
    chosen = [(i, run) for i, run in runs if min(run) in (run[0], run[-1])] or [(0, hashes)]
    before = [0, *(i for i, _ in chosen)]
    return " ".join(f"{run_hash(run) & 0xffffffff:08x}{i - at}" for (i, run), at in zip(chosen, before))


def plain_likeness(a: str, b: str) -> float:
    def pairs(anchors: list[str]) -> set[tuple[str, ...]]:
        return {(x[:8], y) for x, y in zip(anchors, anchors[1:])} or {tuple(anchors)}

    a, b = pairs(a.split(" ")), pairs(b.split(" "))
    return len(a & b) / len(a | b)


def test_fingerprints_match_brute_force(spark, documents, texts):
    print_ = syncmers.fingerprint(F.coalesce("text", F.lit("")))
    rows = {r["doc_id"]: r["s"] for r in documents.select("doc_id", print_.alias("s")).collect()}
    assert rows == {i: plain_fingerprint(t or "") for i, t in texts.items()}
    ids = sorted(rows)
    pairs = [(rows[a], rows[b]) for a, b in [*zip(ids, ids[1:]), (1004, 1006), (1000, 1001)]]
    found = spark.createDataFrame(pairs, "a string, b string").select("a", "b", syncmers.likeness(F.col("a"), F.col("b"))).collect()
    assert all(like == pytest.approx(plain_likeness(a, b)) for a, b, like in found)
    assert found[-2][2] > 0.7 and found[-1][2] == 1


def test_fingerprints_show_short_passages_of_long_texts(spark):
    long = [" ".join(f"{c}{i}" for i in range(20000)) for c in "ab"]
    passage = " ".join(long[0].split()[7000:7100])
    rows = spark.createDataFrame([(*long, f"{long[1]} {passage}")], "a string, b string, c string")
    a, b, c = prints = rows.select(*(syncmers.fingerprint(F.col(x)) for x in "abc")).first()
    apart, shared = spark.createDataFrame([(a, b), (a, c)], "a string, b string").select(
        syncmers.likeness(F.col("a"), F.col("b"))).collect()
    assert apart[0] == 0 and shared[0] > 0.001
    assert all(len(p) < len(t) for p, t in zip(prints, long))


def test_uneven_keys_join_whole(spark):
    left = settle(spark.range(3000).select(F.when(F.col("id") < 2500, 0).otherwise(F.col("id")).alias("k"), "id"), "t")
    right = settle(left.groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("m")), "t")
    assert frames.join_uneven(left, right, "k", "n").where("m >= id").count() == 3000


def test_pipeline_stages_on_given_tables(spark):
    import corpus_pipeline

    rows = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert rows.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and rows.count() > 0


def test_pipeline_stages_keep_rows_apart(spark, tmp_path):
    """Rows without an id stay, one of several repeated rows stays, and one id's texts are judged apart."""
    import corpus_pipeline

    item = "one two three four five six seven eight nine ten"
    rows = [(None, "a text without an id", "x"), (7, "rain on the river stone", "x"), (7, "rain on the river stone", "x"),
            (7, f"so {item} ends", "x"), (None, f"and {item}", "x")]
    docs = settle(spark.createDataFrame(rows, "doc_id long, text string, source string"), "t")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    first = corpus_pipeline.keep_first_of_copies(spark, docs, str(tmp_path))
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(set(rows), key=repr)
    clean = corpus_pipeline.drop_benchmark_texts(spark, docs, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=repr) == sorted(rows[:3], key=repr)
