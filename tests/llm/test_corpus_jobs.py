"""The ready-made corpus jobs against brute-force versions on odd rows, and on texts
that would stall a careless search."""

import re
import time
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from lakeyard.llm import license_scan, mixing, personal_data, quality_rules, resharding, segmentation, simhash
from lakeyard.llm.segmentation import Segmenter, default_vocabulary, read_pieces


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_fingerprints(spark, folder, texts):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"

    some = {i: t for i, t in texts.items() if len(t) < 3_000}
    got = {r.doc_id: r.fingerprint for r in simhash.group_documents(spark, folder).collect()}
    assert got.keys() == texts.keys() and {i: got[i] for i in some} == {i: expected(t) for i, t in some.items()}


def test_license_phrases(spark, folder, texts):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    got = {r.doc_id: r for r in license_scan.scan_documents(spark, folder).collect()}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places] or [None]
        r = got[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts), max(starts), ",".join(sorted({label for _, label in places})))
        assert {label for _, label in places} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_text_measures_and_base_rules(spark, folder, texts):
    got = {r.doc_id: r for r in quality_rules.judge_documents(spark, folder).collect()}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = len({j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)})
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        r = got[doc_id]
        assert (r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert not (r.kept and failed)


def test_resharding_places_each_document_once(spark, folder, texts, scratch):
    rows = resharding.reshard_documents(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows if texts[r.doc_id]} == {
        i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items() if t}
    assert len(rows) == len(texts) and all(0 <= r.shard < 16 for r in rows)
    # File names that need quoting in an address; one file keeps its place and one gives rows away.
    source = f"{scratch}/in put%20"
    spark.range(900).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), F.col("id").cast("int")).alias("text")).coalesce(1).write.parquet(source)
    assert resharding.reshard(spark, source, 3, f"{scratch}/out").count() == 900


def test_least_moves_plans_many_files_quickly():
    sizes = [i * 7919 % 1000 for i in range(100_000)]
    total, start = sum(sizes), time.process_time()
    resharding.least_moves(sizes, [total // 100_000 + (i < total % 100_000) for i in range(100_000)])
    assert time.process_time() - start < 10


def test_mixing_keeps_sources_without_text(spark):
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("some words")).when(
        F.col("id") % 3 == 1, "").alias("text"), (F.col("id") % 3).cast("string").alias("source"))
    assert {r.source for r in mixing.mix_evenly(rows).select("source").distinct().collect()} == {"0", "1", "2"}


LONG = {"spaces": " " * 100_000, "dashes": "-" * 100_000, "no spaces": "abcdefghij" * 10_000, "Chinese": "天地玄黄宇宙洪荒" * 12_500}


@pytest.mark.parametrize("name", LONG)
def test_long_runs_take_linear_time(name):
    segmenter, start = Segmenter(read_pieces(default_vocabulary())), time.process_time()
    packed, _, runners_up = segmenter.segment_all([LONG[name]], 3)[0]
    assert packed and (len(runners_up) == 2 or name == "Chinese")  # these characters have one piece each
    found = personal_data.personal_spans(f"jo{LONG[name]}(at) a.example{LONG[name]}jo@example.org")  # made up for the test
    assert found and found[-1]["kind"] == "email"
    assert time.process_time() - start < 30


def test_a_vocabulary_without_bytes_still_encodes():
    packed, _, _ = segmentation.Segmenter(["<unk>", "a", " a"]).segment_all(["ab"], 2)[0]
    assert packed
