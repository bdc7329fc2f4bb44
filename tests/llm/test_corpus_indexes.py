"""Ranked search, Merkle manifests and sequence packing against brute-force versions."""

import math
import re
import struct
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeyard.llm import merkle, ranked_search, sequence_packing
from lakeyard.llm.columns import word_runs
from lakeyard.llm.numbering import numbered

LONG = "lorem ipsum dolor sit amet " * 4_000
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, path string, number int"


@pytest.fixture(scope="module")
def rows():
    """Ids with gaps, null, empty and very long texts, repeated rows, a large group."""
    texts = ["one two three", None, "", LONG, "Zwei Wörter, zwei wörter.", "one one one", "one two three", " \n\t"]
    return [(3 * i, texts[i % 8] if i < 40 else f"w{i % 7} common {i % 11}", None if i == 8 else "en" if i % 3 else "dé",
             "s", i if i % 5 else None, 1, "x", 2) for i in range(300)] + 2 * [(5, "twice here", "fr", None, 4, 1, "x", 2)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("indexes") / "docs")
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(path)
    return spark.read.parquet(path)


@settings(max_examples=300, deadline=None)
@given(st.binary(max_size=60), st.integers(1, 9))
def test_word_runs_hold_all_words(text, size):
    assert [w for run in word_runs(text, size) for w in run] == text.split()


def test_numbers_are_gapless_in_each_group(docs):
    got = numbered(docs, ["lang"], ["doc_id"]).select("lang", "doc_id", F.col("number"), "size").collect()
    for lang in {r.lang for r in got}:
        group = sorted((r for r in got if r.lang == lang), key=lambda r: r.number)
        assert [r.number for r in group] == list(range(len(group))) and {r.size for r in group} == {len(group)}
        assert [r.doc_id for r in group] == sorted(r.doc_id for r in group)


def _best(texts, query, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(terms(t))) for i, t in texts if terms(t)]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    scores = []
    for i, c in held:
        malus = 25 + 75 * sum(c.values()) * n // length
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * malus))
                    for w in terms(query) if w in c)
        scores += [(-score, i)] if score > 0 else []
    return [(rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]


def test_search_finds_what_scoring_all_documents_finds(spark, rows, docs, monkeypatch):
    monkeypatch.setattr(ranked_search, "FIRST_WINDOW", 4)
    queries = [(1, "one two"), (2, "w3 common 5 common"), (2, "Wörter zwei"), (3, None), (4, "unheard"), (None, "lorem one twice")]
    index = ranked_search.materialize(ranked_search.build_index(docs), "index")
    found = ranked_search.search(index, spark.createDataFrame(queries, "query_id long, text string"), 6).collect()
    texts = [(r[0], r[1]) for r in rows]
    expected = [(q, *hit) for q, text in queries for hit in _best(texts, text, 6)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    assert ranked_search.search(ranked_search.build_index(docs.limit(0)), docs.selectExpr("doc_id query_id", "text"), 3).count() == 0


def test_search_in_one_shard_prunes_nothing_that_counts():
    rng = np.random.default_rng(5)
    words = [f"t{int(w)}" for w in rng.zipf(1.3, 40_000) % 300]
    texts = [(int(i), " ".join(words[20 * i:20 * i + int(rng.integers(1, 60))])) for i in range(1_900)]
    shard = ranked_search.Shard()
    for i, text in texts:
        shard.add(i, text.encode())
    table = shard.rows(0).to_pandas()
    ids, lengths = np.frombuffer(table.data.iloc[-1], "<i8").reshape(2, -1)
    malus_of = lambda n: 25 + 75 * n * len(ids) // int(lengths.sum())
    for query in ("t1 t2 t250", "t1 t1 t3 t7 t100 t40", "t2"):
        lists = []
        for word, times in Counter(query.split()).items():
            blocks = table[table.term == word.encode()]
            weight = math.floor(1000 * math.log((2 * len(ids) + 2) / (2 * int(blocks["size"].sum()) + 1)))
            lists.append((times * weight, ranked_search.TermList(pa.Table.from_pandas(blocks), malus_of(lengths), malus_of)))
        scores, found = ranked_search.search_shard(lists, ids, 10)
        assert [(r + 1, int(i), int(s)) for r, (i, s) in enumerate(zip(found, scores))] == _best(texts, query, 10)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2 ** 62), max_size=50))
def test_packed_numbers_come_back(values):
    data, ends = ranked_search.packed(np.array(values, dtype=np.int64))
    assert ranked_search.unpacked(data.tobytes()).tolist() == values and len(ends) == len(values)


@pytest.mark.parametrize("levels", range(1, 12))
def test_storage_order_uses_each_address_once(levels):
    places = np.concatenate(merkle.addresses(levels))
    assert sorted(places) == list(range((1 << levels) - 1)) and places[0] == 0


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


@pytest.mark.parametrize("tallest", [2, 10])  # trees in many stored parts, and in one
def test_manifest_matches_plain_trees(docs, rows, monkeypatch, tallest):
    monkeypatch.setattr(merkle, "TALLEST", tallest)
    hashed = docs.select("doc_id", "lang", F.sha2("path", 256).alias("unused"), merkle.row_digest(F.col("doc_id"), F.col("text")).alias("digest"))
    merkle_rows = merkle.manifest(merkle.materialize(hashed, "rows"), "lang", "doc_id").withColumn(
        "again", merkle.folded("digest", "place", "path")).collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for r in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(r[2], []).append((r[0], _hash(field(r[0]), field(r[1]))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _tree([leaf for _, leaf in groups[g]]) for g in order}
    top = _tree([trees[g][-1][0] for g in order])
    expected = []
    for t, g in enumerate(order):
        for i, (doc_id, leaf) in enumerate(groups[g]):
            path = [level[j] if (j := place >> depth ^ 1) < len(level) else None
                    for levels, place in ((trees[g], i), (top, t)) for depth, level in enumerate(levels[:-1])]
            expected.append((doc_id, leaf, trees[g][-1][0], top[-1][0], top[-1][0], path))
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.digest, r.subroot, r.root, r.again, r.path)) for r in merkle_rows)


def test_manifest_of_no_rows_is_empty(docs):
    hashed = merkle.materialize(docs.limit(0).select("doc_id", "lang", F.lit("").alias("digest")), "rows")
    assert merkle.manifest(hashed, "lang", "doc_id").count() == 0


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(sequence_packing.word_vocabulary())
    tokenizer.encode_special_tokens = True
    return tokenizer


@settings(max_examples=1_000, deadline=None)
@given(text=st.text(alphabet="aZ'sS tT.É÷×ßſİıŉÿĀ0½é́_-  　\u0085\x1c日<|>", max_size=20))
def test_word_tokenizer_matches_the_whole_text(plain, text):
    ids = plain.encode(text, add_special_tokens=False).ids
    with open(sequence_packing.word_vocabulary(), encoding="utf-8") as file:
        assert sequence_packing.word_tokenizer(file.read()).encode(text.encode()) == struct.pack(f"<{len(ids)}I", *ids)


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.integers(1, 5), max_size=8), st.integers(0, 30))
def test_fullest_combination_matches_all_combinations(available, room):
    sums = {0}
    for length, count in available.items():
        sums = {s + k * length for s in sums for k in range(count + 1)}
    chosen = sequence_packing.fullest(room, available)
    assert sum(chosen) == max(s for s in sums if s <= room)
    assert all(n <= available[length] for length, n in Counter(chosen).items())


def test_packing_places_each_piece_once_and_wastes_little(docs, rows, plain):
    pieces = sequence_packing.materialize(sequence_packing.token_pieces(docs, 64), "pieces")
    assert {"lang", "size", "path", "number"} <= set(pieces.columns)
    placed = sequence_packing.pack(pieces, 64).orderBy("sequence_id", "offset").collect()
    filled = Counter()
    for r in placed:
        assert r.offset == filled[r.sequence_id] and len(r.ids) == 4 * r.length
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64 and len(filled) == -(-sum(filled.values()) // 64)
    texts = Counter()
    for r in sorted(placed, key=lambda r: r.start):
        texts[r.doc_id, r.piece] += 1
    expected = Counter()
    for r in rows:
        length = len(plain.encode(r[1] or "", add_special_tokens=False).ids) + 1
        expected.update((r[0], piece) for piece in range(-(-length // 64)))
    assert texts == expected


def test_packed_sequences_hold_all_tokens(docs, rows, plain):
    sequences = [np.frombuffer(r.ids, "<u4") for r in sequence_packing.packed_sequences(docs, 64).collect()]
    tokens = Counter(i for r in rows for i in plain.encode(r[1] or "", add_special_tokens=False).ids + [0])
    assert Counter(np.concatenate(sequences).tolist()) == tokens and max(map(len, sequences)) <= 64
    assert sequence_packing.packed_sequences(docs.limit(0), 64).count() == 0
