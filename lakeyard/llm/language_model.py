"""A smoothed trigram language model of a whole corpus, in compact tries.

Every word, pair and triple of the training texts counts, however rare. So the
model grows with the corpus, and no task holds more than a shard of it:

1. Words are counted. Frequent words form a small first level that every task
   maps into memory; the others share average frequencies by hash group.
2. Blocks of texts send each token, with the two before it, to the shard of the
   word before it. Words that start many pairs are spread over shards.
3. Each shard builds its trie levels as Elias-Fano sequences: the successors of
   a word, then what came before each such pair. Numbers within a parent are all
   that is searched. Log-probabilities are rounded to 256 values a level.
4. The shard scores its tokens, and each block adds up its documents' parts.

A probability is a count blended with the probability under a shorter context:
P(c | a b) = (n(abc) + t P(c | b)) / (n(ab) + t), and P(c | b) likewise. The sum
of its logarithms falls into parts that one shard each can tell.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeyard.llm.elias_fano import EliasFano
from lakeyard.session import materialize, run_folder

FREQUENT = 5e-7  # of the training tokens, from which a word stands in the first level: 2 million words at most
GROUPS = 1 << 20  # hash groups of the other words
PAIR_WEIGHT, TRIPLE_WEIGHT = 300.0, 30.0  # tokens' worth of belief in the shorter context
SHARD_TOKENS = 2_000_000  # training tokens a shard, about
BLOCK_TOKENS = 1_000_000  # from which a block of texts is sent
RARE = 1 << 31  # codes from here on are hashes
NOTHING = RARE - 1  # code of what comes before a text's first context
END = np.uint64(0x51ED270B9F2A6E35)  # the hash that stands for a text's end
STEP = np.uint64(0x9E3779B97F4A7C15)
SLICE = 1 << 20  # bytes hashed at a time

_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text, then END. Null texts have END only."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    parts, start = [], 0
    while start < len(data):
        stop = start + SLICE
        while stop < len(data) and not _SPACE[data[stop]]:
            stop += 1
        part = data[start:stop]
        inside = np.concatenate([[False], ~_SPACE[part], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        power = _powers(len(part))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[part] * power[0][:len(part)])])
        hashes = (sums[edges[1::2]] - sums[edges[::2]]) * power[1][edges[::2]]
        hashes ^= hashes >> np.uint64(29)
        parts.append(hashes * STEP)
        start = stop
    return np.concatenate([*parts, [END]])


_known_powers = [np.zeros(0, np.uint64)] * 2


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    if len(_known_powers[0]) < n:
        for i, base in enumerate((int(STEP), pow(int(STEP), -1, 1 << 64))):
            factors = np.full(max(n, 4096), base, dtype=np.uint64)
            factors[0] = 1
            _known_powers[i] = np.cumprod(factors)
    return _known_powers


@dataclass
class Words:
    """The first level: frequent words (sorted hashes) with their counts and
    ranks, probabilities by rank, and those of a word in each hash group."""

    hashes: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    by_rank: np.ndarray
    by_group: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Code (rank, or RARE plus 31 bits of the hash) and count (0: not frequent) of each word."""
        rare = (hashes >> np.uint64(33)).astype(np.int64) + RARE
        if not len(self.hashes):
            return rare, np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, self.ranks[at], rare), np.where(known, self.counts[at], 0)

    def chances(self, codes: np.ndarray) -> np.ndarray:
        """Probability of each word without context."""
        values = self.by_group[codes % GROUPS]
        frequent = codes < RARE
        values[frequent] = self.by_rank[codes[frequent]]
        return values


def _store(spark: SparkSession, arrays: dict[str, np.ndarray]) -> str:
    """Write arrays as one file in the shared folder and hand it to all executors."""
    header, pieces, at = [], [], 0
    for name, array in arrays.items():
        raw = np.ascontiguousarray(array).tobytes()
        header.append(f"{name} {array.dtype.str} {at} {len(array)}")
        pieces.append(raw + bytes(-len(raw) % 8))
        at += len(pieces[-1])
    names = "\n".join(header).encode()
    content = len(names).to_bytes(8, "little") + names + bytes(-len(names) % 8) + b"".join(pieces)
    name = f"words-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{run_folder(spark, 'language-model')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    for start in range(0, len(content), 1 << 23):
        out.write(bytearray(content[start:start + (1 << 23)]))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def load(name: str) -> Words:
    """Map a stored word level into memory; call it in a task."""
    raw = np.memmap(SparkFiles.get(name), dtype=np.uint8, mode="r")
    size = int(raw[:8].view("<u8")[0])
    start, arrays = 8 + size + -size % 8, {}
    for line in bytes(raw[8:8 + size]).decode().split("\n"):
        key, kind, at, count = line.split()
        at, kind = start + int(at), np.dtype(kind)
        arrays[key] = raw[at:at + int(count) * kind.itemsize].view(kind)
    return Words(**arrays)


def rounded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-byte codes and the 256 evenly spaced values they stand for."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1)
    low, high = values.min(), values.max()
    codes = np.rint((values - low) * (255 / (high - low) if high > low else 0.0))
    return codes.astype(np.uint8), np.linspace(low, high, 256)


class Level:
    """A trie level: n-grams as parent and 32-bit code of the next word, and
    rounded values of each."""

    def __init__(self, keys: np.ndarray, *values: np.ndarray) -> None:
        self.keys, self.values = EliasFano.of(keys), [rounded(v) for v in values]

    def find(self, keys: np.ndarray, at_once: int = 200_000) -> np.ndarray:
        """Place of each key, or -1."""
        return np.concatenate([np.zeros(0, np.int64), *(
            self.keys.find(keys[i:i + at_once]) for i in range(0, len(keys), at_once))])

    def value(self, number: int, places: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
        codes, centres = self.values[number]
        if not len(codes):
            return np.broadcast_to(otherwise, places.shape)
        return np.where(places >= 0, centres[codes[np.maximum(places, 0)]], otherwise)


def log_chances(known: Words, word: np.ndarray, last: np.ndarray, before: np.ndarray, trained: np.ndarray,
                followed: np.ndarray) -> np.ndarray:
    """Each token's part of its text's log10 probability, from a trie of the trained ones.

    Tokens are given by the word before them (an index into ``followed``, the
    number of trained tokens after each such word), their own code (``last``) and
    the code two before. A part is the token's blended count, less the weight
    that its pair has as the context of the next token."""
    pairs, pair = np.unique((word << 32) | last, return_inverse=True)
    n = np.bincount(pair, trained, len(pairs))
    parent, code = pairs >> 32, pairs & 0xFFFFFFFF
    blended = np.log10((n + PAIR_WEIGHT * known.chances(code)) / (followed[parent] + PAIR_WEIGHT))
    ends = code == known.find(np.array([END]))[0][0]
    seen = n > 0
    second = Level(pairs[seen], blended[seen], np.log10(n[seen] + TRIPLE_WEIGHT))
    place = second.find(pairs)
    short = second.value(0, place, blended)
    context = np.where(ends, 0.0, second.value(1, place, np.log10(TRIPLE_WEIGHT)))

    deep = before != NOTHING
    inside = np.flatnonzero(deep & (place[pair] >= 0))
    triples, triple = np.unique((place[pair[inside]] << 32) | before[inside], return_inverse=True)
    n = np.bincount(triple, trained[inside], len(triples))
    shorter = np.log10(TRIPLE_WEIGHT) + short[seen][triples >> 32]
    third = Level(triples[n > 0], np.log10(n + 10 ** shorter)[n > 0])
    chance = short[pair] + np.where(deep, np.log10(TRIPLE_WEIGHT), 0.0)
    chance[inside] = third.value(0, third.find(triples), shorter)[triple]
    return chance - context[pair]


def pack(array: np.ndarray) -> bytes:
    """Compressed bytes of an array, first bytes of all numbers first."""
    raw = np.ascontiguousarray(array.view(np.uint8).reshape(len(array), array.itemsize).T).tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, codec="zstd", asbytes=True)


def unpack(packed: pa.Scalar, kind: type) -> np.ndarray:
    content = packed.as_py()
    size, width = int.from_bytes(content[:8], "little"), np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(content[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(width, size // width).T).view(kind).ravel()


def count_words(texts: DataFrame) -> DataFrame:
    """(key, n): how often each word hash occurs in the ``text`` column. Tasks add
    up their own words before any row moves."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def summed() -> tuple[np.ndarray, np.ndarray]:
            distinct, where = np.unique(np.concatenate([w[0] for w in waiting]), return_inverse=True)
            return distinct, np.bincount(where, np.concatenate([w[1] for w in waiting])).astype(np.int64)

        def rows(found) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["key", "n"])

        for batch in batches:
            for start in range(0, len(batch), 1_000):
                hashes = np.concatenate([word_hashes(t.as_py()) for t in batch["text"][start:start + 1_000]])
                waiting.append(np.unique(hashes.view(np.int64), return_counts=True))
                held += len(waiting[-1][0])
                if held > 3_000_000:
                    waiting = [summed()]
                    held = len(waiting[0][0])
                    if held > 2_000_000:
                        yield rows(waiting.pop())
                        held = 0
        if waiting:
            yield rows(summed())

    return texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def first_level(counts: DataFrame, tokens: int) -> Words:
    """The word level from the counts of all words. An unseen word is one more in its group."""
    frequent = F.col("n") >= FREQUENT * tokens
    table = counts.where(frequent).toArrow().sort_by("key")  # at most 1 / FREQUENT rows
    hashes, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
    groups = counts.where(~frequent).groupBy(
        (F.shiftrightunsigned("key", 33) % GROUPS).alias("place")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    total, words = np.full(GROUPS, 1 / GROUPS), np.ones(GROUPS)
    total[groups["place"].to_numpy()] += groups["n"].to_numpy()
    words[groups["place"].to_numpy()] += groups["words"].to_numpy()
    order, by_count = np.argsort(hashes), np.argsort(-n, kind="stable")
    ranks = np.empty(len(n), np.int64)
    ranks[by_count] = np.arange(len(n))
    return Words(hashes[order], n[order], ranks[order], n[by_count] / (tokens + 1), total / words / (tokens + 1))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """Start, end and token hashes of stretches of texts."""
    start, found, held = 0, [], 0
    for i, text in enumerate(batch["text"]):
        found.append(word_hashes(text.as_py()))
        held += len(found[-1])
        if held >= BLOCK_TOKENS or i + 1 == len(batch):
            yield start, i + 1, found
            start, found, held = i + 1, [], 0


def score(docs: DataFrame, trained: Column) -> DataFrame:
    """Score the ``text`` of every row with a model of those for which ``trained`` holds.

    Adds n_tokens, n_known (tokens seen in training), train_tokens, base_score
    (log10 under add-one word frequencies) and score (log10 under the model). The
    other columns stay, except any named ``text`` or like an added one; one at
    least must stay. A null text has only its end, and a null ``trained`` is false."""
    spark = docs.sparkSession
    learns = F.coalesce(trained, F.lit(False))
    counts = materialize(count_words(docs.where(learns)), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    name = _store(spark, vars(first_level(counts, tokens)))
    shards = 1 + tokens // SHARD_TOKENS
    hot = max(FREQUENT * tokens, tokens / shards / 4)  # followers from which a word is spread

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, block = load(name), TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end, found in _blocks(batch):
                lengths = np.array([len(f) for f in found])
                hashes, begins = np.concatenate(found), np.cumsum(lengths) - lengths
                last, n = known.find(hashes)
                word, followers, before = np.roll(hashes, 1), np.roll(n, 1), np.roll(last, 2)
                word[begins] = END
                followers[begins] = known.find(np.array([END]))[1][0]
                before[begins] = NOTHING
                second = begins[lengths > 1] + 1
                before[second] = known.find(np.array([END]))[0][0]
                spread = followers >= hot
                root = np.where(spread, word + ((last % 64 + 1).astype(np.uint64) << np.uint64(20)), word) * STEP
                owner = 2 * np.repeat(np.arange(end - start), lengths) + np.repeat(
                    batch["trained"][start:end].to_numpy(zero_copy_only=False), lengths)

                order = np.argsort(root)
                root = root[order]
                first = np.flatnonzero(np.concatenate([[True], root[1:] != root[:-1]]))
                sizes = np.diff(np.append(first, len(root)))
                followers = np.where(spread, followers, 0)[order][first]
                shard = ((root[first] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
                cuts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1], [True]]))
                tokens_at = np.append(first, len(root))
                last, before, owner = (a[order].astype(np.uint32) for a in (last, before, owner))
                parts = [[pack(a) for a in (
                    root[first[i:j]], sizes[i:j].astype(np.uint32), followers[i:j], *(
                        a[tokens_at[i]:tokens_at[j]] for a in (last, before, owner)))] for i, j in zip(cuts, cuts[1:])]
                rows = batch["document"][start:end]
                yield pa.RecordBatch.from_arrays([
                    pa.array([*shard[cuts[:-1]], block % shards], pa.int32()), pa.array([block] * len(cuts), pa.int64()),
                    pa.array([*parts, [pack(lengths)]], pa.list_(pa.binary())),
                    pa.ListArray.from_arrays(pa.array([0] * len(cuts) + [len(rows)], pa.int32()), rows),
                ], names=["shard", "block", "parts", "documents"])
                block += 1

    def score_shard(table: pa.Table) -> pa.Table:
        whole = pc.greater(pc.list_value_length(table["documents"]), 0)
        sent = table.filter(pc.invert(whole))
        passed = table.filter(whole).select(["block", "parts", "documents"])
        if not len(sent):
            return passed
        kinds = (np.uint64, np.uint32, np.int64, np.uint32, np.uint32, np.uint32)
        pieces = [[unpack(p, kind) for p, kind in zip(parts, kinds)] for parts in sent["parts"]]
        lengths = [len(p[3]) for p in pieces]
        roots, sizes, followers, last, before, owner = (np.concatenate(p) for p in zip(*pieces))
        distinct_roots, at = np.unique(roots, return_inverse=True)
        word, learnt = np.repeat(at, sizes), (owner & 1).astype(np.float64)
        followed = np.bincount(word, learnt, len(distinct_roots))
        told = followers > 0  # words spread over shards, whose counts come along
        followed[at[told]] = followers[told]
        chance = log_chances(load(name), word, last.astype(np.int64), before.astype(np.int64), learnt, followed)
        base, end, sums = np.log10(followed + 1), 0, []
        for length in lengths:
            start, end = end, end + length
            mine, context = owner[start:end] >> 1, word[start:end]
            some = np.flatnonzero(np.bincount(mine))
            sums.append([pack(some.astype(np.uint32)), *(pack(np.bincount(mine, v)[some].astype(kind)) for v, kind in (
                (followed[context] > 0, np.uint32), (base[context], np.float64), (chance[start:end], np.float32)))])
        scored = pa.Table.from_arrays([sent["block"], pa.array(sums, pa.list_(pa.binary())), sent["documents"]],
                                      names=passed.column_names)
        return pa.concat_tables([passed, scored.cast(passed.schema)])

    def add_up(table: pa.Table) -> pa.Table:
        whole = pc.greater(pc.list_value_length(table["documents"]), 0)
        row = table.filter(whole)
        lengths = unpack(row["parts"][0][0], np.int64)
        total = np.zeros((3, len(lengths)))
        for parts in table.filter(pc.invert(whole))["parts"]:
            some = unpack(parts[0], np.uint32)
            for i, kind in enumerate((np.uint32, np.float64, np.float32)):
                total[i, some] += unpack(parts[i + 1], kind)
        return pa.Table.from_arrays(
            [pc.list_flatten(row["documents"]), pa.array(lengths), pa.array(total[0].astype(np.int64)),
             pa.array(total[1] - lengths * np.log10(tokens + distinct + 1)), pa.array(total[2])],
            names=["document", *(a for a in added if a != "train_tokens")])

    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in (*added, "text"))).alias("document"), "text",
                       learns.alias("trained"))
    document = rows.schema["document"].dataType
    passed_on = (T.StructType().add("block", "long").add("parts", T.ArrayType(T.BinaryType()))
                 .add("documents", T.ArrayType(document)))
    sent = rows.mapInArrow(send, T.StructType([T.StructField("shard", T.IntegerType()), *passed_on]))
    result = T.StructType([T.StructField("document", document)]).add("n_tokens", "long").add(
        "n_known", "long").add("base_score", "double").add("score", "double")
    return (sent.groupBy("shard").applyInArrow(score_shard, passed_on).groupBy("block").applyInArrow(add_up, result)
            .select("document.*", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model that a seventh of them did not train."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", (F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 7 == 2).alias("held_out"))
    return score(docs, ~F.col("held_out"))
