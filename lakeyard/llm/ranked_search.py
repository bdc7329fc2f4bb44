"""Ranked search for the documents that best match some words.

The documents are dealt into shards, each with an inverted index: for every term
the documents that hold it and how often, in compressed blocks. A block also
tells the most occurrences and the shortest document in it, which bound what any
of its documents can score for the term. Within a shard documents are numbered by
length, so that a block's documents are alike and the bound is tight.

Block-Max MaxScore: once a query has enough hits, its terms of small weight can't
lift a document among them alone. Only the lists of the other, essential terms
are read through. The documents found there are looked up in the remaining lists,
unless the bounds of the blocks that may hold them already rule them out; such
blocks are never decompressed. The shards' best hits are merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from lakeyard.llm.columns import word_runs
from lakeyard.session import materialize

SHARD_DOCS, SHARD_TERMS = 8_192, 4_000_000  # a shard is closed at either
BLOCK = 128  # documents per compressed block
FIRST_WINDOW = 512  # documents looked through before the first hits prune others
QUERIES = 1_024  # searched together in a shard

# Terms are letters, digits and all characters beyond ASCII; A-Z become a-z.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

INDEX = "shard long, term binary, block int, first int, last int, size long, most int, least long, data binary"


def packed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whole numbers in as few groups of seven bits as each needs, and where each ends."""
    values = values.astype(np.uint64)
    width = np.ones(len(values), dtype=np.int64)
    for k in range(1, 9):
        width += values >= np.uint64(1 << 7 * k)
    ends = np.cumsum(width)
    data = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    for k in range(int(width.max(initial=0))):
        more = width > k
        byte = (values[more] >> np.uint64(7 * k) & np.uint64(127)).astype(np.uint8)
        data[(ends - width)[more] + k] = byte | (width[more] > k + 1).astype(np.uint8) << 7
    return data, ends


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` was given."""
    raw = np.frombuffer(data, dtype=np.uint8)
    ends = np.flatnonzero(raw < 128)
    starts = np.append(0, ends + 1)[:-1]
    place = np.arange(len(raw)) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((raw & 127).astype(np.int64) << 7 * place, starts) if len(raw) else np.zeros(0, np.int64)


class Shard:
    """Gathers documents and turns them into index rows."""

    def __init__(self) -> None:
        self.terms: defaultdict[bytes, int] = defaultdict()
        self.terms.default_factory = self.terms.__len__
        self.ids, self.lengths, self.found, self.counts = [], [], [], []
        self.size = 0

    def add(self, doc_id: int, text: bytes) -> None:
        runs = [np.fromiter(map(self.terms.__getitem__, words), np.int64, len(words)) for words in word_runs(text.translate(FOLD))]
        if length := sum(map(len, runs)):
            terms, counts = np.unique(np.concatenate(runs), return_counts=True)
            self.ids.append(doc_id)
            self.lengths.append(length)
            self.found.append(terms)
            self.counts.append(counts)
            self.size += length

    def full(self) -> bool:
        return len(self.ids) >= SHARD_DOCS or self.size >= SHARD_TERMS

    def rows(self, shard: int) -> pa.RecordBatch:
        """One row per block, and one with an empty term: its data are the ids and
        lengths of the shard's documents, ``size`` their number, ``least`` all their terms."""
        ids, lengths = np.array(self.ids), np.array(self.lengths)
        by_length = np.lexsort((ids, lengths))
        number = np.empty(len(ids), np.int64)
        number[by_length] = np.arange(len(ids))
        term, count = np.concatenate(self.found), np.concatenate(self.counts)
        doc = np.repeat(number, [len(f) for f in self.found])
        order = np.argsort(term * len(ids) + doc)
        term, count, doc = term[order], count[order], doc[order]
        begins = np.flatnonzero(np.diff(term, prepend=-1))
        within = np.arange(len(term)) - np.repeat(begins, np.diff(begins, append=len(term)))
        starts = np.flatnonzero(within % BLOCK == 0)
        sizes = np.diff(starts, append=len(term))
        steps = np.diff(doc, prepend=0)
        steps[starts] = 0  # a block's first document is stored beside it
        data, ends = packed(np.stack([steps, count], axis=1).ravel())
        documents = np.stack([ids[by_length], lengths[by_length]]).astype("<i8").tobytes()
        offsets = np.concatenate([[0], ends[2 * (starts + sizes) - 1]]).astype(np.int32)
        blocks = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        columns = [within[starts] // BLOCK, doc[starts], doc[starts + sizes - 1], sizes,
                   np.maximum.reduceat(count, starts), np.minimum.reduceat(lengths[by_length][doc], starts)]
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64())
        extra = (0, 0, 0, len(ids), 0, int(lengths.sum()))
        names = pa.array(self.terms, pa.binary()).take(pa.array(term[starts]))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(starts) + 1, shard)), pa.concat_arrays([names, pa.array([b""], pa.binary())]),
             *(pa.array(np.append(c, x), k) for c, x, k in zip(columns, extra, kinds)),
             pa.concat_arrays([blocks, pa.array([documents], pa.binary())])], names=[c.split()[0] for c in INDEX.split(", ")])


def build_index(docs: DataFrame) -> DataFrame:
    """The inverted index of ``docs`` (doc_id, text): all terms of all whole texts.

    Documents without a term, and rows without a doc_id, are left out. A repeated
    row counts each time. Write the result once and search it as often as wanted."""
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, number = Shard(), TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shard.add(doc_id.as_py(), text.as_py() or b"")
                if shard.full():
                    yield shard.rows(number)
                    shard, number = Shard(), number + 1
        if shard.ids:
            yield shard.rows(number)

    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(indexed, INDEX)


@F.arrow_udf(ArrayType(BinaryType()))
def terms_of(texts: pa.Array) -> pa.Array:
    """The terms of each text in order, repeats included."""
    return pa.array([[w for words in word_runs((t.as_py() or b"").translate(FOLD)) for w in words] for t in texts], pa.list_(pa.binary()))


class TermList:
    """A term's blocks in one shard."""

    def __init__(self, rows: pa.Table, malus: np.ndarray, malus_of) -> None:
        self.first, self.last = rows["first"].to_numpy(), rows["last"].to_numpy()
        self.bounds = gain(rows["most"].to_numpy().astype(np.int64), malus_of(rows["least"].to_numpy()))
        self.data, self.malus = rows["data"], malus
        self.bound = int(self.bounds.max())
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def block(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents of block ``k`` and what the term gives each, per unit of weight."""
        if k not in self.read:
            steps, counts = unpacked(self.data[k].as_py()).reshape(-1, 2).T
            docs = self.first[k] + np.cumsum(steps)
            self.read[k] = docs, gain(counts, self.malus[docs])
        return self.read[k]


def gain(count: np.ndarray, malus: np.ndarray) -> np.ndarray:
    """What ``count`` occurrences give in a document with this length malus."""
    return 1_000_000_000 * count // (1_000 * count + 8 * malus)


def search_shard(lists: list[tuple[int, TermList]], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the ``k`` best documents, for lists with their weights."""
    lists = sorted(lists, key=lambda x: x[0] * x[1].bound)
    reach = np.cumsum([0] + [w * x.bound for w, x in lists])  # most that the first lists give together
    best, best_ids, floor = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
    end, size = 0, FIRST_WINDOW
    while end < len(ids):
        start, end, size = end, min(len(ids), end + size), 2 * size
        essential = int(np.searchsorted(reach, floor)) - 1  # lists before it can't reach the floor together
        scores = np.zeros(end - start, np.int64)
        for weight, postings in lists[essential:]:
            for b in range(int(np.searchsorted(postings.last, start)), int(np.searchsorted(postings.first, end))):
                docs, gains = postings.block(b)
                if docs[0] < start or docs[-1] >= end:
                    inside = slice(*np.searchsorted(docs, [start, end]))
                    docs, gains = docs[inside], gains[inside]
                scores[docs - start] += weight * gains
        found = np.flatnonzero(scores)
        for i in range(essential - 1, -1, -1):  # the rest, most promising first
            weight, postings = lists[i]
            found = found[scores[found] + reach[i + 1] >= floor]
            if not len(found):
                break
            block = np.minimum(np.searchsorted(postings.last, found + start), len(postings.last) - 1)
            held = (postings.first[block] <= found + start) & (postings.last[block] >= found + start)
            fit = scores[found] + np.where(held, weight * postings.bounds[block], 0) + reach[i] >= floor
            found, block, held = found[fit], block[fit], held[fit]
            for b in np.unique(block[held]).tolist():
                docs, gains = postings.block(b)
                asked = found[held & (block == b)]
                at = np.minimum(np.searchsorted(docs, asked + start), len(docs) - 1)
                scores[asked] += np.where(docs[at] == asked + start, weight * gains[at], 0)
        found = found[scores[found] >= floor]
        if len(found):
            best, best_ids = np.concatenate([best, scores[found]]), np.concatenate([best_ids, ids[start + found]])
            order = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[order], best_ids[order]
            floor = int(best[-1]) if len(best) == k else 1
    return best, best_ids


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of a written ``index`` for each row of ``queries``
    (query_id, text), all that score above 0 if fewer.

    A document scores, for each term of the query, repeats included, the term's
    weight times a gain that grows with its occurrences and shrinks with the
    document's length. Ties go to the smaller doc_id. Repeated queries are
    answered each. Returns query_id, rank, doc_id and score."""
    asked = materialize(queries.select(F.monotonically_increasing_id().alias("query"), "query_id",
                                       terms_of(F.col("text").cast("binary")).alias("terms")), "queries")
    groups = max(1, -(-asked.count() // QUERIES))
    wanted = materialize(asked.select("query", F.explode("terms").alias("term")).groupBy("query", "term").agg(
        F.count("*").alias("times")), "terms")
    docs, terms = index.where("term = X''").agg(F.sum("size"), F.sum("least")).first()
    if not docs:
        docs, terms = 0, 1
    held = index.join(wanted.select("term").distinct(), "term").groupBy("term").agg(F.sum("size").alias("documents"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * docs + 2) / (2 * F.col("documents") + 1)))
    weighted = wanted.join(held, "term").select(
        "term", "query", (F.col("times") * weight).alias("weight"), F.pmod(F.xxhash64("query"), F.lit(groups)).alias("part"))
    askers = materialize(weighted.where("weight > 0").groupBy("part", "term").agg(
        F.collect_list(F.struct("query", "weight")).alias("askers")).union(  # one group of queries holds QUERIES or so
        index.sparkSession.range(groups).select("id", F.lit(b""), F.array().cast("array<struct<query: long, weight: long>>"))), "askers")

    def malus_of(length: np.ndarray) -> np.ndarray:
        return 25 + 75 * length.astype(np.int64) * docs // terms

    def searched(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("term", "ascending"), ("block", "ascending")])
        names = rows["term"].to_pylist()
        starts = [i for i, name in enumerate(names) if i == 0 or name != names[i - 1]] + [len(names)]
        ids, lengths = np.frombuffer(rows["data"][0].as_py(), "<i8").reshape(2, -1)
        malus, by_query = malus_of(lengths), defaultdict(list)
        for start, end in zip(starts[1:], starts[2:]):
            postings = TermList(rows.slice(start, end - start), malus, malus_of)
            for asker in rows["askers"][start].as_py():
                by_query[asker["query"]].append((asker["weight"], postings))
        hits = [(query, *search_shard(lists, ids, k)) for query, lists in by_query.items()]
        counts = [len(h[1]) for h in hits]
        return pa.table({"query": pa.array(np.repeat(np.array([h[0] for h in hits], np.int64), counts)),
                         "doc_id": pa.array(np.concatenate([np.zeros(0, np.int64), *(h[2] for h in hits)])),
                         "score": pa.array(np.concatenate([np.zeros(0, np.int64), *(h[1] for h in hits)]))})

    lists = index.join(askers, "term").withColumn("askers", F.when(F.col("block") == 0, F.col("askers")))
    hits = lists.groupBy("shard", "part").applyInArrow(searched, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.select("query", "query_id"), "query").select("query_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item, by its words.

    Returns item_id, rank, doc_id and score."""
    index = materialize(build_index(spark.read.parquet(f"{sf_dir}/documents.parquet")), "index")
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").select(F.col("item_id").alias("query_id"), "text")
    return search(index, items, 10).withColumnRenamed("query_id", "item_id")
