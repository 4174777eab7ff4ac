"""Packing documents into token windows next to lexically related ones, found by a sharded BM25 index.

All texts are encoded once.  Every ``every``-th document asks the whole corpus for its best BM25 neighbours: its most
telling words are looked up in an index of all documents, which is sharded by document and holds just the words that
are asked for.  A document so named keeps its best link too.  Documents are laid out by groups that hang together by
their best links; each run of about ``shard_tokens`` ids in that order is a shard of its own for the packing.

A window starts with a seed, the document that the last window cut or else the next unused one.  The shard's index
ranks its unused documents by BM25 for the seed's most telling tokens, and they fill the window in that order;
where none shares such a token, the next one in the layout follows.  The last document is cut at the window's end.
What a shard leaves passes on to the next, and a task's last ids make windows whose lengths are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.llm.components import connected_components
from lapwise.llm.shared import small, stored
from lapwise.llm.tokens import encoder, forget_encoder
from lapwise.llm.words import _powers, mix

K1, B = 1.2, 0.75
#: words in documents that one shard of the corpus index holds
SHARD_ENTRIES = 1 << 20
SEGMENT = "rows binary, sizes binary, owners binary, words binary, counts binary"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _encoded(spec, end_id: int):
    """doc_id, text -> doc_id, the ids with the end id, and a number of the row's own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for i, ids, sizes in encode.encode(batch.column(1)):
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                begin = np.cumsum(sizes + 1) - sizes - 1
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
                    None, pa.py_buffer(np.append(begin, len(ids)).astype(np.int64) * ids.itemsize), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(i, len(sizes)), raw.cast(pa.binary()),
                    pa.array(np.arange(row, row + len(sizes)))], ["doc_id", "ids", "row"])
                row += len(sizes)

    return run


def _frequencies(kind: np.dtype, size: int):
    """ids -> how many of the task's documents have each token."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoder()  # all texts are encoded
        found, last = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for raw in batch.column(0):
                ids = np.frombuffer(raw.as_buffer(), kind)
                places = np.arange(len(ids))
                last[ids] = places
                found[ids[last[ids] == places]] += 1  # each token counts at the last of its places
        there = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(found[there])], ["token", "docs"])

    return run


def _telling(terms: np.ndarray, idf: np.ndarray, query_terms: int) -> np.ndarray:
    """The ``query_terms`` rarest of the terms."""
    return terms[np.argpartition(-idf[terms], query_terms)[:query_terms]] if len(terms) > query_terms else terms


def _words(column: pa.Array, kind: np.dtype, opens: np.ndarray, most: int = 1 << 20):
    """For runs of documents of about ``most`` ids: the first row, the ids, where documents start, where words start,
    a hash of each word, and its document.

    A word is a run of ids that starts with a space or line feed or begins the document; the end id is none.
    """
    column = column.cast(pa.large_binary())
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] // kind.itemsize
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
        edges = at[i : j + 1] - at[i]
        ids = np.frombuffer(column.buffers()[2], kind)[at[i] : at[j]]
        first = opens[ids]
        first[edges[:-1]] = first[edges[1:] - 1] = True
        begin = np.flatnonzero(first)
        end = np.append(begin[1:], len(ids))
        up, down = _powers(len(ids))
        sums = np.zeros(len(ids) + 1, np.uint64)
        np.cumsum((ids.astype(np.uint64) + np.uint64(1)) * up[: len(ids)], out=sums[1:])
        kept = np.delete(np.arange(len(begin)), np.searchsorted(begin, edges[1:] - 1))
        begin, end = begin[kept], end[kept]
        keys = mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))
        yield i, ids, edges, begin, keys, np.searchsorted(edges, begin, "right") - 1
        i = j


def _questions(stats, kind: np.dtype, opens: np.ndarray, query_terms: int):
    """ids, row -> the ``query_terms`` most telling words of each document, those whose tokens are the rarest together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, _ = stats.value
        for batch in batches:
            rows = batch.column(1).to_numpy()
            for i, ids, edges, begin, keys, owner in _words(batch.column(0), kind, opens):
                if not len(keys):
                    continue
                # a word's tokens end where the next word starts; the end id weighs nothing
                weight = idf[ids]
                weight[edges[1:] - 1] = 0
                rarity = np.add.reduceat(weight, begin)
                order = np.lexsort((keys, -rarity, owner))
                keys, owner = keys[order], owner[order]
                new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1]))  # equal words are neighbours
                keys, owner = keys[new], owner[new]
                kept = np.arange(len(owner)) - np.searchsorted(owner, owner) < query_terms
                yield pa.RecordBatch.from_arrays([pa.array(rows[i + owner[kept]]), pa.array(keys[kept].view(np.int64))], ["row", "word"])

    return run


def _segments(asked, kind: np.dtype, opens: np.ndarray):
    """ids, row -> pieces of the index: the documents that hold words of ``asked`` (sorted), and how often each does."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = asked.value
        low = np.uint64((1 << 22) - 1)
        there = np.zeros(1 << 22, bool)
        there[words & low] = True
        for batch in batches:
            rows = batch.column(1).to_numpy()
            for i, _, edges, _, keys, owner in _words(batch.column(0), kind, opens):
                may = np.flatnonzero(there[keys & low])
                keys, owner = keys[may], owner[may]
                at = np.minimum(np.searchsorted(words, keys), len(words) - 1)
                hit = words[at] == keys
                pairs, counts = np.unique(owner[hit] * len(words) + at[hit], return_counts=True)
                parts = [rows[i : i + len(edges) - 1], np.diff(edges), (pairs // len(words)).astype(np.int32), (pairs % len(words)).astype(np.int32), counts.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in parts], [x.split()[0] for x in SEGMENT.split(", ")])

    return run


def _holders(words: int):
    """words of segments -> in how many of the task's documents each is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(words, np.int64)
        for batch in batches:
            for raw in batch.column(0):
                found += np.bincount(np.frombuffer(raw.as_buffer(), np.int32), minlength=words)
        there = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(found[there])], ["word", "docs"])

    return run


def holders_of(index: DataFrame, words: int, tasks: int) -> DataFrame:
    """word, docs: in how many documents of the index each word is.

    Each task counts all words, so no more than ``tasks`` do it: one for each piece of a large table would send most words anew.
    """
    counts = index.select("words").coalesce(tasks).mapInArrow(_holders(words), "word long, docs long")
    return counts.groupBy("word").agg(F.sum("docs").alias("docs"))


def _first(question: np.ndarray, other: np.ndarray, score: np.ndarray, links: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``links`` best documents of each question, the smaller row first on ties."""
    order = np.lexsort((other, -score, question))
    order = order[np.arange(len(order)) - np.searchsorted(question[order], question[order]) < links]
    return question[order], other[order], score[order]


class _Index:
    """An inverted index with BM25 weights over some segments."""

    def __init__(self, segments: list[tuple], idf: np.ndarray, mean: float):
        rows, sizes, owners, words, counts = zip(*segments, strict=True)
        before = np.cumsum([0, *(len(x) for x in rows[:-1])])
        docs = np.concatenate([x + np.int32(b) for x, b in zip(owners, before, strict=True)])
        self.rows, sizes, words, tf = (np.concatenate(x) for x in (rows, sizes, words, counts))
        weights = idf[words] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes / mean)[docs])
        order = np.argsort(words, kind="stable")
        self.docs, self.weights = docs[order], weights[order]
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=len(idf)))])

    def best(self, asking: np.ndarray, ends: np.ndarray, asked: np.ndarray, links: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """question, other, score: the ``links`` best documents here for every question.

        A document's score is the sum of its weights for the question's words.  Questions that few entries answer are
        summed together, by sorting; the others one by one, in an array of all documents.
        """
        low = self.begin[asked]
        held = self.begin[asked + 1] - low
        hits = np.diff(np.concatenate([[0], np.cumsum(held)])[ends])
        few = hits <= 512
        size = np.cumsum(np.where(few, hits, 0))
        for k in range(int(size[-1] >> 20) + 1):
            some = np.flatnonzero(few & (hits > 0) & (size >> 20 == k))
            pairs = np.concatenate([np.empty(0, np.int64), *(np.arange(ends[q], ends[q + 1]) for q in some)]) if len(some) else np.empty(0, np.int64)
            n = held[pairs]
            if not n.sum():
                continue
            at = np.arange(n.sum()) + np.repeat(low[pairs] - (np.cumsum(n) - n), n)
            keys = np.repeat(some, hits[some]) * len(self.rows) + self.docs[at]
            order = np.argsort(keys, kind="stable")
            keys = keys[order]
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            score = np.add.reduceat(self.weights[at[order]], new)
            question, other = keys[new] // len(self.rows), self.rows[keys[new] % len(self.rows)]
            own = asking[question] == other
            yield _first(question[~own], other[~own], score[~own], links)
        mine = np.flatnonzero(np.isin(self.rows, asking))
        places = dict(zip(self.rows[mine], mine, strict=True))
        for q in np.flatnonzero(~few):
            pairs = slice(ends[q], ends[q + 1])
            at = [slice(x, x + n) for x, n in zip(low[pairs].tolist(), held[pairs].tolist(), strict=True) if n]
            scores = np.bincount(np.concatenate([self.docs[x] for x in at]), np.concatenate([self.weights[x] for x in at]), -(-len(self.rows) // 64) * 64)
            if (own := places.get(asking[q])) is not None:
                scores[own] = 0
            tops = scores.reshape(64, -1).max(0)  # the best of as many groups score no more than the best of all
            least = np.partition(tops, -links)[-links] if len(tops) > links else 0
            found = np.flatnonzero(scores >= max(least, 1e-300))
            yield _first(np.full(len(found), q), self.rows[found], scores[found], links)


def _neighbours(shared, links: int):
    """Segments -> row, other, score: the ``links`` best of the task's documents for each question.

    Segments with some ``SHARD_ENTRIES`` entries make a shard of the index; what the last ones found is kept along.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoder()
        asking, ends, asked, idf, mean = shared.value
        found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        held: list[tuple] = []
        size = 0

        def searched() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            return _first(*(np.concatenate(x) for x in zip(found, *_Index(held, idf, mean).best(asking, ends, asked, links), strict=True)), links)

        for batch in batches:
            for i in range(batch.num_rows):
                held.append(tuple(np.frombuffer(batch.column(k)[i].as_buffer(), t) for k, t in enumerate((np.int64, np.int64, np.int32, np.int32, np.int32))))
                size += len(held[-1][3])
                if size >= SHARD_ENTRIES:
                    found = searched()
                    held, size = [], 0
        if held:
            found = searched()
        yield pa.RecordBatch.from_arrays([pa.array(asking[found[0]]), pa.array(found[1]), pa.array(found[2])], ["row", "other", "score"])

    return run


def search_tasks(entries: int, parallel: int) -> int:
    """How many tasks search an index of that many entries.

    As many as can run at once, so that each question gets few partial answers, but no task takes more than some
    four shards: its part of the index comes to Python in one batch.
    """
    return max(parallel, -(-entries // (4 * SHARD_ENTRIES)))


def corpus_links(encoded: DataFrame, stats, kind: np.dtype, opens: np.ndarray, *, every: int, query_terms: int, links: int, pass_documents: int = 50_000) -> DataFrame:
    """row, other, score: the ``links`` best BM25 neighbours, among all documents, of those whose doc_id ``every`` divides.

    ``encoded`` has doc_id, ids and row.  The questions go to all tasks, ``pass_documents`` of them at a time.
    """
    spark = encoded.sparkSession
    asking = encoded.where(F.col("doc_id") % every == 0).select("ids", "row")
    questions = stored(asking.mapInArrow(_questions(stats, kind, opens, query_terms), "row long, word long"), "questions")
    passes = max(1, -(-questions.select("row").distinct().count() // pass_documents))
    found = None
    for part in range(passes):
        some = questions.where(F.pmod(F.xxhash64("row"), F.lit(passes)) == part).toArrow().sort_by("row")
        if not some.num_rows:
            continue
        words, asked = np.unique(some["word"].to_numpy().view(np.uint64), return_inverse=True)
        index = stored(encoded.select("ids", "row").mapInArrow(_segments(spark.sparkContext.broadcast(words), kind, opens), SEGMENT), "index")
        docs = holders_of(index, len(words), spark.sparkContext.defaultParallelism).toArrow()
        holders = np.zeros(len(words))
        holders[docs["word"].to_numpy()] = docs["docs"].to_numpy()
        count, mean = stats.value[1]
        idf = np.log(1 + (count - holders + 0.5) / (holders + 0.5))
        rows, first = np.unique(some["row"].to_numpy(), return_index=True)
        shared = spark.sparkContext.broadcast((rows, np.append(first, len(asked)), asked, idf, mean))
        order = Window.partitionBy("row").orderBy(F.desc("score"), "other")
        tasks = search_tasks(int(holders.sum()), spark.sparkContext.defaultParallelism)
        best = index.repartition(tasks).mapInArrow(_neighbours(shared, links), "row long, other long, score double").withColumn("place", F.row_number().over(order)).where(F.col("place") <= links)
        best = stored(best.drop("place"), "links")
        found = best if found is None else found.unionByName(best)
    return questions.selectExpr("row", "row other", "0D score").limit(0) if found is None else found


def _grouped(links: DataFrame) -> DataFrame:
    """row, near, inner, outer: its best neighbour, the group by best links, and the group of such groups."""
    top = F.max_by("other", F.struct("score", -F.col("other")))
    near = stored(links.groupBy("row").agg(top.alias("near")), "near")
    roots = connected_components(near.select(F.col("row").alias("a"), F.col("near").alias("b")))
    inner = stored(near.join(roots, near["row"] == roots["node"], "left").select("row", "near", F.coalesce("root", "row").alias("inner")), "inner")
    # a neighbour that has no link itself is in the group of those that name it
    ends = roots.select(F.col("node").alias("other"), F.col("root").alias("to"))
    between = links.join(inner.select("row", "inner"), "row").join(ends, "other", "left").withColumn("to", F.coalesce("to", "other")).where("inner <> to")
    edges = between.groupBy(F.col("inner").alias("a")).agg(F.max_by("to", F.struct("score", -F.col("to"))).alias("b"))
    outer = connected_components(edges)
    return inner.join(outer, inner["inner"] == outer["node"], "left").select("row", "near", "inner", F.coalesce("root", "inner").alias("outer"))


class _Shard:
    """An inverted index with BM25 weights over a bounded run of documents."""

    def __init__(self, docs: list[np.ndarray], idf: np.ndarray, mean: float):
        found = [np.unique(x, return_counts=True) for x in docs]
        self.terms = [t for t, _ in found]
        n = np.array([len(t) for t in self.terms])
        terms, tf = np.concatenate(self.terms), np.concatenate([c for _, c in found])
        norm = np.repeat(K1 * (1 - B + B * np.array([len(x) for x in docs]) / mean), n)
        order = np.argsort(terms, kind="stable")
        self.docs = np.repeat(np.arange(len(docs)), n)[order]
        self.weights = (idf[terms] * tf * (K1 + 1) / (tf + norm))[order]
        self.begin = np.concatenate([[0], np.cumsum(np.bincount(terms, minlength=len(idf)))])
        self.idf, self.free = idf, np.ones(len(docs), bool)
        self.next = 0

    def neighbours(self, seed: int, query_terms: int) -> np.ndarray:
        """BM25 score of each document for the seed's ``query_terms`` rarest terms."""
        terms = _telling(self.terms[seed], self.idf, query_terms)
        at = np.concatenate([np.arange(self.begin[t], self.begin[t + 1]) for t in terms])
        return np.bincount(self.docs[at], self.weights[at], minlength=len(self.free))

    def first_free(self) -> int:
        while self.next < len(self.free) and not self.free[self.next]:
            self.next += 1
        return self.next if self.next < len(self.free) else -1


def _packed(stats, kind: np.dtype, window: int, shard_tokens: int, query_terms: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, (_, mean) = stats.value
        sequence = TaskContext.get().partitionId() << 36
        open_: list[tuple] = []  # pieces of the window in progress: (doc_id, ids, start, length)
        filled = 0
        rows: list[tuple] = []

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for who, ids, start, length in pieces:
                rows.append((who, start, length, zlib.crc32(ids[start : start + length].astype("<u4")), len(ids), sequence, offset))
                offset += length
            sequence += 1

        def put(who, ids: np.ndarray) -> bool:
            """Lay the whole document into windows; true if it closed at least one."""
            nonlocal filled, open_
            start, closed = 0, False
            while start < len(ids):
                length = min(window - filled, len(ids) - start)
                open_.append((who, ids, start, length))
                start, filled = start + length, filled + length
                if filled == window:
                    close(open_)
                    open_, filled, closed = [], 0, True
            return closed

        def pack(docs: list[tuple]) -> None:
            shard = _Shard([ids for _, ids in docs], idf, mean)
            scores = None
            while (at := shard.first_free()) >= 0:
                if scores is not None and scores.max() > 0:
                    at = int(scores.argmax())
                shard.free[at] = False
                if put(*docs[at]) or scores is None:  # a new window, so a new seed: the document that was cut, or this one
                    scores = shard.neighbours(at, query_terms) * shard.free
                scores[at] = 0

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [x.split()[0] for x in PIECES.split(", ")])

        held: list[tuple] = []
        size = 0
        for batch in batches:
            for who, raw in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                held.append((who, np.frombuffer(raw.as_buffer(), kind)))
                size += len(held[-1][1])
                if size >= shard_tokens:
                    pack(held)
                    held, size = [], 0
                    if rows:
                        yield out()
        if held:
            pack(held)
        while open_:  # cut what is left at powers of two
            room, whole = 1 << (filled.bit_length() - 1), []
            filled -= room
            while room:
                who, ids, start, length = open_.pop(0)
                take = min(room, length)
                whole.append((who, ids, start, take))
                room -= take
                if take < length:
                    open_.insert(0, (who, ids, start + take, length - take))
            close(whole)
        if rows:
            yield out()

    return run


def pack_documents(docs: DataFrame, tokenizer: str, *, end_id: int = 1, window: int = 2048, shard_tokens: int = 1_000_000,
                   query_terms: int = 32, links: int = 10, every: int = 1) -> DataFrame:
    """Pieces of all documents (doc_id, text, ...), laid into sequences of at most ``window`` token ids.

    A document's ids are those of its whole text by ``tokenizer`` (the content of a tokenizer file) and ``end_id``;
    a null text counts as empty.  Returns for each piece doc_id, start (the document's ids before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset in the sequence.  Each id
    lies in one piece.  Every sequence is full or has a power of two as its length.  Repeated rows are packed each by
    itself; a null doc_id stays null; other columns are ignored; an empty table gives no pieces.

    Only documents whose doc_id ``every`` divides ask the whole corpus for neighbours.  Each of them meets every document
    that shares a telling word, so on large tables ``every`` sets what the search costs.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer)
    own = encoder(tokenizer)
    kind, vocabulary = own.dtype, len(own.opens)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = stored(texts.mapInArrow(_encoded(spec, end_id), "doc_id long, ids binary, row long"), "encoded")
    total = encoded.agg(F.count("*"), F.sum(F.length("ids"))).first()
    count, mean = total[0], (total[1] or 0) / kind.itemsize / max(1, total[0])
    found = np.zeros(vocabulary)
    for token, n in encoded.select("ids").mapInArrow(_frequencies(kind, vocabulary), "token long, docs long").groupBy("token").agg(F.sum("docs")).collect():
        found[token] = n  # at most one row for each token of the vocabulary
    stats = spark.sparkContext.broadcast((np.log(1 + (count - found + 0.5) / (found + 0.5)), (count, mean)))
    near = corpus_links(encoded, stats, kind, own.opens, every=every, query_terms=query_terms, links=links)
    named = near.groupBy(F.col("other").alias("row")).agg(F.max(F.struct("score", F.col("row").alias("other"))).alias("best")).select("row", "best.other", "best.score")
    laid = encoded.join(small(stored(_grouped(near.unionByName(named)), "groups")), "row", "left")
    order = [F.coalesce("outer", "row"), F.coalesce("inner", "row"), F.coalesce("near", "row"), "row"]
    return laid.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids").mapInArrow(
        _packed(stats, kind, window, shard_tokens, query_terms), PIECES)
