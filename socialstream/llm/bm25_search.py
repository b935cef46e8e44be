"""Exact top-k search by BM25 over sharded inverted indexes with block-max pruning.

Documents are dealt into shards of bounded size.  A shard's inverted index keeps, for every
word and block of documents, the largest share that the word adds to a score there.  For a
query, the sums of these shares bound the scores of every block.  As in block-max WAND (Ding
and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011) only blocks whose
bound exceeds the score of the k-th best document so far are opened, the most promising
first, so the result is exact.  Words found in a large part of the documents would make these
bounds loose; their scores are computed for all documents of the shard at once instead, and
the bounds add only the other words to them.

Word statistics are taken over all documents before the shards are searched.  Scores from
different shards are therefore comparable, and the best of the shards' results are the best
of all.

Documents are dealt into as many parts as the cluster has cores, and each part gets a copy of the
queries, so neither the copies nor the results grow faster than the input.  A task first puts the
queries into a temporary file, then indexes its documents shard by shard and asks every shard all
queries.  What a query has found so far tells which blocks of the next shards can be left closed.
Memory holds one shard's index, a few queries and the best documents found for each.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialstream.llm.word_hashes import ranges, text_blocks, word_hashes
from socialstream.session import cut_lineage

K1 = 1.2
B = 0.75
SHARD_DOCUMENTS = 6144
BLOCK = 256
FIRST_BLOCKS = 4
QUERIES_AT_ONCE = 64
# Words in at least this part of a shard's documents, and so many of them at most, are scored by a matrix.
FREQUENT = 1 / 24
MOST_FREQUENT = 512


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of every text and how often each occurs."""
    for batch in batches:
        words, counts = [], []
        for block in text_blocks(batch.column(batch.num_columns - 1)):
            hashes, first = word_hashes(block)
            for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                own, times = np.unique(hashes[a:b], return_counts=True)
                words.append(own)
                counts.append(times)
        offsets = pa.array(np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int32))
        flat = [np.concatenate(x or [np.empty(0, kind)]).astype(kind) for x, kind in ((words, np.uint64), (counts, np.int32))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.ListArray.from_arrays(offsets, pa.array(flat[0].view(np.int64))), pa.ListArray.from_arrays(offsets, pa.array(flat[1]))],
            [*batch.schema.names[:-1], "words", "counts"],
        )


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch: in how many of its texts every word occurs."""
    for batch in _word_counts(batches):
        words, n = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])


class ShardIndex:
    """The inverted index of one shard.

    Words found in a large part of the documents have their shares in a matrix, so one product
    scores many queries; all other words have postings, with the largest share per block.
    """

    def __init__(self, parts: list[tuple[np.ndarray, ...]], mean_length: float):
        """Of documents given as ``ids, sizes, words, counts`` in parts, which are emptied to free their memory."""
        ids, sizes, words, counts = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        documents = len(ids)
        # Documents that share their most frequent word lie in the same blocks.
        most_frequent, filled = np.zeros(documents, np.uint64), sizes > 0
        if len(words):
            key = (np.minimum(counts, (1 << 20) - 1).astype(np.uint64) << np.uint64(44)) | (words.view(np.uint64) >> np.uint64(20))
            most_frequent[filled] = np.maximum.reduceat(key, (np.cumsum(sizes) - sizes)[filled])
            del key
        order = np.argsort(most_frequent & np.uint64((1 << 44) - 1), kind="stable")
        place = ranges((np.cumsum(sizes) - sizes)[order], sizes[order])
        self.ids, sizes, words, counts = ids[order], sizes[order], words[place], counts[place]
        del place
        doc = np.repeat(np.arange(documents, dtype=np.int32), sizes)
        lengths = np.bincount(doc, counts, minlength=documents)
        by_word = np.argsort(words, kind="stable")
        words, doc, counts = words[by_word], doc[by_word], counts[by_word]
        del by_word
        share = (K1 * (1 - B + B * lengths / mean_length))[doc]
        share += counts
        np.divide(counts, share, out=share)
        share *= K1 + 1
        del counts

        first = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]])) if len(words) else np.empty(0, np.int64)
        self.words, found_in = words[first], np.diff(np.append(first, len(words)))
        self.blocks = (documents + BLOCK - 1) // BLOCK
        del words
        frequent = np.flatnonzero(found_in >= max(documents * FREQUENT, 1))
        frequent = frequent[np.argsort(-found_in[frequent], kind="stable")[:MOST_FREQUENT]]
        self.row = np.full(len(first), -1, np.int32)
        self.row[frequent] = np.arange(len(frequent))
        distinct = len(first)
        self.shares = np.zeros((len(frequent), self.blocks * BLOCK))
        for row, word in enumerate(frequent):
            own = slice(first[word], first[word] + found_in[word])
            self.shares[row, doc[own]] = share[own]

        # An entry is one word in one block of documents.
        listed = np.repeat(self.row < 0, found_in)
        number = np.repeat(np.arange(distinct, dtype=np.int32), found_in)[listed]
        self.doc, self.share = doc[listed], share[listed]
        del doc, share, listed, first
        block = self.doc // BLOCK
        starts = np.flatnonzero(np.concatenate([[True], (number[1:] != number[:-1]) | (block[1:] != block[:-1])])) if len(number) else np.empty(0, np.int64)
        self.entry_start, self.entry_block = np.append(starts, len(number)).astype(np.int32), block[starts]
        self.entry_most = np.maximum.reduceat(self.share, starts) if len(starts) else np.empty(0)
        self.word_start = np.searchsorted(number[starts], np.arange(distinct + 1))

    def search(self, sizes: np.ndarray, words: np.ndarray, weights: np.ndarray, least: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per query, ids and scores of the best ``k`` documents; equal scores prefer the smaller id.

        Query ``i`` has the next ``sizes[i]`` of the words and their weights, and looks for scores of ``least[i]`` or more.
        """
        at = np.searchsorted(self.words, words)
        at[at == len(self.words)] = 0
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        query, at, weights = np.repeat(np.arange(len(sizes)), sizes)[known], at[known], weights[known]
        row = self.row[at]
        frequent = row >= 0
        places = query[frequent] * len(self.shares) + row[frequent]
        asked = np.bincount(places, weights[frequent], minlength=len(sizes) * len(self.shares)).reshape(len(sizes), -1)
        known_part = asked @ self.shares
        most = known_part.reshape(len(sizes), self.blocks, BLOCK).max(axis=2)
        query, at, weights = query[~frequent], at[~frequent], weights[~frequent]
        ends = np.searchsorted(query, np.arange(len(sizes) + 1))
        for i in range(len(sizes)):
            own = slice(ends[i], ends[i + 1])
            yield self._best(known_part[i], most[i], at[own], weights[own], least[i], k)

    def _best(self, known_part: np.ndarray, most: np.ndarray, at: np.ndarray, weights: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best documents, given every document's score by frequent words and its maximum per block."""
        sizes = self.word_start[at + 1] - self.word_start[at]
        entries = ranges(self.word_start[at], sizes)
        weights = np.repeat(weights, sizes)
        blocks = self.entry_block[entries]
        bound = (most + np.bincount(blocks, weights * self.entry_most[entries], minlength=self.blocks)) * (1 + 1e-9)
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        # The other words only add to a score, so k documents reach this one.
        least = max(float(least), float(np.partition(known_part, -k)[-k]) if len(known_part) >= k else 0.0)
        ids, scores, opened, step = np.empty(0, np.int64), np.empty(0), 0, FIRST_BLOCKS
        while opened < len(order) and bound[order[opened]] >= least:
            now = order[opened : opened + step]
            now = now[bound[now] >= least]
            opened, step = opened + step, step * 4
            chosen = np.zeros(self.blocks, bool)
            chosen[now] = True
            of_now = chosen[blocks]
            part = entries[of_now]
            lengths = self.entry_start[part + 1] - self.entry_start[part]
            postings = ranges(self.entry_start[part], lengths)
            total = np.bincount(self.doc[postings], np.repeat(weights[of_now], lengths) * self.share[postings], minlength=len(known_part))
            total = np.where(np.repeat(chosen, BLOCK), total + known_part, 0.0)
            hits = np.flatnonzero(total >= max(least, 1e-300))
            ids, scores = np.concatenate([ids, self.ids[hits]]), np.concatenate([scores, total[hits]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            least = max(least, scores[-1]) if len(scores) == k else least
        return ids, scores


class _Queries:
    """The queries of one part in a temporary file, and the best ``k`` documents found for each."""

    def __init__(self, file, k: int):
        self.file, self.k, self.ids, self.best = file, k, [], []

    def add(self, ids: np.ndarray, sizes: np.ndarray, words: np.ndarray, weights: np.ndarray) -> None:
        ends = np.concatenate([[0], np.cumsum(sizes)])
        for first in range(0, len(ids), QUERIES_AT_ONCE):
            some = slice(first, first + QUERIES_AT_ONCE)
            own = slice(ends[first], ends[min(first + QUERIES_AT_ONCE, len(ids))])
            for values in (sizes[some], words[own], weights[own]):
                np.save(self.file, values)
            self.ids.append(ids[some].copy())
            self.best.append([(np.empty(0, np.int64), np.empty(0))] * len(ids[some]))

    def ask(self, index: ShardIndex) -> None:
        self.file.seek(0)
        for best in self.best:
            sizes, words, weights = (np.load(self.file) for _ in range(3))
            least = np.array([scores[-1] if len(scores) == self.k else 0.0 for _, scores in best])
            for i, found in enumerate(index.search(sizes, words, weights, least, self.k)):
                if len(found[0]):
                    ids, scores = (np.concatenate(x) for x in zip(best[i], found))
                    order = np.lexsort((ids, -scores))[: self.k]
                    best[i] = ids[order], scores[order]

    def results(self) -> Iterator[pa.RecordBatch]:
        for queries, best in zip(self.ids, self.best):
            found = [np.repeat(queries, [len(ids) for ids, _ in best]), *(np.concatenate(x) for x in zip(*best))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "id", "score"])


def _search_parts(k: int, documents: int, mean_length: float, shard_documents: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryFile() as file:
            queries, held, waiting = _Queries(file, k), [], 0
            # The queries of a part come before its documents; a task may get several parts.
            part = None
            for batch in batches:
                numbers, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
                runs = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
                for a, b in zip([0, *runs], [*runs, batch.num_rows]):
                    if numbers[a] != part:
                        if held:
                            queries.ask(ShardIndex(held, mean_length))
                        yield from queries.results()
                        file.seek(0)
                        part, queries, held, waiting = numbers[a], _Queries(file, k), [], 0
                    rows = batch.slice(a, b - a)
                    if asks[a]:
                        words, counts, n = (rows.column(i).flatten().to_numpy() for i in (4, 5, 6))
                        weights = counts * np.log1p((documents - n + 0.5) / (n + 0.5))
                        queries.add(rows.column(2).to_numpy(), rows.column(4).value_lengths().to_numpy().astype(np.int64), words, weights)
                        continue
                    if not queries.ids:
                        continue
                    for first in range(0, b - a, shard_documents):
                        for counted in _word_counts([rows.select(["id", "text"]).slice(first, shard_documents)]):
                            if waiting + counted.num_rows > shard_documents:
                                queries.ask(ShardIndex(held, mean_length))
                                waiting = 0
                            words, counts = (counted.column(i).flatten().to_numpy() for i in (1, 2))
                            held.append((counted.column(0).to_numpy().copy(), counted.column(1).value_lengths().to_numpy().astype(np.int64), words, counts))
                            waiting += counted.num_rows
            if held:
                queries.ask(ShardIndex(held, mean_length))
            yield from queries.results()

    return search


def top_documents(
    docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", shard_documents: int = SHARD_DOCUMENTS,
    parts: int | None = None,
) -> DataFrame:
    """The ``k`` best documents for every query: ``query_id, rank, id, score``.

    Both tables have ``id_col`` and ``text_col``; every word of a query counts, as often as it
    occurs.  Only documents that share a word with the query are found, so a query may have fewer
    than ``k`` results, and one that is null or without words has none.  Equal scores are ranked
    by id.  Documents that repeat an id are documents of their own; queries that repeat an id
    are one query with the words of all.  Other columns are ignored; an empty table gives an empty result.
    Documents are searched in ``parts`` tasks, by default one per core of the cluster.
    """
    def columns(rows: DataFrame) -> DataFrame:
        return rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))

    frequencies = columns(docs).select("text").mapInArrow(_document_frequencies, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    size = columns(docs).agg(F.count("*"), F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()
    documents, mean_length = size[0], (size[1] or 0) / max(size[0], 1)
    parts = parts or docs.sparkSession.sparkContext.defaultParallelism

    asked = columns(queries).mapInArrow(_word_counts, "id bigint, words array<bigint>, counts array<int>")
    asked = asked.select("id", F.inline(F.arrays_zip("words", "counts"))).join(frequencies, F.col("words") == F.col("word"))
    asked = asked.groupBy("id").agg(F.collect_list(F.struct("word", "counts", F.col("n").cast("int").alias("n"))).alias("asked"))
    asked = cut_lineage(asked.select("id", *(F.col(f"asked.{name}").alias(name) for name in ("word", "counts", "n"))))

    dealt = columns(docs).select(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), F.lit(False).alias("asks"), "id", "text")
    copies = asked.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks"), "id", F.col("word").alias("words"), "counts", F.col("n").alias("known_in"))
    rows = dealt.unionByName(copies, allowMissingColumns=True).repartitionById(parts, F.col("part")).sortWithinPartitions("part", F.desc("asks"))
    found = rows.mapInArrow(_search_parts(k, documents, mean_length, shard_documents), "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
