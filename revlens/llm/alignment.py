"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

Both tokenizers split the same bytes, so two tokens are linked wherever their byte ranges
overlap, and a text falls into groups where both end a token at the same byte.  The index is
inverted: for each pair of token ids it holds compressed bitmaps of the documents that link
them.  Documents are numbered within blocks; a block has one bitmap per pair and binary digit
of the number of links (a multiplicity plane), so the popcount of the planes' union is the
number of documents, and the sum of popcounts weighted by digit is the number of links.
Scores return to the documents by walking the same bitmaps with each pair's corpus count.

A block holds at most ``BLOCK_DOCUMENTS`` documents and about ``BLOCK_POSTINGS`` postings, which
bounds a task's memory; bitmaps of different blocks never meet, so a pair that every
document holds is just one bitmap in each block.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import fresh_dir

BLOCK_DOCUMENTS = 1 << 16
BLOCK_POSTINGS = 3 << 20
#: Characters that are encoded and linked at a time; a longer text goes alone.
CHUNK = 1 << 20
#: From this many documents on, a bitmap of bits is smaller than a list of 16-bit numbers.
DENSE = BLOCK_DOCUMENTS // 16

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_GAP = re.compile(r"\s{4096}")

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_DOCUMENT = pa.struct([("slot", pa.int32()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in _COUNTS)])
_POSTING = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n_docs", pa.int64()), ("n_links", pa.int64()),
                      ("planes", pa.list_(pa.binary()))])
_INDEX = ("block long, document struct<slot: int, doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long>, "
          "groups string, posting struct<a: int, b: int, n_docs: long, n_links: long, planes: array<binary>>")


class ByteLevelBpe:
    """A byte-level BPE vocabulary (a ``tokenizers`` JSON file), reading special tokens as plain text.

    The splitting is that of the file's own library, run by a faster one; texts with a gap of
    thousands of blanks, which the faster one refuses, take the file's own."""

    def __init__(self, content: bytes):
        import tiktoken

        model = json.loads(content)["model"]
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ids = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if all(c in byte for c in token)}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        merged = [bytes(byte[c] for c in left + right) for left, right in pairs]
        order = dict.fromkeys([*sorted((x for x in ids if len(x) == 1), key=ids.get), *merged])
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token
        self._ids = np.array([ids[x] for x in order], np.int32)
        self._fast = tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens={},
                                       mergeable_ranks={x: i for i, x in enumerate(order)})
        self._content, self._own = content, None

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for text in texts:
            if _LONG_GAP.search(text):
                yield np.array(self._exact().encode(text, add_special_tokens=False).ids, np.int32)
            else:
                yield self._ids[np.array(self._fast.encode_ordinary(text), np.int32)]

    def _exact(self):
        if self._own is None:
            from tokenizers import Tokenizer
            self._own = Tokenizer.from_str(self._content.decode("utf-8"))
            self._own.encode_special_tokens = True
        return self._own


class Pieces:
    """A ``sentencepiece`` model, which puts a blank before each text itself."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_proto=content)
        names = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.tokens = [bytes([int(name[3:5], 16)]) if self._model.is_byte(i) else name.replace("▁", " ").encode("utf-8")
                       for i, name in enumerate(names)]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for ids in self._model.encode(texts, num_threads=1):
            yield np.array(ids, np.int32)


class Linker:
    """Encodes texts with both tokenizers and links what overlaps."""

    def __init__(self, bpe: bytes, pieces: bytes):
        self.a, self.b = ByteLevelBpe(bpe), Pieces(pieces)
        self.len_a, self.len_b = (np.array([len(x) for x in t.tokens], np.int64) for t in (self.a, self.b))
        # Every id as it is written in a group: followed by a comma, or by the sign that ends its side.
        self.written = [f"{i}{end}" for size, last in ((len(self.len_a), "|"), (len(self.len_b), ";"))
                        for i in range(size) for end in (",", last)]

    def _encoded(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Position and token ids of the texts that both tokenizers reproduce byte by byte."""
        at = [i for i, text in enumerate(texts) if text]
        full = [" " + texts[i] for i in at]
        for i, text, a, b in zip(at, full, self.a.encode(full), self.b.encode([texts[i] for i in at])):
            data = text.encode("utf-8")
            if all(b"".join(map(t.tokens.__getitem__, ids.tolist())) == data for t, ids in ((self.a, a), (self.b, b))):
                yield i, a, b

    def link(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """For each text the numbers of tokens (a and b), groups and links, and its groups as text
        (``a1,a2|b1;a3|b2,b3``); for all links, the text's position and the linked pair."""
        counts, groups = np.zeros((len(texts), 4), np.int64), [""] * len(texts)
        found = list(self._encoded(texts))
        if not found:
            return counts, groups, np.empty(0, np.int64), np.empty(0, np.int64)
        at = np.array([i for i, _, _ in found])
        a, b = (np.concatenate([x[side] for x in found]) for side in (1, 2))
        end_a, end_b = self.len_a[a].cumsum(), self.len_b[b].cumsum()
        stops_a, stops_b = (np.zeros(int(end_a[-1]) + 1, bool) for _ in range(2))
        stops_a[end_a], stops_b[end_b] = True, True
        edges = np.flatnonzero(stops_a | stops_b)  # each stretch between edges is one link
        in_a, in_b = stops_a[edges], stops_b[edges]
        both = in_a & in_b
        token_a, token_b, group = in_a.cumsum() - in_a, in_b.cumsum() - in_b, both.cumsum() - both

        first = np.array([[len(x), len(y)] for _, x, y in found]).cumsum(0)  # tokens up to each text's end
        last = np.searchsorted(edges, end_a[first[:, 0] - 1])  # the edge that ends each text
        totals = np.c_[first, group[last] + 1, last + 1]
        counts[at] = np.diff(totals, axis=0, prepend=0)
        linked = a[token_a].astype(np.int64) * len(self.len_b) + b[token_b]

        # The ids in the order in which they are written: side a of a group, then its side b.
        before_a, before_b = np.r_[0, token_a[both] + 1], np.r_[0, token_b[both] + 1]
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[group[in_a]]] = a * 2 + both[in_a]
        order[np.arange(len(b)) + before_a[group[in_b] + 1]] = (b + len(self.len_a)) * 2 + both[in_b]
        start = 0
        for i, stop in zip(at, first.sum(1)):
            groups[i] = "".join(map(self.written.__getitem__, order[start:stop].tolist()))[:-1]
            start = stop
        return counts, groups, np.repeat(at, counts[at, 3]), linked


def _chunks(texts: list[str | None], most: int) -> Iterator[range]:
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > most:
            yield range(start, i)
            start, size = i, 0
        size += len(text or "") + 1
    if start < len(texts):
        yield range(start, len(texts))


def _planes(keys: np.ndarray, times: np.ndarray, width: int) -> pa.StructArray:
    """The postings of a block: ``keys`` are distinct and sorted (pair, then document), ``times`` their links."""
    pair, slot = keys >> 16, (keys & 0xFFFF).astype("<u2")
    n_planes = int(times.max()).bit_length()
    rows = [np.flatnonzero(times >> p & 1) for p in range(n_planes)]
    at = np.concatenate(rows)
    plane = np.repeat(np.arange(n_planes), [len(x) for x in rows])
    order = (np.searchsorted(pair, pair[at]) * n_planes + plane).argsort(kind="stable")
    at, plane = at[order], plane[order]
    new = np.flatnonzero(np.r_[True, (pair[at][1:] != pair[at][:-1]) | (plane[1:] != plane[:-1])])
    # Every plane up to a pair's highest has its place in the list, empty ones too.
    pairs, start, n_docs = np.unique(pair, return_index=True, return_counts=True)
    n_links = np.add.reduceat(times, start)
    lists = np.r_[0, np.array([int(x).bit_length() for x in np.maximum.reduceat(times, start)]).cumsum()]
    sizes = np.zeros(lists[-1], np.int64)
    place = lists[np.searchsorted(pairs, pair[at][new])] + plane[new]
    sizes[place] = np.diff(np.r_[new, len(at)])
    data, ends = slot[at], np.r_[0, sizes.cumsum()]
    parts, done = [], 0
    for i in np.flatnonzero(sizes >= DENSE):
        bits = np.zeros(BLOCK_DOCUMENTS, bool)
        bits[data[ends[i]:ends[i + 1]]] = True
        parts += [data[done:ends[i]].tobytes(), np.packbits(bits, bitorder="little").tobytes()]
        done = ends[i + 1]
    parts.append(data[done:].tobytes())
    lengths = np.where(sizes >= DENSE, BLOCK_DOCUMENTS // 8, sizes * 2)
    offsets = np.r_[0, lengths.cumsum()].astype(np.int32)
    bitmaps = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(b"".join(parts))])
    return pa.StructArray.from_arrays(
        [pa.array((pairs // width).astype(np.int32)), pa.array((pairs % width).astype(np.int32)), pa.array(n_docs.astype(np.int64)),
         pa.array(n_links), pa.ListArray.from_arrays(pa.array(lists.astype(np.int32)), bitmaps)], fields=list(_POSTING))


def _slots(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The documents of each bitmap: the bitmap's number and the document's, for all of them."""
    lengths = pc.binary_length(bitmaps).to_numpy()
    dense = lengths == BLOCK_DOCUMENTS // 8
    which = [np.repeat(np.flatnonzero(~dense), lengths[~dense] // 2)]
    slots = [np.frombuffer(b"".join(bitmaps.filter(pa.array(~dense)).to_pylist()), "<u2")]
    for i in np.flatnonzero(dense):
        found = np.flatnonzero(np.unpackbits(np.frombuffer(bitmaps[i].as_py(), np.uint8), bitorder="little"))
        which.append(np.full(len(found), i))
        slots.append(found.astype("<u2"))
    return np.concatenate(which), np.concatenate(slots)


def _index(bpe, pieces, block_postings: int):
    """The task that links documents and returns their rows and, block by block, the postings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        linker = Linker(bpe.value, pieces.value)
        width, task = len(linker.len_b), TaskContext.get().partitionId() << 32
        block, slot, held, size = task, 0, [], 0

        def rows(documents: pa.Array, groups: pa.Array, postings: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(groups), block)), documents, groups, postings],
                                              ["block", "document", "groups", "posting"])

        def postings() -> Iterator[pa.RecordBatch]:
            if not size:
                return
            keys, times = np.concatenate([k for k, _ in held]), np.concatenate([t for _, t in held])
            order = keys.argsort(kind="stable")  # the union of the chunks' bitmaps, which share no document
            found = _planes(keys[order], times[order], width)
            for start in range(0, len(found), 20_000):
                part = found.slice(start, 20_000)
                yield rows(pa.nulls(len(part), _DOCUMENT), pa.nulls(len(part), pa.string()), part)

        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for chunk in _chunks(texts, min(CHUNK, block_postings)):
                if slot + len(chunk) > BLOCK_DOCUMENTS or size > block_postings:
                    yield from postings()
                    block, slot, held, size = block + 1, 0, [], 0
                counts, groups, at, linked = linker.link([texts[i] for i in chunk])
                numbers = [pa.array(np.arange(slot, slot + len(chunk), dtype=np.int32)), ids.slice(chunk.start, len(chunk)),
                           *(pa.array(c) for c in np.ascontiguousarray(counts.T))]
                yield rows(pa.StructArray.from_arrays(numbers, fields=list(_DOCUMENT)), pa.array(groups, pa.string()),
                           pa.nulls(len(chunk), _POSTING))
                if len(at):
                    held.append(np.unique(linked << 16 | at + slot, return_counts=True))
                    size += len(held[-1][0])
                slot += len(chunk)
        yield from postings()

    return run


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of all pairs in the documents of one block."""
    total, best, seen = (np.zeros(BLOCK_DOCUMENTS, t) for t in (np.int64, np.int64, bool))
    block = None
    for batch in batches:
        if not len(batch):
            continue
        block = batch.column("block")[0]
        count, is_best = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("count", "is_best"))
        planes = batch.column("planes")
        offsets = planes.offsets.to_numpy()
        row = np.repeat(np.arange(len(batch)), np.diff(offsets))
        digit = np.arange(len(row)) - (offsets[:-1] - offsets[0])[row]
        bitmap, slot = _slots(planes.flatten())
        links = np.int64(1) << digit[bitmap]
        np.add.at(total, slot, links * count[row[bitmap]])
        np.add.at(best, slot, links * is_best[row[bitmap]])
        seen[slot] = True
    if block is not None:
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array([block.as_py()] * len(slots), pa.int64()), pa.array(slots.astype(np.int32)), pa.array(best[slots]), pa.array(total[slots])],
            ["block", "slot", "n_best", "count_sum"])


def _content(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


class Alignment:
    """The links between two tokenizers over ``documents`` (doc_id, text).

    ``bpe`` and ``pieces`` are the tokenizers' files, by default those in ``TOKENIZER_DIR``; the
    driver reads them, and tasks get their content (a vocabulary, whatever the corpus).
    ``groups`` says what to keep of the text of a document's groups, for example a digest.  The index is written once below the shared work folder.

    Every input row gives one row, repeated rows and ids too.  Texts that are null or empty, or
    that a tokenizer doesn't reproduce byte by byte, have no tokens.  Other columns play no part.
    """

    def __init__(self, documents: DataFrame, bpe: str | None = None, pieces: str | None = None,
                 groups: Callable[[Column], Column] = lambda text: text, block_postings: int = BLOCK_POSTINGS):
        spark, folder = documents.sparkSession, os.environ.get("TOKENIZER_DIR", "")
        contents = [spark.sparkContext.broadcast(_content(path or os.path.join(folder, name)))
                    for path, name in ((bpe, "byte_bpe_50k.json"), (pieces, "piece_bpe_32k.model"))]
        index = documents.select("doc_id", "text").mapInArrow(_index(*contents, block_postings), _INDEX)
        path = fresh_dir(spark, "alignment")
        index.withColumn("groups", groups(F.col("groups"))).write.parquet(path)
        stored = spark.read.parquet(path)
        self._documents = stored.where("document is not null").select("block", "document.*", "groups")
        self._postings = stored.where("posting is not null").select("block", "posting.*")

    def pairs(self) -> DataFrame:
        """One row per linked pair: a, b, n_docs, n_links, and whether no other pair of ``b`` has more links."""
        pairs = self._postings.groupBy("a", "b").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links"))
        most = F.max("n_links").over(Window.partitionBy("b"))  # at most one row per id of the first tokenizer
        return pairs.withColumn("is_best", F.col("n_links") == most)

    def documents(self) -> DataFrame:
        """One row per document: doc_id, n_a, n_b, n_groups, n_links, groups; n_best, its links whose pair
        is the best of its ``b``; count_sum, the corpus-wide counts of its links' pairs added up."""
        pairs = self.pairs().select("a", "b", F.col("n_links").alias("count"), "is_best")
        scores = (self._postings.select("block", "a", "b", "planes").join(pairs, ["a", "b"])
                  .select("block", "planes", "count", "is_best").groupBy("block")
                  .applyInArrow(_score, "block long, slot int, n_best long, count_sum long"))
        return self._documents.join(scores, ["block", "slot"], "left").select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")), "groups")
