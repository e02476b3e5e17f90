"""Exact removal of long passages that occur more than once in a corpus of bytes.

A byte goes if any ``LENGTH``-byte string over it also starts somewhere else.  Comparing every
such string with all others would move far more data than the corpus has, so:

1. Anchors are chosen by content alone: in each ``LENGTH``-byte string, the gram of ``GRAM`` bytes
   with the smallest hash.  Equal strings hold equal anchors, and only they are looked at further.
2. An anchor's context is all bytes that a string over the anchor can reach.  Where a whole
   context occurs twice, all of it goes.  This settles copies with one hash for each anchor.
3. Contexts that share an anchor but differ, as at the edge of a copied passage, are brought
   together once each, and their strings compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.text import PIECE, mix

LENGTH = 200
GRAM = 80  # longer than most lines that many documents share
REACH = LENGTH - GRAM
#: Contexts of one anchor compared in one task; those of an anchor with more are compared as rows.
TOGETHER = 5000
_BASE = 0x9E3779B97F4A7C15


def _rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` bytes, put together from runs of powers of two."""
    power, size, run = _BASE, 1, mix(data.astype(np.uint64) + np.uint64(1))
    total, done = None, 0
    while True:
        if length & size:
            part = run[done:done + len(data) - length + 1]
            total = part.copy() if total is None else total * np.uint64(power) + part
            done += size
        if done == length:
            return mix(total)
        run = run[:-size] * np.uint64(power) + run[size:]
        power, size = power * power % (1 << 64), size * 2


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values, size = best(values[:-size], values[size:]), size * 2
    return best(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are smallest in some ``LENGTH``-byte string."""
    places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for start in range(0, len(text) - LENGTH + 1, PIECE):
        grams = _rolling(np.frombuffer(text[start:start + PIECE + LENGTH - 1], np.uint8), GRAM)
        least = _slide(grams, REACH + 1, np.minimum)
        edge = np.zeros(REACH, np.uint64)
        found = np.flatnonzero(_slide(np.r_[edge, least, edge], REACH + 1, np.maximum) >= grams)
        places.append(found + start)
        hashes.append(grams[found])
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[first]


def _context(text: bytes, place: int) -> tuple[int, int]:
    return max(0, place - REACH), min(len(text), place + LENGTH)


def _find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            place, gram = anchors(text)
            if len(place):
                spans = [_context(text, p) for p in place.tolist()]
                # The anchor's place counts: two anchors of a short text can have the same bytes around them.
                context = [xxhash.xxh3_64_intdigest(text[a:b], p - a) for p, (a, b) in zip(place.tolist(), spans, strict=True)]
                yield pd.DataFrame({"doc_id": doc_id, "gram": gram.view(np.int64), "context": np.array(context, np.uint64).view(np.int64),
                                    "start": [a for a, _ in spans], "stop": [b for _, b in spans]})


def _cut_contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc_id, text, wanted in zip(batch["doc_id"], batch["text"], batch["wanted"], strict=True):
            yield pd.DataFrame([(x["gram"], doc_id, x["start"], x["copied"], text[x["start"]:x["stop"]]) for x in wanted],
                               columns=["gram", "doc_id", "start", "copied", "bytes"])


def _strings(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, context number and offset of every ``LENGTH``-byte string inside the contexts."""
    sizes = np.array([len(x) for x in contexts])
    hashes = _rolling(np.frombuffer(b"".join(contexts), np.uint8), LENGTH)
    owner = np.repeat(np.arange(len(sizes)), sizes - LENGTH + 1)
    first = np.cumsum(sizes) - sizes
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes - LENGTH + 1) - (sizes - LENGTH + 1), sizes - LENGTH + 1)
    return hashes[first[owner] + offset], owner, offset


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated strings in contexts that occur once, for rows of one anchor's contexts."""

    def repeated(grams: list[int], rows: list[dict]) -> pd.DataFrame:
        hashes, owner, offset = _strings([x["bytes"] for x in rows])
        doc, start, copied = (np.array([x[k] for x in rows]) for k in ("doc_id", "start", "copied"))
        key = mix(hashes ^ mix(np.array(grams, np.int64).view(np.uint64))[owner])
        at = start[owner] + offset
        place = mix(mix(doc.astype(np.int64).view(np.uint64))[owner] + at.astype(np.uint64))
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.r_[True, key[order][1:] != key[order][:-1]])
        place = place[order]
        again = ((np.minimum.reduceat(place, first) != np.maximum.reduceat(place, first))
                 | np.maximum.reduceat(copied[owner][order], first))
        hit = np.zeros(len(key), bool)
        hit[order] = np.repeat(again, np.diff(np.r_[first, len(key)]))
        hit = np.flatnonzero(hit & ~copied[owner])
        cut = np.flatnonzero((np.diff(owner[hit]) != 0) | (np.diff(at[hit]) != 1)) + 1
        begin, end = np.r_[0, cut][:len(hit)], np.r_[cut, len(hit)][:len(hit)] - 1
        return pd.DataFrame({"doc_id": doc[owner[hit[begin]]], "start": at[hit[begin]], "stop": at[hit[end]] + LENGTH})

    for batch in batches:
        grams, rows, size = [], [], 0
        for gram, members in zip(batch.column("gram"), batch.column("members"), strict=True):
            members = members.as_py()
            grams += [gram.as_py()] * len(members)
            rows += members
            size += sum(len(x["bytes"]) for x in members)
            if size > PIECE:
                yield pa.RecordBatch.from_pandas(repeated(grams, rows), preserve_index=False)
                grams, rows, size = [], [], 0
        if rows:
            yield pa.RecordBatch.from_pandas(repeated(grams, rows), preserve_index=False)


def _each_string(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            rows = batch.iloc[start:start + 1000]
            hashes, owner, offset = _strings(rows["bytes"].tolist())
            yield pd.DataFrame({"string": hashes.view(np.int64), "doc_id": rows["doc_id"].to_numpy()[owner],
                                "start": rows["start"].to_numpy()[owner] + offset, "copied": rows["copied"].to_numpy()[owner]})


def repeated_runs(texts: DataFrame) -> DataFrame:
    """doc_id, start and stop of byte runs that repeat elsewhere, for ``texts`` (doc_id, text as
    bytes); runs may overlap."""
    found = (texts.mapInPandas(_find_anchors, "doc_id long, gram long, context long, start long, stop long")
             .persist(StorageLevel.DISK_ONLY))
    contexts = (found.groupBy("gram", "context").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "start", "stop")).alias("one"))
                .persist(StorageLevel.DISK_ONLY))
    whole = (found.join(contexts.where(f"times > 1 and one.stop - one.start >= {LENGTH}").select("gram", "context"), ["gram", "context"])
             .select("doc_id", "start", "stop"))
    mixed = contexts.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1").persist(StorageLevel.DISK_ONLY)

    def cut(kinds: DataFrame) -> DataFrame:
        wanted = (contexts.where(f"one.stop - one.start >= {LENGTH}").join(kinds, "gram").groupBy("one.doc_id")
                  .agg(F.collect_list(F.struct("gram", "one.start", "one.stop", (F.col("times") > 1).alias("copied"))).alias("wanted")))
        return texts.join(wanted, "doc_id").mapInPandas(
            _cut_contexts, "gram long, doc_id long, start long, copied boolean, bytes binary")

    near = (cut(mixed.where(F.col("kinds") <= TOGETHER)).groupBy("gram")
            .agg(F.collect_list(F.struct("doc_id", "start", "copied", "bytes")).alias("members"))
            .mapInArrow(_compare, "doc_id long, start long, stop long"))
    runs, large = whole.union(near), mixed.where(F.col("kinds") > TOGETHER)
    if large.isEmpty():
        return runs
    strings = (cut(large).mapInPandas(_each_string, "string long, doc_id long, start long, copied boolean")
               .persist(StorageLevel.DISK_ONLY))
    place = F.struct("doc_id", "start")
    again = (strings.groupBy("string").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.max("copied").alias("copied"))
             .where("a != b or copied").select("string"))
    far = strings.where("not copied").join(again, "string").select("doc_id", "start", (F.col("start") + LENGTH).alias("stop"))
    return runs.union(far)


def _keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(batch["doc_id"], batch["text"], batch["runs"], strict=True):
            kept, spans, upto = [], [], 0
            for start, stop in sorted((x["start"], x["stop"]) for x in (runs if runs is not None else ())):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], stop)
                else:
                    spans.append([start, stop])
            for start, stop in spans:
                kept.append(text[upto:start])
                upto = stop
            kept = b"".join([*kept, text[upto:]])
            rows.append((doc_id, len(text), [{"start": a, "stop": b} for a, b in spans], hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept_sha256", "kept"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, spans (the maximal removed runs of bytes, start to
    stop), kept_sha256 and kept, the bytes that are left.

    All occurrences of a repeated string go, the first included; strings are judged on the
    input.  Matches never cross documents.  Null texts count as empty; texts below ``LENGTH``
    bytes keep everything.  Bytes are cut without regard to characters, so ``kept`` need not be
    valid UTF-8.  Rows without an id are left out; ids must be unique.
    """
    texts = (documents.where("doc_id is not null")
             .select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")))
    runs = repeated_runs(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    return (texts.join(runs, "doc_id", "left")
            .mapInPandas(_keep, "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, "
                                "kept_sha256 string, kept binary"))
