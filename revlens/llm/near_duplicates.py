"""Documents whose five-word shingles overlap, by a chosen-path similarity join.

1. Documents with equal shingle sets form one class; one of them stands for it.
2. Every representative gets a signature of ``COORDINATES`` minimum hashes; two sets agree in
   a coordinate as often as their Jaccard similarity says.
3. In each of several runs, the representatives are split by what they hold in a few sampled
   coordinates.  A bucket that stays large is split again by further coordinates, drawn anew
   for each path.  A pair at the threshold keeps on average one common path per run, so a fixed
   number of runs reaches the wanted recall.
4. Small buckets are compared pair by pair on the signatures, leniently, and what may be
   similar is connected into candidate groups.
5. Inside each group the true shingle sets decide.  Groups beyond ``BLOCK`` documents are cut
   into blocks, and every pair of blocks is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import components
from revlens.llm.text import mix, word_hashes

SHINGLE = 5
COORDINATES = 64
BLOCK = 1000
DEPTH = 3
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: bytes | None, width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; of all words together in a shorter text."""
    own = word_hashes(text)
    width = min(width, len(own))
    if not width:
        return own
    joined = np.full(len(own) - width + 1, width, np.uint64)
    for i in range(width):
        joined = mix(joined * np.uint64(31) + own[i:i + len(joined)])
    return np.unique(joined)


def signature(found: np.ndarray) -> np.ndarray:
    """Minimum of each of ``COORDINATES`` hash functions over a set of shingles."""
    lowest = np.full(COORDINATES, 0xFFFFFFFF, np.uint64)
    for start in range(0, len(found), 4096):
        part = (found[start:start + 4096, None] * _FACTORS) >> np.uint64(32)
        lowest = np.minimum(lowest, part.min(axis=0))
    return lowest.astype(np.uint32).view(np.int32)


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id, same (equal for equal shingle sets), and signature, for texts with words."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = shingles(text)
                if len(found):
                    same = np.array([found.sum(), mix(found).sum()], np.uint64).tobytes()
                    rows.append((doc_id, same, signature(found)))
            yield pd.DataFrame(rows, columns=["doc_id", "same", "signature"])

    return (documents.where("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInPandas(run, "doc_id long, same binary, signature array<int>"))


def runs_needed(threshold: float, recall: float, depth: int = DEPTH) -> int:
    """Runs until a pair at the threshold has met with probability ``recall``.

    A path common to both goes on through a Poisson number of common coordinates, on average
    one; the chance to have a common path of a given depth follows from that of one less."""
    met = 1.0
    for _ in range(depth):
        met = 1 - math.exp(-met)
    return math.ceil(math.log(1 - recall) / math.log(1 - met))


def _first_paths(runs: int, threshold: float) -> Column:
    """The buckets of a signature after the first split of every run."""
    random = np.random.default_rng(11)
    chosen = [(run, int(i)) for run in range(runs)
              for i in np.flatnonzero(random.random(COORDINATES) < 1 / (threshold * COORDINATES))]
    return F.array(*[F.xxhash64(F.lit(run), F.lit(i), F.col("signature")[i]) for run, i in chosen])


def _next_paths(threshold: float) -> Column:
    """The buckets into which a signature goes on from its bucket."""
    span = 1 << 30
    kept = F.filter(F.sequence(F.lit(0), F.lit(COORDINATES - 1)), lambda i: F.pmod(
        F.xxhash64("bucket", i), F.lit(span)) < int(span / (threshold * COORDINATES)))
    return F.transform(kept, lambda i: F.xxhash64("bucket", i, F.get("signature", i)))


def _in_blocks(rows: DataFrame, group: str, size: str, key: str) -> DataFrame:
    """Rows with ``left`` and ``right``: a group beyond ``BLOCK`` rows is dealt into blocks, and
    each row goes to every pair of blocks that holds its own (``part``)."""
    parts = F.ceil(F.col(size) / BLOCK).cast("int")
    return (rows.withColumn("part", F.pmod(F.xxhash64(key), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("left", F.least("part", "other")).withColumn("right", F.greatest("part", "other")).drop("other"))


def leaf_buckets(signatures: DataFrame, threshold: float, runs: int) -> DataFrame:
    """Distinct sets of documents (``members``, sorted) that a last split left together."""
    paths = signatures.select("doc_id", F.explode(_first_paths(runs, threshold)).alias("bucket"),
                              F.lit(None).cast("long").alias("parent"))
    leaves = None
    for depth in range(1, DEPTH + 1):
        sizes = paths.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        met = paths.join(sizes, "bucket").checkpoint()
        last = depth == DEPTH
        # What a split hardly makes smaller is alike throughout: only comparing can tell more.
        splits = (F.col("size") > BLOCK) & F.coalesce(F.col("size") <= F.col("parent") / 2, F.lit(True))
        done = (met if last else met.where(~splits)).drop("parent")
        leaves = done if leaves is None else leaves.unionByName(done)
        if last or met.where(splits).isEmpty():
            break
        paths = (met.where(splits).join(signatures, "doc_id")
                 .select("doc_id", F.explode(_next_paths(threshold)).alias("bucket"), F.col("size").alias("parent")))
    return (_in_blocks(leaves, "bucket", "size", "doc_id").groupBy("bucket", "left", "right")
            .agg(F.array_sort(F.collect_list("doc_id")).alias("members")).where(F.size("members") > 1)
            .select("members").distinct())


def _connect(ids: np.ndarray, signatures: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, int]]:
    """Documents that a chain of similar signatures joins, each with the chain's first document."""
    left = np.arange(len(ids))
    while len(left):
        first, left = int(left[0]), left[1:]
        open_ = [first]
        while open_ and len(left):
            alike = (signatures[left] == signatures[open_.pop()]).sum(axis=1) >= least
            if alike.any():
                yield ids[left[alike]], int(ids[first])
                open_.extend(left[alike].tolist())
                left = left[~alike]


def candidate_links(signatures: DataFrame, threshold: float, runs: int) -> DataFrame:
    """Links (a, b) that join all documents of a bucket whose signatures may be similar enough.

    Signatures four standard deviations below the threshold still count."""
    least = math.floor(COORDINATES * threshold - 4 * math.sqrt(COORDINATES * threshold * (1 - threshold)))
    buckets = leaf_buckets(signatures, threshold, runs).withColumn("bucket", F.xxhash64("members"))
    filled = (buckets.select("bucket", F.explode("members").alias("doc_id")).join(signatures, "doc_id")
              .groupBy("bucket").agg(F.collect_list("doc_id").alias("ids"), F.flatten(F.collect_list("signature")).alias("signatures")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.empty((0, 2), np.int64)]
            for ids, signs in zip(batch.column("ids"), batch.column("signatures"), strict=True):
                ids = ids.values.to_numpy(zero_copy_only=False)
                signs = signs.values.to_numpy(zero_copy_only=False).reshape(len(ids), -1)
                order = np.argsort(ids)  # chains in different buckets then mostly start alike
                ids, signs = ids[order], signs[order]
                links += [np.column_stack([found, np.full(len(found), first)]) for found, first in _connect(ids, signs, least)]
            a, b = np.concatenate(links).T
            yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return filled.select("ids", "signatures").mapInArrow(compare, "a long, b long")


def _verify(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Each document's number of similar documents in the other block of a pair of blocks (in its
    own, if the pair is one block), copies included, and the smallest document that a chain of
    such links leads to."""
    rows = rows.sort_values("doc_id")
    sets = [shingles(text) for text in rows["text"]]
    sizes = np.array([len(x) for x in sets])
    ids, copies, part = (rows[x].to_numpy() for x in ("doc_id", "copies", "part"))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    bounds = np.r_[0, np.cumsum(np.bincount(code))]
    owners, ends = owner[order], np.cumsum(sizes)
    two = rows["left"].iloc[0] != rows["right"].iloc[0]
    first = np.arange(len(sets))
    linked, links = [], []
    for i, end in enumerate(ends.tolist()):
        own = code[end - sizes[i]:end]
        common = np.zeros(len(sets), np.int64)
        many = bounds[own + 1] - bounds[own]
        own, many = own[many > 1], many[many > 1]
        if len(own):
            at = np.arange(many.sum()) + np.repeat(bounds[own] - np.cumsum(many) + many, many)
            common = np.bincount(owners[at], minlength=len(sets))
        alike = common >= threshold * (sizes[i] + sizes - common) - 1e-9
        alike[i] = False
        if two:
            alike &= part != part[i]
        if alike.any():
            linked.append(i)
            links.append(int(copies[alike].sum()))
            chains = np.union1d(first[alike], first[i])
            first[np.isin(first, chains)] = chains[0]
    return pd.DataFrame({"a": ids[linked], "links": np.array(links, np.int64), "b": ids[first[linked]]})


def near_duplicates(documents: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row per document: doc_id, class_id and n_links.

    ``n_links`` counts the other documents whose shingle sets have a Jaccard similarity of
    ``threshold`` or more; documents joined by such links, however many steps apart, share a
    ``class_id``, their smallest doc_id.  A text of fewer than five words is one shingle; null
    and wordless texts link to nothing.  ``recall`` is the chance to find a pair exactly at the
    threshold; more similar pairs are found more surely, equal ones always.  Rows without an
    id are left out.
    """
    every = fingerprints(documents).checkpoint()
    classes = (every.groupBy("same").agg(F.min_by("signature", "doc_id").alias("signature"), F.min("doc_id").alias("doc_id"),
                                         F.count("*").alias("copies")).checkpoint())
    groups = components(candidate_links(classes.select("doc_id", "signature"), threshold, runs_needed(threshold, recall)))
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    rows = (groups.join(sizes, "component").withColumnRenamed("node", "doc_id")
            .join(classes.select("doc_id", "copies"), "doc_id"))
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(rows, "doc_id")
    similar = (_in_blocks(texts, "component", "size", "doc_id").groupBy("component", "left", "right")
               .applyInPandas(lambda rows: _verify(rows, threshold), "a long, links long, b long").checkpoint())
    joined = components(similar).select(F.col("node").alias("doc_id"), "component")
    links = similar.groupBy(F.col("a").alias("doc_id")).agg(F.sum("links").alias("links"))
    class_of = (classes.select("same", "doc_id", "copies").join(joined, "doc_id", "left").join(links, "doc_id", "left")
                .select("same", F.coalesce("component", "doc_id").alias("class_id"),
                        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    found = every.select("doc_id", "same").join(class_of, "same").select("doc_id", "class_id", "n_links")
    return (documents.where("doc_id is not null").select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
