"""Benchmark passages in training documents, by multi-pattern search in the manner of Wu and Manber.

The patterns are all windows of ``WINDOW`` consecutive words of the benchmark items; an item
with fewer words is one shorter pattern.  Patterns of one length are searched together: a
table keyed by two adjacent words tells how far the search can jump ahead, so most words of a
clean document are never looked at.  Where it says "no jump", the patterns that end in these
two words are the candidates, and comparing them word by word decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.text import words

WINDOW = 13
BLOCK = 2
#: Word windows that one pass over the documents looks for (about 200 MB).
PATTERNS_PER_PASS = 200_000
MATCHES = "array<struct<item_id: string, first_word: long, last_word: long>>"


@dataclass
class PatternSet:
    """Patterns of ``length`` words, with the items that hold each."""

    length: int
    shift: dict[tuple[bytes, ...], int] = field(default_factory=dict)
    by_suffix: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[str]]] = field(default_factory=lambda: defaultdict(dict))

    def add(self, pattern: tuple[bytes, ...], item: str) -> None:
        block = min(BLOCK, self.length)
        known = self.by_suffix[pattern[-block:]].setdefault(pattern, set())
        if not known:
            for end in range(block, self.length + 1):
                key = pattern[end - block:end]
                self.shift[key] = min(self.shift.get(key, self.length), self.length - end)
        known.add(item)

    def search(self, text: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """The end of each occurrence in ``text`` and the items it belongs to."""
        block, length, shift = min(BLOCK, self.length), self.length, self.shift
        jump, end, last = length - block + 1, length, len(text)
        while end <= last:
            key = tuple(text[end - block:end])
            ahead = shift.get(key, jump)
            if ahead:
                end += ahead
                continue
            items = self.by_suffix[key].get(tuple(text[end - length:end]))
            if items:
                yield end, items
            end += 1


def compile_patterns(items: list[tuple[str, bytes]], window: int = WINDOW) -> list[PatternSet]:
    """Pattern sets by length, from (item id, text) pairs; items without words have no pattern."""
    sets: dict[int, PatternSet] = {}
    for item, text in items:
        found = words(text)
        length = min(window, len(found))
        for start in range(len(found) - length + 1 if length else 0):
            sets.setdefault(length, PatternSet(length)).add(tuple(found[start:start + length]), item)
    return list(sets.values())


def occurrences(text: list[bytes], sets: list[PatternSet]) -> list[dict]:
    """For each item, the runs of words of ``text`` that its patterns cover."""
    runs: dict[str, list[list[int]]] = defaultdict(list)
    for patterns in sets:
        for end, items in patterns.search(text):
            for item in items:
                if runs[item] and runs[item][-1][0] <= end - patterns.length <= runs[item][-1][1]:
                    runs[item][-1][1] = end
                else:
                    runs[item].append([end - patterns.length, end])
    return [{"item_id": item, "first_word": a, "last_word": b - 1} for item, found in runs.items() for a, b in found]


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  patterns_per_pass: int = PATTERNS_PER_PASS) -> DataFrame:
    """One row per document: doc_id, n_words, and ``matches``, the word runs that each benchmark
    item covers (item_id, first_word, last_word, counted from 0).

    Null and wordless texts have no words and no matches; repeated rows are searched alike;
    items without an id or words match nothing.  Only ``patterns_per_pass`` windows are held at a
    time: a larger benchmark takes several passes over the documents, whose matches add up.  An
    item that no pass has room for is cut between windows; its runs of words may then overlap.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))

    def search(sets: list[PatternSet]):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [(len(own := words(text)), occurrences(own, sets)) for text in batch["text"]]
                yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": [n for n, _ in found],
                                    "matches": [x for _, x in found], "key": batch["key"]})
        return documents.select("doc_id", F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("key")).mapInPandas(
            run, f"doc_id long, n_words long, matches {MATCHES}, key long").withColumn("part", F.lit(passes))

    found, held, room, passes = None, [], patterns_per_pass, 0

    def flush() -> DataFrame:
        more = search(compile_patterns(held, window))
        return more if found is None else found.unionByName(more)

    for row in items.toLocalIterator():
        own, start = words(bytes(row.text)), 0
        while own and start < max(1, len(own) - window + 1):
            held.append((row.item_id, b" ".join(own[start:start + room + window - 1])))
            taken = min(room, max(1, len(own) - window + 1 - start))
            start, room = start + taken, room - taken
            if not room:
                found, held, room, passes = flush(), [], patterns_per_pass, passes + 1
    if held or found is None:
        found, passes = flush(), passes + 1
    if passes == 1:
        return found.drop("key", "part")
    # Equal rows have equal matches in every pass: these are merged once and returned for each of the rows.
    return (found.groupBy("doc_id", "n_words", "key")
            .agg(F.collect_set(F.struct("part", "matches")).alias("parts"), (F.count("*") / passes).cast("int").alias("times"))
            .select("doc_id", "n_words", F.flatten("parts.matches").alias("matches"), F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("copy"))
            .drop("copy"))


def hit_words(matches: Column) -> Column:
    """How many words of a document the matches cover, each counted once."""
    ordered = F.array_sort(F.transform(matches, lambda m: F.struct(m.first_word.alias("a"), m.last_word.alias("b"))))
    start = F.struct(F.lit(-1).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(ordered, start, lambda done, m: F.struct(
        F.greatest(done.upto, m.b).alias("upto"),
        (done.n + F.greatest(F.lit(0), m.b - F.greatest(done.upto, m.a - 1))).alias("n")), lambda done: done.n)


def summarise(passages: DataFrame, share: float = 0.05) -> DataFrame:
    """Per document, the words hit, the items found and whether at least ``share`` of its words
    lie in benchmark passages (and at least one does)."""
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id)))
    return (passages.withColumn("n_hit", hit_words(F.col("matches")))
            .select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                    ((F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / share) >= F.col("n_words"))).alias("contaminated"),
                    "matches"))
