"""Repeated and nearly repeated lines, by an exact set-similarity join.

A line is the set of its words.  Words are ordered from rare to frequent; two sets with a
Jaccard similarity of ``t`` must then share a word among the first ``n - ceil(t n) + 1`` of
each.  Only these prefixes are joined.  The lengths of the sets, the places of the shared word
and a sketch of each set in 128 bits (every word flips one, so at most as many bits differ as
words do) rule out nearly all other pairs before whole sets are compared.

Lines are read in the order of document id and line number.  One similar earlier line is enough
to remove a line, which keeps large groups of similar lines linear: a line that looks like the
earliest line of its length with the same word need not meet the others, and of all lines that it
met, only the one with the closest sketch is compared first.  Just the lines that this leaves
unmatched meet all earlier lines and are compared with each.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import fresh_dir

BINS = 1 << 16
#: Up to so many lines to look up (about 40 MB), their places are sent to all executors; beyond, texts are shuffled.
LOOKED_UP = 1_000_000


def _stored(rows: DataFrame) -> DataFrame:
    """``rows`` written once as Parquet, which packs these narrow columns far better than a checkpoint."""
    path = fresh_dir(rows.sparkSession, "lines")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _lines(documents: DataFrame) -> DataFrame:
    """doc_id, line_no (from 0) and the plain form of every line that is not blank."""
    return (documents.where("doc_id is not null")
            .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
            .select("doc_id", "line_no", F.lower(F.trim("line")).alias("line")).where("line != ''"))


def _frequency_classes(lines: DataFrame) -> Column:
    """For every hash bin of words, the logarithm of how many words of the corpus fall into it."""
    counts = (lines.select(F.explode(F.split("line", " ")).alias("word"))
              .groupBy(F.pmod(F.xxhash64("word"), F.lit(BINS)).cast("int").alias("bin")).count().collect())
    classes = [0] * BINS
    for row in counts:
        classes[row.bin] = min(63, round(2 * row["count"].bit_length()))
    return F.split(F.lit(",".join(map(str, classes))), ",").cast("array<bigint>")


def word_keys(line: Column, classes: Column) -> Column:
    """The distinct words of a line as sorted integers: frequency class first, then hash."""
    def key(word: Column) -> Column:
        hashed = F.xxhash64(word)
        return F.shiftleft(F.get(classes, F.pmod(hashed, F.lit(BINS)).cast("int")), 57).bitwiseOR(F.shiftrightunsigned(hashed, 7))
    return F.sort_array(F.array_distinct(F.transform(F.split(line, " "), key)))


def _sketch(words: Column, half: int) -> Column:
    """One half of the 128 bits of a set: each is the parity of how many words fall on it."""
    def flip(bits: Column, word: Column) -> Column:
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int"))
        return F.when(word.bitwiseAND(F.lit(64)) == 64 * half, bits.bitwiseXOR(bit)).otherwise(bits)
    return F.aggregate(words, F.lit(0).cast("long"), flip)


def _differing(a: str, b: str) -> Column:
    """How many bits of two sketches differ."""
    return sum(F.bit_count(F.col(f"{a}.{half}").bitwiseXOR(F.col(f"{b}.{half}"))) for half in ("low", "high"))


def _may_match(a: str, b: str, threshold: float) -> Column:
    """Length, positional and sketch filter for two sets (columns below ``a`` and ``b``) that share a word."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    common = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
    least = F.ceil(F.lit(threshold / (1 + threshold)) * (n + m) - 1e-9)
    return ((_differing(a, b) <= n + m - 2 * least) & (common >= least)
            & (F.least(n, m) >= threshold * F.greatest(n, m) - 1e-9))


def _similar(pairs: DataFrame, documents: DataFrame, classes: Column, threshold: float) -> DataFrame:
    """The later lines (doc_id, line_no) of those ``pairs`` whose whole sets are similar enough."""
    wanted = _stored(pairs.select("line.*").union(pairs.select("earlier.*")).distinct())
    small = wanted.count() <= LOOKED_UP
    wanted = wanted.groupBy("doc_id").agg(F.collect_list("line_no").alias("wanted"))
    sets = _stored(documents.select("doc_id", "text").join(F.broadcast(wanted) if small else wanted, "doc_id")
                   .select("doc_id", F.explode("wanted").alias("line_no"), F.split("text", "\n").alias("lines"))
                   .select(F.struct("doc_id", "line_no").alias("line"),
                           word_keys(F.lower(F.trim(F.get("lines", F.col("line_no")))), classes).alias("words")))
    both = pairs.join(sets, "line").join(sets.select(F.col("line").alias("earlier"), F.col("words").alias("others")), "earlier")
    return (both.withColumn("common", F.size(F.array_intersect("words", "others")))
            .where(F.col("common") >= threshold * (F.size("words") + F.size("others") - F.col("common")) - 1e-9)
            .select("line").distinct())


def _prefixes(lines: DataFrame, classes: Column, threshold: float) -> DataFrame:
    """Size, sketch and prefix words of every distinct line, at its first place in the corpus."""
    n = F.size("words")
    prefix = n - F.ceil(F.lit(threshold) * n - 1e-9).cast("int") + 1
    short = F.transform(F.slice("words", F.lit(1), prefix), lambda word: word.bitwiseAND(F.lit((1 << 40) - 1)))
    alone = F.lit(threshold) * (n + 1) - 1e-9 > n
    return (lines.select(F.xxhash64("line").alias("key"), "doc_id", "line_no", word_keys(F.col("line"), classes).alias("words"))
            # Sets so small that even one word more is too much only have equal partners: all their words count as one.
            .select("key", F.struct("doc_id", "line_no", n.alias("n"), _sketch(F.col("words"), 0).alias("low"), _sketch(F.col("words"), 1).alias("high"),
                                    F.when(alone, F.array(F.xxhash64("words"))).otherwise(short).alias("prefix")).alias("first"))
            .groupBy("key").agg(F.min("first").alias("first")).select("first.*"))


def _similar_lines(documents: DataFrame, lines: DataFrame, classes: Column, threshold: float) -> DataFrame:
    """First places (doc_id, line_no) of the distinct lines that are similar to an earlier one."""
    prefixes = _stored(_prefixes(lines, classes, threshold))

    def postings(of: DataFrame) -> DataFrame:
        return (of.select("doc_id", "line_no", "n", "low", "high", F.posexplode("prefix").alias("place", "word"))
                .where("word is not null and n is not null and low is not null and high is not null"))  # else only one side gets these filters

    row = F.struct("doc_id", "line_no", "n", "place", "low", "high")
    dealt = postings(prefixes).repartition("word")  # the same for both sides of the join, so that Spark deals them once
    others = dealt.select("word", row.alias("b"))
    pair = [F.struct("a.doc_id", "a.line_no").alias("line"), F.struct("b.doc_id", "b.line_no").alias("earlier")]
    before = (F.col("b.doc_id") < F.col("a.doc_id")) | ((F.col("b.doc_id") == F.col("a.doc_id")) & (F.col("b.line_no") < F.col("a.line_no")))

    led = (dealt.select("word", row.alias("a"))
           .withColumn("b", F.first("a").over(Window.partitionBy("word", "a.n").orderBy("a.doc_id", "a.line_no"))))
    like = _may_match("a", "b", threshold) & before
    found = [*pair, _differing("a", "b").alias("differing")]
    near = led.where(like).select(*found, F.lit(True).alias("led"))
    far = led.where(~like).drop("b").join(others, "word").where(like).select(*found, F.lit(False).alias("led"))
    pairs = _stored(near.union(far).groupBy("line", "earlier", "differing").agg(F.max("led").alias("led")))
    closest = pairs.groupBy("line").agg(F.min(F.struct("differing", "earlier")).alias("first")).select("line", "first.earlier")
    matched = _stored(_similar(closest, documents, classes, threshold))

    # Whoever only looked like its leader has yet to meet the others.
    left = _stored(pairs.join(matched, "line", "left_anti"))
    open_ = left.where("led").select("line.*").distinct()
    again = prefixes.join(F.broadcast(open_) if open_.count() <= LOOKED_UP else open_, ["doc_id", "line_no"], "left_semi")
    rest = _stored(postings(again).select("word", row.alias("a")).join(others, "word").where(like).select(*pair)
                   .union(left.select("line", "earlier")).distinct())
    return matched.union(_similar(rest, documents, classes, threshold)).select("line.*")


def repeated_lines(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row per document: doc_id, n_lines (not blank) and removed, the sorted numbers of its
    lines that repeat an earlier line of the corpus.

    A line repeats another if they are equal, apart from case and outer blanks, or if their
    word sets have a Jaccard similarity of ``threshold`` or more; whether the earlier line is
    itself removed does not matter.  Blank lines are never removed; null and empty texts have
    none.  Rows without an id are left out.
    """
    lines = _lines(documents)
    similar = _similar_lines(documents, lines, _frequency_classes(lines), threshold)
    places = lines.select(F.xxhash64("line").alias("key"), "doc_id", "line_no")
    firsts = (places.groupBy("key").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("times"))
              .select("key", "first.*", "times").join(similar.withColumn("similar", F.lit(True)), ["doc_id", "line_no"], "left")
              .where("times > 1 or similar").select("key", F.struct("doc_id", "line_no").alias("first"), "similar"))
    removed = (places.join(firsts, "key").where("similar or first != struct(doc_id, line_no)")
               .groupBy("doc_id").agg(F.array_sort(F.collect_list("line_no")).alias("removed")))
    n_lines = F.size(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.trim(x) != ""))
    return (documents.where("doc_id is not null").select("doc_id", n_lines.cast("long").alias("n_lines")).join(removed, "doc_id", "left")
            .withColumn("removed", F.coalesce("removed", F.array().cast("array<int>"))))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines numbered in ``removed``."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(removed, i)), "\n")
