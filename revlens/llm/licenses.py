"""Licence detection by ordered signature rules, in DataFrame expressions alone.

A text is reduced to lower-cased words with one blank between them.  A rule is tried only where
the text holds the rule's phrase, which leaves most texts without a single regular expression to
run.  Where detections overlap, one that lies inside the interval of a higher-ranked rule is
dropped; detections that merely overlap both stay.

Each text is judged within its row: there is no shuffle, and no row depends on another.
"""

from __future__ import annotations

import json
import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm import license_rules

_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_OPEN, _CLOSE = "\x01", "\x02"  # around a match; never part of a word
_RULES = "array<struct<phrase: string, rules: array<struct<rank: int, license: string, sure: double, plain: boolean, pattern: string>>>>"
_FOUND = "array<struct<first_word: int, last_word: int, rank: int, license: string, sure: double, plain: boolean>>"


@cache
def rules() -> list[dict]:
    """All rules in order of rank.  Each licence also has the rule of its machine-readable tag
    (``SPDX-License-Identifier: MIT``), which ranks first."""
    written = []
    for table, plain in ((license_rules.NOTICES, False), (license_rules.ADDRESSES, False), (license_rules.NAMES, False),
                         (license_rules.MENTIONS, False), (license_rules.PLAIN_NAMES, True)):
        for line in table.strip().splitlines():
            name, sure, phrase, pattern = re.split(r" {2,}", line.strip())
            written.append({"license": name, "sure": int(sure) / 100, "phrase": phrase, "plain": plain, "pattern": pattern})
    names = sorted({r["license"] for r in written}, key=lambda name: (-len(name), name))
    tags = [{"license": name, "sure": 1.0, "phrase": "spdx license identifier", "plain": False,
             "pattern": "spdx license identifier " + " ".join(re.findall(r"\w+", name))} for name in names]
    return [r | {"rank": rank} for rank, r in enumerate(tags + written)]


def _by_phrase() -> str:
    groups: dict[str, list[dict]] = {}
    for r in rules():
        groups.setdefault(r["phrase"], []).append(r | {"pattern": f"(?<![^ ])(?:{r['pattern']})(?![^ ])"})
    return json.dumps([{"phrase": phrase, "rules": found} for phrase, found in groups.items()])


def _places(words: Column, rule: Column) -> Column:
    """The intervals of words that a rule matches."""
    marked = F.split(F.regexp_replace(words, rule.pattern, F.lit(f"{_OPEN}$0{_CLOSE}")), " ")
    starts, ends = (F.filter(F.transform(marked, lambda w, i: F.when(test(w, F.lit(mark)), i)), lambda i: i.isNotNull())
                    for test, mark in ((F.startswith, _OPEN), (F.endswith, _CLOSE)))
    return F.transform(F.arrays_zip(starts.alias("first"), ends.alias("last")), lambda x: F.struct(
        x["first"].alias("first_word"), x["last"].alias("last_word"), rule.rank.alias("rank"), rule.license.alias("license"),
        rule.sure.alias("sure"), rule.plain.alias("plain")))


def _outermost(found: Column) -> Column:
    """Drop what lies inside the interval of a higher-ranked detection, except plain names."""
    in_order = F.array_sort(found, lambda x, y: (
        F.when(x.first_word != y.first_word, x.first_word - y.first_word)
        .when(x.last_word != y.last_word, y.last_word - x.last_word).otherwise(x["rank"] - y["rank"])))

    def step(state: Column, x: Column) -> Column:
        still_open = F.filter(state.open, lambda o: o.last_word >= x.first_word)
        inside = F.exists(still_open, lambda o: (o.last_word >= x.last_word) & (o["rank"] < x["rank"]))
        return F.struct(
            F.when(inside, still_open).otherwise(F.concat(still_open, F.array(x))).alias("open"),
            F.when(inside & ~x.plain, state.kept).otherwise(F.concat(state.kept, F.array(x))).alias("kept"))

    nothing = F.array().cast(_FOUND)
    return F.aggregate(in_order, F.struct(nothing.alias("open"), nothing.alias("kept")), step, lambda state: state.kept)


def find_licenses(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): doc_id; n_words; found, the detections in order of place.

    A detection has first_word and last_word (from 0), license, sure (0 to 1), rank (0 is highest)
    and plain (one of the plain names, which stay inside longer detections).  Null and empty texts
    have no words and no detections.  Repeated rows give equal rows; other columns play no part.
    """
    words = F.trim(F.regexp_replace(F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER), _NO_WORD, " "))
    by_phrase = F.from_json(F.lit(_by_phrase()), _RULES)
    read = documents.select("doc_id", words.alias("_words"))
    tried = F.flatten(F.transform(F.filter(by_phrase, lambda g: F.contains(F.col("_words"), g.phrase)), lambda g: g.rules))
    matching = F.filter(tried, lambda r: F.regexp_like("_words", r.pattern))
    found = _outermost(F.flatten(F.transform(matching, lambda r: _places(F.col("_words"), r))))
    return read.select(
        "doc_id", F.when(F.col("_words") == "", 0).otherwise(F.size(F.split("_words", " "))).cast("long").alias("n_words"),
        found.alias("found"))
