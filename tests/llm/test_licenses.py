"""Licence detections against plain Python; all texts are made up for the tests."""

import re

from revlens.llm import jobs, licenses

PLAIN = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
TEXTS = [
    None, "", "...!?", "no licence here", "MIT-License; mit\nlicense, summit license",
    "Licensed under the Apache License, Version 2.0 and the MIT license",
    "This is under the GNU General Public License, version 3 or any later version. See the General Public License.",
    "SPDX-License-Identifier: GPL-2.0-or-later", "CC BY-NC 4.0 and CC BY 4.0 or http://www.apache.org/licenses/LICENSE-2.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "ÄMIT License Émit license MIT LİCENSE MIT License", "mit license " * 4000 + "end",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: BSD 3-Clause", "MIT\x01 License\x02", "the mit license", "the mit license",
]


def by_hand(text):
    """Words and detections, every rule tried on every text and every pair of detections compared."""
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    joined, found = " ".join(words), []
    for r in licenses.rules():
        for m in re.finditer(f"(?<![^ ])(?:{r['pattern']})(?![^ ])", joined):
            first = joined[:m.start()].count(" ")
            found.append((first, first + m[0].count(" "), r["rank"], r["license"], r["plain"]))
    kept = [x for x in found if x[4] or not any(y[2] < x[2] and y[0] <= x[0] and x[1] <= y[1] for y in found)] if len(found) < 1000 else found
    return len(words), sorted(kept)


def test_detections_equal_plain_python(spark):
    rows = [(i, t, 1, "x") for i, t in enumerate(TEXTS)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string, found int, n_words string"))
    got = {r["doc_id"]: r for r in found.collect()}
    for i, text in enumerate(TEXTS):
        n_words, kept = by_hand(text)
        assert got[i]["n_words"] == n_words
        assert sorted((x["first_word"], x["last_word"], x["rank"], x["license"], x["plain"]) for x in got[i]["found"]) == kept, text
    labels = {i: {x["license"] for x in got[i]["found"]} for i in got}
    assert labels[6] == {"gpl", "gpl-3.0-or-later"} and labels[7] == {"gpl-2.0-or-later"} and labels[5] == {"mit", "apache", "apache-2.0"}
    assert labels[8] == {"cc-by-nc-4.0", "cc-by-4.0", "apache-2.0"}


def test_each_phrase_is_part_of_its_signature():
    """A signature that matches without its phrase would not be tried there."""
    for r in licenses.rules():
        certain = re.sub(r"\(\?:[^()]*\)\?", "", r["pattern"]).replace("[sc]e", "").replace("[cs]e", "")
        assert all(word.removesuffix("se") in certain or word in r["pattern"] for word in r["phrase"].split()), r


def test_plain_names_of_all_documents(spark, sf001):
    """The report's base columns against a scan of every text for the three names."""
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = {r["doc_id"]: r for r in jobs.licensed_documents(spark, sf001).collect()}
    assert len(got) == len(texts)
    for doc_id, text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((i, name) for name, phrase in PLAIN.items() for i in range(len(words))
                        if words[i:i + len(phrase.split())] == phrase.split())
        r = got[doc_id]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r["base_labels"] == ",".join(sorted({name for _, name in places}))
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_an_empty_table_gives_no_rows(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
