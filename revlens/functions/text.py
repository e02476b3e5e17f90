"""Text expressions.  Terms are found by Arrow on whole batches of texts, all else in the JVM.

Java's ``\\s`` and ``\\w`` are ASCII-only, while the cleaning rules speak of
Unicode white space and word characters, so the classes are spelled out.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.functions.letter_runs import term_lists

# Unicode white space: the control range TAB..CR, the separators 0x1C..0x1F,
# space, NEL (0x85) and every space, line or paragraph separator (\p{Z}).
WHITE_SPACE = r"\t-\r\x1c-\x20\x85\p{Z}"
# Unicode word characters: letters, digits and the underscore.
WORD_CHAR = r"\p{L}\p{N}_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_links(text, keep_tags: bool = False) -> Column:
    """The lower-case text without links and tags.

    In order: lower case; delete ``http`` with the non-blank run after it;
    delete ``@`` and ``#`` with the word after them (with ``keep_tags`` only
    the sign and the non-word run after it go, so the word survives).
    Texts without any of these signs are not searched further."""
    sign_tail = f"[^{WORD_CHAR}]+" if keep_tags else f"[{WORD_CHAR}]+"
    lower = F.lower(_col(text))
    c = F.regexp_replace(lower, f"http[^{WHITE_SPACE}]+", "")
    c = F.regexp_replace(c, "@" + sign_tail, "")
    c = F.regexp_replace(c, "#" + sign_tail, "")
    return F.when(lower.contains("http") | lower.contains("@") | lower.contains("#"), c).otherwise(lower)


def clean_text(text, keep_tags: bool = False) -> Column:
    """Normalise text for modelling: ``without_links``, with every run of characters other than
    ``a``-``z`` turned into one space, and trimmed.  A null text stays null."""
    return F.trim(F.regexp_replace(without_links(text, keep_tags), "[^a-z]+", " "))


def words(clean) -> Column:
    """Space-separated words of a cleaned text, one-letter words included."""
    return F.regexp_extract_all(_col(clean), F.lit("[a-z]+"), 0)


def tokens(clean) -> Column:
    """Words of two or more letters (the modelling tokens)."""
    return F.regexp_extract_all(_col(clean), F.lit("[a-z]{2,}"), 0)


def ngrams(toks, n: int) -> Column:
    """Runs of ``n`` adjacent tokens joined by one space (empty if too few), from shifted slices
    zipped together."""
    t = _col(toks)
    if n == 1:
        return t
    count = F.greatest(F.size(t) - (n - 1), F.lit(0))
    grams = F.slice(t, 1, count)
    for k in range(2, n + 1):
        grams = F.zip_with(grams, F.slice(t, k, count), lambda a, b: F.concat(a, F.lit(" "), b))
    return grams


def terms(clean, max_n: int = 2) -> Column:
    """Tokens and n-grams up to ``max_n`` words, formed after short words are dropped.

    ``clean`` may be a cleaned text or one merely ``without_links``: the terms are the same."""
    @F.arrow_udf("array<string>")
    def found(texts: pa.Array) -> pa.Array:
        return term_lists(texts, max_n)

    return found(_col(clean))


def preview(text, n: int) -> Column:
    """The first ``n`` characters of the raw text."""
    return F.substring(_col(text), 1, n)
