"""Column helpers for white space, words and regular expressions.

Java regexes need the ``(?U)`` flag so that ``\\b``, ``\\d``, ``\\s`` and ``\\w``
are Unicode-aware, as personal data is full of accented letters.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

UNICODE = "(?U)"
# What ``\s`` matches with the Unicode flag.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def unicode_regex(pattern: str) -> str:
    """Prefix a pattern with the Unicode flag unless it already has it."""
    return pattern if pattern.startswith(UNICODE) else UNICODE + pattern


def strip_ws(c: Column) -> Column:
    """Trim any Unicode white space (not only spaces) from both ends."""
    return F.trim(c, F.lit(WHITE_SPACE))


def is_blank(c: Column) -> Column:
    """True for empty or white-space-only strings, null for null."""
    return c.rlike(r"(?U)^\s*$")


def words(c: Column) -> Column:
    """White-space separated words, like Python's ``str.split()``."""
    return F.filter(F.split(strip_ws(c), r"(?U)\s+"), lambda w: F.length(w) > 0)


def digit_count(c: Column) -> Column:
    """Number of (Unicode) decimal digits in a string."""
    return F.length(F.regexp_replace(c, r"(?U)\D+", ""))


def has_match(c: Column, pattern: str) -> Column:
    """True when the pattern matches anywhere in the value."""
    return c.rlike(unicode_regex(pattern))


def starts_with_match(c: Column, pattern: str) -> Column:
    """True when the pattern matches at the very start of the value."""
    return c.rlike(UNICODE + "^(?:" + pattern.removeprefix(UNICODE) + ")")


def looks_like_name(c: Column, min_chars: int = 3, max_chars: int = 150,
                    min_words: int = 2, max_words: int = 5) -> Column:
    """Person-name heuristic over one string value.

    3 to 150 characters, 2 to 5 white-space separated words, and at least half
    of the words start with an upper-case letter.
    """
    w = words(c)
    n = F.size(w)
    upper = F.size(F.filter(w, lambda x: x.rlike(r"^\p{Lu}")))
    return (
        c.isNotNull()
        & F.length(c).between(min_chars, max_chars)
        & n.between(min_words, max_words)
        & (upper * 2 >= n)
    )


def contains_any(c: Column, keywords) -> Column:
    """True when the string contains one of the keywords as a substring."""
    cond = F.lit(False)
    for k in keywords:
        cond = cond | c.contains(k)
    return cond


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Lambdas get no common-subexpression elimination, so an expensive value
    used several times is bound through a one-element array.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def before_each(values: Column, combine=lambda total, value: total + value, chunk: int = 256) -> Column:
    """For each number of an array, all numbers before it combined, starting from 0.

    Works through chunks, as an array can only be extended by copying it; the
    time then grows hardly faster than the array.
    """
    def within(numbers):
        zero = F.struct(F.lit(0).cast("bigint").alias("total"), F.array().cast("array<bigint>").alias("out"))
        return F.aggregate(numbers, zero, lambda acc, v: F.struct(
            combine(acc["total"], v.cast("bigint")).alias("total"), F.concat(acc["out"], F.array(acc["total"])).alias("out")))

    def join(chunks):
        starts = within(F.transform(chunks, lambda c: c["total"]))["out"]
        return F.flatten(F.zip_with(chunks, starts, lambda c, start: F.transform(c["out"], lambda v: combine(start, v))))

    def chunks(numbers):
        firsts = F.when(F.size(numbers) > 0, F.sequence(F.lit(1), F.size(numbers), F.lit(chunk))).otherwise(F.array().cast("array<int>"))
        return let(F.transform(firsts, lambda k: within(F.slice(numbers, k, chunk))), join)

    return let(values, chunks)


def _plain_letters() -> tuple[str, str]:
    """Characters that canonical decomposition takes marks from, and what is left of each."""
    marked, plain = [], []
    for c in map(chr, range(0x80, 0x30000)):
        rest = "".join(d for d in unicodedata.normalize("NFD", c) if not unicodedata.category(d).startswith("M"))
        if rest != c and len(rest) == 1:
            marked.append(c)
            plain.append(rest)
    return "".join(marked), "".join(plain)


MARKED_LETTERS, PLAIN_LETTERS = _plain_letters()


def fold(c: Column) -> Column:
    """Without accents and in lower case, each run of white space as one space."""
    ascii_only = ~c.rlike(r"[^\x00-\x7F]")
    plain = F.when(ascii_only, c).otherwise(F.regexp_replace(F.translate(c, MARKED_LETTERS, PLAIN_LETTERS), r"\p{M}+", ""))
    return F.regexp_replace(F.lower(plain), r"(?U)\s+", " ")
