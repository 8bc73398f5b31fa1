"""Search one text for personal data: plain functions that run inside Spark tasks.

Rules are searched in order of priority, each only in the stretches that earlier
ones left. A match sees the character on either side of its stretch but takes
none of them in, so a word glued to a replaced span is no whole word.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Callable, Iterable
from functools import cache, lru_cache
from itertools import groupby

import numpy as np

from veilkit.config import EMAIL, PHONE, Rules

# Matches and stretches are (start, end) in a text with one more character at either end.
Span = tuple[int, int]
EDGE = "\n"
KNOWN_NAME, NEW_NAME = "known_name", "new_name"
WORD = re.compile(r"[^\W_]+")
FEW_NAMES = 16
CONTROLS = re.compile("[\x1c-\x1f]")  # white space for Python only
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@cache
def _word_codes() -> list[int]:
    """Letters with their marks, digits, connectors and joiners: the characters of words, as Unicode defines them."""
    kinds = {"Lu", "Ll", "Lt", "Lm", "Lo", "Nl", "Nd", "Mn", "Mc", "Me", "Pc"}
    others = {0x200C, 0x200D, *range(0x24B6, 0x24EA), *range(0x1F130, 0x1F14A), *range(0x1F150, 0x1F16A), *range(0x1F170, 0x1F18A)}
    return [c for c in range(0x110000) if unicodedata.category(chr(c)) in kinds or c in others]


def _ranges(codes: list[int]) -> str:
    """Ascending character codes as the inside of a character class."""
    runs = [[c for _, c in run] for _, run in groupby(enumerate(codes), lambda pair: pair[1] - pair[0])]
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


@cache
def _unusual() -> frozenset[str]:
    """Characters that Python's ``\\w`` sorts otherwise than Unicode."""
    python = {m.start() for m in re.finditer(r"\w", "".join(map(chr, range(0x110000))))}
    return frozenset(map(chr, python.symmetric_difference(_word_codes())))


@cache
def _beyond_latin() -> re.Pattern:
    """Finds characters that are unusual, control characters or no part of the Latin alphabets: few texts have any."""
    return re.compile(f"[^{_ranges([c for c in range(0x300) if chr(c) not in _unusual() and not CONTROLS.match(chr(c))])}]")


@cache
def _compiled(pattern: str, by_unicode: bool) -> re.Pattern:
    """The pattern before any one character that it leaves free; ``by_unicode`` is exact for every text, but slow."""
    pattern = pattern.removeprefix("(?U)")
    if by_unicode:
        word = _ranges(_word_codes())
        out, in_class = [], False
        for part in re.findall(r"\\.|[^\\]", pattern, re.S):
            if part in ("[", "]"):
                in_class = part == "["
            elif part in (r"\s", r"\w"):
                part = WHITE_SPACE if part == r"\s" else word
                part = part if in_class else f"[{part}]"
            elif part == r"\b" and not in_class:
                part = f"(?:(?<![{word}])(?=[{word}])|(?<=[{word}])(?![{word}]))"
            out.append(part)
        pattern = "".join(out)
    return re.compile(f"(?:{pattern})" + r"(?=[\s\S])")


def patterns(rules: Rules, text: str) -> tuple[re.Pattern, re.Pattern, re.Pattern]:
    """Patterns of addresses, phones and name runs that are exact for this text."""
    by_unicode = _beyond_latin().search(text) is not None and (not _unusual().isdisjoint(text) or bool(CONTROLS.search(text)))
    return tuple(_compiled(p, by_unicode) for p in (rules.email_pattern, rules.phone_pattern, rules.name_run_pattern))


def matches(pattern: re.Pattern, text: str, stretch: Span) -> list[Span]:
    return [m.span() for m in pattern.finditer(text, stretch[0], stretch[1] + 1)]


def name_places(names: Iterable[str], text: str) -> list[Span]:
    """Every place of these names as whole words, by start, the longest first.

    A few names are sought one by one; many in one walk over the words, so the time stays linear in the text.
    """
    names, found = {name for name in names if WORD.search(name)}, []

    def check(at: int, end: int) -> None:
        if 0 < at and end < len(text) and not text[at - 1].isalnum() and not text[end].isalnum():
            found.append((at, end))

    if len(names) <= FEW_NAMES:
        for name in names:
            at = text.find(name)
            while at >= 0:
                check(at, at + len(name))
                at = text.find(name, at + 1)
    else:
        shapes: dict[str, set[Span]] = {}
        for name in names:
            word = WORD.search(name)
            shapes.setdefault(word.group(), set()).add((word.start(), len(name)))
        for word in WORD.finditer(text):
            for lead, length in shapes.get(word.group(), ()):
                at = word.start() - lead
                if text[max(at, 0):at + length] in names:
                    check(at, at + length)
    return sorted(found, key=lambda span: (span[0], -span[1]))


def names_within(places: list[Span], stretch: Span) -> list[Span]:
    """The leftmost, then longest of these places inside a stretch, without overlap."""
    taken, reach = [], stretch[0]
    for k in range(bisect_left(places, (reach,)), len(places)):
        start, end = places[k]
        if start >= stretch[1]:
            break
        if start >= reach and end <= stretch[1]:
            taken.append((start, end))
            reach = end
    return taken


def search(text: str, finders: list[tuple[str, Callable[[str, Span], list[Span]]]]) -> list[tuple[str | None, int, int]]:
    """Cut a text with its edges into (kind, start, end) by the finders, in order of priority; plain parts have no kind."""
    parts: list[tuple[str | None, int, int]] = [(None, 1, len(text) - 1)]
    for kind, find in finders:
        cut: list[tuple[str | None, int, int]] = []
        for part in parts:
            at = part[1]
            for start, end in find(text, part[1:]) if part[0] is None else ():
                cut += [(None, at, start), (kind, start, end)] if at < start else [(kind, start, end)]
                at = end
            if at < part[2] or part[0] is not None:
                cut.append((part[0], at, part[2]))
        parts = cut
    return parts


def without_stop_words(run: Span, text: str, stop_words: frozenset[str]) -> Span | None:
    """A run of capitalised words without its leading stop words, if two or more words remain."""
    first, *others = text[run[0]:run[1]].split(None, 1) or [""]
    if others and first not in stop_words and text.startswith(first, run[0]):
        return run
    words = list(re.finditer(r"\S+", text[run[0]:run[1]]))
    first = next((k for k, w in enumerate(words) if w.group() not in stop_words), len(words))
    return (run[0] + words[first].start(), run[1]) if len(words) - first >= 2 else None


@cache
def _as_set(words: tuple[str, ...]) -> frozenset[str]:
    return frozenset(words)


def new_names(pattern: re.Pattern, text: str, stretch: Span, stop_words: tuple[str, ...]) -> list[Span]:
    found = matches(pattern, text, stretch)
    return [run for each in found if (run := without_stop_words(each, text, _as_set(stop_words)))] if found else found


def text_pieces(text: str, names: Iterable[str], rules: Rules, kinds: Iterable[str]) -> list[tuple[str | None, str]]:
    """The text cut into (kind, text), with addresses first, then phones, these known names and new names."""
    text = EDGE + text + EDGE
    places = name_places(names, text) if KNOWN_NAME in kinds else []
    email, phone, name_run = patterns(rules, text) if {EMAIL, PHONE, NEW_NAME}.intersection(kinds) else (None, None, None)
    finders = [(EMAIL, lambda t, s: matches(email, t, s)),
               (PHONE, lambda t, s: matches(phone, t, s)),
               (KNOWN_NAME, lambda t, s: names_within(places, s)),
               (NEW_NAME, lambda t, s: new_names(name_run, t, s, rules.stop_words))]
    return [(kind, text[start:end]) for kind, start, end in search(text, [f for f in finders if f[0] in kinds])]


def known_names_in(text: str, names: Iterable[str]) -> list[str]:
    """Every occurrence of these known names in a text, leftmost, then longest first."""
    text = EDGE + text + EDGE
    return [text[start:end] for start, end in names_within(name_places(names, text), (1, len(text) - 1))]


def new_names_apart(text: str, names: Iterable[str], rules: Rules) -> list[str]:
    """New names of a text that lie in no place of these known names."""
    text = EDGE + text + EDGE
    whole = (1, len(text) - 1)
    known = names_within(name_places(names, text), whole)
    found, k = [], 0
    for start, end in new_names(patterns(rules, text)[2], text, whole, rules.stop_words):
        while k < len(known) and known[k][1] < end:
            k += 1
        if k == len(known) or known[k][0] > start:
            found.append(text[start:end])
    return found


# The hash of a text is the sum of its character codes times powers of a number, modulo 2**64. So the hash of
# any part of a text follows from the sums up to its two ends, and all words of many texts are hashed at once.
HASH_BASE = 0x9E3779B97F4A7C15
CHARACTERS_AT_ONCE = 2**17


@lru_cache(4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@cache
def _letters_and_digits() -> np.ndarray:
    """For every character code, whether it is part of a word."""
    table = np.zeros(0x110000, bool)
    table[[m.start() for m in re.finditer(r"[^\W_]", "".join(map(chr, range(0x110000))))]] = True
    return table


class Hashes:
    """Hashes of parts of a text."""

    def __init__(self, codes: np.ndarray):
        size = max(CHARACTERS_AT_ONCE, 1 << len(codes).bit_length())
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(HASH_BASE, size)[:len(codes)], out=self.sums[1:])
        self.to_start = _powers(pow(HASH_BASE, -1, 2**64), size)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.to_start[starts]


def character_codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def text_hashes(texts: list[str]) -> np.ndarray:
    """The hash of each text."""
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    return Hashes(character_codes("".join(texts))).of(np.concatenate([[0], ends[:-1]]).astype(np.int64), ends)


def filter_places(hashes: np.ndarray, size: int) -> np.ndarray:
    """The bit of each hash in a bitmap of so many bits."""
    return (((hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)) % np.uint64(size)


class BitmapFilter:
    """Tells of texts whether they may be in a set, from a bitmap of hashes."""

    def __init__(self, bitmap: bytes, prefix: str = ""):
        """``prefix`` stands before every text."""
        self.bitmap = np.frombuffer(bitmap, np.uint8)
        self.before = text_hashes([prefix])
        self.shift = np.uint64(pow(HASH_BASE, len(prefix), 2**64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        places = filter_places(self.before + hashes * self.shift, 8 * len(self.bitmap))
        return (self.bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def word_runs(text: str, lengths: list[int], start: BitmapFilter, whole: BitmapFilter) -> list[str]:
    """The distinct runs of so many words in one text that may be names; see ``word_runs_of_each``."""
    return word_runs_of_each([text], lengths, start, whole)[0]


def word_runs_of_each(texts: list[str | None], lengths: list[int], start: BitmapFilter, whole: BitmapFilter) -> list[list[str]]:
    """For each text the distinct runs of so many words that may be names.

    Args:
        start: passes the first word of every name, and the first two of those with more.
        whole: passes every name.
    """
    found: list[set[str]] = [set() for _ in texts]
    first = size = 0
    for k, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= CHARACTERS_AT_ONCE or k + 1 == len(texts):
            _add_word_runs(texts[first:k + 1], found[first:k + 1], lengths, start, whole)
            first, size = k + 1, 0
    return [list(runs) for runs in found]


def _add_word_runs(texts: list[str | None], found: list[set[str]], lengths: list[int], start: BitmapFilter, whole: BitmapFilter) -> None:
    joined = EDGE.join([t or "" for t in texts])
    codes = character_codes(joined)
    in_word = np.zeros(len(codes) + 2, np.int8)
    in_word[1:-1] = _letters_and_digits()[codes]
    change = np.diff(in_word)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    text_of = np.searchsorted(np.cumsum([len(t or "") + 1 for t in texts]), starts, "right")
    hashes = Hashes(codes)

    def runs(firsts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Those first words that are followed by enough words of their text, and the hashes of the runs."""
        firsts = firsts[firsts + n <= len(starts)]
        firsts = firsts[text_of[firsts] == text_of[firsts + n - 1]]
        return firsts, hashes.of(starts[firsts], ends[firsts + n - 1])

    firsts = np.arange(len(starts))
    for n in range(1, max(lengths, default=0) + 1):
        if n <= 2 or n in lengths:
            at, run = runs(firsts, n)
            if n in lengths:
                names = at[whole.passes(run)]
                for text, a, b in zip(text_of[names].tolist(), starts[names].tolist(), ends[names + n - 1].tolist()):
                    found[text].add(joined[a:b])
            if n <= 2:
                firsts = at[start.passes(run)]
