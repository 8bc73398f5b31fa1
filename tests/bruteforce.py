"""Plain-Python span finding for free text, used to check the Spark splices.

Each function returns the text as a list of pieces: plain strings, and
(kind, key, original) tuples for the spans to replace. Python's ``re`` gives
the Unicode-aware ``\\b``, ``\\d`` and ``\\s`` the rules are written for.
"""

from __future__ import annotations

import re

from veilkit.config import EMAIL_PATTERN, NAME_RUN_PATTERN, PHONE_PATTERN, STOP_WORDS

EMAIL = re.compile(EMAIL_PATTERN)
PHONE = re.compile(PHONE_PATTERN)
NAME_RUN = re.compile(NAME_RUN_PATTERN)
STOP = set(STOP_WORDS)


def _split(text, spans, finder):
    """Add the finder's spans in each stretch between the given ones; it sees the whole text around a stretch."""
    out, at = [], 0
    for start, end, span in [*spans, (len(text), len(text), None)]:
        out += finder(text, at, start)
        if span:
            out.append((start, end, span))
        at = end
    return out


def _matches(pattern, text, start, end):
    """Matches within a stretch; the characters outside it are seen but not taken in."""
    framed = re.compile(r"(?<=[\s\S])(?:" + pattern.pattern + r")(?=[\s\S])")
    before, after = text[start - 1:start] or "\n", text[end:end + 1] or "\n"
    for m in framed.finditer(before + text[start:end] + after):
        yield m.start() + start - 1, m.end() + start - 1, m.group()


def email_finder(text, start=0, end=None):
    end = len(text) if end is None else end
    return [(s, e, ("email", m, m)) for s, e, m in _matches(EMAIL, text, start, end)]


def phone_finder(text, start=0, end=None):
    end = len(text) if end is None else end
    return [(s, e, ("phone", m.strip(), m)) for s, e, m in _matches(PHONE, text, start, end)]


def _alnum(ch):
    return ch.isalnum()


def known_finder(names):
    by_first: dict[str, list[str]] = {}
    for n in sorted(set(names), key=lambda n: (-len(n), n)):
        by_first.setdefault(n[0], []).append(n)

    def find(p, start=0, end=None):
        found = []
        i, end = start, len(p) if end is None else end
        while i < end:
            best = None
            for n in by_first.get(p[i], ()):
                if p.startswith(n, i) and i + len(n) <= end:
                    before = p[i - 1] if i > 0 else ""
                    after = p[i + len(n)] if i + len(n) < len(p) else ""
                    if not (before and _alnum(before)) and not (after and _alnum(after)):
                        best = n
                        break
            if best is None:
                i += 1
            else:
                found.append((i, i + len(best), ("name", best, best)))
                i += len(best)
        return found
    return find


def new_name_finder(text, start=0, end=None):
    out = []
    for first, last, run in _matches(NAME_RUN, text, start, len(text) if end is None else end):
        words = re.split(r"(\s+)", run)
        k = 0
        while k < len(words) and words[k] in STOP:
            k += 2
        rest = "".join(words[k:])
        if len(rest.split()) >= 2:
            prefix = run[: len(run) - len(rest)]
            out.append((first + len(prefix), last, ("name", rest, rest)))
    return out


def pieces(text, finders):
    spans = []
    for f in finders:
        spans = _split(text, spans, f)
    out, at = [], 0
    for start, end, span in spans:
        out += [text[at:start], span]
        at = end
    return [*out, text[at:]]


def blank(text):
    return text is None or text.strip() == ""
