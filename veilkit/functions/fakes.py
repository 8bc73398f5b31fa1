"""Consistent fake names, email addresses and phone numbers as Column expressions.

Each fake is derived from an HMAC of the value's key, so the same key gets the
same fake in every table, column, nested field, text and run that uses the same
secret. When the first fake equals its own original, a second slice of the
digest is used instead.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from veilkit.config import EMAIL, NAME, PHONE
from veilkit.functions.keyed_hash import as_secret
from veilkit.functions.locale_words import FAKE_EMAIL_DOMAINS, words_for
from veilkit.functions.text import digit_count, is_blank, let, strip_ws


def _word_array(words) -> Column:
    """A word list as one literal string split once: a tiny expression that constant-folds."""
    return F.split(F.lit("|".join(words)), r"\|")


def _u32(h: Column, start: int) -> Column:
    """Unsigned 32-bit integer from 8 hex characters of a digest (1-based start)."""
    return F.conv(F.substring(h, start, 8), 16, 10).cast("long")


def _pick(arr: Column, n: int, u: Column) -> Column:
    return F.element_at(arr, (F.pmod(u, F.lit(n)) + 1).cast("int"))


def _pick_other(arr: Column, n: int, first_u: Column, u: Column) -> Column:
    """A word of the list different from the one ``first_u`` picked."""
    idx = F.pmod(F.pmod(first_u, F.lit(n)) + 1 + F.pmod(u, F.lit(n - 1)), F.lit(n))
    return F.element_at(arr, (idx + 1).cast("int"))


class Faker:
    """Builds fake values for one secret and locale."""

    def __init__(self, secret, locale: str = "pt_PT", min_phone_digits: int = 8):
        self.secret = as_secret(secret)
        given, surnames = words_for(locale)
        self._given = given
        self._surnames = surnames
        # Accented letters of the lists and the plain letters that stand for them in addresses.
        self._accented = "".join(sorted({c for word in (*given, *surnames) for c in word if not c.isascii()}))
        self._plain = "".join(unicodedata.normalize("NFD", c)[0] for c in self._accented)
        self.min_phone_digits = min_phone_digits
        self._arrays = None

    def _word_arrays(self):
        """Given names, surnames and domains as array Columns, built once and reused."""
        if self._arrays is None:
            self._arrays = (_word_array(self._given), _word_array(self._surnames),
                            _word_array(FAKE_EMAIL_DOMAINS))
        return self._arrays

    # -- names ---------------------------------------------------------------
    def _name_variant(self, h: Column, offset: int) -> Column:
        g, s, _ = self._word_arrays()
        ng, ns = len(self._given), len(self._surnames)
        return let(F.array(*[_u32(h, offset + 1 + 8 * i) for i in range(4)]), lambda u: F.concat_ws(
            " ", _pick(g, ng, u[0]), _pick_other(g, ng, u[0], u[1]), _pick(s, ns, u[2]), _pick_other(s, ns, u[2], u[3])))

    def name_for_key(self, key: Column, salt: Column | None = None) -> Column:
        """Fake full name for a non-blank name key."""
        return let(self.secret.digest(NAME, key, salt), lambda h: let(
            self._name_variant(h, 0),
            lambda f1: F.when(f1 == key, self._name_variant(h, 32)).otherwise(f1)))

    def name(self, c: Column) -> Column:
        """Column rule: null or blank stays; otherwise keyed on the exact value."""
        return F.when(c.isNull() | is_blank(c), c).otherwise(self.name_for_key(c))

    # -- emails --------------------------------------------------------------
    def _email_variant(self, h: Column, hex_start: int) -> Column:
        g, s, domains = self._word_arrays()
        ng, ns = len(self._given), len(self._surnames)
        u0, u1 = _u32(h, 1), _u32(h, 9)
        person = F.concat(_pick(g, ng, u0), F.lit("."), _pick(s, ns, u1))
        local = F.lower(F.translate(person, self._accented, self._plain))
        domain = _pick(domains, len(FAKE_EMAIL_DOMAINS), F.floor(u1 / ns))
        return F.concat(local, F.lit("."), F.substring(h, hex_start, 12), F.lit("@"), domain)

    def email_for_key(self, key: Column, salt: Column | None = None) -> Column:
        """Fake address for a trimmed key that holds '@'."""
        return let(self.secret.digest(EMAIL, key, salt), lambda h: let(
            self._email_variant(h, 17),
            lambda f1: F.when(f1 == key, self._email_variant(h, 41)).otherwise(f1)))

    def email(self, c: Column) -> Column:
        """Column rule: null, empty or no '@' stays; otherwise keyed on the trimmed value."""
        return F.when(c.isNull() | ~c.contains("@"), c).otherwise(self.email_for_key(strip_ws(c)))

    # -- phones --------------------------------------------------------------
    @staticmethod
    def _digits(h: Column) -> Column:
        """72 pseudo-random decimal digits from a digest, the first non-zero."""
        parts = [F.substring(F.lpad(F.conv(F.substring(h, 1 + 15 * i, 15), 16, 10), 19, "0"), 2, 18)
                 for i in range(4)]
        return let(F.concat(*parts), Faker._non_zero_first)

    @staticmethod
    def _non_zero_first(d: Column) -> Column:
        lead = (F.pmod(F.substring(d, 1, 1).cast("int"), F.lit(9)) + 1).cast("string")
        return F.concat(lead, F.substring(d, 2, 71))

    @staticmethod
    def _layout(t: Column, n: Column, digits: Column) -> Column:
        need = F.greatest(n, F.lit(12))
        enough = F.substring(F.repeat(digits, (F.floor(need / 72) + 1).cast("int")), 1, need)
        return let(enough, lambda f: Faker._like(t, n, f))

    @staticmethod
    def _like(t: Column, n: Column, f: Column) -> Column:
        """The digits ``f`` in the layout of the number ``t``, which has ``n`` digits."""
        def grp(i):
            return F.substring(f, 1 + 3 * i, 3)

        plus = t.startswith("+")
        space = t.contains(" ")
        hyphen = t.contains("-")
        n_digits = F.left(f, n)
        return (
            F.when(plus & ~space & ~hyphen, F.concat(F.lit("+"), n_digits))
            .when(plus & space, F.concat(F.lit("+"), F.concat_ws(" ", grp(0), grp(1), grp(2), grp(3))))
            .when(plus & hyphen, F.concat(F.lit("+"), F.concat_ws("-", grp(0), grp(1), grp(2), grp(3))))
            .when(space & (n >= 9), F.concat_ws(" ", grp(0), grp(1), grp(2)))
            .when(hyphen & (n >= 9), F.concat_ws("-", grp(0), grp(1), grp(2)))
            .otherwise(n_digits)
        )

    def phone_for_key(self, t: Column, salt: Column | None = None) -> Column:
        """Fake number for a trimmed key with at least the minimum digit count."""
        def build(h):
            def other(d):
                return let(F.concat(F.substring(d, 37, 36), F.substring(d, 1, 36)), self._non_zero_first)

            # the digits are bound, as the layout uses them many times
            return let(F.struct(digit_count(t).alias("n"), self._digits(h).alias("digits")), lambda m: let(
                self._layout(t, m["n"], m["digits"]),
                lambda f1: F.when(f1 == t, self._layout(t, m["n"], other(m["digits"]))).otherwise(f1)))
        return let(self.secret.digest(PHONE, t, salt), build)

    def phone_text(self, t: Column) -> Column:
        """Trimmed-value rule: under the minimum digit count returns the trimmed value."""
        return F.when(digit_count(t) < self.min_phone_digits, t).otherwise(self.phone_for_key(t))

    def integer_phone(self, c: Column, dtype: IntegralType) -> Column:
        """Rule for numbers kept as integers: another number with as many digits that fits the type.

        The fake is that of the number's decimal text where it fits, else a
        number derived from it. Null, negative and short numbers stay.
        """
        most = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31, "bigint": 2**63}[dtype.simpleString()] - 1
        wide = "decimal(38,0)"
        text = c.cast("string")
        least = F.rpad(F.lit("1"), F.length(text), "0").cast(wide)
        span = F.least(least * 10 - 1, F.lit(most).cast(wide)) - least + 1

        def fit(drawn):
            return F.when(drawn <= most, drawn).otherwise(let(
                least + (drawn - least) % span,
                lambda fitted: F.when(fitted == c, least + (fitted - least + 1) % span).otherwise(fitted)))

        fake = let(self.phone_for_key(text).cast(wide), fit).cast(dtype)
        return F.when((c < 0) | (F.length(text) < self.min_phone_digits), c).otherwise(fake)

    def phone(self, c: Column) -> Column:
        """Column rule: null or empty stays; short values are returned trimmed."""
        return F.when(c.isNull() | (c == ""), c).otherwise(let(strip_ws(c), self.phone_text))

    # -- dispatch ------------------------------------------------------------
    def for_kind(self, kind: str, c: Column) -> Column:
        if kind == NAME:
            return self.name(c)
        if kind == EMAIL:
            return self.email(c)
        if kind == PHONE:
            return self.phone(c)
        raise ValueError(f"unknown kind {kind!r}")

    def key_for_kind(self, kind: str, c: Column) -> Column:
        """Mapping key of a column value, or null when the value passes through."""
        if kind == NAME:
            return F.when(~is_blank(c), c)
        if kind == EMAIL:
            return F.when(c.contains("@"), strip_ws(c))
        if kind == PHONE:
            t = strip_ws(c)
            return F.when(digit_count(t) >= self.min_phone_digits, t)
        raise ValueError(f"unknown kind {kind!r}")

    def fake_for_key(self, kind: str, key: Column, salt: Column | None = None) -> Column:
        """Fake of a mapping key (as returned by ``key_for_kind``); ``salt`` re-draws it."""
        if kind == NAME:
            return self.name_for_key(key, salt)
        if kind == EMAIL:
            return self.email_for_key(key, salt)
        if kind == PHONE:
            return self.phone_for_key(key, salt)
        raise ValueError(f"unknown kind {kind!r}")
