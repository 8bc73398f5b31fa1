"""Free-text scrubbing: emails, phones, known names and new name runs.

Spans are found in priority order on the original text, and each rule searches
only the stretches that earlier rules left. The result is a list of pieces that
make up the text: plain ones, kept byte for byte, and spans with their kind.
Each text is searched inside its task; the fakes are Spark expressions.

Known names come from the name columns of the whole dataset, so they cannot be
a literal pattern. They are found with an equi-join instead: every run of
1..k words of a text (words being maximal runs of letters and digits) that a
bitmap of all names lets pass is joined to the dictionary of names on its exact
text. The names of a row are then searched in it, leftmost, then longest first.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilkit.config import DEFAULT_RULES, EMAIL, PHONE, Rules
from veilkit.functions.fakes import Faker
from veilkit.functions.text import strip_ws
from veilkit.functions.text_search import KNOWN_NAME, NEW_NAME, BitmapFilter, filter_places, text_hashes, text_pieces, word_runs_of_each

ALNUM_RUN = r"[\p{L}\p{N}]+"

ALL_KINDS = (EMAIL, PHONE, KNOWN_NAME, NEW_NAME)
PIECES = "array<struct<kind: string, text: string>>"


def pieces_array(texts: Iterable[list[tuple[str | None, str]] | None]) -> pa.Array:
    """Lists of (kind, text) as an Arrow array, with null for None. Given one by one, they need not all be kept."""
    kinds, parts, offsets, end = [], [], [], 0
    for pieces in texts:
        offsets.append(None if pieces is None else end)
        for kind, part in pieces or ():
            kinds.append(kind)
            parts.append(part)
        end = len(parts)
    values = pa.StructArray.from_arrays([pa.array(kinds, pa.string()), pa.array(parts, pa.string())], names=["kind", "text"])
    return pa.ListArray.from_arrays(pa.array([*offsets, end], pa.int32()), values)


class TextScrubber:
    """Builds the scrubbing expressions for one faker and rule set."""

    def __init__(self, faker: Faker, rules: Rules = DEFAULT_RULES):
        self.faker = faker
        self.rules = rules

    def pieces(self, text: Column, hits: Column | None = None, kinds=ALL_KINDS) -> Column:
        """The text as an array of (kind, text); the kind of plain pieces is null.

        Args:
            hits: the known names in this text, as ``with_known_name_hits`` adds them.
        """
        rules = self.rules

        @F.arrow_udf(PIECES)
        def find(texts: pa.Array, hits: pa.Array) -> pa.Array:
            return pieces_array(None if t is None else text_pieces(t, names or (), rules, kinds)
                                for t, names in zip(texts.to_pylist(), hits.to_pylist()))

        return find(text, F.lit(None).cast("array<string>") if hits is None else hits)

    def replaced(self, pieces: Column, kinds=ALL_KINDS) -> Column:
        """The text of these pieces with the fake of every span."""
        def new(p):
            out = F.when(p["kind"].isNull(), p["text"])
            if EMAIL in kinds:
                out = out.when(p["kind"] == EMAIL, self.faker.email_for_key(p["text"]))
            if PHONE in kinds:
                out = out.when(p["kind"] == PHONE, self.faker.phone_text(strip_ws(p["text"])))
            return out.otherwise(self.faker.name_for_key(p["text"])) if {KNOWN_NAME, NEW_NAME} & set(kinds) else out

        return F.array_join(F.transform(pieces, new), "")

    def scrub(self, text: Column, hits: Column | None = None, kinds=ALL_KINDS) -> Column:
        """The text with every span of these kinds replaced by its fake; null and blank texts stay."""
        return self.replaced(self.pieces(text, hits, kinds), kinds)


# -- known names -----------------------------------------------------------------

def name_core(name: Column) -> Column:
    """A name without leading and trailing characters that are not letters or digits."""
    return F.regexp_extract(name, r"(?s)[\p{L}\p{N}](?:.*[\p{L}\p{N}])?", 0)


def prepare_dictionary(dictionary: DataFrame) -> DataFrame:
    """(name, core, core_words, first_word) for the candidate join; ``dictionary`` has a ``name`` column."""
    core = name_core(F.col("name"))
    return (dictionary.select("name").withColumn("core", core)
            .withColumn("core_words", F.size(F.regexp_extract_all(F.col("core"), F.lit(ALNUM_RUN), F.lit(0))))
            .where(F.col("core_words") > 0)
            .withColumn("first_word", F.regexp_extract(F.col("core"), ALNUM_RUN, 0)))


def run_lengths(prepared: DataFrame) -> list[int]:
    """The distinct word counts of the names: a short list."""
    return list(prepared.agg(F.sort_array(F.collect_set("core_words")).alias("lengths")).first().lengths or [])


FILTER_BITS = 2**27
START = "\0"  # sets the first words of names apart from whole names in the filter


def name_filter(prepared: DataFrame) -> bytes:
    """A bitmap of the hashes of all names, their first words and first two words; ``FILTER_BITS`` bounds it whatever the names.

    It tells of most word runs that they are no name, before they leave the text's task. A long run has to pass
    for its first word, its first two and as a whole, so few pass by chance even when millions of names fill the bitmap.
    """
    two_words = F.when(F.col("core_words") > 2, F.regexp_extract("core", ALNUM_RUN + r"[^\p{L}\p{N}]+" + ALNUM_RUN, 0))
    keys = F.explode(F.array_compact(F.array("core", *[F.concat(F.lit(START), c) for c in (F.col("first_word"), two_words)]))).alias("key")

    @F.arrow_udf("long")
    def place(keys: pa.Array) -> pa.Array:
        return pa.array(filter_places(text_hashes(keys.to_pylist()), FILTER_BITS).astype(np.int64))

    rows = (prepared.select(keys).select(place("key").alias("place"))
            .groupBy((F.shiftright("place", 3)).cast("int").alias("at"))
            .agg(F.expr("CAST(bit_or(shiftleft(1, CAST(place % 8 AS INT))) AS SMALLINT)").alias("bits")).toArrow())
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    bitmap[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap.tobytes()


def text_key(cols: list[str]) -> list[Column]:
    """A 96-bit content key of a row's text columns (equal texts share hits)."""
    cs = [F.col(c) for c in cols]
    return [F.xxhash64(*cs).alias("_tk1"), F.hash(*cs).alias("_tk2")]


TEXT_KEY_COLS = ["_tk1", "_tk2"]


class NameIndex:
    """The known names, prepared for search in texts."""

    def __init__(self, names: DataFrame):
        """``names`` has a column ``name``; it is read once and kept until ``release``."""
        self.prepared = prepare_dictionary(names).persist()
        self.lengths = run_lengths(self.prepared)
        self.filter = names.sparkSession.sparkContext.broadcast(name_filter(self.prepared))

    def release(self) -> None:
        self.prepared.unpersist()
        self.filter.unpersist()

    def candidates(self, text: Column) -> Column:
        """The distinct runs of words in a text that may be a name, by the filter."""
        lengths, names = self.lengths, self.filter

        @F.arrow_udf("array<string>")
        def runs(texts: pa.Array) -> pa.Array:
            start, whole = BitmapFilter(names.value, START), BitmapFilter(names.value)
            return pa.array(word_runs_of_each(texts.to_pylist(), lengths, start, whole), pa.list_(pa.string()))

        return runs(text)

    def names_in(self, texts: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
        """(key..., name) for every name whose core occurs in the text.

        Word runs that the filter rules out leave no task; the others are
        joined to the names by their exact text.
        """
        likely = texts.select(*key_cols, self.candidates(F.col(text_col)).alias("runs")).select(*key_cols, F.explode("runs").alias("candidate"))
        return (likely.join(self.prepared.select(F.col("core").alias("candidate"), "name"), "candidate")
                .select(*key_cols, "name").distinct())


def with_known_name_hits(df: DataFrame, text_cols: list[str], index: NameIndex) -> DataFrame:
    """Add ``_hits``, the known names in a row's texts (null when there are none), to ``df``.

    Rows are keyed by a hash of their text columns, so repeated texts are
    searched once and share their hits, and all text columns of a row share
    theirs (a name that occurs only in another column simply finds no match).
    Names inside emails and phones do no harm, as names are searched between
    those spans. Rows without text are keyed by their other columns and match
    nothing, so they spread over all tasks of the join.
    """
    has_text = F.lit(False)
    for c in text_cols:
        has_text = has_text | F.coalesce(F.col(c).rlike(r"[\p{L}\p{N}]"), F.lit(False))
    first, second = text_key(text_cols)
    hashable = [c for c, kind in df.dtypes if "map<" not in kind]
    keyed = df.select("*", F.when(has_text, first).otherwise(F.xxhash64(*hashable)).alias("_tk1"),
                      F.when(has_text, second).alias("_tk2"))
    if not index.lengths:
        return keyed.withColumn("_hits", F.lit(None).cast("array<string>"))
    texts = keyed.where(F.col("_tk2").isNotNull()).select(*TEXT_KEY_COLS, *text_cols).dropDuplicates(TEXT_KEY_COLS)
    texts = texts.select(*TEXT_KEY_COLS, F.explode(F.array_compact(F.array(*text_cols))).alias("_t"))
    hits = index.names_in(texts, TEXT_KEY_COLS, "_t").groupBy(*TEXT_KEY_COLS).agg(F.collect_set("name").alias("_hits"))
    return keyed.join(hits, TEXT_KEY_COLS, "left")
