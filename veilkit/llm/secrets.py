"""Secret scanning: patterns propose, a random forest removes false positives.

Patterns for key formats, assignments and long mixed strings find candidates in
whole texts. Most long strings are harmless (checksums, identifiers, names), so
a forest judges each by its length, changes between kinds of characters, share
of dictionary words, the path of its document, and the words beside it.

Everything runs as Spark SQL expressions. The trained trees become one
expression too, so texts are neither exploded nor shuffled.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilkit.functions.text import before_each, let

SECRET_WORDS = ("token", "secret", "password", "passwd", "pwd", "api[_-]?key", "access[_-]?key", "credential",
                "auth(?!ors?(?![a-z])|orit)",  # not author, authority
                "bearer", "private[_-]?key")
HARMLESS_WORDS = ("commit", "sha[0-9]*", "md5", "checksum", "hash", "digest", "uuid", "guid", "revision", "etag",
                  "integrity", "build", "version", "order", "isbn", "parcel", "example", "placeholder", "file", "url")
DICTIONARY = ("access", "account", "admin", "answer", "api", "application", "button", "change", "client", "color",
              "column", "config", "content", "count", "customer", "data", "default", "disabled", "document", "download", "element",
              "enabled", "error", "event", "example", "field", "file", "form", "from", "forgotten", "function", "group", "handler", "header",
              "here", "image", "index", "insert", "item", "key", "label", "language", "length", "list", "long", "main",
              "manager", "message", "method", "model", "name", "number", "object", "optional", "order", "page", "parameter",
              "password", "path", "product", "project", "protected", "report", "request", "required", "response", "result", "sample", "secret",
              "select", "server", "service", "session", "size", "start", "state", "string", "system", "table", "test",
              "text", "time", "title", "token", "type", "update", "user", "value", "version", "with", "your")

# The name of a setting with a secret word in it, the sign after it, and what may stand before the value.
_SETTING = (r"(?i:(?<![a-z0-9_-])(?>[a-z0-9_-]*?(?:" + "|".join(SECRET_WORDS) + r"))[a-z0-9_-]*+[\"']?\s*+[:=]\s*+[\"']?+"
            r"(?:(?:bearer|basic|token)[ \t]++)?+)")
_VALUE = r"[^\s\"'<>|,;]{6,}"
# A value that is a setting itself, as in nested ones, or a key block is left to its own pattern.
_KEY = _SETTING + r"(?![\[({]*" + _SETTING + _VALUE + r"|-----BEGIN )"
# The user before a password in the address of a service.
_USER = r"(?<=://)[^\s/:@\"'<>]*+:"
_LOGIN = r"[^\s/@\"'<>]{3,}+(?=@)"
CANDIDATE = "|".join([
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    _KEY + _VALUE,
    _USER + _LOGIN,
    r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}",
])
FEATURES = ("length", "transitions", "digits", "distinct", "dictionary", "secret_word", "harmless_word", "assigned",
            "password_word", "login", "secret_path", "harmless_path")


def _feature_sql(value: str, before: str, after: str, path: str) -> list[str]:
    """SQL expressions of ``FEATURES``, each a double."""
    words = "|".join(DICTIONARY)
    size = f"greatest(1, length({value}))"
    beside = f"lower(concat({before}, ' ', {after}))"
    flag = "CAST({} RLIKE r'{}' AS DOUBLE)".format
    return [
        f"CAST(least(200, length({value})) AS DOUBLE)",
        f"regexp_count({value}, r'[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+') / {size}",
        f"regexp_count({value}, r'[0-9]') / {size}",
        f"size(array_distinct(split({value}, ''))) / least(64, {size})",
        f"1 - length(regexp_replace(lower({value}), r'{words}', '')) / {size}",
        flag(f"lower({before})", "(" + "|".join(SECRET_WORDS) + ")"),
        flag(beside, r"\b(" + "|".join(HARMLESS_WORDS) + r")\b(?!://)"),
        flag(before, r"[:=]\s*[\x22\x27]?$"),
        flag(f"lower({before})", r"(password|passwd|pwd)[a-z0-9_-]*[\x22\x27]?\s*[:=]\s*[\x22\x27]?$"),
        flag(before, r"://[^\s/]*:$"),
        flag(f"lower({path})", "(config|env|deploy|prod|secret|credential)"),
        flag(f"lower({path})", "(test|example|sample|fixture|doc|vendor|lock)"),
    ]


def labelled_findings(spark: SparkSession) -> DataFrame:
    """Made-up findings with their labels: value, before, after, path, secret (1 or 0).

    Every row of the table below states how values of a kind stand in texts;
    the values themselves are derived from a counter.
    """
    made = {
        "hex32": "md5(k)", "hex40": "sha1(k)", "hex64": "sha2(k, 256)", "base64": "base64(unhex(sha2(k, 256)))",
        "key": "concat('AKIA', upper(left(translate(base64(unhex(sha1(k))), '+/=', 'XYZ'), 16)))",
        "password": "concat(left(translate(base64(unhex(md5(k))), '+/=', '!#x'), 8 + n % 8), n % 10)",
        "uuid": "regexp_replace(md5(k), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '$1-$2-$3-$4-$5')",
        "name": f"array_join(transform(array(7, 31, 59), p -> array({', '.join(map(repr, DICTIONARY))})"
                f"[(n * p + p) % {len(DICTIONARY)}]), '_')",
        "state": f"element_at(array({', '.join(map(repr, DICTIONARY))}), n % {len(DICTIONARY)} + 1)",
        "word": "translate(left(md5(k), 12), '0123456789', 'aeioulnrst')",
        "long_word": "translate(left(sha1(k), 24), '0123456789', 'aeioulnrst')",
        "number": "left(translate(sha1(k), 'abcdef', '123456'), 24)",
        "count": "concat(1 + n % 9, left(translate(sha1(k), 'abcdef', '000000'), 5 + n % 6))", "filler": "repeat(substr('x0-=_*', n % 6 + 1, 1), 20 + n % 30)",
    }
    rows = []
    for secret, kinds, befores, afters, paths in [
        (1, ("hex32", "hex40", "hex64", "base64", "key", "password"),
         ('token = "', "password: ", "secret='", "api_key=", "Api-Key: ", "Authorization: Bearer ", "my access key is ", 'auth "'),
         ('"', " and then", "", "' https://files.example"), ("src1", "config/app.env", "deploy/prod.yaml", "tests/data.py", "")),
        (1, ("key", "base64"), ("use ", "", "of the "), ("", " for this"), ("src2", "notes.txt", "config/app.env")),
        (1, ("word", "password", "hex32"), ("password: ", "password=", 'db_passwd = "', "pwd: "), ("", '"', " and then"),
         ("src1", "config/app.env", "docs/example.md", "")),
        (1, ("word", "password", "hex32", "count"), ("postgres://admin:", "https://user:", "connect to mongodb://root:"),
         ("@db.internal:5432/app", "@10.0.0.1"), ("src1", "config/app.env", "docs/example.md", "")),
        (0, ("count",), ("max_tokens=", "maxTokens: ", "token_count: ", '"auth_timeout": ', "secret_version = ", "token: "),
         ("", ",", " of"), ("src1", "config/app.env", "docs/example.md", "")),
        (0, ("hex32", "hex40", "hex64", "uuid", "base64", "number"),
         ("commit ", "sha256: ", "md5=", "checksum of the file ", "uuid: ", "revision ", "order ", "parent ", "id "),
         (" was merged", "", " file"), ("src1", "package.lock", "docs/changes.md", "config/app.env")),
        (0, ("uuid", "number", "hex32", "hex40", "hex64"), ("see ", "", "the "), ("", " of the"),
         ("src1", "notes.txt", "docs/changes.md", "config/app.env")),
        (0, ("state",), ("password: ", "password=", "db_passwd: ", "auth: ", "token: "), ("", '"', " for this"),
         ("src1", "config/app.env", "docs/example.md", "")),
        (0, ("name", "filler"), ("password: ", "pwd="), ("", " of", '"'), ("src4", "config/app.env", "tests/data.py")),
        (0, ("name", "word", "filler", "long_word"),
         ("the secret: ", 'token = "', "secret=", "call ", "", "in the "), ("", " of", '"'),
         ("src4", "docs/example.md", "config/app.env", "tests/data.py")),
    ]:
        rows += [(made_by, before, after, path, secret) for made_by in kinds for before in befores
                 for after in afters for path in paths]
    table = spark.createDataFrame(rows, "kind string, before string, after string, path string, secret int").coalesce(1)
    table = table.withColumn("n", F.pmod(F.xxhash64("kind", "before", "after", "path"), F.lit(1000)).cast("int"))
    value = "CASE kind " + " ".join(f"WHEN '{kind}' THEN {sql}" for kind, sql in made.items()) + " END"
    return table.withColumn("k", F.encode(F.concat_ws("/", "n", "kind", "path"), "utf-8")).select(
        F.expr(value).alias("value"), "before", "after", "path", "secret")


def _tree_sql(lines: list[str]) -> str:
    """One tree of a forest's printed form, as nested conditions over the array f.x; uses up its lines."""
    line = lines.pop(0)
    if line.startswith("Predict:"):
        return line.split()[1] + "D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _tree_sql(lines)
    lines.pop(0)  # the Else that mirrors the condition
    return f"IF(f.x[{feature}] <= {threshold}D, {below}, {_tree_sql(lines)})"


def train_forest(findings: DataFrame, trees: int = 25, depth: int = 6) -> str:
    """Train on labelled findings; SQL for the share of trees that call the features in f.x a secret."""
    columns = [F.expr(sql).alias(name) for name, sql in zip(FEATURES, _feature_sql("value", "before", "after", "path"))]
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="x").transform(
        findings.select(*columns, F.col("secret").cast("double").alias("secret")))
    model = RandomForestClassifier(featuresCol="x", labelCol="secret", numTrees=trees, maxDepth=depth, seed=7).fit(rows)
    printed = re.split(r"Tree \d+ \(weight [\d.]+\):", model.toDebugString)[1:]
    votes = [_tree_sql([line.strip() for line in tree.strip().splitlines()]) for tree in printed]
    return f"({' + '.join(votes)}) / {len(votes)}"


def _free_names(docs: DataFrame, *names: str) -> list[str]:
    """Column names that the documents don't have yet."""
    free = []
    for name in names:
        while name in docs.columns:
            name = "_" + name
        free.append(name)
    return free


def _with_pieces(docs: DataFrame, text_col: str, path_col: str | None, pieces: str, labelled: DataFrame | None) -> DataFrame:
    """Add each text as pieces (gap, value, score): the text before a candidate, the candidate, and its score.

    The last piece is the rest of the text, with a null value. Arrays that are
    read per element are bound first: a filter on the result may repeat these
    expressions, but then doesn't repeat them for every element.
    """
    forest = train_forest(labelled if labelled is not None else labelled_findings(docs.sparkSession))
    text, path, hits, gaps = _free_names(docs, "_scan_text", "_scan_path", "_scan_hits", "_scan_gaps")
    key = "r'^(?:" + f"{_KEY}(?={_VALUE})|{_USER.removeprefix('(?<=://)')}(?={_LOGIN.removesuffix('(?=@)')}$)".replace("'", r"\x27") + ")'"
    features = ", ".join(_feature_sql("f.value", "f.before", "f.after", path))
    return (
        docs.withColumn(text, F.coalesce(F.col(text_col).cast("string"), F.lit("")))
        .withColumn(path, F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit(""))
        .withColumn(hits, F.regexp_extract_all(F.col(text), F.lit(CANDIDATE), F.lit(0)))
        .withColumn(gaps, F.when(F.size(hits) > 0, F.split(F.col(text), CANDIDATE, -1)).otherwise(F.array(F.col(text))))
        .withColumn(pieces, F.expr(f"""
            transform(array(struct({hits} AS hits, {gaps} AS gaps)), s -> transform(s.gaps, (gap, i) -> struct(
                concat(gap, coalesce(regexp_extract(get(s.hits, i), {key}, 0), '')) AS gap,
                regexp_replace(get(s.hits, i), {key}, '') AS value,
                left(get(s.gaps, i + 1), 25) AS after)))[0]"""))
        .withColumn(pieces, F.expr(f"""
            transform({pieces}, p -> struct(p.gap, p.value, right(p.gap, 40) AS before, p.after))"""))
        .withColumn(pieces, F.expr(f"""
            transform({pieces}, f -> struct(f.gap, f.value, IF(f.value IS NULL, NULL, array({features})) AS x))"""))
        .withColumn(pieces, F.expr(f"""
            transform({pieces}, f -> struct(f.gap, f.value, IF(f.value IS NULL, NULL, {forest}) AS score))"""))
        .drop(text, path, hits, gaps))


def with_findings(docs: DataFrame, text_col: str = "text", path_col: str | None = "source",
                  findings_col: str = "findings", labelled: DataFrame | None = None) -> DataFrame:
    """Add all candidates of each text with their scores, in the order of the text.

    Each finding has ``start`` and ``length`` (in characters), ``value`` and
    ``score``, the share of trees that call it a secret. Null and empty texts
    have none; a null path says nothing.
    """
    pieces, = _free_names(docs, "_scan_pieces")

    def placed(pieces):
        starts = before_each(F.transform(pieces, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0))))
        return F.filter(F.zip_with(pieces, starts, lambda p, start: F.struct(
            (start + F.length(p["gap"])).cast("int").alias("start"), F.length(p["value"]).alias("length"), p["value"].alias("value"),
            p["score"].alias("score"))), lambda f: f["value"].isNotNull())

    # bound once: texts can hold very many candidates
    return _with_pieces(docs, text_col, path_col, pieces, labelled).withColumn(findings_col, let(F.col(pieces), placed)).drop(pieces)


def mask_secrets(docs: DataFrame, text_col: str = "text", path_col: str | None = "source", mask: str = "[secret]",
                 least: float = 0.5) -> DataFrame:
    """The documents with every finding of at least the given score replaced by the mask; all other text stays."""
    pieces, = _free_names(docs, "_scan_pieces")
    masked = F.array_join(F.transform(pieces, lambda p: F.concat(
        p["gap"], F.when(p["score"] >= least, mask).otherwise(F.coalesce(p["value"], F.lit(""))))), "")
    return (_with_pieces(docs, text_col, path_col, pieces, None)
            .withColumn(text_col, F.when(F.size(pieces) > 1, masked).otherwise(F.col(text_col))).select(*docs.columns))
