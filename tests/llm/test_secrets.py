"""All credentials here are made up for the tests."""

import hashlib
import random
import string
import time

from pyspark.sql import functions as F

from veilkit.llm.secrets import labelled_findings, mask_secrets, train_forest, with_findings

HEX = "5a1f0c9be27d4438a6fb0e91d7c2853f4be60a19"
KEY = "AKIA" + "QX7TZ2M4RW9LPB3K"


def test_findings_and_masking(spark):
    long_text = "calm words again. " * 20_000
    rows = [
        (1, f'Ünits ø token = "{HEX}" ends', "src1"), (2, f"merged in commit {HEX} today", "src1"),
        (3, None, None), (4, "", "a"), (5, "plain text, nothing here", None),
        (6, f"{long_text}password: hT7!kd93Lx\nuse {KEY} now", "config/app.env"), (7, "einungverschlichkeitenstheit", "src1"),
        (1, f'Ünits ø token = "{HEX}" ends', "src1"), (8, f"{HEX}", "src1"),
        (9, "-----BEGIN RSA PRIVATE KEY-----\nMIIEow+x/9\nabcd8\n-----END RSA PRIVATE KEY----- after", "src1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("findings", F.lit(7))
    found = with_findings(docs, findings_col="found")
    spans = found.select("doc_id", "text", F.explode("found").alias("f")).collect()
    assert all(r.text[r.f.start:r.f.start + r.f.length] == r.f.value for r in spans)
    secret = sorted((r.doc_id, r.f.value) for r in spans if r.f.score >= 0.5)
    assert [s for s in secret if s[0] in (1, 2, 6, 7)] == [(1, HEX), (1, HEX), (6, KEY), (6, "hT7!kd93Lx")]
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked[1] == 'Ünits ø token = "[secret]" ends'
    assert masked[6] == f"{long_text}password: [secret]\nuse [secret] now"
    assert [masked[k] for k in (2, 3, 4, 5, 7)] == [rows[k - 1][1] for k in (2, 3, 4, 5, 7)]
    assert mask_secrets(docs).columns == docs.columns
    assert mask_secrets(docs.limit(0)).count() == 0
    assert mask_secrets(docs.drop("source"), path_col=None).count() == len(rows)


def test_short_values_after_any_secret_setting(spark):
    password = "hT7!kd93Lx"
    settings = ["dbPassword: ", "MYSQL_ROOT_PASSWORD: ", "auth: ", "credential: ", "password:    ", "--db-password=", "pwd\t=\t",
                "Authorization: Bearer ", "auth:\n  password: ", "auth: {user: x, password: ", '{"private_key" : "']
    harmless = ["author: Hemingway2004", "authority: Ministerium", "auth: required", "password: required",
                "token_type: bearer_token", "authentication_settings_of_all= x"]
    key = "-----BEGIN RSA PRIVATE KEY-----\nMIIEow+x/9\nabcd8\n-----END RSA PRIVATE KEY-----"
    harmless += ["maxTokens: 4096000", "max_tokens=128000", "token_count: 1234567", "the secret: perseverance", "see https://a.example/b:c@d"]
    settings += ["postgres://admin:"]
    texts = [s + password + "@db.example/app" * s.endswith("admin:") for s in settings] + harmless + [f"private_key: {key}", "token" * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    masked = [r.text for r in mask_secrets(docs, path_col=None).orderBy("doc_id").collect()]
    assert masked[:-2] == [s + "[secret]" + "@db.example/app" * s.endswith("admin:") for s in settings] + harmless
    assert masked[-2] == "private_key: [secret]"


def unseen_texts():
    """Made-up lines with the secret each holds, or None: words, names of settings and values that training doesn't use."""
    rng = random.Random(11)

    def letters(alphabet, low, high):
        return "".join(rng.choices(alphabet, k=rng.randint(low, high)))

    mixed = string.ascii_letters + string.digits
    secrets = [lambda: letters(mixed, 24, 48), lambda: letters("0123456789abcdef", 32, 64), lambda: letters(mixed + "!#%+", 10, 18) + "7"]
    for _ in range(60):
        for before, after in [("GITHUB_TOKEN=", ""), ("  clientSecret: '", "'"), ("curl -H 'X-Api-Key: ", "' https://a.example"),
                              ("sqlserver://sa:", "@10.2.3.4/crm"), ('"db_password": "', '",'), ("export AWS_SECRET_ACCESS_KEY=", "\n")]:
            value = rng.choice(secrets)()
            yield before + value + after, value
        for line in [f"tree {letters('0123456789abcdef', 40, 40)} parent", f"md5: {letters('0123456789abcdef', 32, 32)}",
                     f"max_new_tokens: {letters('123456789', 6, 9)}", f"Donau{letters('aeinrst', 20, 30)}gesellschaft",
                     f"tokenizer = load_{letters('aeinrst', 3, 6)}_from_folder", "password: required", f"ISBN {letters('123456789', 20, 24)}",
                     f"Call {letters('aeinrst', 5, 9)} about the token ring network"]:
            yield line, None


def test_recall_and_false_alarms_on_unseen_texts(spark):
    rows = [(k, text, value) for k, (text, value) in enumerate(unseen_texts())]
    out = mask_secrets(spark.createDataFrame(rows, "k int, text string, value string"), path_col=None).collect()
    masked = {r.k: "[secret]" in r.text and (r.value or "") not in r.text.replace("[secret]", "") or (r.value is None and r.text != rows[r.k][1])
              for r in out}
    found = [masked[k] for k, _, value in rows if value]
    wrong = [rows[k][1] for k, _, value in rows if not value and masked[k]]
    assert sum(found) / len(found) >= 0.9, sum(found) / len(found)
    assert len(wrong) / (len(rows) - len(found)) <= 0.02, (len(wrong), wrong[:5])


def test_many_hashes_in_one_text_take_seconds(spark):
    text = " ".join(hashlib.sha1(str(k).encode()).hexdigest() for k in range(100_000))
    started = time.monotonic()
    found = with_findings(spark.createDataFrame([(text,)], "text string"), path_col=None).select(F.explode("findings").alias("f"))
    assert tuple(found.agg(F.count("*"), F.max("f.start")).first()) == (100_000, 41 * 99_999)
    assert time.monotonic() - started < 120


def test_forest_is_right_on_held_out_findings(spark):
    findings = labelled_findings(spark).withColumn("fold", F.pmod(F.xxhash64("value", "before"), F.lit(4)))
    forest = train_forest(findings.where("fold > 0").drop("fold"))
    from veilkit.llm.secrets import _feature_sql
    x = ", ".join(_feature_sql("value", "before", "after", "path"))
    judged = findings.where("fold = 0").select("secret", F.expr(f"named_struct('x', array({x}))").alias("f"))
    right = judged.select(F.expr(f"avg(IF(({forest} >= 0.5) = (secret = 1), 1, 0))")).first()[0]
    assert right > 0.95
