"""Free-text scrubbing: hand-written cases, and a brute-force check over whole tables."""

import re
import time

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from veilkit.functions.text_search import BitmapFilter, known_names_in, name_places, word_runs, word_runs_of_each
from veilkit.operators.scrub import START, name_filter, prepare_dictionary
from veilkit.plans import jobs
from veilkit.plans.anonymize import Anonymizer
from veilkit.sources.catalog import DatasetSpec

# People, addresses and phone numbers in these texts are made up for the tests.
# Texts made up from the rules: each holds its spans between marks, and everything outside the marks must stay.
CASES = {
    "known_lower_case": "pedido de «teodora vilaverde», urgente",
    "known_repeated": "«Amâncio»\t«Amâncio» e Amânciozinho",
    "new_after_stop_word": "Regards «Firmina Rebordosa» 🙂",
    "email_with_digits": "escreva para «937001254@lojas.example»!",
    "phone_layouts": "tel «+351937001254» / «937-001-254»\nfim",
    "known_glued_to_phone": "ligar «937001254»Teodora Vilaverde «Teodora»",
    "new_glued_to_phone": "ligar «937001254»Firmina Rebordosa",
    "order_number": "encomenda nr. 17 de 2024 sem contacto",
}


@pytest.fixture(scope="module")
def known(spark):
    names = spark.createDataFrame([("Teodora Vilaverde",), ("Amâncio",), ("Teodora",), ("teodora vilaverde",)],
                                  "customer_name string")
    return Anonymizer(spark, {"people": names}, DatasetSpec(schemas={"people": ""}), "s", document_tables=())


def scrub_all(a, df):
    from veilkit.operators.scrub import with_known_name_hits
    hits = with_known_name_hits(df, ["text"], a.known_names())
    return hits.select("*", a.scrubber.scrub(F.col("text"), F.col("_hits")).alias("out"))


def test_only_marked_spans_change(spark, known):
    rows = [(name, re.sub("[«»]", "", text)) for name, text in CASES.items()]
    out = {r.case: r.out for r in scrub_all(known, spark.createDataFrame(rows, "case string, text string")).collect()}
    for name, text in CASES.items():
        parts = re.split("«.*?»", text)
        shape = re.fullmatch("(.+?)".join(map(re.escape, parts)), out[name], re.S)
        assert shape, (name, out[name])
        assert not set(shape.groups()) & set(re.findall("«(.*?)»", text)), (name, out[name])


def test_words_end_where_unicode_says(spark, known):
    """Marks, joiners and connectors are parts of words; small digits and control characters are not."""
    texts = {"Firmina Rebordosa\u0301": False, "Firmina Rebordosa\u203f": False, "\u200dFirmina Rebordosa": False, "Firmina\x1cRebordosa": False,
             "Firmina Rebordosa\u00b2": True, "Firmina\u2003Rebordosa": True, "Firmina Rebordosa": True}
    out = {r.text: r.out for r in scrub_all(known, spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert {t: "Rebordosa" not in new for t, new in out.items()} == texts


def test_time_grows_with_the_length_of_a_text(spark):
    names = [f"Teodora V{k}" for k in range(6000)]
    a = Anonymizer(spark, {"people": spark.createDataFrame([(n,) for n in names], "customer_name string")},
                   DatasetSpec(schemas={"people": ""}), "s", document_tables=())
    text = "".join(f"{n} tel 937001254, " for n in names)
    began = time.monotonic()
    out = scrub_all(a, spark.createDataFrame([(text,)], "text string")).first().out
    assert time.monotonic() - began < 30
    assert "Teodora" not in out and "937001254" not in out and out.count(" tel ") == len(names)


def test_known_name_gets_the_fake_of_its_column(spark, known):
    fake = spark.createDataFrame([("Teodora Vilaverde",)], "n string").select(known.faker.name(F.col("n"))).first()[0]
    rows = spark.createDataFrame([("Visto por Teodora Vilaverde.",), (None,), ("Visto por Teodora Vilaverde.",), (" ",)],
                                 "text string")
    assert [r.out for r in scrub_all(known, rows).orderBy("text").collect()] == [None, " "] + [f"Visto por {fake}."] * 2


def test_null_and_blank_text_pass_through(spark):
    a = Anonymizer(spark, {}, DatasetSpec(schemas={}), "s", document_tables=())
    df = spark.createDataFrame([(None,), ("",), ("  \t",)], "text string")
    out = [r.o for r in df.select(a.scrubber.scrub(F.col("text")).alias("o")).collect()]
    assert out == [None, "", "  \t"]


# -- brute force over the ticket descriptions ------------------------------------------------

def expected(texts, finders, fakes):
    out = []
    for t in texts:
        if bf.blank(t):
            out.append(t)
            continue
        ps = bf.pieces(t, finders)
        out.append("".join(p if isinstance(p, str) else fakes[(p[0], p[1])] for p in ps))
    return out


def fake_table(spark, a, keys):
    rows = sorted(keys)
    df = spark.createDataFrame(rows, "kind string, k string")
    f = (F.when(F.col("kind") == "name", a.faker.name_for_key(F.col("k")))
         .when(F.col("kind") == "email", a.faker.email_for_key(F.col("k")))
         .otherwise(a.faker.phone_for_key(F.col("k"))))
    return {(r.kind, r.k): r.f for r in df.select("kind", "k", f.alias("f")).collect()}


def check_job(spark, root, job, finders_fn):
    a = jobs.anonymizer(spark, root)
    got = job(spark, root).collect()
    originals = a.tables["support_tickets"].select("id", "updated_at", "description").collect()
    finders = finders_fn(a)
    keys = set()
    for r in originals:
        if not bf.blank(r.description):
            for p in bf.pieces(r.description, finders):
                if isinstance(p, tuple):
                    keys.add((p[0], p[1]))
    fakes = fake_table(spark, a, keys) if keys else {}
    want = sorted(zip([r.id for r in originals], [str(r.updated_at) for r in originals],
                      [x if x is not None else "\0" for x in expected([r.description for r in originals], finders, fakes)]))
    have = sorted((r.id, str(r.updated_at), r.description if r.description is not None else "\0") for r in got)
    assert have == want


def test_scrub_text_emails_bruteforce(spark, sf001):
    check_job(spark, sf001, jobs.scrub_text_emails, lambda a: [bf.email_finder])


def test_scrub_text_phones_bruteforce(spark, sf001):
    check_job(spark, sf001, jobs.scrub_text_phones, lambda a: [bf.phone_finder])


def test_scrub_new_names_bruteforce(spark, sf001):
    check_job(spark, sf001, jobs.scrub_new_names, lambda a: [bf.new_name_finder])


def _names(a):
    return [r.name for r in a.dictionary().collect()]


def test_scrub_known_names_bruteforce(spark, sf001):
    check_job(spark, sf001, jobs.scrub_known_names, lambda a: [bf.known_finder(_names(a))])


def test_scrub_text_bruteforce(spark, sf001):
    check_job(spark, sf001, jobs.scrub_text, lambda a: [bf.email_finder, bf.phone_finder,
                                                         bf.known_finder(_names(a)), bf.new_name_finder])


def test_scrub_text_bruteforce_odd_rows(spark, odd):
    check_job(spark, odd, jobs.scrub_text, lambda a: [bf.email_finder, bf.phone_finder,
                                                       bf.known_finder(_names(a)), bf.new_name_finder])


def test_top_new_name_candidates_bruteforce(spark, sf001):
    from collections import Counter
    a = jobs.anonymizer(spark, sf001)
    names = _names(a)
    known = set(names)
    find_known = bf.known_finder(names)
    counts = Counter()
    for t in a.tables:
        cols = a.text_columns(t)
        if not cols:
            continue
        for row in a.tables[t].select(*cols).collect():
            for text in row:
                if text is None:
                    continue
                occ = [(start, end) for start, end, _ in find_known(text)]
                for start, end, span in bf.new_name_finder(text):
                    cand = span[1]
                    if cand in known or any(s <= start and end <= e for s, e in occ):
                        continue
                    counts[cand] += 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
    got = [(r.candidate, r.occurrences) for r in jobs.top_new_name_candidates(spark, sf001).orderBy("rank").collect()]
    assert got == ranked


def test_full_filter_lets_no_run_pass_whose_first_words_start_no_name(spark):
    """With very many names, the filter of whole names passes nearly everything; first words still tell runs apart."""
    names = spark.createDataFrame([("Teodora Maria Vilaverde",), ("Amâncio Reis",)], "name string")
    start = BitmapFilter(name_filter(prepare_dictionary(names)), START)
    full = BitmapFilter(b"\xff")
    text = "Teodora ligou ontem; Teodora Maria Vilaverde e Amâncio Reis"
    assert set(word_runs(text, [3], start, full)) == {"Teodora Maria Vilaverde"}
    assert set(word_runs(text, [2], start, full)) == {"Teodora ligou", "Teodora Maria", "Amâncio Reis"}


def test_texts_searched_together_give_the_runs_of_each(spark):
    names = spark.createDataFrame([("Amâncio Reis",), ("Teodora",), ("Éder Maria 𝒜lves",)], "name string")
    bitmap = name_filter(prepare_dictionary(names))
    texts = ["visto por Amâncio", "Reis, Teodora", None, "", "🙂 Amâncio Reis; Amâncio Reis", "Éder Maria 𝒜lves", "x " * 100_000 + "Teodora", "Teodora"]
    found = word_runs_of_each(texts, [1, 2, 3], BitmapFilter(bitmap, START), BitmapFilter(bitmap))
    assert found == [[], ["Teodora"], [], [], ["Amâncio Reis"], ["Éder Maria 𝒜lves"], ["Teodora"], ["Teodora"]]


def test_occurrences_of_known_names_are_leftmost_then_longest():
    assert known_names_in("Ana Maria e Ana, Anabela", ["Ana", "Ana Maria", "Maria e"]) == ["Ana Maria", "Ana"]


def test_few_and_many_names_are_found_in_the_same_places():
    text = "\n(Ana) Ana Maria, Ana-Maria Anabela Ana Ana\n"
    names = ["Ana", "Ana Maria", "(Ana)", "Ana Ana", "-"]
    assert name_places(names, text) == name_places(names + [f"Rui {k}" for k in range(50)], text) != []
