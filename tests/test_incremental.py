"""Monthly runs over a growing table: stops, late rows and equality with a single run."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from veilkit.plans import incremental, jobs
from veilkit.plans.anonymize import Anonymizer
from veilkit.sources.catalog import APP_DATASET


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_stop_restart_and_late_rows(spark, sf0001, tmp_path, monkeypatch):
    tickets = jobs.tables_of(spark, sf0001)["support_tickets"]
    # Some rows of every month are held back, and one row has no time.
    timeless = tickets.limit(1).withColumn("updated_at", F.lit(None).cast("timestamp_ntz"))
    late = F.pmod("id", F.lit(7)) == 0
    first, everything = tickets.where(~late).union(timeless), tickets.union(timeless)
    people = jobs.tables_of(spark, sf0001, ["customers"])
    # Someone with a one-word name, which older tickets hold already, becomes a customer between the runs.
    word = tickets.where(~late).orderBy("updated_at").select(F.regexp_extract("description", r"\b[a-z]{7,}\b", 0).alias("w")).where(
        "w <> ''").first().w
    newcomer = people["customers"].limit(1).withColumn("customer_name", F.lit(word))
    more_people = {"customers": people["customers"].union(newcomer)}

    def copy_of(table, people):
        a = Anonymizer(spark, {**people, "support_tickets": table}, APP_DATASET, "s")
        a._plan = known.plan()
        return incremental.MonthlyTable(a, "support_tickets", "updated_at", ["id", "updated_at"], str(tmp_path / "copy"))

    known = Anonymizer(spark, {**more_people, "support_tickets": everything}, APP_DATASET, "s")
    copy = copy_of(first, people)
    assert copy.read().count() == 0
    done = copy.run(max_months=5)
    assert len(done) == 5

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(incremental, "write_small_text", stop)
        with pytest.raises(KeyboardInterrupt):
            copy.run()
    assert not set(done) & set(copy.pending()) and "none" in copy.pending()
    while copy.run():
        pass
    assert rows(copy.read()) == rows(copy.anonymizer.rewrite("support_tickets"))
    copy = copy_of(everything, people)
    assert "none" not in copy.pending()
    while copy.run():
        pass
    copy = copy_of(everything, more_people)
    assert copy.pending()
    while copy.run():
        pass
    assert rows(copy.read()) == rows(known.rewrite("support_tickets"))
    assert not copy_of(everything, more_people).pending()


def test_equals_single_run(spark, sf0001):
    monthly, whole = jobs.incremental_anonymize_tickets(spark, sf0001), jobs.anonymize_support_tickets(spark, sf0001)
    assert monthly.schema == whole.schema
    assert rows(monthly) == rows(whole)
