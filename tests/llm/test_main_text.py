import pytest

from pyspark.sql import functions as F

from veilkit.llm.main_text import fit_main_text, made_pages, main_text_column
from veilkit.llm.page_blocks import text_blocks


@pytest.fixture(scope="module")
def model():
    return fit_main_text(made_pages())


def test_held_out_pages(model):
    pages = made_pages(200, seed=99)
    assert sum(model.extract(html) == text for html, text in pages) >= 190


def test_blocks_of_untidy_markup():
    html = ("<!-- <p>no --><script>var a='</p>';</script><p class=\"a>b\">One <b>t&amp;wo<br>three<p>f&#252;nf&nbsp; \n x"
            "<div>1 < 2</div></i><ul><li>a<li>b</ul><style>p{}</style>tail<!-- open")
    assert [b.text for b in text_blocks(html)] == ["One t&wo three", "fünf x", "1 < 2", "a", "b", "tail"]
    assert [b.text for b in text_blocks("<p>cut <a href='x")] == ["cut <a href='x"]


def test_only_raw_elements_hide_text():
    html = ("<p>one<svg-icon name='x'></svg-icon> two</p><p>three<svg/> four<svg class=\"a>b\" /> five</p>"
            "<object-view>six</object-view><p>seven<svg\n><title>no</title></svg> eight<template>no</template></p>")
    assert [b.text for b in text_blocks(html)] == ["one two", "three four five", "six", "seven eight"]


def test_whole_pages(spark, model):
    page = ('<html><head><title>Bees</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy honey now!</div>'
            "<article><h1>Bees</h1><p>Bees like <i>flowers</i> &amp; sun.</p><p>Yes.</p><div class='newsletter'>Join us.</div>"
            "<p>At night they sleep in the hive, where it is warm.</p><section id='comments'><p>I liked reading this.</p>"
            "</section></article><footer>&copy; bees.example</footer>")
    text = "Bees\nBees like flowers & sun.\nYes.\nAt night they sleep in the hive, where it is warm."
    long = "<article>" + "<p>A bee is in the garden today.</p>" * 20_000 + "</article>"
    cases = {page: text, None: "", "": "", "<nav>": "", long: "\n".join(["A bee is in the garden today."] * 20_000),
             "<div>" * 5000 + "x": None}
    pages = spark.createDataFrame([(h,) for h in cases] * 2, "html string")
    got = pages.select("html", main_text_column(F.col("html"), pages, model).alias("text")).collect()
    assert len(got) == 2 * len(cases)
    assert all(r.text == cases[r.html] for r in got if cases[r.html] is not None)
