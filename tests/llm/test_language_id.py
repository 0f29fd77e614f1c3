from killfeed.llm.language_id import identify


def test_text_declaration_and_host_are_weighed(spark):
    words = {"en": "the thing that they think is here with others", "de": "der schöne ich nicht auch eine über schule"}
    docs = spark.createDataFrame([(words[k], k) for k in words] * 20 + [(None, "en"), ("x", None)], "text string, lang string")
    html = lambda text, lang="": f"<html{lang and f' lang={lang}'}><body><p>{text}</p></body></html>"
    rows = [(i, f"http://a.example.de/{i}", html(words["de"], "de")) for i in range(30)]
    rows += [(100 + i, f"http://b.example.com/{i}", html(words["en"], "en")) for i in range(60)]
    rows += [(200, "http://a.example.de/x", html("")), (201, "http://a.example.de/y", html(words["en"] * 3, "de")),
             (202, "http://new.example.net/", html("", "de")), (203, None, None), (203, None, None)]
    got = {r.page_id: r for r in identify(spark.createDataFrame(rows, "page_id long, url string, html string"), docs).collect()}
    assert {got[i].lang for i in range(30)} == {"de"} and {got[100 + i].lang for i in range(60)} == {"en"}
    assert got[200].text_lang is None and got[200].lang == "de"  # the host's usual language
    assert got[201].lang == "en"  # a clear text outweighs a wrong declaration
    assert got[202].lang == "de"  # a declaration that has proved right outweighs what is usual
    assert got[203].lang == "en" and 0 < got[203].probability < 1


def test_languages_of_pages(spark, sf0001):
    pages, docs = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("pages", "documents"))
    got = identify(pages, docs)
    assert got.count() == pages.count()
    assert got.where("lang = declared").count() > 0.9 * got.where("declared is not null").count()


def test_no_known_language_and_no_pages(spark):
    none = spark.createDataFrame([], "text string, lang string")
    page = spark.createDataFrame([(1, "u", "<p>x")], "page_id long, url string, html string")
    assert [r.lang for r in identify(page, none).collect()] == [None]
    assert identify(page.limit(0), none).count() == 0


def test_a_declaration_counts_after_a_long_preamble(spark):
    docs = spark.createDataFrame([("some words", "en"), ("andere worte", "de")], "text string, lang string")
    page = f"<!-- {'x' * 6000} -->{' ' * 6000}<html class=a lang=de><p>worte"
    pages = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert [r.declared for r in identify(pages, docs).collect()] == ["de"]
