from killfeed.llm import html_text
from killfeed.llm.html_text import _matches, extract, fold, main_text, wrappers
from pyspark.sql import functions as F

# Made-up pages for these tests.
PAGE = """<!DOCTYPE html><html lang=en><head><title>No</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header>no</header><nav><ul><li><a href="/x">no<li><a>no</a></ul></nav><div class="cookie-notice">no</div><!-- <p>no</p> -->
<article><h1>A &amp; B</h1><p>One<b>two</b>
 three<br>four<p>five&nbsp;&lt;six&gt; <div id="adSlot1">no</div><form>no</form><ul><li>s&eacute;ven<li>eight</ul>
<section class="comments"><article>no</article></section></article><aside>no</aside><footer>no"""


def test_only_the_article_is_left():
    assert main_text(PAGE) == "A & B Onetwo three four five <six> séven eight"
    assert [main_text(x) for x in (None, "", "<", "plain", "<p", "a < b")] == ["", "", "<", "plain", "", "a < b"]
    assert main_text("<article>" + "<p>x</p>" * 30_000) == " ".join("x" * 30_000)


def test_template_slots_are_learned_per_host(spark):
    def page(i):
        extra = "<ul><li><a>All posts</a></li></ul>" if i % 2 else ""
        return f"<body><div class=top>Welcome to us</div>{extra}<div class=story><p>Story {i}</p><p>goes on</p></div></body>"

    rows = [(i, f"https://Host.example/{i}", page(i)) for i in range(8)] + [(20, "//other.example", page(3)), (21, None, page(2)), (22, "x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract(pages.withColumn("host", F.lit("clash"))).collect()}
    assert [got[i] for i in range(8)] == [f"Story {i} goes on" for i in range(8)]
    assert got[20] == "Welcome to us Story 3 goes on" and got[21] == "Welcome to us Story 2 goes on" and got[22] == ""
    found = {r.slot: r.times for r in wrappers(pages.withColumn("host", F.lit("h")).where("page_id < 8")).collect()}
    assert found == {"/body/div.top": "", "/body/ul/li": "?", "/body/div.story/p": "+"}
    assert extract(pages.limit(0)).count() == 0


def _texts(spark, pages, host="h.example"):
    rows = [(i, f"https://{host}/{i}", page) for i, page in enumerate(pages)]
    got = extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_the_wrapper_outweighs_names_of_tags_and_classes(spark):
    story = [f"<p>Story {i} is told here at some length.</p><p>It goes on for {i} more lines, and then it ends.</p>" * 3 for i in range(8)]
    plain = [" ".join(s.replace("<p>", "").split("</p>")).strip().replace("  ", " ") for s in story]
    # Made-up teasers in <article>, while the story has a plain element.
    teasers = "".join(f"<article><a href=/{k}>Read {k}</a></article>" for k in range(3))
    assert _texts(spark, [f"<body><div class=story>{s}</div>{teasers}<article>In short {i}</article>" for i, s in enumerate(story)]) == plain
    for name in ("has-sidebar", "no-sidebar"):
        assert _texts(spark, [f"<body><div class={name}><article>{s}</article><div class=sidebar>no {i}</div></div>" for i, s in enumerate(story)]) == plain


def test_equal_elements_are_told_apart_by_their_place(spark):
    pages = [f"<body><div>Welcome to the site</div>{'<ul><li>Notice</ul>' * (i % 2)}<div>Story {i}</div><div>All rights reserved</div>" for i in range(8)]
    assert _texts(spark, pages) == ["Notice " * (i % 2) + f"Story {i}" for i in range(8)]


def test_copies_of_a_page_keep_their_text(spark):
    copy = "<body><div class=top>Welcome</div><div class=story><p>One story</p></div>"
    assert all("One story" in t for t in _texts(spark, [copy] * 7))
    others = [f"<body><div class=top>Welcome</div><div class=news><p>News {i}</p></div>" for i in range(7)]
    assert _texts(spark, [copy] * 7 + others) == ["One story"] * 7 + [f"News {i}" for i in range(7)]


def test_constant_text_of_an_article_stays(spark):
    # Made-up pages whose stories share a heading, a quotation and a paragraph with odd class names.
    fixed = "<blockquote>Same words</blockquote><p class=search-results>Found</p><h2>Conclusion</h2>"
    for n in (4, 12):
        for tag in ("article", "div class=story"):
            pages = [f"<body><div class=top>Welcome</div><{tag}><p>Story {i} is told here</p>{fixed}<p>End {i}</p></{tag.split()[0]}>" for i in range(n)]
            got = [t.removeprefix("Welcome ") for t in _texts(spark, pages)]
            assert got == [f"Story {i} is told here Same words Found Conclusion End {i}" for i in range(n)]


def test_long_and_repeated_streams_are_aligned(monkeypatch):
    group = [f"div.c{i}" for i in range(20)]
    assert [(name, least, most) for name, least, most, _ in fold(tuple(group * 3))] == [(n, 1, 3) for n in group]
    a, b = ([f"n{i * k % 101}" for i in range(700)] for k in (7, 11))
    whole = _matches(a, b)
    monkeypatch.setattr(html_text, "CELLS", 50)
    halved = _matches(a, b)
    assert len(halved) == len(whole) > 0
    assert all(a[i] == b[j] for i, j in halved) and halved == sorted(halved) and len({j for _, j in halved}) == len(halved)
