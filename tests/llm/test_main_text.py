import pytest

from ionlake.llm.main_text import extract, fit_costs, main_text

WORDS = "some words of the story go on here"
PAGE = f"""<!DOCTYPE html><html><head><title>no</title><style>p > a {{}}</style></head><body class="with-sidebar">
<nav><ul><li><a href="/">Home</a></ul></nav><header><p>Site name</p></header>
<p>Stray line</p><article class="post"><header><h1>A &amp; B</h1></header><!-- <p>no</p> --><p>{WORDS}<br>two&nbsp;lines
 and <b>bo</b>ld</p><div class="ad">Buy <div>this</div> now</div><p class="notice">Look <p>{WORDS}</p>
<script>var t = "</p>";</script><ul><li>1 &lt; 2<li>x</ul><section id="comments"><article>Nice!</article></section>
<p title="a > b">End.</p></article><form>Name <input name=q></form><div>Stray end</div><footer>&copy; us</footer></body></html>"""
TEXT = f"A & B\n{WORDS} two lines and bold\n{WORDS}\n1 < 2\nx\nEnd."


@pytest.fixture(scope="module")
def costs(spark):
    """Learnt from pages made up for the test."""
    pages = [(i, PAGE.replace("story", f"story {i}")) for i in range(60)]
    return fit_costs(spark.createDataFrame(pages, "page_id long, html string"))


def test_only_the_article_is_left(costs):
    assert main_text(PAGE, costs) == TEXT


def test_pages_without_an_article_element(costs):
    page = PAGE.replace("<article", "<div").replace("</article", "</div").replace("Stray line", "").replace("Stray end", "")
    assert main_text(page, costs) == TEXT.removeprefix("A & B\n")  # now the header of the page


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("plain  text", "plain text"), ("<p>open <b>tags", "open tags"), ("<nav>menu</nav>", ""),
    ("a < b and c > d", "a < b and c > d"), ("<p>cut off <a href='x", "cut off <a href='x"), ("<script>x", ""),
])
def test_odd_pages(page, text):
    assert main_text(page, {}) == text


@pytest.mark.parametrize("page", [
    "<form id=aspnetForm><nav>Menu</nav><article><p>{0}</p></article></form>", "<form><nav>Menu</nav><p>{0}</p></form>",
    "<nav><a href=x>Home</a><article><p>{0}</p></article>", "<article><form><input name=q><p>{0}</p></article>",
    "<div class='page with-sidebar'><div class=sidebar>Menu</div><h1>{0}</h1></div>",
    "<div class='page with-sidebar'><p>{0}</p></div>",
    "<article><ul><li class=share>Tell others</ul><p>{0}</p></article><aside><article>Next</article></aside>",
])
def test_frames_and_open_elements_do_not_take_the_text_along(page, costs):
    assert main_text(f"<body>{page.format(WORDS)}</body>", costs) == WORDS


@pytest.mark.parametrize("frame", ["<article>{}</article>", "<div>{}</div>"])
def test_titles_as_ids_are_no_page_parts(frame, costs):
    page = f"""<h2 id="social-effects">Effects</h2><section id="search-methods"><p>{WORDS}</p></section><h3 id=comments>Said</h3>
<div class="share-buttons">Tell others</div><section id="related-posts"><p>Next</p></section><p data-id="ad">{WORDS}</p>"""
    assert main_text(frame.format(page), costs) == f"Effects\n{WORDS}\nSaid\n{WORDS}"


@pytest.mark.parametrize("first,second", [("Short start", WORDS * 9), (WORDS * 9, "Short end"), ("短い始まり", "物語の言葉が続く。" * 40)])
def test_labelled_text_stays_whole_where_its_tags_are_dear(first, second):
    dear = dict.fromkeys(["div", "/div", "article", "/article"], 60.0)
    assert main_text(f"<p>Menu</p><article><p>{first}</p><div><p>{second}</p></div></article>", dear) == f"{first}\n{second}"
    two = f"<article><p>{first}</p></article><p>Next</p><article><p>{second}</p></article><p>End</p>"
    assert main_text(two, dear) == f"{first}\n{second}"


def test_scripts_without_blanks_count_by_letters():
    text = "物語の言葉が続く。" * 40
    assert main_text(f"<p>{text}</p><div><p>{text}</p></div>", {"div": 60.0}) == f"{text}\n{text}"


def test_a_very_long_page(costs):
    page = "<article>" + f"<p>{WORDS}</p>" * 20_000 + "</article>"
    assert main_text(page, costs) == "\n".join([WORDS] * 20_000)


def test_columns_and_empty_table(spark):
    pages = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (2, "<p>a</p>", "y")], "page_id long, html string, text string")
    out = extract(pages, {})
    assert out.columns == [*pages.columns, "_text"]
    assert sorted(r["_text"] for r in out.collect()) == ["", "", "a"]
    assert extract(pages.where("false"), fit_costs(pages.where("false"))).collect() == []
