import time

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlens.llm.page_text import extract_main_text, parse_page

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var a="<p>no</p>"</script></head>
<body><header><h1>Site</h1></header><nav><ul><li>Home</ul></nav><div class="ad box">Buy</div>
<article><header><h2>Fish &amp; chips</h2></header><p>One <b>bold</b>
 line<br>goes on<p>Second<div class="comments"><p>First!</div></article><aside>More</aside><form>Name</form><footer>&copy;</footer>"""


def test_article_without_the_rest():
    assert parse_page(PAGE)[0] == "Fish & chips\nOne bold line goes on\nSecond"
    assert parse_page("plain &lt;text&gt; <!-- gone -->")[0] == "plain <text>"
    assert parse_page("<main><p>a</main><p>b")[0] == "a"


def test_layout_classes_keep_the_article():
    story = "<article><p>The story.</p><div class='related'><article>More</article></div></article>"
    for name in ("content-sidebar-wrap", "has-sidebar", "no-comments", "has-header"):
        assert parse_page(f"<div class='{name}'>{story}<div class='widget'>Ad</div></div><p>Hi")[0] == "The story."
        assert parse_page(f"<div class='{name}'><main><p>The story.</p></main></div><p>Somewhere else")[0] == "The story."
    assert parse_page("<p>The whole story.</p><div id='comments'><article class='comment'>A long comment on it.</article></div>")[0] == "The whole story."


def test_recurring_subtrees_of_a_host_go(spark):
    page = "<body><div><p>Our shop is open daily.</p><p>Come in.</p></div><div><p>Story {}.</p></div></body>"
    rows = [(i, "http://a.org/", page.format(i), "x") for i in range(12)] + [(99, "http://b.org/", page.format(99), "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, main_text string")).collect()
    texts = {r.page_id: r.main_text for r in found}
    assert texts == {i: f"Story {i}." for i in range(12)} | {99: "Our shop is open daily.\nCome in.\nStory 99."}


def test_template_of_one_section_goes_on_a_large_host(spark):
    block = "<div><p>Our shop is open daily.</p></div>"
    rows = [(i, f"http://a.org/{i}", f"<body>{block * (i < 12)}<p>Story {i}.</p></body>") for i in range(100)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.main_text for r in found} == {i: f"Story {i}." for i in range(100)}


def test_articles_may_share_prose(spark):
    rows = [(i, "http://a.org/", f"<article><p>A common quote.</p><p>{i}</p></article>") for i in range(20)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.main_text for r in found} == {f"A common quote.\n{i}" for i in range(20)}


def test_odd_rows(spark):
    rows = [(1, None, None), (2, None, ""), (3, "x", "<p"), (4, "http://a/", "<p>a</p>"), (4, "http://a/", "<p>a</p>"), (5, "http://a/", "<b>" * 3000 + "deep")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r.page_id, r.main_text) for r in extract_main_text(pages).collect())
    assert [t for _, t in found] == ["", "", found[2][1], "a", "a", "deep"]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_shared_headings_and_paragraphs_stay(spark):
    menu = "<div><ul><li><a href='/'>Home</a></li><li><a href='/a'>About</a></li></ul></div><div>We use cookies.</div>"
    page = "<main>" + menu + "<div><h2>History</h2></div><p>A common motto.</p><h3>Sources</h3><p>Story {}.</p></main>"
    rows = [(i, "http://a.org/", page.format(i)) for i in range(12)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.main_text for r in found} == {i: f"History\nA common motto.\nSources\nStory {i}." for i in range(12)}


MARKUP = ["<![foo[ x ]]>", "<![CDATA[ a ]]>", "<![if gte]>", "<!", "<!-", "<!--", "-->", "<!doctype", "<?x", "</", "</p", "<p", "<p>", "</div>"]
MARKUP += ["<div a=\"", "<a b='c", ">", "&", "&#", "&#x110000;", "&#0;", "&lt", "<script>", "</script", "<textarea>", "<b>", "text ", "\0", "]]>", "<title>"]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(MARKUP), max_size=12).map("".join))
def test_odd_markup_never_raises(markup):
    parse_page(markup)
    assert parse_page(f"<article><p>first</p></article>{markup}")[0].startswith("first")


def test_time_grows_with_the_page():
    def seconds(page: str) -> float:
        start = time.process_time()
        parse_page(page)
        return time.process_time() - start

    for tag in ("<b><p>a", "<div>a", "<i>a</u>", "<li><a>a"):
        assert seconds(tag * 40_000) < 12 * seconds(tag * 10_000) + 0.5
