import re
from html import unescape

from helpers import tables_dir

from complaintlake.llm.pages import PATHS, WORDS, _features, extract_articles, fit_labeller

# Made-up pages, built otherwise than those the model learns from
BODY = "".join(f"<p>Paragraph {i} says &lt;something&gt; <b>bold</b>&nbsp;here.<br>And\n more.</p>" for i in range(4))
ODD = [
    (1, f'<div class="menu"><a>Home</a></div><div class="content"><h2>Title</h2>{BODY}<form><p>Sign up</p></form></div><footer>c</footer>'),
    (2, None),
    (3, ""),
    (4, "<nav><ul><li>Only<li>a menu</ul></nav>"),
    (5, f'<main><script>if (a < b) "</p>"</script><h1>T</h1>{BODY}<div class="comments"><p>I disagree.</p></div></main>'),
]


def _inside_article(html):
    article = re.search("<article>(.*)</article>", html, re.S)[1]
    blocks = re.split(r"</?(?:p|h1|h2|ul|li|div|table|tr|td|blockquote|pre)\b[^>]*>", article)
    blocks = [" ".join(unescape(re.sub("<[^>]*>", lambda m: " " if m[0] == "<br>" else "", b)).split()) for b in blocks]
    return "\n\n".join(filter(None, blocks))


def test_articles_of_pages_the_model_has_not_seen(spark):
    pages = spark.read.parquet(f"{tables_dir('sf0.01')}/pages.parquet")
    model = fit_labeller(pages.filter("page_id % 2 = 0"))
    unseen = pages.filter("page_id % 2 = 1")
    html = {r.page_id: r.html for r in unseen.collect() if r.html and "<article>" in r.html}
    got = {r.page_id: r.text for r in extract_articles(unseen, model).collect()}
    right = sum(got[i] == _inside_article(h) for i, h in html.items())
    assert right >= 0.98 * len(html)

    odd = extract_articles(spark.createDataFrame(ODD, "page_id long, html string"), model)
    texts = {r.page_id: r.text for r in odd.collect()}
    paragraphs = "\n\n".join(f"Paragraph {i} says <something> bold here. And more." for i in range(4))
    assert texts == {1: "Title\n\n" + paragraphs, 2: "", 3: "", 4: "", 5: "T\n\n" + paragraphs}


def test_all_words_of_a_long_block_count():
    begin, end = "same " * 100, "later " * 300
    short, long = _features([(("p",), begin), (("p",), begin + end)])[:, PATHS : PATHS + WORDS]
    assert sorted(short[short > 0]) == [1]
    assert sorted(long[long > 0]) == [0.25, 0.75]
