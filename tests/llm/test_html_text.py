import re
import time
from html import unescape

from feedmatch.llm.html_text import LABELLED_BLOCKS, extract_text, is_text, main_text, page_texts, train_tree

TREE = train_tree()


def test_tree_on_blocks_it_has_not_seen():
    right = 0
    for i, row in enumerate(LABELLED_BLOCKS):
        right += is_text(train_tree(LABELLED_BLOCKS[:i] + LABELLED_BLOCKS[i + 1:]), row[:-1]) == bool(row[-1])
    assert right >= 0.85 * len(LABELLED_BLOCKS)


def test_stored_pages_give_their_articles(spark, data_root):
    folder = f"{data_root}/sf0.01"
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    rows = page_texts(spark, folder).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search("(?s)<article>(.*?)(</article>|$)", pages[r.page_id] or "")
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        lines = [" ".join(unescape(re.sub("<[^>]*>", " " if "br" in b else "", b)).split()) for b in blocks]
        assert r.text == "\n".join(x for x in lines if x)
        assert r.n_chars == len(r.text)


def test_furniture_is_left_out():
    """A made-up page with every kind of boilerplate."""
    text = "Some sentence with enough words to be read as the text of a page. " * 3
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <div class="cookie-notice"><p>{text}</p></div><div id=content><h2>Head&shy;line &amp; more</h2><p>{text}<a href=x>link</a></p>
    <p>Short&nbsp;one.</p><script>if (a < b) "</p>"</script><p>{text}</div><aside>{text}</aside>
    <form><p>{text}</p><input type=text></form><section class="comments"><article><p>{text}</p></article></section>
    <footer>&copy; all</footer></body>"""
    body = text.strip()
    assert main_text(page, TREE).split("\n") == ["Head­line & more", f"{body} link", "Short one.", body]


def test_articles_in_common_wrappers_are_kept():
    """Made-up pages as common publishing systems write them."""
    text = " ".join(["Some sentence with enough words to be read as text."] * 5)
    article = f"<h1>The headline of it all</h1><p>{text}</p><p>{text}</p>"
    want = f"The headline of it all\n{text}\n{text}"
    menu = "<nav><a href=/>Home</a> <a href=/b>About</a></nav>"
    for around in ("<div class='content has-sidebar'>{}</div>", "<div class='elementor-widget'>{}</div>", "<article class='post comments-open'>{}</article>",
                   "<form action=x>{}</form>", "<form><div class=widget><main>{}</main></div></form>", "<div class='widget'>{}</div>",
                   "<svg-icon></svg-icon><article>{}</article>", "<title-bar>x</title-bar><article>{}</article>", "<svg/><article>{}</article>",
                   "<svg width='1'><article>{}</article>"):
        page = menu + around.format(article) + "<div class='site-footer'>All rights reserved by us</div>"
        assert main_text(page, TREE).removeprefix("x\n") == want, around
    linked = article.replace("The headline of it all", "<a href=/it>The headline of it all</a>")
    assert main_text(f"{menu}<article>{linked}</article>", TREE) == want
    comments = f"<section class='comments-area'><article><p>{text} {text} {text}</p></article></section><form><p>Leave a reply to this text</p></form>"
    assert main_text(f"<article>{article}</article>{comments}", TREE) == want


def test_deep_nesting_takes_no_longer_than_its_length():
    start = time.process_time()
    assert main_text("<div>" * 50_000 + "a few words of text " * 20 + "</div>" * 50_000 + "</ul>" * 50_000, TREE)
    assert time.process_time() - start < 5


def test_odd_pages(spark):
    long_page = "<p>" + "many words in one paragraph " * 40_000
    rows = [(1, None, None), (2, "u", ""), (2, "u", "plain text only, no tags at all"), (3, "u", "<p"), (4, "u", "<!-- <p>open"),
            (None, "u", long_page), (5, "u", "<a href='x>y\">z <b")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = {(r.key, r.text[:10]) for r in extract_text(pages).collect()}
    assert {(1, ""), (2, ""), (2, "plain text"), (4, ""), (None, "many words")} <= found
    assert extract_text(pages.limit(0)).count() == 0
