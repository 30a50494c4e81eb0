import random

import pytest

from shelfwise.llm.main_text import extract, main_text

LONG = "This is a paragraph of the article with enough words in it to look like text."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("plain &lt;text&gt;", "plain <text>"),
    (f"<title>no</title><nav><li>Menu</nav><article><h1>A&amp;B</h1><p><b>{LONG}<br><p>ok\n <i>then</i></article><footer>c</footer>",
     f"A&B\n{LONG}\nok then"),
    (f"<body class='has-sidebar'><header>Site</header><div class='content'><p>{LONG}</p><ul><li>one<li>two</ul></div>"
     f"<div class='sidebar'><p>{LONG}</p></div><div id='comments'><p>{LONG}</p></div>", f"{LONG}\none\ntwo"),
    (f"<main><div class='cookie-notice'>Cookies!</div><p>{LONG}<script>var a = '</p>';</script></p><form>Name</form>"
     f"<aside>more</aside><p>x", f"{LONG}\nx"),
    (f"<article><header><h1>Title</h1><span>by someone</span></header><p>{LONG}</p></article>", f"Title\n{LONG}"),
    (f"<article><h2 id='menu-options'>Menu options</h2><p>{LONG}</p><section id='related-work'><h2>Related work</h2>"
     f"<p>{LONG}</p></section><div class='related'><ul><li><a>Other</a><li><a>More</a></ul></div></article>",
     f"Menu options\n{LONG}\nRelated work\n{LONG}"),
    (f"<div><h2 id='social-structure'>Social structure</h2><p>{LONG}</p></div>", f"Social structure\n{LONG}"),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_one_long_paragraph_hides_no_section():
    texts = ["x" * 300] * 20 + ["y" * 5000] + ["x" * 300] * 19
    assert main_text("".join(f"<section><p>{t}</p></section>" for t in texts)) == "\n".join(texts)


def test_short_sections_between_long_ones():
    texts = [LONG * 20] * 4 + ["Short."] * 7 + [LONG * 20] * 4
    assert main_text("".join(f"<div class='part'><p>{t}</p></div>" for t in texts)) == "\n".join(texts)


def test_odd_pages(spark):
    rows = [(1, None, None), (1, None, None), (None, "u", f"<p>{LONG}"), (2, "u", "<p>" + "word " * 100_000)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id bigint, url string, html string, text int")
    found = extract(pages).collect()
    assert sorted(r.n_chars for r in found) == [0, 0, len(LONG), 499_999]
    assert extract(pages.limit(0)).count() == 0


# Made up for the tests, like all pages here.
REMARK = "Readers wrote a whole paragraph here, long enough to look like any other text of the article itself." * 3


@pytest.mark.parametrize("part", ["article", "main"])
@pytest.mark.parametrize("name", ["comments", "comment-list", "cookie-notice", "ad", "newsletter", "share", "site-footer"])
def test_long_furniture_inside_an_article_is_dropped(part, name):
    body = f"<h1>Title</h1><p>{'Words of the article. ' * 20}</p>"
    for block in (f'<div class="{name}"><p>{REMARK}</p></div>', f'<section id="{name}"><p>{REMARK}</p><p>{REMARK}</p></section>'):
        text = main_text(f"<body><{part}>{body}{block}<p>The end.</p></{part}></body>")
        assert text == f"Title\n{('Words of the article. ' * 20).strip()}\nThe end."


@pytest.mark.parametrize("name", ["related-work", "social-structure", "menu-options", "notice-periods"])
def test_topics_stay(name):
    page = f'<article><h2 id="{name}">Topic</h2><section id="{name}"><p>{REMARK}</p></section></article>'
    assert main_text(page) == f"Topic\n{REMARK}"


def test_short_articles_stay_beside_long_ones():
    page = f'<main><article><p>{REMARK}</p></article><article>Short.</article><article class="comment">{REMARK}</article></main>'
    assert main_text(page) == f"{REMARK}\nShort."
    assert main_text(f'<article><p>{REMARK}</p></article><article class="comment"><p>{REMARK}</p></article>') == REMARK


def test_made_up_pages_give_their_article_back():
    rng = random.Random(6)
    furniture = ["<nav><a>Home</a></nav>", f'<div class="cookie-banner"><p>{REMARK}</p></div>', "<aside>More</aside>",
                 f'<div id="comments"><div class="comment">{REMARK}</div></div>', "<form><input>Search</form>",
                 f'<div class="ad-slot">{REMARK}</div>', "<script>var a = '<p>no</p>';</script>"]
    for _ in range(200):
        wanted, parts = [], []
        for _ in range(rng.randint(1, 12)):
            text = " ".join(rng.choices(["plain", "words", "&amp;", "of", "text", "für"], k=rng.randint(1, 80)))
            tag = rng.choice(["p", "h2", "li", "blockquote", "div"])
            parts.append(f"<{tag}>{text}</{tag}>")
            wanted.append(text.replace("&amp;", "&"))
            parts += rng.sample(furniture, rng.randint(0, 2))
        page = f"<body>{rng.choice(furniture)}<article>{''.join(parts)}</article>{rng.choice(furniture)}</body>"
        assert main_text(page) == "\n".join(wanted)
