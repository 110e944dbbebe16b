"""Articles whose surroundings have misleading names."""

import pytest

from salescope.llm.main_text import main_text

# As learnt from pages: running text ends in full stops and has few links.
SHAPES = {"ends True": 1.5, "ends False": -1.5, "links 0": 1.0, "links 4": -3.0, "words 4": 1.0}
TEXT = "A first sentence of the article that is long enough."


@pytest.mark.parametrize("page", [
    '<body><article class="post comments-open"><p>{}</p></article>', '<body class="has-sidebar"><div><p>{}</p></div>', '<body class="sidebar"><main class="widget"><p>{}</p></main>',
    '<body><div class="content-sidebar-wrap"><p>{}</p></div>', '<body><div class="widget"><p>{}</p></div>'])
def test_names_do_not_lose_the_article(page):
    menu = '<div class="main-menu"><a href="x">Home</a></div><div class="sidebar"><a href="y">More</a></div>'
    assert main_text(page.format(TEXT) + menu, SHAPES) == TEXT


@pytest.mark.parametrize("page, text", [
    ("<article><p>As <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds, we are done here.</p></article>", "As x=2 holds, we are done here."),
    ("<article><p>First part<button>Share</button> and the second<script>var a;</script> part.</p></article>", "First part and the second part."),
    ("<header><h2>Site</h2></header><article><header><h1>Headline</h1><nav>Up</nav></header><p>Some text.</p></article>", "Headline\nSome text."),
    (f"<body><form action=x><nav><a href=x>Home</a></nav><div><p>{TEXT}</p><p>{TEXT}</p></div></form></body>", f"{TEXT}\n{TEXT}"),
    (f"<body><div><p>{TEXT}</p><p>{TEXT}</p></div><form><p>Write to us here, and we will answer soon.</p></form></body>", f"{TEXT}\n{TEXT}"),
    ("", ""), ("<form><input name=q> Search</form>", "")])
def test_what_belongs_to_the_article_stays(page, text):
    assert main_text(page, SHAPES) == text
