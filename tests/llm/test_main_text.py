"""Main text of web pages that are made up for the tests."""

import random

import pytest

from wayline.llm import main_text
from wayline.llm.html_blocks import leaf_blocks

WORDS = "the of and river stone cloud market window paper signal orange table winter garden engine".split()


def _prose(r, n):
    return " ".join(r.choice(WORDS) for _ in range(n)).capitalize() + "."


def _page(seed, article="article", extra=""):
    """A made-up page and its article."""
    r = random.Random(seed)
    paragraphs = [_prose(r, 3), *(_prose(r, r.randint(3, 40)) for _ in range(r.randint(2, 8)))]
    links = "".join(f"<li><a href='/{w}'>{w}</a></li>" for w in r.sample(WORDS, 5))
    body = f"<h1>{paragraphs[0]}</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs[1:])
    return (f"<html><head><title>{_prose(r, 3)}</title></head><body><nav><ul>{links}</ul></nav><div class='ad'>{_prose(r, 5)}</div>"
            f"<{article}>{body}</{article.split()[0]}>{extra}<footer>&copy; {_prose(r, 6)}</footer></body></html>"), " ".join(paragraphs)


@pytest.mark.parametrize("page,expected", [
    (None, []), ("", []), (" \n ", []), ("plain &lt;text&gt; a < b", ["plain <text> a < b"]),
    ("<p>a<b>b</b> c<br>d<p>e\n\t f&nbsp;g", ["ab c", "d", "e f g"]),
    ("<script>var x='</p>';</script>x<style>y</style><!-- z <p> --><title>t</title>w", ["xw"]),
    ('<p title="a>b" class=c>t</p><p>u</p', ["t", "u"]), ("a<!-- open", ["a"]), ("a<p>b<script>open", ["a", "b"]), ("<p>x &amp y &am", ["x & y &am"]),
    ("</div></p>a</ul>", ["a"]), ("<div>" * 3000 + "deep", ["deep"])])
def test_blocks(page, expected):
    assert [b.text for b in leaf_blocks(page)] == expected


def test_blocks_know_their_elements_and_links():
    blocks = leaf_blocks('<div class="Side-Bar x1" id=top><ul><li><a>one</a><li>two <a>three</a></ul></div><p>four')
    assert [b.path[-1][0] for b in blocks] == ["li", "li", "p"] and blocks[0].path[0] == ("div", "side", "bar", "x", "top")
    assert [round(b.linked, 2) for b in blocks] == [1, 0.56, 0]


def test_articles_are_extracted(spark):
    other = "<section class='comments'><p>{}</p></section><aside>{}</aside>".format(*(_prose(random.Random(7), 20) for _ in range(2)))
    train = [_page(i) for i in range(150)]
    held_out = [_page(1000 + i, a, other * (i % 2)) for i, a in enumerate(["article", "main", "div class='content'", "div id='post'"] * 10)]
    rows = [(i, "u", h, 1) for i, (h, _) in enumerate(train + held_out)] + [(900, None, None, 1), (901, "u", "", 1), (0, "u", train[0][0], 1)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = main_text.main_texts(df.where("page_id < 150 or page_id >= 900"), sample_pages=120).collect()
    assert len(got) == 153 and {r.text for r in got if r.page_id >= 900} == {""}
    right = [r.text == train[r.page_id][1] and r.n_chars == len(r.text) for r in got if r.page_id < 150]
    assert sum(right) >= 0.98 * len(right)
    model = main_text.train_labeller([h for h, _ in train])
    right = wrong = 0
    for page, article in held_out:
        blocks = leaf_blocks(page)
        score = model.scores([main_text.block_vectors(blocks)])[0]
        for b, s in zip(blocks, score, strict=True):
            right, wrong = (right + 1, wrong) if (s >= 0.5) == (b.text in article and b.path[-1][0] in ("h1", "p") and "comments" not in b.path[-2]) else (right, wrong + 1)
    assert wrong <= 0.05 * right
    assert main_text.main_texts(df.limit(0)).collect() == []


def test_gradients_equal_differences():
    import numpy as np

    r = np.random.default_rng(1)
    model = main_text.BlockLabeller()
    w, x = model.weights["after"].astype(np.float64), r.normal(size=(4, 3, main_text.PATH_SIZE + main_text.WORD_SIZE + main_text.MEASURES))
    pull = r.normal(size=(4, 3, main_text.HIDDEN))
    _, past = model._read(w, x, True)
    slope = model._learn(w, x, past, pull)
    for at in [(0, 0), (5, 20), (80, 40), (-1, 63), (-2, 10)]:
        up, down = w.copy(), w.copy()
        up[at] += 1e-3
        down[at] -= 1e-3
        change = ((model._read(up, x, False)[0] - model._read(down, x, False)[0]) * pull).sum() / 2e-3
        assert abs(change - slope[at]) < 0.02 * max(1, abs(change))
