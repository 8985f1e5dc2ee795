"""Main text of web pages, on small sites made up for the tests."""

import random
from collections import Counter, defaultdict
from math import log

import pytest

from tripwright.llm import html_text


def texts_of(spark, pages, host="https://site.example/"):
    rows = [(i, f"{host}{i}", page) for i, page in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [row.text for row in sorted(found, key=lambda row: row.page_id)]


@pytest.mark.parametrize(
    "page",
    [
        "<div class='layout has-sidebar'><div class=sidebar>Links</div><article><p>{0}</p></article></div>",
        "<div class='sidebar-layout'><article><p>{0}</p></article><div class=sidebar>Links</div></div>",
        "<article class='post no-comments'><p>{0}</p><div class=comments><article>Nice</article></div></article>",
        "<form action=/><div class=menu>Home</div><article><p>{0}</p></article></form>",
        "<form action=/><div class=menu>Home</div><div><p>{0}</p></div></form>",
    ],
)
def test_furniture_words_around_an_article_do_not_remove_it(spark, page):
    stories = [f"This is the whole story number {i}" for i in range(8)]
    assert texts_of(spark, [page.format(story) for story in stories]) == stories


def test_a_page_of_furniture_has_no_text(spark):
    pages = ["<div class=body>A story</div>", "<div class=sidebar>Links</div><form>Your name</form>", "<nav>Home</nav>"]
    assert texts_of(spark, pages) == ["A story", "", ""]


def test_a_scrap_counts_little_in_a_branch_that_is_alike_on_all_pages(spark):
    page = (
        "<div class=text><p>Story {0} has quite a few words of its own</p></div>"
        "<div class=bottom><p>All rights to these stories are with the publisher of this site, and none may be printed "
        "elsewhere before they ask for leave in a letter</p><div class=date>Day {0}</div></div>"
    )
    assert texts_of(spark, [page.format(i) for i in range(20)]) == [f"Story {i} has quite a few words of its own" for i in range(20)]


def kept_by_plain_python(pages):
    """The rule for one site, from counters instead of tables."""
    trees = [html_text.page_tree(page) for page in pages]

    def entropy(counts):
        n = sum(counts.values())
        return 1.0 if n < html_text.LEAST_PAGES else 1 - sum(c * log(c) for c in counts.values()) / (n * log(n))

    written, chars, layouts, paths = defaultdict(Counter), Counter(), defaultdict(Counter), {}
    for blocks, own_paths, own_layouts in trees:
        own = defaultdict(list)
        for block in blocks:
            own[block.node, block.marks, block.article].append(block.text)
        for key, texts in own.items():
            written[key][tuple(texts)] += 1
            chars[key] += sum(map(len, texts))
        for node in {above for node, _, _ in own for above in own_paths[node]}:
            layouts[node][own_layouts[node]] += 1
            paths[node] = own_paths[node]
    importance = {}
    for key in written:
        values = [entropy(written[key])]
        for branch in paths[key[0]]:
            inside = [k for k in written if branch in paths[k[0]]]
            total = sum(chars[k] for k in inside)
            mean = sum(chars[k] * entropy(written[k]) for k in inside) / total
            mean = html_text.CONTENT_WEIGHT * mean + (1 - html_text.CONTENT_WEIGHT) * entropy(layouts[branch])
            share = chars[key] / total
            values.append(share * values[0] + (1 - share) * mean)
        factor = html_text.ARTICLE_FACTOR if key[2] else 1
        importance[key] = min(values) * factor * html_text.FURNITURE_FACTOR ** key[1]
    limit = html_text.LOW_IMPORTANCE * max(importance.values())
    return ["\n\n".join(b.text for b in blocks if importance[b.node, b.marks, b.article] >= limit) for blocks, _, _ in trees]


def test_small_sites_equal_plain_python(spark):
    draw = random.Random(5)

    def branch(depth):
        label = draw.choice(["div", "div class=a", "div class=b", "section", "article", "div class=promo", "ul", "p"])
        tag = label.split()[0]
        if depth == 3 or draw.random() < 0.3:
            return f"<{label}>{' '.join(draw.choices('red green blue'.split(), k=draw.randrange(1, 4)))}</{tag}>"
        return f"<{label}>{''.join(branch(depth + 1) for _ in range(draw.randrange(1, 4)))}</{tag}>"

    pages = [branch(0) + branch(0) for _ in range(60)]
    expected = kept_by_plain_python(pages)
    assert texts_of(spark, pages) == expected
    assert expected != ["\n\n".join(b.text for b in html_text.page_tree(page)[0]) for page in pages]


def test_badly_nested_pages_stay_small():
    for page in ("<div>x" * 5000, "<div class=ad><i>x" * 5000, "<li><ul>" * 5000 + "x"):
        blocks, paths, _ = html_text.page_tree(page)
        assert "".join(block.text for block in blocks) == "x" * page.count("x")
        assert max(map(len, paths.values())) == html_text.DEEPEST
