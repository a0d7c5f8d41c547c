"""All HTML pages in this module are synthetic test data."""

import html
import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from termloom.llm import queries
from termloom.llm.extraction import extract_articles, find_content_paths
from termloom.llm.page_article import Article
from termloom.llm.page_outline import PageOutline
from tests.llm.support import (
    collect_by_id,
    generate_text,
    read_sample_table,
    add_conflicting_columns,
)
from tests.support import to_multiset, make_df


def make_pages_df(spark, rows):
    df = make_df(spark, rows, "page_id long, url string, html string")
    return add_conflicting_columns(df.repartition(2), "host", "text", "path", "winners")


def extract_texts_by_page(spark, rows):
    return dict(
        extract_articles(make_pages_df(spark, rows)).select("page_id", "text").collect()
    )


def extract_main_text(markup):
    page = PageOutline(markup)
    return Article(page, page.best_container()).text


def test_extracts_only_article_text():
    markup = """<!DOCTYPE html><title>Site</title><style>p {}</style><body class="has-sidebar">
        <form><div class="page with-sidebar"><header>Name</header><nav><a href=/>Home</a></nav>
        <div id="cookieBanner">We use cookies</div>
        <article class="post tag-social"><h1>Fish &amp; chips</h1><script>let p = "</p>";</script>
        <p>One  <b>bold\n<a href="/x">linked</a> wo<i>rd</i><!-- no --><p>caf&eacute; &#x1F600;
        <div class="ad-slot">Buy</div><span hidden>no</span><form><label>Mail</label></form>
        <ul><li>first<li>second<br>third</ul><table><tr><td>a<td>1 &lt; 2</table>
        <div><a href=1>x</a> <a href=2>y</a> <a href=3>z</a></div>
        <section class="comments"><article>Nice</article></section></article>
        <aside>More</aside><footer>&copy;</footer>"""
    expected = (
        "Fish & chips\nOne bold linked word\ncafé 😀\nfirst\nsecond\nthird\na\n1 < 2"
    )
    assert extract_main_text(markup) == expected


def test_keeps_headings_and_code_with_boilerplate_ids_or_classes():
    markup = '<h2 id="related-work">Related work</h2><pre>x <span class="comment"># one</span>'
    assert extract_main_text(markup) == "Related work\nx # one"


def test_keeps_article_section_titled_comments():
    markup = "<main><h1>Syntax</h1><section><h2>Comments</h2><p>They start with #.</section></main>"
    assert extract_main_text(markup) == "Syntax\nComments\nThey start with #."


@pytest.mark.parametrize(
    "markup",
    [
        "<header><h1>Gazette</h1></header><p>The story itself",
        '<div id="page"><header><h1>Gazette</h1></header><div class="a"><p>The story itself',
        '<div id="header"><div class="header"><h1>Gazette</h1></div></div><p>The story itself',
        '<header>Top</header><div class="cookie-banner"><h1>Cookies</h1></div><p>The story itself',
    ],
)
def test_ignores_headings_in_site_headers_and_banners(markup):
    assert extract_main_text(markup) == "The story itself"


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <td> </tr> <a href> <!-- <![x ]]> &# &#x110000; < a \0"
)
TAGS = "article section main header h1 h2 form nav ul li span a div p td".split()
ATTRIBUTES = [
    "",
    "class=ad",
    "id=a",
    "class=sidebar",
    "class=post",
    "id=share-price",
    'href="/"',
]
ATTRIBUTES += ["class=page-header", "role=main", "role=article", "itemprop=articleBody"]
ELEMENTS = [f"<{tag} {attr}>" for tag in TAGS for attr in ATTRIBUTES] + [
    f"a</{tag}>" for tag in TAGS
] * 7


@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split(" "))))
def test_malformed_html_does_not_raise(fragments):
    extract_main_text("".join(fragments))


def test_handles_arbitrary_nesting():
    for seed in range(3000):
        page = PageOutline(
            "".join(Random(seed).choices([*ELEMENTS, *["a"] * 50], k=seed % 40))
        )
        for container in page.containers:
            article = Article(page, container)
            assert len(Article(page, container, set(article.marks())).text) <= len(
                article.text
            )


@pytest.mark.parametrize("depth", [3, 250, 300, 30_000])
def test_removes_boilerplate_at_any_depth(depth):
    inner = "<nav><ul><li>Home</li></ul>menu</nav><p>text</p>"
    assert (
        extract_main_text(f"<article>{'<div>' * depth}{inner}{'</div>' * depth}<p>end")
        == "text\nend"
    )


def test_handles_deeply_nested_and_long_pages():
    assert extract_main_text("<article>" + "<div><b>x" * 3000).count("x") == 3000
    assert extract_main_text(f"<p>&#{'9' * 9000};") == "�"
    assert len(extract_main_text("<p>word word</p>" * 20_000)) == 200_000 - 1


@pytest.mark.parametrize("plan", ["spark", "no_broadcasts"])
def test_host_consensus_overrides_per_page_container(spark, request, plan):
    request.getfixturevalue(plan)

    def build_page(n, article, noise):
        return (
            f'<div class="k{n} x"><p>{article}</div><div class="y"><p>{noise}</div>'
            f'<div class="z"><p>{generate_text(0, 60)}</div>'
        )

    articles = {n: generate_text(n, 100 if n < 5 else 20) for n in range(1, 13)} | {
        13: "Short.",
        14: "",
    }
    rows = [
        (
            n,
            f"https://{'WWW.' * (n % 2)}a.example:8/{n}",
            build_page(n, text, generate_text(-n, 300 * (n > 12))),
        )
        for n, text in articles.items()
    ]
    rows.append((15, "http://a.example/other", "<section>Another layout</section>"))
    assert extract_main_text(rows[12][2]) != "Short."
    pages_df = make_pages_df(spark, rows)
    assert find_content_paths(pages_df).first().winners[0].path == "/div.k#.x"
    actual = collect_by_id(extract_articles(pages_df))
    assert {n: row.text for n, row in actual.items()} == articles | {
        15: "Another layout"
    }
    assert [n for n, row in actual.items() if not row.by_consensus] == [15]


# In each layout, numbered placeholders are article blocks and all other text is boilerplate.
LAYOUTS = [
    "<article><header><h1>{0}</h1><p>{1}</p></header><p>{2}</p><footer>Tags</footer></article>",
    '<main><h1>{0}</h1><div class="lead">{1}</div><div class="body"><p>{2}</div></main>',
    '<div><h1>{0}</h1><div class="a"><div class="b"><p>{1}</div><div class="c">{2}</div></div>'
    "</div>",
    '<div class="x"><h2>{0}</h2><div class="lead">{1}</div><div class="body"><p>{2}</div></div>',
    '<h1>Site</h1><div class="content-sidebar-wrap"><p>{0}<p>{1}<p>{2}<aside>More</aside></div>',
    '<h1>Site</h1><div class="content-sidebar-wrap"><article><h2>{0}</h2><p>{1}<p>{2}</article>'
    '<div class="sidebar"><p>About us<p>Our {other}</div></div>',
    '<h1>{0}</h1><article class="comment-piece"><p>{1}<p>{2}</article>',
    '<article><h1>{0}</h1><section id="social-policy"><p>{1}</section><p>{2}</p>'
    '<div class="social-links">Follow</div><div class="share-via-mail"><a href=m>Mail</a>'
    "</article>",
    '<article><h1>{0}</h1><p><span class="share-price">{1}</span><i class="ad">Buy</i>'
    "<p>{2}</article>",
    '<article><p>{2}<ul><li><a href="/a">{3}</a><li><a href="/b">{4}</a><li><a href="/c">{5}</a>'
    "</ul></article>",
    "<article><h1>{0}</h1><p>{1}</p><article><p>{other}</article></article>",
    "<article><h1>{0}</h1><article><p>{1}</article><article><p>{2}</article></article>",
    '<div class="post"><header class="entry-header"><h2>{0}</h2></header>'
    '<div class="entry-content"><p>{1}<p>{2}</div><div id="comments"><p>{other}</div></div>',
    '<div class="widget Blog"><h3>{0}</h3><p>{1}<p>{2}</div>',
    '<div id="page"><h1 class="site-title">Site</h1><div class="text"><p>{1}<p>{2}</div></div>',
    '<div><h1><a href="/">Site</a></h1><div class="text"><h2>{0}</h2><p>{2}</div></div>',
    '<div><h1>Site</h1><div class="content-sidebar-wrap"><div class="t"><p>{2}</div></div></div>',
    '<article><p>{2}<section id="advertising"><h2>{6}</h2><p>{1}</section>'
    '<section id="comments"><h2>Comments</h2><p>{other}</section></article>',
    '<article><p>{2}<p><a class="related-link" href="/x">{3}</a></article>',
    "<article><h1>{0}</h1><p>{1}<section><h2>Re</h2><article>{other}</article></section></article>",
    "<article><h1>{0}</h1><p>{1}</article><section><article><p>{other}</article></section>",
    '<form><div class="text"><h2>{0}</h2><p>{1}<p>{2}</div></form>',
    # ARIA roles, ARIA labels and schema.org microdata instead of tags and classes.
    '<div role="main"><div class="lead">{1}</div><div class="a"><p>{2}</div></div>',
    '<div role="article"><h2>{0}</h2><p>{1}</div><div class="talk"><p>Nice one</div>',
    '<div><h1>{0}</h1><div itemprop="articleBody"><p>{1}</div></div>'
    '<div><div itemprop="comment"><p>{other}</div></div>',
    '<article><p>{1}<div itemprop="articleBody"><p>{2}</div>'
    '<div itemtype="https://schema.org/Comment"><p>{other}</div></article>',
    '<main><h1>{0}</h1><p>{2}<div aria-label="Advertisement"><p>{other}</div><p>{1}</main>',
    '<article><p>{2}<div role="Navigation menu">Next</div><div hidden="until-found"><p>{1}</div>'
    '<a class="sr-only" href="#top">Back to the top</a></article>',
    # State classes that contain boilerplate keywords.
    '<article class="post ad-free"><h2>{0}</h2><p>{1}<p>{2}</article>',
    '<div class="post comments-open"><h2>{0}</h2><p>{1}<p>{2}</div>',
    '<div class="wrap ads-enabled"><div class="text"><h2>{0}</h2><p>{1}<p>{2}</div></div>',
    '<article><h1>{0}</h1><section id="ad-hoc-networks"><p>{2}</section><p>{1}</article>',
    # Headers that contain the article headline.
    '<div class="page-header"><h1>{0}</h1></div><div class="content"><p>{1}<p>{2}</div>',
    '<div class="container"><div class="page-header"><h1>{0}</h1></div><p>{1}<p>{2}</div>',
    '<div class="content"><header><h1>{0}</h1><p>{1}</header><p>{2}</div>',
    '<main><div class="hero banner"><h1>{0}</h1></div><div class="body"><p>{2}</div></main>',
    # Boilerplate identifiable only by its heading, and content that resembles boilerplate.
    "<main><h1>{0}</h1><p>{2}<section><h2>3 Comments</h2><div><p>{other}</div></section></main>",
    '<main><h1>{0}</h1><p>{2}<h3>Comments</h3><ol class="commentlist"><li><p>{other}</ol>'
    '<div id="respond"><h3>Leave a Reply</h3><form><textarea></textarea></form></div></main>',
    "<article><h1>{0}</h1><blockquote><p>{1}<footer>{3}</footer></blockquote><p>{2}</article>",
    "<article><p>{2}<table><tr><td><a href=/a>{3}</a><td><a href=/b>{4}</a><td><a href=/c>{5}</a>"
    "</table></article>",
]
BOILERPLATE_HTML = """<header><h1>Gazette</h1></header><ul><li><a href=/1>One</a><li><a href=/2>Two</a>
    <li><a href=/3>Three</a></ul><div class="cookie-notice"><p>We use cookies</div>{}
    <div class="sidebar"><p>Popular</div><footer>Imprint</footer>"""


@pytest.mark.parametrize("pages_per_host", [1, 6])
def test_extracts_full_article_from_common_layouts(spark, pages_per_host):
    rows, expected = [], {}
    for host, layout in enumerate(LAYOUTS):
        for page_id in range(host * 100, host * 100 + pages_per_host):
            blocks = [
                generate_text(f"{page_id} {n}", size)
                for n, size in enumerate([4, 9, 60, 2, 2, 2])
            ]
            blocks.append("Advertising")
            markup = BOILERPLATE_HTML.format(
                layout.format(*blocks, other=generate_text(page_id, 200))
            )
            rows.append((page_id, f"//h{host}/{page_id}", markup))
            expected[page_id] = "\n".join(
                blocks[int(n)] for n in re.findall(r"{(\d)}", layout)
            )
    assert extract_texts_by_page(spark, rows) == expected


def test_removes_boilerplate_repeated_across_host_articles(spark):
    layout = (
        '<div><h1>Gazette</h1><div class="text"><h2 class="part">Method</h2><p>{}</p>'
        '<div class="box">{}</div><div class="box">Support our work</div></div></div>'
    )
    rows = [
        (n, "//busy/", layout.format(generate_text(n, 90), f"fact {n}"))
        for n in range(5)
    ]
    rows += [
        (n, "//revised/", layout.format(f"{generate_text(9, 400)} {n}", "fact"))
        for n in range(5, 10)
    ]
    actual = collect_by_id(extract_articles(make_pages_df(spark, rows)))
    assert all(
        actual[n].text == f"Method\n{generate_text(n, 90)}\nfact {n}" for n in range(5)
    )
    assert all("\nfact\n" in actual[n].text for n in range(5, 10))


def test_content_path_voting_matches_reference(spark):
    rng, containers_by_page = Random(5), {}
    for page_id in range(300):
        names = rng.sample("abcdef", rng.randint(1, 4))
        texts = (
            generate_text(rng.randrange(9), 10 * 4**rank) for rank in range(len(names))
        )
        containers_by_page[page_id, f"h{rng.randrange(30) ** 2 // 30}"] = dict(
            sorted(zip(names, texts))
        )

    def get_longest_container(page):
        return max(page.items(), key=lambda container: len(container[1]))

    distinct_votes = {
        (host, *get_longest_container(page))
        for (_, host), page in containers_by_page.items()
    }
    rows, expected = [], {}
    for (page_id, host), page in containers_by_page.items():
        vote_counts = Counter(
            name for vote_host, name, _ in distinct_votes if vote_host == host
        )
        top_names = sorted(vote_counts, key=lambda name: (-vote_counts[name], name))[:4]
        consensus_names = (
            name
            for name in top_names
            if vote_counts[name] >= max(2, vote_counts[top_names[0]] / 5)
        )
        expected[page_id] = next(
            (page[name] for name in consensus_names if name in page),
            get_longest_container(page)[1],
        )
        markup = "".join(
            f"<div class={name}{page_id}>{text}</div>" for name, text in page.items()
        )
        rows.append((page_id, f"//{host}/", markup))
    assert extract_texts_by_page(spark, rows) == expected


def test_handles_layouts_without_ids_or_classes(spark):
    table_markup = "<table><tr><td>left<td>the story itself<td>right</table>"
    reply_markup = "<div><article>the story itself</article></div><div>somebody's longer reply</div>"
    result_df = extract_articles(
        make_pages_df(spark, [(1, None, table_markup), (2, None, reply_markup)])
    )
    assert [row.text for row in result_df.collect()] == ["the story itself"] * 2


def test_handles_nulls_duplicates_and_empty_input(spark):
    split_markup = (
        '<div class="t">one</div><div class="ad">Buy</div><div class="t">two</div>'
    )
    rows = [
        (1, None, None),
        (2, "::", ""),
        (None, "", "plain"),
        (3, "//h", "<nav>menu</nav>"),
    ]
    result_df = extract_articles(
        make_pages_df(
            spark, [*rows, (4, "//h", split_markup), (4, "//h", split_markup)]
        )
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, "plain"),
        (3, ""),
        (4, "one\ntwo"),
        (4, "one\ntwo"),
    ]
    assert to_multiset(result_df.select("page_id", "text")) == to_multiset(expected)
    assert extract_articles(make_pages_df(spark, [])).collect() == []


def test_query_extracts_article_from_each_sample_page(spark, sample_dir):
    def extract_expected_text(markup):
        inner = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner)
        )
        return "\n".join(filter(None, blocks))

    pages = read_sample_table(sample_dir, "pages")
    expected = [
        (page["page_id"], page["url"], extract_expected_text(page["html"]))
        for page in pages
    ]
    result_df = queries.page_articles(spark, sample_dir).select(
        "page_id", "url", "text", "n_chars"
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, len(row[2])) for row in expected
    )
