"""Tests for template inference and article extraction, using synthetic sites with known articles."""

import html
import json
import re
from itertools import product
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import regexp_replace
from tabscore.llm.articles import extract_article_text, extract_articles
from tabscore.llm.markup import parse
from tabscore.llm.templates import deduce_templates, match
from tabscore.operators.reshaping import create_small_table
from tests.llm.samples import random_text, with_conflicting_columns


def make_pages(spark, rows):
    return with_conflicting_columns(
        create_small_table(
            spark, rows, "page_id long, url string, html string"
        ).repartition(2)
    )


def extract_text_by_page(pages_df):
    return {
        row.page_id: row.text
        for row in extract_articles(pages_df, deduce_templates(pages_df)).collect()
    }


def anonymous_page(number):
    """Return the HTML and expected article text of a page with no semantic markup. Page 0 has a very short article."""
    blocks = [
        random_text(f"title {number}", 4),
        *(random_text(f"{number} {part}", 40) for part in range(number % 5)),
    ]
    comments = "".join(
        f"<div class=e><div class=f>{random_text(number + 50 * part, 2)}</div><p>{random_text(-number - 50 * part, 12)}</div>"
        for part in range(number % 3)
    )
    source = f"""<body><div class=a><a href=/>Home</a> <a href=/x>{random_text(number, 2)}</a></div>
        <div class=b>{random_text("terms", 150)}</div><div class=g>{random_text(number + 999, 15)}</div>
        <div class=c><h1>{blocks[0]}</h1><div class=h>Tell a friend</div><p>{"<p>".join(blocks[1:])}
        <p>Thank you for reading.</div><div class=d>{comments}</div></body>"""
    return source, "\n\n".join(blocks)


@pytest.fixture(scope="module")
def site(spark):
    urls = ["https://a.example/{}", "HTTP://user@A.example:80?page={}"]
    return make_pages(
        spark, [(n, urls[n % 2].format(n), anonymous_page(n)[0]) for n in range(15)]
    )


def test_equivalence_classes_group_tokens_by_occurrence_vector(site):
    ((host, page_count, template),) = deduce_templates(site).collect()
    parsed = [parse(anonymous_page(number)[0]) for number in range(15)]
    by_vector, by_class = {}, {}
    for token, (class_id, *_) in json.loads(template).items():
        vector = tuple(
            sum(node.token == int(token) for node in nodes) for nodes in parsed
        )
        by_vector.setdefault(vector, set()).add(token)
        by_class.setdefault(class_id, set()).add(token)
    assert (host, page_count) == ("a.example", 15) and len(by_class) == 3
    assert sorted(map(sorted, by_class.values())) == sorted(
        map(sorted, by_vector.values())
    )
    boilerplate = [
        node.text
        for node, matched in zip(parsed[1], match(parsed[1], template))
        if matched and node.text
    ]
    assert boilerplate == [
        random_text("terms", 150),
        "Tell a friend",
        "Thank you for reading.",
    ]
    reordered = parse("<div class=g>x</div><div class=a>y</div>")
    assert not any(match(reordered, template))


def test_template_removes_boilerplate_missed_by_single_page_extraction(
    site, without_broadcasts
):
    assert extract_text_by_page(site) == {
        number: anonymous_page(number)[1] for number in range(15)
    }
    assert (
        extract_article_text(anonymous_page(0)[0])
        == anonymous_page(0)[1] + "\n\nTell a friend\n\nThank you for reading."
    )


@pytest.mark.parametrize("differences", [0, 1])
def test_duplicate_articles_are_not_treated_as_boilerplate(spark, differences):
    articles = {
        n: [
            random_text(0, 4),
            random_text(1),
            random_text(2),
            random_text(3 + n * differences, 25),
        ]
        for n in range(14)
    }
    source = "<article><h1>{}</h1><p>{}<p>{}<p>{}</article><footer>Imprint</footer>"
    pages_df = make_pages(
        spark,
        [
            (n, f"//b.example/{n}", source.format(*blocks))
            for n, blocks in articles.items()
        ],
    )
    assert extract_text_by_page(pages_df) == {
        n: "\n\n".join(blocks) for n, blocks in articles.items()
    }


def test_template_locates_short_article_and_keeps_subheadings_of_duplicates(spark):
    articles = {
        n: (
            [random_text(0), "Part two"]
            if n % 3 == 0
            else [random_text(n, 3 if n == 1 else 60)]
        )
        for n in range(12)
    }
    source = "<div class=a>{}</div><div class=b><p>{}</div>"
    rows = [
        (n, "//b.example", source.format(random_text(n + 99, 20), "<h2>".join(blocks)))
        for n, blocks in articles.items()
    ]
    assert extract_text_by_page(make_pages(spark, rows)) == {
        n: "\n\n".join(blocks) for n, blocks in articles.items()
    }
    assert extract_article_text(rows[1][2]) == random_text(100, 20)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "<p> a\n b&nbsp;&amp;lt; &#x1F600;<p>c<b>d</b><br>e<br> <br>f",
            "a b &lt; \U0001f600\n\ncd e\n\nf",
        ),
        (
            "<SCRIPT>x='</p><p>no'</SCRIPT><style>p{}</style><!-- <p>no -->1 < 2 <i title='a>b'>ok",
            "1 < 2 ok",
        ),
        (
            "<header>no</header><article><header><h1>T</h1></header><div>a</div><aside>no</aside></article>",
            "T\n\na",
        ),
        (
            "<main><p>a<form><label>no</label></form><div id=comments><article>no no no</article></div></main>",
            "a",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>a</p><div class=cookie-notice>n</div></div></form>",
            "T\n\na",
        ),
        (
            "<div><h1>T</h1></div><div><section><p>aa</section><section><p>b<p hidden>no</section></div>",
            "T\n\naa\n\nb",
        ),
        (
            "<article><ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f</table>",
            "\n\n".join("abcdef"),
        ),
        ("</div></p>a<svg/><p>b<script>never closed", "a\n\nb"),
        ("<div>" * 20_000 + "deep" + "<a " * 20_000, "deep"),
        (f"a &#{'9' * 5000}; &#{'0' * 5000}66; &#0;", "a \ufffd B \ufffd"),
        ("<!-->a<!--->b<!-- no --!>c<!-- no -->", "abc"),
        ("<script src=/a/b/>x='<p>no'</script foo>a<script src='b'/>b", "ab"),
        (
            "<p>a <span class=ad>no <span>no</span> no</span>b<span hidden>no<p>c",
            "a b\n\nc",
        ),
        (
            "<p>a</p><ins class=adsbygoogle><p>no</ins><pre>b <span class=comment># c</span></pre>",
            "a\n\nb # c",
        ),
        ("<h2><span id=Ad_hoc>Ad hoc</span></h2>", "Ad hoc"),
        ("<div class=post></div><div class=sidebar><h2>About</h2><p>no</div>", ""),
        (
            "<article></article><form><h2>Sign up</h2><p>no no no<button>Go</button></form>",
            "",
        ),
    ],
    ids=range(17),
)
def test_parses_html_leniently(source, expected):
    assert extract_article_text(source) == expected


COMMENTS = (
    "<div class=k>"
    + "<div class=r><div>Ann</div><p>A reply of some length, as they go.</div>" * 2
    + "</div>"
)
LINKS = "<div class=m><h3>More</h3><a href=/1>Another fine story</a> <a href=/2>And a third one</a></div>"


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=a><h1>{0}</h1></div><div class=b><p>{1}<p>{2}</div>" + COMMENTS,
        "<div class=a><h1>{0}</h1><p>{1}" + LINKS + "<p>{2}" + COMMENTS + "</div>",
        "<div class=a><h1>{0}</h1><div class=b><p>{1}</div><div class=ad>Buy</div><div class=c><p>{2}</div></div>",
        "<div class=a><h1><a href=/>Site</a></h1></div><h1>{0}</h1><div class=b><div>{1}</div><div>{2}</div></div>",
        "<div>Welcome</div><div><h1>{0}</h1><div><p>{1}</div><div><p>{2}</div></div><div>Imprint</div>",
        "<table><tr><td>"
        + LINKS
        + "<td><h2>{0}</h2>{1}<br><br>{2}<td><p>About us</table>",
        "<article class='post comments-open'><h1>{0}</h1><section>{1}</section><section>{2}</section></article>",
        "<form><div class=menu><a href=/>Home</a></div><div><h2>{0}</h2><p>{1}<p>{2}</div></form>",
        "<div class=content-sidebar-wrap><article><h2>{0}</h2><p>{1}<p>{2}</article><aside>Side</aside></div>",
        "<header>Site</header><div class=post><header><h1>{0}</h1></header><p>{1}<p>{2}</div>",
        "<div id=header><h1>Site</h1><p>Its motto</div><div id=content><h2>{0}</h2><p>{1}<p>{2}</div>",
        "<article><h1>{0}</h1><p>{1}<div class=adSlot>Buy</div><p>{2}<div id=commentList><p>Nice</div></article>",
        "<article><h1>{0}</h1><p>{1}<p>{2}<section><h2>Responses</h2><article><p>Nice</article></section></article>",
    ],
    ids=range(13),
)
def test_single_page_extraction_handles_common_layouts(layout):
    blocks = ["The title", "The first paragraph of it.", "And the second paragraph."]
    assert extract_article_text(layout.format(*blocks)) == "\n\n".join(blocks)


SITE_LAYOUTS = [
    "<main><div class=t><h1>{0}</h1></div><div class=a><p>{1}</div><div class=b><p>{2}<p>{3}</div></main>",
    "<div class=a><h1>{0}</h1><p>{1}</div><div class=b><p>{2}<p>{3}</div>" + COMMENTS,
    "<article><h1>{0}</h1><p>{1}<section id=related-work><p>{2}</section><div id=market-share><p>{3}</div></article>",
    "<article><h1>{0}</h1><p>{1}<div class=s>"
    + "<div class=step><h3>{2}</h3><p>{3}</div>" * 2
    + "</div></article>",
    "<div class=a><ul><li><a href=/>{0}</a><li><a href=/x>{0} more</a></ul><h1>{0}</h1><p>{1}<p>{2}<p>{3}</div>",
    "<article><h1>{0}</h1><p>{1} <svg><text>no</text></svg> too<p>{2}<p>{3}</article>",
    "<article><h1>{0}</h1><p>{1}<h2>Ingredients</h2><p>{2}<p>{3}<h3>Tell a friend</h3></article>",
]


def test_extracts_full_articles_regardless_of_site_size(spark):
    rows, expected = [], []
    for (layout, source), size in product(enumerate(SITE_LAYOUTS), (3, 11, 12, 30)):
        for number in range(size):
            title, first, *rest = blocks = [
                random_text(f"{number} {part}", 30 if part else 4) for part in range(4)
            ]
            rows.append(
                (
                    len(rows),
                    f"//site{layout}.size{size}.example/{number}",
                    source.format(*blocks),
                )
            )
            overrides = {
                3: blocks + rest,
                5: [title, f"{first} too", *rest],
                6: [title, first, "Ingredients", *rest],
            }
            expected.append("\n\n".join(overrides.get(layout, blocks)))
    assert extract_text_by_page(make_pages(spark, rows)) == dict(enumerate(expected))


@pytest.mark.parametrize("plans", ["spread_out", "without_broadcasts"])
def test_rare_layout_gets_separate_template_regardless_of_site_size(
    spark, request, plans
):
    request.getfixturevalue(plans)
    rows, expected = [], []
    for num_common in (0, 5, 10, 400):
        common_pages = [
            (random_text(f"heading {number}", 4), random_text(f"body {number}"))
            for number in range(num_common)
        ]
        common_pages = [
            ("<main><h1>{}</h1><p>{}</main>".format(*blocks), "\n\n".join(blocks))
            for blocks in common_pages
        ]
        for source, article in [*map(anonymous_page, range(10)), *common_pages]:
            rows.append(
                (len(rows), f"//beside{num_common}.example/{len(rows)}", source)
            )
            expected.append(article)
    templates_df = deduce_templates(make_pages(spark, rows))
    assert sorted(
        row.pages for row in templates_df.where("site LIKE 'beside400%'").collect()
    ) == [10, 410]

    unseen_page, article = anonymous_page(23)
    rows += [
        (len(rows), "//beside400.example/later", unseen_page),
        (len(rows) + 1, "//beside400.example", None),
    ]
    actual = (
        extract_articles(make_pages(spark, rows), templates_df)
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [*expected, article, ""]


def test_sample_page_extraction_is_unchanged_without_semantic_markup(
    spark, medium_data
):
    pages_df = spark.read.parquet(str(Path(medium_data) / "pages.parquet"))
    generic_html = regexp_replace(
        regexp_replace("html", "</(nav|article|footer)>", "</div>"),
        'class="ad"',
        "class=q",
    )
    for tag, css_class in {"nav": "u", "article": "v", "footer": "w"}.items():
        generic_html = regexp_replace(
            generic_html, f"<{tag}>", f"<div class={css_class}>"
        )
    assert extract_text_by_page(
        pages_df.withColumn("html", generic_html)
    ) == extract_text_by_page(pages_df)


def test_keeps_lead_paragraph_and_drops_byline():
    source = f"<div><h1>T</h1></div><div class=by>Ann</div><div class=lead><p>Lead</div><div class=b>{random_text(0)}</div>"
    assert extract_article_text(source) == f"T\n\nLead\n\n{random_text(0)}"


def test_handles_edge_cases_and_empty_input(spark):
    long_text = random_text(0, 60_000)
    rows = [
        (1, None, "<p>a"),
        (2, "no host", "b"),
        (3, "//c.example", None),
        (4, "//c.example", ""),
        (None, "", long_text),
    ]
    pages_df = make_pages(spark, [*rows, *[(5, "//d.example", "<p>same")] * 4])
    assert extract_text_by_page(pages_df) == {
        1: "a",
        2: "b",
        3: "",
        4: "",
        5: "same",
        None: long_text,
    }
    assert extract_text_by_page(make_pages(spark, [])) == {}
