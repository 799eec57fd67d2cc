"""All sites, articles and reader comments in these tests are synthetic."""

import html
import random
import re
from collections import Counter

import pytest

from tests.helpers import create_df
from tests.llm.corpora import generate_text, row_counts, with_clashing_columns
from tilth.llm import markup
from tilth.llm.extraction import Site, extract_text, infer_wrappers
from tilth.llm.queries import page_texts, read_table
from tilth.llm.wrappers import generalise, build_page_wrapper

PAGE_SCHEMA = "page_id long, url string, html string"
MENU = "<ul>" + "".join(f'<li><a href="/{n}">Part {n}</a>' for n in range(5)) + "</ul>"
NOTICE = "Get our weekly letter for free."
LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{menu}</header><main><article><header><h1>{title}</h1>By us</header>{body}"
    "<aside>{noise}</aside></article><section id='comments'>{comments}</section></main><footer>{noise}</footer>",
    "named": "<div class='page with-sidebar'><div id='topNav'>{menu}</div><div class='post'><h1>{title}</h1>{body}"
    "<div class='ad-slot'>{noise}</div></div><div class='sidebar'>{noise}</div><form>Sign up</form></div>",
    "bare": "<div>{menu}</div><div class=a1>We use cookies on this site to learn what you read.</div>"
    "<div class=b2><h1>{title}</h1><div class=c3>{body}<p>Thanks for reading.</div></div>"
    "<div class=d4>{comments}</div><div>All texts by the site's owners.</div>",
    "table": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}</table><p>Written by hand since 1999",
}


def build_wrapper(*pages: str):
    wrapper, *others = (build_page_wrapper(markup.tokens(page)) for page in pages)
    for other in others:
        generalise(wrapper, other)
    return wrapper


def token_string(page: str) -> str:
    stream, open_tags = "", []
    for kind, value in markup.tokens(page):
        if kind == markup.OPEN:
            open_tags.append(value)
            stream += f"<{value}>"
        else:
            stream += f"</{open_tags.pop()}>" if kind == markup.CLOSE else kind
    return f"<page>{stream}</page>"


@pytest.fixture(scope="module")
def sites() -> list[tuple]:
    """Return ``(page_id, url, html, article)`` rows for six pages per layout."""
    rows = []
    for host, layout in LAYOUTS.items():
        for _ in range(6):
            n = len(rows)
            blocks = [
                generate_text(n, 6),
                *(generate_text(100 * n + part, 60) for part in range(1, 3 + n % 3)),
            ]
            page = layout.format(
                menu=MENU,
                title=blocks[0],
                body="".join(f"<p>{block}" for block in blocks[1:]),
                noise=generate_text(5000 + n, 15),
                comments="".join(
                    f"<div><p>{generate_text(6000 + 9 * n + c, 20)}</div>"
                    for c in range(n % 4)
                ),
            )
            rows.append((n, f"https://{host}.example/{n}", page, "\n\n".join(blocks)))
    return rows


def test_mismatches_generalise_to_text_fields_repeats_and_optionals():
    wrapper = build_wrapper(
        "<h1>a</h1><p>b<p>c<dl><dt>d<dd>e<dt>f<dd>g</dl>",
        "<h1>h</h1><pre>i</pre><p>j<dl><dt>k<dd>l</dl>",
        "<h1>m</h1><dl><dt>n<dd>o</dl>",
    )
    assert wrapper.expression() == (
        "<page><h1>#text</h1>(<pre>#text</pre>)?(<p>#text</p>)*<dl>(<dt>#text</dt><dd>#text</dd>)+</dl></page>"
    )


@pytest.mark.parametrize("seed", range(40))
def test_wrapper_matches_all_training_pages(seed):
    rng = random.Random(seed)
    fragments = ["<div>", "</div>", "<p>x", "<h2>y</h2>", "<ul><li>z", "<li>z", "</ul>"]
    pages = [
        "".join(rng.choices(fragments, k=10)).replace("<div>", "<div>w")
        for _ in range(4)
    ]
    pattern = build_wrapper(*pages).expression()
    for page in pages:
        assert re.fullmatch(pattern, token_string(page))


def test_extracts_articles_from_all_layouts_with_duplicate_pages(
    spark, sites, no_broadcast
):
    rows = sites + sites[12:13] * 30
    pages = with_clashing_columns(
        create_df(spark, PAGE_SCHEMA, [row[:3] for row in rows])
    )
    assert row_counts(extract_text(pages), "page_id", "text") == Counter(
        (row[0], row[3]) for row in rows
    )


def test_wrappers_are_independent_of_row_order_and_partitioning(spark, sites):
    rows = [row[:3] for row in sites]
    df = create_df(spark, PAGE_SCHEMA, rows).coalesce(1)
    shuffled_df = create_df(spark, PAGE_SCHEMA, rows[::-1]).repartition(7)
    assert row_counts(infer_wrappers(df), "*") == row_counts(
        infer_wrappers(shuffled_df), "*"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp;amp; b&#233;&nbsp;\n c<br>d<b>e</b><p title='>'>1 < 2",
            "a &amp; bé c de\n\n1 < 2",
        ),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>c --><p>a <span class=ad>b</span>c<style>",
            "a c",
        ),
        (
            "<article><p>See <a href=x>this</a>.<p><a href=y>Link</a><ul><li>i<li>j</ul>",
            "See this.\n\nLink\n\ni\n\nj",
        ),
        ("<div>" * 5_000 + "deep" + "</b></div>" * 9_000, "deep"),
        ("<p>a" * 20_000, "\n\n".join("a" * 20_000)),
        ("<nav>only a menu</nav><p hidden>x", ""),
        ("plain &#" + "9" * 5_000 + "; <a href='", "plain �"),
    ],
    ids=["references", "hidden", "links", "deep", "long", "no-article", "broken"],
)
def test_extracts_main_text_without_wrapper(page, text):
    assert Site(None).main_text(page) == text


def test_handles_nulls_empty_strings_and_empty_input(spark):
    rows = [
        (1, None, "<p>a"),
        (None, "no host", "<p>b"),
        (3, "http://x.example", None),
        (3, "http://x.example", ""),
    ]
    expected = {
        (1, None, "a"): 1,
        (None, "no host", "b"): 1,
        (3, "http://x.example", ""): 2,
    }
    assert (
        row_counts(extract_text(create_df(spark, PAGE_SCHEMA, rows)), "*") == expected
    )
    assert extract_text(create_df(spark, PAGE_SCHEMA, [])).isEmpty()


def test_extracts_article_element_blocks_from_sample_pages(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    expected = Counter()
    for page_id, url, page in read_table(spark, sf_dir, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected[page_id, url, text, len(text)] += 1
    assert row_counts(page_texts(spark, sf_dir), "*") == expected


def article(
    page_id: int,
    paragraphs: list[str],
    layout: str = "<article>{}</article>",
    host: str = "a.example",
) -> tuple:
    body = f"<h1>Title {page_id}</h1>" + "".join(
        f"<p>{paragraph}</p>" for paragraph in paragraphs
    )
    return page_id, f"https://{host}/{page_id}", layout.format(body)


def generate_paragraphs(page_id: int, n_paragraphs: int = 2) -> list[str]:
    return [generate_text(100 * page_id + i, 30) for i in range(n_paragraphs)]


def expected_text_row(page_id: int, paragraphs: list[str]) -> tuple[int, str]:
    return page_id, "\n\n".join([f"Title {page_id}", *paragraphs])


def extract_text_counts(spark, rows: list[tuple]) -> Counter:
    return row_counts(
        extract_text(create_df(spark, PAGE_SCHEMA, rows)), "page_id", "text"
    )


def test_text_on_at_least_75_percent_of_pages_is_boilerplate(spark):
    rows, expected = [], Counter()
    for host, n_with_notice in enumerate([20, 29, 29, 29, 30, 30, 30, 32]):
        for index in range(40):
            n = len(rows)
            paragraphs = generate_paragraphs(n) + [NOTICE] * (index < n_with_notice)
            rows.append(article(n, paragraphs, host=f"{host}.example"))
            expected[
                expected_text_row(
                    n, generate_paragraphs(n) if n_with_notice >= 30 else paragraphs
                )
            ] += 1
    assert extract_text_counts(spark, rows) == expected


def test_pages_sharing_longest_text_are_distinct_but_boilerplate_variants_count_once(
    spark,
):
    terms = generate_text(9_000, 50)
    rows = [article(n, [*generate_paragraphs(n), terms]) for n in range(4)]
    rows += [
        article(
            0,
            [*generate_paragraphs(0), terms],
            f"<article>{{}}</article><aside>Offer {n}</aside>",
        )
        for n in range(20)
    ]
    assert extract_text_counts(spark, rows) == Counter(
        expected_text_row(row[0], generate_paragraphs(row[0])) for row in rows
    )


def test_removes_boilerplate_from_middle_of_long_articles(spark):
    rows = [
        article(
            n,
            [
                *generate_paragraphs(n, 20)[: 6 + n],
                NOTICE,
                *generate_paragraphs(n, 20)[6 + n :],
            ],
        )
        for n in range(5)
    ]
    assert extract_text_counts(spark, rows) == Counter(
        expected_text_row(n, generate_paragraphs(n, 20)) for n in range(5)
    )


def class_name(n: int) -> str:
    return "x" + "".join(chr(ord("a") + int(digit)) for digit in str(n))


def boilerplate_html(start: int, count: int) -> str:
    """Build boilerplate HTML with two nodes per div, which a wrapper cannot collapse into a repeat."""
    return (
        "<aside>"
        + "".join(f"<div class={class_name(start + n)}>box</div>" for n in range(count))
        + "</aside>"
    )


def test_removes_boilerplate_for_host_with_very_large_pages(spark):
    rows = [
        article(
            n,
            [*generate_paragraphs(n), NOTICE],
            "<article>{}</article>" + boilerplate_html(n, 1_100),
        )
        for n in range(4)
    ]
    assert extract_text_counts(spark, rows) == Counter(
        expected_text_row(n, generate_paragraphs(n)) for n in range(4)
    )


def test_removes_boilerplate_for_host_with_many_layouts(spark, no_broadcast):
    # Each layout has only three pages, all structurally different, so its notice is detected only if all are counted.
    layouts = [
        f"<article class={class_name(n // 3)}>{{}}</article>"
        + boilerplate_html(100 * n, 50)
        for n in range(120)
    ]
    pages = create_df(
        spark,
        PAGE_SCHEMA,
        [
            article(n, [*generate_paragraphs(n), NOTICE], layout)
            for n, layout in enumerate(layouts)
        ],
    )
    wrappers = infer_wrappers(pages)
    assert row_counts(extract_text(pages, wrappers), "page_id", "text") == Counter(
        expected_text_row(n, generate_paragraphs(n)) for n in range(120)
    )
    assert wrappers.count() > 1
