"""Tests for extracting main text from HTML. The pages defined here are synthetic."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwatch.llm import jobs
from tillwatch.llm.html_text import BlockRules

LONG_PARAGRAPH = (
    "The river rose in the night, and by the morning it was at the door of the mill. "
    * 3
    + "End."
)
FAIR = "Water from the hills filled the lower fields within the hour, farmers said yesterday."
RUSSIAN_PARAGRAPH = (
    "Ночью река поднялась, и к утру вода стояла у дверей мельницы. " * 4 + "Конец."
)
COPYRIGHT_NOTICE = (
    "© The Mill Times and the authors of the articles, in print as well as on the web."
)
KEYWORDS = "cheap flights hotels insurance loans deals offers coupons vouchers discounts bargains sales"
LINKS = '<div><a href="/1">Home</a> | <a href="/2">Archive</a></div>'
MARKUP_FRAGMENTS = "< > </ <! <![ <? <!-- <p <a <article> <nav> = ' & &# ; [".split()
main_text = BlockRules().main_text


@pytest.mark.parametrize(
    "blocks, kept",
    [
        (
            [LINKS, LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH, LINKS],
            [LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
        ),
        (
            ["Log in", LINKS, "Print", LONG_PARAGRAPH, "Share", LINKS, "© Us"],
            [LONG_PARAGRAPH],
        ),
        (
            [LINKS, "<h2>Flood</h2>", "By Ann", LONG_PARAGRAPH, "<h2>More</h2>", LINKS],
            ["Flood", "By Ann", LONG_PARAGRAPH],
        ),
        (
            [FAIR, LINKS, LONG_PARAGRAPH, "Short.", FAIR, KEYWORDS, FAIR],
            [LONG_PARAGRAPH, "Short.", FAIR],
        ),
        ([LINKS, FAIR, LINKS], [FAIR]),
        (
            [
                LINKS,
                "<h1>Паводок</h1>",
                RUSSIAN_PARAGRAPH,
                "Да.",
                RUSSIAN_PARAGRAPH,
                LINKS,
                "Вход",
            ],
            ["Паводок", RUSSIAN_PARAGRAPH, "Да.", RUSSIAN_PARAGRAPH],
        ),
        ([LONG_PARAGRAPH, f"{KEYWORDS} " * 3], [LONG_PARAGRAPH]),
        ([LONG_PARAGRAPH, FAIR, COPYRIGHT_NOTICE], [LONG_PARAGRAPH, FAIR]),
        ([f"{LONG_PARAGRAPH} ©"], [f"{LONG_PARAGRAPH} ©"]),
        ([f'<a href="/">{LONG_PARAGRAPH}</a>', KEYWORDS, "Short."], []),
    ],
)
def test_unmarked_blocks_are_classified_by_content_then_context(blocks, kept):
    assert main_text("".join(f"<div>{block}</div>" for block in blocks)) == "\n".join(
        kept
    )


@pytest.mark.parametrize(
    "furniture",
    [
        *(
            f"<{tag}><p>{LONG_PARAGRAPH}</p></{tag}>"
            for tag in "nav aside footer form script style noscript template".split()
        ),
        *(
            f'<div class="x {class_name}"><div>{LONG_PARAGRAPH}</div>{LONG_PARAGRAPH}</div>'
            for class_name in ("ad", "cookie-notice", "userComments")
        ),
        f'<section id="comments"><article>{LONG_PARAGRAPH}</article></section>',
        f'<div role="navigation">{LONG_PARAGRAPH}</div><p hidden>{LONG_PARAGRAPH}</p><p style="display: none">{LONG_PARAGRAPH}</p><!-- {LONG_PARAGRAPH} -->',
        LINKS,
    ],
)
def test_removes_boilerplate_inside_and_outside_article(furniture):
    page = f"{furniture}<article><h1>Title</h1><p>{KEYWORDS}</p>{furniture}<p>Last.</p></article>{furniture}"
    assert main_text(page) == f"Title\n{KEYWORDS}\nLast."
    assert (
        main_text(
            f"<header>{LONG_PARAGRAPH}</header>{furniture}<p>{LONG_PARAGRAPH}</p>{furniture}"
        )
        == LONG_PARAGRAPH
    )


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<article><p>a&amp;b &lt;i&gt; &#233;&#x41;&nbsp;\n c<b>d</b> <a href=x>e</a>",
            "a&b <i> éA cd e",
        ),
        ("<article><p><b>one<br><p>two<br>three<br> <br>four", "one\ntwo three\nfour"),
        (
            '<title>T</title><script>x = "</p><article>no"</script><ARTICLE>yes</ARTICLE>',
            "yes",
        ),
        (
            '<article><header><h1><a href="#">Title</a></h1></header><p>Text<article>Reply</article>',
            "Title\nText",
        ),
        (
            '<article><p><span class="ad">Buy</span> Real <span class="share">Like</span>text</p>',
            "Real text",
        ),
        (
            '<body class="sidebar"><form><div class="has-sidebar"><article>In a form</article></div></form>',
            "In a form",
        ),
        (
            '<article><p class="ad">Buy<p>Text<ul><li class="ad">Buy<li>Item</ul></b></div>',
            "Text\nItem",
        ),
        (f"<main><p>Loading</p></main><p>{LONG_PARAGRAPH}</p>", LONG_PARAGRAPH),
        ("<main><p>Only this</p></main><p>Log in</p>", "Only this"),
        (
            "<article>"
            + "<div>" * 20_000
            + "deep &#"
            + "9" * 5_000
            + "; &#0000000065;",
            "deep � A",
        ),
        ("<article>1 < 2 &amp" + ' <a href="x' * 20_000, "1 < 2 &"),
        ("<article>Cut off<!-- <p>here", "Cut off"),
        (f"<article><p>{COPYRIGHT_NOTICE}", COPYRIGHT_NOTICE),
        ("", ""),
    ],
    ids=lambda value: value[:20],
)
def test_parses_markup_like_a_browser(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("tag", ["main", "div"])
@pytest.mark.parametrize(
    "story",
    [
        [LONG_PARAGRAPH],
        [LONG_PARAGRAPH, "Short.", LONG_PARAGRAPH],
        [FAIR, FAIR],
        [RUSSIAN_PARAGRAPH],
    ],
    ids=range(4),
)
def test_teaser_does_not_replace_main_content(tag, story):
    teaser = '<article><h3><a href="/other">Other story</a></h3></article>'
    body = "<h1>Flood</h1>" + "".join(f"<p>{block}</p>" for block in story)
    for page in (
        f"<{tag}>{body}</{tag}>{teaser}",
        f"{teaser * 40}<{tag}>{body}",
        f"<{tag}>{body}{teaser}",
    ):
        assert main_text(page) == "\n".join(["Flood", *story])


@pytest.mark.parametrize("tag", ["main", "div"])
@pytest.mark.parametrize("lesser", [FAIR, LONG_PARAGRAPH], ids=["fair", "good"])
def test_keeps_main_content_and_secondary_article(tag, lesser):
    page = f"<{tag}><p>{LONG_PARAGRAPH}</p><p>{LONG_PARAGRAPH}</p></{tag}>{LINKS}<article><h2>Also</h2><p>{lesser}</p></article>"
    assert main_text(page) == "\n".join(
        [LONG_PARAGRAPH, LONG_PARAGRAPH, "Also", lesser]
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS) | st.text(max_size=3)))
def test_malformed_markup_produces_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content-sidebar-wrap"><article>',
        '<div class="site right-sidebar"><article>',
        '<div class="site right-sidebar">',
        '<div class="page ads">',
        '<article class="post comments-open">',
        '<article id="social-security-reform">',
        "<form>",
        "<article><article>",
        "<main><header><h1>The Mill Times</h1><p>News daily</p></header>",
    ],
)
def test_preserves_main_content_despite_boilerplate_like_attributes_or_wrappers(
    wrapper,
):
    content = f'<h1>Flood</h1><p>{LONG_PARAGRAPH}<h2 id="market-share">Shares</h2><section id="related-work"><p>{FAIR}</section>'
    page = f'<div class="cookie-law-bar">{LONG_PARAGRAPH}</div>{wrapper}{content}<div class="sidebar"><p>{LONG_PARAGRAPH}</div>'
    assert main_text(page) == "\n".join(["Flood", LONG_PARAGRAPH, "Shares", FAIR])


@pytest.mark.parametrize(
    "comments", ['<ol class="commentlist">', '<div id="disqus_thread">']
)
@pytest.mark.parametrize("tag", ["article", "div"])
def test_removes_comment_sections_regardless_of_length(tag, comments):
    assert (
        main_text(
            f"<{tag}><p>{LONG_PARAGRAPH}</p></{tag}>{comments}{f'<li>{LONG_PARAGRAPH}' * 30}"
        )
        == LONG_PARAGRAPH
    )


def test_stop_words_distinguish_prose_from_keyword_lists():
    page = f"<div>{LONG_PARAGRAPH}</div>{LINKS}<div>{f'{KEYWORDS} ' * 3}</div>"
    assert (
        main_text(page)
        == LONG_PARAGRAPH
        != BlockRules(stop_words=frozenset()).main_text(page)
    )


@settings(deadline=None, max_examples=300)
@given(st.text("gfsbp", max_size=10).filter(lambda kinds: "g" in kinds))
def test_unmarked_pages_match_two_pass_reference(kinds):
    def get_neighbour_labels(labels: str, index: int, skip_labels: str) -> str:
        return ("b" + labels[:index]).rstrip(skip_labels)[-1] + (
            labels[index:] + "b"
        ).lstrip(skip_labels)[0]

    texts = {"g": LONG_PARAGRAPH, "f": FAIR, "s": "Short.", "b": LINKS, "p": KEYWORDS}
    initial_labels = kinds.replace("p", "b")
    revised_labels = "".join(
        (
            "bg"["g" in get_neighbour_labels(initial_labels, i, "fs")]
            if label == "f"
            else label
        )
        for i, label in enumerate(initial_labels)
    )
    keep_mask = [
        label == "g"
        or label == "s"
        and get_neighbour_labels(revised_labels, i, "s") == "gg"
        for i, label in enumerate(revised_labels)
    ]
    expected = "\n".join(
        texts[kind] for kind, is_kept in zip(kinds, keep_mask) if is_kept
    )
    assert main_text("".join(f"<div>{texts[kind]}</div>" for kind in kinds)) == expected


def article(page: str) -> str:
    blocks = re.split(
        "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None,
            (
                " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                for block in blocks
            ),
        )
    )


def test_job_extracts_full_article_text(spark, medium_dir):
    pages = jobs.read(spark, medium_dir, "pages").collect()
    expected = [
        (page_id, url, article(page), len(article(page)))
        for page_id, url, page in pages
    ]
    assert sorted(jobs.extract_page_texts(spark, medium_dir).collect()) == sorted(
        expected
    )


def test_extracts_articles_without_semantic_tags_or_class_names(medium_dir):
    pages = pq.read_table(f"{medium_dir}/pages.parquet")["html"].to_pylist()
    stripped_pages = [
        re.sub(r'<(/?)(?:article|nav|footer|div class="ad")>', r"<\1div>", page)
        for page in pages
    ]
    assert sum(
        main_text(stripped) == article(page)
        for stripped, page in zip(stripped_pages, pages)
    ) >= 0.98 * len(pages)
