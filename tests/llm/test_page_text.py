"""Main text of pages that are made up for the tests."""

import random

import pytest
from corpora import prose

from parcelcap.llm.page_text import best_stretch, extract_text, learned_costs, main_text, tag_costs

FRAME = (
    '<!DOCTYPE html><html><head><title>Not this</title><style>p{{x:"</p>"}}</style><script>var a="<p>no</p>";</script></head>'
    '<body><header><h1>Site</h1></header><nav><ul><li><a href="/a>b">Menu</a></li></ul></nav><!-- <p>hidden</p> -->'
    '<div class="ad box">Buy this</div><div>{before}</div><article><h1>{title}</h1>{body}</article><div>{after}</div>'
    '<section id="comments"><p>First!</p></section><footer>&copy; All rights</footer></body></html>'
)


def page(seed, body="", before="Posted today", after="Back to the top"):
    return FRAME.format(title=prose(seed, 4), body=f"<p>{prose(seed, 40)}</p>{body}<p>{prose(seed + 1, 3)}</p>", before=before, after=after)


COSTS = learned_costs([page(i) for i in range(20)])


def test_only_the_article_stays():
    body = "<ul><li>one &amp; two</li><li>th<b>re</b>e<br>four</li></ul><form>Name</form><p>5 < 6 &lt; 7\n\t eight<div class='cookie-notice'>We use</div>"
    lines = [prose(50, 4), prose(50, 40), "one & two", "three four", "5 < 6 < 7 eight", prose(51, 3)]
    assert main_text(page(50, body), COSTS) == "\n".join(lines)


@pytest.mark.parametrize("wrapper", ['div class="no-sidebar"', 'div class="page has-sidebar"', "form", 'form id="main"', 'div class="notice"'])
def test_a_wrapper_of_the_whole_text_is_read(wrapper):
    text = f"<h1>{prose(70, 4)}</h1><p>{prose(71, 60)}</p>"
    inner = f'{text}<div class="sidebar">Most read</div><form>Name</form>'
    html = f"<body><nav><a href='/'>Home</a></nav><{wrapper}>{inner}</{wrapper.split()[0]}><footer>All rights</footer></body>"
    assert main_text(html, COSTS) == f"{prose(70, 4)}\n{prose(71, 60)}"
    assert main_text(f"<body><{wrapper}><p>Only three words</p></{wrapper.split()[0]}></body>", COSTS) == "Only three words"


def test_link_targets_named_after_their_text_stay():
    body = '<h2 id="related-work">Related work</h2><p id="share-prices">Shares fell</p><section id="social-history"><p>It began in a very small town</p></section>'
    lines = [prose(50, 4), prose(50, 40), "Related work", "Shares fell", "It began in a very small town", prose(51, 3)]
    assert main_text(page(50, body), COSTS) == "\n".join(lines)


def test_unclosed_and_cut_markup():
    whole = page(60)
    for end in range(0, len(whole), 7):
        assert isinstance(main_text(whole[:end], COSTS), str)
    assert main_text("<article><h1>A<p><b>B.<br><p>C &am", COSTS) == "A\nB.\nC &am"
    assert main_text(None, COSTS) == main_text("", COSTS) == main_text("<p>", COSTS) == ""
    assert main_text("just text", COSTS) == "just text"


def test_a_cut_element_ends_where_its_closing_tag_was_left_out():
    rest = f"<p>{prose(80, 30)}</p><p>{prose(81, 30)}</p>"
    lines = f"{prose(80, 30)}\n{prose(81, 30)}"
    for aside in ['<p class="notice">Hint', '<ul><li class="ad">Buy</ul>', '<div><div class="ad">Buy<b>now</div>', '<table><tr><td class="ad">Buy</table>']:
        assert main_text(f"<article>{aside}{rest}</article>", COSTS) == lines, aside
    items = f'<ul><li class="ad">Buy<li>{prose(82, 9)}<li>{prose(83, 9)}</ul>'
    assert main_text(f"<article>{items}{rest}</article>", COSTS) == f"{prose(82, 9)}\n{prose(83, 9)}\n{lines}"
    assert main_text(f"<head><title>No</title><body>{rest}", COSTS) == lines


@pytest.mark.parametrize("html", ["<" * 200_000, '<a b="' * 50_000, "<p>" * 100_000, "<!--" * 50_000, "<div class='ad'>" * 30_000])
def test_very_long_odd_pages_end_quickly(html):
    main_text(html, COSTS)


def test_an_article_keeps_its_first_and_last_lines():
    text, pictures, cells = prose(90, 60), "<figure><img></figure>" * 40, "<table>" + "<tr><td></td></tr>" * 200 + "</table>"
    body = f"<p>Short intro text</p>{pictures}<p>{text}</p>{cells}<p>Closing words stay here</p>"
    lines = f"Short intro text\n{text}\nClosing words stay here"
    outside = f"<div>{'<b></b>' * 99}<p>Elsewhere</p></div>"
    for html in (f"<article>{body}</article>", f"{outside}<article>{body}</article>{outside}", f"<main><p>Front</p>{'<hr>' * 99}<article>{body}</article></main>", f"{outside}<article>{body}"):
        assert main_text(html, {"figure": 2.0, "b": 1.0, "hr": 1.0, "td": 1.0}) == lines
    # Without such an element the scan alone decides.
    assert main_text(f"<div>{body}</div>", {"figure": 2.0, "td": 1.0}) == text


def test_best_stretch_equals_the_best_of_all():
    draw = random.Random(2)
    for _ in range(300):
        scores = [draw.randrange(-5, 6) for _ in range(draw.randrange(12))]
        begin, end = best_stretch(scores)
        assert sum(scores[begin:end]) == max(sum(scores[a:b]) for a in range(len(scores) + 1) for b in range(a, len(scores) + 1))


def test_best_stretch():
    assert best_stretch([]) == best_stretch([-1.0]) == (0, 0)
    assert best_stretch([2, -3, 4, -1, 2, -9, 1]) == (2, 5)


def test_every_page_has_a_row_with_its_other_columns(spark):
    rows = [(i, page(i), "u") for i in range(8)] + [(8, None, None), (None, "", "v"), (3, page(3), "u")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string").repartition(3)
    got = extract_text(pages, tag_costs(pages))
    assert got.columns == ["page_id", "text"]
    assert sorted(map(str, got.collect())) == sorted(f"Row(page_id={i}, text={main_text(h, COSTS)!r})" for i, h, _ in rows)
    assert extract_text(pages.limit(0), {}).count() == 0
