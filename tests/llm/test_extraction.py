"""Tests for HTML main content extraction. All pages are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from deckstrata.llm.extraction import Extractor, max_score_span, fit_extractor
from tests.llm.corpus import apply_to_texts, generate_text, with_conflicting_columns
from tests.support.tables import make_df

deterministic_settings = settings(deadline=None, derandomize=True, database=None)

FRAGMENTS = '< > </ <![ <!-- & &#0; &#xD800; \0 p li main article a = " / x'.split()

BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style>
    <script>var end = "</p>";</script></head><body class="has-sidebar">
    <div id="cookieNotice"><p>We use cookies</div><header><h1>Site</h1></header>
    <nav><ul><li><a href="/">Home</a><li><a href="/a>b">More</a></ul></nav>
    <article class="post tag-social"><header><h1>Fish &amp; chips</h1></header>
    <p><b>F</b>irst   line,<br>same\nblock &#x1F600; &lt;b&gt;<!-- unseen -->
    <div class="ad-slot"><div>Buy now</div></div><p class="notice">Subscribe
    <p><a href="/x">Linked</a> words<ul><li>One<li class="promo">Offer<li>Two</ul>
    <form><label>Mail</label><input></form><p hidden>Unseen</p><p>End.</p>
    <section id="comments"><article><p>A reader's view, at some length</p></article></section>
    </article><aside><p>Also of interest</p></aside><footer>&copy; Site</footer>"""


def make_page(seed, content_tag):
    """Return HTML and expected text for a page where only tag type separates story from teaser."""
    blocks = [
        generate_text(seed, 4),
        generate_text(seed + 100, 60),
        generate_text(seed + 200, 1),
    ]
    story = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*blocks)
    teaser = f"<table><tr><td>{generate_text(seed + 300, 45)}</td></tr></table>"
    return (
        f"<body><div><a>Home</a></div><{content_tag}>{story}</{content_tag}>{teaser}",
        "\n\n".join(blocks),
    )


def make_pages_df(*rows):
    return with_conflicting_columns(make_df("page_id long, html string", *rows))


@deterministic_settings
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_score_span_matches_brute_force(scores):
    sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[position] for position in max_score_span(scores)) == max(sums)


def test_max_score_span_prefers_first_and_shortest_span_on_tie():
    assert max_score_span([0, 2, 0, -2, 2]) == range(1, 2)


def test_removes_boilerplate_and_markup():
    blocks = [
        "Fish & chips",
        "First line, same block 😀 <b>",
        "Linked words",
        "One",
        "Two",
        "End.",
    ]
    assert Extractor().extract(BOILERPLATE_HTML).split("\n\n") == blocks
    assert Extractor().extract("<form><nav>Never closed<main>Story</main>") == "Story"


def test_keeps_content_with_boilerplate_like_class_or_id():
    html = """<div class="site-header">Site</div><div class="post-header"><h1>A long title of many
        words that outweigh one tag</h1></div><h2 id="related-work">Related work on this</h2>
        <pre>run() <span class="comment"># twice</span></pre>"""
    assert Extractor().extract(html).split("\n\n")[1:] == [
        "Related work on this",
        "run() # twice",
    ]


def test_fitted_weights_generalize_to_unlabelled_pages():
    labelled_rows = [(seed, make_page(seed, "article")[0]) for seed in range(20)]
    edge_case_rows = [labelled_rows[0], (None, "<main>"), (50, None), (51, "<main>")]
    extractor = fit_extractor(make_pages_df(*labelled_rows, *edge_case_rows))
    for feature, weight in extractor.weights.items():
        assert (weight < 0) == feature.kind.startswith("<")

    html, expected = zip(
        *(make_page(seed, tag) for seed in range(50, 60) for tag in ("div", "main"))
    )
    assert apply_to_texts(extractor.main_text, html) == list(expected)
    assert Extractor().extract(html[0]) != expected[0]


def test_handles_edge_case_pages_and_empty_training_set():
    paragraphs = [generate_text(seed, 20) for seed in range(10_000)]
    html = [None, "", "<p> </p>", "<nav>Menu</nav>", "bare text"]
    html += ["<p><b>".join(paragraphs), "<div>" * 20_000 + "deep"]
    expected = ["", "", "", "", "bare text", "\n\n".join(paragraphs), "deep"]
    assert apply_to_texts(fit_extractor(make_pages_df()).main_text, html) == expected


@deterministic_settings
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_markup_yields_whitespace_normalized_blocks(fragments):
    text = Extractor().extract("".join(fragments))
    assert text.encode() == b"" or all(
        b and b == " ".join(b.split()) for b in text.split("\n\n")
    )
