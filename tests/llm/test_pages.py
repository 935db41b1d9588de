"""The main text of made-up pages as page builders, blogs and careless hands write them."""

import time

import pytest

from surveytab.llm import main_text

LONG = "These are the words of an article that somebody may want to read. " * 4
TEXT = LONG.strip()


@pytest.mark.parametrize("html, wanted", [
    (f"<article><div class='elementor-widget'><p>{LONG}</p></div></article>", TEXT),
    (f"<main><div class='widget widget-text'><div class='header-wrap'><p>{LONG}</p></div></div></main>", TEXT),
    (f"<header><h1>My site</h1></header><article><header class='entry-header'><h1>A title</h1></header><p>{LONG}</p></article>", f"A title\n\n{TEXT}"),
    (f"<article><button>Share this<p>{LONG}</p></article>", TEXT),
    (f"<article><div><button>Share this</div><p>{LONG}</p></article>", TEXT),
    (f"<article><p>{LONG}</p><div class='social-share'><p>Tell your friends</p></div></article><aside><p>{LONG}</p></aside>", TEXT),
    (f"<body class='has-sidebar'><div class='widget'><a href='/'>Home</a></div><article><p>{LONG}<p>{LONG}</body>", f"{TEXT}\n\n{TEXT}"),
])
def test_main_text(html, wanted):
    assert main_text.main_text(html) == wanted


def test_many_doubtful_blocks_take_seconds():
    html = "<div>" + "".join(f"<div><span>{'w ' * (1, 40, 90, 120)[i * 7 % 4]}</span></div>" for i in range(16_000)) + "</div>"
    begun = time.process_time()
    main_text.main_text(html)
    assert time.process_time() - begun < 20
