import re
from html import unescape

import numpy as np

from riskpanel.llm.html_blocks import page_blocks
from riskpanel.llm.main_text import extract_main_text, repeated_places

PAGES = "page_id long, url string, html string, host string, text string"


def texts(spark, rows):
    found = extract_main_text(spark.createDataFrame([(*r, "h", "t") for r in rows], PAGES)).collect()
    assert all(r.n_chars == len(r.text) for r in found) and len(found) == len(rows)
    return {r.page_id: r.text for r in found}


def test_articles_of_the_sample_pages_are_whole(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet")
    found = {r.page_id: r.text for r in extract_main_text(pages).collect()}
    rows = pages.collect()
    assert len(found) == len(rows)
    for page in rows:
        inner = re.search(r"<article>(.*?)</article>", page.html, re.S)[1]
        blocks = (" ".join(unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1|ul|li|h2)>", inner))
        assert found[page.page_id] == "\n".join(b for b in blocks if b)


def test_what_a_host_repeats_goes_where_pages_mark_nothing(spark):
    # The pages are made up for this test.
    banner = "we value your privacy so please read this long notice before you go on"
    rows = [(i, "https://a.example/x", f"<div>{banner}</div><div>own text number {i}<br>goes on</div><div>short</div>") for i in range(5)]
    rows += [(9, "https://b.example/x", f"<div>{banner}</div>")]
    found = texts(spark, rows)
    assert [found[i] for i in range(5)] == [f"own text number {i} goes on\nshort" for i in range(5)]
    assert found[9] == banner


def test_repeats_of_a_large_host_count_over_all_its_pages(spark):
    # The pages are made up for this test.
    notice = "we value your privacy so please read this long notice before you go on"
    rare = "only two pages say that the office will be closed on monday and tuesday"
    rows = [(i, "https://a.example/x", f"<div>{' '.join(f'w{i}x{j}' for j in range(300))}</div>" + f"<div>{notice}</div>" * (i % 10 == 0) + f"<div>{rare}</div>" * (i in (3, 4)), "h", "t") for i in range(40)]
    rows += [(99, "https://b.example/x", f"<div>{notice}</div>", "h", "t")]
    pages = spark.createDataFrame(rows, PAGES)
    whole = sorted(map(tuple, extract_main_text(pages).collect()))
    assert not any(notice in r[2] for r in whole[:40]) and whole[40][2] == notice and sum(rare in r[2] for r in whole) == 2
    assert sorted(map(tuple, extract_main_text(pages.repartition(7), slice_chars=3_000).collect())) == whole


def test_copies_of_an_article_stay(spark):
    body = " ".join(f"word{i}" for i in range(50))
    html = f"<nav>menu</nav><main><h1>T</h1><p>{body}<p>x &amp; y<aside>see also</aside><section id='comments'><p>nice</section></main><footer>f</footer>"
    assert set(texts(spark, [(i, "https://a.example/", html) for i in range(6)]).values()) == {f"T\n{body}\nx & y"}


def test_articles_in_wrappers_stay_and_comments_go(spark):
    # The pages are made up for this test.
    comments = "<section class='comments'><article>I liked this one a lot</article><article class='comment'>me too</article></section>"
    pages = [
        f"<nav>menu</nav><div class='content has-sidebar'><article><p>whole text</article></div>{comments}",
        f"<form id='page'><input><main><p>whole text</main>{comments}</form>",
        f"<article><p>whole</p><section id='market-share'><p>text</section></article>{comments}",
        f"<div class='page sidebar-right'><article><header>whole</header><p>text</article></div>{comments}",
        f"<div>whole text of a page without marks</div><div class='related'><article>see also</article></div>{comments}",
        f"<article>whole text</article><div class='sidebar'><article>a longer teaser of another page</article></div><article class='comment'>me too</article>",
        f"<div class='site-footer'>f</div><div id='cookieBanner'>c</div><form>name <input></form>{comments}",
    ]
    found = texts(spark, [(i, f"https://{i}.example/", html) for i, html in enumerate(pages)])
    assert [found[i] for i in range(7)] == ["whole text", "whole text", "whole\ntext", "whole\ntext", "whole text of a page without marks", "whole text", ""]


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (3, "x", "plain &lt;b&gt; text"), (4, "//h", "<p>a<script>var t='</p><p>no'</script>b <!-- <p>no --> c"), (5, "//h", "<article><p title='a>b'>in</p>"), (6, "//h", "</div></p>1 < 2 <b")]
    assert texts(spark, [*rows, rows[2]][:6]) == {1: "", 2: "", 3: "plain <b> text", 4: "ab c", 5: "in", 6: "1 < 2 <b"}
    assert extract_main_text(spark.createDataFrame([], PAGES)).count() == 0
    assert len(page_blocks("<p>" + "word " * 200_000)[0][0]) == 999_999


def test_repeated_runs_match_a_plain_search():
    draw = np.random.default_rng(5)
    words, pages = draw.integers(0, 3, 400), np.sort(draw.integers(0, 30, 400))
    want = np.zeros(400, bool)
    runs = {i: tuple(words[i : i + 4]) for i in range(397) if pages[i] == pages[i + 3]}
    for i, run in runs.items():
        if len({pages[j] for j, other in runs.items() if other == run}) >= 3:
            want[i : i + 4] = True
    assert (repeated_places(words, pages, 4, 3) == want).all()
