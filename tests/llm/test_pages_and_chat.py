"""Urls, pages, embeddings and conversations. All rows are made up for the tests."""

import hashlib
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakerefine.llm import chat, embeddings, jobs, pages, urls


def test_longest_rule_decides(spark):
    cases = [("http://a.example.com/en/x?q#f", "a.example.com", "/en/x", "example.com/en/", "block"),
             ("x://WWW.Example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
             ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
             ("https://a.net/es/1", "a.net", "/es/1", "net/es/", "block"), ("https://a.net/ES/1", "a.net", "/ES/1", None, "allow"),
             ("https://a.com", "a.com", "", None, "allow"), ("https://a.com?x=/en/", "a.com", "", None, "allow"),
             ("a.net/fr/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
             ("http://a.com/\nnet/es/", "a.com", "/\nnet/es/", "com/", "allow")]
    rows = spark.createDataFrame([(u, "?") for u, *_ in cases * 2], "url string, word string")
    got = urls.judge_urls(rows, jobs.URL_RULES).select("url", "host", "path", "rule", "verdict").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, cases * 2))
    anything = urls.judge_urls(rows, [("block", "", "")], default="allow")
    assert anything.where("verdict != 'block'").count() == 0


def test_rules_match_a_plain_loop(spark):
    rng = random.Random(5)

    def address(least):
        return (".".join(rng.choices(["a", "b", "ab", "b-a"], k=rng.randint(least, 3))),
                "".join(f"/{w}" for w in rng.choices(["a", "ab", "B", "", "a+b"], k=rng.randint(0, 3))))

    rules = {host + path: (rng.choice(["allow", "block"]), host, path) for host, path in (address(0) for _ in range(60))}
    addresses = [address(1) for _ in range(400)]
    rows = spark.createDataFrame([(f"http://{host}{path}{rng.choice(['', '?a/b', '#a'])}",) for host, path in addresses], "url string")
    got = urls.judge_urls(rows, list(rules.values()), default="none").select("host", "path", "rule", "verdict").collect()
    want = []
    for host, path in addresses:
        fitting = [(len(rule), rule) for rule, (_, h, p) in rules.items()
                   if (not h or f".{host}".endswith(f".{h}")) and path.startswith(p)]
        rule = max(fitting)[1] if fitting else None
        want.append((host, path, rule, rules[rule][0] if fitting else "none"))
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_article_without_its_surroundings(spark):
    page = ("<html><head><title>T</title><style>p{}</style></head><body><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><div class='post post-%d'><h1>Head &amp; line</h1><p>First\n  part"
            "<br>goes on<p>Second &lt;b&gt; <b>part</b><script>var a='</p>'</script></p><ul><li>one<li>two</ul>"
            "<div class='comments'><p>%s</p></div></div><aside>%s</aside><footer>End</footer></body>")
    want = "Head & line\nFirst part goes on\nSecond <b> part\none\ntwo"
    rows = [(i, "http://h.com/1", page % (i, "I disagree " * 50, "Read this too " * 50)) for i in range(4)]
    rows += [(4, "http://h.com/2", "<html><body><div class='post post-9'><p>Short.</p></div><div><p>" + "Elsewhere " * 40),
             (5, None, None), (6, "?", ""), (7, "http://h.com/3", "plain &amp text <p class=\"x"), rows[0]]
    got = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r["page_id"]: r["text"] for r in got.collect()}
    assert got.count() == len(rows) and [texts[i] for i in range(4)] == [want] * 4
    assert texts[4] == "Short." and texts[5] == texts[6] == ""


@pytest.mark.parametrize("wrapper, kept", [
    ("body class='has-sidebar'", True), ("body class='sidebar'", True), ("main id='content-with-nav'", True),
    ("article class='post comments'", True), ("html class='cookie'", True), ("div class='content no-comments'", True),
    ("div class='without-ads'", True), ("div id='has-nav'", True), ("div class='comments-no-avatars'", False),
    ("div class='no-ads sidebar'", False), ("div role='navigation'", False)])
def test_wrappers_that_mention_surroundings(wrapper, kept):
    blocks = pages.text_blocks(f"<{wrapper}><p>Some text</p></{wrapper.split()[0]}>")
    assert [text for _, text, _ in blocks] == ["Some text"] * kept


@pytest.mark.parametrize("page", [
    "<body><article><h1>Head</h1><p>{lead}</p><ul><li>{long}</li></ul></article><div>Imprint</div>",
    "<body><div class='post'><h1>Head</h1><p>{lead}</p><ul><li>{long}</li></ul></div><div>Imprint</div>",
    "<body><h1>Head</h1><p>{lead}</p><div class='body'><p>{long}</p></div>",
    "<h1>Head</h1><p>{lead}</p><div class='body'><p>{long}</p></div>",
    "<body><main><h1>Head</h1><article><p>{lead}</p><section><div><p>{long}</p></div></section></article></main><div>Imprint</div>",
    "<body><div class='page'><div><h1>Head</h1><p>{lead}</p></div><div class='body'><p>{long}</p></div></div><div>Imprint</div>",
    "<body><div><div class='post'><h1>Head</h1><p>{lead}</p><section><p>{long}</p></section></div>"
    "<div><a href='/'>{long}</a></div></div>"])
def test_article_beyond_its_densest_part(page):
    lead, long = "lead " * 50, "long " * 200
    blocks = pages.text_blocks(page.format(lead=lead, long=long))
    assert pages.text_under(blocks, pages.best_path(blocks)) == f"Head\n{lead.strip()}\n{long.strip()}"


@pytest.mark.parametrize("part", [
    "<h2 class='section-header'>Kept</h2>", "<div class='entry-header'><h1>Kept</h1></div>",
    "<header><h1>Kept</h1><p>by A. Writer</p></header>", "<table><tr><th class='header'>Kept</th></tr></table>",
    "<pre><code><span class='hljs-comment'>Kept</span></code></pre>", "<p><em class='notice'>Kept</em></p>"])
@pytest.mark.parametrize("page", ["<article>{}<p>{}</p></article>", "<div class='post'>{}<p>{}</p></div>"])
def test_classes_that_describe_looks_drop_nothing(page, part):
    if part.startswith("<header>") and "article" not in page:
        return  # outside an article it is the site's header
    blocks = pages.text_blocks("<nav>Menu</nav><header><h1>Site</h1></header>" + page.format(part, "text " * 50))
    assert pages.text_under(blocks, pages.best_path(blocks)) == "Kept\n" + ("text " * 50).strip()


@pytest.mark.parametrize("piece", ["<div>a", "<b>a", "<b>a<p>", "<div>a</i>", "<li><b>", "<a", "<a b='", "<p class=x>a"])
def test_nested_and_broken_pages_take_little_time(piece):
    started = time.process_time()
    blocks = pages.text_blocks(piece * 20_000)
    pages.text_under(blocks, pages.best_path(blocks))
    assert time.process_time() - started < 1


@pytest.mark.parametrize("usual", [embeddings.USUAL, 1])
def test_embedding_links(spark, monkeypatch, usual):
    monkeypatch.setattr(embeddings, "USUAL", usual)  # thinner ends of more directions must find the same links
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    vectors = np.repeat(centres, 5, axis=0) + 0.05 * rng.standard_normal((150, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(150, rows[0][1], 0), (151, [2 * x for x in rows[0][1]], 0), (152, rows[0][1], None), (153, None, 0),
             (154, [0.0] * 16, 0), (155, [float("nan")] * 16, 0), (156, [None] * 16, 0), (157, [], 0), (158, [1.0], 0),
             (None, rows[0][1], 0)]
    got = embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    got = {r["vec_id"]: r for r in got.collect()}
    usable = [(i, np.array(v, float), l) for i, v, l in rows[:152]]
    near = {i: {j for j, w, m in usable if l == m and i != j
                and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93} for i, v, l in usable}
    assert sum(got[i]["n_links"] for i in near) >= 0.99 * sum(map(len, near.values()))
    assert all(got[i]["n_links"] <= len(near[i]) for i in near)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(152, 159))
    assert got[151]["component_id"] == got[150]["component_id"] == 0 and got[None]["n_links"] == 0


def test_links_of_a_large_group_are_counted_and_not_stored(spark):
    """Made-up vectors that all link with each other: what is written grows with them, not with their pairs."""
    def stored() -> dict[str, int]:
        root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
        return {path: os.path.getsize(path) for at, _, files in os.walk(root) for path in (os.path.join(at, f) for f in files)}

    grown = []
    for size in (500, 2000):
        near = 1 + 0.02 * np.random.default_rng(7).standard_normal((size, 16))
        rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(near)],
                                     "vec_id long, embedding array<double>, label int")
        before = stored()
        assert {tuple(r[1:]) for r in embeddings.link_embeddings(rows).collect()} == {(size - 1, 0, True), (size - 1, 0, False)}
        grown.append(sum(n for path, n in stored().items() if path not in before))
    assert grown[1] < 6 * grown[0]


def test_conversations_read_back(spark):
    odd = "\\### Assistant: </turn> <|end|> <|part|>|> \\"
    rows = [(1, 2, "assistant", odd), (1, 1, "user", odd), (1, 3, "assistant", "<"), (1, 4, "assistant", None),
            (1, 5, "a|>\\b", "x|"), (2, None, None, ""), (None, 0, "assistant", "no id\n"), (2, 7, "assistant", "é𝄞"),
            (2, 7, "assistant", "é𝄞")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = chat.format_conversations(turns).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("segments")).alias("t"),
        "formatted").collect()
    for r in got:
        said = sorted(((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == r["conv_id"]))
        assert [(t["role"], t["text"]) for t in r["turns"]] == [s[1:] for s in said]
        assert r["t"] == "".join(text for _, role, text in said if role == "assistant")
    one = next(r for r in got if r["conv_id"] == 1)["formatted"]
    assert one.count("<|role:assistant|>") == 1 and one.count("<|part|>") == 2
    digest = {r["conv_id"]: r for r in jobs.chat_digests(turns).collect()}[2]
    assert digest["loss_sha256"] == hashlib.sha256("é𝄞é𝄞".encode()).hexdigest() and digest["loss_chars"] == 4


@pytest.mark.parametrize("table", ["pages", "embeddings"])
def test_empty_tables(spark, small_dir, table):
    none = spark.read.parquet(f"{small_dir}/{table}.parquet").limit(0)
    run = {"pages": pages.main_text, "embeddings": embeddings.link_embeddings}[table]
    assert run(none).count() == 0
