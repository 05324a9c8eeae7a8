"""Archives by exact round trips, page text and URL rules by small cases."""

import pathlib

from pyspark.sql import functions as F

from hotcube.llm import html_text, url_filter, warc


def test_archives_round_trip_and_are_the_same_each_time(spark, scratch_dir):
    rows = [(i, f"http://h/{i} x", f"<p>é {i % 7}</p>\r\n\r\n" * (i % 50)) for i in range(300)]
    rows += [(500, None, None), (501, "http://h/", ""), (None, "http://n/", "<p>only</p>"), (502, "http://r/", "same"), (502, "http://r/", "same"), (1, "http://again/", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("sha1", F.lit("clash"))
    folders = [f"{scratch_dir}/{n}" for n in "ab"]
    for folder, n in zip(folders, (2, 5)):
        warc.write_archives(pages.repartition(n), f"file://{folder}", shard_bytes=40_000, file_bytes=2000)
    files = [{p.name: p.read_bytes() for p in pathlib.Path(f).glob("*.warc.gz")} for f in folders]
    assert files[0] == files[1] and len(files[0]) > 8
    records = warc.read_archives(spark, f"file://{folders[0]}").collect()
    assert len(records) == len(rows)
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if i is None else i)
    payload = {r.record_id: r.payload for r in records if r.record_type == "response"}
    want = sorted((str(i), warc.digest((h or "").encode()), len((h or "").encode()), "response" if i is None or last[h or ""] == i else "revisit") for i, _, h in rows)
    assert sorted((r.record_id.split(":")[2], r.payload_digest, r.payload_bytes, r.record_type) for r in records) == want
    for r in records:
        full = r.payload if r.record_type == "response" else payload[r.refers_to]
        assert warc.digest(full) == r.payload_digest
    empty = warc.write_archives(pages.limit(0), f"file://{scratch_dir}/c")
    assert empty.count() == 0 and warc.read_archives(spark, f"file://{scratch_dir}/c").count() == 0


def test_scattered_ids_share_archives(spark, scratch_dir):
    ids = [(i * 2654435761 % 2**40 - 2**39, "http://h/", f"page {i} " * 50) for i in range(400)]
    pages = spark.createDataFrame(ids, "page_id long, url string, html string")
    assert warc.write_archives(pages, f"file://{scratch_dir}/one").count() == 1
    total = sum(len(html) for _, _, html in ids)
    several = warc.write_archives(pages, f"file://{scratch_dir}/ten", shard_bytes=total // 10 + 1).collect()
    assert len(several) == 10 and {r.records for r in several} <= set(range(35, 46))
    ordered = [r.record_id for r in warc.read_archives(spark, f"file://{scratch_dir}/one").collect()]
    assert [int(i.split(":")[2]) for i in ordered] == sorted(i for i, _, _ in ids)


# Pages made up for the tests.
PROSE = "This is the first sentence of the article, and it goes on for long enough to be told from a menu. "


def test_article_is_kept_and_its_surroundings_are_not(spark):
    page = f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="sidebar-left">
    <header><h2>Site</h2></header><nav><ul><li><a href="/a">One</a></li></ul></nav><div class="ad">{PROSE}</div>
    <article><h1>Title &amp; more</h1><p><b>{PROSE}<br><p>Sh<i>or</i>t.</p><p>{PROSE}</p><table><tr><td>x | y</td></tr></table>
    <form>{PROSE}</form></article><aside>{PROSE}</aside><div id='comments'><p>{PROSE}</p></div><footer>&copy; {PROSE}</footer></body></html>"""
    assert html_text.main_text(page) == f"Title & more {PROSE}Short. {PROSE}x | y"


def test_pages_without_an_article_element_go_by_their_blocks():
    page = f'<div><a href="/">Home</a> <a href="/b">News</a></div><h1>Head</h1><p>{PROSE}</p><p>Tail</p><p><a href="/x">{PROSE}</a></p>'
    assert html_text.main_text(page) == f"Head {PROSE}Tail"


def test_text_beside_an_article_element_goes_by_its_blocks():
    teaser = '<article><a href="/next">Read next</a></article>'
    assert html_text.main_text(f"<body><div><h1>Head</h1><p>{PROSE}</p><p>Tail</p></div>{teaser}") == f"Head {PROSE}Tail"
    assert html_text.main_text(f"<body><div><p>{PROSE}</p></div><article><p>{PROSE}</p></article>") == f"{PROSE}{PROSE}".strip()
    assert html_text.main_text(f"<body><div>Menu</div><main><p>{PROSE}</p><p>Tail</p></main><div>Imprint</div>") == f"{PROSE}Tail"


def test_a_form_around_the_page_keeps_its_text():
    fields = "<label>Name <input></label><button>Send</button><select><option>One</select>"
    assert html_text.main_text(f"<body><form><div><h1>Head</h1><p>{PROSE}</p>{fields}</div></form>") == f"Head {PROSE}".strip()
    assert html_text.main_text(f"<body><form><div><article><p>{PROSE}</p></article></div>{fields}</form>") == PROSE.strip()
    assert html_text.main_text(f"<body><form>{PROSE}<br>{PROSE}</form>") == f"{PROSE}{PROSE}".strip()
    assert html_text.main_text(f"<body><p>{PROSE}</p><form><div>Your name</div>{fields}</form>") == PROSE.strip()
    assert html_text.main_text(f"<body><form><label>Name<input><p>{PROSE}</p></form>") == PROSE.strip()


def test_states_and_other_attributes_do_not_hide_an_article():
    for start in (
        '<div class="content with-sidebar">', '<div id="page" class="has-sidebar">', '<article class="post comments-open">', '<main class="layout no-banner">',
        '<div data-class="menu">', '<div aria-id=menu xml:id="sidebar">',
    ):
        end = f"</{start[1:].split()[0]}>"
        assert html_text.main_text(f"<body>{start}<p>{PROSE}</p><p>Tail</p><div class='sidebar'><p>{PROSE}</p></div>{end}") == f"{PROSE}Tail", start


def test_long_text_needs_no_listed_function_words_in_other_scripts():
    text = "Сегодня утром над городом прошёл тёплый дождь, и все улицы долго блестели под ярким весенним солнцем."
    assert html_text.main_text(f"<body><div><a href=x>Новости города и области</a></div><div>{text}</div>") == text


def test_a_sign_up_form_in_an_article_is_left_out():
    assert html_text.main_text(f"<body><article><p>{PROSE}</p><p>{PROSE}</p><form><p>{PROSE}</p><input></form><p>Tail</p></article>") == f"{PROSE}{PROSE}Tail"


def test_a_head_without_end_tag_ends_before_the_text():
    for start in ("<html><head><title>T</title>", "<head><meta charset=utf-8><title>T</title><style>p{}</style>\n", "<head><title>T"):
        assert html_text.main_text(f"{start}<p>{PROSE}</p><p>Tail</p>") == f"{PROSE}Tail"
    assert html_text.main_text(f"<head><title>T</title>{PROSE}<p>Tail</p>") == f"{PROSE}Tail"


def test_odd_pages(spark):
    pages = [(None,), ("",), ("plain <",), ("<p>a\u00a0\n b",), ("<script>x",), ("<p " + 'a="' * 2000,), ("<div>" * 3000 + "deep",)]
    got = [r.t for r in spark.createDataFrame(pages, "html string").select(html_text.extracted(F.col("html")).alias("t")).collect()]
    assert got[:5] == ["", "", "plain <", "a b", ""] and got[6] == "deep"


def test_url_parts_rules_and_trees(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    urls = ["HTTP://A.Example.NET/en/x?q#f", "http://b.net/de", "http://b.net", "http://notexample.org?x", None, "no address", "http://x.internet/", "a://b://c/d"]
    urls += [f"http://cheap-pills{i}.casino-win.example.org/{i}" for i in range(40)] + [f"http://garden{i}.example.org/{i}" for i in range(40)]
    df = spark.createDataFrame([(u, 1) for u in urls], "url string, verdict int")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df, rules, url_filter.seed_labels(df)).collect()}
    assert got["HTTP://A.Example.NET/en/x?q#f"] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert got["http://b.net/de"] == ("b.net", "/de", "net/", "block")
    assert got["http://b.net"][:3] == ("b.net", "", None)
    assert got["http://notexample.org?x"][:3] == ("notexample.org", "", None)
    assert got[None][:3] == got["no address"][:3] == ("", "", None)
    assert got["http://x.internet/"][2] is None and got["a://b://c/d"][:2] == ("b:", "//c/d")
    assert got["http://cheap-pills3.casino-win.example.org/3"][3] == "block" and got["http://garden3.example.org/3"][3] == "allow"
    assert {r.verdict for r in url_filter.judge_urls(df, {}, url_filter.seed_labels(df.limit(0))).collect()} == {"allow"}
