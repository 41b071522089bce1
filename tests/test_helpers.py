"""Golden cases for the per-value helpers and column expressions."""

from datetime import datetime
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from tapeline.functions.html_meta import page_preview
from tapeline.functions.media import native_media
from tapeline.functions.text import html_unescape, percent_decode
from tapeline.functions.times import parse_post_time
from tapeline.operators.posts import drop_rule
from tapeline.schemas import MEDIA


def _page(head):
    # A made-up page for the test.
    return f"<!doctype html><html><head><title>t</title>{head}</head><body>x</body></html>"


@pytest.mark.parametrize("head,expected", [
    ('<meta property="og:image" content="a.jpg"><meta name="OG:IMAGE" content=" b.jpg ">',
     ("b.jpg", "og")),
    ('<meta property="og:image" content="a.jpg"><meta name="twitter:image" content="c.jpg">',
     ("c.jpg", "card")),
    ('<meta name="twitter:image" content="c.jpg"><meta property="og:image">', None),
    ('<meta name="twitter:image" content="   ">', ("", "card")),
    ('<meta property="og:image" content="  ">', None),
    ('<meta name="twitter:player" content=" https://p.example/e%20x "><meta name="twitter:image" content="c">',
     ("https://p.example/e x", "player")),
    ('<meta name="twitter:player"><meta name="twitter:image" content="c">', None),
    ('<meta name="Twitter:image" content="c.jpg">', None),
    ('<meta name="description" content="no preview">', None),
])
def test_page_preview(head, expected):
    assert page_preview(_page(head)) == expected


def test_page_preview_empty():
    assert page_preview(None) is None
    assert page_preview("") is None


def test_post_times(spark):
    cases = ["Tue Jan 02 09:30:05 +0000 2024", "tue JAN 2 09:30:05 +0000 2024",
             "Mon Nov 30 13:39:23 +0100 2026", "Nov 30 10:50:08 +0000 2026",
             "Sat Feb 30 10:00:00 +0000 2026", "Xyz Jan 02 09:30:05 +0000 2024", None,
             "Tue  Jan 2\t9:3:5 +0000 2024", "Tue Jan 02 24:00:00 +0000 2024", "Tue Jan 02 09:30:05 +0000 2024\n"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(parse_post_time(F.col("t"))).collect()]
    assert got == [datetime(2024, 1, 2, 9, 30, 5), datetime(2024, 1, 2, 9, 30, 5),
                   None, None, None, None, None, datetime(2024, 1, 2, 9, 3, 5), None, None]
    assert int(spark.createDataFrame([(cases[0],)], "t string")
               .select(F.unix_seconds(parse_post_time(F.col("t")))).first()[0]) == 1704187805


def test_post_times_of_every_month(spark):
    cases = [datetime(2024, month, 29, 0, month, 59) for month in range(1, 13)]
    df = spark.createDataFrame([(f"{t:%a %b %d %H:%M:%S +0000 %Y}",) for t in cases]
                               + [("Wed Feb 29 00:00:00 +0000 2023",), ("Mon Jan 01 23:59:60 +0000 2024",), ("2024 Jan 2 09:30:05",)],
                               "t string")
    assert [r[0] for r in df.select(parse_post_time(F.col("t"))).collect()] == [*cases, None, None, None]


def test_post_times_match_their_pattern_twice_at_most(spark):
    parsed = spark.range(1).select(F.col("id").cast("string").alias("t")).select(parse_post_time(F.col("t")).alias("at"))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("(?i:mon|") <= 2


def test_percent_decode_matches_unquote(spark):
    cases = ["a+b%20c%zz", "https://x.example/caf%C3%A9", "100%", "%41%42%4", "%e2%82%ac",
             "%ff%fe", "plain", "m%C3%BCnchen%2Fx", "café%20bar"]
    df = spark.createDataFrame([(c,) for c in cases], "u string")
    got = [r[0] for r in df.select(percent_decode(F.col("u"))).collect()]
    assert got == [unquote(c) for c in cases]


def test_html_unescape(spark):
    # Made-up post texts for the test.
    cases = ["S&amp;P &amp;lt;", "&amp;amp;", "caf&eacute; &#36;ABC &#x24;X &copy", "no refs", None]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(html_unescape(F.col("t"))).collect()]
    assert got == ["S&P &lt;", "&amp;", "café $ABC $X ©", "no refs", None]


def _media(items):
    return [dict(url=u, display_url=d, media_url_https=m,
                 video_info=None if v is None else {"variants": v}) for u, d, m, v in items]


def test_native_media(spark):
    mp4 = lambda b, u: {"content_type": "video/mp4", "bitrate": b, "url": u}
    rows = [
        (1, _media([("s/1", "pic/1", "x.jpg", None), ("s/2", "pic/2", "y.jpg", None)])),
        (2, _media([("s/1", "pic/1", "v.jpg", [mp4(320, "a"), mp4(2176, "b"), mp4(832, "c")])])),
        (3, _media([("s/1", "pic/1", "v.jpg", [mp4(320, "only")])])),
        (4, _media([("s/1", "pic/1", "v.jpg", [{"content_type": "application/x-mpegURL",
                                                "bitrate": 0, "url": "m3u8"}])])),
        (5, _media([("s/1", "pic/1", "https://pscp.tv/live", None)])),
        (6, _media([("s/1", "pic/1", "x.jpg", None), ("s/2", "pic/2", "v.jpg", [mp4(1, "z")])])),
        (7, None),
    ]
    df = spark.createDataFrame(rows, f"k int, media array<{MEDIA.simpleString()}>")
    urls, rejected = native_media(F.col("media"))
    got = {r.k: (r.u, r.r) for r in df.select("k", urls.alias("u"), rejected.alias("r")).collect()}
    assert got[1] == (["x.jpg", "y.jpg"], False)
    assert got[2] == (["c"], False)
    assert got[3] == (["only"], False)
    assert got[4] == ([None], False)
    assert got[5] == ([], False)
    assert got[6] == (None, True)
    assert got[7] == ([], False)


@pytest.mark.parametrize("text,handle,link,media,rule", [
    ("S&P futures", "CNBC", None, [], None),
    ("up 5%", "CNBC", None, [], 3),
    ("up 1.25%", "CNBC", None, [], None),
    ("LISTEN now", "anyone", None, [], 1),
    ("listen now", "anyone", None, [], None),
    ("weekend in Venice, great", "anyone", None, [], 2),
    ("a link only", "CNBCnow", "http://l", [], 4),
    ("a link and photo", "CNBCnow", "http://l", ["p.jpg"], None),
    ("BREAKING only", "CNBCnow", None, [], None),
    ("no media", "markets", None, [], 5),
    ("a video without mp4", "crypto", None, [None], None),
    ("no media", "crypto", None, [], 6),
    ("quiet", "LiveSquawk", None, [], 7),
    ("$ABC calls", "OptionsAction", None, [], None),
    ("$abc calls", "OptionsAction", None, [], 9),
    ("$5 calls", "OptionsAction", None, [], 9),
])
def test_rules(spark, text, handle, link, media, rule):
    # Made-up post texts for the test.
    df = spark.createDataFrame([(text, handle, link, media)],
                               "t string, h string, l string, m array<string>")
    got = df.select(drop_rule(F.col("t"), F.col("h"), F.col("l"), F.col("m"))).first()[0]
    assert got == rule


def test_percent_decode_property(spark):
    from urllib.parse import quote

    from hypothesis import given, settings
    from hypothesis import strategies as st

    pieces = st.one_of(
        st.text(alphabet="abcXYZ09+%/-_.:é ", max_size=12),
        st.text(max_size=8).map(lambda t: quote(t, safe="")),
        st.sampled_from(["%", "%4", "%zz", "%%41", "+", "%2B"]))
    links = st.lists(pieces, min_size=1, max_size=6).map("".join)

    @settings(max_examples=5, deadline=None)
    @given(st.lists(links, min_size=1, max_size=40))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "u string")
        got = [r[0] for r in df.select(percent_decode(F.col("u"))).collect()]
        assert got == [unquote(v) for v in values]

    check()
