"""Post cleaning steps: text and links row by row, media and reports from their parts."""

import pytest
from pyspark.sql import functions as F

from tapeline.operators import previews
from tapeline.operators.posts import clean_polls
from tapeline.plans import post_jobs as jobs
from tapeline.schemas import RAW_STATUS

from tests.conftest import assert_same, data_root
from tests import post_model as model


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    root = data_root(request.param)
    rows = model.load_rows(f"{root}/raw_status.parquet")
    return root, [(r, model.clean(r)) for r in rows]


def _compare(df, expected):
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    want = sorted(expected, key=repr)
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if a != b]
    assert not bad, bad[:3]


def _key(r):
    return (r["batch_id"], r["pos"], r["id"])


def test_project_and_scan(spark, mid_root):
    assert_same(jobs.project_status(spark, mid_root), mid_root, jobs.PROJECT_STATUS_SQL)
    assert_same(jobs.scan_timeline(spark, mid_root), mid_root, jobs.SCAN_TIMELINE_SQL)
    assert_same(jobs.pick_video_variant(spark, mid_root), mid_root, jobs.PICK_VIDEO_VARIANT_SQL)


def test_parse_post_times(spark, case):
    mid_root, model_rows = case
    exp = []
    for r, m in model_rows:
        t = m["created"]
        exp.append(_key(r) + ((t, t.strftime("%Y-%m-%d %H:%M:%S"),
                                int(t.replace(tzinfo=__import__("datetime").timezone.utc).timestamp()),
                                False) if t else (None, None, None, True)))
    _compare(jobs.parse_post_times(spark, mid_root), exp)


def test_text_steps(spark, case):
    mid_root, model_rows = case
    _compare(jobs.unescape_post_text(spark, mid_root),
             [_key(r) + (m["text_unescaped"], m["quote_unescaped"]) for r, m in model_rows])


# Made-up posts: text and links, the quote's text and links, and by hand what becomes of them: both texts with
# their links written out, and the pages that may give a preview.
LINKED = [
    ("no link", [], None, None, "no link", None, None, None),
    ("see s/1", [("s/1", "https://a.example/caf%C3%A9?x=1+2")], None, None,
     "see https://a.example/café?x=1+2", None, "https://a.example/café?x=1+2", None),
    ("s/1 and s/2", [("s/1", "https://a.example/1"), ("s/2", "https://twitter.com/u/2")], "q s/3", [("s/3", "https://b.example/100%")],
     "https://a.example/1 and https://twitter.com/u/2", "q https://b.example/100%", "https://a.example/1", "https://b.example/100%"),
    ("s/1", [("s/1", "https://a.example/report.pdf")], "q", [("s/3", "https://b.example/a.PDF")],
     "https://a.example/report.pdf", "q", "https://b.example/a.PDF", "https://b.example/a.PDF"),
    ("twice s/1 s/1", [("s/1", "https://a.example/1"), ("s/9", "https://a.example/clip.mp4?t=3")], "q", [],
     "twice https://a.example/1 https://a.example/1", "q", "https://a.example/clip.mp4?t=3", "https://a.example/clip.mp4?t=3"),
    # The first short link begins like the second and is written into it, too.
    ("s/1 s/12", [("s/1", "https://a.example"), ("s/12", "https://b.example/x.jpg")], None, None,
     "https://a.example https://a.example2", None, "https://a.example", None),
]


def test_links_are_written_out_and_picked(spark):
    rows = []
    for n, (text, urls, quote_text, quote_urls, *_) in enumerate(LINKED):
        quote = None if quote_text is None else (None, quote_text, quote_urls, None)
        rows.append((1, n, n, "", text, None, urls, None, quote, None))
    got = clean_polls(spark.createDataFrame(rows, RAW_STATUS)).orderBy("pos").collect()
    assert [(r.text_expanded, r.quote_expanded, r.link_1, r.link_2) for r in got] == [tuple(want) for *_, a, b, c, d in LINKED for want in [(a, b, c, d)]]


# Made-up pages; their previews are written out by hand.
PAGES = [
    ("https://a.example/1", 200, '<meta property="og:image" content="https://i.example/old.png">', "2026-12-01 10:00:00"),
    ("https://a.example/1", 200, '<meta property="og:image" content="https://i.example/new.png">', "2026-12-01 11:00:00"),
    ("https://a.example/gone", 404, '<meta property="og:image" content="https://i.example/no.png">', "2026-12-01 10:00:00"),
]


def test_previews_and_media(spark):
    pages = spark.createDataFrame(PAGES, "url string, status_code int, html string, fetched_at string").withColumn(
        "fetched_at", F.col("fetched_at").cast("timestamp"))
    links = spark.createDataFrame(
        [(1, 0, "https://a.example/1", None), (1, 1, None, "https://a.example/1"), (1, 2, "https://a.example/gone", None),
         (1, 3, None, None), (1, 4, "https://a.example/1.mp4", "https://b.example/unseen")],
        "batch_id long, pos long, link_1 string, link_2 string")
    got = previews.join_link_previews(links, previews.extract_page_previews(pages)).orderBy("pos").collect()
    assert [(r.preview_1, r.preview_2) for r in got] == [
        ("https://i.example/new.png", None), (None, "https://i.example/new.png"), (None, None), (None, None), (None, None)]


def test_media_source_order(spark, mid_root):
    """A post's own media come first, then its link's preview, the quote's media and the quote's preview."""
    own = {tuple(r)[:3]: r for r in jobs.extract_native_media(spark, mid_root).collect()}
    links = {tuple(r)[:3]: r for r in jobs.join_link_previews(spark, mid_root).collect()}
    for r in jobs.resolve_media(spark, mid_root).collect():
        key = tuple(r)[:3]
        if own[key][3]:
            assert r[3] == own[key][3]
        elif links[key].preview_1 is not None:
            assert r[3] == [links[key].preview_1]
        elif links[key].preview_2 is None:
            assert links[key].preview_2 not in r[3]


def test_reports_and_cleaning_agree_with_the_rules(spark, mid_root):
    """The reports and the cleaned posts follow from the rule that each post breaks."""
    rows = {_key(r): r for r in model.load_rows(f"{mid_root}/raw_status.parquet")}
    rules = {tuple(r)[:3]: r[3] for r in jobs.filter_author_rules(spark, mid_root).collect()}
    assert set(rules.values()) >= {1, 2, 3, 4, 5, 6, 7, 9, None}
    dropped, per_rule = {}, {}
    for key, rule in rules.items():
        if rule is not None:
            dropped[key[0]] = dropped.get(key[0], 0) + 1
            per_rule.setdefault((rows[key]["user"]["screen_name"], rule), set()).add(key[2])
    got = jobs.ingest_batch_report(spark, mid_root).collect()
    assert {r[0]: r[5] for r in got if r[5]} == dropped
    assert sum(r[1] for r in got) == len(model.load_rows(f"{mid_root}/raw_status.parquet"))
    _compare(jobs.rule_drop_summary(spark, mid_root), [(h, n, len(ids)) for (h, n), ids in per_rule.items()])
    kept = {tuple(r)[:3] for r in jobs.normalize_statuses(spark, mid_root).collect()}
    assert kept == {k for k, rule in rules.items() if rule is None and model.parse_time(rows[k]["created_at"])}


def test_a_filter_on_content_rules_repeats_the_text_once(spark, small_root):
    from tapeline.sources.tables import read_table
    kept = clean_polls(read_table(spark, small_root, "raw_status")).filter("drop_rule IS NULL").select("pos")
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    # Links are expanded and media links rewritten; a post without media takes the text as expanded.
    assert "LISTEN" in plan and plan.count("aggregate(") <= 3
