"""Archives and main text of pages; the pages are made up."""

import hashlib
import random
from collections import Counter
from itertools import product

from salesmart.llm import main_text, warc
from salesmart.llm.queries import page_archive

SCHEMA = "page_id long, url string, html string, id long, run string, text string"
WORDS = "river stone light garden window paper morning letter summer bridge quiet road".split()


def pages_table(spark, rows):
    """(page_id, url, html) rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "r", "t") for r in rows], SCHEMA)


def test_archive_round_trip(spark, scratch):
    rng = random.Random(1)
    texts = [None, "", "short", "short", "é" * 50, "x\r\n\r\nWARC/1.1\r\n" * 20, *("<p>" + "word " * n for n in (30, 31, 9_000))]
    rows = [(i, rng.choice(["http://b.example/x", "https://a.example/?q=1 2", None, "no url [", "http://b.example/a\nb"]),
             rng.choice(texts)) for i in range(1, 120)]
    first = {}
    for i, _, html in rows:
        first.setdefault(html or "", i)

    def expected(i, html):
        payload = (html or "").encode()
        revisit = len(payload) >= 100 and first[html] != i
        return (i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response",
                first[html] if revisit else None)

    got = warc.archive_pages(pages_table(spark, rows), f"{scratch}/archives").collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(expected(i, h) for i, _, h in rows)
    assert [r["url_key"] for r in got] == sorted(r["url_key"] for r in got)


def test_any_page_id_can_be_archived(spark, scratch):
    ids = [2 ** 62 + 1, -(2 ** 62), 0, 9_300_000_000_000]
    rows = [(i, "http://a.example/", f"<p>{i}") for i in ids]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert {r["page_id"] for r in page_archive(spark, scratch).collect()} == set(ids)


def test_archive_of_repeated_rows_and_none(spark, scratch):
    page = "<p>" + "again " * 40
    rows = [(1, "http://a.example/", page)] * 2 + [(2, "http://a.example/", page), (None, None, None)]
    got = warc.archive_pages(pages_table(spark, rows), f"{scratch}/repeated").collect()
    assert Counter((r["page_id"], r["record_type"], r["refers_to"]) for r in got) == {
        (1, "response", None): 2, (2, "revisit", 1): 1, (None, "response", None): 1}
    assert warc.archive_pages(pages_table(spark, []), f"{scratch}/none").count() == 0


def test_runs_merge_in_one_order_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(warc, "CAPTURES_A_TASK", 50)
    rng = random.Random(2)
    rows = [(f"run{i % 7}", "hot)/" if i % 3 else f"k{rng.randrange(9)})/", f"2024-01-{rng.randrange(10, 28)}", str(i), 1, "d",
             "response", None) for i in range(400)]
    merged = warc.merge_runs(spark.createDataFrame(rows, warc.CAPTURE))
    assert merged.rdd.getNumPartitions() > 4
    assert [(r.url_key, r.captured_at, r.page) for r in merged.collect()] == sorted((r[1], r[2], r[3]) for r in rows)


def test_loser_tree_merges_like_sorting():
    rng = random.Random(3)
    for k in (0, 1, 2, 5, 8):
        runs = [sorted(rng.randrange(20) for _ in range(rng.randrange(12))) for _ in range(k)]
        assert [runs[r][i] for r, i in warc.LoserTree(runs)] == sorted(v for run in runs for v in run)


def made_page(rng, i):
    """A page with everything that is not main text around three paragraphs; and those paragraphs."""
    def say(n):
        return " ".join(rng.choice(WORDS) for _ in range(n)) + "."

    parts = [say(rng.randrange(20, 60)) for _ in range(3)]
    body = f"<h1>Title {i} &amp; more</h1>" + "".join(f"<p>{p[:9]}<b>{p[9:14]}</b>{p[14:]}\n </p>" for p in parts)
    menu = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in WORDS)
    html = (f"<html><head><title>T</title><style>p {{}}</style></head><body><nav><ul>{menu}</ul></nav>"
            f'<div class="cookie-notice">We use cookies.</div><article>{body}</article>'
            f'<aside class="sidebar"><p>{say(12)}</p></aside><div class="comments"><p>{say(30)}</p></div>'
            f"<footer>All rights reserved.</footer><script>var a = '<p>no</p>';</script></body></html>")
    return html, " ".join([f"Title {i} & more", *parts])


def test_main_text_is_the_article(spark):
    rng = random.Random(4)
    made = [made_page(rng, i) for i in range(40)]
    odd = [None, "", "<<<>>", "<div>" * 3_000 + "deep", "plain words only"]
    rows = [(i, None if i % 9 == 0 else f"http://a.example/{i}", h) for i, h in enumerate([h for h, _ in made] + odd)]
    got = {r["page_id"]: r for r in main_text.extract_main_text(pages_table(spark, [*rows, rows[0]])).collect()}
    assert [got[i]["text"] for i in range(len(made))] == [text for _, text in made]
    assert got[len(made)]["text"] == got[len(made) + 1]["text"] == ""
    assert all(r["n_chars"] == len(r["text"]) for r in got.values()) and len(got) == len(rows)
    assert main_text.extract_main_text(pages_table(spark, [])).count() == 0


def test_main_text_without_head_end_or_inside_a_form(spark):
    rng = random.Random(5)
    made = [made_page(rng, i) for i in range(40)]
    fields = '<form><p>Your name <input name="n"></p></form></article>'
    changes = [lambda h: h.replace("</head>", ""), lambda h: h.replace("</head><body>", ""),
               lambda h: h.replace("<body>", '<body><form id="form1">').replace("</body>", "</form></body>"),
               lambda h: h.replace("</article>", fields),
               lambda h: h.replace("</head>", "<noscript><img src='x'></noscript><title>U</title></head>")]
    rows = [(i, None, h) for i, (h, _) in enumerate(made)]
    rows += [(100 + i, None, change(made[i][0])) for i, change in enumerate(changes)]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages_table(spark, rows)).collect()}
    assert [got[100 + i] for i in range(len(changes))] == [text for _, text in made[:len(changes)]]


def test_classes_that_tell_a_state_do_not_hide_the_article(spark):
    rng = random.Random(6)
    made = [made_page(rng, i) for i in range(40)]
    changes = [lambda h: h.replace("<body>", '<body class="single has-sidebar">'), lambda h: h.replace("<body>", '<body class="page sidebar">'),
               lambda h: h.replace("<article>", '<article class="post comment-open">'),
               lambda h: h.replace("<article>", '<div class="content share-enabled">').replace("</article>", "</div>")]
    rows = [(i, None, h) for i, (h, _) in enumerate(made)]
    rows += [(100 + i, None, change(made[i][0])) for i, change in enumerate(changes)]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages_table(spark, rows)).collect()}
    assert [got[100 + i] for i in range(len(changes))] == [text for _, text in made[:len(changes)]]


def test_text_ends_an_open_head():
    page = main_text.Page("<head><title>T</title> \n plain words")
    assert [page.tags[node] for node, _, text in page.runs if text.strip()] == ["title", "#page"]


def test_choices_never_contradict_ancestors():
    parents, gains = [0, 0, 1, 2, 2, 0], [-9.0, 5.0, -3.0, 1.0, 1.0, 2.0]
    kept = main_text.choose(parents, gains)
    assert kept == [False, True, False, False, False, True]


def test_choices_gain_as_much_as_any_consistent_choice():
    rng = random.Random(7)
    for _ in range(150):
        n = rng.randrange(1, 8)
        parents, gains = [0, *(rng.randrange(i) for i in range(1, n))], [rng.uniform(-3, 3) for _ in range(n)]

        def consistent(kept):
            """Kept elements hang together below each one where main text begins, and begin once on every path."""
            seen = [False] * n  # whether main text has begun at the element or above it
            for i in range(n):
                begun = i > 0 and seen[parents[i]]
                if kept[i] and begun and not kept[parents[i]]:
                    return False
                seen[i] = begun or kept[i]
            return True

        best = max(sum(g for g, k in zip(gains, kept) if k) for kept in product([False, True], repeat=n) if consistent(kept))
        kept = main_text.choose(parents, gains)
        assert consistent(kept) and abs(sum(g for g, k in zip(gains, kept) if k) - best) < 1e-9
