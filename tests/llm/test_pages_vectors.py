"""Pages, URLs, vectors, graphs and conversations, on small made-up rows."""

import math
import random

import pytest

from tabulo.llm import vector_links
from tabulo.llm.components import connected_components
from tabulo.llm.html_text import extract_text, fit_block_model, fitted_on, main_text, training_pages
from tabulo.llm.preferences import format_preferences, gathered
from tabulo.llm.url_filter import judge_urls
from tabulo.llm.vector_links import linked_vectors


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 200)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}, 200: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_match_all_pairs(spark):
    rnd, rows = random.Random(5), []
    for centre in range(12):
        base = [rnd.gauss(0, 1) for _ in range(16)]
        rows += [(len(rows) + k, [x + rnd.gauss(0, 0.02 * centre) for x in base]) for k in range(12)]
    rows += [(900, rows[0][1]), (901, rows[0][1]), (902, None), (903, [0.0] * 16), (904, [math.nan] * 16), (905, [None] * 16), (906, []), (907, [1.0, 0.0]),
             (908, [1e200] * 16), (909, [2e200] * 16)]

    def unit(v):
        if not v or any(x is None or math.isnan(x) for x in v) or not any(v):
            return None
        top = max(map(abs, v))
        size = math.sqrt(sum((x / top) ** 2 for x in v))
        return [x / top / size for x in v]
    units = [unit(v) for _, v in rows]
    links = {r[0]: sum(1 for j, b in enumerate(units) if i != j and a and b and len(a) == len(b) and sum(x * y for x, y in zip(a, b)) >= 0.95)
             for i, (r, a) in enumerate(zip(rows, units))}
    found = linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: r["n_links"] for r in found} == links
    assert all(r["kept"] for r in found if not r["n_links"]) and {r["component_id"] for r in found if r["vec_id"] in (0, 900, 901)} == {0}


def test_vectors_travel_once_per_shelf(spark, monkeypatch):
    """Unrelated vectors can't be kept apart, yet the number of times each is sent does not grow with the number of blocks."""
    rnd, kept = random.Random(7), {}
    rows = [(i, [rnd.gauss(0, 1) for _ in range(24)]) for i in range(600)]
    rows += [(1000 + i, [x + rnd.gauss(0, 0.05) for x in v]) for i, v in rows[:200]]
    monkeypatch.setattr(vector_links, "BLOCK_VECTORS", 20)
    monkeypatch.setattr(vector_links, "stored", lambda df, name, store=vector_links.stored: kept.setdefault(name, store(df, name)))
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert found == {i: (int(i % 1000 < 200), i % 1000) for i, _ in rows}
    assert kept["trees"].selectExpr("max(size(visits))").first()[0] <= vector_links.LEAST_SHELVES + 1


def test_main_text(spark):
    # Made-up pages.
    rnd = random.Random(2)

    def prose(n):
        return " ".join(f"word{rnd.randrange(99)}" for _ in range(n)).capitalize() + "."
    pages = [f"<nav><a href='/'>Home</a></nav><article><h1>{prose(4)}</h1><p>{prose(30)}</p><p>{prose(20)}</p></article><footer>&copy; {i}</footer>" for i in range(40)]
    model = fit_block_model(training_pages(pages))
    page = ("<html><title>T</title><script>x='</p>'</script><div class=menu><a>Home</a></div><main><h1>A &amp; b</h1><p>One  long\n line, of some words.<br>More."
            "<p>Two lines of words.</main><section class='comments'><p>I do not agree with this.</p></section>")
    assert main_text(page, model) == "A & b\n\nOne long line, of some words. More.\n\nTwo lines of words."
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, page, "z")], "page_id long, html string, text string")
    assert [len(r["text"]) > 0 for r in extract_text(rows, model).orderBy("page_id").collect()] == [False, False, True]


def test_long_pages_teach_where_there_are_no_short_ones(spark):
    story = [f"Sentence {k} of the story goes on for a while, as stories do." for k in range(400)]
    page = f"<html><body><nav><a href='/'>Home</a></nav><article>{''.join(f'<p>{s}</p>' for s in story)}</article><footer><a href='/'>Legal</a></footer></body></html>"
    pages = spark.createDataFrame([(i, page.replace("story goes", f"story {i} goes")) for i in range(6)], "page_id long, html string")
    texts = [r["text"] for r in extract_text(pages, fitted_on(pages)).collect()]
    assert len(page) > 20_000 and all(len(t.split("\n\n")) == 400 for t in texts)
    with pytest.raises(ValueError, match="no page marks its main text"):
        fitted_on(spark.createDataFrame([(1, "<p>A page without marks</p>")], "page_id long, html string"))


def test_url_rules_and_trees(spark):
    urls = ["http://WWW.Example.com/en/a?x=1", "https://a.example.com/en/b", "http://b.com/q", "http://b.com", "ftp://x.net/es/1#t", None, "no scheme", "http://y.org/z"]
    urls += [f"http://h{i}.example.com/en/{i}" for i in range(60)] + [f"http://shop{i}.com/item-{i}" for i in range(60)]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: r for r in judge_urls(rows).collect()}
    assert [found[i]["rule"] for i in range(8)] == ["www.example.com/en/", "example.com/en/", "com/", None, "net/es/", None, None, None]
    assert (found[0]["host"], found[0]["path"], found[3]["path"], found[5]["host"], found[6]["host"]) == ("www.example.com", "/en/a", "", "", "")
    assert {r["verdict"] for r in found.values()} == {"allow", "block"} and len(found) == len(urls)
    assert {r["verdict"] for r in judge_urls(rows.where("page_id = 7")).collect()} == {"allow"}


def test_preference_pair(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, 1, "assistant", "Hé!"), (2, 0, "user", "Hi"), (2, 1, "assistant", None), (2, 2, "user", "?")]
    talks = {r["conv_id"]: r["turns"] for r in gathered(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    side = "array<struct<role:string,text:string>>"
    rows = spark.createDataFrame([(1, talks[1], talks[2]), (2, talks[1], talks[1]), (3, None, talks[1])], f"prompt int, chosen {side}, rejected {side}")
    one, same, none = format_preferences(rows.withColumnRenamed("prompt", "n")).orderBy("n").collect()
    assert one["prompt"] == "<|user|>\nHi<|end|>\n" and one["prompt_turns"] == 1
    assert [one["chosen"][s["start"]:s["end"]] for s in one["chosen_mask"]] == ["Hé!<|end|>\n"]
    assert [one["rejected"][s["start"]:s["end"]] for s in one["rejected_mask"]] == ["<|end|>\n"]
    assert (same["chosen"], same["rejected"], same["prompt_turns"]) == ("", "", 2) and (none["prompt"], none["chosen"]) == ("", "")


@pytest.mark.parametrize("urls", [[], ["http://a.com/x"], ["http://a.com/x", "http://b.net/es/1"], ["http://a.com/x", "http://b.net/es/1", "http://c.net/fr/2"]])
def test_few_labelled_urls_and_clashing_columns(spark, urls):
    rows = [(u, 7.0, i) for i, u in enumerate([*urls, *(["http://x.org/1", "http://y.org/es/2", None] if urls else [])])]
    found = judge_urls(spark.createDataFrame(rows, "url string, f_length double, label int")).collect()
    assert sorted((str(r["url"]), r["f_length"], r["label"]) for r in found) == sorted((str(u), n, i) for u, n, i in rows)
    assert all(r["verdict"] in ("allow", "block") for r in found)
    assert {r["url"]: r["verdict"] for r in found if r["rule"]} == {u: "allow" if ".com" in u else "block" for u in urls}


def test_copies_of_one_page_leave_room_for_others(spark):
    # Made-up pages: one comes a thousand times.
    pages = [f"<nav>Menu {i}</nav><article><h1>Title {i}</h1><p>{'Words of a longer story. ' * (5 + i % 7)}</p></article><footer>End {i}</footer>" for i in range(30)]
    docs = spark.createDataFrame([(p,) for p in pages + pages[:1] * 1000], "html string").repartition(20)
    model = fitted_on(docs, 30)
    assert all(main_text(p, model).startswith(f"Title {i}\n\nWords") and "Menu" not in main_text(p, model) for i, p in enumerate(pages))
