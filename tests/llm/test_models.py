"""Search, language, page text and url filters: brute force, held-out accuracy and planted cases."""

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallystream.llm import hosts, html_text, language, nearest
from tallystream.session import ensure_checkpoint_dir, settings
from tests.llm.rows import documents


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CANDIDATES_PER_CELL", 70)
    monkeypatch.setattr(nearest, "TILE", 32)
    random = np.random.default_rng(5)
    vectors = random.normal(size=(300, 24)).astype(np.float32)
    vectors[100:110] = vectors[0]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1001, [0.0] * 24, "x"), (1002, [float("nan")] * 24, "x"), (1003, [1.0, None] * 12, "x"), (1004, [float("inf")] * 24, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank string")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.nearest_vectors(table, F.col("vec_id") % 20 == 0, 7).collect()}
    exact = vectors.astype(float)
    for q in range(0, 300, 20):
        score = exact @ exact[q]
        score[q] = -np.inf
        for rank, i in enumerate(np.lexsort((np.arange(300), -score.round(12)))[:7], 1):
            assert got[q, rank][0] == i and got[q, rank][1] == pytest.approx(score[i], abs=1e-9)
    assert len(got) == 15 * 7


LINES = {"en": "the cat and the dog went over the hill with their friends", "de": "der hund und die katze gehen über den berg mit ihren freunden", "fr": "le chien et le chat vont sur la colline avec leurs amis"}


def test_language_of_held_out_texts(spark):
    random = np.random.default_rng(2)
    texts = [(lang, " ".join(random.choice(line.split(), 12))) for lang, line in LINES.items() for _ in range(60)]
    rows = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts)], "doc_id long, text string, lang string")
    model = language.fit_languages(rows.where("doc_id % 2 = 0"))
    got = language.identify_languages(rows.where("doc_id % 2 = 1"), model).join(rows, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in got]) > 0.95 and all(r.accepted and 0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: r for r in language.identify_languages(documents(spark, [None, "", "12 34 !", "中文 字", "The Cat"]), model).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and odd[4].lang_pred == "en" and not odd[3].accepted
    assert language.fit_languages(rows.limit(0)) is None
    assert language.identify_languages(rows.limit(2), None).first().lang_pred == "und"


def test_language_that_is_mostly_copies_of_one_text(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_ROWS", 90)
    random = np.random.default_rng(4)
    texts = [(" ".join(random.choice(line.split(), 12)), lang) for lang, line in LINES.items() for _ in range(60)]
    rows = spark.createDataFrame(texts, "text string, lang string")
    copies = spark.range(20_000).select(F.lit("0 1 2 zzz").alias("text"), F.lit("en").alias("lang"))
    model = language.fit_languages(rows.union(copies))
    assert np.mean(model.predict([t for t, _ in texts])[0] == [lang for _, lang in texts]) > 0.95


def test_every_language_is_learned(spark):
    # Made-up languages, each of 12 words of its own.
    random = np.random.default_rng(6)
    words = {f"x{k}": ["".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(12)] for k in range(230)}
    texts = [(" ".join(random.choice(own, 10)), lang) for lang, own in words.items() for _ in range(6)]
    model = language.fit_languages(spark.createDataFrame(texts, "text string, lang string"))
    assert set(model.languages) == set(words)
    assert np.mean(model.predict([" ".join(own) for own in words.values()])[0] == list(words)) > 0.95


PAGE = '<html><title>t</title><script>var a="</p>"</script><body><nav><ul><li><a href="/a">Menu</a></ul></nav><{0}><h1>Head &amp; {1}</h1><p>First   paragraph, number {1}, is long enough to read.<p>Second one, also<br>with a break, and words.</{0}><footer>&copy; us</footer>'


def test_page_text(spark):
    rows = [(i, "u", PAGE.format("article", i), 1) for i in range(60)] + [(100, None, None, 1), (101, "u", "", 1), (102, "u", "<nav>only a menu</nav>", 1), (103, "u", PAGE.format("main", 103) + "<", 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.fit_extractor(pages)).collect()}
    for i in (*range(60), 103):
        assert got[i] == f"Head & {i}\nFirst paragraph, number {i}, is long enough to read.\nSecond one, also with a break, and words."
    assert got[100] == got[101] == got[102] == ""
    assert html_text.fit_extractor(pages.limit(0)) is None


def test_page_text_that_lies_directly_in_the_body(spark):
    marked = [(i, "u", PAGE.format("article", i)) for i in range(60)]
    loose = "<body><nav><ul><li><a href='/a'>Menu</a></ul></nav><h1>Title</h1>A first paragraph, which is long enough to read.<br><br>A second one, with <b>some</b> more words.<p>And a third one, in an element of its own.</p>A last one, again without any.<footer>&copy; us</footer></body>"
    pages = spark.createDataFrame([*marked, (100, "u", loose), (101, "u", "Only text, no mark-up at all.")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.fit_extractor(pages)).collect()}
    assert got[100].split("\n") == ["Title", "A first paragraph, which is long enough to read. A second one, with some more words.", "And a third one, in an element of its own.", "A last one, again without any."]
    assert got[101] == "Only text, no mark-up at all."


def test_pages_with_a_late_or_missing_article_tag(spark):
    late = PAGE.replace("<title>", "<style>" + "p {{ color: red }} " * 7_000 + "</style><title>")
    html = [late.format("article", i) for i in range(20)] + ["<script>'<article>'</script><p>No article", "<p>Cut off <article class='"]
    pages = spark.createDataFrame([(i, "u", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in html_text.extract_text(pages, html_text.fit_extractor(pages)).collect()}
    assert all(got[i].startswith(f"Head & {i}\nFirst") and "Menu" not in got[i] for i in range(20))
    assert html_text.fit_extractor(pages.where("page_id >= 20")) is None


def test_url_rules_and_ranks(spark):
    link = '<a class="x" href="https://{}/p">'
    rows = [
        (1, "HTTPS://A.Bad.com/de/x?q#f", link.format("friend.net"), 1), (2, "http://farm.net", link.format("a.bad.com") * 3, 1), (3, "https://good.org/x", link.format("fine.net"), 1),
        (4, "https://fine.net/y", "", 1), (5, None, None, 1), (6, "no scheme", "", 1), (7, "http://www.example.org/en/12", "", 1), (8, "http://xorg/", "", 1),
    ]
    got = {r.page_id: r for r in hosts.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string, trust int")).collect()}
    assert (got[1].host, got[1].path, got[1]["rule"], got[1].verdict) == ("a.bad.com", "/de/x", "com/de/", "block")
    assert got[2]["rule"] is None and got[2].verdict == "block"  # links to a blocked host
    assert got[3].verdict == got[4].verdict == "allow" and got[4].trust > 0
    assert [(got[i].host, got[i].path, got[i].verdict) for i in (5, 6)] == [("", "", "allow")] * 2
    assert got[7]["rule"] == "example.org/en/1" and got[8]["rule"] is None


def _plain_ranks(links, seeds):
    """PageRank by plain sums over a dictionary of weighted links, until nothing changes."""
    total = sum(seeds.values())
    start = {h: m / total for h, m in seeds.items()}
    out = collections.Counter()
    for (source, _), weight in links.items():
        out[source] += weight
    ranks = dict(start)
    for _ in range(400):
        new = collections.Counter({h: (1 - hosts.DAMPING) * m for h, m in start.items()})
        for (source, target), weight in links.items():
            new[target] += hosts.DAMPING * ranks.get(source, 0.0) * weight / out[source]
        ranks = new
    return ranks


def test_ranks_settle_in_a_long_chain_and_match_plain_sums(spark):
    """Made up: ten hosts link in a row to a blocked one, others form a ring with a trusted host; some links leave out the scheme."""
    links = collections.Counter({("h1.net", "shop.com"): 1, ("ring1.net", "good.org"): 2, ("good.org", "ring2.net"): 1, ("ring2.net", "ring1.net"): 3, ("ring2.net", "h2.net"): 1})
    links.update({(f"h{i}.net", f"h{i - 1}.net"): 1 for i in range(2, 11)})
    html = collections.defaultdict(str)
    for (source, target), n in links.items():
        html[source] += f"<a rel=x href='{'//' if n == 1 else 'HTTPS://'}{target.upper()}/p'>x</a> <a href='/own'>y</a>" * n
    urls = {"shop.com": "http://shop.com/de/", "good.org": "http://good.org/"}
    rows = [(i, urls.get(h, f"http://{h}/"), html[h]) for i, h in enumerate(sorted({h for pair in links for h in pair}))]
    got = {r.host: r for r in hosts.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    trust = _plain_ranks(links, {"good.org": 1})
    distrust = _plain_ranks({(b, a): n for (a, b), n in links.items()}, {"shop.com": 1})
    assert len(got) == len(rows) and all(got[f"h{i}.net"].verdict == "block" for i in range(3, 11))
    for host, r in got.items():
        assert (r.trust, r.distrust) == pytest.approx((trust.get(host, 0.0), distrust.get(host, 0.0)), abs=2 * hosts.SETTLED)
        if r["rule"] is None:
            assert r.verdict == ("block" if distrust.get(host, 0) > hosts.THRESHOLD * trust.get(host, 0) else "allow")


def test_parents_of_hosts(spark):
    """Made up: a host is tied to each domain it lies in, but neither to its top-level domain nor, for an address of digits, to anything."""
    names = ["a.b.c.com", "x.com", "com", "10.0.0.1", "10.0.0.1:80", "a." * 200 + "com", ""]
    pages = spark.createDataFrame([(n, None) for n in names], "host string, html string")
    ties = {(r.source, r.target) for r in hosts.host_links(pages).collect()}
    up = {("a.b.c.com", "b.c.com"), ("b.c.com", "c.com")}
    assert ties == up | {(b, a) for a, b in up}
    assert hosts.judge_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


STORY = ["A first paragraph, which is long enough to read. It says more, too.", "The second one tells how things went on, and why.", "Finally, the last one ends the story."]


def _site(before, inside, after, block="p"):
    return f"<body>{before}{inside.format('<h1>Title</h1>' + ''.join(f'<{block}>{x}</{block}>' for x in STORY))}{after}</body>"


def test_page_text_of_sites_with_other_mark_up(spark):
    """Made up: the classifier sees only English pages with an article tag, then sites without names, and with German and French ones."""
    random = np.random.default_rng(8)
    say = lambda n: " ".join(random.choice(" ".join(LINES.values()).split(), n)).capitalize() + "."
    known = [f"<body><nav><ul><li><a href='/a'>{say(1)}</a><li><a href='/b'>{say(2)}</a></ul></nav><div class='ad'>{say(9)}</div><article><h1>{say(4)}</h1>{''.join(f'<p>{say(random.integers(1, 40))}</p>' for _ in range(random.integers(2, 9)))}</article><footer>&copy; {say(5)}</footer></body>" for _ in range(150)]
    links = lambda *names: "<div>" + "".join(f"<div><a href='/x'>{name}</a></div>" for name in names) + "</div>"
    sites = {
        "unnamed": _site(links("Start", "Sport", "Weather today"), "<div>{}</div>", links("More about the town", "Other things to read", "All news"), "div"),
        "german": _site("<div class='kopfzeile'><p>Unsere Zeitung, jeden Tag neu.</p></div>", "<div class='inhalt'>{}</div>", "<div class='kommentarliste'><p>Anna: Das sehe ich anders, aber danke.</p></div><div id='fusszeile'>Alle Rechte bei uns.</div>"),
        "french": _site("<div id='entete'>Le journal</div>", "<div class='texte'>{}<div class='publicite'>Achetez nos pommes, elles sont bonnes.</div></div>", "<div class='commentaire'><p>Paul : je ne suis pas d'accord.</p></div>"),
    }
    code = known[0].replace("</h1>", "</h1><pre>for x in rows:\n    print(x)</pre><table><tr><td>one</td><td>1</td></tr></table>")
    pages = spark.createDataFrame([*((str(i), h) for i, h in enumerate(known)), *sites.items(), ("code", code)], "url string, html string").withColumn("page_id", F.monotonically_increasing_id())
    got = {r.url: r.text for r in html_text.extract_text(pages, html_text.fit_extractor(pages)).collect()}
    for site in sites:
        assert got[site].split("\n") == ["Title", *STORY], site
    title, *rest = got["0"].split("\n")
    assert got["code"].split("\n") == [title, "for x in rows: print(x)", "one", "1", *rest]
    for i, page in enumerate(known):
        marked = html_text.Page(page[page.index("<article>") : page.index("</article>")])
        assert got[str(i)] == marked.text([True] * len(marked.tag))


def test_ranks_of_few_hosts_take_few_tasks(spark):
    """However many shuffle partitions a session has, short lists of links aren't dealt out over all of them at each step."""
    links = spark.createDataFrame([("a.x", "b.x", 1), ("b.x", "c.x", 2)], "source string, target string, weight long")
    seeds = spark.createDataFrame([("a.x", 1, 0), ("c.x", 0, 1)], "host string, trust long, distrust long")
    ensure_checkpoint_dir(spark)
    sc = spark.sparkContext
    partitions = 8 * sc.defaultParallelism
    sc.setJobGroup("ranks", "ranks")
    try:
        with settings(spark, {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
            assert {r.host for r in hosts.host_ranks(links, seeds).collect()} == {"a.x", "b.x", "c.x"}
        tracker = sc.statusTracker()
        stages = {s for job in tracker.getJobIdsForGroup("ranks") for s in tracker.getJobInfo(job).stageIds}
        tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    steps = math.ceil(math.log(hosts.SETTLED, hosts.DAMPING))
    assert 0 < tasks < 2 * partitions * steps  # each step reads the ranks and the seeds' part
