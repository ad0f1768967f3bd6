"""Main text of web pages: boosted trees judge the elements, and a pass over the page makes their choices agree.

Every block element of a page is described by its text, links, names, depth
and siblings. Text that lies directly in the page's body counts
as an element of its own between two block elements. A classifier tells how
likely each belongs to the article. An element inside a rejected one is
rejected too, so of all consistent choices the most likely one is taken, from
the leaves up.

The classifier learns from pages of the corpus that mark their article. Each
is used in several made-up dresses: with other tags, names of several
languages, unknown names or none, and with menus, notices, forms or comments
set in and around it. So it doesn't depend on one site's mark-up. What a word
in a name says about its element is learned too, for hashed words.
"""

from __future__ import annotations

import html
import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallystream.llm.boosting import BoostedTrees, fit_trees
from tallystream.sources.tables import read_table

#: Pages with a marked article that the classifier learns from, at most, and made-up dresses of each, besides its own.
TRAINING_PAGES, DRESSES = 300, 5
#: Longer pages aren't learned from, so that the sample fits in memory. Their text is extracted like that of others.
LONGEST_TRAINING_PAGE = 1_000_000

#: Elements that start a block of their own.
BLOCKS = frozenset("address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
PARAGRAPH_ENDS = BLOCKS - {"button", "label", "summary"}
FRAME_TAGS = frozenset("nav aside footer header form menu button fieldset dialog label".split())
#: Names that sites give to what surrounds an article, and to the article. Only the dresses of training pages use them.
FRAME_NAMES = """
ad ads advert banner breadcrumb byline comment comments consent contentinfo cookie copyright disqus footer form gdpr header login masthead menu meta modal nav
navbar navigation newsletter notice pagination popup promo recommended related reply search share sidebar signup social sponsored subscribe tags toolbar widget
anmeldung anzeige fusszeile hinweis kommentar kopfzeile leiste suche teilen werbung
commentaires connexion entete partager pied publicite recherche
anuncio barra buscar cabecera comentarios compartir pie publicidad
""".split()
TEXT_NAMES = "article body content entry main post story text artikel beitrag inhalt contenu texte articulo contenido".split()
#: Hash buckets of words in names. A word that fewer training pages carry says nothing.
BUCKETS, LEAST_PAGES = 4096, 5

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|select|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-z][^>]*+>""", re.S | re.I)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_WORD = re.compile(r"[A-Z]?[^\W\d_A-Z]+|[A-Z]+")
_PARAGRAPH = re.compile(r"<p\b[^>]*>(.*?)(?:</p\s*>|(?=<p\b)|\Z)", re.S | re.I)
#: Stands for an element around a run of text that lies directly in the body.
LOOSE = "#text"
#: Marks what was set into a page and isn't part of its article.
_SET_IN = "data-set-in"


@lru_cache(maxsize=100_000)
def name_buckets(attributes: str) -> tuple[int, ...]:
    """Buckets of the words in class, id and role, and of the first five letters of longer words, which compounds share."""
    words = {w.lower() for m in _NAMES.finditer(attributes) for w in _WORD.findall(m[1] or m[2] or m[3] or "")}
    return tuple(sorted({zlib.crc32(w.encode("utf-8", "replace")) % BUCKETS for w in words | {w[:5] for w in words}}))


class Page:
    """Block elements of a page in order, and its pieces of text with their element and block."""

    def __init__(self, source: str):
        self.parent, self.tag, self.attributes, self.starts, self.pieces = [-1], ["#page"], [""], [-1], []
        self._loose = -1, -1  # block and element of the last run of loose text
        stack, links, block, at = [0], 0, 0, 0
        for token in _TOKEN.finditer(source):
            if token.start() > at:
                self._add(source[at : token.start()], stack[-1], block, links > 0, at)
            at = token.end()
            name = (token[3] or "").lower()
            closes = token[2] == "/"
            if name == "a":
                links = 0 if closes else 1
            elif name == "br":
                self._add(" ", stack[-1], block, False, at)
            elif name in BLOCKS:
                block += 1
                if closes:
                    for k in range(len(stack) - 1, 0, -1):
                        if self.tag[stack[k]] == name:
                            del stack[k:]
                            break
                    continue
                if name in PARAGRAPH_ENDS and self.tag[stack[-1]] == "p" or name == "li" and self.tag[stack[-1]] == "li":
                    stack.pop()
                self.parent.append(stack[-1])
                self.tag.append(name)
                self.attributes.append(token[4])
                self.starts.append(token.start())
                if name != "hr":
                    stack.append(len(self.tag) - 1)
        if at < len(source):
            self._add(source[at:], stack[-1], block, links > 0, at)

    def _add(self, text: str, node: int, block: int, linked: bool, start: int) -> None:
        text = html.unescape(text) if "&" in text else text
        if self.tag[node] in ("#page", "html", "body"):
            if self._loose[0] != block:
                if text.isspace():
                    return
                self.parent.append(node)
                self.tag.append(LOOSE)
                self.attributes.append("")
                self.starts.append(start)
                self._loose = block, len(self.tag) - 1
            node = self._loose[1]
        self.pieces.append((text, node, block, linked))

    def features(self, weights: Sequence[float]) -> np.ndarray:
        """One row per element; sums run over everything inside it. ``weights`` tells what each bucket of names says."""
        n = len(self.tag)
        size, linked, stops, inside, children, depth = [0] * n, [0] * n, [0] * n, [1] * n, [0] * n, [0] * n
        worst, above, earlier, later = [0.0] * n, [0.0] * n, [0] * n, [0] * n
        for text, node, _, link in self.pieces:
            long = len(text) - text.count(" ")
            size[node] += long
            linked[node] += long * link
            stops[node] += text.count(".") + text.count(",")
        last: dict[int, int] = {}
        for i in range(n - 1, 0, -1):
            p = self.parent[i]
            size[p] += size[i]
            linked[p] += linked[i]
            stops[p] += stops[i]
            inside[p] += inside[i]
            children[p] += 1
            later[i] = last.get(p, 0)
            last[p] = size[i]
        total = max(1, size[0])
        rows, alike = [], {}
        last = {}
        for i in range(1, n):
            p = self.parent[i]
            alike[p, self.tag[i]] = alike.get((p, self.tag[i]), 0) + 1
            earlier[i] = last.get(p, 0)
            last[p] = size[i]
        for i in range(n):
            p, tag = max(self.parent[i], 0), self.tag[i]
            says = [weights[b] for b in name_buckets(self.attributes[i])] if self.attributes[i] else []
            worst[i] = min(says, default=0.0)
            above[i] = min(above[p], worst[p], -4.0 * (self.tag[p] in FRAME_TAGS)) if i else 0.0
            depth[i] = depth[p] + 1 if i else 0
            rows.append((
                math.log1p(size[i]), size[i] / total, linked[i] / max(1, size[i]), math.log1p(inside[i]), size[i] / inside[i], stops[i] / max(1, size[i]),
                depth[i], i / n, worst[i], max(says, default=0.0), tag in FRAME_TAGS, above[i], tag in ("article", "main"),
                tag == "p", tag == LOOSE, tag in ("ul", "ol", "li", "dl"), tag[0] == "h" and tag[1:].isdigit(), children[i], children[p], alike.get((p, tag), 1) / max(1, children[p]), size[i] / max(1, size[p]),
                linked[p] / max(1, size[p]), math.log1p(size[p]), math.log1p(earlier[i]), math.log1p(later[i]),
            ))
        return np.array(rows, dtype=np.float64)

    def choose(self, likely: np.ndarray) -> list[bool]:
        """Most likely choice of elements in which nothing inside a rejected element is kept."""
        likely = np.clip(likely, 1e-6, 1 - 1e-6)
        keep, drop = np.log(likely).tolist(), np.log1p(-likely).tolist()
        for i in range(len(keep) - 1, 0, -1):
            keep[self.parent[i]] += max(keep[i], drop[i])
            drop[self.parent[i]] += drop[i]
        chosen = [True] * len(keep)
        for i in range(1, len(keep)):
            chosen[i] = chosen[self.parent[i]] and keep[i] > drop[i]
        return chosen

    def text(self, chosen: list[bool]) -> str:
        """Text of the chosen elements; if they have none, the loose text of the page."""
        kept = [(text, block) for text, node, block, _ in self.pieces if chosen[node]]
        if not any(text.strip() for text, _ in kept):
            kept = [(text, block) for text, node, block, _ in self.pieces if self.tag[node] == LOOSE and chosen[self.parent[node]]]
        blocks: dict[int, list[str]] = {}
        for text, block in kept:
            blocks.setdefault(block, []).append(text)
        lines = (" ".join("".join(parts).split()) for parts in blocks.values())
        return "\n".join(line for line in lines if line)

    def labels(self, start: int, end: int) -> np.ndarray:
        """1 for elements of the article, which lies between two places of the source, and those around it."""
        set_in = [_SET_IN in a for a in self.attributes]
        label = [0] * len(set_in)
        for i in range(1, len(label)):
            p = self.parent[i]
            label[i] = int(not set_in[i] and start <= self.starts[i] < end and (label[p] or self.starts[p] < start))
        for i in range(len(label) - 1, 0, -1):
            if label[i] and not set_in[self.parent[i]]:
                label[self.parent[i]] = 1
        return np.array(label)


@dataclass(frozen=True)
class Extractor:
    """What each bucket of names says for (above 0) or against the article, and the trees that judge elements."""

    weights: list[float]
    trees: BoostedTrees

    def probability(self, features: np.ndarray) -> np.ndarray:
        """How likely each element belongs to the article; an element without text speaks neither for nor against those around it."""
        return np.where(features[:, 0] > 0, self.trees.probability(features), 0.5)


def name_weights(pages: list[Page], labels: list[np.ndarray]) -> list[float]:
    """Log-odds that an element with a word of a bucket in its name belongs to the article, against those of any named element."""
    seen, kept, on = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(BUCKETS)
    for page, label in zip(pages, labels, strict=True):
        here = set()
        for attributes, belongs in zip(page.attributes, label, strict=True):
            buckets = name_buckets(attributes) if attributes else ()
            seen[list(buckets)] += 1
            kept[list(buckets)] += belongs
            here.update(buckets)
        on[list(here)] += 1
    share = (kept.sum() + 1) / (seen.sum() + 2)
    odds = np.log((kept + share) / (seen - kept + 1 - share)) - np.log(share / (1 - share))
    return np.where(on >= LEAST_PAGES, odds, 0.0).tolist()


def _name(random: np.random.Generator, names: list[str]) -> str:
    """One of the names, alone or within a longer one; or one that says nothing."""
    made_up = "".join(random.choice(list("abcdefghijklmnopqrstuvwxyz"), 6))
    name = random.choice(names)
    return random.choice([name, name, f"{made_up}-{name}", f"{name}{made_up}", made_up])


def _frame(random: np.random.Generator, words: np.ndarray) -> str:
    """A made-up menu, notice, form, list of links or comment thread, not part of the article."""
    say = lambda low, high: " ".join(random.choice(words, random.integers(low, high)))
    if random.random() < 0.3:  # only its links tell: plain elements without any name
        tag, item = random.choice(["div", "section", "ul", "p"]), random.choice(["<div><a href='/x'>{}</a></div>", "<li><a href='/x'>{}</a></li>", "<a href='/x'>{}</a> "])
        return f"<{tag} {_SET_IN}>{''.join(item.format(say(1, 9)) for _ in range(random.integers(2, 12)))}</{tag}>"
    tag = random.choice(["div", "section", "aside", "nav", "form", "footer", "header", "ul"])
    name = random.choice(FRAME_NAMES) if tag in ("div", "section", "ul") else _name(random, FRAME_NAMES)
    if len(name) > 4 and random.random() < 0.3:
        name += random.choice(["-list", "Box", "_1", "bereich", "s"])
    item = random.choice(["<li><a href='/x'>{}</a></li>", "<p>{}</p>", "<div>{}</div>", "{}"])
    inner = "".join(item.format(say(1, 40 if item != "<li><a href='/x'>{}</a></li>" else 5)) for _ in range(random.integers(1, 7)))
    return f'<{tag} {_SET_IN} {random.choice(["class", "id"])}="{name}">{inner}</{tag}>'


def _other_blocks(body: str, random: np.random.Generator) -> str:
    """The article with some of its paragraphs as code, quotes, lists, tables, a word or two, or plain elements."""
    forms = ["<pre>{code}</pre>", "<pre><code>{code}</code></pre>", "<blockquote><p>{text}</p></blockquote>", "<ul><li>{text}</li></ul>", "<table>{cells}{cells}</table>", "<figure><figcaption>{text}</figcaption></figure>", "<p>{short}</p>", "<p>{short}</p>"]
    plain = random.random() < 0.3

    def change(m: re.Match) -> str:
        if plain:
            return f"<div>{m[1]}</div>"
        if random.random() > 0.2:
            return m[0]
        words = re.sub(r"<[^>]*>", " ", m[1]).split()[: random.integers(1, 9)]
        cells = "".join(f"<td>{w}</td>" for w in words)
        return random.choice(forms).format(text=m[1], code=re.sub(r"[.,]", ";", m[1]), cells=f"<tr>{cells}</tr>", short=" ".join(words[:2]))

    return _PARAGRAPH.sub(change, body)


def _article(source: str) -> re.Match | None:
    """The tag that opens the marked article; one inside a script or comment doesn't count."""
    return next((t for t in _TOKEN.finditer(source) if not t[2] and (t[3] or "").lower() in ("article", "main")), None)


def _dress(source: str, opened: re.Match, random: np.random.Generator, words: np.ndarray, as_it_is: bool) -> tuple[str, int, int]:
    """The page as it is, or with other mark-up around its article, which ``opened`` begins; and where the article lies in it."""
    closed = re.search(rf"</{opened[3]}\s*>", source[opened.end() :], re.I)
    end = opened.end() + closed.start() if closed else len(source)
    if as_it_is:
        return source, opened.start(), end
    before, body, after = source[: opened.start()], source[opened.end() : end], source[end + (len(closed[0]) if closed else 0) :]
    tag = random.choice(["article", "main", "div", "section", "div"])
    name = random.choice(["", _name(random, TEXT_NAMES)])
    body = _other_blocks(body, random)
    extra = lambda most: "".join(_frame(random, words) for _ in range(random.integers(0, most)))
    for frame in ("nav", "footer", "header", "aside"):
        if random.random() < 0.5:
            named = random.choice([f'<div class="{frame}">', "<div>"]) if frame == "nav" else f'<div class="{frame}">'
            before, after = (re.sub(rf"<(/?){frame}\b", r"<\1div", part, flags=re.I).replace("<div>", named, 1) for part in (before, after))
    if random.random() < 0.2:  # no element around the article, and some of its paragraphs, or short notes beside it, in none either
        share = random.choice([0, 0.5, 1])
        body = re.sub(r"<p\b[^>]*>", lambda m: "<br>" if random.random() < share else m[0], body, flags=re.I)
        note = lambda: f'<hr>{" ".join(random.choice(words, random.integers(1, 9)))}' if random.random() < 0.2 else ""
        before, body, after = f"{before}{extra(3)}{note()}", f"<hr>{extra(2)}{body}{extra(3)}", f"<hr>{note()}{extra(3)}{after}"
    else:
        wrap = random.random() < 0.4
        before, after = f'{before}{extra(3)}{"<div>" * wrap}', f'{extra(2)}{"</div>" * wrap}{extra(3)}{after}'
        body = f'<{tag} class="{name}">{extra(2)}{body}{extra(3)}</{tag}>'
    return before + body + after, len(before), len(before) + len(body)


def fit_extractor(pages: DataFrame) -> Extractor | None:
    """Learn from at most 300 pages that mark their article, each taken whole; None if there are none."""
    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)\b[^>]*>") & (F.length("html") <= LONGEST_TRAINING_PAGE))
    # Keys are sampled first: sorting whole pages would send some of every task to the driver.
    marked = marked.select(F.xxhash64("html").alias("key"), "html")
    keys = [r[0] for r in marked.select("key").distinct().orderBy("key").limit(TRAINING_PAGES).collect()]
    sampled = [r[1] for r in sorted(marked.where(F.col("key").isin(keys)).groupBy("key").agg(F.min("html")).collect())]
    articles = [(source, opened) for source in sampled if (opened := _article(source))]
    if not articles:
        return None
    random, dresses, labels = np.random.default_rng(1), [], []
    words = np.array([w for s, _ in articles[:50] for w in re.sub(r"<[^>]*>", " ", s).split()[:400]] or ["text"])
    for source, opened in articles:
        for k in range(DRESSES + 1):
            dressed, start, end = _dress(source, opened, random, words, k == 0)
            page = Page(dressed)
            dresses.append(page)
            labels.append(page.labels(start, end))
    weights = name_weights(dresses, labels)
    rows, belongs = np.concatenate([page.features(weights)[1:] for page in dresses]), np.concatenate([label[1:] for label in labels])
    with_text = rows[:, 0] > 0
    return Extractor(weights, fit_trees(rows[with_text], belongs[with_text]))


def extract_text(pages: DataFrame, model: Extractor | None) -> DataFrame:
    """Return (page_id, url, text) with the main text of every row of ``pages`` (page_id, url, html).

    Blocks are joined by line feeds; white space inside a block becomes one
    space. Null or empty html gives an empty text. Without a model, all text
    outside scripts and the like is kept. Further columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for at in range(0, len(pdf), 200):
                part = pdf.iloc[at : at + 200]
                read = [Page(source or "") for source in part["html"]]
                if shared.value is None:
                    texts = [p.text([True] * len(p.tag)) for p in read]
                else:
                    features = [p.features(shared.value.weights) for p in read]
                    likely = np.split(shared.value.probability(np.concatenate(features)), np.cumsum([len(f) for f in features])[:-1])
                    texts = [p.text(p.choose(x)) for p, x in zip(read, likely, strict=True)]
                yield pd.DataFrame({"page_id": part["page_id"].to_numpy(), "url": part["url"].to_numpy(), "text": texts})

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInPandas(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of the whole pages table."""
    pages = read_table(spark, tables_dir, "pages")
    return extract_text(pages, fit_extractor(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
