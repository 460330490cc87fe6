"""Main text of web pages: a linear-chain conditional random field over their text blocks."""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulo.llm.textarrays import mix
from tabulo.session import ship_package

FIT_PAGES = 150
STEPS = 80

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|select|textarea|button|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup "
                    "time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
           "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
_SPACES = re.compile(r"\s+")

# Wrappers that sites put around the main text and around everything else; training pages use them in turn.
_MAIN = ("<article>", "<main>", '<div class="content">', '<div id="content">', '<div class="post-body">', '<div class="entry-content">',
         '<section class="story">', '<div class="article-text">', '<main role="main">', '<div id="main">')
_OTHER = ("<nav>", '<div class="menu">', '<ul class="navigation">', "<header>", '<div id="header">', "<footer>", '<div class="footer">', "<aside>",
          '<div class="sidebar">', '<div id="sidebar">', '<div class="ad">', '<div class="advert">', '<div class="ads banner">', '<div class="promo">',
          '<div class="cookie-notice">', '<div class="notice">', '<div id="cookie-banner">', '<div class="newsletter">', "<form>", '<div class="related">',
          '<div class="share">', '<div class="breadcrumbs">', '<section class="comments">', '<div id="comments">', '<div class="comment">',
          '<ol class="comment-list">', '<div class="reader-comments">')


@dataclass(frozen=True)
class Block:
    """A run of text between block-level tags, with the features of its place and text."""

    text: str
    features: tuple[str, ...]
    main: bool


@dataclass(frozen=True)
class BlockModel:
    """Weights per feature (not main, main), and of passing from one label to the next."""

    weights: dict[str, tuple[float, float]]
    moves: tuple[tuple[float, float], tuple[float, float]]


def blocks(page: str) -> list[Block]:
    """Cut a page into text blocks; markup, scripts, styles, comments and form controls hold no text."""
    found, open_tags, parts, linked, at, in_link = [], [], [], 0, 0, 0

    def close() -> None:
        nonlocal linked
        text = _SPACES.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            found.append((text, tuple(open_tags), linked))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    for tag in _MARKUP.finditer(page):
        add(page[at:tag.start()])
        at = tag.end()
        if tag[3] is None:
            continue
        name, closing = tag[3].lower(), tag[2] == "/"
        if name == "a":
            in_link = 0 if closing else 1
        if name in _INLINE:
            if name in ("br", "img", "input"):
                parts.append(" ")
            continue
        close()
        if closing:
            level = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            del open_tags[len(open_tags) if level is None else level:]
        elif name not in _VOID:
            while open_tags and open_tags[-1][0] in _CLOSES.get(name, {"p"}):
                open_tags.pop()
            names = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _NAMES.finditer(tag[4])} if "=" in tag[4] else {}
            open_tags.append((name, tuple(w for key in ("class", "id", "role") for w in re.split(r"[^a-z]+", names.get(key, "")) if w),
                              "data-main" in tag[4] if "data-" in tag[4] else None))
    add(page[at:])
    close()
    return [_block(*parts, i, len(found)) for i, parts in enumerate(found)]


def _block(text: str, tags: tuple, linked: int, place: int, count: int) -> Block:
    features = {"any"}
    for name, words, _ in tags[:-1]:
        features.add(f"in:{name}")
        features.update(f"named:{word}" for word in words)
    if tags:
        features.add(f"tag:{tags[-1][0]}")
        features.add(f"in:{tags[-1][0]}")
        features.update(f"named:{word}" for word in tags[-1][1])
    features.add(f"length:{min(8, len(text).bit_length())}")
    features.add(f"links:{min(3, 4 * linked // max(1, len(text)))}")
    features.add(f"sentence:{text[-1] in '.!?'}")
    return Block(text, tuple(sorted(features)), next((main for _, _, main in reversed(tags) if main is not None), False))


def main_text(page: str | None, model: BlockModel) -> str:
    """The main blocks of a page by the best label path (Viterbi), joined by blank lines."""
    found = blocks(page or "")
    score, steps = (0.0, 0.0), []
    for i, block in enumerate(found):
        known = [model.weights[f] for f in block.features if f in model.weights]
        own = (sum(w[0] for w in known), sum(w[1] for w in known))
        moves = model.moves if i else ((0.0, 0.0), (0.0, 0.0))
        came = tuple(int(score[1] + moves[1][label] > score[0] + moves[0][label]) for label in (0, 1))
        steps.append(came)
        score = tuple(score[came[label]] + moves[came[label]][label] + own[label] for label in (0, 1))
    label, kept = int(score[1] > score[0]), []
    for block, came in zip(reversed(found), reversed(steps), strict=True):
        if label:
            kept.append(block.text)
        label = came[label]
    return "\n\n".join(reversed(kept))


def fit_block_model(pages: list[str], steps: int = STEPS) -> BlockModel:
    """Fit the field by gradient ascent on the likelihood of labelled pages.

    Elements with the attribute ``data-main`` hold main text, but for elements inside that have ``data-rest``.
    """
    sequences = [s for s in map(blocks, pages) if s]
    if not sequences:
        return BlockModel({}, ((0.0, 0.0), (0.0, 0.0)))
    names = {f: i for i, f in enumerate(sorted({f for s in sequences for b in s for f in b.features}))}
    longest = max(map(len, sequences))
    cells = np.array([(i * longest + t, names[f]) for i, s in enumerate(sequences) for t, b in enumerate(s) for f in b.features])
    truth = np.zeros((len(sequences), longest), dtype=int)
    real = np.zeros((len(sequences), longest), dtype=bool)
    for i, s in enumerate(sequences):
        truth[i, :len(s)], real[i, :len(s)] = [b.main for b in s], True
    weights, moves = np.zeros((len(names), 2)), np.zeros((2, 2))
    seen = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    one_hot = np.eye(2)[truth] * real[..., None]
    pairs = real[:, 1:, None, None] * one_hot[:, :-1, :, None] * one_hot[:, 1:, None, :]
    for _ in range(steps):
        own = np.stack([np.bincount(cells[:, 0], weights=weights[cells[:, 1], k], minlength=truth.size) for k in (0, 1)], axis=1).reshape(*truth.shape, 2)
        single, double = _marginals(own, moves, real)
        gap = (one_hot - single).reshape(-1, 2)
        slopes = (np.stack([np.bincount(cells[:, 1], weights=gap[cells[:, 0], k], minlength=len(names)) for k in (0, 1)], axis=1) - 0.05 * weights,
                  (pairs - double).sum(axis=(0, 1)) - 0.05 * moves)
        for value, slope, total in zip((weights, moves), slopes, seen, strict=True):
            total += slope * slope
            value += 0.5 * slope / np.sqrt(total)
    return BlockModel({f: tuple(weights[i]) for f, i in names.items()}, tuple(map(tuple, moves)))


def _marginals(own: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of labels and of neighbouring labels, by the forward and backward sums."""
    forward, backward = own.copy(), np.zeros_like(own)
    for t in range(1, own.shape[1]):
        forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1)
    for t in range(own.shape[1] - 2, -1, -1):
        ahead = np.logaddexp.reduce(moves + (own[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
        backward[:, t] = np.where(real[:, t + 1, None], ahead, 0.0)
    joint = forward + backward
    total = np.logaddexp.reduce(joint, axis=2, keepdims=True)
    double = np.exp(forward[:, :-1, :, None] + moves + (own + backward)[:, 1:, None, :] - total[:, 1:, :, None])
    return np.exp(joint - total) * real[..., None], double * real[:, 1:, None, None]


def training_pages(pages: list[str]) -> list[str]:
    """Labelled pages made from pages that mark their main text as ``article`` or ``main``.

    Each page is used as it is, and once more with its blocks in other wrappers: main text and the rest keep
    their words but not their tags, and text of the next page stands in for readers' comments. So
    the model learns wrappers that the given pages lack, and to weigh the text itself.
    """
    labelled = [re.sub(r"<(article|main)\b", r"<\1 data-main", page, flags=re.I) for page in pages]
    parts = [([b for b in found if b.main], [b for b in found if not b.main]) for found in map(blocks, labelled)]
    choice = iter(mix(np.arange(1, 64 * len(pages) + 64, dtype=np.uint64)).tolist())

    def wrap(opening: str, texts: list[Block], tag: str = "p") -> str:
        return f"{opening}{''.join(f'<{tag}>{html.escape(b.text)}</{tag}>' for b in texts)}</{opening[1:].split()[0].rstrip('>')}>"
    for i, (main, rest) in enumerate(parts):
        if not main:
            continue
        around = []
        for _ in range(8):
            opening = _OTHER[next(choice) % len(_OTHER)]
            prose = "comment" in opening or next(choice) % 3 == 0
            start = next(choice) % 7
            texts = (parts[(i + 1) % len(parts)][0] if prose else rest)[start:start + 3] or rest[:2]
            around.append(wrap(opening, texts, ("p", "li", "div", "span")[next(choice) % 4]))
        opening = _MAIN[next(choice) % len(_MAIN)].replace(">", " data-main>")
        heading = f"<h1>{html.escape(main[0].text)}</h1>"
        inside = wrap(_OTHER[next(choice) % len(_OTHER)].replace(">", " data-rest>"), rest[-1:])
        half = 1 + next(choice) % len(main)
        body = wrap(opening, main[1:half]).replace(">", f">{heading}", 1)
        end = body.rindex("</")
        body = body[:end] + inside + "".join(f"<p>{html.escape(b.text)}</p>" for b in main[half:]) + body[end:]
        labelled.append("<html><body>" + "".join(around[:4]) + body + "".join(around[4:]) + "</body></html>")
    return labelled


def extract_text(pages: DataFrame, model: BlockModel) -> DataFrame:
    """Add ``text``, the main text of the column ``html``, to ``pages``; a column ``text`` in ``pages`` is replaced.

    White space within a block becomes one blank, blocks are joined by two line feeds, and character references
    are decoded. NULL and empty pages, and pages without main text, give an empty text.
    """
    ship_package(pages.sparkSession)
    extract = F.pandas_udf(_extractor(model), "string")
    return pages.drop("text").withColumn("text", extract("html"))


def _extractor(model: BlockModel) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, model) for page in batch], dtype=object)
    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return extract


def fitted_on(pages: DataFrame, fit_pages: int = FIT_PAGES) -> BlockModel:
    """A model fitted on the ``fit_pages`` different pages with the smallest hash that mark their main text.

    Only hashes are ordered; the chosen pages are then read by hash, so no more than these reach the Spark driver. Pages of over 20,000 characters teach nothing more, so they are taken only where shorter ones run out. Raises
    ``ValueError`` if there are pages, but none marks its main text.
    """
    marked = pages.select("html", F.xxhash64("html").alias("hash")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    chosen = marked.select((F.length("html") > 20_000).alias("long"), "hash").distinct().orderBy("long", "hash").limit(fit_pages)
    hashes = [r["hash"] for r in chosen.collect()]
    sample = [r["html"] for r in marked.where(F.col("hash").isin(hashes)).groupBy("hash").agg(F.first("html").alias("html")).orderBy("hash").collect()]
    labelled = training_pages(sample)
    if len(labelled) == len(sample) and not pages.isEmpty():  # every page with main text adds one
        raise ValueError("no page marks its main text as <article> or <main>, so there is nothing to learn from")
    return fit_block_model(labelled)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, fitted_on(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
