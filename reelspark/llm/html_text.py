"""Main text of web pages by a linear-chain conditional random field.

A page becomes the sequence of its leaf blocks: runs of text between
block-level tags.  Each block is described by its ancestors' tags and class
names and by its own text; the field weighs these features together with the
label of the block before, and Viterbi decoding picks the likeliest sequence of
article and boilerplate blocks.

Class names only say what a part looks like.  One that speaks of page furniture
counts for nothing on a part that holds the article, on one that is also named
as text, or if it would leave the page without any other text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelspark.llm.common import hash_share, map_batches, utf8

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section select summary "
    "table tbody td textarea tfoot th thead title tr ul button noscript iframe svg template object".split()
)
HIDDEN = frozenset("script style title head noscript template iframe svg textarea select option button object".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLE = frozenset("article main".split())
FURNITURE = frozenset("nav header footer aside form menu dialog fieldset search".split())
SEALED = frozenset("nav footer aside menu dialog".split())
# Words in class names, ids and roles that mark page furniture, and the article.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent discussion disqus footer form "
    "gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup privacy promo promoted "
    "related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget contentinfo complementary".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story body text".split())
COMMENT_WORDS = frozenset("comment comments discussion disqus replies reply respond".split())
# A name with one of these tells how the part is laid out, as in has-sidebar or comments-open.
LAYOUT_WORDS = frozenset("has with no without open closed off enabled disabled".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
_ENDS_SENTENCE = (".", "!", "?", "…", ":", '"', "”", "»")

FEATURES = (
    "always near_article near_furniture in_furniture outside_article article_words heading paragraph list_item linked short long "
    "sentence commas copyright"
).split()
MARKUP, TEXT = slice(1, 6), slice(6, None)
NEAR_ARTICLE, NEAR_FURNITURE, IN_FURNITURE, OUTSIDE = range(1, 5)


def named_kind(names: str) -> str:
    """What class names, ids and roles call a part: comments, furniture, named (as text) or nothing."""
    words = set(_WORD.findall(names))
    if not FURNITURE_WORDS & words:
        return "named" if ARTICLE_WORDS & words else ""
    each = [w for w in (set(_WORD.findall(name)) for name in names.split()) if not LAYOUT_WORDS & w]
    if any(COMMENT_WORDS & w for w in each):
        return "comments"
    if any(ARTICLE_WORDS & w and not FURNITURE_WORDS & w for w in each):
        return "named"
    return "furniture" if any(FURNITURE_WORDS & w for w in each) else ""


class Part:
    """An open block-level element and the kind of part that it opens."""

    __slots__ = ("tag", "kind", "by_name", "sealed", "title")

    def __init__(self, tag: str, kind: str, by_name: bool = False, sealed: bool = False, title: bool = False):
        self.tag, self.kind = tag, kind
        self.by_name = by_name  # only its names make it furniture
        self.sealed = sealed  # articles within are comments or teasers
        self.title = title  # header of an article, whose headings belong to the article


class Blocks(HTMLParser):
    """Collects the leaf blocks of a page in page order: text, enclosing parts, length of linked text."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[Part] = []
        self.blocks: list[tuple[str, list[Part], int]] = []
        self.pieces: list[str] = []
        self.linked = self.in_link = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.pieces.append(" ")
        self.in_link = 1 if tag == "a" else self.in_link
        if tag not in BLOCKS:
            return
        self._end_block()
        if self.open and self.open[-1].tag in ("p", "head") and tag not in HIDDEN:
            self.open.pop()
        elif self.open and tag in ("li", "option", "tr", "td", "th", "dt", "dd") and self.open[-1].tag == tag:
            self.open.pop()
        if tag not in VOID:
            self.open.append(self._part(tag, attrs))

    def _part(self, tag: str, attrs: list) -> Part:
        names = "" if tag in ("html", "body") else " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        kind = named_kind(names) if names else ""
        if kind == "comments" or tag in SEALED:
            return Part(tag, "furniture", sealed=True)
        if tag in FURNITURE:
            around = next((p.kind for p in reversed(self.open) if p.kind in ("article", "furniture")), "")
            return Part(tag, "furniture", title=tag == "header" and around == "article")
        if tag not in ARTICLE or kind == "furniture":
            return Part(tag, kind, by_name=kind == "furniture")
        if any(p.sealed for p in self.open):
            return Part(tag, "furniture")
        for part in self.open:
            if part.by_name:
                part.kind, part.by_name = "", False  # it holds the article, so its names tell of the layout
        return Part(tag, "article")

    def handle_endtag(self, tag: str) -> None:
        self.in_link = 0 if tag == "a" else self.in_link
        if tag in BLOCKS:
            self._end_block()
            for k in range(len(self.open) - 1, -1, -1):
                if self.open[k].tag == tag:
                    del self.open[k:]
                    break

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)
        if self.in_link:
            self.linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()
        free = [parts for _, parts, _ in self.blocks if not any(p.kind == "furniture" and not p.by_name for p in parts)]
        if free and all(any(p.by_name for p in parts) for parts in free):
            for part in {id(p): p for parts in free for p in parts if p.by_name}.values():
                part.kind, part.by_name = "", False  # without them the page would have no text

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self.pieces)).strip()
        linked, self.pieces, self.linked = self.linked, [], 0
        if text and not any(p.tag in HIDDEN for p in self.open):
            self.blocks.append((text, self.open[:], linked))


def _features(text: str, parts: list[Part], linked: int) -> list[float]:
    heading = bool(parts) and parts[-1].tag in HEADINGS
    kinds = [p.kind for p in parts if p.kind and not (heading and p.title)]
    near = next((k for k in reversed(kinds) if k != "named"), "")
    return [
        1.0, near == "article", near == "furniture", "furniture" in kinds, "article" not in kinds, "named" in kinds,
        heading, bool(parts) and parts[-1].tag == "p", any(p.tag == "li" for p in parts), linked > len(text) / 2,
        len(text) < 40, len(text) > 200, text.endswith(_ENDS_SENTENCE), text.count(",") > 2, "©" in text,
    ]


def blocks(html: str) -> tuple[list[str], np.ndarray]:
    """Texts and raw feature rows of a page's leaf blocks."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    x = [_features(*block) for block in parser.blocks]
    return [t for t, _, _ in parser.blocks], np.array(x, float).reshape(-1, len(FEATURES))


def describe(x: np.ndarray, markup: bool = True) -> np.ndarray:
    """Features as the field sees them: blocks in a named part of the page are
    judged by that part, other blocks by their own text and leaf tag.  Without
    ``markup`` all blocks are judged by the latter."""
    x = x.copy()
    if not markup:
        x[:, MARKUP] = 0
        return x
    if x[:, OUTSIDE].all():
        x[:, OUTSIDE] = 0  # the page names no article
    x[x[:, NEAR_ARTICLE] + x[:, NEAR_FURNITURE] > 0, TEXT] = 0
    return x


class BlockField:
    """Two-label linear-chain conditional random field: label 1 is article text."""

    def __init__(self, state: np.ndarray, move: np.ndarray):
        self.state, self.move = state, move  # features x 2, label before x label

    @classmethod
    def fit(cls, pages: list[tuple[np.ndarray, np.ndarray]], penalty: float = 1e-3, rounds: int = 300, rate: float = 0.3) -> BlockField:
        """Maximise the likelihood of the labelled pages by gradient ascent with
        per-weight rates; forward and backward sums run over all pages at once."""
        n, longest = len(pages), max(len(y) for _, y in pages)
        x = np.zeros((n, longest, len(FEATURES)))
        goal, live = np.zeros((n, longest, 2)), np.zeros((n, longest, 1))
        for i, (f, y) in enumerate(pages):
            x[i, : len(y)], live[i, : len(y)] = f, 1
            goal[i, np.arange(len(y)), y.astype(int)] = 1
        pairs = np.einsum("nta,ntb->ab", goal[:, :-1], goal[:, 1:])
        state, move = np.zeros((len(FEATURES), 2)), np.zeros((2, 2))
        seen_state, seen_move = np.full_like(state, 1e-8), np.full_like(move, 1e-8)
        for _ in range(rounds):
            score = np.exp(np.clip(x @ state, -30, 30))
            step = np.exp(move)
            ahead, back = np.zeros_like(score), np.ones_like(score)
            ahead[:, 0] = score[:, 0] / score[:, 0].sum(axis=1, keepdims=True)
            for t in range(1, longest):
                now = (ahead[:, t - 1] @ step) * score[:, t]
                ahead[:, t] = np.where(live[:, t] > 0, now / np.maximum(now.sum(axis=1, keepdims=True), 1e-300), 0)
            for t in range(longest - 2, -1, -1):
                now = (score[:, t + 1] * back[:, t + 1]) @ step.T
                back[:, t] = np.where(live[:, t + 1] > 0, now / now.sum(axis=1, keepdims=True), 1)
            each = ahead * back * live
            each /= np.maximum(each.sum(axis=2, keepdims=True), 1e-300)
            both = ahead[:, :-1, :, None] * step * (score * back * live)[:, 1:, None, :]
            both /= np.maximum(both.sum(axis=(2, 3), keepdims=True), 1e-300)
            up_state = np.einsum("ntf,ntl->fl", x, (goal - each) * live) / n - penalty * state
            up_move = (pairs - both.sum(axis=(0, 1))) / n - penalty * move
            seen_state += up_state**2
            seen_move += up_move**2
            state = state + rate * up_state / np.sqrt(seen_state)
            move = move + rate * up_move / np.sqrt(seen_move)
        return cls(state, move)

    def decode(self, x: np.ndarray) -> np.ndarray:
        """Viterbi: the likeliest label of every block."""
        if not len(x):
            return np.zeros(0, bool)
        score = (x @ self.state).tolist()
        (aa, ab), (ba, bb) = self.move.tolist()
        a, b, came = score[0][0], score[0][1], []
        for sa, sb in score[1:]:
            came.append((a + aa < b + ba, a + ab < b + bb))
            a, b = max(a + aa, b + ba) + sa, max(a + ab, b + bb) + sb
        labels = [b > a]
        for step in reversed(came):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1], bool)


def label_by_markup(x: np.ndarray) -> np.ndarray | None:
    """Labels of a page whose markup names its article: a block belongs to the
    article if no part that is named furniture encloses it within.  None if the
    page has no such element, so it can't serve as an example."""
    return None if x[:, OUTSIDE].all() else x[:, NEAR_ARTICLE] > 0


def train(pages: DataFrame, max_pages: int = 400, max_chars: int = 100_000) -> BlockField:
    """Fit on labelled pages: those of ``pages`` that mark their article up.

    Reads about ``max_pages`` of them, chosen by hash, of at most ``max_chars``
    characters.  Every page is learned twice, the second time with its markup
    features hidden, so that text features carry pages without such markup.
    Three built-in pages, repeated, cover parts that the sample may lack.
    """
    fit_for = pages.where(F.length("html").between(1, max_chars) & F.lower("html").rlike("<(article|main)[ >]"))
    share = min(1.0, max_pages / max(fit_for.count(), 1))
    sample = [r["html"] for r in fit_for.where(hash_share(share, "page_id", "html")).select("html").orderBy(F.xxhash64("html")).collect()]
    examples = []
    for html in [*EXAMPLES * 10, *sample]:
        x = blocks(html)[1]
        y = label_by_markup(x) if len(x) else None
        if y is not None:
            examples += [(describe(x), y), (describe(x, markup=False), y)]
    return BlockField.fit(examples)


# Made-up pages with parts that many sites have.
EXAMPLES = (
    "<body><header><p>Site name</p></header><div class='cookie notice'><p>We use cookies, as all sites do, to serve you.</p></div><main><h1>A headline</h1>"
    "<p>The first paragraph says what happened, where, when and to whom.</p><div class='share'>Share this</div><p>Short.</p>"
    "<aside><p>Related: another story that readers liked, with its first line.</p></aside><p>The last paragraph ends the story.</p>"
    "<div class='comments'><p>I liked this story, thank you for writing it.</p><p>So did I!</p></div></main><footer>© Site name</footer></body>",
    "<body><nav><a href='/'>Home</a></nav><article><h1>Notes</h1><ul><li>First, a point.</li><li>Second</li></ul><form><p>Leave your address for our letter.</p></form>"
    "<blockquote>Somebody said so.</blockquote></article><div class='sidebar'><p>About the author, who lives near the sea.</p></div></body>",
    "<body><article><p>Only an article.</p><table><tr><td>Cell</td><td>Other cell</td></tr></table></article></body>",
)


def extract(pages: DataFrame, field: BlockField) -> DataFrame:
    """page_id, url, text and n_chars of every row.

    Character references are decoded, white space in a block becomes one
    space, and the article's blocks are joined by line feeds.  A null or empty
    page, or one without article text, gives an empty text.  Other columns are
    left out.
    """

    def run(batch: pa.RecordBatch) -> list:
        out = []
        for html in batch["_html"].to_pylist():
            texts, x = blocks(html.decode())
            out.append("\n".join(t for t, keep in zip(texts, field.decode(describe(x))) if keep))
        return [batch["page_id"], batch["url"], out, [len(t) for t in out]]

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", utf8("html").alias("_html"))
    return map_batches(rows, run, "page_id long, url string, text string, n_chars long")
