"""Main text of web pages through a conditional random field over their leaf blocks.

A page is cut into leaf blocks: runs of text between the tags of block elements. Each block has features
from its ancestors' tags and names and from its text. A linear-chain conditional random field, trained on
labelled pages, labels all blocks of a page together by Viterbi's method; the text of those labelled as
article is the page's text.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightops.llm.common import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:"[^"]*"|'[^']*'|[^>"']|["'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements within a line of text, and those without text of their own for readers.
INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
HIDDEN = frozenset("head script style noscript template textarea select svg math iframe object title button".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def leaf_blocks(html: str) -> Iterator[tuple[str, list[str]]]:
    """Text and features of each leaf block in page order.

    Missing end tags end with their parent; a cut-off tag or comment runs to the end of the page.
    """
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = at = links = 0

    def finish() -> Iterator[tuple[str, list[str]]]:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                yield text, _features(text, open_tags, linked / len(text))
            parts.clear()
        linked = 0

    while at < len(html):
        start = html.find("<", at)
        match = TAG.match(html, start) if start >= 0 else None
        if start >= 0 and not match:  # a bare "<" is text
            match_end, text_end = start + 1, start + 1
        else:
            match_end, text_end = (match.end(), start) if match else (len(html), len(html))
        if text_end > at:
            parts.append(html[at:text_end])
            linked += (text_end - at) * (links > 0)
        at = match_end
        if not match or not match[2]:
            continue
        tag, closing = match[2].lower(), bool(match[1])
        if tag in HIDDEN and not closing and not match[3].endswith("/"):
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)" + (r"|(?=<body\b)" if tag == "head" else ""), re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            parts.append(" ")
        elif tag not in INLINE:
            yield from finish()
            if closing:
                depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
                if depth is not None:
                    del open_tags[depth:]
            elif tag not in VOID:
                if open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] == tag == "li"):
                    open_tags.pop()
                names = " ".join(NAMES.findall(match[3])) if match[3] else ""
                open_tags.append((tag, tuple(dict.fromkeys(w.lower() for w in WORDS.findall(names)))))
    yield from finish()


def _features(text: str, open_tags: list[tuple[str, tuple[str, ...]]], linked: float) -> list[str]:
    found = {"any", f"own {open_tags[-1][0] if open_tags else ''}", f"links {round(3 * min(1, linked))}", f"size {min(6, len(text).bit_length() // 2)}"}
    found.add("sentence" if text[-1] in ".!?…\"'»”" else "no end")
    if "©" in text[:40]:
        found.add("copyright")
    for tag, names in open_tags:
        found.add("in " + tag)
        found.update(part for n in names for part in ("name " + n, "name " + n[:5]))
    return sorted(found)


class ChainField:
    """A linear-chain conditional random field with two labels; 1 is article text."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}  # in favour of label 1
        self.steps = [[0.0, 0.0], [0.0, 0.0]]

    def scores(self, blocks: list[list[str]]) -> list[float]:
        get = self.weights.get
        return [sum([get(f, 0.0) for f in features]) for features in blocks]

    def label(self, blocks: list[list[str]]) -> list[int]:
        """The likeliest labels of all blocks together."""
        if not blocks:
            return []
        (aa, ab), (ba, bb) = self.steps
        back, no, yes = [], 0.0, 0.0
        for n, s in enumerate(self.scores(blocks)):
            if n:
                to_no, to_yes = (no + aa, yes + ba), (no + ab, yes + bb)
                back.append((to_no[1] > to_no[0], to_yes[1] > to_yes[0]))
                no, yes = max(to_no), max(to_yes)
            yes += s
        labels = [int(yes > no)]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]

    def train(self, pages: list[tuple[list[list[str]], list[int]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> None:
        """Climb the log likelihood of the labels page by page, with expectations from forward and backward sums."""
        both = lambda x, y: max(x, y) + math.log1p(math.exp(-abs(x - y)))
        for turn in range(rounds):
            step = rate / (1 + turn / 3)
            for blocks, labels in pages:
                scores = [(0.0, s) for s in self.scores(blocks)]
                ahead = [scores[0]]
                for s in scores[1:]:
                    ahead.append(tuple(s[y] + both(ahead[-1][0] + self.steps[0][y], ahead[-1][1] + self.steps[1][y]) for y in (0, 1)))
                behind = [(0.0, 0.0)]
                for s in reversed(scores[1:]):
                    behind.append(tuple(both(self.steps[x][0] + s[0] + behind[-1][0], self.steps[x][1] + s[1] + behind[-1][1]) for x in (0, 1)))
                behind.reverse()
                total = both(*ahead[-1])
                for n, (features, label) in enumerate(zip(blocks, labels)):
                    off = step * (label - math.exp(ahead[n][1] + behind[n][1] - total))
                    for f in features:
                        self.weights[f] = self.weights.get(f, 0.0) * (1 - step * decay) + off
                for n in range(1, len(blocks)):
                    for x in (0, 1):
                        for y in (0, 1):
                            share = math.exp(ahead[n - 1][x] + self.steps[x][y] + scores[n][y] + behind[n][y] - total)
                            self.steps[x][y] += step * ((labels[n - 1] == x and labels[n] == y) - share)


# Names that sites give to the containers of an article and to what surrounds it.
ARTICLE_NAMES = "article content post entry story body text main article-body post-content entry-content story-text".split()
OTHER_NAMES = (
    "ad ads advert advertisement banner sponsored promo promotion cookie consent notice alert newsletter subscribe sidebar "
    "related recommended widget share social menu navigation nav navbar breadcrumb breadcrumbs header topbar masthead footer "
    "bottom copyright legal login search form comments comment comment-list replies discussion disqus pagination tags author-box popup modal"
).split()


def labelled_pages(count: int = 400, seed: int = 5) -> Iterator[tuple[str, list[int]]]:
    """Made-up pages in many layouts, with the label of each leaf block in order."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("aeinorstlmdu", k=draw.randint(2, 9)))
    line = lambda low, high: " ".join(word() for _ in range(draw.randint(low, high)))
    sentence = lambda: line(3, 40).capitalize() + draw.choice("...!?")

    def other(labels: list[int]) -> str:
        """A part of the page that is no article."""
        tag = draw.choice(["nav", "header", "footer", "aside", "form", "div", "div", "div", "section", "ul"])
        name = f' {draw.choice(["class", "class", "id"])}="{draw.choice(OTHER_NAMES)}"' if tag in ("div", "section", "ul") or draw.random() < 0.3 else ""
        kind, n = draw.random(), draw.randint(1, 6)
        if tag == "ul" or kind < 0.4:
            inner = "".join(f'<li><a href="/x">{line(1, 3)}</a></li>' for _ in range(n))
            inner = inner if tag == "ul" else f"<ul>{inner}</ul>"
        elif kind < 0.7:
            inner, n = draw.choice([sentence, lambda: "&copy; " + line(1, 6)])(), 1
        else:
            inner = "".join(f"<{t}>{sentence()}</{t}>" for t in draw.choices(["p", "div", "h3"], k=n))
        labels += [0] * n
        return f"<{tag}{name}>{inner}</{tag}>"

    for _ in range(count):
        labels: list[int] = []
        html = "<html><head><title>x</title></head><body>" + "".join(other(labels) for _ in range(draw.randint(0, 4)))
        tag = draw.choice(["article", "article", "main", "div", "section"])
        html += f"<{tag}>" if tag in ("article", "main") and draw.random() < 0.6 else f'<{tag} class="{draw.choice(ARTICLE_NAMES)}">'
        if draw.random() < 0.8:
            html, labels = html + f"<h1>{line(2, 12)}</h1>", [*labels, 1]
        for _ in range(draw.randint(1, 12)):
            kind = draw.random()
            if kind < 0.1:
                html += other(labels)
            elif kind < 0.2:
                n = draw.randint(2, 5)
                html, labels = html + "<ul>" + "".join(f"<li>{line(2, 15)}</li>" for _ in range(n)) + "</ul>", labels + [1] * n
            else:
                t = draw.choice(["p", "p", "p", "p", "p", "h2", "blockquote", "pre", "td", "figcaption"])
                text = line(1, 8) if t == "h2" else " ".join(sentence() for _ in range(draw.randint(1, 5)))
                html, labels = html + f"<{t}>{text}</{t}>", [*labels, 1]
        html += f"</{tag}>" + "".join(other(labels) for _ in range(draw.randint(0, 4))) + "</body></html>"
        yield html, labels


@lru_cache(maxsize=1)
def trained_field() -> ChainField:
    field = ChainField()
    field.train([([f for _, f in leaf_blocks(html)], labels) for html, labels in labelled_pages()])
    return field


def main_text(html: str | None, field: ChainField) -> str:
    blocks = list(leaf_blocks(html or ""))
    return "\n".join(text for (text, _), label in zip(blocks, field.label([f for _, f in blocks])) if label)


def extract_text(pages: DataFrame, field: ChainField | None = None, html: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the article's text in column ``into``, which is replaced if it exists.

    Character references are decoded, white space in a block becomes one space, and blocks are joined by
    line feeds. Null and empty pages and pages without an article give an empty text.
    """
    field = field or trained_field()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, field) for page in batch], dtype=object)

    return pages.withColumn(into, extract(F.col(html)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
