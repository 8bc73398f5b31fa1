"""Main text of web pages: a linear-chain conditional random field over text blocks.

Each block of a page is main text or not. The field scores blocks by the tags
and names of the elements around them and by their text, and neighbouring
blocks by whether they agree, so a short paragraph between long ones stays. It
is trained on labelled pages and decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import random
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilkit.llm.page_blocks import Block, text_blocks


def block_features(block: Block) -> list[str]:
    """Names of the features that a block has."""
    text = block.text
    links = block.link_chars / len(text)
    return [*block.marks, *("nearest " + mark for mark in block.nearest), f"in <{block.parent}>", f"length {min(9, len(text).bit_length())}",
            "links " + ("none" if links == 0 else "some" if links < 0.5 else "most"),
            "sentence" if text[-1] in ".!?…\"”»" else "no sentence",
            "rights" if text[0] in "©®" or text[:9].lower() == "copyright" else "no rights"]


@dataclass(frozen=True)
class MainTextModel:
    """Score of each feature for main text, of the first block, and of each pair of neighbours."""

    weights: dict[str, float]
    start: float
    pairs: tuple[tuple[float, float], tuple[float, float]]

    def main_blocks(self, blocks: list[Block]) -> list[Block]:
        """The blocks of the best labelling of the whole page."""
        out, main = 0.0, self.start
        came_from = []
        for k, block in enumerate(blocks):
            score = sum(self.weights.get(f, 0.0) for f in block_features(block))
            if k:
                (oo, om), (mo, mm) = self.pairs
                came_from.append((main + mo > out + oo, main + mm >= out + om))
                out, main = max(out + oo, main + mo), max(out + om, main + mm)
            main += score
        label = main > out
        kept = []
        for k in range(len(blocks) - 1, -1, -1):
            if label:
                kept.append(blocks[k])
            if k:
                label = came_from[k - 1][label]
        return kept[::-1]

    def extract(self, html: str | None) -> str:
        """Main text with one line for each block; empty for null."""
        return "\n".join(b.text for b in self.main_blocks(list(text_blocks(html or ""))))


def _labels(blocks: list[Block], text: str) -> list[int]:
    """1 for blocks that are the next line of the main text."""
    lines = iter([*text.split("\n"), None])
    line = next(lines)
    labels = []
    for block in blocks:
        labels.append(int(block.text == line))
        if labels[-1]:
            line = next(lines)
    return labels


def fit_main_text(pages: Iterable[tuple[str, str]], steps: int = 300, ridge: float = 0.0002) -> MainTextModel:
    """Train on pages (html, main text with one line for each block) by gradient ascent on the likelihood."""
    ids: dict[str, int] = {}
    feature, owner, labels, lengths = [], [], [], []
    for html, text in pages:
        blocks = list(text_blocks(html))
        if not blocks:
            continue
        for block in blocks:
            for name in block_features(block):
                feature.append(ids.setdefault(name, len(ids)))
                owner.append(len(labels))
            labels.append(0)
        labels[-len(blocks):] = _labels(blocks, text)
        lengths.append(len(blocks))
    feature, owner, y, lengths = (np.array(x, np.int64) for x in (feature, owner, labels, lengths))
    n, longest = len(lengths), int(lengths.max())
    inside = np.arange(longest) < lengths[:, None]
    truth = np.zeros((n, longest), np.int64)
    truth[inside] = y
    linked = inside[:, 1:]
    seen = np.array([[((truth[:, :-1] == a) & (truth[:, 1:] == b) & linked).sum() for b in (0, 1)] for a in (0, 1)], float)
    theta = np.zeros(len(ids) + 5)  # features, start, four pairs
    speed, size = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        main = np.zeros((n, longest))
        main[inside] = np.bincount(owner, theta[feature], len(y))
        main[:, 0] += theta[-5]
        pairs = theta[-4:].reshape(2, 2)
        score = np.stack([np.zeros_like(main), main], axis=2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + pairs, axis=1) + score[:, t]
        for t in range(longest - 2, -1, -1):
            on = np.logaddexp.reduce(pairs + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(inside[:, t + 1, None], on, 0)
        whole = np.logaddexp.reduce(ahead[:, 0] + behind[:, 0], axis=1)
        is_main = np.exp(ahead[..., 1] + behind[..., 1] - whole[:, None])
        both = np.exp(ahead[:, :-1, :, None] + pairs + (score + behind)[:, 1:, None, :] - whole[:, None, None, None])
        gradient = np.concatenate([
            np.bincount(feature, (y - is_main[inside])[owner], len(ids)),
            [(truth[:, 0] - is_main[:, 0]).sum()], (seen - (both * linked[..., None, None]).sum(axis=(0, 1))).ravel(),
        ]) / n - ridge * theta
        speed, size = 0.9 * speed + 0.1 * gradient, 0.99 * size + 0.01 * gradient**2
        theta += 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    a, b, c, d = theta[-4:].tolist()
    return MainTextModel(dict(zip(ids, theta.tolist())), float(theta[-5]), ((a, b), (c, d)))


# Layouts of made-up pages. Names are those that web pages commonly give to such parts.
_OUTSIDE = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs topbar toolbar pagination tabs links",
    "header": "header masthead branding logo banner site top hero", "footer": "footer copyright legal bottom colophon imprint",
    "aside": "sidebar aside widget related recommended more popular trending teaser rail tags",
    "div": "ad ads advert advertisement sponsored sponsor promo promotion banner cookie consent notice alert gdpr popup modal "
           "overlay newsletter subscribe paywall share social sharing disclaimer warning announcement",
    "form": "form search login signup register contact subscribe newsletter feedback",
    "section": "comments comment replies reply discussion respond disqus thread feedback responses reviews",
}
_MAIN = ("article", "main", "div content", "div article body", "div post entry", "div story", "section content text", "div main",
         "div prose", "div entry content", "div page", "article post", "div", "div wrap", "div container")


def made_pages(n: int = 400, seed: int = 11) -> list[tuple[str, str]]:
    """Made-up pages with their main text, drawn from common layouts."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("aeioubcdlmnrst", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high)))

    def sentence(low: int = 4, high: int = 60) -> str:
        return words(low, high).capitalize() + rng.choice("...!?")

    def outside(tag: str) -> str:
        name = rng.choice(_OUTSIDE[tag].split())
        holder = rng.choice((tag, tag, "div", "section"))
        named = f' {rng.choice(("class", "id"))}="{name}"' if holder != tag or tag == "div" or rng.random() < 0.5 else ""
        inner = {
            "nav": lambda: "<ul>" + "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(rng.randint(1, 7))) + "</ul>",
            "footer": lambda: rng.choice((f"&copy; {sentence(3, 12)}", f"<p>{sentence(3, 20)}</p>", f"<a href='#'>{words(1, 3)}</a>")),
            "form": lambda: f"<label>{words(1, 3)}</label><input><button>{words(1, 2)}</button><p>{sentence(3, 12)}</p>",
            "section": lambda: f"<h3>{words(1, 2)}</h3>" + "".join(
                f'<div><b>{words(1, 2)}</b><p>{sentence(3, 50)}</p></div>' for _ in range(rng.randint(1, 4))),
        }.get(tag, lambda: rng.choice((f"<p>{sentence(3, 40)}</p>", sentence(3, 25), f'<a href="#">{words(2, 8)}</a>',
                                       f"<h4>{words(1, 4)}</h4><ul><li><a href='#'>{words(2, 6)}</a></li></ul>")))()
        return f"<{holder}{named}>{inner}</{holder}>"

    pages = []
    for _ in range(n):
        tag, *names = rng.choice(_MAIN).split()
        text: list[str] = []

        def said(line: str, text: list[str] = text) -> str:
            text.append(line)
            return line

        inner = [f"<h1>{said(words(1, 12))}</h1>" if rng.random() < 0.8 else ""]
        inner[0] = f"<header>{inner[0]}</header>" if inner[0] and rng.random() < 0.1 else inner[0]
        for _ in range(rng.randint(1, 9)):
            kind = rng.random()
            if kind < 0.75:
                inner.append(f"<p>{said(sentence(1, 90) if rng.random() < 0.8 else words(1, 40))}</p>")
            elif kind < 0.8:
                inner.append(f"<h2>{said(words(1, 6))}</h2>")
            elif kind < 0.85:
                inner.append("<ul>" + "".join(f"<li>{said(sentence(2, 20))}</li>" for _ in range(rng.randint(1, 4))) + "</ul>")
            elif kind < 0.88:
                inner.append(f"<blockquote>{said(sentence())}</blockquote>")
            elif kind < 0.91:
                inner.append(f"<table><tr><td>{said(words(1, 3))}</td><td>{said(words(1, 3))}</td></tr></table>")
            else:
                inner.append(outside(rng.choice(("aside", "div", "div", "form", "nav"))))
        if rng.random() < 0.3:
            inner.append(outside("section"))
        named = f' class="{" ".join(names)}"' if names else ""
        before = [outside(t) for t in ("header", "nav", "div", "aside", "form") if rng.random() < 0.5]
        after = [outside(t) for t in ("aside", "section", "div", "form", "nav", "footer") if rng.random() < 0.5]
        end = f"</{tag}>" if rng.random() < 0.95 else ""
        html = (f"<html><head><title>{words(1, 9)}</title></head><body>{''.join(before)}<{tag}{named}>{''.join(inner)}{end}"
                f"{''.join(after)}</body></html>")
        pages.append((html, "\n".join(text)))
    return pages


def main_text_column(html: Column, pages: DataFrame, model: MainTextModel | None = None) -> Column:
    """The main text of a column of HTML; empty where the page is null or has none."""
    shared = pages.sparkSession.sparkContext.broadcast(model or fit_main_text(made_pages()))  # some hundred weights

    @F.arrow_udf("string")
    def extract(values: pa.Array) -> pa.Array:
        return pa.array([shared.value.extract(v) for v in values.to_pylist()], pa.string())

    return extract(html)
