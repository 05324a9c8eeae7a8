"""Main text of web pages by two passes of block rules.

The first pass decides blocks by their own measures: blocks made of links, and
blocks in parts of a page that never belong to the article, are dropped; long
blocks with many function words are kept.  Short blocks and blocks with few
function words stay undecided.  The second pass gives these the label of the
nearest decided block in their own part of the page.  Where there is none, an
``<article>`` or ``<main>`` that holds most of the page's prose speaks against
the blocks outside it.  Forms are dropped, but a form may hold the whole page: then
only the labels of its fields are.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters from which a block is long, share of function words from which it is prose, share of linked characters from which it is a menu.
LONG, PROSE, LINKED = 70, 0.15, 0.5
#: Function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he her his i in is it its not of on or she that the they this to was we were which will with you "
    "au aux avec ce ces dans de des du elle en est et il ils la le les leur mais ne nous on ou par pas pour qu que qui sa se ses son sur un une vous "
    "als am auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im ist mit nach nicht oder sich sie sind und von war wie wir zu zum zur "
    "al como con del el ella entre era es esta este fue ha las lo los más muy no para pero por se si sin su sus también una y ya".split()
)
#: The last letter of Latin scripts in the order of code points.
LATIN_END = "\u024f"
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header "
    "hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW_TAGS = frozenset("script style textarea noscript template iframe svg math".split())
ARTICLE_TAGS = frozenset(("article", "main"))
#: Parts of a page that are not its article.
OTHER_TAGS = frozenset("head title nav aside footer button select dialog menu object audio video canvas".split())
#: Inside a form, its buttons and the captions of its fields.
FIELD_TAGS = frozenset(("label", "legend", "button"))
#: Words in class, id or role attributes that mark such parts.
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent gdpr notice notices alert popup modal "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar aside complementary footer contentinfo masthead comment comments disqus reply replies "
    "respond share sharing social related recommended newsletter subscribe signup login search pagination pager widget toolbar".split()
)
#: Beside these a word tells what the page has or allows, as in "has-sidebar" or "comments-open", not what the element is.
STATE_WORDS = frozenset("has have with without no not is open closed enabled disabled".split())
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.DOTALL)
MARKS = re.compile(r"""(?<![\w:-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
WORDS = re.compile(r"[^\W\d_]+")
ENDS = {tag: re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE) for tag in RAW_TAGS}


@dataclass
class Block:
    """A run of text without a block tag inside, and the part of the page that it stands in."""

    text: str
    linked: int
    part: int
    in_article: bool
    other: bool
    in_form: bool


def _is_marked(attributes: str) -> bool:
    """True if a class, id or role names a part beside the article."""
    names = (set(re.split(r"[^a-z]+", name)) for value in MARKS.findall(attributes) for name in value.lower().split())
    return any(not words.isdisjoint(OTHER_WORDS) and words.isdisjoint(STATE_WORDS) for words in names)


def blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page in their order, with character references decoded and white space run together."""
    out: list[Block] = []
    pieces: list[str] = []
    linked = links = at = parts = 0
    # Open elements: tag, number of the page part, inside an article, inside another part, inside a form.
    stack: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]

    def flush() -> None:
        nonlocal linked
        if pieces and (text := " ".join("".join(pieces).split())):
            out.append(Block(text, linked, *stack[-1][1:]))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            if stack[-1][0] == "head" and not text.isspace():  # text cannot stand in a head, so it has ended
                stack.pop()
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            linked += len(text) if links else 0

    while found := TAG.search(html, at):
        add(html[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag, attributes = found[2].lower(), found[3]
        is_block = tag in BLOCK_TAGS or tag in FIELD_TAGS and stack[-1][4]
        if is_block:
            flush()
        if found[1]:
            if tag == "a":
                links = max(0, links - 1)
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        if tag in RAW_TAGS:
            if not attributes.endswith("/"):
                end = ENDS[tag].search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag == "a":
            links += 1
        if tag == "body":
            del stack[1:]
        if tag in VOID_TAGS or attributes.endswith("/") or not is_block:
            continue
        if stack[-1][0] in ("title", "label", "button"):  # these hold no blocks: the end tag is missing
            stack.pop()
        if stack[-1][0] == "head" and tag != "title":
            stack.pop()
        _, part, in_article, other, in_form = stack[-1]
        marked = attributes and (_is_marked(attributes) or HIDDEN.search(attributes))
        if tag in ARTICLE_TAGS and not marked:
            parts += 1
            part, in_article, in_form = parts, True, False
        elif marked and tag != "body" or tag in OTHER_TAGS or tag == "header" and not in_article or in_form and tag in FIELD_TAGS:
            parts += 1
            part, other = parts, True
        elif tag == "form":
            parts += 1
            part, in_form = parts, True
        if tag in ("p", "li", "td", "tr", "dd", "dt", "option") and stack[-1][0] == tag:  # these close one another
            stack.pop()
        stack.append((tag, part, in_article, other, in_form))
    add(html[at:])
    flush()
    return out


def _decided(block: Block) -> bool | None:
    """First pass: True keeps a block, False drops it, None leaves it undecided."""
    size = len(block.text)
    if block.other or block.linked > LINKED * size:
        return False
    if not block.in_article and "\N{COPYRIGHT SIGN}" in block.text and size < 3 * LONG:
        return False
    if size < LONG:
        return None
    words = WORDS.findall(block.text.lower())
    if 2 * sum(w[0] > LATIN_END for w in words) > len(words):  # a script whose function words are not listed
        return True
    return True if sum(w in STOP_WORDS for w in words) >= PROSE * max(1, len(words)) else None


def _hold_most(inside: list[bool], found: list[Block], labels: list[bool | None]) -> bool:
    """True if the blocks ``inside`` have more prose than the others, or as much prose and more undecided text."""
    more = {True: 0, None: 0, False: 0}
    for block, label, within in zip(found, labels, inside):
        more[label] += len(block.text) if within else -len(block.text)
    return (more[True], more[None]) > (0, 0)


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by single spaces; empty for null, empty and text-free pages.

    Undecided blocks of a part without a decided one are kept, unless they stand
    outside an article element that holds most of the text.  A form that does not
    hold most of it is no part of the article.
    """
    found = blocks(html or "")
    labels = [_decided(b) for b in found]
    article_leads = _hold_most([b.in_article for b in found], found, labels)
    form_leads = _hold_most([b.in_form for b in found], found, labels)
    labels = [False if b.in_form and not form_leads else label for b, label in zip(found, labels)]
    nearest = [(float("inf"), form_leads if b.in_form else b.in_article or not article_leads) for b in found]
    for order in (range(len(found)), range(len(found) - 1, -1, -1)):
        last: dict[int, tuple[int, bool]] = {}
        for i in order:
            part = found[i].part
            if labels[i] is not None:
                last[part] = (i, labels[i])
            elif part in last:
                nearest[i] = min(nearest[i], (abs(i - last[part][0]), last[part][1]), key=lambda x: (x[0], not x[1]))
    return " ".join(b.text for b, label, (_, near) in zip(found, labels, nearest) if (near if label is None else label))


def extracted(html: Column) -> Column:
    """``main_text`` of a column of pages."""

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())

    return text(html)
