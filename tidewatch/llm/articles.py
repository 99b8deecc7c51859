"""Main text of web pages by tag-path ratios.

Every piece of text lies on a path of tags from the root to its leaf.  For each
path of a page the text outside links and its punctuation are added up, and the
ratio of both to the number of pieces is smoothed with the paths next to it.
The ratios of all paths within one container are fused, containers near the best
one hold the content, and all else in the element around them belongs to it.  An article or main element makes its containers weigh
up to twice as much, or less if it is small beside the page's other text, as the
teaser of another story is.  Menus, headers, footers and forms weigh nothing by
their tags.  Elements named like a sidebar, notice, advert or comments weigh
little, unless nearly all of the page's text is in them.

Defined results: a null or empty page, or one without content, gives an empty
text; repeated rows give equal texts; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from heapq import heapify, heappop, heappush
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewatch.llm.common import strings

#: Comments, elements whose content isn't text, declarations, and tags with quoted attributes or, failing that, any.
MARKUP = re.compile(
    r"""<!--.*?(-->|\Z)
    |<(script|style|noscript|template|iframe|svg)\b[^>]*>.*?(</\2\s*>|\Z)
    |<[!?][^>]*>
    |<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+>|[^>]*>)""",
    re.S | re.I | re.X,
)
PUNCTUATION = re.compile(r"[.,;:!?]")
#: Tags that end the line of text before them.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Tags that never hold text.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end when another of the same group begins beside them.
ENDED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("body div section td main article".split())
#: Tags of what isn't the article, and words in class, id or role that make it unlikely.
OTHER_TAGS = frozenset("head title nav aside form button select textarea menu dialog footer".split())
OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus login menu modal nav navbar navigation newsletter notice popup promo promoted recommended related "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
#: These belong to the article when they stand in it.
PAGE_EDGES = frozenset({"header", "footer", "masthead"})
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Tags of the page and its content, whatever their names say.
CONTENT_TAGS = frozenset("html body main article".split())
#: What a name of the kinds above leaves of a ratio.
NAMED_WEIGHT = 0.02
#: A name doesn't count if the text outside named elements is less than this share of the text in the element.
LEAST_OUTSIDE = 0.2
#: Containers are content from this share of the best one's ratio on.
LEAST_SHARE = 0.1
#: Weight of the containers in the page's largest article or main element; those in none weigh one.
ARTICLE_WEIGHT = 2.0


class _Open:
    """An open element; ``article`` is the nearest article or main element, ``named`` the nearest unlikely one, 0 if there is none."""

    __slots__ = ("tag", "path", "container", "other", "article", "named", "link")

    def __init__(self, tag, path, container, other, article, named, link):
        self.tag, self.path, self.container, self.other, self.article, self.named, self.link = tag, path, container, other, article, named, link


def _enter(parent: _Open, tag: str, attributes: str, paths: dict, element: int) -> _Open:
    names = {w for found in NAMED.findall(attributes) for w in re.split(r"[^a-z]+", found.lower())} if "=" in attributes else set()
    article = element if tag in ("article", "main") else parent.article
    other = parent.other or tag in OTHER_TAGS or not article and tag == "header"
    unlikely = tag not in CONTENT_TAGS and bool(names & OTHER_NAMES or not article and names & PAGE_EDGES)
    path = paths.setdefault((parent.path, tag), len(paths) + 1)
    container = element if unlikely or tag in CONTAINERS else parent.container
    return _Open(tag, path, container, other, article, element if unlikely else parent.named, parent.link or tag == "a")


def _unlikely(sizes: dict[int, int], around: dict[int, int]) -> set[int]:
    """The named elements whose names count.  ``sizes`` has the text by nearest named element, ``around`` the next one outwards."""
    whole, inside = defaultdict(int, sizes), defaultdict(list)
    for element in reversed(around):  # inner ones first
        whole[around[element]] += whole[element]
        inside[around[element]].append(element)
    outside, left, reached = sizes.get(0, 0), set(around), [(-whole[e], e) for e in inside[0]]
    heapify(reached)
    while reached and outside < LEAST_OUTSIDE * -reached[0][0]:
        element = heappop(reached)[1]
        left.remove(element)
        outside += sizes.get(element, 0)
        for inner in inside[element]:
            heappush(reached, (-whole[inner], inner))
    return left


def _beside(dense: set[int], fused: dict[int, float], containers: dict[int, tuple[int, str]], articles: dict[int, int]) -> set[int]:
    """All containers in the element that holds the story, such as those of its headline, table cells and short sections.

    That is the article or main element around the densest container or, if there is none, the innermost element around
    all dense ones, unless only the whole page is.  Articles inside it are other stories.
    """
    if not dense:
        return set()
    best = max(dense, key=fused.__getitem__)
    article = articles.get(best, 0)
    together = {c for c in articles if articles[c] == article}
    if article:
        return together

    def outwards(container: int) -> list[int]:
        found = []
        while container and containers[container][1] != "body":
            found.append(container)
            container = containers[container][0]
        return found

    shared = outwards(best)
    for container in dense & together:
        around = set(outwards(container))
        shared = [c for c in shared if c in around]
    return {c for c in together if shared and shared[0] in outwards(c)}


def main_text(page: str | None) -> str:
    """The article's blocks, one to a line, in page order."""
    if not page:
        return ""
    paths: dict = {}
    opened = [_Open("", 0, 0, False, 0, 0, False)]
    counts: defaultdict[str, int] = defaultdict(int)
    pieces: list[tuple[int, str]] = []  # each with its container
    blocks: list[list[tuple[int, str]]] = []
    ratios: dict[tuple[int, int], list[int]] = {}
    containers: dict[int, tuple[int, str]] = {}  # the next one outwards of each, and its tag
    # The article element and the named one of each container, the next one outwards of each, and the text outside links by nearest one.
    articles, around, sizes = {}, {}, defaultdict(int)
    named, named_around, named_sizes = {}, {}, defaultdict(int)

    def leave(tags: set[str] | frozenset[str]) -> None:
        while opened[-1].tag not in tags:
            counts[opened.pop().tag] -= 1
        counts[opened.pop().tag] -= 1

    def end_block() -> None:
        if pieces:
            blocks.append(pieces.copy())
            pieces.clear()

    def add(raw: str) -> None:
        here = opened[-1]
        if not here.other and raw:
            text = unescape(raw) if "&" in raw else raw
            pieces.append((here.container, text))
            if not text.isspace():
                ratio = ratios.setdefault((here.container, here.path), [0, 0])
                ratio[0] += 1
                articles[here.container], named[here.container] = here.article, here.named
                if not here.link:
                    ratio[1] += len(text) + 10 * len(PUNCTUATION.findall(text))
                    sizes[here.article] += len(text)
                    named_sizes[here.named] += len(text)

    at, last = 0, page.rfind(">") + 1  # no markup begins and ends after that
    for number, markup in enumerate(MARKUP.finditer(page, 0, last), 1):
        add(page[at : markup.start()])
        at = len(page) if "" in (markup[1], markup[3]) else markup.end()  # a comment or script without an end takes the rest
        if not markup[5]:
            continue
        tag = markup[5].lower()
        if tag in BLOCK_TAGS:
            end_block()
        elif tag == "br":
            pieces.append((opened[-1].container, " "))
        if markup[4]:
            if counts[tag]:
                leave({tag})
        else:
            if tag in BLOCK_TAGS and counts["p"]:
                leave({"p"})
            if opened[-1].tag in ENDED_BY_NEXT.get(tag, ()):
                leave({opened[-1].tag})
            if tag not in VOID_TAGS:
                opened.append(_enter(opened[-1], tag, markup[6], paths, number))
                if opened[-1].container == number:
                    containers[number] = (opened[-2].container, tag)
                if opened[-1].article == number:
                    around[number] = opened[-2].article
                if opened[-1].named == number:
                    named_around[number] = opened[-2].named
                counts[tag] += 1
    add(page[at:])
    end_block()

    unlikely = _unlikely(named_sizes, named_around)
    for element, outer in named_around.items():  # outer ones first
        if outer in unlikely:
            unlikely.add(element)
    fused: defaultdict[int, float] = defaultdict(float)
    likely: list[tuple[int, float]] = []
    for (container, _), (count, size) in ratios.items():
        if named[container] in unlikely:
            fused[container] += NAMED_WEIGHT * size / count
        else:
            likely.append((container, size / count))
    for i, (container, density) in enumerate(likely):
        near = [d for _, d in likely[max(0, i - 1) : i + 2]]
        fused[container] += (density + sum(near) / len(near)) / 2
    largest = max(sizes.values(), default=0) or 1
    for article in reversed(around):  # inner ones first
        if around[article]:
            sizes[around[article]] += sizes[article]
    for container, article in articles.items():
        if article:
            fused[container] *= ARTICLE_WEIGHT * min(1.0, sizes[article] / largest)
    least = LEAST_SHARE * max(fused.values(), default=0)
    unlinked = {container for (container, _), (_, size) in ratios.items() if size}  # smoothing must not lift menus
    dense = {c for c in unlinked if fused[c] >= least}
    kept = dense | {c for c in _beside(dense, fused, containers, articles) if named.get(c, 0) not in unlikely}
    lines = (" ".join("".join(text for container, text in block if container in kept).split()) for block in blocks)
    return "\n".join(filter(None, lines))


def article_text(page: Column) -> Column:
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return strings(map(main_text, pages))

    return extract(page)
