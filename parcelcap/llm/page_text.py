"""Main text of web pages as the best-scoring stretch of words and tags.

A page is read as a sequence of words and tags. Words score one point, tags
cost points, and a linear scan finds the contiguous stretch with the highest
sum. The costs are learned from labelled pages, those that mark their text with
an article element: whenever the best stretch of such a page differs from its
article, the tags that were wrongly crossed grow dearer.

Menus, footers, forms, adverts and elements with a name that sounds like one cost
words too: the scan passes over such an element if its text is worth less than
that, and reads it like any other if it is worth more. So a page whose whole text
stands in a form, or in a wrapper named after its sidebar, keeps its text.

A stretch inside an article or main element is widened to all of it: short first
and last lines count, however many pictures or empty cells stand beside them.

Null pages count as empty, and a page without text gives an empty text.
Unclosed and cut-off markup is accepted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcap.llm.tables import pieces

#: Labelled pages that the tag costs are learned from, chosen by a hash of the page.
TRAINING_PAGES = 300

#: Elements whose content is never shown as text of the page.
_HIDDEN = frozenset("head button select iframe noscript template svg object".split())
#: Elements beside the text, and words in a class or id that say the same.
_ASIDE = frozenset("nav footer aside dialog menu".split())
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsored subscribe".split()
)
#: Words that leave the meaning of such a name as it is.
_SHAPES = frozenset("area bar block box button buttons icons item items links list panel posts section signup widget".split())
#: Words that an element beside the text costs for each word of the text around it,
#: and the most that a form, or a name of which only a part is listed, costs.
_ASIDE_COST = 10
_FORM_COST = 50
_PART_COST = 5
#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title xmp".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_TABLE = frozenset("table caption colgroup thead tbody tfoot tr td th".split())
_TEXT_HOLDERS = ("article", "main")
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements whose closing tag may be left out: an opening tag ends the open elements
#: of the first names, unless one of the second names was opened in between.
_ENDS = (
    {"li": (("li",), ("ul", "ol", "menu"))}
    | dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",)))
    | dict.fromkeys(("td", "th"), (("td", "th"), ("table",)))
    | {"tr": (("tr",), ("table",))}
    | dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot"), ("table",)))
)
#: Elements with text of their own, whose ids are link targets named after that text.
_TEXT_BLOCKS = _INLINE | frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th pre blockquote caption figcaption".split())

_TAG = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_QUOTE = re.compile(r"=\s*([\"'])")
_NAMES = re.compile(r"(?<![\w-])(class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_RAW_END = {name: re.compile(rf"</{name}(?=[\s/>]|$)", re.IGNORECASE) for name in _RAW}

#: A tag (its name, with a slash if it closes) or a text between tags.
Token = tuple[str | None, str]


def _tag_end(html: str, start: int) -> int:
    """Where a tag's closing bracket is; brackets in quoted values don't count."""
    while True:
        end = html.find(">", start)
        if end < 0:
            return len(html)
        quote = _QUOTE.search(html, start, end)
        close = html.find(quote[1], quote.end()) if quote else -1
        if close < 0:
            return end
        start = close + 1


def tokens(html: str) -> Iterator[tuple[str | None, str]]:
    """Tags as (name, attributes) and texts as (None, text), in page order."""
    at = 0
    while at < len(html):
        start = html.find("<", at)
        if start < 0:
            start = len(html)
        if start > at:
            yield None, html[at:start]
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = len(html) if end < 0 else end + 3
        elif html.startswith(("<!", "<?", "</"), start) and not _TAG.match(html, start):
            end = html.find(">", start)
            at = len(html) if end < 0 else end + 1
        elif tag := _TAG.match(html, start):
            end = _tag_end(html, tag.end())
            name = tag[1].lower()
            closes = html[start + 1] == "/"
            yield "/" * closes + name, html[tag.end() : end]
            at = end + 1
            if name in _RAW and not closes:
                stop = _RAW_END[name].search(html, at)
                at = stop.start() if stop else len(html)
        elif start < len(html):
            yield None, "<"
            at = start + 1
        else:
            at = start


def _listed(name: str, attributes: str, in_text: bool) -> str | None:
    """Why an element may be beside the text: hidden, aside, named, form or part (of a name); None if nothing says so."""
    if name in _HIDDEN:
        return "hidden"
    if name in _ASIDE or (name == "header" and not in_text):
        return "aside"
    found = "form" if name == "form" else None
    if name in _TEXT_HOLDERS or name in ("html", "body"):
        return None
    lower = attributes.lower()
    for kind, *values in _NAMES.findall(lower) if "class" in lower or "id" in lower else ():
        if kind == "id" and name in _TEXT_BLOCKS:
            continue
        for value in "".join(values).split():
            words = set(re.findall(r"[a-z]+", value))
            if words & _ASIDE_NAMES:
                if words <= _ASIDE_NAMES | _SHAPES:
                    return "named"
                found = found or (None if name in _TEXT_BLOCKS else "part")
    return found


class _Listed:
    """A listed element, with the words outside links in it and in it alone."""

    def __init__(self, why: str | None, parent: int) -> None:
        self.why, self.parent, self.words, self.kept = why, parent, 0, True
        self.around = 0


def _weigh(elements: list[_Listed]) -> None:
    """Keep the elements whose words are worth their cost; the first element is the page."""
    # Forms and partly listed names belong to the text around them.
    holder = list(range(len(elements)))
    inside = [element.words for element in elements]
    for i, element in enumerate(elements[1:], 1):
        if element.why in ("form", "part"):
            holder[i] = holder[element.parent]
        elements[holder[i]].around += element.words
    elements[0].around += elements[0].words
    for i in range(len(elements) - 1, 0, -1):
        element = elements[i]
        around = elements[holder[element.parent]].around
        if element.why in ("form", "part"):
            most = _FORM_COST if element.why == "form" else _PART_COST
            element.kept = inside[i] >= min(most, around - inside[i])
        else:
            least = _FORM_COST if element.why == "aside" else 1
            element.kept = element.why != "hidden" and inside[i] >= least + _ASIDE_COST * around
        if element.kept:
            inside[element.parent] += inside[i]
    for element in elements[1:]:
        element.kept = element.kept and elements[element.parent].kept


class _Open:
    """Open elements of a page, each with the listed element around it."""

    def __init__(self) -> None:
        self.listed = 0
        self._stack: list[tuple[str, int]] = []
        self._places: defaultdict[str, list[int]] = defaultdict(list)
        self._freed = 0

    def last(self, *names: str) -> int:
        """Where the innermost open element of these names stands; -1 if there is none."""
        return max((self._places[name][-1] for name in names if self._places[name]), default=-1)

    def _kinds(self, name: str) -> tuple[str, ...]:
        return (name,) if name in _INLINE or name == "a href" else (name, "any block")

    def start(self, name: str, listed: int) -> None:
        for kind in self._kinds(name):
            self._places[kind].append(len(self._stack))
        self._stack.append((name, self.listed))
        self.listed = listed

    def end(self, place: int) -> None:
        """End the element at this place and all elements in it."""
        while len(self._stack) > place:
            name, before = self._stack.pop()
            for kind in self._kinds(name):
                self._places[kind].pop()
            self.listed = before if len(self._stack) >= self._freed else 0
        self._freed = min(self._freed, place)

    def close(self, name: str) -> None:
        """A closing tag; it reaches neither out of a table cell nor, for inline elements, out of a block."""
        place = self.last("a", "a href") if name == "a" else self.last(name)
        bound = self.last("any block") if name in _INLINE else -1 if name in _TABLE else self.last("td", "th", "table")
        if place >= 0 and place >= bound:
            self.end(place)

    def make_way(self, name: str) -> None:
        """End the elements that an opening tag ends where their closing tags were left out."""
        if name not in _IN_HEAD and (head := self.last("head")) >= 0:
            self.end(head)
        if name in _INLINE or name in _RAW or (name in _EMPTY and name != "hr"):
            return
        ended, bounds = _ENDS.get(name, ((), ()))
        for names, within in ((ended, bounds), (("p",), ("td", "th", "table", "button", "object"))):
            if (place := self.last(*names)) > self.last(*within):
                self.end(place)

    def free(self) -> None:
        """From here on no listed element is open."""
        self.listed, self._freed = 0, len(self._stack)


def readable(html: str) -> list[Token]:
    """The tokens outside elements that cost more than their text is worth."""
    out: list[tuple[int, Token]] = []
    elements, still_open = [_Listed(None, 0)], _Open()
    for name, text in tokens(html):
        if name is None:
            out.append((still_open.listed, (None, unescape(text))))
            if still_open.last("a href") < 0:
                elements[still_open.listed].words += len(text.split())
            continue
        plain = name.lstrip("/")
        if name != plain:
            out.append((still_open.listed, (name, "")))
            still_open.close(plain)
            continue
        still_open.make_way(plain)
        in_text = still_open.last(*_TEXT_HOLDERS) >= 0
        if name in _TEXT_HOLDERS and not in_text:
            # An aside before the text that was never closed ends here.
            still_open.free()
        listed = still_open.listed
        if name not in _EMPTY and name not in _RAW:
            if not text.endswith("/") and (why := _listed(name, text, in_text)):
                elements.append(_Listed(why, listed))
                listed = len(elements) - 1
            still_open.start("a href" if name == "a" and "href" in text.lower() else name, listed)
        out.append((listed, (name, "")))
    _weigh(elements)
    return [token for i, token in out if elements[i].kept]


def _scores(found: list[Token], costs: dict[str, float], usual: float = 0.1) -> list[float]:
    return [float(len(text.split())) if name is None else -costs.get(name.lstrip("/"), usual) for name, text in found]


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous part with the highest sum; equal sums: the first, longest to the left."""
    best, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total < 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, bounds = total, (start, i + 1)
    return bounds


def widened(found: list[Token], begin: int, end: int) -> tuple[int, int]:
    """The bounds of the innermost article or main element around a stretch; the stretch itself if there is none."""
    still_open: list[tuple[str, int]] = []
    for i, (name, _) in enumerate(found):
        if name in _TEXT_HOLDERS and i < begin:
            still_open.append((name, i))
        elif name and name[0] == "/" and still_open and name[1:] == still_open[-1][0]:
            _, start = still_open.pop()
            if i >= end:
                return start, i
    return (still_open[-1][1], len(found)) if still_open else (begin, end)


def learned_costs(pages: list[str], rounds: int = 5) -> dict[str, float]:
    """Tag costs under which the best stretch of each labelled page is its article."""
    costs: dict[str, float] = {}
    labelled = []
    for page in pages:
        found = readable(page)
        marks = [i for i, (name, _) in enumerate(found) if name in ("article", "/article")]
        if len(marks) == 2:
            labelled.append((found, *marks))
    for _ in range(rounds):
        for found, first, last in labelled:
            begin, end = best_stretch(_scores(found, costs))
            outside = [i for i in range(begin, end) if not first < i < last]
            words = sum(len(found[i][1].split()) for i in outside)
            crossed = [found[i][0].lstrip("/") for i in outside if found[i][0]]
            for name in set(crossed) if words else ():
                costs[name] = costs.get(name, 0.1) + words / len(set(crossed))
            missed = {found[i][0].lstrip("/") for i in range(first + 1, last) if found[i][0] and not begin <= i < end} if end else set()
            if any(found[i][1].strip() for i in range(first + 1, last) if not begin <= i < end):
                for name in missed:
                    costs[name] = costs.get(name, 0.1) / 2
    return costs


def main_text(html: str | None, costs: dict[str, float]) -> str:
    """The best stretch's text, one line for each block."""
    found = readable(html or "")
    begin, end = best_stretch(_scores(found, costs))
    if begin < end:
        begin, end = widened(found, begin, end)
    blocks, open_block = [], []
    for name, text in found[begin:end]:
        if name is None:
            open_block.append(text)
        elif name == "br":
            open_block.append(" ")
        elif name.lstrip("/") not in _INLINE:
            blocks.append("".join(open_block))
            open_block = []
    blocks.append("".join(open_block))
    return "\n".join(line for block in blocks if (line := " ".join(block.split())))


def tag_costs(pages: DataFrame, most: int = TRAINING_PAGES, html_column: str = "html") -> dict[str, float]:
    """Costs learned from at most ``most`` pages that mark their article."""
    marked = pages.where(pages[html_column].contains("<article")).select(F.xxhash64(html_column).alias("order"), F.col(html_column).alias("html"))
    # The hashes are ranked alone, so only the chosen pages leave the executors.
    last = marked.select("order").distinct().orderBy("order").limit(most).agg(F.max("order")).first()[0]
    rows = marked.where(F.col("order") <= last).dropDuplicates(["order"]).collect() if last is not None else []
    return learned_costs([row.html for row in sorted(rows, key=lambda row: row.order)])


def extract_text(pages: DataFrame, costs: dict[str, float], html_column: str = "html") -> DataFrame:
    """Every page with its columns but the html, and its main text as ``text``."""
    others = [name for name in pages.columns if name not in (html_column, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = [main_text(page.as_py(), costs) for page in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], [*others, "text"])

    given = pages.select(html_column, *others)
    fields = [f"`{field.name}` {field.dataType.simpleString()}" for field in given.schema[1:]]
    return given.mapInArrow(run, ", ".join([*fields, "text string"]))
