"""Main text of web pages, found with a wrapper inferred for each host.

Pages of one host come from a few templates.  A wrapper describes them all as a
union-free regular expression over block tags and text slots: a sequence in which a
group may be optional or repeat.  It starts as one page's own token stream and is
aligned with the next; where they differ, a group that follows its own copy becomes a
repetition, and anything else an option.  The wrapper tells which element holds the
article on the whole host, also for pages whose own marks mislead.

Only distinct token streams are aligned, in two levels, so a host with a third of all
pages is as cheap as any other.
"""

from __future__ import annotations

import html
import json
import re
from difflib import SequenceMatcher

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import kept

#: Comments and elements without text of their own, tags, and declarations.  Whatever the page's end cuts off counts as closed.
TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<svg\b[^>]*/>"
    r"|<(script|style|noscript|template|svg|textarea|iframe)\b[^>]*>.*?(?:</\1\b[^>]*(?:>|$)|$)"
    r"|<(/?)([a-z][a-z0-9-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)(?:>|$)|<[!?/][^>]*(?:>|$)", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements within a line of text; all others separate blocks.
INLINE = frozenset("a abbr audio b bdi bdo big canvas cite code data del dfn em embed font i img input ins kbd map mark meter "
                   "object output picture progress q ruby s samp small span strike strong sub sup time tt u var video wbr label".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ROWS = "tr td th"
#: Elements whose end tag may be left out: what may begin only after their end, and what they can't be closed across.
IMPLIED_ENDS = [(ended.split(), frozenset(by.split()), within.split()) for ended, by, within in (
    ("p", "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main "
          "menu nav ol p pre section table ul li dt dd td th tr", "table td th caption object button"),
    ("li", "li", "ul ol menu"), ("dt dd", "dt dd", "dl"), ("td th", _ROWS + " thead tbody tfoot", "table"),
    ("tr", "tr thead tbody tfoot", "table"), ("thead tbody tfoot", "thead tbody tfoot", "table"))]
#: Elements and names of classes, ids or roles around what is not the article.
OTHER_ELEMENTS = frozenset("nav header footer aside form head title button select menu dialog".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement banner sponsor sponsored promo sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs header masthead footer comment comments disqus replies notice notices cookie cookies consent alert "
    "popup modal newsletter subscribe share sharing social related recommended widget toolbar copyright search".split())
#: What may hold an article, the surest first.
CONTAINERS = ("article", "main", ".article", ".post", ".entry", ".story", ".content", "body")
PARTIAL_GROUPS = 16


def _names(attributes: str) -> list[str]:
    return [w for m in ATTRIBUTE.finditer(attributes) for w in (m[2] or m[3] or m[4] or "").lower().split()]


def _is_other(tag: str, names: list[str]) -> bool:
    if tag in OTHER_ELEMENTS:
        return True
    if tag in ("html", "body", "main", "article"):
        return any(n in OTHER_NAMES for n in names) and tag == "article"
    for n in names:
        parts = re.split("[-_]+", n)
        if n in OTHER_NAMES or parts[0] in OTHER_NAMES or parts[0] not in ("has", "with", "no") and parts[-1] in OTHER_NAMES:
            return True
    return False


def _marks(tag: str, names: list[str]) -> list[str]:
    """Which of ``CONTAINERS`` an element is."""
    parts = {p for n in names for p in re.split("[-_]+", n)}
    return [c for c in CONTAINERS if c == tag or c[0] == "." and c[1:] in parts]


def _walk(page: str):
    """The page as (kind, value, names): text between tags, and opening and closing tags."""
    done = 0
    for m in TOKEN.finditer(page):
        if m.start() > done:
            yield "text", page[done:m.start()], ()
        done = m.end()
        if m[3]:
            yield ("close" if m[2] else "open"), m[3].lower(), (_names(m[4]) if m[4] else [])
    if done < len(page):
        yield "text", page[done:], ()


def skeleton(page: str) -> list:
    """The page's block tags and text slots, repetitions folded."""
    out: list = []
    for kind, value, names in _walk(page):
        if kind == "text":
            if out[-1:] != ["#"] and not value.isspace():
                out.append("#")
        elif value not in INLINE and value not in VOID:
            out.append(("/" if kind == "close" else "") + value + "".join(f" {c}" for c in _marks(value, names) if c[0] == "."))
    return fold(out)


def fold(items: list, longest: int = 12) -> list:
    """``items`` with every group that directly follows its own copy turned into ``["+", *group]``."""
    out: list = []
    for item in items:
        out.append(item)
        changed = True
        while changed:
            changed = False
            for n in range(1, min(longest, len(out)) + 1):
                group, before = out[-n:], out[-2 * n:-n]
                if out[-n - 1:-n] == [["+", *group]]:
                    del out[-n:]
                elif group == before and not (n == 1 and group[0] == "#"):
                    out[-2 * n:] = [["+", *group]]
                else:
                    continue
                changed = True
                break
    return out


def align(wrapper: list, other: list) -> list:
    """One wrapper for all that either describes: what only one of them has becomes optional."""
    if wrapper == other:
        return wrapper
    names = [[json.dumps(x) for x in w] for w in (wrapper, other)]
    out: list = []
    for kind, a, b, c, d in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            out += wrapper[a:b]
            continue
        groups = [wrapper[a:b], other[c:d]]
        for x, y in (groups, groups[::-1]):
            if x and x[0][0] == "+" and y[:len(x[0]) - 1] == x[0][1:]:
                # One copy of a repeated group is a repetition, too.
                out.append(x[0])
                groups = [x[1:], y[len(x[0]) - 1:]]
                break
        for group in groups:
            plain = group[0][1:] if len(group) == 1 and group[0][0] == "?" else group
            # Something that may also repeat here is a repetition, not one more option.
            if plain and ["?", *plain] not in out[-2:] and out[-1:] != [["+", *plain]]:
                out.append(["?", *plain])
    return fold(out)


def container(wrapper: list) -> str:
    """What holds the article on a host: the surest container that every page has, or else that some have."""
    def tokens(items: list, optional: bool):
        for x in items:
            if isinstance(x, str):
                yield x, optional
            else:
                yield from tokens(x[1:], optional or x[0] == "?")
    found = {(c, optional) for x, optional in tokens(wrapper, False) for c in x.split()}
    return next((c for optional in (False, True) for c in CONTAINERS[:-1] if (c, optional) in found), "body")


class _Open:
    """The open elements of a page, and where each kind was opened last."""

    def __init__(self):
        self.elements: list[tuple[str, bool, list[str]]] = []
        self.places: dict[str, list[int]] = {}

    def push(self, tag: str, other: bool, marks: list[str]) -> None:
        self.places.setdefault(tag, []).append(len(self.elements))
        self.elements.append((tag, other, marks))

    def last(self, tags: list[str]) -> int:
        return max((self.places[t][-1] for t in tags if self.places.get(t)), default=-1)

    def cut(self, place: int):
        """Closes all elements from ``place`` on, the innermost first."""
        while len(self.elements) > place:
            element = self.elements.pop()
            self.places[element[0]].pop()
            yield element


def _container_texts(page: str, outside: bool) -> dict[str, str]:
    """The text in each kind of container that the page has; ``outside`` tells whether names around a container hide it."""
    found: dict[str, list[str]] = {"body": []}
    opened, hidden, inside = _Open(), 0, ["body"]
    for kind, value, names in _walk(page):
        if kind == "text":
            if not hidden:
                for c in inside:
                    found[c].append(value)
            continue
        if value not in INLINE and value not in ("source", "track", "param"):
            for c in inside:
                found[c].append(" ")
        closed = [opened.last([value])] if kind == "close" else [
            place for ended, by, within in IMPLIED_ENDS if value in by and (place := opened.last(ended)) > opened.last(within)]
        if closed and min(closed) >= 0:
            for _, other, marks in opened.cut(min(closed)):
                hidden -= other
                inside = [c for c in inside if c not in marks]
        if kind == "open" and value not in VOID:
            other = _is_other(value, names if outside or len(inside) > 1 else [])
            hidden += other
            marks = [] if hidden else [c for c in _marks(value, names) if c not in inside]
            inside = inside + marks
            for c in marks:
                found.setdefault(c, [])
            opened.push(value, other, marks)
    return {c: " ".join(html.unescape("".join(parts)).split()) for c, parts in found.items()}


def main_text(page: str, within: str = "article") -> str:
    """The article's text: blocks in page order, white space as single spaces, character references decoded.

    ``within`` names the container to look into; a page without it is read by its own surest one.
    An article inside an element with a misleading name, such as a "header-fixed" page frame, is
    looked for if the page has no text elsewhere.
    """
    texts = _container_texts(page, outside=True)
    if texts == {"body": ""}:
        texts = _container_texts(page, outside=False) | {"body": ""}
    return texts[within if within in texts else next(c for c in CONTAINERS if c in texts)]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """A wrapper for each host of ``pages`` (url, html): host, wrapper (JSON), container."""
    def skeletons(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([json.dumps(skeleton(p or "")) for p in batch.column(1).to_pylist()], pa.string())],
                names=["host", "wrapper"])

    def merged(group: pd.DataFrame) -> pd.DataFrame:
        whole: list | None = None
        for w in sorted(group["wrapper"].unique(), key=lambda w: (len(w), w)):
            whole = json.loads(w) if whole is None else align(whole, json.loads(w))
        return pd.DataFrame({"host": group["host"].iloc[:1], "wrapper": json.dumps(whole), "container": container(whole)})

    streams = (pages.select(host_of("url"), "html").mapInArrow(skeletons, "host string, wrapper string")
               .distinct().withColumn("part", F.pmod(F.hash("wrapper"), F.lit(PARTIAL_GROUPS))))
    schema = "host string, wrapper string, container string"
    return (streams.groupBy("host", "part").applyInPandas(merged, schema).select("host", "wrapper").distinct()
            .groupBy("host").applyInPandas(merged, schema))


def host_of(url: str):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))).alias("host")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html, ...) with ``text`` and ``n_chars`` in place of the html.

    A null or empty page has an empty text.  Pages without a readable url share one wrapper.  Equal
    pages have equal texts, and no pages give no rows.  Other columns stay, but for those of the added names.
    """
    # Few hosts keep their articles elsewhere than in an article element; only those need looking up.
    unusual = kept(infer_wrappers(pages).where("container != 'article'").select(F.col("host").alias("wrapper_host"), F.col("container").alias("wrapper_container")))
    base = pages.drop("text", "n_chars")
    rows = base.join(unusual, host_of("url") == F.col("wrapper_host"), "left").drop("wrapper_host")
    at, within_at = rows.columns.index("html"), rows.columns.index("wrapper_container")
    names = [c for c in rows.columns if c not in ("html", "wrapper_container")]

    def extract(batches):
        for batch in batches:
            texts = [main_text(p, c or "article") if p else ""
                     for p, c in zip(batch.column(at).to_pylist(), batch.column(within_at).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=[*names, "text", "n_chars"])

    schema = rows.select(*names, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return rows.mapInArrow(extract, schema)
