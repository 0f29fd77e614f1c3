"""Extract the main text of web pages with wrappers inferred from the pages of each host.

A page is a stream of tags and texts. For every element, the streams of the
containers within it are aligned over all pages of the host. They make one
expression without alternatives: what some pages lack is optional, what
pages hold in varying numbers is repeated, and every text falls into a slot. A
slot that holds the same text on different pages belongs to the host's template,
unless it stands among an article's own text, and one of links is a menu. On each page the text is that of the element which
holds most of the page's worth, as the host's slots have it; names of tags and
classes only weigh in. Distinct streams are aligned in groups and the results
aligned again, and slots are counted in a grouped aggregation, so a host with a
third of all pages needs no task of its own.
"""

from __future__ import annotations

import html as references
import json
import re
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from killfeed.session import Scratch

#: Different pages on which a slot must show one and the same text to count as template.
SAME_ON = 5
#: Share of a slot's characters inside links from which it counts as a menu.
LINKED = 0.8
#: Share of an element's worth from which one element within it is taken for the whole.
MOST = 0.8
#: What a character is worth in an element whose class names furniture, and in a lone article.
DOUBTED, TRUSTED = 0.1, 3.0
#: Cells of the table that finds a common subsequence; longer sequences are halved first.
CELLS = 1 << 20

# Elements that never hold an article's text.
FURNITURE = frozenset("nav header footer aside dialog menu noscript button select template svg canvas object audio video head".split())
# Words in class, id or role that speak against an element, unless it holds most of the page.
MARKS = frozenset("""
    ad ads advert adverts advertisement advertising banner sponsor sponsored promo sidebar menu nav navbar navigation breadcrumb
    breadcrumbs header masthead footer copyright cookie cookies consent notice notices notification alert popup modal newsletter
    subscribe signup login search share sharing social related recommended widget pagination complementary contentinfo
""".split())
COMMENTS = frozenset("comment comments disqus replies reply respond discussion".split())
MAIN = frozenset(("article", "main"))
INLINE = frozenset("""
    a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr
""".split())
# Elements that follow each other freely within a text.
FLOW = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote figure figcaption caption thead tbody tfoot".split()) | INLINE
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end when another of the second kind opens.
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|iframe|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>?"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>?|(?P<text>[^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def parse(page: str | None) -> tuple[list[tuple[int, str]], list[tuple[int, str, int]]]:
    """The page's elements (parent, name) and text blocks (element, text, characters in links), in order.

    Element 0 is the page. A name is the tag with its classes, and ends in ! for
    furniture and in ~ where a class speaks against the element.
    """
    nodes, found = [(0, "")], []
    stack = [("", 0)]
    parts: list[str] = []
    links = linked = 0

    def flush():
        nonlocal parts, linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                found.append((stack[-1][1], text, min(linked, len(text))))
            parts, linked = [], 0

    for m in _TOKEN.finditer(page or ""):
        text, tag = m["text"], m["tag"]
        if text:
            text = references.unescape(text)
            parts.append(text)
            linked += len(text) if links else 0
            continue
        if not tag:
            continue
        tag, end, more = tag.lower(), m["end"], m["more"]
        names = {p.lower() for n in _NAMES.findall(more) for p in _PART.findall("".join(n))} if more and not end else ()
        comments = not COMMENTS.isdisjoint(names)
        # A paragraph or phrase is only what all its names say; in a container one such name is enough.
        marked = comments or (bool(names) and MARKS.issuperset(names) if tag in FLOW else not MARKS.isdisjoint(names))
        if tag == "a":
            links = max(links + (-1 if end else 1), 0)
        if tag in INLINE and not (marked and tag != "a") and not (end and any(x[0] == tag for x in stack)):
            continue
        flush()
        if end:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if at:
                del stack[at:]
        elif tag not in VOID:
            links = 0 if tag not in INLINE else links
            top = stack[-1][0]
            while top in CLOSED_BY and tag not in INLINE and (CLOSED_BY[top] is None or tag in CLOSED_BY[top]):
                stack.pop()
                top = stack[-1][0]
            if tag in ("body", "html"):
                mark = ""
            elif tag in FURNITURE or comments:
                mark = "!"
            else:
                mark = "~" if tag == "form" or marked and tag not in MAIN else ""
            nodes.append((stack[-1][1], tag + "".join(f".{n}" for n in sorted(names)) + mark))
            stack.append((tag, len(nodes) - 1))
    flush()
    return nodes, found


@lru_cache(maxsize=1 << 14)
def _tag(name: str) -> str:
    return re.split(r"[.!~+#@]", name, maxsplit=1)[0]


def fold(names: tuple[str, ...]) -> list[tuple[str, int, int, list[int]]]:
    """Stretches of equal names, and of equal groups of names: name, least and greatest number, places in ``names``."""
    runs: list = []
    for i, name in enumerate(names):
        if runs and runs[-1][0] == name:
            runs[-1][3].append(i)
        else:
            runs.append((name, 0, 0, [i]))
    runs = [(name, len(at), len(at), at) for name, _, _, at in runs]
    period = 2
    while 2 * period <= len(runs):
        if _repeats([r[0] for r in runs], period):
            out: list = []
            for run in runs:
                out.append(run)
                if len(out) >= 2 * period and all(out[-k][0] == out[-k - period][0] for k in range(1, period + 1)):
                    again = out[-period:]
                    del out[-period:]
                    for k, (name, _, _, at) in enumerate(again, len(out) - period):
                        out[k][3].extend(at)
                        out[k] = (name, 1, len(out[k][3]), out[k][3])
            runs = out
        period += 1
    return runs


def _numbered(*lists: list[str]) -> list[np.ndarray]:
    numbers: dict = {}
    return [np.fromiter((numbers.setdefault(n, len(numbers)) for n in names), np.int64, len(names)) for names in lists]


def _repeats(names: list[str], period: int) -> bool:
    """Whether some group of ``period`` names follows itself."""
    if len(names) < 64:
        run = 0
        for a, b in zip(names, names[period:]):
            run = run + 1 if a == b else 0
            if run == period:
                return True
        return False
    x, = _numbered(names)
    other = np.flatnonzero(np.concatenate([[True], x[:-period] != x[period:], [True]]))
    return int(np.diff(other).max()) > period


def _matches(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Places of a longest common subsequence."""
    return [(i, i) for i in range(len(a))] if a == b else _common(*_numbered(a, b))


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Lengths of the common subsequences of ``a`` with each beginning of ``b``."""
    last = np.zeros(len(b) + 1, np.int32)
    for name in a:
        last[1:] = np.maximum.accumulate(np.maximum(last[1:], last[:-1] + (b == name)))
    return last


def _common(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    if len(a) > 1 and len(a) * len(b) > CELLS:
        half = len(a) // 2
        cut = int(np.argmax(_lengths(a[:half], b) + _lengths(a[half:][::-1], b[::-1])[::-1]))
        return _common(a[:half], b[:cut]) + [(i + half, j + cut) for i, j in _common(a[half:], b[cut:])]
    best = np.zeros((len(a) + 1, len(b) + 1), np.int32)
    for i, name in enumerate(a, 1):
        best[i, 1:] = np.maximum.accumulate(np.maximum(best[i - 1, 1:], best[i - 1, :-1] + (b == name)))
    i, j, found = len(a), len(b), []
    while i and j:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            found.append((i, j))
    return found[::-1]


def stream(names: tuple[str, ...]) -> dict:
    """One element's containers as an expression: ``parts`` are [name, least, greatest number], ``totals`` the same of each name overall."""
    runs = fold(names)
    return {"parts": [list(r[:3]) for r in runs], "totals": {n: [k, k] for n, k in Counter(names).items()}}


def align(expressions: list[dict]) -> dict:
    """One expression for all; numbers are of the streams that have the part."""
    whole, totals = expressions[0]["parts"], dict(expressions[0]["totals"])
    for expression in expressions[1:]:
        for name, (least, greatest) in expression["totals"].items():
            own = totals.get(name, (least, greatest))
            totals[name] = [min(own[0], least), max(own[1], greatest)]
        other = expression["parts"]
        merged, i, j = [], 0, 0
        for x, y in [*_matches([e[0] for e in whole], [e[0] for e in other]), (len(whole), len(other))]:
            merged += whole[i:x] + other[j:y]
            if x < len(whole):
                merged.append([whole[x][0], min(whole[x][1], other[y][1]), max(whole[x][2], other[y][2])])
            i, j = x + 1, y + 1
        whole = merged
    return {"parts": whole, "totals": totals}


@lru_cache(maxsize=1 << 14)
def _places(names: tuple[str, ...], expression: str | None) -> tuple[str, ...]:
    """The names of an element's containers, told apart by their places in the host's expression."""
    often = Counter(names)
    out = [n + "+" if often[n] > 1 else n for n in names]
    if not expression:
        return tuple(out)
    whole, seen = json.loads(expression), Counter()
    parts, totals, runs = whole["parts"], whole["totals"], fold(names)
    places = Counter(p[0] for p in parts)
    for x, y in _matches([r[0] for r in runs], [p[0] for p in parts]):
        name, least, greatest = parts[y]
        place = f"{name}@{y}" if places[name] > 1 else name
        for k, at in enumerate(runs[x][3]):
            out[at] = place if greatest == 1 else f"{place}#{k}" if least == greatest else place + "+"
    for i, name in enumerate(names):
        least, greatest = totals.get(name, (0, 0))
        if least == greatest > 1:  # as many everywhere, whatever lies between them
            out[i] = f"{name}#{seen[name]}"
            seen[name] += 1
    return tuple(out)


def _containers(nodes: list[tuple[int, str]]) -> tuple[list[str], dict[int, list[int]]]:
    """Every element's path of names, and the containers within each element."""
    paths, within = [""], defaultdict(list)
    for i, (parent, name) in enumerate(nodes[1:], 1):
        paths.append(f"{paths[parent]}/{name}")
        if _tag(name) not in FLOW:
            within[parent].append(i)
    return paths, within


def slots(nodes: list[tuple[int, str]], expressions: dict[str, str]) -> list[str]:
    """The slot of each element's own text: its path, with places where the host's expressions tell equal names apart."""
    names = [name for _, name in nodes]
    if expressions or any(n > 1 for n in Counter(nodes).values()):
        paths, within = _containers(nodes)
        for parent, own in within.items():
            if len(own) > 1 or paths[parent] in expressions:
                for i, name in zip(own, _places(tuple(nodes[i][1] for i in own), expressions.get(paths[parent]))):
                    names[i] = name
    found = [""]
    for (parent, _), name in zip(nodes[1:], names[1:]):
        found.append(f"{found[parent]}/{name}")
    return found


@lru_cache(maxsize=1 << 16)
def _weight(path: str) -> float:
    """What names say of a text at ``path``: 0 in furniture, little where a class speaks against it, more in a lone article."""
    names = path.split("/")
    if "!" in path:
        return 0.0
    return DOUBTED if "~" in path else TRUSTED if any(_tag(n) in MAIN and n[-1] != "+" and "#" not in n for n in names if n) else 1.0


def _region(worth: dict[str, float]) -> str:
    """The innermost element that holds most of what the slots around it are worth."""
    region, inside = "", {s: w for s, w in worth.items() if w > 0}
    while True:
        shares: dict = defaultdict(float)
        deeper, total = set(), 0.0
        for slot, value in inside.items():
            rest = slot[len(region):]
            value *= _weight(rest)
            total += value
            if rest:
                cut = rest.find("/", 1)
                child = rest if cut < 0 else rest[:cut]
                shares[child] += value
                if cut > 0:
                    deeper.add(child)
        child = max(shares, key=shares.get, default="")
        tag = _tag(child[1:])
        if (not child or not total or shares[child] < MOST * total or tag in FLOW or child[-1] == "+" or "~" in child and child not in deeper
                or _tag(region.rpartition("/")[2]) in MAIN and tag not in MAIN):
            return region
        region += child
        inside = {s: w for s, w in inside.items() if s == region or s.startswith(region + "/")}


@lru_cache(maxsize=1 << 16)
def _container(slot: str) -> str | None:
    """The innermost element around a slot that isn't part of a text; null for the page as a whole."""
    names = slot.split("/")
    while names and _tag(names[-1]) in FLOW:
        names.pop()
    return "/".join(names) if names and _tag(names[-1]) not in ("", "html", "body") else None


def main_text(page: str | None, expressions: dict[str, str] = {}, known: dict[str, float] = {}) -> str:
    """The page's main text, chosen by the expressions and the slots' worth that are ``known`` of its host.

    A slot is worth its usual number of characters outside links, 0 as a menu
    and -1 as template. Slots that aren't known go by the page itself.
    """
    nodes, found = parse(page)
    places = slots(nodes, expressions)
    worth: dict = defaultdict(float)
    for node, text, _ in found:
        worth[places[node]] += len(text)
    worth = {s: known.get(s, n) for s, n in worth.items()}
    region = _region(worth)
    trusted = any(_tag(n) in MAIN for n in region.split("/"))
    # What always reads the same belongs to the article if it stands in one, or beside text that changes.
    changing = {_container(s) for s, w in worth.items() if w > 0} - {None}
    chosen, titles = [], []
    for i, (node, text, _) in enumerate(found):
        slot = places[node]
        value, within = worth[slot], slot == region or slot.startswith(region + "/")
        path = slot[len(region):] if within else slot
        if "!" in path or "~" in path or value < 0 and not (within and (trusted or _container(slot) in changing)):
            continue
        title = _tag(slot.rpartition("/")[2]) == "h1"
        if within and (value != 0 or title or any(_tag(n) in MAIN for n in slot.split("/"))):
            chosen.append((i, text, title))
        elif title:
            titles.append((i, text, title))
    if not any(title for *_, title in chosen):
        chosen = sorted(chosen + titles)
    return " ".join(text for _, text, _ in chosen)


def host_of(url: Column) -> Column:
    """The host named in a web address, in lower case; null without one."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(host, F.lit(""))


def expressions(pages: DataFrame) -> DataFrame:
    """For each host and path of an element, the expression (JSON) of the containers within, where names alone don't tell them apart."""

    def streams(batches):
        for batch in batches:
            seen = set()
            for host, page in zip(batch["host"].to_pylist(), batch["html"]):
                nodes, _ = parse(page.as_py())
                paths, within = _containers(nodes)
                for parent, own in within.items():
                    seen.add((host, paths[parent], tuple(nodes[i][1] for i in own)))
            rows = [(host, path, json.dumps(stream(names), sort_keys=True)) for host, path, names in seen]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(3)], ["host", "path", "expression"])

    def aligned(rows: pa.Table) -> pa.Table:
        whole = align([json.loads(x) for x in sorted(set(rows["expression"].to_pylist()))])
        return pa.table({"host": rows["host"][:1], "path": rows["path"][:1], "expression": pa.array([json.dumps(whole, sort_keys=True)], pa.string())})

    schema = "host string, path string, expression string"
    found = pages.where("host is not null").select("host", "html").mapInArrow(streams, schema).distinct()
    found = found.groupBy("host", "path", F.pmod(F.xxhash64("expression"), F.lit(64)).alias("part")).applyInArrow(aligned, schema)
    found = found.groupBy("host", "path").applyInArrow(aligned, schema)

    def telling(batches):
        for batch in batches:
            totals = [json.loads(x)["totals"] for x in batch["expression"].to_pylist()]
            yield batch.filter(pa.array([any(greatest > 1 for _, greatest in x.values()) for x in totals], pa.bool_()))

    return found.mapInArrow(telling, schema)


@lru_cache(maxsize=256)
def _by_path(found: str | None) -> dict[str, str]:
    return {x["path"]: x["expression"] for x in json.loads(found or "[]")}


@lru_cache(maxsize=256)
def _by_slot(found: str | None) -> dict[str, float]:
    return {x["slot"]: x["worth"] for x in json.loads(found or "[]")}


def _with_expressions(pages: DataFrame, found: DataFrame) -> DataFrame:
    own = found.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list(F.struct("path", "expression")))).alias("expressions"))
    return pages.join(own, "host", "left")


def wrappers(pages: DataFrame, found: DataFrame | None = None) -> DataFrame:
    """The text slots of each host's wrapper outside furniture: host, slot, times, pages, and what it is worth (see main_text).

    times is '' for a slot that every page has once, '?' optional, '+' repeated, '*' both.
    ``found`` are the hosts' expressions, if at hand.
    """

    def count(batches):
        for batch in batches:
            rows = defaultdict(lambda: [0, 0, 0, 0, None, None, set()])
            for host, page, known in zip(batch["host"].to_pylist(), batch["html"], batch["expressions"]):
                nodes, texts = parse(page.as_py())
                places = slots(nodes, _by_path(known.as_py()))
                own = defaultdict(lambda: [0, 0, 0, []])
                for node, text, linked in texts:
                    if "!" not in places[node]:
                        slot = own[places[node]]
                        slot[0] += 1
                        slot[1] += len(text)
                        slot[2] += linked
                        slot[3].append(text)
                # Pages that differ in advertisements alone are copies.
                telling = [s for s in own if "~" not in s] or list(own)
                whole = xxhash.xxh64_intdigest("\n".join(t for s in telling for t in own[s][3])) >> 1
                for path, (n, chars, linked, parts) in [*own.items(), (None, (1, 0, 0, []))]:
                    row, digest = rows[host, path], xxhash.xxh64_intdigest(" ".join(parts)) >> 1
                    row[0] += 1
                    row[1] = max(row[1], n)
                    row[2] += chars
                    row[3] += linked
                    row[4] = digest if row[4] is None else min(row[4], digest)
                    row[5] = digest if row[5] is None else max(row[5], digest)
                    if len(row[6]) < SAME_ON:
                        row[6].add(whole)
            keys, values = list(rows), list(rows.values())
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[i] for k in keys], pa.string()) for i in range(2)] + [pa.array([v[i] for v in values], pa.int64()) for i in range(6)]
                + [pa.array([list(v[6]) for v in values], pa.list_(pa.int64()))],
                ["host", "slot", "pages", "most", "chars", "linked", "least_text", "greatest_text", "different"])

    pages = pages.where("host is not null").select("host", "html")
    seen = _with_expressions(pages, expressions(pages) if found is None else found).select("host", "html", "expressions").mapInArrow(
        count, "host string, slot string, pages long, most long, chars long, linked long, least_text long, greatest_text long, different array<long>")
    merged = seen.groupBy("host", "slot").agg(
        *(F.sum(c).alias(c) for c in ("pages", "chars", "linked")), F.max("most").alias("most"),
        (F.min("least_text") == F.max("greatest_text")).alias("constant"),
        F.size(F.array_distinct(F.flatten(F.collect_list("different")))).alias("different"))
    # The null slot stands for the page as a whole.
    all_pages = F.max(F.when(F.col("slot").isNull(), F.col("pages"))).over(Window.partitionBy("host"))
    optional, repeated = F.col("pages") < F.col("all_pages"), F.col("most") > 1
    worth = (F.when(F.col("constant") & (F.col("different") >= SAME_ON), -1.0).when(F.col("linked") >= LINKED * F.col("chars"), 0.0)
             .otherwise((F.col("chars") - F.col("linked")) / F.col("pages")))
    return merged.withColumn("all_pages", all_pages).where("slot is not null").select(
        "host", "slot", F.when(optional & repeated, "*").when(optional, "?").when(repeated, "+").otherwise("").alias("times"), "pages", worth.alias("worth"))


def extract(pages: DataFrame) -> DataFrame:
    """Every page's page_id, url and text: the main text with single spaces, empty where there is none.

    ``pages`` has page_id, url and html. A null html counts as empty. Pages
    without a host have no wrapper and are read alone. Repeated rows stay, and
    an empty table gives no rows.
    """
    scratch = Scratch(pages.sparkSession, "html-text")
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    found = scratch.save(expressions(pages), "expressions")
    # A slot of a single page is worth what that page shows.
    known = wrappers(pages, found).where("pages > 1 or worth <= 0").groupBy("host").agg(
        F.to_json(F.collect_list(F.struct("slot", "worth"))).alias("slots"))
    known = scratch.save(known, "slots")

    def read(batches):
        for batch in batches:
            texts = [main_text(page.as_py(), _by_path(own.as_py()), _by_slot(worth.as_py()))
                     for page, own, worth in zip(batch["html"], batch["expressions"], batch["slots"])]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return _with_expressions(pages, found).join(known, "host", "left").select("page_id", "url", "html", "expressions", "slots").mapInArrow(
        read, "page_id long, url string, text string")
