"""Reading HTML into a tree of containers with text blocks, and matching the trees of two pages."""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that run along in a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt s samp small span strike "
    "strong sub sup time tt u var wbr "
    "math semantics maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace "
    "msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover annotation annotation-xml".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text for readers; the first row ends only at its own end tag.
RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())
UNSEEN = RAW | frozenset("head noscript template svg canvas object video audio select button".split())
#: An element that a new one of the same kind ends.
ENDS_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
PAGE_PARTS = frozenset("nav header footer aside form menu dialog".split())
#: Words in class, id or role that name parts beside the main text.
PART_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "copyright disclaimer discussion disqus footer header legal menu modal nav navbar navigation newsletter notice notices popup promo "
    "promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
MAIN = frozenset({"article", "main"})
#: Elements nested deeper stand side by side at this depth, as in browsers, so that no tree is too deep to match.
DEEPEST = 200

Shape = tuple[str, tuple["Shape", ...]]


class Node:
    __slots__ = ("label", "tag", "children", "named", "chars")

    def __init__(self, tag: str, label: str):
        self.tag, self.label = tag, label
        self.children: list[Node] = []
        self.named = False  # marked by its names alone
        self.chars = 0  # text inside, counted for forms only


def parse(html: str) -> tuple[Node, list[tuple[Node, str, int]]]:
    """The tree, and its text blocks in page order: container, text, characters inside links.

    A container is marked with ``!`` when its tag or names say that it stands beside the main text; a header
    inside an article belongs to the article. Names never mark an article or main element, nor what holds the only
    ones of a page. Inside an article a name counts in full only if all its words name such parts; one with other words
    too, as in ``social-history``, gives the mark ``?``: a hint that needs more evidence. A form around the only article or
    most of the text is no mark. Formulas are text, without the source that may come with them.
    """
    root = Node("", "")
    stack, blocks = [root], []
    parts: list[str] = []
    forms: list[Node] = []  # the open ones
    framing: list[Node] = []  # all of them
    mains: list[list[Node]] = []  # the outermost article and main elements, each with the marked elements around it
    linked = links = skip = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            blocks.append((stack[-1], text, linked))
            for node in forms:
                node.chars += len(text)
        parts.clear()
        linked = 0

    while at < len(html):
        found = TAG.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text and not skip:
            text = unescape(text)
            parts.append(text)
            linked += len(text) if links else 0
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        closing = bool(found[1])
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                parts.append(" ")
            elif tag.startswith("annotation") and not closing:
                end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = end.end() if end else at
            continue
        flush()
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                skip = max(0, skip - sum(n.tag in UNSEEN for n in stack[depth:]))
                del stack[depth:]
                forms = [n for n in forms if n in stack] if forms else forms
            links = 0
            continue
        if tag in ENDS_ITSELF or stack[-1].tag == "p":
            while len(stack) > 1 and stack[-1].tag in ENDS_ITSELF.get(tag, set()) | {"p"}:
                stack.pop()
        if tag in VOID:
            continue
        tokens = [re.findall(r"[a-z]+", w) for m in NAMES.finditer(found[3]) for w in (m[1] or m[2] or m[3] or "").lower().split()]
        names = sorted({w for token in tokens for w in token})
        inside = any(n.tag in MAIN for n in stack)
        telling = PART_WORDS - {"header"} if inside else PART_WORDS
        part = tag in PAGE_PARTS and not (inside and tag == "header")
        named = tag not in {"html", "body"} | MAIN and any(
            all(w in telling for w in token) if inside else any(w in telling for w in token) for token in tokens if token
        )
        hint = inside and tag not in MAIN and any(w in telling for w in names)
        parent = stack[min(len(stack), DEEPEST) - 1]
        mark = "!" if part or named or len(stack) > DEEPEST and stack[-1].label.endswith("!") else "?" if hint else ""
        node = Node(tag, ".".join([tag, *names]) + mark)
        node.named = named and not part
        if tag in MAIN and not inside:
            mains.append([n for n in stack if n.label.endswith("!")])
        parent.children.append(node)
        if tag == "form":
            forms = [*forms, node]
            framing.append(node)
        if tag in RAW:
            end = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
            at = html.find(">", end.start()) + 1 or len(html) if end else len(html)
            continue
        stack.append(node)
        skip += tag in UNSEEN
    flush()
    if all(mains):
        for node in {id(n): n for around in mains for n in around if n.named or n.tag == "form"}.values():
            node.label = node.label.rstrip("!")
    for node in framing:
        if 2 * node.chars > sum(len(text) for _, text, _ in blocks):
            node.label = node.label.rstrip("!")
    return root, blocks


def shape_of(node: Node, numbers: dict[int, int], count: list[int]) -> Shape:
    """The tree without text; like siblings in a row count once. ``numbers`` gets each node's place in it."""
    numbers[id(node)] = count[0]
    count[0] += 1
    shapes: list[Shape] = []
    for child in node.children:
        before = count[0]
        own = shape_of(child, numbers, count)
        if shapes and shapes[-1] == own:  # the same places as the sibling before
            moved, count[0] = before - (count[0] - before), before
            _renumber(child, numbers, before - moved)
        else:
            shapes.append(own)
    return node.label, tuple(shapes)


def _renumber(node: Node, numbers: dict[int, int], by: int) -> None:
    numbers[id(node)] -= by
    for child in node.children:
        _renumber(child, numbers, by)


@lru_cache(maxsize=1 << 16)
def size(shape: Shape) -> int:
    return 1 + sum(map(size, shape[1]))


@lru_cache(maxsize=1 << 16)
def match(a: Shape, b: Shape) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Simple tree matching: the most nodes that can be paired with labels, parents and order kept.

    Gives the number of pairs and the pairs themselves, as places in both shapes.
    """
    if a[0] != b[0]:
        return 0, ()
    row = [(0, ())] * (len(b[1]) + 1)
    place_a = 1
    for child in a[1]:
        new, place_b = [(0, ())], 1
        for j, other in enumerate(b[1]):
            n, pairs = match(child, other)
            both = row[j][0] + n
            best = max(row[j + 1], new[j], key=lambda x: x[0])
            if n and both > best[0]:
                best = both, (*row[j][1], *((x + place_a, y + place_b) for x, y in pairs))
            new.append(best)
            place_b += size(other)
        row = new
        place_a += size(child)
    return row[-1][0] + 1, ((0, 0), *row[-1][1])


def labels(shape: Shape, above: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    """For every place in a shape, the labels from the root to it."""
    path = (*above, shape[0])
    return [path, *(p for child in shape[1] for p in labels(child, path))]
