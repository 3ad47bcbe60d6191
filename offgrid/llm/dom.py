"""A small tolerant HTML reader: elements as parallel lists, and features of each element."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import numpy as np

# Quotes count only where a value starts, as in browsers. The last form reads tags whose quotes never close.
_OTHER = r"<!--(?:.*?-->|.*)|<[!?/](?![a-zA-Z])[^>]*+>|<!doctype[^>]*+>"
_QUOTED = r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>"""
_PLAIN = r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>"
_MARKUP = re.compile(f"{_OTHER}|{_QUOTED}|{_PLAIN}", re.S | re.I)
_PLAIN_MARKUP = re.compile(f"{_OTHER}|{_PLAIN}", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TOKEN = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Their contents are neither markup nor page text and go on to their own closing tag.
RAW = {name: re.compile(rf"</{name}(?![^\s/>])[^>]*>", re.I)
       for name in "script style title textarea iframe noscript".split()}
# Their contents are markup but not page text.
HIDDEN = frozenset("svg math select button template object".split())
# Inside these a hidden element can hold blocks of text; elsewhere such a block shows that it was left open.
HOLDERS = frozenset("template object foreignobject annotation-xml".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var".split())
# A new element of the key closes an open element of the value.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
# Closing an open paragraph or list item never reaches beyond these.
SCOPE = frozenset("html body article section main aside nav header footer div ul ol dl table form blockquote".split())

TAG_GROUPS = {name: k for k, names in enumerate((
    "nav menu", "footer", "header", "aside", "form fieldset input", "ul ol li dl dt dd", "article main",
    "p h1 h2 h3 h4 h5 h6 pre blockquote figure figcaption", "table tr td th tbody thead", "div section body html"))
    for name in names.split()}
# Words in class, id and role that tell what an element is for.
PURPOSES = {name: k for k, names in enumerate((
    "nav navigation menu breadcrumb breadcrumbs navbar topbar toolbar pagination pager header masthead footer copyright",
    "ad ads adv advert advertisement banner sponsor sponsored promo promotion adsense",
    "cookie cookies consent notice notification alert popup modal overlay gdpr disclaimer warning message",
    "comment comments reply replies discussion disqus respond reader readers feedback",
    "sidebar side aside widget rail related recommended more popular trending teaser tags",
    "share social follow subscribe newsletter signup login search form contact",
    "article content post entry main story body text prose maincontent articlebody"))
    for name in names.split()}
N_FEATURES = 12 + 10 + 7 + 7


class Hidden(list):
    """Names of the open elements of a hidden part, outermost first, and how often each is open."""

    def __init__(self) -> None:
        super().__init__()
        self.count = Counter()

    def append(self, name: str) -> None:
        super().append(name)
        self.count[name] += 1

    def close(self, name: str) -> None:
        """Close the innermost element called ``name`` and all in it."""
        gone = None
        while gone != name:
            gone = self.pop()
            self.count[gone] -= 1

    def clear(self) -> None:
        super().clear()
        self.count.clear()


class Page:
    """Block elements of a page in document order; text lies in the nearest block, cut where blocks begin or end."""

    def __init__(self, html: str):
        self.tag, self.parent, self.hints, self.tags = ["html"], [-1], [()], [0]
        self.links = [0]
        # (element, text, whether it follows the text before in one block)
        self.runs: list[tuple[int, str]] = []
        self._read(html)

    def _read(self, html: str) -> None:
        open_, at, held, in_link = [0], 0, [], 0
        # how many elements of each name are open, so that a stray closing tag costs no search
        names = Counter()
        # the open hidden element and the open elements in it
        hidden = Hidden()
        # beyond the last bracket there is no tag
        last, markup = html.rfind(">") + 1, _MARKUP

        def flush() -> None:
            text = _SPACE.sub(" ", unescape("".join(held))).strip()
            if text:
                self.runs.append((open_[-1], text))
            held.clear()

        while at < last and (m := markup.search(html, at)):
            tag = m.groups("")
            if markup is _MARKUP and tag[4]:
                tag, markup = tag[3:], _PLAIN_MARKUP
            closing, name, rest = tag[0], tag[1].lower(), tag[2]
            if m.start() > at and not hidden:
                held.append(html[at:m.start()])
                if in_link:
                    self.links[open_[-1]] += m.start() - at
            at = m.end()
            if not name:
                continue
            if name in RAW and not closing:
                if not rest.endswith("/"):
                    end = RAW[name].search(html, at)
                    at = end.end() if end else len(html)
                held.append(" ")
                continue
            if hidden and not self._leaves(hidden, name, closing, rest, names):
                continue
            if name in INLINE or name in VOID:
                if name == "br":
                    held.append(" ")
                elif name == "hr":
                    flush()
                elif name == "a":
                    in_link = 0 if closing else 1
                self.tags[open_[-1]] += not closing
                continue
            if closing:
                if names[name]:
                    flush()
                    in_link = 0
                    while names[name] and (gone := self.tag[open_.pop()]):
                        names[gone] -= 1
                        if gone == name:
                            break
                continue
            if name in HIDDEN:
                if not rest.endswith("/"):
                    hidden.append(name)
                held.append(" ")
                continue
            flush()
            in_link = 0
            ends = CLOSES.get(name, ()) if name in CLOSES else {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
            for k in range(len(open_) - 1, 0, -1) if any(names[e] for e in ends) else ():
                if self.tag[open_[k]] in ends:
                    names.subtract(self.tag[e] for e in open_[k:])
                    del open_[k:]
                    break
                if self.tag[open_[k]] in SCOPE:
                    break
            if name in ("html", "body") and name in self.tag[:2]:
                continue
            words = [w for a in _ATTRIBUTE.findall(rest) for w in _TOKEN.findall("".join(a).lower())] if rest else ()
            self.tag.append(name)
            self.parent.append(open_[-1])
            # tags such as nav or article state a purpose themselves
            words = [*words, name] if name != "body" else words
            self.hints.append(tuple({PURPOSES[w] for w in words if w in PURPOSES}))
            self.tags.append(1)
            self.links.append(0)
            open_.append(len(self.tag) - 1)
            names[name] += 1
        if not hidden:
            held.append(html[at:])
        flush()

    @staticmethod
    def _leaves(hidden: Hidden, name: str, closing: str, rest: str, names: Counter) -> bool:
        """Follow a tag inside a hidden element; whether the tag belongs to the page around it and so ends it."""
        if name in INLINE or name in VOID:
            return False
        if closing:
            if hidden.count[name]:
                hidden.close(name)
                return False
            ends = names[name] > 0
        else:
            # buttons often hold a div for their label
            held = any(hidden.count[h] for h in HOLDERS)
            ends = name in TAG_GROUPS and not held and (name != "div" or not hidden.count["button"])
            if not ends and not rest.endswith("/"):
                hidden.append(name)
        if ends:
            hidden.clear()
        return ends

    def features(self) -> np.ndarray:
        """One row per element: subtree sizes and densities, depth, siblings, kind of tag, purpose words."""
        n = len(self.tag)
        own, marks, begin = [0] * n, [0] * n, [0] * n
        total = 0
        for k, text in self.runs:
            begin[k] = begin[k] or total
            own[k] += len(text)
            marks[k] += text.count(".") + text.count(",")
            total += len(text)
        text, links, tags, marks, paragraphs = own[:], self.links[:], self.tags[:], marks, [t == "p" for t in self.tag]
        children: list[list[int]] = [[] for _ in range(n)]
        for k in range(n - 1, 0, -1):
            up = self.parent[k]
            text[up] += text[k]
            links[up] += links[k]
            tags[up] += tags[k]
            marks[up] += marks[k]
            paragraphs[up] += paragraphs[k]
            begin[up] = min(begin[up] or begin[k], begin[k] or begin[up])
            children[up].append(k)
        out = np.zeros((n, N_FEATURES), "f4")
        depth = [0] * n
        alike = Counter(zip(self.parent, self.tag))
        for k in range(n):
            up = self.parent[k]
            row = out[k]
            if k:
                depth[k] = depth[up] + 1
                row[29:36] = np.maximum(out[up, 22:29], out[up, 29:36])
                near = children[up]
                row[4:7] = (near[0] - k) / max(1, near[0] - near[-1]), len(near), alike[up, self.tag[k]] / len(near)
            size = text[k] or 1
            row[:4] = text[k] ** 0.5, min(1.0, links[k] / size), text[k] / (1 + tags[k]), depth[k]
            row[7:12] = marks[k] / size, paragraphs[k], own[k] ** 0.5, text[k] / (total or 1), begin[k] / (total or 1)
            group = TAG_GROUPS.get(self.tag[k])
            if group is not None:
                row[12 + group] = 1
            for purpose in self.hints[k]:
                row[22 + purpose] = 1
        return out
