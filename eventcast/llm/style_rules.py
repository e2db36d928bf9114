"""Which elements a page's style sheets hide.

Only selectors of one element are known: a tag, classes and an id, in any combination. Rules for
elements inside others, for states like hovering, and for certain media are left out.
"""

from __future__ import annotations

import re

SELECTOR = re.compile(r"(?:\*|[\w-]+)?(?:[.#][\w-]+)*")
DECLARED = re.compile(r"(?<![\w-])(display|visibility)\s*:\s*([\w-]+)", re.I)
HIDING = frozenset(("none", "hidden", "collapse"))


def declared(css: str) -> dict[str, bool]:
    """Whether declarations hide an element, for each of ``display`` and ``visibility`` that they set."""
    return {name.lower(): value.lower() in HIDING for name, value in DECLARED.findall(css) if value.lower() != "inherit"}


class StyleRules:
    """Rules of all sheets read so far; of those that fit, the most specific wins, then the last."""

    def __init__(self):
        self.rules: dict[str, dict[frozenset[str], dict[str, tuple]]] = {}
        self.count = 0

    def read(self, css: str) -> None:
        first, *others = css.split("/*")
        in_block = False  # of a rule like @media, which holds other rules
        for part in (first + "".join(c.partition("*/")[2] for c in others)).split("}"):
            head, brace, body = part.rpartition("{")
            head = head.rpartition(";")[2]
            in_block = bool(brace) and (in_block or "{" in head)
            if in_block or "@" in head or not (found := declared(body)):
                continue
            for selector in map(str.strip, head.split(",")):
                if selector and SELECTOR.fullmatch(selector):
                    self._add(selector, found)

    def _add(self, selector: str, found: dict[str, bool]) -> None:
        names = re.findall(r"[.#]?[\w-]+", selector) or ["*"]
        names = [n if n[0] in ".#" else n.lower() for n in names]
        self.count += 1
        rank = (sum(n[0] == "#" for n in names), sum(n[0] == "." for n in names), names[0][0] not in ".#*", self.count)
        kept = self.rules.setdefault(names[-1], {}).setdefault(frozenset(names), {})
        kept.update({name: (rank, hides) for name, hides in found.items()})

    def of(self, tag: str, attrs: dict[str, str | None]) -> dict[str, bool]:
        """What the sheets and the element's own style say about it, like :func:`declared`."""
        own = declared(attrs.get("style") or "")
        if not self.rules:
            return own
        names = {"*", tag, f"#{attrs.get('id')}", *(f".{c}" for c in (attrs.get("class") or "").split())}
        best: dict[str, tuple] = {}
        for name in names:
            for needed, found in self.rules.get(name, {}).items():
                if needed <= names:
                    best |= {k: v for k, v in found.items() if k not in best or v > best[k]}
        return {k: hides for k, (_, hides) in best.items()} | own
