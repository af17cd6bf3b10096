"""Cut elements out of XML text and leave every other character as it is."""

from __future__ import annotations

import re
from collections.abc import Collection
from xml.parsers import expat

_START_TAG = re.compile(rb"""<(?:[^>"']|"[^"]*"|'[^']*')*>""")


def cut_elements(xml_text: str, tag: str, attribute: str, values: Collection[str]) -> str:
    """A well-formed document without the ``tag`` elements, at any depth, whose ``attribute`` is one of ``values``.

    White space around the attribute's value doesn't matter. An element goes with all that it contains.
    """
    data = xml_text.encode()
    cuts: list[tuple[int, int]] = []
    level, begin, outer = 0, 0, 0  # outer: level of the element that is being cut, 0 outside of one

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal level, begin, outer
        level += 1
        if not outer and name == tag and attributes.get(attribute, "").strip() in values:
            begin, outer = parser.CurrentByteIndex, level

    def end(_name: str) -> None:
        nonlocal level, outer
        if level == outer:
            last = _START_TAG.match(data, begin).end()
            if data[last - 2:last] != b"/>":  # not an empty-element tag, so an end tag follows
                last = data.index(b">", parser.CurrentByteIndex) + 1
            cuts.append((begin, last))
            outer = 0
        level -= 1

    parser = expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.Parse(xml_text, True)
    kept = zip([0, *(last for _, last in cuts)], [*(first for first, _ in cuts), len(data)])
    return b"".join(data[first:last] for first, last in kept).decode()
