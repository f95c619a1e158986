"""Writing line texts into a PAGE file without touching anything else in it.

The XML parser reports the byte offset of every event, so only the text of the lines' own Unicode
elements is exchanged in the original bytes, in the file's own encoding.
"""

from __future__ import annotations

import re
import xml.parsers.expat as expat
from collections.abc import Mapping
from xml.sax.saxutils import escape


def _encoding(data: bytes) -> str:
    if data[:2] == b"\xff\xfe" or data[1:2] == b"\0":
        return "utf-16-le"
    if data[:2] == b"\xfe\xff" or data[:1] == b"\0":
        return "utf-16-be"
    declared = re.match(rb"""\s*<\?xml[^>]*?encoding\s*=\s*["']([\w.-]+)""", data)
    return declared.group(1).decode() if declared else "utf-8"


class _Editor:
    """Collects (start, end, new bytes) for the lines of one file while the parser reads it."""

    def __init__(self, data: bytes, texts: Mapping[tuple[int, int], str]):
        self.data, self.texts, self.encoding = data, texts, _encoding(data)
        self.edits: list[tuple[int, int, bytes]] = []
        self.regions = 0
        self.open: list[dict] = []
        self.parser = expat.ParserCreate()
        self.parser.StartElementHandler, self.parser.EndElementHandler = self.start, self.end
        self.parser.CharacterDataHandler = self.parser.DefaultHandler = lambda _: self.inside()
        self.parser.Parse(data, True)

    def inside(self) -> None:
        """The first event within an element marks where its content starts."""
        if self.open and self.open[-1]["content"] is None:
            self.open[-1]["content"] = self.parser.CurrentByteIndex

    def start(self, name: str, _: dict) -> None:
        self.inside()
        prefix, _, local = name.rpartition(":")
        node = {"name": name, "prefix": prefix and prefix + ":", "local": local, "start": self.parser.CurrentByteIndex, "content": None,
                "lines": 0, "key": None, "text": None, "done": False}
        parent = self.open[-1] if self.open else None
        if local == "TextRegion":
            node["region"] = self.regions
            self.regions += 1
        elif local == "TextLine" and parent and parent["local"] == "TextRegion":
            node["key"] = (parent["region"], parent["lines"])
            parent["lines"] += 1
            node["text"] = self.texts.get(node["key"])
        elif parent and parent["text"] is not None and not parent["done"] and (parent["local"], local) in (("TextLine", "TextEquiv"), ("TextEquiv", "Unicode")):
            node["text"], parent["done"] = parent["text"], True
        self.open.append(node)

    def end(self, _: str) -> None:
        self.inside()
        node, here = self.open.pop(), self.parser.CurrentByteIndex
        if node["text"] is None or node["done"]:
            return
        text, tag = escape(node["text"], {"\r": "&#13;"}), node["prefix"] + "Unicode"
        if node["local"] != "Unicode":
            text = f"<{tag}>{text}</{tag}>"
        if node["local"] == "TextLine":
            text = f"<{node['prefix']}TextEquiv>{text}</{node['prefix']}TextEquiv>"
        if self.data[node["start"]:here].endswith("/>".encode(self.encoding)) and node["content"] == here:  # a self-closed element
            opening = self.data[node["start"]:here].decode(self.encoding)[:-2].rstrip()
            self.edit(node["start"], here, f"{opening}>{text}</{node['name']}>")
        else:
            self.edit(node["content"] if node["local"] == "Unicode" else here, here, text)

    def edit(self, start: int, end: int, text: str) -> None:
        self.edits.append((start, end, text.encode(self.encoding, "xmlcharrefreplace")))


def with_line_texts(data: bytes, texts: Mapping[tuple[int, int], str]) -> bytes:
    """A PAGE file whose lines, by (region, line) position from 0, have new texts; all else stays as it is."""
    written, last = [], 0
    for start, end, new in _Editor(data, texts).edits:
        written += [data[last:start], new]
        last = end
    return b"".join([*written, data[last:]])
