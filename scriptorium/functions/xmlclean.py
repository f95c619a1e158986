"""Byte-exact removal of the export tool's vendor metadata element from one XML file.

The element to remove is the first ``TranskribusMetadata`` (any prefix, self-closing or paired)
that is a direct child of the first element whose local name ends in ``Metadata``.  The XML
parser reports the byte offset of every event, so the element's exact span is cut out of the
original bytes and nothing else in the file changes.
"""

from __future__ import annotations

import re
import xml.parsers.expat as expat

# Name of the vendor metadata element the export tool writes, and the suffix of the element
# names that can hold it; both are fixed by the export format.
VENDOR_ELEMENT = "TranskribusMetadata"
CONTAINER_SUFFIX = "Metadata"


# Substrings of lower-cased tags (namespace included) that make the loose PAGE test succeed.
LOOSE_ROOT_MARKS = ("pcgts", "pagecontent")
LOOSE_TAG_MARKS = ("page", "textregion", "textline", "coords")
_SEP = " "


def as_utf8(data: bytes | None) -> bytes | None:
    """The text of an XML file in UTF-8, read in the encoding of its byte order mark or declaration.

    Bytes that are not in that encoding are read as ISO-8859-1.  The declaration stays as it is.
    """
    if data is None:
        return None
    declared = re.match(rb"""\s*<\?xml[^>]*?encoding\s*=\s*["']([\w.-]+)""", data)
    encoding = declared.group(1).decode() if declared else "utf-8"
    if data[:2] in (b"\xff\xfe", b"\xfe\xff"):
        encoding = "utf-16"
    elif b"\0" in data[:2]:
        encoding = "utf-16-be" if data[0] == 0 else "utf-16-le"
    try:
        return data.decode(encoding).encode()
    except (UnicodeDecodeError, LookupError):
        return data.decode("latin-1").encode()


def _local(name: str) -> str:
    return name.rsplit(_SEP, 1)[-1]


def _qualified(name: str) -> str:
    """'{namespace}local' as ElementTree writes tags, lower-cased."""
    if _SEP in name:
        ns, local = name.rsplit(_SEP, 1)
        return ("{" + ns + "}" + local).lower()
    return name.lower()


def vendor_span(data: bytes) -> tuple[bool, str | None, bool, tuple[int, int] | None]:
    """(well_formed, root local name, loose PAGE test, byte span of the vendor element or None)."""
    parser = expat.ParserCreate(namespace_separator=_SEP)
    state = {"depth": 0, "root": None, "container": None, "container_done": False, "loose": False,
             "start": None, "target_depth": None, "await_end": False, "span": None}

    def touch() -> None:
        if state["await_end"]:
            state["span"] = (state["start"], parser.CurrentByteIndex)
            state["await_end"] = False

    def on_start(name, attrs):
        touch()
        state["depth"] += 1
        local = _local(name)
        tag = _qualified(name)
        if state["root"] is None:
            state["root"] = local
            state["loose"] = any(m in tag for m in LOOSE_ROOT_MARKS)
        if not state["loose"] and any(m in tag for m in LOOSE_TAG_MARKS):
            state["loose"] = True
        if state["container"] is None and not state["container_done"] and local.endswith(CONTAINER_SUFFIX):
            state["container"] = state["depth"]
        elif (state["container"] is not None and state["span"] is None and state["start"] is None
              and state["depth"] == state["container"] + 1 and local == VENDOR_ELEMENT):
            state["start"] = parser.CurrentByteIndex
            state["target_depth"] = state["depth"]

    def on_end(name):
        touch()
        if state["start"] is not None and state["span"] is None and state["depth"] == state["target_depth"]:
            state["await_end"] = True
            state["target_depth"] = None
        if state["container"] is not None and state["depth"] == state["container"]:
            state["container"] = None
            state["container_done"] = True
        state["depth"] -= 1

    def on_other(*_args):
        touch()

    parser.StartElementHandler = on_start
    parser.EndElementHandler = on_end
    parser.CharacterDataHandler = on_other
    parser.CommentHandler = on_other
    parser.ProcessingInstructionHandler = on_other
    parser.DefaultHandler = on_other
    try:
        parser.Parse(data, True)
    except expat.ExpatError:
        return False, None, False, None
    if state["await_end"]:
        state["span"] = (state["start"], len(data))
    return True, state["root"], state["loose"], state["span"]


def strip_vendor(data: bytes | None) -> dict:
    """well_formed, root, loose_page, removed (the element's text) and cleaned (text
    without it); cleaned is null when the bytes are not in the declared encoding."""
    empty = {"well_formed": False, "root": None, "loose_page": False, "removed": None, "cleaned": None}
    if data is None:
        return empty
    data = bytes(data)
    ok, root, loose, span = vendor_span(data)
    if not ok:
        return empty
    declared = re.match(rb"""\s*<\?xml[^>]*?encoding\s*=\s*["']([\w.-]+)""", data)
    encoding = declared.group(1).decode() if declared else "utf-8"
    out = {"well_formed": True, "root": root, "loose_page": loose, "removed": None, "cleaned": None}
    try:
        if span is None:
            out["cleaned"] = data.decode(encoding)
        else:
            start, end = span
            out["removed"] = data[start:end].decode(encoding)
            out["cleaned"] = (data[:start] + data[end:]).decode(encoding)
    except (UnicodeDecodeError, LookupError):
        pass
    return out
