"""Text extraction from simple single-column PDFs, for environments without a PDF library.

Supports uncompressed or Flate-compressed content streams that use the standard Latin encoding and
draw each line without repositioning. Anything else raises ``NotImplementedError``, so the file is
quarantined as unsupported rather than indexed as garbled text. Other errors mean it is corrupt.
"""

import re
import zlib
from collections.abc import Iterator

_OBJECT_RE = re.compile(
    rb"\b(\d+)\s+\d+\s+obj\b(.*?)(?:\bstream\r?\n(.*?)endstream\s*)?endobj", re.S
)
_UNSUPPORTED_FEATURE_RE = re.compile(
    rb"/(?:ObjStm|Form|Type0|Type3|ToUnicode|Differences|Mac\w+Encoding|FontFile\d?"
    rb"|Symbol|ZapfDingbats)\b"
)
_INVALID_CHAR_RE = re.compile(r"[\0-\x08\x0e-\x1f\x7f\ufffd]")
_REFERENCE_PATTERN = rb"(\d+)\s+\d+\s+R"

_TOKEN_RE = re.compile(rb"\(|<<|<[0-9A-Fa-f\s]*>|%[^\r\n]*|/?[^\s()<>\[\]/%]+")
_PARENTHESIS_RE = re.compile(rb"\\.|[()]", re.S)
_ESCAPE_RE = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.S)
_ESCAPE_SEQUENCES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f"}
_NUMBER_RE = re.compile(rb"[-+]?(?:\d+\.?\d*|\.\d+)")

# PDF text-positioning and text-showing operators.
_TEXT_OFFSET_OPERATORS = {b"Td", b"TD"}
_TEXT_POSITION_OPERATORS = {*_TEXT_OFFSET_OPERATORS, b"T*", b"Tm", b"ET", b"'", b'"'}
_TEXT_SHOW_OPERATORS = {b"Tj", b"TJ", b"'", b'"'}

# Threshold for treating the offset between two strings as a space, in thousandths of the font size.
_WORD_GAP = -200


def read_pages(content: bytes) -> list[str]:
    """Return the text of each page, in reading order."""
    if not content.startswith(b"%PDF-") or not content.rstrip(b"\0\t\n\r ").endswith(
        b"%%EOF"
    ):
        raise ValueError("not a complete PDF file")
    objects, streams = {}, {}
    for object_id, body, stream in _OBJECT_RE.findall(content):
        objects[int(object_id)], streams[int(object_id)] = body, stream
    if _parse_references(content, b"Encrypt") or any(
        map(_UNSUPPORTED_FEATURE_RE.search, objects.values())
    ):
        raise NotImplementedError("its fonts, objects or encryption need a full parser")

    catalog = objects[
        _parse_references(content[content.rindex(b"/Root") :], b"Root")[0]
    ]
    return [
        _extract_page_text(
            b"\n".join(
                _decode_stream(objects[ref], streams[ref])
                for ref in _parse_references(page, b"Contents")
            )
        )
        for page in _iter_pages(objects, _parse_references(catalog, b"Pages")[0])
    ]


def _parse_references(body: bytes, key: bytes) -> list[int]:
    match = re.search(rb"/%s\s*(\[[^\]]*\]|%s)" % (key, _REFERENCE_PATTERN), body)
    return (
        [int(object_id) for object_id in re.findall(_REFERENCE_PATTERN, match[1])]
        if match
        else []
    )


def _iter_pages(objects: dict[int, bytes], object_id: int) -> Iterator[bytes]:
    """Traverse the page tree, removing visited nodes so that a cycle raises ``KeyError``."""
    node = objects.pop(object_id)
    if b"/Kids" not in node:
        yield node
    for child_id in _parse_references(node, b"Kids"):
        yield from _iter_pages(objects, child_id)


def _decode_stream(stream_dict: bytes, stream: bytes) -> bytes:
    for name in re.findall(rb"/(\w+)Decode\b", stream_dict):
        if name != b"Flate":
            raise NotImplementedError(
                f"the stream filter {name.decode()} needs a full parser"
            )
        stream = zlib.decompress(stream)
    return stream


def _extract_page_text(stream: bytes) -> str:
    fragments, operands, position = [], [], 0
    last_number = line_y = None
    while match := _TOKEN_RE.search(stream, position):
        token, position = match[0], match.end()
        if token == b"(":
            end = _find_closing_parenthesis(stream, position)
            operands.append(_ESCAPE_RE.sub(_unescape, stream[position:end]))
            position = end + 1
        elif token.endswith(b">"):
            digits = b"".join(token[1:-1].split()).decode()
            operands.append(bytes.fromhex(digits + "0" * (len(digits) % 2)))
        elif _NUMBER_RE.fullmatch(token):
            last_number = float(token)
            if operands and last_number <= _WORD_GAP:
                operands.append(b" ")
        else:
            # Detecting whether a horizontal move is a word boundary would require glyph widths.
            is_horizontal_move = (
                last_number == line_y
                if token == b"Tm"
                else token in _TEXT_OFFSET_OPERATORS and not last_number
            )
            if is_horizontal_move and fragments and not fragments[-1][-1:].isspace():
                raise NotImplementedError(
                    "text that is placed within a line needs a full parser"
                )
            if token == b"Tm":
                line_y = last_number
            if token in _TEXT_POSITION_OPERATORS and fragments[-1:] != [b"\n"]:
                fragments.append(b"\n")
            if token in _TEXT_SHOW_OPERATORS:
                fragments.extend(operands)
            operands = []
    text = b"".join(fragments).decode("cp1252", errors="replace").strip("\n")
    if _INVALID_CHAR_RE.search(text):
        raise NotImplementedError("its character codes need a full parser")
    return text


def _find_closing_parenthesis(stream: bytes, start: int) -> int:
    depth = 1
    for match in _PARENTHESIS_RE.finditer(stream, start):
        depth += (match[0] == b"(") - (match[0] == b")")
        if depth == 0:
            return match.start()
    raise ValueError("a string in a page is never closed")


def _unescape(escape: re.Match) -> bytes:
    octal, character = escape.groups()
    if octal:
        return bytes([int(octal, 8) & 0xFF])
    return _ESCAPE_SEQUENCES.get(character, character.strip(b"\r\n"))
