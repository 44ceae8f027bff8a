"""Secrets in texts: known patterns, and strings that compress badly where a secret is expected.

A compressor primed with common identifiers and with the text around a string needs few
bytes for names and prose, and about one byte per character for keys and passwords. What a
string adds to the compressed size of its surroundings is therefore a measure of its novelty.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: The kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: Words near which a novel string counts as a secret: within REACH characters before or after, also across lines,
#: or as near to the start of the next line with text.
SENSITIVE = "password|passwd|passphrase|pwd|secret|token|api_?key|access.?key|private.?key|credential|bearer|authorization"
REACH = 48
_NEAR = re.compile(rf"(?i:{SENSITIVE})", re.ASCII)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~-]{16,}")
_NOT_SPACE = re.compile(r"\S")

_KEY_HEADER = re.compile(r"-----BEGIN (?:[A-Z0-9]+ ){0,4}PRIVATE KEY(?: BLOCK)?-----")
#: The lines of a private key that was cut off before its end mark; line breaks may be escaped.
_KEY_LINES = re.compile(r"(?:(?:\s|\\[nr])+[A-Za-z0-9+/=]{16,})+(?:(?:\s|\\[nr])+[A-Za-z0-9+/]+=+)?")

#: Patterns for a quick look at whole columns; texts that match none hold no span of any kind.
_ANY = rf"(?i:{SENSITIVE})|AKIA|[0-9a-f]{{16}}"

#: Identifiers that are common in code and configuration; they prime the compressor.
IDENTIFIERS = (
    "abstract address algorithm application argument array async attribute authorization await backend boolean "
    "buffer cache callback certificate class client cluster column config connection const constructor container "
    "content context controller cookie count create credential cursor database datetime debug default delete "
    "description destination dictionary directory document element encoding endpoint environment error example "
    "exception execute export extension false filename float format framework function generate global group "
    "handler header hostname http https identifier image implements import index initialize input instance integer "
    "interface invalid iterator javascript json keyword language length library listener localhost location logger "
    "manager memory message metadata method middleware model module namespace network notification number object "
    "operation option organization output package parameter parent password path pattern permission placeholder "
    "platform plugin pointer port position prefix private process production program project property protected "
    "protocol provider public python query queue random receive record reference register release remote repository "
    "request resource response result return schedule schema script secret select sequence server service session "
    "setting signature socket source static status storage stream string structure suffix synchronize system table "
    "target template temporary thread timeout timestamp token transaction transform true type undefined unicode "
    "update upload username utility validate value variable version virtual warning window worker workspace "
    "example_value your_api_key_here changeme placeholder xxxxxxxxxxxxxxxx www.example.com index.html readme.md"
)

#: Characters on each side of a candidate that the compressor sees.
AROUND = 256
#: Share of a candidate's length that its marginal compressed size must reach.
NOVELTY = 0.8


def marginal_bytes(before: str, candidate: str, after: str, compressor) -> int:
    """Compressed bytes that a string adds to the text around it."""
    around = (before + " " + after).encode()
    return len(compressor.compress(around + candidate.encode())) - len(compressor.compress(around))


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as ranges that do not overlap, in ascending order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _touches(merged: list[tuple[int, int]], start: int, end: int) -> bool:
    k = bisect_left(merged, (end,)) - 1
    return k >= 0 and merged[k][1] > start


def _key_blocks(text: str) -> list[tuple[int, int]]:
    """What stands between the header of each private key and its end mark."""
    blocks = []
    for header in _KEY_HEADER.finditer(text):
        start, end = header.end(), text.find("-----", header.end())
        if end < 0 or not text.startswith("-----END", end):
            lines = _KEY_LINES.match(text, start)
            end = lines.end() if lines else start
        body = text[start:end]
        if _CANDIDATE.search(body):
            blocks.append((end - len(body.lstrip()), start + len(body.rstrip())))
    return blocks


def _near_sensitive(text: str, words: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The places where a novel string counts as a secret."""
    places, line_end = [], -1
    for start, end in words:
        places.append((start - REACH, end + REACH))
        if end > line_end:
            line_end = text.find("\n", end)
            line_end = len(text) if line_end < 0 else line_end
            if below := _NOT_SPACE.search(text, line_end):
                places.append((below.start(), below.start() + REACH))
    return _merged(places)


def _candidates(text: str) -> Iterator[tuple[int, int]]:
    """Long strings without spaces, cut at the sensitive words inside them."""
    for m in _CANDIDATE.finditer(text):
        start = m.start()
        for word in _NEAR.finditer(text, *m.span()):
            yield start, word.start()
            start = word.end()
        yield start, m.end()


def find_spans(text: str, compressor) -> list[tuple[str, int, int]]:
    """All spans (kind, start, end) of a text, by start and then kind; ends are exclusive."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    blocks = _key_blocks(text)
    known = _merged([(start, end) for _, start, end in spans] + blocks)
    spans += [("novel", *block) for block in blocks]
    near = _near_sensitive(text, [m.span() for m in _NEAR.finditer(text)])
    last = -1
    for start, end in _candidates(text) if near else ():
        # A value may be wrapped: what follows a secret after nothing but space is looked at too.
        wrapped = last >= 0 and start - last <= REACH and text[last:start].isspace()
        if end - start < 16 or not (wrapped or _touches(near, start, end)) or _touches(known, start, end):
            continue
        string = text[start:end]
        added = marginal_bytes(text[max(0, start - AROUND) : start], string, text[end : end + AROUND], compressor)
        if added >= NOVELTY * len(string):
            spans.append(("novel", start, end))
            last = end
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def secret_spans(docs: DataFrame) -> DataFrame:
    """doc_id and the spans of secrets in each document's whole text.

    ``spans`` is an array of (kind, start, end) in code points, empty for clean, empty and null
    texts. Kinds are: ``assign``, a value of 12 or more characters assigned to a name such as
    password; ``access``, an access-key id; ``hex``, 16 or more lower-case hexadecimal digits;
    ``novel``, another incompressible string near a sensitive word, or the whole body of a private key.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=words, write_content_size=False)
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            found = pc.match_substring_regex(texts, _ANY)
            spans = [
                [{"kind": kind, "start": start, "end": end} for kind, start, end in find_spans(text.as_py(), compressor)]
                if hit
                else []
                for text, hit in zip(texts, found.to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind_type)], ["doc_id", "spans"])

    kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int>>"
    return docs.select("doc_id", "text").mapInArrow(find, schema)
