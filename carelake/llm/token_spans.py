"""Token counts of the parts of a document, from one encoding of the whole document.

Encoding each part alone gives other tokens than encoding the document, so the
counts of its parts would not add up.  Here the whole text is encoded once, the
byte span of each token follows from the token lengths, and the spans are joined
to the sections' spans.  A token that crosses the border of a section is
allocated by a rule:

* ``start``: to the section that holds its first byte;
* ``middle``: to the section that holds its middle byte, so to the larger part;
* ``share``: to each section in proportion to its bytes in it.

Sections may overlap or leave gaps; a token outside all sections counts for none.
When the sections cover the text once, their counts add up to the text's tokens.
A null or empty text has one empty section and no tokens.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.llm.frames import texts

RULES = ("start", "middle", "share")
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_LINE_END = re.compile("\n")


def line_spans(text: str | Column) -> Column:
    """The lines of a text, each with its line break, as (start, end) in characters."""

    @F.arrow_udf("array<struct<start:int,end:int>>")
    def spans(column: pa.Array) -> pa.Array:
        rows = []
        for text in texts(column):
            cuts = [0, *(m.end() for m in _LINE_END.finditer(text))]
            if cuts[-1] < len(text) or len(cuts) == 1:
                cuts.append(len(text))
            rows.append([{"start": a, "end": b} for a, b in zip(cuts, cuts[1:])])
        return pa.array(rows, SPANS)

    return spans.asNondeterministic()(text)


def count_spans(text: str, starts: np.ndarray, ends: np.ndarray, tokenizer, rule: str) -> np.ndarray:
    """Tokens of each section of one text."""
    borders = np.concatenate([[0], np.cumsum(tokenizer.lengths[tokenizer.ids(text)])])
    if not text.isascii():
        data = np.frombuffer(text.encode(), np.uint8)
        places = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        starts, ends = places[starts], places[ends]
    if rule == "share":
        upto = np.interp([starts, ends], borders, np.arange(len(borders)))
    else:
        anchors = borders[:-1] if rule == "start" else (borders[:-1] + borders[1:] - 1) // 2
        upto = np.searchsorted(anchors, [starts, ends]).astype(float)
    return np.maximum(upto[1] - upto[0], 0)


def section_tokens(text: str | Column, sections: str | Column, tokenizer: Broadcast, rule: str = "middle") -> Column:
    """Token counts (``array<double>``) of a text's sections, in the order of ``sections``.

    ``sections`` is an array of (start, end) in characters; null means none.
    Positions outside the text are moved to its nearest end.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    @F.arrow_udf("array<double>")
    def counts(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, spans in batches:
            flat = spans.flatten()
            starts, ends = (flat.field(k).fill_null(0).to_numpy(zero_copy_only=False) for k in (0, 1))
            sizes = [n or 0 for n in pc.list_value_length(spans).to_pylist()]
            stops = np.cumsum([0, *sizes])
            found = [
                count_spans(t, np.clip(starts[a:b], 0, len(t)), np.clip(ends[a:b], 0, len(t)), tokenizer.value, rule)
                for t, a, b in zip(texts(column), stops, stops[1:])
            ]
            yield pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.concatenate([[], *found])))

    return counts.asNondeterministic()(text, sections)
