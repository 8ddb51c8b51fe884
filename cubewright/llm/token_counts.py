"""Count a document's tokens, in all and for each of its fields or sections.

The whole document is encoded once. A byte-level token stands for a known
number of bytes, so running sums give every token's span; spans are joined to
the sections' spans, and a token that crosses a border goes to one section by
an explicit rule. The counts of the sections therefore add up to the document's.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubewright.llm import byte_bpe

RULES = ("first", "most")


def lines_of(text: Column) -> Column:
    """A text's lines as sections, each with its line break."""
    return F.split(F.coalesce(text, F.lit("")), "(?<=\\n)")


@lru_cache(maxsize=2)
def _token_bytes(tokenizer: str) -> np.ndarray:
    return byte_bpe.load(tokenizer).token_bytes()


def section_tokens(token_sizes: np.ndarray, section_sizes: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens of each section and how many tokens crossed a border; sizes are in bytes.

    ``first`` gives a crossing token to the section that holds its first byte,
    ``most`` to the one that holds most of it, the earliest of several.
    """
    borders = np.cumsum(section_sizes)
    ends = np.cumsum(token_sizes)
    starts = ends - token_sizes
    owner = np.searchsorted(borders, starts, side="right")
    crossing = np.flatnonzero(np.searchsorted(borders, ends, side="left") > owner)
    if rule == "most":
        lows = borders - section_sizes
        for token in crossing.tolist():
            inside = np.minimum(borders, ends[token]) - np.maximum(lows, starts[token])
            owner[token] = int(np.argmax(inside))
    return np.bincount(owner, minlength=len(section_sizes)), len(crossing)


def count_tokens(df: DataFrame, sections: Column, tokenizer: str, rule: str = "first", out: str = "tokens") -> DataFrame:
    """``df`` with a struct column ``out``: ``total``, ``crossing`` and ``by_section``.

    ``sections`` is an array of strings that make up the document end to end.
    Null and empty sections have no tokens; a null array counts as no section.
    An existing column ``out`` is replaced.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    @F.arrow_udf("struct<total: long, crossing: long, by_section: array<long>>")
    def counted(documents: pa.Array) -> pa.Array:
        bpe, sizes, rows = byte_bpe.load(tokenizer), _token_bytes(tokenizer), []
        parts = lambda document: [part or "" for part in document.as_py() or ()]
        for document, encoded in zip(documents, bpe.encode("".join(parts(document)) for document in documents)):
            ids = np.frombuffer(encoded, byte_bpe.ID_TYPE)
            widths = np.array([len(part.encode("utf-8", "surrogatepass")) for part in parts(document)], np.int64)
            by_section, crossing = section_tokens(sizes[ids], widths, rule)
            rows.append({"total": len(ids), "crossing": crossing, "by_section": by_section.tolist()})
        return pa.array(rows, pa.struct([("total", pa.int64()), ("crossing", pa.int64()), ("by_section", pa.list_(pa.int64()))]))

    # Marked so that Spark never encodes again for a filter on the counts.
    return df.withColumn(out, counted.asNondeterministic()(sections))
