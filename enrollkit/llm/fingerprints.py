"""Document fingerprints from Merkle trees.

A text is cut into sections of successive paragraphs. Sections end where their own content
says so, so an edit changes only the branches around it. Digests are joined upwards to one
root: equal roots mean equal texts, and branches that differ show where two texts do.

A fingerprint is the root followed by the least hashes of short pieces of the text, which end
by their content as well. It has a bounded length and tells how alike two texts are, in any script.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollkit.llm.staging import free_names

#: Most piece hashes in a fingerprint. Texts with fewer pieces are compared exactly.
PIECES = 64
_ROOT_DIGITS, _DIGITS = 32, 8


def _bytes_leaving(rest: int) -> str:
    """A class of the bytes that leave ``rest`` when divided by four."""
    return "[" + "".join(f"\\x{byte:02x}" for byte in range(rest, 256, 4)) + "]"


#: At least 12 bytes, up to the next two of which the first leaves 0 and the second 1: about 18 bytes.
#: Only text that repeats a few letters has none for long; its pieces end after 254 bytes.
_END = _bytes_leaving(0) + _bytes_leaving(1)
_PIECE = rf"(?s).{{12}}(?:(?!{_END}).){{0,240}}+.{{0,2}}+|.+"


def merkle_trees(documents: DataFrame, text: str = "text", root: str = "root", sections: str = "sections") -> DataFrame:
    """``documents`` with the columns ``root`` and ``sections``, an array of arrays of paragraph digests.

    Paragraphs are lines. A null text has the tree of an empty one.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    paragraphs, ends = free_names(documents, "paragraphs", "ends")
    n = F.size(paragraphs)
    last = F.filter(F.sequence(F.lit(1), n), lambda i: (F.element_at(paragraphs, i) < "4") | (i == n))
    trees = documents.withColumn(paragraphs, F.transform(lines, lambda line: F.md5(line))).withColumn(ends, last)

    def section(end: Column, i: Column) -> Column:
        before = F.coalesce(F.get(ends, i - 1), F.lit(0))
        return F.slice(paragraphs, before + 1, end - before)

    trees = trees.withColumn(sections, F.transform(ends, section)).drop(paragraphs, ends)
    return trees.withColumn(root, F.md5(F.array_join(F.transform(sections, _digest), "")))


def _digest(parts: Column) -> Column:
    return F.md5(F.array_join(parts, ""))


def edited_paragraphs(sections: Column, others: Column) -> Column:
    """Digests of the paragraphs of ``sections`` that the tree ``others`` lacks.

    Only sections that differ are looked into.
    """
    return F.array_except(F.flatten(F.array_except(sections, others)), F.flatten(F.array_except(others, sections)))


def with_fingerprint(documents: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``documents`` with a fingerprint of the column ``text`` in the column ``name``.

    Null and empty texts have the same fingerprint, which is like no other. All other
    columns stay as they are, whatever their names.
    """
    # One character per byte of UTF-8, so that letters of all scripts are told apart by 256 values.
    by_byte = F.decode(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), "ISO-8859-1")
    pieces = F.regexp_extract_all(by_byte, F.lit(_PIECE), F.lit(0))
    hashes = F.transform(pieces, lambda piece: F.shiftrightunsigned(F.xxhash64(piece), 64 - 4 * _DIGITS))
    least = F.slice(F.array_sort(F.array_distinct(hashes)), 1, PIECES)
    digits = F.transform(least, lambda x: F.lpad(F.lower(F.hex(x)), _DIGITS, "0"))
    root, sections = free_names(documents, "root", "sections")
    trees = merkle_trees(documents, text, root, sections)
    return trees.withColumn(name, F.concat(root, F.array_join(digits, ""))).drop(root, sections)


def likeness(left: str, right: str) -> Column:
    """The share of text that two fingerprint columns have in common, from 0 to 1.

    The shared pieces are estimated from the least hashes of both texts together, and
    set against the mean number of pieces.
    """
    hashes = [F.regexp_extract_all(F.substring(x, _ROOT_DIGITS + 1, PIECES * _DIGITS), F.lit(f".{{{_DIGITS}}}"), F.lit(0)) for x in (left, right)]
    least = F.slice(F.array_sort(F.array_union(*hashes)), 1, PIECES)
    shared = F.size(F.array_intersect(least, F.array_intersect(*hashes)))
    return F.when(F.col(left) == F.col(right), 1.0).otherwise(
        F.coalesce(F.try_divide(2.0 * shared, F.size(least) + shared), F.lit(0.0))
    )
