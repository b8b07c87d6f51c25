"""XML payload helpers built on Spark's ``from_xml`` and ``xpath`` functions.

Exported payloads can be truncated or carry junk after the root element.
:func:`cut_after` keeps the text up to the first closing root tag;
:func:`parse_xml` parses once in permissive mode, so a malformed payload
yields a non-null corrupt marker instead of failing the job, and the
``xpath`` functions are evaluated only for well-formed payloads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt_xml"

XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "ignoreSurroundingSpaces": "false",
}


def cut_after(text: Column, closing_tag: str) -> Column:
    """The text up to and including the first ``closing_tag``; the whole text when it has none."""
    return F.when(
        F.instr(text, closing_tag) > 0, F.concat(F.substring_index(text, closing_tag, 1), F.lit(closing_tag))
    ).otherwise(text)


def parse_xml(text: Column, schema_ddl: str) -> Column:
    """Struct parsed from XML by ``schema_ddl`` plus the corrupt-record marker field."""
    return F.from_xml(text, f"{schema_ddl}, {CORRUPT} string", XML_OPTIONS)


def well_formed(parsed: Column) -> Column:
    """True when the payload parsed (its corrupt-record marker is null)."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull()


def first(arr: Column) -> Column:
    """First element of an array of repeated nodes, null when there is none."""
    return F.get(arr, 0)


def first_nested(outer: Column, *path: str) -> Column:
    """First value in document order below repeated nodes: ``outer[*].path[0][*]...``.

    Each level is an array of repeated elements; missing levels count as
    empty, so the result is the first value found in document order.
    """

    def descend(level: Column, rest: tuple[str, ...]) -> Column:
        name, tail = rest[0], rest[1:]
        if not tail:
            return F.flatten(F.transform(level, lambda node: F.coalesce(node[name], F.array())))
        return F.flatten(F.transform(level, lambda node: descend(F.coalesce(node[name], F.array()), tail)))

    return F.get(descend(F.coalesce(outer, F.array()), path), 0)


def guarded_text(ok: Column, doc: Column, path: str) -> Column:
    """All text under the first node at ``path`` (markup removed, entities decoded); null when absent.

    ``xpath`` fails on malformed input and refuses document type
    declarations, so it runs only where ``ok`` holds and no declaration
    stands before the root element. The same characters further on are text.
    """
    safe = ok & ~doc.rlike(r"(?s)^(?:\s|<\?.*?\?>|<!--.*?-->)*<!DOCTYPE")
    return F.when(safe & F.xpath_boolean(doc, F.lit(path)), F.xpath_string(doc, F.lit(path)))
