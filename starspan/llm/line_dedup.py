"""Per-host boilerplate removal based on line document frequency.

Menus, footers and advertisements repeat within a site, whereas a line that is common across the
web may still be real content. Line frequencies are therefore computed per host. This module uses
only built-in Spark functions.
"""

import json
from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspan.operators.skew import HotKeys, lookup
from starspan.sources.scratch import resolve_output_dir
from starspan.sources.tables import write_table

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# HTML elements that start a new line.
_BLOCK_ELEMENTS_PATTERN = (
    "address|article|aside|blockquote|body|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|"
    "header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"
)
# Matches the rest of a tag after its name. Quoted values may contain angle brackets. Repetition is
# bounded so that a page full of unclosed tags is still scanned in linear time.
_TAG_TAIL_PATTERN = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+){0,1000}+>"""
_LINE_BREAK_PATTERN = (
    r"(?s)<(?i:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)"
    rf"|/?(?:{_BLOCK_ELEMENTS_PATTERN})\b{_TAG_TAIL_PATTERN})"
)
_TAG_PATTERN = rf"<[A-Za-z/!?]{_TAG_TAIL_PATTERN}"
_ENTITY_PATTERN = r"^(#[0-9]{1,8}|#[xX][0-9A-Fa-f]{1,8}|[A-Za-z0-9]{2,8});"
# HTML 4 named entities, most common first. &nbsp; decodes to a regular space.
_NAMED_ENTITIES = {
    "amp": "&",
    "nbsp": " ",
    "quot": '"',
    "apos": "'",
    "lt": "<",
    "gt": ">",
}
_NAMED_ENTITIES |= {
    name: chr(code_point)
    for name, code_point in name2codepoint.items()
    if name not in _NAMED_ENTITIES
}
_WHITESPACE_CHARS = " \t\r\f\v"
# Hash buckets per host for boilerplate lines, so each membership check scans only one bucket.
_NUM_BUCKETS = 32


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host of an absolute URL without user info or port, or null if none."""
    return F.nullif(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(""))


def extract_visible_text(html: Column | str) -> Column:
    """Strip tags, scripts, styles and comments from HTML, putting each block on its own line."""
    return decode_entities(
        F.regexp_replace(
            F.regexp_replace(html, _LINE_BREAK_PATTERN, "\n"), _TAG_PATTERN, ""
        )
    )


def decode_entities(text: Column) -> Column:
    """Decode named and numeric HTML entities in a single pass, leaving unknown names unchanged."""
    entity_map = F.from_json(F.lit(json.dumps(_NAMED_ENTITIES)), "map<string, string>")

    def decode_segment(segment: Column, index: Column) -> Column:
        entity = F.regexp_extract(segment, _ENTITY_PATTERN, 1)
        digits = F.ltrim(F.lower(entity), F.lit("#x"))
        code_point = (
            F.when(entity.ilike("#x%"), F.conv(digits, 16, 10))
            .otherwise(digits)
            .cast("long")
        )
        character = F.when(
            entity.startswith("#"), _decode_code_point(code_point)
        ).otherwise(entity_map[entity])
        decoded = F.concat(character, F.substr(segment, F.length(entity) + 2))
        return F.when(index == 0, segment).otherwise(
            F.coalesce(decoded, F.concat(F.lit("&"), segment))
        )

    return F.array_join(F.transform(F.split(text, "&"), decode_segment), "")


def remove_boilerplate(pages: DataFrame, *, percent: int = 10) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``percent`` of the ``host``'s pages.

    Lines are trimmed, and blank lines are dropped without being counted. Lines are compared by
    64-bit hash within a host and counted once per page. Every row counts as a page, including
    duplicates and rows with null or empty text. A line that appears on only one page is never
    boilerplate, even on a small host. Pages with a null host are exempt from boilerplate removal.
    Each page is held in task memory as one array of lines, regardless of its length.

    Returns:
        The input rows with the cleaned ``text`` (never null), ``n_lines`` (before removal) and
        ``n_removed``. Existing columns with those names are overwritten.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    spark = pages.sparkSession
    trimmed_lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS)),
    )
    row = F.struct("*").withField("text", F.lit(""))
    page_lines = pages.select(
        "host", F.array_remove(trimmed_lines, "").alias("lines"), row.alias("row")
    )
    page_lines = write_table(page_lines, resolve_output_dir(spark))

    hot_keys = HotKeys.of(page_lines, "host")
    boilerplate = write_table(
        _find_boilerplate_hashes(page_lines, percent, hot_keys),
        resolve_output_dir(spark),
    )
    content_lines = F.filter("lines", lambda line: ~_is_boilerplate(F.xxhash64(line)))
    cleaned_row = (
        F.col("row")
        .withField("text", F.array_join("kept", "\n"))
        .withField("n_lines", F.size("lines").cast("long"))
        .withField("n_removed", (F.size("lines") - F.size("kept")).cast("long"))
    )
    return (
        lookup(page_lines, boilerplate, ["host"], hot=hot_keys)
        .withColumn("kept", content_lines)
        .select(F.inline(F.array(cleaned_row)))
    )


def _decode_code_point(code_point: Column) -> Column:
    """Return the character for a code point, or the replacement character if it is invalid."""
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    encoded = F.unhex(F.lpad(F.hex(code_point), 8, "0"))
    return F.when(is_valid, F.decode(encoded, "UTF-32")).otherwise("\ufffd")


def _line_bucket(line_hash: Column) -> Column:
    return F.pmod(line_hash, F.lit(_NUM_BUCKETS)).cast("int")


def _is_boilerplate(line_hash: Column) -> Column:
    return F.array_contains(
        F.get("boilerplate", _line_bucket(line_hash)), line_hash
    ).eqNullSafe(True)


def _find_boilerplate_hashes(
    page_lines: DataFrame, percent: int, hot: HotKeys
) -> DataFrame:
    """Return the bucketed hashes of each host's boilerplate lines.

    Regardless of page count, a host has fewer hashes than (100 / percent) * mean lines per page.
    """
    pages_with_host = page_lines.where("host IS NOT NULL")
    page_counts = pages_with_host.groupBy("host").agg(F.count("*").alias("host_pages"))
    line_hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    duplicate_lines = (
        pages_with_host.select("host", F.explode(line_hashes).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("pages"))
        .where("pages > 1")
    )
    buckets = F.transform(
        F.sequence(F.lit(0), F.lit(_NUM_BUCKETS - 1)),
        lambda bucket_id: F.filter(
            "found", lambda line_hash: _line_bucket(line_hash) == bucket_id
        ),
    )
    return (
        lookup(duplicate_lines, page_counts, ["host"], "inner", hot=hot)
        .where(F.col("pages") * 100 > F.col("host_pages") * percent)
        .groupBy("host")
        .agg(F.collect_list("line").alias("found"))
        .select("host", buckets.alias("boilerplate"))
    )
