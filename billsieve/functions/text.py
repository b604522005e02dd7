"""Text expressions: HTML entity decoding, clean text and accent folding.

Everything here builds Spark ``Column`` expressions, so the work runs inside
the JVM (no Python per row).  Spark has no HTML unescape function; entities
are decoded by splitting the text on ``&`` and replacing each chunk's leading
entity reference, which decodes every entity exactly once (``&amp;lt;`` reads
``&lt;``).
"""

from __future__ import annotations

import json
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from billsieve.functions.memo import memo_column

# Letters folded for accent-insensitive matching: lower case, then these
# accented vowels read as plain vowels.  The letter ñ is kept.
FOLD_FROM = "áéíóúü"
FOLD_TO = "aeiouu"

# A quoted attribute value, and the rest of a tag up to its end; a ">" in quotes does not end it.
QUOTED = r"\"[^\"]*+\"|'[^']*+'"
TAG_REST = r"(?:[^>\"']++|" + QUOTED + r"|[\"'])*+"

# A tag, comment or declaration: anything that starts like markup.
TAG_PATTERN = r"<[A-Za-z/!?]" + TAG_REST + ">"

# One entity reference at the start of a chunk that followed an ``&``.
_ENTITY_HEAD = r"^(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]{1,31});"

# Numeric references 128 to 159 mean the characters of Windows-1252, as in old pages.
_LOW = [c for c in range(128, 160) if c not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)]
CONTROL_CODES = "".join(map(chr, _LOW))
WINDOWS_CHARACTERS = bytes(_LOW).decode("cp1252")


def _entity_names() -> str:
    """All named references as one JSON object, those of HTML 4 first: they are the common ones, and lookups go in order."""
    names = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}
    return json.dumps(dict(sorted(names.items(), key=lambda item: item[0] not in name2codepoint)))


@memo_column
def _named_entities() -> Column:
    # One literal, however many names: planning handles few nodes.
    return F.from_json(F.lit(_entity_names()), "map<string,string>")


def _named_entity(ref: Column) -> Column:
    """The character of a named reference, ``NULL`` for unknown names."""
    return F.try_element_at(_named_entities(), ref)


def _numeric_entity(ref: Column) -> Column:
    """The character of a numeric reference; U+FFFD for zero, surrogates and numbers that are no code point."""
    digits = F.regexp_replace(ref, "^#[xX]?0*", "")
    code = F.when(F.length(digits).between(1, 7), F.when(ref.rlike("^#[xX]"), F.conv(digits, 16, 10)).otherwise(digits).cast("bigint"))
    good = ((code > 0) & (code < 0xD800)) | ((code > 0xDFFF) & (code <= 0x10FFFF))
    hex_digits = F.when(good, F.hex(code)).otherwise("FFFD")
    character = F.decode(F.unhex(F.lpad(hex_digits, 8, "0")), "UTF-32")
    return F.translate(character, CONTROL_CODES, WINDOWS_CHARACTERS)


def decode_entities(col: Column | str) -> Column:
    """Decode named and numeric HTML entities once; unknown references stay as written.

    Most texts hold no ``&`` and pass through as they are.
    """
    c = F.col(col) if isinstance(col, str) else col

    def decoded(chunk: Column, ref: Column) -> Column:
        char = F.when(ref.startswith("#"), _numeric_entity(ref)).otherwise(_named_entity(ref))
        rest = F.substring(chunk, F.length(ref) + 2, 1 << 30)
        return F.coalesce(F.when(ref != "", F.concat(char, rest)), F.concat(F.lit("&"), chunk))

    def one(chunk: Column) -> Column:
        # Bind the entity reference once; the lambda variable is then cheap to reuse.
        ref = F.regexp_extract(chunk, _ENTITY_HEAD, 1)
        return F.get(F.transform(F.array(ref), lambda r: decoded(chunk, r)), 0)

    def whole(text: Column) -> Column:
        # Chunk 0 precedes the first "&"; every later chunk follows one.
        parts = F.transform(F.split(text, "&", -1), lambda p, i: F.when(i == 0, p).otherwise(one(p)))
        return F.when(F.contains(text, F.lit("&")), F.array_join(parts, "")).otherwise(text)

    return F.get(F.transform(F.array(c), whole), 0)


def squeeze_spaces(col: Column) -> Column:
    """Turn every run of white space into one space and drop it at both ends."""
    # A single space is right already, so the pattern passes over it.
    return F.trim(F.regexp_replace(col, r"(?U) \s++|[\s&&[^ ]]\s*+", " "))


def clean_text(col: Column | str) -> Column:
    """Visible text of an HTML fragment.

    Each tag becomes a space, entities are decoded once, each white-space run
    becomes one space and the ends are trimmed.  ``NULL`` stays ``NULL``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return squeeze_spaces(decode_entities(F.regexp_replace(c, TAG_PATTERN, " ")))


def clean_or_null(col: Column | str) -> Column:
    """Clean text, with ``NULL`` for an empty result."""
    return F.get(F.transform(F.array(clean_text(col)), lambda text: F.when(text != "", text)), 0)


def strip_controls(col: Column | str) -> Column:
    """Delete newlines and tabs, the plain-text cleanup of a scalar value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, "\n\r\t", "")


def fold(col: Column | str) -> Column:
    """Lower case with accented vowels read as plain ones (``ñ`` stays)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(c), FOLD_FROM, FOLD_TO)


def fold_trim(col: Column | str) -> Column:
    """Folded text with white space trimmed at both ends."""
    return squeeze_ends(fold(col))


def squeeze_ends(col: Column) -> Column:
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def blank_to_null(col: Column | str) -> Column:
    """``NULL`` for a value that is null, empty or only white space; else the trimmed value."""
    c = F.col(col) if isinstance(col, str) else col
    trimmed = squeeze_ends(c)
    return F.when(trimmed != "", trimmed)
