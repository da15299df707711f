"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    char,
    col,
    concat,
    decode,
    get,
    greatest,
    least,
    length,
    lit,
    lpad,
    nullif,
    octet_length,
    sha2,
    shiftleft,
    shiftright,
    substring,
    translate,
    trim,
    unhex,
    when,
)

# Unicode whitespace, plus the separator control characters U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` only removes ASCII spaces."""
    # Fast path: skip the slow whitespace lookup when both ends are visible ASCII.
    trimmed = trim(text)
    ends = trimmed, trimmed.substr(-1, 1)
    has_visible_ends = (least(*ends) > " ") & (greatest(*ends) < "\x7f")
    return when(has_visible_ends, trimmed).otherwise(btrim(trimmed, lit(WHITESPACE)))


def slice_trim(text: Column, start: int, end: int) -> Column:
    """Return the trimmed substring from ``start`` to ``end`` (1-based, inclusive)."""
    return strip(substring(text, start, end - start + 1))


def normalize_ticker(text: Column, upper: bool = False) -> Column:
    """Remove all whitespace and optionally convert to uppercase."""
    ticker = translate(trim(text), WHITESPACE, "")
    return F.upper(ticker) if upper else ticker


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def decode_latin_1(content: Column) -> Column:
    """Decode binary data, or a string of undecoded bytes, as Latin-1."""
    return decode(content.cast("binary"), LATIN_1)


def is_ascii(content: Column) -> Column:
    """Check if all bytes are ASCII. Any other byte, decoded as Latin-1, is two bytes in UTF-8."""
    return octet_length(decode_latin_1(content)) == octet_length(content)


def pack_code(code: Column) -> Column:
    """Pack a string of up to three characters into a long for use in a hash aggregation buffer."""
    shifted_points = (
        shiftleft(F.ascii(code.substr(i + 1, 1)).cast("long"), 21 * i) for i in range(3)
    )
    # Offset each code point by 1 to distinguish U+0000 from a missing character.
    offsets = array(
        *(lit(sum(1 << 21 * i for i in range(n))).cast("long") for n in range(4))
    )
    return sum(shifted_points, get(offsets, length(code)))


def unpack_code(packed: Column) -> Column:
    """Decode a long produced by :func:`pack_code` back into a string."""

    def decode_char(index: int) -> Column:
        code_point = shiftright(packed, 21 * index).bitwiseAND(2**21 - 1) - 1
        encoded = unhex(concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0")))
        return when(code_point < 256, char(code_point)).otherwise(
            decode(encoded, "UTF-32")
        )

    return concat(*map(decode_char, range(3)))


def has_suffix(path: Column, *suffixes: str) -> Column:
    """Check if a path's file extension is one of ``suffixes``, ignoring case."""
    return path.rlike(rf"(?i)\.({'|'.join(suffixes)})\z")


def quoted_col(name: str) -> Column:
    """Reference a top-level column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def fingerprint(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest, which identifies a line at an eighth of its size."""
    return unhex(sha2(text, 256))
