"""Column expressions for text cleaning, tokenization and counting."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex character class contents. Whitespace is Unicode White_Space plus the separators U+001C to
# U+001F. The ranges after \p{Nd} are decimal digits too recent for Java 17's Unicode tables.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
DECIMAL_DIGITS = r"\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}"

# Characters of Unicode numeric type Digit: superscripts, subscripts, circled digits and the like.
OTHER_DIGITS = (
    r"\xB2\xB3\xB9\x{1369}-\x{1371}\x{19DA}\x{2070}\x{2074}-\x{2079}\x{2080}-\x{2089}"
    r"\x{2460}-\x{2468}\x{2474}-\x{247C}\x{2488}-\x{2490}\x{24EA}\x{24F5}-\x{24FD}\x{24FF}"
    r"\x{2776}-\x{277E}\x{2780}-\x{2788}\x{278A}-\x{2792}\x{10A40}-\x{10A43}"
    r"\x{10E60}-\x{10E68}\x{11052}-\x{1105A}\x{1F100}-\x{1F10A}"
)

# Java's regex engine checks character class ranges one by one, but quickly matches runs of
# explicitly listed ASCII characters. The functions below use such runs as a fast path and check
# only the remaining characters against the Unicode classes.
_PLAIN_RUN = f"[ {string.ascii_letters}.,]+"
_DECIMAL = f"[{DECIMAL_DIGITS}]"

# PDF parsers read rotated chart axes backwards, so "Apr-17" becomes "71-rpA". The pattern has
# no word boundaries and also turns "10-year" into "r"; WHOLE_DATE_CODE preserves such terms.
DATE_CODE = rf"{_DECIMAL}{_DECIMAL}-[a-zA-Z]{{3}}"

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
CHART_DATE = rf"{_DECIMAL}{_DECIMAL}-(?i:{'|'.join(month[::-1] for month in MONTHS)})"
WHOLE_DATE_CODE = rf"(?<![\p{{L}}\p{{N}}]){CHART_DATE}(?![\p{{L}}\p{{N}}])"


def strip_date_codes(text: Column | str, pattern: str = DATE_CODE) -> Column:
    """Remove date codes in a single pass. New matches created by a removal are left in place."""
    if pattern in (DATE_CODE, WHOLE_DATE_CODE):
        return F.regexp_replace(text, f"({_PLAIN_RUN})|{pattern}", "$1")
    return F.regexp_replace(text, pattern, "")


def _replace_whitespace_with_spaces(text: Column | str) -> Column:
    """Replace whitespace between words with ASCII spaces."""
    segments = F.regexp_extract_all(text, F.lit(f"(?:[ -~]+|[^{WHITE_SPACE}])++"), 0)
    return F.array_join(segments, " ")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    # No newlines remain, so a newline can mark every second space in a run. Three literal
    # replacements then collapse runs of any length much faster than a regex.
    marked = F.replace(_replace_whitespace_with_spaces(text), F.lit("  "), F.lit(" \n"))
    return F.trim(F.replace(F.replace(marked, F.lit("\n ")), F.lit("\n")))


def clean_text(text: Column | str, date_pattern: str | None = DATE_CODE) -> Column:
    """Remove date codes, unless ``date_pattern`` is ``None``, then normalize whitespace."""
    return normalize_whitespace(
        strip_date_codes(text, date_pattern) if date_pattern else text
    )


def words(text: Column | str) -> Column:
    """Split text into words on whitespace, preserving order."""
    return F.array_remove(F.split(_replace_whitespace_with_spaces(text), " "), "")


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z and leave other characters unchanged. ASCII-only text takes a fast path."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        lowercased
    )


def extract_terms(text: Column) -> Column:
    """Extract runs of letters, marks and numbers in order, lowercasing A-Z. Empty for null."""
    lowercased = lower_ascii(F.coalesce(text, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def terms(text: Column) -> Column:
    """Return the distinct terms from ``extract_terms``."""
    return F.array_distinct(extract_terms(text))


def has_words(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. False for null."""
    return F.coalesce(F.regexp_like(text, F.lit(f"[^{WHITE_SPACE}]")), F.lit(False))


def word_count(text: Column | str) -> Column:
    """Count the words in arbitrary text. Zero for null."""
    return F.coalesce(F.array_size(words(text)), F.lit(0)).cast("long")


def normalized_word_count(text: Column | str) -> Column:
    """Count the words in whitespace-normalized text without splitting it."""
    byte_length = F.octet_length(text)
    space_count = byte_length - F.octet_length(F.replace(text, F.lit(" ")))
    return F.when(byte_length > 0, space_count + 1).otherwise(0).cast("long")


def digit_count(text: Column | str) -> Column:
    """Count digits in any script, including superscripts and circled digits."""
    remaining = F.regexp_replace(text, _PLAIN_RUN, "")
    return F.regexp_count(
        remaining, F.lit(f"[0-9]|[{DECIMAL_DIGITS}{OTHER_DIGITS}]")
    ).cast("long")


def digest(text: Column | str) -> Column:
    """Return a 32-byte SHA-256 hash to shuffle instead of the text when only equality matters."""
    return F.unhex(F.sha2(text, 256))


def split_into_word_chunks(text: Column | str, chunk_size: int) -> Column:
    """Split whitespace-normalized text into consecutive chunks of up to ``chunk_size`` words."""
    if chunk_size < 1:
        raise ValueError(f"a chunk must hold at least one word, not {chunk_size}")
    return F.regexp_extract_all(
        text, F.lit(f"[^ ]+(?: [^ ]+){{0,{chunk_size - 1}}}+"), 0
    )
