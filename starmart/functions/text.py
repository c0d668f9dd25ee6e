"""Text cleaning expressions: Unicode-aware strip, missing-value tokens, title case.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.defaults import COUNTRY_ALIASES, MISSING_TEXT, MISSING_TOKENS

# Unicode White_Space plus the information separators U+001C..U+001F: the set
# that Python's str.strip() removes. Spark's trim only removes the space.
WHITESPACE_CLASS = (
    "[\\x{9}-\\x{D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_EDGE_SPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# The same characters as a set for trim(), which scans the edges without a regex.
WHITESPACE_CHARS = "".join(
    chr(c) for c in [*range(0x9, 0xE), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                     0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and NBSP included).

    Most texts begin and end with a visible ASCII character; they are returned without a search.
    """
    c = _col(c)
    edges = F.ascii(c).between(0x21, 0x7E) & F.ascii(F.substring(c, -1, 1)).between(0x21, 0x7E)
    return F.when(edges, c).otherwise(F.trim(c, F.lit(WHITESPACE_CHARS)))


def is_padded(c: Column | str) -> Column:
    """True when a non-null value changes by stripping."""
    c = _col(c)
    return c.isNotNull() & (strip(c) != c)


def is_missing_stripped(stripped: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True for null, empty text or a missing-value token; the input is already stripped."""
    tokens = list(tokens)
    longest = max((len(t.encode()) for t in tokens), default=0)
    return stripped.isNull() | (stripped == "") | ((F.octet_length(stripped) <= longest) & stripped.isin(tokens))


def is_missing(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True for null, or text that is empty or a missing-value token once stripped."""
    return is_missing_stripped(strip(c), tokens)


def present_or_null(stripped: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """An already stripped value, or null when it is missing."""
    s, tokens = _col(stripped), list(tokens)
    longest = max((len(t.encode()) for t in tokens), default=0)
    return F.when((F.octet_length(s) > longest) | ~s.isin("", *tokens), s)


def stripped_or_null(c: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """The stripped text, or null when the value is missing."""
    s = strip(c)
    return F.when(~is_missing_stripped(s, tokens), s)


def clean_text(c: Column | str, missing_text: str = MISSING_TEXT,
               tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Stripped text with case kept; a missing value becomes ``missing_text``."""
    return F.coalesce(stripped_or_null(c, tokens), F.lit(missing_text))


def title_case(c: Column | str) -> Column:
    """Title case as text editors do it: in every maximal run of letters the
    first letter is upper-cased and the rest lower-cased; other characters stay.

    ``initcap`` only splits on white space ('Guinea-bissau'), so the text is cut
    into letter and non-letter runs and each letter run is capitalised. Plain words
    between spaces, the common case, need no cutting.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit("\\p{L}+|\\P{L}+"), 0)
    capitalised = F.transform(
        pieces,
        lambda p: F.when(
            p.rlike("^\\p{L}"),
            F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ).otherwise(p),
    )
    return F.when(_col(c).rlike("^[A-Za-z]+( [A-Za-z]+)*\\z"), F.initcap(_col(c))).when(
        _col(c).isNotNull(), F.array_join(capitalised, ""))


def alias_map(aliases: dict[str, str]) -> Column:
    """A literal map column of lower-case spelling to standard name."""
    items: list[Column] = []
    for k, v in aliases.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def normalize_country(c: Column | str, aliases: dict[str, str] = COUNTRY_ALIASES,
                      missing_text: str = MISSING_TEXT) -> Column:
    """Standardise a raw country: strip (missing becomes 'nan'), map known
    aliases by their lower case, otherwise title-case ('nan' gives 'Nan')."""
    s = clean_text(c, missing_text)
    return F.coalesce(F.try_element_at(alias_map(aliases), F.lower(s)), title_case(s))
