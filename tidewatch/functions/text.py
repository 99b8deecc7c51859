"""Column builders for the token rules of post text.

Every rule is a native Spark expression: no Python runs per row.  The rules
follow the conventions of the trend analyses this library serves:

* tokens are separated by U+0020 only, so tabs, newlines and punctuation stay
  inside a token, and empty tokens between double spaces are kept;
* a token is compared with the stop set after lower-casing and stripping
  every character up to U+0020 at both ends, but the token itself is kept as
  written;
* lengths are counted in UTF-16 code units, so one emoji outside the Basic
  Multilingual Plane counts as two.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: stripped from both ends of a token before a
# stop-word lookup, and from both ends of each stop-list line.
EDGE_CHARS = "".join(chr(code) for code in range(0x21))

# Code points that take two UTF-16 code units.
SUPPLEMENTARY_CHAR = r"[\x{10000}-\x{10FFFF}]"

TOKEN_SEPARATOR = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_tokens() -> Column:
    return F.array().cast("array<string>")


def split_tokens(text: Column | str) -> Column:
    """Text split at every U+0020, keeping empty tokens; null text gives []."""
    text = _col(text)
    return F.when(text.isNull(), empty_tokens()).otherwise(F.split(text, TOKEN_SEPARATOR, -1))


def stop_key(token: Column) -> Column:
    """The form of a token that is looked up in the stop set."""
    return F.btrim(F.lower(token), F.lit(EDGE_CHARS))


def is_stop_word(token: Column, stop: Iterable[str]) -> Column:
    return stop_key(token).isin(list(stop))


def utf16_length(token: Column) -> Column:
    return F.length(token) + F.regexp_count(token, F.lit(SUPPLEMENTARY_CHAR))


def utf16_longer_than(token: Column, n: int) -> Column:
    """True when the token has more than n UTF-16 code units.

    The cheap code-point length decides most tokens; the regular expression
    only runs for short ones (``Or`` short-circuits in generated code).
    """
    return (F.length(token) > n) | (utf16_length(token) > n)


def is_noise(token: Column, stop: Iterable[str]) -> Column:
    """Noise for word counts: a stop word, under 2 UTF-16 units, '&'-prefixed or holding U+0027."""
    return (
        is_stop_word(token, stop)
        | ~utf16_longer_than(token, 1)
        | token.startswith("&")
        | token.contains("'")
    )


def is_link(token: Column) -> Column:
    """A web link: starts with 'http://' or holds 'https://' anywhere (case-sensitive)."""
    return token.startswith("http://") | token.contains("https://")


def is_hashtag(token: Column, stop: Iterable[str]) -> Column:
    """A hashtag: '#'-prefixed, over 3 UTF-16 units, no stop word, no 'https://' inside.

    A token starting with '#' cannot also start with 'http://' or 'https://',
    so only the containment test of the link rule matters here.
    """
    return (
        token.startswith("#")
        & utf16_longer_than(token, 3)
        & ~token.contains("https://")
        & ~is_stop_word(token, stop)
    )


def is_mention(token: Column) -> Column:
    return token.startswith("@")


def hashtags(text: Column | str, stop: Iterable[str]) -> Column:
    """The post's hashtags in order, repeats and case kept."""
    stop = list(stop)
    return F.filter(split_tokens(text), lambda t: is_hashtag(t, stop))


def words(text: Column | str, stop: Iterable[str]) -> Column:
    """The post's lower-cased words without stop words and links.

    Trailing spaces are removed before splitting, so trailing empty tokens do
    not appear; leading and inner empty tokens remain unless the empty string
    is a stop word.  Text of spaces only gives no words.
    """
    text = _col(text)
    stop = list(stop)
    lowered = F.lower(text)
    body = F.rtrim(lowered)
    kept = F.filter(
        F.split(body, TOKEN_SEPARATOR, -1),
        lambda w: ~(F.btrim(w, F.lit(EDGE_CHARS)).isin(stop) | is_link(w)),
    )
    blank = (body == F.lit("")) & (lowered != F.lit(""))
    return F.when(text.isNull() | blank, empty_tokens()).otherwise(kept)


def keyword_literal(keyword: str) -> Column:
    """The keyword lower-cased by Spark, so it matches text lowered the same way."""
    return F.lower(F.lit(keyword))


def keyword_matches(words_col: Column, keyword: str | Column) -> Column:
    """Number of words containing the keyword as a literal substring."""
    kw = keyword_literal(keyword) if isinstance(keyword, str) else keyword
    return F.size(F.filter(words_col, lambda w: w.contains(kw)))


def may_contain_keyword(text: Column | str, keyword: str | Column) -> Column:
    """Cheap row pre-filter: a word can only contain the keyword if the lowered text does."""
    kw = keyword_literal(keyword) if isinstance(keyword, str) else keyword
    return F.lower(_col(text)).contains(kw)
