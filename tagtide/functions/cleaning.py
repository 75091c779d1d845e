"""Text cleaning expressions. Each operates on the full text and preserves nulls."""

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    translate,
    trim,
    when,
)

# Regex character class body: Unicode whitespace and the separators U+001C to U+001F.
WHITESPACE = r"\s\x0B\x1C-\x1F\x85\p{Z}"

# Patterns removed during cleaning: mentions, repost markers, links, the placeholder for a removed
# link, and punctuation. The default punctuation includes 'â', the first character of an incorrectly
# decoded curly quote (mojibake); '#' and the backslash are not treated as punctuation.
MENTION = r"@[A-Za-z][A-Za-z0-9_-]+"
REPOST_MARKER = rf"RT[{WHITESPACE}]{MENTION}"
LINK = rf"http[^{WHITESPACE}]+"
SHORT_LINK = rf"bit[^\n]ly/[^{WHITESPACE}]+"
LINK_PLACEHOLDER = "[link]"
TIDY_PUNCTUATION = "!\"$%&'()*+,-./:;<=>?@[]^_`{|}~•"
PUNCTUATION = TIDY_PUNCTUATION + "â"

# A Hangul syllable decomposes arithmetically into jamo: a leading consonant, a vowel and an optional trailing one.
_HANGUL_FIRST, _HANGUL_LAST = 0xAC00, 0xD7A3
_HANGUL_LEADS = "".join(map(chr, range(0x1100, 0x1113)))
_HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_HANGUL_TAILS = "".join(map(chr, range(0x11A8, 0x11C3)))


def _remove_patterns(text: Column, *patterns: str) -> Column:
    for pattern in patterns:
        text = regexp_replace(text, pattern, "")
    return text


def strip_mentions(text: Column) -> Column:
    """Remove ``RT @name`` markers, then all remaining ``@name`` mentions."""
    return _remove_patterns(text, REPOST_MARKER, MENTION)


def strip_links(text: Column, tidy: bool = False) -> Column:
    """Remove links and the link placeholder.

    By default, the placeholder's *characters* are trimmed from both ends, so ``like a link``
    becomes ``e a ``. With ``tidy=True``, only the literal placeholder is removed, wherever it occurs.
    """
    text = _remove_patterns(text, LINK, SHORT_LINK)
    placeholder = lit(LINK_PLACEHOLDER)
    return replace(text, placeholder) if tidy else btrim(text, placeholder)


def unwrap_hashtags(text: Column) -> Column:
    """Remove the first ``#`` in each whitespace-delimited token, keeping the hashtag text."""
    return regexp_replace(text, f"#([^{WHITESPACE}]+)", "$1")


def strip_punctuation(text: Column, punctuation: str = PUNCTUATION) -> Column:
    """Replace each run of ``punctuation`` characters with a single space."""
    if not punctuation:
        return text
    char_class = "".join(rf"\x{{{ord(character):X}}}" for character in punctuation)
    return regexp_replace(text, f"[{char_class}]+", " ")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space, without trimming."""
    return regexp_replace(text, f"[{WHITESPACE}]+", " ")


def strip_digits(text: Column) -> Column:
    """Remove ASCII digits."""
    return _remove_patterns(text, "[0-9]+")


def squeeze_repeats(text: Column) -> Column:
    """Collapse runs of three or more identical characters to two, except for line feeds."""
    # The possessive quantifier is matched iteratively, so a very long run cannot overflow the stack.
    return regexp_replace(text, r"([^\n])\1{2,}+", "$1$1")


def clean_text(text: Column, punctuation: str = PUNCTUATION) -> Column:
    """Lowercase the text and remove mentions, links, hashtag signs, punctuation and digits.

    Digits are removed last and nothing is trimmed, so leading, trailing and double spaces can remain.
    """
    words = unwrap_hashtags(lower(strip_links(strip_mentions(text))))
    return strip_digits(collapse_whitespace(strip_punctuation(words, punctuation)))


def tidy_text(text: Column, punctuation: str = TIDY_PUNCTUATION) -> Column:
    """Clean text like :func:`clean_text`, but keep words intact and separated by single spaces."""
    words = unwrap_hashtags(lower(strip_links(strip_mentions(text), tidy=True)))
    return trim(
        collapse_whitespace(strip_digits(strip_punctuation(words, punctuation)))
    )


@cache
def _base_characters() -> tuple[str, str]:
    """Return ``translate`` arguments mapping characters whose NFD form is one base plus marks to that base."""
    base_by_char = {}
    for character in filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    ):
        decomposed = unicodedata.normalize("NFD", character)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != character:
            base_by_char[character] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def _decompose_hangul(text: Column) -> Column:
    def to_jamo(character: Column) -> Column:
        offset = F.ascii(character) - _HANGUL_FIRST
        n_tails = len(_HANGUL_TAILS) + 1
        lead = (offset / (n_tails * len(_HANGUL_VOWELS))).cast("int")
        vowel = (offset / n_tails).cast("int") % len(_HANGUL_VOWELS)
        tail = offset % n_tails
        jamo = concat(
            substring(lit(_HANGUL_LEADS), lead + 1, 1),
            substring(lit(_HANGUL_VOWELS), vowel + 1, 1),
            when(tail > 0, substring(lit(_HANGUL_TAILS), tail, 1)).otherwise(""),
        )
        return when(offset.between(0, _HANGUL_LAST - _HANGUL_FIRST), jamo).otherwise(
            character
        )

    has_hangul = text.rlike(f"[{chr(_HANGUL_FIRST)}-{chr(_HANGUL_LAST)}]")
    return when(
        has_hangul, array_join(transform(split(text, ""), to_jamo), "")
    ).otherwise(text)


def strip_accents(text: Column) -> Column:
    """Apply canonical decomposition (NFD) and remove combining marks: ``ação`` becomes ``acao``."""
    return _remove_patterns(
        translate(_decompose_hangul(text), *_base_characters()), r"\p{M}"
    )


def strip_special_chars(text: Column) -> Column:
    """Keep only letters, decimal digits and whitespace."""
    return _remove_patterns(text, rf"[^\p{{L}}\p{{Nd}}{WHITESPACE}]")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return ~text.rlike(r"\P{IsWhite_Space}")
