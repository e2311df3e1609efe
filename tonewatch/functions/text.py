"""Text cleaning and splitting, entirely in built-in expressions."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# What stands between a submission's comments when they are stored as one text.
COMMENT_SEPARATOR = "|----------|"

# White space, as the inside of a character class: Unicode's, plus the four ASCII separators.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Emoji blocks, tag characters, the emoji variation selector and the keycap mark.
EMOJI = r"\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{2B00}-\x{2BFF}\x{E0020}-\x{E007F}\x{FE0F}\x{20E3}"

# The characters that survive each cleaner.
_ALPHANUMERIC = string.ascii_letters + string.digits
_CONTROL_WHITESPACE = "\x0b\x0c\x1c\x1d\x1e\x1f"
_STREAM_ALLOWED_CHARS = _ALPHANUMERIC + _CONTROL_WHITESPACE + "_@$%^*()<>/|{}~"
_TRAINING_ALLOWED_CHARS = _ALPHANUMERIC + _CONTROL_WHITESPACE + " \t\r"


def _to_char_class(characters: Iterable[str]) -> str:
    """The inside of a character class that names each ASCII character on its own.

    Java matches such a class with one table lookup, about twice as fast as a union of ranges.
    """
    return "".join(c if c.isalnum() else f"\\x{ord(c):02x}" for c in characters)


_STREAM_DISALLOWED_CLASS = _to_char_class(
    chr(code) for code in range(128) if chr(code) not in _STREAM_ALLOWED_CHARS
)


def _remove_pattern(text: Column | str, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def _remove_pattern_if(possible: Column, text: Column | str, pattern: str) -> Column:
    """Spare most texts a costly pattern, by a cheap test of whether a match is ``possible``."""
    unchanged = F.col(text) if isinstance(text, str) else text
    return F.when(possible, _remove_pattern(text, pattern)).otherwise(unchanged)


def _has_non_ascii(text: Column | str) -> Column:
    return F.octet_length(text) > F.length(text)


def _replace_literal(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def clean_stream_text(text: Column | str, keep_rt_in_words: bool = False) -> Column:
    """Prepare a live post for scoring and storage.

    Links, non-ASCII characters, mentions, tag signs, the repost mark ``RT``, colons and anchor
    openings are deleted, in that order. Sentence punctuation then becomes single spaces. Case is
    kept, since capitals count as emphasis. Stored texts have ``RT`` removed even inside words
    (``PARTY`` becomes ``PAY``); ``keep_rt_in_words`` removes it only where it stands alone.
    """
    text = _remove_pattern(text, f"http[^{WHITE_SPACE}]+")
    text = _remove_pattern(text, r"[\x80-\x{10FFFF}]")
    text = _replace_literal(_remove_pattern(text, r"@\w+"), "#", "")
    text = (
        _remove_pattern(text, r"\bRT\b")
        if keep_rt_in_words
        else _replace_literal(text, "RT", "")
    )
    text = _remove_pattern(_replace_literal(text, ":", ""), r'<a[ \n\r]href="')
    return F.regexp_replace(text, f"[{_STREAM_DISALLOWED_CLASS}]+", " ")


def clean_training_text(text: Column | str) -> Column:
    """Reduce a text to lower-case ASCII words, as the classifiers take it.

    Links go first. Punctuation and line feeds then vanish without a trace, so ``don't`` becomes
    ``dont``. Cleaning twice equals cleaning once.
    """
    may_have_link = F.contains(text, F.lit("://")) | F.contains(text, F.lit("www."))
    text = _remove_pattern_if(
        may_have_link, text, rf"(?:https?://|www\.)[^{WHITE_SPACE}]+"
    )
    text = _remove_pattern(text, f"[^{_to_char_class(_TRAINING_ALLOWED_CHARS)}]")
    return F.regexp_replace(_replace_literal(F.lower(text), "\t", " "), "  +", " ")


def words(cleaned: Column | str) -> Column:
    """The words of a text that went through either cleaner: the pieces between white space."""
    separators = _to_char_class(" \t\n\r" + _CONTROL_WHITESPACE)
    return F.array_remove(F.split(cleaned, f"[{separators}]"), "")


def is_number(word: Column) -> Column:
    """Whether a word consists of digits only."""
    return word.rlike("^[0-9]+$")


def strip_emoji(text: Column | str) -> Column:
    """Remove emoji and the joiners that follow them. Joiners inside other scripts stay."""
    return _remove_pattern_if(_has_non_ascii(text), text, rf"[{EMOJI}]\x{{200D}}?")


def has_emoji(text: Column | str) -> Column:
    """Whether :func:`strip_emoji` would change the text."""
    return _has_non_ascii(text) & F.regexp_like(text, F.lit(f"[{EMOJI}]"))


def clean_title(title: Column | str) -> Column:
    """The publisher's light cleaner: no emoji, apostrophe endings, dollar amounts or link stubs."""
    return _remove_pattern(
        strip_emoji(title), rf"'[\p{{L}}\p{{N}}_]+|\$[\p{{Nd}}.]+|http[{WHITE_SPACE}]+'"
    )


def join_comments(comments: Column | str, separator: str = COMMENT_SEPARATOR) -> Column:
    """Pack a list of comments into one text. Null elements are skipped; no list gives ``''``."""
    return F.concat_ws(separator, comments)


def split_comments(joined: Column | str, separator: str = COMMENT_SEPARATOR) -> Column:
    """Cut a packed text at every literal separator, keeping empty pieces."""
    return F.split(joined, re.escape(separator))
