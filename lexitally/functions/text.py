"""Column expressions for cleaning, splitting and labelling text.

Every function here returns a Column made of Spark's built-in functions, so the
expressions stay inside the JVM and compile into whole-stage generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five ASCII white-space characters that separate tokens: space, tab, LF, CR and
# form feed. Vertical tab and no-break space are deliberately not delimiters.
DELIMITERS = " \t\n\r\f"
SPLIT_PATTERN = "[ \\t\\n\\r\\f]+"

# A token that consists wholly of an optional sign followed by ASCII digits (possibly
# none). \A and \z anchor the whole token; `$` would also match before U+2028.
INTEGER_PATTERN = "\\A[+-]?[0-9]*\\z"

# Byte-order mark that some files carry at the start of their first line.
BOM = "\ufeff"

# Characters with a meaning of their own in a Java regular expression.
_REGEX_META = frozenset(".$|()[]{}^?*+\\")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(text: Column | str) -> Column:
    """Lower-case by the Unicode default mapping, whatever the JVM's locale; null stays null."""
    return F.collate(F.lower(F.collate(_col(text), "UNICODE")), "UTF8_BINARY")


def strip_bom(text: Column | str, line_no: Column | str) -> Column:
    """Remove a byte-order mark that opens line 1 of a file."""
    text, line_no = _col(text), _col(line_no)
    return F.when((line_no == 1) & text.startswith(BOM), F.substr(text, F.lit(2))).otherwise(text)


def literal_character(pattern: str) -> str | None:
    """The single character a pattern matches literally, or None for any other regex.

    A pattern is a literal character when it is one non-meta character, or a backslash
    followed by one character that is neither a letter nor a digit (Java treats such an
    escape as the character itself).
    """
    if len(pattern) == 1 and pattern not in _REGEX_META:
        return pattern
    if len(pattern) == 2 and pattern[0] == "\\" and not pattern[1].isalnum() and pattern[1].isascii():
        return pattern[1]
    return None


def replace_patterns(text: Column | str, patterns: Sequence[str], replacement: str = " ") -> Column:
    """Replace every match of each pattern by `replacement`, one pattern after another.

    Runs of consecutive single-character patterns are fused into one `translate`, which
    maps each of those characters to the replacement without a regex pass. Replacing
    single characters by a space commutes with itself, so fusing a run cannot change the
    result; other patterns keep their place in the sequence, because a pattern can match
    text that an earlier one already replaced.
    """
    out = _col(text)
    run: list[str] = []

    def flush(col: Column) -> Column:
        if not run:
            return col
        chars = "".join(dict.fromkeys(run))
        run.clear()
        if len(replacement) == 1:
            return F.translate(col, chars, replacement * len(chars))
        return F.regexp_replace(col, "[" + "".join("\\" + c if not c.isalnum() else c for c in chars) + "]", replacement)

    for pattern in patterns:
        ch = literal_character(pattern)
        if ch is not None:
            run.append(ch)
            continue
        out = flush(out)
        out = F.regexp_replace(out, pattern, _quote_replacement(replacement))
    return flush(out)


def _quote_replacement(s: str) -> str:
    return s.replace("\\", "\\\\").replace("$", "\\$")


def token_array(text: Column | str) -> Column:
    """Split text on runs of the five delimiters; leading runs are trimmed first.

    The only empty element left is the single one produced by an empty or blank text,
    so positions of the non-empty tokens start at 0 and are consecutive.
    """
    return F.split(F.trim(_col(text), F.lit(DELIMITERS)), SPLIT_PATTERN, -1)


def long_tokens(text: Column | str, patterns: Sequence[str], min_length: int) -> Column:
    """The tokens of at least `min_length` code points, once each match of each pattern is a space.

    Where the last patterns are single characters, those only separate tokens, like the
    delimiters: one search finds what stands between them, without a changed copy of the text.
    """
    patterns, apart = list(patterns), list(DELIMITERS)
    while patterns and literal_character(patterns[-1]) is not None:
        apart.append(literal_character(patterns.pop()))
    between = "[^" + "".join(f"\\x{{{ord(c):x}}}" for c in dict.fromkeys(apart)) + "]"
    found = f"{between}{{{max(1, min_length)},}}+"
    return F.regexp_extract_all(replace_patterns(text, patterns), F.lit(found), F.lit(0))


def is_integer(token: Column | str) -> Column:
    """Whether a token is an optional sign and ASCII digits; those all sort before ':', most words do not."""
    return (_col(token) < ":") & _col(token).rlike(INTEGER_PATTERN)


def code_points(s: Column | str) -> Column:
    """Length in Unicode code points (a letter outside the basic plane counts once)."""
    return F.length(_col(s))


def file_name_of(path: Column | str) -> Column:
    """Text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def is_hidden(file_name: Column | str) -> Column:
    """A folder reader skips names that start with '_' or '.'."""
    name = _col(file_name)
    return name.startswith("_") | name.startswith(".")


def collection_of(path: Column | str, root: str = "/corpus/") -> Column:
    """The folder directly under `root` that a path sits in."""
    import re

    return F.regexp_extract(_col(path), "^" + re.escape(root) + "([^/]*)/", 1)


def report_label(file_name: Column | str) -> Column:
    """Report label: drop the last extension, then every hyphen.

    The last extension is a final '.' and what follows it, when that '.' is not the first
    character. Case, spaces, accents and earlier dots are kept: 'act-89.txt.bak' gives
    'act89.txt' and '.notes' stays '.notes'.
    """
    stem = F.regexp_replace(_col(file_name), "(?s)(?<=.)\\.[^.]*\\z", "")
    return F.translate(stem, "-", "")


def report_line(rank: Column | str, word: Column | str, cnt: Column | str) -> Column:
    """Report line '<rank>: <word>, <count>', for example '1: mast, 4'."""
    return F.concat(
        _col(rank).cast("string"), F.lit(": "), _col(word), F.lit(", "), _col(cnt).cast("string")
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from `earlier` to `later`, rounded down."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def is_blank(s: Column | str) -> Column:
    """Empty or only white space."""
    return _col(s).rlike("\\A\\s*\\z")
