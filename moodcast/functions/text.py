"""Text cleaning, tokenizing and word-list scoring as column expressions.

All functions return Spark columns built from built-in expressions (regular
expressions, higher-order array functions and hashed ``IN`` sets), so they
run inside generated code on the executors, on batch and streaming input
alike.  Word lists enter as Python lists of a checked, bounded size (see
``moodcast.sources.word_lists``); Spark turns ``isin`` over such a list into
a hash-set lookup.

Regular expressions use Java syntax.  ``\\w`` is ``[A-Za-z0-9_]`` and ``\\s``
is ``[ \\t\\n\\x0B\\f\\r]`` there, which is exactly the word and space classes
the cleaning rules are defined with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token kept by both tokenizers: lower-case ASCII letters only, whole string.
_LETTERS_ONLY = r"\A[a-z]+\z"

# Markup deleted, in this order, before the naive Bayes tokenizer splits a
# lower-cased post: newlines; 'rt' and the blanks after it; mentions and
# hashtags with and then without leading blanks; links with '://'; links
# written with '//' with and then without trailing blanks.
_LINK_BODY = r"[\w/%.\-]+"
MARKUP_PATTERNS = (
    r"\n",
    r"rt\s+",
    r"\s+@\w+",
    r"@\w+",
    r"\s+#\w+",
    r"#\w+",
    r"htt(?:ps?)?://" + _LINK_BODY,
    r"htt(?:ps?)?//" + _LINK_BODY + r"\s+",
    r"htt(?:ps?)?//" + _LINK_BODY,
)


def normalize_text(text: Column) -> Column:
    """Lower-case, then turn every code point that is not ASCII ``\\w`` into one space.

    Runs of spaces are kept and nothing is trimmed.
    """
    return F.regexp_replace(F.lower(text), r"[^A-Za-z0-9_]", " ")


def cut_at_link(text: Column) -> Column:
    """Drop everything from the first occurrence of ``https`` on."""
    return F.substring_index(text, "https", 1)


def strip_markup(text: Column, keep_word_boundaries: bool = False) -> Column:
    """Lower-case and delete newlines, retweet marks, mentions, hashtags and links.

    The deletions run in a fixed order; 'rt' has no word boundary, so
    'start buying' becomes 'stabuying', as the scorer's training data was
    cleaned.  With ``keep_word_boundaries``, a newline becomes a space and 'rt'
    goes only at the start of a word, so that words stay whole.
    """
    out = F.lower(text)
    for pattern in MARKUP_PATTERNS:
        if keep_word_boundaries and pattern.startswith("rt"):
            pattern = r"(?<!\w)" + pattern
        out = F.regexp_replace(out, pattern, " " if keep_word_boundaries and pattern == r"\n" else "")
    return out


def _letters_only(tokens: Column) -> Column:
    return F.filter(tokens, lambda w: w.rlike(_LETTERS_ONLY))


def remove_words(tokens: Column, words: Sequence[str]) -> Column:
    """Drop listed words from a token array, keeping order and repeats."""
    words = list(words)
    if not words:
        return tokens
    return F.filter(tokens, lambda w: ~w.isin(words))


def word_tokens(text: Column, stop_words: Sequence[str] = (), keep_word_boundaries: bool = False) -> Column:
    """Tokens as the naive Bayes scorer sees them.

    Markup is stripped, the rest is split at runs of non-word characters,
    pieces that are not all lower-case letters are dropped, then stop words.
    """
    pieces = F.split(strip_markup(text, keep_word_boundaries), r"[^A-Za-z0-9_]+", -1)
    return remove_words(_letters_only(pieces), stop_words)


def space_tokens(text: Column, stop_words: Sequence[str] = ()) -> Column:
    """Tokens as the live word-list scorer sees them.

    The text is split at every single space, each piece lower-cased, and
    only pieces made of the letters a-z kept (so 'good,' and pieces holding
    a newline are lost); then stop words are dropped.
    """
    pieces = F.transform(F.split(text, " ", -1), lambda w: F.lower(w))
    return remove_words(_letters_only(pieces), stop_words)


def lexicon_score(tokens: Column, positive: Sequence[str], negative: Sequence[str]) -> Column:
    """Sum +1 per positive and -1 per negative token; positive wins for a word in both."""
    positive, negative = list(positive), list(negative)
    pos = F.lit(False) if not positive else None
    neg = F.lit(False) if not negative else None

    def weight(w: Column) -> Column:
        is_pos = pos if pos is not None else w.isin(positive)
        is_neg = neg if neg is not None else w.isin(negative)
        return F.when(is_pos, F.lit(1)).when(is_neg, F.lit(-1)).otherwise(F.lit(0))

    return F.aggregate(tokens, F.lit(0), lambda acc, w: acc + weight(w))


def feed_line(score: Column, text: Column, width: int = 80) -> Column:
    """Display line: bracketed score of width 2, first line of the text cut to ``width``, then '...'."""
    first_line = F.substring(F.substring_index(text, "\n", 1), 1, width)
    return F.format_string("[ %2d ] %s...", score, first_line)


def keyword_pattern(keywords: Sequence[str]) -> str:
    """Case-insensitive whole-word pattern for any of the keywords.

    A keyword matches when neither neighbour is an ASCII letter, digit or
    underscore, so '#bitcoin' and "bitcoin's" match and 'bitcoins' does not.
    """
    alternatives = "|".join(r"\Q" + k + r"\E" for k in keywords)
    return r"(?i)(?<![A-Za-z0-9_])(?:" + alternatives + r")(?![A-Za-z0-9_])"


def mentions_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return F.coalesce(text.rlike(keyword_pattern(keywords)), F.lit(False))


def hashtags(text: Column) -> Column:
    """Distinct lower-cased hashtags: '#' and a maximal run of ASCII word characters."""
    tags = F.regexp_extract_all(text, F.lit(r"#([A-Za-z0-9_]+)"), 1)
    return F.array_distinct(F.transform(tags, lambda t: F.lower(t)))


def cashtags(text: Column) -> Column:
    """Distinct lower-cased cashtags: '$' and a maximal run of ASCII letters and digits.

    A post mentions asset A exactly when ``lower(A)`` is among these, since the
    run must end at a character that is not a letter or digit.
    """
    tags = F.regexp_extract_all(text, F.lit(r"\$([A-Za-z0-9]+)"), 1)
    return F.array_distinct(F.transform(tags, lambda t: F.lower(t)))


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs 'a b'; empty for fewer than two tokens."""
    n = F.size(tokens)
    pairs = F.zip_with(
        F.slice(tokens, 1, n - 1),
        F.slice(tokens, 2, n - 1),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    return F.when(n >= 2, pairs).otherwise(F.array().cast("array<string>"))
