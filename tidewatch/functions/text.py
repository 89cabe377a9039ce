"""Tokenizer and word-list column expressions.

Three tokenizer profiles exist because the ingesters, the per-language topic job and the
corpus TF-IDF job each cleaned text their own way, and their outputs differ:

* letters -- runs of ``a-z`` in lowercased text, at least two long (ingested headlines);
* lemma   -- English: delete non-letters, split on white space, lemmatize as nouns;
             Hindi, Tamil and others: keep Unicode letters, marks, numbers and underscores;
* spaces  -- English rows cleaned to ASCII letters and white space, every row split on the
             space character only, so tokens may keep a newline or tab inside.

Everything here is a built-in Spark expression (regex, split, higher-order ``filter`` and
``transform``), so tokenizing never leaves the JVM and never shuffles. Word lists are small
fixed tables; ``isin`` over them is planned as a hash-set lookup (``InSet``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode White_Space plus U+001C..U+001F.
WHITESPACE = (r"\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
WHITESPACE_RUN = f"[{WHITESPACE}]+"
BLANK = f"^[{WHITESPACE}]*$"

# Characters the spaces profile keeps in English rows: ASCII letters and the six
# ASCII white-space characters.
SPACES_PROFILE_KEEP = r"a-zA-Z \t\n\x0B\f\r"

# Noun suffix rewrites of the lemmatizer, in the order they are tried:
# s->'', ses->s, ves->f, xes->x, zes->z, ches->ch, shes->sh, men->man, ies->y.
NOUN_SUFFIX_RULES = [("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
                     ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y")]


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column) -> Column:
    """True when a string is empty or only white space (NULL counts as blank)."""
    return F.coalesce(text.rlike(BLANK), F.lit(True))


def letter_runs(text: Column, min_len: int = 2) -> Column:
    """Letters profile without stop words: maximal ``a-z`` runs of the lowercased text.

    The word ``cannot`` is split into ``can`` and ``not`` first, as the ingesters' word
    tokenizer did; runs shorter than ``min_len`` are dropped.
    """
    lowered = F.lower(text_or_empty(text))
    lowered = F.regexp_replace(lowered, "(?<![a-z])cannot(?![a-z])", "can not")
    runs = F.regexp_extract_all(lowered, F.lit("[a-z]+"), F.lit(0))
    if min_len <= 1:
        return runs
    return F.filter(runs, lambda t: F.length(t) >= min_len)


def keep_only(text: Column, kept_class: str) -> Column:
    """Delete every character outside ``kept_class``. Extracting the kept runs and joining
    them is equivalent to a negated-class ``regexp_replace`` and several times faster, since
    the matcher visits runs instead of every deleted character."""
    return F.array_join(F.regexp_extract_all(text, F.lit(f"[{kept_class}]+"), F.lit(0)), "")


def english_words(text: Column) -> Column:
    """Lemma profile, English part before stop words: delete every character that is not
    ``a-z`` or white space, split on white-space runs, split ``cannot``."""
    kept = keep_only(F.lower(text_or_empty(text)), f"a-z{WHITESPACE}")
    # Only letters and white space are left, so a word boundary is a white-space boundary.
    kept = F.regexp_replace(kept, r"\bcannot\b", "can not")
    return F.filter(F.split(kept, WHITESPACE_RUN), lambda t: t != "")


def unicode_words(text: Column, keep_marks: bool = True) -> Column:
    """Lemma profile for non-English rows: delete ASCII digits, then every character that is
    not a letter, combining mark (unless ``keep_marks`` is false), number, underscore or white
    space; split on white-space runs. Non-ASCII digits stay."""
    kept_class = r"\p{L}\p{M}\p{N}_" if keep_marks else r"\p{L}\p{N}_"
    no_digits = F.regexp_replace(F.lower(text_or_empty(text)), "[0-9]+", "")
    kept = keep_only(no_digits, f"{kept_class}{WHITESPACE}")
    return F.filter(F.split(kept, WHITESPACE_RUN), lambda t: t != "")


def space_split(text: Column, clean: Column) -> Column:
    """Spaces profile without stop words. Rows where ``clean`` holds lose every character but
    ASCII letters and ASCII white space; all rows split on the space character alone and lose
    blank tokens. Other white space stays inside tokens."""
    lowered = F.lower(text_or_empty(text))
    cleaned = F.when(clean, keep_only(lowered, SPACES_PROFILE_KEEP)).otherwise(lowered)
    return F.filter(F.split(cleaned, " "), lambda t: ~t.rlike(BLANK))


def without_words(tokens: Column, words: Iterable[str]) -> Column:
    """Drop tokens found in ``words`` (exact, case-sensitive), keeping order and repeats.

    NULL stays NULL and NULL items are kept. ``isin`` over a literal list is planned as a
    hash-set lookup, so the cost per token does not grow with the list.
    """
    words = sorted(set(words))
    if not words:
        return tokens
    return F.filter(tokens, lambda t: F.coalesce(~t.isin(words), F.lit(True)))


def sql_string(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in(var: str, words: Sequence[str]) -> str:
    return f"{var} IN ({', '.join(sql_string(w) for w in words)})" if words else "false"


def noun_lemmas(tokens_column: str, lexicon: Sequence[str], exceptions: Mapping[str, Sequence[str]]) -> Column:
    """Replace each token of the array column ``tokens_column`` by its noun lemma.

    Candidates are the token itself plus either its exception lemmas (when the token is a
    listed irregular form) or one rewrite per matching suffix rule. Among candidates found in
    the lexicon the shortest wins; ties go to the token itself, then rule order, then
    alphabetical order. A token with no known candidate stays as it is.

    The expression is written as SQL so the word lists cross to the JVM as one string instead
    of one call per word; Catalyst plans each ``IN`` list as a hash-set lookup.
    """
    lexicon = sorted(set(lexicon))
    forms = sorted(exceptions)

    def candidate(word: str, order: int) -> str:
        return f"named_struct('n', char_length({word}), 'o', {order}, 'w', {word})"

    rules = ", ".join(
        f"IF(endswith(t, {sql_string(suffix)}), "
        f"{candidate(f'concat(left(t, char_length(t) - {len(suffix)}), {sql_string(repl)})', i)}, NULL)"
        for i, (suffix, repl) in enumerate(NOUN_SUFFIX_RULES, start=1))
    candidates = f"array({candidate('t', 0)}, {rules})"
    if forms:
        table = ", ".join(f"{sql_string(f)}, array({', '.join(sql_string(v) for v in sorted(set(exceptions[f])))})"
                          for f in forms)
        irregular = (f"concat(array({candidate('t', 0)}), "
                     f"transform(try_element_at(map({table}), t), v -> {candidate('v', 1)}))")
        candidates = f"CASE WHEN {sql_in('t', forms)} THEN {irregular} ELSE {candidates} END"
    known = f"filter({candidates}, c -> coalesce({sql_in('c.w', lexicon)}, false))"
    # Every suffix rule ends in "s" or "men"; any other word that is not an irregular form
    # has no candidate but itself.
    may_change = f"(endswith(t, 's') OR endswith(t, 'men') OR {sql_in('t', forms)})"
    return F.expr(f"transform({tokens_column}, t -> CASE WHEN {may_change} "
                  f"THEN coalesce(array_min({known}).w, t) ELSE t END)")
