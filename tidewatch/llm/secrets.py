"""Secrets in texts: credential patterns, and strings that pass for random.

Three patterns find what looks like a credential by its form. The rest is found by testing long
strings for randomness: from the characters of a string its encoding is inferred (hexadecimal,
base 32, base 36 or base 64), and its symbols are tested for uniform use, for runs above and below the
middle of the alphabet, for changes between letters and digits, and for serial correlation. Ordinary names and paths fail such tests and
are dismissed. How extreme a result has to be for that follows from all strings of like length in
the corpus, so that the expected share of true secrets among the dismissed stays below a bound.

Everything is a column expression; positions count characters from 0, ends excluded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.expressions import given, in_chunks

# Kinds in the order in which they are listed where two spans start together.
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGNMENT, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
SHORTEST_VALUE = 6
RANDOM = "random"
# Long strings outside assignments. Assignments are matched, too, so that the search passes them over.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
CANDIDATE = f"{ASSIGNED}+|(?<![A-Za-z0-9+/_-])(?:(?!{ASSIGNED})[A-Za-z0-9+/_-]){{20,}}+"
# What such a string holds if it is an assignment, or if an access key or hexadecimal span overlaps it.
FORMAL = "[:=]|[0-9a-f]{23}|AKIA[A-Z0-9]{16}|AKIA[A-Z0-9]*$"

# Alphabets by encoding. A string belongs to the first that holds all its characters, given that
# it mixes digits with letters (and cases, in base 64) as encoded bytes of this length do.
HEX, BASE32 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE36 = "0123456789abcdefghijklmnopqrstuvwxyz"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
# How many capitals, small letters and others, or letters and digits, each alphabet holds, by its size.
SORTS = {64: (26, 26, 12), 32: (26, 6), 36: (10, 26), 16: (10, 6)}

# Expected share of random strings among those dismissed as ordinary.
FALSE_DISMISSALS = 0.05
# Results are ranked by the negative logarithm of their probability, in steps of 1 / LEVELS.
LEVELS, MOST = 20, 40 * 20


_SPANS = "array<struct<start:int,order:int,end:int,kind:string,string:string>>"
# Arrays of spans are built in chunks, since adding to an array copies it.
CHUNK = 100


def _located(text: Column, pattern: str, found: Column, kind: str, order: int) -> Column:
    """Spans of the ``found`` matches, whose places follow from the text between them."""
    gaps = F.transform(F.slice(F.split(text, pattern, -1), 1, F.size(found)), F.length)

    def span(start: Column, hit: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(order).alias("order"), (start + F.length(hit)).alias("end"), F.lit(kind).alias("kind"), hit.alias("string"))

    def extend(done: Column, chunk: Column) -> Column:
        """Adds the spans of a chunk as an array of their own, and the length of all text up to its end."""
        placed = F.aggregate(
            chunk, F.struct(done["at"].alias("at"), F.array().cast(_SPANS).alias("spans")),
            lambda at, part: F.struct((at["at"] + part["gap"] + F.length(part["hit"])).alias("at"),
                                      F.array_append(at["spans"], span(at["at"] + part["gap"], part["hit"])).cast(_SPANS).alias("spans")))
        return given(placed, lambda new: F.struct(new["at"].alias("at"), F.array_append(done["chunks"], new["spans"]).cast(f"array<{_SPANS}>").alias("chunks")))

    chunks = in_chunks(F.arrays_zip(gaps.alias("gap"), found.alias("hit")), CHUNK)
    spans = F.aggregate(chunks, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("chunks")), extend, lambda done: F.flatten(done["chunks"]))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(_SPANS))


def _alphabet(string: Column) -> Column:
    return (F.when(string.rlike("^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$") | string.rlike("^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$"), HEX)
            .when(string.rlike("^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$"), BASE32)
            .when(string.rlike("^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$") | string.rlike("^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$"), BASE36)
            .when(string.rlike("^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"), BASE64))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def surprise(string: Column) -> Column:
    """Negative log probability that random symbols depart as far from randomness as ``string``.

    Six standardised results are added up as squares: the chi-squared statistic of the symbol counts,
    the number of runs, how seldom letters, cases and digits take turns, the share of letters, and the
    serial correlations at distances one and two. Null for strings in no known encoding.
    """
    alphabet = _alphabet(string)
    spelled = F.when(alphabet.isin(HEX, BASE36), F.lower(string)).otherwise(F.translate(string, "-_", "+/"))
    symbols = F.transform(F.filter(F.split(spelled, ""), lambda c: c != ""), lambda c: F.position(c, alphabet) - F.lit(1.0))
    size, length = F.length(alphabet).cast("double"), F.length(string).cast("double")

    def tests(data: Column) -> Column:
        codes, k, n = data["codes"], data["size"], data["length"]
        squares = _total(F.transform(F.array_distinct(codes), lambda v: F.pow(F.size(F.filter(codes, lambda c: c == v)).cast("double"), F.lit(2.0))))
        uniform = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))
        middle = (k - 1) / 2

        def neighbours(step: int, value) -> Column:
            rest = F.size(codes) - step
            return _total(F.zip_with(F.slice(codes, 1, rest), F.slice(codes, 1 + step, rest), value)) / F.sqrt(n - step)

        runs = neighbours(1, lambda a, b: F.when((a > middle) == (b > middle), -1.0).otherwise(1.0))
        same = reduce(lambda rest, of: F.when(k == of[0], sum(part ** 2 for part in of[1]) / of[0] ** 2).otherwise(rest), SORTS.items(), F.lit(0.5))

        def sort(code: Column) -> Column:
            return F.when(k.isin(len(BASE64), len(BASE32)), F.floor(code / 26)).otherwise(F.floor(F.least(code, F.lit(10.0)) / 10))

        turns = neighbours(1, lambda a, b: F.when(sort(a) == sort(b), 1 - same).otherwise(-same)) / F.sqrt(same * (1 - same))
        # Names are mostly small letters, or letters where there is one case.
        common, share = F.when(k == len(BASE32), 0).otherwise(1), F.when(k == len(HEX), 6 / k).otherwise(26 / k)
        letters = (F.size(F.filter(codes, lambda c: sort(c) == common)) - n * share) / F.sqrt(n * share * (1 - share))
        serial = [neighbours(step, lambda a, b: (a - middle) * (b - middle) * 12 / (k * k - 1)) for step in (1, 2)]
        half = reduce(lambda total, z: total + z * z, [runs, *serial, F.greatest(turns, F.lit(0.0)), F.greatest(letters, F.lit(0.0))], F.pow(F.greatest(uniform, F.lit(0.0)), F.lit(2.0))) / 2
        return half - F.log(1 + half + half * half / 2)  # the tail of the sum of six squares

    data = F.array(F.struct(symbols.alias("codes"), size.alias("size"), length.alias("length")))
    return F.when(alphabet.isNotNull(), F.element_at(F.transform(data, tests), 1))


def _length_class(string: Column) -> Column:
    return F.floor(F.log2(F.length(string).cast("double"))).cast("int")


def _level(string: Column) -> Column:
    return F.least(F.floor(surprise(string) * LEVELS), F.lit(MOST)).cast("int")


def dismissal_levels(docs: DataFrame, text_col: str = "text", false_dismissals: float = FALSE_DISMISSALS) -> dict[int, int]:
    """From which level of surprise strings are dismissed as ordinary, by class of length.

    This is the Benjamini-Hochberg procedure over counts of strings by level, of which there are
    a fixed number, so it sees every string of the corpus without sorting any.
    """
    strings = docs.select(F.explode(F.regexp_extract_all(F.col(text_col).cast("string"), F.lit(CANDIDATE), F.lit(0))).alias("string"))
    strings = strings.where(~F.col("string").rlike(FORMAL))
    counts = (strings.select(_length_class(F.col("string")).alias("length_class"), _level(F.col("string")).alias("level"))
              .where("level is not null").groupBy("length_class", "level").agg(F.count("*").alias("strings")))
    own = Window.partitionBy("length_class")
    ranked = counts.withColumns({"beyond": F.sum("strings").over(own.orderBy(F.desc("level"))), "all": F.sum("strings").over(own)})
    passing = ranked.where(F.exp(-F.col("level") / LEVELS) <= false_dismissals * F.col("beyond") / F.col("all"))
    return {row[0]: row[1] for row in passing.groupBy("length_class").agg(F.min("level")).collect()}


def find_secrets(docs: DataFrame, levels: dict[int, int] | None = None, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: the spans (start, order, end, kind, string) of each text, sorted.

    Null counts as the empty text, which has none. Kinds are those of ``PATTERNS`` and ``random``,
    which never overlaps another. All columns of ``docs`` are kept, but for one already named
    ``secrets``. ``levels`` come from ``dismissal_levels`` over these documents unless given.
    """
    levels = dismissal_levels(docs, text_col) if levels is None else levels
    kept = [c for c in docs.columns if c.lower() != "secrets"]
    patterns = {**PATTERNS, RANDOM: CANDIDATE}
    # Each step uses the columns of the one before, so that no search runs twice.
    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    found = texts.select("row", "text", *(F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(kind) for kind, p in patterns.items()))
    spans = found.select("row", *(_located(F.col("text"), p, F.col(kind), kind, i).alias(kind) for i, (kind, p) in enumerate(patterns.items())))
    assigned = F.filter("assign", lambda span: F.length(F.regexp_extract(span["string"], ASSIGNMENT, 2)) >= SHORTEST_VALUE)
    spans = spans.select("row", RANDOM, F.concat(assigned, "access", "hex").alias("formal"))
    dismissed = F.create_map(*(F.lit(v) for item in (levels or {-1: 0}).items() for v in item))

    def passes(span: Column) -> Column:
        level, limit = _level(span["string"]), F.try_element_at(dismissed, _length_class(span["string"]))
        return (~span["string"].rlike(FORMAL) & level.isNotNull() & (level < F.coalesce(limit, F.lit(MOST + 1))))

    return spans.select("row.*", F.array_sort(F.concat("formal", F.filter(RANDOM, passes))).alias("secrets"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text_col`` by ``mask``; other columns and texts stay as they are."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    found = find_secrets(docs.select(F.struct(*columns).alias("row"), F.col(f"`{text_col}`").alias("text")))

    def mask_chunk(done: Column, chunk: Column) -> Column:
        """Adds the text up to the end of a chunk of spans, masked. To find a place in a text, Spark counts
        characters from its start, so the places in a chunk are looked up in its own part of the text."""
        end = F.greatest(done["at"], F.array_max(F.transform(chunk, lambda span: span["end"])))

        def masked(part: Column) -> Column:
            return F.aggregate(chunk, F.struct(done["at"].alias("at"), F.lit("").alias("text")), lambda now, span: F.when(span["end"] <= now["at"], now).otherwise(F.struct(
                span["end"].alias("at"),
                F.when(span["start"] < now["at"], now["text"])
                .otherwise(F.concat(now["text"], F.substring(part, now["at"] - done["at"] + 1, span["start"] - now["at"]), F.lit(mask))).alias("text"))),
                lambda now: now["text"])
        text = given(F.substring("text", done["at"] + 1, end - done["at"]), masked)
        return F.struct(end.alias("at"), F.array_append(done["parts"], text).alias("parts"))

    parts = F.aggregate(in_chunks(F.col("secrets"), CHUNK), F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), mask_chunk,
                        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring("text", done["at"] + 1, F.length("text"))))
    masked = F.when(F.size("secrets") > 0, parts).otherwise(F.col("text"))
    return found.select(*(masked.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
