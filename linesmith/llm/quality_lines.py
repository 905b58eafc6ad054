"""Line-first cleaning: judge every line, remove those that fail, then judge what is left.

Everything here is built from Spark's own functions, so it runs in the JVM and
needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Lines that are nothing but a link or a button of a site.
NAVIGATION = (
    r"(?i)^\W*(home|menu|log ?in|sign (in|up)|register|search|share|next|previous|back to top|read more|"
    r"skip to content|site map)\W*$"
)
#: Set phrases that sites put on every page.
BOILERPLATE = (
    r"(?i)(all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|we use cookies|"
    r"enable javascript|subscribe to our newsletter|lorem ipsum)"
)
#: Marks that end or divide sentences, in any script. Thai and Lao have none, so their letters count as well.
SENTENCES = r"[.!?;:\p{IsThai}\p{IsLao}[\p{Po}&&[^\x00-\x7F·•]]]"


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules for lines and for whole documents."""

    navigation: str = NAVIGATION
    boilerplate: str = BOILERPLATE
    phrase_chars: int = 120  #: longer lines are text that happens to hold such a phrase
    symbol_share: float = 0.05  #: symbols per character of a line
    shout_chars: int = 20  #: lines at least this long without a small letter fail
    unpunctuated_chars: int = 400  #: lines at least this long without sentence punctuation fail
    lost_share: float = 0.5  #: documents that lose more of their text are rejected
    least_words: int = 20
    repeated_percent: int = 30


def _replace_each(text: Column, characters: str, by: str) -> Column:
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(by))
    return text


def _n_symbols(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(_replace_each(text, SYMBOLS, ""))


def _line_fails(line: Column, rules: LineRules) -> Column:
    size = F.char_length(line)
    return (
        (_n_symbols(line) > size * rules.symbol_share)
        | ((size >= rules.shout_chars) & line.rlike(r"\p{Lu}") & ~line.rlike(r"\p{Ll}"))
        | ((size >= rules.unpunctuated_chars) & ~line.rlike(SENTENCES))
        | ((size <= rules.phrase_chars) & (line.rlike(rules.navigation) | line.rlike(rules.boilerplate)))
    )


def with_repeated_words(df: DataFrame, words: str, name: str, window: int = 8) -> DataFrame:
    """Add how many of ``words`` lie in a window of ``window`` words that occurs at least twice.

    Windows are compared by a 64-bit hash. Where all are different, as in most
    texts, counting the distinct ones ends it. Otherwise the windows are
    sorted by hash and position, those with an equal neighbour are kept, and
    each adds the words that the one before it does not cover. The work per
    text grows with n log n.
    """
    at = F.sequence(F.lit(0), F.size(words) - window)
    # Single words are read in place; slice() would copy the whole array for each window.
    hashes = F.when(F.size(words) >= window, F.transform(at, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(window)))))
    pairs = F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
        F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    same = lambda x, k: F.coalesce(F.get("_pairs", k)["h"] == x["h"], F.lit(False))
    places = F.sort_array(F.transform(F.filter("_pairs", lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))
    new = F.transform("_places", lambda i, k: F.least(i - F.coalesce(F.get("_places", k - 1), F.lit(-window)), F.lit(window)))
    total = F.aggregate("_new", F.lit(0).cast("long"), lambda a, n: a + n)
    for column, value in {"_hashes": hashes, "_pairs": pairs, "_places": places, "_new": new, name: F.coalesce(total, F.lit(0).cast("long"))}.items():
        df = df.withColumn(column, value)
    return df.drop("_hashes", "_pairs", "_places", "_new")


def with_line_quality(docs: DataFrame, *, text_column: str = "text", rules: LineRules = LineRules(), prefix: str = "quality_") -> DataFrame:
    """Add to every document what is left of it after line cleaning, its counts and the verdict.

    New columns, each named with ``prefix``: ``text`` (the lines that pass, in
    order), ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in repeated 8-word windows), ``base_failed`` (too
    few words or too much repetition) and ``kept``. Words are runs of anything
    but ASCII white space.

    A line fails if it is full of symbols, all in capitals, long without
    sentence punctuation, or nothing but navigation or a set phrase. A document
    is kept if it passes the base limits and loses no more than
    ``rules.lost_share`` of its text. Null counts as an empty text, which is
    not kept. Rows are neither dropped nor moved, other columns stay.
    """
    own = lambda name: prefix + name
    df = docs.withColumn("_raw", F.coalesce(F.col(text_column), F.lit("")))
    df = df.withColumn("_spaced", _replace_each(F.col("_raw"), BLANKS, " "))
    df = df.withColumn("_words", F.array_remove(F.split("_spaced", " "), "")).withColumn("_lines", F.split("_raw", "\n"))
    df = with_repeated_words(df, "_words", own("n_repeat_words"))
    worded = F.filter("_lines", lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    df = df.withColumn("_worded", worded).withColumn("_passed", F.filter("_lines", lambda x: ~_line_fails(x, rules)))
    df = df.withColumns({
        own("text"): F.when(F.size("_passed") == F.size("_lines"), F.col("_raw")).otherwise(F.concat_ws("\n", "_passed")),
        own("n_words"): F.size("_words").cast("long"),
        own("word_chars"): F.char_length(F.replace("_spaced", F.lit(" "), F.lit(""))).cast("long"),
        own("n_symbols"): _n_symbols(F.col("_raw")).cast("long"),
        # Without the row number, the optimizer would move a filter on the verdict below the steps that compute it
        # and repeat each of them for every use of its result.
        own("n_repeat_words"): F.when(F.monotonically_increasing_id() >= 0, F.col(own("n_repeat_words"))).otherwise(0),
        own("n_dup_lines"): (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long"),
    })
    failed = (F.col(own("n_words")) < rules.least_words) | (100 * F.col(own("n_repeat_words")) > rules.repeated_percent * F.col(own("n_words")))
    left = F.char_length(own("text")) >= F.char_length("_raw") * (1 - rules.lost_share)
    return df.withColumn(own("base_failed"), failed).withColumn(own("kept"), ~F.col(own("base_failed")) & left).drop(
        "_raw", "_spaced", "_words", "_lines", "_worded", "_passed"
    )


def cleaned_documents(docs: DataFrame, *, text_column: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """The documents that are kept, with the text that the line rules leave of them; columns stay as they are."""
    found = with_line_quality(docs, text_column=text_column, rules=rules, prefix="_quality_")
    return found.where("_quality_kept").withColumn(text_column, F.col("_quality_text")).select(docs.columns)


def document_quality(spark, tables_dir: str) -> DataFrame:
    """Counts and verdict of the line rules for every row of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_line_quality(docs, prefix="")
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
