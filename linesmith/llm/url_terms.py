"""Judge web addresses by rules for hosts and by a weighted vocabulary.

The vocabulary is searched with an Aho-Corasick automaton, which finds all terms
in one pass over an address, however many there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesmith.config import ship_package

#: Weight at which an address is rejected.
LIMIT = 10
#: Each is enough by itself.
STRICT = (
    "camgirl", "camgirls", "casino", "cialis", "freeporn", "hentai", "livesex", "onlinecasino", "porn", "porno", "pornos",
    "sexcam", "sexcams", "sexshop", "sexvideos", "spam", "viagra", "warez", "xxx",
)
#: Each needs another one, or an everyday word that such offers use.
SOFT = (
    "ads", "adult", "bet", "betting", "bets", "crack", "escort", "escorts", "gambling", "jackpot", "keygen", "naked", "nude", "pills",
    "poker", "sex", "slots", "torrent", "torrents",
)
#: These never suffice among themselves: all together weigh less than the limit.
EVERYDAY = ("bonus", "cheap", "click", "free", "track", "win")
#: Harmless phrases with the term whose weight they take back. A hyphen stands for any sign between words.
HARMLESS = {
    "adult-education": "adult", "adult-learning": "adult", "adult-literacy": "adult", "anti-spam": "spam", "ford-escort": "escort",
    "report-spam": "spam", "same-sex": "sex", "sex-education": "sex", "spam-filter": "spam",
}
VOCABULARY = dict.fromkeys(STRICT, LIMIT) | dict.fromkeys(SOFT, LIMIT - 1) | dict.fromkeys(EVERYDAY, 1)
VOCABULARY |= {phrase: -VOCABULARY[term] for phrase, term in HARMLESS.items()}


def after_scheme(url: Column) -> Column:
    """All of an address after ``://``; empty without it."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``.

    The host ends at the first ``/``, ``?`` or ``#`` after ``://``, the path at
    the first ``?`` or ``#``.
    """
    rest = after_scheme(url)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (each ``host/path``) that fits; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, prefix = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + prefix)
        found = F.when(fits, rule).otherwise(found)
    return found


def _weigher(vocabulary: Mapping[str, int], names: list[str], column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in vocabulary:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def hits(address: str) -> list[str]:
            address = re.sub(r"[\W_]", "-", address)
            edge = lambda i: not 0 <= i < len(address) or not address[i].isalpha()
            return sorted({t for end, t in automaton.iter(address) if edge(end + 1) and edge(end - len(t))})

        for batch in batches:
            terms = [hits(unquote(a or "").lower()) if vocabulary else [] for a in batch.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(terms, pa.list_(pa.string())), pa.array([sum(vocabulary[t] for t in ts) for ts in terms], pa.int32())], names
            )

    return run


def judged_urls(
    pages: DataFrame, *, url_column: str = "url", allow: Sequence[str] = (), block: Sequence[str] = (), vocabulary: Mapping[str, int] = VOCABULARY, limit: int = LIMIT
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``terms``, ``weight`` and ``verdict`` (allow or block) to every row.

    The longest rule that fits decides. Without one, the distinct terms anywhere
    after ``://`` count, percent-encoding undone, if no letter adjoins
    them: an address is blocked
    when their weights add up to ``limit``, so by one strict term, two soft ones,
    or a soft one with an everyday word. Null and malformed addresses have no terms and are allowed.
    Other columns stay, those with a new name are replaced, no row is shuffled.
    """
    ship_package(pages.sparkSession)
    host, path = url_parts(F.col(url_column))
    out = pages.withColumns({"_host": host, "_path": path, "_address": after_scheme(F.col(url_column))}).drop("host", "path", "rule", "terms", "weight", "verdict")
    out = out.withColumnsRenamed({"_host": "host", "_path": "path"})
    schema = out.withColumns({"terms": F.lit(None).cast("array<string>"), "weight": F.lit(None).cast("int")}).schema
    out = out.mapInArrow(_weigher(dict(vocabulary), schema.names, "_address"), schema).drop("_address")
    rule = matching_rule(F.col("host"), F.col("path"), [*allow, *block])
    by_rule = F.when(F.col("rule").isin(list(allow)), "allow").when(F.col("rule").isNotNull(), "block")
    return out.withColumn("rule", rule).withColumn("verdict", F.coalesce(by_rule, F.when(F.col("weight") >= limit, "block").otherwise("allow")))


def page_url_verdicts(spark, tables_dir: str) -> DataFrame:
    """Verdict on the address of every row of ``pages``."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    found = judged_urls(pages, allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"])
    return found.select("page_id", "host", "path", "rule", "verdict", "terms", "weight")
