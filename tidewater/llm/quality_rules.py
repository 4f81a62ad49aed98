"""Quality rules with host verdicts.

Every document is measured and tested by fixed rules. The share of failing documents of each
host (``source`` by default) is shrunk toward the share that is usual among hosts, by a beta
prior whose two parameters are estimated from the hosts themselves, so that a host with three
documents is not judged like one with three million. Documents of a host whose shrunk share is
too high are held to stricter limits: a bad host costs its doubtful pages, not its clean ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater import workspace
from tidewater.llm import texts as tx

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_TYPE = pa.struct([(m, pa.int64()) for m in MEASURES])


@dataclass(frozen=True)
class Rules:
    """Limits of the rules.

    A document fails outright below ``min_words`` words or above ``max_repeat_pct`` percent of
    words in repeated windows. It is doubtful above ``max_symbol_pct`` symbols per hundred words
    or ``max_dup_line_pct`` repeated lines per hundred words. A host is bad when its shrunk share
    of failing or doubtful documents exceeds ``max_host_share``.
    """

    min_words: int = 10
    max_repeat_pct: int = 20
    max_symbol_pct: int = 10
    max_dup_line_pct: int = 5
    max_host_share: float = 0.5


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks of the entries whose key occurs twice or more."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _measure(texts: pa.Array) -> pa.Array:
    b = tx.as_bytes(texts)
    n = len(b)
    inside = ~tx.WHITE[b.data]
    starts, ends, text = b.spans(inside)
    words = tx.span_hashes(b.data, starts, ends)
    salt = tx.mix(np.arange(n, dtype=np.uint64) + np.uint64(1))

    windows, first = tx.gram_hashes(words, text, WINDOW)
    again = np.zeros(len(words) + WINDOW, bool)
    hit = first[_repeats(windows ^ salt[text[first]])]
    for k in range(WINDOW):
        again[hit + k] = True

    line_start, line_end, line_text = b.spans(b.data != tx.NEWLINE)
    word_count = np.r_[0, np.cumsum(inside)]
    real = word_count[line_end] > word_count[line_start]
    lines, line_text = tx.span_hashes(b.data, line_start, line_end)[real], line_text[real]
    _, originals = np.unique(lines ^ salt[line_text], return_index=True)

    count = lambda of: np.bincount(of, minlength=n)
    values = (
        count(text),
        b.per_text(inside & ((b.data & 0xC0) != 0x80)),
        b.per_text(SYMBOLS[b.data]),
        count(line_text) - count(line_text[originals]),
        count(text[again[:len(text)]]),
    )
    return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in values], fields=list(_TYPE))


def _measures(texts: pa.Array) -> pa.Array:
    return tx.in_runs(_measure, texts, _TYPE)


def measures(text: Column) -> Column:
    """Struct of the measures of a text; all are 0 for a null, empty or blank text.

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, how many of
    ``#*$%&|<>`` there are; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in five-word windows that occur twice or more, the first included.
    """
    return tx.computed(_measures, "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">", text)


def fails(m: Column, rules: Rules) -> Column:
    return (m.n_words < rules.min_words) | (100 * m.n_repeat_words > rules.max_repeat_pct * m.n_words)


def doubtful(m: Column, rules: Rules) -> Column:
    return ((100 * m.n_symbols > rules.max_symbol_pct * m.n_words)
            | (100 * m.n_dup_lines > rules.max_dup_line_pct * m.n_words))


def host_verdicts(measured: DataFrame, host: str, rules: Rules) -> DataFrame:
    """One row per host: documents, failures, shrunk failure share and whether it is bad.

    The prior matches the mean and the variance of the hosts' own shares (method of moments),
    less the variance that sampling alone explains. With no spread between hosts the prior is as
    strong as the largest host, and every share is drawn to the common mean.
    """
    bad = (fails(F.col("quality"), rules) | doubtful(F.col("quality"), rules)).cast("double")
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(bad).alias("failed"))
    hosts = workspace.checkpoint(hosts)
    share = F.col("failed") / F.col("n")
    stats = hosts.agg(F.avg(share).alias("mean"), F.var_pop(share).alias("spread"),
                      F.avg(1 / F.col("n")).alias("inverse"), F.max("n").alias("largest")).first()
    mean = stats["mean"] or 0.0
    noise = mean * (1 - mean)
    between = (stats["spread"] or 0.0) - noise * (stats["inverse"] or 0.0)
    strength = min(max(noise / between - 1, 1.0), stats["largest"]) if between > 0 else stats["largest"] or 1.0
    shrunk = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", "n", "failed", shrunk.alias("share"), (shrunk > rules.max_host_share).alias("bad"))


def apply_rules(docs: DataFrame, rules: Rules | None = None, text: str = "text", host: str = "source",
                into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: the measures, ``failed``, ``bad_host`` and ``kept``.

    Rows are judged one by one, so repeated rows get equal verdicts; a null host is a host of its
    own. The documents are scanned twice, once for the hosts and once for the verdicts; only the
    counts per host are shuffled, never texts. A column of ``docs`` of that name is replaced.
    """
    rules = rules or Rules()
    hosts = host_verdicts(docs.select(F.col(host), measures(F.col(text)).alias("quality")), host, rules)
    bad = hosts.filter("bad").select(F.col("host").alias("_bad_host"))
    out = docs.withColumn(into, measures(F.col(text))).join(bad, F.col(host).eqNullSafe(F.col("_bad_host")), "left")
    # A null host joins as null, which looks like no match; its verdict is one value for all rows.
    null_is_bad = bool(hosts.filter("host is null and bad").take(1))
    bad_host = F.when(F.col(host).isNull(), F.lit(null_is_bad)).otherwise(F.col("_bad_host").isNotNull())
    m = F.col(into)
    failed = fails(m, rules)
    return out.withColumn(into, F.struct(
        *[m[c].alias(c) for c in MEASURES], failed.alias("failed"), bad_host.alias("bad_host"),
        (~failed & ~(bad_host & doubtful(m, rules))).alias("kept"))).drop("_bad_host")
