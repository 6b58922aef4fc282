"""Quality rules as a bitmask ledger.

Every rule is measured once per document. The ledger keeps the measurements
and one integer whose bit i says that rule i failed. A policy is a versioned
mask: a document is kept if none of the policy's bits failed. A new policy, or
the question what a rule costs, needs the ledger only, never the texts.

All of it is DataFrame expressions. Array functions run inside a row, so no
document is exploded or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return part words.
WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

#: Rule i sets bit i where its condition on the measurements holds.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m["n_words"] < 50,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 4 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "short_words": lambda m: m["word_chars"] < 2 * m["n_words"],
    "long_words": lambda m: m["word_chars"] > 20 * m["n_words"],
}

#: Policy version -> the rules that reject a document.
POLICIES = {
    1: ("few_words", "repeated_passages"),
    2: ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "short_words", "long_words"),
}
LATEST_POLICY = max(POLICIES)


MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def quality_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``quality``: what was measured on each text, and ``failed``, the bits of the rules it breaks.

    Null and empty texts measure 0 everywhere. A column of that name is
    replaced. 3-word windows are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    q = F.col("quality")
    rest = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")

    def step(df: DataFrame, keep: tuple[str, ...], **made: Column) -> DataFrame:
        """Put the next struct in place of ``quality``. Each value is computed once, in its own projection."""
        return df.withColumn("quality", F.struct(*[q[name].alias(name) for name in keep], *[value.alias(name) for name, value in made.items()]))

    df = step(docs, (), words=F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != ""),
              lines=F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0))
    df = step(df, (), n_words=F.size(q["words"]).cast("long"),
              word_chars=F.length(F.translate(text, WHITE_SPACE, "")).cast("long"),
              n_symbols=(F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
              n_lines=F.size(q["lines"]).cast("long"),
              n_dup_lines=(F.size(q["lines"]) - F.size(F.array_distinct(q["lines"]))).cast("long"),
              windows=F.transform(F.slice(q["words"], 1, F.greatest(F.size(q["words"]) - 2, F.lit(0))),
                                  lambda word, i: F.xxhash64(word, F.get(q["words"], i + 1), F.get(q["words"], i + 2))))
    # Only texts in which some window repeats are sorted: equal hashes then stand side by side.
    ranked = F.sort_array(F.transform(q["windows"], lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    df = step(df, rest, ranked=F.when(F.size(F.array_distinct(q["windows"])) < F.size(q["windows"]), ranked))
    repeated = F.filter(q["ranked"], lambda w, i:
                        F.coalesce(F.get(q["ranked"], i - 1)["hash"] == w["hash"], F.lit(False))
                        | F.coalesce(F.get(q["ranked"], i + 1)["hash"] == w["hash"], F.lit(False)))
    df = step(df, rest, starts=F.sort_array(F.transform(repeated, lambda w: w["at"])))
    # A window adds the words up to the start of the next one, three at most.
    reach = F.transform(q["starts"], lambda at, i: F.least(F.lit(3), F.coalesce(F.get(q["starts"], i + 1) - at, F.lit(3))))
    df = step(df, rest, n_repeat_words=F.coalesce(F.aggregate(reach, F.lit(0).cast("long"), lambda total, words: total + words), F.lit(0).cast("long")))
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(rule(q), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    # The optimizer moves no filter below a row number. It would otherwise measure a text anew for each rule in a filter.
    return step(df, MEASUREMENTS, failed=failed, row=F.monotonically_increasing_id())


def policy_mask(version: int = LATEST_POLICY) -> int:
    """The bits that reject a document under a policy version."""
    return sum(1 << bit for bit, name in enumerate(RULES) if name in POLICIES[version])


def policy_keeps(failed: Column, version: int = LATEST_POLICY) -> Column:
    """Whether a document with these failure bits is kept."""
    return failed.bitwiseAND(F.lit(policy_mask(version)).cast("long")) == 0


def rule_ablation(ledger: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """What each rule of a policy does: rule, n_failed, and n_only, the documents that no other rule rejects.

    Dropping the rule would bring back exactly ``n_only`` documents. The ledger
    is first counted by its bits, so a few rows at most leave each task.
    """
    mask = policy_mask(version)
    bits = F.col("quality.failed").bitwiseAND(F.lit(mask).cast("long"))
    counted = ledger.groupBy(bits.alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, name in enumerate(RULES) if mask >> bit & 1])
    each = counted.select("bits", "n", F.explode(rules).alias("r"))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"))


def keep_by_policy(docs: DataFrame, version: int = LATEST_POLICY, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns and no others, whose text a policy keeps."""
    ledger = quality_ledger(docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text")))
    return ledger.where(policy_keeps(F.col("quality.failed"), version)).select("doc.*")
