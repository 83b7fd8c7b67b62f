"""Document quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements and
one bit per failed rule, so a filtering policy is only a bit mask: new policy
versions and the effect of dropping a rule are computed from the ledger without
reading the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.llm.textcols import WHITE_SPACE, hashes_of, with_runs, words_of

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named test on the measurements; it sets bit ``bit`` when ``fails`` is true."""

    name: str
    bit: int
    fails: str


# Ratios are written as integer comparisons so that limits are exact.
RULES = (
    Rule("few_words", 0, "n_words < 20"),
    Rule("repeated_passages", 1, "100 * n_repeat_words > 30 * n_words"),
    Rule("many_symbols", 2, "10 * n_symbols > n_words"),
    Rule("repeated_lines", 3, "2 * n_dup_lines > n_lines"),
    Rule("odd_word_length", 4, "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
)

# Policy versions: the rules whose failure rejects a document.
POLICIES = {
    "base": ("few_words", "repeated_passages"),
    "standard": ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "odd_word_length"),
}


def mask_of(rule_names, rules=RULES) -> int:
    bits = {r.name: 1 << r.bit for r in rules}
    return sum(bits[name] for name in set(rule_names))


def _with_repeated_words(df: DataFrame, windows: str, width: int, out: str) -> DataFrame:
    """Add how many word positions lie in windows that occur at least twice.

    Sorting (hash, start) pairs puts equal windows side by side.  Each repeated start
    then covers ``width`` positions, less what the next repeated start covers again.
    Only texts with a repeat are sorted.
    """
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    df = df.withColumn("_pairs", F.when(repeats, F.sort_array(
        F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn("_same_as_next", F.zip_with(
        "_pairs", F.slice("_pairs", 2, F.size("_pairs")), lambda p, q: F.coalesce(p["h"] == q["h"], F.lit(False))))
    df = df.withColumn("_starts", F.sort_array(F.array_compact(F.zip_with(
        "_pairs", F.zip_with("_same_as_next", F.concat(F.array(F.lit(False)), F.col("_same_as_next")),
                             lambda here, previous: here | previous),
        lambda p, repeated: F.when(repeated, p["i"])))))
    gaps = F.zip_with("_starts", F.slice("_starts", 2, F.size("_starts")),
                      lambda s, following: F.least(F.lit(width), F.coalesce(following - s, F.lit(width))))
    total = F.aggregate(gaps, F.lit(0).cast("bigint"), lambda acc, g: acc + g)
    return df.withColumn(out, F.coalesce(total, F.lit(0))).drop("_pairs", "_same_as_next", "_starts")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and all measurements of its whole text.

    A NULL or empty text measures 0 everywhere.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    split = docs.select(F.col(id_col), text.alias("text"), words_of(text).alias("words"), lines.alias("lines"))
    hashed = split.select(
        id_col, F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        (F.char_length("text") - F.char_length(F.regexp_replace("text", f"[{SYMBOLS}]+", "")))
        .cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        hashes_of(F.col("words")).alias("hashes"))
    windows = with_runs(hashed, "hashes", "windows", REPEAT_WINDOW)
    return (_with_repeated_words(windows, "windows", REPEAT_WINDOW, "n_repeat_words")
            .select(id_col, *MEASURES))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules=RULES) -> DataFrame:
    """The measurements plus ``failure_bits``, one bit per failed rule."""
    bits = F.lit(0).cast("bigint")
    for rule in rules:
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("bigint"))
    return measure(docs, id_col, text_col).withColumn("failure_bits", bits)


def passes(policy: str, policies=POLICIES, rules=RULES) -> Column:
    """Whether a ledger row passes a policy: none of the policy's bits is set."""
    return F.col("failure_bits").bitwiseAND(F.lit(mask_of(policies[policy], rules)).cast("bigint")) == 0


def ablation(ledger: DataFrame, policy: str, policies=POLICIES, rules=RULES) -> DataFrame:
    """Per rule of a policy: documents failing it, and those that only it rejects.

    The ledger is first counted by bit pattern (at most two to the number of rules),
    so the comparison of rules never touches document rows again.
    """
    mask = F.lit(mask_of(policies[policy], rules)).cast("bigint")
    patterns = (ledger.groupBy(F.col("failure_bits").bitwiseAND(mask).alias("bits"))
                .agg(F.count(F.lit(1)).alias("docs")))
    named = F.explode(F.array(*[F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("bigint").alias("bit"))
                                for r in rules if r.name in policies[policy]]))
    rows = patterns.select("bits", "docs", named.alias("r"))
    hit, alone = F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("bits") == F.col("r.bit")
    return (rows.groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(hit, F.col("docs"))), F.lit(0)).alias("failed"),
                 F.coalesce(F.sum(F.when(alone, F.col("docs"))), F.lit(0)).alias("rejected_only_by_it")))


def keep_good(docs: DataFrame, policy: str = "standard", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass a policy, with exactly the columns they came with."""
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    ledger = rule_ledger(packed, id_col="row")
    # A filter would be moved below the measurements and repeat them for each use; a generator stays.
    return ledger.select(F.explode(F.when(passes(policy), F.array("row"))).alias("row")).select("row.*")
