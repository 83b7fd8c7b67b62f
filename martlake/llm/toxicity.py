"""Toxicity scores from a weighted finite-state pattern grammar.

Four small transducers read a text: one finds insults, one threats, one the person
spoken to, one negation and reported speech.  They run together as a single automaton
over all their patterns.  What they find in a clause is composed into one pattern, such
as "insult aimed at the reader" or "insult inside a report", and only clauses with an
insult or threat count.  The insult patterns and the weight of every composed pattern
are learned from labelled documents.
"""

from __future__ import annotations

import math
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cue words in English, French, German and Spanish.
THREATS = ("kill", "hurt you", "beat you", "destroy you", "tuer", "frapper", "umbringen", "töten", "matar", "golpear")
TARGETS = ("you", "your", "you're", "tu", "toi", "vous", "du", "dich", "ihr", "usted", "eres", "vosotros")
NEGATIONS = ("not", "never", "isn't", "n't", "ne", "jamais", "nicht", "kein", "nie", "nunca")
REPORTS = ("said", "says", "called", "wrote", "according", "dit", "selon", "sagte", "laut", "dijo", "según")

CLAUSE_END = re.compile(r"[.!?;:,|\n]")
STEM_LENGTHS = range(3, 10)
FEATURES = ("insult", "aimed_insult", "negated_insult", "reported_insult", "threat", "density", "length")


def learn_stems(labelled: DataFrame, least_texts: int = 8, least_log_odds: float = 1.5, most: int = 5000) -> dict[str, float]:
    """Word beginnings that mark toxic texts, with their log odds.

    ``labelled`` has ``text`` and ``toxic``.  A beginning is left out when a longer one is
    found in nearly the same texts, or when a shorter one already says as much.  At most ``most`` stems, the strongest, are returned.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}']+"))
    beginnings = F.array_distinct(F.flatten(F.transform(F.array(*[F.lit(n) for n in STEM_LENGTHS]), lambda n: F.transform(
        F.filter(words, lambda w: F.char_length(w) >= n), lambda w: F.substring(w, F.lit(1), n)))))
    totals = labelled.agg(F.sum("toxic"), F.count(F.lit(1))).first()
    toxic, clean = (totals[0] or 0), totals[1] - (totals[0] or 0)
    counts = (labelled.select("toxic", F.explode(beginnings).alias("stem")).groupBy("stem")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).where(F.col("bad") >= least_texts))
    odds = F.log((F.col("bad") + 0.5) / (toxic + 1.0)) - F.log((F.col("good") + 0.5) / (clean + 1.0))
    found = (counts.withColumn("odds", odds).where(F.col("odds") >= least_log_odds)
             .orderBy(F.desc(F.col("odds") * F.sqrt("bad")), "stem").limit(most).collect())
    odds_of, texts = {r["stem"]: r["odds"] for r in found}, {r["stem"]: r["bad"] for r in found}
    for stem in list(odds_of):  # a longer stem found in nearly the same texts is more exact
        for n in range(1, len(stem)):
            if texts[stem] >= 0.95 * texts.get(stem[:n], math.inf):
                odds_of.pop(stem[:n], None)
    stems: dict[str, float] = {}
    for stem in sorted(odds_of, key=len):
        if not any(stems.get(stem[:n], -math.inf) > odds_of[stem] - 1 for n in range(1, len(stem))):
            stems[stem] = odds_of[stem]
    return stems


def build_automaton(stems: dict[str, float]):
    """All transducers as one automaton; each pattern outputs its kind, weight and length."""
    patterns = {cue: (kind, 1.0, True) for kind, cues in
                (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for cue in cues}
    patterns |= {stem: ("insult", weight, False) for stem, weight in stems.items()}
    offence, context = ahocorasick.Automaton(), ahocorasick.Automaton()
    for text, (kind, weight, whole) in patterns.items():
        (offence if kind in ("insult", "threat") else context).add_word(text, (kind, weight, whole, len(text)))
    offence.make_automaton()
    context.make_automaton()
    return offence, context


def _matches(automaton, text: str):
    for last, (kind, weight, whole, length) in automaton.iter(text):
        before, after = last - length, last + 1
        if (before < 0 or not text[before].isalnum()) and not (whole and after < len(text) and text[after].isalnum()):
            yield before + 1, kind, weight


def clause_features(text: str, offence, context) -> list[float]:
    """Summed weight of each composed pattern over the clauses of a text."""
    text, sums, clause_end = text.lower(), dict.fromkeys(FEATURES, 0.0), -1
    around: set[str] = set()
    for at, kind, weight in _matches(offence, text):
        if at >= clause_end:
            end = CLAUSE_END.search(text, at)
            clause_end = end.start() if end else len(text)
            begin = max(text.rfind(mark, 0, at) for mark in ".!?;:,|\n") + 1
            around = {k for _, k, _ in _matches(context, text[begin:clause_end])}
        if kind == "threat":
            sums["threat"] += weight if "target" in around else 0.0
        elif "report" in around:
            sums["reported_insult"] += weight
        elif "negation" in around:
            sums["negated_insult"] += weight
        elif "target" in around:
            sums["aimed_insult"] += weight
        else:
            sums["insult"] += weight
    words = text.count(" ") + text.count("\n") + 1
    offences = sum(sums[f] for f in FEATURES[:5])
    sums["density"], sums["length"] = min(5.0, 100 * offences / (words + 20)), math.log(words)
    return [math.log1p(sums[f]) if f in FEATURES[:5] else sums[f] for f in FEATURES]


def _with_features(docs: DataFrame, id_col: str, text_col: str, stems: dict[str, float], weights=None) -> DataFrame:
    """The id and either the features or, with ``weights`` (one per feature, then the offset), the score."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches):
        offence, context = build_automaton(stems)
        for batch in batches:
            found = [clause_features(t.as_py() or "", offence, context) for t in batch.column(1)]
            if weights is None:
                out = pa.array(found, pa.list_(pa.float64()))
            else:
                out = pa.array(1 / (1 + np.exp(-(np.array(found).reshape(-1, len(FEATURES)) @ weights[:-1] + weights[-1]))))
            yield pa.RecordBatch.from_arrays([batch.column(0), out], ["id", "found"])

    return rows.mapInArrow(run, f"id {kind}, found {'array<double>' if weights is None else 'double'}")


def logistic_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps: one weight per feature, then the offset."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + penalty
        weights += np.linalg.solve(curvature, x.T @ (labels - p) - penalty @ weights)
    return weights


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 15_000):
    """Learn stems and pattern weights from at most ``most_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows without a label are left out.
    The sample is chosen by a hash of the id.  Returns what ``score`` takes.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1)).select(F.col("doc_id").alias("id"), F.col("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(most_rows))
    # The sample is bounded by most_rows, so its ids and labels are small enough to broadcast.
    sample = (docs.select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "id").persist())
    stems = learn_stems(sample)
    known = sample.select(F.struct("toxic", "id").alias("row"), "text")
    rows = _with_features(known, "row", "text", stems).select("id.toxic", "found").toPandas()
    sample.unpersist()
    return stems, logistic_weights(np.array(rows["found"].tolist()).reshape(-1, len(FEATURES)), rows["toxic"].to_numpy(float))


def score(docs: DataFrame, model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``score`` from 0 to 1.  A NULL text counts as empty."""
    stems, weights = model
    return _with_features(docs, id_col, text_col, stems, weights).select(
        F.col("id").alias(id_col), F.col("found").alias("score"))
