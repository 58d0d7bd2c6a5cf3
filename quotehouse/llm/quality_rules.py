"""Document quality by weak supervision: rules vote, and their accuracies are learned.

Each rule looks at one simple property of a text and votes "bad", votes "good" or abstains.
No rule decides alone. Expectation-maximisation estimates, without labels, how often good
and bad documents draw each vote of each rule, and a document is kept when its posterior
probability of being good is at least one half. Two plain limits, on the number of words
and on repetition, hold besides.

Documents with equal votes are equal to the model, so it is fitted on counts of vote
patterns: at most three to the power of the number of rules, whatever the corpus. All steps
are DataFrame aggregates and expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotehouse.llm.staging import stage
from quotehouse.llm.text import words
from quotehouse.session import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

GOOD, BAD, ABSTAIN = 1, 0, 2

SENTENCE_ENDS = (".", "!", "?", "\u2026", "\u3002", '"', "'", "\u201d", "\u2019", "\u00bb", ")", ":")

# Expected shares of the votes (bad, good, abstain) among bad and among good documents, with
# which the fit starts. They also count as PRIOR_SHARE of the corpus seen beforehand, which
# keeps the two classes from changing places or drifting on a corpus with little junk.
START = {"bad": (0.40, 0.20, 0.40), "good": (0.002, 0.40, 0.598)}
START_GOOD = 0.8
PRIOR_SHARE = 0.02
MAX_ROUNDS = 30

# Words of the windows of three consecutive words that occur more than once. Most texts have
# no such window and stop at the first test. Else each window's hash is joined with its
# position in one long, so that one sort brings equal windows together; the shift leaves just
# enough bits for the position.
_REPEATED_WORDS = """
transform(array({ws}), w -> transform(array(
    transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2]))), h ->
  CASE WHEN size(array_distinct(h)) = size(h) THEN 0L ELSE
    transform(array(length(bin(size(h)))), b ->
      transform(array(sort_array(transform(h, (x, i) -> shiftleft(x, b) + i))), k ->
        aggregate(
          sort_array(transform(
            filter(k, (x, j) ->
              (j > 0 AND shiftright(k[greatest(j - 1, 0)], b) = shiftright(x, b)) OR
              (j < size(k) - 1 AND shiftright(k[least(j + 1, size(k) - 1)], b) = shiftright(x, b))),
            x -> x & (shiftleft(1L, b) - 1))),
          named_struct('n', 0L, 'end', 0L),
          (s, i) -> named_struct('n', s.n + i + 3 - greatest(s.end, i), 'end', i + 3),
          s -> s.n))[0])[0] END)[0])[0]
"""


def with_measures(docs: DataFrame, text_col: str, result: str) -> DataFrame:
    """`docs` with a struct of the counts that the rules judge by; a null text counts as empty.

    n_words, word_chars (code points in words), n_symbols (characters of #*$%&|<>),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words (words in
    three-word windows that occur at least twice, the first included), n_capitals, n_marks
    (characters of words that are no letters or digits), n_lines (lines with a word) and n_ended_lines (those that end a sentence).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    ws, lines = f"{result}_words", f"{result}_lines"
    parsed = docs.select(
        "*", words(text).alias(ws),
        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias(lines))
    ended = F.filter(lines, lambda x: F.right(F.rtrim(x), F.lit(1)).isin(*SENTENCE_ENDS))
    repeated = F.when(F.size(ws) >= 3, F.expr(_REPEATED_WORDS.format(ws=f"`{ws}`"))).otherwise(0)
    counts = {
        "n_words": F.size(ws),
        "word_chars": F.length(F.array_join(ws, "")),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated,
        "n_capitals": F.length(F.regexp_replace(text, "[^\\p{Lu}]+", "")),
        "n_marks": F.length(F.regexp_replace(text, "[\\p{L}\\p{N}\\x20\\x09-\\x0D]+", "")),
        "n_lines": F.size(lines),
        "n_ended_lines": F.size(ended),
    }
    return parsed.select(*docs.columns, F.struct(
        *[c.cast("long").alias(name) for name, c in counts.items()]).alias(result))


def votes(m: Column) -> list[Column]:
    """One vote per rule on a document's measures."""
    n, chars, lines = (F.greatest(m[c], F.lit(1)) for c in ("n_words", "word_chars", "n_lines"))

    def vote(bad: Column, good: Column | None = None) -> Column:
        found = F.when(bad, BAD)
        return (found if good is None else found.when(good, GOOD)).otherwise(ABSTAIN)

    length = chars / n
    return [
        vote(m["n_symbols"] / n > 0.1),
        vote(m["n_marks"] / chars > 0.1, m["n_marks"] / chars < 0.05),
        vote(m["n_capitals"] / chars > 0.3),
        vote(m["n_repeat_words"] / n > 0.3),
        vote(m["n_dup_lines"] / lines > 0.3),
        vote((length < 3) | (length > 12)),
        vote(m["n_ended_lines"] / lines < 0.1, m["n_ended_lines"] / lines > 0.7),
    ]


def _log_odds(vote_cols: list[Column], shares: dict[str, list[tuple[float, ...]]], good: float) -> Column:
    """Log odds of being good, given the votes."""
    total = F.lit(math.log(good / (1 - good)))
    for j, col in enumerate(vote_cols):
        by_vote = [math.log(shares["good"][j][v] / shares["bad"][j][v]) for v in (0, 1, 2)]
        total = total + F.when(col == 0, by_vote[0]).when(col == 1, by_vote[1]).otherwise(by_vote[2])
    return total


def fit_votes(patterns: DataFrame, n_rules: int) -> tuple[dict[str, list[tuple[float, ...]]], float]:
    """Vote shares of each rule among bad and good documents, and the share of good ones.

    `patterns` has the votes v0, v1, ... and n, the number of documents with these votes.
    """
    vote_cols = [F.col(f"v{j}") for j in range(n_rules)]
    total = patterns.agg(F.sum("n")).first()[0] or 0
    shares = {k: [v] * n_rules for k, v in START.items()}
    good = START_GOOD
    before = PRIOR_SHARE * max(total, 1)
    for _ in range(MAX_ROUNDS if total else 0):
        p = 1 / (1 + F.exp(-_log_odds(vote_cols, shares, good)))
        sums = patterns.withColumn("p", p).agg(
            F.sum(F.col("n") * F.col("p")).alias("good"),
            *[F.sum(F.when(c == v, F.col("n") * F.col("p")).otherwise(0)).alias(f"g{j}_{v}")
              for j, c in enumerate(vote_cols) for v in (0, 1, 2)],
            *[F.sum(F.when(c == v, F.col("n") * (1 - F.col("p"))).otherwise(0)).alias(f"b{j}_{v}")
              for j, c in enumerate(vote_cols) for v in (0, 1, 2)]).first()
        sizes = {"good": sums["good"], "bad": total - sums["good"]}
        for kind in shares:
            shares[kind] = [tuple((sums[f"{kind[0]}{j}_{v}"] + before * START[kind][v]) / (sizes[kind] + before)
                                  for v in (0, 1, 2)) for j in range(n_rules)]
        last, good = good, (sums["good"] + before * START_GOOD) / (total + before)
        if abs(good - last) < 1e-7:
            break
    return shares, good


def judge(docs: DataFrame, text_col: str = "text", result: str = "quality",
          keep_text: bool = True) -> DataFrame:
    """`docs` with a struct column `result`: the measures, base_failed, p_good and kept.

    The measured rows are stored once in shared storage, so texts are parsed once; without
    `keep_text` they are stored, and returned, without the text. A null
    or empty text has zero in all measures and fails for its few words. Repeated rows are
    judged alike; an empty table gives an empty result. `result` must not name a column of
    `docs`.
    """
    if result in docs.columns:
        raise ValueError(f"docs already has a column {result!r}")
    rows = with_measures(docs, text_col, result)
    rows = stage(rows if keep_text else rows.drop(text_col), "measures")
    vote_cols = votes(F.col(result))
    patterns = stage(rows.groupBy(*[v.cast("int").alias(f"v{j}") for j, v in enumerate(vote_cols)])
                     .agg(F.count("*").alias("n")).coalesce(1), "votes")
    shares, good = fit_votes(patterns, len(vote_cols))
    n, repeated = F.col(result)["n_words"], F.col(result)["n_repeat_words"]
    failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
    p_good = 1 / (1 + F.exp(-_log_odds(vote_cols, shares, good)))
    return rows.withColumn(result, F.col(result).withField("base_failed", failed)
                           .withField("p_good", p_good).withField("kept", ~failed & (p_good >= 0.5)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return judge(docs, keep_text=False).select(
        "doc_id", *[F.col(f"quality.{c}").alias(c) for c in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                     "kept", "p_good")])


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents whose text passes, with their columns unchanged.

    Null and empty texts are dropped, and repeated rows are kept or dropped together.
    """
    result = "quality_of_text"
    while result in docs.columns:
        result += "_"
    return judge(docs, result=result).where(F.col(result)["kept"]).select(docs.columns)
