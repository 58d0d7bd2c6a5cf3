"""Quality measures against plain Python, and all stages of the corpus pipeline together."""

import collections
import random
import re

import corpus_pipeline
from quotehouse.llm.quality_rules import document_quality, keep_good

WORDS = ["river", "bridge", "the", "of", "a", "evening", "closed", "until", "rose", "again", "Monday", "and", "was", "street",
         "letter", "house", "quiet", "town", "market", "winter", "road", "near", "small", "garden", "morning", "train"]


def prose(rng, n):
    """Made-up sentences of `n` words."""
    found = []
    while len(found) < n:
        sentence = rng.choices(WORDS, k=rng.randrange(6, 14))
        found += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(found[:n])


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i:i + 3])].append(i)
    repeated = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(3)}
    lines, seen = 0, set()
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(repeated),
            len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_measures_equal_plain_python(spark, scratch):
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(1, 200)) for _ in range(60)]
    texts += [None, "", " \n\t", "a b a b a b a b", "é# é# é#\né# é# é#\n\né# é# é#", "x\r\nx\r\nx", "go " * 400, "w" * 100_000,
              "\n".join([prose(rng, 12)] * 9), *texts[:3]]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, quality string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in document_quality(spark, scratch).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text), text
        assert not (r.base_failed and r.kept)
    clashing = spark.createDataFrame([(prose(rng, 90), 1)] * 3, "text string, quality_of_text int")
    assert keep_good(clashing).columns == clashing.columns


def test_all_stages_of_the_pipeline(spark, scratch):
    """Made-up documents: good ones, marks only, copies, near copies, leaks, and rows without id, text or source."""
    rng = random.Random(2)
    good = {i: prose(rng, 150) for i in range(80)}
    item = prose(rng, 60)
    texts = dict(good)
    texts |= {100 + i: " ".join("#%$|"[j % 4] * 3 + rng.choice(WORDS) for j in range(120)) for i in range(20)}
    texts |= {200 + i: good[i] for i in range(5)} | {300 + i: good[i] + " Indeed." for i in range(5, 10)}
    texts |= {400: f"{prose(rng, 80)} {item} {prose(rng, 80)}", 401: None, 402: ""}
    rows = [(i, t, "en", None if i % 9 == 0 else "web", len(t or ""), "clash") for i, t in texts.items()]
    docs = spark.createDataFrame(rows + rows[70:73], "doc_id long, text string, lang string, source string, n_chars long, mix_key string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    stored = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert stored == set(good)
