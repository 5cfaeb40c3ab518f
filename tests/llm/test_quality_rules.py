from __future__ import annotations

import random
from collections import Counter

from dimkeeper.llm import queries
from dimkeeper.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from tests.helpers import bag, records
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_words, split_words

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_reference_implementation(frame):
    rng = random.Random(0)
    boundary_text = " ".join(["same"] * 9 + [f"w{n}" for n in range(21)])
    texts = [
        *EDGE_CASE_TEXTS,
        boundary_text,
        *("".join(rng.choices("aab  \n", k=rng.randrange(900))) for _ in range(200)),
    ]
    docs = frame(DOCS_SCHEMA, *enumerate(texts))
    scored_df = apply_quality_rules(
        docs, fit_likelihood_ratio(docs, frame(DOCS_SCHEMA))
    )
    assert bag(scored_df.select(*COUNT_COLUMNS)) == bag(
        [(n, *reference_quality_counts(text)) for n, text in enumerate(texts)]
    )
    assert scored_df.filter("log_ratio <> 0 OR kept = base_failed").isEmpty()


def test_filters_text_unlike_trusted_corpus_regardless_of_partitioning(frame):
    rng = random.Random(1)
    texts = [
        (" | " if n % 5 == 0 else " ").join(generate_words(rng, 100))
        for n in range(300)
    ]
    docs = frame(DOCS_SCHEMA, *enumerate(texts))
    trusted_docs = docs.filter("doc_id % 5 = 1")
    model = fit_likelihood_ratio(docs, docs.doc_id % 5 == 1)
    assert (
        model.log_ratios
        == fit_likelihood_ratio(
            docs.repartition(5), trusted_docs.union(trusted_docs)
        ).log_ratios
    ).all()
    assert bag(apply_quality_rules(docs, model).select("doc_id", "kept")) == bag(
        [(n, n % 5 > 0) for n in range(300)]
    )


def test_job_matches_reference_counts_and_retains_unlabelled_prose(spark, sample_dir):
    result = queries.quality_rules(spark, sample_dir).collect()
    texts = {row["doc_id"]: row["text"] for row in records(sample_dir, "documents")}
    assert bag([row[: len(COUNT_COLUMNS)] for row in result]) == bag(
        [(doc_id, *reference_quality_counts(text)) for doc_id, text in texts.items()]
    )
    base_passed = [row for row in result if not row.base_failed]
    symbol_free_flags = [row.kept for row in base_passed if row.n_symbols == 0]
    symbol_heavy_flags = [
        row.kept for row in base_passed if row.n_symbols > row.n_words / 3
    ]
    assert (
        sum(symbol_free_flags) >= 0.98 * len(symbol_free_flags)
        and symbol_heavy_flags
        and not any(symbol_heavy_flags)
    )
