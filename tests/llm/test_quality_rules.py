import random
import re
from collections import Counter

from reelrank.llm.quality_rules import QualityRule, apply_rules
from tests.llm.documents import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "<é> ", "\n \n"], [9, 5, 3, 1, 1], k=n))
        for n in range(80)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(random_texts),
        (99, generate_text(1, 20_000) + " " + generate_text(1, 20_000)),
    ]
    metrics_df = apply_rules(create_documents_df(spark, rows))
    result_df = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert sort_rows(result_df) == sort_rows(brute_force(*row) for row in rows)


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = split_words(generate_text(1, 80))
    failing_text_by_rule = {
        "too_short": "far too short",
        "repeated_phrases": generate_text(1, 30) + " " + generate_text(1, 30),
        "odd_word_length": " ".join(word * 5 for word in words[:20]),
        "symbols": " ".join(word + "#" for word in words[:20]),
        "few_letters": " ".join(f"{word} {i}" for i, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "no_stop_words": " ".join(word + "x" for word in words),
        "repeated_lines": "".join(
            f"{' '.join(words[offset::8])}\nmore\nless\n" for offset in range(8)
        ),
        "bullet_list": "\n".join(
            "- " + " ".join(words[offset::8]) for offset in range(8)
        ),
        "teasers": "\n".join(" ".join(words[offset::8]) + "..." for offset in range(8)),
    }
    results = (
        apply_rules(
            create_documents_df(
                spark, enumerate([generate_text(1, 80), *failing_text_by_rule.values()])
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed, row.kept) for row in results] == [
        ([], True),
        *(([name], False) for name in failing_text_by_rule),
    ]


def test_threshold_is_inclusive(spark):
    docs_df = create_documents_df(spark, enumerate(["a b c d #", "a b c # #", None]))
    result_df = apply_rules(docs_df, [QualityRule("signs", "symbol_ratio", high=0.2)])
    assert dict(result_df.select("doc_id", "kept").collect()) == {
        0: True,
        1: False,
        2: True,
    }
