"""Test license scanning against a brute-force comparison of every line and window with every template."""

import re
import textwrap
from collections import Counter
from itertools import product

import pytest

from cardfolio.llm.license_templates import LICENSE_TEXTS, TEMPLATES
from cardfolio.llm.licenses import scan_licenses
from cardfolio.llm.queries import license_scan, read
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    write_documents,
    apply_random_edits,
    generate_text,
)
from tests.support import collect_sorted_rows


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


TEMPLATE_BIGRAMS = [
    (name, set(bigrams(text)), len(bigrams(text))) for name, text in TEMPLATES
]
BIGRAM_LICENSE_COUNTS = Counter(
    bigram
    for _, bigram in {
        (name, bigram) for name, template, _ in TEMPLATE_BIGRAMS for bigram in template
    }
)
COMMON_BIGRAMS = {
    bigram
    for bigram, num_licenses in BIGRAM_LICENSE_COUNTS.items()
    if 2 * num_licenses > len(dict(TEMPLATES))
}


def expected_line_matches(line):
    line_bigrams = bigrams(line)
    candidates = []
    matches = []
    for name, template, length in TEMPLATE_BIGRAMS:
        hits = [pos for pos, bigram in enumerate(line_bigrams) if bigram in template]
        spans = [(set(line_bigrams), 0, 0, len(line_bigrams))]
        for start in hits:
            window = line_bigrams[start : start + length]
            if set(window) & template - COMMON_BIGRAMS:
                stop = max(hit for hit in hits if hit < start + length) + 1
                spans.append((set(window), length - len(window), start, stop))
        for span_bigrams, num_missing, start, stop in spans:
            overlap = len(span_bigrams & template)
            total = len(span_bigrams) + num_missing + len(template)
            if 200 * overlap >= 80 * total:
                candidates.append((-2 * overlap / total, -overlap, name, start, stop))
    for neg_dice, _, name, start, stop in sorted(candidates):
        if (
            2 * sum(max(min(stop, b) - max(start, a), 0) for *_, a, b in matches)
            < stop - start
        ):
            matches.append((name, -neg_dice, start, stop))
    return sorted({(1, 1, name, dice) for name, dice, *_ in matches})


def test_size_pruning_preserves_all_matches(spark, tmp_path, native):
    single_line_templates = [" ".join(text.split()) for _, text in TEMPLATES]
    texts = [
        apply_random_edits(text, n, min(n % 16, len(text.split()) // 6))
        for n, text in enumerate(single_line_templates * 2)
    ]
    texts += [
        text[: len(text) * percent // 100]
        for text in single_line_templates[:6]
        for percent in range(60, 75, 2)
    ]
    texts += [
        f"{text} {generate_text(n, len(text.split()) * n // 100)}"
        for text in single_line_templates[:6]
        for n in range(30, 55, 3)
    ]

    actual = collect_sorted_rows(
        scan_licenses(write_documents(spark, tmp_path, enumerate(texts)))
    )
    assert actual == [
        (doc_id, expected_line_matches(text)) for doc_id, text in enumerate(texts)
    ]
    assert 0.2 < sum(not matches for _, matches in actual) / len(actual) < 0.8


def test_detects_line_wrapped_license_in_long_file(spark, tmp_path):
    def build_file_with_header(text):
        lines = [
            "Copyright (c) 2019 A. Nobody",
            "",
            *textwrap.wrap(text.replace("License", "Licence"), 60),
        ]
        return "\n".join(
            [
                generate_text(0, 9),
                *(f"# {line}" for line in lines),
                generate_text(1, 20_000),
            ]
        )

    rows = [
        (doc_id, build_file_with_header(text))
        for doc_id, text in enumerate(LICENSE_TEXTS.values())
    ]
    for name, (_, matches) in zip(
        LICENSE_TEXTS,
        collect_sorted_rows(scan_licenses(write_documents(spark, tmp_path, rows))),
    ):
        longest = max(matches, key=lambda match: match.last_line - match.first_line)
        assert (longest.first_line, longest.license, longest.dice) == (4, name, 1.0)


def test_detects_notice_embedded_in_text(spark, tmp_path):
    # The notices and copyright holders are fictional test data.
    notice = "Released under the MIT License."
    mit_match = (1, 1, "MIT", 1.0)
    expected = {
        f"Foo is a small tool for parsing logs. {notice}": [mit_match],
        f"Copyright 2020 A. Nobody, {notice.lower()}": [mit_match],
        f"{notice} The manual is licensed under CC BY-NC 4.0.": [
            (1, 1, "CC-BY-NC-4.0", 1.0),
            mit_match,
        ],
        f"{generate_text(0, 20)} released under\nthe MIT License {generate_text(1, 20)}": [
            (1, 2, "MIT", 1.0)
        ],
        "The estate was distributed under the terms of the will that lay in the drawer.": [],
        **{
            f"{generate_text(n, n)} {notice} {generate_text(-n, n % 7)}": [mit_match]
            for n in range(1, 450)
        },
    }
    actual = collect_sorted_rows(
        scan_licenses(write_documents(spark, tmp_path, enumerate(expected)))
    )
    assert actual == list(enumerate(expected.values()))


def test_detects_consecutive_licenses(spark, tmp_path):
    # The copyright holder is fictional test data.
    pairs = list(product(LICENSE_TEXTS, repeat=2))
    separator = "\n\nCopyright (c) 2019 A. Nobody\n\n"
    texts = [
        separator.join(LICENSE_TEXTS[name].strip() for name in pair) for pair in pairs
    ]
    actual = collect_sorted_rows(
        scan_licenses(write_documents(spark, tmp_path, enumerate(texts)))
    )
    for (first, second), text, (_, matches) in zip(pairs, texts, actual, strict=True):
        num_lines = len(LICENSE_TEXTS[first].strip().splitlines())
        assert matches == [
            (1, num_lines, first, 1.0),
            (num_lines + 4, len(text.splitlines()), second, 1.0),
        ]


def test_handles_edge_case_rows_and_ties(spark, tmp_path):
    notice = "text\r\n© 2020 Somebody. Free for ALL to use"
    docs_df = write_documents(
        spark,
        tmp_path,
        [*enumerate(EDGE_CASE_TEXTS), (None, notice), (1, notice), (1, notice)],
    )
    actual = collect_sorted_rows(
        scan_licenses(
            docs_df,
            [("B", "Free for all to use."), ("A", "free for all to use"), ("C", "")],
        )
    )
    assert len(actual) == len(EDGE_CASE_TEXTS) + 3
    assert [row for row in actual if row[1]] == [
        (doc_id, [(2, 2, "A", 1.0)]) for doc_id in (None, 1, 1)
    ]
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_query_detects_all_standalone_notices(spark, medium):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    rows = collect_sorted_rows(read(spark, medium, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            sorted({notices[line] for line in text.split("\n") if line in notices}),
        )
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(license_scan(spark, medium), "doc_id", "licenses")
        == expected
    )
