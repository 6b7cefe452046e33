"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

from pyspark.sql import DataFrameWriter

from cardfolio.llm.lines import (
    LineDedupConfig,
    _prefilter_lines,
    assign_line_buckets,
    dedup_lines,
    drop_duplicate_lines,
)
from cardfolio.sources.tables import literal_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    write_documents,
    apply_random_edits,
    generate_text,
    meets_jaccard_threshold,
)
from tests.support import sort_rows, physical_plan, collect_sorted_rows


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def test_keeps_first_line_of_each_duplicate_group(spark, tmp_path, native):
    footer = generate_text("footer", 40)
    long_line = generate_text("long", 12_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_line,
        f"{apply_random_edits(long_line, 1, 50)}\n\n  {footer}\r\n{footer}",
        "😀" * 8 + "é\n" + "😀" * 30 + "é",
    ]
    texts += [
        f"{generate_text(n, 12)}\n\n{apply_random_edits(footer, n, n % 5)}\nHome"
        for n in range(90)
    ]
    rows = [(i - 3, text) for i, text in enumerate(texts)]

    lines = {doc_id: [] if text is None else text.split("\n") for doc_id, text in rows}
    trimmed = {
        (doc_id, n): line.strip(" \t\r\x0b\x0c")
        for doc_id in lines
        for n, line in enumerate(lines[doc_id])
    }
    shingle_sets = {pos: shingles(line) for pos, line in trimmed.items() if line}
    components = brute_force_components(
        shingle_sets,
        lambda a, b: meets_jaccard_threshold(shingle_sets[a], shingle_sets[b]),
    )

    def build_expected_row(doc_id, text):
        removed = [
            n
            for n in range(len(lines[doc_id]))
            if components.get((doc_id, n), (doc_id, n)) != (doc_id, n)
        ]
        deduped_text = "\n".join(
            line for n, line in enumerate(lines[doc_id]) if n not in removed
        )
        return doc_id, text and deduped_text, len(lines[doc_id]), removed

    rows += rows[-2:]
    result_df = dedup_lines(write_documents(spark, tmp_path, rows))
    assert collect_sorted_rows(result_df) == sort_rows(
        build_expected_row(*row) for row in rows
    )


def test_lsh_banding_has_high_recall_at_threshold(spark):
    lines = [generate_text(n, 30)[:107] for n in range(3000)]
    assert all(
        100 * len(shingles(line[:87])) <= 81 * len(shingles(line)) for line in lines
    )
    rows = [*enumerate(lines), *((-1 - n, line[:87]) for n, line in enumerate(lines))]
    buckets_df = assign_line_buckets(
        literal_rows(spark, "id long, text string", rows), LineDedupConfig()
    )
    candidates_df = (
        buckets_df.join(buckets_df.toDF("other", "bucket"), "bucket")
        .filter("id > other")
        .select("id", "other")
        .distinct()
    )
    pairs = collect_sorted_rows(candidates_df)
    assert len(pairs) >= 0.995 * len(lines) and all(
        other_id == -1 - line_id for line_id, other_id in pairs
    )


def test_scans_corpus_twice_and_materializes_only_candidate_positions(
    spark, tmp_path, monkeypatch
):
    near_duplicate = generate_text("near", 40)
    texts = [
        "\n".join(generate_text(f"{n} {line_no}", 12) for line_no in range(5))
        for n in range(40)
    ]
    docs_df = write_documents(
        spark,
        tmp_path,
        enumerate(
            [*texts, f"Home\n{near_duplicate}", f"{near_duplicate}!\nHome\nHome"]
        ),
    )
    original_init = DataFrameWriter.__init__
    scans = []
    positions = []

    def record_write(writer, df):
        scans.extend(
            line
            for line in physical_plan(df).splitlines()
            if "FileScan parquet [doc_id" in line
        )
        if "place" in df.columns:
            positions.extend(collect_sorted_rows(df, "place.key.doc_id", "place.line"))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_write)
    result_df = dedup_lines(docs_df).filter("size(removed) > 0")
    assert collect_sorted_rows(result_df, "doc_id", "removed") == [(41, [0, 1, 2])]
    assert len(scans) == 2
    assert positions == [(40, 0), (40, 1), (41, 0), (41, 1), (41, 2)]


def test_prefilter_keeps_all_candidates_with_few_false_positives(spark):
    lines_df = spark.range(40_000).selectExpr(
        "xxhash64(id) AS id", "id AS place", "string(id) AS text"
    )
    filtered_df = _prefilter_lines(
        lines_df,
        lines_df.filter("place < 2000").selectExpr("id", "place < 1000 AS near"),
    )
    texts = dict(collect_sorted_rows(filtered_df, "place", "text"))
    assert all(texts[pos] == str(pos) for pos in range(1000)) and texts.keys() >= set(
        range(2000)
    )
    assert len(texts) < 8000 and sum(text is not None for text in texts.values()) < 4000


def test_ignores_leading_and_trailing_ascii_whitespace(spark, tmp_path):
    padded = [
        line for space in " \t\x0b\x0c\r" for line in (f"{space}né", f"né{space}")
    ]
    docs_df = write_documents(
        spark, tmp_path, [(1, "\n".join(["né", *padded, "\xa0né", "n é"]))]
    )
    assert collect_sorted_rows(dedup_lines(docs_df), "text", "removed") == [
        ("né\n\xa0né\nn é", list(range(1, 11)))
    ]


def test_drops_only_documents_emptied_by_deduplication(spark, tmp_path):
    rows = [
        (None, "shared line"),
        (1, "shared line\n \n"),
        (2, "own\nshared line", "en"),
        (3, None),
        (4, ""),
    ]
    docs_df = write_documents(spark, tmp_path, rows)
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (None, "shared line", None),
        (2, "own", "en"),
        (3, None, None),
        (4, "", None),
    ]
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "lang") == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert dedup_lines(write_documents(spark, tmp_path, [])).isEmpty()
