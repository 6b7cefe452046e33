"""Detect licences and licence notices by matching templates on the Dice coefficient of word bigrams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    lower,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    when,
)

from cardfolio.llm.license_templates import TEMPLATES
from cardfolio.llm.steps import let, evaluate_once, stored
from cardfolio.llm.text import document_key, word_ngrams, extract_words
from cardfolio.sources.tables import literal_rows

# Limit the size because templates are broadcast and their bigrams become literals in the query plan.
_MAX_TEMPLATE_CHARS = 4_000_000

# Matches a copyright statement up to a notice or the end of its sentence. Stripped because years and holders vary.
_COPYRIGHT_PATTERN = (
    r"^\W{0,8}(?:copyright|\(c\)|©)(?:\W{0,3}c\))?\W{1,4}\d{4}.*?"
    r"(?=all rights reserved|\b(?:licen[cs]ed|released|distributed) under|spdx-|(?<=\w\w)\. |$)"
)


def _normalised_words(line: Column) -> Column:
    """Extract lowercase words and numbers, stripping copyright statements and normalising "licence" to "license"."""
    normalised = replace(
        regexp_replace(lower(line), _COPYRIGHT_PATTERN, ""),
        lit("licenc"),
        lit("licens"),
    )
    return extract_words(normalised, r"[\p{L}\p{N}]+")


def _bigrams(words: Column) -> Column:
    return when(F.size(words) > 1, word_ngrams(words, 2)).otherwise(array())


def _matching_indexes_sql(array_sql: str, condition: str) -> str:
    """Build SQL for the array indexes ``i`` that satisfy ``condition``. The array must not be empty."""
    return f"filter(sequence(0, size({array_sql}) - 1), i -> {condition})"


def _build_template_table(
    spark: SparkSession, templates: Sequence[tuple[str, str]], percent: int
) -> DataFrame:
    """Build a table of each template's ``license``, distinct bigrams (``wording``) and ``length`` in bigrams.

    An overlap cannot exceed the size of either set, so a Dice coefficient of t requires t / (2 - t) of the template's
    bigrams. A match therefore shares ``least`` or more bigrams, including one of the rare ones in ``probes`` (prefix
    filtering). ``telling`` holds the distinctive bigrams, used by at most half the licences, or all if none qualify.
    """
    if sum(len(text) for _, text in templates) > _MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Scan for at most {_MAX_TEMPLATE_CHARS:,} characters of templates at a time."
        )
    words = flatten(transform(split("text", "\n"), _normalised_words))
    rows = literal_rows(
        spark,
        "id int, license string, text string",
        [(i, *template) for i, template in enumerate(templates)],
    )
    distinctive_sql = f"filter(ranked, entry -> 2 * entry.users <= {len({name for name, _ in templates})}).bigram"
    return (
        rows.withColumn("bigrams", evaluate_once(let(words, _bigrams)))
        .selectExpr(
            "id", "license", "size(bigrams) AS length", "explode(bigrams) AS bigram"
        )
        .withColumn(
            "users", F.size(collect_set("license").over(Window.partitionBy("bigram")))
        )
        .groupBy("id", "license", "length")
        .agg(expr("sort_array(collect_set(struct(users, bigram))) AS ranked"))
        .withColumn(
            "least",
            expr(f"greatest(int(ceil(size(ranked) * {percent} / {200 - percent})), 1)"),
        )
        .selectExpr(
            "license",
            "ranked.bigram AS wording",
            "length",
            "least",
            "slice(ranked.bigram, 1, size(ranked) - least + 1) AS probes",
            f"if(size({distinctive_sql}) > 0, {distinctive_sql}, ranked.bigram) AS telling",
        )
    )


def _prefilter_documents(docs: DataFrame, in_vocabulary_sql: str) -> DataFrame:
    """Return ``key``, ordered ``bigrams`` and per-word line numbers (``lines``) for texts with a template bigram."""
    words_by_line = transform(split("text", "\n"), _normalised_words)
    line_numbers = expr(
        "flatten(transform(by_line, (words, i) -> array_repeat(i + 1, size(words))))"
    )
    return (
        docs.select(
            document_key().alias("key"), evaluate_once(words_by_line).alias("by_line")
        )
        .withColumn("bigrams", evaluate_once(let(flatten("by_line"), _bigrams)))
        .filter(f"exists(bigrams, {in_vocabulary_sql})")
        .withColumn("lines", evaluate_once(line_numbers))
        .drop("by_line")
    )


def _extract_passages(docs: DataFrame, templates: DataFrame, percent: int) -> DataFrame:
    """Split texts into passages with ``key``, ``start``, ``bigrams``, template bigrams (``known``) and ``lines``.

    Lines with enough template bigrams, and runs of such lines, are compared in full (``whole``). The other passages
    are tiles that overlap by the longest template's length, so any window that starts in a tile's first ``stride``
    bigrams fits within that tile.
    """
    template_bigrams = templates.select("length", explode("wording").alias("bigram"))
    vocabulary, stride = template_bigrams.selectExpr(
        "collect_set(bigram)", "coalesce(max(length), 1)"
    ).first()
    # Bigrams contain only letters, digits and a space, so they need no escaping.
    vocabulary_sql = ", ".join(f"'{bigram}'" for bigram in ["", *vocabulary])
    in_vocabulary_sql = f"bigram -> bigram IN ({vocabulary_sql})"
    min_known_ratio = min(0.5, percent / (200 - percent))
    column_exprs = {
        "starts": _matching_indexes_sql("lines", "NOT lines[i] <=> get(lines, i - 1)"),
        "alone": "transform(starts, (s, i) -> struct(s AS start, nvl(get(starts, i + 1), size(lines)) - 1 AS stop))",
        "legal": f"""transform(
            transform(alone, line -> array_distinct(slice(bigrams, line.start + 1, line.stop - line.start))),
            own -> size(filter(own, {in_vocabulary_sql})) >= {min_known_ratio} * size(own))""",
        "runs": f"""zip_with(
            {_matching_indexes_sql("legal", "legal[i] AND get(legal, i - 1) IS NOT TRUE")},
            {_matching_indexes_sql("legal", "legal[i] AND get(legal, i + 1) IS NOT TRUE")},
            (a, b) -> struct(alone[a].start AS start, alone[b].stop AS stop))""",
    }
    texts = _prefilter_documents(docs, in_vocabulary_sql)
    for name, sql in column_exprs.items():
        texts = texts.withColumn(name, evaluate_once(expr(sql)))

    def build_passage_sql(start: str, size: str, is_whole: bool) -> str:
        slices_sql = f"slice(bigrams, {start} + 1, {size}) AS bigrams, slice(lines, {start} + 1, {size} + 1) AS lines"
        return f"struct({start} AS start, {slices_sql}, {is_whole} AS whole)"

    spans_sql = "array_union(filter(alone, (line, i) -> legal[i]), runs)"
    whole_passages_sql = f"transform({spans_sql}, span -> {build_passage_sql('span.start', 'span.stop - span.start', True)})"
    tiles_sql = f"transform(sequence(0, size(bigrams) - 1, {stride}), s -> {build_passage_sql('s', str(2 * stride), False)})"
    return (
        texts.selectExpr(
            "key",
            f"inline(concat({whole_passages_sql}, {tiles_sql}))",
            f"{stride} AS stride",
        )
        .withColumn(
            "known",
            evaluate_once(
                expr(f"array_distinct(filter(bigrams, {in_vocabulary_sql}))")
            ),
        )
        .filter("size(known) > 0")
    )


def _find_candidates(
    passages: DataFrame, templates: DataFrame, percent: int
) -> DataFrame:
    """Return the ``key`` and ``match`` of every whole passage or window that meets the Dice threshold."""
    probes = templates.withColumn("probe", explode("probes"))
    pairs = (
        passages.withColumn("probe", explode("known"))
        .join(broadcast(probes), "probe")
        .filter(
            "probe = get(array_intersect(known, probes), 0) AND size(array_intersect(known, wording)) >= least"
        )
        .withColumn(
            "hits",
            evaluate_once(
                expr(
                    _matching_indexes_sql(
                        "bigrams", "array_contains(wording, bigrams[i])"
                    )
                )
            ),
        )
    )
    window_starts_sql = "filter(hits, (hit, i) -> hit < stride AND get(hits, i + least - 1) < hit + length)"
    return (
        pairs.withColumn(
            "head", explode(expr(f"if(whole, array(0), {window_starts_sql})"))
        )
        .withColumn(
            "own",
            evaluate_once(expr("if(whole, bigrams, slice(bigrams, head + 1, length))")),
        )
        .withColumn("shared", evaluate_once(F.size(array_intersect("own", "wording"))))
        # Window positions past the end of the text count as non-matching bigrams.
        .withColumn(
            "total",
            expr(
                "size(array_distinct(own)) + if(whole, 0, length - size(own)) + size(wording)"
            ),
        )
        .filter(
            f"200 * shared >= {percent} * total AND (whole OR arrays_overlap(own, telling))"
        )
        .withColumn(
            "tail",
            expr(
                "if(whole, size(own), array_max(filter(hits, hit -> hit < head + length)) + 1)"
            ),
        )
        .selectExpr(
            "key",
            """struct(-2 * shared / total AS rank, -shared AS weight, license, start + head AS start,
                start + tail AS stop, lines[head] AS first_line, lines[tail] AS last_line) AS match""",
        )
    )


@stored
def _find_best_matches(
    docs: DataFrame, templates: DataFrame, percent: int
) -> DataFrame:
    candidates = _find_candidates(
        _extract_passages(docs, templates, percent), templates, percent
    )
    ranked = candidates.groupBy("key").agg(
        sort_array(collect_set("match")).alias("ranked")
    )
    overlap_sql = "aggregate(kept, 0, (n, k) -> n + greatest(least(k.stop, m.stop) - greatest(k.start, m.start), 0))"
    merge_sql = f"(kept, m) -> if(2 * {overlap_sql} < m.stop - m.start, array_append(kept, m), kept)"
    best_matches_sql = f"aggregate(ranked, slice(ranked, 1, 0), {merge_sql})"
    match_sql = "struct(m.first_line AS first_line, m.last_line AS last_line, m.license AS license, -m.rank AS dice)"
    return ranked.selectExpr(
        "key",
        f"sort_array(array_distinct(transform({best_matches_sql}, m -> {match_sql}))) AS matches",
    )


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Return ``doc_id`` and the licence ``matches`` (first_line, last_line, license, dice) in each row's ``text``.

    Each template is compared with a window of the same length starting at every occurrence of one of its bigrams,
    ignoring line breaks. A window must contain a distinctive bigram, since boilerplate such as "distributed under
    the terms of the" identifies no licence. Individual lines and runs of lines with enough template bigrams are
    also compared in full, which finds copies that are shorter or longer than their template.

    A match needs a Dice coefficient of at least ``percent`` percent, and is dropped if better matches cover half of
    it or more. Ties are broken by most shared bigrams, then alphabetically by licence. Line numbers are 1-based.

    Null and empty texts have no matches. Every row gets its own result, even if its id is null or duplicated.
    """
    matches = _find_best_matches(
        docs, _build_template_table(docs.sparkSession, templates, percent), percent
    )
    joined = docs.select("doc_id", document_key().alias("key")).join(
        matches, "key", "left"
    )
    return joined.select("doc_id", coalesce("matches", array()).alias("matches"))
