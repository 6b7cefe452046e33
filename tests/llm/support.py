"""Small synthetic corpora and brute-force reference implementations of shared operator logic."""

import random
import re
from itertools import combinations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

# Extra columns whose names collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "key",
    "id",
    "row",
    "doc",
    "cell",
    "words",
    "matches",
    "removed",
    "score",
    "draw",
    "a.b",
)

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
    + [(name, pa.int64()) for name in ("n_chars", *COLLIDING_COLUMNS)]
)

# Edge cases that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "É é 😀\x00 x",
    "é É 😀\x00 X",
    "w" * 5000,
]


def generate_text(seed, num_words):
    """Generate random words that are unlikely to overlap between seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuü", k=rng.randint(3, 9)))
        for _ in range(num_words)
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = generate_text(f"{seed} {pos}", 1)
    return " ".join(words)


def split(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def write_table(spark, output_dir, name, rows, schema):
    """Write rows as a three-file Parquet table and read it back. Short rows are padded with nulls."""
    path = output_dir / f"{name}.parquet"
    path.mkdir()
    records = [dict(zip(schema.names, row)) for row in rows]
    for part in range(3):
        pq.write_table(
            pa.Table.from_pylist(records[part::3], schema), path / f"{part}.parquet"
        )
    return spark.read.parquet(str(path))


def write_documents(spark, output_dir, rows):
    """Write a documents table from (doc_id, text, lang, source) tuples. Trailing fields are optional."""
    return write_table(spark, output_dir, "documents", rows, DOCUMENTS_SCHEMA)


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    components = {node: node for node in nodes}
    for a, b in combinations(components, 2):
        if components[a] != components[b] and has_edge(a, b):
            low, high = sorted((components[a], components[b]))
            components = {
                node: low if root == high else root for node, root in components.items()
            }
    return components


def meets_jaccard_threshold(a, b, threshold_pct=80):
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(query).fetchall())
