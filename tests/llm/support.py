"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT, _LONG = pa.string(), pa.int64()
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": _LONG,
            "text": _TEXT,
            "lang": _TEXT,
            "source": _TEXT,
            "n_chars": _LONG,
        }
    ),
    "labels": pa.schema({"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": _LONG, "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
    "pages": pa.schema({"page_id": _LONG, "url": _TEXT, "html": _TEXT}),
}

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "key",
        "row",
        "row_no",
        "block",
        "words",
        "size",
        "score",
        "spans",
        "parts",
        "node",
    ),
    *(
        "draw",
        "target",
        "copies",
        "digest",
        "payload",
        "rank",
        "n_tokens",
        "token_ids",
        "a.b c",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two   WORDS  ",
    "ÉCOLE école  no break   \x1c\x85 nul\x00byte",
    "日本語のテキスト 😀😀 é ▁marked",
    "line one\n\nline two\r\n",
    "same same same same same same same",
]


def generate_text(seed, num_words, vocabulary=3000):
    """Generate synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def replace_words(text, num_replacements, seed):
    """Replace ``num_replacements`` randomly chosen words in the text with new words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text):
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def make_arrow_table(table_name, rows):
    """Build a corpus table from tuples that supply the leading columns of its schema."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_table_df(spark, table_name, rows):
    """Build a multi-partition DataFrame with extra columns that expose name collisions."""
    table = make_arrow_table(table_name, rows)
    for column in CONFLICTING_COLUMNS:
        table = table.append_column(column, pa.array(["extra"] * len(table), _TEXT))
    return spark.createDataFrame(table).repartition(3)


def documents(spark, texts):
    return make_table_df(spark, "documents", list(enumerate(texts)))


def write_corpus(data_dir, **tables):
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def to_multiset(df, *columns):
    """Collect rows into a Counter of tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def index_by_id(df):
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def components(ids, edges):
    """Return each row's degree and the minimum ID in its connected component.

    ``edges`` contains pairs of row indices.
    """
    parent, degree = list(range(len(ids))), Counter()

    def find_root(node):
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for left, right in edges:
        degree.update((left, right))
        parent[find_root(left)] = find_root(right)
    min_id_by_root = {}
    for node, row_id in enumerate(ids):
        if row_id is not None:
            min_id_by_root[find_root(node)] = min(
                row_id, min_id_by_root.get(find_root(node), row_id)
            )
    return [
        (degree[node], min_id_by_root.get(find_root(node))) for node in range(len(ids))
    ]
