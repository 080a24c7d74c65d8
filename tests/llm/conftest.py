"""Fixtures that provide directories of edge-case and empty corpus tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import EDGE_CASE_TEXTS, prose

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "pages": {"page_id": "int64", "url": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}


def _write(output_dir, **tables) -> str:
    for name, schema in _SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    long_text = prose(0, 12_000)
    passage = prose(1, 70)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        passage.upper(),
        f"{prose(2, 90)}\n{passage}",
        passage,
    ]
    return _write(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=[
            (n - 3, text, [None, "en"][n % 2], [None, "a", "b"][n % 3], None)
            for n, text in enumerate(texts)
        ],
        labels=[(n, [0, 1, None][n % 3]) for n in range(40)],
        pages=list(enumerate(EDGE_CASE_TEXTS)),
        embeddings=[(0, [1.0, 2.0]), (1, None), (2, [0.5, 0.0]), (20, [0.0, 0.0])],
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return _write(tmp_path_factory.mktemp("empty-corpus"))
