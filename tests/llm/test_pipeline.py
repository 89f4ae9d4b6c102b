"""End-to-end pipeline test on a synthetic corpus with one case for each of the five stages."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import prose

NOTICE = "All rights are reserved by the authors."


def test_applies_every_stage_and_keeps_clean_documents(spark, tmp_path):
    clean = [prose(seed) for seed in range(40)]
    low_quality = [
        prose(f"junk {seed}").upper().replace(" ", "!! ") for seed in range(8)
    ]
    duplicate = clean[2]
    near_duplicate = f"{clean[3]} and more"
    contaminated = f"{prose('leak')} {prose('item', 20)}"
    texts = [
        f"{NOTICE}\n{clean[0]}",
        f"{NOTICE}\n{clean[1]}",
        *clean[2:],
        *low_quality,
        duplicate,
        near_duplicate,
        contaminated,
    ]
    tables = {
        "documents": [
            {
                "doc_id": doc_id,
                "text": text,
                "source": "b" if doc_id < 10 else "a",
                "n_chars": len(text),
            }
            for doc_id, text in enumerate(texts)
        ],
        "labels": [{"doc_id": 0, "quality": 1, "toxic": 0}],
        "benchmark": [{"item_id": 0, "text": prose("item", 20)}],
    }
    # Assign the documents that should be filtered to the upsampled source, so sampling cannot drop them by chance.
    for row in tables["documents"][40:]:
        row["source"] = "b"
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.text for row in result if row.source == "b"} == dict(
        enumerate([texts[0], *clean[1:10]])
    )
    assert all(row.n_chars == len(row.text) for row in result)
    assert [sum(row.source == source for row in result) for source in "ab"] == [13, 27]
