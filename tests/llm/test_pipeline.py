from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from corpus_pipeline import STAGES
from heatsieve.llm.stages import stored
from tests.llm.corpora import (
    add_conflicting_columns,
    make_documents,
    preserves_conflicting_columns,
)
from tests.support.compare import collect_rows


def test_each_stage_transforms_previous_stage_output(spark, datasets):
    """The input combines texts from the sample corpus with synthetic edge-case rows."""
    sample_rows = collect_rows(pq.read_table(datasets / "sf0.01" / "documents.parquet"))
    lines = {
        line
        for row in sample_rows
        if row["lang"] == "en"
        for line in row["text"].split("\n")
    }
    lines_by_prefix = {
        line[:20]: line for line in sorted(lines) if len(line.split()) > 80
    }
    texts = list({line[-20:]: line for line in lines_by_prefix.values()}.values())[:200]
    rows = [(n, text, "en", "ab"[n % 2]) for n, text in enumerate(texts)]
    rows += [(None, " ".join(texts) * 3, None, None), rows[0], rows[0]]
    rows += [
        (300, None, "en"),
        (301, "", "en"),
        (302, "1 + 2"),
        (303, "qzx wvk jjq " * 50),
    ]
    rows += [
        (400, texts[1].replace(" ", " \t")),
        (500, texts[2].upper()),
        (501, f"{texts[3]} too"),
    ]

    docs = add_conflicting_columns(
        make_documents(spark, rows), "score", "rejected", "size", "token_ids"
    )
    input_columns = docs.columns
    id_counts_by_stage = [Counter(row[0] for row in rows)]
    for name, stage in STAGES:
        assert docs.columns == input_columns
        docs = stored(stage(spark, docs, "unused"), name)
        id_counts_by_stage.append(
            Counter(doc_id for (doc_id,) in docs.select("doc_id").collect())
        )

    original, language_filtered, exact_deduped, near_deduped, mixed, encoded = (
        id_counts_by_stage
    )
    assert original - language_filtered == Counter([300, 301, 302, 303])
    assert language_filtered - exact_deduped == Counter([0, 0, 400])
    assert exact_deduped - near_deduped == Counter([500, 501])
    assert mixed[0] == 3 and mixed != near_deduped
    assert encoded == mixed
    tokenized_rows = collect_rows(docs)
    assert preserves_conflicting_columns(tokenized_rows)
    assert all(len(row["token_ids"]) == row["n_tokens"] > 0 for row in tokenized_rows)
