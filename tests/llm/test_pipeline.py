from pyspark.sql.functions import length, lit

import corpus_pipeline
from riskloom.llm import jobs
from riskloom.llm.scratch import temporary_tables
from riskloom.sources.tables import create_local_df, read_table
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    replace_words,
    make_text_df,
    generate_text,
)
from tests.support import to_sorted_rows

FOOTER = "\n".join(generate_text(500 + line, 8) for line in range(20))
BENCHMARK_QUESTION = generate_text(600, 30)
# The all-caps texts are synthetic, deliberately corrupted prose.
CASES = {
    "original": generate_text(601, 200),
    "footer": f"{generate_text(602, 300)}\n{FOOTER}",
    "null": None,
    "shouted": generate_text(603, 80).upper().replace(" ", "!! "),
    "footer again": f"{generate_text(604, 300)}\n{FOOTER}",
    "copy": f"{generate_text(602, 300)}\n{FOOTER}",
    "near copy": replace_words(generate_text(601, 200), 100),
    "leak": f"{generate_text(605, 100)} {BENCHMARK_QUESTION}",
}
TRAINING_EXAMPLES = [
    generate_text(n, 90) if n % 5 else generate_text(n, 90).upper().replace(" ", "!! ")
    for n in range(150)
]


def write_tables(spark, data_dir, docs):
    labels = [
        (len(CASES) + n, int(n % 5 > 0), 0) for n in range(len(TRAINING_EXAMPLES))
    ]
    tables = {
        "documents": docs.withColumn("n_chars", length("text").cast("long")),
        "labels": create_local_df(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_local_df(
            spark, [(0, BENCHMARK_QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    source_df = make_documents_df(
        spark, [*CASES.values(), *TRAINING_EXAMPLES]
    ).withColumn("quality", lit("own"))
    data_dir = write_tables(
        spark, tmp_path, source_df.union(source_df.filter("doc_id = 0"))
    )
    docs = read_table(spark, data_dir, "documents")
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    remaining_cases, dropped_by_stage = set(CASES), []
    with temporary_tables(spark) as materialize:
        for _, stage in filter_stages:
            input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, data_dir))
            rows_by_id = {row["doc_id"]: row for row in collect_sorted_by_id(docs)}
            rows_by_case = {
                name: rows_by_id[n] for n, name in enumerate(CASES) if n in rows_by_id
            }
            assert docs.dtypes == input_dtypes
            remaining_cases, dropped_by_stage = set(rows_by_case), [
                *dropped_by_stage,
                remaining_cases - set(rows_by_case),
            ]
        packed_rows = to_sorted_rows(pack(spark, docs, data_dir), "doc_id")
    assert dropped_by_stage == [{"shouted"}, {"copy"}, {"near copy"}, {"leak"}]
    assert len(rows_by_id) == len(rows_by_case) + 120 and packed_rows == [
        (doc_id,) for doc_id in rows_by_id
    ]
    assert (
        rows_by_case["footer"]["text"] == CASES["footer"]
        and rows_by_case["null"]["text"] is None
    )
    trimmed_row = rows_by_case["footer again"]
    assert (
        trimmed_row["n_chars"]
        == len(trimmed_row["text"])
        < len(CASES["footer again"]) - 500
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, make_text_df(spark, []))
    )
    assert pieces_df.isEmpty() and pieces_df.columns == [*jobs.PIECE_COLUMNS, "ids"]
