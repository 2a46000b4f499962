from __future__ import annotations

from tallylake.llm.__main__ import main
from tests.llm.support import write_documents
from tests.support import assert_rows


def test_results_are_saved_as_parquet(spark, tmp_path):
    data_dir = write_documents(tmp_path, [(1, "b\na", "web"), (2, "a\nb", "web")])
    for query_name in ("document_fingerprints", "training_sequences"):
        main([query_name, "--data", data_dir, "--save", str(tmp_path / query_name)])
    assert (
        spark.read.parquet(str(tmp_path / "document_fingerprints"))
        .select("fingerprint")
        .distinct()
        .count()
        == 1
    )
    sequences_df = spark.read.parquet(str(tmp_path / "training_sequences"))
    assert_rows(
        sequences_df.selectExpr("length(ids)", "array_sort(doc_ids)", "offsets"),
        [(32, [1, 2], [0, 4])],
    )
