"""Tests for the row keys used to join operator results back to the documents."""

from galleria.llm.corpus import ROW_KEY, pack_with_row_key


def test_row_keys_are_unique_for_many_texts_with_null_ids(spark):
    docs_df = spark.range(400_000).selectExpr(
        "bigint(NULL) AS doc_id", "md5(string(id)) AS text"
    )
    assert pack_with_row_key(docs_df).select(*ROW_KEY).distinct().count() == 400_000
