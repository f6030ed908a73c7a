import corpus_pipeline
from corpus import odd_corpora
from ledgerflow.sources.workspace import materialize


def test_stages_keep_columns_and_handle_odd_rows(spark, tmp_path):
    labels = [(i, 1, int(i % 9 == 0)) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, docs in odd_corpora(spark).items():
        if name in ("repeated", "clashing", "empty"):
            columns = docs.columns
            for stage, function in corpus_pipeline.STAGES:
                assert docs.columns == columns, (name, stage)
                docs = materialize(function(spark, docs, str(tmp_path)), "stage")
            assert docs.columns == ["doc_id", "ids", "starts", "ends"]
