import corpus_pipeline as pipeline
import pytest
from corpus import documents, prose


def test_each_stage_works_on_what_the_last_one_kept(spark, tmp_path):
    clean = [prose(120, i) for i in range(120)]
    noise = ["!!! ".join(prose(60, i).upper().split()) for i in range(200, 260)]
    texts = clean + noise + clean[:10] + [c + " tail1" for c in clean[10:14]]
    docs = documents(spark, texts, [f"s{i % 2}" for i in range(len(texts))])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120), 0) for i in range(0, 180)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    columns, kept = docs.columns, []
    for name, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    graded, exact, near, mixed = kept
    assert graded == set(range(120)) | set(range(180, 194))
    assert exact == graded - set(range(10))
    assert exact - near <= set(range(190, 194)) and mixed <= near
    packed = pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == mixed


@pytest.mark.parametrize("empty", [False, True])
def test_odd_rows_have_a_defined_result(spark, tmp_path, empty):
    ids = [None, None, 1, 1, 2, 3, 4, 5]
    texts = [prose(90, 1), prose(90, 2), prose(90, 3), prose(90, 3), None, "", prose(90, 4), prose(90, 4).upper()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([] if empty else [(i, t, None, None, None) for i, t in zip(ids, texts)], schema)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(pipeline.STAGES)
    kept = []
    for name in ("exact dedup", "SimHash near-dedup", "source mixing"):
        docs = stages[name](spark, docs, str(tmp_path))
        kept.append(sorted((r.doc_id or 0 for r in docs.select("doc_id").collect())))
    # Of equal texts the largest id stays; documents without words have equal fingerprints.
    assert kept == ([[]] * 3 if empty else [[0, 0, 1, 1, 3, 5]] * 3)
    assert (stages["packing"](spark, docs, str(tmp_path)).count() == 0) == empty
