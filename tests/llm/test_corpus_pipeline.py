"""The stages one after another on small stored tables."""

import corpus_pipeline
from aerowx.llm.jobs import table
from tests.conftest import data_dir


def test_stages_keep_columns_and_run_whole(spark):
    folder = data_dir("sf0.01")
    docs = table(spark, folder, "documents")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns
        assert not kept.join(docs, "doc_id", "left_anti").count()
        sizes.append(kept.count())
        docs = kept
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] > 0.6 * sizes[0]
    assert set(corpus_pipeline.run(spark, folder).columns) == {"doc_id", "start", "n_tokens", "ids_crc32"}
