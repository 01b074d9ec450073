"""Python workers are reused across tasks, so they must release each task's memory."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa

from dockcast.llm import tokenizing
from dockcast.llm.queries import word_tokenization
from dockcast.llm.tasks import apply_text_udf, map_batches

MB = 1024 * 1024


def test_batch_results_do_not_accumulate_in_worker(spark):
    def make_large_result(texts):
        allocated = pa.repeat(pa.total_allocated_bytes(), len(texts))
        return pa.StructArray.from_arrays(
            [allocated, pa.repeat(bytes(8 * MB), 1)], ["held", "bulk"]
        )

    docs_df = spark.range(8, numPartitions=1).selectExpr(
        f"repeat(string(id), {2 * MB}) AS text"
    )
    result = apply_text_udf(
        docs_df, "text", make_large_result, "struct<held: bigint, bulk: binary>"
    ).alias("result")
    allocated = [
        row.held for row in docs_df.select(result).select("result.held").collect()
    ]
    assert len(allocated) == 8 and max(allocated) - min(allocated) < 24 * MB


def test_task_releases_freed_memory_to_os(spark):
    def get_rss_bytes():
        status = Path("/proc/self/status").read_text()
        return 1024 * int(re.search(r"RssAnon:\s+(\d+)", status)[1])

    class InProcessDataFrame:
        sparkSession = spark

        def mapInArrow(self, task, schema):
            return list(task(iter([pa.record_batch({"id": [1]})])))

    def allocate_arrays(batches):
        arrays = [pa.repeat(n, MB) for n in range(1, 25)]
        yield {"n": [len(arrays)], "peak": [get_rss_bytes()]}

    (result,) = map_batches(InProcessDataFrame(), allocate_arrays, "n int, peak bigint")
    assert result["peak"][0].as_py() - get_rss_bytes() > 150 * MB


def test_encoder_caches_new_words_without_copying_existing_entries(monkeypatch):
    def make_texts(*word_ids):
        return pa.array([" ".join(f"word{n}" for n in word_ids)])

    encoder = tokenizing._CachingEncoder(word_tokenization(0).path, word_by_word=True)
    for start in range(0, 120_000, 10_000):
        encoder.encode(make_texts(*range(start, start + 10_000)))
    texts = make_texts(*range(120_999, 0, -997))
    expected = encoder._directly(texts)[0]

    miss_counts = []
    encode_uncached = encoder._directly
    monkeypatch.setattr(
        encoder,
        "_directly",
        lambda words: miss_counts.append(len(words)) or encode_uncached(words),
    )
    first_page = encoder._pages[0]
    assert all(np.array_equal(encoder.encode(texts)[0], expected) for _ in range(2))
    assert miss_counts == [2, 0]
    assert len(encoder._pages) > 2 and encoder._pages[0] is first_page
