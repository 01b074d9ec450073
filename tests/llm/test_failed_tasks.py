"""Task retry tests for file-writing operators. Each task fails once after writing its files."""

from concurrent.futures import ProcessPoolExecutor
from datetime import UTC, datetime
from multiprocessing import get_context
from unittest import mock

import pytest
from pyspark import TaskContext

from dockcast.llm import storage, web_archives
from dockcast.llm.queries import read_table, word_tokenization
from dockcast.llm.token_files import read_token_files, write_token_files
from dockcast.session import build_session
from tests.comparison import assert_same_rows


def write_shards_and_archives(spark, input_dir, folder):
    docs, pages = (
        read_table(spark, input_dir, name) for name in ("documents", "pages")
    )
    write_token_files(docs, word_tokenization(2), f"{folder}/tokens")
    web_archives.write_packages(
        pages.repartition(2),
        f"{folder}/wacz",
        captured_at=datetime(2020, 1, 1, tzinfo=UTC),
    )


def write_both_with_failures(input_dir, folder):
    """Write token files and web archives, failing the first attempt of each `mapInArrow` task.

    This must run in a separate process because the shared session does not retry tasks.
    """
    with build_session(
        {"spark.master": "local[2,2]", "spark.sql.shuffle.partitions": 2}
    ) as spark:
        spark.sparkContext.setLogLevel("OFF")
        df_class = type(spark.range(0))
        original_map_in_arrow = df_class.mapInArrow

        def flaky_map_in_arrow(df, func, schema):
            def fail_first_attempt(batches):
                yield from func(batches)
                if TaskContext.get().attemptNumber() == 0:
                    raise RuntimeError("a failure made up for this test")

            return original_map_in_arrow(df, fail_first_attempt, schema)

        with mock.patch.object(df_class, "mapInArrow", flaky_map_in_arrow):
            write_shards_and_archives(spark, input_dir, folder)


@pytest.fixture(scope="module")
def outputs(spark, tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("outputs")
    write_shards_and_archives(spark, tiny_dir, folder / "undisturbed")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(write_both_with_failures, tiny_dir, folder / "retried").result()
    return folder


def read_pages(spark, folder):
    index = web_archives.read_index(web_archives.list_packages(spark, folder))
    return web_archives.read_records(index)


@pytest.mark.parametrize(
    ("kind", "read"), [("tokens", read_token_files), ("wacz", read_pages)]
)
def test_readers_ignore_files_from_failed_attempts(spark, outputs, kind, read):
    retried_dir, baseline_dir = (
        outputs / run / kind for run in ("retried", "undisturbed")
    )
    n_manifest_entries = storage.read_manifest(spark, str(retried_dir)).count()
    assert len(list(retried_dir.glob(f"*.{kind}"))) == 2 * n_manifest_entries > 0
    assert_same_rows(read(spark, str(retried_dir)), read(spark, str(baseline_dir)))
