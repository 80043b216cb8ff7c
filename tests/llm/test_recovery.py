"""Tests that operators tolerate task retries and do not need the package on executors."""

import subprocess
import sys

from pyspark import TaskContext, cloudpickle

from tests.llm.corpus import generate_text, collect_sorted_tuples
from txnscore.frames import create_small_df
from txnscore.llm import warc
from txnscore.llm.kernels import (
    cover_tree,
    discriminant,
    fingerprints,
    gear,
    seekable,
    segment_tree,
    subspaces,
)
from txnscore.llm.vocabulary import load_vocabulary


def test_archive_is_complete_after_task_retries(spark, tmp_path, monkeypatch):
    write_bundles = seekable.write_bundles

    def fail_once_after_first_bundle(batches, **kwargs):
        for index in write_bundles(batches, **kwargs):
            yield index
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    monkeypatch.setattr(seekable, "write_bundles", fail_once_after_first_bundle)
    rows = [(n, f"https://a.example/{n}", generate_text(n, 200)) for n in range(60)]
    pages_df = create_small_df(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(2)
    warc.write_archive(pages_df, str(tmp_path), frame_bytes=4000, bundle_bytes=8000)
    records = collect_sorted_tuples(
        warc.read_archive(spark, str(tmp_path)), "page_id", "payload"
    )
    assert records == [(page_id, html.encode()) for page_id, _, html in rows]


def test_kernels_unpickle_without_package_installed(tmp_path):
    kernels = (
        *load_vocabulary(),
        cover_tree.search_cells,
        discriminant.QualityModel,
        fingerprints.close_links,
        gear.chunk_texts,
        seekable.write_bundles,
        segment_tree.edit_texts,
        subspaces.SubspaceLayout,
    )
    unpickle_script = "import pickle, sys; sys.modules['txnscore'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", unpickle_script]
    subprocess.run(command, input=cloudpickle.dumps(kernels), cwd=tmp_path, check=True)
