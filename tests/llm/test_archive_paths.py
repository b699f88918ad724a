"""Paths as Spark writes them open the file system they name."""

from __future__ import annotations

import pytest
from pyarrow import fs

from ticketscope.llm.warc import open_folder


def test_local_paths():
    for path in ("/data/a", "file:/data/a", "file:///data/a"):
        assert open_folder(path) == (fs.LocalFileSystem(), "/data/a")


@pytest.mark.parametrize("scheme", ["s3", "s3a", "s3n"])
def test_object_store_paths(scheme):
    store, path = open_folder(f"{scheme}://bucket/a/b?region=us-east-1")  # a made-up bucket, never read
    assert store.type_name == "s3" and path == "bucket/a/b"
