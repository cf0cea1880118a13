from unittest import mock

import pyarrow as pa

from civiclake.llm import runtime


def test_text_udf_releases_arrow_memory_after_last_batch(spark):
    udf_func = runtime.make_text_udf(lambda texts: texts, "string").func
    with mock.patch.object(pa, "default_memory_pool") as mock_pool:
        results = list(udf_func(iter([pa.array(["a", None]), pa.array(["b"])])))
    assert [result.to_pylist() for result in results] == [["a", ""], ["b"]]
    mock_pool().release_unused.assert_called_once()
