"""Tests for the helpers shared by the operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeload.llm import arrays
from lakeload.llm.components import smallest_reachable
from lakeload.llm.steps import map_groups
from lakeload.llm.words import TokenizedTexts
from lakeload.runtime.frames import create_local_df
from tests.llm.support import min_id_by_component, split
from tests.support import to_multiset


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x1f\xa0aé", max_size=9), min_size=2))
def test_splits_words_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts.split(pa.array(texts, pa.string())[1:])
    flat_words = tokenized.vocabulary.take(tokenized.codes)
    actual = pa.LargeListArray.from_arrays(tokenized.offsets, flat_words).to_pylist()
    assert actual == [split(text) for text in texts[1:]]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_merge_labels_assigns_min_label_per_component(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    labels = arrays.merge_labels(np.arange(20), left, right)
    assert dict(enumerate(labels)) == min_id_by_component(range(20), edges)


def test_map_groups_does_not_split_groups_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = spark.range(400).select(F.floor(F.sqrt("id")).alias("key"))

    def get_group_sizes(batch, offsets):
        return batch["key"].take(offsets[:-1]), np.diff(offsets)

    sizes_df = map_groups(
        df, ["key"], get_group_sizes, "key long, size long", slice_bytes=40
    )
    assert to_multiset(sizes_df) == to_multiset((key, 2 * key + 1) for key in range(20))


def test_star_and_long_chain_components_resolve_to_min_id(spark):
    edges = [(n, n + 1) for n in range(-5, 40)] + [(100, n) for n in range(90, 120)]
    rows = [*edges, (7, None), (500, 500)]
    components_df = smallest_reachable(create_local_df(spark, rows, "a long, b long"))
    assert dict(components_df.collect()) == min_id_by_component([], edges)
