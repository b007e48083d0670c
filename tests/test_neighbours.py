from pathlib import Path

import numpy as np
import pytest
from reelscore.sources.scratch import (
    SHUFFLE_CLEANUP_KEY,
    materialize_and_clean_up,
    materialize,
    short_lived_shuffles,
)


def test_cleanup_removes_intermediate_files_and_restores_settings(spark):
    original_setting = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    intermediate_files = []

    def run_step():
        intermediate_df = materialize(spark.range(5))
        intermediate_files.extend(
            Path(uri.removeprefix("file:")) for uri in intermediate_df.inputFiles()
        )
        assert all(file.exists() for file in intermediate_files)
        return intermediate_df.groupBy().sum()

    with short_lived_shuffles(spark):
        result_df = materialize_and_clean_up(spark, run_step)
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
    assert (
        result_df.collect() == [(10,)]
        and spark.conf.get(SHUFFLE_CLEANUP_KEY) == original_setting
    )
