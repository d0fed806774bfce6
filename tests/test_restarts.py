import os

import pytest

from glimmer.plans import jobs


@pytest.mark.parametrize("job", [jobs.match_uploads_stream, jobs.stream_feature_store, jobs.stream_gallery_index,
                                 jobs.stream_stock_scores])
def test_a_second_run_in_the_same_folder_resumes(spark, data_dir, work, job):
    tables = os.path.join(data_dir, "sf0.001")
    first = sorted(map(str, job(spark, tables, work).collect()))
    assert first and sorted(map(str, job(spark, tables, work).collect())) == first
