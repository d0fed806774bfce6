from glimmer import workspace


def test_paths_without_a_scheme_follow_the_default_file_system(spark, tmp_path):
    assert workspace.qualified(spark, str(tmp_path)) == f"file:{tmp_path}"
    assert workspace.local_path(workspace.qualified(spark, str(tmp_path))) == str(tmp_path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://cluster/")
    conf.set("fs.viewfs.mounttable.cluster.link./work", f"file://{tmp_path}")
    try:
        assert workspace.qualified(spark, "/work/jobs") == "viewfs://cluster/work/jobs"
    finally:
        conf.set("fs.defaultFS", before)
