"""Many named files are looked up in few tasks."""

from ticketlake.plans.storage import few_listing_tasks


def test_files_are_looked_up_in_few_tasks(spark, tmp_path):
    paths = [str(tmp_path / f"{k}.txt") for k in range(60)]
    for path in paths:
        open(path, "w").close()
    spark.sparkContext.setJobGroup("look-up", "files")
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    with few_listing_tasks(spark):
        spark.read.text(paths)
    status = spark.sparkContext.statusTracker()
    stages = [status.getStageInfo(s) for job in status.getJobIdsForGroup("look-up") for s in status.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stages and all(s.numTasks <= spark.sparkContext.defaultParallelism for s in stages)
    assert spark.conf.get(setting) == before
