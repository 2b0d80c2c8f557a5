"""Tests for ingesting many small files, using synthetic data."""

from shelfcast.sources import uploads
from shelfcast.streaming.intake import ingest_sales_files
from tests.support import table, to_sorted_tuples

N_FILES = 40
CSV_TEXT = "date,store,item,sales\n2024-01-01,1,1,3"
ARCHIVE_SCHEMA = "upload_id bigint, content string"


def test_unpack_uploads_writes_one_file_per_upload_id(spark, tmp_path):
    archive = table(
        spark, ARCHIVE_SCHEMA, [(-1, "é\r\n1"), (2, None), (3, "a"), (3, "a")]
    )
    uploads.unpack_uploads(archive, tmp_path.as_uri())
    assert {path.name: path.read_bytes().decode() for path in tmp_path.iterdir()} == {
        "upload_id=-1.csv": "é\r\n1\n",
        "upload_id=2.csv": "\n",
        "upload_id=3.csv": "a\na\n",
    }


def test_ingestion_does_not_run_one_task_per_file(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    uploads.unpack_uploads(
        table(spark, ARCHIVE_SCHEMA, [(n, CSV_TEXT) for n in range(N_FILES)]), input_dir
    )
    job = ingest_sales_files(spark, input_dir, str(tmp_path / "job"))
    query = job.start(availableNow=True)
    query.awaitTermination()

    tracker = spark.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id)
        for info in job_infos
        for stage_id in info.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < N_FILES / 2
    assert to_sorted_tuples(job.table.read(), "upload_id", "n_accepted") == [
        (n, 1) for n in range(N_FILES)
    ]
