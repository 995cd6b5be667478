"""Log files as (file_path, line_no, line), batch and stream."""

import os

from pyspark.sql import functions as F

from hostwatch.sources.logs import number_lines, read_log_files
from hostwatch.streaming import jobs


def test_log_files_numbered_per_file(spark, tmp_folder):
    os.makedirs(f"{tmp_folder}/logs")
    with open(f"{tmp_folder}/logs/a.log", "w") as f:
        f.write("first\n\nthird\n")
    with open(f"{tmp_folder}/logs/b.log", "w") as f:
        f.write("only")
    rows = sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in read_log_files(spark, f"{tmp_folder}/logs").collect())
    assert rows == [("a.log", 1, "first"), ("a.log", 2, ""), ("a.log", 3, "third"), ("b.log", 1, "only")]


def test_log_files_as_a_stream_read_each_file_once(spark, tmp_folder):
    os.makedirs(f"{tmp_folder}/logs")
    with open(f"{tmp_folder}/logs/a.log", "w") as f:
        f.write("x\ny\n")
    seen = []
    stream = read_log_files(spark, f"{tmp_folder}/logs", stream=True)

    def collect(batch, batch_id):
        seen.extend((os.path.basename(r.file_path), r.line_no) for r in number_lines(batch).collect())

    def run():
        q = (stream.writeStream.foreachBatch(collect).option("checkpointLocation", f"{tmp_folder}/ck")
             .trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    with open(f"{tmp_folder}/logs/b.log", "w") as f:
        f.write("z\n")
    run()
    assert sorted(seen) == [("a.log", 1), ("a.log", 2), ("b.log", 1)]


def test_a_large_log_file_is_read_by_several_tasks(spark, tmp_folder):
    os.makedirs(f"{tmp_folder}/logs")
    lines = [f"line {i} " + "x" * (i % 90) for i in range(5000)]
    for name in ("a", "b"):
        with open(f"{tmp_folder}/logs/{name}.log", "w", newline="") as f:
            f.write("\r\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert spark.read.text(f"{tmp_folder}/logs").rdd.getNumPartitions() > 10
        found = read_log_files(spark, f"{tmp_folder}/logs")
        rows = found.where(F.col("file_path").endswith("b.log")).orderBy("line_no").collect()
        assert [(r.line_no, r.line) for r in rows] == list(enumerate(lines, 1))
        assert found.count() == 10_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_log_ingest_resumes_and_numbers_split_files(spark, tmp_folder):
    """Made-up log lines; the second run only reads the new file, and a replayed batch changes nothing."""
    logs, run = f"{tmp_folder}/logs", f"{tmp_folder}/run"
    os.makedirs(logs)

    def write(name, n):
        with open(f"{logs}/{name}", "w") as f:
            f.writelines(f'192.0.2.1 - - [01/Feb/2024:08:59:59 +0900] "GET /{i} HTTP/1.1" 200 1\n' if i % 10 else "broken\n" for i in range(1, n + 1))

    def ingest():
        rows = jobs.stream_access_log_ingest(spark, "", run=run, logs=logs).collect()
        assert all(r.path == f"/{r.line_no}" for r in rows)
        return sorted((os.path.basename(r.file_path), r.line_no) for r in rows)

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        write("a.log", 500)
        assert ingest() == [("a.log", i) for i in range(1, 501) if i % 10]
        write("b.log", 20)
        both = ingest()
        assert both == [("a.log", i) for i in range(1, 501) if i % 10] + [("b.log", i) for i in range(1, 21) if i % 10]
        # As after a crash between writing a batch and recording it.
        os.remove(f"{run}/checkpoints/tp-apache-access/commits/1")
        os.remove(f"{run}/checkpoints/tp-apache-access/commits/.1.crc")
        assert ingest() == both
        assert spark.read.parquet(f"{run}/quarantine").count() == 52
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
