from pyspark.sql import functions as F

from oracle import normalize, sql_rows
from orbis.plans import popularity_jobs as pj
from orbis.streaming import ingest_stream
from orbis.streaming import pickup_stream as ps
from orbis.streaming import popularity_stream as pop_stream


def _split_feed(spark, src, dest, n_files):
    """Write the rows of ``src`` as ``n_files`` Parquet files in file order."""
    df = spark.read.parquet(src)
    ordered = df.withColumn("_f", F.ntile(n_files).over(_order(df)))
    staged = []
    for i in range(1, n_files + 1):
        path = f"{dest}-staged/part-{i:03d}"
        ordered.where(F.col("_f") == i).drop("_f").coalesce(1).write.parquet(path)
        staged.append(path)
    return staged


def _deliver(spark, parts, feed):
    """Append staged parts to one flat feed folder, one file per part."""
    for p in parts:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(feed)


def _order(df):
    from pyspark.sql import Window

    key = "loaded_at" if "loaded_at" in df.columns else "picked_at"
    return Window.orderBy(key, *[c for c in df.columns if c != key][:2])


def test_stream_popularity_restart_equals_batch(spark, odd, scratch_dir):
    parts = _split_feed(spark, f"{odd}/invoice_lines.parquet", f"{scratch_dir}/parts", 4)
    feed = f"{scratch_dir}/feed"
    out = f"{scratch_dir}/out"
    # The feed is delivered in two drops; the job stops after the first and
    # is restarted from its checkpoint after the second.
    _deliver(spark, parts[:2], feed)
    pop_stream.stream_popularity(spark, feed, out, max_files_per_trigger=1)
    _deliver(spark, parts[2:], feed)
    got = pop_stream.stream_popularity(spark, feed, out, max_files_per_trigger=1).collect()
    _, want = sql_rows(odd, pj.PRODUCT_POPULARITY_SQL)
    assert normalize(got) == normalize(want)


def test_stream_top_products_over_many_batches(spark, odd, scratch_dir):
    parts = _split_feed(spark, f"{odd}/invoice_lines.parquet", f"{scratch_dir}/parts", 5)
    _deliver(spark, parts, f"{scratch_dir}/feed")
    got = pop_stream.stream_top_products(
        spark, f"{scratch_dir}/feed", f"{scratch_dir}/out", max_files_per_trigger=1
    )
    _, want = sql_rows(odd, pop_stream.STREAMING_TOP_PRODUCTS_SQL)
    assert normalize(got.collect()) == normalize(want)


def test_stream_objective_over_many_batches(spark, odd, scratch_dir):
    from orbis.plans.geometry_jobs import pickup_center_set

    parts = _split_feed(spark, f"{odd}/pickups.parquet", f"{scratch_dir}/parts", 3)
    _deliver(spark, parts, f"{scratch_dir}/feed")
    got = ps.stream_objective(
        spark,
        f"{scratch_dir}/feed",
        pickup_center_set(spark, odd),
        100,
        f"{scratch_dir}/out",
        max_files_per_trigger=1,
    )
    _, want = sql_rows(odd, ps.STREAMING_CENTER_OBJECTIVE_SQL)
    assert normalize(got.collect()) == normalize(want)


def test_stream_coreset_weights_cover_every_pickup(spark, odd, scratch_dir):
    parts = _split_feed(spark, f"{odd}/pickups.parquet", f"{scratch_dir}/parts", 3)
    _deliver(spark, parts, f"{scratch_dir}/feed")
    got = ps.stream_coreset_kcenter(
        spark, f"{scratch_dir}/feed", f"{scratch_dir}/out", max_files_per_trigger=1
    ).collect()
    valid = spark.read.parquet(f"{odd}/pickups.parquet").where("lat IS NOT NULL AND lon IS NOT NULL")
    assert got and all(r["coreset_weight"] == valid.count() for r in got)
    assert all(r["coreset_rows"] <= 8 * 2 * 16 for r in got)
    assert len(got) <= 5


def test_lines_of_one_large_drop_file_are_spread_over_tasks(spark, tmp_path):
    """Invoice lines made up for this test: one file of them is loaded whole, by more than one task."""
    line = F.concat_ws(",", F.col("id"), F.lit("P1"), F.sha2(F.col("id").cast("string"), 512), F.lit("2,2011-1-3 8:05,1.5,17,France"))
    lines = spark.range(30_000).select(F.lit("day.csv").alias("file_name"), F.col("id").alias("line_no"), line.alias("line"))
    lines.coalesce(1).write.parquet(str(tmp_path / "feed"))
    loaded = ingest_stream.stream_ingest(spark, str(tmp_path / "feed"), str(tmp_path / "out"))
    assert loaded.select("line_no", "transaction_id", "quantity").distinct().count() == loaded.count() == 30_000
    assert len(list((tmp_path / "out" / "invoices" / "_batch=0").glob("*.parquet"))) > 1
