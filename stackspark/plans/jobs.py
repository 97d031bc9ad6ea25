"""Job-level entry points: each reads DataFrames, runs one job of the project and writes its output.

Jobs write under an output folder given by the caller (on a cluster: a folder on
the shared store); every write goes through Spark's commit protocol, and counts
are taken from what was committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackspark.operators import coords as C
from stackspark.operators import ncc as N
from stackspark.operators import pairs as P
from stackspark.operators import pixels as X
from stackspark.operators import validate as V
from stackspark.operators.common import fail_if_any, materialize
from stackspark.plans import pipelines as PL
from stackspark.sources import catalogs as CAT
from stackspark.sources import sinks as S

CLEAN_COLUMNS = V.IMAGE_COLUMNS


# ---------------------------------------------------------------------------
# Landing
# ---------------------------------------------------------------------------


def ingest_images(images: DataFrame, stacks: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean image table (partitioned by stack) and the quarantine; return the clean table.

    Writes overwrite their folders, so a rerun on the same input leaves the same tables.
    """
    spark = images.sparkSession
    # The raw table is already columnar: the two outputs scan it twice rather than copying it.
    checked = V.with_reason(images, stacks)
    clean = V.first_per_key(checked.where(F.col("reason").isNull()), ["image_id"], [F.col("ingested_at").asc()])
    S.write_table(clean.select(*CLEAN_COLUMNS), f"{out_dir}/clean", partition_by=["stack_id"])
    bad = checked.where(F.col("reason").isNotNull()).select("image_id", "stack_id", "reason").dropDuplicates(["image_id"])
    S.write_table(bad, f"{out_dir}/quarantine")
    return read_clean(spark, f"{out_dir}/clean")


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast("bigint") if c == "stack_id" else F.col(c) for c in CLEAN_COLUMNS])


def ingest_transforms(lines: DataFrame, out_dir: str, separator: str = ",", field: int = 0) -> DataFrame:
    """Write the coordinate table and the quarantine of unparsable lines; return the coordinates."""
    coords, bad = C.ingest_transforms(lines, separator, field)
    S.write_table(coords, f"{out_dir}/coords")
    S.write_table(bad, f"{out_dir}/quarantine")
    return lines.sparkSession.read.parquet(f"{out_dir}/coords")


def ingest_manifests(manifests: DataFrame, out_dir: str) -> DataFrame:
    """Write the token catalog (manifest_id, stack_id, position, name); return it."""
    tokens = CAT.manifest_tokens(manifests).select("manifest_id", "stack_id", "position", "name")
    S.write_table(tokens, f"{out_dir}/catalog")
    return manifests.sparkSession.read.parquet(f"{out_dir}/catalog")


# ---------------------------------------------------------------------------
# Merge tables, partitioned by stack
# ---------------------------------------------------------------------------

IMAGE_STORE_COLUMNS = ["stack_id", "slice_index", "image_id", "path", "width", "height", "pixels", "acquired_at"]
IMAGE_STORE_SCHEMA = (
    "slice_index INT, image_id BIGINT, path STRING, width INT, height INT, pixels ARRAY<FLOAT>, "
    "acquired_at TIMESTAMP, stack_id BIGINT"
)
COORD_STORE_COLUMNS = ["stack_id", "slice_index", "coord", "line_id", "loaded_at"]
COORD_STORE_SCHEMA = "slice_index INT, coord DOUBLE, line_id BIGINT, loaded_at TIMESTAMP, stack_id BIGINT"


def read_merged(spark: SparkSession, table: str, schema: str) -> DataFrame | None:
    """A merge table (Parquet, partitioned by stack_id), or None before its first merge."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    return spark.read.schema(schema).parquet(table)


def quarantine(rows: DataFrame, folder: str, key: str) -> None:
    """Add bad rows to ``folder`` unless it has their ``key`` already, so a replayed batch adds nothing."""
    known = read_merged(rows.sparkSession, folder, ", ".join(f"{n} {t}" for n, t in rows.dtypes))
    rows = rows.dropDuplicates([key])
    if known is not None:
        rows = rows.join(known.select(key), key, "left_anti").select(*rows.columns)
    S.write_table(materialize(rows), folder, mode="append")


def merge_by_stack(table: str, incoming: DataFrame, schema: str, order: list[F.Column]) -> DataFrame:
    """Merge ``incoming`` rows into ``table``: per (stack_id, slice_index) the first row under ``order`` wins.

    Only the stacks present in ``incoming`` are read and rewritten (dynamic partition
    overwrite), so a merge costs the touched stacks, not the whole table.  The merged
    stacks are staged under the checkpoint folder first, because the table is both
    read and rewritten.  Merging the same rows again changes nothing.
    """
    spark = incoming.sparkSession
    columns = list(incoming.columns)
    stored = read_merged(spark, table, schema)
    if stored is None:
        union = incoming
    else:
        touched = incoming.select("stack_id").distinct()
        # The list of stacks is small; sent to every task, it spares the images of a long stack from meeting in one.
        union = stored.join(F.broadcast(touched), "stack_id", "left_semi").select(*columns).unionByName(incoming)
    staged = materialize(V.first_per_key(union, ["stack_id", "slice_index"], order))
    dealt = staged.hint("rebalance", "stack_id")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("stack_id").parquet(table)
    return spark.read.schema(schema).parquet(table).select(*columns)


def upsert_images(table: str, batch: DataFrame, stacks: DataFrame, quarantine_dir: str) -> DataFrame:
    """Merge a batch of raw image rows into the current-image table at ``table``.

    Bad batch rows go to ``quarantine_dir``.  Per slice the latest ``acquired_at``
    (NULL oldest) wins, tie highest image_id, so an older re-delivery never
    replaces a newer row and replaying a batch changes nothing.
    """
    checked = V.with_reason(batch, stacks)
    quarantine(checked.where(F.col("reason").isNotNull()).select("image_id", "stack_id", "reason"), quarantine_dir, "image_id")
    incoming = checked.where(F.col("reason").isNull()).select(*IMAGE_STORE_COLUMNS)
    return merge_by_stack(table, incoming, IMAGE_STORE_SCHEMA, V.latest_first())


def upsert_coords(table: str, batch: DataFrame, quarantine_dir: str) -> DataFrame:
    """Merge newly loaded transform lines into the coordinate table at ``table`` (latest load wins)."""
    parsed = C.parse_transforms(batch)
    quarantine(parsed.where(F.col("reason").isNotNull()).select("line_id", "stack_id", "slice_index", "line", "reason"), quarantine_dir, "line_id")
    fresh = parsed.where(F.col("reason").isNull()).select(*COORD_STORE_COLUMNS)
    return merge_coords(table, fresh).select("stack_id", "slice_index", "coord", "line_id")


def merge_coords(table: str, fresh: DataFrame) -> DataFrame:
    """Merge parsed lines into the coordinate table: latest load per slice, tie highest line_id."""
    return merge_by_stack(table, fresh, COORD_STORE_SCHEMA, [F.col("loaded_at").desc(), F.col("line_id").desc()])


# ---------------------------------------------------------------------------
# Downsampling
# ---------------------------------------------------------------------------


def downsample_stack_job(
    images: DataFrame, stacks: DataFrame, stack_id: int, lo: int, hi: int, level: int, pattern: str, out_dir: str,
    manifests: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Downsample slices lo <= slice_index < hi of one stack by 2^level and write them 8 bit.

    With ``manifests``, only the images named by the stack's latest manifest.  Values outside the stack's
    range are no reason to skip an image, as the result is clamped.  Returns the committed rows (slice_index, out_path, width, height, data) and
    their count.  Invalid rows of the range are written to ``out_dir/quarantine``.
    """
    if level < 0:
        raise ValueError("level must be >= 0")
    in_range = images.where(
        (F.col("stack_id") == F.lit(stack_id)) & (F.col("slice_index") >= lo) & (F.col("slice_index") < hi)
    )
    S.write_table(V.quarantine(in_range, stacks, check_values=False), f"{out_dir}/quarantine")
    current = V.current_images(in_range, stacks, check_values=False)
    if manifests is not None:
        current = CAT.in_latest_manifest(current, manifests).where("listed")
    current = current.select("slice_index", "width", "height", "pixels")
    small = X.downsample(current, level, encode=True)
    rows = small.select(
        "slice_index", CAT.fill_pattern(F.lit(pattern), F.col("slice_index")).alias("out_path"), "width", "height", "data"
    )
    S.write_table(rows, f"{out_dir}/images")
    committed = S.read_back(images.sparkSession, f"{out_dir}/images", rows.columns)
    return committed, committed.count()


def downsample_all_stacks(images: DataFrame, stacks: DataFrame, level: int, out_dir: str) -> DataFrame:
    """Every current image of every stack downsampled and written 8 bit, partitioned by stack.

    Also writes the count of images written per stack to ``out_dir/counts``.
    """
    current = V.current_images(images, stacks).select("stack_id", "slice_index", "width", "height", "pixels")
    small = X.downsample(current, level, encode=True).select("stack_id", "slice_index", "width", "height", "data")
    S.write_table(small, f"{out_dir}/images", partition_by=["stack_id"])
    spark = images.sparkSession
    written = spark.read.parquet(f"{out_dir}/images").select(
        F.col("stack_id").cast("bigint"), "slice_index", "width", "height", "data"
    )
    S.write_table(written.groupBy("stack_id").count(), f"{out_dir}/counts")
    return written


# ---------------------------------------------------------------------------
# Similarity
# ---------------------------------------------------------------------------


def similarity_catalog(
    stacks: DataFrame,
    manifests: DataFrame | None,
    stack_id: int,
    from_manifest: bool,
    lo: int,
    hi: int,
    present: DataFrame | None = None,
) -> DataFrame:
    """(image_id = index, path) of one stack.

    From its latest manifest (index = position), from the current images
    ``present`` (index = slice_index), or from pattern slices lo..hi-1 (index = slice - lo).
    """
    if present is not None and not from_manifest:
        return present.select(F.col("slice_index").cast("long").alias("image_id"), "path")
    if from_manifest:
        latest = CAT.latest_manifests(manifests.where(F.col("stack_id") == F.lit(stack_id)))
        tokens = CAT.manifest_tokens(latest)
        return tokens.select(F.col("position").alias("image_id"), F.col("name").alias("path"))
    one = stacks.where(F.col("stack_id") == F.lit(stack_id))
    cat = CAT.catalog_from_pattern(one, lo, hi)
    return cat.select((F.col("image_id") - F.lit(lo)).alias("image_id"), "path")


def catalog_images(catalog: DataFrame, current: DataFrame) -> DataFrame:
    """Images of one stack matched to catalog entries by exact path, keyed by catalog index."""
    store = CAT.by_path(current).select("path", "width", "height", "pixels")
    return catalog.join(store, "path").select("image_id", "width", "height", "pixels")


def load_catalog(catalog: DataFrame, current: DataFrame, out_dir: str) -> DataFrame:
    """Images of a catalog by its index; entries without an image are written to ``out_dir/missing``."""
    S.write_table(catalog.join(current.select("path"), "path", "left_anti").select("image_id", "path"), f"{out_dir}/missing")
    return catalog_images(catalog, current)


def similarity_scores_job(
    images: DataFrame,
    stacks: DataFrame,
    manifests: DataFrame,
    stack_id: int,
    from_manifest: bool = False,
    lo: int = 0,
    hi: int | None = None,
    level: int = 0,
    band: int | None = None,
    all_present: bool = False,
) -> tuple[DataFrame, DataFrame, int, int]:
    """Sparse banded NCC of a stack's catalog after 0 -> NaN and downsampling.

    Returns (scores (i, j, n, ncc), missing catalog indexes, band, size).  ``band``
    defaults to size - 1, so a catalog of one image has no pairs; a larger band is rejected.
    """
    stack_images = images.where(F.col("stack_id") == F.lit(stack_id))
    if hi is None:
        hi = int(stack_images.agg(F.coalesce(F.max("slice_index"), F.lit(-1))).first()[0]) + 1
    current = V.current_images(stack_images, stacks)
    present = current if all_present else None
    catalog = materialize(similarity_catalog(stacks, manifests, stack_id, from_manifest, lo, hi, present))
    size = catalog.count()
    if band is None:
        band = size - 1
    elif band < 1:
        raise ValueError("range must be at least 1")
    if band > size - 1:
        raise ValueError(f"range {band} is larger than size - 1 = {size - 1}")
    found = catalog_images(catalog, current)
    missing = catalog.join(found.select("image_id"), "image_id", "left_anti")
    keyed = found.withColumnRenamed("image_id", "slice_index").withColumn("stack_id", F.lit(stack_id).cast("bigint"))
    prepared = PL.prepared_for_similarity(keyed, level)
    side = lambda name: F.expr(f"{name} >> {level}").cast("long")
    pixels = stacks.where(F.col("stack_id") == F.lit(stack_id)).agg(F.max(side("width") * side("height"))).first()[0]
    # Small images are compared in large groups, so a wide band copies each of them less often.
    scores = N.pairwise_ncc(prepared, band, keys=["stack_id"], index="slice_index", tile_len=min(N.CHUNK, max(1, pixels or 1)))
    return scores.select("i", "j", "n", "ncc"), missing, band, size


# ---------------------------------------------------------------------------
# Rendering
# ---------------------------------------------------------------------------


def render_images(
    images: DataFrame, stacks: DataFrame, stack_id: int, lo: int = 0, hi: int | None = None, manifests: DataFrame | None = None
) -> DataFrame:
    """The images a stack is rendered from, packed: current ones with lo <= slice_index < hi, and named by the latest manifest if any is given."""
    one = images.where((F.col("stack_id") == F.lit(stack_id)) & (F.col("slice_index") >= lo))
    if hi is not None:
        one = one.where(F.col("slice_index") < hi)
    current = V.current_images(one, stacks, packed=True)
    return current if manifests is None else CAT.in_latest_manifest(current, manifests).where("listed").drop("listed")


def render_stack(
    current: DataFrame, coords: DataFrame, stacks: DataFrame, k: int, scans: float | None, pattern: str
) -> DataFrame:
    """(target_id, out_path, width, height, pixels, data) of one stack's render from its images and parsed coordinates (lazy)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    if scans is not None and scans < 1:
        raise ValueError("scans per section must be at least 1")
    rendered = PL.render(current, None, stacks, k, scans, coords=coords)
    encoded = X.encode_uint8(rendered)
    return encoded.select(
        "target_id",
        CAT.fill_pattern(F.lit(pattern), F.col("target_id")).alias("out_path"),
        "width",
        "height",
        "pixels",
        "data",
    )


def render_stack_job(
    images: DataFrame,
    lines: DataFrame,
    stacks: DataFrame,
    stack_id: int,
    k: int,
    scans: float | None,
    pattern: str,
    out_dir: str,
    lo: int = 0,
    hi: int | None = None,
    manifests: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Render one stack, write one 8-bit image row per target, report sources without coordinate.

    Sources are the slices lo <= slice_index < hi; with ``manifests``, only those that the stack's latest manifest names.
    Also writes the transform quarantine; returns the committed rows and their count.
    """
    spark = images.sparkSession
    stack_lines = lines.where(F.col("stack_id") == F.lit(stack_id))
    coords, bad = C.ingest_transforms(stack_lines)
    coords = materialize(coords)
    S.write_table(bad, f"{out_dir}/transform_quarantine")
    current = render_images(images, stacks, stack_id, lo, hi, manifests)
    missing = current.select("stack_id", "slice_index", "image_id").join(coords, ["stack_id", "slice_index"], "left_anti")
    S.write_table(missing, f"{out_dir}/sources_without_coordinate")
    rows = render_stack(current, coords, stacks, k, scans, pattern)
    S.write_table(rows, f"{out_dir}/targets")
    committed = S.read_back(spark, f"{out_dir}/targets", rows.columns)
    return committed, committed.count()


def render_resume(
    images: DataFrame,
    lines: DataFrame,
    stacks: DataFrame,
    stack_id: int,
    k: int,
    scans: float | None,
    pattern: str,
    out_dir: str,
    parts: int = 4,
    stop_after: int | None = None,
) -> tuple[DataFrame, int]:
    """Resumable render: targets are written in ``parts`` hash parts, each its own committed write.

    Committed parts are found by their commit marker; a restart renders the stack
    again and writes only the targets not yet in a committed part.  ``stop_after`` stops after that many
    parts (as a crash would).  Returns all committed rows and the number of
    targets written by this run.
    """
    spark = images.sparkSession
    done = S.committed_parts(spark, out_dir)
    coords = PL.coordinates(lines.where(F.col("stack_id") == F.lit(stack_id)))
    rendered = render_stack(render_images(images, stacks, stack_id), coords, stacks, k, scans, pattern)
    rows = materialize(rendered.select("target_id", "out_path", "data"))
    if done:
        committed_ids = spark.read.parquet(*done).select("target_id")
        todo = rows.join(committed_ids, "target_id", "left_anti")
    else:
        todo = rows
    todo = todo.withColumn("_part", F.pmod(F.xxhash64("target_id"), F.lit(parts)))
    written = 0
    run_id = len(done)
    for p in range(parts):
        if stop_after is not None and p >= stop_after:
            break
        chunk = todo.where(F.col("_part") == p).drop("_part")
        target = f"{out_dir}/run{run_id:04d}-part{p:04d}"
        S.write_table(chunk, target)
        written += spark.read.parquet(target).count()
    committed = S.committed_parts(spark, out_dir)
    out = spark.read.parquet(*committed).select("target_id", "out_path", "data") if committed else rows.limit(0)
    return out, written


# ---------------------------------------------------------------------------
# Job requests
# ---------------------------------------------------------------------------

JOBS = ("similarity", "render", "downsample")


def validate_requests(requests: DataFrame, stacks: DataFrame, images: DataFrame) -> DataFrame:
    """Normalised requests with defaults filled, ``valid`` and the first ``reason`` that applies."""
    slice_counts = (
        V.current_images(images, stacks)
        .groupBy("stack_id")
        .agg(F.countDistinct("slice_index").alias("_slices"))
    )
    dims = stacks.select("stack_id", F.col("scans_per_section").alias("_stack_scans"))
    req = requests.join(dims, "stack_id", "left").join(slice_counts, "stack_id", "left")
    job = F.lower(F.trim(F.col("job")))
    slices = F.coalesce(F.col("_slices"), F.lit(0))
    scans = F.coalesce(F.col("scans_per_section"), F.col("_stack_scans"))
    level = F.coalesce(F.col("level"), F.lit(0))
    range_len = F.when(job == "similarity", F.coalesce(F.col("range_len"), (slices - 1).cast("int"))).otherwise(
        F.col("range_len")
    )
    reason = (
        F.when(F.col("_stack_scans").isNull(), F.lit("unknown_stack"))
        .when(~job.isin(*JOBS), F.lit("unknown_job"))
        .when((job == "render") & (F.col("k").isNull() | (F.col("k") < 1)), F.lit("bad_k"))
        .when((job == "render") & (scans < 1), F.lit("bad_scans"))
        .when(level < 0, F.lit("bad_level"))
        .when((job == "similarity") & ((range_len < 1) | (range_len > slices - 1)), F.lit("bad_range"))
    )
    return req.select(
        "request_id",
        "stack_id",
        job.alias("job"),
        range_len.cast("int").alias("range_len"),
        level.cast("int").alias("level"),
        F.col("k").cast("int").alias("k"),
        scans.cast("int").alias("scans_per_section"),
        F.coalesce(F.col("from_manifest"), F.lit(False)).alias("from_manifest"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_written", T.LongType()),
    ]
)


def _keyed_by_request(df: DataFrame, reqs: DataFrame) -> DataFrame:
    """Rows of ``df`` once per request on their stack, with the request id in the ``stack_id`` column.

    The operators group by ``stack_id``; keying rows by request lets all requests of
    a job type run as one Spark job, each request in its own groups.
    """
    ids = reqs.select("stack_id", F.col("request_id").alias("_rid"))
    return df.join(ids, "stack_id").drop("stack_id").withColumnRenamed("_rid", "stack_id")


def _requested_images(current: DataFrame, manifests: DataFrame, reqs: DataFrame) -> DataFrame:
    """Images keyed by request: all of its stack, or those named by the latest manifest if the request says so."""
    keyed = _keyed_by_request(CAT.in_latest_manifest(current, manifests), reqs)
    chosen = keyed.join(_request_params(reqs, "from_manifest"), "stack_id").where(F.col("listed") | ~F.col("from_manifest"))
    return chosen.drop("listed", "from_manifest")


def _request_params(reqs: DataFrame, *cols: str) -> DataFrame:
    return reqs.select(F.col("request_id").alias("stack_id"), *cols)


def _run_downsample(current: DataFrame, manifests: DataFrame, reqs: DataFrame, out: str) -> DataFrame:
    rows = _requested_images(current.select("stack_id", "slice_index", "path", "width", "height", "pixels"), manifests, reqs)
    rows = rows.join(_request_params(reqs, "level"), "stack_id")
    small = X.downsample(rows, "level", encode=True)
    S.write_table(
        small.select(
            F.col("stack_id").alias("request_id"),
            "slice_index",
            CAT.fill_pattern(F.lit("sec_%05d.png"), F.col("slice_index")).alias("out_path"),
            "width",
            "height",
            "data",
        ),
        out,
        partition_by=["request_id"],
    )
    return _written_counts(current.sparkSession, out)


def _run_similarity(current: DataFrame, manifests: DataFrame, reqs: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Scores of every similarity request; returns (row counts, accepted request ids)."""
    spark = current.sparkSession
    store = current.select("stack_id", "slice_index", "path", "width", "height", "pixels")
    by_pattern = _keyed_by_request(store.select("stack_id", "slice_index", "path"), reqs.where(~F.col("from_manifest")))
    latest = CAT.manifest_tokens(CAT.latest_manifests(manifests.join(reqs.select("stack_id").distinct(), "stack_id", "left_semi")))
    by_manifest = _keyed_by_request(
        latest.select("stack_id", F.col("position").cast("int").alias("slice_index"), F.col("name").alias("path")),
        reqs.where(F.col("from_manifest")),
    )
    catalog = by_pattern.unionByName(by_manifest)
    sizes = catalog.groupBy("stack_id").agg(F.count(F.lit(1)).alias("_size"))
    params = _request_params(reqs, "level", "range_len").join(sizes, "stack_id", "left")
    accepted = params.where(
        (F.col("range_len") >= 1) & (F.col("range_len") <= F.coalesce(F.col("_size"), F.lit(0)) - 1)
    ).select("stack_id", "level", "range_len")
    pixels = _keyed_by_request(CAT.by_path(current).select("stack_id", "path", "width", "height", "pixels"), reqs)
    found = catalog.join(pixels, ["stack_id", "path"]).join(accepted, "stack_id")
    prepared = X.downsample(X.replace_value(found, 0.0, float("nan")), "level").select(
        "stack_id", "slice_index", "pixels", "range_len"
    )
    scores = N.pairwise_ncc(prepared, "range_len", keys=["stack_id"], index="slice_index")
    S.write_table(
        scores.select(F.col("stack_id").alias("request_id"), "i", "j", "n", "ncc"), out, partition_by=["request_id"]
    )
    return _written_counts(spark, out), accepted.select(F.col("stack_id").alias("request_id"))


def _run_render(
    current: DataFrame, manifests: DataFrame, lines: DataFrame, stacks: DataFrame, reqs: DataFrame, out: str
) -> DataFrame:
    spark = current.sparkSession
    k_max = reqs.agg(F.max("k")).first()[0]
    if k_max is None:
        return _empty_counts(spark)
    pseudo_stacks = reqs.join(stacks.select("stack_id", "width", "height"), "stack_id").select(
        F.col("request_id").alias("stack_id"), "width", "height", "scans_per_section"
    )
    # Lines are parsed per stack (their ids are unique there), then copied per request.
    coords = PL.coordinates(lines.join(reqs.select("stack_id").distinct(), "stack_id", "left_semi"))
    rendered = PL.render(
        _requested_images(current, manifests, reqs),
        None,
        pseudo_stacks,
        int(k_max),
        k_by_stack=reqs.select(F.col("request_id").alias("stack_id"), "k"),
        coords=_keyed_by_request(coords, reqs),
    )
    encoded = X.encode_uint8(rendered)
    S.write_table(
        encoded.select(
            F.col("stack_id").alias("request_id"),
            "target_id",
            CAT.fill_pattern(F.lit("target_%05d.png"), F.col("target_id")).alias("out_path"),
            "width",
            "height",
            "data",
        ),
        out,
        partition_by=["request_id"],
        dealt=True,
    )
    return _written_counts(spark, out)


def _empty_counts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "request_id bigint, rows bigint")


def _written_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rows committed per request in a table partitioned by request_id (none when nothing was written)."""
    if not _has_partitions(spark, out):
        return _empty_counts(spark)
    return spark.read.parquet(out).groupBy(F.col("request_id").cast("bigint").alias("request_id")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def _has_partitions(spark: SparkSession, path: str) -> bool:
    """Whether a committed write at ``path`` produced any ``request_id=`` partition folder."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(base, "_SUCCESS")):
        return False
    return any(st.isDirectory() and st.getPath().getName().startswith("request_id=") for st in fs.listStatus(base))


def run_requests(
    requests: DataFrame,
    stacks: DataFrame,
    images: DataFrame,
    manifests: DataFrame,
    lines: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Run every valid request and log per request what it wrote.

    All requests of one job type run together as one Spark job: rows are keyed by
    request id (each image copied once per request on its stack), so per-request
    parameters (level, band, k, scans) are columns, not driver loops.  Outputs go to
    ``out_dir/run-<n>/<job>/request_id=<id>``; the run log is committed last, and a
    rerun skips requests that a committed log already lists.
    """
    spark = requests.sparkSession
    log_dir = f"{out_dir}/log"
    done_parts = S.committed_parts(spark, log_dir)
    checked = validate_requests(requests, stacks, images)
    if done_parts:
        done = spark.read.schema(RUN_LOG_SCHEMA).parquet(*done_parts).select("request_id")
        checked = checked.join(done, "request_id", "left_anti")
    # The request table is control data: materialised once, read by every branch.
    checked = materialize(checked)
    run = f"{out_dir}/run-{len(done_parts):04d}"
    valid = checked.where(F.col("valid"))
    wanted = images.join(valid.select("stack_id").distinct(), "stack_id", "left_semi")
    current = V.current_images(wanted, stacks)

    def of(job: str, *cols: str) -> DataFrame:
        return valid.where(F.col("job") == job).select("request_id", "stack_id", *cols)

    ds_counts = _run_downsample(
        V.current_images(wanted, stacks, check_values=False), manifests, of("downsample", "level", "from_manifest"), f"{run}/downsample"
    )
    sim_counts, accepted = _run_similarity(
        current, manifests, of("similarity", "level", "range_len", "from_manifest"), f"{run}/similarity"
    )
    render_counts = _run_render(
        V.current_images(wanted, stacks, packed=True), manifests, lines, stacks, of("render", "k", "scans_per_section", "from_manifest"), f"{run}/render"
    )
    counts = ds_counts.unionByName(sim_counts).unionByName(render_counts)
    sim_ok = accepted.withColumn("_accepted", F.lit(True))
    done_now = (
        checked.join(counts, "request_id", "left")
        .join(sim_ok, "request_id", "left")
        .withColumn("_ok", F.col("valid") & ((F.col("job") != "similarity") | F.col("_accepted").isNotNull()))
    )
    log = done_now.select(
        "request_id",
        "job",
        F.when(F.col("_ok"), F.lit("done")).otherwise(F.lit("rejected")).alias("status"),
        F.when(F.col("_ok"), F.coalesce(F.col("rows"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("rows_written"),
    )
    S.write_table(log, f"{log_dir}/run-{len(done_parts):04d}")
    parts = S.committed_parts(spark, log_dir)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(*parts).select("request_id", "job", "status", "rows_written")


def pair_selection_counts(images: DataFrame, stack_id: int, band: int) -> DataFrame:
    """Band pair counts of a stack's n slice positions by two methods that must agree.

    The cartesian method (compare all n^2 index pairs) is the anti-pattern the
    count is checked against; it is evaluated in closed form, never as a cross
    join.  The look-up method expands each index's neighbour list and counts.
    """
    ids = images.where(F.col("stack_id") == F.lit(stack_id)).select("slice_index").distinct()
    n = ids.agg(F.count(F.lit(1)).alias("n"))
    positions = C.spread_range(n, F.lit(0), F.col("n"), "i").select("i", "n")
    hi = F.least(F.col("i") + F.lit(band - 1), F.col("n") - 1)
    sizes = positions.select("n", F.greatest(hi - F.col("i"), F.lit(0)).alias("_m"))
    totals = sizes.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("_m"), F.lit(0)).alias("_l"))
    return totals.select(
        P.count_band_pairs(F.col("n"), band).alias("cartesian_count"), F.col("_l").cast("long").alias("lookup_count")
    )
