"""Named queries over a folder of landed tables: each is ``query(spark, root) -> DataFrame``.

``root`` is a folder holding the Parquet tables (``<root>/<table>.parquet``).
Single-stack queries run on the hot stack ``HOT_STACK`` over all of its slices;
parameters are the module constants below.  Queries that write output use a
fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackspark.operators import coords as C
from stackspark.operators import knn as K
from stackspark.operators import merge as M
from stackspark.operators import ncc as N
from stackspark.operators import pairs as P
from stackspark.operators import pixels as X
from stackspark.operators import quality as Q
from stackspark.operators import tiles as TL
from stackspark.operators import validate as V
from stackspark.operators.common import materialize
from stackspark.plans import jobs as J
from stackspark.plans import pipelines as PL
from stackspark.session import new_output_dir
from stackspark.sources import catalogs as CAT
from stackspark.sources import sinks as S
from stackspark.sources import tables as TB

HOT_STACK = 7          # the stack the single-stack queries run on
BAND = 200             # similarity band range of the project's workload
PAIR_BAND = 5          # band for the pair table that carries both pixel arrays
K_NEAREST = 6          # neighbours per render target
SIGMA = 0.5            # Gaussian width of render weights
DOWNSAMPLE_LEVEL = 2   # level of the single-stack downsampling queries
ALL_STACKS_LEVEL = 5   # level of the all-stacks downsampling job
PYRAMID_LEVELS = 3
SIM_LEVEL = 1          # downsampling level of the similarity jobs
OUTLIER_T = 0.5
BEST_K = 5
WEIGHT_T = 0.1
UNTILE_CHUNK = 1000    # chunk length used to exercise tile reassembly
EMBED_BAND = 5
UPSERT_CUT = "2026-05-15 00:00:00"
QUANTILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]
QUANTILE_ERROR = 0.01
BLOCK_SIDE = 16        # voxels along each side of a volume block
WINDOW_SIDE = 8        # pixels along each side of a window of the damage maps
MOST_SHIFT = 4         # pixels by which a slice may be shifted against the one before
THICKNESS = 10         # sections merged into a thick one
SIMILAR_T = 0.9        # least correlation of similar slices
BRIGHT_SHARE = 0.5     # of a stack's largest pixel, from which on a voxel is bright
OUT_PATTERN = "out/sec_%05d.png"


def _images(spark, root):
    return TB.read_images(spark, root)


def _stacks(spark, root):
    return TB.read_stacks(spark, root)


def _lines(spark, root):
    return TB.read_transform_lines(spark, root)


def _current(spark, root, stack_id=None):
    return PL.stack_images(_images(spark, root), _stacks(spark, root), stack_id)


def _hot_stop(spark, root) -> int:
    """1 + the largest slice_index of the hot stack over all image rows (0 when none)."""
    row = _images(spark, root).where(F.col("stack_id") == HOT_STACK).agg(F.max("slice_index")).first()
    return 0 if row[0] is None else int(row[0]) + 1


# --- landing -----------------------------------------------------------------


def integer_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of slice_index over every image row, as a never-wrapping 64-bit total (0 when empty)."""
    return _images(spark, root).agg(F.coalesce(F.sum(F.col("slice_index").cast("long")), F.lit(0)).alias("total"))


def ingest_images(spark: SparkSession, root: str) -> DataFrame:
    return J.ingest_images(_images(spark, root), _stacks(spark, root), new_output_dir(spark, "ingest_images"))


def current_images(spark: SparkSession, root: str) -> DataFrame:
    cur = V.current_images(_images(spark, root), _stacks(spark, root), with_versions=True)
    return cur.select("stack_id", "slice_index", "image_id", "path", "width", "height", "pixels", "acquired_at", "versions")


def ingest_manifests(spark: SparkSession, root: str) -> DataFrame:
    return J.ingest_manifests(TB.read_manifests(spark, root), new_output_dir(spark, "ingest_manifests"))


def ingest_transforms(spark: SparkSession, root: str) -> DataFrame:
    return J.ingest_transforms(_lines(spark, root), new_output_dir(spark, "ingest_transforms"))


def image_shape_check(spark: SparkSession, root: str) -> DataFrame:
    return V.shape_check(_images(spark, root), _stacks(spark, root))


def lookup_missing(spark: SparkSession, root: str) -> DataFrame:
    cur = _current(spark, root).select("stack_id", "slice_index", "image_id")
    coords = PL.coordinates(_lines(spark, root))
    return cur.join(coords, ["stack_id", "slice_index"], "left_anti")


def upsert_images(spark: SparkSession, root: str) -> DataFrame:
    """Initial load = rows ingested before the cut, then the rest merged as one batch (twice: replay)."""
    images, stacks = _images(spark, root), _stacks(spark, root)
    out = new_output_dir(spark, "upsert_images")
    cut = F.lit(UPSERT_CUT).cast("timestamp")
    J.upsert_images(f"{out}/table", images.where(F.col("ingested_at") < cut), stacks, f"{out}/quarantine")
    batch = images.where(F.col("ingested_at") >= cut)
    J.upsert_images(f"{out}/table", batch, stacks, f"{out}/quarantine")
    return J.upsert_images(f"{out}/table", batch, stacks, f"{out}/quarantine")


def upsert_coords(spark: SparkSession, root: str) -> DataFrame:
    lines = _lines(spark, root)
    out = new_output_dir(spark, "upsert_coords")
    cut = F.lit(UPSERT_CUT).cast("timestamp")
    J.upsert_coords(f"{out}/table", lines.where(F.col("loaded_at") < cut), f"{out}/quarantine")
    batch = lines.where(F.col("loaded_at") >= cut)
    J.upsert_coords(f"{out}/table", batch, f"{out}/quarantine")
    return J.upsert_coords(f"{out}/table", batch, f"{out}/quarantine")


# --- catalogs and sources -------------------------------------------------------


def int_range(spark: SparkSession, root: str) -> DataFrame:
    stop = _images(spark, root).where(F.col("stack_id") == HOT_STACK).agg((F.max("slice_index").cast("long") + 1).alias("stop"))
    return CAT.int_range(stop.where(F.col("stop").isNotNull()), 0)


def catalog_format(spark: SparkSession, root: str) -> DataFrame:
    one = _stacks(spark, root).where(F.col("stack_id") == HOT_STACK)
    return CAT.catalog_from_pattern(one, 0, _hot_stop(spark, root)).select("image_id", "path")


def _hot_manifest_tokens(spark, root):
    latest = CAT.latest_manifests(TB.read_manifests(spark, root).where(F.col("stack_id") == HOT_STACK))
    return CAT.manifest_tokens(latest)


def catalog_manifest(spark: SparkSession, root: str) -> DataFrame:
    tokens = CAT.slice_tokens(_hot_manifest_tokens(spark, root), 0, None)
    return tokens.select(F.col("position").alias("image_id"), F.col("name").alias("path"))


def latest_manifest_catalog(spark: SparkSession, root: str) -> DataFrame:
    latest = CAT.latest_manifests(TB.read_manifests(spark, root))
    tokens = CAT.manifest_tokens(latest)
    cur = CAT.by_path(_current(spark, root).drop("pixels")).select("stack_id", F.col("path").alias("name"), "image_id")
    joined = tokens.join(cur, ["stack_id", "name"], "left")
    return joined.select(
        "stack_id", "position", F.col("name").alias("path"), "image_id", F.col("image_id").isNotNull().alias("found")
    )


def manifest_missing_files(spark: SparkSession, root: str) -> DataFrame:
    tokens = CAT.manifest_tokens(TB.read_manifests(spark, root))
    paths = _images(spark, root).select("stack_id", F.col("path").alias("name")).distinct()
    return tokens.join(paths, ["stack_id", "name"], "left_anti").select("manifest_id", "stack_id", "position", "name")


def load_images(spark: SparkSession, root: str) -> DataFrame:
    """Images named by the latest manifest; positions without an image are written as a report."""
    return J.load_catalog(catalog_manifest(spark, root), _current(spark, root, HOT_STACK), new_output_dir(spark, "load_images"))


def load_images_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Images named by the stack's pattern; indexes without an image are written as a report."""
    return J.load_catalog(catalog_format(spark, root), _current(spark, root, HOT_STACK), new_output_dir(spark, "load_images_pattern"))


def transform_slice(spark: SparkSession, root: str) -> DataFrame:
    """All transform lines of the hot stack as rows 0.. in slice order (start 0, stop = line count)."""
    lines = _lines(spark, root).where(F.col("stack_id") == HOT_STACK).dropDuplicates(["line_id"])
    latest = V.first_per_key(lines, ["stack_id", "slice_index"], [F.col("loaded_at").desc(), F.col("line_id").desc()])
    numbered = P.dense_rank_ids(latest.select("stack_id", "slice_index"), ["stack_id"], "slice_index")
    rows = latest.join(numbered, ["stack_id", "slice_index"]).select(
        F.col("rank").alias("row_no"), "slice_index", "line"
    )
    stop = rows.count()
    return C.slice_rows(rows, 0, stop)


def extract_csv(spark: SparkSession, root: str) -> DataFrame:
    return C.extract_csv(_lines(spark, root), strict=False)


# --- pixels --------------------------------------------------------------------


def _image_cols(df):
    return df.select("image_id", "width", "height", "pixels")


def replace_value(spark: SparkSession, root: str) -> DataFrame:
    return X.replace_value(_image_cols(_current(spark, root)), 0.0, float("nan"))


def to_uint8(spark: SparkSession, root: str) -> DataFrame:
    return _current(spark, root).select("image_id", X.to_uint8_column("pixels").alias("pixels"))


def downsample(spark: SparkSession, root: str) -> DataFrame:
    return X.downsample(_image_cols(_current(spark, root)), DOWNSAMPLE_LEVEL)


def pyramid_levels(spark: SparkSession, root: str) -> DataFrame:
    out = X.pyramid(_image_cols(_current(spark, root)), PYRAMID_LEVELS)
    return out.select("image_id", "level", "width", "height", "pixels")


def image_stats(spark: SparkSession, root: str) -> DataFrame:
    distinct = _images(spark, root).where(F.col("pixels").isNotNull()).dropDuplicates(["image_id"])
    return X.image_stats(distinct)


def tile_images(spark: SparkSession, root: str) -> DataFrame:
    return TL.tile(_current(spark, root).select("image_id", "pixels"))


def untile_images(spark: SparkSession, root: str) -> DataFrame:
    """Images put together from chunks; those with missing or repeated chunks are written as a report."""
    tiles = TL.tile(_current(spark, root).select("image_id", "pixels"), UNTILE_CHUNK)
    images, broken = TL.untile(tiles)
    S.write_table(broken, f"{new_output_dir(spark, 'untile_images')}/broken")
    return images


def pixels_long(spark: SparkSession, root: str) -> DataFrame:
    return TL.pixels_long(_current(spark, root).select("image_id", "width", "pixels"))


def write_images(spark: SparkSession, root: str) -> DataFrame:
    cur = _current(spark, root, HOT_STACK).select(F.col("slice_index").cast("long").alias("image_id"), "width", "height", "pixels")
    committed, _ = S.write_images(X.encode_uint8(cur), OUT_PATTERN, new_output_dir(spark, "write_images"))
    return committed


def exact_duplicate_images(spark: SparkSession, root: str) -> DataFrame:
    return Q.exact_duplicates(_images(spark, root))


def stack_inventory(spark: SparkSession, root: str) -> DataFrame:
    return Q.stack_inventory(_images(spark, root), _stacks(spark, root))


def approx_slice_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.approx_slice_counts(_images(spark, root))


# --- pairs and similarity -----------------------------------------------------------


def _hot_ids(spark, root):
    return _current(spark, root, HOT_STACK).select("stack_id", "slice_index")


def pairs_in_range(spark: SparkSession, root: str) -> DataFrame:
    pairs = P.band_pairs(_hot_ids(spark, root), BAND)
    return pairs.select(F.col("i").cast("int"), F.col("j").cast("int"))


def pairs_mirrored(spark: SparkSession, root: str) -> DataFrame:
    return P.mirrored(pairs_in_range(spark, root))


def neighbor_lists(spark: SparkSession, root: str) -> DataFrame:
    ids = _images(spark, root).where(F.col("stack_id") == HOT_STACK).select("slice_index").distinct()
    n = ids.agg(F.count(F.lit(1)).alias("n"))
    positions = C.spread_range(n, F.lit(0), F.col("n"), "i").select("i", "n")
    return P.neighbor_lists(positions, BAND)


def pairs_lookup_join(spark: SparkSession, root: str) -> DataFrame:
    cur = _current(spark, root, HOT_STACK).select("stack_id", "slice_index", "pixels")
    pairs = P.band_pairs(cur, PAIR_BAND)
    a = cur.select("stack_id", F.col("slice_index").alias("i"), F.col("pixels").alias("a_pixels"))
    b = cur.select("stack_id", F.col("slice_index").alias("j"), F.col("pixels").alias("b_pixels"))
    return pairs.join(a, ["stack_id", "i"]).join(b, ["stack_id", "j"]).select(
        F.col("i").cast("int"), F.col("j").cast("int"), "a_pixels", "b_pixels"
    )


def pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.pair_counts(_current(spark, root).select("stack_id", "slice_index"), BAND)


def pair_selection_counts(spark: SparkSession, root: str) -> DataFrame:
    return J.pair_selection_counts(_images(spark, root), HOT_STACK, 300)


def _hot_prepared(spark, root):
    return _current(spark, root, HOT_STACK).select("stack_id", "slice_index", "pixels")


def pairwise_ncc(spark: SparkSession, root: str) -> DataFrame:
    s = N.pairwise_ncc(_hot_prepared(spark, root), BAND)
    return s.select(F.col("i").cast("int"), F.col("j").cast("int"), "n", "ncc")


def pairwise_ncc_both_mask(spark: SparkSession, root: str) -> DataFrame:
    s = N.pairwise_ncc(_hot_prepared(spark, root), BAND, mask="both")
    return s.select(F.col("i").cast("int"), F.col("j").cast("int"), "n", "ncc")


def pair_statistics(spark: SparkSession, root: str) -> DataFrame:
    s = N.pair_statistics(_hot_prepared(spark, root), BAND)
    return s.select(F.col("i").cast("int"), F.col("j").cast("int"), *N.STAT_COLUMNS)


def ncc_embeddings(spark: SparkSession, root: str) -> DataFrame:
    emb = TB.read_table(spark, root, "embeddings").select(
        F.lit(0).cast("long").alias("_k"), F.col("vec_id").alias("i"), F.col("embedding").alias("pixels")
    )
    return N.pairwise_ncc(emb, EMBED_BAND, keys=["_k"], index="i").select("i", "j", "n", "ncc")


def ncc_all_stacks(spark: SparkSession, root: str) -> DataFrame:
    return PL.ncc_scores(_current(spark, root), BAND, level=0)


def neighbor_similarity_profile(spark: SparkSession, root: str) -> DataFrame:
    return PL.next_slice_scores(_current(spark, root))


def slice_outliers(spark: SparkSession, root: str) -> DataFrame:
    return Q.slice_outliers(PL.next_slice_scores(_current(spark, root)), OUTLIER_T)


def best_matches(spark: SparkSession, root: str) -> DataFrame:
    return Q.best_matches(PL.ncc_scores(_current(spark, root), BAND), BEST_K)


def similarity_decay(spark: SparkSession, root: str) -> DataFrame:
    return Q.similarity_decay(PL.ncc_scores(_current(spark, root), BAND))


def stack_similarity_report(spark: SparkSession, root: str) -> DataFrame:
    cur = PL.kept_images(_images(spark, root), _stacks(spark, root))
    scores = PL.ncc_scores(cur, BAND)
    return Q.similarity_report(cur, scores, PL.next_slice_scores(cur), BAND)


def similarity_scores_job(spark: SparkSession, root: str) -> DataFrame:
    scores, *_ = J.similarity_scores_job(
        _images(spark, root), _stacks(spark, root), TB.read_manifests(spark, root), HOT_STACK, False, 0, None, SIM_LEVEL
    )
    out = new_output_dir(spark, "similarity_scores")
    S.write_table(scores, out)
    return spark.read.parquet(out).select("i", "j", "n", "ncc")


# --- coordinates, k-NN and rendering -------------------------------------------------


def affine_coords(spark: SparkSession, root: str) -> DataFrame:
    return PL.affine_coordinates(_lines(spark, root), _stacks(spark, root))


def coord_bounds(spark: SparkSession, root: str) -> DataFrame:
    return C.bounds(affine_coords(spark, root))


def target_grid(spark: SparkSession, root: str) -> DataFrame:
    return PL.grid_of(affine_coords(spark, root))


def coordinate_order_check(spark: SparkSession, root: str) -> DataFrame:
    return C.order_breaks(PL.coordinates(_lines(spark, root)))


def gauss_weight(spark: SparkSession, root: str) -> DataFrame:
    c = affine_coords(spark, root)
    return c.select("stack_id", "slice_index", K.gauss_weight(F.col("coord") - F.lit(0.0), SIGMA).alias("weight"))


def approx_coord_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return Q.approx_quantiles(affine_coords(spark, root), QUANTILES, QUANTILE_ERROR)


def _section_coords(spark, root):
    return materialize(affine_coords(spark, root))


def knn_1d(spark: SparkSession, root: str) -> DataFrame:
    return PL.neighbors(_section_coords(spark, root), K_NEAREST)


def knn_1d_prices(spark: SparkSession, root: str) -> DataFrame:
    part = TB.read_table(spark, root, "part").select(
        F.lit(0).cast("long").alias("_k"),
        F.col("p_partkey").alias("source_id"),
        ((F.col("p_retailprice").cast("double") - F.lit(900.0)) * F.lit(0.5)).alias("coord"),
    )
    part = materialize(part)
    b = part.groupBy("_k").agg(F.min("coord").alias("min_coord"), F.max("coord").alias("max_coord"))
    grid = C.spread_range(b, F.lit(0), (F.col("max_coord") - F.col("min_coord")).cast("long") + 1, "target_id")
    grid = grid.select("_k", "target_id", F.col("target_id").cast("double").alias("position"))
    nb = K.knn_1d(part, grid, K_NEAREST, keys=["_k"], source_id="source_id")
    return nb.select("target_id", "rank", "source_id", "distance")


def render_weights(spark: SparkSession, root: str) -> DataFrame:
    return PL.weights(_section_coords(spark, root), K_NEAREST, SIGMA).select(
        "stack_id", "slice_index", "target_id", "weight"
    )


def weight_filter(spark: SparkSession, root: str) -> DataFrame:
    return M.weight_filter(render_weights(spark, root), WEIGHT_T)


def group_targets(spark: SparkSession, root: str) -> DataFrame:
    coords = _section_coords(spark, root)
    w = PL.weights(coords, K_NEAREST, SIGMA)
    return M.group_targets(w, coords)


def flatten_targets(spark: SparkSession, root: str) -> DataFrame:
    return M.flatten_targets(group_targets(spark, root))


def reverse_map(spark: SparkSession, root: str) -> DataFrame:
    return M.reverse_map(render_weights(spark, root))


def _hot_lookup(spark, root):
    coords = _section_coords(spark, root).where(F.col("stack_id") == HOT_STACK)
    w = materialize(PL.weights(coords, K_NEAREST, SIGMA))
    cur = _current(spark, root, HOT_STACK)
    return M.lookup_join(cur, w, strict=False)


def lookup_join(spark: SparkSession, root: str) -> DataFrame:
    return _hot_lookup(spark, root).select("target_id", "slice_index", "weight", "pixels")


def weighted_sums(spark: SparkSession, root: str) -> DataFrame:
    return M.weighted_sums(_hot_lookup(spark, root), keys=["target_id"])


def weighted_merge(spark: SparkSession, root: str) -> DataFrame:
    return M.weighted_merge(_hot_lookup(spark, root), keys=["target_id"])


def render_coverage(spark: SparkSession, root: str) -> DataFrame:
    coords = _section_coords(spark, root)
    grid = PL.grid_of(coords)
    nb = materialize(K.knn_1d(coords, grid, K_NEAREST))
    w = M.render_weights(nb, SIGMA)
    rows = M.lookup_join(_current(spark, root), w, strict=False)
    return Q.render_coverage(grid, nb, rows)


def render_stack_job(spark: SparkSession, root: str) -> DataFrame:
    committed, _ = J.render_stack_job(
        _images(spark, root), _lines(spark, root), _stacks(spark, root), HOT_STACK, K_NEAREST, None,
        OUT_PATTERN, new_output_dir(spark, "render_stack"),
    )
    return committed


def render_all_stacks(spark: SparkSession, root: str) -> DataFrame:
    stacks = _stacks(spark, root)
    rendered = PL.render(V.current_images(_images(spark, root), stacks, packed=True), _lines(spark, root), stacks, K_NEAREST)
    out = new_output_dir(spark, "render_all")
    S.write_table(rendered.select("stack_id", "target_id", "pixels"), f"{out}/targets", partition_by=["stack_id"], dealt=True)
    written = spark.read.parquet(f"{out}/targets").select(F.col("stack_id").cast("bigint"), "target_id", "pixels")
    S.write_table(written.groupBy("stack_id").count(), f"{out}/counts")
    return written


def render_resume(spark: SparkSession, root: str) -> DataFrame:
    """A render stopped after half of its parts, then restarted to completion."""
    images, lines, stacks = _images(spark, root), _lines(spark, root), _stacks(spark, root)
    out = new_output_dir(spark, "render_resume")
    J.render_resume(images, lines, stacks, HOT_STACK, K_NEAREST, None, OUT_PATTERN, out, parts=4, stop_after=2)
    committed, _ = J.render_resume(images, lines, stacks, HOT_STACK, K_NEAREST, None, OUT_PATTERN, out, parts=4)
    return committed


def downsample_stack_job(spark: SparkSession, root: str) -> DataFrame:
    committed, _ = J.downsample_stack_job(
        _images(spark, root), _stacks(spark, root), HOT_STACK, 0, _hot_stop(spark, root), DOWNSAMPLE_LEVEL,
        OUT_PATTERN, new_output_dir(spark, "downsample_stack"),
    )
    return committed


def downsample_all_stacks(spark: SparkSession, root: str) -> DataFrame:
    return J.downsample_all_stacks(
        _images(spark, root), _stacks(spark, root), ALL_STACKS_LEVEL, new_output_dir(spark, "downsample_all")
    )


# --- job requests --------------------------------------------------------------------


def validate_job_requests(spark: SparkSession, root: str) -> DataFrame:
    return J.validate_requests(TB.read_job_requests(spark, root), _stacks(spark, root), _images(spark, root))


def run_job_requests(spark: SparkSession, root: str) -> DataFrame:
    return J.run_requests(
        TB.read_job_requests(spark, root), _stacks(spark, root), _images(spark, root),
        TB.read_manifests(spark, root), _lines(spark, root), new_output_dir(spark, "run_job_requests"),
    )


# --- whole stacks in another form ------------------------------------------------------
