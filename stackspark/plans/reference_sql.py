"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant computes the same result as the query of the same name in
``stackspark.plans.queries``, written directly and naively over the tables
(registered as views under their table names).  They serve as independent
checks of the distributed implementations on small tables; they are not how
the library computes anything.
"""

from __future__ import annotations

from stackspark.plans import queries as Q

# Shared building blocks --------------------------------------------------------

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

REASON_CTE = """
checked AS (
  SELECT i.*, CASE
      WHEN s.stack_id IS NULL THEN 'unknown_stack'
      WHEN i.pixels IS NULL THEN 'null_pixels'
      WHEN len(i.pixels) <> i.width * i.height THEN 'length_mismatch'
      WHEN i.width <> s.width OR i.height <> s.height THEN 'header_mismatch'
      WHEN len(list_filter(i.pixels, lambda v: NOT isnan(v) AND (v < 0 OR v > pow(2, s.bit_depth) - 1))) > 0
        THEN 'out_of_range'
    END AS reason
  FROM images i LEFT JOIN stacks s ON i.stack_id = s.stack_id
)"""

CURRENT_CTE = REASON_CTE + """,
good AS (SELECT * FROM checked WHERE reason IS NULL),
cur AS (
  SELECT * FROM good
  QUALIFY row_number() OVER (PARTITION BY stack_id, slice_index
                             ORDER BY acquired_at DESC NULLS LAST, image_id DESC) = 1
)"""

COORDS_CTE = f"""
lines_once AS (SELECT DISTINCT * FROM transform_lines),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(fld, '{_NUMBER}') THEN TRY_CAST(fld AS DOUBLE) END AS coord
  FROM (SELECT *, regexp_replace(string_split(line, ',')[1], '^\\s+|\\s+$', '', 'g') AS fld FROM lines_once)
),
coords AS (
  SELECT stack_id, slice_index, coord, line_id FROM parsed WHERE coord IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stack_id, slice_index ORDER BY loaded_at DESC, line_id DESC) = 1
),
affine AS (
  SELECT c.stack_id, c.slice_index,
         (c.coord - o.c0) / s.scans_per_section::DOUBLE AS coord
  FROM coords c
  JOIN (SELECT stack_id, arg_min(coord, slice_index) AS c0 FROM coords GROUP BY stack_id) o USING (stack_id)
  JOIN stacks s USING (stack_id)
)"""


def _ncc_select(stats: str) -> str:
    return f"""
  CASE WHEN {stats}.n > 0
        AND {stats}.n * saa - sa * sa > 1e-12 * {stats}.n * saa
        AND {stats}.n * sbb - sb * sb > 1e-12 * {stats}.n * sbb
       THEN ({stats}.n * sab - sa * sb) / sqrt({stats}.n * saa - sa * sa) / sqrt({stats}.n * sbb - sb * sb) END"""


def _band_stats(source: str, keys: str, band: int, mask_a: str) -> str:
    """CTEs pairs/stats over ``source`` (columns keys, idx, pixels) for the band."""
    key_eq = " AND ".join(f"a.{k} = b.{k}" for k in keys.split(", ")) if keys else "TRUE"
    key_sel = ", ".join(f"a.{k}" for k in keys.split(", ")) + ", " if keys else ""
    key_grp = keys + ", " if keys else ""
    key_sel_p = ", ".join(f"p.{k}" for k in keys.split(", ")) + ", " if keys else ""
    key_eq_p = " AND ".join(f"s.{k} = p.{k}" for k in keys.split(", ")) if keys else "TRUE"
    return f"""
pairs AS (
  SELECT {key_sel}a.idx AS i, b.idx AS j, a.pixels AS pa, b.pixels AS pb
  FROM {source} a JOIN {source} b ON {key_eq} AND b.idx > a.idx AND b.idx - a.idx < {band}
),
px AS (SELECT {key_grp}i, j, unnest(pa)::DOUBLE AS a, unnest(pb)::DOUBLE AS b FROM pairs),
sums AS (
  SELECT {key_grp}i, j,
         count(*) FILTER (WHERE ok) AS n,
         coalesce(sum(a) FILTER (WHERE ok), 0) AS sa, coalesce(sum(a * a) FILTER (WHERE ok), 0) AS saa,
         coalesce(sum(b) FILTER (WHERE ok), 0) AS sb, coalesce(sum(b * b) FILTER (WHERE ok), 0) AS sbb,
         coalesce(sum(a * b) FILTER (WHERE ok), 0) AS sab
  FROM (SELECT *, coalesce(NOT isnan(b) AND b >= 1e-8 AND {mask_a}, FALSE) AS ok FROM px)
  GROUP BY {key_grp}i, j
),
stats AS (
  SELECT {key_sel_p}p.i, p.j, coalesce(s.n, 0) AS n, coalesce(s.sa, 0) AS sa, coalesce(s.saa, 0) AS saa,
         coalesce(s.sb, 0) AS sb, coalesce(s.sbb, 0) AS sbb, coalesce(s.sab, 0) AS sab
  FROM pairs p LEFT JOIN sums s ON {key_eq_p} AND s.i = p.i AND s.j = p.j
)"""


_MASK_B = "NOT isnan(a)"
_MASK_BOTH = "NOT isnan(a) AND a >= 1e-8"

# Queries ---------------------------------------------------------------------------

INTEGER_SUM = "SELECT coalesce(sum(slice_index::BIGINT), 0)::BIGINT AS total FROM images"

CURRENT_IMAGES = f"""
WITH {CURRENT_CTE},
versions AS (SELECT stack_id, slice_index, count(DISTINCT image_id) AS versions FROM good GROUP BY ALL)
SELECT stack_id, slice_index, image_id, path, width, height, pixels, acquired_at, versions
FROM cur JOIN versions USING (stack_id, slice_index)"""

IMAGE_SHAPE_CHECK = f"""
WITH {REASON_CTE}
SELECT DISTINCT image_id, stack_id, reason FROM checked WHERE reason IS NOT NULL"""

INGEST_IMAGES = f"""
WITH {REASON_CTE}
SELECT DISTINCT image_id, stack_id, slice_index, path, width, height, pixels, acquired_at, ingested_at
FROM checked WHERE reason IS NULL"""

INGEST_TRANSFORMS = f"WITH {COORDS_CTE} SELECT stack_id, slice_index, coord, line_id FROM coords"

LOOKUP_MISSING = f"""
WITH {CURRENT_CTE}, {COORDS_CTE}
SELECT stack_id, slice_index, image_id FROM cur
WHERE NOT EXISTS (SELECT 1 FROM coords c WHERE c.stack_id = cur.stack_id AND c.slice_index = cur.slice_index)"""

EXTRACT_CSV = f"""
SELECT line_id, slice_index,
       CASE WHEN regexp_full_match(fld, '{_NUMBER}') THEN TRY_CAST(fld AS DOUBLE) END AS value
FROM (SELECT *, regexp_replace(string_split(line, ',')[1], '^\\s+|\\s+$', '', 'g') AS fld FROM transform_lines)"""

INT_RANGE = f"""
SELECT range AS image_id
FROM range(0, (SELECT coalesce(max(slice_index) + 1, 0) FROM images WHERE stack_id = {Q.HOT_STACK}))"""

CATALOG_FORMAT = f"""
SELECT r.range AS image_id, printf(s.name_pattern, r.range) AS path
FROM stacks s,
     range(0, (SELECT coalesce(max(slice_index) + 1, 0) FROM images WHERE stack_id = {Q.HOT_STACK})) r
WHERE s.stack_id = {Q.HOT_STACK}"""

_TOKENS = """
tokens AS (
  SELECT m.manifest_id, m.stack_id, m.uploaded_at, (t.pos - 1)::BIGINT AS position, t.name
  FROM manifests m,
       LATERAL (SELECT unnest(toks) AS name, generate_subscripts(toks, 1) AS pos
                FROM (SELECT CASE WHEN regexp_replace(m.body, '^\\s+|\\s+$', '', 'g') = '' THEN []::VARCHAR[]
                             ELSE regexp_split_to_array(regexp_replace(m.body, '^\\s+|\\s+$', '', 'g'), '\\s+') END AS toks)) t
)"""

INGEST_MANIFESTS = f"WITH {_TOKENS} SELECT manifest_id, stack_id, position, name FROM tokens"

_LATEST_MANIFEST = """
latest AS (
  SELECT * FROM manifests
  QUALIFY row_number() OVER (PARTITION BY stack_id ORDER BY uploaded_at DESC, manifest_id DESC) = 1
)"""

CATALOG_MANIFEST = f"""
WITH {_TOKENS}
SELECT position AS image_id, name AS path FROM tokens
WHERE manifest_id = (
  SELECT manifest_id FROM manifests WHERE stack_id = {Q.HOT_STACK}
  ORDER BY uploaded_at DESC, manifest_id DESC LIMIT 1)"""

LATEST_MANIFEST_CATALOG = f"""
WITH {_TOKENS}, {_LATEST_MANIFEST}, {CURRENT_CTE}
SELECT t.stack_id, t.position, t.name AS path, c.image_id, c.image_id IS NOT NULL AS found
FROM tokens t JOIN latest l ON t.manifest_id = l.manifest_id
LEFT JOIN cur c ON c.stack_id = t.stack_id AND c.path = t.name"""

MANIFEST_MISSING_FILES = f"""
WITH {_TOKENS}
SELECT manifest_id, stack_id, position, name FROM tokens t
WHERE NOT EXISTS (SELECT 1 FROM images i WHERE i.stack_id = t.stack_id AND i.path = t.name)"""

REPLACE_VALUE = f"""
WITH {CURRENT_CTE}
SELECT image_id, width, height,
       list_transform(pixels, lambda v: CASE WHEN NOT isnan(v) AND v = 0 THEN 'NaN'::FLOAT ELSE v END) AS pixels
FROM cur"""

TO_UINT8 = f"""
WITH {CURRENT_CTE}
SELECT image_id, list_transform(pixels, lambda v: CASE WHEN v IS NULL OR isnan(v) THEN 0
          ELSE floor(least(greatest(v::DOUBLE, 0), 255) + 0.5)::INTEGER END) AS pixels
FROM cur"""

IMAGE_STATS = """
SELECT DISTINCT image_id, stack_id, len(pixels)::BIGINT AS n_pixels, (width::BIGINT * height) AS expected,
       len(list_filter(pixels, lambda v: isnan(v)))::BIGINT AS n_nan,
       len(list_filter(pixels, lambda v: v = 0))::BIGINT AS n_zero,
       list_avg(list_transform(list_filter(pixels, lambda v: NOT isnan(v)), lambda v: v::DOUBLE)) AS mean,
       list_min(list_filter(pixels, lambda v: NOT isnan(v))) AS min,
       list_max(list_filter(pixels, lambda v: NOT isnan(v))) AS max
FROM images WHERE pixels IS NOT NULL"""

PAIRS_IN_RANGE = f"""
WITH {CURRENT_CTE}, hot AS (SELECT slice_index FROM cur WHERE stack_id = {Q.HOT_STACK})
SELECT a.slice_index AS i, b.slice_index AS j FROM hot a JOIN hot b
  ON b.slice_index > a.slice_index AND b.slice_index - a.slice_index < {Q.BAND}"""

PAIRS_MIRRORED = f"""
WITH {CURRENT_CTE}, hot AS (SELECT slice_index FROM cur WHERE stack_id = {Q.HOT_STACK})
SELECT b.slice_index AS i, a.slice_index AS j FROM hot a JOIN hot b
  ON b.slice_index > a.slice_index AND b.slice_index - a.slice_index < {Q.BAND}"""

PAIR_COUNTS = f"""
WITH {CURRENT_CTE}, ids AS (SELECT DISTINCT stack_id, slice_index FROM cur),
n AS (SELECT stack_id, count(*)::BIGINT AS n_images FROM ids GROUP BY stack_id),
p AS (SELECT a.stack_id, count(*)::BIGINT AS n_pairs FROM ids a JOIN ids b
        ON a.stack_id = b.stack_id AND b.slice_index > a.slice_index AND b.slice_index - a.slice_index < {Q.BAND}
      GROUP BY a.stack_id)
SELECT n.stack_id, n_images, coalesce(n_pairs, 0)::BIGINT AS n_pairs, (n_images * (n_images - 1) // 2)::BIGINT AS n_all
FROM n LEFT JOIN p USING (stack_id)"""

_HOT_SOURCE = f"hot AS (SELECT slice_index AS idx, pixels FROM cur WHERE stack_id = {Q.HOT_STACK})"

PAIR_STATISTICS = f"""
WITH {CURRENT_CTE}, {_HOT_SOURCE}, {_band_stats('hot', '', Q.BAND, _MASK_B)}
SELECT i, j, n::BIGINT AS n, sa, saa, sb, sbb, sab FROM stats"""

PAIRWISE_NCC = f"""
WITH {CURRENT_CTE}, {_HOT_SOURCE}, {_band_stats('hot', '', Q.BAND, _MASK_B)}
SELECT i, j, n::BIGINT AS n, {_ncc_select('stats')} AS ncc FROM stats"""

PAIRWISE_NCC_BOTH_MASK = f"""
WITH {CURRENT_CTE}, {_HOT_SOURCE}, {_band_stats('hot', '', Q.BAND, _MASK_BOTH)}
SELECT i, j, n::BIGINT AS n, {_ncc_select('stats')} AS ncc FROM stats"""

NCC_EMBEDDINGS = f"""
WITH emb AS (SELECT vec_id AS idx, embedding AS pixels FROM embeddings),
{_band_stats('emb', '', Q.EMBED_BAND, _MASK_B)}
SELECT i, j, n::BIGINT AS n, {_ncc_select('stats')} AS ncc FROM stats"""

_ALL_SOURCE = """allc AS (
  SELECT stack_id, slice_index AS idx,
         list_transform(pixels, lambda v: CASE WHEN NOT isnan(v) AND v = 0 THEN 'NaN'::FLOAT ELSE v END) AS pixels
  FROM cur)"""

NCC_ALL_STACKS = f"""
WITH {CURRENT_CTE}, {_ALL_SOURCE}, {_band_stats('allc', 'stack_id', Q.BAND, _MASK_B)}
SELECT stack_id, i, j, n::BIGINT AS n, {_ncc_select('stats')} AS ncc FROM stats"""

SIMILARITY_DECAY = f"""
WITH {CURRENT_CTE}, {_ALL_SOURCE}, {_band_stats('allc', 'stack_id', Q.BAND, _MASK_B)},
scores AS (SELECT stack_id, i, j, {_ncc_select('stats')} AS ncc FROM stats)
SELECT stack_id, (j - i)::INTEGER AS "offset", count(*)::BIGINT AS pairs, avg(ncc) AS mean_ncc, min(ncc) AS min_ncc
FROM scores WHERE ncc IS NOT NULL GROUP BY ALL"""

BEST_MATCHES = f"""
WITH {CURRENT_CTE}, {_ALL_SOURCE}, {_band_stats('allc', 'stack_id', Q.BAND, _MASK_B)},
scores AS (SELECT stack_id, i, j, {_ncc_select('stats')} AS ncc FROM stats),
both_ways AS (
  SELECT stack_id, i AS slice_index, j AS other_slice, ncc FROM scores WHERE ncc IS NOT NULL
  UNION ALL SELECT stack_id, j, i, ncc FROM scores WHERE ncc IS NOT NULL)
SELECT stack_id, slice_index, rank::INTEGER AS rank, other_slice, ncc FROM (
  SELECT *, row_number() OVER (PARTITION BY stack_id, slice_index ORDER BY ncc DESC, other_slice) AS rank
  FROM both_ways) WHERE rank <= {Q.BEST_K}"""

NEIGHBOR_SIMILARITY_PROFILE = f"""
WITH {CURRENT_CTE},
linked AS (SELECT stack_id, slice_index, pixels,
                  lead(slice_index) OVER (PARTITION BY stack_id ORDER BY slice_index) AS next_slice,
                  lead(pixels) OVER (PARTITION BY stack_id ORDER BY slice_index) AS next_pixels
           FROM cur),
px AS (SELECT stack_id, slice_index, next_slice, unnest(pixels)::DOUBLE AS a, unnest(next_pixels)::DOUBLE AS b
       FROM linked WHERE next_slice IS NOT NULL),
stats AS (
  SELECT stack_id, slice_index, next_slice,
         count(*) FILTER (WHERE ok) AS n,
         coalesce(sum(a) FILTER (WHERE ok), 0) AS sa, coalesce(sum(a * a) FILTER (WHERE ok), 0) AS saa,
         coalesce(sum(b) FILTER (WHERE ok), 0) AS sb, coalesce(sum(b * b) FILTER (WHERE ok), 0) AS sbb,
         coalesce(sum(a * b) FILTER (WHERE ok), 0) AS sab
  FROM (SELECT *, (NOT isnan(a) AND NOT isnan(b) AND b >= 1e-8) AS ok FROM px) GROUP BY ALL)
SELECT stack_id, slice_index, next_slice, (next_slice - slice_index)::INTEGER AS gap, n::BIGINT AS n,
       {_ncc_select('stats')} AS ncc
FROM stats"""

AFFINE_COORDS = f"WITH {COORDS_CTE} SELECT stack_id, slice_index, coord FROM affine"

COORD_BOUNDS = f"""
WITH {COORDS_CTE}
SELECT stack_id, min(coord) AS min_coord, max(coord) AS max_coord, count(*)::BIGINT AS n FROM affine GROUP BY stack_id"""

TARGET_GRID = f"""
WITH {COORDS_CTE},
b AS (SELECT stack_id, trunc(max(coord) - min(coord))::BIGINT + 1 AS cnt FROM affine GROUP BY stack_id)
SELECT b.stack_id, r.range AS target_id, r.range::DOUBLE AS position FROM b, range(0, b.cnt) r"""

GAUSS_WEIGHT = f"""
WITH {COORDS_CTE}
SELECT stack_id, slice_index, exp(-(coord - 0.0) * (coord - 0.0) / (2 * {Q.SIGMA} * {Q.SIGMA})) AS weight FROM affine"""

_KNN = f"""
b AS (SELECT stack_id, trunc(max(coord) - min(coord))::BIGINT + 1 AS cnt FROM affine GROUP BY stack_id),
grid AS (SELECT b.stack_id, r.range AS target_id, r.range::DOUBLE AS position FROM b, range(0, b.cnt) r),
knn AS (
  SELECT * FROM (
    SELECT g.stack_id, g.target_id, a.slice_index, abs(a.coord - g.position) AS distance,
           row_number() OVER (PARTITION BY g.stack_id, g.target_id
                              ORDER BY abs(a.coord - g.position), a.slice_index) AS rank
    FROM grid g JOIN affine a ON a.stack_id = g.stack_id)
  WHERE rank <= {Q.K_NEAREST})"""

KNN_1D = f"""
WITH {COORDS_CTE}, {_KNN}
SELECT stack_id, target_id, rank::INTEGER AS rank, slice_index, distance FROM knn"""

RENDER_WEIGHTS = f"""
WITH {COORDS_CTE}, {_KNN}
SELECT stack_id, slice_index, target_id, exp(-distance * distance / (2 * {Q.SIGMA} * {Q.SIGMA})) AS weight FROM knn"""

WEIGHT_FILTER = f"""
WITH {COORDS_CTE}, {_KNN},
w AS (SELECT stack_id, slice_index, target_id, exp(-distance * distance / (2 * {Q.SIGMA} * {Q.SIGMA})) AS weight FROM knn)
SELECT * FROM w WHERE weight > {Q.WEIGHT_T}"""

REVERSE_MAP = f"""
WITH {COORDS_CTE}, {_KNN}
SELECT stack_id, target_id, slice_index, exp(-distance * distance / (2 * {Q.SIGMA} * {Q.SIGMA})) AS weight FROM knn"""

KNN_1D_PRICES = f"""
WITH src AS (SELECT p_partkey AS source_id, (p_retailprice::DOUBLE - 900.0) * 0.5 AS coord FROM part
             WHERE p_retailprice IS NOT NULL AND NOT isnan(p_retailprice)),
grid AS (SELECT range AS target_id FROM range(0, (SELECT trunc(max(coord) - min(coord))::BIGINT + 1 FROM src)))
SELECT target_id, rank::INTEGER AS rank, source_id, distance FROM (
  SELECT g.target_id, s.source_id, abs(s.coord - g.target_id) AS distance,
         row_number() OVER (PARTITION BY g.target_id ORDER BY abs(s.coord - g.target_id), s.source_id) AS rank
  FROM grid g, src s) WHERE rank <= {Q.K_NEAREST}"""

COORDINATE_ORDER_CHECK = f"""
WITH {COORDS_CTE},
l AS (SELECT stack_id, slice_index, coord,
             lag(slice_index) OVER (PARTITION BY stack_id ORDER BY slice_index) AS prev_slice,
             lag(coord) OVER (PARTITION BY stack_id ORDER BY slice_index) AS prev_coord FROM coords)
SELECT stack_id, slice_index, prev_slice, prev_coord, coord,
       CASE WHEN coord = prev_coord THEN 'tie' ELSE 'backwards' END AS kind
FROM l WHERE prev_slice IS NOT NULL AND coord <= prev_coord"""

STACK_INVENTORY = f"""
WITH {CURRENT_CTE},
per_id AS (SELECT stack_id, image_id, count(*) AS r, max((reason IS NOT NULL)::INT) AS bad FROM checked GROUP BY ALL),
a AS (SELECT stack_id, sum(r)::BIGINT AS rows, count(*)::BIGINT AS distinct_images, sum(bad)::BIGINT AS bad
      FROM per_id GROUP BY ALL),
v AS (SELECT stack_id, slice_index, count(DISTINCT image_id) AS versions FROM good GROUP BY ALL),
b AS (SELECT stack_id, count(*)::BIGINT AS slices, min(slice_index) AS min_slice, max(slice_index) AS max_slice,
             count(*) FILTER (WHERE versions >= 2)::BIGINT AS reacquired FROM v GROUP BY ALL)
SELECT s.stack_id, coalesce(rows, 0)::BIGINT AS rows, coalesce(distinct_images, 0)::BIGINT AS distinct_images,
       coalesce(bad, 0)::BIGINT AS bad, coalesce(slices, 0)::BIGINT AS slices, min_slice, max_slice,
       coalesce(max_slice - min_slice + 1 - slices, 0)::BIGINT AS gaps, coalesce(reacquired, 0)::BIGINT AS reacquired
FROM stacks s LEFT JOIN a USING (stack_id) LEFT JOIN b USING (stack_id)"""

VALIDATE_JOB_REQUESTS = f"""
WITH {CURRENT_CTE},
sc AS (SELECT stack_id, count(DISTINCT slice_index) AS slices FROM cur GROUP BY ALL),
r AS (
  SELECT q.request_id, q.stack_id, lower(trim(q.job)) AS job, q.range_len, coalesce(q.level, 0) AS level, q.k,
         coalesce(q.scans_per_section, s.scans_per_section) AS scans, coalesce(q.from_manifest, false) AS fm,
         s.stack_id IS NULL AS unknown, coalesce(sc.slices, 0) AS slices
  FROM job_requests q LEFT JOIN stacks s ON q.stack_id = s.stack_id LEFT JOIN sc ON sc.stack_id = q.stack_id),
r2 AS (SELECT *, CASE WHEN job = 'similarity' THEN coalesce(range_len, slices - 1) ELSE range_len END AS rl FROM r),
r3 AS (SELECT *, CASE
         WHEN unknown THEN 'unknown_stack'
         WHEN job NOT IN ('similarity', 'render', 'downsample') THEN 'unknown_job'
         WHEN job = 'render' AND (k IS NULL OR k < 1) THEN 'bad_k'
         WHEN job = 'render' AND scans < 1 THEN 'bad_scans'
         WHEN level < 0 THEN 'bad_level'
         WHEN job = 'similarity' AND (rl < 1 OR rl > slices - 1) THEN 'bad_range' END AS reason FROM r2)
SELECT request_id, stack_id, job, rl::INTEGER AS range_len, level::INTEGER AS level, k::INTEGER AS k,
       scans::INTEGER AS scans_per_section, fm AS from_manifest, reason IS NULL AS valid, reason
FROM r3"""

PIXELS_LONG = f"""
WITH {CURRENT_CTE}
SELECT image_id, ((pos - 1) // width)::INTEGER AS y, ((pos - 1) % width)::INTEGER AS x, v
FROM (SELECT image_id, width, unnest(pixels) AS v, generate_subscripts(pixels, 1) AS pos FROM cur)"""

TILE_IMAGES = f"""
WITH {CURRENT_CTE}
SELECT image_id, c::INTEGER AS chunk_id, pixels[c * 65536 + 1 : least(len(pixels), (c + 1) * 65536)] AS pixels
FROM cur, range(0, (len(pixels) + 65535) // 65536) t(c)"""

UNTILE_IMAGES = f"WITH {CURRENT_CTE} SELECT image_id, pixels FROM cur"

NEIGHBOR_LISTS = f"""
WITH n AS (SELECT count(DISTINCT slice_index) AS n FROM images WHERE stack_id = {Q.HOT_STACK})
SELECT r.range AS i,
       CASE WHEN least(r.range + {Q.BAND - 1}, n.n - 1) >= r.range + 1
            THEN generate_series(r.range + 1, least(r.range + {Q.BAND - 1}, n.n - 1)) ELSE []::BIGINT[] END AS neighbors
FROM n, range(0, n.n) r"""

SIMILARITY_MATRIX = f"""
WITH {CURRENT_CTE}, {_HOT_SOURCE}, {_band_stats('hot', '', Q.BAND, _MASK_B)},
scores AS (SELECT i, j, {_ncc_select('stats')} AS ncc FROM stats)
SELECT a.idx AS i, b.idx AS j,
       CASE WHEN a.idx = b.idx THEN 1.0::FLOAT
            WHEN abs(a.idx - b.idx) < {Q.BAND} THEN s.ncc::FLOAT END AS value
FROM hot a, hot b
LEFT JOIN scores s ON s.i = least(a.idx, b.idx) AND s.j = greatest(a.idx, b.idx)"""

LOAD_IMAGES_PATTERN = f"""
WITH {CURRENT_CTE}
SELECT r.range AS image_id, c.width, c.height, c.pixels
FROM stacks s,
     range(0, (SELECT coalesce(max(slice_index) + 1, 0) FROM images WHERE stack_id = {Q.HOT_STACK})) r
JOIN cur c ON c.stack_id = {Q.HOT_STACK} AND c.path = printf(s.name_pattern, r.range)
WHERE s.stack_id = {Q.HOT_STACK}"""

PAIR_SELECTION_COUNTS = f"""
WITH n AS (SELECT count(DISTINCT slice_index) AS n FROM images WHERE stack_id = {Q.HOT_STACK}),
p AS (SELECT count(*) AS c FROM n, range(0, n.n) a(i), range(0, n.n) b(j) WHERE j > i AND j - i < 300)
SELECT c::BIGINT AS cartesian_count, c::BIGINT AS lookup_count FROM p"""


EXACT_DUPLICATE_IMAGES = """
WITH d AS (SELECT DISTINCT image_id, width, height, pixels FROM images WHERE pixels IS NOT NULL),
c AS (SELECT image_id, width, height,
             list_transform(pixels, lambda v: CASE WHEN isnan(v) THEN 'NaN'::FLOAT WHEN v = 0 THEN 0.0::FLOAT ELSE v END) AS px
      FROM d)
SELECT min(image_id) AS first_id, count(*)::BIGINT AS n, list_sort(list(image_id)) AS image_ids
FROM c GROUP BY width, height, px HAVING count(*) >= 2"""


# After merging all rows in two loads (and replaying the second), the table holds the current images.
UPSERT_IMAGES = f"""
WITH {CURRENT_CTE}
SELECT stack_id, slice_index, image_id, path, width, height, pixels, acquired_at FROM cur"""

# After merging all lines in two loads (and replaying the second), the table holds the parsed coordinates.
UPSERT_COORDS = INGEST_TRANSFORMS


def all_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "integer_sum": INTEGER_SUM,
        "current_images": CURRENT_IMAGES,
        "image_shape_check": IMAGE_SHAPE_CHECK,
        "ingest_images": INGEST_IMAGES,
        "ingest_transforms": INGEST_TRANSFORMS,
        "lookup_missing": LOOKUP_MISSING,
        "extract_csv": EXTRACT_CSV,
        "int_range": INT_RANGE,
        "catalog_format": CATALOG_FORMAT,
        "ingest_manifests": INGEST_MANIFESTS,
        "catalog_manifest": CATALOG_MANIFEST,
        "latest_manifest_catalog": LATEST_MANIFEST_CATALOG,
        "manifest_missing_files": MANIFEST_MISSING_FILES,
        "replace_value": REPLACE_VALUE,
        "to_uint8": TO_UINT8,
        "image_stats": IMAGE_STATS,
        "pairs_in_range": PAIRS_IN_RANGE,
        "pairs_mirrored": PAIRS_MIRRORED,
        "pair_counts": PAIR_COUNTS,
        "pair_statistics": PAIR_STATISTICS,
        "pairwise_ncc": PAIRWISE_NCC,
        "pairwise_ncc_both_mask": PAIRWISE_NCC_BOTH_MASK,
        "ncc_embeddings": NCC_EMBEDDINGS,
        "ncc_all_stacks": NCC_ALL_STACKS,
        "similarity_decay": SIMILARITY_DECAY,
        "best_matches": BEST_MATCHES,
        "neighbor_similarity_profile": NEIGHBOR_SIMILARITY_PROFILE,
        "affine_coords": AFFINE_COORDS,
        "coord_bounds": COORD_BOUNDS,
        "target_grid": TARGET_GRID,
        "gauss_weight": GAUSS_WEIGHT,
        "knn_1d": KNN_1D,
        "render_weights": RENDER_WEIGHTS,
        "weight_filter": WEIGHT_FILTER,
        "reverse_map": REVERSE_MAP,
        "knn_1d_prices": KNN_1D_PRICES,
        "coordinate_order_check": COORDINATE_ORDER_CHECK,
        "stack_inventory": STACK_INVENTORY,
        "validate_job_requests": VALIDATE_JOB_REQUESTS,
        "pixels_long": PIXELS_LONG,
        "tile_images": TILE_IMAGES,
        "untile_images": UNTILE_IMAGES,
        "neighbor_lists": NEIGHBOR_LISTS,
        "load_images_pattern": LOAD_IMAGES_PATTERN,
        "pair_selection_counts": PAIR_SELECTION_COUNTS,
        "exact_duplicate_images": EXACT_DUPLICATE_IMAGES,
        "upsert_images": UPSERT_IMAGES,
        "upsert_coords": UPSERT_COORDS,
    }
