"""Quality of sequenced libraries: thresholds they fail, and repeated reads that
come from one spot of the flowcell rather than from amplification.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molecula.operators.cells import SAMPLE_KEYS, barcode_molecules, read_totals
from molecula.operators.components import components
from molecula.operators.demux import DEMUX_CTES, assigned_reads
from molecula.operators.matrix import count_umis
from molecula.operators.reuse import discard, materialize
from molecula.operators.sheets import usable_rows

# Least shares that a library needs, and the largest share of mitochondrial molecules.
LEAST = {"mapped_share": 0.5, "valid_barcode_share": 0.75, "saturation": 0.4}
MOST = {"mito_share": 0.5}

MOLECULE = ["run_id", "sample", "barcode", "umi", "gene_id"]
# Reads of one spot lie at most this far apart in x and in y.
SPOT_DISTANCE = 2500
COORDINATE = r"^[0-9]{1,9}\z"


def sample_qc_flags(reads: DataFrame, sheet: DataFrame, genes: DataFrame) -> DataFrame:
    """Each sample of the sheets with its quality shares and the names of those that fail.

    A sample is held back if any share is missing or beyond its threshold; a
    sample without reads has none and fails all.
    """
    a = assigned_reads(reads, sheet)
    counts = count_umis(a.where(F.col("gene_id").isNotNull()))
    molecules = (barcode_molecules(counts, genes).groupBy(*SAMPLE_KEYS)
                 .agg(F.sum("umis").alias("_umis"), F.sum("mito_umis").alias("_mito")))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    found = (usable_rows(sheet).select(*SAMPLE_KEYS).distinct()
             .join(read_totals(a), SAMPLE_KEYS, "left").join(molecules, SAMPLE_KEYS, "left")
             .select(*SAMPLE_KEYS, F.coalesce("reads", F.lit(0)).alias("reads"),
                     share("_mapped", "reads").alias("mapped_share"), share("_valid", "reads").alias("valid_barcode_share"),
                     (1 - share("_umis", "_mapped")).alias("saturation"), share("_mito", "_umis").alias("mito_share")))
    passed = {c: F.col(c) >= least for c, least in LEAST.items()} | {c: F.col(c) <= most for c, most in MOST.items()}
    failed = F.array_compact(F.array(*(F.when(~F.coalesce(ok, F.lit(False)), F.lit(c)) for c, ok in passed.items())))
    return found.withColumn("failed", failed).withColumn("hold", F.size("failed") > 0)


def _merged_squares(squares: DataFrame, places: DataFrame) -> DataFrame:
    """Links between neighbouring squares that hold places near enough to each other.

    Squares side by side need only their outermost places. For squares that
    touch at a corner, the places of both are swept from right to left, with
    the highest place of the left square so far.
    """
    at = lambda dx, dy: [*_TILE, (F.col("cx") + dx).alias("cx"), (F.col("cy") + dy).alias("cy")]
    own = F.struct(*_TILE, "cx", "cy").alias("own")
    links = []
    for dx, dy, low, high in ((1, 0, "min_x", "max_x"), (0, 1, "min_y", "max_y")):
        before = squares.select(*at(dx, dy), own, F.col(high).alias("edge"))
        links.append(before.join(squares, _SQUARE).where(F.col(low) - F.col("edge") <= SPOT_DISTANCE)
                     .select("own", F.struct(*_SQUARE).alias("other")))
    for up in (1, -1):
        # Only squares with such a neighbour are swept.
        pairs = squares.select(*at(1, up), own).join(squares.select(*_SQUARE), _SQUARE).select("own", F.struct(*_SQUARE).alias("other"))
        place = places.select(F.struct(*_SQUARE).alias("square"), "x", (F.col("y") * up).alias("y"))
        left = pairs.join(place, F.col("own") == F.col("square")).select(
            "own", "other", (F.col("x") + SPOT_DISTANCE).alias("x"), (F.col("y") + SPOT_DISTANCE).alias("reach"), F.lit(None).cast("long").alias("y"))
        right = pairs.join(place, F.col("other") == F.col("square")).select(
            "own", "other", "x", F.lit(None).cast("long").alias("reach"), "y")
        sweep = F.expr("max(reach) OVER (PARTITION BY own, other ORDER BY x DESC, reach DESC NULLS LAST ROWS UNBOUNDED PRECEDING)")
        links.append(left.unionByName(right).withColumn("highest", sweep).where("y <= highest").select("own", "other").distinct())
    return links[0].unionByName(links[1]).unionByName(links[2]).unionByName(links[3])


_TILE = [*MOLECULE, "lane", "tile"]
_SQUARE = [*_TILE, "cx", "cy"]


def _blocks(places: DataFrame) -> DataFrame:
    """Places with `first`, true for one place of each block, and `open`, true if the block may hold several spots.

    A gap of more than SPOT_DISTANCE in x parts the places of a tile, and such
    a gap in y parts those again, so no spot reaches into two blocks. A block
    no wider and no higher than SPOT_DISTANCE is a single spot.
    """
    gap = lambda c, w: F.coalesce((F.col(c) - F.lag(c).over(w) > SPOT_DISTANCE).cast("int"), F.lit(0))
    tile = Window.partitionBy(*_TILE)
    by_x, by_y = tile.orderBy("x"), Window.partitionBy(*_TILE, "column").orderBy("y", "x")
    block = Window.partitionBy(*_TILE, "column", "block")
    wide = lambda c: F.max(c).over(block) - F.min(c).over(block) > SPOT_DISTANCE
    parted = (places.withColumn("gap", gap("x", by_x)).withColumn("column", F.sum("gap").over(by_x))
              .withColumn("gap", gap("y", by_y)).withColumn("block", F.sum("gap").over(by_y.rowsBetween(Window.unboundedPreceding, 0))))
    return (parted.withColumn("open", F.coalesce(wide("x") | wide("y"), F.lit(False)))
            .withColumn("first", F.row_number().over(block.orderBy("y", "x")) == 1).drop("gap", "column", "block"))


def _library_size(spots: Column, molecules: Column) -> Column:
    """The L for which L × (1 - exp(-spots / L)) equals `molecules`.

    With u = spots / L, Newton's method finds where 1 - exp(-u) meets
    u × molecules / spots. It starts above the solution and descends to it,
    at least halving the distance each time.
    """
    ratio = molecules / spots
    step = lambda u, _: u - (-F.expm1(-u) - ratio * u) / (F.exp(-u) - ratio)
    return F.when(spots > molecules, spots / F.aggregate(F.sequence(F.lit(1), F.lit(60)), spots / molecules, step))


def optical_duplicates(reads: DataFrame, sheet: DataFrame) -> DataFrame:
    """Per sample, the copies of molecules, the flowcell spots they come from and the library's estimated size.

    Copies of a molecule on one lane and tile share a spot if they lie near
    each other, or are connected by others that do. A read whose name has no
    valid place is a spot of its own. Places are told apart by gaps in x and
    in y first, which settles nearly all of them (`_blocks`). Those of larger
    blocks are gathered in squares whose places are all near each other, so
    only squares are linked, and a molecule with very many copies costs no
    more per copy than others.

    Returns run_id, sample, reads, spots, molecules, optical_share (reads
    beyond the first of a spot) and library_size (null if no molecule was
    found in two spots).
    """
    name = F.split("read_id", ":", -1)
    part = lambda i: F.get(name, F.lit(i))
    placed = (F.size(name) == 7) & part(5).rlike(COORDINATE) & part(6).rlike(COORDINATE)
    where_ = lambda c: F.when(placed, c)
    # Copies of one tile are brought together once, and all steps up to the blocks use that.
    copies = (assigned_reads(reads, sheet, mapped_only=True)
              .select(*MOLECULE, where_(part(3)).alias("lane"), where_(part(4)).alias("tile"), "read_id")
              .repartition(*_TILE).distinct()
              .select(*_TILE, where_(part(5)).try_cast("long").alias("x"), where_(part(6)).try_cast("long").alias("y")))
    places = materialize(_blocks(copies.groupBy(*_TILE, "x", "y").agg(F.count("*").alias("copies"))))
    # A block counts at its first place; the squares of open blocks are added below.
    spots = F.sum(F.when(F.col("x").isNull(), F.col("copies")).when(F.col("first") & ~F.col("open"), 1).otherwise(0))
    total = materialize(places.groupBy(*MOLECULE).agg(F.sum("copies").alias("copies"), spots.alias("spots"))
                        .groupBy(*SAMPLE_KEYS).agg(F.sum("copies").alias("reads"), F.sum("spots").alias("spots"), F.count("*").alias("molecules")))
    side = SPOT_DISTANCE + 1
    crowded = materialize(places.where("open").select(*_TILE, "x", "y", F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy")))
    discard(places)
    squares = materialize(crowded.groupBy(*_SQUARE).agg(*(f(c).alias(f"{n}_{c}") for c in "xy" for n, f in (("min", F.min), ("max", F.max)))))
    linked = materialize(_merged_squares(squares, crowded))
    merged = (components(linked).where("node != component")
              .groupBy(F.col("node.run_id").alias("run_id"), F.col("node.sample").alias("sample")).agg((-F.count("*")).alias("more")))
    more = (squares.groupBy(*SAMPLE_KEYS).agg(F.count("*").alias("more")).unionByName(merged)
            .groupBy(*SAMPLE_KEYS).agg(F.sum("more").alias("more")))
    total = total.join(more, SAMPLE_KEYS, "left").withColumn("spots", F.col("spots") + F.coalesce("more", F.lit(0)))
    return total.select(*SAMPLE_KEYS, "reads", "spots", "molecules",
                        ((F.col("reads") - F.col("spots")) / F.col("reads")).alias("optical_share"),
                        _library_size(F.col("spots"), F.col("molecules")).alias("library_size"))


# Reference SQL (DuckDB dialect, over views named after the input tables).
SAMPLE_QC_FLAGS_SQL = "WITH " + DEMUX_CTES + """,
r AS (
  SELECT run_id, sample, count(DISTINCT read_id) AS reads,
         count(DISTINCT read_id) FILTER (WHERE gene_id IS NOT NULL) AS mapped,
         count(DISTINCT read_id) FILTER (WHERE regexp_full_match(barcode, '[ACGT]{16}')) AS valid
  FROM assigned GROUP BY run_id, sample),
m AS (
  SELECT c.run_id, c.sample, sum(c.umi_count) AS umis, sum(CASE WHEN g.chrom = 'MT' THEN c.umi_count ELSE 0 END) AS mito
  FROM counts c LEFT JOIN genes g ON g.gene_id = c.gene_id GROUP BY c.run_id, c.sample),
shares AS (
  SELECT s.run_id, s.sample, coalesce(r.reads, 0) AS reads, r.mapped / r.reads AS mapped_share,
         r.valid / r.reads AS valid_barcode_share,
         CASE WHEN r.mapped > 0 THEN 1 - m.umis / r.mapped END AS saturation, m.mito / m.umis AS mito_share
  FROM (SELECT DISTINCT run_id, sample FROM usable) s
  LEFT JOIN r ON r.run_id = s.run_id AND r.sample = s.sample
  LEFT JOIN m ON m.run_id = s.run_id AND m.sample = s.sample),
flags AS (
  SELECT *, list_filter([
    CASE WHEN coalesce(mapped_share < 0.5, true) THEN 'mapped_share' END,
    CASE WHEN coalesce(valid_barcode_share < 0.75, true) THEN 'valid_barcode_share' END,
    CASE WHEN coalesce(saturation < 0.4, true) THEN 'saturation' END,
    CASE WHEN coalesce(mito_share > 0.5, true) THEN 'mito_share' END], lambda x: x IS NOT NULL) AS failed
  FROM shares)
SELECT *, len(failed) > 0 AS hold FROM flags
"""
